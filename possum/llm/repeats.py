"""Removes passages that a document with a smaller id holds already, by prefix doubling.

Prefix doubling ranks positions by growing strings: a position whose string is unique
leaves, the others are ranked again by longer ones, until the strings reach the length
looked for.  In each round Spark sorts the positions' names, so that equal strings become
neighbours.

Ranking every byte would cost many times the text, so the first round ranks anchors.  Every
stretch of `length` bytes has one, the place where the smallest hash of 16 bytes starts, and
neighbouring stretches mostly share it, so an anchor stands for a range of stretches.
What all of them have in common is their core, what any of them touches is their hull:

* a core found nowhere else ends the search for the whole range;
* a hull found in an earlier document makes the whole range a repeat;
* all other ranges are cut into smaller ones, whose cores are longer.

The last ranges are single stretches, core and hull in one, which makes the result exact.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from functools import lru_cache, reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from possum.llm.common import stored, table
from possum.llm.text_arrays import mix

U = np.uint64
ANCHOR = 16  # bytes that an anchor's hash covers
SLICE = 1 << 19  # bytes that a task hashes at once, or one text if it is longer
BASES = (0x9E3779B97F4A7C15, 0xD1342543DE82EF95)
VALUES = mix(np.arange(1, 257))


@lru_cache(maxsize=4)
def _powers(base: int, bits: int) -> np.ndarray:
    powers = np.ones(1, U)
    for k in range(bits):
        powers = np.concatenate([powers, powers * U(pow(base, 1 << k, 1 << 64))])
    return powers


class Names:
    """64-bit names of substrings: equal strings have equal names wherever they stand."""

    def __init__(self, raw: np.ndarray, base: int = BASES[0]):
        bits = max(19, len(raw).bit_length())
        self.back = _powers(pow(base, -1, 1 << 64), bits)
        self.sums = np.zeros(len(raw) + 1, U)
        np.cumsum(VALUES[raw] * _powers(base, bits)[:len(raw)], out=self.sums[1:])

    def __call__(self, start: np.ndarray, length) -> np.ndarray:
        return mix((self.sums[start + length] - self.sums[start]) * self.back[start])

    def all(self, length: int) -> np.ndarray:
        return mix((self.sums[length:] - self.sums[:-length]) * self.back[:len(self.sums) - length])


def _slices(batch: pa.RecordBatch) -> Iterator[tuple[pa.RecordBatch, np.ndarray, np.ndarray]]:
    """Parts of a batch with the bytes of their texts in a row, and where each text begins and the last ends."""
    at, texts = 0, batch.column("text")
    offsets = np.frombuffer(texts.buffers()[1], np.int32)[texts.offset:texts.offset + len(texts) + 1].astype(np.int64) if len(texts) else np.zeros(1, np.int64)
    data = np.frombuffer(texts.buffers()[2] or b"", np.uint8)
    while at < batch.num_rows:
        end = max(at + 1, int(np.searchsorted(offsets, offsets[at] + SLICE, side="right")) - 1)
        yield batch.slice(at, end - at), data[offsets[at]:offsets[end]], offsets[at:end + 1] - offsets[at]
        at = end


def _anchored(raw: np.ndarray, begins: np.ndarray, length: int) -> tuple[np.ndarray, ...]:
    """(text, anchor, first stretch, last stretch, core) of each range, with places in `raw`."""
    sizes = np.diff(begins)
    owner = np.repeat(np.arange(len(sizes)), sizes)
    starts = np.flatnonzero(begins[1:][owner] - np.arange(len(raw)) >= length)
    if not len(starts):
        return (starts,) * 4 + (starts.astype(U), Names(raw))
    names, width = Names(raw), min(ANCHOR, length)
    cores = names.all(width)
    low = U((1 << len(raw).bit_length()) - 1)
    least, reach = (cores & ~low) | np.arange(len(cores), dtype=U), 1
    while reach < length - width + 1:
        step = min(reach, length - width + 1 - reach)
        least, reach = np.minimum(least[:-step], least[step:]), reach + step
    anchor = (least[starts] & low).astype(np.int64)
    first = np.flatnonzero(np.concatenate([[True], anchor[1:] != anchor[:-1]]))
    last = np.append(first[1:], len(starts)) - 1
    return owner[starts[first]], anchor[first], starts[first], starts[last], cores[anchor[first]], names


NAMED = "core bigint, hull bigint, owner bigint, text_key bigint, place bigint"


def _rows(part: pa.RecordBatch, text: np.ndarray, core: np.ndarray, hull: np.ndarray, place: np.ndarray) -> pa.RecordBatch:
    text = pa.array(text)
    return pa.record_batch({"core": pa.array(core.view(np.int64)), "hull": pa.array(hull.view(np.int64)), "owner": part.column("owner").take(text),
                            "text_key": part.column("text_key").take(text), "place": pa.array(place)})


def _first_names(length: int) -> Callable:
    def run(batches):
        for batch in batches:
            for part, raw, begins in _slices(batch):
                text, anchor, low, high, core, names = _anchored(raw, begins, length)
                yield _rows(part, text, core, names(low, high - low + length), ((anchor - begins[text]) * length + anchor - high) * length + anchor - low)
    return run


def _next_names(length: int, size: int) -> Callable:
    """Names of the given ranges, cut into ranges of `size` stretches counted from the anchor."""
    def run(batches):
        for batch in batches:
            for part, raw, begins in _slices(batch):
                places = part.column("places")
                text = np.repeat(np.arange(len(places)), places.value_lengths().to_numpy(zero_copy_only=False))
                anchor, near, far = _decoded(places.flatten().to_numpy(), length)
                pieces = far // size - near // size + 1
                number = np.arange(pieces.sum()) - np.repeat(np.cumsum(pieces) - pieces, pieces)
                text, anchor, near, far = (np.repeat(x, pieces) for x in (text, anchor, near, far))
                number += near // size
                near, far = np.maximum(near, number * size), np.minimum(far, number * size + size - 1)
                at = anchor + begins[text]
                core = Names(raw)(at - number * size, length - size + 1)
                yield _rows(part, text, core, Names(raw, BASES[1])(at - far, far - near + length), (anchor * length + near) * length + far)
    return run


def _decoded(places: np.ndarray, length: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Anchor, and how far before it the last and the first stretch of the range start."""
    return places // length ** 2, places // length % length, places % length


def _judged(batches):
    """Of rows in order of core, hull and owner, those that are repeats, with
    the complement of their place, and those to look at again.

    Neighbours beyond a batch aren't seen.  They matter to the first and last core only, which are
    looked at again unless the batch itself shows them to be repeats.
    """
    for batch in batches:
        if not batch.num_rows:
            continue
        core, hull, doc = (batch.column(i).to_numpy() for i in range(3))
        new_core = np.concatenate([[True], core[1:] != core[:-1]])
        new_hull = new_core | np.concatenate([[True], hull[1:] != hull[:-1]])
        cores, hulls = np.flatnonzero(new_core), np.flatnonzero(new_hull)
        repeated = doc > doc[hulls][np.cumsum(new_hull) - 1]
        several = (np.add.reduceat(new_hull.astype(np.int64), cores) > 1) & (np.minimum.reduceat(doc, cores) < np.maximum.reduceat(doc, cores))
        several[[0, -1]] = True
        keep = pa.array(np.flatnonzero(repeated | several[np.cumsum(new_core) - 1]))
        place = batch.column(4).to_numpy()
        yield pa.record_batch({"owner": batch.column(2).take(keep), "text_key": batch.column(3).take(keep),
                               "place": pa.array(np.where(repeated, ~place, place)).take(keep)})


def _removed(length: int) -> Callable:
    def run(batches):
        for batch in batches:
            for part, raw, begins in _slices(batch):
                places = part.column("places")
                text = np.repeat(np.arange(len(places)), places.value_lengths().fill_null(0).to_numpy(zero_copy_only=False))
                anchor, near, far = _decoded(places.flatten().to_numpy(), length)
                at = anchor + begins[text]
                change = np.bincount(at - far, minlength=len(raw) + 1) - np.bincount(at - near + length, minlength=len(raw) + 1)
                gone = np.cumsum(change)[:-1] > 0
                opens = gone & np.concatenate([[True], ~gone[:-1]]) if len(raw) else gone
                opens[begins[:-1][begins[:-1] < len(raw)]] |= gone[begins[:-1][begins[:-1] < len(raw)]]
                count = lambda mask: np.diff(np.concatenate([[0], np.cumsum(mask)])[begins])
                n_removed = count(gone)
                ends = np.concatenate([[0], np.cumsum(np.diff(begins) - n_removed)])
                yield pa.record_batch({
                    "doc_id": part.column("doc_id"), "n_bytes": pa.array(np.diff(begins)), "n_removed": pa.array(n_removed), "n_spans": pa.array(count(opens)),
                    "kept": pa.Array.from_buffers(pa.binary(), len(n_removed), [None, pa.py_buffer(ends.astype(np.int32)), pa.py_buffer(raw[~gone].tobytes())])})
    return run


def without_repeats(docs: DataFrame, length: int = 50) -> DataFrame:
    """docs: doc_id, text.  Returns a row for each document: doc_id, n_bytes, n_removed, n_spans
    (removed runs of bytes) and kept, the bytes that stay.

    A byte goes if it lies in a string of `length` bytes that also starts in a document with a
    smaller doc_id, overlapping ones included; what was removed there still counts.  A cut can
    fall inside a character, so `kept` is binary.  A null text counts as empty.  Rows without a
    doc_id keep everything and remove nothing elsewhere; repeated rows don't remove from each
    other.  An empty table gives an empty one.
    """
    # Owner and text_key name a row without nulls: a filter on one of the joins below would
    # keep Spark from shuffling the texts once for all of them.
    texts = docs.select(F.col("doc_id").cast("bigint").alias("doc_id"), F.coalesce(F.col("text").cast("string"), F.lit("")).cast("binary").alias("text"))
    texts, key = texts.select("*", F.coalesce("doc_id", F.lit(0)).alias("owner"), F.xxhash64("doc_id", "text").alias("text_key")), ["owner", "text_key"]
    rows, repeats = texts.where("doc_id is not null").mapInArrow(_first_names(length), NAMED), []
    size = length - min(ANCHOR, length) + 1
    while size > 1:
        order = ["core", "hull", "owner"]
        judged = (rows.repartitionByRange(*order).sortWithinPartitions(*order).mapInArrow(_judged, "owner bigint, text_key bigint, place bigint")
                  .groupBy(key).agg(F.collect_list("place").alias("places")))
        if not repeats:  # the largest round by far, whose shuffle files can go now
            judged = stored(judged, "ranges")
        repeats.append(judged.withColumn("places", F.expr("transform(filter(places, p -> p < 0), p -> ~p)")))
        size = max(1, size // 3)
        rows = texts.join(judged, key).withColumn("places", F.expr("filter(places, p -> p >= 0)")).where("size(places) > 0").mapInArrow(_next_names(length, size), NAMED)
    first = rows.groupBy("core", "hull").agg(F.min("owner").alias("first"))
    repeats.append(rows.join(first, ["core", "hull"]).where("owner > first").groupBy(key).agg(F.collect_list("place").alias("places")))
    every = reduce(DataFrame.unionByName, repeats).where("size(places) > 0").groupBy(key).agg(F.flatten(F.collect_list("places")).alias("places"))
    return texts.join(every, key, "left").mapInArrow(_removed(length), "doc_id bigint, n_bytes bigint, n_removed bigint, n_spans bigint, kept binary")


def documents_without_repeats(spark, folder: str) -> DataFrame:
    """What stays of every document once passages of earlier documents are gone."""
    found = without_repeats(table(spark, folder, "documents"))
    return found.select("doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))
