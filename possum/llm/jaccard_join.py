"""N-gram Jaccard join: every pair of documents whose sets of word shingles have
a Jaccard similarity of at least `threshold`, as linked components.

Candidates come from PartEnum signatures.  Sets are cut into size bands such that
sets of similar size share a band or lie in neighbouring ones; within a band two
similar sets differ in at most `k` elements.  The element domain is hashed into
groups of partitions, and every subset of all but `slack` partitions of a group
gives one signature.  As `k` differences can't touch every group more than
`slack` times, two similar sets always share a signature: no link is missed.
There are more groups than that takes, so similar sets share several signatures, and
each set can do without its most common ones.  Otherwise a passage that many texts
quote would bring all of them together.
"""

from __future__ import annotations

import math
from functools import lru_cache, reduce
from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from possum.llm.common import stored, table, used_up
from possum.llm.graphs import connected_components
from possum.llm.text_arrays import NON_SPACE, chunks, find_words, mix

U = np.uint64
CELLS = 64
# Partitions in a group, how many of them a signature leaves out, and how often the
# sets without elements in a signature's partitions are dealt out by another hash.
# Two partitions with one left out find the same links, but need more spare groups, up to
# three times as many signatures.
PARTS, SLACK, DEPTH = 1, 0, 3
# Further groups, as a share of the others, in whose place the most common signatures are left out.
ROOM = 0.1
# Texts from which common shingles are learnt, and how many of these are kept at most.
SAMPLE, COMMON = 20_000, 200_000
Common = tuple[np.ndarray, np.ndarray]
NONE_COMMON: Common = (np.zeros(0, U), np.zeros(0, np.int64))


def shingle_sets(texts: list[bytes], width: int) -> list[np.ndarray]:
    """Each text's distinct word shingles as sorted 64-bit hashes.  A text with
    fewer words than `width` has its whole sequence as one; without words, none."""
    words = find_words(texts, NON_SPACE)
    hashes, out = words.hashes(), []
    rolled = np.zeros(max(0, len(hashes) - width + 1), U)
    for j in range(width):
        rolled = mix(rolled + hashes[j:len(rolled) + j] + U(j + 1))
    for a, b in zip(words.offsets[:-1], words.offsets[1:]):
        if b - a >= width:
            out.append(np.unique(rolled[a:b - width + 1]))
        elif b > a:
            short = U(0)
            for h in hashes[a:b]:
                short = mix(np.array([short], U) + h + U(77))[0]
            out.append(np.array([short], U))
        else:
            out.append(np.zeros(0, U))
    return out


@lru_cache(maxsize=None)
def largest_in_band(band: int, percent: int) -> int:
    """The largest set size of a size band.  A band spans two steps to the largest
    similar set, so a set has the signatures of one or two bands."""
    start = largest_in_band(band - 1, percent) + 1 if band else 1
    return start * 100 ** 2 // percent ** 2


@lru_cache(maxsize=100_000)
def band_of(size: int, percent: int) -> int:
    band = 0
    while largest_in_band(band, percent) < size:
        band += 1
    return band


@lru_cache(maxsize=None)
def layout(band: int, percent: int) -> tuple[int, int]:
    """(differences, spare): the most elements in which two similar sets of the band
    differ, and how many groups there are beyond those that differences can touch."""
    k = 2 * largest_in_band(band, percent) * (100 - percent) // (100 + percent)
    least = largest_in_band(band - 1, percent) + 1 if band else 1
    for spare in range(1, k + 2):
        subsets = (k // (SLACK + 1) + spare) * PARTS
        empty = subsets * (1 - 1 / subsets) ** least
        if spare >= empty + 3 * empty ** 0.5:
            break
    return k, spare + int(ROOM * (k + spare))


def _holders(elements: np.ndarray, common: Common) -> np.ndarray:
    """In how many texts of the sample each element was found; 0 if it isn't common."""
    known, counts = common
    if not len(known):
        return np.zeros(len(elements), np.int64)
    at = np.minimum(np.searchsorted(known, elements), len(known) - 1)
    return np.where(known[at] == elements, counts[at], 0)


def signatures(elements: np.ndarray, percent: int, common: Common = NONE_COMMON) -> np.ndarray:
    """Signatures of a set: of its own band, and of that of the largest similar sets.
    Which elements are common, in ascending order with their counts, must be the same for all sets.
    Equal sets are found by their hash; bands in which only those are similar have none."""
    size, out, holders = len(elements), [np.zeros(0, U)], _holders(elements, common)
    for band in {band_of(size, percent), band_of(size * 100 // percent, percent)} if size else ():
        if layout(band, percent)[0]:
            out.append(_of_band(elements, holders, *layout(band, percent), band, 0))
    return np.concatenate(out)


def _of_band(elements: np.ndarray, holders: np.ndarray, k: int, spare: int, band: int, depth: int) -> np.ndarray:
    groups = k // (SLACK + 1) + spare
    values = mix(elements + U(depth))
    part = (values % U(groups * PARTS)).astype(np.int64)
    order = np.argsort(part, kind="stable")
    filled = np.bincount(part, minlength=groups * PARTS)
    sums = np.concatenate([np.zeros(1, U), np.cumsum(values[order] * values[order] + values[order])])
    ends = np.cumsum(filled)
    rarest = np.full(groups * PARTS, np.iinfo(np.int64).max)
    rarest[filled > 0] = np.minimum.reduceat(holders[order], (ends - filled)[filled > 0])
    sums, filled, rarest = (sums[ends] - sums[ends - filled]).reshape(groups, PARTS), filled.reshape(groups, PARTS), rarest.reshape(groups, PARTS)
    out, held, barren = [], [], np.zeros(groups, bool)
    place = mix(np.arange(groups, dtype=U) + U(band << 40) + U(depth << 56))
    for number, subset in enumerate(combinations(range(PARTS), PARTS - SLACK)):
        keys = mix(place + U(number) + sums[:, subset].sum(axis=1, dtype=U))
        empty = filled[:, subset].sum(axis=1) == 0
        barren |= empty
        out.append(keys[~empty])
        held.append(rarest[:, subset].min(axis=1)[~empty])
    # Sets without elements in a subset would all meet there, so such subsets don't count.
    # At least `spare` groups hold a common subset; where more than that may be lost, in
    # both sets alike, another hash deals the elements out again.
    if barren.sum() >= spare:
        out.append(_of_band(elements, holders, k, spare, band, depth + 1) if depth < DEPTH else mix(np.array([band], U)))
        return np.concatenate(out)
    # Similar sets share at least `spare - barren` signatures.  If each leaves out one less, by an
    # order that is the same for all sets, both keep the first that they share.
    keys = np.concatenate(out)
    return keys[np.lexsort((keys, np.concatenate(held)))][:len(keys) - int(spare - 1 - barren.sum())]


class _Forest:
    """Links that connect sets, numbered from 0.  A link within a tree is not kept, so many
    similar sets have no more links than sets."""

    def __init__(self, n: int):
        self.tree, self.links = np.arange(n), []

    def apart(self, i: int, end: int | None = None) -> np.ndarray:
        """The sets after the given one, up to `end`, that aren't connected with it."""
        return np.flatnonzero(self.tree[i + 1:end] != self.tree[i]) + i + 1

    def connect(self, i: int, others: np.ndarray) -> None:
        """Links a set with one set of each tree that `others`, which aren't connected with it, belong to."""
        if len(others):
            trees, first = np.unique(self.tree[others], return_index=True)
            self.links += [(i, j) for j in others[first].tolist()]
            self.tree[np.isin(self.tree, trees)] = self.tree[i]

    def table(self, ids: np.ndarray) -> pa.Table:
        u, v = np.array(self.links, np.int64).reshape(-1, 2).T
        return pa.table({"u": pa.array(ids[u], pa.int64()), "v": pa.array(ids[v], pa.int64())})


def _linked(sets: list[np.ndarray], rows: range, percent: int) -> _Forest:
    """Connects the sets numbered in `rows` with similar later ones, by counts over shared elements."""
    sizes = np.array([len(x) for x in sets])
    owners = np.repeat(np.arange(len(sets)), sizes)
    _, elements = np.unique(np.concatenate(sets), return_inverse=True)
    order = np.argsort(elements, kind="stable")
    begins = np.concatenate([[0], np.cumsum(np.bincount(elements))])
    holders, ends, forest = owners[order], np.cumsum(sizes), _Forest(len(sets))
    for i in rows:
        others = forest.apart(i)
        if len(others):
            own = elements[ends[i] - sizes[i]:ends[i]]
            shared = np.bincount(np.concatenate([holders[begins[e]:begins[e + 1]] for e in own]), minlength=len(sets))[others]
            forest.connect(i, others[100 * shared >= percent * (sizes[others] + sizes[i] - shared)])
    return forest


def _common_shingles(docs: DataFrame, width: int) -> Common:
    """The shingles that most texts of a sample hold.  They only decide which signatures are left
    out, so a sample does for any number of texts."""
    def run(batches):
        for batch in batches:
            for _, texts in chunks(batch.column(0).to_pylist()):
                yield pa.record_batch({"shingle": pa.array(np.concatenate(shingle_sets(texts, width)).view(np.int64))})

    share = docs.count() // SAMPLE + 1
    found = docs.where(F.pmod(F.xxhash64("doc_id"), F.lit(share)) == 0).select("text").mapInArrow(run, "shingle bigint")
    rows = found.groupBy("shingle").count().where("count > 2").orderBy(F.desc("count"), "shingle").limit(COMMON).toArrow()
    known, counts = rows["shingle"].to_numpy().view(U), rows["count"].to_numpy()
    order = np.argsort(known)
    return known[order], counts[order]


def _signed(width: int, percent: int, common: Broadcast[Common]):
    """Of equal sets in a task only the first gets signatures, as copies would just repeat them."""
    def run(batches):
        seen = {None}
        for batch in batches:
            keys = batch.column(0)
            for first, texts in chunks(batch.column(1).to_pylist()):
                sets = shingle_sets(texts, width)
                ids = [_set_id(x) for x in sets]
                signed = []
                for number, elements in zip(ids, sets):
                    signed.append(None if number in seen else signatures(elements, percent, common.value).view(np.int64))
                    seen.add(number)
                yield pa.record_batch({
                    "doc_id": keys.slice(first, len(texts)),
                    "n_shingles": pa.array([len(x) for x in sets], pa.int64()),
                    "set_id": pa.array(ids, pa.int64()),
                    "counts": pa.array([_counts(x) for x in sets], pa.binary()),
                    "signatures": pa.array(signed, pa.list_(pa.int64()))})
    return run


def _counts(elements: np.ndarray) -> bytes:
    """How many elements fall into each of 64 cells, 255 at most.  Each element that two sets
    don't share moves one count by one, so their counts differ by no more than the sets."""
    return np.minimum(np.bincount((elements >> U(58)).astype(np.int64), minlength=CELLS), 255).astype(np.uint8).tobytes()


def _close(percent: int):
    """Links between sets that may be similar by their sizes and counts, as far as they connect anew."""
    def run(group: pa.Table) -> pa.Table:
        group = group.sort_by([("n_shingles", "ascending"), ("set_id", "ascending")])
        ids, sizes, parts = (group[c].to_numpy() for c in ("set_id", "n_shingles", "part"))
        counts = np.frombuffer(b"".join(group["counts"].to_pylist()), np.uint8).reshape(-1, CELLS).astype(np.int16)
        ends, both, forest = np.searchsorted(sizes, sizes * 100 // percent, side="right"), parts.min() != parts.max(), _Forest(len(ids))
        for i, end in enumerate(ends):
            others = forest.apart(i, end)
            if both:
                others = others[parts[others] != parts[i]]
            # Sets of a and b elements that share enough differ in (a + b) (100 - p) / (100 + p) at most.
            differ = np.abs(counts[others] - counts[i]).sum(axis=1)
            forest.connect(i, others[(100 + percent) * differ <= (100 - percent) * (sizes[others] + sizes[i])])
        return forest.table(ids)
    return run


def _set_id(elements: np.ndarray) -> int | None:
    return int(mix(mix(elements).sum(keepdims=True) + U(len(elements))).view(np.int64)[0]) if len(elements) else None


def _meeting(batches):
    """Of rows in order of signature and set_id, each set with the one before it that has its signature.
    What lies beyond a batch isn't seen, so its first and last row come out as well, without a partner."""
    for batch in batches:
        if batch.num_rows:
            signature, number = batch.column(0).to_numpy(), batch.column(1).to_numpy()
            same = np.flatnonzero((signature[1:] == signature[:-1]) & (number[1:] != number[:-1]))
            pairs = np.unique(np.stack([number[same], number[same + 1]]), axis=1)
            nobody = pa.nulls(pairs.shape[1], pa.int64())
            yield pa.record_batch({"signature": pa.concat_arrays([nobody, pa.array(signature[[0, -1]])]), "u": pa.concat_arrays([pa.array(pairs[0]), pa.array(number[[0, -1]])]),
                                   "v": pa.concat_arrays([pa.array(pairs[1]), pa.nulls(2, pa.int64())])})


def _meetings(signed: DataFrame) -> DataFrame:
    order = ["signature", "set_id"]
    return signed.select(order).repartitionByRange(*order).sortWithinPartitions(*order).mapInArrow(_meeting, "signature bigint, u bigint, v bigint")


def _met(found: DataFrame) -> DataFrame:
    """Links u, v that connect all sets with a signature in common."""
    ends = found.where("v is null")
    return found.where("v is not null").select("u", "v").union(ends.join(ends.groupBy("signature").agg(F.min("u").alias("hub")), "signature").select("u", "hub"))


def _verified(width: int, percent: int):
    def run(group: pa.Table) -> pa.Table:
        group = group.select(["part", "set_id", "text"]).sort_by([("part", "ascending"), ("set_id", "ascending")])
        ids, parts, sets, first = group["set_id"].to_numpy(), group["part"].to_numpy(), [], []
        for at, texts in chunks(group["text"].to_pylist()):
            for i, elements in enumerate(shingle_sets(texts, width), at):
                # Repeated documents give the same set again, or another one with a part of its own.
                if _set_id(elements) == ids[i] and not (first and ids[first[-1]] == ids[i]):
                    first.append(i)
                    sets.append(elements)
        if not first:
            return pa.table({"u": pa.array([], pa.int64()), "v": pa.array([], pa.int64())})
        # A group of two blocks compares one with the other; each block alone is a group too.
        rows = range(int((parts[first] == parts[0]).sum()) if parts[0] != parts[-1] else len(first))
        return _linked(sets, rows, percent).table(ids[first])
    return run


BLOCK = 1000


def _clusters(links: DataFrame) -> DataFrame:
    """set_id, cluster of every set that has a link."""
    found = connected_components(links)
    return found.union(found.select("component", "component").distinct()).toDF("set_id", "cluster")


def _dealt(members: DataFrame, block: int) -> DataFrame:
    """members: cluster, set_id and more.  Puts each cluster's sets into blocks of about `block` and
    returns a copy of each set for every pair of blocks that its own belongs to."""
    sizes = members.groupBy("cluster").agg(F.ceil(F.count("*") / block).cast("int").alias("blocks"))
    return _paired(members.join(sizes, "cluster"))


def _paired(members: DataFrame, turn: int = 0, turns: int = 1) -> DataFrame:
    """The copies for the pairs of blocks whose turn it is.  In each turn a block meets about as many
    others, so all turns have about the same number of copies."""
    theirs = lambda other: F.floor((F.col("part") + other) % F.col("blocks") * turns / F.col("blocks")) == turn
    return (members.withColumn("part", F.pmod(F.xxhash64("set_id"), "blocks").cast("int"))
            .withColumn("other", F.explode(F.filter(F.sequence(F.lit(0), F.col("blocks") - 1), theirs)))
            .withColumns({"low": F.least("part", "other"), "high": F.greatest("part", "other")}))


def jaccard_components(docs: DataFrame, width: int = 5, percent: int = 80, block: int = BLOCK) -> DataFrame:
    """docs: doc_id, text.  Returns a row for each document: doc_id, n_shingles,
    component_id (the smallest doc_id that links lead to).

    Two documents link when their sets of `width`-word shingles have a Jaccard
    similarity of `percent` or more.  A null or blank text has no shingles and no
    links; a text of fewer words than `width` is one shingle.

    Only sets that share a signature are compared, and each distinct set once,
    whatever its number of copies.  Sets that signatures connect form a cluster.  Texts that
    share just a passage may meet there too, so counts of 64 bytes a set first cut the clusters
    down to sets that can be similar; only their elements are then compared.  Either is done
    in pairs of blocks of about `block` sets, so no task holds more than two blocks, and what
    leaves a task is a spanning forest of its links.  Texts take their turns at that: each turn
    shuffles about one copy of a text, however many blocks its cluster has.
    """
    texts = docs.select(F.col("doc_id").cast("bigint").alias("doc_id"), F.col("text").cast("string").alias("text"))
    common = docs.sparkSession.sparkContext.broadcast(_common_shingles(texts, width))
    signed = texts.mapInArrow(_signed(width, percent, common), "doc_id bigint, n_shingles bigint, set_id bigint, counts binary, signatures array<bigint>")
    base, met = used_up(signed, "signatures", lambda rows: rows.drop("signatures"), lambda rows: _meetings(rows.select(F.explode("signatures").alias("signature"), "set_id")))
    holders = base.where("set_id is not null").groupBy("set_id").agg(F.min("doc_id").alias("doc_id"), F.min("n_shingles").alias("n_shingles"), F.min("counts").alias("counts"))
    close = _dealt(_clusters(_met(met)).join(holders.drop("doc_id"), "set_id"), 2 * block)
    # Small as they are, the blocks take long to compare, so Spark may not merge their partitions.
    tasks = int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    close = close.repartition(tasks, "cluster", "low", "high")
    clusters = _clusters(stored(close.groupBy("cluster", "low", "high").applyInArrow(_close(percent), "u bigint, v bigint"), "close"))
    sizes = clusters.groupBy("cluster").agg(F.ceil(F.count("*") / block).cast("int").alias("blocks"), F.count("*").alias("n"))
    turns = math.ceil(sizes.agg(F.sum(F.col("n") * F.col("blocks")) / F.sum("n")).first()[0] or 1)
    wanted = clusters.join(sizes, "cluster").join(holders, "set_id").select("doc_id", "set_id", "cluster", "blocks")
    sets = texts.join(wanted, "doc_id")
    compared = lambda turn: lambda rows: _paired(rows, turn, turns).groupBy("cluster", "low", "high").applyInArrow(_verified(width, percent), "u bigint, v bigint")
    links = used_up(sets, "sets", *map(compared, range(turns)))
    linked = connected_components(reduce(DataFrame.union, links)).toDF("set_id", "root")
    placed = base.select("doc_id", "n_shingles", "set_id").join(linked, "set_id", "left").withColumn("root", F.coalesce("root", "set_id"))
    smallest = placed.where("root is not null").groupBy("root").agg(F.min("doc_id").alias("component_id"))
    return placed.join(smallest, "root", "left").select("doc_id", "n_shingles", F.coalesce("component_id", "doc_id").alias("component_id"))


def one_of_each(docs: DataFrame, width: int = 5, percent: int = 80) -> DataFrame:
    """The documents without near duplicates: of each component the one with the smallest
    doc_id.  Documents without a doc_id stay; repeated rows of a document are near
    duplicates of each other, so one stays."""
    keep = jaccard_components(docs, width, percent).where("doc_id = component_id").select("doc_id").distinct()
    first = docs.where("doc_id is not null").join(keep, "doc_id", "left_semi").dropDuplicates(["doc_id"])
    return first.unionByName(docs.where("doc_id is null"))


def linked_documents(spark, folder: str) -> DataFrame:
    """Every document's component among those with 90 % of their 3-word shingles in common."""
    return jaccard_components(table(spark, folder, "documents"), width=3, percent=90)
