"""Text quality from document statistics: random Fourier features stand in for a Gaussian
kernel, ridge regression is solved from normal equations summed over the partitions, and
isotonic regression turns its values into probabilities.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from possum.llm.common import held_out, stored, table
from possum.llm.text_arrays import NON_SPACE, chunks, find_words

FEATURES, RIDGE, BINS = 160, 1e-3, 1000
SYMBOLS = [b"#*$%&<>", b"|", b"!?", b".,;:", b"0123456789", bytes(range(65, 91)), b"\n", bytes(range(128, 256))]


def statistics(texts: list[bytes]) -> np.ndarray:
    """A row of statistics for each text, in comparable ranges; zeros for an empty one."""
    words = find_words(texts, NON_SPACE)
    raw = np.frombuffer(b" ".join([b"", *texts, b""]), np.uint8)
    size = np.fromiter(map(len, texts), np.int64, len(texts))
    ends = np.cumsum(size + 1)
    per_byte = []
    for group in SYMBOLS:
        mark = np.zeros(256, np.int64)
        mark[list(group)] = 1
        total = np.concatenate([[0], np.cumsum(mark[raw])])
        per_byte.append((total[ends] - total[ends - size]) / np.maximum(size, 1))
    n = np.diff(words.offsets)
    hashes, owner = words.hashes(), np.repeat(np.arange(len(texts)), n)
    count = lambda who: np.bincount(who, minlength=len(texts)) / np.maximum(n, 1)
    order = np.lexsort((hashes, owner))
    same = lambda x, who: (x[1:] == x[:-1]) & (who[1:] == who[:-1])
    repeated = owner[order][1:][same(hashes[order], owner[order])]
    doubled = owner[1:][same(hashes, owner)]
    triples = hashes[:-2] * np.uint64(3) + hashes[1:-1] * np.uint64(5) + hashes[2:] * np.uint64(7) if len(hashes) > 2 else hashes[:0]
    place = np.lexsort((triples, owner[:len(triples)]))
    phrases = owner[place][1:][same(triples[place], owner[place])]
    length = np.bincount(owner, weights=words.ends - words.starts, minlength=len(texts)) / np.maximum(n, 1)
    return np.stack([*(np.sqrt(x) for x in per_byte), np.log1p(n) / 4, np.log1p(length), count(repeated), count(doubled), count(phrases)], axis=1)


@dataclass
class Kernel:
    """x -> cos((x - mean) / scale @ directions + phases), whose inner products
    approximate a Gaussian kernel."""

    mean: np.ndarray
    scale: np.ndarray

    def __call__(self, x: np.ndarray) -> np.ndarray:
        rng = np.random.default_rng(11)
        directions = rng.normal(0, 1 / np.sqrt(len(self.mean)), (len(self.mean), FEATURES))
        z = np.cos(np.clip((x - self.mean) / self.scale, -6, 6) @ directions + rng.uniform(0, 2 * np.pi, FEATURES))
        return np.concatenate([z * np.sqrt(2 / FEATURES), np.ones((len(x), 1))], axis=1)


def _matrix(column: pa.Array) -> np.ndarray:
    return column.flatten().to_numpy(zero_copy_only=False).reshape(len(column), -1)


def _normal_equations(kernel: Kernel):
    """Rows i, j, value: this partition's part of Z'Z, with Z'y as its last column."""
    def run(batches):
        total = np.zeros((FEATURES + 1, FEATURES + 2))
        for batch in batches:
            if batch.num_rows:
                z = kernel(_matrix(batch.column(0)))
                total += z.T @ np.column_stack([z, batch.column(1).to_numpy(zero_copy_only=False)])
        if total.any():
            i, j = np.indices(total.shape)
            yield pa.record_batch({"i": pa.array(i.ravel(), pa.int32()), "j": pa.array(j.ravel(), pa.int32()), "value": pa.array(total.ravel())})
    return run


def isotonic(values: np.ndarray, weights: np.ndarray) -> np.ndarray:
    """The closest non-decreasing sequence: neighbours in the wrong order are pooled."""
    pools: list[list[float]] = []
    for v, w in zip(values, weights):
        pools.append([v, w, 1])
        while len(pools) > 1 and pools[-2][0] >= pools[-1][0]:
            v2, w2, n2 = pools.pop()
            v1, w1, n1 = pools.pop()
            pools.append([(v1 * w1 + v2 * w2) / (w1 + w2), w1 + w2, n1 + n2])
    return np.repeat([p[0] for p in pools], [int(p[2]) for p in pools])


def document_statistics(docs: DataFrame) -> DataFrame:
    """doc_id, stats (array of double) of every row of docs."""
    def run(batches):
        for batch in batches:
            keys = batch.column(0)
            for first, texts in chunks(batch.column(1).to_pylist()):
                yield pa.record_batch({"doc_id": keys.slice(first, len(texts)), "stats": pa.array(list(statistics(texts)), pa.list_(pa.float64()))})

    return docs.select(F.col("doc_id").cast("bigint"), F.col("text").cast("string")).mapInArrow(run, "doc_id bigint, stats array<double>")


def _apply(kernel: Kernel, weights: np.ndarray, knots: np.ndarray, levels: np.ndarray):
    def run(batches):
        for batch in batches:
            value = kernel(_matrix(batch.column(1))) @ weights if batch.num_rows else np.zeros(0)
            yield pa.record_batch({"doc_id": batch.column(0), "raw": pa.array(value), "score": pa.array(np.clip(np.interp(value, knots, levels), 0, 1))})
    return run


def quality_scores(stats: DataFrame, labels: DataFrame) -> DataFrame:
    """stats: doc_id, stats.  labels: doc_id, label (0 or 1).  Returns doc_id and score, the
    probability of label 1, for every row of stats.  Of contradicting labels the largest
    counts; without any label every score is 0.5.  Fits on all labelled rows."""
    labels = labels.where("label is not null").groupBy("doc_id").agg(F.max("label").cast("double").alias("label"))
    known = stored(stats.join(labels, "doc_id").select("stats", "label"), "labelled")
    width = len(SYMBOLS) + 5
    summary = known.select(*[f(F.col("stats")[i]) for f in (F.avg, F.stddev_pop) for i in range(width)]).first()
    if summary[0] is None:
        return stats.select("doc_id", F.lit(0.5).alias("score"))
    kernel = Kernel(np.array(summary[:width]), np.maximum(np.array(summary[width:]), 1e-3))
    total = np.zeros((FEATURES + 1, FEATURES + 2))
    for i, j, value in known.mapInArrow(_normal_equations(kernel), "i int, j int, value double").groupBy("i", "j").agg(F.sum("value")).collect():
        total[i, j] = value
    weights = np.linalg.solve(total[:, :-1] + RIDGE * total[-1, -2] / FEATURES * np.eye(FEATURES + 1), total[:, -1])
    fitted = known.withColumnRenamed("label", "doc_id").select("doc_id", "stats").mapInArrow(
        _apply(kernel, weights, np.zeros(1), np.zeros(1)), "doc_id double, raw double, score double")
    bins = sorted(tuple(r) for r in fitted.groupBy(F.round(F.least(F.greatest("raw", F.lit(-1.0)), F.lit(2.0)) * (BINS / 3)).alias("bin"))
                  .agg(F.avg("raw"), F.avg("doc_id"), F.count("*")).collect())
    knots, shares, counts = (np.array([b[k] for b in bins], float) for k in (1, 2, 3))
    return stats.mapInArrow(_apply(kernel, weights, knots, isotonic(shares, counts)), "doc_id bigint, raw double, score double").select("doc_id", "score")


def score_documents(spark, folder: str) -> DataFrame:
    """Quality of every document, learned from the labels outside the held-out fifth."""
    return scored(table(spark, folder, "documents"), table(spark, folder, "labels"))


def scored(docs: DataFrame, labels: DataFrame, least: float = 0.3) -> DataFrame:
    known = labels.select("doc_id", F.col("quality").alias("label")).where(~held_out(F.col("doc_id"), 5, 0))
    scores = quality_scores(stored(document_statistics(docs), "statistics"), known)
    return scores.select("doc_id", held_out(F.col("doc_id"), 5, 0).alias("held_out"), "score", (F.col("score") >= least).cast("int").alias("predicted"))


def good_documents(docs: DataFrame, labels: DataFrame, least: float = 0.3) -> DataFrame:
    """The documents whose quality score is at least `least`, and those without a doc_id."""
    poor = scored(docs, labels, least).groupBy("doc_id").agg(F.max("predicted").alias("p")).where("p = 0").select("doc_id")
    return docs.join(poor, "doc_id", "left_anti").select(docs.columns)
