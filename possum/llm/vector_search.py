"""Nearest neighbours by multiprobe p-stable hashing.

Unit vectors are projected on random Gaussian directions, whose values are cut into
slots; the slots of a table's directions name a bucket.  A query visits the buckets in
the order of the probability that a near vector lies there, until these add up to the
wanted success, and compares exactly with all vectors it meets.  The tables' candidates
are merged.  A query that met fewer vectors than wanted visits all.
"""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from possum.llm.common import stored, table

CUTS = np.array([-0.6745, 0.0, 0.6745])  # quartiles of a standard normal value
TABLES, SUCCESS, NEAR = 2, 0.85, 0.35  # success in each table, for neighbours of this cosine
BLOCK = 20_000  # vectors, or queries, that meet in one task at most on average


def _phi(x: np.ndarray) -> np.ndarray:
    return 0.5 * (1 + np.vectorize(math.erf, otypes=[float])(x / math.sqrt(2)))


def _projected(vectors: np.ndarray, which: int, directions: int) -> np.ndarray:
    draw = np.random.default_rng(100 + which).normal(size=(vectors.shape[1], directions))
    return vectors / np.linalg.norm(vectors, axis=1, keepdims=True) @ draw


def buckets(vectors: np.ndarray, which: int, directions: int) -> np.ndarray:
    slots = np.searchsorted(CUTS, _projected(vectors, which, directions))
    return slots @ (len(CUTS) + 1) ** np.arange(directions)


def probes(queries: np.ndarray, which: int, directions: int, success: float = SUCCESS) -> list[np.ndarray]:
    """The buckets each query visits, likeliest first.  Given a query's projection p, that of
    a vector at cosine c is normal with mean c p and variance 1 - c c."""
    p = _projected(queries, which, directions)
    below = _phi((CUTS - NEAR * p[..., None]) / math.sqrt(1 - NEAR ** 2))
    slot = np.diff(np.concatenate([np.zeros_like(below[..., :1]), below, np.ones_like(below[..., :1])], axis=2), axis=2)
    chance = np.ones((len(queries), 1))
    for d in range(directions):
        chance = (slot[:, d, :, None] * chance[:, None, :]).reshape(len(queries), -1)
    order = np.argsort(-chance, axis=1, kind="stable")
    reached = np.cumsum(np.take_along_axis(chance, order, axis=1), axis=1)
    return [o[:np.searchsorted(r, success) + 1] for o, r in zip(order, reached)]


def _matrix(column) -> np.ndarray:
    column = column.combine_chunks() if isinstance(column, pa.ChunkedArray) else column
    return column.flatten().to_numpy(zero_copy_only=False).astype(float).reshape(len(column), -1)


def _nearest(k: int):
    """The k nearest vectors of each query in a bucket; ties go to the smaller id."""
    def run(key, left: pa.Table, right: pa.Table) -> pa.Table:
        out = []
        if left.num_rows and right.num_rows:
            ids, vectors = left["vec_id"].to_numpy(), _matrix(left["embedding"])
            norms = np.linalg.norm(vectors, axis=1)
            for at in range(0, right.num_rows, 256):
                part = right.slice(at, 256)
                own, queries = part["vec_id"].to_numpy(), _matrix(part["embedding"])
                lengths = np.linalg.norm(queries, axis=1)
                rough = (queries @ vectors.T) / lengths[:, None] / norms
                rough[own[:, None] == ids] = -np.inf
                least = -np.partition(-rough, min(k, len(ids)) - 1, axis=1)[:, min(k, len(ids)) - 1]
                for i, floor in enumerate(least):
                    near = np.flatnonzero((rough[i] >= floor - 1e-9) & (rough[i] > -np.inf))
                    # Summed alike for every pair, so that equal vectors tie.
                    score = (vectors[near] * queries[i]).sum(axis=1) / (norms[near] * lengths[i])
                    out += [(own[i], ids[near[j]], score[j]) for j in np.lexsort((ids[near], -score))[:k]]
        q, v, s = zip(*out) if out else ((), (), ())
        return pa.table({"query_id": pa.array(q, pa.int64()), "vec_id": pa.array(v, pa.int64()), "score": pa.array(s, pa.float64())})
    return run


def nearest_vectors(vectors: DataFrame, queries: DataFrame, k: int = 5) -> DataFrame:
    """vectors, queries: vec_id, embedding.  Returns query_id, rank (from 1), vec_id, score: the
    k vectors found with the largest cosine, other than the query's own id.

    Rows with a null id, or a vector that is null, empty, zero, of another length than most
    or with a null or non-finite component take no part.  Of equal vectors, those with the
    k + 1 smallest ids are indexed: the others can't be among anyone's nearest k.
    """
    usable = ("vec_id is not null and size(embedding) > 0 and forall(embedding, x -> x is not null and not isnan(x) and abs(x) < double('infinity'))"
              " and exists(embedding, x -> x <> 0)")
    clean = lambda df: df.select(F.col("vec_id").cast("bigint"), F.col("embedding").cast("array<double>")).where(usable).distinct()
    rows = clean(vectors).withColumn("copy", F.row_number().over(Window.partitionBy("embedding").orderBy("vec_id"))).where(F.col("copy") <= k + 1).drop("copy")
    rows, asked = stored(rows, "vectors"), clean(queries)
    sizes = rows.groupBy(F.size("embedding").alias("d")).count().orderBy(F.desc("count"), "d").limit(1).collect()
    if not sizes:
        return vectors.sparkSession.createDataFrame([], "query_id bigint, rank int, vec_id bigint, score double")
    width, total = sizes[0]
    directions = min(5, max(1, round(math.log(max(total / 5000, 1), len(CUTS) + 1))))
    blocks = total // (BLOCK * 4 ** directions) + 1

    def placed(probe: bool):
        def run(batches):
            for batch in batches:
                if not batch.num_rows:
                    continue
                x = _matrix(batch.column(1))
                for which in range(TABLES):
                    found = probes(x, which, directions) if probe else buckets(x, which, directions)[:, None]
                    row = pa.array(np.repeat(np.arange(len(x)), [len(f) for f in found]))
                    yield pa.record_batch({"place": pa.array(np.concatenate(found) * TABLES + which, pa.int64()),
                                           "vec_id": batch.column(0).take(row), "embedding": batch.column(1).take(row)})
        return run

    schema, fits = "place bigint, vec_id bigint, embedding array<double>", F.size("embedding") == width
    rows, asked = rows.where(fits), asked.where(fits)

    def best(held: DataFrame, queries: DataFrame, blocks: int) -> DataFrame:
        """The k nearest of the vectors that share a place with a query, which meets them block by block."""
        held = held.withColumn("block", F.pmod(F.xxhash64("vec_id"), F.lit(blocks)))
        queries = queries.withColumn("block", F.explode(F.sequence(F.lit(0).cast("bigint"), F.lit(blocks - 1).cast("bigint"))))
        found = held.groupBy("place", "block").cogroup(queries.groupBy("place", "block")).applyInArrow(_nearest(k), "query_id bigint, vec_id bigint, score double")
        order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
        return found.distinct().withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")

    found = stored(best(rows.mapInArrow(placed(False), schema), asked.mapInArrow(placed(True), schema), blocks), "nearest")
    short = asked.join(found.where(F.col("rank") == k).select(F.col("query_id").alias("vec_id")), "vec_id", "left_anti")
    if short.isEmpty():
        return found
    everywhere = lambda df: df.select(F.lit(0).cast("bigint").alias("place"), "vec_id", "embedding")
    return found.join(short.select(F.col("vec_id").alias("query_id")), "query_id", "left_anti").union(
        best(everywhere(rows), everywhere(short), total // BLOCK + 1))


def nearest_embeddings(spark, folder: str) -> DataFrame:
    """The 5 nearest embeddings of every fiftieth one."""
    vectors = table(spark, folder, "embeddings")
    return nearest_vectors(vectors, vectors.where("vec_id % 50 = 0"))
