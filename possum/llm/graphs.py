"""Connected components of a graph given as an edge table."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def _nearest(edges: DataFrame) -> DataFrame:
    """(u, m): the smallest vertex among u and its neighbours."""
    return edges.groupBy("u").agg(F.min("v").alias("m")).select("u", F.least("u", "m").alias("m"))


def connected_components(edges: DataFrame) -> DataFrame:
    """edges: u, v (bigint).  Returns vertex, component (the smallest vertex in reach)
    for every vertex that isn't the smallest of its component.

    Alternates two steps until nothing changes: each vertex links its larger
    neighbours, then its smaller ones, to the smallest of them.  Either keeps the
    components and flattens them towards stars, in a number of rounds that grows
    with the logarithm of the longest path.
    """
    edges = edges.where("u <> v").select(F.greatest("u", "v").alias("u"), F.least("u", "v").alias("v")).distinct().checkpoint()
    state = None
    while True:
        both = edges.union(edges.select("v", "u"))
        edges = both.join(_nearest(both), "u").where("v > u").select(F.col("v").alias("u"), F.col("m").alias("v")).distinct()
        small = edges.join(_nearest(edges), "u")
        edges = small.select("v", "m").union(small.select("u", "m")).toDF("u", "v").where("u <> v").distinct().checkpoint()
        now = edges.agg(F.count("*"), F.sum(F.xxhash64("u", "v").cast("decimal(38,0)"))).first()
        if now == state:
            return edges.select(F.col("u").alias("vertex"), F.col("v").alias("component"))
        state = now
