"""Ordered per-key window work that does not sort a whole key in one task.

A window partitioned by a key sends every row of that key to one task.  When
the order starts with a coarse column (a day), the work splits in two:

* the rows are handled per (key, coarse value), so a key that holds most of
  the data is spread over one task group per day;
* what crosses from one coarse value to the next (a running count, the last
  value) comes from a per-(key, coarse) aggregate, which Spark combines
  map-side and which holds one row per key and day, so its own per-key
  window stays small however many rows the key has.

The results equal the plain window over the whole key in (coarse, fine) order.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def _grouped(df: DataFrame, keys: Sequence[str], coarse: Sequence[str | Column]) -> DataFrame:
    """df with `_grp` = struct(key = struct(key...), coarse values...).

    Struct equality matches NULL fields with NULL fields, so NULL keys form
    their own group, and one struct column gives the window, the aggregate
    and the join back the same partitioning.
    """
    coarse_cols = [F.col(c) if isinstance(c, str) else c for c in coarse]
    key_struct = F.struct(*[F.col(k).alias(f"k{i}") for i, k in enumerate(keys)])
    grp = F.struct(key_struct.alias("key"),
                   *[c.alias(f"c{i}") for i, c in enumerate(coarse_cols)])
    return df.withColumn("_grp", grp)


def _coarse_order(coarse: Sequence[str | Column]) -> list[Column]:
    return [F.col(f"_grp.c{i}") for i in range(len(coarse))]


def number_rows(df: DataFrame, keys: Sequence[str], coarse: Sequence[str | Column],
                fine: Sequence[str | Column], name: str = "row_number") -> DataFrame:
    """Add `name` = 1, 2, ... per key in (coarse, fine) order.

    Rows are numbered inside each (key, coarse) group; every group then adds
    the number of the key's rows in earlier coarse groups.  `fine` must order
    rows uniquely within a group for the numbers to be deterministic.
    """
    inner = Window.partitionBy("_grp").orderBy(*fine)
    staged = _grouped(df, keys, coarse).withColumn("_inner", F.row_number().over(inner))
    # The group sizes come from the numbered rows themselves, which are
    # already partitioned by group: no second scan, no second shuffle.
    groups = staged.groupBy("_grp").agg(F.max("_inner").alias("_n"))
    earlier = (Window.partitionBy("_grp.key").orderBy(*_coarse_order(coarse))
               .rowsBetween(Window.unboundedPreceding, -1))
    groups = groups.select("_grp", F.coalesce(F.sum("_n").over(earlier), F.lit(0)).alias("_before"))
    out = staged.join(groups, "_grp", "left")
    return (out.withColumn(name, (F.col("_before") + F.col("_inner")).cast("int"))
               .drop("_before", "_inner", "_grp"))


def previous_value(df: DataFrame, keys: Sequence[str], coarse: Sequence[str | Column],
                   fine: Sequence[str], value: str, name: str) -> DataFrame:
    """Add `name` = `value` of the key's previous row in (coarse, fine) order
    (NULL for the key's first row), like lag over the whole key.

    Inside a (key, coarse) group it is a plain lag; the first row of a group
    takes the last value of the key's previous non-empty group, found with
    max_by over the fine order per group.  `fine` must order rows uniquely.
    """
    fine = list(fine)
    inner = Window.partitionBy("_grp").orderBy(*fine)
    staged = (_grouped(df, keys, coarse)
              .withColumn(name, F.lag(value).over(inner))
              .withColumn("_first", F.row_number().over(inner) == 1))
    last = staged.groupBy("_grp").agg(F.max_by(F.col(value), F.struct(*fine)).alias("_last"))
    per_key = Window.partitionBy("_grp.key").orderBy(*_coarse_order(coarse))
    carry = last.select("_grp", F.lag("_last").over(per_key).alias("_carry"))
    out = staged.join(carry, "_grp", "left")
    return (out.withColumn(name, F.when(F.col("_first"), F.col("_carry")).otherwise(F.col(name)))
               .drop("_first", "_carry", "_grp"))
