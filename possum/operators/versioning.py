"""Versioning of change rows.

`latest` picks the current image of every key with one grouped aggregate
(`max` of a struct whose leading fields are the version order).  Spark
aggregates partially on the map side, so a key with many versions, or a group
of replayed copies, is collapsed before the shuffle instead of being sorted
whole inside one task.  `scd2` keeps every version with its validity range,
for the tables that need history.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from possum.sources.changelog import VERSION_ORDER

# Open end of a validity range (the largest value the warehouse writes).
OPEN_END = "9999-09-09 09:09:08.999999"
UNKNOWN_VALID_FROM = "1900-01-01 00:00:00"


def latest(df: DataFrame, keys: Sequence[str], order: Sequence[str] = VERSION_ORDER,
           extra: Sequence[Column] = ()) -> DataFrame:
    """Current image per key: the row with the greatest version order.

    Rows that tie on the whole order are exact replays, so any of them is the
    same image.  `extra` aggregates (over all versions of the key) are added
    as further columns.
    """
    keys = list(keys)
    payload = [c for c in df.columns if c not in keys and c not in order]
    image = F.max(F.struct(*[F.col(c) for c in order], *[F.col(c) for c in payload]))
    out = df.groupBy(*keys).agg(image.alias("_image"), *extra)
    extra_names = [c for c in out.columns if c not in keys and c != "_image"]
    return out.select(*keys, "_image.*", *extra_names)


def version_count(seq: str = "sequence_number", ver: str = "src_version") -> Column:
    """Distinct versions of a key; replayed copies share sequence and version."""
    return F.count_distinct(F.col(seq), F.col(ver))


def valid_from(commit_ms: str = "last_commit_timestamp", ver: str = "src_version") -> Column:
    """Start of a version: commit time in ms plus the source version in microseconds."""
    micros = F.col(commit_ms) * F.lit(1000) + F.col(ver)
    return F.timestamp_micros(micros).cast("timestamp_ntz")


def scd2(df: DataFrame, keys: Sequence[str], order: Sequence[str] = VERSION_ORDER,
         ties: str = "row_number") -> DataFrame:
    """Every version of every key with its validity range and flags.

    Adds version_number (1, 2, ...), valid_from, valid_to (next start minus one
    microsecond, or the open end), is_current and is_deleted.  With
    ties='rank', rows that tie on the order share a rank the way most loaders
    of the source warehouse number them, so a replayed row is current twice.
    Input rows are expected to be de-duplicated unless ties='rank'.
    """
    w = Window.partitionBy(*keys).orderBy(*[F.col(c).asc() for c in order])
    if ties == "rank":
        number = F.rank().over(w)
    elif ties == "row_number":
        number = F.row_number().over(w)
    else:
        raise ValueError("ties must be 'row_number' or 'rank'")
    out = df.withColumn("version_number", number.cast("int")).withColumn("valid_from", valid_from())
    if ties == "rank":
        starts = (out.groupBy(*keys, "version_number")
                  .agg(F.min("valid_from").alias("_start")))
        wn = Window.partitionBy(*keys).orderBy("version_number")
        starts = starts.withColumn("_next", F.lead("_start").over(wn)).drop("_start")
        out = out.join(starts, [*keys, "version_number"], "left")
        top = F.max("version_number").over(Window.partitionBy(*keys))
        out = out.withColumn("_top", top)
        is_current = F.col("version_number") == F.col("_top")
    else:
        out = out.withColumn("_next", F.lead("valid_from").over(w))
        is_current = F.col("_next").isNull()
    end = F.coalesce(F.col("_next") - F.expr("INTERVAL 1 MICROSECOND"),
                     F.lit(OPEN_END).cast("timestamp_ntz"))
    out = (out.withColumn("valid_to", end)
              .withColumn("is_current", is_current)
              .withColumn("is_deleted", F.col("last_change_type") == F.lit("d")
                          if "last_change_type" in df.columns else F.lit(False)))
    return out.drop("_next", "_top")


def dedupe(df: DataFrame, keys: Sequence[str] = ("id", "sequence_number", "src_version")) -> DataFrame:
    """One copy of each replayed change row (copies agree on id, sequence and version)."""
    return df.dropDuplicates(list(keys))
