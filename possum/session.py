"""Session settings the jobs rely on.

All POS timestamps are UTC instants and local wall-clock values are derived
with explicit zones, so the session time zone must be UTC for date and hour
extraction to mean the same thing on every cluster.
"""

from __future__ import annotations

from pyspark.sql import SparkSession

_DEFAULTS = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.ui.enabled": "false",
}


def settings_for_input(input_bytes: int, input_bytes_per_partition: int = 1 << 30) -> dict[str, str]:
    """Shuffle and scan sizing for a run over `input_bytes` of change logs.

    Shuffles start with one partition per `input_bytes_per_partition` of
    input (at least 200): what a job shuffles is
    the pruned, partially aggregated part of its input, well under the input
    itself.  Adaptive execution then coalesces partitions towards 128 MB by
    size rather than by parallelism and splits skewed join partitions; scans
    split files at 256 MB.  100 TB gives 100,000 shuffle partitions.
    """
    partitions = max(200, -(-int(input_bytes) // input_bytes_per_partition))
    return {
        "spark.sql.shuffle.partitions": str(partitions),
        "spark.sql.adaptive.coalescePartitions.parallelismFirst": "false",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": str(128 << 20),
        "spark.sql.files.maxPartitionBytes": str(256 << 20),
    }


def build_session(master: str | None = None, app_name: str = "possum",
                  extra: dict[str, str] | None = None) -> SparkSession:
    """Create or reuse a session with the settings the jobs expect."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for key, value in {**_DEFAULTS, **(extra or {})}.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def ensure_utc(spark: SparkSession) -> SparkSession:
    """Pin the session time zone to UTC; the data's instants are UTC."""
    if spark.conf.get("spark.sql.session.timeZone") != "UTC":
        spark.conf.set("spark.sql.session.timeZone", "UTC")
    return spark


def checkpoint_dir(spark: SparkSession) -> str | None:
    """The shared folder the cluster names for checkpoints, if any."""
    value = spark.sparkContext.getCheckpointDir()
    if value:
        return value
    try:
        return spark.conf.get("spark.checkpoint.dir")
    except Exception:
        return None
