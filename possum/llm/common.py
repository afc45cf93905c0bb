"""Helpers shared by the corpus operators: shared storage, folds, labelled samples."""

from __future__ import annotations

import tempfile
import uuid
from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F


def table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def checkpoint_root(spark: SparkSession) -> str:
    """The folder all executors share.  Only a local session may go without one;
    it then gets a temporary folder of its own."""
    root = spark.sparkContext.getCheckpointDir() or spark.conf.get("spark.checkpoint.dir", None)
    if root:
        return root.rstrip("/")
    if not spark.sparkContext.master.startswith("local["):
        raise RuntimeError("set spark.checkpoint.dir to a folder that all executors share")
    spark.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="possum-"))
    return checkpoint_root(spark)


# Lets Spark delete the shuffle files of a query when it ends.
FREE_SHUFFLES = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def stored(df: DataFrame, name: str) -> DataFrame:
    """`df` written once to the shared folder and read back: later steps neither
    recompute it nor depend on the executors that made it, and its shuffle files are gone."""
    spark = df.sparkSession
    path = f"{checkpoint_root(spark)}/{name}-{uuid.uuid4().hex}"
    before = spark.conf.get(FREE_SHUFFLES, "false")
    spark.conf.set(FREE_SHUFFLES, "true")
    try:
        df.write.parquet(path)
    finally:
        spark.conf.set(FREE_SHUFFLES, before)
    return spark.read.schema(df.schema).parquet(path)


def used_up(df: DataFrame, name: str, *steps: Callable[[DataFrame], DataFrame]) -> list[DataFrame]:
    """`df` written once, and what each step makes of it, written too.  The first table, which may
    be far larger than the results, is then emptied."""
    rows = stored(df, name)
    results = [stored(step(rows), f"{name}-{i}") for i, step in enumerate(steps)]
    folder = rows.inputFiles()[0].rsplit("/", 1)[0]
    df.sparkSession.createDataFrame([], rows.schema).write.mode("overwrite").parquet(folder)
    return results


def held_out(key: Column, folds: int, fold: int) -> Column:
    """Whether a document belongs to the fold kept from training; false without a key."""
    return F.coalesce(F.crc32(key.cast("string").cast("binary")) % folds == fold, F.lit(False))


def labelled_texts(docs: DataFrame, labels: DataFrame, per_label: int) -> list[tuple[str, object]]:
    """(text, label) of at most `per_label` documents of each label value.

    labels: doc_id, label.  The sample is drawn by a hash of doc_id from all labelled
    documents, so it doesn't depend on the layout of the table.  Of contradicting
    labels the largest counts, of repeated documents one text.
    """
    chosen = labels.where("doc_id is not null and label is not null").groupBy("doc_id").agg(F.max("label").alias("label"))
    order = [F.xxhash64("doc_id"), F.col("doc_id")]
    # The smallest hashes are wanted, so each label's larger ones needn't be sorted: about twice
    # the sample stays.  The counts have a row for each label, as the model will.
    counts = chosen.groupBy("label").agg(F.count("*").alias("n"))
    place = F.xxhash64("doc_id") / F.lit(2.0 ** 64) + 0.5
    few = chosen.join(F.broadcast(counts), "label").where(place * F.col("n") <= 2 * per_label + 100).drop("n")
    number = F.row_number().over(Window.partitionBy("label").orderBy(*order))
    keys = few.withColumn("number", number).where(F.col("number") <= per_label).drop("number")
    rows = (docs.where(F.length("text") > 0).join(F.broadcast(keys), "doc_id")
            .groupBy("doc_id", "label").agg(F.min("text").alias("text")).orderBy(*order).select("text", "label"))
    return [tuple(r) for r in rows.collect()]
