"""Quality rules on documents and their hosts.

Rules count what is wrong with a text; a host is judged by the share of its documents
that fail.  Shares of small hosts are drawn towards the corpus by a beta prior fitted to
all hosts, so a few bad documents don't condemn one.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from possum.llm.common import stored, table

SPACES = " \t\n\u000b\f\r"
SYMBOLS = "#*$%&|<>"


def _without(text: Column, characters: str) -> Column:
    return F.length(F.translate(text, characters, ""))


def with_rule_counts(docs: DataFrame, text: str = "text") -> DataFrame:
    """Adds n_words, word_chars, n_symbols, n_dup_lines, n_repeat_words and base_failed.
    A null text counts as empty, and an empty one fails.

    Repeated 5-word windows are found within the row: their hashes, with their places
    in the low bits, are sorted, so that equal ones become neighbours.
    """
    t, names = F.coalesce(F.col(text).cast("string"), F.lit("")), docs.columns
    lines = F.filter(F.split(t, "\n", -1), lambda x: x.rlike(r"[^\x20\x09-\x0D]"))
    step = docs.select("*", lines.alias("_lines"), F.transform(F.regexp_extract_all(t, F.lit(r"[^\x20\x09-\x0D]+"), F.lit(0)), lambda w: F.xxhash64(w)).alias("_h"),
                       _without(t, SPACES).cast("bigint").alias("word_chars"), (F.length(t) - _without(t, SYMBOLS)).cast("bigint").alias("n_symbols"))
    step = step.select(*names, "word_chars", "n_symbols", F.size("_h").cast("bigint").alias("n_words"),
                       (F.size("_lines") - F.size(F.array_distinct("_lines"))).cast("bigint").alias("n_dup_lines"),
                       F.expr("transform(slice(_h, 1, greatest(size(_h) - 4, 0)), (x, i) -> "
                              "xxhash64(x, get(_h, i + 1), get(_h, i + 2), get(_h, i + 3), get(_h, i + 4)))").alias("_g"))
    step = step.withColumn("_bits", F.length(F.bin(F.size("_g").cast("bigint"))))
    packed = F.expr("CASE WHEN size(array_distinct(_g)) < size(_g) THEN "
                    "sort_array(transform(_g, (x, i) -> shiftleft(x, _bits) | i)) ELSE array() END")
    step = step.withColumn("_s", packed)
    places = F.expr("sort_array(filter(transform(_s, (x, i) -> CASE WHEN "
                    "shiftright(x, _bits) = shiftright(get(_s, i - 1), _bits) OR shiftright(x, _bits) = shiftright(get(_s, i + 1), _bits) "
                    "THEN x & (shiftleft(1L, _bits) - 1) ELSE -1L END), x -> x >= 0))")
    step = step.withColumn("_p", places)
    covered = F.expr("aggregate(transform(_p, (x, i) -> least(5L, coalesce(get(_p, i + 1) - x, 5L))), 0L, (a, x) -> a + x)")
    step = step.withColumn("n_repeat_words", covered)
    failed = (F.col("n_words") < 10) | (100 * F.col("n_repeat_words") > 20 * F.col("n_words"))
    return step.select(*names, "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", failed.alias("base_failed"))


def host_verdicts(counted: DataFrame, host: str = "source", limit: float = 0.5) -> DataFrame:
    """For each host: documents, failures, rate (shrunk by the prior) and host_failed.
    A document fails for its host if it fails the base rules, has more symbols than a
    third of its words, or repeats lines more than 5 times.  Rows without a host have no verdict."""
    fails = F.col("base_failed") | (3 * F.col("n_symbols") > F.col("n_words")) | (F.col("n_dup_lines") > 5)
    hosts = counted.where(F.col(host).isNotNull()).groupBy(host).agg(
        F.count("*").alias("documents"), F.sum(fails.cast("int")).alias("failures"))
    share = F.col("failures") / F.col("documents")
    prior = hosts.agg(F.avg(share).alias("mean"), F.coalesce(F.var_pop(share), F.lit(0.0)).alias("spread"))
    # Method of moments: a + b = mean (1 - mean) / variance - 1, within sensible bounds.
    strength = F.least(F.greatest(F.col("mean") * (1 - F.col("mean")) / F.greatest("spread", F.lit(1e-6)) - 1, F.lit(2.0)), F.lit(1000.0))
    prior = prior.select("mean", strength.alias("strength"))  # one row
    rate = (F.col("failures") + F.col("mean") * F.col("strength")) / (F.col("documents") + F.col("strength"))
    return hosts.join(F.broadcast(prior)).select(host, "documents", "failures", rate.alias("rate"), (rate > limit).alias("host_failed"))


def judge(counted: DataFrame, host: str = "source", limit: float = 0.5) -> DataFrame:
    """Adds kept: the document passes the base rules and its host isn't condemned."""
    # Stored, so that Spark knows how few they are: it then sends them to the documents, instead of
    # gathering the documents by host, of which one may hold a third of all.
    bad = stored(host_verdicts(counted, host, limit).where("host_failed").select(F.col(host).alias("_host"), F.lit(True).alias("_bad")), "hosts")
    return counted.join(bad, F.col(host) == F.col("_host"), "left").withColumn(
        "kept", ~F.col("base_failed") & F.col("_bad").isNull()).drop("_host", "_bad")


def judged_documents(spark, folder: str) -> DataFrame:
    """Rule counts and verdict of every document."""
    counted = with_rule_counts(table(spark, folder, "documents").select("doc_id", "source", "text")).drop("text")
    return judge(stored(counted, "rules")).select("doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept")


def kept_documents(docs: DataFrame, host: str = "source") -> DataFrame:
    """The documents that their own rules and their host's verdict keep, with all their columns,
    whatever these are called.  Repeated rows count each; an empty table stays empty.  The texts
    are counted twice, for the hosts and for themselves, as storing them would take more."""
    rows = with_rule_counts(docs.select(F.struct("*").alias("_row"), F.col("text").alias("_text"), F.col(host).alias("_source")), "_text")
    # Spark would copy the rules' nested expressions into the filter again and again; it doesn't
    # move a filter below a row number.
    numbered = rows.drop("_text").withColumn("_number", F.monotonically_increasing_id())
    return judge(numbered, "_source").where("kept and _number >= 0").select("_row.*")
