"""Mixing sources to target weights by a Pfair schedule.

Documents of a source form blocks.  With a weight of q parts in a cycle of Q slots, block
k may run from slot floor(k Q / q) on and must by ceil((k + 1) Q / q).  Each slot takes, of
the blocks that may run, the one with the earliest deadline, so at any slot a source is
less than one block off its weight.  The schedule repeats each cycle, so one cycle is
planned and joined to the blocks by their number in it.  Where a source ends, its slots
stay empty, and the others go on at their weights.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from possum.llm.common import table

CYCLE = 1000
ROWS = 20_000  # about as many documents are numbered together


def parts_by_size(counts: DataFrame, power: float = 0.5, cycle: int = CYCLE) -> DataFrame:
    """lane, parts: weights in proportion to a power of the sources' sizes, 1 part at least."""
    total = counts.agg(F.sum(F.pow("n", F.lit(power))).alias("total"))
    return counts.join(F.broadcast(total)).select("lane", F.greatest(F.round(F.pow("n", F.lit(power)) / F.col("total") * cycle), F.lit(1.0)).cast("int").alias("parts"))


def cycle_plan(parts: DataFrame) -> DataFrame:
    """parts: lane, parts.  Returns lane, turn (from 0 in the cycle), slot, parts, cycle."""
    one = parts.agg(F.sort_array(F.collect_list(F.struct("lane", "parts"))).alias("lanes"), F.sum("parts").cast("int").alias("cycle"))
    # The state holds the blocks that each source has had, and the sources by slot.
    planned = F.expr("""
        aggregate(sequence(0, cycle - 1),
          named_struct('had', transform(lanes, x -> 0), 'plan', cast(array() as array<struct<lane: int, turn: int>>)),
          (s, t) -> transform(array(array_min(filter(
              transform(lanes, (x, i) -> named_struct(
                'due', ceil((get(s.had, i) + 1) * cast(cycle as bigint) / x.parts),
                'lane', i, 'turn', get(s.had, i), 'free', floor(get(s.had, i) * cast(cycle as bigint) / x.parts))),
              x -> x.free <= t))), next -> named_struct(
            'had', transform(s.had, (n, i) -> n + if(i = next.lane, 1, 0)),
            'plan', array_append(s.plan, named_struct('lane', next.lane, 'turn', next.turn))))[0]).plan""")
    return (one.select("lanes", "cycle", F.posexplode(planned).alias("slot", "p"))
            .select(F.expr("lanes[p.lane].lane").alias("lane"), F.expr("p.turn").alias("turn"), "slot", F.expr("lanes[p.lane].parts").alias("parts"), "cycle"))


def mixed(docs: DataFrame, source: str = "source", key: str = "doc_id", block: int = 16, parts: DataFrame | None = None) -> DataFrame:
    """docs with the columns _block (its number in the source), _slot, _release, _deadline and
    _place (the document's number in its source).  Every row stays.  A null source is a
    source of its own.

    parts: lane, parts, where lane is the source with an `=` before it, or `null`; by default
    the square roots of the sources' sizes.  The plan of a cycle is broadcast: it has as many
    rows as parts in all, which the weights set and the documents don't.
    """
    lane = F.coalesce(F.concat(F.lit("="), F.col(source)), F.lit("null"))
    rows = docs.withColumns({"_lane": lane, "_draw": F.xxhash64(key)})
    counts = rows.groupBy("_lane").agg(F.count("*").alias("n")).withColumnRenamed("_lane", "lane")
    total = counts.agg(F.sum("n")).first()[0] or 0
    rows = rows.withColumn("_bucket", F.pmod(F.col("_draw"), F.lit(total // ROWS + 1)))
    before = (rows.groupBy("_lane", "_bucket").agg(F.count("*").alias("_n"))
              .withColumn("_before", F.sum("_n").over(Window.partitionBy("_lane").orderBy("_bucket")) - F.col("_n")).drop("_n"))
    number = F.row_number().over(Window.partitionBy("_lane", "_bucket").orderBy("_draw", key)) - 1
    rows = rows.withColumn("_number", number).join(before, ["_lane", "_bucket"]).withColumn("_place", F.col("_before") + F.col("_number"))
    plan = cycle_plan(parts if parts is not None else parts_by_size(counts))
    weights = plan.select(F.col("lane").alias("_lane"), F.col("parts").alias("_parts"), F.col("cycle").alias("_cycle")).distinct()
    slots = plan.select(F.col("lane").alias("_lane"), F.col("turn").alias("_turn"), F.col("slot").alias("_at"))
    rows = rows.withColumn("_block", F.floor(F.col("_place") / block)).join(F.broadcast(weights), "_lane")
    rows = rows.withColumn("_turn", F.expr("cast(_block % _parts as int)")).join(F.broadcast(slots), ["_lane", "_turn"])
    return rows.select(*[F.col(f"`{c}`") for c in docs.columns], "_block", F.expr("(_block div _parts) * _cycle + _at").alias("_slot"),
                       F.expr("floor(_block * _cycle / _parts)").alias("_release"), F.expr("ceil((_block + 1) * _cycle / _parts)").alias("_deadline"), "_place")


def mixing_schedule(spark, folder: str) -> DataFrame:
    """Where every document comes in a mix of the sources by the square roots of their sizes."""
    return mixed(table(spark, folder, "documents").select("doc_id", "source")).select(
        "doc_id", "source", F.col("_block").alias("block"), F.col("_slot").alias("slot"),
        F.col("_release").alias("release"), F.col("_deadline").alias("deadline"), F.col("_place").alias("place"))


def in_mixed_order(docs: DataFrame) -> DataFrame:
    """All documents, in files that hold them in the order of the mix.  A reader may take the files in any
    order; `mixed` gives the same documents the same slots again."""
    return mixed(docs).repartitionByRange("_slot", "_place").sortWithinPartitions("_slot", "_place").select(*[F.col(f"`{c}`") for c in docs.columns])
