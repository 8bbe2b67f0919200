"""Mixing sources to target weights with a low-discrepancy schedule of equal-token blocks.

Slot ``n`` of the mix takes the fractional part of ``n`` times the golden
ratio as a point between 0 and 1 and goes to the source whose stretch of the
cumulative target weights holds it, so every part of the mix has the sources in
nearly their target shares. The slots of a source are numbered in order, and
slot ``k`` takes the source's block ``k`` modulo its number of blocks: equal
stretches of its documents in shuffled order. Each source has its own block
size, such that its slots add up to its target; small sources get more slots
than their share, with smaller blocks.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from postsift.session import checkpointed
from postsift.sources.tables import read_table

#: Slots in the mix, or more if there are very many sources.
SLOTS = 1 << 17
#: A source gets about this many slots at least, so that it meets its target however small its share is.
LEAST_SLOTS = 1024
GOLDEN_RATIO = 0.6180339887498949
#: Rows that share one running total are dealt into stretches of this order, so that no source is summed in one task.
STRETCHES = 1024
MOST_REPEATS = 3


def source_targets(sizes: DataFrame, weights: tuple[float, ...]) -> DataFrame:
    """``source, source_size, target``: all words shared by weight, up to three times a source's size.

    ``sizes`` has a row per source. Weights repeat over the sources in order,
    null last. What a source cannot take is shared anew by weight among the
    rest: with sources sorted by size over weight, those at the limit come first.
    """
    place = F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last())) - 1
    weight = F.element_at(F.array(*map(F.lit, weights)), (place % len(weights) + 1).cast("int"))
    ratio = Window.orderBy(F.col("source_size") / F.col("weight"), F.col("source").asc_nulls_last())
    before = ratio.rowsBetween(Window.unboundedPreceding, -1)
    everything = Window.partitionBy()
    limit = MOST_REPEATS * F.col("source_size")
    rest = F.sum("source_size").over(everything) - F.coalesce(F.sum(limit).over(before), F.lit(0))
    heavy = F.sum("weight").over(everything) - F.coalesce(F.sum("weight").over(before), F.lit(0.0))
    level = F.when(rest / heavy * F.col("weight") < limit, rest / heavy)
    shared = sizes.withColumn("weight", weight.cast("double")).withColumn("level", level)
    return shared.select(
        "source",
        "source_size",
        F.least(limit, F.coalesce(F.max("level").over(everything) * F.col("weight"), limit)).cast("double").alias("target"),
    )


def _running(rows: DataFrame, group: str, stretch: Column, order: list[str], value: Column) -> DataFrame:
    """``rows`` with ``before``, the sum of ``value`` over the group's earlier rows by stretch and ``order``."""
    rows = rows.withColumn("stretch", stretch).withColumn("value", value.cast("bigint"))
    earlier = Window.partitionBy("group").orderBy("stretch").rowsBetween(Window.unboundedPreceding, -1)
    totals = (
        rows.groupBy(F.col(group).alias("group"), "stretch")
        .agg(F.sum("value").alias("total"))
        .select("group", "stretch", F.coalesce(F.sum("total").over(earlier), F.lit(0)).alias("offset"))
    )
    inside = Window.partitionBy(group, "stretch").orderBy(*order).rowsBetween(Window.unboundedPreceding, -1)
    counted = rows.withColumn("inside", F.coalesce(F.sum("value").over(inside), F.lit(0)))
    return (
        counted.join(totals.withColumnRenamed("stretch", "part"), (F.col(group) == F.col("group")) & (F.col("stretch") == F.col("part")))
        .withColumn("before", F.col("offset") + F.col("inside"))
        .drop("group", "part", "stretch", "offset", "inside", "value")
    )


def mix_schedule(targets: DataFrame) -> DataFrame:
    """``slot, source_no, source_block, blocks``: which of a source's equal blocks each slot of the mix takes.

    ``targets`` has ``source_no, source_size, target`` for each source.
    """
    targets = targets.where("target > 0")
    n_slots = max(SLOTS, 2 * LEAST_SLOTS * targets.count())
    everything = Window.partitionBy()
    up_to = Window.orderBy("source_no").rowsBetween(Window.unboundedPreceding, 0)
    wide = F.greatest(F.col("target") / F.sum("target").over(everything), F.lit(LEAST_SLOTS / n_slots))
    ends = targets.withColumn("wide", wide).withColumn("end", F.sum("wide").over(up_to) / F.sum("wide").over(everything))
    stretch = ends.select(
        "source_no",
        F.coalesce(F.lag("end").over(Window.orderBy("source_no")), F.lit(0.0)).alias("from"),
        F.when(F.lead("end").over(Window.orderBy("source_no")).isNull(), 2.0).otherwise(F.col("end")).alias("to"),
        (F.col("source_size") / F.col("target")).alias("blocks_a_slot"),
    )
    cells = 4096  # points and stretches meet by cell, not by comparing all of them
    cell = lambda x: F.floor(F.least(x, F.lit(1.0)) * cells)
    near = stretch.withColumn("cell", F.explode(F.sequence(cell(F.col("from")), cell(F.col("to")))))
    point = F.col("id") * GOLDEN_RATIO % 1
    slots = targets.sparkSession.range(n_slots).withColumn("point", point).withColumn("cell", cell(F.col("point")))
    placed = checkpointed(
        slots.join(near, "cell")
        .where("point >= `from` and point < `to`")
        .select(F.col("id").alias("slot"), "source_no", "blocks_a_slot")
    )
    # Rounded down, so that the slots suffice for the most repeats; the small addend makes up for inexact thirds.
    blocks = placed.groupBy("source_no").agg(
        F.greatest(F.floor(F.count(F.lit(1)) * F.first("blocks_a_slot") + 1e-6), F.lit(1)).alias("blocks")
    )
    ranked = _running(placed.drop("blocks_a_slot"), "source_no", F.floor(F.col("slot") * STRETCHES / n_slots), ["slot"], F.lit(1))
    return (
        ranked.join(F.broadcast(blocks), "source_no")
        .where(F.col("before") < MOST_REPEATS * F.col("blocks"))
        .select("slot", "source_no", (F.col("before") % F.col("blocks")).alias("source_block"), "blocks")
    )


def mix_documents(
    docs: DataFrame, key: str = "doc_id", text: str = "text", source: str = "source", weights: tuple[float, ...] = (5, 2, 1)
) -> DataFrame:
    """``key, size, source_size, target, taken``: how many words the mix takes from each document.

    ``size`` counts words between ASCII white space; null and empty texts have
    none and are taken 0 times. ``taken`` counts repeats and never exceeds
    three times the size. Null is a source of its own. The order inside a
    source is a hash of the key, so a rerun gives the same mix; rows that
    repeat a key are documents of their own.
    """
    words = F.regexp_count(F.coalesce(F.col(f"`{text}`"), F.lit("")), F.lit(r"[^\x20\x09-\x0D]+")).cast("bigint")
    sized = checkpointed(
        docs.select(
            F.monotonically_increasing_id().alias("row"),
            F.col(f"`{key}`").alias("id"),
            F.col(f"`{source}`").cast("string").alias("source"),
            words.alias("size"),
        )
    )
    targets = source_targets(sized.groupBy("source").agg(F.sum("size").alias("source_size")), weights)
    targets = checkpointed(targets.withColumn("source_no", F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last()))))
    times = checkpointed(mix_schedule(targets).groupBy("source_no", "blocks", "source_block").agg(F.count(F.lit(1)).alias("times")))
    targets = targets.join(times.select("source_no", "blocks").distinct(), "source_no", "left").fillna(1, ["blocks"])
    rows = sized.join(targets, sized["source"].eqNullSafe(targets["source"])).drop("source")
    shuffled = rows.withColumn("order", F.xxhash64("id", "size"))
    placed = _running(shuffled, "source_no", F.pmod("order", F.lit(STRETCHES)), ["order", "id", "size", "row"], F.col("size"))
    # A document's words in blocks first to last; those between are whole blocks.
    block_of = lambda word: F.expr(f"({word}) * blocks div greatest(source_size, 1)")
    start_of = lambda block: F.expr(f"(({block}) * source_size + blocks - 1) div blocks")
    pieces = placed.withColumn("source_block", F.explode(F.sequence(block_of("before"), block_of("before + greatest(size, 1) - 1"))))
    begin = F.greatest(F.col("before"), start_of("source_block"))
    end = F.least(F.col("before") + F.col("size"), start_of("source_block + 1"))
    taken = F.greatest(end - begin, F.lit(0)) * F.coalesce("times", F.lit(0))
    return (
        pieces.join(times.drop("blocks"), ["source_no", "source_block"], "left")
        .groupBy("row", "id", "size", "source_size", "target")
        .agg(F.sum(taken).alias("taken"))
        .select(F.col("id").alias(key), "size", "source_size", "target", "taken")
    )


def source_mix(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All documents mixed with weights 5, 2 and 1 repeating over the sources."""
    return mix_documents(read_table(spark, tables_dir, "documents"))
