"""Gap-based sessions per key that split a hot key over many tasks.

A session starts at a key's first event and whenever the gap from the previous
event exceeds ``gap``; a gap of exactly ``gap`` continues the session, and equal
times share a session.

Sessionizing with one window per key sorts all of a hot key's events in one
task. Here events are first sessionized inside (key, time chunk) slices in
parallel, each slice is reduced to its session fragments, and a second pass
over the far fewer fragments per key merges fragments whose gap is within
``gap``. The result equals the single-pass definition because fragments of one
slice are already separated by more than ``gap``.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

MICROS_PER_MINUTE = 60_000_000


def gap_sessions(
    events: DataFrame,
    key_cols: Sequence[str],
    time_col: str,
    gap_minutes: int = 30,
    chunk_minutes: int = 60,
) -> DataFrame:
    """``key_cols..., session_start, session_end, posts`` for each session."""
    keys = list(key_cols)
    gap = gap_minutes * MICROS_PER_MINUTE
    chunk = chunk_minutes * MICROS_PER_MINUTE
    t = F.unix_micros(F.col(time_col))
    ev = events.select(*keys, t.alias("_t")).withColumn(
        "_chunk", F.floor(F.col("_t") / F.lit(chunk))
    )
    w1 = Window.partitionBy(*keys, "_chunk").orderBy("_t")
    fragments = (
        ev.withColumn("_prev", F.lag("_t").over(w1))
        .withColumn(
            "_new",
            F.when(F.col("_prev").isNull() | (F.col("_t") - F.col("_prev") > gap), 1).otherwise(0),
        )
        .withColumn(
            "_sid",
            F.sum("_new").over(w1.rowsBetween(Window.unboundedPreceding, Window.currentRow)),
        )
        .groupBy(*keys, "_chunk", "_sid")
        .agg(F.min("_t").alias("_start"), F.max("_t").alias("_end"), F.count(F.lit(1)).alias("_n"))
    )
    w2 = Window.partitionBy(*keys).orderBy("_start", "_end")
    merged = (
        fragments.withColumn("_prev_end", F.max("_end").over(w2.rowsBetween(Window.unboundedPreceding, -1)))
        .withColumn(
            "_new",
            F.when(
                F.col("_prev_end").isNull() | (F.col("_start") - F.col("_prev_end") > gap), 1
            ).otherwise(0),
        )
        .withColumn(
            "_sid",
            F.sum("_new").over(w2.rowsBetween(Window.unboundedPreceding, Window.currentRow)),
        )
        .groupBy(*keys, "_sid")
        .agg(
            F.min("_start").alias("_start"),
            F.max("_end").alias("_end"),
            F.sum("_n").alias("posts"),
        )
    )
    return merged.select(
        *keys,
        F.timestamp_micros("_start").alias("session_start"),
        F.timestamp_micros("_end").alias("session_end"),
        F.col("posts").cast("bigint").alias("posts"),
    )


def gap_stats(
    events: DataFrame, key_cols: Sequence[str], time_col: str, chunk_minutes: int = 60
) -> DataFrame:
    """Per key: number of gaps between consecutive events, their mean and standard deviation (seconds).

    Gaps inside a (key, time chunk) slice come from a window over that slice;
    the gap across each slice boundary comes from the slices' first and last
    times, ordered per key. A hot key is thus spread over its chunks.
    """
    keys = list(key_cols)
    chunk = chunk_minutes * MICROS_PER_MINUTE
    t = F.unix_micros(F.col(time_col))
    ev = events.select(*keys, t.alias("_t")).withColumn(
        "_chunk", F.floor(F.col("_t") / F.lit(chunk))
    )
    w1 = Window.partitionBy(*keys, "_chunk").orderBy("_t")
    gap_s = (F.col("_t") - F.lag("_t").over(w1)) / F.lit(1e6)
    inner = (
        ev.withColumn("_g", gap_s)
        .groupBy(*keys, "_chunk")
        .agg(
            F.min("_t").alias("_first"),
            F.max("_t").alias("_last"),
            F.count("_g").alias("_n"),
            F.coalesce(F.sum("_g"), F.lit(0.0)).alias("_s"),
            F.coalesce(F.sum(F.col("_g") * F.col("_g")), F.lit(0.0)).alias("_ss"),
        )
    )
    w2 = Window.partitionBy(*keys).orderBy("_chunk")
    boundary = (F.col("_first") - F.lag("_last").over(w2)) / F.lit(1e6)
    per_chunk = inner.withColumn("_b", boundary)
    totals = per_chunk.groupBy(*keys).agg(
        (F.sum("_n") + F.count("_b")).alias("gaps"),
        (F.sum("_s") + F.coalesce(F.sum("_b"), F.lit(0.0))).alias("_sum"),
        (F.sum("_ss") + F.coalesce(F.sum(F.col("_b") * F.col("_b")), F.lit(0.0))).alias("_sumsq"),
    )
    mean = F.col("_sum") / F.col("gaps")
    var = F.greatest(F.col("_sumsq") / F.col("gaps") - mean * mean, F.lit(0.0))
    return totals.select(
        *keys,
        "gaps",
        F.when(F.col("gaps") > 0, mean).alias("gap_mean_s"),
        F.when(F.col("gaps") > 0, F.sqrt(var)).alias("gap_std_s"),
    )
