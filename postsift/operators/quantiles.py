"""Exact nearest-rank percentiles per group without sorting a whole group in one task.

The nearest-rank q-percentile of n values is the smallest value L such that at
least ceil(q * n) values are <= L. A sort per group would put a hot group in one
task, and a value-count map per group holds every distinct value in memory.
Instead this is a radix selection: each pass counts values per
(group, quantile, value >> shift) inside the bucket chosen by the previous
pass, then picks the bucket holding the target rank from those small counts.
Arithmetic shift right keeps the order of signed 64-bit values, so negative
values need no special case. Every pass is a partial aggregation, so hot groups
are combined map-side, and the per-pass results stay tiny.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from postsift.session import checkpointed

# Bits resolved per pass, most significant first; the last pass (shift 0) is exact.
DEFAULT_SHIFTS = (52, 40, 28, 16, 0)

# Targets are sent to all executors only up to this many rows; the values then stay where they are.
SENT_TARGETS = 200_000


def nearest_rank_percentiles(
    df: DataFrame,
    group_cols: Sequence[str],
    value_col: str,
    quantiles: Mapping[str, float],
    shifts: Sequence[int] = DEFAULT_SHIFTS,
) -> DataFrame:
    """One row per group with a BIGINT column per named quantile of the BIGINT ``value_col``.

    NULL values are ignored; groups without values give no row.
    """
    groups = list(group_cols)
    data = df.select(*groups, F.col(value_col).cast("bigint").alias("_v")).where(
        F.col("_v").isNotNull()
    )
    sizes = checkpointed(data.groupBy(*groups).agg(F.count(F.lit(1)).alias("_n")))
    # Every pass has one target per group and quantile.
    small = sizes.count() * len(quantiles) <= SENT_TARGETS
    qs = F.array(
        *[
            F.struct(F.lit(name).alias("_name"), F.lit(float(q)).alias("_q"))
            for name, q in quantiles.items()
        ]
    )
    targets = sizes.select(*groups, "_n", F.inline(qs)).select(
        *groups,
        "_name",
        F.greatest(F.ceil(F.col("_q") * F.col("_n")), F.lit(1)).cast("bigint").alias("_r"),
        F.lit(None).cast("bigint").alias("_prefix"),
    )
    prev_shift = None
    for shift in shifts:
        in_bucket = data.join(F.broadcast(targets) if small else targets, groups)
        if prev_shift is not None:
            in_bucket = in_bucket.where(F.shiftright("_v", prev_shift) == F.col("_prefix"))
        counts = in_bucket.groupBy(
            *groups, "_name", "_r", F.shiftright("_v", shift).alias("_b")
        ).agg(F.count(F.lit(1)).alias("_c"))
        w = (
            Window.partitionBy(*groups, "_name")
            .orderBy("_b")
            .rowsBetween(Window.unboundedPreceding, Window.currentRow)
        )
        counts = counts.withColumn("_cum", F.sum("_c").over(w))
        targets = counts.where(
            (F.col("_cum") >= F.col("_r")) & (F.col("_cum") - F.col("_c") < F.col("_r"))
        ).select(
            *groups,
            "_name",
            (F.col("_r") - (F.col("_cum") - F.col("_c"))).alias("_r"),
            F.col("_b").alias("_prefix"),
        )
        prev_shift = shift
    return targets.groupBy(*groups).pivot("_name", list(quantiles)).agg(F.first("_prefix"))
