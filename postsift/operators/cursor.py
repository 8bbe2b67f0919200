"""The ingestion cursor: the largest post id already stored."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def max_id_cursor(ids: DataFrame) -> DataFrame:
    """One row ``lastid``: the numeric maximum of ``id`` (BIGINT), 0 when there are no rows."""
    return ids.agg(
        F.coalesce(F.max(F.col("id").cast("bigint")), F.lit(0).cast("bigint")).alias("lastid")
    )


def read_cursor(spark: SparkSession, tweet_tables: list[DataFrame]) -> int:
    """Collects the cursor once, before any write of the run, over all given tweet tables.

    The value is used as a literal afterwards, so appends later in the run can
    never change it. No table (a cold start) gives 0.
    """
    if not tweet_tables:
        return 0
    ids = reduce(DataFrame.unionByName, [t.select(F.col("id").cast("bigint").alias("id")) for t in tweet_tables])
    return int(max_id_cursor(ids).first()["lastid"])
