"""User dimension maintenance: latest-value upsert and slowly changing history.

Both merges are set-based: the new run's rows are joined to the current
table by key and the whole result is written as a new snapshot, so a merge
rerun after a stop rewrites the same snapshot instead of adding rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

HISTORY_COLUMNS = ["id", "name", "username", "valid_from", "valid_to", "is_current"]


def per_run_values(users: DataFrame) -> DataFrame:
    """One ``(id, exec_timestamp, name, username)`` per account and run: the greatest pair, NULL names ignored."""
    return (
        users.where(F.col("name").isNotNull())
        .groupBy("id", "exec_timestamp")
        .agg(F.max(F.struct("name", "username")).alias("v"))
        .select("id", "exec_timestamp", "v.name", "v.username")
    )


def history_from_values(values: DataFrame) -> DataFrame:
    """Versions from per-run values: consecutive runs with an equal value form one version."""
    w = Window.partitionBy("id").orderBy("exec_timestamp")
    value = F.struct("name", "username")
    starts = values.withColumn("prev", F.lag(value).over(w)).where(
        F.col("prev").isNull() | (F.col("prev") != value)
    )
    wv = Window.partitionBy("id").orderBy("exec_timestamp")
    return starts.select(
        "id",
        "name",
        "username",
        F.col("exec_timestamp").alias("valid_from"),
        F.lead("exec_timestamp").over(wv).alias("valid_to"),
    ).withColumn("is_current", F.col("valid_to").isNull())


def merge_history(history: DataFrame, values: DataFrame) -> DataFrame:
    """Applies later runs to a history table: closes versions that changed and opens new ones.

    ``values`` holds ``id, exec_timestamp, name, username`` of one or more runs.
    Each account goes on from its open version; runs up to that version's start
    are already in the history, so merging a run again changes nothing.
    """
    opened = history.where("is_current").select(
        "id", F.col("valid_from").alias("exec_timestamp"), "name", "username", F.lit(True).alias("merged")
    )
    since = F.max(F.when(F.col("merged"), F.col("exec_timestamp"))).over(Window.partitionBy("id"))
    later = (
        opened.unionByName(values.withColumn("merged", F.lit(False)))
        .withColumn("since", since)
        .where(F.col("merged") | F.col("since").isNull() | (F.col("exec_timestamp") > F.col("since")))
    )
    versions = history_from_values(later.select("id", "exec_timestamp", "name", "username"))
    return history.where("not is_current").unionByName(versions).select(*HISTORY_COLUMNS)


def upsert_latest(dimension: DataFrame, latest: DataFrame) -> DataFrame:
    """Upserts per-id latest values into a dimension keyed by ``id``.

    Rows of ``latest`` replace the dimension's row for their id when they are
    at least as recent (``last_seen``); other ids keep their rows; new ids are
    inserted. ``rows`` and ``first_seen`` accumulate.
    """
    cols = ["id", "name", "username", "first_seen", "last_seen", "rows"]
    d = dimension.select(*[F.col(c).alias(f"d_{c}") for c in cols])
    n = latest.select(*[F.col(c).alias(f"n_{c}") for c in cols])
    j = d.join(n, F.col("d_id") == F.col("n_id"), "full_outer")
    newer = F.col("d_id").isNull() | (
        F.col("n_id").isNotNull() & (F.col("n_last_seen") >= F.col("d_last_seen"))
    )
    return j.select(
        F.coalesce("n_id", "d_id").alias("id"),
        F.when(newer, F.col("n_name")).otherwise(F.col("d_name")).alias("name"),
        F.when(newer, F.col("n_username")).otherwise(F.col("d_username")).alias("username"),
        F.least("d_first_seen", "n_first_seen").alias("first_seen"),
        F.greatest("d_last_seen", "n_last_seen").alias("last_seen"),
        (F.coalesce("d_rows", F.lit(0)) + F.coalesce("n_rows", F.lit(0))).alias("rows"),
    )
