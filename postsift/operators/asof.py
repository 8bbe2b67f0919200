"""As-of join: what a log said about a key at the time of an event."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def with_latest(events: DataFrame, log: DataFrame, key: str, at: str, slot_seconds: int = 3600) -> DataFrame:
    """``events`` with ``entry``, the key's latest ``log`` entry at or before the event, else its earliest one.

    Both tables have the columns ``key`` and ``at``. ``entry`` is a struct of
    ``at`` and the log's other columns, null for a key without entries. Entries
    of one time must be unique for their key. Rows meet in slots of time, each
    of which starts with the entry that was valid before it, so an account with
    a large share of all events is spread over its hours.
    """
    slot = F.floor(F.unix_seconds(at) / F.lit(slot_seconds)).alias("_slot")
    entry = F.struct(at, *[c for c in log.columns if c not in (key, at)]).alias("entry")
    entries = log.select(F.col(key).alias("_key"), slot, F.col(at).alias("_at"), entry)
    event = F.struct(*events.columns).alias("_event")
    asked = events.select(F.col(key).alias("_key"), slot, F.col(at).alias("_at"), event)

    per_slot = entries.groupBy("_key", "_slot").agg(F.min("entry").alias("_first"), F.max("entry").alias("_last"))
    slots = asked.select("_key", "_slot").distinct().join(per_slot, ["_key", "_slot"], "full")
    by_time = Window.partitionBy("_key").orderBy("_slot")
    before = F.last("_last", ignorenulls=True).over(by_time.rowsBetween(Window.unboundedPreceding, -1))
    earliest = F.first("_first", ignorenulls=True).over(by_time.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing))
    none = lambda df, column: F.lit(None).cast(df.schema[column].dataType).alias(column)
    starts = slots.select("_key", "_slot", none(asked, "_at"), F.coalesce(before, earliest).alias("entry"), none(asked, "_event"))

    rows = starts.unionByName(entries.withColumn("_event", none(asked, "_event"))).unionByName(asked.withColumn("entry", none(entries, "entry")))
    order = Window.partitionBy("_key", "_slot").orderBy("_at", F.col("_event").isNotNull())
    latest = F.last("entry", ignorenulls=True).over(order.rowsBetween(Window.unboundedPreceding, Window.currentRow))
    return rows.withColumn("entry", latest).where("_event is not null").select("_event.*", "entry")
