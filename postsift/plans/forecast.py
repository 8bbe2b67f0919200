"""Mentions to expect per hour of the coming week."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from postsift.functions.times import MICROS_PER_DAY, MICROS_PER_HOUR, utc_hour
from postsift.plans.reports import post_mentions
from postsift.session import checkpointed
from postsift.sources import tables

#: Days that tell how much a mention's level has changed of late.
RECENT_DAYS = 28
#: A pattern needs about this many posts behind it to count for half.
DOUBT = 50


def _usual(counts: DataFrame, days: int) -> DataFrame:
    """``counts`` with hours far above the median of their time of day set to that median.

    Such an hour is an incident and says nothing about other weeks. Hours
    without posts have no row but count for the median.
    """
    by_hour = counts.groupBy("mention", "hour_of_day").agg(
        F.sort_array(F.collect_list("posts"), asc=False).alias("most"), F.collect_list(F.struct("day", "posts")).alias("each")
    )
    median = F.coalesce(F.get("most", F.lit(days // 2)), F.lit(0))
    each = by_hour.select("mention", "hour_of_day", median.alias("median"), F.inline("each"))
    return each.withColumn("posts", F.when(F.col("posts") > 3 * F.col("median") + 5, F.col("median")).otherwise(F.col("posts")))


def forecast_week(counts: DataFrame, days: int) -> DataFrame:
    """``mention, slot, predicted`` for the 168 hours after a history of ``days`` whole days.

    ``counts`` has a row ``mention, day, hour_of_day, posts`` per hour with
    posts, ``day`` counting back from 1, the last day. A forecast is the
    mention's mean, times how the hour of the day, the day of the week and the
    last four weeks compare with it. Rare mentions show no clear pattern, so
    theirs stay close to the mean.
    """
    weekday = F.pmod(-F.col("day"), F.lit(7))  # as a day of the coming week, from 0
    total = lambda where: F.coalesce(F.sum(F.when(where, F.col("posts"))), F.lit(0))
    sums = _usual(counts, days).groupBy("mention").agg(
        total(F.lit(True)).alias("all"),
        total(F.col("day") <= RECENT_DAYS).alias("recent"),
        F.array(*[total(F.col("hour_of_day") == h) for h in range(24)]).alias("by_hour"),
        F.array(*[total(weekday == d) for d in range(7)]).alias("by_weekday"),
    )
    mean = F.col("all") / max(1, 24 * days)
    weekdays = F.array(*[F.lit(24 * sum(-day % 7 == d for day in range(1, days + 1))) for d in range(7)])
    against = lambda posts, hours: (posts + DOUBT) / (mean * hours + DOUBT)
    hour, day = F.col("slot") % 24, F.floor(F.col("slot") / 24).cast("int")
    predicted = (
        mean
        * against(F.get("by_hour", hour), F.lit(days))
        * against(F.get("by_weekday", day), F.get(weekdays, day))
        * against(F.col("recent"), F.lit(24 * min(days, RECENT_DAYS)))
    )
    return sums.withColumn("slot", F.explode(F.sequence(F.lit(0), F.lit(167)))).select("mention", "slot", predicted.alias("predicted"))


def _day(micros: int) -> int:
    return micros // MICROS_PER_DAY


def mention_volume_forecast(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each mention's posts per hour in the corpus's last seven days, forecast from what was searchable before.

    ``actual`` shows what came. Mentions that weren't seen before those days
    have no rows. Without earlier days the forecast is 0.
    """
    posts = tables.posts(spark, tables_dir).select("created_at", "indexed_at", "text")
    first, last = posts.agg(F.min(F.unix_micros("created_at")), F.max(F.unix_micros("created_at"))).first()
    start = (_day(last or 0) - 6) * MICROS_PER_DAY
    days = max(0, _day(start) - _day(first or 0))
    known: Column = F.unix_micros("indexed_at") < start
    hours = checkpointed(
        post_mentions(posts)
        .groupBy("mention", F.unix_micros(utc_hour("created_at")).alias("at"))
        .agg(F.count(F.lit(1)).alias("actual"), F.count_if(known).alias("posts"))
    )
    slot = F.floor((F.col("at") - start) / MICROS_PER_HOUR).cast("int")
    history = hours.where(F.col("posts") > 0).select(
        "mention",
        F.greatest(-F.floor(slot / 24), F.lit(0)).cast("int").alias("day"),
        F.pmod(slot, F.lit(24)).alias("hour_of_day"),
        # A post that was searchable before it was written proves its mention but is no history.
        F.when(slot < 0, F.col("posts")).otherwise(0).alias("posts"),
    )
    came = hours.where(slot >= 0).select("mention", slot.alias("slot"), "actual")
    return forecast_week(history, days).join(came, ["mention", "slot"], "left").select(
        "mention",
        F.timestamp_micros(F.lit(start) + F.col("slot").cast("bigint") * MICROS_PER_HOUR).alias("hour"),
        F.coalesce("actual", F.lit(0).cast("bigint")).alias("actual"),
        "predicted",
    )
