"""Reports for the teams behind the saved searches, and how often each search has to run."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from postsift.functions.times import MICROS_PER_DAY, utc_date
from postsift.operators import rules as rules_op
from postsift.operators.counts import found_for, numbered_posts
from postsift.operators.match import DEFAULT_BROADCAST_RULE_LIMIT, RuleTable, match_with_rule_table, rule_table, send_rules
from postsift.plans.reference_parts import MATCHES_CTE, utc_day
from postsift.plans.search import saved_search_report
from postsift.session import checkpointed, scratch_path
from postsift.sources import tables

#: Minutes between two runs of a search, longest first. Each divides a day and the one before it.
INTERVALS = (1440, 720, 360, 180, 60, 30, 15, 5)
#: The interval of the present schedule, whose losses are reported.
PRESENT_INTERVAL = 180

# Reference results in DuckDB SQL over the base tables, one per job below.
TEAM_WEEKLY_REPORT_SQL = "WITH " + MATCHES_CTE + f""",
found AS (
  SELECT DISTINCT s.list_name, m.id, m.author_id, m.public_metrics.impression_count AS impressions,
    CAST(date_trunc('week', {utc_day('m.created_at')}) AS DATE) AS week_start
  FROM matches m JOIN valid_lines v USING (query) JOIN saved_searches s USING (line_no)
),
weeks AS (
  SELECT list_name, week_start, count(*) AS posts, count(DISTINCT author_id) AS authors,
    CAST(coalesce(sum(impressions), 0) AS BIGINT) AS impressions,
    first(id ORDER BY coalesce(impressions, 0) DESC, id DESC) AS top_post_id
  FROM found GROUP BY ALL
)
SELECT w.list_name, w.week_start, w.posts, w.authors, w.impressions, w.posts - coalesce(b.posts, 0) AS change, w.top_post_id
FROM weeks w LEFT JOIN weeks b ON b.list_name = w.list_name AND b.week_start = w.week_start - 7
"""

RUN_SCHEDULE_PER_SEARCH_SQL = "WITH " + MATCHES_CTE + """,
candidates AS (SELECT unnest([1440, 720, 360, 180, 60, 30, 15, 5]) AS minutes),
periods AS (
  SELECT query, minutes, time_bucket(to_minutes(minutes), indexed_at AT TIME ZONE 'UTC', TIMESTAMP '2000-01-01') AS period, count(*) AS n
  FROM matches, candidates GROUP BY ALL
),
peaks AS (SELECT query, minutes, max(n) AS peak, CAST(sum(greatest(n - 100, 0)) AS BIGINT) AS lost FROM periods GROUP BY ALL),
fits AS (SELECT query, max(minutes) AS minutes FROM peaks WHERE peak <= 100 GROUP BY query)
SELECT r.query, CASE WHEN l.lost IS NULL THEN 1440 ELSE f.minutes END AS interval_minutes,
  coalesce(p.peak, 0) AS peak, coalesce(l.lost, 0) AS lost
FROM rules r LEFT JOIN fits f USING (query)
LEFT JOIN peaks p ON p.query = r.query AND p.minutes = coalesce(f.minutes, 5)
LEFT JOIN peaks l ON l.query = r.query AND l.minutes = 180
"""


def _monday(day: Column) -> Column:
    return F.date_sub(day, F.weekday(day))


def weekly_reports(found: DataFrame) -> DataFrame:
    """One row per team and week of ``found(list_name, id, author_id, created_at, impressions)``.

    A post that a team finds several times counts once. ``change`` compares with
    the calendar week before, which counts as 0 if it had no posts.
    """
    posts = found.dropDuplicates(["list_name", "id"]).withColumn("week_start", _monday(utc_date("created_at")))
    reach = F.coalesce("impressions", F.lit(0))
    weeks = posts.groupBy("list_name", "week_start").agg(
        F.count(F.lit(1)).alias("posts"),
        F.count_distinct("author_id").alias("authors"),
        F.sum(reach).alias("impressions"),
        F.max(F.struct(reach, F.col("id").alias("id")))["id"].alias("top_post_id"),
    )
    in_order = Window.partitionBy("list_name").orderBy("week_start")
    follows = F.lag("week_start").over(in_order) == F.date_sub("week_start", 7)
    before = F.when(follows, F.lag("posts").over(in_order)).otherwise(0)
    return weeks.withColumn("change", F.col("posts") - before).select(
        "list_name", "week_start", "posts", "authors", "impressions", "change", "top_post_id"
    )


def deliver(reports: DataFrame, destination: str) -> None:
    """Writes each team's report to a folder of its own, ``team=<name>``, in place of its last one.

    Folders of teams without a report now stay as they are. The name is also a
    column of the report, so that a folder says all by itself.
    """
    (
        reports.withColumn("team", F.col("list_name"))
        .repartition("team")
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy("team")
        .parquet(destination)
    )


def found_by_teams(lists: DataFrame, rules: DataFrame, posts: DataFrame, limit: int = DEFAULT_BROADCAST_RULE_LIMIT) -> DataFrame:
    """``posts`` with ``list_name``, for each team whose ``lists(list_name, query)`` find them.

    A post gives one row a team, however many of its searches find it, unless
    more than ``limit`` rows make the lists too long to send to all executors.
    """
    searches = send_rules(rules, limit) if lists.count() <= limit else rule_table(rules, limit)
    if isinstance(searches, RuleTable):
        return match_with_rule_table(searches, posts).join(lists, "query")
    return found_for(searches, numbered_posts(searches, posts), lists)


def team_weekly_report(spark: SparkSession, tables_dir: str, destination: str | None = None) -> DataFrame:
    """What each team's list of saved searches found, by week, delivered below ``destination`` (default: a new folder)."""
    saved = tables.saved_searches(spark, tables_dir)
    lists = rules_op.parse_lines(saved).where("valid").select("list_name", "query").distinct()
    posts = tables.posts(spark, tables_dir).select(
        "id", "author_id", "created_at", F.col("public_metrics.impression_count").alias("impressions"), "text", "lang", "is_retweet"
    )
    reports = checkpointed(weekly_reports(found_by_teams(lists, rules_op.rules(saved), posts)))
    deliver(reports, destination or scratch_path(spark, "team-reports"))
    return reports


def run_schedule(matches: DataFrame, cap: int = 100) -> DataFrame:
    """``query, interval_minutes, peak, lost`` for every search in ``matches(query, indexed_at)``.

    ``interval_minutes`` is the longest of ``INTERVALS`` in whose periods, cut
    from midnight UTC on, never more than ``cap`` posts become searchable; null
    if there is none. Matches are counted once, in the shortest periods, of
    which the longer ones are made up.
    """
    minute = MICROS_PER_DAY // 1440
    start = lambda micros, minutes: micros - F.pmod(micros, minutes.cast("bigint") * minute)
    shortest = matches.groupBy("query", start(F.unix_micros("indexed_at"), F.lit(INTERVALS[-1])).alias("at")).agg(F.count(F.lit(1)).alias("n"))
    each = shortest.withColumn("minutes", F.explode(F.array(*map(F.lit, INTERVALS))))
    periods = each.groupBy("query", "minutes", start(F.col("at"), F.col("minutes")).alias("period")).agg(F.sum("n").alias("n"))
    peaks = periods.groupBy("query", "minutes").agg(F.max("n").alias("peak"), F.sum(F.greatest(F.col("n") - cap, F.lit(0))).alias("lost"))
    fits = F.col("peak") <= cap
    return (
        peaks.groupBy("query")
        .agg(
            F.max(F.when(fits, F.col("minutes"))).alias("interval_minutes"),
            # The longest interval that fits has the highest peak of all that fit.
            F.max(F.when(fits, F.col("peak"))).alias("fitting"),
            F.max(F.when(F.col("minutes") == INTERVALS[-1], F.col("peak"))).alias("smallest"),
            F.max(F.when(F.col("minutes") == PRESENT_INTERVAL, F.col("lost"))).alias("lost"),
        )
        .select("query", "interval_minutes", F.coalesce("fitting", "smallest").alias("peak"), "lost")
    )


def run_schedule_per_search(spark: SparkSession, tables_dir: str, cap: int = 100) -> DataFrame:
    """How often each saved search has to run so that no run finds more posts than it can store.

    Searches without matches get the longest interval. ``lost`` counts the
    matches that runs every three hours leave behind.
    """
    known = rules_op.rules(tables.saved_searches(spark, tables_dir)).select("query")
    found = saved_search_report(spark, tables_dir, lambda m: run_schedule(m, cap))
    zero = F.lit(0).cast("bigint")
    longest = F.when(F.col("peak").isNull(), INTERVALS[0]).otherwise(F.col("interval_minutes"))
    return known.join(found, "query", "left").select(
        "query", longest.alias("interval_minutes"), F.coalesce("peak", zero).alias("peak"), F.coalesce("lost", zero).alias("lost")
    )
