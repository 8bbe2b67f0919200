"""Jobs over archived search responses."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from postsift.functions.times import instant, utc_date
from postsift.functions.tweets import permalink
from postsift.operators import flatten, rules as rules_op
from postsift.operators.counts import match_counts
from postsift.operators.match import with_terms
from postsift.plans import ingest
from postsift.plans.reference_parts import ARCHIVE_CTE, ARCHIVE_TWEET_ROW_SQL, MATCHES_CTE, utc_day
from postsift.session import checkpointed, scratch_path
from postsift.sources import archive as archive_src
from postsift.sources import sinks, tables


# Reference results in DuckDB SQL over the response_archive table, one per job below.
INGEST_ARCHIVE_BATCH_SQL = "WITH " + ARCHIVE_CTE + "SELECT " + ARCHIVE_TWEET_ROW_SQL + " FROM archive_tweets"

INGEST_FIRST_PAGE_PARITY_SQL = (
    "WITH " + ARCHIVE_CTE + "SELECT " + ARCHIVE_TWEET_ROW_SQL + " FROM archive_tweets WHERE page_no = 0"
)

INGEST_ARCHIVE_USERS_SQL = "WITH " + ARCHIVE_CTE + """
SELECT json_extract_string(u, '$.id') AS id, json_extract_string(u, '$.name') AS name,
  json_extract_string(u, '$.username') AS username, TIMESTAMPTZ '2026-12-01 00:00:00+00' AS exec_timestamp
FROM archive_users
"""

QUARANTINE_BAD_RESPONSES_SQL = (
    "WITH " + ARCHIVE_CTE + "SELECT archive_file, line_no, reason FROM judged WHERE reason IS NOT NULL"
)

ARCHIVE_PAGE_META_SQL = "WITH " + ARCHIVE_CTE + """,
meta AS (
  SELECT archive_file, CAST(line_no AS INTEGER) AS line_no, CAST(page_no AS INTEGER) AS page_no,
    CAST(coalesce(json_array_length(page, '$.data'), 0) AS BIGINT) AS tweets,
    list_max(list_transform(json_extract_string(page, '$.data[*].id'), lambda x: CAST(x AS BIGINT))) AS newest_id,
    list_min(list_transform(json_extract_string(page, '$.data[*].id'), lambda x: CAST(x AS BIGINT))) AS oldest_id,
    CAST(json_extract(page, '$.meta.result_count') AS BIGINT) AS reported_count,
    json_extract_string(page, '$.meta.newest_id') AS reported_newest,
    json_extract_string(page, '$.meta.oldest_id') AS reported_oldest
  FROM good_pages
)
SELECT *, coalesce(reported_count, 0) = tweets
  AND (tweets = 0 OR coalesce(reported_newest = CAST(newest_id AS VARCHAR)
                              AND reported_oldest = CAST(oldest_id AS VARCHAR), false)) AS consistent
FROM meta
"""

ARCHIVE_TWEETS_WITH_METRICS_SQL = "WITH " + ARCHIVE_CTE + """
SELECT archive_file, CAST(line_no AS INTEGER) AS line_no, CAST(page_no AS INTEGER) AS page_no,
  CAST(pos AS INTEGER) AS pos, query,
  CAST(json_extract_string(t, '$.id') AS BIGINT) AS id,
  CAST(json_extract_string(t, '$.author_id') AS BIGINT) AS author_id,
  json_extract_string(t, '$.created_at') AS created_at, json_extract_string(t, '$.text') AS text,
  CAST(json_extract(t, '$.public_metrics.retweet_count') AS BIGINT) AS retweet_count,
  CAST(json_extract(t, '$.public_metrics.reply_count') AS BIGINT) AS reply_count,
  CAST(json_extract(t, '$.public_metrics.like_count') AS BIGINT) AS like_count,
  CAST(json_extract(t, '$.public_metrics.quote_count') AS BIGINT) AS quote_count,
  CAST(json_extract(t, '$.public_metrics.impression_count') AS BIGINT) AS impression_count,
  CASE WHEN coalesce(json_type(t, '$.edit_history_tweet_ids'), 'NULL') = 'NULL' THEN NULL
       ELSE list_transform(json_extract_string(t, '$.edit_history_tweet_ids[*]'),
                           lambda x: try_cast(x AS BIGINT)) END AS edit_history_tweet_ids
FROM archive_tweets
"""

REPLAYED_ENVELOPES_SQL = """
WITH lines AS (SELECT DISTINCT archive_file, line_no, landed_at, body FROM response_archive),
ranked AS (
  SELECT *, row_number() OVER (PARTITION BY body ORDER BY landed_at, archive_file, line_no) AS rn,
    count(*) OVER (PARTITION BY body) AS copies, max(landed_at) OVER (PARTITION BY body) AS last_landed_at
  FROM lines
)
SELECT archive_file AS first_file, line_no AS first_line, copies, last_landed_at
FROM ranked WHERE rn = 1 AND copies >= 2
"""


def _archive_run(spark, tables_dir, run_ts, pages=flatten.ALL_PAGES) -> ingest.RunResult:
    return ingest.ingest_archive(
        spark,
        tables.response_archive(spark, tables_dir),
        destination=scratch_path(spark, "ingest-archive"),
        run_ts=run_ts,
        pages=pages,
    )


def ingest_archive_batch(
    spark: SparkSession, tables_dir: str, run_ts: dt.datetime | str = ingest.DEFAULT_RUN_TS
) -> DataFrame:
    """Archived responses flattened to tweet rows and appended; bad lines set aside."""
    return _archive_run(spark, tables_dir, run_ts).tweets


def ingest_archive_users(
    spark: SparkSession, tables_dir: str, run_ts: dt.datetime | str = ingest.DEFAULT_RUN_TS
) -> DataFrame:
    """User rows of the same archive run: every expanded user of every good page."""
    return _archive_run(spark, tables_dir, run_ts).users


def ingest_first_page_parity(
    spark: SparkSession, tables_dir: str, run_ts: dt.datetime | str = ingest.DEFAULT_RUN_TS
) -> DataFrame:
    """Old-behaviour mode: only the first page of each response is flattened."""
    return _archive_run(spark, tables_dir, run_ts, pages=flatten.FIRST_PAGE).tweets


def quarantine_bad_responses(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Archive lines that cannot be ingested, with the reason.

    The full lines are written to a quarantine folder; the returned frame is
    read back from it.
    """
    dest = scratch_path(spark, "quarantine")
    bad = archive_src.quarantined(
        archive_src.classified_lines(tables.response_archive(spark, tables_dir))
    )
    sinks.write_quarantine(bad, dest)
    return spark.read.parquet(sinks.table_location(dest, sinks.QUARANTINE)).select(
        "archive_file", "line_no", "reason"
    )


def _good_pages(spark: SparkSession, tables_dir: str) -> DataFrame:
    classified = archive_src.classified_lines(tables.response_archive(spark, tables_dir))
    return flatten.select_pages(archive_src.good_envelopes(classified), flatten.ALL_PAGES)


def archive_page_meta(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per good page: recomputed count, newest and oldest id next to the reported meta."""
    pages = _good_pages(spark, tables_dir)
    ids = F.transform(F.coalesce("page.data", F.array()), lambda t: t["id"].cast("bigint"))
    out = pages.select(
        "archive_file",
        "line_no",
        F.col("page_no").cast("int").alias("page_no"),
        F.coalesce(F.size("page.data"), F.lit(0)).cast("bigint").alias("tweets"),
        F.array_max(ids).alias("newest_id"),
        F.array_min(ids).alias("oldest_id"),
        F.col("page.meta.result_count").alias("reported_count"),
        F.col("page.meta.newest_id").alias("reported_newest"),
        F.col("page.meta.oldest_id").alias("reported_oldest"),
    )
    same_ids = F.coalesce(
        (F.col("reported_newest") == F.col("newest_id").cast("string"))
        & (F.col("reported_oldest") == F.col("oldest_id").cast("string")),
        F.lit(False),
    )
    consistent = (F.coalesce("reported_count", F.lit(0)) == F.col("tweets")) & (
        (F.col("tweets") == 0) | same_ids
    )
    return out.withColumn("consistent", consistent)


def _archive_tweets(spark: SparkSession, tables_dir: str) -> DataFrame:
    return flatten.explode_tweets(_good_pages(spark, tables_dir))


def archive_tweets_with_metrics(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One row per returned tweet with its page, position, engagement counts and edit history."""
    t = F.col("tweet")
    return _archive_tweets(spark, tables_dir).select(
        "archive_file",
        "line_no",
        F.col("page_no").cast("int").alias("page_no"),
        F.col("pos").cast("int").alias("pos"),
        "query",
        t["id"].cast("bigint").alias("id"),
        t["author_id"].cast("bigint").alias("author_id"),
        t["created_at"].alias("created_at"),
        t["text"].alias("text"),
        t["public_metrics"]["retweet_count"].alias("retweet_count"),
        t["public_metrics"]["reply_count"].alias("reply_count"),
        t["public_metrics"]["like_count"].alias("like_count"),
        t["public_metrics"]["quote_count"].alias("quote_count"),
        t["public_metrics"]["impression_count"].alias("impression_count"),
        F.transform(t["edit_history_tweet_ids"], lambda x: x.try_cast("bigint")).alias(
            "edit_history_tweet_ids"
        ),
    )


def archive_tweet_rows_with_location(
    spark: SparkSession, tables_dir: str, run_ts: dt.datetime | str = ingest.DEFAULT_RUN_TS
) -> DataFrame:
    """Tweet rows of the archive stamped ``run_ts``, keeping each row's file, line, page and position."""
    t = F.col("tweet")
    return _archive_tweets(spark, tables_dir).select(
        t["id"].cast("bigint").alias("id"),
        t["text"].alias("text"),
        t["author_id"].cast("bigint").alias("author_id"),
        t["created_at"].alias("created_at"),
        instant(run_ts).alias("exec_timestamp"),
        "query",
        permalink(t["id"]).alias("url"),
        "archive_file",
        "line_no",
        "page_no",
        "pos",
    )


def replayed_envelopes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Response bodies found at two or more archive locations, with the first location.

    Bodies are grouped by their SHA-256 digest and length rather than by the
    text itself, so the shuffle moves 40 bytes per line instead of whole
    responses; equal digests of equal length stand for byte-identical bodies.
    """
    lines = archive_src.distinct_lines(tables.response_archive(spark, tables_dir))
    return (
        lines.groupBy(F.sha2("body", 256).alias("digest"), F.octet_length("body").alias("bytes"))
        .agg(
            F.count(F.lit(1)).alias("copies"),
            F.min(F.struct("landed_at", "archive_file", "line_no")).alias("first"),
            F.max("landed_at").alias("last_landed_at"),
        )
        .where(F.col("copies") >= 2)
        .select(
            F.col("first.archive_file").alias("first_file"),
            F.col("first.line_no").alias("first_line"),
            "copies",
            "last_landed_at",
        )
    )


# Reference result of archive_coverage_by_query; each landing id stands for one archived line.
ARCHIVE_COVERAGE_BY_QUERY_SQL = (
    "WITH landed AS (SELECT DISTINCT ON (landing_id) archive_file, landing_id AS line_no, fetched_at, landed_at, body "
    "FROM landed_responses), " + ARCHIVE_CTE.replace("FROM response_archive", "FROM landed") + ", " + MATCHES_CTE + f""",
good AS (
  SELECT regexp_replace(json_extract_string(body, '$.query'), '^\\s+|\\s+$', '', 'g') AS query, {utc_day("fetched_at")} AS day
  FROM judged WHERE reason IS NULL
),
fetched AS (SELECT query, day, count(*) AS responses FROM good JOIN rules USING (query) GROUP BY ALL),
held AS (
  SELECT DISTINCT regexp_replace(query, '^\\s+|\\s+$', '', 'g') AS query, CAST(json_extract_string(t, '$.id') AS BIGINT) AS id
  FROM archive_tweets
),
found AS (
  SELECT m.query, {utc_day("m.created_at")} AS day, count(*) AS matches, count(h.id) AS archived
  FROM matches m LEFT JOIN held h ON h.query = m.query AND h.id = m.id GROUP BY ALL
)
SELECT query, day, coalesce(responses, 0) AS responses, coalesce(matches, 0) AS matches,
  coalesce(archived, 0) AS archived, coalesce(matches - archived, 0) AS missing
FROM fetched FULL JOIN found USING (query, day)
"""
)


def archive_coverage_by_query(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per saved search and UTC day: responses fetched, posts that match, and how many of these are archived.

    Bodies are parsed where they are read; only the day and the post ids of a
    good line go on from there.
    """
    searches = rules_op.rules(tables.saved_searches(spark, tables_dir))
    ids = F.flatten(
        F.transform(
            F.coalesce("envelope.twitter_response", F.array()),
            lambda page: F.transform(F.coalesce(page["data"], F.array()), lambda t: t["id"].cast("bigint")),
        )
    )
    lines = (
        archive_src.parse(tables.landed_responses(spark, tables_dir))
        .where(F.col("reason").isNull())
        .select("landing_id", rules_op.trimmed("envelope.query").alias("query"), utc_date("fetched_at").alias("day"), ids.alias("ids"))
        .dropDuplicates(["landing_id"])
        .join(searches.select("query"), "query")
        .transform(checkpointed)
    )
    responses = lines.groupBy("query", "day").agg(F.count(F.lit(1)).alias("responses"))
    posts = tables.posts(spark, tables_dir).select("id", "text", "lang", "is_retweet", utc_date("created_at").alias("day"))
    matches = match_counts(searches, posts, ["day"]).withColumnRenamed("posts", "matches")
    # Only posts that the lines of a search hold are tested one by one, each against this search alone.
    held = lines.select("query", F.explode("ids").alias("id")).distinct()
    archived = (
        with_terms(held.join(posts, "id"))
        .join(searches, "query")
        .where(F.forall("all_of", lambda g: F.arrays_overlap("terms", g)) & ~F.arrays_overlap("terms", "none_of"))
        .groupBy("query", "day")
        .agg(F.count(F.lit(1)).alias("archived"))
    )
    counts = ["responses", "matches", "archived"]
    return (
        responses.join(matches.join(archived, ["query", "day"], "left"), ["query", "day"], "full_outer")
        .na.fill(0, counts)
        .select("query", "day", *counts, (F.col("matches") - F.col("archived")).alias("missing"))
    )
