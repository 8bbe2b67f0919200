"""Search jobs over a folder of tables: saved searches against the post corpus.

Every job takes ``(spark, tables)`` where ``tables`` is the folder holding the
Parquet tables, plus keyword parameters with defaults, and returns a lazy
DataFrame. Jobs that append to output tables write into a fresh folder under
the session's checkpoint directory and return what they read back.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from postsift.functions.times import instant
from postsift.operators import ranking, rules as rules_op, search
from postsift.operators.cursor import max_id_cursor, read_cursor
from postsift.operators.lint import query_lint
from postsift.operators.counts import match_counts
from postsift.operators.match import match_rules, per_search
from postsift.operators.predicates import match_boolean
from postsift.plans import ingest
from postsift.plans.reference_parts import MATCHES_CTE, TOKENS_SQL
from postsift.session import scratch_path
from postsift.sources import sinks, tables

FLAGSHIP_QUERY = "@Brightwave -is:retweet"

# Reference result of flagship_mention_search in DuckDB SQL over the post_corpus
# table: a boundary regex instead of token arrays, as an independent check.
FLAGSHIP_MENTION_SEARCH_SQL = r"""
SELECT id, text, author_id,
       strftime(created_at AT TIME ZONE 'UTC', '%Y-%m-%dT%H:%M:%S.%gZ') AS created_at,
       TIMESTAMPTZ '2026-12-01 00:00:00+00' AS exec_timestamp,
       '@Brightwave -is:retweet' AS query,
       'https://twitter.com/twitter/status/' || CAST(id AS VARCHAR) AS url
FROM post_corpus
WHERE list_contains(
        regexp_extract_all(lower(text), '(?:^|[^\p{L}\p{N}_])(@[\p{L}\p{N}_]+)', 1),
        '@brightwave')
  AND NOT coalesce(is_retweet, false)
ORDER BY id DESC
LIMIT 100
"""


def flagship_mention_search(
    spark: SparkSession,
    tables_dir: str,
    query: str = FLAGSHIP_QUERY,
    run_ts: dt.datetime | str = ingest.DEFAULT_RUN_TS,
    limit: int = 100,
) -> DataFrame:
    """The newest ``limit`` posts matching one saved search, as tweet rows (cursor 0, all visible)."""
    ts = instant(run_ts)
    rule = rules_op.single_rule(spark, query).first()
    posts = tables.posts(spark, tables_dir).select(*search.POST_COLUMNS)
    matched = match_boolean(posts, rule["all_of"], rule["none_of"])
    newest = matched.orderBy(F.col("id").desc()).limit(limit).withColumn("query", F.lit(rule["query"]))
    return search.result_tweet_rows(newest, ts)

def parse_saved_searches(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each non-blank line of the query list turned into terms, or rejected with a reason."""
    return rules_op.parse_saved_searches(tables.saved_searches(spark, tables_dir))


def saved_search_matches(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All (distinct valid query, post) matches with the post's columns."""
    rule_df = rules_op.rules(tables.saved_searches(spark, tables_dir))
    return match_rules(rule_df, tables.posts(spark, tables_dir))


def saved_search_report(spark: SparkSession, tables_dir: str, report: Callable[[DataFrame], DataFrame]) -> DataFrame:
    """``report(saved_search_matches(...))`` for a report that never looks at the text of ``query``."""
    return per_search(rules_op.rules(tables.saved_searches(spark, tables_dir)), tables.posts(spark, tables_dir), report)


# Reference result of match_all_saved_searches in DuckDB SQL (brute force over all rules and posts).
MATCH_ALL_SAVED_SEARCHES_SQL = "WITH " + MATCHES_CTE + "SELECT query, id FROM matches"


PAGED_MATCHES_SQL = "WITH " + MATCHES_CTE + """,
ranked AS (
  SELECT query, id, row_number() OVER (PARTITION BY query ORDER BY id DESC) AS rank
  FROM matches WHERE id > 0
)
SELECT query, id, CAST(rank AS INTEGER) AS rank, CAST((rank - 1) // 100 AS INTEGER) AS page_no
FROM ranked WHERE rank <= 100
"""

CURRENT_CURSOR_SQL = "SELECT CAST(coalesce(max(id), 0) AS BIGINT) AS lastid FROM stored_tweets"

QUERY_MATCH_COUNTS_SQL = "WITH " + MATCHES_CTE + """,
cursor_id AS (SELECT coalesce(max(id), 0) AS c FROM stored_tweets),
line_counts AS (SELECT query, count(*) AS lines FROM valid_lines GROUP BY query),
counts AS (
  SELECT query, count(*) AS matches, count(*) FILTER (WHERE id > (SELECT c FROM cursor_id)) AS new_matches
  FROM matches GROUP BY query
)
SELECT l.query, l.lines, coalesce(c.matches, 0) AS matches, coalesce(c.new_matches, 0) AS new_matches,
  least(coalesce(c.new_matches, 0), 100) AS per_run,
  coalesce(c.new_matches, 0) - least(coalesce(c.new_matches, 0), 100) AS skipped
FROM line_counts l LEFT JOIN counts c USING (query)
"""

_RUN_TS_SQL = "TIMESTAMPTZ '2026-12-01 00:00:00+00'"
_TWEET_ROW_SQL = (
    "id, text, author_id, strftime(created_at AT TIME ZONE 'UTC', '%Y-%m-%dT%H:%M:%S.%gZ') AS created_at, "
    + _RUN_TS_SQL + " AS exec_timestamp, query, "
    "'https://twitter.com/twitter/status/' || CAST(id AS VARCHAR) AS url"
)

INGEST_INCREMENTAL_SQL = "WITH " + MATCHES_CTE + f""",
cursor_id AS (SELECT coalesce(max(id), 0) AS c FROM stored_tweets),
ranked AS (
  SELECT *, row_number() OVER (PARTITION BY query ORDER BY id DESC) AS rank FROM matches
  WHERE indexed_at <= {_RUN_TS_SQL} AND id > (SELECT c FROM cursor_id)
)
SELECT {_TWEET_ROW_SQL.replace("query, ", "v.query, ")}
FROM ranked JOIN valid_lines v USING (query) WHERE rank <= 100
"""

INGEST_INCREMENTAL_USERS_SQL = "WITH " + MATCHES_CTE + f""",
cursor_id AS (SELECT coalesce(max(id), 0) AS c FROM stored_tweets),
ranked AS (
  SELECT *, row_number() OVER (PARTITION BY query ORDER BY id DESC) AS rank FROM matches
  WHERE indexed_at <= {_RUN_TS_SQL} AND id > (SELECT c FROM cursor_id)
),
page_authors AS (SELECT DISTINCT query, (rank - 1) // 100 AS page_no, author_id FROM ranked WHERE rank <= 100)
SELECT CAST(a.author_id AS VARCHAR) AS id, a.name, a.username, {_RUN_TS_SQL} AS exec_timestamp
FROM page_authors p JOIN author_profiles a USING (author_id) JOIN valid_lines v USING (query)
"""

BACKFILL_NEW_QUERY_SQL = f"""
WITH p AS (
  SELECT *, {TOKENS_SQL} AS toks FROM post_corpus WHERE indexed_at <= {_RUN_TS_SQL} AND id > 0
)
SELECT {_TWEET_ROW_SQL.replace("query, ", "'(@Brightwave OR @Kestrel) lang:en -is:retweet' AS query, ")}
FROM p
WHERE list_has_any(toks, ['@brightwave', '@kestrel']) AND lang = 'en' AND NOT coalesce(is_retweet, false)
ORDER BY id DESC LIMIT 100
"""


def match_all_saved_searches(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every (saved search, post) match over the whole corpus, uncapped."""
    return saved_search_matches(spark, tables_dir).select("query", "id")


def paged_matches(
    spark: SparkSession, tables_dir: str, since_id: int = 0, max_tweets: int = 100
) -> DataFrame:
    """Each saved search's matches past ``since_id``, newest first, capped and paged."""
    rule_df = rules_op.rules(tables.saved_searches(spark, tables_dir))
    posts = tables.posts(spark, tables_dir).select(*search.POST_COLUMNS)
    return search.paged_matches(rule_df, posts, since_id, max_tweets, with_posts=False).select(
        "query", "id", "rank", "page_no"
    )


def current_cursor(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One row ``lastid``: the largest stored tweet id, 0 when the table is missing or empty."""
    return max_id_cursor(tables.stored_tweets(spark, tables_dir).select("id"))


def query_match_counts(
    spark: SparkSession, tables_dir: str, max_tweets: int = 100
) -> DataFrame:
    """Per saved search: lines, total matches, matches past the cursor, one run's share, skipped."""
    saved = tables.saved_searches(spark, tables_dir)
    cursor = read_cursor(spark, [tables.stored_tweets(spark, tables_dir)])
    cap = ranking.result_cap(max_tweets)
    lines = rules_op.valid_lines(saved).groupBy("query").agg(F.count(F.lit(1)).alias("lines"))
    posts = tables.posts(spark, tables_dir).withColumn("new", F.col("id") > F.lit(cursor))
    counts = match_counts(rules_op.rules(saved), posts, ["new"], few=True).groupBy("query").agg(
        F.sum("posts").alias("matches"), F.sum(F.when(F.col("new"), F.col("posts"))).alias("new_matches")
    )
    zero = F.lit(0).cast("bigint")
    return (
        lines.join(counts, "query", "left")
        .select(
            "query",
            "lines",
            F.coalesce("matches", zero).alias("matches"),
            F.coalesce("new_matches", zero).alias("new_matches"),
        )
        .withColumn("per_run", F.least(F.col("new_matches"), F.lit(cap).cast("bigint")))
        .withColumn("skipped", F.col("new_matches") - F.col("per_run"))
    )


def ingest_incremental(
    spark: SparkSession,
    tables_dir: str,
    run_ts: dt.datetime | str = ingest.DEFAULT_RUN_TS,
    max_tweets: int = 100,
) -> DataFrame:
    """One scheduled run past the stored cursor; returns the tweet rows it appended.

    The stored ``tweets`` table counts for the cursor; new rows go to a fresh
    destination folder so the input tables stay untouched.
    """
    return _incremental_run(spark, tables_dir, run_ts, max_tweets).tweets


def ingest_incremental_users(
    spark: SparkSession,
    tables_dir: str,
    run_ts: dt.datetime | str = ingest.DEFAULT_RUN_TS,
    max_tweets: int = 100,
) -> DataFrame:
    """The user rows appended by the same scheduled run as ``ingest_incremental``."""
    return _incremental_run(spark, tables_dir, run_ts, max_tweets).users


def _incremental_run(spark, tables_dir, run_ts, max_tweets) -> ingest.RunResult:
    return ingest.ingest_incremental(
        spark,
        tables.saved_searches(spark, tables_dir),
        tables.posts(spark, tables_dir),
        tables.authors(spark, tables_dir),
        destination=scratch_path(spark, "ingest-incremental"),
        history=[tables.stored_tweets(spark, tables_dir)],
        run_ts=run_ts,
        max_tweets=max_tweets,
    )


def search_envelopes(
    spark: SparkSession, tables_dir: str, since_id: int = 0, max_tweets: int = 100
) -> DataFrame:
    """One service-shaped response per valid saved-search line: pages of tweets, users and meta.

    The same envelopes the archive holds, built from the post table, so the
    archive jobs and the table search share one format.
    """
    saved = tables.saved_searches(spark, tables_dir)
    return search.search_envelopes(
        rules_op.valid_lines(saved),
        rules_op.rules(saved),
        tables.posts(spark, tables_dir),
        tables.authors(spark, tables_dir),
        since_id,
        max_tweets,
    )


def backfill_new_query(
    spark: SparkSession,
    tables_dir: str,
    query: str = "(@Brightwave OR @Kestrel) lang:en -is:retweet",
    since_id: int = 0,
    run_ts: dt.datetime | str = ingest.DEFAULT_RUN_TS,
    max_tweets: int = 100,
) -> DataFrame:
    """History for one newly added saved search from an explicit starting id."""
    return ingest.backfill_query(
        spark,
        query,
        tables.posts(spark, tables_dir),
        tables.authors(spark, tables_dir),
        destination=scratch_path(spark, "backfill"),
        since_id=since_id,
        run_ts=run_ts,
        max_tweets=max_tweets,
    ).tweets


def query_lint_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each rejected saved-search line with the reason and, where there is one, a rewrite that works."""
    return query_lint(tables.saved_searches(spark, tables_dir))


def scheduled_run_from_query_file(
    spark: SparkSession,
    query_file: str,
    posts: DataFrame,
    authors: DataFrame,
    destination: str,
    run_ts: dt.datetime | str = ingest.DEFAULT_RUN_TS,
    max_tweets: int = 100,
) -> DataFrame:
    """One scheduled run of the saved searches in a plain-text file; returns the tweets table after it.

    The tables in ``destination`` are created by the first run. Rejected lines
    are written to its folder ``rejected_queries`` with their reason.
    """
    lines = tables.query_list_text(spark, query_file)
    run = ingest.ingest_incremental(spark, lines, posts, authors, destination, run_ts=run_ts, max_tweets=max_tweets)
    run.rejected.select("line_no", "query", "error").write.mode("overwrite").parquet(f"{destination}/rejected_queries")
    return sinks.read_output(spark, destination, sinks.TWEETS)
