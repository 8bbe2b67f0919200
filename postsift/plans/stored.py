"""Jobs over the stored output tables: deduplication, user dimension, audits.

The stored ``tweets`` and ``users`` tables are append logs: the same post
appears under several queries and runs, replayed appends repeat rows, and
accounts are logged once per page and run. These jobs collapse, check and
enrich those logs.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructField, StructType, TimestampType

from postsift.functions.times import parse_iso_millis, utc_date
from postsift.functions.tweets import PERMALINK_PREFIX, int64_text
from postsift.operators import dimensions, ranking, rules as rules_op
from postsift.operators.asof import with_latest
from postsift.operators.match import match_rules
from postsift.plans import ingest
from postsift.plans.reference_parts import ARCHIVE_CTE, ARCHIVE_TWEET_ROW_SQL, MATCHES_CTE
from postsift.plans.reference_parts import utc_day as _day
from postsift.session import checkpointed, scratch_path
from postsift.sources import snapshots, tables

# Reference results in DuckDB SQL over the base tables, one per job below.
_FIRST_FETCH_CTE = """
first_rows AS (
  SELECT * FROM (
    SELECT *, row_number() OVER (PARTITION BY query, id ORDER BY exec_timestamp) AS rn FROM stored_tweets
  ) WHERE rn = 1
),
spans AS (
  SELECT query, id, min(exec_timestamp) AS first_seen, max(exec_timestamp) AS last_seen,
    count(DISTINCT exec_timestamp) AS fetches
  FROM stored_tweets GROUP BY query, id
)
"""

DEDUPE_STORED_TWEETS_SQL = "WITH " + _FIRST_FETCH_CTE + """
SELECT s.query, s.id, f.text, f.author_id, f.created_at, f.url, s.first_seen, s.last_seen, s.fetches
FROM spans s JOIN first_rows f USING (query, id)
"""

_ISO_OK = (
    "(regexp_full_match(created_at, '\\d{4}-\\d{2}-\\d{2}T\\d{2}:\\d{2}:\\d{2}\\.\\d{3}Z') "
    "AND try_strptime(created_at, '%Y-%m-%dT%H:%M:%S.%gZ') IS NOT NULL)"
)
_ISO_INSTANT = (
    f"CASE WHEN coalesce({_ISO_OK}, false) "
    "THEN timezone('UTC', try_strptime(created_at, '%Y-%m-%dT%H:%M:%S.%gZ')) END"
)

LATEST_USER_PROFILE_SQL = """
WITH ranked AS (
  SELECT *, row_number() OVER (PARTITION BY id ORDER BY exec_timestamp DESC, (name IS NOT NULL) DESC,
                                  name DESC, username DESC) AS rn,
    min(exec_timestamp) OVER (PARTITION BY id) AS first_seen,
    max(exec_timestamp) OVER (PARTITION BY id) AS last_seen,
    count(*) OVER (PARTITION BY id) AS rows
  FROM stored_users
)
SELECT id, name, username, first_seen, last_seen, rows FROM ranked WHERE rn = 1
"""

_PER_RUN_VALUE_CTE = """
per_run AS (
  SELECT id, exec_timestamp, name, username FROM (
    SELECT *, row_number() OVER (PARTITION BY id, exec_timestamp ORDER BY name DESC, username DESC) AS rn
    FROM stored_users WHERE name IS NOT NULL
  ) WHERE rn = 1
)
"""

USERS_SCD2_HISTORY_SQL = "WITH " + _PER_RUN_VALUE_CTE + """,
marked AS (
  SELECT *, lag(name) OVER w AS pn, lag(username) OVER w AS pu, lag(exec_timestamp) OVER w AS pt
  FROM per_run WINDOW w AS (PARTITION BY id ORDER BY exec_timestamp)
),
starts AS (
  SELECT id, name, username, exec_timestamp AS valid_from FROM marked
  WHERE pt IS NULL OR pn <> name OR pu <> username
)
SELECT id, name, username, valid_from,
  lead(valid_from) OVER (PARTITION BY id ORDER BY valid_from) AS valid_to,
  lead(valid_from) OVER (PARTITION BY id ORDER BY valid_from) IS NULL AS is_current
FROM starts
"""

USERNAME_CHANGES_SQL = """
WITH per_run AS (SELECT id, exec_timestamp, max(username) AS username FROM stored_users GROUP BY 1, 2),
marked AS (
  SELECT *, lag(username) OVER (PARTITION BY id ORDER BY exec_timestamp) AS old_username FROM per_run
)
SELECT id, old_username, username AS new_username, exec_timestamp AS changed_at
FROM marked WHERE old_username IS NOT NULL AND old_username <> username
"""

POSTS_WITH_HANDLE_AT_TIME_SQL = """
WITH log AS (
  SELECT id, exec_timestamp AS seen_at, max(username) AS username FROM stored_users GROUP BY ALL
),
earliest AS (SELECT id, min(seen_at) AS seen_at, arg_min(username, seen_at) AS username FROM log GROUP BY id)
SELECT p.id, p.author_id, p.created_at, CASE WHEN l.id IS NULL THEN e.username ELSE l.username END AS username,
  coalesce(l.seen_at, e.seen_at) AS seen_at
FROM post_corpus p
ASOF LEFT JOIN log l ON CAST(p.author_id AS VARCHAR) = l.id AND p.created_at >= l.seen_at
LEFT JOIN earliest e ON CAST(p.author_id AS VARCHAR) = e.id
"""

TWEETS_WITHOUT_USER_SQL = """
SELECT DISTINCT t.exec_timestamp, t.query, t.id, t.author_id
FROM stored_tweets t
WHERE NOT EXISTS (
  SELECT 1 FROM stored_users u
  WHERE u.exec_timestamp = t.exec_timestamp AND u.id = CAST(t.author_id AS VARCHAR)
)
"""

VALIDATE_STORED_TWEETS_SQL = f"""
WITH flags AS (
  SELECT
    count(*) FILTER (WHERE url <> 'https://twitter.com/twitter/status/' || CAST(id AS VARCHAR)) AS url_mismatch,
    count(*) FILTER (WHERE NOT coalesce({_ISO_OK}, false)) AS bad_created_at,
    count(*) FILTER (WHERE text IS NULL) AS null_text,
    count(*) - (SELECT count(*) FROM (SELECT DISTINCT * FROM stored_tweets)) AS repeat_row,
    count(*) FILTER (WHERE id NOT IN (SELECT id FROM post_corpus)) AS unknown_post
  FROM stored_tweets
)
SELECT 'url_mismatch' AS issue, url_mismatch AS rows FROM flags
UNION ALL SELECT 'bad_created_at', bad_created_at FROM flags
UNION ALL SELECT 'null_text', null_text FROM flags
UNION ALL SELECT 'repeat_row', repeat_row FROM flags
UNION ALL SELECT 'unknown_post', unknown_post FROM flags
"""

RUN_SUMMARY_SQL = """
WITH t AS (
  SELECT exec_timestamp, count(*) AS tweet_rows, count(DISTINCT id) AS posts, count(DISTINCT query) AS queries
  FROM stored_tweets GROUP BY 1
),
u AS (SELECT exec_timestamp, count(*) AS user_rows, count(DISTINCT id) AS users FROM stored_users GROUP BY 1)
SELECT coalesce(t.exec_timestamp, u.exec_timestamp) AS exec_timestamp,
  coalesce(tweet_rows, 0) AS tweet_rows, coalesce(posts, 0) AS posts, coalesce(queries, 0) AS queries,
  coalesce(user_rows, 0) AS user_rows, coalesce(users, 0) AS users
FROM t FULL OUTER JOIN u ON t.exec_timestamp = u.exec_timestamp
"""

TWEETS_WITH_AUTHOR_SQL = "WITH " + _FIRST_FETCH_CTE + f"""
SELECT f.query, f.id, f.author_id, a.username, a.name, {_ISO_INSTANT} AS created_at, s.first_seen
FROM first_rows f JOIN spans s USING (query, id) LEFT JOIN author_profiles a USING (author_id)
"""

PARTITION_TWEETS_BY_DAY_SQL = "WITH " + _FIRST_FETCH_CTE + f"""
SELECT s.query, s.id, f.text, f.author_id, f.created_at, s.first_seen, {_day(_ISO_INSTANT)} AS post_date
FROM spans s JOIN first_rows f USING (query, id)
"""

PURGE_REMOVED_CONTENT_SQL = """
SELECT * FROM stored_tweets s
WHERE EXISTS (SELECT 1 FROM post_corpus p WHERE p.id = s.id AND p.text IS NOT NULL)
  AND EXISTS (SELECT 1 FROM author_profiles a WHERE a.author_id = s.author_id AND NOT a.protected)
"""

CAP_SATURATION_SQL = """
SELECT query, exec_timestamp, count(DISTINCT id) AS posts, min(id) AS oldest_id, max(id) AS newest_id
FROM stored_tweets GROUP BY 1, 2 HAVING count(DISTINCT id) >= 100
"""

MISSED_POSTS_AUDIT_SQL = "WITH " + MATCHES_CTE + """,
ranges AS (SELECT query, min(id) AS lo, max(id) AS hi FROM stored_tweets GROUP BY query)
SELECT m.query, m.id, m.created_at, m.indexed_at, (m.indexed_at - m.created_at) > INTERVAL 1 HOUR AS late
FROM matches m JOIN ranges r ON r.query = m.query AND m.id BETWEEN r.lo AND r.hi
WHERE NOT EXISTS (SELECT 1 FROM stored_tweets s WHERE s.query = m.query AND s.id = m.id)
"""

REPLAY_RUN_COMPARISON_SQL = "WITH " + MATCHES_CTE + """,
runs AS (SELECT DISTINCT query, exec_timestamp FROM stored_tweets WHERE query IN (SELECT query FROM rules)),
expected AS (
  SELECT query, exec_timestamp, id FROM (
    SELECT r.query, r.exec_timestamp, m.id,
      row_number() OVER (PARTITION BY r.query, r.exec_timestamp ORDER BY m.id DESC) AS rn
    FROM runs r JOIN matches m ON m.query = r.query AND m.indexed_at <= r.exec_timestamp
  ) WHERE rn <= 100
),
stored AS (SELECT DISTINCT s.query, s.exec_timestamp, s.id FROM stored_tweets s JOIN runs USING (query, exec_timestamp)),
both_sets AS (
  SELECT coalesce(e.query, s.query) AS query, coalesce(e.exec_timestamp, s.exec_timestamp) AS exec_timestamp,
    e.id IS NOT NULL AS e, s.id IS NOT NULL AS s
  FROM expected e FULL OUTER JOIN stored s USING (query, exec_timestamp, id)
)
SELECT r.query, r.exec_timestamp,
  count(*) FILTER (WHERE b.e) AS expected, count(*) FILTER (WHERE b.s) AS stored,
  count(*) FILTER (WHERE b.e AND NOT b.s) AS missing, count(*) FILTER (WHERE b.s AND NOT b.e) AS extra
FROM runs r LEFT JOIN both_sets b USING (query, exec_timestamp)
GROUP BY r.query, r.exec_timestamp
"""

UPSERT_TWEETS_SQL = "WITH " + ARCHIVE_CTE + ", " + f"""
incoming AS (
  SELECT query, id, text, author_id, created_at, url, exec_timestamp,
    0 AS src, NULL AS archive_file, NULL AS line_no, NULL AS page_no, NULL AS pos
  FROM stored_tweets
  UNION ALL
  SELECT query, id, text, author_id, created_at, url, exec_timestamp, 1, archive_file, line_no, page_no, pos
  FROM (SELECT {ARCHIVE_TWEET_ROW_SQL}, archive_file, line_no, page_no, pos FROM archive_tweets)
),
ranked AS (
  SELECT *, row_number() OVER (PARTITION BY query, id
      ORDER BY exec_timestamp, src, archive_file, line_no, page_no, pos) AS rn,
    min(exec_timestamp) OVER (PARTITION BY query, id) AS first_seen,
    max(exec_timestamp) OVER (PARTITION BY query, id) AS last_seen
  FROM incoming
),
fetch_counts AS (SELECT query, id, count(DISTINCT exec_timestamp) AS fetches FROM incoming GROUP BY 1, 2)
SELECT r.query, r.id, r.text, r.author_id, r.created_at, r.url, r.first_seen, r.last_seen, f.fetches
FROM ranked r JOIN fetch_counts f USING (query, id) WHERE r.rn = 1
"""

PROFILE_DRIFT_SQL = "WITH logged AS (" + LATEST_USER_PROFILE_SQL + """)
SELECT a.author_id, l.username AS logged_username, a.username AS current_username,
  l.name AS logged_name, a.name AS current_name, l.last_seen
FROM logged l JOIN author_profiles a ON l.id = CAST(a.author_id AS VARCHAR)
WHERE l.username IS DISTINCT FROM a.username OR l.name IS DISTINCT FROM a.name
"""


def _count() -> F.Column:
    return F.count(F.lit(1))


def dedupe_tweets(stored: DataFrame) -> DataFrame:
    """One row per (query, id): values from the first fetch, first and last fetch, fetch count."""
    return stored.groupBy("query", "id").agg(
        F.min_by(F.struct("text", "author_id", "created_at", "url"), F.col("exec_timestamp")).alias("v"),
        F.min("exec_timestamp").alias("first_seen"),
        F.max("exec_timestamp").alias("last_seen"),
        F.count_distinct("exec_timestamp").alias("fetches"),
    ).select(
        "query",
        "id",
        "v.text",
        "v.author_id",
        "v.created_at",
        "v.url",
        "first_seen",
        "last_seen",
        "fetches",
    )


def dedupe_stored_tweets(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The append-only tweets log collapsed to one row per saved search and post."""
    return dedupe_tweets(tables.stored_tweets(spark, tables_dir))


def merge_tweets(stored: DataFrame, archive_rows: DataFrame) -> DataFrame:
    """Deduplicated (query, id) table over stored rows and newly flattened archive rows.

    ``archive_rows`` carries ``archive_file, line_no, page_no, pos`` besides the
    tweet columns. At the first fetch time a stored row wins over an archive
    row, and among archive rows the smallest location wins. The result is a
    function of its inputs, so merging the same rows again changes nothing.
    """
    cols = ["query", "id", "text", "author_id", "created_at", "url", "exec_timestamp"]
    s = stored.select(
        *cols,
        F.lit(0).alias("_src"),
        F.lit(None).cast("string").alias("archive_file"),
        F.lit(None).cast("int").alias("line_no"),
        F.lit(None).cast("int").alias("page_no"),
        F.lit(None).cast("int").alias("pos"),
    )
    a = archive_rows.select(*cols, F.lit(1).alias("_src"), "archive_file", "line_no", "page_no", "pos")
    both = s.unionByName(a)
    order = F.struct("exec_timestamp", "_src", "archive_file", "line_no", "page_no", "pos")
    return both.groupBy("query", "id").agg(
        F.min_by(F.struct("text", "author_id", "created_at", "url"), order).alias("v"),
        F.min("exec_timestamp").alias("first_seen"),
        F.max("exec_timestamp").alias("last_seen"),
        F.collect_set("exec_timestamp").alias("runs"),
    ).select("query", "id", "v.*", "first_seen", "last_seen", "runs")


def upsert_matches(table: DataFrame, merged: DataFrame) -> DataFrame:
    """Updates the rows of ``table`` whose (query, id) is in ``merged`` and inserts the others.

    Both have the columns of ``merge_tweets``. The values of the earliest fetch
    stay, the table's own if both are as early. The fetch times are kept as a
    set, so merging a run again changes nothing, whatever the order of runs.
    """
    values = ["query", "id", "text", "author_id", "created_at", "url"]
    old = table.select(F.struct(*values, "first_seen", "last_seen", "runs").alias("old"))
    new = merged.select(F.struct(*values, "first_seen", "last_seen", "runs").alias("new"))
    # Archived responses may lack their query; such rows have a key like any other.
    same = F.col("old.query").eqNullSafe(F.col("new.query")) & (F.col("old.id") == F.col("new.id"))
    stays = F.col("new").isNull() | F.coalesce(F.col("old.first_seen") <= F.col("new.first_seen"), F.lit(False))
    none = F.array().cast("array<timestamp>")
    return (
        old.join(new, same, "full_outer")
        .withColumn("v", F.when(stays, F.col("old")).otherwise(F.col("new")))
        .select(
            *[F.col(f"v.{c}").alias(c) for c in values],
            F.least("old.first_seen", "new.first_seen").alias("first_seen"),
            F.greatest("old.last_seen", "new.last_seen").alias("last_seen"),
            F.array_union(F.coalesce("old.runs", none), F.coalesce("new.runs", none)).alias("runs"),
        )
    )


def upsert_tweets(
    spark: SparkSession,
    tables_dir: str,
    run_ts: dt.datetime | str = ingest.DEFAULT_RUN_TS,
    destination: str | None = None,
) -> DataFrame:
    """Stored tweets and this run's archive tweets merged into a table keyed by (query, id).

    The table is kept in ``destination``, by default a new folder. A run that is
    merged again, for example after a stop, leaves it as it is.
    """
    from postsift.plans.archive import archive_tweet_rows_with_location

    destination = destination or scratch_path(spark, "tweets-merged")
    merged = merge_tweets(
        tables.stored_tweets(spark, tables_dir),
        archive_tweet_rows_with_location(spark, tables_dir, run_ts),
    )
    table = snapshots.read_snapshot(spark, destination, merged.schema)
    result = snapshots.write_snapshot(upsert_matches(table, merged), destination)
    return result.withColumn("fetches", F.size("runs").cast("bigint")).drop("runs")


def latest_profiles(users: DataFrame) -> DataFrame:
    """One row per users-log id with the latest name and handle (non-null names preferred)."""
    latest = F.max(
        F.struct(
            F.col("exec_timestamp").alias("t"),
            F.col("name").isNotNull().alias("named"),
            F.col("name").alias("name"),
            F.col("username").alias("username"),
        )
    )
    return users.groupBy("id").agg(
        latest.alias("v"),
        F.min("exec_timestamp").alias("first_seen"),
        F.max("exec_timestamp").alias("last_seen"),
        _count().alias("rows"),
    ).select("id", "v.name", "v.username", "first_seen", "last_seen", "rows")


def latest_user_profile(spark: SparkSession, tables_dir: str, destination: str | None = None) -> DataFrame:
    """Current user dimension, one row per account, brought up to date with the users log.

    The dimension is kept in ``destination``, by default a new folder. Beside
    its accounts it has a row for each run that was merged, so runs may reach
    the log in any order, and merging one again changes nothing.
    """
    destination = destination or scratch_path(spark, "users-dimension")
    log = tables.stored_users(spark, tables_dir)
    accounts = latest_profiles(log)
    table = snapshots.read_snapshot(spark, destination, StructType([*accounts.schema, StructField("merged_run", TimestampType())]))
    merged = table.where("merged_run is not null").select("merged_run")
    new = log.join(F.broadcast(merged), F.col("exec_timestamp") == F.col("merged_run"), "left_anti")  # one row per run
    dimension = dimensions.upsert_latest(table.where("merged_run is null"), latest_profiles(new))
    runs = new.select(F.col("exec_timestamp").alias("merged_run")).distinct().unionAll(merged)
    written = snapshots.write_snapshot(dimension.unionByName(runs, allowMissingColumns=True), destination)
    return written.where("merged_run is null").drop("merged_run")


def users_scd2_history(spark: SparkSession, tables_dir: str, destination: str | None = None) -> DataFrame:
    """Versions of each account's (name, handle) with validity intervals, merged into a history table.

    The table is kept in ``destination``, by default a new folder; see
    ``dimensions.merge_history`` for what a repeated run does.
    """
    destination = destination or scratch_path(spark, "users-history")
    values = dimensions.per_run_values(tables.stored_users(spark, tables_dir))
    history = snapshots.read_snapshot(spark, destination, dimensions.history_from_values(values).schema)
    return snapshots.write_snapshot(dimensions.merge_history(history, values), destination)


def username_changes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Consecutive runs of an account whose handle differs, with old and new handle."""
    per_run = (
        tables.stored_users(spark, tables_dir)
        .groupBy("id", "exec_timestamp")
        .agg(F.max("username").alias("username"))
    )
    w = Window.partitionBy("id").orderBy("exec_timestamp")
    return (
        per_run.withColumn("old_username", F.lag("username").over(w))
        .where(F.col("old_username").isNotNull() & (F.col("old_username") != F.col("username")))
        .select(
            "id",
            "old_username",
            F.col("username").alias("new_username"),
            F.col("exec_timestamp").alias("changed_at"),
        )
    )


def posts_with_handle_at_time(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every post with the handle that its author had when it was written.

    The handle is that of the author's latest logged run at or before the post,
    or of the first run that logged the author if there is none. ``seen_at``
    names that run. Authors who were never logged have neither.
    """
    posts = tables.posts(spark, tables_dir).select(
        "id", "author_id", "created_at", int64_text("author_id").alias("account"), F.col("created_at").alias("at")
    )
    log = tables.stored_users(spark, tables_dir).groupBy(F.col("id").alias("account"), F.col("exec_timestamp").alias("at"))
    found = with_latest(posts, log.agg(F.max("username").alias("username")), "account", "at")
    return found.select("id", "author_id", "created_at", "entry.username", F.col("entry.at").alias("seen_at"))


def tweets_without_user(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stored tweet rows whose author has no users row from the same run."""
    t = (
        tables.stored_tweets(spark, tables_dir)
        .select("exec_timestamp", "query", "id", "author_id")
        .dropDuplicates(["exec_timestamp", "query", "id"])
    )
    u = tables.stored_users(spark, tables_dir).select(
        F.col("exec_timestamp").alias("u_ts"), F.col("id").alias("u_id")
    ).distinct()
    cond = (F.col("exec_timestamp") == F.col("u_ts")) & (int64_text("author_id") == F.col("u_id"))
    return t.join(u, cond, "left_anti")


def validate_stored_tweets(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Row counts breaking each promise of the tweets table, one row per issue.

    Identical rows are grouped first, so every rule is evaluated once per
    distinct row and weighted by its multiplicity; one aggregation then yields
    all five counts.
    """
    st = tables.stored_tweets(spark, tables_dir)
    grouped = st.groupBy(*st.columns).agg(_count().alias("k"))
    known = tables.posts(spark, tables_dir).select("id", F.lit(True).alias("known"))
    g = grouped.join(known, "id", "left")
    k = F.col("k")

    def rows_where(cond: F.Column) -> F.Column:
        return F.coalesce(F.sum(F.when(cond, k)), F.lit(0)).cast("bigint")

    counts = g.agg(
        rows_where(F.col("url") != F.concat(F.lit(PERMALINK_PREFIX), int64_text("id"))).alias("url_mismatch"),
        rows_where(parse_iso_millis("created_at").isNull()).alias("bad_created_at"),
        rows_where(F.col("text").isNull()).alias("null_text"),
        F.coalesce(F.sum(k - 1), F.lit(0)).cast("bigint").alias("repeat_row"),
        rows_where(F.col("known").isNull()).alias("unknown_post"),
    )
    issues = ["url_mismatch", "bad_created_at", "null_text", "repeat_row", "unknown_post"]
    return counts.select(
        F.inline(F.array(*[F.struct(F.lit(n).alias("issue"), F.col(n).alias("rows")) for n in issues]))
    )


def run_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rows, distinct posts, queries and users each run appended to the two tables."""
    t = tables.stored_tweets(spark, tables_dir).groupBy("exec_timestamp").agg(
        _count().alias("tweet_rows"),
        F.count_distinct("id").alias("posts"),
        F.count_distinct("query").alias("queries"),
    )
    u = tables.stored_users(spark, tables_dir).groupBy("exec_timestamp").agg(
        _count().alias("user_rows"), F.count_distinct("id").alias("users")
    )
    zero = F.lit(0).cast("bigint")
    return t.join(u, "exec_timestamp", "full_outer").select(
        "exec_timestamp",
        *[F.coalesce(c, zero).alias(c) for c in ["tweet_rows", "posts", "queries", "user_rows", "users"]],
    )


def tweets_with_author(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Deduplicated stored matches with the author's current handle and name."""
    d = tables.stored_tweets(spark, tables_dir).groupBy("query", "id").agg(
        F.min_by(F.struct("author_id", "created_at"), F.col("exec_timestamp")).alias("v"),
        F.min("exec_timestamp").alias("first_seen"),
    )
    profiles = tables.authors(spark, tables_dir).select("author_id", "username", "name")
    return (
        d.select("query", "id", F.col("v.author_id").alias("author_id"), F.col("v.created_at").alias("ca"), "first_seen")
        .join(profiles, "author_id", "left")
        .select(
            "query",
            "id",
            "author_id",
            "username",
            "name",
            parse_iso_millis("ca").alias("created_at"),
            "first_seen",
        )
    )


TWEETS_BY_DAY = (
    "query string, id bigint, text string, author_id bigint, created_at string, first_seen timestamp, post_date date"
)


def partition_by_day(deduped: DataFrame, destination: str) -> None:
    """Writes deduplicated tweets partitioned by UTC posting day, replacing only days present.

    Rows are brought together by day first, a busy day in several parts, so the
    number of files follows the size of each day.
    """
    (
        deduped.withColumn("post_date", utc_date(parse_iso_millis("created_at")))
        .select("query", "id", "text", "author_id", "created_at", "first_seen", "post_date")
        .hint("rebalance", F.col("post_date"))
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy("post_date")
        .parquet(destination)
    )


def partition_tweets_by_day(spark: SparkSession, tables_dir: str, destination: str | None = None) -> DataFrame:
    """Deduplicated tweets written into the day-partitioned folder ``destination``, read back."""
    destination = destination or scratch_path(spark, "tweets-by-day")
    partition_by_day(dedupe_stored_tweets(spark, tables_dir), destination)
    return spark.read.schema(TWEETS_BY_DAY).parquet(destination)


def purge_removed_content(spark: SparkSession, tables_dir: str, destination: str | None = None) -> DataFrame:
    """Stored tweets without those that are no longer public on the service.

    A tweet goes if its post was deleted or withheld, or if its author is
    suspended or protected; a user row goes with its account. ``destination``, by
    default a new folder, receives the tables ``tweets`` and ``users`` that remain
    and ``purged``, the removed post ids with their reason and without text.
    """
    destination = destination or scratch_path(spark, "purge")
    posts = tables.posts(spark, tables_dir).select("id", F.col("text").isNull().alias("withheld"))
    accounts = tables.authors(spark, tables_dir).select("author_id", "protected")
    stored = tables.stored_tweets(spark, tables_dir)
    reason = (
        F.when(F.col("withheld").isNull(), "deleted")
        .when(F.col("withheld"), "withheld")
        .when(F.col("protected").isNull(), "suspended")
        .when(F.col("protected"), "protected")
    )
    judged = stored.join(posts, "id", "left").join(accounts, "author_id", "left").withColumn("reason", reason)
    purged = judged.where(F.col("reason").isNotNull()).select("id", "reason").distinct()
    public = accounts.where("not protected").select(int64_text("author_id").alias("id"))
    snapshots.write_snapshot(purged, f"{destination}/purged")
    snapshots.write_snapshot(
        tables.stored_users(spark, tables_dir).join(public, "id", "left_semi"), f"{destination}/users"
    )
    return snapshots.write_snapshot(
        judged.where(F.col("reason").isNull()).select(*stored.columns), f"{destination}/tweets"
    )


def cap_saturation(spark: SparkSession, tables_dir: str, cap: int = 100) -> DataFrame:
    """Stored (query, run) groups holding at least ``cap`` distinct posts."""
    return (
        tables.stored_tweets(spark, tables_dir)
        .groupBy("query", "exec_timestamp")
        .agg(
            F.count_distinct("id").alias("posts"),
            F.min("id").alias("oldest_id"),
            F.max("id").alias("newest_id"),
        )
        .where(F.col("posts") >= cap)
    )


def _stored_rules(spark: SparkSession, tables_dir: str) -> tuple[DataFrame, DataFrame]:
    """Rules of valid saved searches that appear verbatim in the stored tweets, and those tweets."""
    stored = tables.stored_tweets(spark, tables_dir)
    stored_queries = stored.select("query").distinct()
    rule_df = rules_op.rules(tables.saved_searches(spark, tables_dir)).join(stored_queries, "query")
    return rule_df, stored


def missed_posts_audit(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Matches inside a stored query's stored id range that never reached the tweets table."""
    rule_df, stored = _stored_rules(spark, tables_dir)
    ranges = stored.groupBy("query").agg(F.min("id").alias("lo"), F.max("id").alias("hi"))
    posts = tables.posts(spark, tables_dir).select(
        "id", "text", "lang", "is_retweet", "created_at", "indexed_at"
    )
    m = match_rules(rule_df, posts).join(ranges, "query").where(F.col("id").between(F.col("lo"), F.col("hi")))
    have = stored.select("query", "id").distinct()
    return m.join(have, ["query", "id"], "left_anti").select(
        "query",
        "id",
        "created_at",
        "indexed_at",
        ((F.unix_micros("indexed_at") - F.unix_micros("created_at")) > 3600 * 1_000_000).alias("late"),
    )


def replay_run_comparison(spark: SparkSession, tables_dir: str, cap: int = 100) -> DataFrame:
    """Per stored (query, run): what the search should have returned at that time versus what was stored.

    The expected set of a run at time T is the ``cap`` largest matching ids
    indexed by T. Runs and matches are cut into UTC-day chunks. The state at a
    chunk's start is the top ``cap`` of the per-chunk top ``cap`` of every earlier
    chunk; inside the chunk each run adds only the matches indexed that day
    up to its own time. No run ever joins the whole history of its query.
    """
    rule_df, stored = _stored_rules(spark, tables_dir)
    runs = stored.select("query", "exec_timestamp").distinct().join(rule_df.select("query"), "query")
    runs = runs.withColumn("chunk", utc_date("exec_timestamp"))
    posts = tables.posts(spark, tables_dir).select("id", "text", "lang", "is_retweet", "indexed_at")
    # The matches feed both the per-chunk summaries and the in-chunk candidates.
    m = (
        match_rules(rule_df, posts)
        .select("query", "id", "indexed_at")
        .withColumn("chunk", utc_date("indexed_at"))
        .transform(checkpointed)
    )
    summary = ranking.top_k(m, ["query", "chunk"], [F.col("id").desc()], cap).select(
        "query", F.col("chunk").alias("m_chunk"), "id"
    )
    run_chunks = runs.select("query", "chunk").distinct()
    start_state = ranking.top_k(
        run_chunks.join(summary, "query").where(F.col("m_chunk") < F.col("chunk")),
        ["query", "chunk"],
        [F.col("id").desc()],
        cap,
    ).select("query", "chunk", "id")
    from_state = runs.join(start_state, ["query", "chunk"]).select("query", "exec_timestamp", "id")
    in_chunk = (
        runs.join(m, ["query", "chunk"])
        .where(F.col("indexed_at") <= F.col("exec_timestamp"))
        .select("query", "exec_timestamp", "id")
    )
    expected = ranking.top_k(
        from_state.unionByName(in_chunk),
        ["query", "exec_timestamp"],
        [F.col("id").desc()],
        cap,
    ).select("query", "exec_timestamp", "id", F.lit(True).alias("exp"))
    got = (
        stored.join(rule_df.select("query"), "query")
        .select("query", "exec_timestamp", "id")
        .distinct()
        .withColumn("sto", F.lit(True))
    )
    both = expected.join(got, ["query", "exec_timestamp", "id"], "full_outer")
    e, s = F.coalesce("exp", F.lit(False)), F.coalesce("sto", F.lit(False))
    result = both.groupBy("query", "exec_timestamp").agg(
        F.count(F.when(e, True)).alias("expected"),
        F.count(F.when(s, True)).alias("stored"),
        F.count(F.when(e & ~s, True)).alias("missing"),
        F.count(F.when(s & ~e, True)).alias("extra"),
    )
    return result.join(runs.select("query", "exec_timestamp"), ["query", "exec_timestamp"])


def profile_drift(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Accounts whose last logged name or handle differs from their current profile."""
    logged = latest_profiles(tables.stored_users(spark, tables_dir))
    profiles = tables.authors(spark, tables_dir).select(
        "author_id", F.col("username").alias("current_username"), F.col("name").alias("current_name")
    )
    joined = logged.join(profiles, F.col("id") == int64_text("author_id"))
    differs = ~F.col("username").eqNullSafe(F.col("current_username")) | ~F.col("name").eqNullSafe(
        F.col("current_name")
    )
    return joined.where(differs).select(
        "author_id",
        F.col("username").alias("logged_username"),
        "current_username",
        F.col("name").alias("logged_name"),
        "current_name",
        "last_seen",
    )
