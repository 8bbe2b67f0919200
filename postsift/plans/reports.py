"""Reports over the post corpus and the saved searches' matches.

Aggregations are hash aggregations with map-side partial combine, so a hot
handle, author or query is pre-aggregated before its shuffle. Per-group top-k
uses the two-level ``ranking.top_k``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from postsift.functions.text import mentions, words
from postsift.functions.times import MICROS_PER_HOUR, utc_date, utc_hour
from postsift.operators import quantiles, ranking, rules as rules_op, sessions
from postsift.operators.counts import daily_members, first_matches, match_counts, numbered_posts, shared_matches
from postsift.operators.match import DEFAULT_BROADCAST_RULE_LIMIT, RuleTable, broadcast_if_small, match_with_rule_table, send_rules
from postsift.plans.reference_parts import MATCHES_CTE, PARSED_LINES_CTE, POST_MENTIONS_CTE, TOKENS_SQL
from postsift.plans.reference_parts import utc_day as _day
from postsift.plans.reference_parts import utc_hour as _hour
from postsift.plans.search import saved_search_report
from postsift.session import checkpointed
from postsift.sources import tables

# Reference results in DuckDB SQL over the base tables, one per job below.
MENTION_VOLUME_DAILY_SQL = (
    "WITH " + POST_MENTIONS_CTE
    + f"SELECT {_day('created_at')} AS day, mention, count(*) AS posts FROM post_mentions GROUP BY 1, 2"
)

QUERY_VOLUME_HOURLY_SQL = (
    "WITH " + MATCHES_CTE
    + f"SELECT query, {_hour('created_at')} AS hour, count(*) AS posts FROM matches GROUP BY 1, 2"
)

TOP_AUTHORS_PER_QUERY_SQL = "WITH " + MATCHES_CTE + """,
per_author AS (SELECT query, author_id, count(*) AS posts FROM matches GROUP BY 1, 2),
ranked AS (
  SELECT *, row_number() OVER (PARTITION BY query ORDER BY posts DESC, author_id) AS rank
  FROM per_author
)
SELECT r.query, CAST(r.rank AS INTEGER) AS rank, r.author_id, r.posts, a.username
FROM ranked r LEFT JOIN author_profiles a USING (author_id)
WHERE r.rank <= 10
"""

ENGAGEMENT_BY_QUERY_SQL = "WITH " + MATCHES_CTE + """
SELECT query, count(*) AS posts,
  CAST(coalesce(sum(public_metrics.retweet_count), 0) AS BIGINT) AS retweets,
  CAST(coalesce(sum(public_metrics.reply_count), 0) AS BIGINT) AS replies,
  CAST(coalesce(sum(public_metrics.like_count), 0) AS BIGINT) AS likes,
  CAST(coalesce(sum(public_metrics.quote_count), 0) AS BIGINT) AS quotes,
  CAST(coalesce(sum(public_metrics.impression_count), 0) AS BIGINT) AS impressions,
  avg(public_metrics.like_count) AS mean_likes
FROM matches GROUP BY query
"""

LANGUAGE_MIX_PER_QUERY_SQL = "WITH " + MATCHES_CTE + """
SELECT query, lang, count(*) AS posts, count(*) FILTER (WHERE is_retweet) AS retweets,
  CAST(count(*) AS DOUBLE) / sum(count(*)) OVER (PARTITION BY query) AS share
FROM matches GROUP BY query, lang
"""

QUERY_OVERLAP_SQL = "WITH " + MATCHES_CTE + """,
sizes AS (SELECT query, count(*) AS n FROM matches GROUP BY query),
shared AS (
  SELECT a.query AS query_a, b.query AS query_b, count(*) AS shared
  FROM matches a JOIN matches b ON a.id = b.id AND a.query < b.query
  GROUP BY 1, 2
)
SELECT s.query_a, s.query_b, s.shared, s.shared / (x.n + y.n - s.shared) AS jaccard
FROM shared s JOIN sizes x ON x.query = s.query_a JOIN sizes y ON y.query = s.query_b
"""

AUTHOR_ACTIVITY_SQL = """
SELECT p.author_id, count(*) AS posts, count(*) FILTER (WHERE p.is_retweet) AS retweets,
  min(p.created_at) AS first_post, max(p.created_at) AS last_post,
  CAST(coalesce(sum(p.public_metrics.like_count), 0) AS BIGINT) AS likes,
  bool_or(a.author_id IS NOT NULL) AS has_profile, any_value(a.username) AS username
FROM post_corpus p LEFT JOIN author_profiles a USING (author_id)
GROUP BY p.author_id
"""

TOP_TERMS_PER_DAY_SQL = f"""
WITH post_words AS (
  SELECT id, {_day('created_at')} AS day,
    unnest(list_distinct(list_filter({TOKENS_SQL}, lambda t: NOT starts_with(t, '@')))) AS word
  FROM post_corpus
),
counted AS (SELECT day, word, count(*) AS posts FROM post_words GROUP BY 1, 2),
ranked AS (SELECT *, row_number() OVER (PARTITION BY day ORDER BY posts DESC, word) AS rank FROM counted)
SELECT day, CAST(rank AS INTEGER) AS rank, word, posts FROM ranked WHERE rank <= 20
"""

EDITED_POSTS_SQL = """
SELECT id, edit_history_tweet_ids[1] AS original_id, CAST(len(edit_history_tweet_ids) AS INTEGER) AS versions,
  CAST(floor(((id >> 22) - (edit_history_tweet_ids[1] >> 22)) / 60000) AS BIGINT) AS minutes_to_last_edit
FROM post_corpus WHERE len(edit_history_tweet_ids) > 1
"""

INDEXING_LAG_STATS_SQL = f"""
WITH lags AS (
  SELECT {_day('created_at')} AS day, epoch_us(indexed_at) - epoch_us(created_at) AS lag FROM post_corpus
),
ranked AS (
  SELECT day, lag, row_number() OVER (PARTITION BY day ORDER BY lag) AS rn,
    count(*) OVER (PARTITION BY day) AS n
  FROM lags
)
SELECT day, count(*) AS posts, count(*) FILTER (WHERE lag > 3600000000) AS late_posts,
  max(lag) FILTER (WHERE rn = greatest(ceil(0.5 * n), 1)) / 1e6 AS p50_lag,
  max(lag) FILTER (WHERE rn = greatest(ceil(0.99 * n), 1)) / 1e6 AS p99_lag,
  max(lag) / 1e6 AS max_lag
FROM ranked GROUP BY day
"""

SHARE_OF_VOICE_DAILY_SQL = "WITH " + PARSED_LINES_CTE + ", " + POST_MENTIONS_CTE + f""",
tracked AS (
  SELECT DISTINCT h AS handle FROM (SELECT unnest(flatten(all_of)) AS h FROM valid_lines) WHERE starts_with(h, '@')
),
hits AS (
  SELECT m.id, {_day('m.created_at')} AS day, m.mention AS handle
  FROM post_mentions m JOIN tracked t ON m.mention = t.handle
),
totals AS (SELECT day, count(DISTINCT id) AS total FROM hits GROUP BY day)
SELECT h.day, h.handle, count(*) AS posts, count(*) / any_value(t.total) AS share
FROM hits h JOIN totals t USING (day) GROUP BY h.day, h.handle
"""

NEW_AUTHORS_DAILY_SQL = "WITH " + MATCHES_CTE + f""",
firsts AS (SELECT query, author_id, {_day('min(created_at)')} AS first_day FROM matches GROUP BY 1, 2),
daily AS (SELECT DISTINCT query, {_day('created_at')} AS day, author_id FROM matches)
SELECT d.query, d.day, count(*) AS authors, count(*) FILTER (WHERE f.first_day = d.day) AS new_authors
FROM daily d JOIN firsts f USING (query, author_id) GROUP BY d.query, d.day
"""

TOP_POSTS_PER_QUERY_DAILY_SQL = "WITH " + MATCHES_CTE + f""",
ranked AS (
  SELECT query, {_day('created_at')} AS day, id, author_id, public_metrics.like_count AS like_count,
    row_number() OVER (PARTITION BY query, {_day('created_at')}
                       ORDER BY coalesce(public_metrics.like_count, 0) DESC, id DESC) AS rank
  FROM matches
)
SELECT query, day, CAST(rank AS INTEGER) AS rank, id, author_id, like_count FROM ranked WHERE rank <= 5
"""

MENTION_BURST_DETECTION_SQL = "WITH " + POST_MENTIONS_CTE + f""",
hourly AS (
  SELECT {_hour('created_at')} AS hour, mention, count(*) AS posts FROM post_mentions GROUP BY 1, 2
),
based AS (
  SELECT hour, mention, posts,
    coalesce(sum(posts) OVER (PARTITION BY mention ORDER BY CAST(epoch(hour) / 3600 AS BIGINT)
                              RANGE BETWEEN 24 PRECEDING AND 1 PRECEDING), 0) / 24.0 AS baseline
  FROM hourly
)
SELECT hour, mention, posts, baseline FROM based WHERE posts >= 20 AND posts >= 3 * baseline
"""

AUTHOR_POSTING_SESSIONS_SQL = """
WITH ordered AS (
  SELECT author_id, created_at,
    CASE WHEN lag(created_at) OVER w IS NULL
           OR created_at - lag(created_at) OVER w > INTERVAL 30 MINUTE THEN 1 ELSE 0 END AS new_session
  FROM post_corpus WINDOW w AS (PARTITION BY author_id ORDER BY created_at)
),
numbered AS (
  SELECT *, sum(new_session) OVER (PARTITION BY author_id ORDER BY created_at
                                   ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS sid
  FROM ordered
)
SELECT author_id, min(created_at) AS session_start, max(created_at) AS session_end, count(*) AS posts
FROM numbered GROUP BY author_id, sid
"""


def _count() -> F.Column:
    return F.count(F.lit(1))


def post_mentions(posts: DataFrame) -> DataFrame:
    """One row per (post, distinct mention): the post's columns plus ``mention``."""
    return posts.select("*", F.explode(mentions("text")).alias("mention"))


def mention_volume_daily(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Posts per (UTC day, mention) across the whole corpus."""
    p = tables.posts(spark, tables_dir).select("id", "created_at", "text")
    return (
        post_mentions(p)
        .groupBy(utc_date("created_at").alias("day"), "mention")
        .agg(_count().alias("posts"))
    )


def query_volume_hourly(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Matching posts per (saved search, UTC hour)."""
    searches = rules_op.rules(tables.saved_searches(spark, tables_dir))
    return match_counts(searches, tables.posts(spark, tables_dir).withColumn("hour", utc_hour("created_at")), ["hour"])


def top_authors_per_query(spark: SparkSession, tables_dir: str, k: int = 10) -> DataFrame:
    """The ``k`` authors with most matches per saved search, ties by smaller id, with handles."""
    most = [F.col("posts").desc(), F.col("author_id").asc()]
    searches = rules_op.rules(tables.saved_searches(spark, tables_dir))
    counts = match_counts(searches, tables.posts(spark, tables_dir), ["author_id"], most=k)
    top = ranking.top_k(counts, ["query"], most, k)
    profiles = tables.authors(spark, tables_dir).select("author_id", "username")
    return top.join(profiles, "author_id", "left").select(
        "query", F.col("rank").cast("int").alias("rank"), "author_id", "posts", "username"
    )


def engagement_by_query(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Posts and summed engagement counts per saved search; nulls add nothing."""
    pm = F.col("public_metrics")

    def total(field: str) -> F.Column:
        return F.coalesce(F.sum(pm[field]), F.lit(0)).cast("bigint")

    totals = [
        _count().alias("posts"),
        total("retweet_count").alias("retweets"),
        total("reply_count").alias("replies"),
        total("like_count").alias("likes"),
        total("quote_count").alias("quotes"),
        total("impression_count").alias("impressions"),
        F.avg(pm["like_count"]).alias("mean_likes"),
    ]
    return saved_search_report(spark, tables_dir, lambda m: m.groupBy("query").agg(*totals))


def language_mix_per_query(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Matches per (saved search, language) with retweets and the share of the query's total."""
    searches = rules_op.rules(tables.saved_searches(spark, tables_dir))
    counts = match_counts(searches, tables.posts(spark, tables_dir), ["lang", "is_retweet"], few=True)
    retweets = F.coalesce(F.sum(F.when(F.col("is_retweet"), F.col("posts"))), F.lit(0)).alias("retweets")
    per_lang = counts.groupBy("query", "lang").agg(F.sum("posts").alias("posts"), retweets)
    total = F.sum("posts").over(Window.partitionBy("query"))
    return per_lang.withColumn("share", F.col("posts") / total)


def query_overlap(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Shared matches and Jaccard similarity for every pair of saved searches that overlap.

    Posts are counted once for each different set of terms that searches name;
    no row is made for a match.
    """
    searches = send_rules(rules_op.rules(tables.saved_searches(spark, tables_dir)))
    posts = tables.posts(spark, tables_dir).select("id", "text", "lang", "is_retweet")
    if isinstance(searches, RuleTable):
        m = match_with_rule_table(searches, posts).select("query", "id").distinct().transform(checkpointed)
        a, b = m.withColumnRenamed("query", "query_a"), m.withColumnRenamed("query", "query_b")
        same = F.col("a.id").eqNullSafe(F.col("b.id")) & (F.col("query_a") <= F.col("query_b"))
        both = a.alias("a").join(b.alias("b"), same).groupBy("query_a", "query_b").agg(_count().alias("shared"))
    else:
        numbered = numbered_posts(searches, posts).dropDuplicates(["id", "known"])
        counts = shared_matches(searches, numbered.where(F.size("known") > 0))
        a, b = (searches.names.select(F.col("search").alias(c), F.col("query").alias(f"query_{c}")) for c in "ab")
        both = counts.join(F.broadcast(a), "a").join(F.broadcast(b), "b").select("query_a", "query_b", F.col("posts").alias("shared"))
    both = checkpointed(both)
    sizes = both.where("query_a = query_b")
    a = sizes.select("query_a", F.col("shared").alias("n_a"))
    b = sizes.select("query_b", F.col("shared").alias("n_b"))
    jaccard = F.col("shared") / (F.col("n_a") + F.col("n_b") - F.col("shared"))
    pairs = both.where("query_a < query_b").join(a, "query_a").join(b, "query_b")
    return pairs.select("query_a", "query_b", "shared", jaccard.alias("jaccard"))


def author_activity(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per author: posts, retweets, first and last post, total likes, profile presence and handle."""
    p = tables.posts(spark, tables_dir)
    per_author = p.groupBy("author_id").agg(
        _count().alias("posts"),
        F.count(F.when(F.col("is_retweet"), True)).alias("retweets"),
        F.min("created_at").alias("first_post"),
        F.max("created_at").alias("last_post"),
        F.coalesce(F.sum("public_metrics.like_count"), F.lit(0)).cast("bigint").alias("likes"),
    )
    profiles = tables.authors(spark, tables_dir).select(
        "author_id", "username", F.lit(True).alias("has_profile")
    )
    return per_author.join(profiles, "author_id", "left").select(
        "author_id",
        "posts",
        "retweets",
        "first_post",
        "last_post",
        "likes",
        F.coalesce("has_profile", F.lit(False)).alias("has_profile"),
        "username",
    )


def top_terms_per_day(spark: SparkSession, tables_dir: str, k: int = 20) -> DataFrame:
    """The ``k`` words (mentions excluded) found in most posts each UTC day."""
    p = tables.posts(spark, tables_dir).select("created_at", "text")
    per_word = (
        p.select(utc_date("created_at").alias("day"), F.explode(words("text")).alias("word"))
        .groupBy("day", "word")
        .agg(_count().alias("posts"))
    )
    top = ranking.top_k(
        per_word, ["day"], [F.col("posts").desc(), F.col("word").asc()], k
    )
    return top.select("day", F.col("rank").cast("int").alias("rank"), "word", "posts")


def edited_posts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Edited posts with their original id, version count and minutes to the last edit.

    A post id's top 42 bits are its creation time in milliseconds.
    """
    p = tables.posts(spark, tables_dir).select("id", "edit_history_tweet_ids")
    hist = F.col("edit_history_tweet_ids")
    original = F.element_at(hist, 1)
    millis = F.shiftright("id", 22) - F.shiftright(original, 22)
    return p.where(F.size(hist) > 1).select(
        "id",
        original.alias("original_id"),
        F.size(hist).cast("int").alias("versions"),
        F.floor(millis / F.lit(60_000)).cast("bigint").alias("minutes_to_last_edit"),
    )


def indexing_lag_stats(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per UTC posting day: posts, late posts (lag over an hour), exact p50/p99 and max lag in seconds."""
    p = tables.posts(spark, tables_dir).select(
        utc_date("created_at").alias("day"),
        (F.unix_micros("indexed_at") - F.unix_micros("created_at")).alias("lag_us"),
    )
    basic = p.groupBy("day").agg(
        _count().alias("posts"),
        F.count(F.when(F.col("lag_us") > 3600 * 1_000_000, True)).alias("late_posts"),
        (F.max("lag_us") / F.lit(1e6)).alias("max_lag"),
    )
    pct = quantiles.nearest_rank_percentiles(p, ["day"], "lag_us", {"p50": 0.5, "p99": 0.99})
    return basic.join(pct, "day").select(
        "day",
        "posts",
        "late_posts",
        (F.col("p50") / F.lit(1e6)).alias("p50_lag"),
        (F.col("p99") / F.lit(1e6)).alias("p99_lag"),
        "max_lag",
    )


def share_of_voice_daily(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each tracked handle's share of the day's posts that mention any tracked handle.

    Hits are first grouped per (day, post) and written once; both the
    per-handle counts and the daily totals come from that table, so the corpus
    is tokenized once.
    """
    handles = rules_op.tracked_handles(tables.saved_searches(spark, tables_dir))
    p = tables.posts(spark, tables_dir).select("id", "created_at", "text")
    per_post = (
        post_mentions(p)
        .join(broadcast_if_small(handles, DEFAULT_BROADCAST_RULE_LIMIT), F.col("mention") == F.col("handle"))
        .groupBy(utc_date("created_at").alias("day"), "id")
        .agg(F.collect_list("handle").alias("handles"))
        .transform(checkpointed)
    )
    per_handle = (
        per_post.select("day", F.explode("handles").alias("handle"))
        .groupBy("day", "handle")
        .agg(_count().alias("posts"))
    )
    per_day = per_post.groupBy("day").agg(_count().alias("total"))
    return per_handle.join(per_day, "day").select(
        "day", "handle", "posts", (F.col("posts") / F.col("total")).alias("share")
    )


def new_authors_daily(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per saved search and UTC day: distinct authors, and those matching it for the first time.

    Each author's posts are searched side by side, and only counts per search
    and day go on from there.
    """
    searches = send_rules(rules_op.rules(tables.saved_searches(spark, tables_dir)))
    posts = tables.posts(spark, tables_dir)
    if isinstance(searches, RuleTable):
        return _daily_audience(match_with_rule_table(searches, posts))
    found = daily_members(searches, posts.withColumn("day", utc_date("created_at")), "day", "author_id")
    return found.withColumnsRenamed({"members": "authors", "new": "new_authors"})


def _daily_audience(matches: DataFrame) -> DataFrame:
    daily = (
        matches.groupBy("query", "author_id", utc_date("created_at").alias("day"))
        .agg(F.min("created_at").alias("first"))
        .transform(checkpointed)
    )
    per_day = daily.groupBy("query", "day").agg(_count().alias("authors"))
    first = (
        daily.groupBy("query", "author_id")
        .agg(F.min("first").alias("first"))
        .groupBy("query", utc_date("first").alias("day"))
        .agg(_count().alias("new_authors"))
    )
    return per_day.join(first, ["query", "day"], "left").select(
        "query", "day", "authors", F.coalesce("new_authors", F.lit(0)).cast("bigint").alias("new_authors")
    )


def top_posts_per_query_daily(spark: SparkSession, tables_dir: str, k: int = 5) -> DataFrame:
    """The ``k`` most liked matches per saved search and UTC day; ties by larger id."""
    columns = ["id", "author_id", utc_date("created_at").alias("day"), F.col("public_metrics.like_count").alias("like_count")]
    most = [F.coalesce("like_count", F.lit(0)).desc(), F.col("id").desc()]
    searches = send_rules(rules_op.rules(tables.saved_searches(spark, tables_dir)))
    posts = tables.posts(spark, tables_dir).select(*columns, "text", "lang", "is_retweet")
    if isinstance(searches, RuleTable):
        found = match_with_rule_table(searches, posts)
    else:
        ordered = posts.withColumns({"fewer": -F.coalesce("like_count", F.lit(0)), "older": -F.col("id")})
        found = first_matches(searches, ordered, "day", ["fewer", "older"], k)
    top = ranking.top_k(found.select("query", "id", "author_id", "day", "like_count"), ["query", "day"], most, k)
    return top.select(
        "query", "day", F.col("rank").cast("int").alias("rank"), "id", "author_id", "like_count"
    )


def hourly_mentions(posts: DataFrame) -> DataFrame:
    """Posts per (UTC hour of creation, mention): ``hour, mention, posts``."""
    return (
        post_mentions(posts.select("id", "created_at", "text"))
        .groupBy(utc_hour("created_at").alias("hour"), "mention")
        .agg(_count().alias("posts"))
    )


def mention_burst_detection(
    spark: SparkSession, tables_dir: str, min_posts: int = 20, factor: float = 3.0
) -> DataFrame:
    """Hours in which a mention is at least ``factor`` times its mean over the previous 24 hours.

    The baseline is a range window over the aggregated hourly counts of one
    mention, so empty hours count as 0 without materializing them.
    """
    hourly = hourly_mentions(tables.posts(spark, tables_dir))
    hour_no = (F.unix_micros("hour") / F.lit(MICROS_PER_HOUR)).cast("bigint")
    w = Window.partitionBy("mention").orderBy(hour_no).rangeBetween(-24, -1)
    with_base = hourly.withColumn(
        "baseline", F.coalesce(F.sum("posts").over(w), F.lit(0)) / F.lit(24.0)
    )
    return with_base.where(
        (F.col("posts") >= min_posts) & (F.col("posts") >= F.lit(factor) * F.col("baseline"))
    ).select("hour", "mention", "posts", "baseline")


def author_posting_sessions(
    spark: SparkSession, tables_dir: str, gap_minutes: int = 30
) -> DataFrame:
    """Posting sessions per author: a gap over ``gap_minutes`` starts a new session."""
    p = tables.posts(spark, tables_dir).select("author_id", "created_at")
    return sessions.gap_sessions(p, ["author_id"], "created_at", gap_minutes)
