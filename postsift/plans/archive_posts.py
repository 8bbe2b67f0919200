"""One row per post from all archived responses that returned it, kept up to date as files land."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from postsift import schemas
from postsift.operators.rules import trimmed
from postsift.plans.reference_parts import ARCHIVE_CTE
from postsift.session import delete_scratch, scratch_path
from postsift.sources import archive as archive_src
from postsift.sources import snapshots, tables

COUNTS = [f.name for f in schemas.METRICS.fields]
#: A post as a response showed it. The largest value is the latest; the place of the page is kept so that it decides ties.
LATEST = (
    "fetched_at timestamp, landing bigint, page bigint, place bigint, author_id bigint, username string, text string, "
    "created_at string, " + ", ".join(f"{c} bigint" for c in COUNTS)
)
POSTS = f"id bigint, queries array<string>, first_fetched timestamp, latest struct<{LATEST}>"
BAD_LINES = "landing_id bigint, archive_file string, fetched_at timestamp, landed_at timestamp, reason string, body string"

# Reference result of posts_from_archive in DuckDB SQL.
POSTS_FROM_ARCHIVE_SQL = (
    "WITH response_archive AS (SELECT DISTINCT '' AS archive_file, landing_id AS line_no, fetched_at, landed_at, body FROM landed_responses), "
    + ARCHIVE_CTE + r""",
sightings AS (
  SELECT CAST(json_extract_string(a.t, '$.id') AS BIGINT) AS id, regexp_replace(a.query, '^\s+|\s+$', '', 'g') AS query,
    l.fetched_at, a.line_no, a.page_no, a.pos, a.t,
    json_extract_string(list_filter(json_extract(p.page, '$.includes.users[*]'),
      lambda u: json_extract_string(u, '$.id') = json_extract_string(a.t, '$.author_id'))[1], '$.username') AS username
  FROM archive_tweets a JOIN good_pages p USING (line_no, page_no) JOIN response_archive l USING (line_no)
),
latest AS (
  SELECT *, row_number() OVER (PARTITION BY id ORDER BY fetched_at DESC, line_no, page_no, pos) AS nth FROM sightings
),
known AS (
  SELECT id, coalesce(list_sort(list(DISTINCT query) FILTER (WHERE query <> '')), []) AS queries,
    min(fetched_at) AS first_fetched, max(fetched_at) AS last_fetched
  FROM sightings GROUP BY id
)
SELECT k.*, CAST(json_extract_string(t, '$.author_id') AS BIGINT) AS author_id, username,
  json_extract_string(t, '$.text') AS text, json_extract_string(t, '$.created_at') AS created_at,
""" + ", ".join(f"try_cast(json_extract_string(t, '$.public_metrics.{c}') AS BIGINT) AS {c}" for c in COUNTS)
    + " FROM known k JOIN latest USING (id) WHERE nth = 1"
)


def _sightings() -> Column:
    """The posts of a page, each with the handle of the first of the page's users who wrote it."""
    wrote = lambda tweet: F.get(F.filter("page.includes.users", lambda u: u["id"] == tweet["author_id"]), 0)
    return F.transform(
        "page.data",
        lambda t, place: F.struct(
            t["id"].try_cast("bigint").alias("id"),
            F.struct(
                F.col("fetched_at"),
                F.bitwise_not("landing_id").alias("landing"),  # so that the largest one is that of the smallest id
                F.bitwise_not(F.col("page_no").cast("bigint")).alias("page"),
                F.bitwise_not(place.cast("bigint")).alias("place"),
                t["author_id"].try_cast("bigint").alias("author_id"),
                wrote(t)["username"].alias("username"),
                t["text"].alias("text"),
                t["created_at"].alias("created_at"),
                *[t["public_metrics"][c].alias(c) for c in COUNTS],
            ).alias("latest"),
        ),
    )


def _merged(sightings: DataFrame) -> DataFrame:
    """``POSTS`` rows of the same post made one, in whatever order and however often they come."""
    return sightings.groupBy("id").agg(
        F.array_sort(F.array_distinct(F.flatten(F.collect_set("queries")))).alias("queries"),
        F.min("first_fetched").alias("first_fetched"),
        F.max("latest").alias("latest"),
    )


def update_posts(landed: DataFrame, destination: str) -> DataFrame:
    """Merges landed lines into the tables below ``destination`` and returns the posts.

    ``landed`` holds ``landing_id, archive_file, fetched_at, landed_at, body``:
    all files or just new ones. Lines that can't be read go to ``bad_lines``
    with their reason and body, once each. Lines may come in any order; one
    that comes again changes nothing, so a stopped update is simply repeated.
    """
    spark = landed.sparkSession
    lines = archive_src.parse(landed.select("landing_id", "archive_file", "fetched_at", "landed_at", "body"))
    bad = F.col("reason").isNotNull()
    query = trimmed("envelope.query")
    none = F.array().cast("array<string>")
    # Bodies are parsed once; what both tables need is written without the good ones' text.
    pages = lines.select(
        "landing_id", "archive_file", "fetched_at", "landed_at", "reason",
        F.when(bad, F.col("body")).alias("body"),
        F.when(query != "", F.array(query)).otherwise(none).alias("queries"),
        F.posexplode_outer(F.when(~bad, F.col("envelope.twitter_response"))).alias("page_no", "page"),
    )
    scratch = scratch_path(spark, "archive-sightings")
    pages.select("*", F.inline_outer(_sightings())).drop("page", "page_no").write.parquet(scratch)
    read = spark.read.parquet(scratch)

    aside = f"{destination}/bad_lines"
    found = read.where("reason is not null").select("landing_id", "archive_file", "fetched_at", "landed_at", "reason", "body")
    snapshots.write_snapshot(snapshots.read_snapshot(spark, aside, BAD_LINES).unionAll(found).dropDuplicates(["landing_id"]), aside)

    seen = read.where("id is not null").select("id", "queries", F.col("fetched_at").alias("first_fetched"), "latest")
    before = snapshots.read_snapshot(spark, f"{destination}/posts", POSTS)
    posts = snapshots.write_snapshot(_merged(before.unionAll(seen)), f"{destination}/posts")
    delete_scratch(spark, scratch)
    return posts.select(
        "id", "queries", "first_fetched", F.col("latest.fetched_at").alias("last_fetched"),
        *[f"latest.{c}" for c in ("author_id", "username", "text", "created_at", *COUNTS)],
    )


def posts_from_archive(spark: SparkSession, tables_dir: str, destination: str | None = None) -> DataFrame:
    """Every archived post with the searches that found it, its latest counts and its author's handle.

    The tables are kept in ``destination``, by default a new folder.
    """
    return update_posts(tables.landed_responses(spark, tables_dir), destination or scratch_path(spark, "archive-posts"))
