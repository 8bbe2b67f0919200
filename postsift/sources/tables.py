"""Readers for the input tables, one Parquet dataset per name in a folder.

Every reader returns a lazy DataFrame; Catalyst prunes the columns a job does
not use and pushes its filters into the Parquet scan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from postsift import schemas
from postsift.sources.sinks import path_exists

SAVED_SEARCHES = "saved_searches"
POST_CORPUS = "post_corpus"
AUTHOR_PROFILES = "author_profiles"
RESPONSE_ARCHIVE = "response_archive"
LANDED_RESPONSES = "landed_responses"
STORED_TWEETS = "stored_tweets"
STORED_USERS = "stored_users"


def table_path(folder: str, name: str) -> str:
    return f"{folder.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(folder, name))


def saved_searches(spark: SparkSession, folder: str) -> DataFrame:
    """The query list: ``line_no, list_name, query, added_at``, one row per text line."""
    return read_table(spark, folder, SAVED_SEARCHES)


def posts(spark: SparkSession, folder: str) -> DataFrame:
    """The searchable corpus: one row per post, unique ``id``."""
    return read_table(spark, folder, POST_CORPUS)


def authors(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, AUTHOR_PROFILES)


def response_archive(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, RESPONSE_ARCHIVE)


def landed_responses(spark: SparkSession, folder: str) -> DataFrame:
    """Archived lines as they landed, ``landing_id`` naming each line; replays land under an id of their own."""
    return read_table(spark, folder, LANDED_RESPONSES)


def stored_tweets(spark: SparkSession, folder: str) -> DataFrame:
    """Tweet rows of earlier runs; none before the first run."""
    if not path_exists(spark, table_path(folder, STORED_TWEETS)):
        return spark.createDataFrame([], schemas.TWEETS)
    return read_table(spark, folder, STORED_TWEETS)


def stored_users(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, STORED_USERS)


def query_list_text(spark: SparkSession, path: str) -> DataFrame:
    """A plain-text query file, one saved search per line, as ``line_no, query``.

    Only a line feed ends a line. A carriage return before it stays, as other
    white space around a search does, until the search is parsed.
    ``line_no`` is unique and grows with the position in the file, so repeated
    lines stay distinct rows; it is not guaranteed to be consecutive.
    """
    return (
        spark.read.text(path, lineSep="\n")
        .select(F.col("value").alias("query"))
        .withColumn("line_no", F.monotonically_increasing_id() + 1)
        .select("line_no", "query")
    )
