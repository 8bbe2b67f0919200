"""Append-only output tables, stored as Parquet folders under one destination.

``<destination>/tweets`` and ``<destination>/users`` are created on first write
with the fixed schemas; later runs append. Rows are conformed before every
write because appending to a bare Parquet folder does not check the schema.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from postsift import schemas
from postsift.functions.tweets import conform_tweets, conform_users

TWEETS = "tweets"
USERS = "users"
QUARANTINE = "quarantine"


def table_location(destination: str, table: str) -> str:
    return f"{destination.rstrip('/')}/{table}"


def path_exists(spark: SparkSession, path: str) -> bool:
    jvm = spark.sparkContext._jvm
    jpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = jpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return bool(fs.exists(jpath))


def read_output(spark: SparkSession, destination: str, table: str) -> DataFrame:
    """The stored rows of ``tweets`` or ``users``; empty with the fixed schema when missing."""
    schema = schemas.TWEETS if table == TWEETS else schemas.USERS
    loc = table_location(destination, table)
    if not path_exists(spark, loc):
        return spark.createDataFrame([], schema)
    return spark.read.schema(schema).parquet(loc)


def append_tweets(rows: DataFrame, destination: str) -> None:
    conform_tweets(rows).write.mode("append").parquet(table_location(destination, TWEETS))


def append_users(rows: DataFrame, destination: str) -> None:
    conform_users(rows).write.mode("append").parquet(table_location(destination, USERS))


def write_quarantine(bad_lines: DataFrame, destination: str) -> None:
    bad_lines.write.mode("append").parquet(table_location(destination, QUARANTINE))


def write_batch(rows: DataFrame, destination: str, table: str, batch_id: int) -> None:
    """Replaces one micro-batch's folder, so a replayed batch overwrites its own output."""
    loc = f"{table_location(destination, table)}/batch_id={batch_id}"
    rows.write.mode("overwrite").parquet(loc)


def read_batches(spark: SparkSession, destination: str, table: str, schema) -> DataFrame:
    """All micro-batch folders of a table, without the ``batch_id`` partition column."""
    loc = table_location(destination, table)
    if not path_exists(spark, loc):
        return spark.createDataFrame([], schema)
    df = spark.read.schema(schema).parquet(loc)
    return df.select(*[F.col(f.name) for f in schema.fields])
