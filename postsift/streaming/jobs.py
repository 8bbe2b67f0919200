"""Structured Streaming jobs over folders where files land.

Each job reads a landing folder as a file stream (files are taken oldest
modification time first), keeps its progress in a checkpoint folder, and
writes to a sink that stays exact across restarts:

* ``archive_ingest``: per micro-batch, the archive rules of the batch job under
  the batch's own run time; users, tweets and quarantined lines are each
  written to a ``batch_id=N`` folder that a replayed batch overwrites.
* ``saved_search_alerts``: a stream-static join of new posts against the
  broadcast saved-search rules into a file sink, whose commit log makes a
  replayed batch's files invisible.
* ``newest_matches``: each search's newest matches, merged with those kept
  before; merging a replayed batch again changes nothing.
* ``mention_counts_hourly``: an event-time aggregation with a watermark;
  windows are appended once final.
* ``author_sessions``: session windows per author over event time, appended
  once the watermark closes them.
* ``archive_dedup``: drops repeated deliveries of one archive line with state
  kept in the checkpoint and expired by the watermark.

Run with ``trigger(availableNow=True)`` to drain what has landed and stop, or
with a processing-time trigger to keep running.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from postsift import schemas
from postsift.functions.text import mentions
from postsift.functions.times import instant
from postsift.operators import flatten, ranking, search
from postsift.operators.match import (
    DEFAULT_BROADCAST_RULE_LIMIT,
    match_rules,
    match_with_rule_table,
    rule_table,
)
from postsift.sources import archive as archive_src
from postsift.sources import sinks, snapshots

_STATE = "org.apache.spark.sql.execution.streaming"
STATE_STORE = "spark.sql.streaming.stateStore.providerClass"
DEFAULT_STATE_STORE = f"{_STATE}.state.HDFSBackedStateStoreProvider"
ROCKSDB_STATE_STORE = f"{_STATE}.state.RocksDBStateStoreProvider"


def file_stream(
    spark: SparkSession, landing_dir: str, max_files_per_trigger: int | None = None, schema=None
) -> DataFrame:
    """A Parquet landing folder as a stream; the schema is read from the files already there."""
    if schema is None:
        schema = spark.read.parquet(landing_dir).schema
    reader = spark.readStream.schema(schema).option("latestFirst", "false")
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(landing_dir)


def keep_state_on_disk(spark: SparkSession) -> None:
    """Has streams started from now on keep state in RocksDB, unless the session names a store of its own.

    Jobs that remember every line or alert need it: their state grows for as
    long as they run, and Spark's default store holds it in memory. A stream
    that restarts keeps the store that its checkpoint was written with.
    """
    if spark.conf.get(STATE_STORE, None) in (None, DEFAULT_STATE_STORE):
        spark.conf.set(STATE_STORE, ROCKSDB_STATE_STORE)
        spark.conf.set("spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled", "true")


def _trigger(writer, available_now: bool, interval: str):
    return writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime=interval)


def archive_ingest(
    spark: SparkSession,
    landing_dir: str,
    destination: str,
    checkpoint: str,
    max_files_per_trigger: int | None = 64,
    available_now: bool = True,
    interval: str = "1 minute",
    pages: str = flatten.ALL_PAGES,
) -> StreamingQuery:
    """Continuously flattens landed archive files into ``users`` and ``tweets``.

    No id cursor applies: a file landing late with older posts still counts.
    A line delivered again, in the same or a later micro-batch, counts once: the
    locations taken so far are kept as the stream's state, so a micro-batch
    looks up its own lines and reads nothing of what came before.
    """

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        run_ts = instant(dt.datetime.now(dt.timezone.utc))
        classified = archive_src.parse(batch).persist()
        try:
            sinks.write_batch(archive_src.quarantined(classified), destination, sinks.QUARANTINE, batch_id)
            envelopes = archive_src.good_envelopes(classified)
            users = flatten.flatten_users(envelopes, run_ts, pages)
            tweets = flatten.flatten_tweets(envelopes, run_ts, pages)
            sinks.write_batch(users, destination, sinks.USERS, batch_id)
            sinks.write_batch(tweets, destination, sinks.TWEETS, batch_id)
        finally:
            classified.unpersist()

    keep_state_on_disk(spark)
    stream = archive_src.distinct_lines(file_stream(spark, landing_dir, max_files_per_trigger))
    writer = stream.writeStream.foreachBatch(write_batch).option("checkpointLocation", checkpoint)
    return _trigger(writer, available_now, interval).start()


def ingested_tweets(spark: SparkSession, destination: str) -> DataFrame:
    return sinks.read_batches(spark, destination, sinks.TWEETS, schemas.TWEETS)


def ingested_users(spark: SparkSession, destination: str) -> DataFrame:
    return sinks.read_batches(spark, destination, sinks.USERS, schemas.USERS)


def saved_search_alerts(
    spark: SparkSession,
    posts_landing: str,
    rules: DataFrame,
    sink_path: str,
    checkpoint: str,
    max_files_per_trigger: int | None = 64,
    available_now: bool = True,
    interval: str = "1 minute",
    broadcast_rule_limit: int = DEFAULT_BROADCAST_RULE_LIMIT,
) -> StreamingQuery:
    """One alert row ``(query, id, created_at, indexed_at)`` per new post matching a saved search.

    A post that lands again, at any later time, raises no second alert: the
    pairs alerted so far are kept in the checkpoint.
    """
    keep_state_on_disk(spark)
    table = rule_table(rules, broadcast_rule_limit)
    posts = file_stream(spark, posts_landing, max_files_per_trigger).select(
        "id", "text", "lang", "is_retweet", "created_at", "indexed_at"
    )
    alerts = match_with_rule_table(table, posts).select("query", "id", "created_at", "indexed_at")
    alerts = alerts.dropDuplicates(["query", "id"])
    writer = (
        alerts.writeStream.format("parquet")
        .outputMode("append")
        .option("checkpointLocation", checkpoint)
        .option("path", sink_path)
    )
    return _trigger(writer, available_now, interval).start()


NEWEST_MATCHES = "query string, id bigint, rank int, page_no int"


def newest_matches(
    spark: SparkSession,
    posts_landing: str,
    rules: DataFrame,
    destination: str,
    checkpoint: str,
    max_tweets: int = 100,
    max_files_per_trigger: int | None = 64,
    available_now: bool = True,
    interval: str = "1 minute",
    broadcast_rule_limit: int = DEFAULT_BROADCAST_RULE_LIMIT,
) -> StreamingQuery:
    """Keeps each search's newest ``max_tweets`` matches up to date, in pages, as posts become searchable.

    What is kept, and so the cost of a micro-batch besides its own posts,
    depends on the number of searches and not on what came before. Posts may
    land again or late. A search that leaves ``rules`` between two starts loses
    its rows; a new one starts with the posts that land from then on.
    ``newest_matches_now`` reads the table, whose last two versions stay.
    """
    written: list[int] = []

    def merge(batch: DataFrame, batch_id: int) -> None:
        session = batch.sparkSession
        posts = batch.select("id", "text", "lang", "is_retweet").distinct().persist()
        changed = posts.groupBy("id").count().where("count > 1").select("id")
        # A post that landed in two forms could take two places among a search's newest.
        found = search.newest_matches(rules, posts.join(changed, "id", "left_anti"), max_tweets).select("query", "id")
        found = found.unionByName(match_rules(rules, posts.join(changed, "id", "left_semi"), broadcast_rule_limit).select("query", "id"))
        before = snapshots.read_snapshot(session, destination, NEWEST_MATCHES).select("query", "id")
        kept = before.join(rules.select("query"), "query", "left_semi").unionByName(found).distinct()
        newest = ranking.paginate(ranking.newest_per_query(kept, max_tweets), max_tweets)
        snapshots.write_snapshot(newest.select("query", "id", "rank", "page_no"), destination)
        posts.unpersist()
        written.append(snapshots.newest_version(session, destination))
        if len(written) > 2:
            snapshots.delete_version(session, destination, written.pop(0))

    stream = file_stream(spark, posts_landing, max_files_per_trigger)
    writer = stream.writeStream.foreachBatch(merge).option("checkpointLocation", checkpoint)
    return _trigger(writer, available_now, interval).start()


def newest_matches_now(spark: SparkSession, destination: str) -> DataFrame:
    """``query, id, rank, page_no`` as of the last finished micro-batch."""
    return snapshots.read_snapshot(spark, destination, NEWEST_MATCHES)


def mention_counts_hourly(
    spark: SparkSession,
    posts_landing: str,
    sink_path: str,
    checkpoint: str,
    lateness: str = "4 days",
    max_files_per_trigger: int | None = 64,
    available_now: bool = True,
    interval: str = "1 minute",
) -> StreamingQuery:
    """Posts per (UTC hour of creation, mention), appended once the hour is past ``lateness``."""
    posts = file_stream(spark, posts_landing, max_files_per_trigger).select("created_at", "text")
    counts = (
        posts.withWatermark("created_at", lateness)
        .select("created_at", F.explode(mentions("text")).alias("mention"))
        .groupBy(F.window("created_at", "1 hour"), "mention")
        .agg(F.count(F.lit(1)).alias("posts"))
        .select(F.col("window.start").alias("window_start"), "mention", "posts")
    )
    writer = (
        counts.writeStream.format("parquet")
        .outputMode("append")
        .option("checkpointLocation", checkpoint)
        .option("path", sink_path)
    )
    return _trigger(writer, available_now, interval).start()


def author_sessions(
    spark: SparkSession,
    posts_landing: str,
    sink_path: str,
    checkpoint: str,
    gap_minutes: int = 30,
    lateness: str = "4 days",
    max_files_per_trigger: int | None = 64,
    available_now: bool = True,
    interval: str = "1 minute",
) -> StreamingQuery:
    """Posting sessions per author from a post stream, appended once each session is final.

    A gap of exactly ``gap_minutes`` continues a session, so the session
    window's gap is one microsecond longer (a window merges events strictly
    inside it).
    """
    gap = f"{gap_minutes} minutes 1 microsecond"
    posts = file_stream(spark, posts_landing, max_files_per_trigger).select("author_id", "created_at")
    sessions = (
        posts.withWatermark("created_at", lateness)
        .groupBy(F.session_window("created_at", gap), "author_id")
        .agg(
            F.min("created_at").alias("session_start"),
            F.max("created_at").alias("session_end"),
            F.count(F.lit(1)).alias("posts"),
        )
        .select("author_id", "session_start", "session_end", "posts")
    )
    writer = (
        sessions.writeStream.format("parquet")
        .outputMode("append")
        .option("checkpointLocation", checkpoint)
        .option("path", sink_path)
    )
    return _trigger(writer, available_now, interval).start()


def archive_dedup(
    spark: SparkSession,
    landing_dir: str,
    sink_path: str,
    checkpoint: str,
    max_files_per_trigger: int | None = 64,
    available_now: bool = True,
    interval: str = "1 minute",
) -> StreamingQuery:
    """Each archive location once: ``archive_file, line_no, fetched_at, landed_at``.

    A copy may arrive any time later and a first delivery may be late, so the
    locations seen are kept for good: two short values per archived line.
    """
    keep_state_on_disk(spark)
    lines = file_stream(spark, landing_dir, max_files_per_trigger).select(
        "archive_file", "line_no", "fetched_at", "landed_at"
    )
    deduped = lines.dropDuplicates(archive_src.LOCATION)
    writer = (
        deduped.writeStream.format("parquet")
        .outputMode("append")
        .option("checkpointLocation", checkpoint)
        .option("path", sink_path)
    )
    return _trigger(writer, available_now, interval).start()


def run_until_drained(query: StreamingQuery) -> None:
    """Waits for an ``availableNow`` query to finish and re-raises its failure, if any."""
    query.awaitTermination()
    exc = query.exception()
    if exc is not None:
        raise RuntimeError(f"streaming query failed: {exc}")
