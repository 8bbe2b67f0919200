"""Streaming jobs: restarts from the checkpoint neither repeat nor skip input.

Landing folders are built here from small made-up archive lines and posts,
one Parquet file per landed file, with modification times in landing order.
"""

from __future__ import annotations

import datetime as dt
import json
import os
import uuid

from postsift.operators import rules as rules_op
from postsift.session import checkpoint_root
from postsift.streaming import jobs
from tests.helpers import normalized

ARCHIVE_SCHEMA = "archive_file string, line_no int, fetched_at timestamp, landed_at timestamp, body string"


def _folder(spark, name):
    return f"{checkpoint_root(spark)}/tests/{name}-{uuid.uuid4().hex}".removeprefix("file:")


def _land(spark, rows, schema, landing, index):
    """Writes one landed file and gives it a modification time after the previous ones."""
    out = f"{landing}-parts/{index:04d}"
    spark.createDataFrame(rows, schema).coalesce(1).write.parquet(out)
    part = next(n for n in os.listdir(out) if n.endswith(".parquet"))
    os.makedirs(landing, exist_ok=True)
    target = os.path.join(landing, f"{index:04d}.parquet")
    os.rename(os.path.join(out, part), target)
    os.utime(target, (1_800_000_000 + index, 1_800_000_000 + index))


def _envelope(query, ids):
    data = [
        {"id": str(i), "author_id": "7", "text": f"post {i}", "created_at": "2026-09-01T00:00:00.000Z"}
        for i in ids
    ]
    return json.dumps({"query": query, "twitter_response": [{"data": data, "includes": {"users": [
        {"id": "7", "name": "Seven", "username": "seven"}]}}]})


def _archive_file(k, n_lines, landed):
    name = f"search-archive/run-{k}.jsonl"
    return [
        (name, j, landed, landed, _envelope("@Acme", [100 * k + j, 100 * k + j + 50])) for j in range(n_lines)
    ] + [(name, n_lines, landed, landed, '{"query": "@Acme", "twitter_response": [')]


def test_archive_ingest_restart_resumes_after_last_file(spark):
    landing, dest, ckpt = _folder(spark, "land"), _folder(spark, "out"), _folder(spark, "ckpt")
    base = dt.datetime(2026, 9, 1)
    # Files land out of order in time of fetch; the stream follows landing order.
    for k in range(3):
        _land(spark, _archive_file(k, 2, base + dt.timedelta(hours=k)), ARCHIVE_SCHEMA, landing, k)
    jobs.run_until_drained(jobs.archive_ingest(spark, landing, dest, ckpt, max_files_per_trigger=1))
    assert jobs.ingested_tweets(spark, dest).count() == 3 * 2 * 2
    # A restart with nothing new adds nothing.
    jobs.run_until_drained(jobs.archive_ingest(spark, landing, dest, ckpt, max_files_per_trigger=1))
    assert jobs.ingested_tweets(spark, dest).count() == 12
    # New files are taken once each, including one holding older posts.
    _land(spark, _archive_file(3, 1, base + dt.timedelta(hours=5)), ARCHIVE_SCHEMA, landing, 3)
    _land(spark, _archive_file(0, 1, base - dt.timedelta(days=3)), ARCHIVE_SCHEMA, landing, 4)
    jobs.run_until_drained(jobs.archive_ingest(spark, landing, dest, ckpt, max_files_per_trigger=1))
    tweets = jobs.ingested_tweets(spark, dest)
    # The last file repeats lines taken before, so only the fourth file's line adds rows.
    assert tweets.count() == 14
    assert jobs.ingested_users(spark, dest).count() == 7
    # Each file's rows share their micro-batch's run time.
    run_times = tweets.groupBy("exec_timestamp").count().count()
    assert run_times == 4
    quarantined = spark.read.parquet(f"{dest}/quarantine").count()
    assert quarantined == 4


def test_replayed_batch_overwrites_its_output(spark):
    dest = _folder(spark, "out")
    rows = spark.createDataFrame([(1, "a")], "id bigint, text string")
    from postsift.sources import sinks

    sinks.write_batch(rows, dest, "tweets", 0)
    sinks.write_batch(rows, dest, "tweets", 0)
    assert spark.read.parquet(f"{dest}/tweets").count() == 1


POST_SCHEMA = (
    "id bigint, author_id bigint, created_at timestamp, indexed_at timestamp, text string, lang string, "
    "is_retweet boolean"
)


def test_alerts_and_hourly_counts_survive_restart(spark):
    landing = _folder(spark, "posts")
    alerts_out, alerts_ckpt = _folder(spark, "alerts"), _folder(spark, "alerts-ckpt")
    counts_out, counts_ckpt = _folder(spark, "counts"), _folder(spark, "counts-ckpt")
    base = dt.datetime(2026, 9, 1)

    def p(i, minutes, late_days=0, text="@Acme hi"):
        created = base + dt.timedelta(minutes=minutes)
        return (i, 1, created, created + dt.timedelta(days=late_days, seconds=5), text, "en", False)

    batches = [
        [p(1, 0), p(2, 10), p(3, 70, text="@Globex")],
        [p(4, 75), p(5, 5, late_days=3)],  # post 5 was made in the first hour but indexed 3 days late
        [p(6, 24 * 60 * 9, text=None)],  # a later text-less post moves the watermark past every hour
    ]
    rules = rules_op.rules(spark.createDataFrame([(1, "@Acme"), (2, "@Globex")], "line_no bigint, query string"))
    for k, rows in enumerate(batches):
        _land(spark, rows, POST_SCHEMA, landing, k)
        jobs.run_until_drained(jobs.saved_search_alerts(spark, landing, rules, alerts_out, alerts_ckpt))
        jobs.run_until_drained(jobs.mention_counts_hourly(spark, landing, counts_out, counts_ckpt))
    alerts = normalized(spark.read.parquet(alerts_out).select("query", "id").collect())
    assert alerts == normalized([("@Acme", 1), ("@Acme", 2), ("@Acme", 4), ("@Acme", 5), ("@Globex", 3)])
    counts = normalized(spark.read.parquet(counts_out).collect())
    assert counts == normalized([
        (base, "@acme", 3),
        (base + dt.timedelta(hours=1), "@acme", 1),
        (base + dt.timedelta(hours=1), "@globex", 1),
    ])


def test_archive_dedup_keeps_each_location_once(spark):
    landing, out, ckpt = _folder(spark, "land"), _folder(spark, "dedup"), _folder(spark, "dedup-ckpt")
    t = dt.datetime(2026, 9, 1)
    line = ("search-archive/a.jsonl", 1, t, t, "{}")
    _land(spark, [line, line, ("search-archive/a.jsonl", 2, t, t, "{}")], ARCHIVE_SCHEMA, landing, 0)
    jobs.run_until_drained(jobs.archive_dedup(spark, landing, out, ckpt))
    replay = ("search-archive/a-replay.jsonl", 1, t, t + dt.timedelta(hours=2), "{}")
    _land(spark, [replay], ARCHIVE_SCHEMA, landing, 1)
    jobs.run_until_drained(jobs.archive_dedup(spark, landing, out, ckpt))
    rows = spark.read.parquet(out).select("archive_file", "line_no").collect()
    assert sorted((r.archive_file, r.line_no) for r in rows) == [
        ("search-archive/a-replay.jsonl", 1),
        ("search-archive/a.jsonl", 1),
        ("search-archive/a.jsonl", 2),
    ]
