"""Merges into tables that exist, rewrites of rejected searches, and runs from a query file."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from postsift.operators.lint import query_lint
from postsift.plans import search, stored
from postsift.sources import tables
from tests.helpers import normalized


@pytest.fixture
def two_runs(spark, sf0001, tmp_path):
    """The smallest tables, once with the earlier half of the logged runs and once whole."""
    early, whole = tmp_path / "early", sf0001
    for name in ["stored_tweets", "stored_users"]:
        log = spark.read.parquet(tables.table_path(whole, name))
        times = [r[0] for r in log.select("exec_timestamp").distinct().orderBy("exec_timestamp").collect()]
        log.where(F.col("exec_timestamp") <= times[len(times) // 2]).write.parquet(tables.table_path(str(early), name))
    spark.read.parquet(tables.table_path(whole, "response_archive")).limit(0).write.parquet(
        tables.table_path(str(early), "response_archive")
    )
    return str(early), whole


@pytest.mark.parametrize("job", [stored.upsert_tweets, stored.latest_user_profile, stored.users_scd2_history])
def test_merging_run_after_run_equals_one_merge_and_repeats_change_nothing(spark, two_runs, tmp_path, job):
    early, whole = two_runs
    expected = normalized(job(spark, whole).drop("runs").collect())
    table = str(tmp_path / "table")
    first = normalized(job(spark, early, destination=table).collect())
    assert first and first != expected
    assert normalized(job(spark, early, destination=table).collect()) == first
    assert normalized(job(spark, whole, destination=table).collect()) == expected
    assert normalized(job(spark, whole, destination=table).collect()) == expected


def test_a_run_that_reaches_the_log_late_is_merged(spark, sf0001, tmp_path):
    log = tables.stored_users(spark, sf0001)
    times = [r[0] for r in log.select("exec_timestamp").distinct().orderBy("exec_timestamp").collect()]
    late = F.col("exec_timestamp") == times[len(times) // 2]
    log.where(~late).write.parquet(tables.table_path(str(tmp_path / "early"), "stored_users"))
    table = str(tmp_path / "table")
    stored.latest_user_profile(spark, str(tmp_path / "early"), destination=table)
    got = normalized(stored.latest_user_profile(spark, sf0001, destination=table).collect())
    assert got == normalized(stored.latest_user_profile(spark, sf0001).collect())


def test_day_partitions_keep_their_type_without_dates_and_without_rows(spark, tmp_path):
    row = ("@a", 1, None, 2, None, dt.datetime(2026, 9, 1), "u")
    schema = "query string, id long, text string, author_id long, created_at string, exec_timestamp timestamp, url string"
    for name, rows in [("null", [row]), ("none", [])]:
        folder = tmp_path / name
        log = spark.createDataFrame([(r[0], r[1], r[2], r[3], r[4], r[5], r[6]) for r in rows], schema)
        log.write.parquet(tables.table_path(str(folder), "stored_tweets"))
        out = stored.partition_tweets_by_day(spark, str(folder))
        assert dict(out.dtypes)["post_date"] == "date"
        assert [r.post_date for r in out.collect()] == [None] * len(rows)


LINT = {
    '"brightwave outage"': "brightwave outage",
    '@A "Is  it down?" -b': "@A is it down -b",
    '-"brightwave outage" @A': None,
    '"open @A': None,
    "#launch @A -#beta": "launch @A -beta",
    "##launch": None,
    "((@A OR @B) lang:en)": "(@A OR @B) lang:en",
    "( ( (@A) (@B   c) ) )": None,
    "(((@A b)))": "@A b",
    "((@A OR @B))": "(@A OR @B)",
    "((@A) (@B OR c)": None,
    "@C -(@A OR @B)": "@C -@A -@B",
    "@C -( x )": "@C -x",
    "@A OR @B": "(@A OR @B)",
    "(#a  OR #b)": "(a OR b)",
    "from:a": None,
    "-is:retweet": None,
    "-(@A OR @B)": None,
}


def test_rejected_searches_get_the_rewrite_that_works(spark):
    lines = spark.createDataFrame(list(enumerate([*LINT, "@fine -x", "  "])), "line_no long, query string")
    got = {r.query: r for r in query_lint(lines).collect()}
    assert {q: r.suggestion for q, r in got.items()} == LINT
    assert all(r.error for r in got.values())


def test_first_run_from_a_query_file(spark, sf0001, tmp_path):
    """Line ends, blanks and repeats as people leave them; a second run at the same time adds nothing."""
    path = tmp_path / "queries.txt"
    path.write_bytes(b"@Brightwave\r\n\n  @Kestrel lang:en \n@Brightwave\nfrom:x\n")
    posts, authors = tables.posts(spark, sf0001), tables.authors(spark, sf0001)
    run = lambda: search.scheduled_run_from_query_file(spark, str(path), posts, authors, str(tmp_path / "out"))
    rows = run().collect()
    per_query = {q: [r.id for r in rows if r.query == q] for q in {r.query for r in rows}}
    assert set(per_query) == {"@Brightwave", "@Kestrel lang:en"}
    ids = per_query["@Brightwave"]
    assert len(ids) == 2 * len(set(ids)) > 0
    assert len(run().collect()) == len(rows)
    inside = tmp_path / "inside.txt"
    inside.write_bytes(b"@a\rb\r\n@c")
    assert [r.query for r in tables.query_list_text(spark, str(inside)).orderBy("line_no").collect()] == ["@a\rb\r", "@c"]
    rejected = spark.read.parquet(str(tmp_path / "out" / "rejected_queries")).collect()
    assert [r.query for r in rejected] == ["from:x"]
