"""Scheduled search runs, cursor and paging on small built tables.

Posts, handles and profiles are made up for the tests.
"""

from __future__ import annotations

import datetime as dt

import pytest

from postsift.operators import match, rules as rules_op
from postsift.operators.cursor import max_id_cursor, read_cursor
from postsift.session import scratch_path
from postsift.sources import tables

UTC = dt.timezone.utc
T0 = dt.datetime(2026, 9, 1, tzinfo=UTC)
RUN = "2026-09-02T00:00:00Z"

POST_SCHEMA = (
    "id bigint, author_id bigint, created_at timestamp, indexed_at timestamp, text string, "
    "lang string, is_retweet boolean, public_metrics struct<retweet_count:bigint, reply_count:bigint, "
    "like_count:bigint, quote_count:bigint, impression_count:bigint>, edit_history_tweet_ids array<bigint>"
)


def post(i, author, text, lang="en", rt=False, indexed_late=False):
    created = T0 + dt.timedelta(minutes=i)
    indexed = created + (dt.timedelta(days=2) if indexed_late else dt.timedelta(seconds=30))
    return (i, author, created, indexed, text, lang, rt, (0, 0, i % 3, 0, 10 * i), [i])


@pytest.fixture()
def world(spark):
    posts = spark.createDataFrame(
        [post(i, 1 + i % 4, "@Acme hello" if i % 2 else "@Globex hi", "en" if i % 3 else "fr") for i in range(1, 41)]
        + [post(41, 99, "@Acme from an unknown author"), post(42, 1, "@Acme late one", indexed_late=True)],
        POST_SCHEMA,
    )
    authors = spark.createDataFrame(
        [(a, f"user{a}", f"Name {a}") for a in range(1, 5)], "author_id bigint, username string, name string"
    )
    saved = spark.createDataFrame(
        [(1, "@Acme"), (2, "@Acme\r"), (3, "@Globex lang:fr"), (4, ""), (5, "from:acme")],
        "line_no bigint, query string",
    )
    return posts, authors, saved


def test_cursor_is_numeric_and_zero_when_empty(spark):
    ids = spark.createDataFrame([(9,), (10,)], "id bigint")
    assert max_id_cursor(ids).first()["lastid"] == 10
    empty = spark.createDataFrame([], "id bigint")
    assert max_id_cursor(empty).first()["lastid"] == 0
    assert read_cursor(spark, []) == 0
    text_ids = spark.createDataFrame([("9",), ("1613000000000000001",)], "id string")
    assert max_id_cursor(text_ids).first()["lastid"] == 1613000000000000001


def test_partitioned_rewrite_replaces_only_days_present(spark):
    from postsift.plans.stored import partition_by_day

    dest = scratch_path(spark, "test-by-day")
    schema = "query string, id bigint, text string, author_id bigint, created_at string, first_seen timestamp"
    first = spark.createDataFrame(
        [("q", 1, "a", 7, "2026-09-01T10:00:00.000Z", T0), ("q", 2, "b", 7, "2026-09-02T10:00:00.000Z", T0),
         ("q", 3, "c", 7, None, T0)],
        schema,
    )
    partition_by_day(first, dest)
    second = spark.createDataFrame([("q", 4, "d", 7, "2026-09-02T11:00:00.000Z", T0)], schema)
    partition_by_day(second, dest)
    partition_by_day(second, dest)
    rows = sorted((r.id, str(r.post_date)) for r in spark.read.parquet(dest).collect())
    # 2026-09-01 and the null-date partition are kept; 2026-09-02 is replaced, once.
    assert rows == [(1, "2026-09-01"), (3, "None"), (4, "2026-09-02")]


def test_lists_in_several_parts_and_lists_too_long_to_send_match_alike(spark, sf0001, monkeypatch):
    saved, posts = tables.saved_searches(spark, sf0001), tables.posts(spark, sf0001)
    rules = rules_op.rules(saved)
    count = lambda **more: sorted(map(tuple, match.per_search(rules, posts, lambda m: m.groupBy("query", "id").count(), **more).collect()))
    whole = count()
    assert whole and whole == sorted((r["query"], r["id"], 1) for r in match.match_rules(rules, posts).collect())
    assert count(broadcast_rule_limit=1) == whole
    monkeypatch.setattr(match, "RULES_AT_ONCE", 5)
    assert count() == whole
