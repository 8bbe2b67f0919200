"""Flattening of search responses and judging of archive lines on small built inputs.

All posts, handles and ids below are made up for the tests.
"""

from __future__ import annotations

import datetime as dt
import json

import pytest
from pyspark.sql import functions as F

from postsift import schemas
from postsift.functions.times import instant
from postsift.operators import flatten
from postsift.sources import archive as archive_src

RUN_TS = "2024-02-01T00:00:00Z"
RUN_DT = dt.datetime(2024, 2, 1)


def tweet(id_, author, text, created="2024-01-02T10:00:00.000Z"):
    return {
        "id": id_,
        "author_id": author,
        "text": text,
        "created_at": created,
        "edit_history_tweet_ids": [id_],
        "public_metrics": {"retweet_count": 0, "reply_count": 1, "like_count": 2, "quote_count": 0,
                           "impression_count": 40},
    }


# Made-up response with the awkward text features of real ones: 19-digit ids,
# a curly apostrophe, a no-break space, newlines, an emoji and an HTML entity.
GOLDEN = {
    "query": "@Acme -is:retweet",
    "twitter_response": [{
        "data": [
            tweet("1613000000000000003", "1500000000000000001",
                  "@Acme’s new \"rocket\"\n\nprice &gt; value ➡️", "2024-01-02T10:00:05.000Z"),
            tweet("1613000000000000001", "42", "@Globex/@Acme hello"),
        ],
        "includes": {"users": [
            {"id": "1500000000000000001", "name": "Sample One", "username": "sample_one"},
            {"id": "42", "name": "@Sample Two", "username": "sample2"},
        ]},
        "meta": {"newest_id": "1613000000000000003", "oldest_id": "1613000000000000001",
                 "result_count": 2, "next_token": "token-1"},
    }],
}


def archive_frame(spark, bodies):
    rows = [
        (f"search-archive/run-{i // 3}.jsonl", i, dt.datetime(2024, 1, 1), dt.datetime(2024, 1, 1, 1), b)
        for i, b in enumerate(bodies)
    ]
    return spark.createDataFrame(
        rows, "archive_file string, line_no int, fetched_at timestamp, landed_at timestamp, body string"
    )


def envelopes_of(spark, objs):
    return spark.createDataFrame([(json.dumps(o, ensure_ascii=False),) for o in objs], "body string").select(
        F.from_json("body", schemas.ENVELOPE).alias("e")
    ).select("e.*")


def test_golden_tweet_rows(spark):
    rows = flatten.flatten_tweets(envelopes_of(spark, [GOLDEN]), instant(RUN_TS)).collect()
    assert len(rows) == 2
    by_id = {r.id: r for r in rows}
    first = by_id[1613000000000000003]
    assert first.text == "@Acme’s new \"rocket\"\n\nprice &gt; value ➡️"
    assert first.author_id == 1500000000000000001
    assert first.created_at == "2024-01-02T10:00:05.000Z"
    assert first.query == "@Acme -is:retweet"
    assert first.url == "https://twitter.com/twitter/status/1613000000000000003"
    assert all(r.exec_timestamp == RUN_DT for r in rows)


def test_golden_user_rows(spark):
    rows = flatten.flatten_users(envelopes_of(spark, [GOLDEN]), instant(RUN_TS)).collect()
    assert sorted((r.id, r.name, r.username) for r in rows) == [
        ("1500000000000000001", "Sample One", "sample_one"),
        ("42", "@Sample Two", "sample2"),
    ]
    assert all(r.exec_timestamp == RUN_DT for r in rows)


def _shape(schema):
    return [(f.name, f.dataType) for f in schema.fields]


def test_output_schemas_are_fixed(spark):
    env = envelopes_of(spark, [GOLDEN])
    assert _shape(flatten.flatten_tweets(env, instant(RUN_TS)).schema) == _shape(schemas.TWEETS)
    assert _shape(flatten.flatten_users(env, instant(RUN_TS)).schema) == _shape(schemas.USERS)


def test_empty_response_gives_no_rows(spark):
    env = envelopes_of(spark, [{"query": "q", "twitter_response": []}])
    assert flatten.flatten_tweets(env, instant(RUN_TS)).count() == 0
    assert flatten.flatten_users(env, instant(RUN_TS)).count() == 0


def test_all_pages_versus_first_page(spark):
    two_pages = {
        "query": "q",
        "twitter_response": [
            {"data": [tweet("3", "1", "a"), tweet("2", "1", "b")]},
            {"data": [tweet("1", "1", "c")]},
        ],
    }
    env = envelopes_of(spark, [two_pages])
    assert flatten.flatten_tweets(env, instant(RUN_TS)).count() == 3
    assert flatten.flatten_tweets(env, instant(RUN_TS), flatten.FIRST_PAGE).count() == 2


def test_meta_only_page_then_full_page(spark):
    env = envelopes_of(spark, [{
        "query": "q",
        "twitter_response": [{"meta": {"result_count": 0}}, {"data": [tweet("5", "1", "x")]}],
    }])
    assert [r.id for r in flatten.flatten_tweets(env, instant(RUN_TS)).collect()] == [5]
    assert flatten.flatten_tweets(env, instant(RUN_TS), flatten.FIRST_PAGE).count() == 0


@pytest.mark.parametrize(
    "body, reason",
    [
        ('{"query": "q", "twitter_response": [{"data": [', archive_src.MALFORMED_JSON),
        ('[1, 2]', archive_src.MALFORMED_JSON),
        ('{"query": "q", "twitter_response": ["page"]}', archive_src.MALFORMED_JSON),
        (json.dumps({"query": "q", "twitter_response": [{"data": [tweet(None, "1", "t")]}]}),
         archive_src.BAD_TWEET_ID),
        (json.dumps({"query": "q", "twitter_response": [{"data": [tweet("x", "1", "t")]}]}),
         archive_src.BAD_TWEET_ID),
        (json.dumps({"query": "q", "twitter_response": [{"data": [tweet("9223372036854775808", "1", "t")]}]}),
         archive_src.BAD_TWEET_ID),
        (json.dumps({"query": "q", "twitter_response": [{"data": [tweet("7", "12a", "t")]}]}),
         archive_src.BAD_AUTHOR_ID),
        (json.dumps({"query": "q", "twitter_response": [{"data": [tweet("9223372036854775807", "1", "t")]}]}),
         None),
        (json.dumps({"query": "q", "twitter_response": []}), None),
    ],
)
def test_line_reasons(spark, body, reason):
    classified = archive_src.classified_lines(archive_frame(spark, [body]))
    assert classified.select("reason").first()["reason"] == reason


def test_exact_repeated_rows_count_once(spark):
    body = json.dumps(GOLDEN, ensure_ascii=False)
    frame = archive_frame(spark, [body])
    doubled = frame.unionByName(frame)
    envelopes = archive_src.good_envelopes(archive_src.classified_lines(doubled))
    assert flatten.flatten_tweets(envelopes, instant(RUN_TS)).count() == 2


def test_one_tweet_under_two_queries_gives_two_rows_each(spark):
    a = dict(GOLDEN)
    b = dict(GOLDEN, query="@Acme")
    envelopes = archive_src.good_envelopes(
        archive_src.classified_lines(archive_frame(spark, [json.dumps(a), json.dumps(b)]))
    )
    assert flatten.flatten_tweets(envelopes, instant(RUN_TS)).count() == 4
    assert flatten.flatten_users(envelopes, instant(RUN_TS)).count() == 4
