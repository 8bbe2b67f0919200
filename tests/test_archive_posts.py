"""The table of archived posts under any order of landing. All responses are made up for the tests."""

from __future__ import annotations

import datetime as dt
import json

from postsift.plans.archive_posts import BAD_LINES, update_posts
from postsift.sources.snapshots import read_snapshot

SCHEMA = "landing_id bigint, archive_file string, fetched_at timestamp, landed_at timestamp, body string"
HOUR = [dt.datetime(2026, 3, 2, h, tzinfo=dt.timezone.utc) for h in range(4)]


def _tweet(id_: int, likes: int | None = None, author: int = 9) -> dict:
    return {"id": str(id_), "text": f"post {id_}", "author_id": str(author), "public_metrics": {"like_count": likes}}


def _line(landing: int, hour: int, query: str | None, *pages: dict, body: str | None = None) -> tuple:
    return landing, "f", HOUR[hour], HOUR[3], body or json.dumps({"query": query, "twitter_response": list(pages)})


USERS = {"users": [{"id": "8", "username": "no"}, {"id": "9", "username": "first"}, {"id": "9", "username": "second"}]}
LINES = [
    _line(5, 1, " b ", {"data": [_tweet(1, 10)], "includes": USERS}),
    _line(4, 1, "B", {"data": []}, {"data": [_tweet(1, 11), _tweet(1, 12)]}),  # the smaller landing id wins the tie
    _line(3, 0, "  ", {"data": [_tweet(1, 99), _tweet(2, 1)], "includes": USERS}),
    _line(6, 2, None, {"data": [_tweet(2, None, author=7)], "includes": USERS}, {}),
    _line(7, 2, "a", body='{"query": "a"'),
    _line(8, 2, "a", {"data": [_tweet(3), {"id": "x", "author_id": "1"}]}),  # one bad id sets the whole line aside
]
EXPECTED = {
    (1, ("B", "b"), HOUR[0], HOUR[1], 9, None, "post 1", 11),
    (2, (), HOUR[0], HOUR[2], 7, None, "post 2", None),
}


def _rows(posts) -> set[tuple]:
    utc = lambda t: t.astimezone(dt.timezone.utc)
    columns = ("author_id", "username", "text", "like_count")
    return {(r["id"], tuple(r["queries"]), utc(r["first_fetched"]), utc(r["last_fetched"]), *(r[c] for c in columns)) for r in posts.collect()}


def test_files_in_any_order_and_again(spark, tmp_path):
    for i, order in enumerate(([LINES], [LINES[:2], LINES[2:]], [LINES[::-1][:3], LINES, LINES[:1]])):
        folder = str(tmp_path / str(i))
        for part in order:
            posts = update_posts(spark.createDataFrame([*part, part[0]], SCHEMA), folder)
        assert _rows(posts) == EXPECTED
        bad = read_snapshot(spark, f"{folder}/bad_lines", BAD_LINES)
        assert sorted((r["landing_id"], r["reason"], r["body"]) for r in bad.collect()) == [
            (7, "malformed_json", LINES[4][-1]), (8, "bad_tweet_id", LINES[5][-1]),
        ]


def test_handle_comes_from_the_same_page(spark, tmp_path):
    posts = update_posts(spark.createDataFrame(LINES[:1], SCHEMA), str(tmp_path / "one"))
    assert _rows(posts) == {(1, ("b",), HOUR[1], HOUR[1], 9, "first", "post 1", 10)}


def test_nothing_landed(spark, tmp_path):
    assert update_posts(spark.createDataFrame([], SCHEMA), str(tmp_path / "none")).count() == 0
