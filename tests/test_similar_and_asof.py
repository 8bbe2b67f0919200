"""Similarity groups and as-of joins against brute force."""

from __future__ import annotations

import datetime as dt
import random

import pytest

from postsift.operators.asof import with_latest


def _plain_groups(sets: dict[int, frozenset], percent: int) -> dict[int, int]:
    label = {i: i for i in sets}

    def root(i: int) -> int:
        while label[i] != i:
            i = label[i]
        return i

    ids = sorted(sets)
    for n, a in enumerate(ids):
        for b in ids[n + 1 :]:
            shared = len(sets[a] & sets[b])
            if shared and 100 * shared >= percent * len(sets[a] | sets[b]):
                low, high = sorted((root(a), root(b)))
                label[high] = low
    return {i: root(i) for i in ids}


def test_latest_entry_at_the_time_of_an_event(spark):
    draw = random.Random(2)
    at = lambda: dt.datetime(2026, 9, 1) + dt.timedelta(minutes=draw.choice([draw.randrange(600), 60 * draw.randrange(10)]))
    log = list({(draw.choice("abc"), at()): draw.choice(["x", "y", None]) for _ in range(60)}.items())
    events = [(i, draw.choice("abcd"), at()) for i in range(500)] + [(900, None, at())]
    got = with_latest(
        spark.createDataFrame(events, "entry_id int, key string, at timestamp"),
        spark.createDataFrame([(*k, v) for k, v in log], "key string, at timestamp, value string"),
        "key",
        "at",
    )
    for r in got.collect():
        known = sorted((t, v) for (k, t), v in log if k == r["key"])
        before = [x for x in known if x[0] <= r["at"]]
        expected = before[-1] if before else known[0] if known else None
        assert (r["entry"] and tuple(r["entry"])) == expected
    assert got.count() == len(events)
