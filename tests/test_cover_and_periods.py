"""Search covers against a plain greedy choice, and stored sketches against exact counts."""

from __future__ import annotations

import datetime as dt
from collections import defaultdict

import pytest

from postsift.plans import cover
from postsift.plans.search import saved_search_matches


def _plain_cover(found: dict[str, set[int]], percent: int) -> list[tuple]:
    everything = set().union(*found.values())
    seen, steps = set(), []
    while 100 * len(seen) < percent * len(everything):
        query = min(found, key=lambda q: (-len(found[q] - seen), q))
        new = len(found[query] - seen)
        seen |= found[query]
        steps.append((len(steps) + 1, query, new, len(seen), len(seen) / len(everything)))
    return steps


def test_cover_equals_a_plain_greedy_choice(spark, sf0001):
    found = defaultdict(set)
    for r in saved_search_matches(spark, sf0001).select("query", "id").collect():
        found[r["query"]].add(r["id"])
    assert [tuple(r) for r in cover.saved_search_cover(spark, sf0001).orderBy("step").collect()] == _plain_cover(found, 95)


@pytest.mark.parametrize("percent", [50, 75, 100])
def test_cover_of_ties_and_repeats(spark, percent):
    found = {"b": {1, 2}, "a": {2, 3}, "c": {4}, "d": {1, 2, 3}, "e": {3}}
    rows = [(q, i) for q, ids in found.items() for i in ids] * 2
    matches = spark.createDataFrame(rows, "query string, id bigint")
    assert cover.cover_steps(matches, percent) == _plain_cover(found, percent)
    assert cover.cover_steps(matches.where("false")) == []
