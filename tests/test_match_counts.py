"""Counts of matches taken from bits, against counts of single matches."""

from __future__ import annotations

import random
from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F

from postsift.operators import counts, match, rules as rules_op
from postsift.plans import models

SEARCHES = ["alpha", "alpha -beta", "(beta OR gamma) lang:en", "delta is:retweet", "never", "common"]
DAYS, AUTHORS = 6, 9


@pytest.fixture(scope="module")
def rules(spark):
    return rules_op.rules(spark.createDataFrame(list(enumerate(SEARCHES)), "line_no bigint, query string"))


@pytest.fixture(scope="module")
def posts(spark):
    """Posts made up for the test: one author has half of them, and some values are null."""
    pick = random.Random(5)
    words = ["alpha", "beta", "gamma", "delta", "other"]
    rows = [
        (i, pick.choice([1, pick.randrange(AUTHORS)]), pick.choice([None, *range(DAYS)]), "common " + " ".join(pick.choices(words, k=2)),
         pick.choice(["en", "fr", None]), pick.choice([True, False, None]))
        for i in range(5_000)
    ]
    schema = "id bigint, author_id bigint, day int, text string, lang string, is_retweet boolean"
    return spark.createDataFrame(rows, schema).repartition(7)


@pytest.fixture(scope="module")
def matches(rules, posts):
    return match.match_rules(rules, posts).collect()


def test_counts_per_group(rules, posts, matches, monkeypatch):
    for keys, more in ((["day"], {}), (["lang", "is_retweet"], {"few": True}), ([], {"few": True}), (["day"], {"broadcast_rule_limit": 1})):
        expected = Counter((r["query"], *(r[k] for k in keys)) for r in matches)
        got = [tuple(r) for r in counts.match_counts(rules, posts, keys, **more).collect()]
        assert len(got) == len(expected) and {r[:-1]: r[-1] for r in got} == expected
    monkeypatch.setattr(match, "RULES_AT_ONCE", 2)
    assert {r["query"]: r["posts"] for r in counts.match_counts(rules, posts, [], few=True).collect()} == Counter(r["query"] for r in matches)
    assert counts.match_counts(rules.where("false"), posts, ["day"]).collect() == []


def test_largest_groups_are_whole_even_if_tasks_share_them(rules, posts, matches):
    expected = defaultdict(list)
    for (query, author), n in Counter((r["query"], r["author_id"]) for r in matches).items():
        expected[query].append((-n, author))
    got = defaultdict(list)
    for r in counts.match_counts(rules, posts, ["author_id"], most=2).collect():
        got[r["query"]].append((-r["posts"], r["author_id"]))
    assert {q: sorted(x)[:2] for q, x in got.items()} == {q: sorted(x)[:2] for q, x in expected.items()}


def test_members_of_each_day_and_new_ones(rules, posts, matches):
    active, since = defaultdict(set), {}
    for r in matches:
        active[r["query"], r["day"]].add(r["author_id"])
        if r["day"] is not None:
            since[r["query"], r["author_id"]] = min(r["day"], since.get((r["query"], r["author_id"]), DAYS))
    expected = {(q, d, len(who), sum(since.get((q, a)) == d for a in who if d is not None)) for (q, d), who in active.items()}
    assert {tuple(r) for r in counts.daily_members(match.send_rules(rules), posts, "day", "author_id").collect()} == expected


def test_first_matches_of_each_day(rules, posts, matches):
    expected = defaultdict(list)
    for r in matches:
        expected[r["query"], r["day"]].append(-r["id"])
    found = counts.first_matches(match.send_rules(rules), posts.withColumn("older", -F.col("id")), "day", ["older"], 3).collect()
    got = defaultdict(list)
    for r in found:
        got[r["query"], r["day"]].append(-r["id"])
    assert {k: sorted(x)[:3] for k, x in got.items()} == {k: sorted(x)[:3] for k, x in expected.items()}
    assert len(found) < len(matches) / 5


def test_pairs_of_searches_share_posts(rules, posts, matches, monkeypatch):
    monkeypatch.setattr(counts, "SIDE", 2)
    found = defaultdict(set)
    for r in matches:
        found[r["query"]].add(r["id"])
    names = sorted(SEARCHES)
    both = {(a, b): len(found[x] & found[y]) for a, x in enumerate(names) for b, y in enumerate(names) if a <= b}
    sent = match.send_rules(rules)
    numbered = counts.numbered_posts(sent, posts)
    assert {(r["a"], r["b"]): r["posts"] for r in counts.shared_matches(sent, numbered).collect()} == {k: n for k, n in both.items() if n}


def test_groups_of_searches_find_a_post_once(rules, posts, matches, monkeypatch, spark):
    groups = {"one": ["alpha", "alpha -beta", "common"], "two": ["never", "delta is:retweet"], None: ["alpha"]}
    rows = [(g, q) for g, queries in groups.items() for q in queries] * 2
    lists = spark.createDataFrame(rows, "team string, query string")
    expected = {(g, r["id"]) for r in matches for g, queries in groups.items() if r["query"] in queries}
    for size in (match.RULES_AT_ONCE, 2):
        monkeypatch.setattr(match, "RULES_AT_ONCE", size)
        sent = match.send_rules(rules)
        found = [(r["team"], r["id"]) for r in counts.found_for(sent, counts.numbered_posts(sent, posts), lists).collect()]
        assert len(found) == len(expected) and set(found) == expected


@pytest.fixture(scope="module")
def tables_dir(spark, posts, tmp_path_factory):
    """The searches and posts of this test as tables; there are many authors, and some posts have none."""
    folder = tmp_path_factory.mktemp("tables")
    lines = [(i, "ops", q) for i, q in enumerate(SEARCHES)]
    spark.createDataFrame(lines, "line_no int, list_name string, query string").write.parquet(f"{folder}/saved_searches.parquet")
    author = F.when(F.col("id") % 7 > 0, F.col("id") % 3_001)
    posts.withColumn("author_id", author).write.parquet(f"{folder}/post_corpus.parquet")
    return str(folder)


def test_topics_store_each_found_post_once(spark, tables_dir, matches, monkeypatch):
    written = {}
    monkeypatch.setattr(models, "_written", lambda df, name, write=models._written: written.setdefault(name, write(df, name)))
    topics = models.topic_clusters(spark, tables_dir, k=2).collect()
    assert written["found-posts"].count() == len({r["id"] for r in matches}) < len(matches)
    per_query = Counter()
    for r in topics:
        per_query[r["query"]] += r["posts"]
    assert per_query == Counter(r["query"] for r in matches)
