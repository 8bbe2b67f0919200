"""Long saved searches, unusual archive lines, missing tables and late deliveries."""

from __future__ import annotations

import json
import shutil

import pytest
from pyspark.sql import functions as F

from postsift.functions.text import post_terms
from postsift.operators import flatten, rules
from postsift.operators.graph import component_labels
from postsift.operators.match import match_rules, rule_table
from postsift.plans import search
from postsift.sources import archive, tables


def test_long_rules_match_like_short_ones(spark):
    many = " OR ".join(f"w{i}" for i in range(300))
    clauses = " ".join(f"-n{i}" for i in range(30))
    lines = [f"({many})", f"acme {clauses}", "acme (w1 OR w299) lang:en", "a b c d e f", "acme"]
    texts = ["w299 w3 acme", "acme n29", "acme w299 x", "a b c d e f", "a b c d e", "acme"]
    saved = spark.createDataFrame([(i, q) for i, q in enumerate(lines)], "line_no bigint, query string")
    posts = spark.createDataFrame([(i, t, "en", False) for i, t in enumerate(texts)], "id bigint, text string, lang string, is_retweet boolean")
    found = [(r["query"], r["id"]) for r in match_rules(rules.rules(saved), posts).collect()]
    terms = {r["id"]: set(r["t"]) for r in posts.select("id", post_terms("text", "lang", "is_retweet").alias("t")).collect()}
    expected = {
        (r["query"], i)
        for r in rules.rules(saved).collect()
        for i, t in terms.items()
        if all(t & set(g) for g in r["all_of"]) and not t & set(r["none_of"])
    }
    assert len(found) == len(set(found)) and set(found) == expected


def test_the_rule_table_grows_with_the_rules_text(spark):
    def chars(members: int) -> int:
        group = "(" + " OR ".join(f"w{i:05}" for i in range(members)) + ")"
        saved = spark.createDataFrame([(1, f"{group} acme -{' -'.join(f'n{i:05}' for i in range(members))}")], "line_no bigint, query string")
        table = rule_table(rules.rules(saved))
        return sum(len(str(r)) for t in (table.terms, table.rests) for r in t.collect())

    assert chars(5000) < 6 * chars(1000)


def _reasons(spark, bodies):
    lines = spark.createDataFrame([("f", i, b) for i, b in enumerate(bodies)], "archive_file string, line_no int, body string")
    return {r["line_no"]: r for r in archive.parse(lines).collect()}


def test_archive_lines_are_judged_as_a_whole(spark):
    # Envelopes made up for this test.
    def line(tweet_id="5", likes=7, more=""):
        tweet = {"id": tweet_id, "author_id": "7", "text": "hi", "public_metrics": {"like_count": likes}}
        return json.dumps({"query": "q", "twitter_response": [{"data": [tweet]}]}) + more

    found = _reasons(
        spark,
        [line(), line(likes="7"), line(more=" trailing"), line(more=line()), '{"query": "q", "twitter_response": [null]}', line("1\n"), line(more="\n")],
    )
    assert [found[i]["reason"] for i in range(7)] == [None, None, "malformed_json", "malformed_json", "malformed_json", "bad_tweet_id", None]
    assert found[1]["envelope"]["twitter_response"][0]["data"][0]["public_metrics"]["like_count"] == 7


@pytest.mark.parametrize("ansi", ["true", "false"])
def test_tweet_without_id_stops_the_run(spark, ansi):
    before = spark.conf.get("spark.sql.ansi.enabled")
    spark.conf.set("spark.sql.ansi.enabled", ansi)
    try:
        tweets = spark.sql(
            "select 'q' as query, named_struct('id', cast(null as string), 'text', 't', 'author_id', '1', 'created_at', 'x') as tweet"
        )
        with pytest.raises(Exception, match="no valid id"):
            flatten.tweet_rows(tweets, F.current_timestamp()).collect()
    finally:
        spark.conf.set("spark.sql.ansi.enabled", before)


def test_first_run_without_stored_tweets(spark, sf0001, tmp_path):
    for name in ("saved_searches", "post_corpus", "author_profiles"):
        shutil.copy(f"{sf0001}/{name}.parquet", tmp_path)
    folder = str(tmp_path)
    assert search.current_cursor(spark, folder).first()[0] == 0
    assert search.ingest_incremental(spark, folder).count() > 0
    counts = search.query_match_counts(spark, folder)
    assert counts.where("matches <> new_matches").count() == 0


def test_query_file_keeps_blank_and_repeated_lines(spark, tmp_path):
    (tmp_path / "queries.txt").write_bytes(b"@acme\r\n\r\nword lang:en\r\n@acme\n")
    lines = tables.query_list_text(spark, str(tmp_path / "queries.txt"))
    assert lines.select("line_no").distinct().count() == 4
    assert {r["query"] for r in rules.valid_lines(lines).collect()} == {"@acme", "word lang:en"}


def test_long_chain_is_one_component(spark):
    links = spark.range(2000).select(F.col("id").alias("src"), (F.col("id") + 1).alias("dst"))
    labels = component_labels(links)
    assert labels.where("component = 0").count() == 2001
