"""Saved-search grammar and post terms on built inputs (handles are made up)."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from postsift.functions.text import mentions, post_terms, tokens
from postsift.operators import rules


def parse_one(spark, text):
    df = spark.createDataFrame([(1, text)], "line_no bigint, query string")
    return rules.parse_saved_searches(df).collect()


@pytest.mark.parametrize(
    "query, all_of, none_of",
    [
        ("@Acme -is:retweet", [["@acme"]], ["is:retweet"]),
        ("(@Acme OR @AcmeCloud) lang:en -is:retweet -holidays",
         [["@acme", "@acmecloud"], ["lang:en"]], ["is:retweet", "holidays"]),
        ("  @Acme lang:pt \r", [["@acme"], ["lang:pt"]], []),
        ("(refund OR billing) @Acme", [["refund", "billing"], ["@acme"]], []),
        ("@Acme IS:RETWEET", [["@acme"], ["is:retweet"]], []),
    ],
)
def test_valid_queries(spark, query, all_of, none_of):
    (row,) = parse_one(spark, query)
    assert row.valid and row.error is None
    assert row.all_of == all_of and row.none_of == none_of
    assert row.query == query.strip()


@pytest.mark.parametrize(
    "query",
    ['"a b"', "from:x", "-(a OR b)", "a OR b", "-a", "#Acme", "((a OR b) c)", "(a OR b", "a)", "(a or b)"],
)
def test_rejected_queries(spark, query):
    (row,) = parse_one(spark, query)
    assert not row.valid
    assert row.error
    assert row.all_of is None and row.none_of is None


def test_blank_lines_are_skipped_and_repeats_kept(spark):
    df = spark.createDataFrame(
        [(1, "@Acme\r"), (2, ""), (3, "   "), (4, "@Acme")], "line_no bigint, query string"
    )
    parsed = rules.parse_saved_searches(df).collect()
    assert [r.line_no for r in parsed] == [1, 4]
    assert rules.rules(df).count() == 1


def test_single_rule_rejects_invalid_query(spark):
    with pytest.raises(ValueError):
        rules.single_rule(spark, "from:someone")


def test_tokens_and_mentions(spark):
    # Made-up text with mention look-alikes.
    text = "@Acme’s @Globex/@Acme help@acme.example ＠Acme @AcmeCloud RT @x: @@y café"
    row = spark.createDataFrame([(text,)], "t string").select(
        tokens("t").alias("tok"), mentions("t").alias("m")
    ).first()
    assert row.tok == ["@acme", "s", "@globex", "@acme", "help", "acme", "example", "acme",
                       "@acmecloud", "rt", "@x", "@y", "café"]
    assert sorted(row.m) == ["@acme", "@acmecloud", "@globex", "@x", "@y"]


def test_terms_of_nulls(spark):
    df = spark.createDataFrame([(None, None, None), ("hi", "fr", True)], "t string, l string, r boolean")
    rows = df.select(F.sort_array(post_terms("t", "l", "r")).alias("terms")).collect()
    assert rows[0].terms == []
    assert rows[1].terms == ["hi", "is:retweet", "lang:fr"]
