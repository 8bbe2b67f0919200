"""Suggested rewrites of rejected saved-search lines into the supported grammar.

The steps, in order: quoted phrases become their words, hash signs before terms
go, parentheses around the whole line go, negated groups become negated terms,
and a bare ``a OR b`` gets its parentheses. A line that is still outside the
grammar after that has no suggestion.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from postsift.functions.text import WORD_CHARS, tokens
from postsift.operators import rules

ALTERNATIVES_RE = rf"{rules.TERM_RE}(?: OR {rules.TERM_RE})"
NEGATED_GROUP_RE = rf"(?<![^ ])-\({ALTERNATIVES_RE}*\)"


def _rewrite_pieces(q: Column, pieces_re: str, rewrite) -> Column:
    """The text with ``rewrite`` applied to each of its pieces, which ``pieces_re`` cuts without gaps."""
    return F.array_join(F.transform(F.regexp_extract_all(q, F.lit(pieces_re), 0), rewrite), "")


def _phrases_to_words(q: Column) -> Column:
    words = lambda p: F.concat(F.lit(" "), F.array_join(tokens(p), " "), F.lit(" "))
    return _rewrite_pieces(
        q, r'-?"[^"]*"|[^"-]+|["-]', lambda p: F.when(p.rlike(r'^"[^"]*"$'), words(p)).otherwise(p)
    )


def _single_spaces(q: Column) -> Column:
    return rules.trimmed(F.regexp_replace(F.regexp_replace(q, r"\s+", " "), r"(?<=\() | (?=\))", ""))


def _without_outer_parentheses(q: Column) -> Column:
    """Removes every pair of parentheses that encloses the whole line.

    The depth between the leading and the trailing parentheses never falls below
    the number of enclosing pairs.
    """
    leading = F.length(F.regexp_extract(q, r"^\(*", 0))
    trailing = F.length(F.regexp_extract(q, r"\)*$", 0))
    inner = F.regexp_replace(F.substring(q, leading + 1, F.length(q) - leading - trailing), r"[^()]", "")
    state = F.aggregate(
        F.filter(F.split(inner, ""), lambda c: c != ""),
        F.struct(leading.alias("depth"), leading.alias("lowest")),
        lambda s, c: F.struct(
            (s["depth"] + F.when(c == "(", 1).otherwise(-1)).alias("depth"),
            F.least(s["lowest"], s["depth"] + F.when(c == "(", 1).otherwise(-1)).alias("lowest"),
        ),
    )
    pairs = F.when(state["depth"] == trailing, F.greatest(F.least(trailing, state["lowest"]), F.lit(0))).otherwise(0)
    return F.trim(F.substring(q, pairs + 1, F.length(q) - 2 * pairs))


def _negated_groups_to_terms(q: Column) -> Column:
    terms = lambda p: F.regexp_replace(F.regexp_replace(p, r"[()]", ""), " OR ", " -")
    return _rewrite_pieces(
        q, rf"{NEGATED_GROUP_RE}|[^-]+|-", lambda p: F.when(p.startswith("-("), terms(p)).otherwise(p)
    )


def _grouped_alternatives(q: Column) -> Column:
    return F.when(q.rlike(rf"^{ALTERNATIVES_RE}+$"), F.concat(F.lit("("), q, F.lit(")"))).otherwise(q)


def query_lint(saved_searches: DataFrame) -> DataFrame:
    """``line_no, query, error, suggestion`` for each rejected line."""
    steps = [
        _phrases_to_words,
        lambda q: F.regexp_replace(q, rf"(?<![^\s(-])#(?=@?{WORD_CHARS})", ""),
        _single_spaces,
        _without_outer_parentheses,
        _negated_groups_to_terms,
        _grouped_alternatives,
    ]
    rejected = rules.parse_saved_searches(saved_searches).where("not valid")
    # One projection per step keeps each step's text from being worked out again by the next.
    rewritten = reduce(
        lambda df, step: df.withColumn("suggestion", step(F.col("suggestion"))),
        steps,
        rejected.withColumn("suggestion", F.col("query")),
    )
    suggestion = F.when(rules.is_valid(F.col("suggestion")), F.col("suggestion"))
    return rewritten.select("line_no", "query", "error", suggestion.alias("suggestion"))
