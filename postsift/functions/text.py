"""Tokens and search terms of a post, as column expressions.

A token is a maximal run of Unicode letters, digits and underscores in the
lower-cased text. It takes one directly preceding ``@`` when that ``@`` is not
itself preceded by a letter, digit or underscore, which makes it a mention.
So ``@Brightwave’s`` and ``@Kestrel/@Brightwave`` both mention ``@brightwave``,
while ``help@brightwave.example``, ``＠Brightwave`` (full width) and
``@BrightwaveCloud`` do not. No Unicode normalization is applied.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

WORD_CHARS = r"[\p{L}\p{N}_]"
TOKEN_PATTERN = r"(?<![\p{L}\p{N}_])@?[\p{L}\p{N}_]+"


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def tokens(text: str | Column) -> Column:
    """All tokens of the text in order, repeats kept; NULL text gives an empty array."""
    return F.coalesce(
        F.regexp_extract_all(F.lower(_col(text)), F.lit(TOKEN_PATTERN), 0),
        F.array().cast("array<string>"),
    )


def mentions(text: str | Column) -> Column:
    """Distinct mention tokens (starting with ``@``) of the text."""
    return F.array_distinct(F.filter(tokens(text), lambda t: t.startswith("@")))


def words(text: str | Column) -> Column:
    """Distinct non-mention tokens of the text."""
    return F.array_distinct(F.filter(tokens(text), lambda t: ~t.startswith("@")))


def post_terms(text: str | Column, lang: str | Column, is_retweet: str | Column) -> Column:
    """Distinct search terms of a post: its tokens, ``lang:<code>`` and ``is:retweet``."""
    lang_c, rt_c = _col(lang), _col(is_retweet)
    empty = F.array().cast("array<string>")
    return F.array_distinct(
        F.concat(
            tokens(text),
            F.when(lang_c.isNotNull(), F.array(F.concat(F.lit("lang:"), lang_c))).otherwise(empty),
            F.when(rt_c, F.array(F.lit("is:retweet"))).otherwise(empty),
        )
    )
