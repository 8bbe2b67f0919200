"""Single search predicates as DataFrame filters over posts.

Each documented search form is also usable on its own: a mention, a bare
word, a language, the repost flag, and a boolean combination of terms. They
use the same post terms as the saved-search matcher, so ``match_boolean`` with
a rule's groups selects exactly the posts the matcher pairs with that rule.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from postsift.functions.text import post_terms


def _terms():
    return post_terms("text", "lang", "is_retweet")


def match_mention(posts: DataFrame, handle: str) -> DataFrame:
    """Posts mentioning ``@handle`` (case ignored, whole token)."""
    term = "@" + handle.lstrip("@").lower()
    return posts.where(F.array_contains(_terms(), term))


def match_keyword(posts: DataFrame, word: str) -> DataFrame:
    """Posts whose text holds ``word`` as a whole token (case ignored)."""
    return posts.where(F.array_contains(_terms(), word.lower()))


def match_lang(posts: DataFrame, code: str) -> DataFrame:
    """Posts in language ``code``."""
    return posts.where(F.col("lang") == code)


def match_retweet(posts: DataFrame, wanted: bool = True) -> DataFrame:
    """Reposts (``wanted=True``) or everything else; a NULL flag counts as not a repost."""
    return posts.where(F.coalesce(F.col("is_retweet"), F.lit(False)) == F.lit(wanted))


def match_boolean(
    posts: DataFrame, all_of: Sequence[Sequence[str]], none_of: Sequence[str] = ()
) -> DataFrame:
    """Posts sharing a term with every group of ``all_of`` and none with ``none_of``."""
    terms = _terms()
    cond = F.lit(True)
    for group in all_of:
        cond = cond & F.arrays_overlap(F.array(*[F.lit(t.lower()) for t in group]), terms)
    if none_of:
        cond = cond & ~F.arrays_overlap(F.array(*[F.lit(t.lower()) for t in none_of]), terms)
    return posts.where(cond)
