"""Column expressions shared by the operators."""

from postsift.functions.text import mentions, post_terms, tokens, words
from postsift.functions.times import instant, iso_millis, parse_iso_millis, utc_date, utc_hour
from postsift.functions.tweets import is_int64_text, permalink

__all__ = [
    "tokens",
    "mentions",
    "words",
    "post_terms",
    "instant",
    "iso_millis",
    "parse_iso_millis",
    "utc_date",
    "utc_hour",
    "is_int64_text",
    "permalink",
]
