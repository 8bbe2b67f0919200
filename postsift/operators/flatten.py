"""Flatten search-response envelopes into tweet and user rows.

An envelope is ``(query, twitter_response ARRAY<page>)``. Pages are exploded
first and their contents second, so one page without ``data`` or ``includes``
never erases the rest of its envelope. All steps are narrow: no shuffle.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from postsift.functions.tweets import conform_tweets, conform_users, permalink

ALL_PAGES = "all"
FIRST_PAGE = "first"


def drop_empty_responses(envelopes: DataFrame) -> DataFrame:
    """Envelopes with at least one page; the others yield no rows."""
    return envelopes.where(F.coalesce(F.size("twitter_response"), F.lit(-1)) > 0)


def select_pages(envelopes: DataFrame, pages: str = ALL_PAGES) -> DataFrame:
    """One row per (envelope, page) with ``page_no``; ``pages="first"`` keeps only page 0.

    Envelope columns other than ``twitter_response`` pass through.
    """
    keep = [c for c in envelopes.columns if c != "twitter_response"]
    if pages == FIRST_PAGE:
        return envelopes.select(
            *keep, F.lit(0).alias("page_no"), F.get("twitter_response", 0).alias("page")
        ).where(F.col("page").isNotNull())
    if pages != ALL_PAGES:
        raise ValueError(f"pages must be {ALL_PAGES!r} or {FIRST_PAGE!r}")
    return envelopes.select(
        *keep, F.posexplode("twitter_response").alias("page_no", "page")
    )


def explode_tweets(paged: DataFrame) -> DataFrame:
    """One row per element of each page's ``data``, with ``pos`` and the raw tweet as ``tweet``."""
    keep = [c for c in paged.columns if c != "page"]
    return paged.select(*keep, F.posexplode("page.data").alias("pos", "tweet"))


def explode_users(paged: DataFrame) -> DataFrame:
    """One row per element of each page's ``includes.users`` as ``user``."""
    keep = [c for c in paged.columns if c != "page"]
    return paged.select(*keep, F.posexplode("page.includes.users").alias("upos", "user"))


def tweet_rows(tweets: DataFrame, run_ts: Column) -> DataFrame:
    """The seven ``tweets`` columns, ids converted to BIGINT; a tweet without a valid id stops the job."""
    t = F.col("tweet")
    no_id = F.raise_error(F.lit("a tweet has no valid id")).cast("bigint")
    return conform_tweets(
        tweets.select(
            F.coalesce(t["id"].try_cast("bigint"), no_id).alias("id"),
            t["text"].alias("text"),
            t["author_id"].cast("bigint").alias("author_id"),
            t["created_at"].alias("created_at"),
            run_ts.alias("exec_timestamp"),
            F.col("query"),
            permalink(t["id"]).alias("url"),
        )
    )


def user_rows(users: DataFrame, run_ts: Column) -> DataFrame:
    """The four ``users`` columns, values as received."""
    u = F.col("user")
    return conform_users(
        users.select(
            u["id"].alias("id"),
            u["name"].alias("name"),
            u["username"].alias("username"),
            run_ts.alias("exec_timestamp"),
        )
    )


def flatten_tweets(envelopes: DataFrame, run_ts: Column, pages: str = ALL_PAGES) -> DataFrame:
    return tweet_rows(explode_tweets(select_pages(drop_empty_responses(envelopes), pages)), run_ts)


def flatten_users(envelopes: DataFrame, run_ts: Column, pages: str = ALL_PAGES) -> DataFrame:
    return user_rows(explode_users(select_pages(drop_empty_responses(envelopes), pages)), run_ts)
