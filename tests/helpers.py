"""Row normalisation and comparison shared by the tests."""

from __future__ import annotations

import datetime as dt
import math

TABLES = [
    "post_corpus",
    "saved_searches",
    "author_profiles",
    "response_archive",
    "landed_responses",
    "stored_tweets",
    "stored_users",
]


def norm(v):
    if isinstance(v, float):
        return None if math.isnan(v) else round(v, 9)
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return v
    if isinstance(v, (list, tuple)):
        return tuple(norm(x) for x in v)
    return v


def _key(row):
    return tuple((x is None, str(type(x)), x if x is not None else 0) for x in row)


def normalized(rows) -> list[tuple]:
    out = [tuple(norm(x) for x in r) for r in rows]
    out.sort(key=_key)
    return out


def duck_views(con, folder: str) -> None:
    for t in TABLES:
        con.execute(f"CREATE OR REPLACE VIEW {t} AS SELECT * FROM '{folder}/{t}.parquet'")


def assert_same_rows(spark_df, expected_rows) -> None:
    got = normalized(spark_df.collect())
    exp = normalized(expected_rows)
    if got != exp:
        only_got = set(got) - set(exp)
        only_exp = set(exp) - set(got)
        raise AssertionError(
            f"{len(got)} rows vs {len(exp)} expected; "
            f"unexpected {list(only_got)[:3]}; missing {list(only_exp)[:3]}"
        )
