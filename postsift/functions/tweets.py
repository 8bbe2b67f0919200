"""Column expressions for ids and the fixed output rows."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from postsift import schemas

# Permalink prefix the stored rows use; the author's handle is not part of it.
PERMALINK_PREFIX = "https://twitter.com/twitter/status/"

DECIMAL_INTEGER_PATTERN = r"\A-?[0-9]+\z"


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def permalink(id_text: str | Column) -> Column:
    """The post's permalink from its id as text."""
    return F.concat(F.lit(PERMALINK_PREFIX), _col(id_text).cast("string"))


def is_int64_text(text: str | Column) -> Column:
    """True when the text is a plain decimal integer within signed 64 bits; false for NULL."""
    t = _col(text)
    return F.coalesce(
        t.rlike(DECIMAL_INTEGER_PATTERN) & t.try_cast("bigint").isNotNull(), F.lit(False)
    )


def int64_text(value: str | Column) -> Column:
    """Decimal text of a BIGINT id: no leading zeros, a sign only when negative."""
    return _col(value).cast("string")


def conform(df: DataFrame, schema) -> DataFrame:
    """Selects and casts to a fixed table schema, in its column order."""
    return df.select(*[F.col(f.name).cast(f.dataType).alias(f.name) for f in schema.fields])


def conform_tweets(df: DataFrame) -> DataFrame:
    return conform(df, schemas.TWEETS)


def conform_users(df: DataFrame) -> DataFrame:
    return conform(df, schemas.USERS)
