"""Archived search responses: one JSON envelope per line, parsed with a fixed schema.

A line is a location ``(archive_file, line_no)``; exact repeated rows of the
archive are one location, while the same body landed in another file is a
second location. Every line is judged on its own body:

* ``malformed_json`` -- the body is not one JSON object of the envelope shape
  (truncated text, anything behind the object, a page that is not an object);
* ``bad_tweet_id``   -- some tweet's id is null, missing, not a plain decimal
  integer or outside signed 64 bits;
* ``bad_author_id``  -- the same test fails on some tweet's author id.

Bad lines are set aside with their reason and full body; good lines flatten
into tweet and user rows.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from postsift import schemas
from postsift.functions.tweets import is_int64_text

MALFORMED_JSON = "malformed_json"
BAD_TWEET_ID = "bad_tweet_id"
BAD_AUTHOR_ID = "bad_author_id"

LOCATION = ["archive_file", "line_no"]


def distinct_lines(archive: DataFrame) -> DataFrame:
    """One row per location; exact repeated rows collapse."""
    return archive.dropDuplicates(LOCATION)


def _any_tweet(field: str) -> Column:
    return F.coalesce(
        F.exists(
            F.col("envelope.twitter_response"),
            lambda page: F.coalesce(
                F.exists(page["data"], lambda t: ~is_int64_text(t[field])), F.lit(False)
            ),
        ),
        F.lit(False),
    )


def _counts_as_text(kind: T.DataType) -> T.DataType:
    """The type with every number in it as text."""
    if isinstance(kind, T.StructType):
        return T.StructType([T.StructField(f.name, _counts_as_text(f.dataType)) for f in kind.fields])
    if isinstance(kind, T.ArrayType):
        return T.ArrayType(_counts_as_text(kind.elementType))
    return T.StringType() if isinstance(kind, T.LongType) else kind


def _is_one_value(body: Column) -> Column:
    """True if the whole text is a single JSON object: as the only member of an array it still parses."""
    alone = F.from_json(F.concat(F.lit("["), body, F.lit("]")), "array<struct<query: string>>")
    return F.coalesce((F.size(alone) == 1) & F.rtrim(F.regexp_replace(body, r"\s+\z", "")).endswith("}"), F.lit(False))


def parse(lines: DataFrame) -> DataFrame:
    """Adds ``envelope`` (parsed with the fixed schema) and ``reason`` (NULL for good lines).

    Counts may come as numbers or as text; one that is neither is NULL.
    """
    read = F.from_json(
        "body",
        _counts_as_text(schemas.ENVELOPE_WITH_CORRUPT),
        {"mode": "PERMISSIVE", "columnNameOfCorruptRecord": schemas.CORRUPT_COLUMN},
    )
    parsed = lines.withColumn("envelope", read.try_cast(schemas.ENVELOPE_WITH_CORRUPT))
    malformed = (
        F.col("envelope").isNull()
        | F.col(f"envelope.{schemas.CORRUPT_COLUMN}").isNotNull()
        | ~_is_one_value(F.col("body"))
        | F.coalesce(F.exists("envelope.twitter_response", lambda page: page.isNull()), F.lit(False))
    )
    reason = (
        F.when(malformed, F.lit(MALFORMED_JSON))
        .when(_any_tweet("id"), F.lit(BAD_TWEET_ID))
        .when(_any_tweet("author_id"), F.lit(BAD_AUTHOR_ID))
    )
    return parsed.withColumn("reason", reason)


def classified_lines(archive: DataFrame) -> DataFrame:
    """Distinct lines with ``envelope`` and ``reason``."""
    return parse(distinct_lines(archive))


def good_envelopes(classified: DataFrame) -> DataFrame:
    """Envelopes of good lines: location columns, ``query`` and ``twitter_response``."""
    return classified.where(F.col("reason").isNull()).select(
        *LOCATION,
        F.col("envelope.query").alias("query"),
        F.col("envelope.twitter_response").alias("twitter_response"),
    )


def quarantined(classified: DataFrame) -> DataFrame:
    """Bad lines with their reason and full body."""
    return classified.where(F.col("reason").isNotNull()).select(
        *LOCATION, "reason", "fetched_at", "landed_at", "body"
    )


def read_envelopes_json(spark, path: str) -> DataFrame:
    """Envelopes stored as JSON lines (one envelope per line), read with the fixed schema.

    Malformed lines raise instead of vanishing; use the archive table path with
    ``classified_lines`` to set them aside instead.
    """
    return spark.read.schema(schemas.ENVELOPE).option("mode", "FAILFAST").json(path)
