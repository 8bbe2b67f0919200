"""Fixed schemas: the search-response envelope and the two output tables."""

from __future__ import annotations

from pyspark.sql import types as T

# Engagement counts of one post, as the search service returns them.
METRICS = T.StructType(
    [
        T.StructField("retweet_count", T.LongType()),
        T.StructField("reply_count", T.LongType()),
        T.StructField("like_count", T.LongType()),
        T.StructField("quote_count", T.LongType()),
        T.StructField("impression_count", T.LongType()),
    ]
)

# One returned post. Ids travel as decimal text and become integers only in the sinks.
RAW_TWEET = T.StructType(
    [
        T.StructField("id", T.StringType()),
        T.StructField("text", T.StringType()),
        T.StructField("author_id", T.StringType()),
        T.StructField("created_at", T.StringType()),
        T.StructField("edit_history_tweet_ids", T.ArrayType(T.StringType())),
        T.StructField("public_metrics", METRICS),
    ]
)

RAW_USER = T.StructType(
    [
        T.StructField("id", T.StringType()),
        T.StructField("name", T.StringType()),
        T.StructField("username", T.StringType()),
    ]
)

PAGE_META = T.StructType(
    [
        T.StructField("newest_id", T.StringType()),
        T.StructField("oldest_id", T.StringType()),
        T.StructField("result_count", T.LongType()),
        T.StructField("next_token", T.StringType()),
    ]
)

PAGE = T.StructType(
    [
        T.StructField("data", T.ArrayType(RAW_TWEET)),
        T.StructField("includes", T.StructType([T.StructField("users", T.ArrayType(RAW_USER))])),
        T.StructField("meta", PAGE_META),
    ]
)

# One search: the query text and the pages the service returned for it.
ENVELOPE = T.StructType(
    [
        T.StructField("query", T.StringType()),
        T.StructField("twitter_response", T.ArrayType(PAGE)),
    ]
)

# Name of the column that catches bodies which do not fit ENVELOPE.
CORRUPT_COLUMN = "_corrupt_record"

ENVELOPE_WITH_CORRUPT = T.StructType(
    list(ENVELOPE.fields) + [T.StructField(CORRUPT_COLUMN, T.StringType())]
)

# The appended output tables, in column order.
TWEETS = T.StructType(
    [
        T.StructField("id", T.LongType()),
        T.StructField("text", T.StringType()),
        T.StructField("author_id", T.LongType()),
        T.StructField("created_at", T.StringType()),
        T.StructField("exec_timestamp", T.TimestampType()),
        T.StructField("query", T.StringType()),
        T.StructField("url", T.StringType()),
    ]
)

USERS = T.StructType(
    [
        T.StructField("id", T.StringType()),
        T.StructField("name", T.StringType()),
        T.StructField("username", T.StringType()),
        T.StructField("exec_timestamp", T.TimestampType()),
    ]
)
