"""Shared pieces of the DuckDB reference SQL that tests compare the Spark jobs with.

The reference SQL re-states the search semantics independently of the Spark
code: tokens come from a regex that consumes the character before a token
instead of a look-behind, clauses are validated one by one instead of by one
grammar regex, and rules are checked against every post by brute force.
Each job's own reference query sits beside the job and starts from these
common table expressions over the base tables.
"""

from __future__ import annotations

# Tokens of a post's lower-cased text (RE2 has no look-behind, so the
# preceding non-word character is matched and left out of the group).
TOKENS_SQL = (
    r"coalesce(regexp_extract_all(lower(text), '(?:^|[^\p{L}\p{N}_])(@?[\p{L}\p{N}_]+)', 1), [])"
)

# One row per non-blank line of saved_searches with its parse.
PARSED_LINES_CTE = r"""
trimmed AS (
  SELECT line_no, regexp_replace(query, '^\s+|\s+$', '', 'g') AS query FROM saved_searches
),
split_lines AS (
  SELECT line_no, query, regexp_extract_all(query, '-?\([^()]*\)|\S+') AS cl
  FROM trimmed WHERE length(query) > 0
),
checked AS (
  SELECT line_no, query, cl,
    list_transform(cl, lambda c:
      CASE WHEN starts_with(c, '-') THEN [substr(c, 2)]
           WHEN starts_with(c, '(') THEN regexp_split_to_array(regexp_replace(c, '^\(\s*|\s*\)$', '', 'g'), '\s+OR\s+')
           ELSE [c] END) AS members,
    list_transform(cl, lambda c:
      (NOT starts_with(c, '(') OR regexp_full_match(c, '\(.*\)'))) AS shape_ok
  FROM split_lines
),
parsed_lines AS (
  SELECT line_no, query,
    list_bool_and(list_transform(members, lambda m: list_bool_and(list_transform(m, lambda t:
        regexp_full_match(t, '@[\p{L}\p{N}_]+|(?i:lang):[\p{L}\p{N}_]+|(?i:is:retweet)|[\p{L}\p{N}_]+')
        AND t <> 'OR'))))
      AND list_bool_and(shape_ok)
      AND len(list_filter(cl, lambda c: NOT starts_with(c, '-'))) > 0 AS valid,
    list_transform(list_filter(list_zip(cl, members), lambda z: NOT starts_with(z[1], '-')),
                   lambda z: list_transform(z[2], lambda t: lower(t))) AS all_of,
    list_transform(list_filter(cl, lambda c: starts_with(c, '-')), lambda c: lower(substr(c, 2))) AS none_of
  FROM checked
),
valid_lines AS (
  SELECT line_no, query, all_of, none_of FROM parsed_lines WHERE valid
),
rules AS (
  SELECT query, any_value(all_of) AS all_of, any_value(none_of) AS none_of
  FROM valid_lines GROUP BY query
)
"""

# Every (rule, post) match, with the post's columns.
MATCHES_CTE = PARSED_LINES_CTE + r""",
post_terms AS (
  SELECT *, list_distinct(
      """ + TOKENS_SQL + r"""
      || CASE WHEN lang IS NOT NULL THEN ['lang:' || lang] ELSE [] END
      || CASE WHEN is_retweet THEN ['is:retweet'] ELSE [] END) AS terms
  FROM post_corpus
),
matches AS (
  SELECT r.query, p.*
  FROM rules r, post_terms p
  WHERE list_bool_and(list_transform(r.all_of, lambda g: list_has_any(g, p.terms)))
    AND NOT list_has_any(r.none_of, p.terms)
)
"""

# One row per (post, distinct mention).
POST_MENTIONS_CTE = r"""
post_mentions AS (
  SELECT id, author_id, created_at, unnest(list_distinct(list_filter(""" + TOKENS_SQL + r""",
         lambda t: starts_with(t, '@')))) AS mention
  FROM post_corpus
)
"""


def utc_day(col: str) -> str:
    """DuckDB expression: UTC calendar date of a TIMESTAMPTZ column."""
    return f"CAST(({col} AT TIME ZONE 'UTC') AS DATE)"


def utc_hour(col: str) -> str:
    """DuckDB expression: TIMESTAMPTZ truncated to its UTC hour."""
    return f"(date_trunc('hour', {col} AT TIME ZONE 'UTC') AT TIME ZONE 'UTC')"


# Archive lines judged and flattened with DuckDB's JSON functions.
_ID_OK = "({v} IS NOT NULL AND regexp_full_match({v}, '-?[0-9]+') AND try_cast({v} AS BIGINT) IS NOT NULL)"

ARCHIVE_CTE = r"""
lines AS (SELECT DISTINCT archive_file, line_no, fetched_at, landed_at, body FROM response_archive),
shaped AS (
  SELECT *,
    CASE WHEN NOT coalesce(json_valid(body), false) THEN false
         WHEN json_type(body) <> 'OBJECT' THEN false
         WHEN coalesce(json_type(body, '$.twitter_response'), 'NULL') = 'NULL' THEN true
         WHEN json_type(body, '$.twitter_response') <> 'ARRAY' THEN false
         ELSE coalesce(list_bool_and(list_transform(json_extract(body, '$.twitter_response[*]'),
                                                    lambda p: json_type(p) = 'OBJECT')), true)
    END AS well_formed
  FROM lines
),
judged AS (
  SELECT *,
    CASE WHEN NOT well_formed THEN 'malformed_json'
         WHEN coalesce(list_bool_or(list_transform(json_extract(body, '$.twitter_response[*].data[*]'),
                lambda t: NOT """ + _ID_OK.format(v="json_extract_string(t, '$.id')") + r""")), false)
           THEN 'bad_tweet_id'
         WHEN coalesce(list_bool_or(list_transform(json_extract(body, '$.twitter_response[*].data[*]'),
                lambda t: NOT """ + _ID_OK.format(v="json_extract_string(t, '$.author_id')") + r""")), false)
           THEN 'bad_author_id'
    END AS reason
  FROM shaped
),
good_pages AS (
  SELECT archive_file, line_no, json_extract_string(body, '$.query') AS query, page_no,
    json_extract(body, '$.twitter_response[' || page_no || ']') AS page
  FROM (
    SELECT *, unnest(range(CAST(coalesce(json_array_length(body, '$.twitter_response'), 0) AS BIGINT))) AS page_no
    FROM judged WHERE reason IS NULL
  )
),
archive_tweets AS (
  SELECT archive_file, line_no, query, page_no, pos, json_extract(page, '$.data[' || pos || ']') AS t
  FROM (SELECT *, unnest(range(CAST(coalesce(json_array_length(page, '$.data'), 0) AS BIGINT))) AS pos FROM good_pages)
),
archive_users AS (
  SELECT archive_file, line_no, page_no, json_extract(page, '$.includes.users[' || upos || ']') AS u
  FROM (SELECT *, unnest(range(CAST(coalesce(json_array_length(page, '$.includes.users'), 0) AS BIGINT))) AS upos FROM good_pages)
)
"""

ARCHIVE_TWEET_ROW_SQL = (
    "CAST(json_extract_string(t, '$.id') AS BIGINT) AS id, json_extract_string(t, '$.text') AS text, "
    "CAST(json_extract_string(t, '$.author_id') AS BIGINT) AS author_id, "
    "json_extract_string(t, '$.created_at') AS created_at, "
    "TIMESTAMPTZ '2026-12-01 00:00:00+00' AS exec_timestamp, query, "
    "'https://twitter.com/twitter/status/' || json_extract_string(t, '$.id') AS url"
)
