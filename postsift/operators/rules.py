"""Saved-search grammar: turn query lines into match rules with column expressions.

Supported forms (the documented search syntax):

* a term is ``@name``, a bare word, ``lang:code`` or ``is:retweet``, where name,
  word and code are runs of letters, digits or underscores;
* clauses are separated by white space and are ANDed;
* a parenthesised group ``(a OR b ...)`` is one clause matching any member;
* a clause led by ``-`` is negated and must be a single term.

Everything else is rejected with a reason: quoted phrases, hashtags, other
``name:value`` operators, nested or negated groups, ``OR`` outside a group, and
queries without a positive clause. Rejected lines are reported, never searched
as empty.

A rule is ``(query, all_of ARRAY<ARRAY<STRING>>, none_of ARRAY<STRING>)``: a post
matches when every ``all_of`` group shares a member with the post's terms and
no ``none_of`` member is among them. Terms are lower-cased.

The parse runs on executors as regular expressions and array functions, so the
query list is never brought to the driver.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

_W = r"[\p{L}\p{N}_]"
# One term; a bare OR is the group operator, not a word.
TERM_RE = (
    rf"(?:@{_W}+|(?i:lang):{_W}+|(?i:is:retweet)|(?!OR(?!{_W})){_W}+)"
)
# Repeats are possessive (*+): nothing is gained by giving one back, and long searches would overflow the stack.
GROUP_RE = rf"\(\s*{TERM_RE}(?:\s+OR\s+{TERM_RE})*+\s*\)"
CLAUSE_RE = rf"(?:-{TERM_RE}|{TERM_RE}|{GROUP_RE})"
QUERY_RE = rf"^{CLAUSE_RE}(?:\s+{CLAUSE_RE})*+$"
CLAUSE_SPLIT_RE = r"-?\([^()]*\)|\S+"

# White space trimmed from both ends of a line, carriage returns included.
TRIM_RE = r"^\s+|\s+$"


def trimmed(query: str | Column) -> Column:
    q = F.col(query) if isinstance(query, str) else query
    return F.regexp_replace(q, TRIM_RE, "")


def _error_reason(q: Column, syntax_ok: Column, has_positive: Column) -> Column:
    outside_groups = F.regexp_replace(q, r"\([^()]*\)", " ")
    return (
        F.when(syntax_ok & has_positive, F.lit(None).cast("string"))
        .when(q.contains('"'), "quoted phrases are not supported")
        .when(q.rlike(r"(^|\s)-?\(?#"), "hashtags are not supported")
        .when(q.rlike(r"(^|\s)-\("), "negated groups are not supported")
        .when(q.rlike(r"\([^)]*\("), "nested groups are not supported")
        .when(outside_groups.rlike(r"(^|\s)OR(\s|$)"), "OR is only allowed inside a group")
        .when(
            q.rlike(rf"(?i)(?<![\p{{L}}\p{{N}}_@])(?!lang:|is:retweet(?!{_W})){_W}+:"),
            "unsupported operator",
        )
        .when(syntax_ok, "no positive clause")
        .otherwise("syntax error")
    )


def parse_lines(lines: DataFrame, query_col: str = "query") -> DataFrame:
    """Parses every non-blank line.

    Returns the input columns with ``query`` replaced by the trimmed text, plus
    ``valid, all_of, none_of, error``. Blank lines are dropped; repeated lines
    each keep their row.
    """
    q = trimmed(query_col)
    parsed = lines.withColumn(query_col, q).where(F.length(F.col(query_col)) > 0)
    qc = F.col(query_col)
    clauses = F.regexp_extract_all(qc, F.lit(CLAUSE_SPLIT_RE), 0)
    positive = F.filter(clauses, lambda c: ~c.startswith("-"))
    negative = F.filter(clauses, lambda c: c.startswith("-"))
    syntax_ok = qc.rlike(QUERY_RE)
    has_positive = F.size(positive) > 0
    valid = syntax_ok & has_positive

    def group_members(c: Column) -> Column:
        inner = F.regexp_replace(c, r"^\(\s*|\s*\)$", "")
        return F.transform(F.split(inner, r"\s+OR\s+"), lambda m: F.lower(m))

    all_of = F.transform(
        positive,
        lambda c: F.when(c.startswith("("), group_members(c)).otherwise(F.array(F.lower(c))),
    )
    none_of = F.transform(negative, lambda c: F.lower(F.substring(c, F.lit(2), F.length(c))))
    return (
        parsed.withColumn("valid", valid)
        .withColumn("all_of", F.when(valid, all_of))
        .withColumn("none_of", F.when(valid, none_of))
        .withColumn("error", _error_reason(qc, syntax_ok, has_positive))
    )


def is_valid(q: Column) -> Column:
    """Whether a trimmed line is in the grammar and has a positive clause."""
    clauses = F.regexp_extract_all(q, F.lit(CLAUSE_SPLIT_RE), 0)
    return q.rlike(QUERY_RE) & F.exists(clauses, lambda c: ~c.startswith("-"))


def parse_saved_searches(saved_searches: DataFrame) -> DataFrame:
    """``line_no, query, valid, all_of, none_of, error`` for each non-blank line."""
    return parse_lines(saved_searches).select(
        "line_no", "query", "valid", "all_of", "none_of", "error"
    )


def valid_lines(saved_searches: DataFrame) -> DataFrame:
    """Valid lines only, one row per line: ``line_no, query, all_of, none_of``."""
    return (
        parse_lines(saved_searches)
        .where("valid")
        .select("line_no", "query", "all_of", "none_of")
    )


def rules(saved_searches: DataFrame) -> DataFrame:
    """One rule per distinct valid trimmed query: ``query, all_of, none_of``."""
    return (
        valid_lines(saved_searches)
        .groupBy("query")
        .agg(F.first("all_of").alias("all_of"), F.first("none_of").alias("none_of"))
    )


def single_rule(spark, query: str) -> DataFrame:
    """The rule of one query line; an invalid line is an error, not an empty result."""
    parsed = parse_lines(spark.createDataFrame([(query,)], "query string"))
    row = parsed.select("query", "valid", "error").first()
    if row is None:
        raise ValueError("the saved search is blank")
    if not row["valid"]:
        raise ValueError(f"invalid saved search {query!r}: {row['error']}")
    return parsed.select("query", "all_of", "none_of")


def tracked_handles(saved_searches: DataFrame) -> DataFrame:
    """Distinct lower-cased ``@`` terms in the ``all_of`` groups of valid lines: ``handle``."""
    return (
        valid_lines(saved_searches)
        .select(F.explode(F.flatten("all_of")).alias("handle"))
        .where(F.col("handle").startswith("@"))
        .distinct()
    )
