"""The fewest saved searches that still find nearly everything."""

from __future__ import annotations

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from postsift.operators import rules as rules_op
from postsift.operators.counts import found_by_any, numbered_posts, open_counts
from postsift.operators.match import RuleTable, SentRules, match_with_rule_table, send_rules
from postsift.session import checkpointed
from postsift.sources import tables


def cover_steps(matches: DataFrame, percent: int = 95) -> list[tuple[int, str, int, int, float]]:
    """Searches chosen one after another until they find ``percent`` of all posts in ``matches(query, id)``.

    Each step takes the search that finds the most posts not found yet, the
    smaller text first if several do. Returns ``step, query, new_posts, found,
    share``. Posts found by the same searches count as one row with a number,
    so a step costs one pass over the different sets of searches.
    """
    sets = matches.groupBy("id").agg(F.array_sort(F.collect_set("query")).alias("queries"))
    left = checkpointed(sets.groupBy("queries").agg(F.count(F.lit(1)).alias("posts"))).persist(StorageLevel.MEMORY_AND_DISK)
    total = left.agg(F.sum("posts")).first()[0] or 0
    steps, found = [], 0
    open_ = left
    while 100 * found < percent * total:
        per_query = open_.select(F.explode("queries").alias("query"), "posts").groupBy("query").agg(F.sum("posts").alias("posts"))
        query, posts = per_query.orderBy(F.desc("posts"), "query").first()
        found += posts
        steps.append((len(steps) + 1, query, posts, found, found / total))
        chosen = F.array(*[F.lit(s[1]) for s in steps])
        open_ = left.where(~F.arrays_overlap("queries", chosen))
    left.unpersist()
    return steps


def search_cover(searches: SentRules, posts: DataFrame, percent: int = 95) -> list[tuple[int, str, int, int, float]]:
    """``cover_steps`` of all matches of ``searches`` in ``posts``, which are counted anew at each step and never stored."""
    numbered = numbered_posts(searches, posts).dropDuplicates(["id", "known"])
    numbered = checkpointed(numbered).where(F.size("known") > 0)
    total = found_by_any(searches, numbered)
    steps, chosen, found = [], [], 0
    while 100 * found < percent * total:
        # Searches are numbered in order of their texts.
        search, new = open_counts(searches, numbered, chosen).orderBy(F.desc("posts"), "search").first()
        chosen.append(search)
        found += new
        steps.append((len(steps) + 1, searches.names.where(F.col("search") == search).first()["query"], new, found, found / total))
    return steps


def saved_search_cover(spark: SparkSession, tables_dir: str, percent: int = 95) -> DataFrame:
    """A short list of saved searches that finds 95 percent of all posts that any of them finds."""
    searches = send_rules(rules_op.rules(tables.saved_searches(spark, tables_dir)))
    posts = tables.posts(spark, tables_dir).select("id", "text", "lang", "is_retweet")
    if isinstance(searches, RuleTable):
        steps = cover_steps(match_with_rule_table(searches, posts).select("query", "id"), percent)
    else:
        steps = search_cover(searches, posts, percent)
    return spark.createDataFrame(steps, "step int, query string, new_posts bigint, found bigint, share double")
