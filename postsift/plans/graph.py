"""Mention-graph jobs: edges, influence ranking and communities."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from postsift.operators import graph
from postsift.plans.reference_parts import POST_MENTIONS_CTE
from postsift.sources import tables

# Reference result of mention_edges in DuckDB SQL over the base tables.
MENTION_EDGES_SQL = "WITH " + POST_MENTIONS_CTE + """,
handles AS (
  SELECT '@' || lower(username) AS handle, min(author_id) AS account FROM author_profiles GROUP BY 1
)
SELECT m.author_id AS src, h.account AS dst, count(DISTINCT m.id) AS posts
FROM post_mentions m JOIN handles h ON h.handle = m.mention
WHERE m.author_id <> h.account
GROUP BY 1, 2
"""


def mention_edges(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Weighted account-to-account edges from post mentions resolved to known handles."""
    return graph.mention_edges(
        tables.posts(spark, tables_dir).select("id", "author_id", "text"),
        tables.authors(spark, tables_dir).select("author_id", "username"),
    )


def mention_graph_pagerank(spark: SparkSession, tables_dir: str) -> DataFrame:
    """PageRank (damping 0.85) of every account in the mention graph."""
    return graph.pagerank(mention_edges(spark, tables_dir))


def mention_graph_components(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Connected communities of the mention graph, ignoring direction."""
    return graph.connected_components(mention_edges(spark, tables_dir))
