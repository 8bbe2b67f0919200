"""The mention graph and iterative graph algorithms on DataFrames.

Iterations keep the node table as a DataFrame, cut lineage by writing it to
the session's checkpoint folder each round, and bring only scalars (total
change, number of links) to the driver. Edges are hash-partitioned by source once and cached, so each round
joins the small node table against co-located edges.
"""

from __future__ import annotations

from pyspark import StorageLevel
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from postsift.functions.text import mentions
from postsift.session import checkpointed, delete_scratch, scratch_path


def resolve_handles(authors: DataFrame) -> DataFrame:
    """``handle -> account``: ``'@' || lower(username)`` to the smallest author id holding it."""
    return authors.groupBy(F.concat(F.lit("@"), F.lower("username")).alias("handle")).agg(
        F.min("author_id").alias("account")
    )


def mention_edges(posts: DataFrame, authors: DataFrame) -> DataFrame:
    """``src, dst, posts``: posts by ``src`` mentioning resolved account ``dst``, self-mentions dropped."""
    m = posts.select(F.col("author_id").alias("src"), F.explode(mentions("text")).alias("handle"))
    counted = m.groupBy("src", "handle").agg(F.count(F.lit(1)).alias("posts"))
    resolved = counted.join(resolve_handles(authors), "handle").where(F.col("src") != F.col("account"))
    return resolved.groupBy("src", F.col("account").alias("dst")).agg(F.sum("posts").alias("posts"))


def _nodes(edges: DataFrame) -> DataFrame:
    return (
        edges.select(F.col("src").alias("node"))
        .union(edges.select(F.col("dst").alias("node")))
        .distinct()
    )


def _with_ranks(adjacency: DataFrame, ranks: DataFrame) -> DataFrame:
    """Every edge with the rank of its source; a broadcast would take all ranks through the driver in every round."""
    return adjacency.join(ranks.select(F.col("node").alias("src"), "rank").hint("merge"), "src")


def pagerank(
    edges: DataFrame,
    damping: float = 0.85,
    tol: float = 1e-10,
    max_iter: int = 1000,
    check_every: int = 5,
) -> DataFrame:
    """Weighted PageRank: ``account_id, rank``, ranks summing to 1.

    Each node passes ``damping`` of its rank along its out-edges in proportion
    to weight; nodes without out-edges spread theirs evenly over all nodes;
    every node also receives ``(1 - damping) / N``. Iterates until the total
    absolute change is below ``tol`` of the total rank, and raises after
    ``max_iter`` rounds without that.

    What is spread evenly reaches every node in the same amount, like the fixed
    share. It only scales the ranks, so the rounds leave it out and the result
    is scaled to sum to 1. Each round is one job that writes the new ranks and
    then deletes those before them. Every node has a self row in the edge table,
    so one join gives both the contributions and the previous rank.
    """
    spark = edges.sparkSession
    edges = edges.persist(StorageLevel.MEMORY_AND_DISK)
    nodes = _nodes(edges).persist(StorageLevel.MEMORY_AND_DISK)
    n = nodes.count()
    if n == 0:
        nodes.unpersist()
        edges.unpersist()
        return spark.createDataFrame([], "account_id bigint, rank double")
    out_w = edges.groupBy("src").agg(F.sum("posts").alias("out_w"))
    adjacency = (
        edges.join(out_w, "src")
        .select("src", "dst", (F.lit(damping) * F.col("posts") / F.col("out_w")).alias("w"))
        .unionByName(nodes.select(F.col("node").alias("src"), F.col("node").alias("dst"), F.lit(None).cast("double").alias("w")))
        .repartition("src")
        .sortWithinPartitions("src")
        .persist(StorageLevel.MEMORY_AND_DISK)
    )
    teleport = (1.0 - damping) / n
    folder = scratch_path(spark, "pagerank")
    ranks = nodes.select("node", F.lit(1.0 / n).alias("rank"))
    try:
        for step in range(1, max_iter + 1):
            _with_ranks(adjacency, ranks).groupBy(F.col("dst").alias("node")).agg(
                (F.lit(teleport) + F.coalesce(F.sum(F.col("rank") * F.col("w")), F.lit(0.0))).alias("rank"),
                F.max(F.when(F.col("w").isNull(), F.col("rank"))).alias("prev"),
            ).write.parquet(f"{folder}/{step}")
            ranks = spark.read.schema("node bigint, rank double, prev double").parquet(f"{folder}/{step}")
            if step > 1:
                delete_scratch(spark, f"{folder}/{step - 1}")
            if step % check_every == 0 or step == max_iter:
                change, total = ranks.agg(F.sum(F.abs(F.col("rank") - F.col("prev"))), F.sum("rank")).first()
                if change < tol * total:
                    break
        else:
            raise RuntimeError(f"ranks still change by {change / total} after {max_iter} rounds")
    finally:
        adjacency.unpersist()
        nodes.unpersist()
        edges.unpersist()
    return ranks.select(F.col("node").alias("account_id"), (F.col("rank") / F.lit(total)).alias("rank"))


def component_labels(links: DataFrame) -> DataFrame:
    """``node, component`` for every node of ``links(src, dst)``; component = smallest reachable id.

    Links are undirected; self links make their node a component of its own,
    null ends are ignored. Each round first hangs every larger neighbour of a
    node on the node's smallest neighbour, then does the same among the smaller
    ones. Chains shorten by a factor each round, so even a path over thousands
    of nodes needs few rounds; the loop ends when a round changes nothing. The
    minima combine before the shuffle and the joins can be split at run time,
    so one node with very many links does not end in one task.
    """
    known = links.select(F.col("src").cast("bigint").alias("src"), F.col("dst").cast("bigint").alias("dst")).dropna()
    start = checkpointed(known.select(F.greatest("src", "dst").alias("u"), F.least("src", "dst").alias("v")).distinct())
    edges, seen = start.where("u <> v"), None
    while True:
        both = edges.union(edges.select(F.col("v").alias("u"), F.col("u").alias("v")))
        lowest = both.groupBy("u").agg(F.min("v").alias("m")).select("u", F.least("u", "m").alias("m"))
        large = both.join(lowest, "u").where("v > u").select(F.col("v").alias("u"), F.col("m").alias("v")).distinct()
        lowest = large.groupBy("u").agg(F.min("v").alias("m"))
        small = large.join(lowest, "u").where("v <> m").select(F.col("v").alias("u"), F.col("m").alias("v"))
        edges = checkpointed(small.union(lowest.select("u", F.col("m").alias("v"))).distinct())
        state = edges.agg(
            F.count(F.lit(1)), F.sum(F.xxhash64("u", "v").cast("decimal(38,0)"))
        ).first()
        if state == seen:
            break
        seen = state
    roots = start.select(F.explode(F.array("u", "v")).alias("node")).distinct()
    return roots.join(edges.select(F.col("u").alias("node"), F.col("v").alias("component")), "node", "left").select(
        "node", F.coalesce("component", "node").alias("component")
    )


def connected_components(edges: DataFrame) -> DataFrame:
    """``account_id, component, size``: component = smallest id in the undirected component."""
    labels = checkpointed(component_labels(edges))
    sizes = labels.groupBy("component").agg(F.count(F.lit(1)).alias("size"))
    return labels.join(sizes, "component").select(F.col("node").alias("account_id"), "component", "size")
