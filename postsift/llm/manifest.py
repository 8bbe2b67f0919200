"""A Merkle manifest of a dataset: one root digest, and for every row the proof that it belongs to it.

Rows form one binary hash tree per group (a language, say), and the groups'
roots form the tree above them. Trees are built from the bottom, eight levels
at a time. The proofs come from pointer jumping: every node starts with the
step to its parent, which names its sibling, and in each round it appends the
steps of the node it points to and takes over that node's pointer. So the
distance covered doubles, and a tree over a trillion rows takes six rounds.

A proof is a text of steps from the row to the root, each ended by a comma:
``l`` or ``r`` and the digest of the sibling to the left or right, ``-`` where
a node has none and is hashed alone, and ``=`` with the digest of the group's
root where the path leaves the group's tree.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from postsift.session import delete_scratch, scratch_path

#: Levels hashed in one job: at most ``2 ** LEVELS`` neighbouring nodes come together in one row.
LEVELS = 8
#: Characters of steps that a round may send to every executor; above that both sides are shuffled.
SENT_CHARS = 16_000_000
# A node's number is its level times LEVEL plus its place among all nodes of that level.
LEVEL_BITS = 52
LEVEL = 1 << LEVEL_BITS
TOP = 64  # the first level above the groups' trees


def digest(*values: Column) -> Column:
    """SHA-256 of the values as lower-case hex.

    Each value counts as ``-`` if null, else as its length in UTF-8 bytes, ``:``
    and its text, so that no two different rows give the same input.
    """
    texts = [v.cast("string") for v in values]
    parts = [F.coalesce(F.concat(F.octet_length(t).cast("string"), F.lit(":"), t), F.lit("-")) for t in texts]
    return F.sha2(F.concat(*parts), 256)


def fold(leaf: Column, proof: Column) -> Column:
    """The root that follows from a row's digest and its proof."""
    return F.aggregate(
        F.split(proof, ","),
        leaf,
        lambda node, step: F.when(step.startswith("l"), F.sha2(F.concat(F.substring(step, 2, 64), node), 256))
        .when(step.startswith("r"), F.sha2(F.concat(node, F.substring(step, 2, 64)), 256))
        .when(step == "-", F.sha2(node, 256))
        .otherwise(node),
    )


def siblings(proof: Column) -> Column:
    """The digests of all siblings named in a proof, from the row up, without separators."""
    return F.regexp_replace(proof, "=[0-9a-f]*|[^0-9a-f]", "")


def _written(df: DataFrame, name: str) -> DataFrame:
    path = scratch_path(df.sparkSession, f"manifest-{name}")
    df.write.parquet(path)
    return df.sparkSession.read.parquet(path)


def _numbered(rows: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Rows ``group, key, leaf, row`` with their ``place`` in the group, and the groups in order.

    Rows are sorted over the whole cluster; only the row counts of its parts are
    added up, so no group has to fit into one task.
    """
    rows = _written(rows, "digests")  # sorting reads its input twice, which would digest every row twice
    order = ["group", "key", "leaf"]
    sorted_rows = rows.repartitionByRange(*order).sortWithinPartitions(*order)
    rows = _written(sorted_rows.withColumn("at", F.monotonically_increasing_id()), "rows")
    part = F.shiftright("at", 33)
    parts = rows.groupBy("group", part.alias("part")).agg(F.min("at").alias("first"), F.count("*").alias("n"))
    parts = _written(parts, "parts")
    groups = parts.groupBy("group").agg(F.sum("n").alias("n"))
    in_order = "row_number() over (order by group) - 1"
    before = "coalesce(sum(n) over (order by group rows between unbounded preceding and 1 preceding), 0)"
    height = F.when(F.col("n") > 1, F.length(F.bin(F.col("n") - 1))).otherwise(0)
    groups = groups.select("group", height.alias("height"), F.expr(before).alias("start"), F.expr(in_order).alias("rank"))
    groups = _written(groups.withColumn("rank", F.col("rank").cast("bigint")), "groups")
    earlier = "coalesce(sum(n) over (partition by group order by part rows between unbounded preceding and 1 preceding), 0)"
    parts = parts.select(F.col("group").alias("g"), "part", (F.expr(earlier) - F.col("first")).alias("shift"))
    same = F.col("g").eqNullSafe(F.col("group"))
    parts = parts.join(groups, same).select("g", F.col("part").alias("p"), "shift", "height", "start")
    placed = rows.join(parts, same & (F.col("p") == part))
    return placed.select("row", "leaf", "height", "start", (F.col("at") + F.col("shift")).alias("place")), groups


def _pairs_hashed(nodes: Column) -> Column:
    """The parents of neighbouring nodes; the last one may have a single child."""
    return F.transform(
        F.sequence(F.lit(1), F.size(nodes), F.lit(2)),
        lambda i: F.sha2(F.concat(F.get(nodes, i - 1), F.coalesce(F.get(nodes, i), F.lit(""))), 256),
    )


def _steps(nodes: Column, level: Column, place: Column, start: Column) -> Column:
    """For neighbouring nodes from ``place`` on: their numbers, their parents' numbers and the step between."""

    def step(node: Column, i: Column) -> Column:
        left = i % 2 == 1
        other = F.get(nodes, F.when(left, i - 1).otherwise(i + 1))
        text = F.coalesce(F.concat(F.when(left, F.lit("l")).otherwise(F.lit("r")), other), F.lit("-"))
        here = level * F.lit(LEVEL) + start
        return F.struct(
            (here + place + i).alias("node"),
            (here + F.lit(LEVEL) + F.shiftright(place + i, 1)).alias("up"),
            F.concat(text, F.lit(",")).alias("steps"),
        )

    return F.transform(nodes, step)


def _climbed(leaves: DataFrame, base: int, highest: int) -> tuple[DataFrame, DataFrame]:
    """All steps to parents in the trees over ``leaves``, and every tree's root by ``start``."""
    nodes = leaves.select("start", "height", "place", F.col("leaf").alias("digest"))
    steps, roots = [], []
    for level in range(0, highest + 1, LEVELS):
        near = nodes.groupBy("start", "height", F.shiftright("place", LEVELS).alias("block")).agg(
            F.transform(F.array_sort(F.collect_list(F.struct("place", "digest"))), lambda x: x["digest"]).alias("level0")
        )
        for i in range(LEVELS):
            more = F.col("height") > level + i
            near = near.withColumn(f"level{i + 1}", F.when(more, _pairs_hashed(F.col(f"level{i}"))))
        found = [
            F.when(
                F.col("height") > level + i,
                _steps(F.col(f"level{i}"), F.lit(base + level + i), F.shiftleft("block", LEVELS - i), F.col("start")),
            ).otherwise(F.array().cast("array<struct<node: bigint, up: bigint, steps: string>>"))
            for i in range(LEVELS)
        ]
        last = F.coalesce(*[F.col(f"level{i}") for i in range(LEVELS, -1, -1)])
        near = near.select("start", "height", "block", F.concat(*found).alias("steps"), F.get(last, F.lit(0)).alias("digest"))
        near = _written(near, "nodes")
        steps.append(near.select(F.inline("steps")))
        roots.append(near.where(F.col("height") <= level + LEVELS).select("start", "digest"))
        nodes = near.where(F.col("height") > level + LEVELS).select("start", "height", F.col("block").alias("place"), "digest")
    return reduce(DataFrame.unionAll, steps), reduce(DataFrame.unionAll, roots)


def add_proofs(rows: DataFrame, leaf: str, group: str, key: str) -> DataFrame:
    """``rows`` with ``subroot`` (its group's root), ``root`` (the dataset's) and ``proof`` (see above).

    ``leaf`` names the column with each row's digest. Groups stand in the order
    of ``group`` (null first, texts by their bytes), rows within one in that of
    ``key`` (null first); rows with equal keys stand by their digest, and equal
    rows are leaves of their own. An only row is its group's root, an only group
    the dataset's. An empty table has no root and gives no rows. Columns of
    ``rows`` with the new names are replaced. The texts that digests were made
    from are best left out of ``rows``, as its columns move with the proofs.
    """
    spark = rows.sparkSession
    new = ("subroot", "root", "proof")
    kept = [c for c in rows.columns if c not in new]
    held = rows.toDF(*[f"c{i}" for i in range(len(rows.columns))])
    name = {c: f"c{i}" for i, c in enumerate(rows.columns)}
    leaves, groups = _numbered(
        held.select(
            F.col(name[group]).alias("group"),
            F.col(name[key]).alias("key"),
            F.col(name[leaf]).alias("leaf"),
            F.struct(*[name[c] for c in kept]).alias("row"),
        )
    )
    size = groups.agg(F.count("*").alias("groups"), F.max("height").alias("height")).first()
    n_groups, highest = size["groups"], size["height"] or 0
    steps, subroots = _climbed(leaves, 0, highest)
    tree_height = (n_groups - 1).bit_length() if n_groups else 0
    top = groups.join(subroots, "start").select(
        F.lit(0).cast("bigint").alias("start"), F.lit(tree_height).alias("height"), F.col("rank").alias("place"),
        F.col("digest").alias("leaf"), (F.col("height") * F.lit(LEVEL) + F.col("start")).alias("node"),
    )
    top = _written(top, "groups")
    top_steps, roots = _climbed(top, TOP, tree_height)
    found = roots.first()
    root = found["digest"] if found else None
    end = (TOP + tree_height) * LEVEL
    links = top.select("node", (F.lit(TOP * LEVEL) + F.col("place")).alias("up"), F.concat(F.lit("="), "leaf", F.lit(",")).alias("steps"))

    none = F.lit(None).cast(leaves.schema["row"].dataType)
    first = leaves.select((F.col("start") + F.col("place")).alias("node"), "row")
    above = _written(steps.where(F.col("node") >= LEVEL).unionAll(links).unionAll(top_steps), "above")
    # A row's first step is in its group's tree or, for an only row, the link above it.
    lowest = steps.where(F.col("node") < LEVEL).unionAll(links.where(F.col("node") < LEVEL))
    paths = _written(first.join(lowest, "node").select("node", "up", "steps", "row"), "paths")
    paths = paths.unionAll(above.where(F.col("node") >= LEVEL).withColumn("row", none))
    return _jumped(spark, paths, highest + 1 + tree_height, end).select(
        *[F.col(f"row.{name[c]}").alias(c) for c in kept],
        F.regexp_extract("steps", "=([0-9a-f]*)", 1).alias("subroot"),
        F.lit(root).cast("string").alias("root"),
        F.col("steps").alias("proof"),
    )


def _jumped(spark: SparkSession, paths: DataFrame, longest: int, end: int) -> DataFrame:
    """Every row's whole path to the node ``end``, by doubling the distance covered.

    After a round that covers ``d`` steps only nodes whose level ``d`` divides are
    pointed at, so the others are left out; each has at most ``2 ** d`` nodes at
    that distance. The few nodes above the groups' trees all stay.
    """
    distance, before = 1, None
    while distance < longest:
        level = F.shiftright("node", LEVEL_BITS)
        targets = paths.where((F.col("node") >= LEVEL) & ((level % distance == 0) | (level >= TOP) | F.col("steps").startswith("=")))
        targets = targets.select(F.col("node").alias("target"), F.col("up").alias("further"), F.col("steps").alias("more"))
        chars = targets.agg(F.sum(F.length("more") + 16)).first()[0] or 0
        if chars <= SENT_CHARS:
            targets = F.broadcast(targets)
        on = paths.where((F.col("node") < LEVEL) | (level % (2 * distance) == 0) | (level >= TOP) | F.col("steps").startswith("="))
        moved = on.where(F.col("up") != end).join(targets, F.col("up") == F.col("target"))
        moved = moved.select("node", F.col("further").alias("up"), F.concat("steps", "more").alias("steps"), "row")
        path = scratch_path(spark, "manifest-jump")
        on.where(F.col("up") == end).unionAll(moved).write.parquet(path)
        if before:
            delete_scratch(spark, before)
        before, paths = path, spark.read.parquet(path)
        distance *= 2
    return paths.where(F.col("row").isNotNull())
