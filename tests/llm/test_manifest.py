"""The manifest's roots and proofs against a plain tree built in Python."""

from __future__ import annotations

from collections import defaultdict
from hashlib import sha256

import pytest
from pyspark.sql import functions as F

from postsift.llm.manifest import add_proofs, digest, fold, siblings


def _hash(*texts: str) -> str:
    return sha256("".join(texts).encode()).hexdigest()


def _leaf(*values) -> str:
    return _hash(*["-" if v is None else f"{len(str(v).encode())}:{v}" for v in values])


def _tree(nodes: list[str]) -> tuple[str, list[str]]:
    """The root, and for each leaf the digests of its siblings from the bottom up."""
    found, at = [""] * len(nodes), list(range(len(nodes)))
    while len(nodes) > 1:
        for i, a in enumerate(at):
            other = a ^ 1
            found[i] += nodes[other] if other < len(nodes) else ""
            at[i] = a // 2
        nodes = [_hash(*nodes[i : i + 2]) for i in range(0, len(nodes), 2)]
    return nodes[0], found


def _expected(rows: list[tuple]) -> list[tuple]:
    groups = defaultdict(list)
    for key, group, text in rows:
        groups[group].append((key is not None, key or 0, _leaf(key, group, text), key))
    names = sorted(groups, key=lambda g: (g is not None, (g or "").encode()))
    trees = [_tree([x[2] for x in sorted(groups[g])]) for g in names]
    root, above = _tree([t[0] for t in trees])
    return sorted(
        (str(x[3]), x[2], t[0], root, _hash(own + over))
        for g, t, over in zip(names, trees, above, strict=True)
        for x, own in zip(sorted(groups[g]), t[1], strict=True)
    )


# Enough rows for trees of more than eight levels, groups of one row and of none but nulls.
MANY = [(i * 7919 % 5003, "a" if i % 3 else "b", f"text {i}") for i in range(700)]
ODD = [(1, None, None), (None, "a", ""), (5, "ü", "x"), (7, "z", "long " * 50_000), (1, "a", "twice"), (1, "a", "twice")]


@pytest.mark.parametrize("rows", [MANY + ODD, ODD[:1], ODD[:2], [(i, "a", "t") for i in range(5)]])
def test_roots_and_proofs_equal_a_plain_tree(spark, rows):
    # Columns named like those that the manifest adds or uses itself.
    df = spark.createDataFrame([(*r, "own", 1) for r in rows], "key bigint, `group` string, text string, proof string, node int")
    df = df.select("*", digest(F.col("key"), F.col("group"), F.col("text")).alias("leaf")).drop("text")
    found = add_proofs(df, "leaf", "group", "key")
    assert found.columns == ["key", "group", "node", "leaf", "subroot", "root", "proof"]
    found = found.withColumn("valid", fold(F.col("leaf"), F.col("proof")) == F.col("root"))
    found = found.withColumn("altered", fold(F.sha2("leaf", 256), F.col("proof")) == F.col("root"))
    got = found.withColumn("siblings", F.sha2(siblings(F.col("proof")), 256)).collect()
    assert sorted((str(r["key"]), r["leaf"], r["subroot"], r["root"], r["siblings"]) for r in got) == _expected(rows)
    assert all(r["valid"] and not r["altered"] and r["node"] == 1 for r in got)


def test_an_empty_table_has_no_rows(spark):
    empty = spark.createDataFrame([], "key bigint, lang string, leaf string")
    assert add_proofs(empty, "leaf", "lang", "key").collect() == []
