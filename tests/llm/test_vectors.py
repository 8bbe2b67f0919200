"""Near-duplicate embeddings against all pairs."""

from __future__ import annotations

import numpy as np

from postsift.llm.vectors import near_duplicate_vectors


def test_links_equal_those_of_all_pairs(spark):
    rng = np.random.default_rng(1)
    near = rng.normal(size=16)
    rows = [rng.normal(size=16).tolist() for _ in range(300)]
    rows += [(near + rng.normal(size=16) * 0.25).tolist() for _ in range(150)] + [near.tolist()] * 20
    rows += [[x * size for x in rows[300]] for size in (1e200, 1e-200)]  # too large and too small to square
    odd = [None, [], [0.0] * 16, [float("nan")] * 16, [None] + [1.0] * 15, [1.0, 2.0]]
    table = spark.createDataFrame([(i, v, 1) for i, v in enumerate(rows + odd)], "vec_id bigint, embedding array<double>, kept int")
    unit = np.array(rows) / np.abs(rows).max(axis=1, keepdims=True)
    unit /= np.linalg.norm(unit, axis=1, keepdims=True)
    linked = unit @ unit.T >= 0.95
    group = np.arange(len(rows))
    while (new := np.where(linked, group, len(rows)).min(axis=1)).tolist() != group.tolist():
        group = new
    found = {r["vec_id"]: tuple(r)[1:] for r in near_duplicate_vectors(table).collect()}
    assert len(found) == len(rows) + len(odd)
    for i in range(len(rows)):
        assert found[i] == (linked[i].sum() - 1, group[i], group[i] == i)
    assert all(found[len(rows) + i] == (0, len(rows) + i, True) for i in range(len(odd)))
    assert near_duplicate_vectors(table.limit(0)).count() == 0


def test_single_precision_vectors_link_as_in_double_precision(spark):
    rng = np.random.default_rng(2)
    rows = (rng.normal(size=8) + rng.normal(size=(200, 8)) * 0.3).astype(np.float32)
    table = spark.createDataFrame([(i, v.tolist()) for i, v in enumerate(rows)], "vec_id bigint, embedding array<float>")
    unit = rows.astype(float) / np.linalg.norm(rows.astype(float), axis=1, keepdims=True)
    links = (unit @ unit.T >= 0.95).sum(axis=1) - 1
    assert {r["vec_id"]: r["n_links"] for r in near_duplicate_vectors(table).collect()} == dict(enumerate(links))


def test_vectors_of_every_length_are_searched(spark):
    rng = np.random.default_rng(3)
    short, long = (rng.normal(size=n) + rng.normal(size=(60, n)) * 0.2 for n in (5, 12))
    rows = [*short, *long, long[0], np.array([1.0]), np.array([2.0])]
    table = spark.createDataFrame([(i, v.tolist()) for i, v in enumerate(rows)], "vec_id bigint, embedding array<double>")
    unit = [v / np.linalg.norm(v) for v in rows]
    links = {i: sum(len(u) == len(v) and u @ v >= 0.95 for v in unit) - 1 for i, u in enumerate(unit)}
    assert {r["vec_id"]: r["n_links"] for r in near_duplicate_vectors(table).collect()} == links
