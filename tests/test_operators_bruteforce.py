"""Skew-safe operators and graph iterations against brute-force Python versions.

Inputs are random rows built here, with one hot group holding most rows.
"""

from __future__ import annotations

import datetime as dt
import math
import random

import numpy as np

from postsift.operators import graph, quantiles, sessions


def skewed_rows(n=3000, seed=3):
    rnd = random.Random(seed)
    rows = []
    for i in range(n):
        g = "hot" if rnd.random() < 0.6 else f"g{rnd.randint(0, 20)}"
        rows.append((g, i, rnd.randint(-50, 50)))
    return rows


def test_nearest_rank_percentiles(spark):
    rows = skewed_rows(seed=5)
    rnd = random.Random(9)
    rows = [(g, i, rnd.choice([v, v * 10**9, -(2**40) + v])) for g, i, v in rows]
    df = spark.createDataFrame(rows, "g string, id bigint, v bigint")
    got = {r.g: (r.p50, r.p99, r.p0) for r in quantiles.nearest_rank_percentiles(
        df, ["g"], "v", {"p50": 0.5, "p99": 0.99, "p0": 0.0}).collect()}
    for g in {r[0] for r in rows}:
        vals = sorted(r[2] for r in rows if r[0] == g)
        n = len(vals)

        def rank(q):
            return vals[max(math.ceil(q * n), 1) - 1]

        assert got[g] == (rank(0.5), rank(0.99), rank(0.0)), g


def brute_sessions(events, gap_s):
    out = []
    by_key = {}
    for k, t in events:
        by_key.setdefault(k, []).append(t)
    for k, ts in by_key.items():
        ts.sort()
        start = prev = ts[0]
        n = 1
        for t in ts[1:]:
            if (t - prev).total_seconds() > gap_s:
                out.append((k, start, prev, n))
                start, n = t, 0
            n += 1
            prev = t
        out.append((k, start, prev, n))
    return sorted(out)


def test_gap_sessions_cross_chunk_boundaries(spark):
    rnd = random.Random(11)
    base = dt.datetime(2026, 9, 1)
    events = []
    for k in range(5):
        t = base
        for _ in range(400 if k == 0 else 40):
            t += dt.timedelta(seconds=rnd.choice([60, 600, 1799, 1800, 1801, 7200, 0]))
            events.append((k, t))
    df = spark.createDataFrame(events, "k bigint, t timestamp")
    got = sorted(
        (r.k, r.session_start, r.session_end, r.posts)
        for r in sessions.gap_sessions(df, ["k"], "t", gap_minutes=30, chunk_minutes=45).collect()
    )
    assert got == brute_sessions(events, 1800)


def test_gap_stats(spark):
    base = dt.datetime(2026, 9, 1)
    times = [base + dt.timedelta(minutes=m) for m in [0, 10, 20, 100, 101, 500]]
    df = spark.createDataFrame([(1, t) for t in times], "k bigint, t timestamp")
    row = sessions.gap_stats(df, ["k"], "t", chunk_minutes=30).first()
    gaps = np.diff([t.timestamp() for t in times])
    assert row.gaps == 5
    assert abs(row.gap_mean_s - gaps.mean()) < 1e-6
    assert abs(row.gap_std_s - gaps.std()) < 1e-6


def random_edges(seed=2, nodes=60, edges=200):
    rnd = random.Random(seed)
    out = {}
    for _ in range(edges):
        a, b = rnd.randrange(nodes), rnd.randrange(nodes)
        if a != b:
            out[(a, b)] = out.get((a, b), 0) + rnd.randint(1, 5)
    out[(1000, 1001)] = 1  # a separate pair; 1001 has no out-edges
    return [(a, b, w) for (a, b), w in out.items()]


def test_ranks_reach_the_edges_without_a_broadcast(spark):
    edges = spark.createDataFrame([(1, 2, 1.0)], "src bigint, dst bigint, w double")
    ranks = spark.createDataFrame([(1, 0.5), (2, 0.5)], "node bigint, rank double")
    joined = graph._with_ranks(edges, ranks)
    assert [tuple(r) for r in joined.collect()] == [(1, 2, 1.0, 0.5)]
    assert "Broadcast" not in joined._jdf.queryExecution().executedPlan().toString()


def test_pagerank_matches_power_iteration(spark):
    edges = random_edges()
    nodes = sorted({a for a, _, _ in edges} | {b for _, b, _ in edges})
    idx = {n: i for i, n in enumerate(nodes)}
    n = len(nodes)
    out_w = np.zeros(n)
    m = np.zeros((n, n))
    for a, b, w in edges:
        m[idx[b], idx[a]] += w
        out_w[idx[a]] += w
    dangling = out_w == 0
    m[:, ~dangling] /= out_w[~dangling]
    r = np.full(n, 1.0 / n)
    for _ in range(1000):
        new = 0.15 / n + 0.85 * (m @ r + r[dangling].sum() / n)
        done = np.abs(new - r).sum() < 1e-13
        r = new
        if done:
            break
    df = spark.createDataFrame(edges, "src bigint, dst bigint, posts bigint")
    got = {row.account_id: row.rank for row in graph.pagerank(df).collect()}
    assert set(got) == set(nodes)
    assert abs(sum(got.values()) - 1.0) < 1e-9
    for node in nodes:
        assert abs(got[node] - r[idx[node]]) < 1e-9


def test_connected_components_match_union_find(spark):
    edges = random_edges(seed=4, nodes=80, edges=60)
    parent = {}

    def find(x):
        parent.setdefault(x, x)
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    for a, b, _ in edges:
        ra, rb = find(a), find(b)
        if ra != rb:
            parent[max(ra, rb)] = min(ra, rb)
    members = {}
    for node in list(parent):
        members.setdefault(find(node), []).append(node)
    expected = {node: (min(ms), len(ms)) for ms in members.values() for node in ms}
    df = spark.createDataFrame(edges, "src bigint, dst bigint, posts bigint")
    got = {r.account_id: (r.component, r.size) for r in graph.connected_components(df).collect()}
    assert got == expected
