"""Near-duplicate embeddings by inverted lists with product-quantised residuals.

Each unit vector belongs to the list of its nearest coarse centre; what is left
after subtracting the centre is coded per subspace by the nearest of a few code
words. A query visits every list that can hold a neighbour: a vector within
distance ``r`` lies beyond the plane between two centres only if the query is
within ``r`` of that plane. As this holds from either side, only one vector of a
pair from two lists goes to the other's list. In a list, distances to the codes
are read from tables per query. Each stored vector's coding error bounds how far
these are off, so no neighbour is missed, and the survivors are compared exactly.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from postsift.llm.sampling import bounded_sample
from postsift.operators.graph import component_labels
from postsift.session import checkpointed
from postsift.sources.tables import read_table

#: Vectors that the centres and code words are fitted on.
TRAINING_ROWS = 10_000
SUBSPACES = 8
CODE_WORDS = 64
#: Stored vectors and queries compared in one group of rows.
BLOCK = 2_000


def _k_means(points: np.ndarray, k: int, rng: np.random.Generator, rounds: int = 8) -> np.ndarray:
    centres = points[rng.choice(len(points), min(k, len(points)), replace=False)].copy()
    for _ in range(rounds):
        nearest = (points @ centres.T - (centres**2).sum(1) / 2).argmax(1)
        size = np.bincount(nearest, minlength=len(centres))
        total = np.zeros_like(centres)
        np.add.at(total, nearest, points)
        centres[size > 0] = total[size > 0] / size[size > 0, None]
    return centres


class Quantiser:
    """Coarse centres, and code words for the residuals in each subspace."""

    def __init__(self, sample: np.ndarray, lists: int):
        rng = np.random.default_rng(5)
        self.centres = _k_means(sample, lists, rng)
        residuals = sample - self.centres[self.nearest(sample)]
        self.parts = np.array_split(np.arange(sample.shape[1]), min(SUBSPACES, sample.shape[1]))
        self.words = [_k_means(residuals[:, p], CODE_WORDS, rng) for p in self.parts]

    def _plain(self, unit: np.ndarray) -> np.ndarray:
        """Half the squared distance to each centre, less what is the same for all centres."""
        return (self.centres**2).sum(1) / 2 - unit @ self.centres.T

    def nearest(self, unit: np.ndarray) -> np.ndarray:
        return self._plain(unit).argmin(1)

    def probes(self, unit: np.ndarray, own: np.ndarray, reach: float) -> np.ndarray:
        """True for every list to visit for vectors within ``reach``: the ``own`` one, and one way between any two."""
        far = self._plain(unit)
        centres, squares = self.centres[own], (self.centres**2).sum(1)
        apart = squares[own][:, None] + squares - 2 * centres @ self.centres.T
        # Rounding may only make centres look further apart, which adds lists.
        near = far - far[np.arange(len(own)), own][:, None] <= (reach + 1e-9) * np.sqrt(np.maximum(apart, 0) + 1e-12)
        own, other = own[:, None], np.arange(len(self.centres))
        # Even sums go up and odd ones down, so that all lists get a like share of the visits.
        return near & ((own == other) | ((own < other) == ((own + other) % 2 == 0)))

    def encode(self, residuals: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Codes per subspace, and each vector's distance from what its codes stand for."""
        codes = np.empty((len(residuals), len(self.parts)), np.uint8)
        error = np.zeros(len(residuals))
        for i, (part, words) in enumerate(zip(self.parts, self.words, strict=True)):
            codes[:, i] = ((words**2).sum(1) / 2 - residuals[:, part] @ words.T).argmin(1)
            error += ((residuals[:, part] - words[codes[:, i]]) ** 2).sum(1)
        return codes, np.sqrt(error)

    def distances(self, residuals: np.ndarray, codes: np.ndarray) -> np.ndarray:
        """From each query's residual to each code, summed from one table per subspace."""
        total = np.zeros((len(residuals), len(codes)), np.float32)
        for i, (part, words) in enumerate(zip(self.parts, self.words, strict=True)):
            table = (residuals[:, part] ** 2).sum(1)[:, None] + (words**2).sum(1) - 2 * residuals[:, part] @ words.T
            total += table.astype(np.float32)[:, codes[:, i]]
        return np.sqrt(np.maximum(total, 0))


def _scaled(rows: np.ndarray) -> np.ndarray:
    """Each row at length 1; very large and very small values don't overflow on the way."""
    rows = rows.astype(np.float64)
    rows /= np.abs(rows).max(axis=1, keepdims=True)
    return rows / np.linalg.norm(rows, axis=1, keepdims=True)


def _units(lists: pa.ListArray) -> np.ndarray:
    """One unit vector per row, in double precision."""
    return _scaled(lists.flatten().to_numpy(zero_copy_only=False).reshape(len(lists), -1))


def _forest(x: np.ndarray, y: np.ndarray, left: np.ndarray, right: np.ndarray) -> set[tuple[int, int]]:
    """Few links that connect what the pairs ``left[x], right[y]`` connect."""
    ids, place = np.unique(np.concatenate((left[x], right[y])), return_inverse=True)
    a, b = place[: len(x)], place[len(x) :]
    label = np.arange(len(ids))
    while True:
        low = np.minimum(label[a], label[b])
        new = label.copy()
        np.minimum.at(new, a, low)
        np.minimum.at(new, b, low)
        new = new[new]
        if (new == label).all():
            return {(int(i), int(ids[k])) for i, k in zip(ids, label, strict=True) if i != ids[k]}
        label = new


def near_duplicate_vectors(
    vectors: DataFrame, key: str = "vec_id", vector: str = "embedding", least_cosine: float = 0.95
) -> DataFrame:
    """``key, n_links, component_id, kept`` for every vector, linked at ``least_cosine`` or more.

    ``n_links`` counts the other rows linked directly, equal vectors among
    them. ``component_id`` is the smallest key reachable by links. Vectors that
    are null, empty or zero, or hold a null or a value that isn't finite, link
    with nothing, and so do two of different lengths: each length is fitted and
    searched on its own. Other columns are ignored.
    """
    # Single-precision values stay so while they are moved; tasks compute in double precision.
    kind = "array<float>" if vectors.schema[vector].dataType.simpleString() == "array<float>" else "array<double>"
    value = F.col(f"`{vector}`").cast(kind)
    usable = (
        (F.size(value) > 0)
        & F.exists(value, lambda x: x != 0)
        & F.forall(value, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    )
    everything = vectors.select(F.col(f"`{key}`").cast("bigint").alias("id"), value.alias("v"))
    good = everything.where(F.coalesce(usable, F.lit(False)) & F.col("id").isNotNull())
    lengths = sorted(r["n"] for r in good.select(F.size("v").alias("n")).distinct().collect())
    zero = F.lit(0).cast("bigint")
    if not lengths:
        return everything.select(F.col("id").alias(key), zero.alias("n_links"), F.col("id").alias("component_id"), F.lit(True).alias("kept"))
    answers = reduce(DataFrame.unionAll, [_linked(good.where(F.size("v") == n), kind, least_cosine) for n in lengths])
    component = F.coalesce("component_id", "id")
    return everything.join(answers, "v", "left").select(
        F.col("id").alias(key),
        F.coalesce("n_links", zero).alias("n_links"),
        component.alias("component_id"),
        F.coalesce(F.col("id") == component, F.lit(True)).alias("kept"),
    )


def _linked(good: DataFrame, kind: str, least_cosine: float) -> DataFrame:
    """``v, n_links, component_id`` for the distinct vectors of ``good(id, v)``, which all have one length."""
    # Equal vectors are searched once, under their smallest key.
    classes = checkpointed(good.groupBy("v").agg(F.min("id").alias("id"), F.count(F.lit(1)).alias("copies")))
    sample = bounded_sample(classes, "id", TRAINING_ROWS).select("v").toArrow()["v"].combine_chunks()
    lists = max(1, int(classes.count() ** 0.5 / 2))
    shared = good.sparkSession.sparkContext.broadcast(Quantiser(_units(sample), lists))
    reach = (2 - 2 * least_cosine) ** 0.5

    def store(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows:
                own = shared.value.nearest(_units(batch.column(0)))
                yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(own.astype(np.int32))], names=["v", "id", "copies", "list"])

    def probe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for a in range(0, batch.num_rows, 500):
                part = batch.slice(a, 500)
                row, found = np.nonzero(shared.value.probes(_units(part.column(0)), part.column(3).to_numpy(), reach))
                yield pa.RecordBatch.from_arrays(
                    [*part.take(pa.array(row)).columns, pa.array(found.astype(np.int32))], names=["v", "id", "copies", "own", "list"]
                )

    schema = f"v {kind}, id bigint, copies bigint, list int"
    stored = checkpointed(classes.mapInArrow(store, schema))
    # Long lists are dealt into blocks; each query visits all blocks of its lists. There are no more lists than training rows.
    blocks = F.broadcast(stored.groupBy("list").agg(F.ceil(F.count(F.lit(1)) / BLOCK).alias("blocks")))
    deal = F.pmod(F.xxhash64("id"), F.col("blocks"))
    zero = F.lit(0).cast("bigint")
    kept = stored.join(blocks, "list").select("list", deal.alias("block"), F.lit(True).alias("stored"), "v", "id", "copies", F.col("list").alias("own"), F.col("blocks"))
    asked = stored.mapInArrow(probe, f"v {kind}, id bigint, copies bigint, own int, list int").join(blocks, "list")
    part = F.pmod(F.xxhash64("id", F.lit(1)), F.col("blocks"))  # queries of long lists go to as many groups
    asked = asked.select("list", F.explode(F.sequence(zero, F.col("blocks") - 1)).alias("block"), part.alias("part"), F.lit(False).alias("stored"), "v", "id", "copies", "own")
    kept = kept.withColumn("part", F.explode(F.sequence(zero, F.col("blocks") - 1))).select(*asked.columns)

    def compare(rows: pd.DataFrame) -> pd.DataFrame:
        quantiser = shared.value
        base, queries = rows[rows["stored"]], rows[~rows["stored"]]
        if base.empty or queries.empty:
            return pd.DataFrame({"id": [], "other": [], "links": []}, dtype="int64")
        centre = quantiser.centres[rows["list"].iloc[0]]
        unit = lambda r: _scaled(np.stack(r["v"]))
        ours, base_ids, copies = unit(base), base["id"].to_numpy(), base["copies"].to_numpy()
        codes, error = quantiser.encode(ours - centre)
        out, back = [], np.zeros(len(base))
        for a in range(0, len(queries), 500):
            some = queries[a : a + 500]
            theirs, ids, visits = unit(some), some["id"].to_numpy(), (some["own"] != some["list"]).to_numpy()
            near = quantiser.distances(theirs - centre, codes) <= reach + error + 1e-3
            x, y = np.nonzero(near)
            linked = np.concatenate(
                [np.einsum("ij,ij->i", theirs[x[i : i + 50_000]], ours[y[i : i + 50_000]]) >= least_cosine for i in range(0, len(x), 50_000)]
                or [np.zeros(0, bool)]
            )
            linked &= ids[x] != base_ids[y]
            x, y = x[linked], y[linked]
            counts = np.bincount(x, copies[y], len(ids)).astype(np.int64)
            out += [(int(i), int(i), int(n)) for i, n in zip(ids, counts, strict=True) if n]
            met = visits[x]  # the stored vector does not visit the other's list, so its link counts here
            back += np.bincount(y[met], some["copies"].to_numpy()[x[met]], len(base))
            out += [(i, j, 0) for i, j in _forest(x, y, ids, base_ids)]
        out += [(int(i), int(i), int(n)) for i, n in zip(base_ids, back, strict=True) if n]
        return pd.DataFrame(out, columns=["id", "other", "links"], dtype="int64")

    found = kept.union(asked).groupBy("list", "block", "part").applyInPandas(compare, "id bigint, other bigint, links bigint")
    found = checkpointed(found)
    labels = component_labels(found.select(F.col("id").alias("src"), F.col("other").alias("dst")))
    counts = found.groupBy("id").agg(F.sum("links").alias("links"))
    return (
        classes.join(counts, "id", "left")
        .join(labels.withColumnRenamed("node", "id"), "id", "left")
        .select("v", (F.coalesce("links", zero) + F.col("copies") - 1).alias("n_links"), F.coalesce("component", "id").alias("component_id"))
    )


def near_duplicate_embeddings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Groups of embeddings whose cosine is 0.95 or more."""
    return near_duplicate_vectors(read_table(spark, tables_dir, "embeddings"))
