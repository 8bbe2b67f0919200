"""Benchmark passages in training documents, found with an FM-index over each shard.

A shard is a few megabytes of whole documents. Its words become numbers: those that
some benchmark item uses keep their own, all others act as separators, and runs
of words too short for any window are left out of the index, as nothing can
match there. The index is the Burrows-Wheeler transform of that sequence in a
wavelet matrix. All test windows are searched backwards at once; occurrences
are located by walking to the nearest sampled suffix position and merged into
spans of words to remove.
"""

from __future__ import annotations

from itertools import pairwise, repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from postsift.llm.text import annotate, split_plain
from postsift.sources.tables import read_table

#: Characters of benchmark text handed to the tasks at once; a larger benchmark is searched in several blocks.
BLOCK_CHARS = 4_000_000
#: Bytes of document text that one shard is made of; a longer text is a shard of its own.
SHARD_BYTES = 4_000_000
#: Positions indexed together, so that two ranks and a position fit in one 64-bit sort key.
INDEXED = 1 << 20
SAMPLE_EVERY = 8


class Windows:
    """The distinct windows of some benchmark items: ``window`` consecutive words, or a whole shorter item."""

    def __init__(self, items: list[tuple[int, str]], window: int):
        self.ids: dict[bytes, int] = {}
        owners: dict[tuple[int, ...], set[int]] = {}
        for item, text in items:
            words = [self.ids.setdefault(w, len(self.ids) + 2) for w in split_plain((text or "").encode())]
            for i in range(max(1, len(words) - window + 1) if words else 0):
                owners.setdefault(tuple(words[i : i + window]), set()).add(item)
        self.lengths = np.array([len(w) for w in owners], np.int64)
        self.longest = int(self.lengths.max(initial=0))
        self.shortest = int(self.lengths.min(initial=window))
        self.words = np.zeros((len(owners), self.longest), np.int64)
        for row, words in zip(self.words, owners, strict=True):
            row[: len(words)] = words
        self.items = np.array([i for x in owners.values() for i in sorted(x)], np.int64)
        self.items_from = np.cumsum([0, *(len(x) for x in owners.values())])


def suffix_order(symbols: np.ndarray) -> np.ndarray:
    """Start positions of all suffixes in order, by doubling the compared length; the last symbol is unique."""
    n = len(symbols)
    at = np.arange(n, dtype=np.int64)
    rank = np.unique(symbols, return_inverse=True)[1].astype(np.int64) + 1
    step = 1
    while True:
        after = np.zeros(n, np.int64)
        after[: n - step] = rank[step:]
        key = np.sort((rank << 42) | (after << 21) | at)
        order = key & ((1 << 21) - 1)
        key >>= 21
        place = np.concatenate(([1], 1 + np.cumsum(key[1:] != key[:-1])))
        if place[-1] == n:
            return order
        rank[order] = place
        step *= 2


class FMIndex:
    """Backward search and location in a sequence of numbers from 1, without its text."""

    def __init__(self, symbols: np.ndarray):
        text = np.append(symbols, 0)
        self.largest = int(text.max())
        order = suffix_order(text)
        self.last = text[order - 1]
        self.first = np.concatenate(([0], np.cumsum(np.bincount(text, minlength=self.largest + 2))))
        self.sampled = order % SAMPLE_EVERY == 0
        self.sample_rank = np.cumsum(self.sampled) - 1
        self.samples = order[self.sampled]
        self.levels = []
        row = self.last
        for bit in range(self.largest.bit_length() - 1, -1, -1):
            ones = (row >> bit) & 1
            before = np.concatenate(([0], np.cumsum(ones))).astype(np.int32)
            self.levels.append((bit, before, len(row) - int(before[-1])))
            row = np.concatenate((row[ones == 0], row[ones == 1]))

    def rank(self, symbol: np.ndarray, end: np.ndarray) -> np.ndarray:
        """How often each symbol stands in the transform before ``end``."""
        start = np.zeros_like(end)
        for bit, before, zeros in self.levels:
            one = (symbol >> bit) & 1 == 1
            start = np.where(one, zeros + before[start], start - before[start])
            end = np.where(one, zeros + before[end], end - before[end])
        return end - start

    def search(self, words: np.ndarray, lengths: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Rows of ``words`` that occur, with the range of suffixes that start with each."""
        known = (words <= self.largest).all(axis=1)
        live = np.flatnonzero(known)
        low = np.zeros(len(live), np.int64)
        high = np.full(len(live), len(self.last), np.int64)
        found = [(live[:0], low[:0], high[:0])]
        left = lengths[live]
        while len(live):
            word = words[live, left - 1]
            low, high = self.first[word] + self.rank(word, low), self.first[word] + self.rank(word, high)
            left = left - 1
            done = (left == 0) & (low < high)
            found.append((live[done], low[done], high[done]))
            on = (left > 0) & (low < high)
            live, low, high, left = live[on], low[on], high[on], left[on]
        return tuple(np.concatenate(x) for x in zip(*found, strict=True))

    def locate(self, rows: np.ndarray) -> np.ndarray:
        """Positions in the sequence of suffixes given by their place in the order."""
        place, steps = rows.copy(), np.zeros(len(rows), np.int64)
        open_ = np.flatnonzero(~self.sampled[place])
        while len(open_):
            word = self.last[place[open_]]
            place[open_] = self.first[word] + self.rank(word, place[open_])
            steps[open_] += 1
            open_ = open_[~self.sampled[place[open_]]]
        return self.samples[self.sample_rank[place]] + steps


def _expand(starts: np.ndarray, ends: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """All numbers of the given ranges, and which range each is from."""
    size = ends - starts
    of = np.repeat(np.arange(len(size)), size)
    return np.arange(len(of)) - np.repeat(np.cumsum(size) - size, size) + starts[of], of


def find_windows(words: np.ndarray, windows: Windows) -> tuple[np.ndarray, np.ndarray]:
    """Start positions of every occurrence in ``words`` (0: separator), and the window's number."""
    starts, found = [np.zeros(0, np.int64)], [np.zeros(0, np.int64)]
    if not windows.longest:
        return starts[0], found[0]
    edge = np.flatnonzero(np.diff(np.concatenate(([0], words > 0, [0]))))
    begin, end = edge[::2], edge[1::2]
    long = end - begin >= windows.shortest
    kept = _expand(begin[long], end[long] + 1)[0]  # each run with one separator behind it
    text = np.append(words, 0)[kept]
    text[text == 0] = 1
    for a in range(0, len(text), INDEXED):
        index = FMIndex(text[a : a + INDEXED + windows.longest])
        which, low, high = index.search(windows.words, windows.lengths)
        rows, of = _expand(low, high)
        starts.append(kept[a + index.locate(rows)])
        found.append(which[of])
    return np.concatenate(starts), np.concatenate(found)


def _shards(texts: list[bytes], windows: Windows) -> list[pa.Array]:
    """What ``_shard`` finds, a few megabytes at a time."""
    shard_of = np.cumsum([len(t) for t in texts]) // SHARD_BYTES
    edges = [0, *(np.flatnonzero(np.diff(shard_of)) + 1).tolist(), len(texts)]
    found = [_shard(texts[a:b], windows) for a, b in pairwise(edges)]
    return [pa.concat_arrays(x) for x in zip(*found, strict=True)]


def _shard(texts: list[bytes], windows: Windows) -> list[pa.Array]:
    # Only one text's words exist as Python objects at a time.
    numbers = [np.fromiter(map(windows.ids.get, split_plain(t), repeat(0)), np.int32) for t in texts]
    n_words = np.array([len(x) for x in numbers], np.int64)
    first = np.cumsum(n_words + 1) - n_words - 1
    words = np.zeros(int((n_words + 1).sum()), np.int64)
    for a, x in zip(first.tolist(), numbers, strict=True):
        words[a : a + len(x)] = x
    start, window = find_windows(words, windows)
    change = np.bincount(start, minlength=len(words) + 1) - np.bincount(
        start + windows.lengths[window], minlength=len(words) + 1
    )
    edge = np.flatnonzero(np.diff(np.concatenate(([0], np.cumsum(change) > 0, [0]))))
    begin, end = edge[::2], edge[1::2]
    doc = np.searchsorted(first, begin, "right") - 1
    at = np.searchsorted(doc, np.arange(len(texts) + 1)).astype(np.int32)
    spans = pa.StructArray.from_arrays([pa.array(begin - first[doc]), pa.array(end - first[doc])], ["start", "end"])
    item, of = _expand(windows.items_from[window], windows.items_from[window + 1])
    pairs = np.unique(
        np.stack([np.searchsorted(first, start[of], "right") - 1, windows.items[item]], axis=1), axis=0
    )
    items_at = np.searchsorted(pairs[:, 0], np.arange(len(texts) + 1)).astype(np.int32)
    return [
        pa.array(n_words),
        pa.ListArray.from_arrays(pa.array(at), spans),
        pa.ListArray.from_arrays(pa.array(items_at), pa.array(pairs[:, 1])),
    ]


def find_benchmark_text(
    docs: DataFrame, benchmark: DataFrame, window: int = 13, text: str = "text", keep: list[str] | None = None
) -> DataFrame:
    """The columns ``keep`` (default: all) of ``docs`` with what each whole text shares with ``benchmark``.

    Adds ``n_words``, ``spans`` (merged ranges ``start`` to before ``end`` of
    words that lie in an occurrence of a window), ``items`` (ids of the
    benchmark items with an occurring window), and ``n_hit``, the words in all
    spans. ``benchmark`` has ``item_id`` and ``text``; items without words and
    null ids or texts match nothing, repeated items count once. Null or empty
    documents have no words. Rows are never dropped or merged, and columns of
    ``docs`` with the new names are replaced.
    """
    keep = docs.columns if keep is None else keep
    items = benchmark.select(F.col("item_id").cast("bigint").alias("item_id"), "text").dropna()
    chars = items.agg(F.sum(F.length("text"))).first()[0] or 0
    blocks = 1 + chars // BLOCK_CHARS
    spark = docs.sparkSession
    names = ("n_words", "spans", "items")
    out = docs
    for block in range(blocks):
        part = items.where(F.pmod(F.xxhash64("item_id", "text"), F.lit(blocks)) == block).collect()
        shared = spark.sparkContext.broadcast(Windows([tuple(r) for r in part], window))
        last = block == blocks - 1
        before = [f"{x} before" for x in names[1:]] if block else []
        carried = [*[c for c in keep if c not in names], *before, *([] if last and text not in keep else [text])]
        out = annotate(
            out,
            text,
            "n_words bigint, spans array<struct<start: bigint, end: bigint>>, items array<bigint>",
            lambda shared=shared: lambda texts: _shards(texts, shared.value),
            list(dict.fromkeys(carried)),
        )
        if block:
            out = out.withColumns(
                {
                    "spans": _merged(F.array_sort(F.concat("spans", "`spans before`"))),
                    "items": F.array_sort(F.array_union("items", "`items before`")),
                }
            ).drop(*before)
        if not last:
            out = out.withColumnsRenamed({x: f"{x} before" for x in names[1:]})
    n_hit = F.aggregate("spans", F.lit(0).cast("bigint"), lambda n, s: n + s["end"] - s["start"])
    return out.withColumn("n_hit", n_hit)


def _merged(spans):
    """Sorted spans with those that overlap or touch joined into one."""
    empty = F.slice(spans, 1, 0)
    return F.aggregate(
        spans,
        empty,
        lambda done, s: F.when(
            (F.size(done) > 0) & (F.element_at(done, -1)["end"] >= s["start"]),
            F.concat(
                F.slice(done, 1, F.size(done) - 1),
                F.array(
                    F.struct(
                        F.element_at(done, -1)["start"].alias("start"),
                        F.greatest(F.element_at(done, -1)["end"], s["end"]).alias("end"),
                    )
                ),
            ),
        ).otherwise(F.concat(done, F.array(s))),
    )


def is_contaminated():
    """At least one word in twenty lies in a benchmark window."""
    return (F.col("n_hit") > 0) & (20 * F.col("n_hit") >= F.col("n_words"))


def benchmark_overlap(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per document, how many of its words and which benchmark items it shares, and whether that taints it."""
    found = find_benchmark_text(
        read_table(spark, tables_dir, "documents"), read_table(spark, tables_dir, "benchmark"), keep=["doc_id"]
    )
    ids = F.array_sort(F.col("items").cast("array<string>"))
    return found.select(
        "doc_id",
        "n_words",
        "n_hit",
        F.size("items").cast("bigint").alias("n_items"),
        F.sha2(F.concat_ws(",", ids), 256).alias("items_sha256"),
        is_contaminated().alias("contaminated"),
    )
