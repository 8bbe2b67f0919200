"""Text quality by attention over passages.

A label says whether a document as a whole is good, not which part of it
isn't. So every passage is encoded on its own, and a gated attention layer,
learned from the documents' labels alone, decides how much each passage counts
for its document. The score is that of the weighted mean passage. A page that
turns into a menu half way down is found by its worst part, however long the
rest is.

A passage is described by how its characters follow one another (letters,
capitals, digits, marks, white space), by the length of its words and by how
often a word repeats the one before it. These hold in every language that
separates words.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from postsift.llm.sampling import bounded_sample
from postsift.llm.text import annotate
from postsift.sources.tables import read_table

#: Labelled documents to learn from, and passages of each, spread evenly over its text.
TRAINING_ROWS = 4_000
TRAINING_PASSAGES = 64
PASSAGE_WORDS = 64
#: Bytes encoded at once; longer texts are cut at white space, and no passage crosses a cut.
BLOCK_BYTES = 1 << 19
HIDDEN = 8
ROUNDS = 200
STEP = 0.02
SHRINK = 1e-3

# Kinds of bytes. Those of 128 and more belong to letters outside ASCII.
_KINDS = ("\n", " \t\r\v\f", "abcdefghijklmnopqrstuvwxyz", "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "0123456789", ".,;:?'\"()-", "!")
OTHER, BEYOND_ASCII = len(_KINDS), len(_KINDS) + 1
N_KINDS = len(_KINDS) + 2
KIND_OF = np.array(
    [BEYOND_ASCII if c >= 128 else next((i for i, k in enumerate(_KINDS) if chr(c) in k), OTHER) for c in range(256)], np.uint8
)
FEATURES = N_KINDS * N_KINDS + 2


def _pieces(texts: list[bytes]) -> Iterator[list[tuple[int, bytes]]]:
    """All texts with their numbers, in lists of about ``BLOCK_BYTES``."""
    block, size = [], 0
    for i, text in enumerate(texts):
        start = 0
        while True:
            end = len(text)
            if end - start > BLOCK_BYTES:
                space = max(text.rfind(b" ", start + 1, start + BLOCK_BYTES), text.rfind(b"\n", start + 1, start + BLOCK_BYTES))
                end = space if space > 0 else start + BLOCK_BYTES
            block.append((i, text[start:end]))
            size += end - start
            if size >= BLOCK_BYTES:
                yield block
                block, size = [], 0
            start = end
            if start >= len(text):
                break
    if block:
        yield block


def encode_passages(texts: list[bytes]) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """For blocks of passages: which text each is from, and its features. A text without words is one empty passage."""
    for pieces in _pieces(texts):
        block = [(i, t) for i, t in pieces if t.strip()]
        empty = [i for i, t in pieces if not t.strip()]
        if empty:
            yield np.array(empty), np.zeros((len(empty), FEATURES))
        if not block:
            continue
        raw = np.frombuffer(b"\n".join(t for _, t in block) + b"\n", np.uint8)
        kind = KIND_OF[raw]
        ends = np.cumsum([len(t) + 1 for _, t in block])
        inside = kind > 1
        edge = np.flatnonzero(np.diff(np.concatenate(([False], inside, [False]))))
        begin, end = edge[::2], edge[1::2]
        piece = np.searchsorted(ends, begin, "right")  # of each word
        place = np.arange(len(begin)) - np.searchsorted(piece, piece)
        first = np.flatnonzero(place % PASSAGE_WORDS == 0)
        n = len(first)
        passage = np.cumsum(place % PASSAGE_WORDS == 0) - 1
        # White space before a piece's first word belongs to its first passage.
        starts = np.where(place[first] == 0, np.concatenate(([0], ends))[piece[first]], begin[first])
        of = np.repeat(np.arange(n), np.diff(np.append(starts, len(raw))))[:-1]
        pair = of * FEATURES + kind[:-1].astype(np.int64) * N_KINDS + kind[1:]
        within = np.ones(len(raw), bool)
        within[ends - 1] = False  # the line feeds put between pieces
        features = np.bincount(pair[within[:-1]], minlength=n * FEATURES).reshape(n, FEATURES).astype(float)
        features /= features.sum(axis=1, keepdims=True)
        # Words are compared by a sum over their bytes that depends on the bytes' places.
        offset = np.arange(len(raw)) - np.repeat(begin, np.diff(np.concatenate(([0], begin[1:], [len(raw)]))))
        mixed = (raw.astype(np.uint64) + np.uint64(1)) * (offset.astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15) | np.uint64(1))
        mixed[~inside] = 0
        word = np.add.reduceat(mixed, begin)
        again = np.concatenate(([False], (word[1:] == word[:-1]) & (piece[1:] == piece[:-1])))
        words = np.bincount(passage, minlength=n)
        features[:, -2] = np.bincount(passage, again, n) / words
        features[:, -1] = np.log1p(np.bincount(passage, end - begin, n) / words)
        yield np.array([i for i, _ in block])[piece[first]], features


class QualityModel:
    """Gated attention over encoded passages and a logistic score of their weighted mean."""

    def __init__(self, passages: np.ndarray, owner: np.ndarray, good: np.ndarray, seed: int = 7):
        """``owner`` numbers the document of each passage from 0, in order; ``good`` holds a label per document."""
        y = np.asarray(good, float)
        self.mean = passages.mean(axis=0) if len(passages) else np.zeros(FEATURES)
        self.scale = 1 / (passages.std(axis=0) + 0.01) if len(passages) else np.ones(FEATURES)
        draw = np.random.default_rng(seed)
        self.parts = {
            "content": draw.normal(0, 0.1, (FEATURES, HIDDEN)),
            "gate": draw.normal(0, 0.1, (FEATURES, HIDDEN)),
            "attention": draw.normal(0, 0.1, HIDDEN),
            "score": np.zeros(FEATURES),
            "bias": np.zeros(1),
        }
        if not 0 < y.sum() < len(y):
            self.parts["bias"][0] = 5.0 if not len(y) or y.all() else -5.0
            self.parts["attention"][:] = 0
            return
        self._fit(self._scaled(passages).astype(np.float32), owner, y)

    def _scaled(self, passages: np.ndarray) -> np.ndarray:
        return np.clip((passages - self.mean) * self.scale, -5, 5)

    def _fit(self, x: np.ndarray, owner: np.ndarray, y: np.ndarray) -> None:
        part = np.where(y > 0, 0.5 / y.mean(), 0.5 / (1 - y.mean())) / len(y)  # both kinds count for half of the loss
        self.parts = {k: v.astype(np.float32) for k, v in self.parts.items()}
        slopes = {k: (np.zeros_like(v), np.zeros_like(v)) for k, v in self.parts.items()}
        p = self.parts
        for turn in range(1, ROUNDS + 1):
            content, gate = np.tanh(x @ p["content"]), 1 / (1 + np.exp(-x @ p["gate"]))
            force = np.exp(np.clip((content * gate) @ p["attention"], -20, 20))
            weight = force / np.bincount(owner, force, len(y))[owner]
            single = x @ p["score"]
            total = np.bincount(owner, weight * single, len(y)) + p["bias"]
            error = (1 / (1 + np.exp(-np.clip(total, -30, 30))) - y) * part
            pull = (error[owner] * weight).astype(np.float32)
            lean = pull * (single - (total - p["bias"])[owner]).astype(np.float32)  # slope of each passage's attention
            inner = lean[:, None] * p["attention"]
            slope = {
                "content": x.T @ (inner * gate * (1 - content**2)),
                "gate": x.T @ (inner * content * gate * (1 - gate)),
                "attention": (content * gate).T @ lean,
                "score": x.T @ pull,
                "bias": np.array([error.sum()]),
            }
            for k, (speed, size) in slopes.items():
                g = slope[k] + (SHRINK * p[k] if k != "bias" else 0)
                speed += 0.1 * (g - speed)
                size += 0.01 * (g * g - size)
                p[k] -= STEP * (speed / (1 - 0.9**turn)) / (np.sqrt(size / (1 - 0.99**turn)) + 1e-8)

    def scores(self, texts: list[bytes]) -> np.ndarray:
        p = self.parts
        above, below = np.zeros(len(texts)), np.zeros(len(texts))
        for owner, passages in encode_passages(texts):
            x = self._scaled(passages)
            force = (np.tanh(x @ p["content"]) / (1 + np.exp(-x @ p["gate"]))) @ p["attention"]
            force = np.exp(np.clip(force, -20, 20))
            above += np.bincount(owner, force * (x @ p["score"]), len(texts))
            below += np.bincount(owner, force, len(texts))
        return 1 / (1 + np.exp(-np.clip(above / np.maximum(below, 1e-300) + p["bias"], -30, 30)))


def _sampled_passages(texts: list[bytes]) -> list[bytes]:
    """Each text's passages as bytes of single-precision numbers, at most ``TRAINING_PASSAGES`` spread over it."""
    out = []
    for text in texts:
        found = np.concatenate([x for _, x in encode_passages([text])])
        spread = np.unique(np.linspace(0, len(found) - 1, min(len(found), TRAINING_PASSAGES)).astype(int))
        out.append(found[spread].astype(np.float32).tobytes())
    return out


def fit_quality(docs: DataFrame, labels: DataFrame, key: str = "doc_id", text: str = "text") -> QualityModel:
    """A model from at most about ``TRAINING_ROWS`` of the documents with a ``quality`` label.

    The texts are encoded where they lie; only their passages' features are
    collected, at most ``TRAINING_PASSAGES`` from each.
    """
    known = labels.select(F.col(key).alias("labelled"), "quality").dropna().distinct()
    sample = bounded_sample(known, "labelled", TRAINING_ROWS)
    found = docs.select(F.col(key).alias("id"), F.col(text).alias("text")).join(F.broadcast(sample), F.col("id") == F.col("labelled"))
    rows = annotate(found, "text", "passages binary", lambda: lambda texts: [_sampled_passages(texts)], ["id", "quality"]).collect()
    rows.sort(key=lambda r: (r["id"], r["quality"], r["passages"]))
    bags = [np.frombuffer(r["passages"], np.float32).reshape(-1, FEATURES) for r in rows]
    owner = np.repeat(np.arange(len(bags)), [len(b) for b in bags])
    return QualityModel(np.concatenate([*bags, np.zeros((0, FEATURES))]), owner, np.array([r["quality"] for r in rows]))


def score_quality(docs: DataFrame, model: QualityModel, text: str = "text", keep: list[str] | None = None) -> DataFrame:
    """The columns ``keep`` (default: all) of ``docs`` with ``score``, the chance that the whole text is good.

    Every passage of every text counts, whatever the text's length. Null texts
    and those without words are one empty passage. Without labels of both kinds
    nothing is learned, and all texts get one score. Rows are never dropped or
    merged; a column of ``docs`` that is named ``score`` is replaced.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)
    return annotate(
        docs, text, "score double", lambda: lambda texts: [shared.value.scores(texts)], docs.columns if keep is None else keep
    )


def learned_from(key: Column) -> Column:
    """Four of five labels may be learned from; the fifth is held out to measure accuracy."""
    return F.crc32(key.cast("string")) % 5 != 0


def document_quality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The quality of every document, learned from the labels that are not held out."""
    docs = read_table(spark, tables_dir, "documents")
    labels = read_table(spark, tables_dir, "labels").where(learned_from(F.col("doc_id")))
    found = score_quality(docs, fit_quality(docs, labels), keep=["doc_id"])
    held_out = ~learned_from(F.col("doc_id"))
    return found.select("doc_id", held_out.alias("held_out"), "score", (F.col("score") >= 0.3).cast("int").alias("predicted"))
