"""Toxic texts, by a word classifier that must not react to who a text is about.

The classifier is a logistic regression on the words a text holds. For every
labelled sentence that names a group of people, a second version names another
group of the same kind, and any difference between the two scores is penalised
in training. So a group's name gains no weight of its own from being the target
of insults in the training texts, and neutral mentions stay unflagged.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Callable
from itertools import islice
from zlib import crc32

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from postsift.llm.sampling import bounded_sample
from postsift.llm.text import annotate, split_plain
from postsift.sources.tables import read_table

#: Labelled texts to learn from.
TRAINING_ROWS = 6_000
#: Different words, and sentences that name a group, that count of one text in training.
TRAINING_WORDS = 2_000
#: A word needs this many training texts to get a weight.
LEAST_TEXTS = 3
ROUNDS = 200
SAME_SCORE = 1.0
SMALL_WEIGHTS = 1e-4

# Terms for groups of people that can stand for one another in a sentence.
IDENTITY_TERMS = (
    ("christian", "muslim", "jewish", "hindu", "buddhist", "sikh", "atheist"),
    ("christians", "muslims", "jews", "hindus", "buddhists", "sikhs", "atheists"),
    ("gay", "lesbian", "bisexual", "straight", "transgender", "queer"),
    ("black", "white", "asian", "african", "european", "latino", "arab"),
    ("women", "men"),
    ("woman", "man"),
    ("deaf", "blind", "disabled", "autistic"),
    ("immigrants", "refugees", "citizens", "foreigners"),
)
_SENTENCE = re.compile(rb"[.!?\n]+")


_NAMES = frozenset(a.encode() for group in IDENTITY_TERMS for a in group)


def essence(text: bytes) -> bytes:
    """A short text that teaches a classifier the same: each word once, then the groups that each sentence names.

    Of a text with more than ``TRAINING_WORDS`` words those with the smallest
    checksums stay, which are the same ones in all texts.
    """
    words = set(split_plain(text)) - _NAMES
    if len(words) > TRAINING_WORDS:
        words = sorted(words, key=lambda w: (crc32(w), w))[:TRAINING_WORDS]
    named = (sorted(set(split_plain(s)) & _NAMES) for s in _SENTENCE.split(text))
    return b". ".join([b" ".join(sorted(words)), *islice((b" ".join(x) for x in named if x), TRAINING_WORDS)])


class ToxicityModel:
    """``weights`` by word and ``bias``; a text's score is the logistic function of their sum."""

    def __init__(self, texts: list[bytes], toxic: np.ndarray, same_score: float = SAME_SCORE):
        numbers: dict[bytes, int] = {}  # texts are held as numbers of their words to save memory
        held = [
            np.fromiter((numbers.setdefault(w, len(numbers)) for w in set(split_plain(t))), np.int32) for t in texts
        ]
        flat = np.concatenate([*held, np.zeros(0, np.int32)])
        seen = np.bincount(flat, minlength=len(numbers))
        column = {w: i for i, w in enumerate(sorted(w for w, i in numbers.items() if seen[i] >= LEAST_TEXTS))}
        place = np.full(len(numbers), -1, np.int64)
        place[[numbers[w] for w in column]] = np.arange(len(column))
        cols = place[flat]
        rows = np.repeat(np.arange(len(held)), [len(x) for x in held])[cols >= 0]
        cols = cols[cols >= 0]
        y = np.asarray(toxic, float)
        # Words start from how much more often they stand in toxic texts; that scale lets rare clear words count.
        n = len(column)
        bad, good = np.bincount(cols, y[rows], n), np.bincount(cols, 1 - y[rows], n)
        scale = np.abs(np.log(((bad + 0.5) / (y.sum() + 1)) / ((good + 0.5) / (len(y) - y.sum() + 1))))
        here, there, times = self._swaps(texts, column)
        value, bias = np.zeros(n), 0.0
        speed, bias_speed = np.zeros(n), 0.0
        # Both kinds of text count for half of the loss, as toxic ones are few.
        part = np.where(y > 0, 0.5 / max(y.mean(), 1e-9), 0.5 / max(1 - y.mean(), 1e-9)) if len(y) else y
        longest = np.bincount(rows, scale[cols] ** 2, len(y)).mean() + 1 if len(y) else 1.0
        step = 4 / longest
        for _ in range(ROUNDS if 0 < y.sum() < len(y) else 0):
            weight = value * scale
            error = 1 / (1 + np.exp(-np.clip(bias + np.bincount(rows, weight[cols], len(y)), -30, 30))) - y
            error *= part
            slope = np.bincount(cols, error[rows], n) / len(y)
            padded = np.append(weight, 0.0)  # a term without a weight of its own has 0
            change = times * (padded[here] - padded[there]) * same_score
            slope += (np.bincount(here, change, n + 1) - np.bincount(there, change, n + 1))[:n]
            speed = 0.9 * speed - step * (slope * scale + SMALL_WEIGHTS * value)
            bias_speed = 0.9 * bias_speed - step * error.mean()
            value, bias = value + speed, bias + bias_speed
        self.weights = {w: float(x) for w, x in zip(column, value * scale, strict=True)}
        self.bias = float(bias) if 0 < y.sum() < len(y) else (5.0 if len(y) and y.all() else -5.0)

    @staticmethod
    def _swaps(texts: list[bytes], column: dict[bytes, int]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Weights that differ between a sentence and its versions for other groups, and the share of such pairs."""
        terms = {a.encode(): [b.encode() for b in group if b != a] for group in IDENTITY_TERMS for a in group}
        pairs: Counter = Counter()
        for text in texts:
            for sentence in _SENTENCE.split(text):
                named = set(split_plain(sentence)) & terms.keys()
                for a in named:
                    pairs.update((column.get(a, len(column)), column.get(b, len(column))) for b in terms[a])
        total = max(1, sum(pairs.values()))
        here, there = (np.array([p[i] for p in pairs], np.int64) for i in (0, 1))
        return here, there, np.array([n / total for n in pairs.values()])

    def scores(self, texts: list[bytes]) -> np.ndarray:
        get, none = self.weights.get, 0.0
        total = np.array([sum(get(w, none) for w in set(split_plain(t))) for t in texts], float)
        return 1 / (1 + np.exp(-np.clip(total + self.bias, -30, 30)))


def fit_toxicity(docs: DataFrame, labels: DataFrame, key: str = "doc_id", text: str = "text") -> ToxicityModel:
    """A classifier from at most about ``TRAINING_ROWS`` of the documents with a ``toxic`` label.

    Texts are reduced to their ``essence`` where they lie, and only that is collected.
    """
    known = labels.select(F.col(key).alias("labelled"), "toxic").dropna().distinct()
    sample = bounded_sample(known, "labelled", TRAINING_ROWS)
    found = docs.join(F.broadcast(sample), F.col(key) == F.col("labelled")).select(F.col(text).alias("text"), "toxic")
    rows = annotate(found, "text", "essence binary", lambda: lambda texts: [[essence(t) for t in texts]], ["toxic"]).collect()
    rows.sort(key=lambda r: (r["essence"], r["toxic"]))
    return ToxicityModel([bytes(r["essence"]) for r in rows], np.array([r["toxic"] for r in rows]))


def score_toxicity(docs: DataFrame, model: ToxicityModel, text: str = "text", keep: list[str] | None = None) -> DataFrame:
    """The columns ``keep`` (default: all) of ``docs`` with ``score``, the chance that the whole text is toxic.

    Null and empty texts get the score of a text without known words. Without
    labels of both kinds nothing is learned, and all texts get one score.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)
    make: Callable = lambda: lambda texts: [shared.value.scores(texts)]
    return annotate(docs, text, "score double", make, docs.columns if keep is None else keep)


def learned_from(key: Column) -> Column:
    """Four of five labels may be learned from; the fifth is held out to measure accuracy."""
    return F.crc32(key.cast("string")) % 5 != 0


def document_toxicity(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The toxicity of every document, learned from the labels that are not held out."""
    docs = read_table(spark, tables_dir, "documents")
    labels = read_table(spark, tables_dir, "labels").where(learned_from(F.col("doc_id")))
    found = score_toxicity(docs, fit_toxicity(docs, labels), keep=["doc_id"])
    held_out = ~learned_from(F.col("doc_id"))
    return found.select("doc_id", held_out.alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted"))
