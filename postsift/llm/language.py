"""Language of a text from its words, with shorter and shorter character sequences for unseen words.

A word that the labelled texts hold scores by how frequent it is in each
language. Any other word scores by its longest character sequences that are
known: of five characters, else of four, and so on.
"""

from __future__ import annotations

import re
from array import array
from collections.abc import Callable, Iterable

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from postsift.llm.text import annotate, plain_words, split_plain
from postsift.session import checkpointed
from postsift.sources.tables import read_table

UNDETERMINED = "und"
#: Labelled texts to learn from.
TRAINING_ROWS = 3_000
#: Each language gives so many of its texts, if it has them, however many languages there are.
LEAST_ROWS = 100
#: A word needs this many places in the training texts to count as known.
LEAST_SEEN = 2
LONGEST = 5
#: Unseen words whose scores a task remembers.
REMEMBERED = 300_000
_ASCII_LETTER = re.compile(rb"[a-z]", re.IGNORECASE)


def _grams(word: str, size: int) -> list[str]:
    word = f" {word} "
    return [word[i : i + size] for i in range(len(word) - size + 1)]


class LanguageModel:
    """Log frequencies per language of words and of character sequences of one to five."""

    def __init__(self, words: list[tuple[str, str, int]], grams: list[tuple[str, str, int]]):
        self.languages = sorted({lang for lang, _, _ in grams})
        column = {lang: i for i, lang in enumerate(self.languages)}
        self.words = self._log((word.encode(), column[lang], n) for lang, word, n in words)
        sizes: list[list] = [[] for _ in range(LONGEST + 1)]
        for lang, gram, n in grams:
            sizes[len(gram)].append((gram, column[lang], n))
        self.grams = [self._log(g) for g in sizes]

    def _log(self, counts: Iterable[tuple[str | bytes, int, int]]) -> tuple[dict, np.ndarray]:
        index: dict = {}
        rows, columns, places = array("q"), array("q"), array("q")
        for x, column, n in counts:
            rows.append(index.setdefault(x, len(index)))
            columns.append(column)
            places.append(n)
        table = np.zeros((len(index), len(self.languages)))
        if index:
            np.add.at(table, (np.asarray(rows), np.asarray(columns)), np.asarray(places))
            # All languages count as equally long, so that what is unseen speaks for none of them.
            total = np.maximum(table.sum(axis=0), 1)
            table = table * (total.max() / total) + 0.5
            table = np.log(table / table.sum(axis=0))
        return index, table

    def unseen(self, word: bytes) -> np.ndarray:
        text = word.decode(errors="replace")
        if any(c.isalpha() for c in text):
            for size in range(min(LONGEST, len(text) + 2), 0, -1):
                index, table = self.grams[size]
                rows = [index[g] for g in _grams(text, size) if g in index]
                if rows:
                    return table[rows].mean(axis=0)
        return np.zeros(len(self.languages))


class _Scores(dict):
    """Row of ``table`` for each word; an unseen word gets one when it first comes up."""

    def __init__(self, model: LanguageModel):
        super().__init__(model.words[0])
        self.model, self.known = model, len(self)
        self.table = np.concatenate((model.words[1], np.zeros((REMEMBERED, len(model.languages)))))

    def __missing__(self, word: bytes) -> int:
        self[word] = row = len(self)
        if row >= len(self.table):
            self.table = np.concatenate((self.table, np.zeros_like(self.table)))
        self.table[row] = self.model.unseen(word)
        return row

    def forget(self) -> None:
        if len(self) > self.known + REMEMBERED:
            self.clear()
            self.__init__(self.model)


def _classifier(model: LanguageModel) -> Callable[[list[bytes]], list]:
    scores = _Scores(model)

    def predict(texts: list[bytes]) -> list:
        names, sure = [], []
        for text in texts:
            if not model.languages or not (
                _ASCII_LETTER.search(text) or any(c.isalpha() for c in text.decode(errors="replace"))
            ):
                names.append(UNDETERMINED)
                sure.append(0.0)
                continue
            words = split_plain(text)
            rows = np.fromiter(map(scores.__getitem__, words), np.int64, len(words))
            total = scores.table[rows].sum(axis=0)
            chance = np.exp(total - total.max())
            best = int(chance.argmax())
            names.append(model.languages[best])
            sure.append(float(1 / chance.sum()))
            scores.forget()
        return [names, sure]

    return predict


def _most_rows(sizes: list[int]) -> int:
    """How many rows each language may give so that all together give ``TRAINING_ROWS``."""
    left = TRAINING_ROWS
    for i, size in enumerate(sorted(sizes)):
        share = left // (len(sizes) - i)
        if size > share:
            return max(share, LEAST_ROWS)
        left -= size
    return max(sizes, default=0)


def fit_languages(docs: DataFrame, key: str = "doc_id", text: str = "text", lang: str = "lang") -> LanguageModel:
    """Word counts per language of about ``TRAINING_ROWS`` rows that name one; rare languages give all of theirs."""
    labelled = docs.select(F.col(key).alias("key"), F.col(text).alias("text"), F.col(lang).cast("string").alias("lang")).dropna()
    sizes = labelled.groupBy("lang").agg(F.count(F.lit(1)).alias("size"))
    most = _most_rows([r["size"] for r in sizes.select("size").collect()])
    place = F.pmod(F.xxhash64("key", F.lit("sample")), F.lit(1 << 30)) / (1 << 30) * F.col("size")
    sample = labelled.join(F.broadcast(sizes), "lang").where(place < most)
    counts = sample.select("lang", F.explode(plain_words(F.col("text"))).alias("word")).groupBy("lang", "word").count()
    counts = checkpointed(counts.where(F.col("word").rlike(r"\D")))
    # Where nothing separates words, a run of text is rarely seen twice; its character sequences are.
    padded = F.concat(F.lit(" "), "word", F.lit(" "))

    def sequences(size: int) -> Column:
        starts = F.sequence(F.lit(1), F.greatest(F.length(padded) - size + 1, F.lit(1)))
        return F.when(F.length(padded) >= size, F.transform(starts, lambda i: F.substring(padded, i, F.lit(size))))

    grams = counts.select("lang", F.explode(F.flatten(F.array_compact(F.array(*map(sequences, range(1, LONGEST + 1)))))).alias("gram"), "count")
    grams = grams.groupBy("lang", "gram").agg(F.sum("count"))
    return LanguageModel([tuple(r) for r in counts.where(F.col("count") >= LEAST_SEEN).collect()], [tuple(r) for r in grams.collect()])


def predict_languages(docs: DataFrame, model: LanguageModel, text: str = "text", keep: list[str] | None = None) -> DataFrame:
    """The columns ``keep`` (default: all) of ``docs`` with ``lang_pred`` and ``score`` for each whole text.

    ``score`` is the chance of the language among the learned ones. A text that
    is null, empty or has no letter is ``und`` with score 0, as is every text
    if nothing was learned. On a tie the first language by name wins.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)
    keep = docs.columns if keep is None else keep
    return annotate(docs, text, "lang_pred string, score double", lambda: _classifier(shared.value), keep)


def learned_from(key: Column) -> Column:
    """Three of four documents may be learned from; the fourth is held out to measure accuracy."""
    return F.crc32(key.cast("string")) % 4 != 2


def document_languages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The language of every document, learned from the labelled documents that are not held out."""
    docs = read_table(spark, tables_dir, "documents")
    model = fit_languages(docs.where(learned_from(F.col("doc_id"))))
    found = predict_languages(docs, model, keep=["doc_id"])
    return found.select("doc_id", (~learned_from(F.col("doc_id"))).alias("held_out"), "lang_pred", "score")
