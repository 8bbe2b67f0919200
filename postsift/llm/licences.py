"""Licence statements in documents, found through their rarest words.

Every licence wording is indexed by word and position. In a document only the
places of each wording's rarest word (highest inverse document frequency over
the corpus) are looked up. Such a place fixes where the wording would start;
the key phrase must then stand there word for word, and the share of the rest
of the wording found at its relative positions gives the score.
"""

from __future__ import annotations

import math
import re
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from postsift.llm.text import plain_words
from postsift.sources.tables import read_table


@dataclass(frozen=True)
class Wording:
    """A licence's usual ``text``, which holds the mandatory ``key`` phrase once."""

    label: str
    key: str
    text: str


# Short names of licences whose mention counts by itself.
NAMED = (
    Wording("gpl", "gnu general public license", "licensed under the gnu general public license version"),
    Wording("apache", "apache license", "licensed under the apache license version 2 0"),
    Wording("cc-by", "cc by", "licensed under cc by 4 0"),
    Wording("mit", "mit license", "released under the mit license"),
)
# Characteristic sentences of further licences and of full licence texts.
OTHERS = (
    Wording("agpl", "gnu affero general public license", "licensed under the gnu affero general public license version 3"),
    Wording("lgpl", "gnu lesser general public license", "licensed under the gnu lesser general public license version"),
    Wording("mpl", "mozilla public license", "subject to the terms of the mozilla public license v 2 0"),
    Wording("cc-by-nc", "cc by nc", "licensed under cc by nc 4 0"),
    Wording("cc-by-sa", "cc by sa", "licensed under cc by sa 4 0"),
    Wording("cc-by-nd", "cc by nd", "licensed under cc by nd 4 0"),
    Wording("cc-by", "creative commons attribution", "licensed under a creative commons attribution 4 0 international license"),
    Wording("bsd", "redistribution and use in source and binary forms", "redistribution and use in source and binary forms with or without modification are permitted"),
    Wording("mit", "permission is hereby granted free of charge", "permission is hereby granted free of charge to any person obtaining a copy of this software"),
    Wording("isc", "permission to use copy modify and or distribute this software", "permission to use copy modify and or distribute this software for any purpose with or without fee"),
    Wording("unlicense", "released into the public domain", "this is free and unencumbered software released into the public domain"),
)


def _rarity(words: Column, docs: DataFrame, vocabulary: list[str]) -> dict[str, float]:
    """Inverse document frequency over all ``docs`` of each word of the wordings."""
    known = F.array(*map(F.lit, vocabulary))
    seen = docs.select(F.explode_outer(F.array_intersect(words, known)).alias("word")).groupBy("word")
    texts = {r["word"]: r["n"] for r in seen.agg(F.count(F.lit(1)).alias("n")).collect()}
    total = sum(texts.values()) + 1
    return {w: math.log(total / (texts.get(w, 0) + 1)) for w in vocabulary}


def _starts(anchored: Column, words: Column, key: list[str], rarity: dict[str, float]) -> Column:
    """Word positions at which ``key`` stands, from the places of its rarest word."""
    rarest = max(range(len(key)), key=lambda i: (rarity[key[i]], -i))
    here = F.filter(anchored, lambda p: F.get(words, p) == key[rarest])
    phrase = F.array(*map(F.lit, key))
    return F.filter(
        F.transform(here, lambda p: p - rarest), lambda s: (s >= 0) & (F.slice(words, F.greatest(s, F.lit(0)) + 1, len(key)) == phrase)
    )


def _agreement(words: Column, starts: Column, wording: Wording, rarity: dict[str, float]) -> Column:
    """The best share, weighted by rarity, of the wording's words at their positions around a key phrase."""
    text, key = wording.text.split(), wording.key.split()
    offset = next(i for i in range(len(text)) if text[i : i + len(key)] == key) if wording.key in wording.text else 0
    weight = [rarity[w] + 0.01 for w in text]
    at = lambda s: sum(
        (F.when(F.get(words, s + i - offset) == w, x / sum(weight)).otherwise(0.0) for i, (w, x) in enumerate(zip(text, weight, strict=True))),
        F.lit(0.0),
    )
    return F.coalesce(F.array_max(F.transform(starts, at)), F.lit(0.0))


def _mentions(starts: Column, label: str) -> Column:
    return F.transform(starts, lambda s: F.struct(F.lit(label).alias("label"), s.cast("bigint").alias("word")))


def find_licences(
    docs: DataFrame, text: str = "text", named: tuple[Wording, ...] = NAMED, others: tuple[Wording, ...] = OTHERS
) -> DataFrame:
    """``docs`` with the licences that each whole text states.

    Adds ``n_words``; ``mentions``, an array of the places of the ``named``
    phrases with ``label`` and ``word``, the position of the first word from 0;
    ``labels``, all licences found, in order; and ``score``, how well the best
    statement agrees with its licence's usual wording (0: none found). Null and
    empty texts have no words and no labels. Columns of ``docs`` with these
    names are replaced.
    """
    new = ("n_words", "mentions", "labels", "score")
    wordings = [*named, *others]
    vocabulary = sorted({w for x in wordings for w in re.findall(r"\w+", f"{x.key} {x.text}")})
    words = F.col("words of text")
    rarity = _rarity(plain_words(F.col(f"`{text}`")), docs, vocabulary)
    anchors = {max(x.key.split(), key=lambda w: (rarity[w], -x.key.split().index(w))) for x in wordings}
    places = F.filter(
        F.transform(words, lambda w, i: F.when(w.isin(*anchors), i)), lambda i: i.isNotNull()
    )
    out = docs.drop(*[c for c in new if c != text]).withColumn("words of text", plain_words(F.col(f"`{text}`")))
    out = out.withColumn("places", places)
    starts = {f"starts {i}": _starts(F.col("places"), words, x.key.split(), rarity) for i, x in enumerate(wordings)}
    none = F.size("places") == 0
    out = out.withColumns({k: F.when(~none, v).otherwise(F.array().cast("array<int>")) for k, v in starts.items()})
    mentions = F.concat(*[_mentions(F.col(f"starts {i}"), x.label) for i, x in enumerate(named)])
    labels = F.array(*[F.when(F.size(f"starts {i}") > 0, x.label) for i, x in enumerate(wordings)])
    scores = [_agreement(words, F.col(f"starts {i}"), x, rarity) for i, x in enumerate(wordings)]
    found = F.array_sort(F.array_distinct(F.array_compact(labels)))
    return out.withColumns(
        {
            "n_words": F.size(words).cast("bigint"),
            "mentions": mentions,
            "labels": found,
            "score": F.when(F.size(found) > 0, F.least(F.lit(1.0), F.greatest(*scores))).otherwise(0.0),
        }
    ).drop("words of text", "places", *starts)


def licence_statements(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Which licences each document states, where and how clearly."""
    found = find_licences(read_table(spark, tables_dir, "documents").select("doc_id", "text"))
    at = F.transform("mentions", lambda m: m["word"])
    named = F.array_sort(F.array_distinct(F.transform("mentions", lambda m: m["label"])))
    return found.select(
        "doc_id",
        "n_words",
        F.size("mentions").cast("bigint").alias("n_base"),
        F.array_min(at).alias("first_word"),
        F.array_max(at).alias("last_word"),
        F.concat_ws(",", named).alias("base_labels"),
        F.concat_ws(",", "labels").alias("labels"),
        "score",
    )
