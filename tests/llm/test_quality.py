"""The quality classifier on made-up texts and on labelled documents it hasn't seen."""

from __future__ import annotations

import random

import numpy as np

from postsift.llm.quality import FEATURES, document_quality, encode_passages, fit_quality, score_quality
from postsift.sources.tables import read_table


def _texts() -> tuple[list[str], list[int]]:
    draw = random.Random(3)
    word = lambda: "".join(draw.choice("abcdeinorst") for _ in range(draw.randint(2, 8)))
    sentence = lambda: " ".join(word() for _ in range(draw.randint(5, 12))).capitalize() + "."
    prose = lambda n: " ".join(sentence() for _ in range(n))
    menu = lambda n: " | ".join(word() for _ in range(n))
    good = [prose(draw.randint(1, 60)) for _ in range(150)]
    bad = [prose(draw.randint(0, 10)) + "\n" + menu(draw.randint(60, 200)) for _ in range(60)]
    return good + bad, [1] * 150 + [0] * 60


def test_bad_passages_are_found_in_unseen_texts(spark):
    texts, good = _texts()
    rows = [(i, t, "own") for i, t in enumerate(texts)] + [(900, None, "own"), (901, "", "own"), (902, texts[0] * 20_000, "own")]
    docs = spark.createDataFrame(rows, "doc_id bigint, text string, score string")
    labels = spark.createDataFrame([(i, q) for i, q in enumerate(good) if i % 3], "doc_id bigint, quality int")
    model = fit_quality(docs, labels)
    found = score_quality(docs, model, keep=["doc_id", "score"])
    assert found.columns == ["doc_id", "score"]
    scores = {r["doc_id"]: r["score"] for r in found.collect()}
    assert len(scores) == len(rows) and all(0 <= x <= 1 for x in scores.values())
    unseen = [i for i in range(len(texts)) if not i % 3]
    assert np.mean([(scores[i] >= 0.5) == good[i] for i in unseen]) > 0.95
    assert scores[900] == scores[901]
    assert scores[902] > 0.5
    assert score_quality(docs.where("false"), model).count() == 0


def test_without_labels_of_both_kinds_all_texts_get_one_score(spark):
    docs = spark.createDataFrame([(1, "a b"), (2, "C !!")], "doc_id bigint, text string")
    for labels in ([], [(1, 1)], [(1, 0), (2, 0), (None, 1), (2, None)]):
        model = fit_quality(docs, spark.createDataFrame(labels, "doc_id bigint, quality int"))
        scores = {r["score"] for r in score_quality(docs, model).collect()}
        assert len(scores) == 1 and (scores.pop() < 0.5) == (len(labels) == 4)


def test_passages_do_not_depend_on_their_neighbours():
    texts = [t.encode() for t in _texts()[0][:40]] + [b"", b"  \n", b"word", b" a" * 400_000, b"x" * 1_200_000]
    together = {}
    for owner, passages in encode_passages(texts):
        for i in np.unique(owner):
            together.setdefault(i, []).append(passages[owner == i])
    for i, text in enumerate(texts):
        alone = np.concatenate([x for _, x in encode_passages([text])])
        assert alone.shape[1] == FEATURES
        assert np.allclose(np.concatenate(together[i]), alone)
    assert len(np.concatenate(together[43])) >= 400_000 // 64


def test_held_out_documents(spark, sf001):
    found = document_quality(spark, sf001).where("held_out").join(read_table(spark, sf001, "labels"), "doc_id").collect()
    assert np.mean([r["predicted"] == r["quality"] for r in found]) > 0.95
    assert all(r["predicted"] == (r["score"] >= 0.3) for r in found)
