"""The pipeline's stages on a small table with odd rows."""

from __future__ import annotations

import corpus_pipeline

COLUMNS = "doc_id bigint, text string, lang string, source string, n_chars bigint, score string"


def test_stages_keep_clean_documents_and_their_columns(spark, tmp_path):
    # Texts made up for the test.
    clean = [" ".join(f"word{i}x{j}" for j in range(40)) for i in range(8)]
    toxic = [f"you utter idiot number {'abcdefgh'[i]}" for i in range(6)]
    passage = "this exact question with these thirteen or more words is part of a benchmark item"
    texts = [*clean, *toxic, clean[0] + " more", passage, None, "", "12 !"]
    rows = [(i, t, "en" if t else None, None if i % 2 else "s", 1, "own") for i, t in enumerate(texts)]
    rows.append(rows[1])
    docs = spark.createDataFrame(rows, COLUMNS)
    labels = [(i, 1, int(8 <= i < 14)) for i in range(14)]
    spark.createDataFrame(labels, "doc_id bigint, quality int, toxic int").write.parquet(str(tmp_path / "labels.parquet"))
    spark.createDataFrame([(1, passage)], "item_id bigint, text string").write.parquet(str(tmp_path / "benchmark.parquet"))
    kept = []
    for i, (_, stage) in enumerate(corpus_pipeline.STAGES):
        stage(spark, docs, str(tmp_path)).write.parquet(str(tmp_path / f"stage{i}"))
        left = spark.read.parquet(str(tmp_path / f"stage{i}"))
        assert i == 4 or left.columns == docs.columns
        docs = left
        kept.append(sorted(r["doc_id"] for r in docs.collect()))
    first = [*range(16), 1]
    assert kept[0] == sorted(first)
    assert kept[1] == sorted(i for i in first if not 8 <= i < 14)
    assert kept[2] == [*range(8), 15]
    assert kept[3] == kept[4] == [*range(8)]
    empty = spark.createDataFrame([], COLUMNS)
    assert all(stage(spark, empty, str(tmp_path)).count() == 0 for _, stage in corpus_pipeline.STAGES)
