"""Preparing documents for training a language model, stage by stage.

Each stage reads all documents that the one before it kept and returns them
with the columns of ``documents``; the last returns the mix. ``run`` applies
them in turn and writes each stage's result before the next one reads it, so a
lost executor costs at most one stage's work.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from postsift.llm import decontamination, language, mixing, neardup, toxicity
from postsift.session import scratch_path
from postsift.sources.tables import read_table

#: Ids to leave out are sent to all executors only below this many rows of 8 bytes.
SENT_ROWS = 1_000_000


def _where(docs: DataFrame, judge, keep: Column) -> DataFrame:
    """The rows of ``docs`` whose judged text meets ``keep``, with their own columns whatever these are called."""
    names = {c: f"own {i}" for i, c in enumerate(docs.columns)}
    return judge(docs.toDF(*names.values()), names["text"]).where(keep).select(*[F.col(f"`{new}`").alias(c) for c, new in names.items()])


def identify_language(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents in one of the languages that the labelled ones are in; texts without letters go.

    If no document names its language there is nothing to tell, and all stay.
    """
    model = language.fit_languages(docs)
    if not model.languages:
        return docs
    known = F.col("lang_pred") != language.UNDETERMINED
    return _where(docs, lambda d, text: language.predict_languages(d, model, text), known)


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that are more likely harmless than toxic."""
    model = toxicity.fit_toxicity(docs, read_table(spark, sf_dir, "labels"))
    return _where(docs, lambda d, text: toxicity.score_toxicity(d, model, text), F.col("score") < 0.5)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each group whose five-word shingles agree to 80 percent or more."""
    groups = neardup.near_duplicates(docs, size=5, percent=80).select("doc_id", "kept")
    path = scratch_path(spark, "near-duplicates")
    groups.write.parquet(path)
    groups = spark.read.parquet(path)
    gone = groups.where("not kept").select("doc_id")
    if gone.count() <= SENT_ROWS:
        gone = F.broadcast(gone)
    left = docs.join(gone, "doc_id", "left_anti").select(*[F.col(f"`{c}`") for c in docs.columns])
    repeated = groups.where("kept and doc_id is not null").groupBy("doc_id").count().where("count > 1")
    return left if repeated.isEmpty() else left.dropDuplicates(["doc_id", "text"])


def drop_benchmark_text(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents of which less than a twentieth stands in benchmark passages."""
    benchmark = read_table(spark, sf_dir, "benchmark")
    find = lambda d, text: decontamination.find_benchmark_text(d, benchmark, text=text)
    return _where(docs, find, ~decontamination.is_contaminated())


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """How many words of each remaining document the training mix takes."""
    return mixing.mix_documents(docs)


STAGES = [
    ("language identification", identify_language),
    ("toxicity", drop_toxic),
    ("near-duplicates", drop_near_duplicates),
    ("benchmark decontamination", drop_benchmark_text),
    ("source mix", mix_sources),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The training mix of the table ``documents`` in the folder ``sf_dir``."""
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        path = scratch_path(spark, f"corpus {name}".replace(" ", "-"))
        stage(spark, docs, sf_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
