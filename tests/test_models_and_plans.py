"""Model quality bars on the sf0.01 tables, and physical-plan properties of key jobs."""

from __future__ import annotations

import math
import os

from pyspark.sql import functions as F

from postsift.functions.times import instant
from postsift.operators import flatten
from postsift.plans import models, reports, search
from postsift.sources import archive as archive_src
from postsift.sources import tables


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_language_classifier_accuracy(spark, sf001):
    scored = models.language_classifier(spark, sf001)
    acc = scored.agg(F.avg((F.col("lang") == F.col("predicted")).cast("double"))).first()[0]
    assert acc >= 0.9
    assert {r.predicted for r in scored.select("predicted").distinct().collect()} <= {
        "en", "fr", "es", "de", "ja", "pt"
    }


def test_engagement_predictor_beats_the_mean(spark, sf001):
    scored = models.engagement_predictor(spark, sf001)
    posts = tables.posts(spark, sf001).where(F.col("public_metrics.impression_count").isNotNull())
    train_mean = posts.where(F.pmod("id", F.lit(10)) != 0).agg(
        F.avg(F.log1p("public_metrics.impression_count"))
    ).first()[0]
    r = scored.agg(
        F.sqrt(F.avg((F.col("predicted") - F.col("actual")) ** 2)).alias("model"),
        F.sqrt(F.avg((F.lit(train_mean) - F.col("actual")) ** 2)).alias("mean"),
    ).first()
    assert r.model <= 0.9 * r.mean


def test_matching_stays_in_generated_code_without_python(spark, sf001):
    plan = _plan(search.match_all_saved_searches(spark, sf001))
    assert "BroadcastHashJoin" in plan
    assert "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan
    assert "BroadcastNestedLoopJoin" not in plan and "CartesianProduct" not in plan


def test_flattening_needs_no_shuffle(spark, sf001):
    envelopes = archive_src.good_envelopes(
        archive_src.parse(tables.response_archive(spark, sf001))
    )
    plan = _plan(flatten.flatten_tweets(envelopes, instant("2026-12-01T00:00:00Z")))
    assert "Exchange" not in plan


def test_reports_have_no_cross_joins(spark, sf001):
    for job in [reports.query_overlap, reports.share_of_voice_daily, reports.top_authors_per_query]:
        plan = _plan(job(spark, sf001))
        assert "BroadcastNestedLoopJoin" not in plan and "CartesianProduct" not in plan, job.__name__


def test_data_root_layout(data_root):
    assert os.path.isdir(os.path.join(data_root, "sf0.01"))


def test_automation_signals_flag_a_scripted_account(spark):
    import datetime as dt
    import random

    from postsift.session import scratch_path

    # Made-up accounts: 40 people posting at irregular times, one script posting
    # the same text every ten minutes.
    rnd = random.Random(1)
    base = dt.datetime(2026, 9, 1)
    rows = []
    pid = 0
    for author in range(1, 41):
        t = base
        for _ in range(30):
            t += dt.timedelta(minutes=rnd.expovariate(1 / 600))
            pid += 1
            rows.append((pid, author, t, f"note {rnd.random()}", rnd.random() < 0.2))
    for k in range(400):
        pid += 1
        rows.append((pid, 99, base + dt.timedelta(minutes=10 * k), "buy now", False))
    folder = scratch_path(spark, "test-tables")
    spark.createDataFrame(
        rows, "id bigint, author_id bigint, created_at timestamp, text string, is_retweet boolean"
    ).write.parquet(f"{folder}/post_corpus.parquet")
    spark.createDataFrame([(99, "deals")], "author_id bigint, username string").write.parquet(
        f"{folder}/author_profiles.parquet"
    )
    flagged = {r.author_id for r in models.bot_account_detection(spark, folder).where("is_bot").collect()}
    assert flagged == {99}


def test_a_prolific_author_is_dealt_over_training_partitions(spark, tmp_path, monkeypatch):
    sizes = []

    class Recorded(models.Pipeline):
        def fit(self, posts):
            sizes.extend(r["count"] for r in posts.groupBy(F.spark_partition_id()).count().collect())
            return super().fit(posts)

    monkeypatch.setattr(models, "Pipeline", Recorded)
    monkeypatch.setattr(models, "TRAINING_POSTS", 50)
    posts = spark.range(400).selectExpr(
        "id", "7L AS author_id", "timestamp'2026-11-01 00:00:00' + make_interval(0, 0, 0, 0, id) AS created_at",
        "concat('made-up post ', id) AS text", "'en' AS lang", "false AS is_retweet",
        "named_struct('impression_count', id) AS public_metrics",
    )
    posts.coalesce(1).write.parquet(str(tmp_path / "post_corpus.parquet"))
    assert models.engagement_predictor(spark, str(tmp_path)).count() == 40
    assert sum(sizes) == 360 and max(sizes) < 100
