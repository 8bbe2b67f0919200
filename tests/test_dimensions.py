"""User dimension merges on a small made-up users log."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from postsift.operators import dimensions
from postsift.plans.stored import latest_profiles
from tests.helpers import normalized

T = [dt.datetime(2026, 9, 1) + dt.timedelta(hours=3 * k) for k in range(6)]
LOG = [
    ("1", "Ann", "ann", T[0]), ("1", "Ann", "ann", T[1]), ("1", "Ann B", "ann", T[2]),
    ("1", "Ann", "ann", T[3]), ("1", None, "ann_x", T[4]),
    ("2", "Bo", "bo", T[1]), ("2", "Bo", "Bo", T[3]), ("2", "Bo", "bo", T[3]),
    ("3", "Cy", "cy", T[5]),
]
SCHEMA = "id string, name string, username string, exec_timestamp timestamp"


def test_merging_runs_one_by_one_equals_batch_history(spark):
    log = spark.createDataFrame(LOG, SCHEMA)
    values = dimensions.per_run_values(log)
    batch = dimensions.history_from_values(values)
    history = spark.createDataFrame([], batch.schema)
    for t in T:
        history = dimensions.merge_history(history, values.where(F.col("exec_timestamp") == t))
        history = spark.createDataFrame(history.collect(), batch.schema)
    assert normalized(history.collect()) == normalized(batch.collect())
    ann = sorted((r.name, r.valid_from, r.valid_to) for r in batch.where("id = '1'").collect())
    # A value that returns after a different one starts a new version.
    assert [a[0] for a in sorted(ann, key=lambda a: a[1])] == ["Ann", "Ann B", "Ann"]


def test_upsert_latest_in_two_steps_equals_one(spark):
    log = spark.createDataFrame(LOG, SCHEMA)
    early = log.where(F.col("exec_timestamp") <= T[2])
    late = log.where(F.col("exec_timestamp") > T[2])
    empty = spark.createDataFrame([], latest_profiles(log).schema)
    step = dimensions.upsert_latest(empty, latest_profiles(early))
    step = dimensions.upsert_latest(step, latest_profiles(late))
    once = latest_profiles(log)
    assert normalized(step.collect()) == normalized(once.collect())
