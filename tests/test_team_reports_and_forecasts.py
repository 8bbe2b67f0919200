"""Team reports, run schedules and forecasts on rows made up for the tests, and forecasts on the given posts."""

from __future__ import annotations

import datetime as dt

import pytest

from postsift.plans import forecast, teams

MONDAY = dt.datetime(2026, 3, 2, tzinfo=dt.timezone.utc)


def _after(**delta) -> dt.datetime:
    return MONDAY + dt.timedelta(**delta)


def test_weeks_start_on_monday_and_repeats_count_once(spark, tmp_path):
    rows = [
        ("ops", 1, 7, _after(microseconds=-1), 5),  # the week before
        ("ops", 2, 7, _after(), None),
        ("ops", 2, 7, _after(), None),  # found by a second search
        ("ops", 3, 8, _after(days=6, hours=23), None),
        ("ops", 4, 8, _after(days=14), -1),  # an empty week lies before
        ("Ops", 2, 7, _after(), None),
        ("a/b =c", 2, 7, _after(), 4),
    ]
    found = spark.createDataFrame(rows, "list_name string, id bigint, author_id bigint, created_at timestamp, impressions bigint")
    reports = teams.weekly_reports(found)
    week = lambda n: MONDAY.date() + dt.timedelta(weeks=n)
    expected = {
        ("ops", week(-1), 1, 1, 5, 1, 1), ("ops", week(0), 2, 2, 0, 1, 3), ("ops", week(2), 1, 1, -1, 1, 4),
        ("Ops", week(0), 1, 1, 0, 1, 2), ("a/b =c", week(0), 1, 1, 4, 1, 2),
    }
    assert {tuple(r) for r in reports.collect()} == expected
    folder = str(tmp_path / "reports")
    teams.deliver(reports, folder)
    teams.deliver(reports.where("list_name = 'ops'"), folder)  # the other teams' reports stay
    assert len(list((tmp_path / "reports").glob("team=*"))) == 3
    assert {tuple(r) for r in spark.read.parquet(folder).select(reports.columns).collect()} == expected
    assert {r["list_name"] for r in spark.read.parquet(f"{folder}/team=ops").collect()} == {"ops"}


@pytest.mark.parametrize(
    ("minutes", "expected"),
    [
        ([0] * 100, (1440, 100, 0)),
        ([0] * 101, (None, 101, 1)),
        ([0] * 100 + [1439], (720, 100, 0)),
        ([0] * 100 + [179], (60, 100, 1)),
        ([719] * 60 + [720] * 60, (720, 60, 0)),
        ([4] * 100 + [5] * 100, (5, 100, 100)),
    ],
)
def test_a_run_may_find_exactly_its_cap(spark, minutes, expected):
    rows = [("q", _after(minutes=m)) for m in minutes]
    found = teams.run_schedule(spark.createDataFrame(rows, "query string, indexed_at timestamp"))
    assert [tuple(r) for r in found.collect()] == [("q", *expected)]


def test_forecast_follows_hours_and_weekdays_but_not_incidents(spark):
    days = 56
    # 100 posts an hour by day and 20 by night, half of that every seventh day; one hour brings 50,000.
    level = lambda day, hour: (100 if 8 <= hour < 20 else 20) // (2 if day % 7 == 0 else 1)
    rows = [("@a", d, h, level(d, h)) for d in range(1, days + 1) for h in range(24)]
    rows[100] = (*rows[100][:3], 50_000)
    rows += [("@rare", 3, 5, 2)]
    got = forecast.forecast_week(spark.createDataFrame(rows, "mention string, day int, hour_of_day int, posts bigint"), days)
    found = {(r["mention"], r["slot"]): r["predicted"] for r in got.collect()}
    assert len(found) == 2 * 168
    for slot in range(168):
        assert found["@a", slot] == pytest.approx(level(slot // 24, slot % 24), rel=0.1)
        assert found["@rare", slot] == pytest.approx(2 / (24 * days), rel=0.15)


def _error(rows, guess) -> float:
    return (sum((guess(r) - r["actual"]) ** 2 for r in rows) / len(rows)) ** 0.5


def test_forecast_beats_last_week_and_matches_the_mean(spark, sf001):
    from postsift.plans.reports import hourly_mentions
    from postsift.sources import tables

    rows = forecast.mention_volume_forecast(spark, sf001).collect()
    counts = {(r["mention"], r["hour"]): r["posts"] for r in hourly_mentions(tables.posts(spark, sf001)).collect()}
    assert len(rows) == 168 * len({r["mention"] for r in rows}) and all(r["predicted"] >= 0 for r in rows)
    assert all(r["actual"] == counts.get((r["mention"], r["hour"]), 0) for r in rows)
    start = min(r["hour"] for r in rows)
    hours = (start - min(h for _, h in counts)).total_seconds() // 3600
    mean = {m: sum(n for (x, h), n in counts.items() if x == m and h < start) / hours for m in {r["mention"] for r in rows}}
    mine = _error(rows, lambda r: r["predicted"])
    assert mine <= 0.8 * _error(rows, lambda r: counts.get((r["mention"], r["hour"] - dt.timedelta(days=7)), 0))
    assert mine <= 1.05 * _error(rows, lambda r: mean[r["mention"]])


def test_forecast_without_posts_or_history(spark, tmp_path):
    schema = "id bigint, created_at timestamp, indexed_at timestamp, text string"
    for name, rows in {"none": [], "new": [(1, _after(), _after(days=-9), "@a"), (2, _after(), _after(), "@b")]}.items():
        spark.createDataFrame(rows, schema).write.parquet(str(tmp_path / name / "post_corpus.parquet"))
        found = forecast.mention_volume_forecast(spark, str(tmp_path / name)).collect()
        assert {(r["mention"], r["predicted"]) for r in found} == ({("@a", 0.0)} if rows else set())
        assert sum(r["actual"] for r in found) == (1 if rows else 0)
