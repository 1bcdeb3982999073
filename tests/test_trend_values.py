"""Hand-computed values of the weekly, rolling and trend views, on rows made up for the tests."""

from __future__ import annotations

import datetime as dt

import pytest

from oeelens.operators import trends

MONDAY = dt.date(2026, 1, 5)


def day(n: int) -> dt.date:
    return MONDAY + dt.timedelta(days=n)


def series(spark, column: str, values: dict[int, float]):
    """One tester's and device's value per day, counted from a Monday."""
    rows = [("A", "D1", day(n), value) for n, value in values.items()]
    return spark.createDataFrame(rows, f"tester_id string, device string, date date, {column} double")


def test_week_over_week_needs_the_week_before(spark):
    rows = series(spark, "oee", {0: 0.5, 6: 0.7, 7: 0.75, 21: 0.9})
    found = {r.week_start: (r.avg_oee, r.prev_avg_oee, r.change) for r in trends.week_over_week(rows).collect()}
    assert found[day(0)] == (0.6, None, None)
    assert found[day(7)] == (0.75, 0.6, pytest.approx(0.15))
    assert found[day(21)] == (0.9, None, None)  # a week without rows lies between


def test_rolling_mean_weighs_rows_of_seven_days(spark):
    rows = series(spark, "oee", {0: 0.2, 6: 0.4, 7: 0.9}).union(series(spark, "oee", {6: 0.6}))
    found = {r.date: (r.avg_oee_7d, r.rows_7d) for r in trends.rolling_mean_oee(rows).collect()}
    assert found == {day(0): (0.2, 1), day(6): (0.4, 3), day(7): (pytest.approx(1.9 / 3), 3)}


def test_drift_is_strictly_below_nine_tenths(spark):
    rows = series(spark, "performance", {0: 1.0, 7: 1.0, 14: 0.9, 21: 0.8})
    (drift,) = trends.performance_drift(rows).collect()
    baseline = (1.0 + 1.0 + 0.9) / 3
    assert (drift.week_start, drift.avg_perf) == (day(21), 0.8)
    assert drift.baseline == pytest.approx(baseline) and drift["drop"] == pytest.approx(1 - 0.8 / baseline)


def test_drift_needs_two_earlier_weeks(spark):
    assert trends.performance_drift(series(spark, "performance", {0: 1.0, 7: 0.1})).count() == 0


def test_recurring_downtime_counts_days_below_the_threshold(spark):
    rows = series(spark, "availability", {0: 0.5, 1: 0.84, 2: 0.85, 6: 0.8, 7: 0.1, 8: 0.1})
    (week,) = trends.recurring_downtime(rows).collect()
    assert (week.week_start, week.low_days, week.min_availability) == (day(0), 3, 0.5)


def test_low_run_ends_at_the_threshold(spark):
    rows = series(spark, "oee", {0: 0.6, 1: 0.5, 2: 0.4, 3: 0.7, 4: 0.6, 5: 0.6})
    (run,) = trends.low_runs(rows, "tester_id").collect()
    assert (run.start_date, run.end_date, run.days, run.avg_oee) == (day(0), day(2), 3, 0.5)


def test_slope_is_per_day(spark):
    rows = series(spark, "oee", {0: 0.5, 10: 0.6, 20: 0.7})
    (fit,) = trends.oee_trend(rows).collect()
    assert fit.slope == pytest.approx(0.01) and (fit.n_days, fit.first_date, fit.last_date) == (3, day(0), day(20))
