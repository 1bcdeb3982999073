"""Hand-computed values at exact ties and thresholds, and days, months and loads at the edges."""

from __future__ import annotations

import datetime as dt
import os

from pyspark.sql import functions as F

from oeelens.functions.columns import exact_mean, exact_sum
from oeelens.operators import kpis, trends
from oeelens.plans import fact_writes
from oeelens.plans.outputs import read_finished_slices, write_table


def eligible(spark, rows):
    """Rows of (tester, date, OEE), made up for the test."""
    full = [(t, "D1", d, oee, oee, 10) for t, d, oee in rows]
    return spark.createDataFrame(full, "tester_id string, device string, date date, oee double, yield double, units_tested long")


def test_decimal_ties_round_to_even(spark):
    day = dt.date(2026, 1, 5)
    rows = eligible(spark, [("A", day, 0.00125), ("B", day, 0.84995), ("C", day, 0.7), ("C", day, 0.7)])
    table = {r.tester_id: r for r in kpis.with_band(kpis.with_percentages(kpis.group_kpis(rows, "tester_id"))).collect()}
    assert table["A"].avg_oee_pct == 0.12
    assert (table["B"].avg_oee_pct, table["B"].oee_band) == (85.0, "GREEN")
    assert table["C"].avg_oee == 0.7


def test_large_values_are_summed_uncut(spark):
    table = spark.createDataFrame([(1e7,), (2.5e9,), (0.5,)], "x double")
    total, mean = table.select((exact_sum("x").cast("double") / 1e12), exact_mean("x")).first()
    assert total == 1e7 + 2.5e9 + 0.5 and abs(mean - total / 3) < 1e-3


def test_outage_after_quiet_weeks_is_anomalous(spark):
    start = dt.date(2026, 1, 1)
    rows = [("A", start + dt.timedelta(days=i), 0.0 if i < 28 else 900.0, 1000.0) for i in range(29)]
    metrics = spark.createDataFrame(rows, "tester_id string, date date, unplanned_downtime_min double, planned_prod_min double")
    flagged = trends.downtime_anomalies(metrics).where("is_anomaly").collect()
    assert [r.date for r in flagged] == [start + dt.timedelta(days=28)]


def test_emptied_month_leaves_no_rows(spark, out_dir):
    rows = eligible(spark, [("A", dt.date(2026, 1, 5), 0.5), ("A", dt.date(2026, 2, 5), 0.6)])
    assert fact_writes.write_kpi_history(rows, out_dir).count() == 4
    later = fact_writes.write_kpi_history(rows.where("date > '2026-01-31'"), out_dir, months=["2026-01-01"])
    assert {r.month for r in later.collect()} == {dt.date(2026, 2, 1)}


def test_unfinished_slices_are_not_trusted(spark, out_dir):
    assert read_finished_slices(spark, out_dir) is None
    for chunk in (0, 1):
        write_table(spark.range(3), f"{out_dir}/chunk={chunk}")
    os.remove(f"{out_dir}/chunk=1/_SUCCESS")
    assert [r.chunk for r in read_finished_slices(spark, out_dir).select("chunk").distinct().collect()] == [0]


def test_one_level_reports_compute_one_level(spark):
    rows = eligible(spark, [("A", dt.date(2026, 1, 5), 0.5)])
    plan = kpis.band_counts(kpis.level_bands(rows, kpis.TESTER), kpis.TESTER)._jdf.queryExecution().toString()
    groupings = [line for line in plan.splitlines() if "Aggregate" in line]
    assert groupings and not any("device" in line for line in groupings)
    assert "Expand" not in plan and "rank(" not in plan
    both = kpis.kpi_summaries(rows).where(F.col("level") == kpis.TESTER).collect()
    assert both == kpis.level_summaries(rows, kpis.TESTER).select("level", "key", *kpis.KPI_COLUMNS).collect()
