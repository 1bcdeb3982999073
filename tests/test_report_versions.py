"""Versions of monthly KPIs: reports made month by month, or all at once, show the same."""

from __future__ import annotations

import os
from datetime import date, datetime

from pyspark.sql import functions as F

from oeelens.plans.report_versions import write_report_versions

FACT = (
    "date date, tester_id string, device string, avg_test_time_sec double, units_tested long, units_out long, "
    "planned_prod_min double, unplanned_downtime_min double, loaded_at timestamp_ntz"
)
JAN, FEB, MAR, APR = (date(2026, month, 1) for month in range(1, 5))


def row(tester, out, loaded, test_time=2.0, day=date(2026, 1, 9)):
    return (day, tester, "D1", test_time, 100, out, 1000.0, 0.0, loaded)


def tables(spark):
    """T1 is restated in March, T2 loses its only row to a bad restatement in February and regains it in April."""
    rows = [
        row("T1", 80, datetime(2026, 1, 31, 23, 59)),
        row("T1", 80, datetime(2026, 1, 31, 23, 59)),  # a repeat changes nothing
        row("T1", 60, datetime(2026, 3, 1)),
        row("T2", 90, datetime(2026, 1, 10)),
        row("T2", -1, datetime(2026, 2, 10)),
        row("T2", 90, datetime(2026, 4, 10)),
        # Without a test time: takes the mean, 2.0 until April brings one of 6.0.
        row("T3", 100, datetime(2026, 1, 11), None),
        row("T4", 100, datetime(2026, 4, 11), 6.0, date(2026, 4, 1)),
    ]
    return spark.createDataFrame(rows, FACT), spark.createDataFrame([("D1", 2.0)], "device string, test_time_sec_target double")


def of_testers(versions):
    rows = versions.where((F.col("level") == "tester") & (F.col("month") == F.lit(JAN))).orderBy("key", "first_report").collect()
    return [(r["key"], r["first_report"], r["last_report"], r["avg_oee_pct"], r["current"]) for r in rows]


def test_versions_begin_end_and_return(spark, out_dir):
    found = of_testers(write_report_versions(*tables(spark), out_dir))
    # In April the mean test time is (2 + 2 + 6) / 3.
    assert found == [
        ("T1", JAN, FEB, 80.0, False),
        ("T1", MAR, APR, 60.0, True),
        ("T2", JAN, JAN, 90.0, False),
        ("T2", APR, APR, 90.0, True),
        ("T3", JAN, MAR, 100.0, False),
        ("T3", APR, APR, 60.0, True),
    ]


def test_reports_made_one_by_one_equal_those_made_at_once(spark, out_dir):
    fact, devices = tables(spark)
    whole = write_report_versions(fact, devices, f"{out_dir}/whole")
    for after in (FEB, MAR, date(2026, 5, 1)):
        versions = write_report_versions(fact.where(F.col("loaded_at") < F.lit(after)), devices, f"{out_dir}/parts")
    files = {f: os.stat(f"{out_dir}/parts/{f}").st_mtime_ns for f in os.listdir(f"{out_dir}/parts")}
    assert sorted(files) == [f"report={month}" for month in (JAN, FEB, MAR, APR)]
    again = write_report_versions(fact, devices, f"{out_dir}/parts")
    assert files == {f: os.stat(f"{out_dir}/parts/{f}").st_mtime_ns for f in os.listdir(f"{out_dir}/parts")}
    for other in (versions, again):
        assert other.exceptAll(whole).isEmpty() and whole.exceptAll(other).isEmpty()


def test_no_rows(spark, out_dir):
    fact, devices = tables(spark)
    assert write_report_versions(fact.limit(0), devices, out_dir).count() == 0
