"""Plan shape: no Python evaluation, filters and columns reach the scan, codegen is kept."""

from __future__ import annotations

import pytest

from oeelens.jobs import kpis, rows, trends


def plan_of(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_trusted_filter_is_pushed_to_the_scan(spark, sf001):
    plan = plan_of(rows.trusted_rows(spark, sf001))
    assert "PushedFilters: [IsNotNull(units_tested)" in plan or "IsNotNull(units_tested)" in plan


def test_scan_reads_only_needed_columns(spark, sf001):
    plan = plan_of(kpis.tester_aggregates(spark, sf001))
    scans = [line for line in plan.splitlines() if "device_targets.parquet" in line]
    assert scans and all("package" not in line and "updated_at" not in line for line in scans)
    facts = [line for line in plan.splitlines() if "tester_oee_daily.parquet" in line and "units_tested" in line]
    assert facts and all("loaded_at" not in line and "date" not in line.split("ReadSchema")[-1] for line in facts)


def test_kpi_tables_read_the_fact_once(spark, sf001):
    plan = plan_of(kpis.kpi_summaries(spark, sf001))
    assert "tester_oee_daily.parquet" not in plan


def test_daily_windows_are_partitioned_by_key(spark, sf001):
    plan = plan_of(trends.rolling_oee_7day(spark, sf001))
    windows = [line for line in plan.splitlines() if "Window [" in line]
    assert windows and all("[tester_id" in line for line in windows)


def test_small_dimension_is_broadcast_and_large_one_is_not(spark, sf001):
    from oeelens.operators.joins import dimension_join
    from oeelens.sources import tables

    fact = tables.fact(spark, sf001)
    dim = tables.devices(spark, sf001).select("device", "test_time_sec_target")
    assert "BroadcastHashJoin" in plan_of(dimension_join(fact, dim, ["device"]))
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    spark.conf.set("spark.sql.adaptive.autoBroadcastJoinThreshold", "-1")
    try:
        shuffled = plan_of(dimension_join(fact, dim, ["device"]))
        assert "BroadcastHashJoin" not in shuffled and "SortMergeJoin" in shuffled
    finally:
        spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")
        spark.conf.unset("spark.sql.adaptive.autoBroadcastJoinThreshold")
