"""Jobs that write tables: quarantine, merged fact, KPI history and the full run."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from oeelens.jobs.validation import contracts_by_dataset, frames_by_dataset
from oeelens.operators import metrics, quality
from oeelens.plans import fact_loads, fact_writes, full_run, report_versions
from oeelens.session import new_work_dir
from oeelens.sources import tables


def quarantine_rows(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Fact rows that break a row rule, written as a quarantine table."""
    path = f"{out_dir or new_work_dir(spark, 'quarantine')}/quarantine"
    return fact_writes.write_quarantine(tables.fact(spark, tables_dir), path)


def fact_restatement_merge(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """The fact merged to its latest version per (date, tester, device), written."""
    path = f"{out_dir or new_work_dir(spark, 'merge')}/fact"
    return fact_writes.write_merged_fact(tables.fact(spark, tables_dir), path)


def kpi_history_write(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Monthly tester and device KPI snapshots, written one slice per month."""
    fact = tables.fact(spark, tables_dir)
    contract = contracts_by_dataset(spark, tables_dir)["oee"]
    labelled = quality.classify(metrics.drop_stale_target(fact), contract.mean_filled(fact.columns))
    ok = quality.trusted_rows(labelled).select(*[c for c in fact.columns if c != metrics.TARGET])
    eligible = metrics.kpi_eligible_rows(
        metrics.with_oee_factors(metrics.device_target_join(ok, tables.devices(spark, tables_dir)))
    )
    path = f"{out_dir or new_work_dir(spark, 'kpi_history')}/kpi_history"
    return fact_writes.write_kpi_history(eligible, path)


def oee_full_run(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Validate all datasets, then release the KPI tables (empty when any dataset fails)."""
    result = full_run.full_run(
        spark,
        frames_by_dataset(spark, tables_dir),
        contracts_by_dataset(spark, tables_dir),
        tables.RUN_ORDER,
        out_dir or new_work_dir(spark, "full_run"),
    )
    return result.kpis


def fact_incremental_upsert(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Load the fact month by month of its load time; returns what each load changed per test date."""
    root = out_dir or new_work_dir(spark, "fact_loads")
    return fact_loads.load_by_month(tables.fact(spark, tables_dir), root)


def kpi_report_versions(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Every version of the monthly KPIs, as the reports of later months revised them."""
    path = f"{out_dir or new_work_dir(spark, 'report_versions')}/reports"
    return report_versions.write_report_versions(tables.fact(spark, tables_dir), tables.devices(spark, tables_dir), path)
