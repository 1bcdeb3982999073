"""KPI jobs: per-tester and per-device tables, ranks, reports and row accounting."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from oeelens.functions.columns import BAD_DATA, MISSING_DATA, OK
from oeelens.jobs.rows import eligible
from oeelens.operators import history, kpis, metrics, quality
from oeelens.session import materialize
from oeelens.sources import tables


def tester_aggregates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per tester: mean OEE, mean yield, units tested and sample count."""
    return kpis.group_kpis(eligible(spark, tables_dir), "tester_id")


def device_aggregates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per device: mean OEE, mean yield, units tested and sample count."""
    return kpis.group_kpis(eligible(spark, tables_dir), "device")


def kpi_percentages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Tester means with their half-to-even rounded percentages."""
    return kpis.with_percentages(tester_aggregates(spark, tables_dir)).select(
        "tester_id", "avg_oee", "avg_yield", "avg_oee_pct", "avg_yield_pct"
    )


def oee_band(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Traffic-light band of each tester from its rounded OEE percentage."""
    return kpis.with_band(kpi_percentages(spark, tables_dir)).select(
        "tester_id", "avg_oee_pct", "oee_band"
    )


def tester_oee_rank(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Testers ranked by unrounded mean OEE, best first, ties sharing a rank."""
    return kpis.with_rank(materialize(tester_aggregates(spark, tables_dir))).select(
        "tester_id", "avg_oee", "oee_rank"
    )


def device_oee_rank(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Devices ranked by unrounded mean OEE, best first, ties sharing a rank."""
    return kpis.with_rank(materialize(device_aggregates(spark, tables_dir))).select(
        "device", "avg_oee", "oee_rank"
    )


def kpi_summaries(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Both full KPI tables, stacked by level."""
    return kpis.kpi_summaries(eligible(spark, tables_dir))


def kpi_best_first(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Both KPI tables with their display position, best first."""
    return kpis.best_first(kpi_summaries(spark, tables_dir))


def bottom_testers(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The five testers with the worst mean OEE."""
    return kpis.bottom_of_level(kpis.level_summaries(eligible(spark, tables_dir), kpis.TESTER), kpis.TESTER, 5)


def bottom_devices(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The five devices with the worst mean OEE."""
    return kpis.bottom_of_level(kpis.level_summaries(eligible(spark, tables_dir), kpis.DEVICE), kpis.DEVICE, 5)


def top_performers(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The five best testers and the five best devices."""
    return kpis.top_performers(kpi_summaries(spark, tables_dir), 5)


def tester_band_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Testers per OEE band, most frequent first."""
    return kpis.band_counts(kpis.level_bands(eligible(spark, tables_dir), kpis.TESTER), kpis.TESTER)


def device_band_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Devices per OEE band, most frequent first."""
    return kpis.band_counts(kpis.level_bands(eligible(spark, tables_dir), kpis.DEVICE), kpis.DEVICE)


def kpi_report_columns(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Report projection of the tester KPI table."""
    return kpis.report_columns(kpis.level_summaries(eligible(spark, tables_dir), kpis.TESTER), kpis.TESTER)


def kpi_totals_balance(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Whether both KPI levels account for the same samples and units as the eligible rows."""
    return kpis.totals_balance(kpi_summaries(spark, tables_dir), eligible(spark, tables_dir))


def kpi_row_accounting(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Row counts along the KPI path, one row."""
    fact = tables.fact(spark, tables_dir)
    labelled = quality.classify(metrics.drop_stale_target(fact))
    joined = metrics.with_oee_factors(
        metrics.device_target_join(labelled, tables.devices(spark, tables_dir))
    )
    flag = F.col("quality_flag")
    is_ok = flag == OK
    counts = joined.agg(
        F.count(F.lit(1)).cast("long").alias("joined_rows"),
        F.count_if(is_ok).cast("long").alias("ok_rows"),
        F.count_if(flag == MISSING_DATA).cast("long").alias("missing_rows"),
        F.count_if(flag == BAD_DATA).cast("long").alias("bad_rows"),
        F.count_if(is_ok & F.col("oee").isNotNull() & F.col("yield").isNotNull())
        .cast("long")
        .alias("eligible_rows"),
        F.count_if(is_ok & F.col(metrics.TARGET).isNull()).cast("long").alias("no_target_rows"),
    )
    fact_rows = fact.select(F.count(F.lit(1))).scalar()
    return counts.select(
        fact_rows.cast("long").alias("fact_rows"),
        "joined_rows",
        "ok_rows",
        "missing_rows",
        "bad_rows",
        "eligible_rows",
        "no_target_rows",
    )


def point_in_time_kpis(spark: SparkSession, tables_dir: str) -> DataFrame:
    """KPIs by the target in force on each test day, repeated rows counted once, beside the reported mean OEE."""
    fact, devices = tables.fact(spark, tables_dir), tables.devices(spark, tables_dir)
    ok = quality.trusted_rows(quality.classify(metrics.drop_stale_target(fact).distinct())).select(*fact.columns)
    measured = metrics.with_oee_factors(history.target_in_force(ok, devices))
    reported = kpi_summaries(spark, tables_dir).select("level", "key", F.col("avg_oee").alias("reported_avg_oee"))
    return kpis.kpi_summaries(metrics.kpi_eligible_rows(measured)).join(reported, ["level", "key"], "left")
