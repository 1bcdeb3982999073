"""Trend and monitoring jobs over the trusted metric rows."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from oeelens.jobs.rows import eligible, oee_metrics
from oeelens.operators import effects, kpis, level_changes, quality, trends
from oeelens.session import materialize
from oeelens.sources import tables


def tester_device_oee(spark: SparkSession, tables_dir: str) -> DataFrame:
    """KPIs per (tester, device) pair."""
    return trends.group_means(eligible(spark, tables_dir), ("tester_id", "device")).select(
        "tester_id", "device", "avg_oee", "avg_performance", "avg_yield", "total_units_tested", "samples"
    )


def performance_spread_by_device(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per device, the spread of its testers' mean performance and the worst tester."""
    return trends.performance_spread(eligible(spark, tables_dir))


def week_over_week_oee(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each tester's weekly mean OEE against the week before."""
    return trends.week_over_week(eligible(spark, tables_dir)).select(
        "tester_id", "week_start", "avg_oee", "prev_avg_oee", "change"
    )


def performance_drift_weeks(spark: SparkSession, tables_dir: str) -> DataFrame:
    """(tester, device) weeks whose mean performance fell 10 % below the prior four weeks."""
    return trends.performance_drift(eligible(spark, tables_dir))


def daily_tester_heartbeat(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Daily availability, OEE and units per tester."""
    return trends.daily_heartbeat(oee_metrics(spark, tables_dir)).select(
        "date", "tester_id", "avg_availability", "avg_oee", "units_tested", "units_out", "rows"
    )


def daily_gate_status(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The missing-value gate of the fact for each test date."""
    filled = quality.mean_impute(tables.fact(spark, tables_dir))
    return trends.daily_gate(filled).select(
        "date", "rows", "missing_rows", "bad_rows", "core_missing_pct", "status"
    )


def weekly_device_yield(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Weekly mean yield per device for weeks with at least 30 samples."""
    return trends.weekly_device_yield(eligible(spark, tables_dir), min_samples=30).select(
        "week_start", "device", "avg_yield", "samples", "units_tested"
    )


def persistent_low_testers(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Runs of three or more consecutive days with a tester's daily OEE below 70 %."""
    return trends.low_runs(eligible(spark, tables_dir), "tester_id").select(
        "tester_id", "start_date", "end_date", "days", "avg_oee"
    )


def persistent_low_devices(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Runs of three or more consecutive days with a device's daily OEE below 70 %."""
    return trends.low_runs(eligible(spark, tables_dir), "device").select(
        "device", "start_date", "end_date", "days", "avg_oee"
    )


def recurring_downtime(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Tester weeks with three or more days of daily availability below 85 %."""
    return trends.recurring_downtime(oee_metrics(spark, tables_dir))


def dominant_loss_driver(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per tester, the OEE factor with the lowest mean."""
    return trends.dominant_loss(eligible(spark, tables_dir)).select(
        "tester_id", "avg_availability", "avg_performance", "avg_yield", "driver"
    )


def sample_aware_tester_rank(spark: SparkSession, tables_dir: str, min_samples: int = 30) -> DataFrame:
    """Tester OEE rank among testers with at least ``min_samples`` samples."""
    testers = kpis.group_kpis(eligible(spark, tables_dir), "tester_id").where(F.col("oee_samples") >= min_samples)
    ranked = kpis.with_rank(materialize(testers.select("tester_id", "avg_oee", "oee_samples")))
    return ranked.select("tester_id", "avg_oee", "oee_samples", "oee_rank")


def rolling_oee_7day(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Trailing seven-day mean OEE per tester and date with data."""
    return trends.rolling_mean_oee(eligible(spark, tables_dir), "tester_id", 7)


def oee_trend_slope(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per tester, the least-squares slope of daily OEE in OEE per day."""
    return trends.oee_trend(eligible(spark, tables_dir)).select(
        "tester_id", "slope", "n_days", "first_date", "last_date"
    )


def downtime_anomaly_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each tester-day's downtime share scored against its trailing four weeks."""
    return trends.downtime_anomalies(oee_metrics(spark, tables_dir)).select(
        "tester_id",
        "date",
        "downtime_share",
        "downtime_min",
        "rows",
        "history_days",
        "history_mean",
        "history_std",
        "z_score",
        "is_anomaly",
    )


def weighted_tester_kpis(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per tester: volume-weighted yield and availability beside the unweighted mean OEE."""
    return trends.weighted_kpis(eligible(spark, tables_dir)).select(
        "tester_id",
        "units_tested",
        "units_out",
        "weighted_yield",
        "planned_min",
        "downtime_min",
        "weighted_availability",
        "mean_oee",
        "samples",
    )


def device_changeover_loss(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per tester: daily OEE on single-device days against days with a device change."""
    return trends.changeover_loss(eligible(spark, tables_dir)).select(
        "tester_id",
        "single_device_days",
        "changeover_days",
        "single_device_oee",
        "changeover_oee",
        "changeover_loss",
    )


def late_row_kpi_drift(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per month and tester: how far late-loaded rows move the month's mean OEE."""
    return trends.late_row_drift(eligible(spark, tables_dir)).select(
        "month", "tester_id", "rows", "late_rows", "avg_oee_all", "avg_oee_on_time", "drift"
    )


def oee_loss_waterfall(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per month and tester: where planned minutes go - downtime, speed, quality, output."""
    return trends.loss_waterfall(eligible(spark, tables_dir)).select(
        "month",
        "tester_id",
        "rows",
        "planned_min",
        "downtime_loss_min",
        "speed_loss_min",
        "quality_loss_min",
        "productive_min",
        "weighted_oee",
    )


def device_yield_control(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Control chart of weekly yield per device, each repeated fact row counted once."""
    # A row whose test time is filled with the mean doesn't repeat one that was loaded with it.
    fact = tables.fact(spark, tables_dir).withColumn("untimed", F.col("avg_test_time_sec").isNull())
    return trends.yield_control(quality.trusted_rows(quality.classify(fact)).distinct()).select(
        "device",
        "week_start",
        "units_tested",
        "units_out",
        "yield",
        "centre",
        "lower_limit",
        "upper_limit",
        "signal",
        "weeks_below",
    )


def tester_device_separation(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each tester's performance adjusted for its devices, and each device's for its testers."""
    found = effects.separated_effects(eligible(spark, tables_dir))
    return found.withColumnsRenamed({"adjusted": "adjusted_performance", "raw": "raw_performance"})


def performance_level_periods(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Periods in which each tester or device kept its level of performance."""
    return level_changes.level_periods(eligible(spark, tables_dir))
