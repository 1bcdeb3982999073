"""Jobs over row versions and approximate profiles of the fact and the device dimension."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from oeelens.operators import history, quality, sketches
from oeelens.sources import tables


def duplicate_fact_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Fact rows occurring more than once with every value equal, with their copies."""
    return history.duplicate_rows(tables.fact(spark, tables_dir))


def late_arrivals(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per test date, rows loaded more than two full days after the day ended."""
    return history.late_arrivals(tables.fact(spark, tables_dir))


def restatement_changes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Fact keys restated by later loads, with the change from first to last version."""
    return history.restatement_changes(tables.fact(spark, tables_dir))


def current_device_targets(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The current version of each device's target row."""
    return history.current_targets(tables.devices(spark, tables_dir))


def approx_distinct_devices_per_tester(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Estimated distinct devices per tester over the whole fact."""
    return sketches.approx_distinct_per_key(
        tables.fact(spark, tables_dir), "tester_id", "device", "devices"
    )


def approx_test_time_quantiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Approximate median and 95th percentile of filled test time per device, trusted rows."""
    ok = quality.trusted_rows(quality.classify(tables.fact(spark, tables_dir)))
    return sketches.approx_quantiles(ok, "device", "avg_test_time_sec")


def heavy_hitter_devices(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Devices holding at least one percent of all fact rows."""
    return sketches.heavy_hitters(tables.fact(spark, tables_dir), "device", 0.01).select(
        "device", F.col("share").cast("double").alias("share")
    )
