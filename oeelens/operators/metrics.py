"""Device targets onto fact rows, and the OEE factors of each trusted row."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from oeelens.functions.columns import PERFORMANCE_CAP, availability, performance, unit_yield
from oeelens.operators.joins import dimension_join
from oeelens.operators.quality import classify, trusted_rows

TARGET = "test_time_sec_target"
METRIC_COLUMNS = ("availability", "performance", "yield", "oee")


def drop_stale_target(fact: DataFrame) -> DataFrame:
    """Remove a target column carried by the fact so the device dimension's target wins."""
    return fact.drop(TARGET) if TARGET in fact.columns else fact


def device_target_join(fact: DataFrame, devices: DataFrame) -> DataFrame:
    """Left equi-join on exact device text that brings in only the target test time.

    A device listed twice in the dimension pairs each fact row with both rows, as an
    equi-join does. The dimension side is pruned to two columns and broadcast when its
    estimated size is small, so the fact is never shuffled; a large dimension is joined
    by a sort-merge join whose skewed partitions adaptive execution splits.
    """
    dim = devices.select("device", TARGET)
    return dimension_join(drop_stale_target(fact), dim, ["device"]).select(
        *[c for c in fact.columns if c != TARGET], TARGET
    )


def with_oee_factors(df: DataFrame, cap: float = PERFORMANCE_CAP) -> DataFrame:
    """Add availability, performance, yield and their product oee."""
    return df.withColumns(
        {
            "availability": availability(),
            "performance": performance(cap=cap),
            "yield": unit_yield(),
        }
    ).withColumn("oee", F.col("availability") * F.col("performance") * F.col("yield"))


def oee_metrics(fact: DataFrame, devices: DataFrame, cap: float = PERFORMANCE_CAP) -> DataFrame:
    """Trusted fact rows with their device target and OEE factors (repeats kept)."""
    labelled = classify(drop_stale_target(fact))
    ok = trusted_rows(labelled).select(*[c for c in fact.columns if c != TARGET])
    return with_oee_factors(device_target_join(ok, devices), cap)


def kpi_eligible_rows(metrics: DataFrame) -> DataFrame:
    """Metric rows whose oee and yield are both known; unknown devices drop out here."""
    return metrics.where(F.col("oee").isNotNull() & F.col("yield").isNotNull())
