"""Row-level jobs over the daily fact: fill, labels, ratios and the target join."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from oeelens.functions.columns import availability as availability_expr
from oeelens.functions.columns import performance as performance_expr
from oeelens.functions.columns import safe_divide as safe_divide_expr
from oeelens.functions.columns import unit_yield as unit_yield_expr
from oeelens.operators import metrics, quality
from oeelens.sources import tables


def mean_impute(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Fact rows with missing average test times filled by the whole-table mean."""
    return quality.mean_impute(tables.fact(spark, tables_dir), flag="imputed")


def missing_flag(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Fact rows flagged when any of the five measures is missing after the fill."""
    return quality.add_missing_flag(quality.mean_impute(tables.fact(spark, tables_dir)))


def quality_flag(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every fact row labelled OK, MISSING_DATA or BAD_DATA."""
    return quality.classify(tables.fact(spark, tables_dir))


def trusted_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Fact rows labelled OK, with the fill applied."""
    fact = tables.fact(spark, tables_dir)
    return quality.trusted_rows(quality.classify(fact)).select(*fact.columns)


def quarantine_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Fact rows that break a row rule, with the label and the first rule broken."""
    return quality.quarantine_rows(tables.fact(spark, tables_dir))


def drop_stale_target(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The fact without any target column of its own."""
    return metrics.drop_stale_target(tables.fact(spark, tables_dir))


def device_target_join(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Fact rows with the device's target test time (left join on exact device text)."""
    return metrics.device_target_join(tables.fact(spark, tables_dir), tables.devices(spark, tables_dir))


def safe_divide(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Output over tested units and downtime over planned time, null unless positive."""
    return tables.fact(spark, tables_dir).withColumns(
        {
            "out_ratio": safe_divide_expr("units_out", "units_tested"),
            "down_ratio": safe_divide_expr("unplanned_downtime_min", "planned_prod_min"),
        }
    )


def availability(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per fact row, share of planned time not lost to downtime (unclipped)."""
    return tables.fact(spark, tables_dir).withColumn("availability", availability_expr())


def performance(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per joined fact row, target over filled actual test time, capped at 1.2."""
    filled = quality.mean_impute(tables.fact(spark, tables_dir))
    joined = metrics.device_target_join(filled, tables.devices(spark, tables_dir))
    return joined.withColumn("performance", performance_expr())


def unit_yield(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per fact row, units out over units tested."""
    return tables.fact(spark, tables_dir).withColumn("yield", unit_yield_expr())


def oee_metrics(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Trusted rows with target, availability, performance, yield and OEE."""
    return metrics.oee_metrics(tables.fact(spark, tables_dir), tables.devices(spark, tables_dir))


def kpi_eligible_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Trusted metric rows whose OEE and yield are both known."""
    return metrics.kpi_eligible_rows(oee_metrics(spark, tables_dir))


def eligible(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Shorthand used by the KPI and trend jobs."""
    return kpi_eligible_rows(spark, tables_dir)
