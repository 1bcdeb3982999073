"""Jobs that hold the fact against its dimensions: orphans, unknown devices, platform and site."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from oeelens.jobs.rows import eligible
from oeelens.operators import dimensions, mistyped, quality
from oeelens.plans.outputs import write_table
from oeelens.session import new_work_dir
from oeelens.sources import tables


def orphan_tester_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Fact testers missing from the tester registry, with their rows and date range."""
    return dimensions.orphan_testers(tables.fact(spark, tables_dir), tables.testers(spark, tables_dir))


def unknown_device_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Fact devices with no target, with the trusted rows and units they lose."""
    labelled = quality.classify(tables.fact(spark, tables_dir))
    return dimensions.unknown_devices(labelled, tables.devices(spark, tables_dir))


def platform_site_oee(spark: SparkSession, tables_dir: str) -> DataFrame:
    """KPIs per tester platform and site; unregistered testers form the null group."""
    return dimensions.platform_site_kpis(eligible(spark, tables_dir), tables.testers(spark, tables_dir))


def site_daily_oee(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Daily OEE, units, downtime and active testers per site of the tester registry."""
    return dimensions.site_daily_kpis(eligible(spark, tables_dir), tables.testers(spark, tables_dir))


def tester_downtime_pareto(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per site and week, testers ranked by downtime minutes with their cumulative share."""
    trusted = quality.trusted_rows(quality.classify(tables.fact(spark, tables_dir)))
    return dimensions.downtime_pareto(trusted, tables.testers(spark, tables_dir))


def tester_silent_spans(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Runs of days without any data from a registered tester."""
    return dimensions.silent_spans(tables.fact(spark, tables_dir), tables.testers(spark, tables_dir))


def mistyped_id_matches(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Unregistered testers and devices with the id they most likely mean.

    Also writes the fact with the certain corrections, those of white space and letter case, to
    ``<out_dir>/corrected_fact``; the ids as loaded stay in ``original_`` columns.
    """
    root = out_dir or new_work_dir(spark, "mistyped")
    fact = corrected = tables.fact(spark, tables_dir)
    levels = (
        ("tester", "tester_id", tables.testers(spark, tables_dir)),
        ("device", "device", tables.devices(spark, tables_dir)),
    )
    written = []
    for level, column, dimension in levels:
        matches = write_table(mistyped.mistyped_ids(fact, dimension, column, column), f"{root}/{level}_matches")
        corrected = mistyped.with_corrected_ids(corrected, matches, column)
        written.append(matches.select(F.lit(level).alias("level"), "*"))
    write_table(corrected, f"{root}/corrected_fact")
    return written[0].union(written[1])
