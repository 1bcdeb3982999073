"""The fact against its dimensions: orphan testers, unknown devices, platform and site KPIs.

The fact is always reduced to one row per tester or device **before** it meets a
dimension. Joins then pair two key-sized tables, so a tester or device holding a third of
all fact rows costs one partial row per task instead of a skewed join partition.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from oeelens.functions.columns import FIXED_POINT_SCALE, OK, exact_sum, mean_from_exact_sum, week_start
from oeelens.operators.joins import dimension_join


def orphan_testers(fact: DataFrame, registry: DataFrame) -> DataFrame:
    """Fact testers with no registry row of exactly equal text, with rows and date range."""
    per_tester = fact.groupBy("tester_id").agg(
        F.count(F.lit(1)).cast("long").alias("rows"),
        F.min("date").alias("first_date"),
        F.max("date").alias("last_date"),
    )
    known = registry.select("tester_id").where(F.col("tester_id").isNotNull())
    return per_tester.join(known, on="tester_id", how="left_anti")


def unknown_devices(classified: DataFrame, devices: DataFrame) -> DataFrame:
    """Fact devices with no target row of exactly equal text, and the OK rows they lose."""
    is_ok = F.col("quality_flag") == OK
    per_device = classified.groupBy("device").agg(
        F.count(F.lit(1)).cast("long").alias("rows"),
        F.count_if(is_ok).cast("long").alias("ok_rows"),
        F.sum(F.when(is_ok, F.col("units_tested"))).cast("long").alias("units_tested"),
    )
    known = devices.select("device").where(F.col("device").isNotNull())
    return per_device.join(known, on="device", how="left_anti")


def platform_site_kpis(eligible: DataFrame, registry: DataFrame) -> DataFrame:
    """KPIs per (platform, site); testers absent from the registry form the null group.

    Eligible rows are summed per tester first (exact fixed-point sums, so re-summing per
    group loses nothing), then the per-tester rows take their platform and site.
    """
    per_tester = eligible.groupBy("tester_id").agg(
        exact_sum("oee").alias("_oee_sum"),
        F.count("oee").alias("_oee_n"),
        exact_sum("yield").alias("_yield_sum"),
        F.count("yield").alias("_yield_n"),
        F.sum("units_tested").alias("_units"),
        F.count(F.lit(1)).alias("_rows"),
    )
    attrs = registry.select("tester_id", "platform", "site")
    placed = dimension_join(per_tester, attrs, ["tester_id"])
    return placed.groupBy("platform", "site").agg(
        mean_from_exact_sum(F.sum("_oee_sum"), F.sum("_oee_n")).alias("avg_oee"),
        mean_from_exact_sum(F.sum("_yield_sum"), F.sum("_yield_n")).alias("avg_yield"),
        F.sum("_units").cast("long").alias("total_units_tested"),
        F.sum("_rows").cast("long").alias("samples"),
        F.count_distinct("tester_id").cast("long").alias("testers"),
    )


def site_daily_kpis(eligible: DataFrame, registry: DataFrame) -> DataFrame:
    """Per (date, site): mean OEE, units, downtime, testers and samples.

    Rows are first reduced to one per (date, tester) with exact sums, so the registry
    join pairs key-sized tables; testers absent from the registry form the null site.
    """
    per_tester_day = eligible.groupBy("date", "tester_id").agg(
        exact_sum("oee").alias("_oee_sum"),
        F.count("oee").alias("_oee_n"),
        F.sum("units_tested").alias("_units"),
        F.sum("unplanned_downtime_min").alias("_downtime"),
        F.count(F.lit(1)).alias("_rows"),
    )
    sites = registry.select("tester_id", "site")
    placed = dimension_join(per_tester_day, sites, ["tester_id"])
    return placed.groupBy("date", "site").agg(
        mean_from_exact_sum(F.sum("_oee_sum"), F.sum("_oee_n")).alias("avg_oee"),
        F.sum("_units").cast("long").alias("units_tested"),
        F.sum("_downtime").cast("double").alias("downtime_min"),
        F.count(F.lit(1)).cast("long").alias("testers"),
        F.sum("_rows").cast("long").alias("samples"),
    )


def downtime_pareto(trusted: DataFrame, registry: DataFrame, vital_share: float = 0.8) -> DataFrame:
    """Per (site, week): testers ranked by unplanned downtime, with running totals.

    Trusted rows are first reduced to one row per (week, tester) holding an exact
    fixed-point downtime sum, so the registry join pairs key-sized tables and the window
    over a site's week holds at most one row per tester, however many fact rows a tester
    or site has. Testers absent from the registry form the null site.

    ``downtime_rank`` is a competition rank (ties share it). The running total adds
    testers in rank order, ties by tester id, so ``cumulative_share`` reaches 1 at the
    last tester. ``vital_few`` marks testers that start before ``vital_share`` of the
    site's weekly downtime is covered: the few testers that lose most of the time.
    A site-week without downtime has a null share and no vital few.
    """
    per_tester_week = trusted.groupBy(week_start("date").alias("week_start"), "tester_id").agg(
        exact_sum("unplanned_downtime_min").alias("_down"),
        F.count(F.lit(1)).cast("long").alias("rows"),
    )
    placed = dimension_join(per_tester_week, registry.select("tester_id", "site"), ["tester_id"])
    site_week = Window.partitionBy("site", "week_start")
    worst_first = site_week.orderBy(F.desc("_down"), F.asc_nulls_last("tester_id"))
    running = worst_first.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    cum = F.sum("_down").over(running)
    total = F.sum("_down").over(site_week)
    share = F.lit(vital_share).cast("decimal(9,6)")
    return placed.select(
        "site",
        "week_start",
        "tester_id",
        "rows",
        (F.col("_down").cast("double") / F.lit(FIXED_POINT_SCALE)).alias("downtime_min"),
        F.rank().over(site_week.orderBy(F.desc("_down"))).cast("long").alias("downtime_rank"),
        (cum.cast("double") / F.lit(FIXED_POINT_SCALE)).alias("cumulative_downtime_min"),
        F.when(total > 0, cum.cast("double") / total.cast("double")).alias("cumulative_share"),
        ((total > 0) & ((cum - F.col("_down")) < total * share)).alias("vital_few"),
    )


def silent_spans(fact: DataFrame, registry: DataFrame) -> DataFrame:
    """Longest runs of dates on which a registered tester sent no row of any quality.

    Dates run from the fact's first, or the tester's commissioning if later, to its last. The
    fact shrinks to one row per tester and date before anything is joined; a silent span is
    then a step of more than a day between neighbouring dates, with a day beyond each end of
    the calendar standing in as one that was heard.
    """
    heard = fact.select("tester_id", "date").distinct()
    calendar = fact.agg(F.min("date").alias("first"), F.max("date").alias("last"))  # one row
    watched = registry.crossJoin(F.broadcast(calendar)).select(
        "tester_id", "site", F.greatest("commissioned_on", "first").alias("start"), "last"
    )
    watched = watched.where("start <= last")
    edges = watched.select("tester_id", F.explode(F.array(F.date_sub("start", 1), F.date_add("last", 1))).alias("date"))
    following = F.lead("date").over(Window.partitionBy("tester_id").orderBy("date"))
    inside = heard.join(watched.select("tester_id", "start"), "tester_id").where("date >= start").select("tester_id", "date")
    spans = inside.union(edges).withColumn("next", following).where(F.datediff("next", "date") > 1)
    return spans.join(watched, "tester_id").select(
        "tester_id",
        F.date_add("date", 1).alias("start_date"),
        F.date_sub("next", 1).alias("end_date"),
        (F.datediff("next", "date") - 1).alias("days"),
        "site",
        (F.col("next") > F.col("last")).alias("still_silent"),
    )
