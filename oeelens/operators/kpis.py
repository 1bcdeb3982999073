"""Tester and device KPI tables: means, totals, percentages, bands, ranks and reports.

KPIs are unweighted means of row ratios over eligible rows. Both levels come from one
scan of the eligible rows through grouping sets: each row is expanded once per level
before the partial (map-side) aggregation, so the shuffle carries one partial row per
key and task, however skewed the keys are.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from oeelens.functions.columns import as_percent, exact_mean, oee_band
from oeelens.operators.ranking import ranked_by_value
from oeelens.session import materialize

TESTER, DEVICE = "tester", "device"
LEVEL_KEYS = {TESTER: "tester_id", DEVICE: "device"}

KPI_COLUMNS = (
    "avg_oee",
    "avg_yield",
    "total_units_tested",
    "oee_samples",
    "avg_oee_pct",
    "avg_yield_pct",
    "oee_band",
    "oee_rank",
)
REPORT_COLUMNS = (
    "avg_oee_pct",
    "oee_band",
    "avg_yield_pct",
    "total_units_tested",
    "oee_samples",
    "oee_rank",
)


def kpi_aggregates() -> list[Column]:
    """Mean OEE, mean yield, units tested and sample count of a group."""
    return [
        exact_mean("oee").alias("avg_oee"),
        exact_mean("yield").alias("avg_yield"),
        F.sum("units_tested").cast("long").alias("total_units_tested"),
        F.count("oee").cast("long").alias("oee_samples"),
    ]


def group_kpis(eligible: DataFrame, key: str) -> DataFrame:
    """One row per key value with the four KPI aggregates."""
    return eligible.groupBy(key).agg(*kpi_aggregates())


def with_percentages(kpis: DataFrame) -> DataFrame:
    return kpis.withColumns(
        {"avg_oee_pct": as_percent("avg_oee"), "avg_yield_pct": as_percent("avg_yield")}
    )


def with_band(kpis: DataFrame) -> DataFrame:
    return kpis.withColumn("oee_band", oee_band("avg_oee_pct"))


def with_rank(kpis: DataFrame, partition_by: tuple[str, ...] = ()) -> DataFrame:
    """Competition rank by unrounded mean OEE, best first."""
    return ranked_by_value(kpis, "avg_oee", "oee_rank", partition_by=partition_by)


def level_kpis(eligible: DataFrame, key: str) -> DataFrame:
    """Full KPI table of one level, keyed by its own id column."""
    return with_rank(with_band(with_percentages(materialize(group_kpis(eligible, key)))))


def with_level(kpis: DataFrame, level: str) -> DataFrame:
    """A level's table in the layout of the stacked one: (level, key, other columns)."""
    key = LEVEL_KEYS[level]
    return kpis.select(F.lit(level).alias("level"), F.col(key).alias("key"), *[c for c in kpis.columns if c != key])


def level_bands(eligible: DataFrame, level: str) -> DataFrame:
    """One level's keys with their band; nothing is ranked."""
    return with_level(with_band(with_percentages(group_kpis(eligible, LEVEL_KEYS[level]))), level)


def level_summaries(eligible: DataFrame, level: str) -> DataFrame:
    """The part of ``kpi_summaries`` that one level's reports need, computed alone."""
    return with_level(level_kpis(eligible, LEVEL_KEYS[level]), level)


def kpi_summaries(eligible: DataFrame, extra_keys: tuple[str, ...] = ()) -> DataFrame:
    """Tester and device KPI tables stacked as (level, key, KPI columns).

    ``extra_keys`` (for example a month) are kept as outer grouping columns, and ranks
    are computed within each (extra keys, level) group.
    """
    grouped = eligible.groupingSets(
        [[*extra_keys, "tester_id"], [*extra_keys, "device"]], *extra_keys, "tester_id", "device"
    ).agg(*kpi_aggregates(), F.grouping("device").alias("_tester_level"))
    stacked = materialize(grouped).select(
        *extra_keys,
        F.when(F.col("_tester_level") == 1, F.lit(TESTER)).otherwise(F.lit(DEVICE)).alias("level"),
        F.when(F.col("_tester_level") == 1, F.col("tester_id")).otherwise(F.col("device")).alias("key"),
        "avg_oee",
        "avg_yield",
        "total_units_tested",
        "oee_samples",
    )
    ranked = with_rank(with_band(with_percentages(stacked)), (*extra_keys, "level"))
    return ranked.select(*extra_keys, "level", "key", *KPI_COLUMNS)


def best_first(summaries: DataFrame) -> DataFrame:
    """Add ``pos`` within each level: mean OEE descending, more units, then key."""
    ranked = ranked_by_value(
        summaries,
        "avg_oee",
        "pos",
        then_by=(F.desc("total_units_tested"), F.asc("key")),
        partition_by=("level",),
        method="row_number",
    )
    return ranked.select("level", "key", F.col("pos").cast("int"), *KPI_COLUMNS)


def _numbered(rows: DataFrame, order: list[Column]) -> DataFrame:
    # ``rows`` holds at most n rows here, so one ordered window over them is cheap.
    return rows.withColumn("pos", F.row_number().over(Window.orderBy(*order)).cast("int"))


def bottom_of_level(summaries: DataFrame, level: str, n: int = 5) -> DataFrame:
    """The n worst keys of a level: mean OEE ascending, then more units, then key.

    ``orderBy(...).limit(n)`` plans as a distributed top-k: each task keeps its n best
    candidates and only those meet in the final merge.
    """
    key = LEVEL_KEYS[level]
    order = [F.asc("avg_oee"), F.desc("total_units_tested"), F.asc("key")]
    worst = summaries.where(F.col("level") == level).orderBy(*order).limit(n)
    return _numbered(worst, order).select(
        "pos", F.col("key").alias(key), *REPORT_COLUMNS
    )


def top_performers(summaries: DataFrame, n: int = 5) -> DataFrame:
    """The n best keys of each level, best first."""
    order = [F.desc("avg_oee"), F.desc("total_units_tested"), F.asc("key")]
    parts = []
    for level in (TESTER, DEVICE):
        best = summaries.where(F.col("level") == level).orderBy(*order).limit(n)
        parts.append(_numbered(best, order).select("level", "pos", "key", *REPORT_COLUMNS))
    return parts[0].unionByName(parts[1])


def band_counts(summaries: DataFrame, level: str) -> DataFrame:
    """Keys per band of one level, most frequent first (at most four rows)."""
    counts = (
        summaries.where(F.col("level") == level)
        .groupBy("oee_band")
        .agg(F.count(F.lit(1)).cast("long").alias("count"))
    )
    return _numbered(counts, [F.desc("count"), F.asc("oee_band")])


def report_columns(summaries: DataFrame, level: str = TESTER) -> DataFrame:
    """Report projection of one level: id, rounded percentages, band, units, samples, rank."""
    return summaries.where(F.col("level") == level).select(
        F.col("key").alias(LEVEL_KEYS[level]), *REPORT_COLUMNS
    )


def totals_balance(summaries: DataFrame, eligible: DataFrame) -> DataFrame:
    """One row comparing per-level sample and unit totals with the eligible rows."""
    is_tester = F.col("level") == TESTER
    is_device = F.col("level") == DEVICE
    level_totals = summaries.agg(
        F.sum(F.when(is_tester, F.col("oee_samples"))).cast("long").alias("tester_samples"),
        F.sum(F.when(is_device, F.col("oee_samples"))).cast("long").alias("device_samples"),
        F.sum(F.when(is_tester, F.col("total_units_tested"))).cast("long").alias("tester_units"),
        F.sum(F.when(is_device, F.col("total_units_tested"))).cast("long").alias("device_units"),
    )
    # One pass over the eligible rows for both figures; one row each side of the join.
    eligible_totals = eligible.agg(
        F.count(F.lit(1)).cast("long").alias("eligible_rows"),
        F.sum("units_tested").cast("long").alias("eligible_units"),
    )
    out = level_totals.crossJoin(eligible_totals)
    balanced = (
        (F.col("tester_samples") == F.col("device_samples"))
        & (F.col("device_samples") == F.col("eligible_rows"))
        & (F.col("tester_units") == F.col("device_units"))
        & (F.col("device_units") == F.col("eligible_units"))
    )
    return out.select(
        "tester_samples",
        "device_samples",
        "eligible_rows",
        "tester_units",
        "device_units",
        "eligible_units",
        F.coalesce(balanced, F.lit(False)).alias("balanced"),
    )
