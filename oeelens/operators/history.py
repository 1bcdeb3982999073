"""Versions of fact and dimension rows: repeats, restatements, late loads and current targets."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from oeelens.functions.columns import FACT_COLUMNS
from oeelens.operators.joins import dimension_join

FACT_KEY = ("date", "tester_id", "device")
# After loaded_at, these decide between versions loaded at the same instant (nulls lowest).
RESTATEMENT_TIEBREAK = (
    "units_tested",
    "units_out",
    "planned_prod_min",
    "unplanned_downtime_min",
    "avg_test_time_sec",
)


def latest_by(df: DataFrame, keys: Sequence[str], order: Sequence[str]) -> DataFrame:
    """For each key, the row greatest in ``order`` (struct order: nulls lowest).

    For keys with many versions: each task passes on one row per key.
    """
    rest = [c for c in df.columns if c not in keys and c not in order]
    best = F.max(F.struct(*[F.col(c) for c in order], *[F.col(c) for c in rest])).alias("_best")
    picked = df.groupBy(*keys).agg(best)
    return picked.select(*keys, *[F.col(f"_best.{c}").alias(c) for c in (*order, *rest)]).select(
        *df.columns
    )


def merge_restatements(fact: DataFrame, incoming: DataFrame | None = None) -> DataFrame:
    """One row per (date, tester_id, device): the latest loaded version.

    With ``incoming``, both are merged first, which makes this an idempotent upsert:
    merging the same rows again, or merging the output into itself, changes nothing.

    Almost every key has a single row, so combining before the shuffle would save nothing:
    rows are shuffled and sorted once, and the last of each key stays.
    """
    rows = fact if incoming is None else fact.unionByName(incoming)
    versions = Window.partitionBy(*FACT_KEY).orderBy("loaded_at", *RESTATEMENT_TIEBREAK)
    later = F.lead(F.lit(True)).over(versions)
    return rows.withColumn("_later", later).where(F.col("_later").isNull()).drop("_later")


def current_targets(devices: DataFrame) -> DataFrame:
    """Current version of each device (exact text): greatest updated_at, then target."""
    return latest_by(devices, ("device",), ("updated_at", "test_time_sec_target"))


def duplicate_rows(fact: DataFrame, columns: Sequence[str] = FACT_COLUMNS) -> DataFrame:
    """Distinct rows that occur at least twice, with their number of copies."""
    return (
        fact.groupBy(*columns)
        .agg(F.count(F.lit(1)).cast("long").alias("copies"))
        .where(F.col("copies") >= 2)
    )


def restatement_changes(fact: DataFrame) -> DataFrame:
    """Keys loaded at two or more instants, with the change from first to last version.

    first: least loaded_at; last: greatest loaded_at. Ties on loaded_at go, in both
    cases, to the version greatest in (units_tested, units_out, planned_prod_min,
    unplanned_downtime_min, avg_test_time_sec), nulls lowest, as in the merge.

    Restated keys are few, so they are found first, by load times alone; only their rows
    are then compared.
    """
    restated = (
        fact.groupBy(*[F.col(c).alias(f"_{c}") for c in FACT_KEY])
        .agg(F.min("loaded_at").alias("_earliest"), F.max("loaded_at").alias("_latest"))
        .where(F.col("_earliest") < F.col("_latest"))
    )
    same_key = [F.col(c).eqNullSafe(F.col(f"_{c}")) for c in FACT_KEY]
    fact = fact.join(restated, same_key, "left_semi")
    values = F.struct(
        F.col("loaded_at"), F.col("units_out"), F.col("unplanned_downtime_min")
    )

    def descending(c: str):
        high = F.lit(2**63 - 1) if c in ("units_tested", "units_out") else F.lit(float("inf"))
        return F.coalesce(-F.col(c), high)

    first_order = F.struct(F.col("loaded_at"), *[descending(c) for c in RESTATEMENT_TIEBREAK])
    last_order = F.struct(F.col("loaded_at"), *[F.col(c) for c in RESTATEMENT_TIEBREAK])
    grouped = fact.groupBy(*FACT_KEY).agg(
        F.count_distinct("loaded_at").cast("long").alias("versions"),
        F.min_by(values, first_order).alias("_first"),
        F.max_by(values, last_order).alias("_last"),
    )
    return grouped.select(
        *FACT_KEY,
        "versions",
        F.col("_first.loaded_at").alias("first_loaded_at"),
        F.col("_last.loaded_at").alias("last_loaded_at"),
        (F.col("_last.units_out") - F.col("_first.units_out")).cast("long").alias("units_out_change"),
        (F.col("_last.unplanned_downtime_min") - F.col("_first.unplanned_downtime_min"))
        .cast("double")
        .alias("downtime_change"),
    )


def late_arrivals(fact: DataFrame, grace_days: int = 2) -> DataFrame:
    """Per test date with late rows: rows loaded after the date plus ``grace_days`` full days."""
    start = F.col("date").cast("timestamp_ntz")
    deadline = start + F.make_interval(days=F.lit(grace_days + 1))
    loaded = F.col("loaded_at").cast("timestamp_ntz")
    late = loaded > deadline
    # The date starts at midnight, so whole days elapsed is the calendar-day difference.
    delay_days = F.datediff(F.to_date(loaded), F.col("date"))
    per_date = fact.groupBy("date").agg(
        F.count_if(late).cast("long").alias("late_rows"),
        F.count(F.lit(1)).cast("long").alias("rows"),
        F.max(F.when(late, delay_days)).cast("int").alias("max_delay_days"),
    )
    return per_date.where(F.col("late_rows") > 0)


def target_in_force(fact: DataFrame, devices: DataFrame, target: str = "test_time_sec_target") -> DataFrame:
    """``fact`` with the device target that was the latest when each row's date ended, or null.

    A device's versions travel as one array, so the join keeps one row per fact row however
    often a target was revised. Versions of one instant count by their greater target.
    """
    version = F.struct(F.col("updated_at").cast("timestamp_ntz").alias("since"), F.col(target).alias("target"))
    versions = devices.groupBy("device").agg(F.collect_set(version).alias("_versions"))
    day_end = F.date_add("date", 1).cast("timestamp_ntz")
    known = F.array_max(F.filter("_versions", lambda v: v["since"] < day_end))
    return dimension_join(fact, versions, ["device"]).withColumn(target, known["target"]).drop("_versions")
