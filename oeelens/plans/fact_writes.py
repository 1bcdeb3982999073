"""Tables written from the daily fact: quarantine, merged fact and monthly KPI history."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from oeelens.operators import history, kpis, quality
from oeelens.plans.outputs import overwrite_partitions, read_if_exists, write_table


def write_quarantine(fact: DataFrame, path: str, mean_filled: Sequence[str] = ("avg_test_time_sec",)) -> DataFrame:
    """Write the rows that break a row rule, with label and rule; return the written table."""
    return write_table(quality.quarantine_rows(fact, mean_filled), path)


def write_merged_fact(fact: DataFrame, path: str, incoming: DataFrame | None = None) -> DataFrame:
    """Write the fact with one row per (date, tester, device), the latest load winning.

    The merge is idempotent, so running it again over the same input writes the same
    rows, and merging the written table with the same input again changes nothing.
    """
    return write_table(history.merge_restatements(fact, incoming), path)


def upsert_fact(incoming: DataFrame, path: str) -> DataFrame:
    """Merge ``incoming`` into the fact at ``path``, which is stored by date; return the table.

    Only the dates that ``incoming`` holds are read and rewritten; the files of all others
    stay. A first call creates the table. Large dates are spread over several files.
    """
    spark, columns = incoming.sparkSession, incoming.columns
    stored = read_if_exists(spark, path)
    rows = incoming
    if stored is not None:
        dates = [r["date"] for r in incoming.select("date").distinct().collect()]  # calendar days
        touched = F.col("date").isin([d for d in dates if d is not None])
        if None in dates:
            touched = F.col("date").isNull() | touched
        rows = stored.where(touched).select(*columns).unionByName(incoming)
    merged = history.merge_restatements(rows).hint("rebalance", "date")
    overwrite_partitions(merged, path, ("date",))
    return spark.read.parquet(path).select(*columns)


def month_of(date: str = "date"):
    return F.trunc(F.col(date), "month")


def write_kpi_history(
    eligible: DataFrame, path: str, months: Sequence[str] | None = None
) -> DataFrame:
    """Write per-month tester and device KPI tables, partitioned by month.

    Only the months present in ``eligible`` (or listed in ``months``) are rewritten; the
    other months of an existing history stay as they are. A listed month without rows is
    replaced by a slice holding one row without level and key, which readers skip.
    """
    rows = eligible.withColumn("month", month_of())
    if months is not None:
        rows = rows.where(F.col("month").cast("string").isin(list(months)))
    monthly = kpis.kpi_summaries(rows, extra_keys=("month",))
    if months:
        listed = eligible.sparkSession.createDataFrame([(m,) for m in months], "month string")
        listed = listed.select(F.col("month").cast("date").alias("month"))
        emptied = listed.join(rows.select("month").distinct(), "month", "left_anti")
        monthly = monthly.unionByName(emptied, allowMissingColumns=True)
    overwrite_partitions(monthly, path, ("month",))
    written = eligible.sparkSession.read.parquet(path).where("level is not null")
    return written.select(
        F.col("month").cast("date").alias("month"), "level", "key", *kpis.KPI_COLUMNS
    )
