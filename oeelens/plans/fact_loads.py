"""The stored fact as a series of loads that can be stopped and repeated at any point.

Load ``n`` writes the new state of every date it touches to ``data/load=<n>``, and then, read
back from those rows, what it changed to ``changes/load=<n>``. A date's current rows are those of
the latest finished load that touched it. So a load never deletes or overwrites what another
has written: stopped midway, it leaves the table as it was, and a repeat starts it afresh.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from oeelens.operators.history import FACT_KEY, merge_restatements
from oeelens.plans.outputs import read_finished_slices, write_table

CHANGES = "load_month date, date date, inserted bigint, replaced bigint, rows_after bigint"


def load_changes(spark: SparkSession, root: str) -> DataFrame:
    """Per finished load and date: keys ``inserted`` and ``replaced``, and the date's ``rows_after``."""
    found = read_finished_slices(spark, f"{root}/changes")
    return spark.createDataFrame([], CHANGES) if found is None else found.drop("load")


def _stored(spark: SparkSession, root: str, dates: set[date] | None = None) -> DataFrame | None:
    """Current rows of the given dates, by default of all, read from their own folders only."""
    latest = load_changes(spark, root).groupBy("date").agg(F.max("load_month").alias("load")).collect()  # calendar days
    wanted = [row for row in latest if dates is None or row["date"] in dates]
    paths = [f"{root}/data/load={row['load']}/date={row['date'] or '__HIVE_DEFAULT_PARTITION__'}" for row in wanted]
    return spark.read.option("basePath", f"{root}/data").parquet(*paths).drop("load", "change") if paths else None


def stored_fact(spark: SparkSession, root: str) -> DataFrame | None:
    """The fact after all finished loads: one row per date, tester and device."""
    return _stored(spark, root)


def load_fact(incoming: DataFrame, month: date, root: str) -> None:
    """Merge the rows loaded in ``month`` into the stored fact, unless that load is finished already."""
    spark = incoming.sparkSession
    if not load_changes(spark, root).where(F.col("load_month") == F.lit(month)).isEmpty():
        return
    dates = {row["date"] for row in incoming.select("date").distinct().collect()}  # calendar days
    rows, stored = incoming.withColumn("_new", F.lit(True)), _stored(spark, root, dates)
    if stored is not None:
        rows = rows.unionByName(stored.withColumn("_new", F.lit(False)))
    known = F.min("_new").over(Window.partitionBy(*FACT_KEY)) == F.lit(False)
    merged = merge_restatements(rows.withColumn("_known", known))
    change = F.when(F.col("_new"), F.when(F.col("_known"), "replaced").otherwise("inserted"))
    written = write_table(
        merged.withColumn("change", change).drop("_new", "_known").hint("rebalance", "date"), f"{root}/data/load={month}", ("date",)
    )
    changes = written.groupBy(F.lit(month).alias("load_month"), F.col("date").cast("date").alias("date")).agg(
        F.count_if(F.col("change") == "inserted").alias("inserted"),
        F.count_if(F.col("change") == "replaced").alias("replaced"),
        F.count("*").alias("rows_after"),
    )
    write_table(changes, f"{root}/changes/load={month}")


def load_by_month(fact: DataFrame, root: str) -> DataFrame:
    """Load ``fact`` in the order of the calendar months of ``loaded_at``; returns the changes of all loads.

    Loads finished earlier are skipped, so a stopped run goes on where it ended.
    """
    month = F.trunc("loaded_at", "month")
    for row in fact.select(month.alias("month")).distinct().orderBy("month").collect():  # calendar months
        start = F.lit(row["month"])
        # A plain range reaches the scan, which skips the row groups of other months.
        loaded = F.col("loaded_at").cast("timestamp_ntz")
        in_month = (loaded >= start.cast("timestamp_ntz")) & (loaded < F.add_months(start, 1).cast("timestamp_ntz"))
        load_fact(fact.where(in_month), row["month"], root)
    return load_changes(fact.sparkSession, root)
