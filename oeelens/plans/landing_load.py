"""Restartable loading of landed CSV deliveries into typed fact rows.

Each file name is loaded once, from its earliest delivery. Progress is kept in a ledger
table beside the output: one row per loaded delivery with the chunk that carried it.
Pending deliveries are loaded a few arrival days at a time. Chunk ``n`` writes its typed
rows to ``typed/chunk=n`` (and its unusable rows to ``quarantine/chunk=n``) and only then
its ledger rows to ``ledger/chunk=n``. A run stopped anywhere leaves chunk ``n`` either
absent from the ledger, in which case the restart recomputes the same pending set,
reuses the number ``n`` and overwrites the partial output, or fully recorded. No file is
loaded twice or lost, and no delivery's rows ever pass through the driver.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from oeelens.operators.landing import (
    DELIVERY,
    first_deliveries,
    needs_quarantine,
    redeliveries,
    typed_rows,
)
from oeelens.plans.outputs import read_finished_slices, read_if_exists, write_table

TYPED_COLUMNS = (
    "file_name",
    "arrived_at",
    "line_no",
    "date",
    "tester_id",
    "device",
    "avg_test_time_sec",
    "units_tested",
    "units_out",
    "planned_prod_min",
    "unplanned_downtime_min",
    "parse_errors",
)


@dataclass(frozen=True)
class LoadPaths:
    root: str

    @property
    def typed(self) -> str:
        return f"{self.root}/typed"

    @property
    def quarantine(self) -> str:
        return f"{self.root}/quarantine"

    @property
    def ledger(self) -> str:
        return f"{self.root}/ledger"

    @property
    def skipped(self) -> str:
        return f"{self.root}/skipped"


def write_typed_chunk(typed: DataFrame, paths: LoadPaths, chunk: int) -> None:
    """Write one chunk of typed rows and, from the written rows, its quarantine slice."""
    typed_path = f"{paths.typed}/chunk={chunk}"
    written = write_table(typed.select(*TYPED_COLUMNS), typed_path)
    write_table(written.where(needs_quarantine(written)), f"{paths.quarantine}/chunk={chunk}")


def loaded_deliveries(spark: SparkSession, paths: LoadPaths) -> DataFrame | None:
    """Deliveries of completed chunks; a chunk cut short while recording them is loaded again."""
    return read_finished_slices(spark, paths.ledger)


def incremental_load(
    files: DataFrame,
    rows: DataFrame,
    root: str,
    days_per_chunk: int = 92,
    max_chunks: int | None = None,
) -> DataFrame:
    """Load every pending first delivery; return all typed rows loaded so far.

    ``max_chunks`` stops the run early (as an interrupted run would); calling again
    resumes where it stopped.
    """
    spark = files.sparkSession
    paths = LoadPaths(root)
    write_table(redeliveries(files), paths.skipped)
    ledger = loaded_deliveries(spark, paths)
    first = first_deliveries(files).withColumn("arrival_day", F.to_date("arrived_at"))
    if ledger is None:
        pending, next_chunk = first, 0
    else:
        pending = first.join(ledger.select("file_name"), on="file_name", how="left_anti")
        last = ledger.agg(F.max("chunk")).collect()[0][0]
        next_chunk = 0 if last is None else int(last) + 1
    # One row per pending arrival day: bounded by the calendar, not by the data.
    days = [r[0] for r in pending.select("arrival_day").distinct().orderBy("arrival_day").collect()]
    groups = [days[i : i + days_per_chunk] for i in range(0, len(days), days_per_chunk)]
    for done, group in enumerate(groups):
        if max_chunks is not None and done >= max_chunks:
            break
        chunk = next_chunk + done
        deliveries = pending.where(F.col("arrival_day").isin(group)).select(*DELIVERY, "arrival_day")
        # A plain range on arrived_at reaches the scan, so row groups of other chunks'
        # deliveries are skipped by their statistics instead of being read and joined.
        in_range = (F.col("arrived_at") >= F.lit(group[0]).cast("timestamp_ntz")) & (
            F.col("arrived_at") < F.date_add(F.lit(group[-1]), 1).cast("timestamp_ntz")
        )
        lines = rows.where(in_range).join(deliveries.select(*DELIVERY), on=list(DELIVERY), how="left_semi")
        write_typed_chunk(typed_rows(lines), paths, chunk)
        write_table(deliveries.withColumn("chunk", F.lit(chunk)), f"{paths.ledger}/chunk={chunk}")
    return loaded_rows(spark, paths)


def loaded_rows(spark: SparkSession, paths: LoadPaths) -> DataFrame:
    """All typed rows loaded so far (empty before the first chunk)."""
    typed = read_if_exists(spark, paths.typed)
    if typed is None:
        return spark.createDataFrame([], typed_schema(spark))
    return typed.select(*TYPED_COLUMNS)


def typed_schema(spark: SparkSession):
    empty = spark.createDataFrame(
        [],
        "file_name string, arrived_at timestamp, line_no bigint, date string, tester_id string, "
        "device string, avg_test_time_sec string, units_tested string, units_out string, "
        "planned_prod_min string, unplanned_downtime_min string",
    )
    return typed_rows(empty).select(*TYPED_COLUMNS).schema


def type_all(rows: DataFrame, root: str) -> DataFrame:
    """Type every landed row (all deliveries), write typed and quarantine tables, return typed."""
    paths = LoadPaths(root)
    typed = write_table(typed_rows(rows).select(*TYPED_COLUMNS), paths.typed)
    write_table(typed.where(needs_quarantine(typed)), paths.quarantine)
    return typed
