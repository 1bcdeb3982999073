"""Validating a batch of datasets and deciding whether its KPIs may be released.

Each dataset is judged alone: its one-row verdict is computed with its own action inside
a ``try``, so an unreadable or corrupt table becomes a ``Load failed`` verdict while the
others still run. Only these one-row verdicts come back to the driver.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from oeelens.functions.columns import MEASURES
from oeelens.operators.validation import (
    FAIL,
    REASON_LOAD,
    VERDICT_SCHEMA,
    DatasetContract,
    validate,
)

READ_ERRORS = (PySparkException, Py4JJavaError)

# Columns the KPI computation needs beyond what validation checks.
KPI_FACT_COLUMNS = ("device", *MEASURES)
KPI_DEVICE_COLUMNS = ("device", "test_time_sec_target")


def try_read_parquet(spark: SparkSession, path: str) -> DataFrame | None:
    """The table at ``path``, or None when it cannot be opened."""
    try:
        return spark.read.parquet(path)
    except READ_ERRORS:
        return None


def fully_readable(df: DataFrame | None) -> bool:
    """Whether every column of every row can be decoded (one aggregate over all columns)."""
    if df is None:
        return False
    try:
        counts = [F.count(F.col(f"`{c}`")) for c in df.columns] or [F.count(F.lit(1))]
        df.agg(*counts).collect()
        return True
    except READ_ERRORS:
        return False


def load_status(spark: SparkSession, frames: Mapping[str, DataFrame | None]) -> DataFrame:
    """One row per dataset: loaded, and a FAIL 'Load failed' verdict when it is not."""
    rows = []
    for name, df in frames.items():
        ok = fully_readable(df)
        rows.append((name, ok, None if ok else FAIL, None if ok else REASON_LOAD))
    return spark.createDataFrame(rows, "dataset string, loaded boolean, status string, reason string")


def verdict_row(spark: SparkSession, df: DataFrame | None, contract: DatasetContract) -> tuple:
    """The collected verdict of one dataset; a read failure at any point is 'Load failed'."""
    load_failed = (contract.dataset, FAIL, REASON_LOAD, None, None, None, None, None, None)
    if df is None:
        return load_failed
    try:
        row = validate(spark, df, contract).collect()[0]
    except READ_ERRORS:
        return load_failed
    return tuple(row)


def status_report(
    spark: SparkSession,
    frames: Mapping[str, DataFrame | None],
    contracts: Mapping[str, DatasetContract],
    run_order: Sequence[str],
) -> DataFrame:
    """One verdict per dataset in run order, with ``ord`` from 1."""
    rows = [
        (i + 1, *verdict_row(spark, frames.get(name), contracts[name]))
        for i, name in enumerate(run_order)
    ]
    schema = T.StructType([T.StructField("ord", T.IntegerType()), *VERDICT_SCHEMA.fields])
    return spark.createDataFrame(rows, schema)


def release_decision(
    report: DataFrame,
    fact: DataFrame | None,
    devices: DataFrame | None,
    run_order: Sequence[str],
) -> DataFrame:
    """One row: released, and the datasets that failed in run order.

    Release needs no FAIL (WARN does not block), plus the fact and device columns the
    KPIs read. A failing dataset blocks release even when KPIs do not read it.
    """
    has_inputs = (
        fact is not None
        and devices is not None
        and all(c in fact.columns for c in KPI_FACT_COLUMNS)
        and all(c in devices.columns for c in KPI_DEVICE_COLUMNS)
    )
    order = {name: i for i, name in enumerate(run_order)}
    position = F.coalesce(
        *[F.when(F.col("dataset") == name, F.lit(i)) for name, i in order.items()], F.lit(len(order))
    )
    failed = report.where(F.col("status") == FAIL).select(
        F.struct(position.alias("p"), F.col("dataset").alias("d")).alias("f")
    )
    listed = failed.agg(F.sort_array(F.collect_list("f")).alias("fs"))
    names = F.transform(F.col("fs"), lambda s: s["d"])
    return listed.select(
        ((F.size(names) == 0) & F.lit(has_inputs)).alias("released"),
        names.alias("failed_datasets"),
    )
