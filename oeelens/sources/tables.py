"""Reading the floor tables by name.

Every table is a Parquet folder or file named ``<name>.parquet`` under one directory.
Readers keep Spark's column pruning and filter push-down: nothing here selects or
caches eagerly.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

FACT = "tester_oee_daily"
DEVICES = "device_targets"
TESTERS = "tester_registry"
CONTRACTS = "dataset_contracts"
LANDING_FILES = "landing_files"
LANDING_ROWS = "oee_landing_rows"

# Dataset names used by the validation contracts, and the table each one names.
DATASET_TABLES = {"oee": FACT, "devices": DEVICES, "testers": TESTERS}
# The order datasets are validated and reported in.
RUN_ORDER = ("oee", "devices", "testers")


def table_path(tables_dir: str, name: str) -> str:
    return os.path.join(tables_dir, f"{name}.parquet")


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(tables_dir, name))


def fact(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, FACT)


def devices(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, DEVICES)


def testers(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, TESTERS)


def contracts(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, CONTRACTS)


def landing_files(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, LANDING_FILES)


def landing_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, LANDING_ROWS)
