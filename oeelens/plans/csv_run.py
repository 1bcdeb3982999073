"""The full run over headed CSV files: one path (file or folder) per dataset."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import SparkSession

from oeelens.operators.validation import DatasetContract
from oeelens.plans.full_run import RunResult, full_run
from oeelens.sources.csv_files import read_floor_csv


def full_run_from_csv(
    spark: SparkSession,
    paths: Mapping[str, str],
    contracts: Mapping[str, DatasetContract],
    out_dir: str,
    run_order: tuple[str, ...] = ("oee", "devices", "testers"),
) -> RunResult:
    """Read each dataset's CSV files (an unreadable path is a 'Load failed' verdict) and
    run validation, labelling, metrics and the KPI release exactly as for stored tables."""
    frames = {name: read_floor_csv(spark, paths[name]) for name in run_order}
    return full_run(spark, frames, contracts, run_order, out_dir)
