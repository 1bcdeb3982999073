"""Loading a folder of CSV files whose headers differ; a broken file holds back only itself."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from oeelens.functions.columns import LANDING_FIELDS
from oeelens.operators.landing import typed_rows
from oeelens.plans.outputs import write_table
from oeelens.sources.csv_files import csv_lines, file_report, rows_by_name


@dataclass(frozen=True)
class LoadedFolder:
    rows: DataFrame
    files: DataFrame


def load_csv_folder(spark: SparkSession, path: str, out_dir: str) -> LoadedFolder:
    """Typed fact rows of all readable files below ``path``, and a status per file; both are written.

    ``rows`` holds ``file`` (its path), the fact's fields and ``parse_errors``; ``files`` holds
    ``file``, ``names``, ``data_lines``, ``status`` and ``reason``.
    """
    lines = csv_lines(spark, path)
    files = write_table(file_report(lines), f"{out_dir}/files")
    rows = write_table(typed_rows(rows_by_name(lines, files, LANDING_FIELDS), ("file",)), f"{out_dir}/rows")
    return LoadedFolder(rows, files.drop("header"))
