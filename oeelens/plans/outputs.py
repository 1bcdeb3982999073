"""Writing result tables and reading them back.

Jobs that must leave a table behind write it once and return the written table, so a
caller reading the result does not recompute the plan. Paths always come from the caller.
"""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession


def write_table(df: DataFrame, path: str, partition_by: tuple[str, ...] = ()) -> DataFrame:
    """Overwrite ``path`` with ``df`` as Parquet and return the written table."""
    writer = df.write.mode("overwrite")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)
    return df.sparkSession.read.parquet(path)


def overwrite_partitions(df: DataFrame, path: str, partition_by: tuple[str, ...]) -> None:
    """Replace only the partitions of ``path`` that ``df`` holds rows for."""
    (
        df.write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy(*partition_by)
        .parquet(path)
    )


def read_if_exists(spark: SparkSession, path: str) -> DataFrame | None:
    """The Parquet table at ``path``, or None when nothing has been written there yet."""
    try:
        return spark.read.parquet(path)
    except AnalysisException as error:
        if error.getCondition() in ("PATH_NOT_FOUND", "UNABLE_TO_INFER_SCHEMA"):  # no folder, or no file in it
            return None
        raise


def finished_slices(spark: SparkSession, path: str) -> list[str]:
    """Folders ``<path>/<column>=<value>`` whose write was completed.

    Spark leaves a ``_SUCCESS`` file as the last step of a write; a slice without it may hold
    only some of its rows.
    """
    jvm, hadoop = spark._jvm, spark.sparkContext._jsc.hadoopConfiguration()
    pattern = jvm.org.apache.hadoop.fs.Path(f"{path}/*/_SUCCESS")
    found = pattern.getFileSystem(hadoop).globStatus(pattern) or []
    return [status.getPath().getParent().toString() for status in found]


def read_finished_slices(spark: SparkSession, path: str) -> DataFrame | None:
    """The finished slices of ``path`` as one table, or None without any."""
    slices = finished_slices(spark, path)
    return spark.read.option("basePath", path).parquet(*slices) if slices else None
