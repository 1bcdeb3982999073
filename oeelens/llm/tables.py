"""Intermediate tables in the shared folder, with stable row numbers."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from oeelens.session import new_work_dir

SPACE = r"[\x20\x09-\x0D]"
TEXTS_AT_ONCE, BYTES_AT_ONCE = 500, 4 << 20
WORD = r"[^\x20\x09-\x0D]+"


def stored(df: DataFrame, purpose: str) -> DataFrame:
    """Write ``df`` once to the shared folder and return the written table.

    Later steps read the table instead of repeating the work behind it, and a lost
    executor costs no more than its own tasks.
    """
    path = new_work_dir(df.sparkSession, purpose)
    df.write.option("compression", "zstd").parquet(path)
    return df.sparkSession.read.parquet(path)


def numbered(docs: DataFrame, purpose: str, **columns: Column) -> DataFrame:
    """A stored table of ``row`` (all of ``docs`` as one struct), ``row_no`` and ``columns``.

    Numbers are fixed by the write, so they identify rows even where ids are null or
    repeat. The struct keeps the caller's column names apart from the job's own.
    """
    own = [expression.alias(name) for name, expression in columns.items()]
    return stored(
        docs.select(F.struct("*").alias("row"), F.monotonically_increasing_id().alias("row_no"), *own),
        purpose,
    )


def text_or_empty(text: str) -> Column:
    """The text column, with null read as empty."""
    return F.coalesce(F.col(text).cast("string"), F.lit(""))


def read_few_texts_at_once() -> None:
    """Have the session end a batch for Python workers at ``TEXTS_AT_ONCE`` rows or ``BYTES_AT_ONCE``.

    Spark's own limits suit short rows; with whole documents they would fill a worker's memory.
    """
    spark = SparkSession.active()
    setting = "spark.sql.execution.arrow.maxRecordsPerBatch"
    if not 0 < int(spark.conf.get(setting)) <= TEXTS_AT_ONCE:
        spark.conf.set(setting, str(TEXTS_AT_ONCE))
    spark.conf.set("spark.sql.execution.arrow.maxBytesPerBatch", str(BYTES_AT_ONCE))
