"""Headed CSV files as floor tables.

Files are read with every column as text and named by the header line (no type
inference, so ``007`` stays ``007`` and one junk cell cannot turn a numeric column into
text). Whole-text null tokens become null, then columns are parsed by name: dates as ISO
dates, unit counts as whole numbers, the other measures and targets as plain decimal
numbers; text columns keep their text. A cell that is not null but fails to parse is
null in the typed table and its column name is listed in ``parse_errors``, so the row
can be told apart from one that was simply missing the value.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from oeelens.functions.columns import (
    COUNT_MEASURES,
    MEASURES,
    decimal_text,
    finite,
    integer_text,
    iso_date_text,
    null_token_to_null,
    strip_outer_space,
)
from oeelens.plans.release import READ_ERRORS
from oeelens.session import materialize

# Declared kinds of the columns the floor tables carry; other columns stay text.
DATE_COLUMNS = ("date", "commissioned_on")
INTEGER_COLUMNS = COUNT_MEASURES
DECIMAL_COLUMNS = tuple(m for m in MEASURES if m not in COUNT_MEASURES) + ("test_time_sec_target",)


# Quoted fields, closed or not, which may hold commas of their own.
QUOTED = r'"([^"]|"")*("|$)'
LOAD_FAILED = "Load failed"


def csv_lines(spark: SparkSession, path: str) -> DataFrame:
    """The lines of all files below ``path`` that are not blank: ``file``, ``place`` (orders them), ``value``."""
    place = F.struct("_metadata.file_block_start", F.monotonically_increasing_id())
    lines = spark.read.option("recursiveFileLookup", True).text(path)
    return lines.select(F.col("_metadata.file_path").alias("file"), place.alias("place"), "value").where(F.trim("value") != "")


def file_report(lines: DataFrame) -> DataFrame:
    """Per file: ``names`` (its header), ``data_lines``, and ``status`` FAIL with a ``reason`` if a line is longer than the header."""
    fields = F.size(F.split(F.regexp_replace("value", QUOTED, ""), ",", -1))
    files = lines.groupBy("file").agg(
        F.min_by("value", "place").alias("header"), F.max(fields).alias("longest"), (F.count("*") - 1).alias("data_lines")
    )
    names = F.transform(F.split("header", ",", -1), lambda name: F.regexp_replace(name, r'^[\s"\uFEFF]+|[\s"]+$', ""))
    failed = F.col("longest") > F.size("names")
    return files.withColumn("names", names).select(
        "file",
        "header",
        "names",
        "data_lines",
        F.when(failed, "FAIL").otherwise("PASS").alias("status"),
        F.when(failed, LOAD_FAILED).alias("reason"),
    )


def rows_by_name(lines: DataFrame, files: DataFrame, columns: Sequence[str]) -> DataFrame:
    """``file`` and ``columns`` as text for each data line of the ``files`` that did not fail.

    Each file's own header says where a column is; one that it lacks is null, like the fields
    that a short line lacks. A header repeated within its file is no data.
    """
    read = files.where("status <> 'FAIL'").select("file", "header", "names")
    width = read.agg(F.max(F.size("names"))).first()[0] or 1
    record = F.from_csv("value", ", ".join(f"f{i} string" for i in range(width)), {"escape": '"'})
    fields = F.array(*(F.col(f"record.f{i}") for i in range(width)))
    found = lines.join(read, "file").where("value <> header").select("file", "names", record.alias("record"))
    places = [F.get("fields", F.array_position("names", name).cast("int") - 1).alias(name) for name in columns]
    return found.select("file", "names", fields.alias("fields")).select("file", *places)


def read_headed_csv(spark: SparkSession, path: str) -> DataFrame | None:
    """A dataset's files as one table of text columns, or None when one of them cannot be read.

    Columns are matched by name in every file, whatever their order; the table has those of
    all headers. A short line is padded with nulls. One with more fields than its header makes
    the whole dataset unreadable, as the dataset is released or held back as one.
    """
    try:
        lines = csv_lines(spark, path)
        files = materialize(file_report(lines))
    except READ_ERRORS:
        return None
    headers = files.groupBy("names").agg(F.min("file").alias("first"), F.min("status").alias("status")).orderBy("first").collect()
    if not headers or any(header["status"] == "FAIL" for header in headers):
        return None
    names = dict.fromkeys(name for header in headers for name in header["names"] if name)
    return rows_by_name(lines, files, list(names)).drop("file")


def _parse(name: str) -> Column:
    text = F.col(f"`{name}`")
    if name in DATE_COLUMNS:
        return iso_date_text(text)
    # Numbers may be padded with white space.
    if name in INTEGER_COLUMNS:
        return integer_text(strip_outer_space(text))
    if name in DECIMAL_COLUMNS:
        return finite(decimal_text(strip_outer_space(text)))
    return text


def typed_table(raw: DataFrame) -> DataFrame:
    """Null tokens to null, columns parsed by name, and ``parse_errors`` in column order."""
    names = raw.columns
    cleaned = raw.select(*[null_token_to_null(F.col(f"`{c}`")).alias(c) for c in names])
    parsed = cleaned.select(
        *[F.col(f"`{c}`").alias(f"_text_{c}") for c in names],
        *[_parse(c).alias(c) for c in names],
    )
    failed = [
        F.when(F.col(f"`_text_{c}`").isNotNull() & F.col(f"`{c}`").isNull(), F.array(F.lit(c))).otherwise(
            F.array().cast("array<string>")
        )
        for c in names
    ]
    return parsed.select(*[F.col(f"`{c}`") for c in names], F.concat(*failed).alias("parse_errors"))


def read_floor_csv(spark: SparkSession, path: str) -> DataFrame | None:
    """A floor table from headed CSV files, typed by column name; None if unreadable."""
    raw = read_headed_csv(spark, path)
    return None if raw is None else typed_table(raw)
