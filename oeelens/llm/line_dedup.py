"""Dropping lines that many documents share, such as menus, licences and notices.

Lines are compared by a 128-bit hash of their trimmed, lower-cased text. Only hashes and
positions travel through the counting and matching steps; the texts are met once, to be
put together again from the lines that stay.
"""

from __future__ import annotations

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import pandas_udf
from xxhash import xxh3_128_digest

from oeelens.llm.tables import read_few_texts_at_once, text_or_empty

TRIMMED = " \t\n\v\f\r"
# The places of one line are matched in this many groups, as a line may be in every document.
SPREAD = 8


def line_key(line: str, min_length: int) -> bytes | None:
    """The 128-bit hash of a normalised line; None for a line too short to be dropped."""
    plain = line.strip(TRIMMED)
    return xxh3_128_digest(plain.encode().lower()) if len(plain) >= min_length else None


def _line_keys(text: Column, min_length: int) -> Column:
    read_few_texts_at_once()

    @pandas_udf("array<binary>")
    def of(texts: pd.Series) -> pd.Series:
        return texts.map(lambda t: [line_key(line, min_length) for line in t.split("\n")])

    return of(text)


def _identity(*values: Column) -> Column:
    """Two 64-bit hashes with different seeds, as one key."""
    return F.struct(F.xxhash64(*values).alias("a"), F.xxhash64(F.lit(1), *values).alias("b"))


def _common_places(lines: DataFrame, common: DataFrame) -> DataFrame:
    """``document`` and ``position`` of the lines whose keys are in ``common``."""
    places = lines.select("document", F.posexplode("keys").alias("position", "key")).where("key is not null")
    group = F.pmod(F.hash("document", "position"), F.lit(SPREAD)).alias("group")
    groups = F.explode(F.sequence(F.lit(0), F.lit(SPREAD - 1))).alias("group")
    return places.select("*", group).join(common.select("key", groups), ["key", "group"], "left_semi").select("document", "position")


def drop_common_lines(
    docs: DataFrame,
    min_documents: int,
    min_length: int = 1,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """``row`` (the input row), ``kept`` (its text without common lines), ``n_lines``, ``n_dropped``.

    A line is common if at least ``min_documents`` rows hold it and it has at least
    ``min_length`` characters once white space at its ends is gone. Every row counts as
    one document, also where rows or ids repeat. A null or empty text is one empty line;
    a text that loses all lines becomes empty. The order of lines is kept.
    """
    text = text_or_empty(text_column)
    identity = _identity(F.col(id_column), text)
    lines = docs.select(identity.alias("document"), _line_keys(text, min_length).alias("keys"))
    common = (
        lines.select(F.explode(F.array_distinct("keys")).alias("key"))
        .where("key is not null")
        .groupBy("key")
        .count()
        .where(F.col("count") >= min_documents)
        .select("key")
    )
    # Repeated rows share their identity and their lines, so one set of positions serves all.
    dropped = _common_places(lines, common).groupBy("document").agg(F.collect_set("position").alias("dropped"))
    whole = docs.select(identity.alias("document"), F.struct("*").alias("row"), text.alias("text"))
    split = whole.join(dropped, "document", "left").withColumn("lines", F.split("text", "\n"))
    positions = F.array_except(F.sequence(F.lit(0), F.size("lines") - 1), F.col("dropped"))
    rest = F.array_join(F.transform(positions, lambda i: F.get("lines", i)), "\n")
    return split.select(
        "row",
        F.when(F.col("dropped").isNull(), F.col("text")).otherwise(rest).alias("kept"),
        F.size("lines").cast("long").alias("n_lines"),
        F.coalesce(F.array_size("dropped"), F.lit(0)).cast("long").alias("n_dropped"),
    )
