"""Matching ids that a dimension lacks to the registered id they most likely mean.

Two texts that are one edit apart (a character inserted, deleted or replaced, or two neighbours
swapped) become equal when each loses one character or none. Ids are therefore joined on all
their shortened forms, and only the pairs found that way are compared.
"""

from __future__ import annotations

from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from oeelens.functions.columns import strip_outer_space
from oeelens.operators.joins import dimension_join


def plain_id(text: str) -> Column:
    """The id without outer white space, a to z as A to Z."""
    return F.translate(strip_outer_space(text), ascii_lowercase, ascii_uppercase)


def _shortened(plain: str) -> Column:
    """The text itself and all texts that lack one of its characters."""
    ends = F.sequence(F.lit(1), F.length(plain))
    cut = F.transform(ends, lambda i: F.concat(F.substr(plain, F.lit(1), i - 1), F.substr(plain, i + 1)))
    return F.array_distinct(F.array_append(F.when(F.length(plain) > 0, cut).otherwise(F.array()), F.col(plain)))


def _one_edit(a: str, b: str) -> Column:
    """True if one edit turns ``a`` into ``b``."""
    swapped = F.exists(
        F.sequence(F.lit(1), F.greatest(F.length(a) - 1, F.lit(1))),
        lambda i: F.concat(F.substr(a, F.lit(1), i - 1), F.substr(a, i + 1, F.lit(1)), F.substr(a, i, F.lit(1)), F.substr(a, i + 2)) == F.col(b),
    )
    distance = F.levenshtein(a, b)
    return (distance == 1) | ((distance == 2) & (F.length(a) == F.length(b)) & swapped)


def mistyped_ids(fact: DataFrame, dimension: DataFrame, column: str, dimension_column: str) -> DataFrame:
    """Ids of the fact without an equal text in the dimension, and what they may mean.

    Columns: ``id``; ``rows``; ``edits``, 0 if an id differs only in outer white space or letter
    case, 1 if it is one edit away, else null; ``candidates``, the ids reached with that many
    edits; ``match``, the candidate if there is only one. Null ids keep a row without candidates.
    """
    registered = dimension.select(F.col(dimension_column).alias("id")).where("id is not null")
    per_id = fact.groupBy(F.col(column).alias("id")).agg(F.count("*").alias("rows"))
    unknown = per_id.join(registered, "id", "left_anti").withColumn("plain", plain_id("id"))
    known = registered.groupBy(plain_id("id").alias("known")).agg(F.min("id").alias("candidate"))
    near = (
        unknown.select("id", "plain", F.explode(_shortened("plain")).alias("form"))
        .join(known.select("*", F.explode(_shortened("known")).alias("form")), "form")
        .select("id", "plain", "known", "candidate")
        .distinct()
        .withColumn("edits", F.when(F.col("plain") == F.col("known"), 0).when(_one_edit("plain", "known"), 1))
        .where("edits is not null")
    )
    reached = near.groupBy("id").agg(
        F.min("edits").alias("edits"), F.count_if(F.col("edits") == 0).alias("same"), F.count("*").alias("all"),
        F.min_by("candidate", "edits").alias("candidate"),
    )
    count = F.when(F.col("edits") == 0, F.col("same")).otherwise(F.coalesce("all", F.lit(0)))
    return (
        unknown.join(reached, "id", "left")
        .withColumn("candidates", count.cast("long"))
        .select("id", "rows", "edits", "candidates", F.when(F.col("candidates") == 1, F.col("candidate")).alias("match"))
    )


def with_corrected_ids(fact: DataFrame, matches: DataFrame, column: str) -> DataFrame:
    """``fact`` with ids replaced that differ only in white space or case, and the given text in ``original_<column>``."""
    sure = matches.where("edits = 0 and match is not null").select(F.col("id").alias(column), F.col("match").alias("corrected"))
    joined = dimension_join(fact, sure, [column])
    corrected = [F.coalesce("corrected", c).alias(c) if c == column else F.col(c) for c in fact.columns]
    return joined.select(*corrected, F.col(column).alias(f"original_{column}"))
