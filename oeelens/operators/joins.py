"""Joining the fact to a dimension."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame


def dimension_join(fact: DataFrame, dimension: DataFrame, on: Sequence[str], how: str = "left") -> DataFrame:
    """Join ``fact`` to ``dimension``, leaving the method to Spark.

    Without a hint, adaptive execution broadcasts a dimension only when its size at run time
    is below the session's threshold. Beyond that it stays a shuffle join, whose skewed
    partitions (a device holding a third of the fact) are split.
    """
    return fact.join(dimension, on=list(on), how=how)
