"""Approximate aggregates: distinct devices per tester, test-time quantiles, heavy hitters.

All three are mergeable sketches that Spark combines map-side (HyperLogLog++ registers,
Greenwald-Khanna quantile summaries, plain counts), so memory per group is bounded
however many rows a group holds.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from oeelens.session import materialize

# HyperLogLog++ relative standard deviation: 2 % keeps a 10 % error bound at 5 sigma.
DISTINCT_RSD = 0.02
# Quantile accuracy: rank error at most 1 / accuracy of the group's rows.
QUANTILE_ACCURACY = 10_000


def approx_distinct_per_key(df: DataFrame, key: str, value: str, out: str) -> DataFrame:
    """Estimated number of distinct ``value`` per ``key``."""
    return df.groupBy(key).agg(
        F.approx_count_distinct(value, rsd=DISTINCT_RSD).cast("long").alias(out)
    )


def approx_quantiles(df: DataFrame, key: str, value: str) -> DataFrame:
    """Per key: row count, approximate median and 95th percentile of ``value``."""
    q = F.percentile_approx(value, [0.5, 0.95], QUANTILE_ACCURACY)
    return (
        df.groupBy(key)
        .agg(F.count(F.lit(1)).cast("long").alias("rows"), q.alias("_q"))
        .select(key, "rows", F.col("_q")[0].alias("p50"), F.col("_q")[1].alias("p95"))
    )


def heavy_hitters(df: DataFrame, key: str, min_share: float = 0.01) -> DataFrame:
    """Keys holding at least ``min_share`` of all rows, with their share.

    Counting per key combines map-side, so the shuffle carries one row per key and task.
    The per-key counts (one row per key) are checkpointed, so the total and the shares
    both read them back instead of scanning the rows twice. The share is exact.
    """
    counts = materialize(df.groupBy(key).agg(F.count(F.lit(1)).alias("_n")))
    total = counts.select(F.sum("_n")).scalar()
    return counts.select(key, (F.col("_n") / total).alias("share")).where(
        F.col("share") >= min_share
    )
