"""Global ranks and positions without a single-partition window.

``rank() OVER (ORDER BY v DESC)`` with no partition key moves every row to one task. Here
rows are first cut into fixed-width buckets of ``v``; each bucket is ranked on its own
(in parallel), and the number of rows in all higher buckets is added. The bucket counts
are one row per bucket (at most ``buckets + 1`` per group), a proven bound, so that
small table is broadcast back. Equal values always share a bucket, so ties rank alike.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

# Trusted OEE lies in [0, 1.2]; 1,200 buckets are 0.001 wide.
DEFAULT_RANGE = (0.0, 1.2)
DEFAULT_BUCKETS = 1200


def _bucket(value: str, lo: float, hi: float, buckets: int) -> Column:
    v = F.col(value)
    raw = F.floor((v - F.lit(lo)) / F.lit(hi - lo) * F.lit(buckets))
    clipped = F.when(raw < 0, F.lit(0)).when(raw > buckets - 1, F.lit(buckets - 1)).otherwise(raw)
    return F.when(v.isNull(), F.lit(-1)).otherwise(clipped).cast("int")


def ranked_by_value(
    df: DataFrame,
    value: str,
    out: str,
    *,
    then_by: Sequence[Column] = (),
    partition_by: Sequence[str] = (),
    method: str = "rank",
    value_range: tuple[float, float] = DEFAULT_RANGE,
    buckets: int = DEFAULT_BUCKETS,
) -> DataFrame:
    """Add ``out``: position by ``value`` descending (nulls last) within ``partition_by``.

    ``method="rank"`` gives competition ranks (1, 1, 3) on ``value`` alone;
    ``method="row_number"`` gives 1..n, breaking ties by ``then_by``. Values outside
    ``value_range`` are still ordered correctly; they only share an edge bucket.
    """
    lo, hi = value_range
    parts = list(partition_by)
    keyed = df.withColumn("_bucket", _bucket(value, lo, hi, buckets))
    counts = keyed.groupBy(*parts, "_bucket").agg(F.count(F.lit(1)).alias("_n"))
    higher = (
        Window.partitionBy(*parts)
        .orderBy(F.desc("_bucket"))
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    offsets = counts.select(
        *parts, "_bucket", F.coalesce(F.sum("_n").over(higher), F.lit(0)).alias("_offset")
    )
    if not parts:
        offsets = F.broadcast(offsets)
    order = [F.col(value).desc_nulls_last(), *then_by]
    within = Window.partitionBy(*parts, "_bucket").orderBy(*order)
    local = F.rank() if method == "rank" else F.row_number()
    return (
        keyed.withColumn("_local", local.over(within))
        .join(offsets, on=[*parts, "_bucket"], how="inner")
        .withColumn(out, (F.col("_local") + F.col("_offset")).cast("long"))
        .drop("_bucket", "_local", "_offset")
    )
