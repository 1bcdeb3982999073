"""Current rows from the update folders that a running monitor leaves behind, and their compaction.

A monitor writes the groups that a batch changed to ``updates/batch_id=<n>``. Compaction writes the
latest row of each group to ``compacted/through=<n>``, which then stands for all batches up to
``n``: readers open that table and only the later folders. It deletes and overwrites no update, so a
stopped compaction leaves the former state in force, and updates that arrive meanwhile count. Folders
that a finished compaction stands for may be removed by whoever looks after the storage.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from oeelens.plans.outputs import finished_slices, read_if_exists


def latest_groups(updates: DataFrame, keys: Sequence[str]) -> DataFrame:
    """The row of each group from its latest batch, with ``updates``, the number of rows written for it."""
    counted = updates if "updates" in updates.columns else updates.withColumn("updates", F.lit(1).cast("long"))
    values = [c for c in counted.columns if c not in (*keys, "batch_id", "updates")]
    latest = counted.groupBy(*keys).agg(
        F.max_by(F.struct(*values), "batch_id").alias("_v"), F.max("batch_id").alias("batch_id"), F.sum("updates").alias("updates")
    )
    return latest.select(*keys, *[F.col(f"_v.{c}").alias(c) for c in values], "batch_id", "updates")


def _compacted(spark: SparkSession, root: str) -> tuple[int, DataFrame | None]:
    """The latest finished compaction and the last batch it stands for, or -1 and None."""
    found = {int(path.rpartition("=")[2]): path for path in finished_slices(spark, f"{root}/compacted")}
    return (max(found), spark.read.parquet(found[max(found)])) if found else (-1, None)


def current_updates(spark: SparkSession, root: str, keys: Sequence[str], through: int | None = None) -> DataFrame | None:
    """The current row of each group, or as of batch ``through``; None if nothing has been written."""
    covered, base = _compacted(spark, root)
    updates = read_if_exists(spark, f"{root}/updates")
    if updates is None:
        return base
    newer = updates.where(F.col("batch_id") > covered).withColumn("updates", F.lit(1).cast("long"))
    if through is not None:
        newer = newer.where(F.col("batch_id") <= through)
    return latest_groups(newer if base is None else newer.unionByName(base), keys)


def compact_updates(spark: SparkSession, root: str, keys: Sequence[str], running: bool = True) -> None:
    """Compact all finished batches; while the stream is ``running``, its newest may still be in the making."""
    updates = read_if_exists(spark, f"{root}/updates")
    newest = None if updates is None else updates.agg(F.max("batch_id")).first()[0]
    if newest is None:
        return
    through = newest - 1 if running else newest
    if through > _compacted(spark, root)[0] and not updates.where(F.col("batch_id") <= through).isEmpty():
        current_updates(spark, root, keys, through).write.mode("overwrite").parquet(f"{root}/compacted/through={through}")
