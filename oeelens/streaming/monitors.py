"""Live monitors over the fact and the landed files, as Structured Streaming queries.

Each monitor reads an append-only stream and keeps its result exactly once across
restarts:

* aggregates are Spark's own stateful streaming aggregations, emitted in ``update`` mode
  to a ``foreachBatch`` sink that writes the batch's updated groups under
  ``updates/batch_id=<n>``. A batch replayed after a failure carries the same id and
  overwrites its own folder, so nothing is counted twice; the current value of a group
  is its row from the latest batch, and ``compaction`` keeps the number of folders in bounds;
* row outputs (late rows) use the Parquet file sink, whose commit log is exactly-once;
* progress lives in the checkpoint folder given by the caller.

No stream here keeps a whole-table mean: a missing test time makes its row MISSING_DATA.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark import StorageLevel
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from oeelens.functions.columns import (
    BAD_DATA,
    MISSING_DATA,
    OK,
    exact_sum,
    mean_from_exact_sum,
)
from oeelens.operators import metrics
from oeelens.operators.landing import DELIVERY, needs_quarantine, typed_rows
from oeelens.operators.quality import quality_label
from oeelens.plans.landing_load import TYPED_COLUMNS, typed_schema
from oeelens.plans.outputs import read_if_exists
from oeelens.streaming.compaction import current_updates


def _batch_writer(path: str) -> Callable[[DataFrame, int], None]:
    def write(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(f"{path}/batch_id={batch_id}")

    return write


def _start(stream: DataFrame, checkpoint: str, *, sink: Callable | None = None, path: str | None = None,
           mode: str = "append", available_now: bool = True, name: str | None = None) -> StreamingQuery:
    writer = stream.writeStream.option("checkpointLocation", checkpoint).outputMode(mode)
    if name:
        writer = writer.queryName(name)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    if sink is not None:
        return writer.foreachBatch(sink).start()
    return writer.format("parquet").option("path", path).start()


def stream_label() -> Column:
    """OK, MISSING_DATA or BAD_DATA without a mean fill: a null test time is missing."""
    return quality_label()


def is_late(grace_days: int = 2) -> Column:
    """Loaded after the test day plus ``grace_days`` full days."""
    deadline = F.col("date").cast("timestamp_ntz") + F.make_interval(days=F.lit(grace_days + 1))
    return F.col("loaded_at").cast("timestamp_ntz") > deadline


# --- daily tester heartbeat ---------------------------------------------------------


def start_daily_heartbeat(
    fact_stream: DataFrame,
    devices: DataFrame,
    out_dir: str,
    checkpoint_dir: str,
    grace_days: int = 2,
    available_now: bool = True,
) -> list[StreamingQuery]:
    """Start the heartbeat aggregation and the late-row output.

    No watermark is set, because a row must count however late it arrives; the state
    holds one small row per (date, tester), which grows with the calendar, not the rows.
    """
    ok = fact_stream.withColumn("quality_flag", stream_label()).where(F.col("quality_flag") == OK)
    joined = metrics.with_oee_factors(metrics.device_target_join(ok.drop("quality_flag"), devices))
    partial = joined.groupBy("date", "tester_id").agg(
        exact_sum("availability").alias("availability_sum"),
        F.count("availability").alias("availability_n"),
        exact_sum("oee").alias("oee_sum"),
        F.count("oee").alias("oee_n"),
        F.sum("units_tested").alias("units_tested"),
        F.sum("units_out").alias("units_out"),
        F.count(F.lit(1)).alias("rows"),
    )
    heartbeat = _start(
        partial,
        f"{checkpoint_dir}/heartbeat",
        sink=_batch_writer(f"{out_dir}/updates"),
        mode="update",
        available_now=available_now,
    )
    late = _start(
        fact_stream.where(is_late(grace_days)),
        f"{checkpoint_dir}/late",
        path=f"{out_dir}/late_rows",
        available_now=available_now,
    )
    return [heartbeat, late]


def daily_heartbeat_table(current: DataFrame) -> DataFrame:
    """The heartbeat's figures from the current row of each date and tester."""
    return current.select(
        "date",
        "tester_id",
        mean_from_exact_sum("availability_sum", "availability_n").alias("avg_availability"),
        mean_from_exact_sum("oee_sum", "oee_n").alias("avg_oee"),
        F.col("units_tested").cast("long").alias("units_tested"),
        F.col("units_out").cast("long").alias("units_out"),
        F.col("rows").cast("long").alias("rows"),
    )


def run_daily_heartbeat(fact_stream: DataFrame, devices: DataFrame, out_dir: str, checkpoint_dir: str) -> DataFrame:
    """Process everything available, then return the current heartbeat table."""
    for q in start_daily_heartbeat(fact_stream, devices, out_dir, checkpoint_dir):
        q.awaitTermination()
    spark = fact_stream.sparkSession
    current = current_updates(spark, out_dir, ("date", "tester_id"))
    if current is None:
        return spark.createDataFrame(
            [],
            "date date, tester_id string, avg_availability double, avg_oee double, "
            "units_tested bigint, units_out bigint, rows bigint",
        )
    return daily_heartbeat_table(current)


# --- quality monitor ------------------------------------------------------------------


def start_quality_monitor(
    fact_stream: DataFrame,
    out_dir: str,
    checkpoint_dir: str,
    available_now: bool = True,
) -> StreamingQuery:
    """Labelled row counts per load day.

    The state is one row per load day and is never dropped, so rows that arrive with an old
    load time are counted however late they are.
    """
    label = stream_label()
    # The load time is a wall-clock time without a zone, so its day is the same in any session.
    counts = (
        fact_stream.groupBy(F.to_date(F.col("loaded_at").cast("timestamp_ntz")).alias("load_day"))
        .agg(
            F.count(F.lit(1)).alias("rows"),
            F.count_if(label == OK).alias("ok_rows"),
            F.count_if(label == MISSING_DATA).alias("missing_rows"),
            F.count_if(label == BAD_DATA).alias("bad_rows"),
        )
    )
    return _start(
        counts,
        f"{checkpoint_dir}/quality",
        sink=_batch_writer(f"{out_dir}/updates"),
        mode="update",
        available_now=available_now,
    )


def run_quality_monitor(fact_stream: DataFrame, out_dir: str, checkpoint_dir: str) -> DataFrame:
    start_quality_monitor(fact_stream, out_dir, checkpoint_dir).awaitTermination()
    spark = fact_stream.sparkSession
    current = current_updates(spark, out_dir, ("load_day",))
    if current is None:
        return spark.createDataFrame(
            [], "load_day date, rows bigint, ok_rows bigint, missing_rows bigint, bad_rows bigint"
        )
    return current.select(
        F.col("load_day").cast("date").alias("load_day"),
        *[F.col(c).cast("long").alias(c) for c in ("rows", "ok_rows", "missing_rows", "bad_rows")],
    )


# --- landing ingest -------------------------------------------------------------------


def _ingest_batch(out_dir: str) -> Callable[[DataFrame, int], None]:
    """Record a batch's first deliveries in the ledger, then append their typed lines.

    The ledger slice is written first and read back to pick the lines, so the batch's
    grouping runs once; the batch (bounded by the source's files per trigger) is kept in
    memory or on local disk while its two reads run. A replayed batch id rewrites the
    same ledger slice and the same typed and quarantine folders.
    """

    def ingest(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        ledger_path = f"{out_dir}/ledger"
        earlier_ledger = read_if_exists(spark, ledger_path)
        batch.persist(StorageLevel.MEMORY_AND_DISK)
        try:
            deliveries = batch.groupBy("file_name").agg(F.min("arrived_at").alias("arrived_at"))
            if earlier_ledger is not None:
                # A file's first delivery may go on in this batch; any other delivery adds nothing.
                earlier = earlier_ledger.where(F.col("batch_id") < batch_id)
                earlier = earlier.groupBy("file_name").agg(F.min("arrived_at").alias("loaded"))
                deliveries = deliveries.join(earlier, on="file_name", how="left").select(
                    "file_name", F.coalesce("loaded", "arrived_at").alias("arrived_at")
                )
            slice_path = f"{ledger_path}/batch_id={batch_id}"
            deliveries.write.mode("overwrite").parquet(slice_path)
            lines = batch.join(spark.read.parquet(slice_path), on=list(DELIVERY), how="left_semi")
            typed_path = f"{out_dir}/typed/batch_id={batch_id}"
            typed_rows(lines).select(*TYPED_COLUMNS).write.mode("overwrite").parquet(typed_path)
        finally:
            batch.unpersist()
        written = spark.read.parquet(typed_path)
        written.where(needs_quarantine(written)).write.mode("overwrite").parquet(
            f"{out_dir}/quarantine/batch_id={batch_id}"
        )

    return ingest


def start_landing_ingest(
    landing_stream: DataFrame, out_dir: str, checkpoint_dir: str, available_now: bool = True
) -> StreamingQuery:
    """Append each file name's first delivery, typed, to ``typed``; later ones add nothing."""
    return _start(
        landing_stream,
        f"{checkpoint_dir}/ingest",
        sink=_ingest_batch(out_dir),
        available_now=available_now,
    )


def run_landing_ingest(landing_stream: DataFrame, out_dir: str, checkpoint_dir: str) -> DataFrame:
    start_landing_ingest(landing_stream, out_dir, checkpoint_dir).awaitTermination()
    spark = landing_stream.sparkSession
    typed = read_if_exists(spark, f"{out_dir}/typed")
    if typed is None:
        return spark.createDataFrame([], typed_schema(spark))
    return typed.select(*TYPED_COLUMNS)
