"""The full batch run: validate, gate, label, measure and release the KPI tables.

Every output is written under one run folder:

* ``status``      - one verdict per dataset, in run order;
* ``kpis``        - tester and device KPI tables, partitioned by ``level``;
* ``bottom``      - the five worst testers and devices;
* ``row_counts``  - metric rows before and after the KPI filter.

When any dataset fails validation, only the status table is written and the KPI result
is empty. The KPI plan reads the fact once: the row counts are observed while the KPI
table is written, not computed by extra scans.
"""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from oeelens.functions.columns import OK
from oeelens.operators import kpis, metrics, quality
from oeelens.operators.validation import DatasetContract
from oeelens.plans.outputs import write_table
from oeelens.plans.release import release_decision, status_report

KPI_SCHEMA = T.StructType(
    [
        T.StructField("level", T.StringType()),
        T.StructField("key", T.StringType()),
        T.StructField("avg_oee", T.DoubleType()),
        T.StructField("avg_yield", T.DoubleType()),
        T.StructField("total_units_tested", T.LongType()),
        T.StructField("oee_samples", T.LongType()),
        T.StructField("avg_oee_pct", T.DoubleType()),
        T.StructField("avg_yield_pct", T.DoubleType()),
        T.StructField("oee_band", T.StringType()),
        T.StructField("oee_rank", T.LongType()),
    ]
)


@dataclass
class RunResult:
    status: DataFrame
    released: bool
    kpis: DataFrame
    bottom: DataFrame | None = None
    row_counts: DataFrame | None = None


def parse_fact_date(fact: DataFrame) -> DataFrame:
    """The fact with ``date`` as a date; text that is not an ISO date becomes null."""
    if isinstance(fact.schema["date"].dataType, T.StringType):
        return fact.withColumn("date", F.try_to_date(F.trim("date"), "yyyy-MM-dd"))
    return fact.withColumn("date", F.col("date").cast("date"))


def full_run(
    spark: SparkSession,
    frames: Mapping[str, DataFrame | None],
    contracts: Mapping[str, DatasetContract],
    run_order: tuple[str, ...],
    out_dir: str,
    fact_name: str = "oee",
    devices_name: str = "devices",
    bottom_n: int = 5,
) -> RunResult:
    report = status_report(spark, frames, contracts, run_order)
    status = write_table(report, f"{out_dir}/status")
    fact, devices = frames.get(fact_name), frames.get(devices_name)
    decision = release_decision(status, fact, devices, run_order).collect()[0]
    if not decision["released"]:
        return RunResult(status, False, spark.createDataFrame([], KPI_SCHEMA))

    contract = contracts[fact_name]
    labelled = quality.classify(
        metrics.drop_stale_target(parse_fact_date(fact)), contract.mean_filled(fact.columns)
    )
    joined = metrics.with_oee_factors(metrics.device_target_join(labelled, devices))
    before, after = Observation("metric_rows"), Observation("eligible_rows")
    ok = joined.where(F.col("quality_flag") == OK).observe(
        before, F.count(F.lit(1)).alias("rows"), F.sum("units_tested").alias("units")
    )
    eligible = metrics.kpi_eligible_rows(ok).observe(
        after, F.count(F.lit(1)).alias("rows"), F.sum("units_tested").alias("units")
    )
    summaries = kpis.kpi_summaries(eligible)
    kpi_table = write_table(summaries, f"{out_dir}/kpis", partition_by=("level",)).select(
        *[f.name for f in KPI_SCHEMA.fields]
    )
    counts = spark.createDataFrame(
        [
            (
                int(before.get["rows"] or 0),
                int(after.get["rows"] or 0),
                int(before.get["units"] or 0),
                int(after.get["units"] or 0),
            )
        ],
        "metric_rows bigint, eligible_rows bigint, metric_units bigint, eligible_units bigint",
    )
    row_counts = write_table(counts, f"{out_dir}/row_counts")
    bottom = kpis.bottom_of_level(kpi_table, kpis.TESTER, bottom_n).select(
        F.lit(kpis.TESTER).alias("level"), "pos", F.col("tester_id").alias("key"), *kpis.REPORT_COLUMNS
    ).unionByName(
        kpis.bottom_of_level(kpi_table, kpis.DEVICE, bottom_n).select(
            F.lit(kpis.DEVICE).alias("level"), "pos", F.col("device").alias("key"), *kpis.REPORT_COLUMNS
        )
    )
    bottom_table = write_table(bottom, f"{out_dir}/bottom")
    return RunResult(status, True, kpi_table, bottom_table, row_counts)
