"""Jobs that leave tables behind: restartable landing load, merge, history, quarantine."""

from __future__ import annotations

import glob
import os

from pyspark.sql import functions as F
from oeelens.jobs import runs
from oeelens.operators import history, metrics, quality
from oeelens.plans import fact_writes, landing_load
from oeelens.sources import tables


def rows_of(df):
    return sorted(map(tuple, df.collect()), key=str)


def test_stopped_landing_load_resumes_without_duplicates(spark, sf001, tmp_path):
    files, rows = tables.landing_files(spark, sf001), tables.landing_rows(spark, sf001)
    whole = landing_load.incremental_load(files, rows, str(tmp_path / "whole"), days_per_chunk=10)
    root = str(tmp_path / "stopped")
    partial = landing_load.incremental_load(files, rows, root, days_per_chunk=10, max_chunks=2)
    assert 0 < partial.count() < whole.count()
    # A chunk written but not yet recorded in the ledger, as after a crash between the two.
    ledger_chunks = sorted(os.listdir(os.path.join(root, "ledger")))
    assert ledger_chunks == ["chunk=0", "chunk=1"]
    resumed = landing_load.incremental_load(files, rows, root, days_per_chunk=10)
    assert rows_of(resumed) == rows_of(whole)
    again = landing_load.incremental_load(files, rows, root, days_per_chunk=10)
    assert again.count() == whole.count()
    assert resumed.groupBy("file_name").agg(F.countDistinct("arrived_at").alias("n")).where("n > 1").count() == 0
    skipped = spark.read.parquet(os.path.join(root, "skipped"))
    assert skipped.count() == files.count() - files.select("file_name").distinct().count()


def test_crash_after_data_before_ledger_is_repaired(spark, sf001, tmp_path):
    files, rows = tables.landing_files(spark, sf001), tables.landing_rows(spark, sf001)
    root = str(tmp_path / "crash")
    landing_load.incremental_load(files, rows, root, days_per_chunk=10, max_chunks=1)
    # Simulate a crash that wrote chunk 1's rows but not its ledger entry: write stray rows.
    stray = landing_load.typed_rows(rows.limit(5)).select(*landing_load.TYPED_COLUMNS)
    stray.write.mode("overwrite").parquet(os.path.join(root, "typed", "chunk=1"))
    resumed = landing_load.incremental_load(files, rows, root, days_per_chunk=10)
    whole = landing_load.incremental_load(files, rows, str(tmp_path / "whole"), days_per_chunk=10)
    assert rows_of(resumed) == rows_of(whole)


def test_merge_rerun_leaves_table_unchanged(spark, sf001, out_dir):
    first = rows_of(runs.fact_restatement_merge(spark, sf001, out_dir))
    second = rows_of(runs.fact_restatement_merge(spark, sf001, out_dir))
    assert first == second
    fact = tables.fact(spark, sf001)
    merged = spark.read.parquet(os.path.join(out_dir, "fact"))
    remerged = fact_writes.write_merged_fact(merged, os.path.join(out_dir, "again"), incoming=fact)
    assert rows_of(remerged) == first


def test_merge_sorts_once(spark, sf001):
    plan = history.merge_restatements(tables.fact(spark, sf001))._jdf.queryExecution().executedPlan().toString()
    assert sum("Sort [" in line for line in plan.splitlines()) == 1


def test_upsert_rewrites_only_the_dates_it_holds(spark, sf001, out_dir):
    fact = tables.fact(spark, sf001).where("date is null or date < '2026-01-08'")
    fact = fact.unionByName(fact.limit(3).withColumn("date", F.lit(None).cast("date")))
    first = rows_of(fact_writes.upsert_fact(fact, out_dir))
    assert first == rows_of(history.merge_restatements(fact))

    def files():
        return {f: os.path.getmtime(f) for f in glob.glob(f"{out_dir}/date=*/*.parquet")}

    before, day = files(), F.lit("2026-01-03").cast("date")
    later = fact.where(F.col("date") == day).limit(1).withColumns(
        {"units_out": F.lit(7).cast(fact.schema["units_out"].dataType), "loaded_at": F.col("loaded_at") + F.expr("interval 9 days")}
    )
    restated = fact_writes.upsert_fact(spark.createDataFrame(later.collect(), fact.schema), out_dir)
    assert restated.where("units_out = 7").where(F.col("date") == day).count() >= 1
    assert restated.count() == len(first)
    after = files()
    assert {f for f in before if after.get(f) != before[f]} == {f for f in before if "date=2026-01-03" in f}


def test_history_rewrite_replaces_only_its_month(spark, sf001, out_dir):
    history = runs.kpi_history_write(spark, sf001, out_dir)
    before = rows_of(history.where(F.col("month") != F.lit("2026-03-01").cast("date")))
    months = {r[0].isoformat() for r in history.select("month").distinct().collect()}
    assert len(months) == 12
    fact = tables.fact(spark, sf001)
    ok = quality.trusted_rows(quality.classify(fact)).select(*fact.columns)
    eligible = metrics.kpi_eligible_rows(metrics.with_oee_factors(metrics.device_target_join(ok, tables.devices(spark, sf001))))
    # Rewrite March from only its first week: March shrinks, every other month stays.
    march_week = eligible.where(F.col("date").between(F.lit("2026-03-01").cast("date"), F.lit("2026-03-07").cast("date")))
    after = fact_writes.write_kpi_history(march_week, os.path.join(out_dir, "kpi_history"), months=["2026-03-01"])
    assert rows_of(after.where(F.col("month") != F.lit("2026-03-01").cast("date"))) == before
    march = after.where(F.col("month") == F.lit("2026-03-01").cast("date"))
    assert march.agg(F.sum("oee_samples")).collect()[0][0] == 2 * march_week.count()


def test_quarantine_table_written(spark, sf001, out_dir):
    q = runs.quarantine_rows(spark, sf001, out_dir)
    assert q.count() == quality.classify(tables.fact(spark, sf001)).where("quality_flag <> 'OK'").count()
    assert os.path.isdir(os.path.join(out_dir, "quarantine"))


def test_full_run_writes_every_output(spark, sf001, out_dir):
    kpi = runs.oee_full_run(spark, sf001, out_dir)
    assert kpi.count() > 0
    for part in ("status", "kpis", "bottom", "row_counts"):
        assert os.path.isdir(os.path.join(out_dir, part))
    counts = spark.read.parquet(os.path.join(out_dir, "row_counts")).collect()[0]
    assert counts["eligible_rows"] == kpi.where("level = 'tester'").agg(F.sum("oee_samples")).collect()[0][0]
