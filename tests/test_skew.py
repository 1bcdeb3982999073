"""A device with half of all rows and a tester with a third: results stay exact, and the
KPI aggregation combines map-side so the hot keys never travel as raw rows."""

from __future__ import annotations

import random

import pandas as pd
import pytest
from pyspark.sql import functions as F

from oeelens.operators import kpis, metrics

FACT = (
    "date date, tester_id string, device string, avg_test_time_sec double, units_tested bigint, "
    "units_out bigint, planned_prod_min double, unplanned_downtime_min double, loaded_at timestamp"
)


def hot_rows(n=3000, seed=7):
    rng = random.Random(seed)
    rows = []
    for i in range(n):
        device = "DHOT" if i % 2 == 0 else f"D{rng.randint(1, 40):02d}"
        tester = "THOT" if i % 3 == 0 else f"T{rng.randint(1, 60):03d}"
        tested = rng.randint(50, 500)
        planned = float(rng.choice([1380, 1440]))
        rows.append(
            (
                pd.Timestamp("2026-01-01") + pd.Timedelta(days=rng.randint(0, 60)),
                tester,
                device,
                rng.choice([1.5, 2.0, 2.5, 3.0]),
                tested,
                rng.randint(0, tested),
                planned,
                float(rng.randint(0, 300)),
                pd.Timestamp("2026-03-05"),
            )
        )
    return rows


@pytest.fixture(scope="module")
def hot(spark, tmp_path_factory):
    rows = hot_rows()
    folder = tmp_path_factory.mktemp("hot")
    fact = spark.createDataFrame([(r[0].date(), *r[1:8], r[8].to_pydatetime()) for r in rows], FACT)
    targets = [("DHOT", 2.0)] + [(f"D{i:02d}", 1.0 + i / 20) for i in range(1, 41)]
    devices = spark.createDataFrame(targets, "device string, test_time_sec_target double")
    # Written as Parquet so the planner sees real table sizes, as with stored tables.
    fact.write.parquet(str(folder / "fact"))
    devices.write.parquet(str(folder / "devices"))
    return rows, spark.read.parquet(str(folder / "fact")), spark.read.parquet(str(folder / "devices")), dict(targets)


def brute_force(rows, targets, key_index):
    frame = pd.DataFrame(rows, columns=["date", "tester_id", "device", "t", "tested", "out", "planned", "down", "loaded"])
    frame["target"] = frame["device"].map(targets)
    frame["availability"] = (frame["planned"] - frame["down"]) / frame["planned"]
    frame["performance"] = (frame["target"] / frame["t"]).clip(upper=1.2)
    frame["yield"] = frame["out"] / frame["tested"]
    frame["oee"] = frame["availability"] * frame["performance"] * frame["yield"]
    key = ["tester_id", "device"][key_index]
    return frame.groupby(key).agg(avg_oee=("oee", "mean"), units=("tested", "sum"), n=("oee", "count"))


def test_hot_keys_give_exact_kpis(spark, hot):
    rows, fact, devices, targets = hot
    eligible = metrics.kpi_eligible_rows(metrics.oee_metrics(fact, devices))
    summary = {(r["level"], r["key"]): r for r in kpis.kpi_summaries(eligible).collect()}
    for level, idx in (("tester", 0), ("device", 1)):
        want = brute_force(rows, targets, idx)
        assert len([k for k in summary if k[0] == level]) == len(want)
        for key, w in want.iterrows():
            got = summary[(level, key)]
            assert got["avg_oee"] == pytest.approx(w["avg_oee"], abs=1e-11)
            assert got["total_units_tested"] == w["units"] and got["oee_samples"] == w["n"]
    ranks = sorted(r["oee_rank"] for r in summary.values() if r["level"] == "device")
    assert ranks[0] == 1 and len(ranks) == 41


def test_aggregation_is_partial_before_the_shuffle(spark, hot):
    _, fact, devices, _ = hot
    eligible = metrics.kpi_eligible_rows(metrics.oee_metrics(fact, devices))
    plan = kpis.group_kpis(eligible, "device")._jdf.queryExecution().executedPlan().toString()
    lines = plan.splitlines()
    exchange = next(i for i, line in enumerate(lines) if "Exchange hashpartitioning(device" in line)
    partial = [i for i, line in enumerate(lines) if "HashAggregate" in line and "partial_sum" in line]
    assert partial and partial[0] > exchange  # printed top-down: the partial step feeds the shuffle
    assert "BroadcastHashJoin" in plan


def test_hot_device_daily_windows_hold_days_not_rows(spark, hot):
    from oeelens.operators import trends

    _, fact, devices, _ = hot
    eligible = metrics.kpi_eligible_rows(metrics.oee_metrics(fact, devices))
    runs = trends.low_runs(eligible, "device", threshold=2.0, min_days=1)
    hot_run = runs.where(F.col("device") == "DHOT").collect()
    days = eligible.where(F.col("device") == "DHOT").select("date").distinct().count()
    assert sum(r["days"] for r in hot_run) == days
