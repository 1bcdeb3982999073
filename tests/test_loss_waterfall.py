"""The OEE loss waterfall: hand-computed minutes and the split that sums back to planned time."""

from __future__ import annotations

import os
from datetime import date

import pytest
from pyspark.sql import functions as F

from oeelens.jobs import trends as trend_jobs
from oeelens.operators import trends

ELIGIBLE_DDL = (
    "date date, tester_id string, planned_prod_min double, availability double, "
    "performance double, yield double, oee double"
)

# Made-up trusted rows: date, tester, planned, availability, performance, yield, oee.
ROWS = [
    # 300 min down, half speed on the 700 left (350 lost), 20 % of 350 scrapped (70).
    (date(2026, 1, 5), "T1", 1000.0, 0.7, 0.5, 0.8, 0.28),
    # Faster than target: performance capped at 1.2 gives a negative speed loss.
    (date(2026, 1, 20), "T1", 500.0, 1.0, 1.2, 1.0, 1.2),
    # Same tester, next month: kept apart.
    (date(2026, 2, 1), "T1", 100.0, 0.5, 1.0, 0.5, 0.25),
    # Down the whole day: every planned minute is downtime, nothing is produced.
    (date(2026, 1, 31), "T2", 200.0, 0.0, 1.0, 0.0, 0.0),
]


def _by_key(df):
    return {(r["month"], r["tester_id"]): r.asDict() for r in df.collect()}


def test_hand_computed_minutes(spark):
    eligible = spark.createDataFrame(ROWS, ELIGIBLE_DDL)
    got = _by_key(trends.loss_waterfall(eligible))
    assert set(got) == {(date(2026, 1, 1), "T1"), (date(2026, 2, 1), "T1"), (date(2026, 1, 1), "T2")}

    jan = got[(date(2026, 1, 1), "T1")]
    assert jan["rows"] == 2
    assert jan["planned_min"] == pytest.approx(1500.0, abs=1e-9)
    assert jan["downtime_loss_min"] == pytest.approx(300.0, abs=1e-9)
    assert jan["speed_loss_min"] == pytest.approx(350.0 - 100.0, abs=1e-9)
    assert jan["quality_loss_min"] == pytest.approx(70.0, abs=1e-9)
    assert jan["productive_min"] == pytest.approx(280.0 + 600.0, abs=1e-9)
    assert jan["weighted_oee"] == pytest.approx(880.0 / 1500.0, abs=1e-12)

    feb = got[(date(2026, 2, 1), "T1")]
    assert (feb["downtime_loss_min"], feb["speed_loss_min"]) == pytest.approx((50.0, 0.0), abs=1e-9)
    assert (feb["quality_loss_min"], feb["productive_min"]) == pytest.approx((25.0, 25.0), abs=1e-9)

    down = got[(date(2026, 1, 1), "T2")]
    assert down["downtime_loss_min"] == pytest.approx(200.0, abs=1e-9)
    assert down["productive_min"] == pytest.approx(0.0, abs=1e-9)
    assert down["weighted_oee"] == pytest.approx(0.0, abs=1e-12)


def test_same_result_whatever_the_partitioning(spark):
    eligible = spark.createDataFrame(ROWS * 50, ELIGIBLE_DDL)
    one = trends.loss_waterfall(eligible.coalesce(1)).orderBy("month", "tester_id").collect()
    many = trends.loss_waterfall(eligible.repartition(7)).orderBy("month", "tester_id").collect()
    assert one == many


def test_losses_sum_to_planned_minutes_on_the_tables(spark, data_root):
    for folder in ("sf0.001", "odd"):
        tables_dir = os.path.join(data_root, folder)
        if not os.path.isdir(tables_dir):
            continue
        result = trend_jobs.oee_loss_waterfall(spark, tables_dir)
        parts = (
            F.col("downtime_loss_min")
            + F.col("speed_loss_min")
            + F.col("quality_loss_min")
            + F.col("productive_min")
        )
        worst = result.agg(F.max(F.abs(parts - F.col("planned_min")) / F.col("planned_min"))).first()[0]
        assert worst is None or worst < 1e-9, folder
