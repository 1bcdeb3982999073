"""Loads of the stored fact that are stopped and repeated, and targets revised in mid-month."""

from __future__ import annotations

from datetime import date, datetime

import pytest

from oeelens.operators.history import merge_restatements, target_in_force
from oeelens.plans import fact_loads

FACT = (
    "date date, tester_id string, device string, avg_test_time_sec double, units_tested long, units_out long, "
    "planned_prod_min double, unplanned_downtime_min double, loaded_at timestamp"
)


def row(day, tester, units, month, at=5):
    return (date(2026, 1, day), tester, "D1", 2.0, units, units, 1000.0, 0.0, datetime(2026, month, at))


# Made up for the test: date 1 is restated in February, date 2 gets a late row, date 3 stays as it is.
ROWS = [row(1, "T1", 10, 1), row(1, "T1", 11, 1, 6), row(1, "T2", 20, 1), row(2, "T1", 30, 1), row(3, "T1", 40, 1)]
LATER = [row(1, "T1", 9, 2), row(1, "T1", 8, 2, 6), row(2, "T2", 31, 2), row(2, "T2", 31, 2)]


def test_a_load_stopped_midway_is_repeated(spark, tmp_path, monkeypatch):
    root, fact = str(tmp_path), spark.createDataFrame(ROWS + LATER, FACT)
    write = fact_loads.write_table

    def stopped(df, path, *partitions):
        if "changes/load=2026-02" in path:
            raise RuntimeError("stopped")
        return write(df, path, *partitions)

    monkeypatch.setattr(fact_loads, "write_table", stopped)
    with pytest.raises(RuntimeError):
        fact_loads.load_by_month(fact, root)
    first = merge_restatements(spark.createDataFrame(ROWS, FACT))
    assert sorted(fact_loads.stored_fact(spark, root).select(*fact.columns).collect()) == sorted(first.collect())

    monkeypatch.setattr(fact_loads, "write_table", write)
    for _ in range(2):  # repeating finished loads changes nothing
        changes = sorted(map(tuple, fact_loads.load_by_month(fact, root).collect()))
        january, february = date(2026, 1, 1), date(2026, 2, 1)
        assert changes == [
            (january, date(2026, 1, 1), 2, 0, 2),
            (january, date(2026, 1, 2), 1, 0, 1),
            (january, date(2026, 1, 3), 1, 0, 1),
            (february, date(2026, 1, 1), 0, 1, 2),
            (february, date(2026, 1, 2), 1, 0, 2),
        ]
        stored = fact_loads.stored_fact(spark, root).select(*fact.columns)
        assert sorted(stored.collect()) == sorted(merge_restatements(fact).collect())


def test_a_revised_target_leaves_earlier_dates_alone(spark):
    fact = spark.createDataFrame([(date(2026, 1, d), name) for name in ("D1", "D2") for d in (9, 10, 11)], "date date, device string")
    # Made-up revisions: in the evening of the 10th, and at midnight, which belongs to the next day.
    targets = [("D1", 2.0, datetime(2026, 1, 1)), ("D1", 3.0, datetime(2026, 1, 10, 22)), ("D2", 5.0, datetime(2026, 1, 11))]
    devices = spark.createDataFrame(targets, "device string, test_time_sec_target double, updated_at timestamp")
    found = {(r["device"], r["date"].day): r["test_time_sec_target"] for r in target_in_force(fact, devices).collect()}
    assert found == {("D1", 9): 2.0, ("D1", 10): 3.0, ("D1", 11): 3.0, ("D2", 9): None, ("D2", 10): None, ("D2", 11): 5.0}
