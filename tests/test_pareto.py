"""Downtime Pareto per site and week: ranks, running totals and the vital few, by hand."""

from __future__ import annotations

import datetime as dt

import pytest

from oeelens.operators.dimensions import downtime_pareto

D = dt.date

# (date, tester_id, unplanned_downtime_min); 2026-03-02 is a Monday, 2026-03-08 its Sunday.
TRUSTED = [
    (D(2026, 3, 2), "A1", 30.0),
    (D(2026, 3, 8), "A1", 20.0),
    (D(2026, 3, 3), "A2", 30.0),
    (D(2026, 3, 4), "A3", 30.0),
    (D(2026, 3, 4), "A4", 10.0),
    (D(2026, 3, 9), "A1", 7.0),
    (D(2026, 3, 2), "B1", 8.0),
    (D(2026, 3, 2), "B2", 2.0),
    (D(2026, 3, 5), "C1", 0.0),
    (D(2026, 3, 5), "C2", 0.0),
    (D(2026, 3, 6), "X9", 5.0),
]
SITES = [("A1", "A"), ("A2", "A"), ("A3", "A"), ("A4", "A"), ("B1", "B"), ("B2", "B"),
         ("C1", "C"), ("C2", "C")]

W1, W2 = D(2026, 3, 2), D(2026, 3, 9)
# (site, week, tester) -> (rows, downtime, rank, cumulative, share, vital_few)
EXPECTED = {
    ("A", W1, "A1"): (2, 50.0, 1, 50.0, 50 / 120, True),
    ("A", W1, "A2"): (1, 30.0, 2, 80.0, 80 / 120, True),
    ("A", W1, "A3"): (1, 30.0, 2, 110.0, 110 / 120, True),
    ("A", W1, "A4"): (1, 10.0, 4, 120.0, 1.0, False),
    ("A", W2, "A1"): (1, 7.0, 1, 7.0, 1.0, True),
    # B2 starts exactly at 80 % of the site's downtime, so it is not among the vital few.
    ("B", W1, "B1"): (1, 8.0, 1, 8.0, 0.8, True),
    ("B", W1, "B2"): (1, 2.0, 2, 10.0, 1.0, False),
    ("C", W1, "C1"): (1, 0.0, 1, 0.0, None, False),
    ("C", W1, "C2"): (1, 0.0, 1, 0.0, None, False),
    (None, W1, "X9"): (1, 5.0, 1, 5.0, 1.0, True),
}


def test_downtime_pareto_by_hand(spark):
    trusted = spark.createDataFrame(TRUSTED, "date date, tester_id string, unplanned_downtime_min double")
    registry = spark.createDataFrame(SITES, "tester_id string, site string")
    got = {
        (r["site"], r["week_start"], r["tester_id"]): (
            r["rows"], r["downtime_min"], r["downtime_rank"], r["cumulative_downtime_min"],
            r["cumulative_share"], r["vital_few"],
        )
        for r in downtime_pareto(trusted, registry).collect()
    }
    assert got.keys() == EXPECTED.keys()
    for key, want in EXPECTED.items():
        rows, down, rank, cum, share, vital = got[key]
        assert (rows, down, rank, cum, vital) == (want[0], want[1], want[2], want[3], want[5]), key
        assert share == (None if want[4] is None else pytest.approx(want[4], abs=1e-12)), key
