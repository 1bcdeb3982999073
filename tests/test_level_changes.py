"""Periods of constant performance: the cuts against all possible ones, and a tester that slows down."""

from __future__ import annotations

from datetime import date, timedelta
from itertools import combinations

import numpy as np
import pytest

from oeelens.operators.level_changes import level_cuts, level_periods


def best_cuts(values, shortest, penalty):
    """The best of all ways to cut ``values``."""
    n = len(values)
    price = penalty * np.log(n) * np.mean(np.diff(values) ** 2) / 2
    found = []
    for count in range(n // shortest):
        for cuts in combinations(range(1, n), count):
            edges = [0, *cuts, n]
            if all(b - a >= shortest for a, b in zip(edges, edges[1:])):
                off = sum(((values[a:b] - values[a:b].mean()) ** 2).sum() for a, b in zip(edges, edges[1:]))
                found.append((round(off + price * count, 9), count, list(cuts)))
    return min(found)[2]


@pytest.mark.parametrize("seed", range(30))
def test_cuts_are_the_best_of_all(seed):
    rng = np.random.default_rng(seed)
    values = np.round(rng.normal(scale=0.1, size=15) + np.repeat(rng.integers(0, 3, 5), 3), seed % 3)
    assert level_cuts(values, 2, 1.0) == best_cuts(values, 2, 1.0)


def test_constant_and_short_series_stay_whole():
    assert level_cuts(np.full(100, 0.7)) == []
    assert level_cuts(np.array([1.0] * 6 + [9.0] * 7)) == []
    assert level_cuts(np.array([1.0] * 7 + [9.0] * 7), penalty=0.0) == [7]
    assert level_cuts(np.array([])) == []


def test_a_tester_that_slows_down(spark):
    """T1 loses half its speed on day 20; T2 to T5 run the same device unchanged. Days without rows don't count."""
    start = date(2026, 1, 1)
    days = [start + timedelta(n) for n in range(41) if n != 5]
    rows = [("T1", "D1", d, 0.8 if n < 20 else 0.4) for n, d in enumerate(days)]
    rows += [(f"T{t}", "D1", d, 0.8) for t in range(2, 6) for d in days]
    # A device that never performs is no measure for its testers.
    rows += [("T9", "D9", start, 0.0)]
    eligible = spark.createDataFrame(rows, "tester_id string, device string, date date, performance double")
    found = {(r["level"], r["key"], r["start_date"]): r for r in level_periods(eligible).collect()}
    usual = (0.8 * 180 + 0.4 * 20) / 200
    before, after = found["tester", "T1", start], found["tester", "T1", days[20]]
    assert (before["end_date"], before["days"], before["ratio_to_previous"]) == (days[19], 20, None)
    assert (after["end_date"], after["days"]) == (days[-1], 20)
    assert before["avg_relative"] == pytest.approx(0.8 / usual)
    assert after["ratio_to_previous"] == pytest.approx(0.5)
    assert [k for k in found if k[1] == "T2"] == [("tester", "T2", start)]
    assert not [k for k in found if k[1] in ("T9", "D9")]
    # Against T1's own mean of 0.6, one in five rows of the device falls from 4/3 to 2/3.
    device = [found["device", "D1", day]["avg_relative"] for day in (start, days[20])]
    assert device == [pytest.approx(16 / 15), pytest.approx(14 / 15)]


def test_no_rows(spark):
    none = spark.createDataFrame([], "tester_id string, device string, date date, performance double")
    assert level_periods(none).count() == 0
