"""Finding when a tester's or a device's performance changed its level for good.

A tester's rows are taken relative to the mean performance of their devices, and a device's relative
to that of their testers, so that a changed product mix is no change of level. The daily means of one
key are a series as long as its calendar; each is cut into periods on its own, in parallel.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from oeelens.functions.columns import exact_mean, exact_sum, mean_from_exact_sum
from oeelens.operators.joins import dimension_join
from oeelens.operators.kpis import LEVEL_KEYS

SHORTEST_PERIOD = 7
# A cut must lower the squared deviations by this many times the noise and the log of the length.
CUT_PENALTY = 3.0
PERIODS = (
    "level string, key string, start_date date, end_date date, days bigint, avg_relative double, ratio_to_previous double"
)


def level_cuts(values: np.ndarray, shortest: int = SHORTEST_PERIOD, penalty: float = CUT_PENALTY) -> list[int]:
    """Where to cut ``values`` so that deviations from the periods' means, plus a price per cut, are least.

    The noise in the price is half the mean squared step from one value to the next, which a few
    changes of level hardly affect. Of equal totals the fewest cuts win, then the earliest.
    """
    count = len(values)
    if count < 2 * shortest:
        return []
    price = penalty * np.log(count) * (np.diff(values) ** 2).mean() / 2
    shifted = values - values[0]
    sums, squares = (np.concatenate([[0.0], np.cumsum(x)]) for x in (shifted, shifted**2))
    rounding = 1e-12 * squares[-1]
    # The least total from each place to the end, its number of cuts, and the end of its first period.
    total, cuts, end = np.full(count + 1, np.inf), np.zeros(count + 1, int), np.full(count + 1, count)
    total[count] = 0.0
    for start in range(count - shortest, -1, -1):
        ends = np.arange(start + shortest, count + 1)
        deviations = squares[ends] - squares[start] - (sums[ends] - sums[start]) ** 2 / (ends - start)
        more = (ends < count).astype(int)
        totals = deviations + price * more + total[ends]
        equal = np.nonzero(totals <= totals.min() + rounding)[0]
        chosen = equal[np.argmin((cuts[ends] + more)[equal])]
        total[start], cuts[start], end[start] = totals[chosen], (cuts[ends] + more)[chosen], ends[chosen]
    found, place = [], end[0]
    while place < count:
        found.append(int(place))
        place = end[place]
    return found


def _periods(days: pd.DataFrame) -> pd.DataFrame:
    days = days.sort_values("date", ignore_index=True)
    edges = [0, *level_cuts(days["relative"].to_numpy()), len(days)]
    rows, previous = [], None
    for first, after in zip(edges, edges[1:]):
        mean = float(days["relative"][first:after].mean())
        ratio = mean / previous if previous else None
        rows.append((days["level"][0], days["key"][0], days["date"][first], days["date"][after - 1], after - first, mean, ratio))
        previous = mean
    columns = ["level", "key", "start_date", "end_date", "days", "avg_relative", "ratio_to_previous"]
    return pd.DataFrame(rows, columns=columns).astype({"ratio_to_previous": float})


def relative_days(eligible: DataFrame, level: str, partner: str) -> DataFrame:
    """``level``, ``key``, ``date`` and ``relative``, the mean of performance over that of the rows' partners.

    Rows whose partner has a mean of 0 are left out. Rows are summed per tester, device and date first.
    """
    key, other = LEVEL_KEYS[level], LEVEL_KEYS[partner]
    usual = eligible.groupBy(other).agg(exact_mean("performance").alias("usual"))
    cells = eligible.groupBy(key, other, "date").agg(F.sum("performance").alias("total"), F.count("performance").alias("rows"))
    known = dimension_join(cells, usual, [other]).where(F.col("usual") != 0)
    days = known.groupBy(F.lit(level).alias("level"), F.col(key).alias("key"), "date")
    return days.agg(mean_from_exact_sum(exact_sum(F.col("total") / F.col("usual")), F.sum("rows")).alias("relative"))


def level_periods(eligible: DataFrame) -> DataFrame:
    """One row per period in which a tester or device kept its level of performance.

    ``days`` counts the dates with rows, ``avg_relative`` is their mean, and ``ratio_to_previous``
    compares it with the period before. Series shorter than two shortest periods are one period.
    """
    days = relative_days(eligible, "tester", "device").union(relative_days(eligible, "device", "tester"))
    return days.groupBy("level", "key").applyInPandas(_periods, PERIODS)
