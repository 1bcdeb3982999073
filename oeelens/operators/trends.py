"""Time-based views of the trusted rows: daily and weekly series, runs, rolling means, trends.

Every job first aggregates to one row per (key, day) or (key, week) with partial
aggregation, and only then applies windows partitioned by the key. A window partition is
therefore one key's calendar (a few hundred rows a year), never its fact rows, so a
device that holds a third of the fact costs no more than any other.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from oeelens.functions.columns import (
    day_number,
    exact_mean,
    exact_sum,
    mean_from_exact_sum,
    week_start,
)
from oeelens.functions.columns import fixed_point as fixed_point_of
from oeelens.operators.quality import MEASURES, any_null, quality_label
from oeelens.operators.validation import gate_status, missing_rate


def daily_heartbeat(metrics: DataFrame, key: str = "tester_id") -> DataFrame:
    """Per (date, key): mean availability and OEE of known values, units and rows."""
    return metrics.groupBy("date", key).agg(
        exact_mean("availability").alias("avg_availability"),
        exact_mean("oee").alias("avg_oee"),
        F.sum("units_tested").cast("long").alias("units_tested"),
        F.sum("units_out").cast("long").alias("units_out"),
        F.count(F.lit(1)).cast("long").alias("rows"),
    )


def group_means(eligible: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Per group: mean OEE, performance and yield, units tested and samples."""
    return eligible.groupBy(*keys).agg(
        exact_mean("oee").alias("avg_oee"),
        exact_mean("performance").alias("avg_performance"),
        exact_mean("yield").alias("avg_yield"),
        F.sum("units_tested").cast("long").alias("total_units_tested"),
        F.count(F.lit(1)).cast("long").alias("samples"),
    )


def weekly_device_yield(eligible: DataFrame, min_samples: int = 30) -> DataFrame:
    """Weekly mean yield per device, for weeks with at least ``min_samples`` rows."""
    weekly = eligible.withColumn("week_start", week_start()).groupBy("week_start", "device").agg(
        exact_mean("yield").alias("avg_yield"),
        F.count(F.lit(1)).cast("long").alias("samples"),
        F.sum("units_tested").cast("long").alias("units_tested"),
    )
    return weekly.where(F.col("samples") >= min_samples)


def week_over_week(eligible: DataFrame, key: str = "tester_id") -> DataFrame:
    """Weekly mean OEE per key, the mean of the calendar week before, and the change."""
    weekly = (
        eligible.withColumn("week_start", week_start())
        .groupBy(key, "week_start")
        .agg(exact_mean("oee").alias("avg_oee"))
    )
    prior_week = Window.partitionBy(key).orderBy(day_number("week_start")).rangeBetween(-7, -7)
    with_prev = weekly.withColumn("prev_avg_oee", F.max("avg_oee").over(prior_week))
    return with_prev.withColumn("change", F.col("avg_oee") - F.col("prev_avg_oee"))


def performance_drift(
    eligible: DataFrame,
    keys: Sequence[str] = ("tester_id", "device"),
    weeks_back: int = 4,
    min_weeks: int = 2,
    ratio: float = 0.9,
) -> DataFrame:
    """Weeks whose mean performance falls below ``ratio`` times the prior weeks' mean."""
    weekly = (
        eligible.withColumn("week_start", week_start())
        .groupBy(*keys, "week_start")
        .agg(exact_mean("performance").alias("avg_perf"))
    )
    prior = (
        Window.partitionBy(*keys)
        .orderBy(day_number("week_start"))
        .rangeBetween(-7 * weeks_back, -7)
    )
    with_base = weekly.withColumns(
        {
            "_n": F.count("avg_perf").over(prior),
            "baseline": mean_from_exact_sum(exact_sum("avg_perf").over(prior), F.count("avg_perf").over(prior)),
        }
    )
    drifted = with_base.where(
        (F.col("_n") >= min_weeks) & (F.col("avg_perf") < F.lit(ratio) * F.col("baseline"))
    )
    return drifted.select(
        *keys,
        "week_start",
        "avg_perf",
        "baseline",
        (F.lit(1.0) - F.col("avg_perf") / F.col("baseline")).alias("drop"),
    )


def low_runs(
    eligible: DataFrame, key: str, threshold: float = 0.70, min_days: int = 3
) -> DataFrame:
    """Maximal runs of consecutive dates with daily mean OEE below ``threshold``.

    Gaps and islands: for the low days of one key, day number minus the day's position is
    constant exactly within a run of consecutive dates.
    """
    daily = eligible.groupBy(key, "date").agg(exact_mean("oee").alias("daily_oee"))
    low = daily.where(F.col("daily_oee") < threshold)
    order = Window.partitionBy(key).orderBy("date")
    islands = low.withColumn("_island", day_number() - F.row_number().over(order))
    runs = islands.groupBy(key, "_island").agg(
        F.min("date").alias("start_date"),
        F.max("date").alias("end_date"),
        F.count(F.lit(1)).cast("int").alias("days"),
        exact_mean("daily_oee").alias("avg_oee"),
    )
    return runs.where(F.col("days") >= min_days).drop("_island")


def recurring_downtime(metrics: DataFrame, threshold: float = 0.85, min_days: int = 3) -> DataFrame:
    """(tester, week) with at least ``min_days`` dates of daily availability below threshold."""
    daily = metrics.groupBy("tester_id", "date").agg(
        exact_mean("availability").alias("daily_availability")
    )
    low = daily.where(F.col("daily_availability") < threshold)
    weekly = low.withColumn("week_start", week_start()).groupBy("tester_id", "week_start").agg(
        F.count(F.lit(1)).cast("int").alias("low_days"),
        F.min("daily_availability").alias("min_availability"),
    )
    return weekly.where(F.col("low_days") >= min_days)


FACTORS = ("availability", "performance", "yield")


def dominant_loss(eligible: DataFrame, key: str = "tester_id") -> DataFrame:
    """Per key: mean of each OEE factor and the factor with the lowest mean (first on ties)."""
    means = eligible.groupBy(key).agg(*[exact_mean(f).alias(f"avg_{f}") for f in FACTORS])
    lowest = F.least(*[F.col(f"avg_{f}") for f in FACTORS])
    driver = F.when(F.col("avg_availability") == lowest, F.lit("availability")).when(
        F.col("avg_performance") == lowest, F.lit("performance")
    ).otherwise(F.lit("yield"))
    return means.withColumn("driver", driver)


def rolling_mean_oee(eligible: DataFrame, key: str = "tester_id", days: int = 7) -> DataFrame:
    """Per (key, date with rows): mean OEE of the rows dated in the trailing ``days`` days."""
    daily = eligible.groupBy(key, "date").agg(
        exact_sum("oee").alias("_sum"), F.count("oee").alias("_n")
    )
    trailing = Window.partitionBy(key).orderBy(day_number()).rangeBetween(-(days - 1), 0)
    return daily.select(
        key,
        "date",
        mean_from_exact_sum(F.sum("_sum").over(trailing), F.sum("_n").over(trailing)).alias(
            f"avg_oee_{days}d"
        ),
        F.sum("_n").over(trailing).cast("long").alias(f"rows_{days}d"),
    )


def oee_trend(eligible: DataFrame, key: str = "tester_id") -> DataFrame:
    """Least-squares slope of daily mean OEE against the day number, per key."""
    daily = eligible.groupBy(key, "date").agg(exact_mean("oee").alias("daily_oee"))
    fitted = daily.groupBy(key).agg(
        F.regr_slope("daily_oee", day_number().cast("double")).alias("slope"),
        F.count(F.lit(1)).cast("long").alias("n_days"),
        F.min("date").alias("first_date"),
        F.max("date").alias("last_date"),
    )
    return fitted.where(F.col("n_days") >= 2)


def daily_gate(filled_fact: DataFrame, warn_pct: float = 0.5, fail_pct: float = 2.0) -> DataFrame:
    """The missing-value gate computed separately for each test date (after the mean fill)."""
    per_date = filled_fact.groupBy("date").agg(
        F.count(F.lit(1)).cast("long").alias("rows"),
        F.count_if(any_null(MEASURES)).cast("long").alias("missing_rows"),
        F.count_if(quality_label() == "BAD_DATA").cast("long").alias("bad_rows"),
    )
    rate = missing_rate(F.col("missing_rows"), F.col("rows"))
    return per_date.withColumns(
        {"core_missing_pct": rate, "status": gate_status(rate, warn_pct, fail_pct)}
    )


def performance_spread(eligible: DataFrame) -> DataFrame:
    """Per device: how far its testers' mean performances lie apart, and the worst tester."""
    per_pair = eligible.groupBy("device", "tester_id").agg(
        exact_mean("performance").alias("perf")
    )
    return per_pair.groupBy("device").agg(
        F.count(F.lit(1)).cast("long").alias("testers"),
        F.min("perf").alias("min_perf"),
        F.max("perf").alias("max_perf"),
        (F.max("perf") - F.min("perf")).alias("spread"),
        F.min_by("tester_id", F.struct("perf", "tester_id")).alias("worst_tester"),
    )


def downtime_anomalies(
    metrics: DataFrame,
    history_days: int = 28,
    min_history: int = 7,
    z_limit: float = 3.0,
) -> DataFrame:
    """Score each tester-day's downtime share against the tester's trailing history.

    The day's share is unplanned downtime over planned time summed over its trusted rows.
    Its score is a z-score against the daily shares of the previous ``history_days``
    calendar days (the day itself excluded); a day is anomalous when at least
    ``min_history`` history days exist and the score exceeds ``z_limit``, or the history is
    flat and the day rises above it.
    """
    daily = metrics.groupBy("tester_id", "date").agg(
        (F.sum("unplanned_downtime_min") / F.sum("planned_prod_min")).alias("downtime_share"),
        F.sum("unplanned_downtime_min").alias("downtime_min"),
        F.count(F.lit(1)).cast("long").alias("rows"),
    )
    history = (
        Window.partitionBy("tester_id").orderBy(day_number()).rangeBetween(-history_days, -1)
    )
    scored = daily.withColumns(
        {
            "history_days": F.count("downtime_share").over(history).cast("long"),
            "history_mean": F.avg("downtime_share").over(history),
            "history_std": F.stddev_samp("downtime_share").over(history),
        }
    )
    z = F.when(
        F.col("history_std") > 0,
        (F.col("downtime_share") - F.col("history_mean")) / F.col("history_std"),
    )
    return scored.withColumn("z_score", z).withColumn(
        "is_anomaly",
        F.coalesce(
            (F.col("history_days") >= min_history)
            & F.when(F.col("history_std") > 0, F.col("z_score") > z_limit).otherwise(
                F.col("downtime_share") > F.col("history_mean")
            ),
            F.lit(False),
        ),
    )


def weighted_kpis(eligible: DataFrame, key: str = "tester_id") -> DataFrame:
    """Per key: ratio-of-sums yield and availability beside the unweighted mean OEE.

    The floor KPIs average row ratios, so a short day counts as much as a full one.
    Summing units and minutes first weighs each row by its volume instead.
    """
    sums = eligible.groupBy(key).agg(
        F.sum("units_tested").cast("long").alias("units_tested"),
        F.sum("units_out").cast("long").alias("units_out"),
        F.sum("planned_prod_min").cast("double").alias("planned_min"),
        F.sum("unplanned_downtime_min").cast("double").alias("downtime_min"),
        exact_mean("oee").alias("mean_oee"),
        F.count(F.lit(1)).cast("long").alias("samples"),
    )
    return sums.withColumns(
        {
            "weighted_yield": F.when(F.col("units_tested") > 0, F.col("units_out") / F.col("units_tested")),
            "weighted_availability": F.when(
                F.col("planned_min") > 0,
                (F.col("planned_min") - F.col("downtime_min")) / F.col("planned_min"),
            ),
        }
    )


def changeover_loss(eligible: DataFrame, key: str = "tester_id") -> DataFrame:
    """Per tester: mean daily OEE on days it ran one device against days it ran several.

    Each (tester, date) is first reduced to its daily mean OEE and its number of distinct
    devices, so a tester's days, not its rows, are compared.
    """
    daily = eligible.groupBy(key, "date").agg(
        exact_mean("oee").alias("daily_oee"),
        F.count_distinct("device").alias("_devices"),
    )
    single = F.col("_devices") == 1
    per_key = daily.groupBy(key).agg(
        F.count_if(single).cast("long").alias("single_device_days"),
        F.count_if(~single).cast("long").alias("changeover_days"),
        mean_from_exact_sum(
            F.sum(F.when(single, fixed_point_of("daily_oee"))), F.count_if(single)
        ).alias("single_device_oee"),
        mean_from_exact_sum(
            F.sum(F.when(~single, fixed_point_of("daily_oee"))), F.count_if(~single)
        ).alias("changeover_oee"),
    )
    return per_key.withColumn("changeover_loss", F.col("single_device_oee") - F.col("changeover_oee"))


def late_row_drift(eligible: DataFrame, grace_days: int = 2) -> DataFrame:
    """Per (month, tester): mean OEE from rows loaded by the month's close against all rows.

    A row is on time when it was loaded no later than ``grace_days`` full days after the
    last day of its test month; drift is the all-rows mean minus the on-time mean.
    """
    month = F.trunc(F.col("date"), "month")
    close = F.add_months(month, 1).cast("timestamp_ntz") + F.make_interval(days=F.lit(grace_days))
    on_time = F.col("loaded_at").cast("timestamp_ntz") < close
    scored = eligible.withColumns({"month": month, "_on_time": on_time, "_fp": fixed_point_of("oee")})
    per_key = scored.groupBy("month", "tester_id").agg(
        F.count(F.lit(1)).cast("long").alias("rows"),
        F.count_if(~F.col("_on_time")).cast("long").alias("late_rows"),
        mean_from_exact_sum(F.sum("_fp"), F.count("oee")).alias("avg_oee_all"),
        mean_from_exact_sum(
            F.sum(F.when(F.col("_on_time"), F.col("_fp"))), F.count_if(F.col("_on_time"))
        ).alias("avg_oee_on_time"),
    )
    return per_key.withColumn("drift", F.col("avg_oee_all") - F.col("avg_oee_on_time"))


def _exact_total(x: str | Column) -> Column:
    # Sum of fixed-point integers turned back into a double: independent of row order.
    return mean_from_exact_sum(exact_sum(x), F.lit(1))


def loss_waterfall(eligible: DataFrame, key: str = "tester_id") -> DataFrame:
    """Per (month, key): planned minutes split into downtime, speed and quality losses.

    Each row's planned minutes divide exactly into

    * downtime loss   = planned x (1 - availability), the unplanned downtime;
    * speed loss      = planned x availability x (1 - performance), running slower than
      target (negative when faster, since performance is capped above 1);
    * quality loss    = planned x availability x performance x (1 - yield);
    * productive time = planned x OEE,

    which sum back to the planned minutes. Summing minutes (not averaging ratios) weighs
    each row by its planned time, so ``weighted_oee`` is productive over planned minutes.
    """
    planned = F.col("planned_prod_min").cast("double")
    running = planned * F.col("availability")
    at_speed = running * F.col("performance")
    minutes = {
        "_planned": planned,
        "_downtime": planned - running,
        "_speed": running - at_speed,
        "_quality": at_speed - at_speed * F.col("yield"),
        "_productive": planned * F.col("oee"),
    }
    month = F.trunc(F.col("date"), "month").alias("month")
    per_key = eligible.withColumns(minutes).groupBy(month, key).agg(
        F.count(F.lit(1)).cast("long").alias("rows"),
        _exact_total("_planned").alias("planned_min"),
        _exact_total("_downtime").alias("downtime_loss_min"),
        _exact_total("_speed").alias("speed_loss_min"),
        _exact_total("_quality").alias("quality_loss_min"),
        _exact_total("_productive").alias("productive_min"),
    )
    return per_key.withColumn(
        "weighted_oee",
        F.when(F.col("planned_min") > 0, F.col("productive_min") / F.col("planned_min")),
    )


def yield_control(trusted: DataFrame) -> DataFrame:
    """Weekly yield per device against control limits that allow for the week's units.

    Rows are trusted rows without exact repeats. A week's yield is measured in standard errors of
    a yield at the device's overall mean; the limits lie three times the usual step between
    neighbouring weeks from that mean, so neither a small week nor a device that always varies
    more than chance raises a signal. ``weeks_below`` counts the weeks in a row, up to this one,
    with a yield below the mean. A device with one week, or without failed or without good
    units, has no limits.
    """
    weekly = trusted.groupBy("device", week_start("date").alias("week_start")).agg(
        F.sum("units_tested").cast("long").alias("units_tested"), F.sum("units_out").cast("long").alias("units_out")
    )
    device = Window.partitionBy("device")
    in_order = device.orderBy("week_start")
    centre, share = F.col("centre"), F.col("yield")
    charted = (
        weekly.withColumn("yield", F.col("units_out") / F.col("units_tested"))
        .withColumn("centre", F.sum("units_out").over(device) / F.sum("units_tested").over(device))
        .withColumn("error", F.sqrt(centre * (1 - centre) / F.col("units_tested")))
        .withColumn("z", F.when(F.col("error") > 0, (share - centre) / F.col("error")))
        .withColumn("step", F.abs(F.col("z") - F.lag("z").over(in_order)))
        .withColumn("week", F.row_number().over(in_order))
        .withColumn("last_not_below", F.max(F.when(share >= centre, F.col("week"))).over(in_order))
    )
    whole = in_order.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    width = 3 * F.avg("step").over(whole) / 1.128 * F.col("error")
    limits = charted.withColumn("lower_limit", centre - width).withColumn("upper_limit", centre + width)
    signal = F.when(share < F.col("lower_limit"), "LOW").when(share > F.col("upper_limit"), "HIGH")
    below = F.col("week") - F.coalesce("last_not_below", F.lit(0))
    return limits.withColumn("signal", signal).withColumn("weeks_below", below.cast("long"))
