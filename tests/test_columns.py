"""Column expressions: safe ratios, capping, rounding, bands and landed-text parsing."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from oeelens.functions import columns as C


def one(spark, expr, value, ddl="v double"):
    return spark.createDataFrame([(value,)], ddl).select(expr.alias("r")).collect()[0]["r"]


@pytest.mark.parametrize("den,want", [(0.0, None), (-2.0, None), (None, None), (4.0, 0.25)])
def test_safe_divide_needs_a_positive_denominator(spark, den, want):
    got = spark.createDataFrame([(1.0, den)], "n double, d double").select(C.safe_divide("n", "d")).collect()[0][0]
    assert got == want


@pytest.mark.parametrize("target,actual,want", [(3.0, 1.0, 1.2), (-1.0, 1.0, 0.0), (0.0, 2.0, 0.0), (None, 2.0, None), (1.0, 2.0, 0.5)])
def test_performance_is_capped_and_floored(spark, target, actual, want):
    df = spark.createDataFrame([(target, actual)], "test_time_sec_target double, avg_test_time_sec double")
    assert df.select(C.performance()).collect()[0][0] == want


@pytest.mark.parametrize("mean,band", [(0.84996, "GREEN"), (0.8499, "YELLOW"), (0.6999, "RED"), (None, "NO_DATA"), (float("nan"), "NO_DATA")])
def test_band_uses_the_rounded_percentage(spark, mean, band):
    assert one(spark, C.oee_band(C.as_percent("v")), mean) == band


@pytest.mark.parametrize("x,want", [(0.125, 0.12), (0.135, 0.14), (1.015, 1.01), (2.5, 2.5)])
def test_rounding_is_half_to_even(spark, x, want):
    assert one(spark, C.round_half_even_2("v"), x) == pytest.approx(want)


def test_exact_mean_ignores_row_order(spark):
    values = [(0.1 * i % 1.0,) for i in range(1000)]
    df = spark.createDataFrame(values, "v double")
    a = df.repartition(7).agg(C.exact_mean("v")).collect()[0][0]
    b = df.coalesce(1).orderBy(F.desc("v")).agg(C.exact_mean("v")).collect()[0][0]
    assert a == b and a == pytest.approx(sum(v for (v,) in values) / 1000, abs=1e-12)


LANDED = "file_name string, arrived_at timestamp, line_no bigint, date string, tester_id string, device string, " \
    "avg_test_time_sec string, units_tested string, units_out string, planned_prod_min string, " \
    "unplanned_downtime_min string, extra_fields string"


def landed(spark, rows):
    full = [("f.csv", None, i + 1, *r, None) for i, r in enumerate(rows)]
    return spark.createDataFrame(full, LANDED)
