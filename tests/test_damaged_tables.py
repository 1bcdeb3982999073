"""Reports on tables that lack columns, hold other types or can't be read, and approximate profiles.

The damaged tables are made up for the tests.
"""

from __future__ import annotations

import os

import pytest
from pyspark.sql import functions as F

from oeelens.jobs import history
from oeelens.sources import tables


def test_estimated_devices_are_near_the_exact_count(spark, sf001):
    exact = tables.fact(spark, sf001).groupBy("tester_id").agg(F.count_distinct("device").alias("exact"))
    found = history.approx_distinct_devices_per_tester(spark, sf001)
    rows = found.withColumnRenamed("tester_id", "of").join(exact, F.col("of").eqNullSafe(F.col("tester_id"))).collect()
    assert len(rows) == exact.count()
    assert all(abs(r.devices - r.exact) <= 0.1 * r.exact for r in rows)


def test_quantiles_are_values_of_about_the_right_rank(spark, sf001):
    from oeelens.operators import quality

    ok = quality.trusted_rows(quality.classify(tables.fact(spark, sf001))).select("device", "avg_test_time_sec").toPandas()
    times = {device: group["avg_test_time_sec"] for device, group in ok.groupby("device", dropna=False)}
    for row in history.approx_test_time_quantiles(spark, sf001).where("device is not null").collect():
        own = times[row.device]
        assert row.rows == len(own)
        for share, value in ((0.5, row.p50), (0.95, row.p95)):
            assert (own < value).mean() - 0.01 <= share <= (own <= value).mean() + 0.01
