"""Properties checked on generated rows: ranks, labels, metric bounds, totals, merges."""

from __future__ import annotations

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from oeelens.operators import history, kpis, metrics, quality
from oeelens.operators.ranking import ranked_by_value

SETTINGS = settings(max_examples=12, deadline=None, suppress_health_check=list(HealthCheck))

values = st.one_of(st.none(), st.sampled_from([0.0, 0.5, 0.85, 1.2]), st.floats(-1.0, 2.0, allow_nan=False))


@SETTINGS
@given(st.lists(st.tuples(st.sampled_from("ab"), values), min_size=1, max_size=40))
def test_bucketed_rank_equals_brute_force(spark, rows):
    df = spark.createDataFrame([(i, g, v) for i, (g, v) in enumerate(rows)], "id int, g string, v double")
    got = {r["id"]: r["r"] for r in ranked_by_value(df, "v", "r", partition_by=("g",)).collect()}
    for i, (g, v) in enumerate(rows):
        peers = [w for h, w in rows if h == g]
        if v is None:
            want = 1 + sum(1 for w in peers if w is not None)
        else:
            want = 1 + sum(1 for w in peers if w is not None and w > v)
        assert got[i] == want
    flat = {r["id"]: r["r"] for r in ranked_by_value(df, "v", "r").collect()}
    for i, (_, v) in enumerate(rows):
        if v is not None:
            assert flat[i] == 1 + sum(1 for _, w in rows if w is not None and w > v)


def test_row_number_breaks_ties_in_order(spark):
    df = spark.createDataFrame([("k1", 0.5, 10), ("k2", 0.5, 20), ("k3", 0.9, 1), ("k4", 0.5, 20)], "k string, v double, u bigint")
    out = ranked_by_value(df, "v", "pos", then_by=(F.desc("u"), F.asc("k")), method="row_number")
    assert [r["k"] for r in out.orderBy("pos").collect()] == ["k3", "k2", "k4", "k1"]


measure = st.one_of(st.none(), st.integers(-5, 120))
fact_rows = st.lists(
    st.tuples(
        st.sampled_from(["T1", "T2", "t1"]),
        st.sampled_from(["DA", "DB", "DX"]),
        st.one_of(st.none(), st.floats(0.0, 6.0, allow_nan=False)),
        measure,
        measure,
        st.one_of(st.none(), st.floats(-10.0, 1500.0, allow_nan=False)),
        st.one_of(st.none(), st.floats(-10.0, 1500.0, allow_nan=False)),
        st.integers(0, 3),
    ),
    min_size=1,
    max_size=30,
)
FACT = (
    "date date, tester_id string, device string, avg_test_time_sec double, units_tested bigint, "
    "units_out bigint, planned_prod_min double, unplanned_downtime_min double, loaded_at timestamp"
)


def make_fact(spark, rows):
    data = [
        (None, t, d, a, u, o, p, w, None) for (t, d, a, u, o, p, w, _) in rows
    ]
    df = spark.createDataFrame(data, FACT)
    days = F.element_at(F.array(*[F.lit(f"2026-01-0{i + 1}") for i in range(4)]), F.lit(1))
    return df.withColumn("date", F.to_date(days)).withColumn(
        "loaded_at", F.to_timestamp(F.lit("2026-01-05 00:00:00"))
    )


def dims(spark):
    return spark.createDataFrame([("DA", 2.0), ("DB", 0.0)], "device string, test_time_sec_target double")


@SETTINGS
@given(fact_rows)
def test_labels_partition_rows_and_metrics_stay_in_bounds(spark, rows):
    fact = make_fact(spark, rows)
    labelled = quality.classify(fact)
    counts = {r["quality_flag"]: r["count"] for r in labelled.groupBy("quality_flag").count().collect()}
    assert sum(counts.values()) == len(rows) and set(counts) <= {"OK", "MISSING_DATA", "BAD_DATA"}
    m = metrics.oee_metrics(fact, dims(spark))
    bounds = m.agg(F.min("oee"), F.max("oee"), F.count("*")).collect()[0]
    assert bounds[2] == counts.get("OK", 0)
    assert bounds[0] is None or (bounds[0] >= 0.0 and bounds[1] <= 1.2 + 1e-12)


@SETTINGS
@given(fact_rows)
def test_kpi_levels_balance_and_ignore_partitioning(spark, rows):
    fact = make_fact(spark, rows)
    eligible = metrics.kpi_eligible_rows(metrics.oee_metrics(fact, dims(spark)))
    summary = kpis.kpi_summaries(eligible)
    balance = kpis.totals_balance(summary, eligible).collect()[0]
    assert balance["balanced"] or balance["eligible_rows"] == 0
    spread = sorted(map(tuple, kpis.kpi_summaries(eligible.repartition(5)).collect()))
    single = sorted(map(tuple, kpis.kpi_summaries(eligible.coalesce(1)).collect()))
    assert spread == single


@SETTINGS
@given(fact_rows)
def test_restatement_merge_is_idempotent(spark, rows):
    fact = make_fact(spark, rows)
    once = history.merge_restatements(fact)
    twice = history.merge_restatements(once, fact)
    key = ["date", "tester_id", "device"]
    assert once.count() == fact.select(*key).distinct().count()
    assert sorted(map(tuple, once.collect()), key=str) == sorted(map(tuple, twice.collect()), key=str)
