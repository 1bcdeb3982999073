"""Exact and approximate vector search against a comparison with every row."""

from __future__ import annotations

import math
from fractions import Fraction

import numpy as np
import pytest
from pyspark.sql import functions as F

from oeelens.llm import blocks, pivot_index
from oeelens.llm.pivot_index import nearest_by_pivots
from oeelens.llm.segment_search import segment_statistics, top_inner_products

SCHEMA = "vec_id long, embedding array<float>, label int, size string, vector int"
NAN, INF = float("nan"), float("inf")


@pytest.fixture(scope="module")
def rows():
    """Invented vectors in loose groups, with copies, ties and rows that can't take part."""
    rng = np.random.default_rng(4)
    centres = rng.normal(size=(12, 24))
    vectors = [(centres[i % 12] + rng.normal(size=24)).astype(np.float32).tolist() for i in range(900)]
    vectors += [vectors[0]] * 30 + [None, [], [0.0] * 24, [NAN] + [1.0] * 23, [INF] * 24, [None] + [1.0] * 23]
    vectors += [[1.0, 2.0], [2.0, 1.0], [-1.0, 0.5]]
    return [(i, v, 1, "x", 2) for i, v in enumerate(vectors)] + [(None, vectors[3], 1, "x", 2)]


def expected(rows, score, k, takes_part):
    able = [(i, v) for i, v, *_ in rows if v and all(x is not None and math.isfinite(x) for x in v) and takes_part(v)]
    out = {}
    for n, (i, v) in enumerate(able):
        if i is not None and i % 10 == 0:
            others = [(-score(v, w), j is None, j or 0) for m, (j, w) in enumerate(able) if m != n and len(w) == len(v)]
            out[i] = [(None if none else j, -s) for s, none, j in sorted(others)[:k]]
    return out


def collected(result):
    out = {}
    for r in sorted(result.collect(), key=lambda r: r["rank"]):
        out.setdefault(r.query_id, []).append((r.vec_id, r.score))
        assert len(out[r.query_id]) == r["rank"]
    return out


@pytest.fixture()
def small_blocks(monkeypatch):
    monkeypatch.setattr(blocks, "VECTORS_PER_BLOCK", 300)
    monkeypatch.setattr(blocks, "QUERIES_PER_BLOCK", 40)


def test_inner_products(spark, rows, small_blocks):
    def score(v, w):
        return sum(math.floor(256 * x) * math.floor(256 * y) for x, y in zip(v, w))

    table = spark.createDataFrame(rows, SCHEMA)
    vector = F.transform("embedding", lambda x: 256 * x.cast("double"))
    got = collected(top_inner_products(table, vector, F.col("vec_id") % 10 == 0, 5))
    assert got == expected(rows, score, 5, lambda v: True)


def test_very_large_components(spark):
    vectors = [[3e17, 1.0], [3.0, 1.0], [3.0, 2.0], [1e30, 0.0], [-1e30, 5.0], [2.5, -0.5]]
    table = spark.createDataFrame(list(enumerate(vectors)), "vec_id long, embedding array<double>")
    got = collected(top_inner_products(table, F.col("embedding"), F.lit(True), 9))
    for i, v in enumerate(vectors):
        exact = {j: sum(Fraction(math.floor(a)) * math.floor(b) for a, b in zip(v, w)) for j, w in enumerate(vectors) if j != i}
        clipped = {j: int(min(max(s, -(2**63)), 2**63 - 1)) for j, s in exact.items()}
        assert got[i] == sorted(clipped.items(), key=lambda x: (-x[1], x[0]))


def test_components_just_below_zero_round_down(spark):
    table = spark.createDataFrame([(1, [-1e-20, 2.0]), (2, [-3.0, 1e-20])], "vec_id long, embedding array<double>")
    got = collected(top_inner_products(table, F.col("embedding"), F.lit(True), 1))
    assert got == {1: [(2, 3)], 2: [(1, 3)]}


def test_statistics_bound_inner_products():
    vectors = np.random.default_rng(1).normal(size=(80, 23))
    for length in (23, 16, 4, 2, 1):
        stats = segment_statistics(vectors, length)
        assert (stats @ stats.T >= vectors @ vectors.T - 1e-9).all()


def test_pivot_search(spark, rows, small_blocks):
    def score(v, w):
        return math.fsum(x * y for x, y in zip(v, w)) / math.hypot(*v) / math.hypot(*w)

    table = spark.createDataFrame(rows, SCHEMA)
    got = collected(nearest_by_pivots(table, F.col("embedding"), F.col("vec_id") % 10 == 0, 5))
    wanted = expected(rows, score, 5, any)
    assert got.keys() == wanted.keys()
    hits = sum(len({i for i, _ in got[q]} & {i for i, _ in wanted[q]}) for q in wanted)
    assert hits >= 0.95 * sum(map(len, wanted.values()))
    vectors = {i: v for i, v, *_ in rows if i is not None} | {None: rows[3][1]}
    for query, found in got.items():
        assert len(found) == len(wanted[query])
        for other, cosine in found:
            assert cosine == pytest.approx(score(vectors[query], vectors[other]), abs=1e-12)


def test_pivot_search_among_near_copies(spark):
    """A third of the invented vectors hardly differ, so their pivot orders don't tell them apart."""
    rng = np.random.default_rng(7)
    vectors = rng.normal(size=(1200, 24))
    vectors = np.vstack([vectors, vectors[0] + 0.01 * rng.normal(size=(600, 24))])
    table = spark.createDataFrame(list(enumerate(vectors.tolist())), "vec_id long, embedding array<double>")
    got = collected(nearest_by_pivots(table, F.col("embedding"), F.col("vec_id") % 10 == 0, 5))
    units = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
    cosines = units @ units.T
    np.fill_diagonal(cosines, -2)
    nearest = np.argsort(-cosines, axis=1)[:, :5]
    assert {q: [i for i, _ in found] for q, found in got.items()} == {q: nearest[q].tolist() for q in range(0, 1800, 10)}


@pytest.mark.parametrize("copies, most_compared", [(0, 0.15), (1500, 0.3)])
def test_pivots_find_neighbours_among_few_vectors(copies, most_compared):
    """Invented vectors without any groups, the hardest case, alone and with a third near copies of one."""
    rng = np.random.default_rng(11)
    vectors = rng.normal(size=(3000, 64))
    units = pivot_index.unit(np.vstack([vectors, vectors[0] + 0.02 * rng.normal(size=(copies, 64))]))
    units = units[rng.permutation(len(units))]
    pivots = pivot_index.distinct_pivots(units[: pivot_index.SAMPLED], pivot_index.PIVOTS)
    orders = pivot_index.pivot_orders(units, pivots, pivot_index.NEAREST)
    block = pivot_index.PivotBlock(units, orders, pivot_index.PIVOTS)
    hits, compared, asked = 0, 0, range(0, len(units), 20)
    for query in asked:
        places, scores = block.candidates(units[query], orders[query], query, 5)
        cosines = units @ units[query]
        cosines[query] = -2
        hits += len({*places[np.argsort(-scores)[:5]]} & {*np.argsort(-cosines)[:5]})
        compared += len(places)
    assert hits >= 0.95 * 5 * len(asked)
    assert compared <= most_compared * len(asked) * len(units)


def test_empty_table(spark):
    table = spark.createDataFrame([], SCHEMA)
    assert top_inner_products(table, F.col("embedding"), F.lit(True), 5).count() == 0
    assert nearest_by_pivots(table, F.col("embedding"), F.lit(True), 5).count() == 0
