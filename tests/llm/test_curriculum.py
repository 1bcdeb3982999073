"""Source targets, uses and positions against a plain calculation."""

from __future__ import annotations

import random
from collections import defaultdict

import pytest

from oeelens.llm.curriculum import fill_gap, mixed_documents, mixing_plan

FLAT = ((1.0, (5, 2, 1)),)


def expected_targets(sizes: dict, weights, share: float, repeats: int) -> dict:
    order = sorted(sizes, key=lambda s: (s is None, (s or "").encode()))
    weight = {s: weights[i % len(weights)] for i, s in enumerate(order)}
    target, open_, left = {}, set(order), share * sum(sizes.values())
    while open_:
        total = sum(weight[s] for s in open_)
        above = {s for s in open_ if left * weight[s] / total > repeats * sizes[s]}
        if not above:
            return target | {s: left * weight[s] / total for s in open_}
        target |= {s: repeats * sizes[s] for s in above}
        left -= sum(target[s] for s in above)
        open_ -= above
    return target


def made_docs(spark, rng):
    """Invented texts; source "a" holds a third of the rows and one source has no words."""
    names = ["a"] * 8 + ["B", "é", "z", None, "", "\U0001f642", "b", "c", "d", "e", "f", "g", "h", "i"]
    rows = [(i, "w " * min(3000, int(rng.lognormvariate(4, 1.2))), rng.choice(names), "x", i) for i in range(1500)]
    rows += [(9001, None, "none", "x", 1), (9002, " \n", "none", "x", 1), (9003, "", "a", "x", 1)]
    return spark.createDataFrame(rows, "doc_id long, text string, source string, target string, size long")


def test_targets_and_uses(spark):
    docs = made_docs(spark, random.Random(2))
    rows = mixing_plan(docs, FLAT, 1.5, 2).collect()
    sizes = defaultdict(int)
    for r in docs.collect():
        sizes[r.source] += len((r.text or "").split())
    targets, taken = expected_targets(sizes, (5, 2, 1), 1.5, 2), defaultdict(int)
    assert len(rows) == docs.count()
    for r in rows:
        assert r.source_size == sizes[r.source] and r.target == pytest.approx(targets[r.source], rel=1e-9, abs=1e-6)
        assert r.taken == r.uses * r.size <= 2 * r.size and len(r.positions) == r.uses
        taken[r.source] += r.taken
    for source, target in targets.items():
        assert taken[source] == pytest.approx(target, rel=0.02, abs=2)
    again = mixing_plan(docs.repartition(7), FLAT, 1.5, 2).collect()
    assert sorted((r.doc_id, r.taken) for r in again) == sorted((r.doc_id, r.taken) for r in rows)


def test_small_sources_come_as_near_as_they_can(spark):
    """Invented sources of ten texts, some long: no other choice of texts ends nearer to the target."""
    rng = random.Random(5)
    rows = [(i, "w " * int(rng.lognormvariate(3, 1.5)), f"s{i % 40:02}") for i in range(400)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string")
    of_source = defaultdict(list)
    for r in mixing_plan(docs, FLAT, 1.5, 2).collect():
        assert all(0 <= p <= 1 for p in r.positions)
        of_source[r.source].append(r)
    for used in of_source.values():
        target, sums = used[0].target, {0}
        whole = target // used[0].source_size
        for r in used:
            sums |= {words + r.size for words in sums}
        best = min(abs(whole * used[0].source_size + words - target) for words in sums) if whole < 2 else 0
        assert abs(target - sum(r.taken for r in used)) == pytest.approx(best, abs=1e-6)


def test_filling_a_gap():
    assert fill_gap(100, {150: 1, 60: 1, 30: 2, 7: 5}) == {60: 1, 30: 1, 7: 1}
    assert fill_gap(100, {101: 1, 60: 1}) == {101: 1}
    assert fill_gap(10, {4: 9}) == {4: 2} and fill_gap(11, {4: 9}) == {4: 3} and fill_gap(10, {}) == {}
    assert fill_gap(100, {70: 1, 50: 2, 3: 1}) == {50: 2}  # not the longest first
    many = fill_gap(1_000_000.4, {40_000: 3} | dict.fromkeys(range(500, 2000), 1))
    assert sum(size * number for size, number in many.items()) == 1_000_000


def test_weights_that_change_over_time(spark):
    rows = [(i, "one two three four", "ab"[i % 2]) for i in range(4000)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string")
    plan = mixing_plan(docs, ((0.5, (3, 1)), (1.0, (1, 3))), 1.0, 2).collect()
    early = defaultdict(int)
    for r in plan:
        for p in r.positions:
            assert 0 <= p <= 1
            early[r.source] += p < 0.5
    assert early["a"] == pytest.approx(1500, abs=5) and early["b"] == pytest.approx(500, abs=5)
    ordered = mixed_documents(docs, ((0.5, (3, 1)), (1.0, (1, 3))), 1.0, 2)
    assert ordered.columns == docs.columns
    sources = [r.source for r in ordered.collect()]
    assert sources[:2000].count("a") == pytest.approx(1500, abs=10)


def test_repeated_rows_and_empty_tables(spark):
    docs = spark.createDataFrame([(1, "a b", "s"), (1, "a b", "s"), (None, "c", None)], "doc_id long, text string, source string")
    assert mixing_plan(docs, FLAT, 1.5, 2).count() == 3
    assert mixed_documents(docs, FLAT, 2.0, 2).count() == 6
    assert mixing_plan(docs.limit(0), FLAT, 1.5, 2).count() == 0
    assert mixed_documents(docs.limit(0), FLAT, 1.5, 2).count() == 0
