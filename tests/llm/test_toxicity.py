"""The recurrent network's gradients, and held-out accuracy on texts made up for the test."""

from __future__ import annotations

import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from oeelens.llm import recurrent, toxicity


def test_gradients_match_differences():
    rng = np.random.default_rng(3)
    weights = {k: v.astype(float) for k, v in recurrent.new_weights(3, 4, 1).items()}
    weights["attend"] = rng.normal(size=8)
    x, there = rng.normal(size=(6, 5, 3)), np.arange(6)[:, None] < [6, 1, 3, 6, 5]
    labels = np.array([1.0, 0, 1, 0, 0])
    _, found = recurrent.gradients(x, there, labels, weights)
    for name, value in weights.items():
        at = tuple(rng.integers(0, n) for n in value.shape)
        losses = []
        for change in (1e-2, -1e-2):
            moved = {k: v.copy() for k, v in weights.items()}
            moved[name][at] += change
            losses.append(recurrent.gradients(x, there, labels, moved)[0])
        assert found[name][at] == pytest.approx((losses[0] - losses[1]) / 2e-2, rel=0.05, abs=1e-4), name


@pytest.fixture(scope="module")
def rows():
    """Invented words; a few stand for insults."""
    rng = random.Random(8)
    words = ["".join(rng.choice(["ba", "ko", "lu", "mi", "ter", "san"]) for _ in range(3)) for _ in range(400)]
    out = []
    for i in range(900):
        text, toxic = [rng.choice(words) for _ in range(rng.randrange(5, 400))], i % 6 == 0
        for _ in range(toxic * (1 + len(text) // 60)):
            text[rng.randrange(len(text))] = rng.choice(["grumpfix", "Blörk", "zwackel"])
        out.append((i, " ".join(text), int(toxic), "x"))
    return out


def test_held_out_accuracy(spark, rows):
    table = spark.createDataFrame(rows, "doc_id long, text string, toxic int, label string")
    docs = table.drop("toxic")
    labels = table.select("doc_id", "toxic").union(spark.createDataFrame([(None, 1), (3, None)], "a long, b int"))
    model = toxicity.learn_toxicity(docs, labels.where("doc_id is null or doc_id < 600"))
    scored = table.where("doc_id >= 600").withColumn("score", toxicity.toxicity_score(F.col("text"), model))
    right = [(r.score >= 0.5) == r.toxic for r in scored.collect()]
    assert np.mean(right) >= 0.97
    clean = " ".join(r[1] for r in rows[1:6]) * 30
    odd = [None, "", "1 2 3 !", clean, clean + " grumpfix blörk zwackel grumpfix " + clean, "\U0001f642" * 9, "a" * 200_000]
    scores = model.score(odd)
    assert ((scores >= 0) & (scores <= 1)).all() and (scores >= 0.5).tolist() == [False] * 4 + [True] + [False] * 2
    assert (model.score(odd[::-1])[::-1] == pytest.approx(scores, abs=1e-5))


def test_windows_cover_every_word():
    for count in (0, 1, 63, 64, 65, 112, 113, 500):
        held = toxicity.windows(np.arange(count * 3).reshape(-1, 3))
        assert {row[0] for rows in held for row in rows.tolist()} == set(range(0, count * 3, 3)) and held


def test_nothing_to_learn_from(spark):
    docs = spark.createDataFrame([], "doc_id long, text string")
    model = toxicity.learn_toxicity(docs, spark.createDataFrame([], "doc_id long, toxic int"))
    assert 0 <= model.score(["some text"])[0] <= 1
    assert docs.select(toxicity.toxicity_score(F.col("text"), model)).count() == 0
