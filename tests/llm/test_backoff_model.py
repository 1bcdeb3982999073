"""Text probabilities against an n-gram model counted in plain Python."""

from __future__ import annotations

import math
import random
from collections import Counter

import pytest
from pyspark.sql import functions as F

from oeelens.llm.backoff_model import text_log_probabilities

PRIORS = (6.0, 2.0)


def tokens_of(text: str | None) -> list[str]:
    return [*"".join(chr(ord(c) + 32) if "A" <= c <= "Z" else c for c in text or "").split(), "</s>"]


class PlainModel:
    def __init__(self, texts: list[str | None], order: int) -> None:
        self.order, self.counts = order, Counter()
        for text in texts:
            tokens = tokens_of(text)
            self.counts.update((t,) for t in tokens)
            tokens = ["</s>", *tokens]
            self.counts.update(
                tuple(tokens[i : i + n]) for n in range(2, order + 1) for i in range(len(tokens) - n + 1)
            )
        single = [c for gram, c in self.counts.items() if len(gram) == 1]
        self.total, self.words = sum(single), len(single)

    def chance(self, history: tuple, token: str) -> float:
        if not history:
            return (self.counts[token,] + 0.1) / (self.total + 0.1 * (self.words + 1))
        prior, lower = PRIORS[len(history) - 1], self.chance(history[1:], token)
        return (self.counts[(*history, token)] + prior * lower) / (self.counts[history] + prior)

    def scores(self, text: str | None) -> tuple:
        tokens = ["</s>", *tokens_of(text)]
        places = range(1, len(tokens))
        history = [tuple(tokens[max(0, i - self.order + 1) : i]) for i in places]
        known = sum(self.counts[tokens[i],] > 0 for i in places)
        base = sum(math.log10(self.chance((), tokens[i])) for i in places)
        return len(tokens) - 1, known, self.total, base, sum(math.log10(self.chance(h, tokens[i])) for h, i in zip(history, places))


# Rows made up for the test: nulls, blanks, capitals, repeated rows, a long text and words never learnt.
ODD = [None, "", " \n ", "The End", "the end", "the end", "unseen words only", "of the " * 5000]


@pytest.mark.parametrize("order", [1, 2, 3])
def test_equals_a_model_counted_in_plain_python(spark, order):
    draw = random.Random(order)
    texts = [" ".join(draw.choices("the end of a Day is near été".split(), k=draw.randint(1, 30))) for _ in range(80)] + ODD
    docs = spark.createDataFrame([(i, t, "x") for i, t in enumerate(texts)], "doc_id long, text string, block string").repartition(3)
    model = PlainModel([t for i, t in enumerate(texts) if i % 4], order)
    got = {r[0]: r[1:] for r in text_log_probabilities(docs, F.col("doc_id") % 4 != 0, PRIORS[: order - 1]).collect()}
    assert len(got) == len(texts)
    for i, text in enumerate(texts):
        assert got[i] == pytest.approx(model.scores(text), rel=1e-9)


def test_chances_of_all_next_words_add_up_to_one():
    model = PlainModel(["a b a c", "a b b"], 3)
    for history in [("a",), ("a", "b"), ("</s>", "a"), ("new", "b")]:
        assert sum(model.chance(history, t) for t in ["a", "b", "c", "</s>", "unknown"]) == pytest.approx(1)


def test_tables_without_rows_or_without_training_texts(spark):
    docs = spark.createDataFrame([(1, "a b")], "doc_id long, text string")
    assert text_log_probabilities(docs.limit(0), F.lit(True)).count() == 0
    (row,) = text_log_probabilities(docs, F.lit(None).cast("boolean")).collect()
    assert (row["n_tokens"], row["n_known"], row["train_tokens"]) == (3, 0, 0)
