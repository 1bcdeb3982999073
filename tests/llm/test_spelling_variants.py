"""Spelling variants against a comparison of all pairs of words."""

from __future__ import annotations

import random
import re
from collections import Counter

import pytest

from oeelens.llm import spelling_variants as variants


def one_edit_apart(a: str, b: str) -> bool:
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b)) == 1
    a, b = sorted((a, b), key=len)
    return len(b) == len(a) + 1 and any(b[:i] + b[i + 1 :] == a for i in range(len(b)))


def expected(texts: list[str | None], min_length: int, min_count: int) -> set[tuple]:
    lower = {i: i + 32 for i in range(65, 91)}
    found = Counter(w for t in texts for w in re.findall("[A-Za-zÀ-ÿ]+", (t or "").translate(lower)))
    n = {w: c for w, c in found.items() if len(w) >= min_length and c >= min_count}
    near = {w: sorted((v for v in n if one_edit_apart(w, v)), key=lambda v: (-n[v], v)) for w in n}
    form = {w: near[w][0] if near[w] and n[near[w][0]] >= 2 * n[w] else None for w in n}

    def root(word: str) -> str:
        return root(form[word]) if form[word] else word

    return {(w, form[w], root(w), n[w], len(near[w]), n.get(form[w])) for w in n}


def made_up_texts(count: int) -> list[str]:
    """Words over few letters, so that many are one edit apart."""
    draw = random.Random(5)
    words = ["".join(draw.choice("abÀé") for _ in range(draw.randint(1, 8))) for _ in range(400)]
    return [draw.choice(" ,\n1").join(draw.choices(words, range(1, 401), k=60)) for _ in range(count)]


# Rows made up for the test: nulls, blanks, repeated rows, capitals and one very long word.
ODD = [None, "", " \n", "Colour colour COLOUR color", "Colour colour COLOUR color", "ÉTÉS étés étés", "x" * 9000 + " " + "y" * 9000]


@pytest.mark.parametrize("block", [1024, 7])
def test_equals_comparing_all_pairs(spark, monkeypatch, block):
    monkeypatch.setattr(variants, "BLOCK", block)
    texts = made_up_texts(60) + ODD
    rows = [(i % 50, t, "extra", 1) for i, t in enumerate(texts)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, word string, n int")
    got = variants.spelling_variants(docs, min_length=3, min_count=2)
    assert got.columns == ["word", "form", "root", "n", "n_near", "form_n"]
    assert sorted(map(tuple, got.collect()), key=str) == sorted(expected(texts, 3, 2), key=str)


def test_an_empty_table_has_no_words(spark):
    docs = spark.createDataFrame([], "doc_id long, text string")
    assert variants.spelling_variants(docs).count() == 0
