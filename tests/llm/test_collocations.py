"""Phrase scores against counts of every phrase of every text."""

from __future__ import annotations

import random
import re
from collections import Counter, defaultdict

import pyarrow as pa
import pytest

from oeelens.llm import collocations as phrases


def expected(rows: list[tuple], max_words: int, min_count: int, percent: int, top: int) -> list[tuple]:
    f, total = defaultdict(Counter), Counter()
    for lang, text in rows:
        lower = (text or "").translate({i: i + 32 for i in range(65, 91)})
        for piece in re.split("[.,;:!?\n-\r]", lower):
            words = re.findall("[^ \t]+", piece)
            total[lang or "und"] += len(words)
            f[lang or "und"].update(tuple(words[i : i + n]) for n in range(1, max_words + 1) for i in range(len(words) - n + 1))
    found = []
    for lang, counts in f.items():
        candidates = {p: a for p, a in counts.items() if len(p) > 1 and a >= min_count}
        inside = {(q[i : i + n]): 0 for q in candidates for n in range(2, len(q)) for i in range(len(q) - n + 1)}
        for q, a in candidates.items():
            for n in range(2, len(q)):
                for i in range(len(q) - n + 1):
                    inside[q[i : i + n]] = max(inside[q[i : i + n]], a)
        scored = []
        for p, a in candidates.items():
            if p in inside and 100 * inside[p] >= percent * a:
                continue
            cuts = [(1000 * a * total[lang] // (counts[p[:k]] * counts[p[k:]]), k) for k in range(1, len(p))]
            score, k = min(cuts)
            scored.append((-score, -a, " ".join(p).encode(), counts[p[:k]], counts[p[k:]]))
        for rank, (score, a, phrase, left, right) in enumerate(sorted(scored)[:top], 1):
            found.append((lang, rank, phrase.decode(), -a, left, right, total[lang], -score))
    return sorted(found)


def made_up_rows() -> list[tuple]:
    """Few words and many repeats; nulls, blanks, control characters and repeated rows among them."""
    draw = random.Random(3)
    words = ["New", "york", "new", "Été", "of", "the", "a", "a\x01", "san", "über", "1999", "ça", "nbsp x"]
    rows = []
    for i in range(300):
        text = "".join(draw.choice(words) + draw.choice([" ", " ", " ", "\t", ", ", "\n", "  "]) for _ in range(40))
        rows.append((draw.choice(["en", "en", "fr", None]), text + "in New York City today. " * (i % 3)))
    return rows + [("en", None), ("fr", ""), (None, " ,.\n")] + [("en", "same old story again")] * 50


@pytest.mark.parametrize("percent", [100, 60])
def test_equals_counting_every_phrase(spark, percent):
    rows = made_up_rows()
    docs = spark.createDataFrame([(i, *row, 1) for i, row in enumerate(rows)], "doc_id long, lang string, text string, f int")
    got = phrases.collocations(docs, max_words=5, min_count=12, redundant_percent=percent, top=40)
    assert got.columns == ["lang", "rank", "phrase", "a", "l", "r", "n", "score"]
    assert sorted(map(tuple, got.collect())) == expected(rows, 5, 12, percent, 40)


def test_long_texts_are_cut_at_breaks_only(monkeypatch):
    texts = [text or "" for _, text in made_up_rows()]
    batch = pa.RecordBatch.from_pydict({"lang": ["en"] * len(texts), "text": [t.encode() for t in texts]})
    whole = [word for chunk in phrases.chunks([batch]) for word in chunk.words]
    monkeypatch.setattr(phrases, "CHUNK_BYTES", 500)
    parts = list(phrases.chunks([batch]))
    assert len(parts) > 20 and all(part.words[0] == b"," for part in parts[1:])
    assert [word for part in parts for word in part.words] == whole


def test_scores_stay_exact_beyond_64_bits(spark):
    a, n, left, right = 10**12 + 7, 10**13 + 9, 10**12 + 11, 10**12 + 13
    row = spark.createDataFrame([(a, n, [left], [right])], "a long, n long, lefts array<long>, rights array<long>")
    cut = row.select(phrases.lowest_cut().alias("cut")).first()["cut"]
    assert (cut["score"], cut["k"]) == (1000 * a * n // (left * right), 1)


def test_an_empty_table_has_no_phrases(spark):
    docs = spark.createDataFrame([], "lang string, text string")
    assert phrases.collocations(docs).count() == 0
