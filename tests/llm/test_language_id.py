"""Language filters: held-out accuracy on invented languages, and odd texts."""

from __future__ import annotations

import random

import numpy as np
from pyspark.sql import functions as F

from oeelens.llm.language_id import build_filters, gram_hashes, language_of, learn_languages

SYLLABLES = {"aa": ["ba", "ko", "lum", "ti"], "bb": ["schö", "kei", "ung", "ti"], "cc": ["ña", "ción", "lle", "ko"], "dd": ["жи", "ло", "ва"]}


def made_rows():
    rng = random.Random(1)
    for i in range(800):
        language = rng.choice("aa aa aa aa aa bb cc dd".split())
        words = ["".join(rng.choice(SYLLABLES[language]) for _ in range(3)) for _ in range(rng.randrange(4, 80))]
        yield i, " ".join(words).capitalize() + ".", language, "x"


def test_held_out_accuracy(spark):
    table = spark.createDataFrame(list(made_rows()), "doc_id long, text string, lang string, language string")
    odd = spark.createDataFrame([(None, None, "aa", ""), (1, None, None, ""), (2, "", "aa", "")], table.schema)
    filters = learn_languages(table.where("doc_id < 400").union(odd))
    assert filters.languages[0] == "aa" and sorted(filters.languages) == sorted(SYLLABLES)
    found = table.where("doc_id >= 400").withColumn("found", language_of(F.col("text"), filters)).collect()
    assert np.mean([r.found.language == r.lang for r in found]) >= 0.98
    assert all(0 <= r.found.score <= 1 for r in found)


def test_odd_texts():
    filters = build_filters({"aa": gram_hashes("bako lumti koba"), "bb": gram_hashes("schökei ungti")})
    for text in (None, "", " \n", "12 + 3 = 15!", "\U0001f642"):
        assert filters.identify(text) == ("und", 0.0)
    assert filters.identify("BAKO, lumti!")[0] == "aa"
    assert filters.identify("ж")[0] in ("aa", "bb")
    assert filters.identify("schökei " * 400_000)[0] == "bb"


def test_more_languages_than_a_byte_holds():
    words = ["".join(random.Random(i).choices("abcdefghijklmnop", k=40)) for i in range(20)]
    filters = build_filters({f"l{i}": gram_hashes(word) for i, word in enumerate(words)})
    assert [filters.identify(word)[0] for word in words] == filters.languages


def test_nothing_to_learn_from(spark):
    docs = spark.createDataFrame([], "doc_id long, text string, lang string")
    assert learn_languages(docs).identify("some text") == ("und", 0.0)
