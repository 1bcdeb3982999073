"""Language identification with one Bloom filter for all languages.

Every slot of the filter holds a bit per language, so looking up an n-gram of letters gives,
in one step, all languages that contain it. The language that contains most of a text's
n-grams wins, after taking off the hits that its filter would give by chance.
"""

from __future__ import annotations

import sys
from collections.abc import Iterator
from functools import lru_cache
from typing import NamedTuple

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import pandas_udf

from oeelens.llm.tables import read_few_texts_at_once, stored

GRAM = 4
SLOT_BITS = 19
HASHES = 3
UNDETERMINED = "und"
# Learning reads about this many documents of each language and keeps as many n-grams.
DOCUMENTS_PER_LANGUAGE = 2000
GRAMS_PER_LANGUAGE = 20_000
# Long texts are read in slices of this many characters.
SLICE = 1 << 20

_MIX = np.uint64(0x9E3779B97F4A7C15)
_BYTE_BITS = (np.arange(256)[:, None] >> np.arange(8)) & 1


@lru_cache(maxsize=1)
def _letters() -> np.ndarray:
    """The lower-case letter for each code point, 0 for all that isn't a letter."""
    table = np.zeros(sys.maxunicode + 1, np.uint64)
    for code in range(sys.maxunicode + 1):
        if (letter := chr(code)).isalpha():
            table[code] = ord(letter.lower()[0])
    return table


def gram_hashes(text: str) -> np.ndarray:
    """Hashes of all n-grams of letters; what lies between words counts as one space."""
    codes = _letters()[np.frombuffer(text.encode("utf-32-le", "replace"), "<u4")]
    codes = np.concatenate([[0], codes, [0]]).astype(np.uint64)
    codes = codes[np.concatenate([[True], (codes[1:] | codes[:-1]) != 0])]
    if len(codes) < GRAM:
        return np.zeros(0, np.uint64)
    grams = codes[: len(codes) - GRAM + 1].copy()
    for i in range(1, GRAM):
        grams = grams * _MIX + codes[i : len(codes) - GRAM + 1 + i]
    grams ^= grams >> np.uint64(29)
    grams *= _MIX
    return grams ^ grams >> np.uint64(32)


def _slots(grams: np.ndarray) -> list[np.ndarray]:
    return [(grams >> np.uint64(i * SLOT_BITS)) & np.uint64((1 << SLOT_BITS) - 1) for i in range(HASHES)]


class LanguageFilters(NamedTuple):
    languages: list[str]  # most frequent first
    slots: np.ndarray  # bytes with a bit per language, for each slot
    by_chance: np.ndarray  # per language, how often an unknown n-gram is found

    def identify(self, text: str | None) -> tuple[str, float]:
        """The text's language and its share of all languages' n-grams."""
        hits, count, letters = np.zeros(8 * self.slots.shape[1]), 0, False
        for start in range(0, len(text or ""), SLICE):
            part = text[start : start + SLICE]
            letters = letters or any(map(str.isalpha, part))
            slots = _slots(gram_hashes(part))
            found = self.slots[slots[0]] & self.slots[slots[1]] & self.slots[slots[2]]
            hits += np.concatenate([np.bincount(column, minlength=256) @ _BYTE_BITS for column in found.T])
            count += len(found)
        if not letters or not self.languages:
            return UNDETERMINED, 0.0
        own = hits[: len(self.languages)]
        own = np.maximum(own - count * self.by_chance, 0) / (1 - self.by_chance)
        best = int(own.argmax())
        return self.languages[best], float(own[best] / own.sum()) if own.sum() else 0.0


def build_filters(grams: dict[str, np.ndarray]) -> LanguageFilters:
    """Filters holding each language's n-gram hashes."""
    slots = np.zeros((1 << SLOT_BITS, -(-len(grams) // 8) or 1), np.uint8)
    for number, hashes in enumerate(grams.values()):
        for slot in _slots(hashes):
            slots[slot, number // 8] |= 1 << number % 8
    filled = np.unpackbits(slots, axis=1, bitorder="little")[:, : len(grams)].mean(axis=0)
    return LanguageFilters(list(grams), slots, np.minimum(filled**HASHES, 0.99))


def learn_languages(
    docs: DataFrame,
    id_column: str = "doc_id",
    text_column: str = "text",
    language_column: str = "lang",
    documents: int = DOCUMENTS_PER_LANGUAGE,
    most_grams: int = GRAMS_PER_LANGUAGE,
) -> LanguageFilters:
    """Filters of the n-grams found in most documents of each language.

    Reads a sample of about ``documents`` rows per language, chosen by a hash of id and text;
    rows without text or language are left out.
    """
    rows = docs.select(
        F.col(language_column).cast("string").alias("language"),
        F.col(text_column).cast("string").alias("text"),
        F.xxhash64(id_column, text_column).alias("chance"),
    ).where("language is not null and text is not null")
    sizes = {r["language"]: r["count"] for r in rows.groupBy("language").count().collect()}
    if not sizes:
        return build_filters({})
    order = sorted(sizes, key=lambda language: (-sizes[language], language))
    limits = docs.sparkSession.createDataFrame(
        [(name, min(1.0, documents / size)) for name, size in sizes.items()], "language string, share double"
    )
    sample = rows.join(limits, "language").where((F.col("chance") / 2.0**64 + 0.5) < F.col("share") + 1e-12)

    def grams(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for language, text in zip(batch["language"], batch["text"]):
                found = [gram_hashes(text[i : i + SLICE]) for i in range(0, len(text), SLICE)]
                if found:
                    found = np.unique(np.concatenate(found)).view(np.int64)
                    yield pd.DataFrame({"language": language, "gram": found})

    counts = stored(
        sample.select("language", "text")
        .mapInPandas(grams, "language string, gram long")
        .groupBy("language", "gram")
        .agg(F.count("*").alias("found")),
        "language-grams",
    )
    learned = {}
    for name in order:
        best = counts.where(F.col("language") == name).orderBy(F.desc("found"), "gram").limit(most_grams)
        learned[name] = np.array([r["gram"] for r in best.select("gram").collect()], np.int64).view(np.uint64)
    return build_filters(learned)


def language_of(text: Column, filters: LanguageFilters) -> Column:
    """A struct of ``language`` and ``score`` (0 to 1); ``und`` for null and texts without letters."""

    read_few_texts_at_once()

    @pandas_udf("language string, score double")
    def of(texts: pd.Series) -> pd.DataFrame:
        return pd.DataFrame([filters.identify(t) for t in texts], columns=["language", "score"])

    return of(text)
