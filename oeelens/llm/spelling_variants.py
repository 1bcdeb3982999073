"""Grouping words with their spelling variants.

Two words that differ by one letter agree before and after it. So words meet in groups that
share all but one part of their letters. The words of a group form a padded matrix of code
points, which is compared with itself row by row: where the common prefix and suffix cover all
but one letter of the longer word, one edit separates the two.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from oeelens.llm.tables import read_few_texts_at_once, stored, text_or_empty

LETTERS = re.compile("[a-zÀ-ÿ]+")
LONG_TEXT = 1 << 20
# A word is cut into this many parts; words that share all but one of them are compared.
PARTS = 3
# Groups above this many words are compared as pairs of blocks, in tasks of their own.
BLOCK = 1024
# A worker compares the words of several groups side by side, about this many at a time.
WORDS_AT_ONCE = 1 << 17

_COUNTS = pa.schema([("word", pa.string()), ("n", pa.int64())])
_NEAR = pa.schema([("word", pa.string()), ("near", pa.int64()), ("form_n", pa.int64()), ("form", pa.string())])


def word_counts(docs: DataFrame, min_length: int, min_count: int, text_column: str = "text") -> DataFrame:
    """``word`` and ``n`` of all runs of Latin letters that are long and frequent enough; A-Z count as a-z."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found: Counter[str] = Counter()
            for value in batch["text"]:
                text = value.as_py().encode("utf-8", "replace").lower().decode()
                long = len(text) > LONG_TEXT
                found.update((m[0] for m in LETTERS.finditer(text)) if long else LETTERS.findall(text))
            kept = [(word, n) for word, n in found.items() if len(word) >= min_length]
            if kept:
                yield pa.RecordBatch.from_arrays(list(map(pa.array, zip(*kept), _COUNTS.types)), schema=_COUNTS)

    read_few_texts_at_once()
    texts = docs.select(text_or_empty(text_column).alias("text"))
    counts = texts.mapInArrow(count, "word string, n long").groupBy("word").agg(F.sum("n").alias("n"))
    return counts.where(F.col("n") >= min_count)


def _groups(words: DataFrame) -> DataFrame:
    """Each word once for every group it belongs to, with the group's ``size``, ``part``, ``before`` and ``after``.

    ``size`` is the length of the longer word of a pair, ``part`` the part that holds the edit.
    """
    length = F.length("word")
    spread = words.select("word", "n", F.explode(F.array(length, length + 1)).alias("size"))
    spread = spread.select("*", F.explode(F.array(*map(F.lit, range(PARTS)))).alias("part"))
    low, high = (F.floor(F.col("size") * part / PARTS).cast("int") for part in (F.col("part"), F.col("part") + 1))
    return spread.where(low < high).select(
        "size",
        "part",
        F.substring("word", F.lit(1), low).alias("before"),
        F.substring("word", length - (F.col("size") - high) + 1, F.col("size")).alias("after"),
        "word",
        "n",
    )


def _tiles(words: DataFrame) -> DataFrame:
    """``size``, ``part`` and ``members`` (word, n, block, in code-point order) of sets to compare in full."""
    group = ["size", "part", "before", "after"]
    members = _groups(words)
    crowded = members.groupBy(*group).count().where(F.col("count") > BLOCK)
    blocks = F.coalesce(F.ceil(F.col("count") / BLOCK), F.lit(1)).cast("int")
    placed = members.join(crowded, group, "left").select(
        *group, "word", "n", blocks.alias("blocks"), F.pmod(F.xxhash64("word"), blocks).cast("int").alias("block")
    )
    pairs = F.transform(
        F.sequence(F.lit(0), F.col("blocks") - 1),
        lambda other: F.struct(F.least("block", other).alias("a"), F.greatest("block", other).alias("b")),
    )
    return (
        placed.select(*group, F.explode(pairs).alias("tile"), F.struct("word", "n", "block").alias("member"))
        .groupBy(*group, "tile")
        .agg(F.sort_array(F.collect_list("member")).alias("members"))
        .where(F.size("members") > 1)
        .select("size", "part", F.expr("tile.a <> tile.b").alias("across"), "members")
    )


def code_points(words: list[str], size: int) -> np.ndarray:
    """The words' code points, a row each, padded with zeros at the end to ``size`` columns."""
    return np.array(words, dtype=f"U{size}").view(np.uint32).reshape(len(words), size)


def single_edits(left: np.ndarray, size: int, part: np.ndarray, group: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Pairs of rows of one ``group`` that one edit within ``part`` of the longer word's ``size`` letters separates.

    Words have ``size`` letters or one less, and pairs of two shorter ones are left out. Rows of
    a group follow each other.
    """
    full = left[:, -1] != 0
    right = np.where(full[:, None], left, np.roll(left, 1, axis=1))
    rows = np.arange(len(left))
    for distance in range(1, len(left)):
        rows = rows[rows + distance < len(left)]
        rows = rows[group[rows] == group[rows + distance]]
        if not len(rows):
            return
        others = rows + distance
        prefix = (left[rows] != left[others]).argmax(axis=1)
        suffix = (right[rows] != right[others])[:, ::-1].argmax(axis=1)
        # Of the places an edit can be read at, the last one decides, so that a pair counts in one group only.
        inside = (part[rows] * size // PARTS <= prefix) & (prefix < (part[rows] + 1) * size // PARTS)
        near = inside & (prefix + suffix >= size - 1) & (full[rows] | full[others])
        yield rows[near], others[near]


def _joined(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The same rows in fewer batches, each ended once it holds ``WORDS_AT_ONCE`` words."""
    held: list[pa.RecordBatch] = []
    for batch in batches:
        held.append(batch)
        if sum(len(b["members"].flatten()) for b in held) >= WORDS_AT_ONCE:
            yield from pa.Table.from_batches(held).combine_chunks().to_batches()
            held = []
    if held:
        yield from pa.Table.from_batches(held).combine_chunks().to_batches()


def _near_words(tiles: DataFrame) -> DataFrame:
    """Per tile and word: ``near`` (how many words are near), and the most frequent of them."""

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in _joined(batches):
            lengths = batch["members"].value_lengths().to_numpy(zero_copy_only=False)
            tile = np.repeat(np.arange(len(lengths)), lengths)
            word, n, block = batch["members"].flatten().flatten()
            n, block = n.to_numpy(), block.to_numpy()
            sizes, parts, across = (batch[c].to_numpy(zero_copy_only=False)[tile] for c in ("size", "part", "across"))
            for size in np.unique(sizes):
                at = np.nonzero(sizes == size)[0]
                words, counts = word.take(pa.array(at)), n[at]
                near, best = np.zeros(len(at), np.int64), np.full(len(at), -1)
                # More frequent words come first, then those earlier in code-point order.
                order = np.lexsort((-np.arange(len(at)), counts))
                rank = np.empty_like(order)
                rank[order] = np.arange(len(at))
                for a, b in single_edits(code_points(words.to_pylist(), size), size, parts[at], tile[at]):
                    wanted = ~across[at[a]] | (block[at[a]] != block[at[b]])
                    a, b = a[wanted], b[wanted]
                    for one, other in ((a, b), (b, a)):
                        near[one] += 1  # a row occurs once on each side of a distance
                        best[one] = np.maximum(best[one], rank[other])
                linked = np.nonzero(near)[0]
                form = order[best[linked]]
                columns = [words.take(pa.array(linked)), near[linked], counts[form], words.take(pa.array(form))]
                yield pa.RecordBatch.from_arrays(list(map(pa.array, columns)), schema=_NEAR)

    return tiles.mapInArrow(compare, "word string, near long, form_n long, form string")


def _roots(forms: DataFrame) -> DataFrame:
    """``word`` and ``root``: where the forms lead, with the way covered doubling in each round."""
    links = stored(forms.select("word", F.col("form").alias("root")), "spelling-roots")
    while True:
        further = links.select(F.col("word").alias("via"), F.col("root").alias("next"))
        steps = links.join(further, F.col("root") == F.col("via"), "left")
        moved = stored(steps.select("word", F.coalesce("next", "root").alias("root"), "next"), "spelling-roots")
        links = moved.select("word", "root")
        if moved.where("next is not null").isEmpty():
            return links


def spelling_variants(
    docs: DataFrame, min_length: int = 5, min_count: int = 3, dominance: int = 2, text_column: str = "text"
) -> DataFrame:
    """Words of all texts with the more frequent word that each is likely a variant of.

    Words are the runs of Latin letters with at least ``min_length`` letters and ``min_count``
    occurrences; only A-Z are lower-cased. Columns: ``word``; ``form``, the most frequent word
    (of equals the first in code-point order) one inserted, deleted or replaced letter away, if it is
    at least ``dominance`` times as frequent, else null; ``root``, the last word that the forms
    lead to, the word itself without one; ``n``; ``n_near``, how many words are one letter away;
    ``form_n``. Null and empty texts hold no words, repeated rows count each, other columns are
    not read, and an empty table gives an empty result. ``dominance`` is above 1, so forms never
    form a circle.
    """
    words = stored(word_counts(docs, min_length, min_count, text_column), "spelling-words")
    best = F.min(F.struct((-F.col("form_n")).alias("order"), "form", "form_n")).alias("best")
    near = _near_words(_tiles(words)).groupBy("word").agg(F.sum("near").alias("n_near"), best)
    dominant: Column = F.col("best.form_n") >= dominance * F.col("n")
    found = words.join(near, "word", "left").select(
        "word",
        F.when(dominant, F.col("best.form")).alias("form"),
        "n",
        F.coalesce("n_near", F.lit(0)).alias("n_near"),
        F.when(dominant, F.col("best.form_n")).alias("form_n"),
    )
    found = stored(found, "spelling-forms")
    rooted = found.join(_roots(found.where("form is not null")), "word", "left")
    return rooted.select("word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n")
