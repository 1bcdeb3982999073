"""Mining phrases whose words occur together far more often than by chance.

Counts are gathered by length: a phrase can only be frequent if all its parts are, so longer
phrases are counted where a filter of fixed size, filled with the frequent shorter ones, lets
them through. The frequent phrases are then kept as two sorted streams, one in the order of
their first words and one in the order of their last. In the first each phrase follows its
beginnings, in the second its ends, so one pass over each finds the counts of all parts and
extensions; merging both streams gives the scores.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator
from itertools import count, repeat
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from xxhash import xxh3_64_intdigest

from oeelens.llm.tables import read_few_texts_at_once, stored, text_or_empty

# Text is counted in chunks of about this many bytes, cut where a phrase cannot go on.
CHUNK_BYTES = 1 << 23
BREAKS = b".,;:!?\n\v\f\r"
_PLAIN = bytes.maketrans(BREAKS + bytes(range(65, 91)), b"," * len(BREAKS) + bytes(range(97, 123)))
# Bits of the filter that is sent to all workers, whatever the number of phrases in it.
FILTER_BITS = 1 << 26
# Phrases with the same first word are spread over this many sorted runs by their second word.
SPREAD = 16

_COUNTS = pa.schema([("lang", pa.string()), ("phrase", pa.binary()), ("f", pa.int64())])
_SIDES = pa.schema(
    [("lang", pa.string()), ("phrase", pa.string()), ("f", pa.int64()), ("parts", pa.list_(pa.int64())), ("longer", pa.int64())]
)


class Chunk(NamedTuple):
    """Words of one language in order; number 0 marks a break that no phrase crosses."""

    lang: str
    words: list[bytes]
    numbers: np.ndarray
    vocabulary: list[bytes]


def chunks(batches: Iterator[pa.RecordBatch]) -> Iterator[Chunk]:
    def read(held: dict[str, list[bytes]]) -> Iterator[Chunk]:
        for lang, texts in held.items():
            plain, start = b",".join(texts).translate(_PLAIN), 0
            while start < len(plain):
                end = plain.find(b",", start + CHUNK_BYTES) % (len(plain) + 1)  # the end if there is none
                words = plain[start:end].replace(b",", b" , ").split()
                number = defaultdict(count().__next__, {})
                number[b","]
                yield Chunk(lang, words, np.fromiter(map(number.__getitem__, words), np.int64, len(words)), list(number))
                start = end

    held, size = defaultdict(list), 0
    for batch in batches:
        for lang, text in zip(batch["lang"].to_pylist(), batch["text"].to_pylist()):
            held[lang].append(text)
            size += len(text)
        if size >= CHUNK_BYTES:
            yield from read(held)
            held, size = defaultdict(list), 0
    yield from read(held)


def _word_hashes(lang: str, words: list[bytes]) -> np.ndarray:
    return np.fromiter(map(xxh3_64_intdigest, words, repeat(xxh3_64_intdigest(lang))), np.uint64, len(words))


def _extended(hashes: np.ndarray, word: np.ndarray) -> np.ndarray:
    """Hashes of phrases with a word added at the end."""
    return (hashes ^ (hashes >> np.uint64(29))) * np.uint64(0x9E3779B97F4A7C15) + word


def _filter_bits(hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The two bits of the filter that stand for each hash."""
    mixed = _extended(hashes, np.uint64(1))
    return mixed % np.uint64(FILTER_BITS), (mixed >> np.uint64(32)) % np.uint64(FILTER_BITS)


def _phrase_filter(phrases: DataFrame) -> np.ndarray:
    """A Bloom filter of the rows ``lang``, ``phrase``, as 64-bit words."""

    def bits(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            slots = []
            for lang, phrase in zip(batch["lang"].to_pylist(), batch["phrase"].to_pylist()):
                first, *others = _word_hashes(lang, phrase.encode().split(b" "))[:, None]
                for word in others:
                    first = _extended(first, word)
                slots += _filter_bits(first)
            if slots:
                at = np.concatenate(slots)
                mask = (np.uint64(1) << at % np.uint64(64)).view(np.int64)
                yield pa.RecordBatch.from_arrays([pa.array((at // np.uint64(64)).view(np.int64)), pa.array(mask)], ["slot", "mask"])

    words = phrases.mapInArrow(bits, "slot long, mask long").groupBy("slot").agg(F.bit_or("mask").alias("mask")).toArrow()
    table = np.zeros(FILTER_BITS // 64, np.uint64)
    table[words["slot"].to_numpy()] = words["mask"].to_numpy().view(np.uint64)
    return table


def _in_filter(table: np.ndarray, hashes: np.ndarray) -> np.ndarray:
    found = [table[bit // np.uint64(64)] >> bit % np.uint64(64) for bit in _filter_bits(hashes)]
    return (found[0] & found[1] & np.uint64(1)).astype(bool)


def chunk_phrases(chunk: Chunk, lengths: range, known: np.ndarray | None, known_length: int) -> Iterator[tuple[list[bytes], np.ndarray]]:
    """Phrases of each of ``lengths`` with their counts, if all their parts of ``known_length`` words are in ``known``."""
    numbers, vocabulary = chunk.numbers, chunk.vocabulary
    usable = numbers > 0
    if known is not None:
        hashes = word = _word_hashes(chunk.lang, vocabulary)[numbers]
        for _ in range(known_length - 1):
            hashes, usable = _extended(hashes[:-1], word[-len(hashes) + 1 :]), usable[:-1] & (numbers[-len(usable) + 1 :] > 0)
        usable &= _in_filter(known, hashes)
    code, at = numbers, np.nonzero(usable)[0]
    for length in range(1, lengths.stop):
        if length > max(known_length, 1):  # one more known part
            at = at[at + length - max(known_length, 1) < len(usable)]
            at = at[usable[at + length - max(known_length, 1)]]
        key = code[at] * len(vocabulary) + numbers[at + length - 1] if length > 1 else numbers[at]
        _, first, inverse, counts = np.unique(key, return_index=True, return_inverse=True, return_counts=True)
        if length in lengths:
            yield [b" ".join(chunk.words[i : i + length]) for i in at[first].tolist()], counts
        code = np.zeros(len(numbers), np.int64)
        code[at] = inverse


def _phrase_counts(texts: DataFrame, lengths: range, min_count: int, shorter: DataFrame | None = None) -> DataFrame:
    """``lang``, ``phrase``, ``f`` of the frequent phrases; without ``shorter`` also the number of all words, as phrase ''."""
    known = None if shorter is None else texts.sparkSession.sparkContext.broadcast(_phrase_filter(shorter))

    def counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk in chunks(batches):
            found = list(chunk_phrases(chunk, lengths, known and known.value, lengths.start - 1))
            if known is None:
                found.append(([b""], np.array([np.count_nonzero(chunk.numbers)])))
            for phrases, counts in found:
                yield pa.RecordBatch.from_arrays([pa.array([chunk.lang] * len(phrases)), pa.array(phrases, pa.binary()), pa.array(counts)], schema=_COUNTS)

    counts = texts.mapInArrow(counted, "lang string, phrase binary, f long").groupBy("lang", "phrase").agg(F.sum("f").alias("f"))
    frequent = counts.where(F.col("f") >= min_count).withColumn("phrase", F.col("phrase").cast("string"))
    return stored(frequent, "phrases")


def _sides(phrases: DataFrame, backwards: bool) -> DataFrame:
    """For each phrase of two words or more the counts of its beginnings (``parts``, shortest first) and its ``longer`` one.

    With ``backwards`` it is the ends, and the phrase extended to the left. ``longer`` is the
    highest count of a phrase with one more word, or 0.
    """
    words = F.split("phrase", " ")
    second = F.pmod(F.xxhash64(F.get("words", F.lit(1))), F.lit(SPREAD)).cast("int")
    every = F.sequence(F.lit(0), F.lit(SPREAD - 1))  # single words go before all their phrases
    runs = phrases.select("lang", (F.reverse(words) if backwards else words).alias("words"), "f").select(
        "lang", F.get("words", F.lit(0)).alias("head"), F.explode(F.when(F.size("words") > 1, F.array(second)).otherwise(every)).alias("run"), "words", "f"
    )
    ordered = runs.repartitionByRange("lang", "head", "run").sortWithinPartitions("lang", "head", "run", "words")

    def follow(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        open_parts: list[list] = []  # the beginnings of the current phrase: run, words, f, longer
        done: list[tuple] = []

        def close(run: tuple | None, words: list[str]) -> None:
            while open_parts and (open_parts[-1][0] != run or open_parts[-1][1] != words[: len(open_parts[-1][1])]):
                (lang, _), ended, f, longer = open_parts.pop()
                if len(ended) > 1:
                    phrase = " ".join(reversed(ended) if backwards else ended)
                    done.append((lang, phrase, f, [part[2] for part in open_parts], longer))

        def batch_of_done() -> pa.RecordBatch:
            columns = zip(*done) if done else [[]] * len(_SIDES)
            return pa.RecordBatch.from_arrays(list(map(pa.array, columns, _SIDES.types)), schema=_SIDES)

        for batch in batches:
            done.clear()
            for lang, run, words, f in zip(*(batch[c].to_pylist() for c in ("lang", "run", "words", "f"))):
                close((lang, run), words)
                if open_parts:
                    open_parts[-1][3] = max(open_parts[-1][3], f)
                open_parts.append([(lang, run), words, f, 0])
            yield batch_of_done()
        done.clear()
        close(None, [])
        yield batch_of_done()

    return ordered.mapInArrow(follow, "lang string, phrase string, f long, parts array<long>, longer long")


def _exact(column: str) -> str:
    return f"cast({column} as decimal(19))"


def lowest_cut(a: str = "a", n: str = "n", left: str = "lefts", right: str = "rights") -> Column:
    """``score``, ``k``, ``l`` and ``r`` of the lowest-scoring cut, the first of equals.

    ``left`` and ``right`` hold the counts of the phrase's beginnings and ends, shortest first.
    """
    l, r = f"{left}[k - 1]", f"{right}[size({right}) - k]"
    score = f"(1000 * {_exact(a)} * {_exact(n)}) div ({_exact(l)} * {_exact(r)})"
    cuts = f"transform(sequence(1, size({left})), k -> named_struct('score', {score}, 'k', k, 'l', {l}, 'r', {r}))"
    return F.expr(f"array_min({cuts})")


def collocations(
    docs: DataFrame,
    max_words: int = 5,
    min_count: int = 100,
    redundant_percent: int = 100,
    top: int = 2000,
    text_column: str = "text",
    lang_column: str = "lang",
) -> DataFrame:
    """The ``top`` phrases of each language by how much more often they occur than their parts predict.

    Phrases have two to ``max_words`` words and ``min_count`` occurrences; they do not cross
    ``. , ; : ! ?`` or line ends, and A-Z count as a-z. Columns: ``lang``, ``rank``, ``phrase``, its
    count ``a``, the counts ``l`` and ``r`` of the two parts of its lowest-scoring cut, the
    language's words ``n``, and ``score``, the whole part of 1000 a n / (l r). A phrase is left out
    if a longer frequent phrase around it has at least ``redundant_percent`` of its count. Ties
    go to the higher ``a``, then to the phrase first in byte order. Null and empty texts hold no
    words, a null language is ``und``, repeated rows count each, other columns are not read,
    and an empty table gives an empty result.
    """
    read_few_texts_at_once()
    language = F.coalesce(F.col(lang_column).cast("string"), F.lit("und"))
    texts = docs.select(language.alias("lang"), text_or_empty(text_column).cast("binary").alias("text"))
    single = _phrase_counts(texts, range(1, 2), min_count)
    words, totals = single.where("phrase <> ''"), single.where("phrase = ''").select("lang", F.col("f").alias("n"))
    phrases = words
    if max_words > 1:
        pairs = _phrase_counts(texts, range(2, 3), min_count, words)
        phrases = phrases.union(pairs)
    if max_words > 2:
        phrases = phrases.union(_phrase_counts(texts, range(3, max_words + 1), min_count, pairs))
    begins, ends = _sides(phrases, backwards=False), _sides(phrases, backwards=True)
    ends = ends.select("lang", "phrase", F.col("parts").alias("rights"), F.col("longer").alias("before"))
    merged = begins.withColumnsRenamed({"f": "a", "parts": "lefts"}).hint("merge").join(ends, ["lang", "phrase"])
    longer = F.greatest("longer", "before")
    scored = (
        merged.where((longer == 0) | (100 * longer < redundant_percent * F.col("a")))
        .join(totals, "lang")
        .select("lang", "phrase", "a", "n", lowest_cut().alias("cut"))
        .select("lang", "phrase", "a", "cut.l", "cut.r", "n", "cut.score")
    )
    # Only the best of each part of a language's phrases can be among its best.
    order = [F.desc("score"), F.desc("a"), F.col("phrase")]
    in_part = Window.partitionBy("lang", F.pmod(F.xxhash64("phrase"), F.lit(SPREAD))).orderBy(*order)
    best_of_parts = scored.withColumn("rank", F.row_number().over(in_part)).where(F.col("rank") <= top)
    rank = F.row_number().over(Window.partitionBy("lang").orderBy(*order))
    ranked = best_of_parts.withColumn("rank", rank.cast("long")).where(F.col("rank") <= top)
    return ranked.select("lang", "rank", "phrase", "a", "l", "r", "n", "score")
