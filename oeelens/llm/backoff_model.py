"""Log probabilities of texts under an n-gram model of the corpus.

The model grows with the corpus, so no worker holds it. Texts are stored in blocks. Each block
sends the hashes of its distinct n-grams, with how often its training texts hold them, to the
slices of the hash space; a slice adds them up and returns the totals to every block that
asked. From the totals a block builds the part of the model that its own texts can reach: an
automaton whose states are the n-grams last read, with an arc for each known next word and a
failure arc to the state with one word less.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator
from itertools import count

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from xxhash import xxh3_64_intdigest
from zstandard import ZstdCompressor, ZstdDecompressor

from oeelens.llm.tables import read_few_texts_at_once, stored, text_or_empty

BLOCK_BYTES = 4 << 20
# An automaton is built for about this many tokens at a time.
TOKENS_AT_ONCE = 1 << 16
END = 0  # the number of the token that ends a text, and stands before the next one
MARKS, SINGLE = np.uint64(0xFF), np.uint64(0x100)
PSEUDO_COUNT = 0.1  # added to every word's count, and to that of all unknown words together

_TOTALS = pa.schema([("block", pa.int64()), ("slice", pa.int64()), ("totals", pa.binary()), ("tokens", pa.int64()), ("words", pa.int64())])


def by_byte(values: np.ndarray) -> bytes:
    """64-bit numbers compressed, all first bytes first, and so on: small numbers then take a few bits each."""
    return ZstdCompressor(level=1).compress(values.view("<i8").view(np.uint8).reshape(-1, 8).T.tobytes())


def from_bytes(data: bytes) -> np.ndarray:
    return np.frombuffer(ZstdDecompressor().decompress(data), np.uint8).reshape(8, -1).T.copy().view("<i8").ravel()


def steps(ascending: np.ndarray) -> np.ndarray:
    """Ascending numbers as the first one and the differences after it, which ``cumsum`` undoes."""
    return np.diff(ascending, prepend=ascending.dtype.type(0))


def text_blocks(docs: DataFrame) -> DataFrame:
    """The tokens of ``doc_id``, ``learn``, ``text`` in rows of about ``BLOCK_BYTES`` of text.

    Columns: ``block``; ``ids`` and ``learn``, one element a text; ``tokens``, the numbers of all
    tokens, with an ``END`` before each text and after the last; ``words``, the hash of each number.
    """

    def gather(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        ids, learn, size, tokens, number = [], [], 0, [END], defaultdict(count(1).__next__, {})

        def one_row() -> pa.RecordBatch:
            hashes = np.fromiter(map(xxh3_64_intdigest, [b"", *number]), np.uint64, len(number) + 1)
            lists = [pa.ListArray.from_arrays([0, len(rows)], rows) for rows in map(pa.concat_arrays, (ids, learn))]
            blobs = [pa.array([by_byte(values)]) for values in (np.array(tokens), hashes)]
            return pa.RecordBatch.from_arrays(lists + blobs, ["ids", "learn", "tokens", "words"])

        for batch in batches:
            ids.append(batch["doc_id"])
            learn.append(batch["learn"])
            for text in batch["text"].to_pylist():
                tokens += map(number.__getitem__, text.lower().split())
                tokens.append(END)
                size += len(text)
            if size >= BLOCK_BYTES:
                yield one_row()
                ids, learn, size, tokens, number = [], [], 0, [END], defaultdict(count(1).__next__, {})
        if ids:
            yield one_row()

    id_type = docs.schema["doc_id"].dataType.simpleString()
    blocks = docs.mapInArrow(gather, f"ids array<{id_type}>, learn array<boolean>, tokens binary, words binary")
    return stored(blocks.select(F.monotonically_increasing_id().alias("block"), "*"), "text-blocks")


class Grams:
    """A block's tokens with the hashes of the n-grams that end at each.

    ``keys[n - 1]`` holds a hash for each token, or 0 where the n-gram would reach back beyond
    its text's start. A hash has 56 bits, the lowest of which tells single words, above 8 bits
    that are free for marks.
    """

    def __init__(self, tokens: bytes, words: bytes, order: int) -> None:
        self.tokens = from_bytes(tokens)
        self.ends = np.nonzero(self.tokens == END)[0]
        word = from_bytes(words).view(np.uint64)[self.tokens]
        last, self.keys = word, [word & ~MARKS | SINGLE]
        for n in range(2, order + 1):
            longer = np.zeros_like(word)
            longer[1:] = (last[:-1] ^ last[:-1] >> np.uint64(29)) * np.uint64(0x9E3779B97F4A7C15) + word[1:] | SINGLE << np.uint64(1)
            longer[1:][last[:-1] == 0] = 0
            if n > 2:  # an end may only be the first token
                longer[1:][self.tokens[:-1] == END] = 0
            last = longer
            self.keys.append(longer & ~(MARKS | SINGLE))
        for keys in self.keys:
            keys[0] = 0  # the mark before the first text is not a token

    def distinct(self) -> tuple[np.ndarray, np.ndarray]:
        """All distinct hashes in order, and for each token and length the number of its hash."""
        keys, at = np.unique(np.concatenate(self.keys), return_inverse=True)
        return keys, at.reshape(len(self.keys), -1)

    def learnt(self, learn: list[bool]) -> tuple[np.ndarray, np.ndarray]:
        """All distinct hashes in order, and how often the texts marked in ``learn`` hold each."""
        marks = np.concatenate([[False], np.repeat(learn, np.diff(self.ends))]).astype(np.uint64)
        marked = np.sort(np.concatenate([keys | marks for keys in self.keys]))
        keys = marked & ~MARKS
        first = np.concatenate([[0], np.nonzero(keys[1:] != keys[:-1])[0] + 1])
        return keys[first], np.add.reduceat((marked & MARKS).view(np.int64), first)


def _slice_of(keys: np.ndarray, slices: int) -> np.ndarray:
    return ((keys >> np.uint64(32)) * np.uint64(slices) >> np.uint64(32)).astype(np.int64)


def _requests(blocks: DataFrame, order: int, slices: int) -> DataFrame:
    """Per block and slice the distinct hashes, and how often training texts of the block hold each."""

    def ask(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for block, learn, tokens, words in zip(*(batch[c].to_pylist() for c in ("block", "learn", "tokens", "words"))):
                keys, counts = Grams(tokens, words, order).learnt(learn)
                numbers, starts = np.unique(_slice_of(keys, slices), return_index=True)
                parts = [np.split(values, starts[1:]) for values in (keys, counts)]
                blobs = [list(map(by_byte, map(steps, parts[0]))), list(map(by_byte, parts[1]))]
                yield pa.RecordBatch.from_pydict({"block": [block] * len(numbers), "slice": numbers, "keys": blobs[0], "counts": blobs[1]})

    return blocks.mapInArrow(ask, "block long, slice long, keys binary, counts binary")


def _totals(asked: pa.Table) -> pa.Table:
    """For each block that asks a slice the totals of its hashes; the first row also holds the slice's own sums."""
    keys = [np.cumsum(from_bytes(part)) for part in asked["keys"].to_pylist()]
    counts = np.concatenate([from_bytes(part) for part in asked["counts"].to_pylist()])
    distinct, at = np.unique(np.concatenate(keys), return_inverse=True)
    totals = np.bincount(at, counts, len(distinct)).astype(np.int64)
    single = totals[(distinct & int(SINGLE) != 0) & (totals > 0)]
    answers = np.split(totals[at], np.cumsum([len(part) for part in keys])[:-1])
    others = [0] * (len(keys) - 1)
    columns = [asked["block"], asked["slice"], list(map(by_byte, answers)), [int(single.sum()), *others], [len(single), *others]]
    return pa.Table.from_arrays([c if isinstance(c, pa.ChunkedArray) else pa.array(c) for c in columns], schema=_TOTALS)


class BackoffAutomaton:
    """States, arcs and failure arcs for the n-grams of a run of tokens.

    ``grams`` numbers the n-grams that end at each token, a row for each length; ``counts`` holds
    how often each occurs in training. ``chances`` are the words' own probabilities, at each
    token. After ``n`` words, ``priors[n - 1]`` occurrences are shared out by the probabilities
    after one word less, so those of all words after a state add up to one.
    """

    def __init__(self, tokens: np.ndarray, grams: np.ndarray, counts: np.ndarray, chances: np.ndarray, priors: tuple[float, ...]) -> None:
        order, size = len(priors) + 1, int(tokens.max()) + 1
        used = np.zeros(len(counts), bool)
        used[grams] = True
        ids = np.nonzero(used)[0]
        number = np.cumsum(used) - 1
        at, known, root = number[grams], counts[ids], len(ids)
        chance, prior, fail = np.ones(len(ids)), np.ones(len(ids)), np.full(len(ids), root)
        # Each n-gram is an arc: from the state before its last word, read with that word.
        read = np.full(len(ids), -1)
        # Single words have an arc from the root each, known or not.
        chance[at[0]], read[at[0]] = chances, root * size + tokens
        target = np.where((known > 0) & (order > 1), np.arange(len(ids)), root)
        for n in range(1, order):
            prior[at[n - 1]] = priors[n - 1]
            now = np.nonzero(known[at[n, 1:]] > 0)[0] + 1
            arc, state, shorter = at[n, now], at[n - 1, now - 1], at[n - 1, now]
            chance[arc] = (known[arc] + prior[state] * chance[shorter]) / (known[state] + prior[state])
            fail[arc], read[arc] = shorter, state * size + tokens[now]
            if n == order - 1:
                target[arc] = shorter
        arcs = np.nonzero(read >= 0)[0]
        arc_of = dict(zip(read[arcs].tolist(), arcs.tolist()))
        self.size, self.arc_of, self.target, self.fail = size, arc_of, target.tolist(), fail.tolist()
        self.weight = np.log10(chance).tolist()
        self.fail_weight = np.log10(prior / (known + prior)).tolist()
        self.start = int(target[at[0, 0]])

    def walk(self, tokens: list[int]) -> float:
        """The log10 probability of a text's tokens, read from left to right."""
        arc_of, size, state, total = self.arc_of, self.size, self.start, 0.0
        for token in tokens:
            arc = arc_of.get(state * size + token)
            while arc is None:
                total += self.fail_weight[state]
                state = self.fail[state]
                arc = arc_of.get(state * size + token)
            total += self.weight[arc]
            state = self.target[arc]
        return total


def block_scores(grams: Grams, totals: np.ndarray, priors: tuple[float, ...], tokens: int, words: int) -> dict[str, list]:
    """Scores of a block's texts, given the training totals of its distinct hashes, in their order."""
    keys, at = grams.distinct()
    counts = np.where(keys == 0, 0, totals)
    # The mark before the first text: as a state it is the end of a text, like the marks after.
    at[0, 0] = at[0, grams.ends[-1]]
    single = counts[at[0]]
    chances = (single + PSEUDO_COUNT) / (tokens + PSEUDO_COUNT * (words + 1))
    base, starts = np.log10(chances), grams.ends[:-1] + 1
    scores: list[float] = []
    first = 0
    while first < len(starts):
        last = max(first + 1, int(np.searchsorted(grams.ends, grams.ends[first] + TOKENS_AT_ONCE, "right")) - 1)
        part = slice(grams.ends[first], grams.ends[last] + 1)
        automaton = BackoffAutomaton(grams.tokens[part], at[:, part], counts, chances[part], priors)
        for start, end in zip(grams.ends[first:last], grams.ends[first + 1 : last + 1]):
            scores.append(automaton.walk(grams.tokens[start + 1 : end + 1].tolist()))
        first = last
    return {
        "n_tokens": np.diff(grams.ends),
        "n_known": np.add.reduceat((single > 0).astype(np.int64), starts),
        "base_score": np.add.reduceat(base, starts),
        "score": scores,
    }


def text_log_probabilities(
    docs: DataFrame, learn: Column, priors: tuple[float, ...] = (1000.0, 20.0), id_column: str = "doc_id", text_column: str = "text"
) -> DataFrame:
    """The log10 probability of each text, by the texts of the rows where ``learn`` is true.

    Tokens are the words (A-Z count as a-z) and an end after each text. Columns: ``doc_id``;
    ``n_tokens``; ``n_known``, those that training texts hold; ``train_tokens``, the number of
    training tokens; ``base_score``, by the frequencies of single tokens alone; ``score``, by
    n-grams: after the last word, the last two and so on, as many as there are ``priors``. The
    lower a prior, the more the model trusts what it has seen after as many words. Null and empty texts are an end alone, repeated rows get a
    row and count each, null in ``learn`` is false, other columns are not read, and an empty
    table gives an empty result. N-grams are told apart by 56-bit hashes.
    """
    read_few_texts_at_once()
    chosen = docs.select(
        F.col(id_column).alias("doc_id"), F.coalesce(learn, F.lit(False)).alias("learn"), text_or_empty(text_column).cast("binary").alias("text")
    )
    blocks = text_blocks(chosen)
    slices = max(blocks.count(), 1)
    requests = _requests(blocks, len(priors) + 1, slices)
    totals = stored(
        requests.groupBy("slice").applyInArrow(_totals, "block long, slice long, totals binary, tokens long, words long"), "gram-totals"
    )
    sums = totals.agg(F.sum("tokens").alias("tokens"), F.sum("words").alias("words")).first()
    tokens, words = sums["tokens"] or 0, sums["words"] or 0

    def score(block: pa.Table, answers: pa.Table) -> pa.Table:
        grams = Grams(block["tokens"][0].as_py(), block["words"][0].as_py(), len(priors) + 1)
        totals = np.concatenate(list(map(from_bytes, answers.sort_by("slice")["totals"].to_pylist())))
        return pa.table({"doc_id": block["ids"].combine_chunks().flatten(), **block_scores(grams, totals, priors, tokens, words)})

    id_type = docs.schema[id_column].dataType.simpleString()
    scored = (
        blocks.groupBy("block")
        .cogroup(totals.select("block", "slice", "totals").groupBy("block"))
        .applyInArrow(score, f"doc_id {id_type}, n_tokens long, n_known long, base_score double, score double")
    )
    return scored.select("doc_id", "n_tokens", "n_known", F.lit(tokens).cast("long").alias("train_tokens"), "base_score", "score")
