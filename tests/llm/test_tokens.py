"""Token counts, the token store and packing, against the tokenizer library itself."""

from __future__ import annotations

import os
import random
import struct
from bisect import bisect_left, insort
from collections import defaultdict
from zlib import crc32

import numpy as np
import pytest
from tokenizers import Tokenizer

import corpus_pipeline
from oeelens.llm import encoding, packed_ids, packing, token_counts

ODD = [
    None, "", " ", "\n\n", "a", " a", "a ", "two  spaces", "a\n\nb \n c\t\td", "it's they'll 12 345,67!?",
    "x<|endoftext|>y <|endoftext|> z<|endoftext|>", "<|startoftext|>", "a\x1cb!\x1f!", "a\xa0b \xa0 c d\x85e",
    "Straße ÉCOLE İstanbul ΣΑΣ Σ", "é ́x", "日本語 テキスト。 🙂🙂 ‍", "word " * 3000, "y" * 5000, "\x00 ﻿",
]


@pytest.fixture(scope="module")
def tokenizer_dir() -> str:
    folder = os.environ.get("TOKENIZER_DIR")
    if not folder:
        pytest.skip("TOKENIZER_DIR names the folder holding the tokenizer files")
    return folder


@pytest.fixture(scope="module")
def docs(spark):
    rng = random.Random(1)
    made = [" ".join(rng.choice(["the", "Cat", "sat,", "on\n", "ümlaut", "%d" % rng.randrange(99)]) for _ in range(rng.randrange(1500))) for _ in range(40)]
    rows = [(i * 7 % 61, t, "x", 1) for i, t in enumerate([*ODD, *made])]
    return spark.createDataFrame(rows, "doc_id long, text string, ids string, length int").repartition(5)


def library_ids(path: str, text: str | None) -> list[int]:
    return Tokenizer.from_file(path).encode(text or "", add_special_tokens=False).ids


def test_encoding_is_the_librarys(tokenizer_dir, docs):
    path = os.path.join(tokenizer_dir, "byte_bpe_50k.json")
    mine = encoding.TextEncoder(path)
    every = "".join(chr(c) for c in range(0x3000) if not 0x300 <= c < 0x370)
    long = ["ab" * 100_000, " " * 100_000 + "x", " " * 1_500_000 + "x", "!?" * 50_000, "\n" * 50_000]
    for text in [*(r.text or "" for r in docs.collect()), every, " ".join(every), *long]:
        ids = library_ids(path, text)
        assert mine.encode(text) == struct.pack(f"<{len(ids)}I", *ids), repr(text[:50])


def test_counts(tokenizer_dir, docs, spark):
    path = os.path.join(tokenizer_dir, "word_bpe_49k.json")
    expected = sorted((r.doc_id, len((r.text or "").encode()), len(library_ids(path, r.text))) for r in docs.collect())
    assert sorted(tuple(r) for r in token_counts.count_tokens(docs, path).collect()) == expected
    rows = spark.createDataFrame([(None, "a b"), (1, "a b"), (1, "a b")], "doc_id long, text string")
    got = token_counts.count_tokens(rows, path).collect()
    assert sorted((r.doc_id or 0, r.n_tokens) for r in got) == [(0, 2), (1, 2), (1, 2)]
    assert token_counts.count_tokens(rows.limit(0), path).count() == 0


@pytest.mark.parametrize("width", [1, 7, 8, 13, 16, 17, 31, 32])
def test_bits_round_trip(width):
    ids = np.random.default_rng(width).integers(0, 1 << width, 1001).astype(np.uint32)
    packed = packed_ids.pack_ids(ids, width)
    assert len(packed) == -(-1001 * width // 8)
    for start, stop in [(0, 1001), (0, 0), (17, 18), (500, 1001), (3, 700)]:
        assert (packed_ids.unpack_ids(packed, width, start, stop) == ids[start:stop]).all()


def test_store_round_trip(tokenizer_dir, docs, spark, out_dir):
    path = os.path.join(tokenizer_dir, "byte_bpe_50k.json")
    packed_ids.write_ids(docs, out_dir, path, 2)
    got = sorted(packed_ids.read_ids(spark, out_dir).collect(), key=lambda r: r.doc_id)
    start = 0
    for row, doc in zip(got, sorted(docs.collect(), key=lambda r: r.doc_id), strict=True):
        ids = [*library_ids(path, doc.text), 2]
        assert (row.doc_id, row.start, row.n_tokens) == (doc.doc_id, start, len(ids))
        assert np.frombuffer(row.ids, "<u4").tolist() == ids
        start += len(ids)


def test_store_of_odd_ids_and_of_nothing(tokenizer_dir, spark, out_dir):
    path = os.path.join(tokenizer_dir, "byte_bpe_50k.json")
    rows = spark.createDataFrame([(None, "a b"), (5, "a"), (5, "a"), (-1, None)], "doc_id long, text string")
    packed_ids.write_ids(rows, out_dir, path, 2)
    got = sorted(packed_ids.read_ids(spark, out_dir).collect(), key=lambda r: r.start)
    assert [(r.doc_id, r.start) for r in got] == [(-1, 0), (5, 1), (5, 3), (None, 5)]
    packed_ids.write_ids(rows.limit(0), out_dir + "-none", path, 2)
    assert packed_ids.read_ids(spark, out_dir + "-none").count() == 0


def check_packing(pieces: list[tuple[int, int, int]], capacity: int) -> int:
    """Pieces are (sequence, offset, length); returns the number of sequences."""
    sequences = defaultdict(list)
    for sequence, offset, length in pieces:
        sequences[sequence].append((offset, length))
    for held in sequences.values():
        at = 0
        for offset, length in sorted(held):
            assert offset == at
            at += length
        assert at <= capacity
    return len(sequences)


def best_fit_decreasing(counts: dict[int, int], capacity: int) -> int:
    """Sequences used when items go one by one, longest first, into the tightest gap."""
    gaps, used = [], 0
    for length in sorted(counts, reverse=True):
        for _ in range(counts[length]):
            at = bisect_left(gaps, length)
            used += at == len(gaps)
            insort(gaps, (gaps.pop(at) if at < len(gaps) else capacity) - length)
    return used


@pytest.mark.parametrize("capacity, seed", [(10, 1), (64, 2), (64, 3), (1024, 4), (1, 5)])
def test_plan_fills_sequences(capacity, seed):
    rng = random.Random(seed)
    counts = {n: rng.choice([1, 2, 3, 50, 700]) for n in range(1, capacity + 1) if rng.random() < 0.7 or n == 1}
    pieces, seen = [], defaultdict(list)
    for slot in packing.plan_slots(counts, capacity):
        seen[slot.length] += range(slot.first, slot.last + 1)
        for i in range(slot.last - slot.first + 1):
            sequence, place = slot.sequence + i // slot.per_sequence, i % slot.per_sequence
            pieces.append((sequence, slot.position + place * slot.length, slot.length))
    assert {n: sorted(s) for n, s in seen.items()} == {n: list(range(c)) for n, c in counts.items()}
    assert check_packing(pieces, capacity) <= best_fit_decreasing(counts, capacity)


def test_packed_documents(tokenizer_dir, docs, spark):
    path = os.path.join(tokenizer_dir, "byte_bpe_50k.json")
    rows = packing.pack_documents(docs, path, 2, 256).collect()
    check_packing([(r.sequence_id, r.offset, r.length) for r in rows], 256)
    found = defaultdict(list)
    for r in sorted(rows, key=lambda r: r.piece):
        ids = np.frombuffer(r.ids, "<u2")
        assert r.start == len(found[r.doc_id]) and r.length == len(ids)
        assert r.ids_crc32 == crc32(ids.astype("<u4").tobytes())
        assert r.piece == 0 or r.length == 256
        found[r.doc_id] += ids.tolist()
    assert found == {r.doc_id: [*library_ids(path, r.text), 2] for r in docs.collect()}
    odd = spark.createDataFrame([(None, "a"), (2**60 + 1, None), (2**60 + 1, "")], "doc_id long, text string")
    got = packing.pack_documents(odd, path, 2, 4).collect()
    assert sorted((r.doc_id or 0, r.length) for r in got) == [(0, 2), (2**60 + 1, 1), (2**60 + 1, 1)]
    assert packing.pack_documents(odd.limit(0), path, 2, 4).count() == 0


def test_sequences_keep_the_stored_order(tokenizer_dir, spark, out_dir):
    """Invented texts of many lengths, stored in the order of their ids."""
    rows = [(i, "word " * (i * 389 % 900)) for i in range(300)]
    spark.createDataFrame(rows, "doc_id long, text string").repartitionByRange(3, "doc_id").sortWithinPartitions(
        "doc_id"
    ).write.parquet(out_dir)
    first = {}
    for r in corpus_pipeline.packed_into_sequences(spark, spark.read.parquet(out_dir), "").collect():
        first[r.sequence_id] = min(r.doc_id, first.get(r.sequence_id, r.doc_id))
    assert sorted(first) == list(range(len(first)))
    assert [first[n] for n in sorted(first)] == sorted(first.values())
