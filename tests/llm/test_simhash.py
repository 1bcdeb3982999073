"""Near-duplicate groups against a comparison of all pairs."""

from __future__ import annotations

import random

import numpy as np
import pytest
import xxhash

from oeelens.llm import simhash
from oeelens.operators.components import connected_components

SCHEMA = "doc_id long, text string, fingerprint string, key int, row_no int"


def reference_fingerprint(text: str | None) -> int:
    lowered = "".join(c.lower() if "A" <= c <= "Z" else c for c in text or "")
    for c in "\t\n\v\f\r":
        lowered = lowered.replace(c, " ")
    words = [w for w in lowered.split(" ") if w]
    shingles = [" ".join(words[i : i + 3]) for i in range(len(words) - 2)] or ([" ".join(words)] if words else [])
    hashes = [xxhash.xxh64_intdigest(s.encode(), seed=42) for s in shingles]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def reference_groups(prints: dict[int, int], distance: int) -> dict[int, int]:
    group = {i: i for i in prints}
    changed = True
    while changed:
        changed = False
        for a in prints:
            for b in prints:
                if (prints[a] ^ prints[b]).bit_count() <= distance and group[a] > group[b]:
                    group[a], changed = group[b], True
    return group


@pytest.fixture(scope="module")
def texts() -> dict[int, str | None]:
    """Invented word salad with copies, near copies and odd rows."""
    rng = random.Random(5)
    words = ["w%d" % i for i in range(300)]
    base = [" ".join(rng.choice(words) for _ in range(400)) for _ in range(12)]
    out: list[str | None] = [*base, base[0], base[0].upper(), None, "", " \t\n ", "one", "One", "one two", "ÄÖ ä"]
    for text in base[:6]:
        for _ in range(5):
            edited = text.split()
            edited[rng.randrange(400)] = "new%d" % rng.randrange(99)
            out.append("\n".join(edited))
    out.append("long " * 50_000)
    return {i * 3 + 7: t for i, t in enumerate(out)}


def test_groups_match_all_pairs(spark, texts):
    rows = [(i, t, "clash", 1, 2) for i, t in texts.items()]
    got = simhash.near_duplicates(spark.createDataFrame(rows, SCHEMA), 3, 2).collect()
    prints = {i: reference_fingerprint(t) for i, t in texts.items()}
    groups = reference_groups(prints, 2)
    assert {r.doc_id: (r.fingerprint, r.component_id) for r in got} == {
        i: (f"{prints[i]:016x}", groups[i]) for i in texts
    }
    kept = simhash.keep_one_of_each(spark.createDataFrame(rows, SCHEMA), 3, 2)
    assert kept.columns == ["doc_id", "text", "fingerprint", "key", "row_no"]
    assert sorted(r.doc_id for r in kept.collect()) == sorted(set(groups.values()))


def test_repeated_and_null_ids(spark):
    rows = [(1, "a b c d"), (1, "a b c d"), (None, "a b c d"), (None, "x y z"), (None, None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    got = simhash.near_duplicates(docs, 3, 2).collect()
    assert sorted((r.doc_id or 0, r.component_id or 0) for r in got) == [(0, 0), (0, 0), (0, 1), (1, 1), (1, 1)]
    kept = simhash.keep_one_of_each(docs, 3, 2).collect()
    assert sorted((r.doc_id or 0, r.text or "") for r in kept) == [(0, ""), (0, "x y z"), (1, "a b c d")]


def test_empty_table(spark):
    docs = spark.createDataFrame([], "doc_id long, text string")
    assert simhash.near_duplicates(docs, 3, 2).count() == 0
    assert simhash.keep_one_of_each(docs, 3, 2).count() == 0


@pytest.mark.parametrize("distance", [1, 2, 3])
@pytest.mark.parametrize("free_bits", [8, 14, 20])
def test_links_of_a_group_keep_its_components(distance, free_bits):
    rng = np.random.default_rng(free_bits)
    prints = np.unique(rng.integers(0, 1 << free_bits, 400).astype(np.uint64) << np.uint64(30))
    a, b = simhash.close_links(prints, distance)
    assert len(a) < len(prints)
    root = {int(p): int(p) for p in prints} | dict(zip(a.tolist(), b.tolist()))
    values = {int(p): int(p) for p in prints}
    assert root == {k: v for k, v in reference_groups(values, distance).items()}


def test_components_of_chains_and_stars(spark):
    chain = [(i, i + 1) for i in range(40)]
    star = [(100, 100 + i) for i in range(1, 300)]
    links = spark.createDataFrame(chain + star + [(7, 7), (500, 400)], "a long, b long")
    got = {r.node: r.root for r in connected_components(links).collect()}
    assert got == {i: 0 for i in range(1, 41)} | {100 + i: 100 for i in range(1, 300)} | {500: 400}
