"""Near-duplicate documents by SimHash fingerprints.

Each document gets 64 bits from its word shingles. Fingerprints are cut into blocks so
that two close ones must agree on enough whole blocks; they meet by joining on those
blocks, and only then are their differing bits counted.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations, repeat

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import pandas_udf
from xxhash import xxh64_intdigest

from oeelens.llm.tables import numbered, read_few_texts_at_once, stored, text_or_empty
from oeelens.operators.components import connected_components

BITS = 64
HASH_SEED = 42
# Blocks beyond the allowed distance: close fingerprints agree on this many. With 4, at
# distance 2, no more than 22 bits vary among fingerprints that meet, which bounds a group.
SHARED_BLOCKS = 4

_BYTE_BITS = (np.arange(256)[:, None] >> np.arange(8)) & 1


def text_fingerprint(text: str, shingle_words: int) -> int:
    """The SimHash of a text as a signed 64-bit number; zero where it has no words.

    ASCII letters are lower-cased, words split at ASCII white space. A bit is set if more
    than half of the shingles' hashes have it.
    """
    words = text.encode("utf-8", "replace").lower().split()
    if not words:
        return 0
    if len(words) < shingle_words:
        shingles, count = iter([b" ".join(words)]), 1
    else:
        shingles = map(b" ".join, zip(*(words[i:] for i in range(shingle_words))))
        count = len(words) - shingle_words + 1
    hashes = np.fromiter(map(xxh64_intdigest, shingles, repeat(HASH_SEED)), "<u8", count)
    parts = hashes.view(np.uint8).reshape(-1, 8)
    ones = np.concatenate([np.bincount(parts[:, i], minlength=256) @ _BYTE_BITS for i in range(8)])
    return int(np.packbits(ones * 2 > count, bitorder="little").view("<i8")[0])


def fingerprint(text: Column, shingle_words: int) -> Column:
    read_few_texts_at_once()

    @pandas_udf("long")
    def of(texts: pd.Series) -> pd.Series:
        return pd.Series([text_fingerprint(t, shingle_words) for t in texts], dtype="int64")

    return of(text)


def _local_roots(count: int, left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """For each of ``count`` items the smallest one that the links lead to."""
    root = np.arange(count)
    while True:
        low = np.minimum(root[left], root[right])
        new = root.copy()
        np.minimum.at(new, left, low)
        np.minimum.at(new, right, low)
        new = new[new]
        if (new == root).all():
            return root
        root = new


def close_links(prints: np.ndarray, distance: int) -> tuple[np.ndarray, np.ndarray]:
    """Links that connect all fingerprints of a group that differ in few enough bits.

    Each fingerprint is linked to the smallest of its connected set, so a group gives
    fewer links than it has members. Small groups are compared in full; in larger ones
    each member looks up all values within the distance, in time linear in the group.
    """
    prints = np.unique(prints)
    varying = int(np.bitwise_or.reduce(prints ^ prints[0]))
    bits = [np.uint64(1 << i) for i in range(BITS) if varying >> i & 1]
    if len(prints) <= 8 * max(8, len(bits)):
        left, right = np.nonzero(np.bitwise_count(prints[:, None] ^ prints) <= distance)
    else:
        hits = []
        for size in range(1, distance + 1):
            for flipped in combinations(bits, size):
                wanted = prints ^ np.bitwise_or.reduce(flipped)
                at = np.searchsorted(prints, wanted).clip(max=len(prints) - 1)
                found = np.nonzero(prints[at] == wanted)[0]
                hits.append((found, at[found]))
        left, right = (np.concatenate(side) for side in zip(*hits))
    root = _local_roots(len(prints), left, right)
    linked = np.nonzero(root != np.arange(len(prints)))[0]
    return prints[linked], prints[root[linked]]


def fingerprint_links(prints: DataFrame, distance: int) -> DataFrame:
    """Links ``a``, ``b`` that connect all distinct ``fingerprint`` values within ``distance`` bits."""
    blocks = distance + SHARED_BLOCKS
    edges = [round(i * BITS / blocks) for i in range(blocks + 1)]
    block_masks = [(1 << high) - (1 << low) for low, high in zip(edges, edges[1:])]
    masks = [sum(chosen) for chosen in combinations(block_masks, SHARED_BLOCKS)]
    keys = F.array(
        *(
            F.struct(
                F.lit(i).alias("mask"),
                F.col("fingerprint").bitwiseAND(F.lit(mask - (mask >> 63 << 64))).alias("bits"),
            )
            for i, mask in enumerate(masks)
        )
    )
    groups = (
        prints.select("fingerprint", F.explode(keys).alias("key"))
        .groupBy("key")
        .agg(F.collect_list("fingerprint").alias("prints"))
        .where(F.size("prints") > 1)
    )

    def link(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            found = [close_links(np.asarray(p, "<i8").view("<u8"), distance) for p in batch["prints"]]
            if found:
                a, b = (np.concatenate(side).view("<i8") for side in zip(*found))
                yield pd.DataFrame({"a": a, "b": b})

    return groups.select("prints").mapInPandas(link, "a long, b long")


def _print_components(prints: DataFrame, distance: int) -> DataFrame:
    """``fingerprint`` and ``component_id`` of rows ``doc_id``, ``fingerprint``."""
    firsts = prints.groupBy("fingerprint").agg(F.min("doc_id").alias("first_id"))
    roots = connected_components(fingerprint_links(firsts, distance))
    rooted = firsts.join(roots, F.col("fingerprint") == F.col("node"), "left").select(
        "fingerprint", "first_id", F.coalesce("root", "fingerprint").alias("root")
    )
    smallest = rooted.groupBy("root").agg(F.min("first_id").alias("component_id"))
    return rooted.join(smallest, "root").select("fingerprint", "component_id")


def near_duplicates(
    docs: DataFrame, shingle_words: int, distance: int, id_column: str = "doc_id", text_column: str = "text"
) -> DataFrame:
    """One row per document: ``doc_id``, ``fingerprint`` (16 hex digits), ``component_id``.

    Documents whose fingerprints differ in at most ``distance`` bits are linked; a
    component is all that links reach, named by its smallest id. Null and empty texts
    have fingerprint zero and are linked like any other. Rows with equal ids each get a
    row; a component whose ids are all null has a null ``component_id``. Other columns
    are not read. An empty table gives an empty result.
    """
    prints = stored(
        docs.select(
            F.col(id_column).alias("doc_id"),
            fingerprint(text_or_empty(text_column), shingle_words).alias("fingerprint"),
        ),
        "simhash",
    )
    components = _print_components(prints, distance)
    return prints.join(components, "fingerprint").select(
        "doc_id", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"), "component_id"
    )


def keep_one_of_each(
    docs: DataFrame, shingle_words: int, distance: int, id_column: str = "doc_id", text_column: str = "text"
) -> DataFrame:
    """``docs`` with one row of each near-duplicate component: that of the smallest id.

    Of rows that share the smallest id one is kept; null ids come last.
    """
    table = numbered(
        docs,
        "simhash-rows",
        doc_id=F.col(id_column),
        fingerprint=fingerprint(text_or_empty(text_column), shingle_words),
    )
    prints = table.select("row_no", "doc_id", "fingerprint")
    order = F.struct(F.col("doc_id").isNull().alias("unnamed"), "doc_id", "row_no")
    firsts = prints.groupBy("fingerprint").agg(F.min(order).alias("first"))
    roots = connected_components(fingerprint_links(firsts, distance))
    kept = (
        firsts.join(roots, F.col("fingerprint") == F.col("node"), "left")
        .groupBy(F.coalesce("root", "fingerprint").alias("root"))
        .agg(F.min("first").alias("first"))
        .select(F.col("first.row_no").alias("row_no"))
    )
    return table.join(kept, "row_no", "left_semi").select("row.*")
