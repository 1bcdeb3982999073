"""Nearest neighbours by the order in which vectors see common pivots.

Each vector is represented by its nearest pivots in order. Near vectors see the pivots in
nearly the same order, so candidates are ranked by how far the pivots' places are apart in
the two orders (Spearman's footrule), read from inverted files that list, for each pivot, the
vectors near it. A query is compared with the original vectors in this order, window by window,
and stops after a window that holds no nearer neighbour.

Near copies see the pivots alike and would crowd out other candidates. They are ranked as one
representative, and compared one by one when its turn comes.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from oeelens.llm.blocks import best, matrix, search_in_blocks, usable
from oeelens.llm.segment_search import own_places
from oeelens.llm.tables import stored

PIVOTS, SAMPLED = 256, 2048
NEAREST = 96
# The share of a block's groups that a query is compared with at once, and the least number.
WINDOW, LEAST_WINDOW = 0.05, 100
# Vectors with at least this cosine to a representative are its near copies.
COPY = 0.95


def unit(vectors: np.ndarray) -> np.ndarray:
    """Vectors scaled to length 1, safe for very large and very small components."""
    scaled = vectors / np.abs(vectors).max(axis=1, keepdims=True)
    return scaled / np.sqrt((scaled**2).sum(axis=1, keepdims=True))


def pivot_orders(vectors: np.ndarray, pivots: np.ndarray, nearest: int) -> np.ndarray:
    """The numbers of the nearest pivots of each vector, nearest first."""
    return np.argsort(-(unit(vectors) @ pivots.T), axis=1, kind="stable")[:, :nearest].astype(np.int32)


def inverted_files(orders: np.ndarray, pivots: int) -> np.ndarray:
    """For each pivot its place in the order of every vector; where it is missing, the end.

    Orders hold a good part of all pivots, so full rows are faster to read than lists of vectors.
    """
    files = np.full((pivots, len(orders)), orders.shape[1], np.int16)
    files[orders.T, np.arange(len(orders))] = np.arange(orders.shape[1], dtype=np.int16)[:, None]
    return files


def footrule_farness(order: np.ndarray, files: np.ndarray) -> np.ndarray:
    """How far each vector's order is from ``order``: half the footrule distance, but for a constant."""
    places = np.arange(len(order), dtype=np.int16)
    return np.maximum(files[order], places[:, None]).sum(axis=0, dtype=np.int32)


def representatives(units: np.ndarray, nearest: np.ndarray) -> np.ndarray:
    """For each vector the place of the one it is a near copy of, or its own.

    Only vectors with the same nearest pivot are compared, so copies may have a few representatives.
    """
    found = np.arange(len(units))
    by_pivot = np.argsort(nearest, kind="stable")
    for left in np.split(by_pivot, np.nonzero(np.diff(nearest[by_pivot]))[0] + 1):
        while len(left) > 1:
            first, left = left[0], left[1:]
            copies = units[left] @ units[first] >= COPY
            found[left[copies]] = first
            left = left[~copies]
    return found


class PivotBlock:
    """A block of vectors of length 1, searched through the pivot orders of its representatives."""

    def __init__(self, units: np.ndarray, orders: np.ndarray, pivots: int) -> None:
        heads, self.group = np.unique(representatives(units, orders[:, 0]), return_inverse=True)
        self.units, self.groups = units, len(heads)
        self.files = inverted_files(orders[heads], pivots)

    def candidates(self, query: np.ndarray, order: np.ndarray, own: int, k: int) -> tuple[np.ndarray, np.ndarray]:
        """Places and cosines of all vectors that ``query`` was compared with, but for its ``own`` place."""
        turn = np.empty(self.groups, np.int64)
        turn[np.argsort(footrule_farness(order, self.files), kind="stable")] = np.arange(self.groups)
        window = max(LEAST_WINDOW, int(WINDOW * self.groups))
        turns = turn[self.group] // window
        places, scores, least = np.empty(0, np.int64), np.empty(0), -np.inf
        for n in range(-(-self.groups // window)):
            others = np.nonzero(turns == n)[0]
            others = others[others != own]
            cosines = (self.units[others] * query).sum(axis=1)
            places, scores = np.concatenate([places, others]), np.concatenate([scores, cosines])
            if len(scores) > k and not (cosines > least).any():
                break
            if len(scores) >= k:
                least = np.partition(scores, -k)[-k]
        return places, scores


def distinct_pivots(units: np.ndarray, count: int) -> np.ndarray:
    """The first ``count`` vectors that are no near copies of each other; copies tell nothing apart."""
    pivots = units[:1]
    for unit_vector in units[1:]:
        if len(pivots) == count:
            break
        if (pivots @ unit_vector).max() < COPY:
            pivots = np.vstack([pivots, unit_vector])
    return pivots


def sample_pivots(index: DataFrame, size: int, count: int) -> np.ndarray:
    """Up to ``count`` pivots from ``SAMPLED`` vectors of a size, chosen by hash: all that leaves the cluster."""
    different = index.where(F.col("size") == size).select("vector").distinct()
    rows = different.orderBy(F.xxhash64("vector"), "vector").limit(SAMPLED).collect()
    return distinct_pivots(unit(np.array([row["vector"] for row in rows], float)), count)


def nearest_by_pivots(
    table: DataFrame, vector: Column, is_query: Column, k: int, id_column: str = "vec_id"
) -> DataFrame:
    """For each row where ``is_query`` holds, the ``k`` other rows with the largest cosine.

    Result: ``query_id``, ``rank`` (from 1), ``vec_id``, ``score`` (the cosine of the original
    vectors in double precision); equal scores go by smaller id, null last. All rows are
    indexed; ``PIVOTS`` pivots per vector length come from a sample. Rows whose vector is
    null, empty, zero or holds a null or non-finite component take no part, and vectors of
    different lengths aren't compared. Repeated rows are rows of their own.
    """
    numbers = F.transform(vector, lambda x: x.cast("double"))
    rows = stored(
        table.where(usable(vector) & F.exists(vector, lambda x: x != 0)).select(
            F.monotonically_increasing_id().alias("row_no"),
            F.col(id_column).cast("long").alias("vec_id"),
            F.coalesce(is_query, F.lit(False)).alias("is_query"),
            F.size(vector).alias("size"),
            numbers.alias("vector"),
        ),
        "pivot-rows",
    )
    sizes = [row["size"] for row in rows.select("size").distinct().collect()]
    pivots = {size: sample_pivots(rows, size, PIVOTS) for size in sizes}

    def order(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            every = pa.Table.from_batches([batch])
            for size in set(batch["size"].to_pylist()):
                own = every.filter(pc.equal(every["size"], size))
                orders = pivot_orders(matrix(own["vector"]), pivots[size], NEAREST)
                lists = pa.array(list(orders), pa.list_(pa.int32()))
                yield from own.append_column("pivots", lists).to_batches()

    def search(asked: pa.Table, vectors: pa.Table) -> list[tuple[np.ndarray, np.ndarray]]:
        ids = vectors["vec_id"]
        block = PivotBlock(unit(matrix(vectors["vector"])), matrix(vectors["pivots"]), PIVOTS)
        queries, orders, own = unit(matrix(asked["vector"])), matrix(asked["pivots"]), own_places(asked, vectors)
        found = []
        for query, order, place in zip(queries, orders, own):
            places, scores = block.candidates(query, order, place, k)
            chosen = best(scores, ids, places, k)
            found.append((places[chosen], scores[chosen]))
        return found

    schema = "row_no long, vec_id long, is_query boolean, size int, vector array<double>, pivots array<int>"
    index = stored(rows.mapInArrow(order, schema), "pivot-index")
    return search_in_blocks(index, F.col("is_query"), search, k, "double")
