"""Exact search for the highest inner products, pruned by segment statistics.

A vector is cut into segments, and each segment is summed up by its mean and its deviation.
Two vectors can't be nearer than their segments' means and deviations are, so these
statistics bound the inner product from above. Bounds are taken from few long segments to
many short ones; only vectors that no bound rules out are compared component by component.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from oeelens.llm.blocks import best, matrix, search_in_blocks, usable
from oeelens.llm.tables import stored

SEGMENT_LENGTHS = (16, 4, 2)
QUERIES_AT_ONCE = 256
# Whole numbers up to here are exact in double precision.
EXACT = 2.0**53


def segment_statistics(vectors: np.ndarray, length: int) -> np.ndarray:
    """Means and deviations of all segments, scaled so that inner products of two rows are
    upper bounds of the inner products of their vectors."""
    edges = np.arange(0, vectors.shape[1], length)
    sizes = np.diff([*edges, vectors.shape[1]])
    sums = np.add.reduceat(vectors, edges, axis=1) / np.sqrt(sizes)
    squares = np.add.reduceat(vectors**2, edges, axis=1)
    return np.hstack([sums, np.sqrt(np.maximum(squares - sums**2, 0))])


def inner_products(query: np.ndarray, vectors: np.ndarray) -> np.ndarray:
    """Exact inner products of whole numbers; beyond 64 bits they stop at the last number."""
    if len(vectors) and np.abs(query).max() * np.abs(vectors).max() * len(query) >= EXACT:
        whole = np.vectorize(int, otypes=[object])
        exact = whole(vectors) @ whole(query)
        return np.array([min(max(int(x), -(2**63)), 2**63 - 1) for x in exact], np.int64)
    return (vectors @ query).astype(np.int64)


def highest_products(
    queries: np.ndarray, own: np.ndarray, vectors: np.ndarray, ids: pa.ChunkedArray, k: int
) -> list[tuple[np.ndarray, np.ndarray]]:
    """Places and scores of the ``k`` best ``vectors`` of each query, but for its ``own`` place."""
    levels = [(segment_statistics(queries, n), segment_statistics(vectors, n)) for n in SEGMENT_LENGTHS]
    found = []
    for start in range(0, len(queries), QUERIES_AT_ONCE):
        part = slice(start, start + QUERIES_AT_ONCE)
        alive = np.arange(len(vectors)) != own[part, None]
        least = np.full(len(alive), -np.inf)  # the k-th best score known so far
        for of_queries, of_vectors in levels:
            bound = np.where(alive, of_queries[part] @ of_vectors.T, -np.inf)
            if len(vectors) > k:
                tried = np.argpartition(bound, len(vectors) - k, axis=1)[:, -k:]
                scores = np.einsum("qd,qkd->qk", queries[part], vectors[tried])
                scores[~np.take_along_axis(alive, tried, axis=1)] = -np.inf
                least = np.maximum(least, scores.min(axis=1))
            # Rounding can't hide a vector: bounds may fall short by this much.
            slack = 0.5 + 1e-9 * np.abs(bound, where=alive, out=np.zeros_like(bound)).max(axis=1)
            alive &= bound >= (least - slack)[:, None]
        for query, left in zip(queries[part], alive):
            places = np.nonzero(left)[0]
            scores = inner_products(query, vectors[places])
            # Negated 64-bit numbers order ties exactly; the lowest has no negative.
            chosen = best(np.maximum(scores, -(2**63) + 1), ids, places, k)
            found.append((places[chosen], scores[chosen]))
    return found


def own_places(asked: pa.Table, vectors: pa.Table) -> np.ndarray:
    """Where each query's own row is among the vectors, or -1."""
    rows = vectors["row_no"].to_numpy()
    order = np.argsort(rows)
    wanted = asked["row_no"].to_numpy()
    at = order[np.searchsorted(rows, wanted, sorter=order).clip(max=len(rows) - 1)]
    return np.where(rows[at] == wanted, at, -1)


def top_inner_products(
    table: DataFrame, vector: Column, is_query: Column, k: int, id_column: str = "vec_id"
) -> DataFrame:
    """For each row where ``is_query`` holds, the ``k`` other rows with the highest inner product.

    ``vector`` gives each row's components; they are rounded down to whole numbers, so scores are
    exact. Result: ``query_id``, ``rank`` (from 1), ``vec_id``, ``score``; equal scores go by
    smaller id, null last. Rows whose vector is null, empty or holds a null or non-finite
    component take no part, and vectors of different lengths aren't compared. Repeated rows
    are rows of their own. With ``k`` or fewer other rows, all are returned.
    """

    def search(asked: pa.Table, vectors: pa.Table) -> list[tuple[np.ndarray, np.ndarray]]:
        queries, all_vectors = np.floor(matrix(asked["vector"])), np.floor(matrix(vectors["vector"]))
        return highest_products(queries, own_places(asked, vectors), all_vectors, vectors["vec_id"], k)

    index = stored(
        table.where(usable(vector)).select(
            F.monotonically_increasing_id().alias("row_no"),
            F.col(id_column).cast("long").alias("vec_id"),
            F.coalesce(is_query, F.lit(False)).alias("is_query"),
            F.size(vector).alias("size"),
            F.transform(vector, lambda x: x.cast("double")).alias("vector"),
        ),
        "segment-search",
    )
    return search_in_blocks(index, F.col("is_query"), search, k, "long")
