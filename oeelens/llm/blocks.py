"""Searching a set of query vectors against all vectors, block by block.

Queries and vectors are dealt to blocks of bounded size. Each block of queries meets each
block of vectors in one task, which keeps only the best few per query; the bests of all
blocks are then merged per query. No task or driver ever holds more than two blocks.
"""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

VECTORS_PER_BLOCK = 8192
QUERIES_PER_BLOCK = 2048

# Takes the two tables of a pair of blocks and gives, for each query, the places and scores
# of its best vectors. Both have ``row_no``, ``vec_id`` and the columns of the index.
Search = Callable[[pa.Table, pa.Table], list[tuple[np.ndarray, np.ndarray]]]


def matrix(column: pa.ChunkedArray) -> np.ndarray:
    """A column of equally long arrays as the rows of a matrix."""
    return column.combine_chunks().flatten().to_numpy(zero_copy_only=False).reshape(len(column), -1)


def best(scores: np.ndarray, ids: pa.ChunkedArray, places: np.ndarray, k: int) -> np.ndarray:
    """The ``k`` of ``places`` with the highest scores, equal ones by id with null last."""
    named = ids.take(pa.array(places))
    order = np.lexsort((named.fill_null(0).to_numpy(), named.is_null().to_numpy(), -scores))
    return order[:k]


def usable(vector: Column) -> Column:
    """True for vectors that have components, all of them finite numbers."""
    finite = F.forall(vector, lambda x: x.isNotNull() & (F.abs(x.cast("double")) < float("inf")))
    return vector.isNotNull() & (F.size(vector) > 0) & finite


def search_in_blocks(index: DataFrame, is_query: Column, search: Search, k: int, score_type: str) -> DataFrame:
    """The ``k`` best vectors of ``index`` for each row where ``is_query`` holds.

    ``index`` is a stored table with ``row_no``, ``vec_id``, ``size`` (vectors meet only others
    of their size) and what ``search`` needs. Result: ``query_id``, ``rank`` (from 1), ``vec_id``,
    ``score``.
    """
    rows, queries = index.agg(F.count("*"), F.count_if(is_query)).first()
    blocks, query_blocks = -(-rows // VECTORS_PER_BLOCK) or 1, -(-queries // QUERIES_PER_BLOCK) or 1

    def dealt(table: DataFrame, own: str, count: int, other: str, others: int) -> DataFrame:
        return table.withColumn(own, F.pmod(F.xxhash64("row_no"), F.lit(count)).cast("int")).withColumn(
            other, F.explode(F.sequence(F.lit(0), F.lit(others - 1)))
        )

    vectors = dealt(index, "block", blocks, "query_block", query_blocks)
    asked = dealt(index.where(is_query), "query_block", query_blocks, "block", blocks)
    kinds = {"long": pa.int64(), "double": pa.float64()}
    schema = pa.schema(
        [("query_no", pa.int64()), ("query_id", pa.int64()), ("vec_id", pa.int64()), ("score", kinds[score_type])]
    )

    def pair(asked: pa.Table, vectors: pa.Table) -> pa.Table:
        if not len(asked) or not len(vectors):
            return schema.empty_table()
        found = search(asked, vectors)
        times = np.repeat(np.arange(len(found)), [len(places) for places, _ in found])
        places = np.concatenate([places for places, _ in found])
        return pa.table(
            [
                asked["row_no"].take(pa.array(times)),
                asked["vec_id"].take(pa.array(times)),
                vectors["vec_id"].take(pa.array(places)),
                pa.array(np.concatenate([scores for _, scores in found]), kinds[score_type]),
            ],
            schema=schema,
        )

    keys = ["size", "block", "query_block"]
    found = (
        asked.groupBy(*keys)
        .cogroup(vectors.groupBy(*keys))
        .applyInArrow(pair, f"query_no long, query_id long, vec_id long, score {score_type}")
    )
    order = Window.partitionBy("query_no").orderBy(F.col("score").desc(), F.col("vec_id").asc_nulls_last())
    return (
        found.withColumn("rank", F.row_number().over(order))
        .where(F.col("rank") <= k)
        .select("query_id", F.col("rank").cast("int").alias("rank"), "vec_id", "score")
    )
