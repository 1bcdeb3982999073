"""Token ids in files, each id in as few bits as the vocabulary needs.

A token store is a folder of Parquet files whose rows are blocks. A block holds the ids of
consecutive documents packed bit after bit, with the place of each document in it, so a
reader finds the n-th id of a block at bit ``n * width`` and unpacks any range at once. Spark
writes the files, so they can lie in any store it reaches, and no half-written file counts.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from oeelens.llm.encoding import encoder, vocabulary_size
from oeelens.llm.tables import read_few_texts_at_once, text_or_empty

BLOCK_IDS = 1 << 18

_BLOCK = pa.schema(
    [
        ("part", pa.int32()),
        ("first", pa.int64()),  # ids of the part before this block
        ("width", pa.int32()),
        ("doc_ids", pa.list_(pa.int64())),
        ("ends", pa.list_(pa.int64())),  # ids of the block up to the end of each document
        ("packed", pa.binary()),
    ]
)


def pack_ids(ids: np.ndarray, width: int) -> bytes:
    """``ids`` as consecutive ``width``-bit numbers, lowest bit first."""
    bits = (ids[:, None] >> np.arange(width, dtype=np.uint32)) & np.uint32(1)
    return np.packbits(bits.astype(np.uint8), bitorder="little").tobytes()


def unpack_ids(packed: bytes, width: int, start: int, stop: int) -> np.ndarray:
    """The ids at places ``start`` to ``stop`` of a block, reading only their bytes."""
    at = np.arange(start, stop, dtype=np.int64) * width
    first = start * width // 8
    window = np.frombuffer(packed[first : -(-stop * width // 8)] + bytes(8), np.uint8).astype(np.uint64)
    byte, ids = at // 8 - first, np.zeros(len(at), np.uint64)
    for i in range((width + 14) // 8):
        ids |= window[byte + i] << np.uint64(8 * i)
    return (ids >> (at % 8).astype(np.uint64) & np.uint64((1 << width) - 1)).astype("<u4")


def write_ids(
    docs: DataFrame,
    path: str,
    tokenizer_path: str,
    end_id: int,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> None:
    """Write the ids of all documents, each followed by ``end_id``, in ascending order of id.

    Null and empty texts are ``end_id`` alone. Null ids come last, and rows that share an id
    are ordered by a hash of their text. Other columns aren't read.
    """
    read_few_texts_at_once()
    width = max(vocabulary_size(tokenizer_path) - 1, end_id, 1).bit_length()

    def blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode, end = encoder(tokenizer_path).encode, end_id.to_bytes(4, "little")
        part, first = TaskContext.get().partitionId(), 0
        doc_ids, ends, held, count = [], [], [], 0

        def block() -> pa.RecordBatch:
            packed = pack_ids(np.frombuffer(b"".join(held), "<u4"), width)
            row = dict(part=part, first=first, width=width, doc_ids=doc_ids, ends=ends, packed=packed)
            return pa.RecordBatch.from_pylist([row], schema=_BLOCK)

        for batch in batches:
            for doc_id, text in zip(batch["doc_id"].to_pylist(), batch["text"]):
                held.append(encode(text.as_py()) + end)
                count += len(held[-1]) // 4
                doc_ids.append(doc_id)
                ends.append(count)
                if count >= BLOCK_IDS:
                    yield block()
                    first += count
                    doc_ids, ends, held, count = [], [], [], 0
        if held:
            yield block()

    text = text_or_empty(text_column)
    doc_id = F.col(id_column).cast("long")
    order = [F.col("doc_id").asc_nulls_last(), F.col("tie")]
    (
        docs.select(doc_id.alias("doc_id"), text.alias("text"), F.xxhash64(text).alias("tie"))
        .repartitionByRange(*order)
        .sortWithinPartitions(*order)
        .select("doc_id", "text")
        .mapInArrow(blocks, "part int, first long, width int, doc_ids array<long>, ends array<long>, packed binary")
        .write.parquet(path)
    )


def read_ids(spark: SparkSession, path: str) -> DataFrame:
    """The documents of a token store: ``doc_id``, ``start``, ``n_tokens``, ``ids``.

    ``start`` counts the ids of all documents before; ``ids`` are little-endian unsigned
    32-bit numbers.
    """
    schema = pa.schema([("doc_id", pa.int64()), ("start", pa.int64()), ("n_tokens", pa.int64()), ("ids", pa.binary())])

    def documents(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in batch.to_pylist():
                ids = unpack_ids(row["packed"], row["width"], 0, row["ends"][-1]).tobytes()
                starts = [0, *row["ends"][:-1]]
                yield pa.RecordBatch.from_pydict(
                    {
                        "doc_id": row["doc_ids"],
                        "start": [row["before"] + row["first"] + s for s in starts],
                        "n_tokens": [e - s for s, e in zip(starts, row["ends"])],
                        "ids": [ids[4 * s : 4 * e] for s, e in zip(starts, row["ends"])],
                    },
                    schema=schema,
                )

    blocks = spark.read.parquet(path)
    sizes = blocks.groupBy("part").agg(F.max(F.col("first") + F.element_at("ends", -1)).alias("ids"))
    earlier = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)  # a row for each part
    before = sizes.select("part", F.coalesce(F.sum("ids").over(earlier), F.lit(0)).alias("before"))
    return blocks.join(before, "part").mapInArrow(documents, "doc_id long, start long, n_tokens long, ids binary")
