"""Token counts of whole texts, each distinct word being encoded once.

The words of a block of documents are numbered, and each document keeps only how often it
has each number. Words then meet by hash from all blocks, the number of pieces of each is
found once, and the frequencies that came with it turn into sums per document. No list of
token ids is ever built for a document.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator
from zlib import crc32

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from oeelens.llm.encoding import load_tokenizer, split_words
from oeelens.llm.tables import read_few_texts_at_once, text_or_empty

# A block ends once it has this many documents (their numbers fit 16 bits) or distinct words.
BLOCK_DOCUMENTS = 20_000
BLOCK_WORDS = 600_000
BUCKETS_PER_PARTITION = 4
# Distinct words held at once with their number of pieces.
MAX_COUNTED = 600_000

_FREQUENCIES = pa.schema(
    [
        ("bucket", pa.int32()),
        ("block", pa.int64()),
        ("words", pa.list_(pa.string())),
        ("postings", pa.binary()),  # per word: in how many documents it is
        ("documents", pa.binary()),
        ("times", pa.binary()),
        ("doc_ids", pa.list_(pa.int64())),
        ("n_bytes", pa.list_(pa.int64())),
    ]
)
_SUMS = pa.schema([("block", pa.int64()), ("documents", pa.binary()), ("tokens", pa.binary()), *list(_FREQUENCIES)[6:]])
_COUNTS = pa.schema([("doc_id", pa.int64()), ("n_bytes", pa.int64()), ("n_tokens", pa.int64())])


def _ddl(schema: pa.Schema) -> str:
    names = {pa.int32(): "int", pa.int64(): "long", pa.binary(): "binary"}
    names |= {pa.list_(pa.int64()): "array<long>", pa.list_(pa.string()): "array<string>"}
    return ", ".join(f"{field.name} {names[field.type]}" for field in schema)


class _Block:
    """Word frequencies of some documents, by word number."""

    def __init__(self) -> None:
        self.numbers: dict[str, int] = defaultdict()
        self.numbers.default_factory = self.numbers.__len__
        self.words, self.times, self.doc_ids, self.n_bytes = [], [], [], []

    def add(self, doc_id: int | None, text: str) -> None:
        words = split_words(text)
        found = np.fromiter(map(self.numbers.__getitem__, words), np.uint32, len(words))
        numbers, times = np.unique(found, return_counts=True)
        self.words.append(numbers)
        self.times.append(times.astype(np.uint32))
        self.doc_ids.append(doc_id)
        self.n_bytes.append(len(text.encode()))

    def full(self) -> bool:
        return len(self.doc_ids) >= BLOCK_DOCUMENTS or len(self.numbers) >= BLOCK_WORDS

    def rows(self, block: int, buckets: int) -> Iterator[dict]:
        """One row of word frequencies per bucket, and one that names the documents."""
        yield {"bucket": block % buckets, "block": block, "doc_ids": self.doc_ids, "n_bytes": self.n_bytes}
        names = np.array(list(self.numbers), object)
        bucket_of = np.fromiter((crc32(w.encode()) % buckets for w in names), np.uint32, len(names))
        words, times = np.concatenate(self.words), np.concatenate(self.times)
        documents = np.repeat(np.arange(len(self.words), dtype=np.uint16), [len(w) for w in self.words])
        order = np.lexsort((words, bucket_of[words]))
        words, times, documents = words[order], times[order], documents[order]
        edges = np.searchsorted(bucket_of[words], np.arange(buckets + 1))
        for bucket, (low, high) in enumerate(zip(edges, edges[1:])):
            if low < high:
                numbers, postings = np.unique(words[low:high], return_counts=True)
                yield {
                    "bucket": bucket,
                    "block": block,
                    "words": names[numbers].tolist(),
                    "postings": postings.astype(np.uint32).tobytes(),
                    "documents": documents[low:high].tobytes(),
                    "times": times[low:high].tobytes(),
                }


def _numbers(value: bytes) -> np.ndarray:
    return np.frombuffer(value, np.uint32)


def _places(value: bytes) -> np.ndarray:
    """Numbers of documents in their block."""
    return np.frombuffer(value, np.uint16)


def count_tokens(
    docs: DataFrame, tokenizer_path: str, id_column: str = "doc_id", text_column: str = "text"
) -> DataFrame:
    """Per document ``doc_id``, ``n_bytes`` (UTF-8) and ``n_tokens``, without added special tokens.

    Special tokens' own strings inside a text count as the tokenizer's library counts them.
    Null and empty texts have no tokens. Every row is counted on its own, also where ids
    are null or repeat; other columns aren't read.
    """
    read_few_texts_at_once()
    buckets = BUCKETS_PER_PARTITION * int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))

    def frequencies(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        number, block = TaskContext.get().partitionId() << 32, _Block()
        for batch in batches:
            for doc_id, text in zip(batch["doc_id"].to_pylist(), batch["text"]):
                block.add(doc_id, text.as_py())
                if block.full():
                    for row in block.rows(number, buckets):
                        yield pa.RecordBatch.from_pylist([row], schema=_FREQUENCIES)
                    number, block = number + 1, _Block()
        if block.doc_ids:
            for row in block.rows(number, buckets):
                yield pa.RecordBatch.from_pylist([row], schema=_FREQUENCIES)

    def sums(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode, known = load_tokenizer(tokenizer_path).encode_batch_fast, {}
        for batch in batches:
            for row in batch.to_pylist():
                out = {"block": row["block"], "doc_ids": row["doc_ids"], "n_bytes": row["n_bytes"]}
                if words := row["words"]:
                    if len(known) > MAX_COUNTED:
                        known.clear()
                    new = [w for w in words if w not in known]
                    known.update(zip(new, map(len, encode(new, add_special_tokens=False))))
                    each = np.repeat([known[w] for w in words], _numbers(row["postings"]))
                    total = np.bincount(_places(row["documents"]), each * _numbers(row["times"]))
                    there = np.nonzero(total)[0]
                    out["documents"] = there.astype(np.uint16).tobytes()
                    out["tokens"] = total[there].astype(np.uint32).tobytes()
                yield pa.RecordBatch.from_pylist([out], schema=_SUMS)

    def totals(block: pa.Table) -> pa.Table:
        rows = block.to_pylist()
        named = next(r for r in rows if r["doc_ids"] is not None)
        tokens = np.zeros(len(named["doc_ids"]), np.int64)
        for row in rows:
            if row["documents"] is not None:
                tokens[_places(row["documents"])] += _numbers(row["tokens"])
        return pa.table([named["doc_ids"], named["n_bytes"], tokens], schema=_COUNTS)

    source = docs.select(F.col(id_column).cast("long").alias("doc_id"), text_or_empty(text_column).alias("text"))
    return (
        source.mapInArrow(frequencies, _ddl(_FREQUENCIES))
        .repartition("bucket")
        .mapInArrow(sums, _ddl(_SUMS))
        .groupBy("block")
        .applyInArrow(totals, _ddl(_COUNTS))
    )
