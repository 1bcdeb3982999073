"""Packing documents into as few fixed-length training sequences as possible.

How documents fit together depends on their lengths alone, and there are at most as many
lengths as a sequence has tokens. So the packing of the whole corpus is planned from one
count per length; each document then finds its place from its number among all
documents of its length.
"""

from __future__ import annotations

from bisect import bisect_left, insort
from collections import Counter, defaultdict
from collections.abc import Iterator
from typing import NamedTuple
from zlib import crc32

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from oeelens.llm.encoding import encoder, vocabulary_size
from oeelens.llm.tables import read_few_texts_at_once, stored, text_or_empty

# Pieces leave a worker whenever they hold this many bytes of ids.
BATCH_BYTES = 1 << 22

_PIECE = pa.schema(
    [
        ("doc_id", pa.string()),
        ("piece", pa.int32()),
        ("start", pa.int64()),
        ("length", pa.int64()),
        ("ids", pa.binary()),
        ("ids_crc32", pa.int64()),
        ("part", pa.int32()),
        ("nth", pa.int64()),
        ("place", pa.int64()),
    ]
)


class Slot(NamedTuple):
    """Places for the ``first``-th to ``last``-th item of a length, ``per_sequence`` side by side."""

    length: int
    first: int
    last: int
    sequence: int
    position: int
    per_sequence: int


def plan_slots(counts: dict[int, int], capacity: int) -> list[Slot]:
    """Places for all items, given how many there are of each length up to ``capacity``.

    Items above a third of the capacity fit at most twice: from the longest down, each is
    matched with the longest other that fits. Shorter ones then go, longest first, into the
    tightest gap that takes them. Equal sequences are handled together, so the work
    depends on the number of lengths and not on the number of items.
    """
    slots: list[Slot] = []
    left, placed = dict(counts), Counter()
    gaps: list[int] = []  # sorted; the sequences of each are in groups
    groups: dict[int, list[tuple[int, int]]] = defaultdict(list)
    opened = 0

    def place(length: int, sequence: int, position: int, sequences: int, each: int = 1) -> None:
        amount = sequences * each
        slots.append(Slot(length, placed[length], placed[length] + amount - 1, sequence, position, each))
        placed[length] += amount
        left[length] -= amount

    def leave(gap: int, sequence: int, sequences: int) -> None:
        if gap and sequences:
            if not groups[gap]:
                insort(gaps, gap)
            groups[gap].append((sequence, sequences))

    large = sorted((n for n in counts if 3 * n > capacity), reverse=True)
    for longest in large:
        for other in large:
            if other > min(longest, capacity - longest) or not left[other]:
                continue
            pairs = left[longest] // 2 if other == longest else min(left[longest], left[other])
            if pairs:
                place(longest, opened, 0, pairs)
                place(other, opened, longest, pairs)
                leave(capacity - longest - other, opened, pairs)
                opened += pairs
        if alone := left[longest]:
            place(longest, opened, 0, alone)
            leave(capacity - longest, opened, alone)
            opened += alone

    for length in sorted((n for n in counts if 3 * n <= capacity), reverse=True):
        while left[length]:
            at = bisect_left(gaps, length)
            if at == len(gaps):
                needed = -(-left[length] // (capacity // length))
                leave(capacity, opened, needed)
                opened += needed
                continue
            gap = gaps[at]
            sequence, sequences = groups[gap].pop()
            if not groups[gap]:
                gaps.pop(at)
            each = min(gap // length, left[length])
            filled = min(sequences, left[length] // each)
            place(length, sequence, capacity - gap, filled, each)
            leave(gap - each * length, sequence, filled)
            leave(gap, sequence + filled, sequences - filled)
    return slots


def cut(ids: bytes, capacity: int) -> list[tuple[int, int]]:
    """Start and length of the pieces of a document; only the first can be shorter than ``capacity``."""
    total = len(ids) // 4
    first = total % capacity or min(total, capacity)
    return [(0, first)] + [(start, capacity) for start in range(first, total, capacity)]


def document_pieces(
    docs: DataFrame, tokenizer_path: str, end_id: int, capacity: int, id_column: str, text_column: str, place: Column
) -> DataFrame:
    """Stored pieces of all documents, numbered by length within each ``part`` of the table."""

    read_few_texts_at_once()
    width = 2 if max(vocabulary_size(tokenizer_path) - 1, end_id) < 1 << 16 else 4

    def pieces(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode, seen = encoder(tokenizer_path).encode, Counter()
        end, part = end_id.to_bytes(4, "little"), TaskContext.get().partitionId()
        rows, held = [], 0
        for batch in batches:
            for doc_id, text, at in zip(batch["doc_id"], batch["text"], batch["place"]):
                ids = encode(text.as_py()) + end
                narrow = np.frombuffer(ids, "<u4").astype(f"<u{width}").tobytes()
                for number, (start, length) in enumerate(cut(ids, capacity)):
                    piece = narrow[width * start : width * (start + length)]
                    check = crc32(ids[4 * start : 4 * (start + length)])
                    rows.append((doc_id.as_py(), number, start, length, piece, check, part, seen[length], at.as_py()))
                    seen[length] += 1
                held += len(narrow)
                if held >= BATCH_BYTES:
                    yield pa.RecordBatch.from_arrays(list(map(pa.array, zip(*rows), _PIECE.types)), schema=_PIECE)
                    rows, held = [], 0
        if rows:
            yield pa.RecordBatch.from_arrays(list(map(pa.array, zip(*rows), _PIECE.types)), schema=_PIECE)

    # Ids travel as text, whatever their type is.
    source = docs.select(
        F.col(id_column).cast("string").alias("doc_id"), text_or_empty(text_column).alias("text"), place.alias("place")
    )
    schema = "doc_id string, piece int, start long, length long, ids binary, ids_crc32 long, part int, nth long, place long"
    return stored(source.mapInArrow(pieces, schema), "packing").withColumn(
        "doc_id", F.col("doc_id").cast(docs.schema[id_column].dataType)
    )


def numbered_in_order(packed: DataFrame) -> DataFrame:
    """``packed`` with its sequences numbered from 0 by the earliest ``place`` they hold."""
    firsts = packed.groupBy(F.col("sequence_id").alias("old")).agg(F.min("place").alias("first"))
    ordered = firsts.repartitionByRange("first", "old").sortWithinPartitions("first", "old")
    # The upper bits of these ids are the partition, the lower 33 the row in it.
    rows = stored(ordered.select("old", F.monotonically_increasing_id().alias("id")), "packing-order").select(
        "old", F.shiftright("id", 33).alias("range"), F.col("id").bitwiseAND((1 << 33) - 1).alias("row")
    )
    earlier = Window.orderBy("at").rowsBetween(Window.unboundedPreceding, -1)  # a row for each partition
    starts = rows.groupBy(F.col("range").alias("at")).agg(F.count("*").alias("items"))
    starts = starts.select("at", F.coalesce(F.sum("items").over(earlier), F.lit(0)).alias("begin"))
    numbers = rows.join(starts, F.col("range") == F.col("at")).select("old", (F.col("begin") + F.col("row")).alias("new"))
    return packed.join(numbers, F.col("sequence_id") == F.col("old")).withColumn("sequence_id", F.col("new")).drop("old", "new")


def pack_documents(
    docs: DataFrame,
    tokenizer_path: str,
    end_id: int,
    capacity: int,
    id_column: str = "doc_id",
    text_column: str = "text",
    place: Column | None = None,
) -> DataFrame:
    """All documents as pieces placed in sequences of at most ``capacity`` tokens.

    Columns: ``doc_id``; ``piece`` (from 0), ``start`` (the document's ids before it) and
    ``length``; ``ids`` (little-endian unsigned numbers of 16 bits, or of 32 where the vocabulary
    needs them) and ``ids_crc32`` (of the ids as 32-bit numbers); ``sequence_id`` and
    ``offset`` (the place in the sequence, without gaps). A document is its text's ids and
    ``end_id``; null and empty texts are ``end_id`` alone. Only documents longer than
    ``capacity`` are cut. Repeated rows and ids are packed one by one, other columns aren't
    read, and an empty table gives an empty result. With ``place``, a whole number that orders
    the documents, sequences are numbered by the earliest document they hold.
    """
    at = F.lit(0) if place is None else place
    pieces = document_pieces(docs, tokenizer_path, end_id, capacity, id_column, text_column, at.cast("long"))
    counts = pieces.groupBy("length", "part").agg(F.count("*").alias("items"), F.min("place").alias("from"))
    earlier = Window.partitionBy("length").orderBy("from", "part").rowsBetween(Window.unboundedPreceding, -1)
    before = counts.select(
        "length", "part", F.coalesce(F.sum("items").over(earlier), F.lit(0)).alias("before")
    )
    totals = counts.groupBy("length").agg(F.sum("items").alias("items")).collect()  # a row per length
    slots = plan_slots({row["length"]: row["items"] for row in totals}, capacity)
    places = docs.sparkSession.createDataFrame(
        [tuple(s) for s in slots],
        "slot_length long, first long, last long, sequence long, position long, per_sequence long",
    )
    number, nth = F.col("before") + F.col("nth"), F.col("before") + F.col("nth") - F.col("first")
    key = ["part", "length", "nth"]
    placed = (
        pieces.drop("ids")
        .join(before, ["length", "part"])
        # The plan's size depends on the capacity alone.
        .join(F.broadcast(places), (F.col("length") == F.col("slot_length")) & number.between(F.col("first"), F.col("last")))
        .select(
            *key,
            (F.col("sequence") + F.floor(nth / F.col("per_sequence"))).cast("long").alias("sequence_id"),
            (F.col("position") + nth % F.col("per_sequence") * F.col("length")).cast("long").alias("offset"),
            "place",
        )
    )
    if place is not None:
        placed = numbered_in_order(stored(placed, "packing-places"))
    # Ids are many times as large as all else, so they move once, when every piece has its place.
    return pieces.drop("place").join(placed.drop("place"), key).select(
        "doc_id", "piece", "start", "length", "ids", "ids_crc32", "sequence_id", "offset"
    )
