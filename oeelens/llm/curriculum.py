"""Mixing sources to target weights that may change over the course of training.

A schedule gives each source a weight per phase of training. Integrated over time, the
weights give each source's share of all tokens and, cumulated, how many tokens of it are
wanted up to any moment. Each document is put at the moment when the demand for its source
reaches it, and the mixed corpus is sorted by that position.
"""

from __future__ import annotations

import math
from collections import defaultdict
from collections.abc import Mapping, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from oeelens.llm.tables import WORD, numbered, stored, text_or_empty

# The part of training until ``end`` (0 to 1), with weights dealt to the sources in order.
Phase = tuple[float, Sequence[float]]

# Documents of a source are numbered in this many separate ranges, so a source that holds
# most of the corpus is still worked on by many tasks.
RANGE_BITS = 12
# The last words of each source come from documents chosen by size to meet the target.
EXACT_WORDS = 1 << 15
_TINY = 1e-300


def source_targets(rows: DataFrame, phases: Sequence[Phase], share: float, repeats: int) -> DataFrame:
    """One row per source: ``source``, ``source_size``, ``target`` and ``wanted``.

    Together the sources get ``share`` times all sizes by their weights, but none more than
    ``repeats`` times its own size; what is above goes to the others by weight. ``wanted``
    lists the words wanted up to the end of each phase.
    """
    everywhere = Window.partitionBy()  # a row for each source
    number = F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last())) - 1
    table = rows.groupBy("source").agg(F.sum("size").alias("source_size")).withColumn("number", number)
    parts, begin = [], 0.0
    for end, weights in phases:
        weight = F.element_at(F.array(*map(F.lit, map(float, weights))), (F.col("number") % len(weights) + 1).cast("int"))
        parts.append(weight / F.greatest(F.sum(weight).over(everywhere), F.lit(_TINY)) * (end - begin))
        begin = end
    table = table.select("source", "source_size", F.array(*parts).alias("parts")).withColumn(
        "pull", F.aggregate("parts", F.lit(0.0), lambda total, part: total + part)
    )
    limit = F.col("source_size") * float(repeats)
    by_room = Window.orderBy("room", F.col("source").asc_nulls_last())
    before, onward = by_room.rowsBetween(Window.unboundedPreceding, -1), by_room.rowsBetween(0, Window.unboundedFollowing)
    # With all sources before this one at their limit, the rest share this much per weight.
    level = (
        F.sum("source_size").over(everywhere) * share - F.coalesce(F.sum(limit).over(before), F.lit(0.0))
    ) / F.greatest(F.sum("pull").over(onward), F.lit(_TINY))
    table = table.withColumn("room", limit / F.greatest("pull", F.lit(_TINY))).withColumn("level", level)
    common = F.max(F.when(F.col("room") > F.col("level"), F.col("level"))).over(everywhere)
    table = table.withColumn("target", F.least(limit, F.coalesce(common * F.col("pull"), limit)))
    ends = [
        F.col("target") * sum((F.col("parts")[j] for j in range(i + 1)), F.lit(0.0)) / F.greatest("pull", F.lit(_TINY))
        for i in range(len(parts))
    ]
    return table.select("source", "source_size", "target", F.array(*ends).alias("wanted"))


def _moment(phases: Sequence[Phase], demand: Column) -> Column:
    """When a source's cumulative demand reaches ``demand`` words (the inverse of ``wanted``)."""
    found, begin, low = None, 0.0, F.lit(0.0)
    for i, (end, _) in enumerate(phases):
        high = F.col("wanted")[i]
        moment = begin + F.least(F.lit(1.0), (demand - low) / F.greatest(high - low, F.lit(_TINY))) * (end - begin)
        reached = demand <= high
        found = F.when(reached, moment) if found is None else found.when(reached, moment)
        begin, low = end, high
    return found.otherwise(F.lit(1.0))


def fill_gap(gap: float, counts: Mapping[int, int]) -> dict[int, int]:
    """How many documents of each size to add so that their words come as near to ``gap`` as they can.

    ``counts`` holds the number of documents per size. Of a gap above ``EXACT_WORDS``, the longest
    documents that fit take the part above it. What is left is chosen among all sums that the
    other documents can reach; of two equally near ones the smaller is taken.
    """
    taken: dict[int, int] = defaultdict(int)
    left, longest_first = gap, sorted(counts, reverse=True)
    for size in longest_first:
        number = min(counts[size], int(left // size), max(0, math.ceil((left - EXACT_WORDS) / size)))
        if number:
            taken[size], left = number, left - number * size
    # Sums from twice the gap on are no nearer than none. ``last`` is the part added last for each sum.
    limit, nearest, parts = int(2 * left) + 2, math.ceil(left - 0.5), []
    reached, last = np.zeros(limit, bool), np.zeros(limit, np.int32)
    reached[0] = True
    for size in longest_first:
        open_, number = min(counts[size] - taken.get(size, 0), limit // size), 1
        while open_ and not reached[nearest]:
            number = min(number, open_)
            words = size * number
            new = reached[: max(limit - words, 0)] & ~reached[words:]
            last[words:][new] = len(parts)
            reached[words:] |= new
            parts.append((size, number))
            open_, number = open_ - number, 2 * number
    sums = np.nonzero(reached)[0]
    words = int(sums[np.abs(sums - left).argmin()])
    while words:
        size, number = parts[last[words]]
        taken[size] += number
        words -= size * number
    return dict(taken)


def _filling_documents(placed: DataFrame) -> DataFrame:
    """The documents that fill what the first ones of each source leave open.

    Columns: ``filling`` (the row's number) and ``filled_upto`` (words of its source up to its
    end). Only the number of documents per size is gathered for a source, and only for sizes
    below twice the gap, which exceeds ``EXACT_WORDS`` by less than the next document.
    """
    gaps = placed.groupBy(F.col("source").alias("of")).agg(
        F.max("target").alias("full"),
        (F.max("rest") - F.coalesce(F.max(F.when(F.col("first"), F.col("upto"))), F.lit(0))).alias("gap"),
    )
    near = stored(
        placed.where(~F.col("first"))
        .join(gaps, F.col("source").eqNullSafe(F.col("of")))
        .where(F.col("size") < 2 * F.col("gap"))
        .withColumn("range", F.shiftrightunsigned("tie", 64 - RANGE_BITS))
        .select("row_no", "source", "size", "tie", "range", "full", "gap"),
        "mix-gaps",
    )
    of_source = [F.max(name).alias(name) for name in ("full", "gap")]
    counts = near.groupBy("source", "size", "range").agg(F.count("*").alias("items"), *of_source)
    sizes = counts.groupBy("source", "size").agg(F.sum("items").alias("items"), *of_source)
    schema = pa.schema([("of", pa.string()), ("length", pa.int64()), ("number", pa.int64()), ("begin", pa.float64())])

    def chosen(table: pa.Table) -> pa.Table:
        source, full, gap = (table[name][0].as_py() for name in ("source", "full", "gap"))
        rows, begin = [], full - gap
        for size, number in fill_gap(gap, dict(zip(table["size"].to_pylist(), table["items"].to_pylist()))).items():
            rows.append({"of": source, "length": size, "number": number, "begin": begin})
            begin += number * size
        return pa.Table.from_pylist(rows, schema)

    wanted = sizes.groupBy("source").applyInArrow(chosen, "of string, length long, number long, begin double")
    same = F.col("source").eqNullSafe(F.col("of")) & (F.col("size") == F.col("length"))
    earlier = Window.partitionBy("source", "size").orderBy("range").rowsBetween(Window.unboundedPreceding, -1)
    # Of a size, the first documents by hash are taken; ranges keep a common size in many tasks.
    ranges = (
        counts.withColumn("before", F.coalesce(F.sum("items").over(earlier), F.lit(0)))
        .join(wanted, same)
        .where(F.col("before") < F.col("number"))
        .select("of", "length", F.col("range").alias("at"), "before", "number", "begin")
    )
    within = Window.partitionBy("source", "size", "range").orderBy("tie", "row_no")
    return (
        near.join(ranges, same & (F.col("range") == F.col("at")))
        .withColumn("nth", F.col("before") + F.row_number().over(within))
        .where(F.col("nth") <= F.col("number"))
        .select(F.col("row_no").alias("filling"), (F.col("begin") + F.col("nth") * F.col("size")).alias("filled_upto"))
    )


def plan_mix(rows: DataFrame, phases: Sequence[Phase], share: float, repeats: int) -> DataFrame:
    """How often and when each of ``rows`` (``row_no``, ``source``, ``size``, ``tie``) is used.

    Documents of a source come in the order of the hash ``tie``. All are used as often as
    fits in the target. One more use of the first ones fills the rest up to its last
    ``EXACT_WORDS``, which go to those others that together come nearest to the target.
    """
    ranges = F.shiftrightunsigned("tie", 64 - RANGE_BITS).alias("range")
    targets = source_targets(rows, phases, share, repeats)
    sums = rows.groupBy("source", ranges).agg(F.sum("size").alias("words"))
    earlier = Window.partitionBy("source").orderBy("range").rowsBetween(Window.unboundedPreceding, -1)
    starts = sums.select(
        F.col("source").alias("of"), F.col("range").alias("at"), F.coalesce(F.sum("words").over(earlier), F.lit(0)).alias("begin")
    )
    within = Window.partitionBy("source", "range").orderBy("tie", "size", "row_no").rowsBetween(Window.unboundedPreceding, 0)
    whole = F.floor(F.col("target") / F.greatest("source_size", F.lit(1)))
    chosen = F.when(F.col("size") > 0, EXACT_WORDS).otherwise(0)
    placed = stored(
        rows.select("*", ranges)
        .withColumn("upto", F.sum("size").over(within))
        .join(starts, F.col("source").eqNullSafe(F.col("of")) & (F.col("range") == F.col("at")))
        .withColumn("upto", F.col("upto") + F.col("begin"))
        .drop("range", "of", "at", "begin")
        .join(targets.withColumnRenamed("source", "of"), F.col("source").eqNullSafe(F.col("of")))
        .withColumn("whole", whole)
        .withColumn("rest", F.col("target") - whole * F.col("source_size"))
        .withColumn("first", (F.col("upto") <= F.col("rest") - chosen) & (F.col("whole") < repeats))
        .drop("of"),
        "mix",
    )
    filling = _filling_documents(placed.where((F.col("whole") < repeats) & (F.col("size") > 0)))
    # Words used of the source up to the end of a document; the last uses fill the gap in their own order.
    fills = F.col("filled_upto").isNotNull()
    upto = lambda use: F.when(fills & (use == F.col("whole")), F.col("filled_upto")).otherwise(
        use * F.col("source_size") + F.col("upto")
    )
    demand = lambda use: F.least(F.col("target"), upto(use) - F.col("size") / 2)
    return (
        placed.join(filling, F.col("row_no") == F.col("filling"), "left")
        .withColumn("uses", (F.col("whole") + (F.col("first") | F.col("filling").isNotNull()).cast("int")).cast("int"))
        .withColumn("taken", F.col("uses") * F.col("size"))
        .withColumn(
            "positions",
            F.when(
                F.col("uses") > 0,
                F.transform(F.sequence(F.lit(0), F.col("uses") - 1), lambda use: _moment(phases, demand(use))),
            ).otherwise(F.array().cast("array<double>")),
        )
        .drop("filling", "filled_upto", "wanted", "whole", "rest", "first", "upto", "tie")
    )


def _columns(id_column: str, text_column: str, source_column: str) -> dict[str, Column]:
    text = text_or_empty(text_column)
    return {
        "source": F.col(source_column).cast("string"),
        "size": F.regexp_count(text, F.lit(WORD)).cast("long"),
        "tie": F.xxhash64(F.col(id_column), text),
    }


def mixing_plan(
    docs: DataFrame,
    phases: Sequence[Phase],
    share: float,
    repeats: int,
    id_column: str = "doc_id",
    text_column: str = "text",
    source_column: str = "source",
) -> DataFrame:
    """Each document's part in the mix, without touching its text.

    Columns: ``doc_id``, ``source``, ``size`` (words), ``source_size``, ``target`` (words wanted
    of its source), ``uses``, ``taken`` (words used, repeats counted) and ``positions`` (0 to 1,
    one per use). Sources go by code point with null last and take the weights of a phase in
    turn. Texts without words have size 0 and are used as often as their neighbours. Runs over
    the same rows give the same result; other columns aren't read.
    """
    own = _columns(id_column, text_column, source_column)
    rows = docs.select(
        F.monotonically_increasing_id().alias("row_no"),
        F.col(id_column).alias("doc_id"),
        *(expression.alias(name) for name, expression in own.items()),
    )
    return plan_mix(stored(rows, "mix-sizes"), phases, share, repeats).drop("row_no")


def mixed_documents(
    docs: DataFrame,
    phases: Sequence[Phase],
    share: float,
    repeats: int,
    id_column: str = "doc_id",
    text_column: str = "text",
    source_column: str = "source",
) -> DataFrame:
    """``docs`` as the mix uses them: each row once per use, sorted by training position."""
    table = numbered(docs, "mix-rows", **_columns(id_column, text_column, source_column))
    plan = plan_mix(table.drop("row"), phases, share, repeats)
    uses = plan.select("row_no", F.explode("positions").alias("position"))
    return (
        table.select("row", "row_no")
        .join(uses, "row_no")
        .repartitionByRange("position", "row_no")
        .sortWithinPartitions("position", "row_no")
        .select("row.*")
    )
