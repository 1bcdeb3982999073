"""Line removal against a plain count in Python."""

from __future__ import annotations

import random
from collections import Counter

from pyspark.sql import functions as F

from oeelens.llm.line_dedup import _common_places, drop_common_lines

WHITE = " \t\n\v\f\r"


def key_of(line: str) -> str:
    return "".join(c.lower() if "A" <= c <= "Z" else c for c in line.strip(WHITE))


def expected(texts: list[str | None], min_documents: int, min_length: int) -> list[tuple[str, int, int]]:
    counts = Counter(k for t in texts for k in {key_of(x) for x in (t or "").split("\n")})
    out = []
    for text in texts:
        lines = (text or "").split("\n")
        kept = [x for x in lines if len(key_of(x)) < min_length or counts[key_of(x)] < min_documents]
        out.append(("\n".join(kept), len(lines), len(lines) - len(kept)))
    return out


def check(spark, texts, min_documents, min_length=1):
    rows = [(i, t, "k", [1]) for i, t in enumerate(texts)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, key string, dropped array<int>")
    got = {
        r.row.doc_id: (r.kept, r.n_lines, r.n_dropped)
        for r in drop_common_lines(docs, min_documents, min_length).collect()
    }
    assert [got[i] for i in range(len(texts))] == expected(texts, min_documents, min_length)


def test_matches_plain_count(spark):
    rng = random.Random(3)
    pool = ["Menu", " menu\t", "ÄRGER", "ärger", "", "  ", "a.b", "x\ry", "Home | About", " menu", "$1"]
    texts = ["\n".join(rng.choice([*pool, "own %d" % rng.randrange(40)]) for _ in range(rng.randrange(1, 9))) for _ in range(80)]
    odd = [None, "", "\n", "\n\n", "menu\n", "\nmenu", "menu\nmenu\nmenu", "line\n" * 20_000 + "end"]
    check(spark, texts + odd, 5)
    check(spark, texts + odd, 12, 5)


def test_repeated_rows_and_null_ids(spark):
    docs = spark.createDataFrame([(1, "a\nb"), (1, "a\nb"), (None, "a\nc"), (None, None)], "doc_id long, text string")
    got = drop_common_lines(docs, 3).collect()
    assert sorted((r.kept, r.n_lines, r.n_dropped) for r in got) == [("", 1, 0), ("b", 2, 1), ("b", 2, 1), ("c", 2, 1)]


def test_empty_table(spark):
    assert drop_common_lines(spark.createDataFrame([], "doc_id long, text string"), 2).count() == 0


def test_places_of_one_line_are_spread_over_tasks(spark):
    settings = {"spark.sql.adaptive.enabled": "false", "spark.sql.autoBroadcastJoinThreshold": "-1"}
    before = {name: spark.conf.get(name) for name in settings}
    lines = spark.range(400).select(F.struct("id").alias("document"), F.array(F.lit(b"same")).alias("keys"))
    try:
        for name, value in settings.items():
            spark.conf.set(name, value)
        found = _common_places(lines, lines.select(F.lit(b"same").alias("key")).distinct())
        sizes = [r["count"] for r in found.groupBy(F.spark_partition_id()).count().collect()]
    finally:
        for name, value in before.items():
            spark.conf.set(name, value)
    assert sum(sizes) == 400 and max(sizes) < 400
