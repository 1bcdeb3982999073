"""All stages over odd rows: nulls, repeats, blanks and columns named like the stages' own."""

from __future__ import annotations

import os
import random

import corpus_pipeline
import pytest
from pyspark.sql import functions as F

NAMES = ["_kept", "row", "key", "place", "kept", "document", "block", "row_no", "size"]


def write_tables(spark, folder: str) -> list[tuple]:
    """Documents made up for the test: ten share a line, two are near copies, some are toxic."""
    draw = random.Random(1)
    words = [a + b for a in "bdfgklmnprst" for b in ("an", "el", "ir", "os", "um")]
    texts = [" ".join(draw.choices(words, k=60)) for _ in range(60)]
    texts[:12] = [t + "\nshared notice" for t in texts[:12]]
    texts[20] = texts[21]
    toxic = range(30, 45)
    for i in toxic:
        texts[i] += " vilescum hatefilth vilescum"
    texts += [None, "", "\n"]
    rows = [(i, t, draw.choice(["en", None]), draw.choice(["a", "b", None]), *[1] * len(NAMES)) for i, t in enumerate(texts)]
    rows.append(rows[50])
    schema = "doc_id long, text string, lang string, source string, " + ", ".join(f"{n} int" for n in NAMES)
    spark.createDataFrame(rows, schema).repartition(3).write.parquet(f"{folder}/documents.parquet")
    labels = [(i, 1, int(i in toxic)) for i in range(60)]
    spark.createDataFrame(labels, "doc_id long, quality int, toxic int").write.parquet(f"{folder}/labels.parquet")
    return rows


def test_stages_over_odd_rows(spark, tmp_path):
    if "TOKENIZER_DIR" not in os.environ:
        pytest.skip("TOKENIZER_DIR names the folder of tokenizer files")
    write_tables(spark, str(tmp_path))
    docs = spark.read.parquet(f"{tmp_path}/documents.parquet")
    columns = docs.columns
    for name, stage in corpus_pipeline.STAGES:
        before, docs = docs, corpus_pipeline.stored(stage(spark, docs, str(tmp_path)), f"test-{name}")
        if name != "packing":
            assert docs.columns == columns, name
        if name == "line_dedup":
            assert docs.count() == before.count()
            assert docs.where(F.col("text").contains("shared notice")).isEmpty()
        if name == "near_duplicates":
            assert docs.where("doc_id in (20, 21)").count() == 1 and docs.where("doc_id = 50").count() == 1
    packed = docs.groupBy("sequence_id").agg(F.sum("length").alias("tokens"), F.min("offset").alias("first"))
    assert packed.where("tokens > 1024 or first <> 0").isEmpty() and packed.count() > 0


def test_stages_over_an_empty_table(spark, tmp_path):
    if "TOKENIZER_DIR" not in os.environ:
        pytest.skip("TOKENIZER_DIR names the folder of tokenizer files")
    write_tables(spark, str(tmp_path / "full"))
    for name in ("documents", "labels"):
        spark.read.parquet(f"{tmp_path}/full/{name}.parquet").limit(0).write.parquet(f"{tmp_path}/{name}.parquet")
    assert corpus_pipeline.run(spark, str(tmp_path)).count() == 0
