"""From raw documents to packed training sequences.

Toxic documents go, lines that many documents share are dropped, one document of each group
of near duplicates stays, sources are mixed to their weights, and the rest is packed into
sequences. Each stage reads the table that the one before it has written.

Null texts pass every filter as empty ones. Repeated rows count as documents of their own until
one of each group of near duplicates is kept; of equal ids one row stays there. Ties between
sources or documents are broken by hashes and ids, so reruns agree. Columns that the stages do
not know are carried along under any name, up to packing. Empty tables give empty results.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from oeelens.llm import curriculum, jobs, line_dedup, packing, simhash, toxicity
from oeelens.llm.tables import stored


def without_toxic_documents(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents whose most toxic window is rather clean than toxic."""
    labels = spark.read.parquet(f"{tables_dir}/labels.parquet")
    model = toxicity.learn_toxicity(docs, labels)
    return docs.where(toxicity.toxicity_score(F.col("text"), model) < 0.5)


def without_common_lines(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """All documents, less the lines that ten or more of them hold.

    A document that loses all lines stays as an empty text. ``n_chars``, where there is one,
    follows the text.
    """
    lines = line_dedup.drop_common_lines(docs, min_documents=10)
    text = F.when(F.col("n_dropped") > 0, F.col("kept")).otherwise(F.col("row.text"))
    row = F.col("row").withField("text", text)
    if "n_chars" in docs.columns:
        row = row.withField("n_chars", F.length(text).cast("long"))
    return lines.select(row.alias("row")).select("row.*")


def without_near_duplicates(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """One document of each group of near duplicates, that of the smallest id."""
    return simhash.keep_one_of_each(docs, shingle_words=3, distance=2)


def mixed_by_source(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents as often as their source's weight asks for, in training order."""
    return curriculum.mixed_documents(docs, jobs.MIX_PHASES, share=1.5, repeats=2)


def stored_place() -> Column:
    """A row's place in the order in which Spark wrote its table: by task, file of the task and row."""
    name = F.col("_metadata.file_name")
    task, file = (F.regexp_extract(name, part, 1).cast("long") for part in (r"^part-(\d+)", r"-c(\d+)\."))
    return F.shiftleft(task, 44) + F.shiftleft(file, 34) + F.col("_metadata.row_index")


def packed_into_sequences(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Token ids of all documents, in sequences of 1,024 tokens numbered in the stored training order."""
    tokenizer = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    return packing.pack_documents(docs, tokenizer, jobs.END_ID, capacity=1024, place=stored_place())


STAGES = [
    ("toxicity", without_toxic_documents),
    ("line_dedup", without_common_lines),
    ("near_duplicates", without_near_duplicates),
    ("source_mix", mixed_by_source),
    ("packing", packed_into_sequences),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Apply all stages to the documents of ``tables_dir``; returns the packed sequences."""
    docs = spark.read.parquet(f"{tables_dir}/documents.parquet")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, tables_dir), f"corpus-{name}")
    return docs
