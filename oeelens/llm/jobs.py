"""One function per job, ``(spark, tables_dir) -> DataFrame``, with production parameters."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from oeelens.llm import (
    backoff_model,
    collocations,
    curriculum,
    language_id,
    line_dedup,
    packed_ids,
    packing,
    pivot_index,
    segment_search,
    simhash,
    token_counts,
    toxicity,
)
from oeelens.session import new_work_dir

END_ID = 2
# Sources in order weigh 5, 2, 1, 5, 2, 1 and so on, from the first step of training to the last.
MIX_PHASES = ((1.0, (5, 2, 1)),)


def _tokenizer(name: str, folder: str | None) -> str:
    """A tokenizer file in ``folder``, by default the one that TOKENIZER_DIR names."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)


def _table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{tables_dir}/{name}.parquet")


def near_duplicate_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each document's fingerprint and near-duplicate component."""
    return simhash.near_duplicates(_table(spark, tables_dir, "documents"), shingle_words=3, distance=2)


def documents_without_common_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per document its line counts and a hash of the text left after dropping shared lines."""
    lines = line_dedup.drop_common_lines(_table(spark, tables_dir, "documents"), min_documents=10)
    return lines.select("row.doc_id", "n_lines", "n_dropped", F.sha2("kept", 256).alias("kept_sha256"))


def document_token_counts(spark: SparkSession, tables_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Bytes and tokens of each document, and whether it exceeds a 2,048-token context."""
    counts = token_counts.count_tokens(
        _table(spark, tables_dir, "documents"), _tokenizer("word_bpe_49k.json", tokenizer_dir)
    )
    return counts.withColumn("over_limit", F.col("n_tokens") > 2048)


def token_store(spark: SparkSession, tables_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Write all documents to a bit-packed token store and check-sum each as it is read back."""
    path = new_work_dir(spark, "token-store")
    tokenizer = _tokenizer("byte_bpe_50k.json", tokenizer_dir)
    packed_ids.write_ids(_table(spark, tables_dir, "documents"), path, tokenizer, END_ID)
    return packed_ids.read_ids(spark, path).select("doc_id", "start", "n_tokens", F.crc32("ids").alias("ids_crc32"))


def packed_sequences(spark: SparkSession, tables_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """All documents packed into sequences of 1,024 tokens, with a check-sum of each piece."""
    packed = packing.pack_documents(
        _table(spark, tables_dir, "documents"), _tokenizer("byte_bpe_50k.json", tokenizer_dir), END_ID, capacity=1024
    )
    return packed.drop("ids")


def source_mix(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How many words of each document a mix takes that weighs sources 5, 2, 1 in turn."""
    return curriculum.mixing_plan(_table(spark, tables_dir, "documents"), MIX_PHASES, share=1.5, repeats=2)


def highest_inner_products(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The five highest inner products of every 50th vector, on components in steps of 1/256."""
    steps = F.transform("embedding", lambda x: 256 * x.cast("double"))
    embeddings = _table(spark, tables_dir, "embeddings")
    return segment_search.top_inner_products(embeddings, steps, F.col("vec_id") % 50 == 0, k=5)


def nearest_vectors(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Five nearest neighbours by cosine of every 50th vector, from the pivot index."""
    embeddings = _table(spark, tables_dir, "embeddings")
    return pivot_index.nearest_by_pivots(embeddings, F.col("embedding"), F.col("vec_id") % 50 == 0, k=5)


def _fold(count: int) -> Column:
    """The part of the documents, out of ``count``, that an id falls into."""
    return F.crc32(F.col("doc_id").cast("string")) % count


def document_toxicity(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each document's toxicity, learnt from labels outside the held-out fifth."""
    docs, labels = _table(spark, tables_dir, "documents"), _table(spark, tables_dir, "labels")
    model = toxicity.learn_toxicity(docs, labels.where(_fold(5) != 0))
    scored = docs.select(
        "doc_id",
        F.coalesce(_fold(5) == 0, F.lit(False)).alias("held_out"),
        toxicity.toxicity_score(F.col("text"), model).alias("score"),
    )
    return scored.withColumn("predicted", (F.col("score") >= 0.5).cast("int"))


def document_language(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each document's language, learnt from documents outside the held-out quarter."""
    docs = _table(spark, tables_dir, "documents")
    filters = language_id.learn_languages(docs.where(_fold(4) != 2))
    return docs.select(
        "doc_id",
        F.coalesce(_fold(4) == 2, F.lit(False)).alias("held_out"),
        language_id.language_of(F.col("text"), filters).alias("found"),
    ).select("doc_id", "held_out", F.col("found.language").alias("lang_pred"), F.col("found.score").alias("score"))


def common_phrases(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The 2,000 most tightly bound phrases of each language, of up to five words and at least 100 occurrences."""
    return collocations.collocations(_table(spark, tables_dir, "documents"), max_words=5, min_count=100, top=2000)


def document_log_probabilities(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each document's log10 probability by trigrams, learnt from documents outside the held-out tenth."""
    docs = _table(spark, tables_dir, "documents")
    scores = backoff_model.text_log_probabilities(docs, _fold(10) != 0)
    held_out = F.coalesce(_fold(10) == 0, F.lit(False)).alias("held_out")
    return scores.select("doc_id", held_out, "n_tokens", "n_known", "train_tokens", "base_score", "score")
