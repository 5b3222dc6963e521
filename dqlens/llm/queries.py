"""The corpus operators applied to a folder of tables; each query is ``query(spark, tables_dir)``."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dqlens.llm.decontamination import benchmark_hits
from dqlens.llm.language_id import with_language
from dqlens.llm.language_model import scored_texts
from dqlens.llm.near_duplicates import near_duplicates
from dqlens.llm.packing import packed_sequences
from dqlens.llm.ranked_search import best_documents
from dqlens.llm.repeated_spans import without_repeats
from dqlens.llm.shards import curve_shards
from dqlens.llm.token_alignment import token_groups, with_agreement
from dqlens.llm.token_counts import section_tokens
from dqlens.llm.window_tiers import tiered_sequences
from dqlens.sources.tables import read_table

SHARDS = 40


# The id that ends a document in training sequences.
END_ID = 1


def _vocabulary(name: str, path: str | None) -> str:
    """``path``, or the named file in the folder that TOKENIZER_DIR names."""
    return path or os.path.join(os.environ["TOKENIZER_DIR"], name)


def _id_remainder(parts: int):
    """Splits documents into ``parts`` folds by a checksum of their id."""
    return F.crc32(F.col("doc_id").cast("string").cast("binary")) % parts


def document_languages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The language of every document, learned from the labels of three quarters of them."""
    docs = read_table(spark, tables_dir, "documents")
    held_out = _id_remainder(4) == 2
    scored = with_language(docs.withColumn("held_out", held_out), training=~held_out, keep=("doc_id", "held_out"))
    return scored.select("row.doc_id", "row.held_out", "lang_pred", "score")


def document_tokens(spark: SparkSession, tables_dir: str, ranks_path: str | None = None) -> DataFrame:
    """Tokens of every document's source, language and lines; by default of the byte-level vocabulary
    in the folder that TOKENIZER_DIR names."""
    ranks_path = _vocabulary("byte_bpe_50k.tiktoken", ranks_path)
    return section_tokens(read_table(spark, tables_dir, "documents"), ranks_path).withColumnRenamed("id", "doc_id")


def document_sequences(spark: SparkSession, tables_dir: str, tokenizer_path: str | None = None) -> DataFrame:
    """Every document's place in training sequences of 4096 tokens."""
    docs = read_table(spark, tables_dir, "documents")
    placed = packed_sequences(docs, _vocabulary("word_bpe_49k.json", tokenizer_path), END_ID)
    return placed.withColumnRenamed("id", "doc_id").drop("ids")


def document_repeats(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How much of every document stays when strings of 100 bytes that came before are removed."""
    cut = without_repeats(read_table(spark, tables_dir, "documents"))
    return cut.select(
        F.col("id").alias("doc_id"), "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256")
    )


def document_shards(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document's shard and slot along a curve through language, source and size."""
    placed = curve_shards(read_table(spark, tables_dir, "documents"), SHARDS, by=("lang", "source"))
    return placed.select(
        F.col("id").alias("doc_id"),
        "size",
        "text_crc32",
        F.lit("rows").alias("law"),
        "shard",
        "slot",
        F.lit(None).cast("int").alias("grown_shard"),
        "curve",
    )


def document_contamination(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How many words of every document stand in benchmark items, and in which."""
    hits = benchmark_hits(read_table(spark, tables_dir, "documents"), read_table(spark, tables_dir, "benchmark"))
    return hits.select(
        F.col("id").alias("doc_id"),
        "n_words",
        "n_hit",
        F.size("items").cast("long").alias("n_items"),
        F.sha2(F.array_join("items", ","), 256).alias("items_sha256"),
        (F.col("n_hit") > 0).alias("contaminated"),
    )


def document_likelihoods(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The log-likelihood of every document, learned from nine tenths of them."""
    docs = read_table(spark, tables_dir, "documents")
    scores = scored_texts(docs, training=_id_remainder(10) != 0).withColumnRenamed("id", "doc_id")
    return scores.select("doc_id", (_id_remainder(10) == 0).alias("held_out"), *scores.columns[1:])


def document_components(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document's group of near-duplicates by runs of four words."""
    return near_duplicates(read_table(spark, tables_dir, "documents"), width=4).withColumnRenamed("id", "doc_id")


def document_alignments(
    spark: SparkSession, tables_dir: str, byte_level_path: str | None = None, pieces_path: str | None = None
) -> DataFrame:
    """How the tokens of a byte-level and of a piece vocabulary line up in every document, and how often
    linked tokens are linked in all of them."""
    groups = token_groups(
        read_table(spark, tables_dir, "documents"),
        _vocabulary("byte_bpe_50k.json", byte_level_path),
        _vocabulary("piece_bpe_32k.model", pieces_path),
    )
    # Only the digest of the groups is stored, as their text is longer than the documents.
    digest = F.when(F.col("groups") == "", "").otherwise(F.sha2("groups", 256))
    scored = with_agreement(groups.withColumn("groups_sha256", digest).drop("groups"))
    counts = ["n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum", "groups_sha256"]
    return scored.select(F.col("id").alias("doc_id"), *counts)


def benchmark_search(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The 50 documents that match each benchmark item best."""
    found = best_documents(read_table(spark, tables_dir, "documents"), read_table(spark, tables_dir, "benchmark"))
    return found.select(F.col("query").alias("item_id"), "rank", F.col("id").alias("doc_id"), "score")


def document_windows(spark: SparkSession, tables_dir: str, tokenizer_path: str | None = None) -> DataFrame:
    """Every document's place in context windows of up to 2048 tokens."""
    docs = read_table(spark, tables_dir, "documents")
    pieces = tiered_sequences(docs, _vocabulary("word_bpe_49k.json", tokenizer_path), END_ID)
    return pieces.select(
        F.col("id").alias("doc_id"),
        "start",
        "length",
        F.crc32("ids").alias("ids_crc32"),
        "doc_tokens",
        F.col("sequence").alias("sequence_id"),
        "offset",
        "step",
    )
