"""From raw documents to packed training sequences, in five stages.

Each stage takes the documents that the one before kept. All but the last return them with the
columns that they came with. A document with a NULL id is judged like any other, except that repeated
passages stay in it. NULL, empty and blank texts go with the first stage. Of rows that repeat an id
and a text, one stays.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dqlens.llm.decontamination import benchmark_hits, normalised_words
from dqlens.llm.language_id import UNDETERMINED, with_language
from dqlens.llm.near_duplicates import near_duplicates
from dqlens.llm.packing import packed_sequences
from dqlens.llm.repeated_spans import without_repeats
from dqlens.sources.tables import new_output_dir, read_table, store_table

# Below this probability, a text resembles no language that the labels name.
LEAST_SCORE = 0.4
PASSAGE_WORDS = 10
# The id that ends a document in training sequences.
END_ID = 1


def _others(docs: DataFrame) -> tuple[str, ...]:
    return tuple(c for c in docs.columns if c != "text")


def keep_known_languages(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Drops documents without letters and those in no language that the labels name."""
    scored = with_language(docs, training=F.lit(True), keep=_others(docs))
    kept = scored.where((F.col("lang_pred") != UNDETERMINED) & (F.col("score") >= LEAST_SCORE))
    return kept.select("row.*", "text").select(docs.columns)


def keep_one_of_each_group(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Keeps the document with the smallest id of each group of near-duplicates, and one of repeated rows."""
    kept = near_duplicates(docs).where("kept").select(F.col("id").alias("__kept_id")).distinct()
    return docs.join(kept, F.col("doc_id").eqNullSafe(F.col("__kept_id")), "left_semi").dropDuplicates(["doc_id", "text"])


def cut_repeated_passages(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Cuts strings of 100 bytes that came before, and drops documents of which no word is left."""
    cut = without_repeats(docs, whole_characters=True, carry=_others(docs))
    left = cut.select("row.*", F.decode("kept", "UTF-8").alias("text"))
    return left.where(F.col("text").rlike(r"\S")).select(docs.columns)


def drop_benchmark_texts(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Drops documents that hold a passage of a benchmark item.

    Items of fewer words than a passage are left out: a document that has one of them need not have
    anything else in common with the benchmark.
    """
    benchmark = read_table(spark, tables_dir, "benchmark").where(F.size(normalised_words(F.col("text"))) >= PASSAGE_WORDS)
    hits = benchmark_hits(docs, benchmark, size=PASSAGE_WORDS).where("n_hit > 0")
    hits = hits.select(F.col("id").alias("__hit_id"))
    return docs.join(hits, F.col("doc_id").eqNullSafe(F.col("__hit_id")), "left_anti")


def pack_sequences(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """The pieces of training sequences, each with its token ids and its place.

    Tokens are those of the word vocabulary in the folder that TOKENIZER_DIR names.
    """
    vocabulary = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    placed = packed_sequences(docs, vocabulary, END_ID).withColumnRenamed("id", "doc_id")
    return placed.select("sequence", "offset", "doc_id", "start", "length", "ids")


STAGES = [
    ("languages", keep_known_languages),
    ("near duplicates", keep_one_of_each_group),
    ("repeated passages", cut_repeated_passages),
    ("benchmark texts", drop_benchmark_texts),
    ("sequences", pack_sequences),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All stages over the documents of a table folder; each result is stored before the next stage reads it."""
    folder = new_output_dir(spark, "corpus_pipeline")
    docs = read_table(spark, tables_dir, "documents")
    for number, (_, stage) in enumerate(STAGES, 1):
        docs = store_table(stage(spark, docs, tables_dir), f"{folder}/{number}")
    return docs
