"""Benchmark decontamination: training words that also stand in test items.

All steps are DataFrame expressions. The benchmark's word windows are few and are sent to every
executor as a hash table. Each document's windows are looked up there while it is scanned, so only
hits and one row per document are shuffled.
"""

from __future__ import annotations

import string

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

SEPARATORS = r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+"
# Up to so many distinct benchmark windows (about 100 bytes each) are sent to all executors.
BROADCAST_WINDOWS = 1_000_000


def normalised_words(text: Column) -> Column:
    """Words of ASCII letters, digits and all characters beyond ASCII; A to Z in lower case."""
    lower = F.translate(text, string.ascii_uppercase, string.ascii_lowercase)
    return F.array_remove(F.split(F.coalesce(lower, F.lit("")), SEPARATORS), "")


def _windows(words: Column, size: int) -> Column:
    """Position, length and two independent hashes of every run of ``size`` words."""
    starts = F.when(F.size(words) >= size, F.sequence(F.lit(0), F.size(words) - size)).otherwise(F.array().cast("array<int>"))

    def one(at: Column) -> Column:
        run = F.slice(words, at + 1, F.lit(size))
        return F.struct(at.alias("at"), F.lit(size).alias("length"), F.xxhash64(run).alias("hash"), F.hash(run).alias("check"))

    return F.transform(starts, one)


def benchmark_windows(benchmark: DataFrame, id_col: str = "item_id", text_col: str = "text", size: int = 10) -> DataFrame:
    """Every window of the benchmark's items once, with the ids of the items that have it.

    An item of fewer than ``size`` words, but not none, is one window.
    """
    items = benchmark.select(F.col(id_col).cast("string").alias("item"), normalised_words(F.col(text_col)).alias("words"))
    short = F.size("words") < size
    run = F.struct(
        F.lit(0).alias("at"), F.size("words").alias("length"), F.xxhash64("words").alias("hash"), F.hash("words").alias("check")
    )
    windows = F.when(short, F.array(run)).otherwise(_windows(F.col("words"), size))
    return (
        items.where("item IS NOT NULL AND size(words) > 0")
        .select("item", F.explode(windows).alias("w"))
        .groupBy("w.length", "w.hash", "w.check")
        .agg(F.collect_set("item").alias("items"))
    )


def benchmark_hits(
    docs: DataFrame,
    benchmark: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    size: int = 10,
) -> DataFrame:
    """Per document: ``id``, ``n_words``, ``n_hit`` and the sorted ids of the ``items`` found in it.

    A word is hit if it stands in any occurrence of a benchmark window. A document without text has
    no words. Rows that share an id count as one document with the largest ``n_words``; NULL is an
    id like any other. Items without an id or without words are left out. Other columns are
    ignored.
    """
    windows = benchmark_windows(benchmark, size=size)
    lengths = sorted({size} | {r.length for r in windows.where(F.col("length") < size).select("length").distinct().collect()})
    if windows.count() <= BROADCAST_WINDOWS:
        windows = F.broadcast(windows)
    words = docs.select(F.col(id_col).alias("id"), normalised_words(F.col(text_col)).alias("words"))
    # The first element stands for the document itself, so that one without hits keeps a row.
    itself = F.array(
        F.struct(
            F.lit(-1).alias("at"),
            F.size("words").alias("length"),
            F.lit(None).cast("long").alias("hash"),
            F.lit(None).cast("int").alias("check"),
        )
    )
    scanned = words.select(
        "id", F.explode(F.concat(itself, *[_windows(F.col("words"), n) for n in lengths])).alias("w")
    ).select("id", "w.*")
    found = scanned.join(windows, ["length", "hash", "check"], "left").where("items IS NOT NULL OR at < 0")
    hit = F.when(F.col("at") >= 0, F.struct("at", "length"))
    per_doc = found.groupBy("id").agg(
        F.max(F.when(F.col("at") < 0, F.col("length"))).cast("long").alias("n_words"),
        F.array_sort(F.collect_list(hit)).alias("hits"),
        F.array_sort(F.array_distinct(F.flatten(F.collect_list("items")))).alias("items"),
    )
    # Walk the hits in order; each adds the words beyond the furthest end so far.
    state = F.struct(F.lit(0).alias("end"), F.lit(0).cast("long").alias("n"))

    def step(s: Column, h: Column) -> Column:
        end = h["at"] + h["length"]
        new = F.greatest(F.lit(0), end - F.greatest(s["end"], h["at"]))
        return F.struct(F.greatest(s["end"], end).alias("end"), (s["n"] + new).alias("n"))

    return per_doc.select("id", "n_words", F.aggregate("hits", state, step, lambda s: s["n"]).alias("n_hit"), "items")
