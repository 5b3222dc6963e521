"""Each stage of the corpus pipeline on given documents and a few made-up ones."""

import os

import corpus_pipeline as pipeline
import numpy as np
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from tests.conftest import data_dir


@pytest.fixture(scope="module")
def given_docs(spark):
    # Column names that the stages might use themselves.
    docs = spark.read.parquet(f"{data_dir('sf0.001')}/documents.parquet")
    return docs.withColumns({"kept_id": F.lit(1), "hit_id": F.lit("x"), "id": F.lit(2.0)})


def _with(spark, docs, rows):
    extra = spark.createDataFrame(rows, "doc_id long, text string")
    return docs.unionByName(extra, allowMissingColumns=True)


def _texts(docs):
    return {r.doc_id: r.text for r in docs.select("doc_id", "text").collect()}


def test_known_languages_stay(spark, given_docs):
    docs = _with(spark, given_docs, [(-1, None), (-2, ""), (-3, "12 34 !")])
    kept = pipeline.keep_known_languages(spark, docs, "")
    assert kept.columns == docs.columns
    ids = set(_texts(kept))
    assert not ids & {-1, -2, -3} and len(ids) > 0.8 * given_docs.count()


def test_one_of_each_group_stays(spark, given_docs):
    text = " ".join(f"w{i}" for i in range(100))
    docs = _with(spark, given_docs.limit(50), [(-9, text), (-9, text), (-8, text + " end"), (None, text), (-7, "alone here")])
    kept = pipeline.keep_one_of_each_group(spark, docs, "")
    assert kept.columns == docs.columns
    assert [r.doc_id for r in kept.where("doc_id < 0 OR doc_id IS NULL").orderBy("doc_id").collect()] == [-9, -7]


def test_repeated_passages_go(spark, given_docs):
    passage = "".join(chr(97 + i * i % 26) + chr(97 + i % 23) for i in range(80))
    docs = _with(spark, given_docs.limit(20), [(-3, f"first {passage} one"), (-2, f"second {passage} two"), (-1, passage)])
    cut = _texts(pipeline.cut_repeated_passages(spark, docs, ""))
    assert passage in cut[-3] and passage not in cut[-2] and cut[-2].startswith("second") and -1 not in cut


def test_benchmark_texts_go_and_clean_ones_stay(spark, given_docs, out_dir):
    item = "one passage of a test item that has well over ten words in it"
    spark.createDataFrame([("a", item), ("b", "the"), ("c", None)], "item_id string, text string").write.parquet(f"{out_dir}/benchmark.parquet")
    docs = _with(spark, given_docs.limit(0), [(1, f"Start. {item.upper()}"), (2, "the clean text the"), (None, "the one without id"), (3, None)])
    kept = pipeline.drop_benchmark_texts(spark, docs, out_dir)
    assert kept.columns == docs.columns and set(_texts(kept)) == {2, 3, None}


def test_sequences_hold_all_tokens(spark, given_docs):
    tokenizer = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))
    found = {}
    for r in pipeline.pack_sequences(spark, given_docs, "").orderBy("doc_id", "start").collect():
        found.setdefault(r.doc_id, []).extend(np.frombuffer(r.ids, "<u4").tolist())
    assert found == {i: [*tokenizer.encode(t, add_special_tokens=False).ids, 1] for i, t in _texts(given_docs).items() if t}
