"""The learned operators: held-out accuracy, exact counts, and slopes against finite differences."""

import math
import random
import re
from collections import Counter

import numpy as np
from pyspark.sql import functions as F

from dqlens.llm import gru, gru_windows
from dqlens.llm import language_model as L
from dqlens.llm.gru import Runner, backward, forward
from dqlens.llm.language_id import with_language
from tests.conftest import data_dir

# Made-up syllables of two invented languages.
SYLLABLES = {"aa": ["ka", "tu", "mi", "ro"], "bb": ["sch", "elf", "öng", "ist"]}


def corpus(n: int) -> list[tuple]:
    rng = random.Random(1)
    rows = []
    for i in range(n):
        lang = rng.choice(["aa", "bb"])
        words = ["".join(rng.choices(SYLLABLES[lang], k=rng.randint(1, 3))) for _ in range(rng.randint(3, 60))]
        rows.append((i, " ".join(words), lang))
    return rows + [(n, None, "aa"), (n + 1, "", None), (n + 2, "12 34 !", "bb"), (n + 3, "mituka", None)]


def test_gates_have_the_right_slopes_and_run_alike():
    rng = np.random.default_rng(0)
    inputs, weights, state = rng.normal(size=(3, 2, 12)), rng.normal(size=(4, 12)), rng.normal(size=(2, 4))
    pull = rng.normal(size=(3, 2, 4))
    loss = lambda w, x: float((forward(x, state, w)[0] * pull).sum())
    by_input, by_weights = backward(pull, forward(inputs, state, weights)[1], weights)
    for array, slopes in ((weights, by_weights), (inputs, by_input)):
        for _ in range(10):
            at = tuple(rng.integers(0, n) for n in array.shape)
            up, down = array.copy(), array.copy()
            up[at] += 1e-5
            down[at] -= 1e-5
            change = loss(up, inputs) - loss(down, inputs) if array is weights else loss(weights, up) - loss(weights, down)
            assert math.isclose(change / 2e-5, slopes[at], rel_tol=1e-4, abs_tol=1e-6)
    table, moved = inputs[0], state.copy()
    Runner(table, weights).step(np.array([1, 0]), moved)
    assert np.allclose(moved, forward(table[None, [1, 0]], state, weights)[0][0], atol=1e-5)


def test_windows_train_like_single_steps():
    rng = np.random.default_rng(1)
    inputs, weights, state = rng.normal(size=(5, 3, 12)), rng.normal(size=(4, 12)), rng.normal(size=(3, 4))
    pull, results = rng.normal(size=(5, 3, 4)), []
    for kind in (gru, gru_windows):
        states, seen = kind.forward(inputs, state, weights)
        by_input, by_weights = kind.backward(pull, seen, weights)
        adam = kind.Adam({"own": weights.copy()}, 0.01)
        for _ in range(3):
            adam.update({"own": by_weights})
        results.append((states, by_input, by_weights, adam.model["own"]))
    assert all(np.allclose(a, b, rtol=1e-9) for a, b in zip(*results))


def test_languages_of_held_out_documents(spark):
    docs = spark.createDataFrame(corpus(300), "doc_id long, text string, lang string")
    rows = with_language(docs, F.col("doc_id") % 4 != 2, keep=("doc_id", "lang")).collect()
    got = {r.row.doc_id: r for r in rows}
    held_out = [r for i, r in got.items() if i % 4 == 2 and i < 300]
    assert np.mean([r.row.lang == r.lang_pred for r in held_out]) > 0.97
    assert [(got[300 + k].lang_pred, got[300 + k].score) for k in range(3)] == [("und", 0.0)] * 3
    assert got[303].lang_pred == "aa" and 0.5 < got[303].score <= 1
    unlabelled = with_language(docs, F.lit(False)).select("lang_pred").distinct().collect()
    assert [r.lang_pred for r in unlabelled] == ["und"]


def test_likelihoods_and_counts(spark, monkeypatch):
    monkeypatch.setattr(L, "COMMON_WORDS", 40)
    rows = corpus(250)
    split = lambda text: [*re.findall(r"[^\x20\x09-\x0D]+", text or ""), None]
    counts = Counter(w for i, text, _ in rows if i % 10 for w in split(text))
    total, distinct = sum(counts.values()), len(counts)
    docs = spark.createDataFrame([*rows, rows[0]], "doc_id long, text string, lang string").repartition(3)
    got = L.scored_texts(docs, F.col("doc_id") % 10 != 0).collect()
    assert len(got) == len(rows) + 1
    for r in got:
        words = split(rows[r.id][1])
        base = sum(math.log10((counts[w] + 0.1) / (total + 0.1 * (distinct + 1))) for w in words)
        assert (r.n_tokens, r.n_known, r.train_tokens) == (len(words), sum(w in counts for w in words), total)
        assert math.isclose(r.base_score, base, rel_tol=1e-6) and r.score < 0


def test_model_beats_word_counts_on_held_out_documents(spark):
    docs = spark.read.parquet(f"{data_dir('sf0.01')}/documents.parquet")
    held_out = L.scored_texts(docs, F.col("doc_id") % 10 != 0).where("id % 10 = 0").collect()
    assert np.mean([r.score > r.base_score for r in held_out]) > 0.9


def test_model_learns_from_the_ends_of_long_texts(spark, monkeypatch):
    # Two learners in two rounds; only the ends of the texts, which are made up, alternate two words.
    for name, value in {"STEPS": 25, "ROUNDS": 2, "SHARE": 40_000, "PIECE": 1000}.items():
        monkeypatch.setattr(L, name, value)
    rng = random.Random(3)
    start = lambda: " ".join(rng.choices(["left", "right"], k=5000))
    rows = [(i, start() + " left right" * 5000) for i in range(24)] + [(99, "left right " * 200)]
    got = L.scored_texts(spark.createDataFrame(rows, "doc_id long, text string"), F.col("doc_id") < 99).where("id = 99").first()
    assert got.score > 0.8 * got.base_score


def test_scores_do_not_depend_on_company():
    rng = np.random.default_rng(2)
    symbols = rng.integers(0, 500, 400).astype(np.int32)
    model = L.train(symbols, steps=3)
    offsets = np.array([0, 1, 150, 151, 400])
    together = L.document_scores(model, symbols, offsets, together=64)
    alone = [L.document_scores(model, symbols[a:b], np.array([0, b - a]))[0] for a, b in zip(offsets[:-1], offsets[1:])]
    assert np.allclose(together, alone, rtol=1e-4)
