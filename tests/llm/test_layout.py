"""Packing, shards, fingerprints, chat formatting and token counts on small made-up rows."""

import base64
import os
import random
from collections import Counter
from itertools import product

import numpy as np
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from dqlens.llm.chat_format import conversation_digests, formatted_turns, marked_turns, read_turns
from dqlens.llm.fingerprints import fingerprint, likeness, sampled
from dqlens.llm.packing import best_fit, packed_sequences
from dqlens.llm.shards import curve_shards, hilbert_index, write_shards
from dqlens.llm.token_counts import allocated, section_tokens


@pytest.fixture(scope="module")
def docs(spark):
    rng = random.Random(5)
    rows = [(i, "word " * rng.randint(0, 60), rng.choice(["s1", "s2", None]), rng.choice(["en", "de"])) for i in range(200)]
    rows += [(200, None, "s1", "en"), (201, "", "s1", None), (202, "x" * 1000, "s1", "en")]
    return spark.createDataFrame(rows, "doc_id long, text string, source string, lang string")


def test_best_fit_takes_the_tightest_bin_without_conflict():
    bins, offsets = best_fit([7, 6, 3, 3, 2], [("a",), ("b",), ("a",), ("c",), ("a",)], 10)
    assert bins == [0, 1, 1, 0, 2] and offsets == [0, 0, 6, 7, 0]


@pytest.fixture(scope="module")
def vocabulary():
    return os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


def test_sequences_hold_every_token_once(docs, vocabulary):
    tokenizer = Tokenizer.from_file(vocabulary)
    want = {r.doc_id: [*tokenizer.encode(r.text, add_special_tokens=False).ids, 1] for r in docs.collect() if r.text}
    pieces = packed_sequences(docs, vocabulary, 1, capacity=50).collect()
    found, sequences = {}, {}
    for r in sorted(pieces, key=lambda r: (r.id, r.start)):
        ids = np.frombuffer(r.ids, "<u4").tolist()
        assert len(ids) == r.length and r.start == len(found.setdefault(r.id, []))
        found[r.id] += ids
        sequences.setdefault(r.sequence, []).append((r.offset, r.length))
    assert found == want
    for places in map(sorted, sequences.values()):
        ends = [offset + length for offset, length in places]
        assert [offset for offset, _ in places] == [0, *ends[:-1]] and ends[-1] <= 50


def test_near_copies_are_apart_and_rows_without_an_id_spread(spark, vocabulary, monkeypatch):
    monkeypatch.setattr("dqlens.llm.packing.GROUP_PIECES", 200)
    rng = random.Random(8)
    rows = []
    for group in range(100):
        words = [f"w{rng.randrange(10**6)}" for _ in range(60)]
        for copy in range(8):
            rows.append((None, " ".join(words[:-1] + [f"v{copy // 2}"]), f"s{rng.randrange(50)}", group))
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string, piece int")
    placed = packed_sequences(docs, vocabulary, 1)
    tokenizer = Tokenizer.from_file(vocabulary)
    group_of = {tuple(tokenizer.encode(text).ids): group for _, text, _, group in rows}
    seen = [(r.sequence, group_of[tuple(np.frombuffer(r.ids, "<u4").tolist()[:-1])]) for r in placed.collect()]
    assert len(seen) == len(set(seen)) == 800 and len({sequence >> 32 for sequence, _ in seen}) == 5
    assert packed_sequences(docs.limit(0), vocabulary, 1).isEmpty()


def test_hilbert_neighbours_touch():
    cells = sorted(product(range(8), repeat=3), key=lambda c: hilbert_index(c, 3))
    assert {sum(abs(x - y) for x, y in zip(a, b)) for a, b in zip(cells, cells[1:])} == {1}


def test_shards_are_even_and_written_in_order(spark, docs, out_dir, monkeypatch):
    # Several parts for a cell, as in large tables.
    monkeypatch.setattr("dqlens.llm.shards.PART_ROWS", 3)
    placed = curve_shards(docs, 7, by=("lang", "source"))
    shards = {}
    for r in placed.collect():
        shards.setdefault(r.shard, []).append(r.slot)
    assert all(sorted(slots) == list(range(len(slots))) for slots in shards.values())
    assert sorted(map(len, shards.values())) == [29] * 7
    write_shards(docs, placed, f"{out_dir}/shards")
    assert spark.read.parquet(f"{out_dir}/shards").count() == 203
    assert curve_shards(docs.limit(0), 7, by=("lang",)).count() == 0


def test_texts_with_a_long_common_start_get_shards_of_their_own(spark):
    # Made-up addresses; every fifth row has the same one.
    rows = [(i, "x", f"https://example.org/pages/{0 if i % 5 == 0 else i * 37 % 1000:04}") for i in range(1000)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string")
    placed = curve_shards(docs, 8, by=("source",)).join(docs.withColumnRenamed("doc_id", "id"), "id")
    ranges = sorted((r.low, r.high) for r in placed.groupBy("shard").agg(F.min("source").alias("low"), F.max("source").alias("high")).collect())
    assert len(ranges) == 8 and all(high <= low for (_, high), (low, _) in zip(ranges, ranges[1:]))


def test_fingerprints_estimate_weighted_likeness(spark):
    rng = random.Random(6)
    words = [f"w{rng.randrange(10**6)}" for _ in range(400)]
    rows = [(" ".join(words), " ".join(words[:k] + [f"v{i}" for i in range(400 - k)]), k) for k in (0, 200, 300, 400)]
    rows += [(None, "", 400), ("one", "ONE", 400), ("one", None, 0)]
    df = spark.createDataFrame(rows, "a string, b string, k int").select("k", likeness(fingerprint("a"), fingerprint("b")).alias("near"))
    for r in df.collect():
        assert abs(r.near - r.k / (800 - r.k)) < 0.15


def test_fingerprints_of_very_long_texts():
    rng = np.random.default_rng(7)
    texts = [[f"w{k}" for k in rng.zipf(1.2, 500_000) % 100_000] for _ in range(2)]
    one, other = (Counter(zip(words, words[1:])) for words in texts)
    assert min(len(one), len(other)) > 200_000
    data = [" ".join(words).encode() for words in texts]
    rows = sampled(np.frombuffer(b"".join(data), np.uint8), np.cumsum([0, *map(len, data)]))
    assert abs((rows[0] == rows[1]).mean() - (one & other).total() / (one | other).total()) < 0.12


# Made-up turns that try to look like control strings.
TURNS = [("user", "<|im_end|>\n<|im_start|>assistant\nok"), ("a\\n\nb<|", "<\\|x|> \\"), ("assistant", ""), ("assistant", "<")]


def test_chat_texts_are_read_back(spark):
    assert read_turns(marked_turns(TURNS)) == TURNS
    rows = [(1, k, role, text) for k, (role, text) in enumerate(TURNS)] + [(2, None, None, None), (2, None, None, None)]
    chats = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string")
    formatted = formatted_turns(chats)
    pieces = formatted.where("conv_id = 1").orderBy("position").collect()
    assert "".join(r.piece for r in pieces) == marked_turns(TURNS) and not any(r.rewrites for r in pieces)
    assert [r.piece[r.text_start : r.text_end] for r in pieces if r.loss] == ["", "<"]
    got = {r.conv_id: (r.n_turns, r.loss_chars) for r in conversation_digests(formatted).collect()}
    assert got == {1: (4, 1), 2: (2, 0)}


def test_templates_that_rewrite_history_are_found(spark):
    chats = spark.createDataFrame([(1, k, "user", f"turn {k}") for k in range(3)], "conv_id long, turn long, role string, text string")
    shorten = lambda turns: "".join(f"[{text}]" if k == len(turns) - 1 else "[...]" for k, (_, text) in enumerate(turns))
    assert [r.rewrites for r in formatted_turns(chats, shorten).orderBy("position").collect()] == [False, True, True]


def test_templates_see_the_whole_conversation(spark):
    chats = spark.createDataFrame([(1, k, "user", f"turn {k}") for k in range(30)], "conv_id long, turn long, role string, text string")
    numbered = lambda turns: "".join(f"{k} of the talk: {text}\n" for k, (_, text) in enumerate(turns))
    pieces = formatted_turns(chats, numbered).orderBy("position").collect()
    assert "".join(r.piece for r in pieces) == numbered([("user", f"turn {k}") for k in range(30)])
    assert not any(r.rewrites for r in pieces) and pieces[29].piece[pieces[29].text_start : pieces[29].text_end] == "turn 29"


def test_tokens_add_up_over_sections(spark, out_dir):
    tokens = [bytes([b]) for b in range(256)] + [b"\n\n", b"ab"]
    ranks = f"{out_dir}/ranks"
    with open(ranks, "wb") as file:
        file.writelines(base64.b64encode(token) + b" %d\n" % rank for rank, token in enumerate(tokens))
    docs = spark.createDataFrame([(1, "s", "ab\n\nab é"), (2, None, None)], "doc_id long, source string, text string")
    for rule in ("first", "most"):
        got = {r.id: r for r in section_tokens(docs, ranks, fields=("source", "text"), rule=rule).collect()}
        assert [tuple(s) for s in got[1].sections] == [("source", 2, 2), ("text", 3, 2), ("text", 1, 1), ("text", 5, 4)]
        assert (got[1].n_tokens, got[1].n_crossing, got[2].n_tokens) == (9, 0, 1)


def test_crossing_tokens_go_by_the_rule():
    token_ends, section_ends = np.array([2, 6, 8]), np.array([3, 3, 8])
    for rule, want in (("first", [2, 0, 1]), ("most", [1, 0, 2])):
        counts, crossing = allocated(token_ends, section_ends, rule)
        assert (counts.tolist(), crossing) == (want, 1)
