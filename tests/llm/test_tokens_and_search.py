"""Token alignment, ranked search and window tiers against plain computations on whole texts."""

import math
import os
import re
from collections import Counter, defaultdict

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from dqlens.llm import ranked_search
from dqlens.llm.ranked_search import best_documents
from dqlens.llm.token_alignment import TwoTokenizers, aligned, token_groups, with_agreement
from dqlens.llm.token_ids import KnownWords
from dqlens.llm.window_tiers import balanced_steps, tiered, tiered_sequences
from tests.conftest import data_dir

BYTE_LEVEL, PIECES, WORDS = (
    os.path.join(os.environ["TOKENIZER_DIR"], name) for name in ("byte_bpe_50k.json", "piece_bpe_32k.model", "word_bpe_49k.json")
)
# Made up for the tests: white space of all kinds, characters with a meaning to one of the tokenizers, and long runs.
ODD_TEXTS = [
    None, "", " ", "\n", "  two  spaces ", "a\tb\n\n c d 　 e", "<|endoftext|> <s> </s> <unk> <0x41>", "▁ a▁b", "é ́x",
    " \u0085 x", "it's '' 's'", "\x00 \x1c !", "word " * 4000, "x" * 5000, "ÄÖ straße ΣΑΣ 123 4", "🙂🙂 a🙂", "same text", "same text",
]


@pytest.fixture(scope="module")
def odd_docs(spark):
    rows = [(i, text, "s", 1) for i, text in enumerate(ODD_TEXTS)] + [(None, "no id", "s", 1)]
    return spark.createDataFrame(rows, "doc_id long, text string, id string, n int").repartition(3)


@settings(max_examples=300, deadline=None)
@given(st.lists(st.integers(1, 4), max_size=40), st.randoms())
def test_groups_and_links_of_random_ends(steps, rng):
    ends = np.cumsum(steps).tolist()
    a, b = (sorted({*(e for e in ends if rng.random() < 0.7), *ends[-1:]}) for _ in range(2))
    group_a, group_b, link_a, link_b = aligned(a, b)
    common = [0, *sorted(set(a) & set(b))][:-1] if ends else []
    assert list(zip(group_a, group_b)) == [(sum(e <= c for e in a), sum(e <= c for e in b)) for c in common]
    span = lambda ends, i: ((ends[i - 1] if i else 0), ends[i])
    overlaps = [
        (i, j) for i in range(len(a)) for j in range(len(b)) if max(span(a, i)[0], span(b, j)[0]) < min(a[i], b[j])
    ]
    assert list(zip(link_a, link_b)) == overlaps


def _plain_alignment(docs):
    both = TwoTokenizers(BYTE_LEVEL, PIECES)
    table_a, table_b = ([t[i:k].tobytes() for i, k in zip(ends, ends[1:])] for t, ends in (both.bytes_a, both.bytes_b))
    out, links, times = {}, {}, Counter()
    for doc, text in docs:
        out[doc], links[doc] = [0, 0, 0, 0, ""], []
        ids_a = both.a.encode(f" {text}", add_special_tokens=False).ids if text else []
        ids_b = both.b.encode(text) if text else []
        whole = f" {text}".encode() if text else b""
        if not text or any(b"".join(t[i] for i in ids) != whole for t, ids in ((table_a, ids_a), (table_b, ids_b))):
            continue
        a, b = (np.cumsum([len(t[i]) for i in ids]) for t, ids in ((table_a, ids_a), (table_b, ids_b)))
        every, common = np.union1d(a, b), np.intersect1d(a, b)
        links[doc] = [(ids_a[i], ids_b[j]) for i, j in zip(np.searchsorted(a, every), np.searchsorted(b, every))]
        times.update(links[doc])
        cuts_a, cuts_b = ([0, *(np.searchsorted(ends, common) + 1)] for ends in (a, b))
        groups = [
            ",".join(map(str, ids_a[i:k])) + "|" + ",".join(map(str, ids_b[j:m]))
            for i, k, j, m in zip(cuts_a, cuts_a[1:], cuts_b, cuts_b[1:])
        ]
        out[doc] = [len(ids_a), len(ids_b), len(groups), len(every), ";".join(groups)]
    highest = defaultdict(int)
    for (_, b), n in times.items():
        highest[b] = max(highest[b], n)
    return {d: (*v, sum(times[p] == highest[p[1]] for p in links[d]), sum(times[p] for p in links[d])) for d, v in out.items()}


def test_alignment_of_odd_texts(odd_docs):
    found = {r.id: tuple(r)[1:] for r in with_agreement(token_groups(odd_docs, BYTE_LEVEL, PIECES)).collect()}
    assert found == _plain_alignment([(r.doc_id, r.text) for r in odd_docs.collect()])
    assert found[ODD_TEXTS.index("▁ a▁b")][:4] == (0, 0, 0, 0)


def test_alignment_of_given_documents(spark):
    docs = spark.read.parquet(f"{data_dir('sf0.001')}/documents.parquet")
    found = {r.id: tuple(r)[1:] for r in with_agreement(token_groups(docs, BYTE_LEVEL, PIECES)).collect()}
    assert found == _plain_alignment([(r.doc_id, r.text) for r in docs.collect()])


def test_known_words_are_forgotten_beyond_the_limit():
    import pyarrow as pa

    calls = []
    known = KnownWords(lambda words: calls.append(len(words)) or pa.table({"n": pa.array([len(w) for w in words.to_pylist()], pa.int64())}), 3)
    for words in (["a", "bb"], ["bb", "ccc", "dddd"], ["a", "eeeee"]):
        rows = known.rows(pa.array(words, pa.large_string()))
        assert known.table.column("n").to_numpy()[rows].tolist() == [len(w) for w in words]
    assert calls == [0, 2, 2, 2]


TERM = re.compile("[^\x00-\x2f\x3a-\x40\x5b-\x60\x7b-\x7f]+")


def _terms(text):
    return TERM.findall(re.sub("[A-Z]+", lambda m: m[0].lower(), text or ""))


def _plain_search(docs, items, k):
    held = [(doc, Counter(_terms(text))) for doc, text in docs]
    lengths = [sum(c.values()) for _, c in held]
    n_docs, n_terms, df = sum(n > 0 for n in lengths), sum(lengths), Counter(t for _, c in held for t in c)
    found = []
    for item, text in items:
        scores = []
        for (doc, c), n in zip(held, lengths):
            m = 50 + 50 * n * n_docs // max(n_terms, 1)
            weight = lambda t: math.floor(1000 * math.log((2 * n_docs + 2) / (2 * df[t] + 1)))
            scores.append((-sum(weight(t) * (10**9 * c[t] // (1000 * c[t] + 20 * m)) for t in set(_terms(text)) if t in c), doc))
        found += [(item, rank, doc, -s) for rank, (s, doc) in enumerate(sorted(x for x in scores if x[0])[:k], 1)]
    return found


@pytest.mark.parametrize("k, entries, round_terms", [(50, 1 << 21, 1 << 20), (3, 2000, 60)])
def test_search_finds_the_best_documents(spark, monkeypatch, k, entries, round_terms):
    monkeypatch.setattr(ranked_search, "ROUND_TERMS", round_terms)
    monkeypatch.setattr(ranked_search, "BLOCK_ENTRIES", entries)
    docs, items = (spark.read.parquet(f"{data_dir('sf0.001')}/{n}.parquet") for n in ("documents", "benchmark"))
    want = _plain_search([(r.doc_id, r.text) for r in docs.collect()], [(r.item_id, r.text) for r in items.collect()], k)
    assert sorted(map(tuple, best_documents(docs, items, k).collect())) == sorted(want)


def test_search_with_ties_and_odd_rows(spark):
    rows = [(i, "Same text", 0) for i in range(9, 0, -1)] + [(10, "other text!", 0), (11, None, 0), (12, "", 0), (13, "--", 0)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, score int")
    items = spark.createDataFrame([("a", "SAME"), ("b", None), ("c", "--"), ("d", "absent")], "item_id string, text string")
    assert [(r.query, r.rank, r.id) for r in best_documents(docs, items, 4).orderBy("rank").collect()] == [("a", n, n) for n in range(1, 5)]
    assert best_documents(docs.limit(0), items).isEmpty() and best_documents(docs, items.limit(0)).isEmpty()


@settings(max_examples=200, deadline=None)
@given(st.lists(st.one_of(st.integers(1, 40), st.integers(1, 5000)), max_size=60))
def test_windows_are_full_but_for_one(lengths):
    windows = (32, 64, 128)
    sequences = tiered(lengths, windows)
    pieces = sorted(p for pieces in sequences for p in pieces)
    at = Counter()
    for doc, start, length in pieces:
        assert start == at[doc] and length > 0
        at[doc] += length
    assert [at[d] for d in range(len(lengths))] == lengths
    sizes = [sum(length for _, _, length in pieces) for pieces in sequences]
    assert sum(size not in windows for size in sizes) <= 1 and max(sizes, default=0) <= 128
    steps = balanced_steps(sizes, 1024)
    totals = Counter()
    for size, step in zip(sizes, steps):
        totals[step] += size
    assert len(totals) == min(-(-sum(sizes) // 1024), len(sizes)) and (not totals or max(totals.values()) - min(totals.values()) <= 128)


def test_sequences_hold_the_ids_of_whole_texts(odd_docs):
    tokenizer = Tokenizer.from_file(WORDS)
    ids, fill = defaultdict(list), defaultdict(int)
    rows = tiered_sequences(odd_docs, WORDS, 1).collect()
    for r in sorted(rows, key=lambda r: (r.id is None, r.id, r.start)):
        assert r.start == len(ids[r.id]) and len(r.ids) == 4 * r.length
        ids[r.id] += np.frombuffer(r.ids, "<u4").tolist()
    assert ids == {r.doc_id: [*tokenizer.encode(r.text or "", add_special_tokens=False).ids, 1] for r in odd_docs.collect()}
    for r in sorted(rows, key=lambda r: (r.sequence, r.offset)):
        assert r.offset == fill[r.sequence]
        fill[r.sequence] += r.length
    assert max(fill.values()) <= 2048 and tiered_sequences(odd_docs.limit(0), WORDS, 1).isEmpty()
