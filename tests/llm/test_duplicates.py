"""Near-duplicates, repeated passages and benchmark hits against brute force on small made-up texts."""

import hashlib
import random
import re
import tracemalloc

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from dqlens.llm import near_duplicates as N
from dqlens.llm.decontamination import benchmark_hits
from dqlens.llm.repeated_spans import _anchor_batches, _refined, without_repeats

ODD = [None, "", " \n", "one", "One", "é è", "a" * 250, "A b c d e f g", "\x0b", "ab" * 90]


def lowered(text):
    return re.sub("[A-Z]+", lambda m: m[0].lower(), text or "")


@pytest.fixture(scope="module")
def texts():
    """Random texts, edited copies, exact copies, shared passages and odd ones."""
    rng = random.Random(4)
    vocabulary = ["".join(rng.choices("abcdeé", k=rng.randint(1, 7))) for _ in range(300)]
    out = [" ".join(rng.choices(vocabulary, k=rng.randint(1, 120))) for _ in range(60)]
    passage = " ".join(rng.choices(vocabulary, k=60))
    for text in out[:30]:
        words = text.split()
        for _ in range(rng.randint(0, 3)):
            words[rng.randrange(len(words))] = rng.choice(vocabulary)
        out += [" ".join(words), text, f"{text[:40]} {passage} {text[40:]}"]
    return list(enumerate(out + ODD))


@pytest.fixture(scope="module")
def docs(spark, texts):
    # The extra columns have names that operators use themselves.
    rows = spark.createDataFrame(texts, "doc_id long, text string")
    return rows.withColumns({c: F.lit(None).cast("string") for c in ("id", "size", "node", "spans")}).repartition(5)


@pytest.mark.parametrize("block", [1000, 3])
def test_components_match_all_pairs(docs, texts, monkeypatch, block):
    monkeypatch.setattr(N, "PIVOTS", 0 if block == 3 else 3)
    monkeypatch.setattr(N, "BLOCK_CLASSES", block)
    sets = {}
    for i, text in texts:
        words = re.findall(r"[^\x20\x09-\x0D]+", lowered(text))
        sets[i] = {tuple(words[k : k + 4]) for k in range(max(1, len(words) - 3))} if words else set()
    label = {i: i for i in sets}
    changed = True
    while changed:
        changed = False
        for a in sets:
            for b in range(a):
                common = len(sets[a] & sets[b])
                if common and 100 * common >= 80 * len(sets[a] | sets[b]) and label[a] != label[b]:
                    label[a] = label[b] = min(label[a], label[b])
                    changed = True
    got = {r.id: (r.n_shingles, r.component_id, r.kept) for r in N.near_duplicates(docs, width=4).collect()}
    assert got == {i: (len(sets[i]), label[i], label[i] == i) for i in sets}


def test_links_in_large_groups_are_found(spark, monkeypatch):
    # All texts share 80 words, and each pair one more: pairs are 0.802 alike, other texts 0.784.
    monkeypatch.setattr(N, "PIVOTS", 0)
    sets = [{*range(80), f"p{i // 2}", *(f"o{i}.{k}" for k in range(10))} for i in range(1000)]
    alike = lambda a, b: len(sets[a] & sets[b]) / len(sets[a] | sets[b])
    assert all((alike(a, b) >= 0.8) == (a // 2 == b // 2) for a in range(1000) for b in range(a))
    docs = spark.createDataFrame([(i, " ".join(map(str, s))) for i, s in enumerate(sets)], "doc_id long, text string")
    got = N.near_duplicates(docs, width=1, node_size=2).collect()
    assert [r.id for r in got if r.component_id != r.id // 2 * 2] == []


def test_near_duplicates_of_odd_tables(spark):
    rows = [(None, "a b c d e f"), (7, "a b c d e f"), (7, "a b c d e f"), (None, None)]
    got = N.near_duplicates(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert sorted((r.id or 0, r.component_id or 0, r.kept) for r in got) == [(0, 0, True), (0, 7, False), (7, 7, True), (7, 7, True)]
    assert N.near_duplicates(spark.createDataFrame([], "doc_id long, text string")).count() == 0


def test_repeated_bytes_match_a_scan_in_order(docs, texts):
    seen, want = set(), {}
    for i, text in texts:
        raw = (text or "").encode()
        gone = set()
        for k in range(len(raw) - 99):
            if raw[k : k + 100] in seen:
                gone.update(range(k, k + 100))
            seen.add(raw[k : k + 100])
        runs = sum(k - 1 not in gone for k in gone)
        kept = bytes(b for k, b in enumerate(raw) if k not in gone)
        want[i] = (len(raw), len(gone), runs, hashlib.sha256(kept).hexdigest())
    rows = without_repeats(docs).withColumn("kept", F.sha2("kept", 256)).collect()
    assert {r.id: tuple(r)[1:] for r in rows} == want
    assert sum(w[1] for w in want.values()) > 1000


def test_repeats_keep_whole_characters_and_odd_rows(spark):
    rows = [(1, "é" * 60), (2, "x" + "é" * 60), (None, "é" * 60), (3, None), (3, None)]
    got = without_repeats(spark.createDataFrame(rows, "doc_id long, text string"), whole_characters=True, carry=("doc_id",)).collect()
    kept = sorted((r.row.doc_id or 0, bytes(r.kept).decode()) for r in got)
    assert [k for k, _ in kept] == [0, 1, 2, 3, 3]
    assert kept[0][1] == "é" * 60 and kept[2][1] == "x"


def test_refining_does_not_depend_on_where_batches_end():
    rng = np.random.default_rng(3)
    keys = np.sort(rng.integers(0, 40, 300) * 100 + rng.integers(0, 3, 300))
    columns = [np.arange(300) % 7, keys // 100, keys % 100, np.arange(300), np.arange(300)]
    names = ["id", "bucket", "ids", "first", "last"]
    rows = pa.RecordBatch.from_arrays([*map(pa.array, columns), pa.array([False] * 300)], names=[*names, "settled"])
    whole = pa.Table.from_batches(_refined(iter([rows]))).to_pylist()
    for size in (1, 2, 7):
        parts = pa.Table.from_batches(_refined(rows.slice(k, size) for k in range(0, 300, size))).to_pylist()
        assert sorted(map(str, parts)) == sorted(map(str, whole))


def test_benchmark_hits_match_a_scan(spark, docs, texts):
    items = [(1, texts[3][1]), (2, "One"), (3, None), (4, "..."), (5, texts[3][1].upper()), (None, "a b"), (10, " ".join(texts[9][1].split()[2:30]))]
    split = lambda text: re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lowered(text))
    windows = {}
    for item, text in items:
        words = split(text)
        if words and item is not None:
            for k in range(max(1, len(words) - 9)):
                windows.setdefault(tuple(words[k : k + 10]), set()).add(str(item))
    want = {}
    for i, text in texts:
        words, hit, found = split(text), set(), set()
        for window, ids in windows.items():
            for k in range(len(words) - len(window) + 1):
                if tuple(words[k : k + len(window)]) == window:
                    hit.update(range(k, k + len(window)))
                    found |= ids
        want[i] = (len(words), len(hit), sorted(found))
    got = benchmark_hits(docs, spark.createDataFrame(items, "item_id long, text string")).collect()
    assert {r.id: (r.n_words, r.n_hit, r["items"]) for r in got} == want
    assert sum(w[1] > 0 for w in want.values()) > 3


@pytest.mark.parametrize(("convert", "most_mb"), [(N._set_batches(5, 112), 15), (_anchor_batches(100), 45)])
def test_a_batch_of_texts_takes_little_memory(convert, most_mb):
    rng = random.Random(4)
    texts = [" ".join(f"{rng.getrandbits(24):x}" for _ in range(300)) for _ in range(2500)]
    batch = pa.RecordBatch.from_arrays([pa.array(range(len(texts))), pa.array(texts)], names=["id", "text"])
    for _ in range(2):  # tables that are kept for later batches count in the first run only
        tracemalloc.start()
        for _ in convert(iter([batch])):
            pass
        most = tracemalloc.get_traced_memory()[1]
        tracemalloc.stop()
    assert most < most_mb * 1e6
