"""Log-likelihood of whole documents under a recurrent language model, next to a word-count baseline.

The model is one layer of gated recurrent units over words. Its output is factored: first the
class of the next word, then the word within its class. Training cuts documents into short windows
for backpropagation and carries the state from one to the next. Scoring carries it through the
whole document.

Every training document is read to its end. In each of several rounds, learners in tasks of their
own go on from the same model, each with its own share of the texts, and the mean of their models
starts the next round. Only models travel; each learner's optimiser starts anew. A small corpus has one learner, which reads it several times.

The model names the most frequent words. For all others it predicts "another word", and the word's
share among these comes from its count in the corpus. Counts cover every training document. The
counts of common words are few and go to all tasks; those of rare words, nearly all of the
vocabulary, are joined to the documents' rare words by a shuffle.
"""

from __future__ import annotations

from collections.abc import Iterator
from copy import deepcopy

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from dqlens.llm.gru import Runner, summed_rows
from dqlens.llm.gru_windows import Adam, backward, forward
from dqlens.llm.storage import Workspace
from dqlens.llm.text import blocks, mixed, text_bytes, words

STATE = 32
CLASSES = 64
PER_CLASS = 64
OTHER, END = 0, 1
# The word hash that stands for the end of a document.
END_HASH = np.uint64(0xE4D)
SMOOTHING = 0.1
# Counts of at most so many words are sent to all executors, 16 bytes each.
COMMON_WORDS = 200_000
# A learner takes at least so many steps, each over a window of so many symbols in all streams.
STEPS, STREAMS, WINDOW = 300, 256, 24
RATE = 0.01
# Where there are several learners, their models are averaged so often.
ROUNDS = 10
# Symbols that a learner reads in a round grow with the root of the corpus, as the learners do.
SHARE = 250_000
# Longer texts are dealt to learners in pieces of so many symbols.
PIECE = 16_384
# A model is averaged in so many parts.
PARTS = 32


def _tokens(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Word hashes of all texts, each text with an end, and the texts' offsets."""
    data, offsets = text_bytes(texts)
    found, counts = [], []
    for a, b in blocks(offsets):
        hashes, bounds = words(data[offsets[a] : offsets[b]], offsets[a : b + 1] - offsets[a])
        found.append(np.insert(hashes, bounds[1:], END_HASH))
        counts.append(np.diff(bounds) + 1)
    if not found:
        return np.zeros(0, np.uint64), np.zeros(1, np.int64)
    return np.concatenate(found), np.concatenate([[0], np.cumsum(np.concatenate(counts))])


def _count_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        hashes, counts = np.unique(_tokens(batch.column(0))[0], return_counts=True)
        yield pa.RecordBatch.from_arrays([pa.array(hashes.view(np.int64)), pa.array(counts)], names=["word", "n"])


class CommonWords:
    """Counts of the common words, sorted by hash; the most frequent have a place in the model."""

    def __init__(self, hashes: np.ndarray, counts: np.ndarray):
        order = np.argsort(hashes)
        self.hashes, self.counts = hashes[order], counts[order]
        named = CLASSES * PER_CLASS - 2
        ranked = np.lexsort((self.hashes, -self.counts))
        ranked = ranked[self.hashes[ranked] != END_HASH][:named]
        self.symbols = np.zeros(len(hashes), np.int32)
        self.symbols[ranked] = np.arange(len(ranked)) + 2
        self.symbols[self.hashes == END_HASH] = END

    def look_up(self, tokens: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Symbol and count of each token; 0 and 0 for those that aren't common."""
        if not len(self.hashes):
            return np.zeros(len(tokens), np.int32), np.zeros(len(tokens), np.int64)
        at = np.minimum(np.searchsorted(self.hashes, tokens), len(self.hashes) - 1)
        there = self.hashes[at] == tokens
        return np.where(there, self.symbols[at], OTHER), np.where(there, self.counts[at], 0)


def _softmax(x: np.ndarray, share: float) -> np.ndarray:
    """In place: each row's probabilities, times ``share``."""
    np.exp(x, out=x)
    x *= (share / (x @ np.ones(x.shape[1], x.dtype)))[:, None]
    return x


def _by_class(targets: np.ndarray) -> tuple[np.ndarray, list[tuple[int, slice]]]:
    """An order in which the targets of a class are neighbours, and each class that occurs with its places there."""
    groups = (targets // PER_CLASS).astype(np.uint8)
    order = np.argsort(groups, kind="stable")
    bounds = np.append(0, np.cumsum(np.bincount(groups, minlength=CLASSES)))
    return order, [(int(g), slice(bounds[g], bounds[g + 1])) for g in np.flatnonzero(np.diff(bounds))]


def log_likelihoods(model: dict[str, np.ndarray], states: np.ndarray, targets: np.ndarray) -> np.ndarray:
    """Natural log-probability of each target symbol, given the state before it."""
    rows = np.arange(len(targets))
    order, classes = _by_class(targets)
    states, targets = states[order], targets[order]
    groups, places = targets // PER_CLASS, targets % PER_CLASS

    def chosen(logits: np.ndarray, at: np.ndarray) -> np.ndarray:
        picked = logits[rows[: len(at)], at]
        np.exp(logits, out=logits)
        return picked - np.log(logits @ np.ones(logits.shape[1], np.float32))

    found = chosen(states @ model["class"] + model["class_bias"], groups)
    for group, own in classes:
        found[own] += chosen(states[own] @ model["word"][group] + model["word_bias"][group], places[own])
    out = np.empty_like(found)
    out[order] = found
    return out


def untrained(counts: np.ndarray, seed: int = 2) -> Adam:
    """A model that knows how often each symbol occurs, and its optimiser."""
    rng = np.random.default_rng(seed)
    size = CLASSES * PER_CLASS
    small = lambda *shape: (rng.standard_normal(shape) * 0.1).astype(np.float32)
    counts = counts.reshape(CLASSES, PER_CLASS) + 0.1
    model = {
        "in": small(size, 3 * STATE),
        "own": small(STATE, 3 * STATE),
        "class": small(STATE, CLASSES),
        "class_bias": np.log(counts.sum(axis=1) / counts.sum()).astype(np.float32),
        "word": small(CLASSES, STATE, PER_CLASS),
        "word_bias": np.log(counts / counts.sum(axis=1, keepdims=True)).astype(np.float32),
    }
    return Adam(model, RATE)


def train(symbols: np.ndarray, steps: int = STEPS, adam: Adam | None = None, done: float = 0.0, part: float = 1.0) -> dict[str, np.ndarray]:
    """The model's arrays, learned from one long run of documents.

    The run is cut into streams that are read side by side, a window at a time. Slopes don't go back
    beyond a window, but the state goes on into the next. ``adam`` holds a model to go on from, of
    whose training a share ``done`` is over and a ``part`` comes now.
    """
    size = CLASSES * PER_CLASS
    adam = adam or untrained(np.bincount(symbols, minlength=size))
    model = adam.model
    if len(symbols) < 2:
        return model
    # The last stream is filled up from the start of the run.
    length = -(-(len(symbols) - 1) // STREAMS)
    symbols = np.resize(symbols, STREAMS * length + 1)
    reads, expected = symbols[:-1].reshape(STREAMS, length).T, symbols[1:].reshape(STREAMS, length).T
    at, state, rows = 0, np.zeros((STREAMS, STATE), np.float32), np.arange(STREAMS * WINDOW)
    for i in range(steps):
        if at >= length:
            at, state = 0, np.zeros_like(state)
        x, y = reads[at : at + WINDOW], expected[at : at + WINDOW].ravel()
        at += WINDOW
        states, seen = forward(model["in"][x], state, model["own"])
        state = states[-1]
        order, classes = _by_class(y)
        flat, y = states.reshape(-1, STATE)[order], y[order]
        groups, places, share = y // PER_CLASS, y % PER_CLASS, 1 / len(y)
        p = _softmax(flat @ model["class"] + model["class_bias"], share)
        p[rows[: len(y)], groups] -= share
        sorted_back = p @ model["class"].T
        slopes = {"class": flat.T @ p, "class_bias": p.sum(axis=0)}
        slopes |= {k: np.zeros_like(model[k]) for k in ("word", "word_bias")}
        for group, own in classes:
            q = _softmax(flat[own] @ model["word"][group] + model["word_bias"][group], share)
            q[rows[: len(q)], places[own]] -= share
            slopes["word"][group], slopes["word_bias"][group] = flat[own].T @ q, q.sum(axis=0)
            sorted_back[own] += q @ model["word"][group].T
        back = np.empty_like(sorted_back)
        back[order] = sorted_back
        by_input, slopes["own"] = backward(back.reshape(states.shape), seen, model["own"])
        slopes["in"] = summed_rows(by_input.reshape(-1, 3 * STATE), x.ravel(), size)
        adam.update(slopes, scale=1 - 0.9 * (done + part * i / steps))
    return model


def _piece_batches(common: CommonWords, learners: int, rounds: int):
    """The symbols of all texts in pieces, each with the round and the learner that read it."""

    def convert(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            tokens, offsets = _tokens(batch.column(1))
            symbols = common.look_up(tokens)[0].astype(np.int16)
            pieces = -(-np.diff(offsets) // PIECE)
            number = np.arange(pieces.sum()) - np.repeat(np.cumsum(pieces) - pieces, pieces)
            starts = np.repeat(offsets[:-1], pieces) + number * PIECE
            key = mixed(np.repeat(batch.column(0).to_numpy().view(np.uint64), pieces) + number.astype(np.uint64))
            place = (key % np.uint64(learners * rounds)).astype(np.int32)
            texts = [part.tobytes() for part in np.split(symbols, starts[1:])] if len(starts) else []
            yield pa.RecordBatch.from_arrays(
                [pa.array(place // learners), pa.array(place % learners), pa.array(key.view(np.int64)), pa.array(texts, pa.binary())],
                names=["round", "learner", "key", "symbols"],
            )

    return convert


def _learner(model: dict[str, np.ndarray], number: int, rounds: int):
    """Trains a copy of the model on one learner's texts of a round; returns it in parts."""

    def learn(rows: pa.Table) -> pa.Table:
        texts = rows.sort_by([("key", "ascending"), ("symbols", "ascending")])["symbols"].to_pylist()
        symbols = np.frombuffer(b"".join([np.int16(END).tobytes(), *texts]), np.int16).astype(np.int32)
        steps = max(STEPS // rounds, -(-len(symbols) // (STREAMS * WINDOW)))
        own = train(symbols, steps, Adam(deepcopy(model), RATE), number / rounds, 1 / rounds)
        parts = np.array_split(np.concatenate([a.ravel() for a in own.values()]).astype(np.float32), PARTS)
        return pa.table(
            {
                "part": pa.array(range(PARTS), pa.int32()),
                "n": pa.array([len(symbols)] * PARTS, pa.int64()),
                "data": pa.array([p.tobytes() for p in parts], pa.binary()),
            }
        )

    return learn


def _mean_part(rows: pa.Table) -> pa.Table:
    """The mean of one part of all learners' models, by the symbols that they read."""
    total, n = 0.0, rows["n"].to_numpy()
    for data, share in zip(rows["data"], n / n.sum()):
        total = total + share * np.frombuffer(data.as_py(), np.float32)
    mean = pa.array([total.astype(np.float32).tobytes()], pa.binary())
    return pa.table({"part": rows["part"][:1], "data": mean})


def trained(texts: DataFrame, common: CommonWords, total: int, work: Workspace) -> dict[str, np.ndarray]:
    """The model's arrays, learned from all ``texts``, which have ``total`` tokens."""
    learners = max(1, int(min(total / (STEPS * STREAMS * WINDOW), (total / SHARE) ** 0.5)))
    rounds = 1 if learners == 1 else ROUNDS
    counts = np.bincount(common.symbols, common.counts, minlength=CLASSES * PER_CLASS)
    counts[OTHER] += total - common.counts.sum()
    model = untrained(counts).model
    pieces = texts.select(F.xxhash64("id", "text").alias("key"), "text").mapInArrow(
        _piece_batches(common, learners, rounds), "round int, learner int, key long, symbols binary"
    )
    pieces = work.keep(pieces.sortWithinPartitions("round"))
    for number in range(rounds):
        # As many partitions as learners: left to itself, Spark would merge them into one task.
        dealt = pieces.where(F.col("round") == number).repartition(learners, "learner")
        models = dealt.groupBy("learner").applyInArrow(_learner(model, number, rounds), "part int, n long, data binary")
        rows = models.groupBy("part").applyInArrow(_mean_part, "part int, data binary").toArrow().sort_by("part")
        if len(rows):
            flat, at = np.frombuffer(b"".join(rows["data"].to_pylist()), np.float32), 0
            for array in model.values():
                array[...] = flat[at : at + array.size].reshape(array.shape)
                at += array.size
    return model


def document_scores(model: dict[str, np.ndarray], symbols: np.ndarray, offsets: np.ndarray, together: int = 1 << 15) -> np.ndarray:
    """Natural log-likelihood of each document: all are read side by side, each to its end."""
    lengths = np.diff(offsets)
    order = np.argsort(-lengths, kind="stable")
    starts, lengths = offsets[:-1][order], lengths[order]
    scores = np.zeros(len(order))
    layer, state = Runner(model["in"], model["own"]), np.zeros((len(order), STATE), np.float32)
    before = np.full(len(order), END, np.int32)
    states, targets, waiting = [], [], 0
    for t in range(int(lengths[0]) if len(lengths) else 0):
        open_ones = int(np.searchsorted(-lengths, -t, side="left"))
        state, before = state[:open_ones], before[:open_ones]
        layer.step(before, state)
        before = symbols[starts[:open_ones] + t]
        states.append(state.copy())
        targets.append(before)
        waiting += open_ones
        if waiting >= together or t + 1 == lengths[0]:
            found = log_likelihoods(model, np.concatenate(states), np.concatenate(targets))
            for part in np.split(found, np.cumsum([len(x) for x in targets])[:-1]):
                scores[: len(part)] += part
            states, targets, waiting = [], [], 0
    out = np.empty_like(scores)
    out[order] = scores
    return out


def _score_batches(model: dict[str, np.ndarray], common: CommonWords):
    """Per document: tokens, those the model doesn't name, and the sums over common words."""

    def convert(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            tokens, offsets = _tokens(batch.column(1))
            if not len(tokens):
                continue
            symbols, counts = common.look_up(tokens)
            logs = np.where(counts > 0, np.log10(counts + SMOOTHING), 0)
            other = symbols == OTHER
            sums = [np.add.reduceat(x, offsets[:-1]) for x in (counts > 0, other, logs, logs * other)]
            yield pa.RecordBatch.from_arrays(
                [
                    batch.column(0),
                    pa.array(np.diff(offsets)),
                    pa.array(sums[0].astype(np.int64)),
                    pa.array(sums[1].astype(np.int64)),
                    pa.array(sums[2]),
                    pa.array(sums[3]),
                    pa.array(document_scores(model, symbols, offsets) / np.log(10)),
                ],
                names=["id", "n_tokens", "n_common", "n_other", "log_common", "log_other", "log_model"],
            )

    return convert


def _rare_batches(common: CommonWords):
    """A row for each word of a document that isn't common, as often as it occurs."""

    def convert(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            tokens, offsets = _tokens(batch.column(1))
            rare = np.flatnonzero(common.look_up(tokens)[1] == 0)
            doc = np.searchsorted(offsets, rare, side="right") - 1
            yield pa.RecordBatch.from_arrays(
                [batch.column(0).take(pa.array(doc)), pa.array(tokens[rare].view(np.int64))], names=["id", "word"]
            )

    return convert


def scored_texts(
    docs: DataFrame,
    training: Column,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Per document: ``id``, ``n_tokens``, ``n_known``, ``train_tokens``, ``base_score`` and ``score``.

    Tokens are the words, A to Z in lower case, and one end. All rows where ``training`` is true are
    counted. ``base_score`` sums log10((c + 0.1) / (N + 0.1 * (V + 1))) over the tokens, with a token's
    count c, all N tokens and V distinct ones of the training rows. ``score`` is the model's log10
    probability of the whole text. ``n_known`` counts tokens with c > 0.

    The network learns from all of these rows too. A NULL or empty text is an end alone. If rows share an id, each gets
    the mean of what their rare words add; for repeated rows that is their own. Other columns are
    ignored.
    """
    work = Workspace(docs.sparkSession, "scored_texts")
    texts = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    learned = docs.where(training).select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    counts = work.keep(
        learned.select("text").mapInArrow(_count_batches, "word long, n long").groupBy("word").agg(F.sum("n").alias("n"))
    )
    # The lowest count, in steps of a quarter power of two, from which on words are few enough.
    power = F.floor(4 * F.log2("n")).cast("int")
    steps = counts.groupBy(power.alias("power")).agg(F.count("*").alias("words"), F.sum("n").alias("n")).collect()
    total, distinct = sum(r.n for r in steps), sum(r.words for r in steps)
    lowest, held = 0, 0
    for r in sorted(steps, key=lambda r: -r.power):
        held += r.words
        if held > COMMON_WORDS:
            lowest = r.power + 1
            break
    rows = counts.where(power >= lowest).toArrow()
    common = CommonWords(rows["word"].to_numpy().view(np.uint64), rows["n"].to_numpy())

    model = trained(learned, common, int(total), work)

    fields = [("n_tokens", "long"), ("n_common", "long"), ("n_other", "long")]
    fields += [(c, "double") for c in ("log_common", "log_other", "log_model")]
    id_field = T.StructField("id", texts.schema["id"].dataType)
    schema = T.StructType([id_field])
    for name, kind in fields:
        schema.add(name, kind)
    main = texts.mapInArrow(_score_batches(model, common), schema)
    rare = texts.mapInArrow(_rare_batches(common), T.StructType([id_field, T.StructField("word", T.LongType())]))
    known = rare.join(counts.where(power < lowest), "word", "left").select(
        "id", F.coalesce("n", F.lit(0)).alias("n")
    )
    added = known.groupBy(F.col("id").alias("rare_id")).agg(
        F.count_if(F.col("n") > 0).alias("n_rare"), F.sum(F.log10(F.col("n") + SMOOTHING)).alias("log_rare")
    )
    named = np.sum(common.counts[common.symbols != OTHER])
    all_words = float(np.log10(total + SMOOTHING * (distinct + 1)))
    other_words = float(np.log10(total - named + SMOOTHING * (distinct - np.sum(common.symbols != OTHER) + 1)))
    joined = main.join(added, F.col("id").eqNullSafe(F.col("rare_id")), "left").withColumn(
        "rows", F.count("*").over(Window.partitionBy("id"))
    )
    log_rare = F.coalesce(F.col("log_rare") / F.col("rows"), F.lit(0.0))
    return joined.select(
        "id",
        "n_tokens",
        (F.col("n_common") + F.coalesce(F.expr("n_rare div rows"), F.lit(0))).alias("n_known"),
        F.lit(int(total)).cast("long").alias("train_tokens"),
        (F.col("log_common") + log_rare - F.col("n_tokens") * all_words).alias("base_score"),
        (F.col("log_model") + F.col("log_other") + log_rare - F.col("n_other") * other_words).alias("score"),
    )
