"""Language identification by a bidirectional recurrent network over bytes.

One layer reads a window of bytes forwards and another backwards. At every position, the two states
give a probability for each language. A document's probabilities are the means over all positions
that hold a letter, in its whole text.

The network is small and trained on the driver, from a bounded sample of short windows. Scoring
runs in the tasks, many windows at a time.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from dqlens.llm.gru import Adam, Runner, backward, forward, summed_rows
from dqlens.llm.text import byte_set, text_bytes

WINDOW = 64
STATE = 12
UNDETERMINED = "und"
_LETTERS = byte_set((ord("A"), ord("Z")), (ord("a"), ord("z")), (0x80, 0xFF))
# Windows scored together.
_TOGETHER = 4096


def training_windows(
    docs: DataFrame, id_col: str, text_col: str, label_col: str, docs_per_label: int, windows_per_doc: int
) -> list[tuple[str, str]]:
    """About ``docs_per_label`` documents of each label, ``windows_per_doc`` windows from each.

    Ids are hashed to choose documents, and windows are spread over the whole text.
    """
    labelled = docs.select(
        F.col(id_col).alias("id"), F.col(text_col).alias("text"), F.col(label_col).alias("label")
    ).where("label IS NOT NULL AND text IS NOT NULL")
    rates = labelled.groupBy("label").agg((docs_per_label / F.count("*")).alias("rate"))
    share = F.pmod(F.xxhash64("id", F.lit("training")), F.lit(1_000_000)) / 1_000_000
    room = F.greatest(F.length("text") - WINDOW, F.lit(0))
    starts = [F.floor(room * (k / max(1, windows_per_doc - 1))) + 1 for k in range(windows_per_doc)]
    pieces = F.array_distinct(F.array(*[F.substring("text", s.cast("int"), F.lit(WINDOW)) for s in starts]))
    chosen = labelled.join(F.broadcast(rates), "label").where(share < F.col("rate"))
    return sorted((r.label, r.piece) for r in chosen.select("label", F.explode(pieces).alias("piece")).collect())


def train(samples: list[tuple[str, str]], steps: int = 400, batch: int = 256, seed: int = 1) -> dict[str, np.ndarray]:
    """The network's arrays, and its ``labels`` in order."""
    labels = sorted({label for label, _ in samples})
    rng = np.random.default_rng(seed)
    small = lambda *shape: (rng.standard_normal(shape) * 0.2).astype(np.float32)
    model = {
        "in_0": small(256, 3 * STATE),
        "in_1": small(256, 3 * STATE),
        "own_0": small(STATE, 3 * STATE),
        "own_1": small(STATE, 3 * STATE),
        "out": small(2 * STATE, len(labels)),
        "bias": np.zeros(len(labels), np.float32),
    }
    data = np.zeros((len(samples), WINDOW), np.uint8)
    for row, (_, piece) in zip(data, samples):
        raw = np.frombuffer(piece.encode()[:WINDOW], np.uint8)
        row[: len(raw)] = raw
    target = np.array([labels.index(label) for label, _ in samples])
    by_label = [np.flatnonzero(target == k) for k in range(len(labels))]
    adam = Adam(model, 0.02)
    for i in range(steps if len(labels) > 1 else 0):
        # As many windows of each label, however often it occurs.
        rows = np.concatenate([rng.choice(own, max(1, batch // len(labels))) for own in by_label])
        x, y = data[rows].T, target[rows]
        state = np.zeros((len(rows), STATE), np.float32)
        ahead, seen_0 = forward(model["in_0"][x], state, model["own_0"])
        back, seen_1 = forward(model["in_1"][x[::-1]], state, model["own_1"])
        both = np.concatenate([ahead, back[::-1]], axis=2)
        logits = both @ model["out"] + model["bias"]
        p = np.exp(logits - logits.max(axis=2, keepdims=True))
        p /= p.sum(axis=2, keepdims=True)
        p[:, np.arange(len(rows)), y] -= 1
        letters = _LETTERS[x]
        p *= letters[:, :, None] / max(1, letters.sum())
        slopes = p @ model["out"].T
        by_in_0, by_own_0 = backward(slopes[:, :, :STATE], seen_0, model["own_0"])
        by_in_1, by_own_1 = backward(slopes[::-1, :, STATE:], seen_1, model["own_1"])
        adam.update(
            {
                "in_0": summed_rows(by_in_0.reshape(-1, 3 * STATE), x.ravel(), 256),
                "in_1": summed_rows(by_in_1.reshape(-1, 3 * STATE), x[::-1].ravel(), 256),
                "own_0": by_own_0,
                "own_1": by_own_1,
                "out": both.reshape(-1, 2 * STATE).T @ p.reshape(-1, len(labels)),
                "bias": p.sum(axis=(0, 1)),
            },
            scale=1 - 0.9 * i / steps,
        )
    return model | {"labels": np.array(labels)}


def _window_sums(model: dict[str, np.ndarray], x: np.ndarray) -> np.ndarray:
    """Summed probabilities over the letters of each window, and the number of letters.

    ``x`` has a row for each position and a column for each window.
    """
    n, labels = x.shape[1], len(model["labels"])
    parts = np.empty((WINDOW, labels, n), np.float32)
    sums = np.zeros((labels + 1, n), np.float32)
    for way, positions in enumerate((range(WINDOW), reversed(range(WINDOW)))):
        layer = Runner(model[f"in_{way}"], model[f"own_{way}"])
        out = np.ascontiguousarray(model["out"][way * STATE : (way + 1) * STATE].T)
        state = np.zeros((n, STATE), np.float32)
        for t in positions:
            layer.step(x[t], state)
            if way == 0:
                np.matmul(out, state.T, out=parts[t])
                continue
            p = parts[t]
            p += out @ state.T
            p += model["bias"][:, None]
            np.exp(p, out=p)
            letters = _LETTERS[x[t]]
            p *= letters / p.sum(axis=0)
            sums[:labels] += p
            sums[labels] += letters
    return sums.T


def _scored(model: dict[str, np.ndarray]):
    labels = model["labels"]

    def convert(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            data, offsets = text_bytes(batch.column(batch.num_columns - 1))
            counts = -(-np.diff(offsets) // WINDOW)
            starts = np.repeat(offsets[:-1], counts) + WINDOW * (
                np.arange(counts.sum()) - np.repeat(np.cumsum(counts) - counts, counts)
            )
            ends = np.repeat(offsets[1:], counts)
            sums = np.zeros((len(starts) + 1, len(labels) + 1))
            for a in range(0, len(starts), _TOGETHER):
                at = starts[a : a + _TOGETHER] + np.arange(WINDOW)[:, None]
                x = np.where(at < ends[a : a + _TOGETHER], data[np.minimum(at, len(data) - 1)], np.uint8(0))
                sums[a : a + x.shape[1]] = _window_sums(model, x)
            bounds = np.concatenate([[0], np.cumsum(counts)])
            totals = np.add.reduceat(sums, bounds[:-1]) * (counts > 0)[:, None]
            share = totals[:, :-1] / np.maximum(totals[:, -1:], 1)
            best = share.argmax(axis=1)
            yield pa.RecordBatch.from_arrays(
                [
                    *batch.columns,
                    pa.array(labels[best].tolist(), pa.string()),
                    pa.array(np.clip(share[np.arange(len(best)), best], 0, 1)),
                ],
                names=[*batch.schema.names, "lang_pred", "score"],
            )

    return convert


def with_language(
    docs: DataFrame,
    training: Column,
    text_col: str = "text",
    keep: tuple[str, ...] = ("doc_id",),
    id_col: str = "doc_id",
    label_col: str = "lang",
    docs_per_label: int = 600,
    windows_per_doc: int = 6,
) -> DataFrame:
    """Per document: the columns ``keep`` as one ``row``, its ``text``, ``lang_pred`` and ``score``.

    The network learns from rows where ``training`` is true and both text and label are there, from
    about ``docs_per_label`` documents of each label. It reads nothing but the text. ``score`` is the
    probability of the predicted label, from 0 to 1. Texts that are NULL or have no letter are
    "und" with score 0, and so is every text if there are no labels to learn from. Repeated rows get
    equal results.
    """
    samples = training_windows(docs.where(training), id_col, text_col, label_col, docs_per_label, windows_per_doc)
    rows = docs.select(F.struct(*keep).alias("row"), F.col(text_col).alias("text"))
    if samples:
        schema = T.StructType([*rows.schema.fields, T.StructField("lang_pred", T.StringType()), T.StructField("score", T.DoubleType())])
        rows = rows.mapInArrow(_scored(train(samples)), schema)
    else:
        rows = rows.withColumns({"lang_pred": F.lit(UNDETERMINED), "score": F.lit(0.0)})
    lettered = F.coalesce(F.col("text").rlike(r"\p{L}"), F.lit(False))
    return rows.withColumns(
        {
            "lang_pred": F.when(lettered, F.col("lang_pred")).otherwise(UNDETERMINED),
            "score": F.when(lettered, F.col("score")).otherwise(0.0),
        }
    )
