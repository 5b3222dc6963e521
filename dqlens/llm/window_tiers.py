"""Packing of token sequences into context windows of several lengths.

Documents are routed to tiers by their length: the smallest window that holds one is its tier. Each
tier is packed in turn, the longest first. What a document leaves free in its window is filled with the
longest documents of shorter tiers that fit, and at last with a part of one. So every window is full
but for one in each group of documents. Windows then go into training steps of about equal size.
"""

from __future__ import annotations

import heapq
from bisect import bisect_left, bisect_right, insort
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from dqlens.llm.text import blocks, text_bytes
from dqlens.llm.token_ids import known_ids, token_ids

WINDOWS = (256, 512, 1024, 2048)
# Documents are packed in groups of so much text. Each group leaves one window partly empty.
GROUP_BYTES = 1 << 22
Piece = tuple[int, int, int]


def tiered(lengths: list[int], windows: tuple[int, ...] = WINDOWS) -> list[list[Piece]]:
    """Sequences of pieces (document, start, length) that hold every token of the documents once.

    ``windows`` ascend. Each sequence fills one of them, except for one at most. That one takes in
    full shorter sequences while they fit into the longest window, so that little of it is padded.
    """
    longest = windows[-1]
    sequences: list[list[Piece]] = []
    pool: list[Piece] = []
    for doc, n in enumerate(lengths):
        whole = n // longest * longest
        sequences += [[(doc, start, longest)] for start in range(0, whole, longest)]
        if n > whole:
            pool.append((n - whole, doc, whole))
    pool.sort()
    full: dict[int, list[list[Piece]]] = {window: [] for window in windows}
    while pool:
        length, doc, start = pool.pop()
        window = windows[bisect_left(windows, length)]
        sequence, room = [(doc, start, length)], window - length
        while room and pool:
            at = bisect_right(pool, room, key=lambda piece: piece[0]) - 1
            if at < 0:
                # None fits whole: the longest of a shorter tier is cut.
                at = max(bisect_right(pool, window // 2, key=lambda piece: piece[0]) - 1, 0)
            length, doc, start = pool.pop(at)
            taken = min(length, room)
            if length > taken:
                insort(pool, (length - taken, doc, start + taken))
            sequence.append((doc, start, taken))
            room -= taken
        if room:
            free = longest - window + room
            for shorter in reversed(windows):
                while shorter <= free and full[shorter]:
                    sequence += full[shorter].pop()
                    free -= shorter
            sequences.append(sequence)
        else:
            full[window].append(sequence)
    return sequences + [sequence for window in reversed(windows) for sequence in full[window]]


def balanced_steps(sizes: list[int], step_tokens: int) -> list[int]:
    """The step of each sequence: the longest sequences first, each to the step with the fewest tokens so far."""
    steps = [(0, step) for step in range(-(-sum(sizes) // step_tokens))]
    out = [0] * len(sizes)
    for at in sorted(range(len(sizes)), key=lambda at: -sizes[at]):
        tokens, out[at] = steps[0]
        heapq.heapreplace(steps, (tokens + sizes[at], out[at]))
    return out


def tiered_sequences(
    docs: DataFrame,
    tokenizer_path: str,
    end_id: int,
    windows: tuple[int, ...] = WINDOWS,
    step_tokens: int = 1 << 17,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Per piece of a document: ``id``, ``start``, ``length`` and ``doc_tokens`` in tokens, its
    ``sequence`` and ``offset`` there, the training ``step`` of the sequence, and ``ids``, the piece's
    token ids as little-endian unsigned 32-bit integers.

    The tokenizer must drop white space, as word tokenizers do. A document's tokens are followed by
    ``end_id``, so NULL and empty texts are that id alone. Texts are packed in the task that reads them,
    in groups of a few megabytes, so nothing is shuffled; a longer text is a group of its own. Numbers of
    sequences and steps are unique but have gaps. Repeated rows are packed each, a NULL id is one like
    others, and further columns are ignored.
    """
    fields = [("start", T.LongType()), ("length", T.LongType()), ("doc_tokens", T.LongType()), ("sequence", T.LongType()),
              ("offset", T.LongType()), ("step", T.LongType()), ("ids", T.BinaryType())]
    texts = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    schema = T.StructType([texts.schema["id"], *[T.StructField(*f) for f in fields]])

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known = known_ids(tokenizer_path)
        next_sequence = next_step = TaskContext.get().partitionId() << 40
        for batch in batches:
            data, offsets = text_bytes(batch.column(1))
            for a, b in blocks(offsets, GROUP_BYTES):
                ids, bounds = token_ids(known, data[offsets[a] : offsets[b]], offsets[a : b + 1] - offsets[a], end_id)
                sequences = tiered(np.diff(bounds).tolist(), windows)
                sizes = [sum(length for _, _, length in pieces) for pieces in sequences]
                steps = np.array(balanced_steps(sizes, step_tokens))
                doc, start, length = np.array([piece for pieces in sequences for piece in pieces]).T
                counts = np.array([len(pieces) for pieces in sequences])
                before = np.cumsum(length) - length
                first = np.repeat(before[np.cumsum(counts) - counts], counts)
                at = bounds[doc] + start
                yield pa.RecordBatch.from_arrays(
                    [
                        batch.column(0).take(pa.array(doc + a)),
                        pa.array(start),
                        pa.array(length),
                        pa.array(np.diff(bounds)[doc]),
                        pa.array(np.repeat(np.arange(len(counts)), counts) + next_sequence),
                        pa.array(before - first),
                        pa.array(np.repeat(steps, counts) + next_step),
                        pa.array([ids[i:j].tobytes() for i, j in zip(at, at + length)], pa.binary()),
                    ],
                    names=schema.names,
                )
                next_sequence += len(sequences)
                next_step += int(steps.max()) + 1

    return texts.mapInArrow(pack, schema)
