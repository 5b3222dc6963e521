"""Best-fit packing of documents into training sequences of equal length.

A document goes into the sequence with the least room that still holds it, among those it doesn't
conflict with. A sequence has at most one document of each cluster of duplicates, near ones included,
and a bounded number from one source. Documents longer than a sequence are split.
"""

from __future__ import annotations

from bisect import bisect_left
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from dqlens.llm.storage import Workspace
from dqlens.llm.text import blocks, mixed, text_bytes
from dqlens.llm.token_ids import known_ids, token_ids

# Pieces are packed in independent groups of about so many.
GROUP_PIECES = 20_000
# A cluster key comes from the smallest hashes of a document's token runs under two hash functions.
RUN_TOKENS = 5
CLUSTER_KEYS = 10
_FACTORS = np.random.default_rng(17).integers(0, 1 << 63, 2 * CLUSTER_KEYS, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
_BITMAP_BITS = 1024
# Looking up the words of a block takes time for every word known so far, so blocks are large.
_BLOCK_BYTES = 1 << 23


def cluster_keys(ids: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """``CLUSTER_KEYS`` hashes for each document; near-duplicates nearly always have one in common.

    ``ids`` are the tokens of all documents end to end, and none is without tokens. Where two share the
    part s of their runs of ``RUN_TOKENS`` tokens, each key is equal with probability s squared. So one pair in
    27,000 has none in common at 80 percent, and 97 in 100 have none at 5 percent.
    """
    ends = np.repeat(bounds[1:], np.diff(bounds))
    places = np.arange(len(ids))
    runs = np.zeros(len(ids), np.uint64)
    for k in range(RUN_TOKENS):
        at = places + k
        following = np.where(at < ends, ids[np.minimum(at, len(ids) - 1)], 0).astype(np.uint64)
        runs = mixed(runs + following + np.uint64(k + 1))
    smallest = [np.minimum.reduceat(runs * factor, bounds[:-1]) for factor in _FACTORS]
    keys = [mixed(a + mixed(b + np.uint64(k))) for k, (a, b) in enumerate(zip(smallest[::2], smallest[1::2]))]
    return np.stack(keys, axis=1).view(np.int64)


def best_fit(sizes: list[int], conflicts: list[tuple], capacity: int) -> tuple[list[int], list[int]]:
    """The bin and the offset of each item; items come largest first.

    Bins are kept in order of the room left. Each has a bitmap of hashed conflict keys. The search
    starts at the first bin with enough room and goes on until one has none of the item's keys. A
    free bit proves that a key is absent; where a bit is taken, the bin's own keys decide.
    """
    room: list[int] = []
    order: list[int] = []
    bitmaps: list[int] = []
    keys: list[set] = []
    bins, offsets = [], []
    for size, own in zip(sizes, conflicts):
        mask = 0
        for key in own:
            mask |= 1 << (hash(key) & _BITMAP_BITS - 1)
        at = bisect_left(room, size)
        while at < len(room) and bitmaps[order[at]] & mask and not keys[order[at]].isdisjoint(own):
            at += 1
        if at < len(room):
            chosen, left = order.pop(at), room.pop(at)
        else:
            chosen, left = len(keys), capacity
            keys.append(set())
            bitmaps.append(0)
        bins.append(chosen)
        offsets.append(capacity - left)
        keys[chosen].update(own)
        bitmaps[chosen] |= mask
        at = bisect_left(room, left - size)
        room.insert(at, left - size)
        order.insert(at, chosen)
    return bins, offsets


def token_pieces(
    docs: DataFrame,
    tokenizer_path: str,
    end_id: int,
    capacity: int,
    per_source: int,
    id_col: str = "doc_id",
    text_col: str = "text",
    source_col: str = "source",
) -> DataFrame:
    """Per piece of at most ``capacity`` tokens: ``id``, ``start`` and ``length`` in tokens, the ``conflicts`` keys
    of its document, and ``ids``, its token ids as little-endian unsigned 32-bit integers."""
    lane = F.xxhash64(F.col(source_col), F.pmod(F.xxhash64(id_col, text_col), F.lit(per_source)))
    texts = docs.where(F.length(text_col) > 0).select(F.col(id_col).alias("id"), F.col(text_col).alias("text"), lane.alias("lane"))
    schema = T.StructType([texts.schema["id"]])
    for name, kind in {"start": "long", "length": "long", "conflicts": T.ArrayType(T.LongType()), "ids": "binary"}.items():
        schema.add(name, kind)

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known = known_ids(tokenizer_path)
        for batch in batches:
            data, offsets = text_bytes(batch.column(1))
            lanes = batch.column(2).to_numpy()
            for a, b in blocks(offsets, _BLOCK_BYTES):
                ids, bounds = token_ids(known, data[offsets[a] : offsets[b]], offsets[a : b + 1] - offsets[a], end_id)
                conflicts = np.column_stack([lanes[a:b], cluster_keys(ids, bounds)])
                counts = -(-np.diff(bounds) // capacity)
                doc = np.repeat(np.arange(b - a), counts)
                start = (np.arange(len(doc)) - np.repeat(np.cumsum(counts) - counts, counts)) * capacity
                length = np.minimum(np.diff(bounds)[doc] - start, capacity)
                at = bounds[doc] + start
                key_offsets = np.arange(len(doc) + 1, dtype=np.int32) * conflicts.shape[1]
                yield pa.RecordBatch.from_arrays(
                    [
                        batch.column(0).take(pa.array(doc + a)),
                        pa.array(start),
                        pa.array(length),
                        pa.ListArray.from_arrays(pa.array(key_offsets), pa.array(conflicts[doc].ravel())),
                        pa.array([ids[i:j].tobytes() for i, j in zip(at, at + length)], pa.binary()),
                    ],
                    names=schema.names,
                )

    return texts.mapInArrow(cut, schema)


def packed_sequences(
    docs: DataFrame,
    tokenizer_path: str,
    end_id: int,
    capacity: int = 4096,
    per_source: int = 4,
    id_col: str = "doc_id",
    text_col: str = "text",
    source_col: str = "source",
) -> DataFrame:
    """Per piece of a document: ``id``, ``start``, ``length``, its ``sequence`` and ``offset`` there, and ``ids``.

    Lengths count tokens, and ``end_id`` is the last one of each document. ``ids`` are the piece's tokens as
    little-endian unsigned 32-bit integers. A sequence takes at most ``per_source`` pieces from a source, each
    in a lane that a hash decides, and none from a document like one that it has (see :func:`cluster_keys`).
    NULL is a source like others, and a NULL id an id. NULL and empty texts have no pieces. Repeated rows are
    duplicates of each other. The tokenizer must drop white space, as word tokenizers do.
    """
    work = Workspace(docs.sparkSession, "packed_sequences")
    cut = token_pieces(docs, tokenizer_path, end_id, capacity, per_source, id_col, text_col, source_col)
    pieces = work.keep(cut.withColumn("piece", F.monotonically_increasing_id()))
    groups = pieces.count() // GROUP_PIECES + 1

    def pack(key: tuple, rows: pd.DataFrame) -> pd.DataFrame:
        rows = rows.sort_values(["length", "piece"], ascending=[False, True])
        bins, offsets = best_fit(rows["length"].tolist(), [tuple(keys) for keys in rows["conflicts"]], capacity)
        return pd.DataFrame({"piece": rows["piece"], "sequence": [int(key[0]) << 32 | b for b in bins], "offset": offsets})

    # As many partitions as groups: left to itself, Spark would merge such small rows into one task.
    dealt = pieces.select("piece", "length", "conflicts", F.pmod(F.xxhash64("piece"), F.lit(groups)).alias("group"))
    placed = dealt.repartition(groups, "group").groupBy("group").applyInPandas(pack, "piece long, sequence long, offset long")
    return pieces.join(placed, "piece").select("id", "start", "length", "sequence", "offset", "ids")
