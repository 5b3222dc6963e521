"""Removal of long byte strings that repeat within and across documents.

A byte goes if a string of ``length`` bytes covers it that also starts earlier: in a document with
a smaller id, or further ahead in the same one.

The strings are sorted into buckets as a suffix array sorts suffixes, by refining the buckets of
short strings. Identifiers of short buckets are combined with those at later offsets, which gives
the buckets of strings twice as long, and so on recursively. An identifier is a hash of the bytes,
so all tasks agree on it without a shared table. Not every position has to be sorted:

1. Each string of ``length`` bytes contains a q-gram with the smallest identifier, its anchor. Equal
   strings have equal anchors at equal offsets. Strings next to each other mostly share the anchor,
   so one row stands for about 25 strings. Anchors start the buckets.
2. A bucket is refined by the identifiers of all bytes around the anchor. Rows that stay together
   are copies, and all but the first are removed. An anchor alone in its bucket has no copy.
3. Only where a bucket splits can some of an anchor's strings have copies and others not. These
   strings are refined one by one, by their own identifiers.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from dqlens.llm.storage import Workspace
from dqlens.llm.text import blocks, mixed, text_bytes

ANCHOR = 48
# Strings of a batch are compared with each other in parts of about so many.
PART_STRINGS = 1 << 19
_PLACE_BITS = 30
_STEP = np.uint64(0x9E3779B97F4A7C15)
_BYTE_IDS = np.random.default_rng(3).integers(0, 1 << 63, 256, dtype=np.uint64) * np.uint64(2) + np.uint64(1)


def _joined(head: np.ndarray, tail: np.ndarray, by: int) -> np.ndarray:
    """Identifiers of longer strings: those of their heads with those ``by`` bytes further on."""
    out = np.zeros_like(head)
    n = max(len(head) - by, 0)
    np.multiply(head[:n], _STEP, out=out[:n])
    out[:n] += tail[by:]
    out[:n] ^= out[:n] >> np.uint64(29)
    return out


def string_ids(data: np.ndarray, lengths: list[int]) -> list[np.ndarray]:
    """For each length, the identifier of the string of so many bytes at every position.

    A string is put together from parts of 1, 2, 4 and more bytes, the shortest first. Each doubling
    replaces the one before, so that only the wanted lengths are held besides it.
    """
    found: list[np.ndarray | None] = [None] * len(lengths)
    size, ids = 1, _BYTE_IDS[data]
    while True:
        for k, length in enumerate(lengths):
            if length & size:
                head = found[k]
                found[k] = ids if head is None else _joined(head, ids, length & (size - 1))
        if 2 * size > max(lengths):
            return found
        ids = _joined(ids, ids, size)
        size *= 2


def _anchors(data: np.ndarray, offsets: np.ndarray, length: int) -> dict[str, np.ndarray]:
    """One row for each anchor: its document, the first and last string that it stands for, and identifiers."""
    grams, strings = string_ids(data, [ANCHOR, length])
    low = np.uint64((1 << _PLACE_BITS) - 1)
    if len(data) > low:
        raise ValueError(f"a text of {len(data)} bytes is too long; split texts of over {low} bytes")
    least = (mixed(grams) & ~low) | np.arange(len(data), dtype=np.uint64)
    width, done = length - ANCHOR + 1, 1
    while done < width:
        by = min(done, width - done)
        least = np.minimum(least[:-by], least[by:]) if len(least) > by else least[:0]
        done += by
    # Strings start anywhere but in the last bytes of each text.
    starts = np.maximum(np.diff(offsets) - length + 1, 0)
    doc = np.repeat(np.arange(len(offsets) - 1), starts)
    start = np.arange(len(doc)) + np.repeat(offsets[:-1] - np.cumsum(starts) + starts, starts)
    anchor = (least[start] & low).astype(np.int64)
    new = np.flatnonzero(np.diff(anchor, prepend=-1))
    doc = doc[new]
    first, last, anchor = start[new], start[np.append(new[1:], len(start)) - 1] if len(new) else start, anchor[new]
    shape = ((last - first) * length + anchor - first).astype(np.uint64)
    return {
        "doc": doc,
        "bucket": grams[anchor],
        "ids": mixed(strings[first] * _STEP + strings[last] + shape),
        "first": first - offsets[doc],
        "last": last - offsets[doc],
    }


def _rows(ids: pa.Array, found: list[dict[str, np.ndarray]]) -> pa.RecordBatch:
    """The found strings as rows; copies of strings found earlier among them are settled already.

    Settling them here leaves one row of a string that very many documents share. Settled neighbours
    become one row. ``found`` is emptied, so that nothing is held twice.
    """
    names = ("doc", "bucket", "ids", "first", "last")
    doc, bucket, same_ids, first, last = (np.concatenate([f.pop(k) for f in found]) for k in names)
    rank = np.unique(ids.to_numpy(zero_copy_only=False), return_inverse=True)[1][doc] if len(doc) else doc
    order = np.lexsort((first, rank, same_ids, bucket))
    new = np.ones(len(order), bool)
    new[1:] = (np.diff(bucket[order]) != 0) | (np.diff(same_ids[order]) != 0)
    lead = order[np.maximum.accumulate(np.where(new, np.arange(len(order)), 0))]
    settled = np.zeros(len(order), bool)
    settled[order] = (rank[lead] != rank[order]) | (first[lead] != first[order])
    open_rows, closed = np.flatnonzero(~settled), np.flatnonzero(settled)
    closed = closed[np.lexsort((first[closed], doc[closed]))]
    joins = np.zeros(len(closed), bool)
    joins[1:] = (np.diff(doc[closed]) == 0) & (first[closed[1:]] <= last[closed[:-1]] + 1)
    heads = np.flatnonzero(~joins)
    tails = np.append(heads[1:], len(closed))[: len(heads)] - 1
    spread = mixed(bucket[closed[heads]] + first[closed[heads]].astype(np.uint64))
    doc = np.concatenate([doc[open_rows], doc[closed[heads]]])
    return pa.RecordBatch.from_arrays(
        [
            ids.take(pa.array(doc)),
            pa.array(np.concatenate([bucket[open_rows], spread]).view(np.int64)),
            pa.array(np.concatenate([same_ids[open_rows], spread]).view(np.int64)),
            pa.array(np.concatenate([first[open_rows], first[closed[heads]]])),
            pa.array(np.concatenate([last[open_rows], last[closed[tails]]])),
            pa.array(np.arange(len(doc)) >= len(open_rows)),
        ],
        names=["id", "bucket", "ids", "first", "last", "settled"],
    )


def _in_parts(ids: pa.Array, blocks_found: Iterator[dict[str, np.ndarray]]) -> Iterator[pa.RecordBatch]:
    """The rows of all blocks of a batch, a bounded number of strings at a time."""
    found, strings = [], 0
    for rows in blocks_found:
        found.append(rows)
        strings += len(rows["doc"])
        if strings >= PART_STRINGS:
            yield _rows(ids, found)
            found, strings = [], 0
    if found:
        yield _rows(ids, found)


def _anchor_batches(length: int):
    def convert(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            data, offsets = text_bytes(batch.column(1))

            def block_anchors() -> Iterator[dict[str, np.ndarray]]:
                for a, b in blocks(offsets):
                    rows = _anchors(data[offsets[a] : offsets[b]], offsets[a : b + 1] - offsets[a], length)
                    yield rows | {"doc": rows["doc"] + a}

            yield from _in_parts(batch.column(0), block_anchors())

    return convert


def _string_batches(length: int):
    """A row for every single string in the ranges that each document lists."""

    def convert(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            data, offsets = text_bytes(batch.column(1))
            ranges = batch.column(2).flatten()
            owner = np.repeat(np.arange(len(batch)), batch.column(2).value_lengths().to_numpy())
            low, high, bucket = (ranges.field(k).to_numpy() for k in range(3))
            order = np.argsort(owner, kind="stable")
            owner, low, high, bucket = owner[order], low[order], high[order], bucket[order]

            def block_strings() -> Iterator[dict[str, np.ndarray]]:
                for a, b in blocks(offsets):
                    own = slice(*np.searchsorted(owner, [a, b]))
                    count = high[own] - low[own] + 1
                    inner = np.arange(count.sum()) - np.repeat(np.cumsum(count) - count, count)
                    first = np.repeat(low[own], count) + inner
                    doc = np.repeat(owner[own], count)
                    strings = string_ids(data[offsets[a] : offsets[b]], [length])[0]
                    yield {
                        "doc": doc,
                        "bucket": strings[offsets[doc] - offsets[a] + first],
                        "ids": np.repeat(bucket[own], count).view(np.uint64),
                        "first": first,
                        "last": first,
                    }

            yield from _in_parts(batch.column(0), block_strings())

    return convert


def _refined(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Copies, and rows of buckets that split, from rows sorted by bucket, identifiers, document and start.

    Holds one batch and one row of the batch before, however large a bucket is.
    """
    carried, told = None, False
    for batch in batches:
        if carried is not None:
            batch = pa.Table.from_batches([carried, batch]).combine_chunks().to_batches()[0]
        if not len(batch):
            continue
        doc, bucket, ids, first, _, settled = (c.to_numpy(zero_copy_only=False) for c in batch.columns)
        in_bucket = np.append(False, bucket[1:] == bucket[:-1])
        new = ~(in_bucket & np.append(False, ids[1:] == ids[:-1]))
        lead = np.maximum.accumulate(np.where(new, np.arange(len(batch)), 0))
        copy = settled | (doc != doc[lead]) | (first != first[lead])
        leads = np.flatnonzero(new)
        split = in_bucket[leads] | np.append(in_bucket[leads[1:]], False)
        split &= ~settled[leads]
        last_told = bool(split[-1]) or (told and len(leads) == 1 and carried is not None)
        if carried is not None:
            copy[0] = False
            split[0] &= not told
        rows = np.concatenate([np.flatnonzero(copy), leads[split]])
        out = batch.take(pa.array(rows))
        yield pa.RecordBatch.from_arrays(
            [*(out.column(k) for k in (0, 1, 3, 4)), pa.array(np.arange(len(rows)) >= copy.sum())],
            names=["id", "bucket", "first", "last", "split"],
        )
        carried, told = batch.slice(leads[-1], 1), last_told


def _cut(data: np.ndarray, offsets: np.ndarray, spans: pa.Array, length: int, whole_characters: bool) -> list[pa.Array]:
    """Each text's bytes, removed bytes, removed runs, and what is left of it without the bytes that strings cover."""
    doc = np.repeat(np.arange(len(spans)), spans.value_lengths().to_numpy())
    first, last = (spans.flatten().field(k).to_numpy() for k in range(2))
    edges = np.zeros(len(data) + 1, np.int32)
    np.add.at(edges, offsets[doc] + first, 1)
    np.add.at(edges, offsets[doc] + last + length, -1)
    gone = np.cumsum(edges[:-1], dtype=np.int32) > 0
    if whole_characters and len(data):
        # A character goes only if all of its bytes do.
        heads = np.flatnonzero((data & 0xC0) != 0x80)
        all_gone = np.logical_and.reduceat(gone, heads)
        gone = np.repeat(all_gone, np.diff(np.append(heads, len(data))))
    starts = gone.copy()
    starts[1:] &= ~gone[:-1]
    inner = offsets[:-1][offsets[:-1] < offsets[1:]]
    starts[inner] = gone[inner]
    total = np.concatenate([[0], np.cumsum(gone)])[offsets]
    runs = np.concatenate([[0], np.cumsum(starts)])[offsets]
    kept = pa.LargeBinaryArray.from_buffers(
        pa.large_binary(), len(spans), [None, pa.py_buffer(offsets - total), pa.py_buffer(data[~gone])]
    )
    return [*(pa.array(np.diff(counts)) for counts in (offsets, total, runs)), kept.cast(pa.binary())]


def _cut_batches(length: int, whole_characters: bool):
    def convert(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            data, offsets = text_bytes(batch.column(1))
            spans = batch.column(2).fill_null(pa.scalar([], batch.column(2).type))
            for a, b in blocks(offsets):
                own = data[offsets[a] : offsets[b]], offsets[a : b + 1] - offsets[a], spans.slice(a, b - a)
                others = [column.slice(a, b - a) for column in batch.columns]
                yield pa.RecordBatch.from_arrays(
                    [others[0], *_cut(*own, length, whole_characters), *others[3:]],
                    names=["id", "n_bytes", "n_removed", "n_spans", "kept", *batch.schema.names[3:]],
                )

    return convert


def without_repeats(
    docs: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    length: int = 100,
    whole_characters: bool = False,
    carry: tuple[str, ...] = (),
) -> DataFrame:
    """Per document: ``id``, ``n_bytes``, ``n_removed``, ``n_spans`` and the bytes ``kept``.

    With ``carry``, the columns that it names come along as one ``row``.

    Texts are UTF-8 bytes; NULL and empty ones have none. Strings are compared on the texts as they
    come in, and may overlap. ``n_spans`` counts the longest runs of removed bytes. With
    ``whole_characters``, a character of several bytes stays unless all of them are covered, so
    that ``kept`` is valid UTF-8.

    An id names one text: repeated rows are the same document and no copies of each other. A row
    with a NULL id stays whole and counts as a copy for none. Other columns are ignored.
    """
    work = Workspace(docs.sparkSession, "repeated_spans")
    row = [F.struct(*carry).alias("row")] if carry else []
    carried = ["row"] if carry else []
    # Two joins below need the texts by id. With the same columns and no needless alias, Spark shuffles them once for both.
    text = F.col(text_col) if text_col == "text" else F.col(text_col).alias("text")
    documents = docs.select(F.col(id_col).alias("id"), text, *row)
    named = documents.where("id IS NOT NULL")
    id_field = documents.schema["id"]
    places = [T.StructField(c, T.LongType()) for c in ("bucket", "ids", "first", "last")]
    string = T.StructType([id_field, *places, T.StructField("settled", T.BooleanType())])
    found = T.StructType([id_field, places[0], *places[2:], T.StructField("split", T.BooleanType())])

    def refined(rows: DataFrame) -> DataFrame:
        by_bucket = rows.repartition("bucket").sortWithinPartitions("bucket", "ids", "id", "first")
        return by_bucket.mapInArrow(_refined, found)

    anchors = work.keep(refined(named.select("id", "text").mapInArrow(_anchor_batches(length), string)))
    open_ranges = anchors.where("split").groupBy("id").agg(
        F.collect_list(F.struct("first", "last", "bucket")).alias("ranges")
    )
    strings = refined(
        named.join(open_ranges, "id").select("id", "text", "ranges", *carried).mapInArrow(_string_batches(length), string)
    )
    copies = anchors.where("NOT split").select("id", "first", "last").union(
        strings.where("NOT split").select("id", "first", "last")
    )
    spans = copies.groupBy("id").agg(F.collect_list(F.struct("first", "last")).alias("spans"))
    counts = [T.StructField(c, T.LongType()) for c in ("n_bytes", "n_removed", "n_spans")]
    cut = T.StructType([id_field, *counts, T.StructField("kept", T.BinaryType()), *(documents.schema[c] for c in carried)])
    columns = ["id", "text", "spans", *carried]
    joined = named.join(spans, "id", "left").select(columns)
    unnamed = documents.where("id IS NULL").withColumn("spans", F.lit(None).cast(joined.schema["spans"].dataType))
    return joined.union(unnamed.select(columns)).mapInArrow(_cut_batches(length, whole_characters), cut)
