"""Alignment of two tokenizers' tokens over the same texts, and how each links to the other's.

Two tokenizers cut a text at different places. Places where both cut divide it into groups, and
tokens of a group whose bytes overlap are linked. Mostly, long stretches are cut alike. There, the
aligner compares ever longer runs of both lists of token ends at the current shift between their
indexes, and jumps over them. Where the lists part, it walks token by token to the next common end,
which sets the new shift.

The links of all texts are counted for each pair of token ids. Texts are aligned in blocks; only the
distinct pairs of a block meet the counts of the whole corpus, and each block's counts then go back
to its texts.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from dqlens.llm.storage import Workspace
from dqlens.llm.text import blocks, text_bytes
from dqlens.llm.token_ids import KnownWords, byte_level_tokenizer, column_lists, distinct_words, flat, list_column, picked

BLOCK_TEXT = 1 << 21
# Token ids take fewer bits.
_ID_BITS = 24


def aligned(a: list[int], b: list[int]) -> tuple[list[int], list[int], list[int], list[int]]:
    """Groups and links of two ascending lists of token ends with the same last one.

    Returns indexes in both lists: the first tokens of each group, then the two tokens of each link.
    """
    group_a: list[int] = []
    group_b: list[int] = []
    link_a: list[int] = []
    link_b: list[int] = []
    i = j = 0
    while i < len(a):
        # Ever longer runs while both lists are alike, then ever shorter ones up to where they part.
        first, other, step = i, j, 1
        while i < len(a) and a[i : i + step] == b[j : j + step]:
            i, j, step = min(i + step, len(a)), min(j + step, len(b)), 2 * step
        while step > 1 and i < len(a):
            step //= 2
            if a[i : i + step] == b[j : j + step]:
                i, j = i + step, j + step
        if i > first:
            alike_a, alike_b = range(first, i), range(other, j)
            group_a.extend(alike_a)
            group_b.extend(alike_b)
            link_a.extend(alike_a)
            link_b.extend(alike_b)
        if i == len(a):
            break
        group_a.append(i)
        group_b.append(j)
        while True:
            link_a.append(i)
            link_b.append(j)
            end, other_end = a[i], b[j]
            i += end <= other_end
            j += other_end <= end
            if end == other_end:
                break
    return group_a, group_b, link_a, link_b


def byte_level_bytes(token: str) -> bytes:
    """The bytes of a byte-level vocabulary entry, in which each character stands for one byte.

    Printable characters of Latin-1 stand for themselves; all other bytes, in order, for the characters from 256 on.
    """
    return bytes(_BYTE_OF[c] for c in token)


_PRINTABLE = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
_BYTE_OF = {chr(b): b for b in _PRINTABLE} | {
    chr(256 + n): b for n, b in enumerate(b for b in range(256) if b not in set(_PRINTABLE))
}


def piece_bytes(piece: str) -> bytes:
    """The bytes of a piece: U+2581 is a space, and <0xHH> a single byte."""
    if len(piece) == 6 and piece.startswith("<0x"):
        return bytes([int(piece[3:5], 16)])
    return piece.replace("▁", " ").encode()


class TwoTokenizers:
    """A byte-level tokenizer (A) and a piece tokenizer (B) over the same words.

    Words begin at single spaces before a visible ASCII character. No token of either reaches across.
    """

    def __init__(self, byte_level_path: str, pieces_path: str):
        from sentencepiece import SentencePieceProcessor

        self.a = byte_level_tokenizer(byte_level_path, special_as_text=True)
        self.b = SentencePieceProcessor(model_file=pieces_path)
        special = set(self.a.get_added_tokens_decoder())
        tokens = [b"" if n in special else byte_level_bytes(self.a.id_to_token(n)) for n in range(self.a.get_vocab_size())]
        pieces = [piece_bytes(self.b.id_to_piece(n)) for n in range(self.b.get_piece_size())]
        # The bytes of all tokens end to end, and their offsets.
        self.bytes_a, self.bytes_b = (
            (np.frombuffer(b"".join(table), np.uint8), np.cumsum([0, *map(len, table)])) for table in (tokens, pieces)
        )
        # Each id in digits, followed by a comma, a bar or a semicolon.
        shown = [f"{n}{mark}".encode() for n in range(max(len(tokens), len(pieces))) for mark in ",|;"]
        self.digits = np.frombuffer(b"".join(shown), np.uint8), np.cumsum([0, *map(len, shown)])

    def encode(self, words: pa.Array) -> tuple[tuple[np.ndarray, np.ndarray], tuple[np.ndarray, np.ndarray]]:
        """Ids of A and of B for each word, which starts with a space, end to end with their offsets.

        A word that the tokens of either don't give back byte by byte has none.
        """
        given, bounds = text_bytes(words)
        # As one text, the words have the same tokens of A, whose bytes tell where each word begins.
        joined = np.array(self.a.encode_batch_fast([given.tobytes().decode()], add_special_tokens=False)[0].ids, np.int64)
        ids_a = joined, np.searchsorted(np.cumsum(np.diff(self.bytes_a[1])[joined]), bounds, "right")
        ids_b = flat(self.b.encode([w[1:] for w in words.to_pylist()], num_threads=1))
        whole = np.ones(len(words), bool)
        for (ids, ends), (table, starts) in ((ids_a, self.bytes_a), (ids_b, self.bytes_b)):
            # Words whose tokens have another length differ; the others are compared byte by byte.
            whole &= _totals(np.diff(starts)[ids], ends) == np.diff(bounds)
            same = np.flatnonzero(whole)
            places, _ = picked(ends, same)
            decoded = table[picked(starts, ids[places])[0]]
            places, new = picked(bounds, same)
            whole[same] = _totals(decoded != given[places], new) == 0
        same = np.flatnonzero(whole)
        found = []
        for ids, ends in (ids_a, ids_b):
            found.append((ids[picked(ends, same)[0]], np.concatenate([[0], np.cumsum(np.where(whole, np.diff(ends), 0))])))
        return found[0], found[1]

    def shown(self, ids_a: np.ndarray, ids_b: np.ndarray, group_a: np.ndarray, group_b: np.ndarray, word_groups: np.ndarray) -> list[str]:
        """The groups of each word, such as ``a1,a2|b1;a3|b2,b3``. Groups are given by their first tokens and one end more."""
        # A group's tokens of B follow those of A. The last ones are followed by another mark than a comma.
        order = np.empty(len(ids_a) + len(ids_b), np.int64)
        for ids, own, before, mark in ((ids_a, group_a, group_b[:-1], 1), (ids_b, group_b, group_a[1:], 2)):
            token = 3 * ids
            token[own[1:] - 1] += mark
            order[np.arange(len(ids)) + np.repeat(before, np.diff(own))] = token
        digits, starts = self.digits
        places, ends = picked(starts, order)
        text = digits[places].tobytes().decode()
        cuts = ends[(group_a + group_b)[word_groups]].tolist()
        return [text[i : max(i, k - 1)] for i, k in zip(cuts, cuts[1:])]


def _totals(values: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """Sums of the ranges of a flat array."""
    return np.diff(np.concatenate([[0], np.cumsum(values)])[bounds])


@lru_cache(maxsize=1)
def _known_alignments(byte_level_path: str, pieces_path: str) -> KnownWords:
    """Numbers of tokens and groups, links and groups as text of words, kept for all tasks of a worker."""
    both = TwoTokenizers(byte_level_path, pieces_path)

    def align(words: pa.Array) -> pa.Table:
        (ids_a, ends_a), (ids_b, ends_b) = both.encode(words)
        # Both tokenizers cut between words, so no group of the words' tokens crosses from one to the next.
        token_ends = (np.cumsum(np.diff(table[1])[ids]).tolist() for table, ids in ((both.bytes_a, ids_a), (both.bytes_b, ids_b)))
        group_a, group_b, link_a, link_b = (np.array(column, np.int64) for column in aligned(*token_ends))
        groups = np.searchsorted(group_a, ends_a)
        shown = both.shown(ids_a, ids_b, np.append(group_a, len(ids_a)), np.append(group_b, len(ids_b)), groups)
        pairs = (ids_a[link_a] << _ID_BITS) | ids_b[link_b]
        return pa.table(
            {
                "n_a": np.diff(ends_a),
                "n_b": np.diff(ends_b),
                "n_groups": np.diff(groups),
                "shown": pa.array(shown, pa.large_string()),
                "pairs": list_column(pairs, np.searchsorted(link_a, ends_a)),
            }
        )

    return KnownWords(align, limit=1 << 19)


def _aligned_texts(known: KnownWords, data: np.ndarray, offsets: np.ndarray) -> list[pa.Array]:
    """Columns of ``token_groups`` from ``n_a`` on, for a block of texts."""
    full = np.diff(offsets) > 0
    data = np.insert(data, offsets[:-1], 0x20)
    offsets = offsets + np.arange(len(offsets))
    starts = data == 0x20
    starts[1:] &= data[:-1] != 0x20
    starts[:-1] &= (data[1:] > 0x20) & (data[1:] < 0x7F)
    starts[-1] = False
    words, index, bounds = distinct_words(data, offsets, starts)
    rows = known.rows(words)
    of_word = known.table.take(pa.array(rows)).combine_chunks()
    word_pairs, pair_ends = column_lists(of_word, "pairs")
    totals = [of_word.column(c).to_numpy() for c in ("n_a", "n_b", "n_groups")] + [np.diff(pair_ends)]

    # A text with a word that its tokens don't give back has none.
    full &= _totals(totals[0][index] == 0, bounds) == 0
    index = index[np.repeat(full, np.diff(bounds))]
    bounds = np.concatenate([[0], np.cumsum(np.where(full, np.diff(bounds), 0))])
    counts = [_totals(total[index], bounds) for total in totals]

    shown = of_word.column("shown").to_pylist()
    places, ends = index.tolist(), bounds.tolist()
    as_text = [";".join([shown[w] for w in places[i:k]]) for i, k in zip(ends, ends[1:])]

    pairs, pair = np.unique(word_pairs, return_inverse=True)
    order, link_bounds = picked(pair_ends, index)
    links = pair[order]
    times = np.bincount(links, minlength=len(pairs))
    # Frequent pairs get small numbers, which compress well.
    by_times = np.argsort(-times, kind="stable")
    number = np.empty(len(pairs), np.int64)
    number[by_times] = np.arange(len(pairs))
    by_times = by_times[: np.count_nonzero(times)]
    block_pairs = pa.StructArray.from_arrays([pa.array(pairs[by_times]), pa.array(times[by_times])], ["pair", "times"])
    # The first text lists the pairs of all.
    listed = pa.array([0, *[len(by_times)] * len(full)], pa.int32())
    return [
        *map(pa.array, counts),
        pa.array(as_text, pa.string()),
        pa.ListArray.from_arrays(pa.array(link_bounds[bounds], pa.int32()), pa.array(number[links], pa.int32())),
        pa.ListArray.from_arrays(listed, block_pairs),
    ]


def token_groups(
    docs: DataFrame, byte_level_path: str, pieces_path: str, id_col: str = "doc_id", text_col: str = "text"
) -> DataFrame:
    """Per text ``id``, its numbers of tokens ``n_a`` and ``n_b``, of groups and links, and its ``groups``
    as text, such as ``a1,a2|b1;a3|b2,b3``.

    Tokenizer A gets a space before the text; B adds one itself. Names of special tokens in a text are
    plain text. NULL and empty texts, and those that the tokens of A or B don't give back byte by byte,
    have no tokens. Repeated rows and NULL ids are texts like others; further columns are ignored.

    ``block``, ``links`` and ``pairs`` are for ``with_agreement``: a text's links are places among the
    pairs of ids that its block's first text lists.
    """
    counts = [T.StructField(c, T.LongType()) for c in ("n_a", "n_b", "n_groups", "n_links")]
    pair = T.StructType([T.StructField("pair", T.LongType()), T.StructField("times", T.LongType())])
    texts = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    schema = T.StructType(
        [texts.schema["id"], T.StructField("block", T.LongType()), *counts, T.StructField("groups", T.StringType()),
         T.StructField("links", T.ArrayType(T.IntegerType())), T.StructField("pairs", T.ArrayType(pair))]
    )

    def convert(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known = _known_alignments(byte_level_path, pieces_path)
        block = TaskContext.get().partitionId() << 32
        for batch in batches:
            data, offsets = text_bytes(batch.column(1))
            for a, b in blocks(offsets, BLOCK_TEXT):
                columns = _aligned_texts(known, data[offsets[a] : offsets[b]], offsets[a : b + 1] - offsets[a])
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0).slice(a, b - a), pa.array(np.full(b - a, block)), *columns], names=schema.names
                )
                block += 1

    return texts.mapInArrow(convert, schema)


def with_agreement(groups: DataFrame) -> DataFrame:
    """Rows of ``token_groups`` with two more columns, from the counts of each pair of linked ids in all texts.

    ``count_sum`` adds up the counts of a text's links. ``n_best`` is the number of its links that no
    other id of A has more often with the same id of B. Other columns of the rows come along.
    """
    kept = Workspace(groups.sparkSession, "token_alignment").keep(groups)
    pairs = kept.select(F.col("block").alias("of_block"), F.posexplode("pairs").alias("place", "p")).select("of_block", "place", "p.*")
    totals = pairs.groupBy("pair").agg(F.sum("times").alias("total"))
    highest = totals.groupBy((F.col("pair") % (1 << _ID_BITS)).alias("b")).agg(F.max("total").alias("highest"))
    judged = totals.join(highest, F.col("pair") % (1 << _ID_BITS) == F.col("b"))
    judged = judged.select("pair", "total", (F.col("total") == F.col("highest")).alias("best"))
    looked_up = pairs.join(judged, "pair").select("of_block", "place", "total", "best")
    rows = kept.drop("pairs")
    out = [f for f in rows.schema.fields if f.name not in ("block", "links")]
    schema = T.StructType([*out, T.StructField("n_best", T.LongType()), T.StructField("count_sum", T.LongType())])

    def summed(texts: pa.Table, pairs: pa.Table) -> pa.Table:
        order = np.argsort(pairs.column("place").to_numpy())
        total, best = (pairs.column(c).to_numpy()[order].astype(np.int64) for c in ("total", "best"))
        links = texts.column("links").combine_chunks()
        bounds, links = np.concatenate([[0], np.cumsum(links.value_lengths().to_numpy())]), links.flatten().to_numpy()
        sums = [pa.array(_totals(values[links], bounds)) for values in (best, total)]
        return pa.table([*(texts.column(f.name) for f in out), *sums], names=schema.names)

    return rows.groupBy("block").cogroup(looked_up.groupBy("of_block")).applyInArrow(summed, schema)
