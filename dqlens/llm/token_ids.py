"""Token ids of all texts of an Arrow batch, each word encoded once.

A tokenizer's ids of a text are those of its words, one after the other, wherever no token can
reach across a word's start. Corpora repeat their words, so looking up those met before takes a
fraction of the time.
"""

from __future__ import annotations

import os
from collections.abc import Callable
from functools import lru_cache
from itertools import chain

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc


def byte_level_tokenizer(path: str, special_as_text: bool):
    """The tokenizer of a JSON file. With ``special_as_text``, names of special tokens in a text are plain text."""
    # Spark runs a task on each core; the tokenizer's own threads would only compete with them.
    os.environ["TOKENIZERS_PARALLELISM"] = "false"
    from tokenizers import Tokenizer

    tokenizer = Tokenizer.from_file(path)
    tokenizer.encode_special_tokens = special_as_text
    return tokenizer


def distinct_words(data: np.ndarray, offsets: np.ndarray, starts: np.ndarray) -> tuple[pa.Array, np.ndarray, np.ndarray]:
    """The distinct words of UTF-8 texts, the word at each place, and the offsets of each text's words.

    Words begin at a text's start and at the bytes where ``starts`` is true, and together hold every byte.
    """
    starts = starts.copy()
    starts[offsets[:-1][np.diff(offsets) > 0]] = True
    cuts = np.flatnonzero(starts)
    buffers = [None, pa.py_buffer(np.append(cuts, len(data)).astype(np.int64)), pa.py_buffer(np.ascontiguousarray(data))]
    encoded = pa.LargeStringArray.from_buffers(len(cuts), buffers[1], buffers[2]).dictionary_encode()
    return encoded.dictionary, encoded.indices.to_numpy(), np.searchsorted(cuts, offsets)


def flat(lists: list[list[int]]) -> tuple[np.ndarray, np.ndarray]:
    """Lists of integers end to end, and their offsets."""
    bounds = np.cumsum([0, *map(len, lists)])
    return np.fromiter(chain.from_iterable(lists), np.int64, bounds[-1]), bounds


def picked(bounds: np.ndarray, order: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Places of the ranges ``order`` of a flat array with the offsets ``bounds``, end to end, and their new offsets."""
    lengths = np.diff(bounds)[order]
    new = np.concatenate([[0], np.cumsum(lengths)])
    return np.repeat(bounds[:-1][order] - new[:-1], lengths) + np.arange(new[-1]), new


_PART_WORDS = 1 << 14


class KnownWords:
    """What ``compute`` gives for each word: an Arrow table with a row for each.

    Words met before are looked up. Once more than ``limit`` are known, all are forgotten, which
    costs time but changes no result.
    """

    def __init__(self, compute: Callable[[pa.Array], pa.Table], limit: int = 1 << 20):
        self.compute = compute
        self.limit = limit
        self.words = pa.array([], pa.large_string())
        self.table = compute(self.words)

    def rows(self, words: pa.Array) -> np.ndarray:
        """The row of ``table`` for each of the distinct ``words``. Valid until the next call."""
        if len(self.words) > self.limit:
            self.words, self.table = self.words[:0], self.table[:0]
        found = pc.index_in(words, value_set=self.words)
        new = found.is_null()
        unknown = words.filter(new)
        rows = found.fill_null(0).to_numpy().astype(np.int64)
        rows[new.to_numpy(zero_copy_only=False)] = len(self.words) + np.arange(len(unknown))
        if len(unknown):
            self.words = pa.concat_arrays([self.words, unknown])
            # In small parts, so that what computing leaves behind for each stays small too.
            parts = [self.compute(unknown[k : k + _PART_WORDS]) for k in range(0, len(unknown), _PART_WORDS)]
            self.table = pa.concat_tables([self.table, *parts]).combine_chunks()
        return rows


def column_lists(table: pa.Table, name: str) -> tuple[np.ndarray, np.ndarray]:
    """The values of a list column end to end, and their offsets."""
    lists = table.column(name)
    lists = lists.chunk(0) if lists.num_chunks else pa.array([], lists.type)
    return lists.flatten().to_numpy(), np.concatenate([[0], np.cumsum(lists.value_lengths().to_numpy())])


def list_column(values: np.ndarray, bounds: np.ndarray) -> pa.Array:
    """A list column from its values end to end and their offsets."""
    return pa.LargeListArray.from_arrays(pa.array(bounds, pa.int64()), pa.array(values))


@lru_cache(maxsize=1)
def known_ids(tokenizer_path: str) -> KnownWords:
    """The ids of words, kept for all tasks of a worker."""
    tokenizer = byte_level_tokenizer(tokenizer_path, special_as_text=False)

    def ids(words: pa.Array) -> pa.Table:
        encoded = tokenizer.encode_batch_fast(words.to_pylist(), add_special_tokens=False)
        values, bounds = flat([e.ids for e in encoded])
        return pa.table({"ids": list_column(values.astype("<u4"), bounds)})

    return KnownWords(ids, limit=1 << 21)


def token_ids(known: KnownWords, data: np.ndarray, offsets: np.ndarray, end_id: int) -> tuple[np.ndarray, np.ndarray]:
    """The ids of each text and ``end_id`` after them, end to end, and their offsets.

    The tokenizer must drop white space, as word tokenizers do.
    """
    words, index, bounds = distinct_words(data, offsets, (data == 0x20) | (data == 0x0A))
    rows = known.rows(words)
    ids, starts = column_lists(known.table, "ids")
    ids, starts = np.append(ids, np.uint32(end_id)), np.append(starts, len(ids) + 1)
    places, new = picked(starts, np.insert(rows[index], bounds[1:], len(starts) - 2))
    return ids[places], new[bounds + np.arange(len(bounds))]
