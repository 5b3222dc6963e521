"""Bytes, words and word runs of all texts of an Arrow batch, as flat numpy arrays.

A batch of texts is one array of UTF-8 bytes with offsets; its words are one array of 64-bit
hashes with offsets, and so are its runs of words. No function loops over words in Python.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

# Each byte of a block takes dozens of bytes of memory while it is worked on.
BLOCK_BYTES = 1 << 18


def byte_set(*ranges: tuple[int, int]) -> np.ndarray:
    """A table over all byte values that is true inside the inclusive ``ranges``."""
    table = np.zeros(256, dtype=bool)
    for first, last in ranges:
        table[first : last + 1] = True
    return table


WHITE_SPACE = byte_set((0x20, 0x20), (0x09, 0x0D))
ASCII_LOWER = np.arange(256, dtype=np.uint8)
ASCII_LOWER[ord("A") : ord("Z") + 1] += 32

_BYTE_CODES = np.random.default_rng(7).integers(0, 1 << 63, 256, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
_STEP = 0x9E3779B97F4A7C15
_STEP_INVERSE = pow(_STEP, -1, 1 << 64)
_powers: dict[int, np.ndarray] = {}


def _power_table(base: int, length: int) -> np.ndarray:
    """``base`` to the powers 0 to ``length`` modulo 2^64; grows as longer blocks come."""
    have = _powers.get(base)
    if have is None or len(have) <= length:
        table = np.full(max(length, BLOCK_BYTES) + 1, base, dtype=np.uint64)
        table[0] = 1
        have = _powers[base] = np.cumprod(table, dtype=np.uint64)
    return have


def mixed(values: np.ndarray) -> np.ndarray:
    """Spread every bit of 64-bit ``values`` over all bits; one to one."""
    values = values ^ (values >> np.uint64(32))
    values *= np.uint64(0xD6E8FEB86659FD93)
    values ^= values >> np.uint64(32)
    values *= np.uint64(0xD6E8FEB86659FD93)
    values ^= values >> np.uint64(32)
    return values


def text_bytes(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The UTF-8 bytes of all texts end to end, and one offset more than texts; NULL is empty."""
    if column.null_count:
        column = column.fill_null("")
    column = column.cast(pa.large_string())
    _, offsets, data = column.buffers()
    if len(column) == 0:
        return np.zeros(0, np.uint8), np.zeros(1, np.int64)
    offsets = np.frombuffer(offsets, np.int64)[column.offset : column.offset + len(column) + 1]
    data = np.frombuffer(data, np.uint8) if data is not None else np.zeros(0, np.uint8)
    return data[offsets[0] : offsets[-1]], offsets - offsets[0]


def blocks(offsets: np.ndarray, size: int = BLOCK_BYTES) -> Iterator[tuple[int, int]]:
    """Ranges of texts that hold about ``size`` bytes together; a longer text is a range of its own."""
    first = 0
    while first < len(offsets) - 1:
        last = int(np.searchsorted(offsets, offsets[first] + size, side="right")) - 1
        last = min(max(last, first + 1), len(offsets) - 1)
        yield first, last
        first = last


def words(data: np.ndarray, offsets: np.ndarray, separators: np.ndarray = WHITE_SPACE) -> tuple[np.ndarray, np.ndarray]:
    """The hash of every word, A to Z in lower case, and the offsets of each text's words.

    A word is a longest run of bytes outside ``separators`` within one text. Equal words have
    equal hashes everywhere; different ones differ but for one pair in about 2^60.
    """
    if len(data) == 0:
        return np.zeros(0, np.uint64), np.zeros(len(offsets), np.int64)
    inside = ~separators[data]
    bounds = offsets[1:-1]
    bounds = bounds[(bounds > 0) & (bounds < len(data))]
    starts = inside.copy()
    starts[1:] &= ~inside[:-1]
    starts[bounds] = inside[bounds]
    ends = inside.copy()
    ends[:-1] &= ~inside[1:]
    ends[bounds - 1] = inside[bounds - 1]
    starts, ends = np.flatnonzero(starts), np.flatnonzero(ends) + 1
    sums = np.zeros(len(data) + 1, np.uint64)
    np.cumsum(_BYTE_CODES[ASCII_LOWER[data]] * _power_table(_STEP, len(data))[: len(data)], out=sums[1:])
    hashes = (sums[ends] - sums[starts]) * _power_table(_STEP_INVERSE, len(data))[starts]
    return mixed(hashes), np.searchsorted(starts, offsets)


def word_runs(hashes: np.ndarray, offsets: np.ndarray, width: int) -> tuple[np.ndarray, np.ndarray]:
    """The hash of every run of ``width`` words within one text, and the offsets of each text's runs.

    A text of fewer words, but not none, is one run.
    """
    counts = np.diff(offsets)
    runs = np.where(counts >= width, counts - width + 1, np.minimum(counts, 1))
    run_offsets = np.concatenate([[0], np.cumsum(runs)])
    first = np.repeat(offsets[:-1] - run_offsets[:-1], runs) + np.arange(run_offsets[-1])
    length = np.repeat(np.minimum(counts, width), runs)
    if len(first) == 0:
        return np.zeros(0, np.uint64), run_offsets
    out = hashes[first]
    for k in range(1, width):
        longer = mixed(out * np.uint64(_STEP) + hashes[np.minimum(first + k, len(hashes) - 1)])
        out = np.where(length > k, longer, out)
    return out, run_offsets
