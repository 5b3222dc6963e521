"""Document fingerprints by consistent weighted sampling.

A document is a set of terms with weights: its pairs of neighbouring words and how often each
occurs. A fingerprint holds many samples. Each sample picks one term and a level of its weight, and
two documents pick the same with a probability equal to their generalised Jaccard similarity: the
sum of the smaller weights over the sum of the larger ones.

For one sample, every term has exponential variates e, f and h, drawn from a hash of term and
sample, so every task draws the same. With weight w, its level is t = floor((ln w + h) / (g + h)),
where g = ln(1 + f / e), and the term with the smallest e * exp(-(g + h) * t) wins. This is the usual
sampling by two gamma variates and a uniform one: e + f and g + h are the gamma variates, and
h / (g + h) is the uniform one. A term that occurs once has level 0, so its hash alone decides.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import functions as F
from pyspark.sql import types as T

from dqlens.llm.text import blocks, mixed, text_bytes, word_runs, words

SAMPLES = 128
TERM_WORDS = 2
_FACTORS = np.random.default_rng(5).integers(0, 1 << 63, SAMPLES, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
# A value is a probability in the upper 48 bits and the sample's name in the lower 16.
_NAME = np.uint64(0xFFFF)


def _leveled(drawn: np.ndarray, log_weight: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Level and value of terms by their hashes; at level 0, the value is the hash itself."""
    more = mixed(drawn)
    e = -np.log1p(-((drawn >> np.uint64(16)) + 0.5) * 2.0**-48)
    f = -np.log(((more >> np.uint64(32)) + 0.5) * 2.0**-32)
    h = -np.log(((more & np.uint64(0xFFFFFFFF)) + 0.5) * 2.0**-32)
    r = np.log(1 + f / e) + h
    level = np.floor((log_weight + h) / r)
    value = (-np.expm1(-e * np.exp(-r * level)) * 2.0**48).astype(np.uint64) << np.uint64(16)
    return level.astype(np.int64), np.where(level == 0, drawn, value)


def _terms(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Distinct terms of each text, how often they occur, and their offsets."""
    runs, bounds = word_runs(*words(data, offsets), TERM_WORDS)
    each = [np.unique(runs[a:b], return_counts=True) for a, b in zip(bounds[:-1], bounds[1:])]
    terms = np.concatenate([np.zeros(0, np.uint64), *[t for t, _ in each]])
    weights = np.concatenate([np.zeros(0, np.int64), *[n for _, n in each]])
    return terms, weights, np.cumsum([0, *[len(t) for t, _ in each]])


def sampled(data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """A row of ``SAMPLES`` 16-bit samples for each text."""
    terms, weights, bounds = _terms(data, offsets)
    full = np.flatnonzero(np.diff(bounds))
    out = np.full((len(offsets) - 1, SAMPLES), 0xFFFF, np.uint16)
    if not len(full):
        return out
    names = mixed(terms) >> np.uint64(48)
    often = np.flatnonzero(weights > 1)
    log_weight = np.log(weights[often])
    for k, factor in enumerate(_FACTORS):
        value = terms * factor
        level, value[often] = _leveled(value[often], log_weight)
        value &= ~_NAME
        value |= names
        name = mixed(names[often] * np.uint64(31) + level.view(np.uint64)) >> np.uint64(48)
        value[often] = np.where(level == 0, value[often], value[often] & ~_NAME | name)
        out[full, k] = np.minimum.reduceat(value, bounds[:-1][full]).astype(np.uint16)
    return out


@F.arrow_udf(T.StringType())
def fingerprint(texts: pa.Array) -> pa.Array:
    """The fingerprint of each text, four hexadecimal digits for each sample.

    Equal texts have equal fingerprints. NULL, empty and blank texts have no terms and share one.
    """
    data, offsets = text_bytes(texts)
    parts = []
    for a, b in blocks(offsets):
        rows = sampled(data[offsets[a] : offsets[b]], offsets[a : b + 1] - offsets[a])
        parts += [row.tobytes().hex() for row in rows]
    return pa.array(parts, pa.string())


@F.arrow_udf(T.DoubleType())
def likeness(one: pa.Array, other: pa.Array) -> pa.Array:
    """The share of equal samples of two fingerprints, from 0 to 1; NULL where one is missing."""
    missing = ~(one.is_valid().to_numpy(zero_copy_only=False) & other.is_valid().to_numpy(zero_copy_only=False))
    blank = "0" * 4 * SAMPLES
    samples = [
        np.frombuffer("".join(column.fill_null(blank).to_pylist()).encode(), "S4").reshape(-1, SAMPLES) for column in (one, other)
    ]
    return pa.array((samples[0] == samples[1]).mean(axis=1), mask=missing)
