"""Token counts for the fields and lines of a document, from one encoding of the whole.

A document's fields are joined by line feeds and encoded once, so tokens are those that a model
will see. Each token covers a span of the text, and each section does too. A token belongs to the
section that its span lies in. One that crosses a border is given to a section by a stated rule.
"""

from __future__ import annotations

import base64
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import tiktoken
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from dqlens.llm.text import text_bytes

SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""


@lru_cache(maxsize=1)
def _encoder(ranks_file: bytes) -> tuple[tiktoken.Encoding, np.ndarray]:
    """An encoder for a file of tokens and ranks, and how many bytes each token has."""
    ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, ranks_file.splitlines())}
    sizes = np.zeros(max(ranks.values()) + 1, np.int64)
    for token, rank in ranks.items():
        sizes[rank] = len(token)
    return tiktoken.Encoding("ranks", pat_str=SPLIT, mergeable_ranks=ranks, special_tokens={}), sizes


def allocated(token_ends: np.ndarray, section_ends: np.ndarray, rule: str) -> tuple[np.ndarray, int]:
    """Tokens of each section, and how many cross a border.

    Both arrays hold ascending ends of spans that cover the same bytes without gaps. By the rule
    "first", a crossing token goes to the section of its first byte; by "most", to the one that has most
    of its bytes, the earlier of equal ones.
    """
    starts = np.append(0, token_ends[:-1])
    first = np.searchsorted(section_ends, starts, side="right")
    last = np.searchsorted(section_ends, token_ends, side="left")
    crossing = np.flatnonzero(first != last)
    if rule == "most":
        for k in crossing:
            borders = np.concatenate([[starts[k]], section_ends[first[k] : last[k]], [token_ends[k]]])
            first[k] += int(np.diff(borders).argmax())
    return np.bincount(first, minlength=len(section_ends)), len(crossing)


def section_tokens(
    docs: DataFrame,
    ranks_path: str,
    id_col: str = "doc_id",
    fields: tuple[str, ...] = ("source", "lang", "text"),
    rule: str = "most",
) -> DataFrame:
    """Per document: ``id``, ``n_tokens``, ``n_crossing`` and its ``sections``.

    The document is its ``fields`` in order, joined by line feeds. Each field is a section, but the
    last has one for every line. A section has ``field``, ``n_bytes`` with its line feed, and
    ``n_tokens``; these add up to the document's. NULL fields are empty. Rows are independent, so
    repeated ones get equal results. ``ranks_path`` is read on the driver only.
    """
    if rule not in ("first", "most"):
        raise ValueError(f"rule is {rule!r}; it must be 'first' or 'most'")
    with open(ranks_path, "rb") as file:
        ranks = docs.sparkSession.sparkContext.broadcast(file.read())
    whole = F.concat_ws("\n", *[F.coalesce(F.col(f).cast("string"), F.lit("")) for f in fields])
    heads = F.array(*[F.octet_length(F.coalesce(F.col(f).cast("string"), F.lit(""))) + 1 for f in fields[:-1]]).cast("array<int>")
    rows = docs.select(F.col(id_col).alias("id"), whole.alias("whole"), heads.alias("heads"))
    section = T.StructType().add("field", "string").add("n_bytes", "long").add("n_tokens", "long")
    schema = T.StructType([T.StructField("id", rows.schema["id"].dataType)])
    schema.add("n_tokens", "long").add("n_crossing", "long").add("sections", T.ArrayType(section))

    def convert(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder, sizes = _encoder(ranks.value)
        for batch in batches:
            data, offsets = text_bytes(batch.column(1))
            heads = batch.column(2).flatten().to_numpy(zero_copy_only=False).reshape(len(batch), len(fields) - 1)
            found, spans, totals, crossings = [], [], [], []
            for text, head, a, b in zip(batch.column(1).to_pylist(), heads, offsets[:-1], offsets[1:]):
                ends = np.cumsum(head)
                skip = int(ends[-1]) if len(ends) else 0
                lines = np.flatnonzero(data[a + skip : b] == 10) + skip + 1
                section_ends = np.concatenate([ends, lines, [b - a]]).astype(np.int64)
                tokens = np.cumsum(sizes[encoder.encode_to_numpy(text, disallowed_special=())])
                counts, crossing = allocated(tokens, section_ends, rule)
                found.append(counts[: len(section_ends)])
                spans.append(np.diff(section_ends, prepend=0))
                totals.append(len(tokens))
                crossings.append(crossing)
            bounds = np.cumsum([0, *map(len, found)])
            places = np.arange(bounds[-1]) - np.repeat(bounds[:-1], np.diff(bounds))
            names = pa.array(fields).take(pa.array(np.minimum(places, len(fields) - 1)))
            none = np.zeros(0, np.int64)
            sections = pa.StructArray.from_arrays(
                [names, pa.array(np.concatenate([none, *spans])), pa.array(np.concatenate([none, *found]))],
                names=["field", "n_bytes", "n_tokens"],
            )
            yield pa.RecordBatch.from_arrays(
                [
                    batch.column(0),
                    pa.array(totals, pa.int64()),
                    pa.array(crossings, pa.int64()),
                    pa.ListArray.from_arrays(pa.array(bounds.astype(np.int32)), sections),
                ],
                names=schema.names,
            )

    return rows.mapInArrow(convert, schema)
