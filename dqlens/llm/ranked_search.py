"""Ranked lexical search: the best documents for each of many queries, found without random access.

Documents are indexed once, by what each holds of the queries' terms. A task then takes a block of
documents and, for each query, reads the lists of its terms from the highest impact down. It keeps a
lower and an upper bound of every document's score: what was read, and what the unread ends of the
other lists could still add. Reading goes on until no other document can enter the best ``k`` and the
scores of these are final. The best of all blocks together are the result.

A term's share of a score is an integer, so scores don't depend on the order of reading:

    w * ((10^9 * tf) div (1000 * tf + 20 * m))    with   m = 50 + (50 * n * N) div L
    w = floor(1000 * ln((2 * N + 2) / (2 * df + 1)))

tf counts the term in the document, n the document's terms, df the documents with the term, N the
documents with any term, and L the terms of all documents.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.pandas.types import to_arrow_type

from dqlens.llm.storage import Workspace
from dqlens.llm.text import blocks, byte_set, text_bytes, words

# All but digits, Latin letters and characters outside ASCII.
SEPARATORS = byte_set((0x00, 0x2F), (0x3A, 0x40), (0x5B, 0x60), (0x7B, 0x7F))
# Queries are searched in rounds of so many terms, so that what each task is sent stays small.
ROUND_TERMS = 1 << 20
# Documents are ranked in blocks of about so many index entries.
BLOCK_ENTRIES = 1 << 21
# Lists are read down to a quarter of the highest impact, then to a quarter of that, and at last to their ends.
LEVELS = 8
# An impact is below 2^36: the weight of a term is below 2^15, its other factor at most 10^6.
_IMPACT_BITS = 36


def _rounds(queries: DataFrame) -> Iterator[tuple[list, list[np.ndarray]]]:
    """Ids and distinct terms of the queries, as many at a time as ``ROUND_TERMS`` allows."""
    ids, terms, size = [], [], 0
    for row in queries.toLocalIterator():
        found = np.unique(words(*text_bytes(pa.array([row.text], pa.string())), SEPARATORS)[0])
        if ids and size + len(found) > ROUND_TERMS:
            yield ids, terms
            ids, terms, size = [], [], 0
        ids.append(row.query)
        terms.append(found)
        size += len(found)
    if ids:
        yield ids, terms


def _entries(terms: np.ndarray):
    """Each document's number of terms, and which of the sorted ``terms`` it holds how often."""

    def convert(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            data, offsets = text_bytes(batch.column(1))
            for a, b in blocks(offsets):
                found, bounds = words(data[offsets[a] : offsets[b]], offsets[a : b + 1] - offsets[a], SEPARATORS)
                place = np.minimum(np.searchsorted(terms, found), len(terms) - 1)
                known = terms[place] == found
                doc = np.repeat(np.arange(b - a), np.diff(bounds))[known]
                entries, times = np.unique(doc * len(terms) + place[known], return_counts=True)
                doc, place = np.divmod(entries, len(terms))
                ends = pa.array(np.searchsorted(doc, np.arange(b - a + 1)), pa.int32())
                yield pa.RecordBatch.from_arrays(
                    [
                        batch.column(0).slice(a, b - a),
                        pa.array(np.diff(bounds)),
                        pa.ListArray.from_arrays(ends, pa.array(place, pa.int32())),
                        pa.ListArray.from_arrays(ends, pa.array(times)),
                    ],
                    names=["id", "n", "terms", "times"],
                )

    return convert


class ImpactLists:
    """The entries of a block of documents: a list for each term, the highest impact first."""

    def __init__(self, term: np.ndarray, doc: np.ndarray, impact: np.ndarray, n_terms: int, n_docs: int):
        keys = (term.astype(np.int64) << _IMPACT_BITS) - impact
        order = np.argsort(keys)
        keys = keys[order]
        self.n_docs = n_docs
        self.doc = doc[order]
        self.impact = impact[order].astype(np.float64)
        # The keys of a list lie below its term's own and at most the highest impact away.
        levels = int(impact.max(initial=0)) >> np.arange(0, 2 * LEVELS, 2)
        lists = np.arange(n_terms) << _IMPACT_BITS
        # Where reading stands before each round, and what the next entry of each list can add at most.
        self.read = np.array([*(np.searchsorted(keys, lists - level) for level in levels), np.searchsorted(keys, lists, "right")])
        last = self.read[-1]
        following = np.append(self.impact, 0.0)[np.minimum(self.read, len(keys))]
        self.ahead = np.where(self.read < last, following, 0.0)

    def best(self, terms: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
        """All documents that can be among the best ``k`` for the terms, with their final scores above 0.

        Scores are whole numbers below 2^53, so sums of doubles are exact.
        """
        lower = np.zeros(self.n_docs)
        seen = np.zeros((self.n_docs, (len(terms) + 7) // 8), np.uint8)
        read, ahead = self.read[:, terms].tolist(), self.ahead[:, terms]
        members = np.arange(self.n_docs)
        for done, until, unread in zip(read, read[1:], ahead[1:]):
            for t, (a, b) in enumerate(zip(done, until)):
                if a < b:
                    docs = self.doc[a:b]
                    lower[docs] += self.impact[a:b]
                    seen[docs, t >> 3] |= 1 << (t & 7)
            least = max(np.partition(lower[members], -k)[-k], 1.0) if len(members) > k else 1.0
            members = members[lower[members] + unread.sum() >= least]
            if len(members) <= 20 * k:
                # Few enough for exact upper bounds: a list adds nothing to a document that it has named already.
                missing = np.unpackbits(~seen[members], axis=1, count=len(terms), bitorder="little")
                rest = missing @ unread
                members, rest = (v[lower[members] + rest >= least] for v in (members, rest))
                if not rest.any():
                    break
        return members, lower[members]


def _searched(ids: pa.Array, queries: list[np.ndarray], weights: np.ndarray, n_docs: int, n_terms: int, k: int):
    """The best ``k`` documents of each block for each query."""

    def rank(block: pa.Table) -> pa.RecordBatch:
        block = block.combine_chunks()
        entries = block.column("terms").combine_chunks()
        doc = np.repeat(np.arange(len(block)), entries.value_lengths().to_numpy())
        term = entries.flatten().to_numpy()
        times = block.column("times").combine_chunks().flatten().to_numpy()
        # Python's whole numbers have no upper end; the product of three counts may pass 2^63.
        m = np.array([50 + 50 * n * n_docs // n_terms for n in block.column("n").to_pylist()], np.int64)
        lists = ImpactLists(term, doc, weights[term] * (10**9 * times // (1000 * times + 20 * m[doc])), len(weights), len(block))
        by_id = np.empty(len(block), np.int64)
        by_id[pc.sort_indices(block.column("id")).to_numpy()] = np.arange(len(block))
        found = []
        for number, terms in enumerate(queries):
            docs, scores = lists.best(terms, k)
            best = np.lexsort((by_id[docs], -scores))[:k]
            found.append((np.full(len(best), number), docs[best], scores[best]))
        number, docs, scores = (np.concatenate(column) for column in zip(*found))
        return pa.RecordBatch.from_arrays(
            [ids.take(pa.array(number)), block.column("id").combine_chunks().take(pa.array(docs)), pa.array(scores.astype(np.int64))],
            names=["query", "id", "score"],
        )

    def convert(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, entries = [], 0
        for batch in batches:
            held.append(batch)
            entries += len(batch.column(2).flatten())
            if entries >= BLOCK_ENTRIES:
                yield rank(pa.Table.from_batches(held))
                held, entries = [], 0
        if entries:
            yield rank(pa.Table.from_batches(held))

    return convert


def best_documents(
    docs: DataFrame,
    queries: DataFrame,
    k: int = 50,
    id_col: str = "doc_id",
    text_col: str = "text",
    query_id_col: str = "item_id",
    query_text_col: str = "text",
) -> DataFrame:
    """Per query its ``k`` best documents with a score above 0, or all if fewer: ``query``, ``rank``, ``id``, ``score``.

    Terms are runs of digits, Latin letters and characters outside ASCII, A to Z in lower case. Texts are
    read whole; NULL has no terms. Equal scores are ranked by ascending id, NULL last. Query rows that
    share an id are one query with the terms of all. Repeated document rows are ranked each. Queries
    without terms, and those of an empty table of documents, have no rows. Further columns are ignored.
    """
    work = Workspace(docs.sparkSession, "ranked_search")
    texts = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    asked = queries.groupBy(F.col(query_id_col).alias("query")).agg(F.concat_ws(" ", F.collect_list(query_text_col)).alias("text"))
    query_field = asked.schema["query"]
    entry_schema = T.StructType(
        [texts.schema["id"], T.StructField("n", T.LongType()), T.StructField("terms", T.ArrayType(T.IntegerType())),
         T.StructField("times", T.ArrayType(T.LongType()))]
    )
    found_schema = T.StructType([query_field, texts.schema["id"], T.StructField("score", T.LongType())])
    found = docs.sparkSession.createDataFrame([], found_schema)
    for ids, query_terms in _rounds(asked):
        terms = np.unique(np.concatenate(query_terms))
        if not len(terms):
            continue
        index = work.keep(texts.mapInArrow(_entries(terms), entry_schema))
        n_docs, n_terms = index.where("n > 0").agg(F.count("*"), F.coalesce(F.sum("n"), F.lit(0))).first()
        # One row for each term of this round, of which there are at most ROUND_TERMS.
        held = index.select(F.explode("terms").alias("term")).groupBy("term").count().toPandas()
        df = np.zeros(len(terms), np.int64)
        df[held["term"]] = held["count"]
        weights = np.floor(1000 * np.log((2 * n_docs + 2) / (2 * df + 1))).astype(np.int64)
        search = _searched(
            pa.array(ids, to_arrow_type(query_field.dataType)), [np.searchsorted(terms, t) for t in query_terms], weights, n_docs, n_terms, k
        )
        found = found.union(index.where(F.size("terms") > 0).mapInArrow(search, found_schema))
    ranked = Window.partitionBy("query").orderBy(F.desc("score"), F.asc_nulls_last("id"))
    return found.select("query", F.row_number().over(ranked).alias("rank"), "id", "score").where(F.col("rank") <= k)
