"""Near-duplicate documents by a chosen-path similarity join on word runs.

A document is the set of its distinct word runs. Two documents are linked if the Jaccard
similarity of their sets reaches a threshold. A component holds all documents that can be reached
from each other over links.

The links are found without comparing all pairs:

1. Documents with equal sets form a class, and only the class goes on.
2. Each class gets minwise tokens: for each of many hash functions, the smallest hash in its set.
   Two classes have the same token with a probability equal to their similarity.
3. Independent trees branch on selected tokens. Classes that share a path of tokens form a node.
   In a node, classes are first compared with a pivot. Confirmed links join them into components,
   so a large group of copies costs a few comparisons a copy, not one a pair.
4. Nodes whose classes are still in several components go on. One with too many classes branches
   again, in two ways, each with tokens that nothing else uses. Similar classes that part in one
   still meet in the other or in other trees.
   Then the full sets of a node's likely pairs meet in one task, which compares them all.

A comparison counts the common runs of both full sets. Tokens only choose what is compared.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from dqlens.llm.components import connected_components
from dqlens.llm.storage import Workspace
from dqlens.llm.text import blocks, mixed, text_bytes, word_runs, words

# A node that is too large branches in so many ways.
WAYS = 2
# So many hash functions leave two bits each of their smallest value, in pairs of columns.
SKETCHES = 128
SKETCH = ("low_1", "high_1", "low_2", "high_2")
# Up to so many ids are sent to all executors; more are joined by a shuffle.
BROADCAST_IDS = 200_000
# Larger nodes are compared in blocks of so many classes, each block with each.
BLOCK_CLASSES = 1000
_RUNS_TOGETHER = 4096
# Rounds in which every class is compared with one other of its node.
PIVOTS = 3


def distinct_runs(runs: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The sorted distinct runs of each text, end to end, and their offsets."""
    sets = [np.unique(runs[a:b]) for a, b in zip(offsets[:-1], offsets[1:])]
    return np.concatenate([*sets, np.zeros(0, np.uint64)]), np.cumsum([0, *map(len, sets)])


def _set_batches(width: int, count: int):
    """Per text: the size of its set, two hashes that name the set, ``count`` tokens and a sketch."""
    factors = np.random.default_rng(11).integers(0, 1 << 63, max(SKETCHES, count), dtype=np.uint64)
    factors = factors * np.uint64(2) + np.uint64(1)

    def convert(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            data, offsets = text_bytes(batch.column(1))
            for first, last in blocks(offsets):
                start = offsets[first]
                hashes, bounds = words(data[start : offsets[last]], offsets[first : last + 1] - start)
                runs, bounds = distinct_runs(*word_runs(hashes, bounds, width))
                sizes = np.diff(bounds)
                full = np.flatnonzero(sizes)
                at = bounds[:-1][full]
                names = np.zeros((2, last - first), np.uint64)
                tokens = np.zeros((last - first, count), np.int32)
                bits = np.zeros((2, last - first, SKETCHES), np.uint8)
                if len(full):
                    names[0, full] = np.add.reduceat(mixed(runs), at)
                    names[1, full] = np.add.reduceat(mixed(runs + np.uint64(1)), at)
                    scaled = np.empty_like(runs)
                    for k, factor in enumerate(factors):
                        np.multiply(runs, factor, out=scaled)
                        least = np.minimum.reduceat(scaled, at)
                        least = mixed(least)
                        if k < SKETCHES:
                            bits[0, full, k] = least & np.uint64(1)
                            bits[1, full, k] = (least >> np.uint64(1)) & np.uint64(1)
                        if k < count:
                            tokens[full, k] = (least >> np.uint64(32)).astype(np.uint32).view(np.int32)
                sketch = np.packbits(bits, axis=2).view(np.int64)
                yield pa.RecordBatch.from_arrays(
                    [
                        batch.column(0).slice(first, last - first),
                        pa.array(sizes),
                        pa.array(names[0].view(np.int64)),
                        pa.array(names[1].view(np.int64)),
                        pa.ListArray.from_arrays(
                            pa.array(np.arange(0, tokens.size + 1, count, dtype=np.int32)), pa.array(tokens.ravel())
                        ),
                        *[pa.array(sketch[k, :, half].copy()) for half in range(2) for k in range(2)],
                    ],
                    names=["id", "size", "name_1", "name_2", "tokens", *SKETCH],
                )

    return convert


def _run_batches(width: int):
    """Per text: its sorted distinct runs."""

    def convert(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            data, offsets = text_bytes(batch.column(1))
            for first, last in blocks(offsets):
                start = offsets[first]
                hashes, bounds = words(data[start : offsets[last]], offsets[first : last + 1] - start)
                runs, bounds = distinct_runs(*word_runs(hashes, bounds, width))
                lists = pa.ListArray.from_arrays(pa.array(bounds.astype(np.int32)), pa.array(runs.view(np.int64)))
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0).slice(first, last - first), lists], names=["id", "runs"]
                )

    return convert


def _linked(runs: pa.Array, percent: int) -> np.ndarray:
    """For each of some sets, the first one that it can reach over links, by comparing them all.

    Common runs are counted as a matrix product, over the runs that more than one set has.
    """
    sizes = runs.value_lengths().to_numpy()
    owner = np.repeat(np.arange(len(runs)), sizes)
    _, run, times = np.unique(runs.flatten().to_numpy(), return_inverse=True, return_counts=True)
    several = times[run] > 1
    run, owner = (np.cumsum(times > 1) - 1)[run[several]], owner[several]
    order = np.argsort(run, kind="stable")
    run, owner = run[order], owner[order]
    common = np.zeros((len(runs), len(runs)), np.float32)
    for first in range(0, int(run[-1]) + 1 if len(run) else 0, _RUNS_TOGETHER):
        part = slice(*np.searchsorted(run, [first, first + _RUNS_TOGETHER]))
        holds = np.zeros((len(runs), _RUNS_TOGETHER), np.float32)
        holds[owner[part], run[part] - first] = 1
        common += holds @ holds.T
    links = 100 * common >= percent * (sizes[:, None] + sizes[None, :] - common)
    np.fill_diagonal(links, True)
    labels = np.arange(len(runs))
    while True:
        lower = np.where(links, labels[None, :], len(runs)).min(axis=1)
        if (lower == labels).all():
            return labels
        labels = lower


def _link_batches(percent: int):
    """Links that join the components of each unit, from rows sorted by unit: unit, id and runs."""

    def convert(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        waiting = None

        def links(rows: pa.RecordBatch, bounds: np.ndarray) -> pa.RecordBatch:
            ends = [np.zeros((2, 0), np.int64)]
            for a, b in zip(bounds[:-1], bounds[1:]):
                labels = _linked(rows.column(2).slice(a, b - a), percent)
                other = np.flatnonzero(labels != np.arange(b - a))
                ends.append(np.stack([labels[other], other]) + a)
            return pa.RecordBatch.from_arrays(
                [rows.column(1).take(pa.array(end)) for end in np.concatenate(ends, axis=1)], names=["a", "b"]
            )

        for batch in batches:
            if waiting is not None:
                batch = pa.Table.from_batches([waiting, batch]).combine_chunks().to_batches()[0]
            unit = batch.column(0).to_numpy()
            bounds = np.append(np.flatnonzero(np.append(True, unit[1:] != unit[:-1])), len(unit))
            yield links(batch, bounds[:-1])
            waiting = batch.slice(bounds[-2])
        if waiting is not None:
            yield links(waiting, np.array([0, len(waiting)]))

    return convert


def _roots(classes: DataFrame, trees: int) -> DataFrame:
    """The first node of each tree for each class, where two or more meet."""
    paths = F.transform(F.sequence(F.lit(0), F.lit(trees - 1)), lambda k: F.xxhash64(k, F.get("tokens", k)))
    members = classes.select("id", F.posexplode(paths).alias("tree", "node"))
    shared = members.groupBy("node").agg(F.count("*").alias("n")).where("n > 1").select("node")
    return members.join(shared, "node")


def _leaves(members: DataFrame, node_size: int, depth: int, work: Workspace) -> DataFrame:
    """``members`` with nodes of more than ``node_size`` classes branched again, ``depth`` times at most.

    ``path`` holds the tokens that a class follows in its tree, ``depth`` for each way.
    """
    done = None
    for level in range(depth + 1):
        sizes = members.groupBy("node").agg(F.count("*").alias("n")).where("n > 1")
        shared = work.keep(members.join(sizes, "node"))
        small = (shared if level == depth else shared.where(F.col("n") <= node_size)).drop("n")
        done = small if done is None else done.unionByName(small)
        large = shared.where(F.col("n") > node_size).drop("n")
        if level == depth or large.isEmpty():
            return done
        if level == 0:
            ways = [F.slice("path", 1 + way * depth, depth) for way in range(WAYS)]
            large = large.withColumn("path", F.explode(F.array(*ways)))
        members = large.withColumn("node", F.xxhash64("node", F.get("path", F.lit(level))))


def near_duplicates(
    docs: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    width: int = 5,
    percent: int = 80,
    trees: int = 16,
    node_size: int = 64,
    depth: int = 3,
) -> DataFrame:
    """One row per document: ``id``, ``n_shingles``, ``component_id`` and ``kept``.

    Words are runs of bytes that are not white space, A to Z in lower case. A document's set holds
    its runs of ``width`` words; one with fewer words, but not none, has a single run. Documents
    are linked if 100 * common runs >= ``percent`` * all runs of both. ``component_id`` is the
    smallest id that can be reached, and ``kept`` marks the document that has it.

    A NULL or empty text has no runs and no links. Repeated rows are equal documents. A row with a
    NULL id is never the smallest of its component, so it isn't kept unless it is alone; then its
    component is NULL. Other columns of ``docs`` are ignored.

    A pair at a threshold of 80 percent shares a token with a probability of 0.8, so 16 trees leave one
    in 10^11 unseen at their roots. Where all its nodes branch three times, they leave one in 3 million.
    """
    spark = docs.sparkSession
    work = Workspace(spark, "near_duplicates")
    # A root for each tree, then the tokens of all its ways.
    branches = WAYS * depth
    texts = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    id_field = T.StructField("id", texts.schema["id"].dataType)
    long, ints = T.LongType(), T.ArrayType(T.IntegerType())
    fields = [("size", long), ("name_1", long), ("name_2", long), ("tokens", ints), *[(c, long) for c in SKETCH]]
    sets = work.keep(
        texts.mapInArrow(_set_batches(width, trees * (1 + branches)), T.StructType([id_field, *[T.StructField(*f) for f in fields]]))
    )
    classes = work.keep(
        sets.where("size > 0 AND id IS NOT NULL")
        .groupBy("name_1", "name_2", "size")
        .agg(F.min("id").alias("id"), *[F.any_value(c).alias(c) for c in ("tokens", *SKETCH)])
    )

    # Two bits of an unequal token differ three times in four. A pair at the threshold differs so often
    # on average; the limit is 5 deviations more.
    unlike = 0.75 * (1 - percent / 100)
    most = int(SKETCHES * unlike + 5 * (SKETCHES * unlike * (1 - unlike)) ** 0.5) + 1

    def likely(a: str, b: str):
        differ = [F.col(f"{a}.{c}").bitwiseXOR(F.col(f"{b}.{c}")) for c in SKETCH]
        count = F.bit_count(differ[0].bitwiseOR(differ[1])) + F.bit_count(differ[2].bitwiseOR(differ[3]))
        sizes = (F.col(f"{a}.size"), F.col(f"{b}.size"))
        return (
            (F.col(f"{a}.component") != F.col(f"{b}.component"))
            & (count <= most)
            & (100 * F.least(*sizes) >= percent * F.greatest(*sizes))
        )

    def ordered(pairs: DataFrame) -> DataFrame:
        return work.keep(pairs.select(F.least("m.id", "p.id").alias("a"), F.greatest("m.id", "p.id").alias("b")).distinct())

    def run_sets(ids: DataFrame) -> DataFrame:
        """The distinct runs of the documents with these ids."""
        ids = work.keep(ids.distinct())
        if ids.count() <= BROADCAST_IDS:
            ids = F.broadcast(ids)
        return (
            texts.join(ids, "id", "left_semi")
            .mapInArrow(_run_batches(width), T.StructType([id_field, T.StructField("runs", T.ArrayType(long))]))
            .groupBy("id")
            .agg(F.any_value("runs").alias("runs"))
        )

    def confirmed(pairs: DataFrame) -> DataFrame:
        """The pairs whose full sets reach the threshold."""
        runs = work.keep(run_sets(pairs.select(F.col("a").alias("id")).union(pairs.select("b"))))
        both = pairs.join(runs.toDF("a", "runs_a"), "a").join(runs.toDF("b", "runs_b"), "b")
        common = F.size(F.array_intersect("runs_a", "runs_b"))
        either = F.size("runs_a") + F.size("runs_b") - common
        return both.where(100 * common >= percent * either).select("a", "b")

    def apart(rows: DataFrame, components: DataFrame) -> DataFrame:
        """Members of nodes whose classes are in several components, with these components."""
        labels = components.select(F.col("node").alias("id"), "component")
        rows = rows.drop("component").join(labels, "id", "left").withColumn("component", F.coalesce("component", "id"))
        nodes = rows.groupBy("node").agg(F.min("component").alias("low"), F.max("component").alias("high"))
        return work.keep(rows.join(nodes.where("low < high").select("node"), "node"))

    path = F.slice("tokens", trees + 1 + F.col("tree") * branches, branches).alias("path")
    members = _roots(classes, trees).join(classes.select("id", "size", F.col("id").alias("component"), "tokens", *SKETCH), "id")
    members = work.keep(members.select("id", "node", "size", "component", path, *SKETCH))
    links = spark.createDataFrame([], T.StructType([T.StructField(c, id_field.dataType) for c in ("a", "b")]))
    components = links.toDF("node", "component")
    for number in range(PIVOTS):
        order = F.col("id") if number == 0 else F.xxhash64("node", "id", F.lit(number))
        pivots = members.groupBy("node").agg(F.min_by(F.struct("id", "size", "component", *SKETCH), order).alias("p"))
        pairs = ordered(members.alias("m").join(pivots.select("node", "p.*").alias("p"), "node").where(likely("m", "p")))
        if pairs.isEmpty():
            break
        links = work.keep(links.union(confirmed(pairs)))
        components = connected_components(links, work)
        members = apart(members, components)

    # Of the nodes that are left, only classes with a likely partner are compared, on their full sets.
    leaves = _leaves(members, node_size, depth, work)
    partnered = leaves.alias("m").join(leaves.alias("p"), (F.col("m.node") == F.col("p.node")) & likely("m", "p"), "left_semi")
    partnered = work.keep(partnered.select("node", "id"))
    blocks_of = partnered.groupBy("node").agg(F.ceil(F.count("*") / BLOCK_CLASSES).cast("int").alias("blocks"))
    own = F.pmod(F.xxhash64("id"), F.col("blocks")).cast("int")
    units = partnered.join(blocks_of, "node").select(
        "id",
        F.explode(
            F.transform(
                F.sequence(F.lit(0), F.col("blocks") - 1),
                lambda other: F.xxhash64("node", F.least(own, other), F.greatest(own, other)),
            )
        ).alias("unit"),
    )
    ends = T.StructType([T.StructField(c, id_field.dataType) for c in ("a", "b")])
    compared = units.join(run_sets(partnered.select("id")), "id").select("unit", "id", "runs")
    more = work.keep(
        compared.repartition("unit").sortWithinPartitions("unit", "id").mapInArrow(_link_batches(percent), ends).distinct()
    )
    if not more.isEmpty():
        components = connected_components(links.union(more), work)

    of_class = classes.select("name_1", "name_2", "id").join(components.withColumnRenamed("node", "id"), "id", "left")
    of_class = of_class.select("name_1", "name_2", F.coalesce("component", "id").alias("component_id"))
    return (
        sets.select("id", "size", "name_1", "name_2")
        .join(of_class, ["name_1", "name_2"], "left")
        .select(
            "id",
            F.col("size").alias("n_shingles"),
            F.coalesce("component_id", "id").alias("component_id"),
        )
        .withColumn("kept", F.col("id").eqNullSafe(F.col("component_id")))
    )
