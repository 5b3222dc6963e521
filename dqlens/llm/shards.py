"""Sharding along a Hilbert curve, so that files can be skipped by several columns at once.

Each chosen column is cut into ranges that hold about as many rows each. A row's ranges are a cell
of a grid, and a Hilbert curve visits all cells such that neighbours on the curve are neighbours in
the grid. Runs of rows along the curve become shards. Each then covers a small range of every column.
"""

from __future__ import annotations

from itertools import accumulate

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from dqlens.llm.storage import Workspace

# Rows of one cell are numbered in parts of about so many, as a cell may hold any share of the rows.
PART_ROWS = 1_000_000


def hilbert_index(cell: tuple[int, ...], bits: int) -> int:
    """Place of a grid cell on the Hilbert curve; each coordinate has ``bits`` bits.

    From the highest bit down, undo the turns and reflections that the curve makes in the cells it
    has entered, then read the Gray code of the remaining bits across all coordinates.
    """
    x = list(cell)
    for bit in reversed(range(1, bits)):
        low = (1 << bit) - 1
        for i in range(len(x)):
            if x[i] >> bit & 1:
                x[0] ^= low
            else:
                swap = (x[0] ^ x[i]) & low
                x[0] ^= swap
                x[i] ^= swap
    gray = 0
    for bit in reversed(range(bits)):
        for value in x:
            gray = gray << 1 | value >> bit & 1
    index = 0
    while gray:
        index ^= gray
        gray >>= 1
    return index


def _comparable(df: DataFrame, column: str) -> Column:
    """Texts as they are, other values as numbers in the same order; NULL comes first."""
    kind = df.schema[column].dataType
    if isinstance(kind, T.BinaryType):
        return F.coalesce(F.hex(column), F.lit(""))
    if isinstance(kind, T.StringType):
        return F.coalesce(F.col(column), F.lit(""))
    if isinstance(kind, T.DateType):
        return F.coalesce(F.unix_date(column).cast("double"), F.lit(float("-inf")))
    return F.coalesce(F.col(column).cast("double"), F.lit(float("-inf")))


def _text_cuts(work: Workspace, rows: DataFrame, axis: str, ranges: int) -> list[str]:
    """The greatest text of each range but the last, where ranges hold about as many rows each.

    Distinct texts are sorted with their counts, so one that many rows share is a row like others.
    """
    ranged = rows.groupBy(axis).agg(F.count("*").alias("n")).repartitionByRange(axis)
    counts = work.keep(ranged.withColumn("part", F.spark_partition_id()))
    parts = counts.groupBy("part").agg(F.sum("n").alias("rows"))
    starts = parts.select("part", (F.sum("rows").over(Window.orderBy("part")) - F.col("rows")).alias("start"), F.sum("rows").over(Window.partitionBy()).alias("total"))
    before = F.sum("n").over(Window.partitionBy("part").orderBy(axis)) - F.col("n")
    placed = counts.withColumn("before", before).join(F.broadcast(starts), "part")
    greatest = placed.groupBy(F.expr(f"(start + before) * {ranges} div total").alias("range")).agg(F.max(axis).alias("text"))
    found = {r["range"]: r["text"] for r in greatest.collect()}
    return list(accumulate((found.get(k) for k in range(ranges - 1)), lambda last, text: last if text is None else text)) if found else []


def curve_shards(
    docs: DataFrame,
    shards: int,
    by: tuple[str, ...],
    id_col: str = "doc_id",
    text_col: str = "text",
    bits: int = 4,
) -> DataFrame:
    """Per row: ``id``, ``size``, ``text_crc32``, ``shard``, ``slot`` and its place on the ``curve``.

    ``by`` names the columns of the grid; the size counts as a further one. All columns together have 16
    bits at most, so that the grid's cells can be counted on the driver. Row counts of shards
    differ by one at most. Slots count from 0 in each shard, along the curve. ``size`` is the text's
    UTF-8 bytes plus 16, and a NULL text has none. Repeated rows are rows like others. Ties on the
    curve are ordered by a hash of the id, then by id.
    """
    if bits * (len(by) + 1) > 16:
        raise ValueError(f"{bits} bits for each of {len(by) + 1} columns make a grid of too many cells")
    work = Workspace(docs.sparkSession, "curve_shards")
    rows = work.keep(
        docs.select(
            F.col(id_col).alias("id"),
            (F.coalesce(F.octet_length(text_col), F.lit(0)) + 16).cast("long").alias("size"),
            F.crc32(F.coalesce(F.col(text_col), F.lit("")).cast("binary")).alias("text_crc32"),
            *[_comparable(docs, c).alias(f"by_{i}") for i, c in enumerate(by)],
        )
    )
    axes = [f"by_{i}" for i in range(len(by))] + ["size"]
    ranges = 1 << bits
    texts = [a for a in axes if isinstance(rows.schema[a].dataType, T.StringType)]
    shares = [k / ranges for k in range(1, ranges)]
    numbers = rows.agg(*[F.percentile_approx(a, shares).alias(a) for a in axes if a not in texts]).first()
    cuts = {a: _text_cuts(work, rows, a, ranges) if a in texts else numbers[a] or [] for a in axes}

    def cuts_below(axis: str) -> Column:
        all_cuts = F.lit(cuts[axis]).cast("array<string>" if axis in texts else "array<double>")
        return F.size(F.filter(all_cuts, lambda cut: cut < F.col(axis)))

    cell = sum((cuts_below(a) * (1 << bits * i) for i, a in enumerate(axes)), F.lit(0)).cast("int")
    celled = work.keep(rows.select("id", "size", "text_crc32", cell.alias("cell")))
    curve = docs.sparkSession.createDataFrame(
        [
            (r["cell"], hilbert_index(tuple(r["cell"] >> bits * i & ranges - 1 for i in range(len(axes))), bits), r["n"] // PART_ROWS + 1)
            for r in celled.groupBy("cell").agg(F.count("*").alias("n")).collect()
        ],
        "cell int, curve long, parts long",
    )
    part = F.pmod(F.xxhash64("id", "text_crc32", "size"), F.col("parts")).cast("int")
    placed = celled.join(F.broadcast(curve), "cell").withColumn("part", part)
    # One row for each part of a cell.
    before = Window.orderBy("curve", "part")
    counts = placed.groupBy("curve", "part").agg(F.count("*").alias("n"))
    starts = counts.withColumns({"start": F.sum("n").over(before) - F.col("n"), "total": F.sum("n").over(Window.partitionBy())})
    within = Window.partitionBy("curve", "part").orderBy("id", "text_crc32", "size")
    place = F.col("start") + F.row_number().over(within) - 1
    numbered = placed.join(F.broadcast(starts.drop("n")), ["curve", "part"]).withColumn("place", place)
    numbered = numbered.withColumn("shard", F.expr(f"cast(place * {shards} div total as int)"))
    return numbered.select(
        "id",
        "size",
        "text_crc32",
        "shard",
        F.expr(f"place - (shard * total + {shards - 1}) div {shards}").alias("slot"),
        "curve",
    )


def write_shards(docs: DataFrame, placed: DataFrame, path: str, id_col: str = "doc_id") -> None:
    """Write ``docs`` to one folder for each shard, in slot order, with all their columns.

    ``placed`` comes from :func:`curve_shards`; ids must be unique.
    """
    places = placed.select(F.col("id").alias(id_col), "shard", "slot")
    (
        docs.join(places, id_col)
        .repartition("shard")
        .sortWithinPartitions("shard", "slot")
        .write.partitionBy("shard")
        .parquet(path)
    )
