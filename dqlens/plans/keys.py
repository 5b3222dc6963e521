"""Discovery of keys: the smallest sets of columns that identify the rows of a table."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dqlens.sources.tables import store_table

# Any two of so many rows that agree rule a set out before the whole table is grouped by it.
PROBE_ROWS = 50_000
_ROWS_PER_TASK = 250_000


def _tasks(rows: DataFrame, times: int = 1) -> int:
    """Among how many tasks to deal ``rows``. Their number counts, as columns that compress well hide how much memory they take."""
    most = int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return min(most, 1 + rows.count() * times // _ROWS_PER_TASK)


def repeating_sets(rows: DataFrame, sets: list[frozenset[str]]) -> DataFrame:
    """The places in ``sets``, as ``__set``, of those in all of whose columns some two rows agree, from one pass over the rows."""
    columns = sorted(frozenset.union(*sets))
    # Each row once for each set, without the columns that the set leaves out.
    views = [F.struct(F.lit(i).alias("__set"), *[F.when(F.lit(c in s), F.col(c)).alias(c) for c in columns]) for i, s in enumerate(sets)]
    # Few rows agree, so counting them before the shuffle would fill the memory of a task and save nothing.
    dealt = rows.select(F.inline(F.array(*views))).repartition(_tasks(rows, len(sets)), "__set", *columns)
    repeated = dealt.groupBy("__set", *columns).agg(F.count("*").alias("__n")).where("__n > 1")
    return repeated.select("__set").distinct()


def _repeating(rows: DataFrame, sets: list[frozenset[str]]) -> set[frozenset[str]]:
    return {sets[r["__set"]] for r in repeating_sets(rows, sets).collect()}


def minimal_keys(rows: DataFrame) -> list[frozenset[str]]:
    """All keys of ``rows`` that hold no smaller key. The rows must differ from each other.

    Sets of one column are tried first, then sets of two, and so on. A set is tried only if none of its
    subsets is a key. Only yes or no for each set passes through the driver.
    """
    keys: list[frozenset[str]] = []
    level = [frozenset([c]) for c in rows.columns]
    while level:
        open_sets = _repeating(rows.limit(PROBE_ROWS), level)
        left = [s for s in level if s not in open_sets]
        open_sets |= _repeating(rows, left) if left else set()
        keys += [s for s in level if s not in open_sets]
        wider = {s | {c} for s in open_sets for c in rows.columns if c not in s}
        level = [s for s in wider if all(s - {c} in open_sets for c in s)]
    return keys


def candidate_keys(tables: dict[str, DataFrame], folder: str) -> DataFrame:
    """Per table and key: ``table_name``, ``key_columns`` in order, and ``has_nulls``, whether any of them is ever NULL.

    Equal rows count as one, and NULL equals NULL. A table of at most one row has the empty key. The
    distinct rows of each table are stored under ``folder``, as several passes read them.
    """
    found = []
    for name, df in tables.items():
        rows = store_table(df.repartition(_tasks(df), *df.columns).distinct(), f"{folder}/{name}")
        nulls = rows.agg(F.count("*"), *[F.count_if(F.col(c).isNull()) for c in rows.columns]).first()
        holes = {c for c, n in zip(rows.columns, nulls[1:]) if n}
        keys = minimal_keys(rows) if nulls[0] > 1 else [frozenset()]
        found += [(name, sorted(key), not holes.isdisjoint(key)) for key in keys]
    spark = next(iter(tables.values())).sparkSession
    return spark.createDataFrame(found, "table_name string, key_columns array<string>, has_nulls boolean")
