"""Data-quality checks over any DataFrame.

A check returns its violation rows; no rows means the check passes. Every check drops
NULL values before any shuffle, because NULL never violates uniqueness, accepted values or
a relationship, and leaving NULLs in would route them all to one task.
"""

from __future__ import annotations

import datetime as _dt
from collections.abc import Iterable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from dqlens.functions.columns import shift, ts_literal


def _col(df: DataFrame, column: str | Column) -> Column:
    return df[column] if isinstance(column, str) else column


def check_unique(df: DataFrame, column: str) -> DataFrame:
    """One ``(value, n_records)`` row per non-NULL value held by two or more rows.

    Map-side partial counts keep a hot value from landing whole on one task.
    """
    c = df[column]
    return (
        df.where(c.isNotNull())
        .groupBy(c.alias(column))
        .agg(F.count(F.lit(1)).alias("n_records"))
        .where(F.col("n_records") > 1)
    )


def check_not_null(df: DataFrame, column: str) -> DataFrame:
    """Every row whose ``column`` is NULL, unchanged and as often as stored."""
    return df.where(df[column].isNull())


def _accepted(values: Iterable) -> list:
    # A NULL in the list would make NOT IN return nothing at all; it is ignored instead.
    return [v for v in values if v is not None]


def outside_accepted(c: Column, values: Iterable) -> Column:
    """True for a non-NULL value outside ``values`` (exact comparison), else false."""
    allowed = _accepted(values)
    if not allowed:
        return c.isNotNull()
    return c.isNotNull() & ~c.isin(allowed)


def check_accepted_values(df: DataFrame, column: str, values: Iterable) -> DataFrame:
    """One ``(value, n_records)`` row per distinct non-NULL value outside ``values``.

    Comparison is exact (case and blanks matter). Numbers in ``values`` compare as numbers,
    so the same check serves text and numeric columns.
    """
    c = df[column]
    return (
        df.where(outside_accepted(c, values))
        .groupBy(c.alias(column))
        .agg(F.count(F.lit(1)).alias("n_records"))
    )


def check_relationships(child: DataFrame, column: str, parent: DataFrame, field: str) -> DataFrame:
    """Child rows whose non-NULL ``column`` matches no ``parent.field``.

    A left anti join: repeated or NULL parent keys neither multiply nor hide orphans, and
    each orphan row is returned once per stored copy.
    """
    keys = parent.select(parent[field].alias("__parent_key")).where(F.col("__parent_key").isNotNull())
    return child.where(child[column].isNotNull()).join(
        keys, child[column] == F.col("__parent_key"), "left_anti"
    )


def recency_threshold(as_of: _dt.datetime | str, datepart: str, interval: int) -> Column:
    """``as_of`` minus ``interval`` ``datepart`` units, as a zone-free timestamp."""
    return shift(ts_literal(as_of), datepart, -int(interval))


def check_recency(
    df: DataFrame,
    field: str,
    datepart: str,
    interval: int,
    as_of: _dt.datetime | str,
) -> DataFrame:
    """One ``(most_recent, threshold)`` row when the newest value is strictly older than
    ``as_of`` minus the interval; none otherwise.

    A DATE field counts as midnight of that day. An empty table or an all-NULL field passes,
    and future values count as recent.
    """
    newest = df.agg(F.max(F.col(field).cast("timestamp_ntz")).alias("most_recent"))
    return newest.select(
        "most_recent", recency_threshold(as_of, datepart, interval).alias("threshold")
    ).where(F.col("most_recent") < F.col("threshold"))


def check_predicate(df: DataFrame, violation: str | Column) -> DataFrame:
    """Rows for which the violation condition is true. A NULL outcome is no violation."""
    cond = F.expr(violation) if isinstance(violation, str) else violation
    return df.where(F.coalesce(cond, F.lit(False)))


def check_across(
    tables: dict[str, DataFrame],
    columns: Sequence[str],
    violation: str | Column,
    name_column: str = "table_name",
) -> DataFrame:
    """A rule checked over several relations stacked together.

    Each relation contributes ``(name_column, *columns)``; the stacked rows for which the
    violation holds are returned, repeats kept.
    """
    stacked = None
    for name, df in tables.items():
        part = df.select(F.lit(name).alias(name_column), *[df[c] for c in columns])
        stacked = part if stacked is None else stacked.unionByName(part)
    return check_predicate(stacked, violation)


def outcome(violations: Column, severity: Column) -> Column:
    """'pass' with no violations; otherwise 'warn' for severity 'warn', else 'fail'.

    NULL violations is not a pass, and a NULL severity means the default, 'error'.
    """
    return (
        F.when(violations == 0, F.lit("pass"))
        .when(severity == "warn", F.lit("warn"))
        .otherwise(F.lit("fail"))
    )


def check_severity(results: DataFrame, violations: str = "violations", severity: str = "severity") -> DataFrame:
    """Add ``outcome`` to check results that carry a violation count and a severity."""
    return results.withColumn("outcome", outcome(F.col(violations), F.col(severity)))
