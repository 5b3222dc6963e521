"""Day selection over a history: the latest two days with data and the report window.

"Today" is the latest day *in the data* and "yesterday" the closest earlier day with data,
however far back; both are global, not per key. They are found by one aggregate over the
day column and used as a scalar subquery, so the main scan can still prune run_date
partitions at run time.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from dqlens.functions.columns import ts_literal


def one_per_key(df: DataFrame, key: str = "log_id", columns: list[str] | None = None, to_join: bool = False) -> DataFrame:
    """Keep one row per ``key``; rows sharing a key are copies (retried appends).

    Because copies are identical, this is a DISTINCT over the key and the wanted columns: a
    hash aggregate that drops local copies map-side, where a per-key ``first()`` of text
    columns would make Spark sort every row. Pass ``columns`` to prune before the shuffle:
    only those columns (and the key) travel. With ``to_join``, rows are dealt to tasks by ``key``
    alone, so that a join on it finds them in place instead of shuffling them again.
    """
    if columns is not None:
        keep = [key] + [c for c in columns if c != key]
        df = df.select(*keep)
    return (df.repartition(key) if to_join else df).distinct()


def last_two_days(df: DataFrame, day: Column) -> Column:
    """Scalar subquery: array ``[latest day, previous day]`` of ``day`` over ``df``.

    The set of distinct days is bounded by the calendar, so it is collected inside one
    aggregate. Elements are NULL when missing; use ``F.get(arr, 0)`` / ``F.get(arr, 1)``.
    """
    return df.select(day.alias("__day")).where(F.col("__day").isNotNull()).agg(
        F.slice(F.sort_array(F.collect_set("__day"), asc=False), 1, 2).alias("__days")
    ).scalar()


def day_pair(df: DataFrame, day: Column) -> tuple[Column, Column]:
    """(latest day, previous day) of ``df`` as two Columns backed by one scalar subquery."""
    days = last_two_days(df, day)
    return F.get(days, 0), F.get(days, 1)


def latest_two_days(
    log: DataFrame,
    ts: str = "check_timestamp",
    day_col: str = "run_date",
    key: str | None = None,
) -> DataFrame:
    """Label the rows of the latest day with data 'latest' and of the previous one 'previous'.

    The day is ``day_col`` when the log stores it (a partition column, so the filter prunes),
    else the date of ``ts``. With ``key``, rows are reduced to one per key after the day
    filter and before labelling, so only the two days' rows are shuffled.
    """
    day = F.col(day_col) if day_col in log.columns else F.to_date(F.col(ts))
    latest, previous = day_pair(log, day)
    rows = log.where(day.isin(latest, previous))
    if key is not None:
        rows = one_per_key(rows, key)
    return rows.withColumn("__day", day).withColumn(
        "day_label", F.when(F.col("__day") == latest, F.lit("latest")).otherwise(F.lit("previous"))
    )


def date_spine(
    spark,
    history: DataFrame,
    as_of: _dt.datetime | str,
    days: int = 7,
    ts: str = "check_timestamp",
) -> DataFrame:
    """Dates ``date(as_of) + 1 - k`` for k = 0 .. days-1, without those after the latest date
    of ``ts`` in ``history`` (none if the history is empty).

    The window follows the clock: with current data it holds days-1 dates, and none when
    the data is days-1 or more days old.
    """
    newest = history.agg(F.max(F.to_date(F.col(ts))).alias("__newest")).scalar()
    start = F.date_add(F.to_date(ts_literal(as_of)), 1)
    return (
        spark.range(days)
        .select(F.date_sub(start, F.col("id").cast("int")).alias("run_date"))
        .where(F.col("run_date") <= newest)
    )
