"""Checks kept up to date day by day, from what earlier days left behind instead of their rows.

Of each day, the job stores row counts, failed rows and the newest timestamps per check, and for checks
on repeated or unexpected values how often the day had each. Such figures of several days add up to those
of the whole table.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from dqlens.functions.columns import shift
from dqlens.operators.checks import outcome, outside_accepted

_STORED = "test_unique_id string, value string, failed long, records long, newest timestamp_ntz, day date"
_COUNTED = ("unique", "accepted_values", "relationships")


def _figures(check_id: str, value: Column, failed: Column, records: Column, newest: Column) -> Column:
    return F.struct(
        F.lit(check_id).alias("test_unique_id"),
        value.cast("string").alias("value"),
        failed.cast("long").alias("failed"),
        records.cast("long").alias("records"),
        newest.cast("timestamp_ntz").alias("newest"),
    )


def _day_figures(rows: DataFrame, tables: dict[str, DataFrame], checks: list[dict], day_col: str) -> DataFrame:
    """What later days need of each day of ``rows``."""
    null, day = F.lit(None), F.col(day_col).alias("day")
    aggs, totals, counted, parents = [F.count("*").alias("n")], [], [], []
    for i, chk in enumerate(checks):
        kind, check_id, column = chk["check_kind"], chk["test_unique_id"], chk["column_name"]
        failed, newest = F.lit(0), null
        if kind == "not_null":
            aggs.append(F.count_if(F.col(column).isNull()).alias(f"f{i}"))
            failed = F.col(f"f{i}")
        elif kind == "expression":
            aggs.append(F.count_if(F.expr(chk["predicate"])).alias(f"f{i}"))
            failed = F.col(f"f{i}")
        elif kind == "recency":
            aggs.append(F.max(F.col(chk["recency_field"]).cast("timestamp_ntz")).alias(f"f{i}"))
            newest = F.col(f"f{i}")
        elif kind in _COUNTED:
            value = F.col(column)
            if kind == "accepted_values":
                value = F.when(outside_accepted(value, chk["accepted_values"] or []), value)
            counted.append(_figures(check_id, value, F.lit(1), F.lit(0), null))
        if kind == "relationships" and chk["parent_table"] in tables:
            keys = tables[chk["parent_table"]].select(F.lit(check_id).alias("test_unique_id"), F.col(chk["parent_column"]).cast("string").alias("value"))
            parents.append(keys.where("value IS NOT NULL").distinct())
        totals.append(_figures(check_id, null, failed, F.col("n"), newest))
    found = rows.groupBy(day).agg(*aggs).select("day", F.inline(F.array(*totals)))
    if not counted:
        return found
    values = rows.select(day, F.inline(F.array(*counted))).where("value IS NOT NULL")
    values = values.groupBy("day", "test_unique_id", "value").agg(
        F.sum("failed").alias("failed"), F.sum("records").alias("records"), F.max("newest").alias("newest")
    )
    for keys in parents:
        values = values.join(keys, ["test_unique_id", "value"], "left_anti")
    return found.unionByName(values)


def record_days(
    rows: DataFrame, tables: dict[str, DataFrame], checks: list[dict], path: str, day_col: str
) -> None:
    """Store at ``path`` what later days need of the days in ``rows``; all rows of a day come together.

    A day that is delivered again replaces what was stored of it, so it counts once. Rows without a day are
    a day of their own. ``tables`` are those that relationships checks refer to, and count whole.
    """
    if not checks:
        return
    figures = _day_figures(rows, tables, checks, day_col).hint("rebalance", "day")
    writer = figures.write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
    writer.partitionBy("day").parquet(path)


def totals_by_day(spark: SparkSession, path: str, tables: dict[str, DataFrame], checks: list[dict]) -> DataFrame:
    """Per day stored at ``path`` and check: the check's result over all rows up to that day, as of its end.

    Columns: day, test_unique_id, violations, no_of_records, no_of_records_failed, outcome. Rows without a
    day count from the first day on. Counts are NULL for checks of an unknown kind, and violations and failed
    rows for those whose parent table isn't in ``tables``.
    """
    result = "day date, test_unique_id string, violations long, no_of_records long, no_of_records_failed long, outcome string"
    if not checks:
        return spark.createDataFrame([], result)
    stored = spark.read.schema(_STORED).parquet(path)
    ids = {kind: [c["test_unique_id"] for c in checks if c["check_kind"] == kind] for kind in (*_COUNTED, "recency")}
    by_id = F.col("test_unique_id")

    # A repeated value fails from its second row on, and then its earlier rows do too. Others fail at once.
    by_value = Window.partitionBy("test_unique_id", "value").orderBy("day")
    so_far = F.sum("failed").over(by_value.rowsBetween(Window.unboundedPreceding, 0))
    least = F.when(by_id.isin(ids["unique"]), 2).otherwise(1)
    values = stored.where("value IS NOT NULL").withColumns({"so_far": so_far, "least": least})
    failing, failed_before = F.col("so_far") >= F.col("least"), F.col("so_far") - F.col("failed") >= F.col("least")
    rows_failed = F.when(failed_before, F.col("failed")).when(failing, F.col("so_far")).otherwise(0)
    new_values = F.when(by_id.isin(ids["relationships"]), rows_failed).otherwise((failing & ~failed_before).cast("long"))
    figures = ["day", "test_unique_id", "records", "newest"]
    changes = (
        values.select(*figures, new_values.alias("violations"), rows_failed.alias("failed"))
        .unionByName(stored.where("value IS NULL").select(*figures, F.col("failed").alias("violations"), "failed"))
        .groupBy("day", "test_unique_id")
        .agg(*[F.sum(c).alias(c) for c in ("violations", "failed", "records")], F.max("newest").alias("newest"))
    )

    until = Window.partitionBy("test_unique_id").orderBy("day").rowsBetween(Window.unboundedPreceding, 0)
    totals = changes.select(
        "day", "test_unique_id", *[F.sum(c).over(until).alias(c) for c in ("violations", "failed", "records")], F.max("newest").over(until).alias("newest")
    )
    end = F.date_add("day", 1).cast("timestamp_ntz")
    stale = F.lit(False)
    for chk in checks:
        if chk["check_kind"] == "recency":
            limit = shift(end, chk["recency_datepart"], -int(chk["recency_interval"]))
            stale = F.when(by_id == chk["test_unique_id"], F.col("newest") < limit).otherwise(stale)
    stale = F.coalesce(stale, F.lit(False))
    unknown = [c["test_unique_id"] for c in checks if c["check_kind"] not in (*_COUNTED, "recency", "not_null", "expression")]
    unlinked = [c["test_unique_id"] for c in checks if c["check_kind"] == "relationships" and c["parent_table"] not in tables]
    countable = ~by_id.isin(unknown + unlinked)
    warns = by_id.isin([c["test_unique_id"] for c in checks if c["severity"] == "warn"])
    return (
        totals.where("day IS NOT NULL")
        .withColumn("violations", F.when(countable, F.when(stale, 1).otherwise(F.col("violations"))))
        .select(
            "day",
            "test_unique_id",
            "violations",
            F.when(~by_id.isin(unknown), F.col("records")).alias("no_of_records"),
            F.when(countable, F.when(stale, F.col("records")).otherwise(F.col("failed"))).alias("no_of_records_failed"),
            outcome(F.col("violations"), F.when(warns, "warn").otherwise("error")).alias("outcome"),
        )
    )
