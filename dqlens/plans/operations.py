"""Reports for the people who run the checks: slow checks, errors, owners and profiles of the data."""

from __future__ import annotations

from decimal import Decimal
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from dqlens.functions.columns import is_failing, pass_ratio
from dqlens.operators.days import one_per_key


def check_error_report(log: DataFrame, timings: DataFrame) -> DataFrame:
    """Errors that broke off executions, by kind of message: how often, where and when.

    Messages that differ only in numbers or in white space at their ends are one kind; each number
    becomes '#'.
    """
    trimmed = F.regexp_replace("error_message", r"^\s+|\s+$", "")
    broken = one_per_key(timings.where("error_message IS NOT NULL"), columns=["error_message"], to_join=True).select(
        "log_id", F.regexp_replace(trimmed, "[0-9]+", "#").alias("error")
    )
    rows = one_per_key(log, columns=["test_unique_id", "table_name", "check_timestamp"], to_join=True)
    return broken.join(rows, "log_id").groupBy("error").agg(
        F.count("*").alias("executions"),
        F.count_distinct("test_unique_id").alias("checks"),
        F.count_distinct("table_name").alias("tables"),
        F.min("check_timestamp").alias("first_seen"),
        F.max("check_timestamp").alias("last_seen"),
    )


def check_runtime_report(log: DataFrame, timings: DataFrame) -> DataFrame:
    """Run time per day of every check and every run, ranked, with the slowest check of each run.

    An execution that was never timed counts as an execution of no length.
    """
    rows = one_per_key(log, columns=["run_date", "run_id", "test_unique_id", "check_timestamp"], to_join=True)
    rows = rows.join(one_per_key(timings, columns=["duration_ms"], to_join=True), "log_id", "left")
    seconds = F.coalesce("duration_ms", F.lit(0)).cast("decimal(15,0)") * F.lit(Decimal("0.001"))
    levels = F.array(
        F.struct(F.lit("check").alias("level"), F.col("test_unique_id").alias("name")),
        F.struct(F.lit("run").alias("level"), F.col("run_id").alias("name")),
    )
    slowest_first = F.struct((-F.col("duration_ms")).alias("shorter"), "test_unique_id")
    timed_run = (F.col("level") == "run") & F.col("duration_ms").isNotNull()
    per_name = (
        rows.select(
            "run_date", "test_unique_id", "duration_ms",
            (F.col("check_timestamp") + F.make_dt_interval(secs=seconds.cast("decimal(18,6)"))).alias("ended_at"),
            F.inline(levels),
        )
        .groupBy("run_date", "level", "name")
        .agg(
            F.count("*").alias("executions"),
            F.coalesce(F.sum("duration_ms"), F.lit(0)).alias("total_ms"),
            F.max("ended_at").alias("ended_at"),
            F.min(F.when(timed_run, slowest_first))["test_unique_id"].alias("slowest_check"),
        )
    )
    # The window holds one row per check or run of a day.
    of_day = Window.partitionBy("run_date", "level").orderBy(F.desc("total_ms"))
    return per_name.select(
        "run_date",
        "level",
        "name",
        "executions",
        (F.col("total_ms") / 1000).alias("total_seconds"),
        "ended_at",
        F.rank().over(of_day).cast("long").alias("day_rank"),
        "slowest_check",
    )


def _column_profile(df: DataFrame, table: str, column: str) -> DataFrame:
    """One row about a column, from the counts of its values; the scan reads this column only."""
    values = df.groupBy(F.col(column).alias("value")).agg(F.count("*").alias("n"))
    known = F.col("value").isNotNull()

    def rows(condition: Column) -> Column:
        return F.coalesce(F.sum(F.when(condition, F.col("n"))), F.lit(0))

    most_first = F.struct((-F.col("n")).alias("fewer"), "value")
    return values.agg(
        rows(F.lit(True)).alias("row_count"),
        rows(~known).alias("nulls"),
        F.count("value").alias("distinct_values"),
        rows(known & (F.col("n") > 1)).alias("repeated_rows"),
        F.min("value").cast("string").alias("min_value"),
        F.max("value").cast("string").alias("max_value"),
        F.min(F.when(known, most_first))["value"].cast("string").alias("most_frequent"),
    ).select(F.lit(table).alias("table_name"), F.lit(column).alias("column_name"), "*")


def column_profile(tables: dict[str, DataFrame], checks: DataFrame) -> DataFrame:
    """Every column of ``tables``: counts, range and most frequent value, and the kinds of checks it has."""
    profiles = [_column_profile(df, table, column) for table, df in tables.items() for column in df.columns]
    kinds = checks.groupBy("table_name", "column_name").agg(F.sort_array(F.collect_set("check_kind")).alias("check_kinds"))
    return (
        reduce(DataFrame.unionByName, profiles)
        .join(kinds, ["table_name", "column_name"], "left")
        .withColumn("check_kinds", F.coalesce("check_kinds", F.array().cast("array<string>")))
    )


def schema_changes(catalog: DataFrame) -> DataFrame:
    """Columns added, removed or retyped between successive snapshots of a table, and tables that appeared.

    Names are trimmed and in lower case. Tables of the catalogue's first day are not new.
    """
    columns = (
        catalog.groupBy(
            F.lower(F.trim("table_name")).alias("table_name"),
            F.lower(F.trim("column_name")).alias("column_name"),
            F.col("check_timestamp").alias("changed_at"),
        )
        .agg(F.min("data_type").alias("type"))
    )
    # The window holds one row per snapshot of a table.
    in_time = Window.partitionBy("table_name").orderBy("changed_at")
    snapshots = columns.select("table_name", "changed_at").distinct().withColumn("number", F.row_number().over(in_time))
    numbered = columns.join(snapshots, ["table_name", "changed_at"])
    after = numbered.select("table_name", "column_name", "number", F.col("type").alias("new_type"))
    before = numbered.select("table_name", "column_name", (F.col("number") + 1).alias("number"), F.col("type").alias("old_type"))
    old, new = F.col("old_type"), F.col("new_type")
    changed = (
        before.join(after, ["table_name", "column_name", "number"], "full")
        .where((F.col("number") > 1) & ~old.eqNullSafe(new))
        .join(snapshots, ["table_name", "number"])
        .withColumn("change", F.when(old.isNull(), "column_added").when(new.isNull(), "column_removed").otherwise("type_changed"))
    )
    first_day = catalog.agg(F.min(F.to_date("check_timestamp")).alias("day")).scalar()
    none = F.lit(None).cast("string")
    appeared = snapshots.where((F.col("number") == 1) & (F.to_date("changed_at") > first_day)).select(
        "table_name", none.alias("column_name"), F.lit("table_added").alias("change"), "changed_at",
        none.alias("old_type"), none.alias("new_type"),
    )
    return changed.select(*appeared.columns).unionByName(appeared)


def owned_days(log: DataFrame, owners: DataFrame) -> DataFrame:
    """The team that owned each check on each day it ran: run_date, test_unique_id and team, NULL if unowned."""
    by_start = Window.partitionBy("test_unique_id").orderBy("valid_from")
    spans = owners.distinct().select(
        F.col("test_unique_id").alias("owned_check"), "team", "valid_from", F.lead("valid_from").over(by_start).alias("valid_until")
    )
    days = log.select("run_date", "test_unique_id").distinct()
    held = (
        (F.col("test_unique_id") == F.col("owned_check"))
        & (F.col("run_date") >= F.col("valid_from"))
        & (F.col("valid_until").isNull() | (F.col("run_date") < F.col("valid_until")))
    )
    return days.join(spans, held, "left").select("run_date", "test_unique_id", "team")


def _alerts(rows: DataFrame) -> Column:
    return is_failing(rows["no_of_records_failed"]) & (F.coalesce(rows["severity"], F.lit("error")) == "error")


def team_alerts(log: DataFrame, owners: DataFrame) -> DataFrame:
    """One row per failing execution of error severity, with the team that owned the check on that day."""
    columns = [
        "run_date", "check_timestamp", "test_unique_id", "table_name", "column_name", "severity",
        "no_of_records", "no_of_records_failed",
    ]
    alerts = one_per_key(log.where(_alerts(log)), columns=columns)
    return alerts.join(owned_days(log, owners), ["run_date", "test_unique_id"]).select("log_id", *columns, "team")


def owner_report(log: DataFrame, owners: DataFrame) -> DataFrame:
    """Executions, alerts and quality score per day and team; executions without an owner have a NULL team.

    Executions are summed up per check and day before they meet the owners.
    """
    rows = one_per_key(log, columns=["run_date", "test_unique_id", "severity", "no_of_records", "no_of_records_failed"])
    ratio = pass_ratio(F.col("no_of_records"), F.col("no_of_records_failed"))
    per_check = rows.groupBy("run_date", "test_unique_id").agg(
        F.count("*").alias("n"), F.count_if(_alerts(rows)).alias("alerts"), F.sum(ratio).alias("passed"), F.count(ratio).alias("scored")
    )
    return (
        per_check.join(owned_days(log, owners), ["run_date", "test_unique_id"])
        .groupBy("run_date", "team")
        .agg(
            F.sum("n").alias("executions"),
            F.sum("alerts").alias("alerts"),
            (100 * F.try_divide(F.sum("passed"), F.sum("scored"))).alias("dq_score"),
        )
    )
