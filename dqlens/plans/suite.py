"""Evaluate configured checks over many tables in one job, and stamp results for the log.

The configuration table is small and names expressions (columns, value lists, SQL
predicates), so its rows for the tables at hand are read on the driver to build the plan.
Table data never is: per table, every row-level check (not_null, accepted_values,
expression, recency and the row count) is one fused aggregate over a single scan, all
unique checks share one grouping-sets pass, and each relationships check adds one joined
pass.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from dqlens.functions.columns import default_dimension, default_issue_type, ts_literal
from dqlens.operators.checks import outcome, outside_accepted, recency_threshold

# Columns of the suite's result, in order.
SUITE_COLUMNS = [
    "test_unique_id",
    "table_name",
    "column_name",
    "check_kind",
    "severity",
    "kpi_category",
    "dq_issue_type",
    "violations",
    "no_of_records",
    "no_of_records_failed",
    "outcome",
]

# Columns a run appends to the issue log besides the suite's.
STAMP_COLUMNS = ["log_id", "run_id", "run_date", "check_timestamp"]

_CONFIG_COLUMNS = [
    "test_unique_id",
    "table_name",
    "column_name",
    "check_kind",
    "severity",
    "accepted_values",
    "parent_table",
    "parent_column",
    "recency_field",
    "recency_datepart",
    "recency_interval",
    "predicate",
    "kpi_category",
    "dq_issue_type",
]



def _metric_row(check_id: str, violations: Column, failed: Column, records: Column) -> Column:
    return F.struct(
        F.lit(check_id).alias("test_unique_id"),
        violations.cast("long").alias("violations"),
        records.cast("long").alias("no_of_records"),
        failed.cast("long").alias("no_of_records_failed"),
    )


def _row_level(df: DataFrame, checks: list, as_of) -> DataFrame | None:
    """One scan and one aggregate for all row-level checks of a table; every result row
    carries the table's row count from the same aggregate."""
    aggs: list[Column] = [F.count(F.lit(1)).alias("n")]
    rows: list[Column] = []
    for i, chk in enumerate(checks):
        kind, cid = chk["check_kind"], chk["test_unique_id"]
        v, f = f"v{i}", f"f{i}"
        if kind == "not_null":
            aggs.append(F.count_if(df[chk["column_name"]].isNull()).alias(f))
            rows.append(_metric_row(cid, F.col(f), F.col(f), F.col("n")))
        elif kind == "expression":
            cond = F.coalesce(F.expr(chk["predicate"]), F.lit(False))
            aggs.append(F.count_if(cond).alias(f))
            rows.append(_metric_row(cid, F.col(f), F.col(f), F.col("n")))
        elif kind == "accepted_values":
            c = df[chk["column_name"]]
            bad = outside_accepted(c, chk["accepted_values"] or [])
            aggs.append(F.count_if(bad).alias(f))
            aggs.append(F.count_distinct(F.when(bad, c)).alias(v))
            rows.append(_metric_row(cid, F.col(v), F.col(f), F.col("n")))
        elif kind == "recency":
            aggs.append(F.max(df[chk["recency_field"]].cast("timestamp_ntz")).alias(v))
            threshold = recency_threshold(as_of, chk["recency_datepart"], chk["recency_interval"])
            stale = F.coalesce(F.col(v) < threshold, F.lit(False))
            rows.append(
                _metric_row(
                    cid, F.when(stale, 1).otherwise(0), F.when(stale, F.col("n")).otherwise(0), F.col("n")
                )
            )
    if not rows:
        return None
    return df.agg(*aggs).select(F.inline(F.array(*rows)))


def _unique_level(df: DataFrame, checks: list) -> DataFrame | None:
    """All unique checks of a table in one scan: one grouping set per checked column.

    Spark expands each row once per set and counts map-side, so the scan is shared while
    every column still gets its own exact value counts. The NULL group of each set is kept,
    so the same pass yields the table's row count.
    """
    if not checks:
        return None
    cols = list(dict.fromkeys(c["column_name"] for c in checks))
    keys = [f"__k{i}" for i in range(len(cols))]
    base = df.select(*[df[c].alias(k) for c, k in zip(cols, keys)])
    count = F.count(F.lit(1)).alias("__n")
    if len(cols) == 1:
        groups = base.groupBy(keys[0]).agg(count, F.lit(0).alias("__gid"))
    else:
        groups = base.groupingSets([[k] for k in keys], *keys).agg(count, F.grouping_id().alias("__gid"))
    every = (1 << len(cols)) - 1
    rows = []
    for chk in checks:
        i = cols.index(chk["column_name"])
        # grouping_id sets a bit for every column rolled up, the first column being the highest bit.
        in_set = F.col("__gid") == (every ^ (1 << (len(cols) - 1 - i)))
        dup = in_set & F.col(keys[i]).isNotNull() & (F.col("__n") > 1)
        rows.append(
            _metric_row(
                chk["test_unique_id"],
                F.count_if(dup),
                F.coalesce(F.sum(F.when(dup, F.col("__n"))), F.lit(0)),
                F.coalesce(F.sum(F.when(in_set, F.col("__n"))), F.lit(0)),
            )
        )
    return groups.agg(*[r.alias(f"m{i}") for i, r in enumerate(rows)]).select(
        F.inline(F.array(*[F.col(f"m{i}") for i in range(len(rows))]))
    )


def _set_level(chk, df: DataFrame, tables: dict[str, DataFrame]) -> DataFrame | None:
    """A relationships check: one pass (which also counts the table's rows), a one-row result."""
    kind, cid = chk["check_kind"], chk["test_unique_id"]
    if kind == "relationships":
        parent = tables.get(chk["parent_table"])
        if parent is None:
            null = F.lit(None).cast("long")
            return df.agg(_metric_row(cid, null, null, F.count(F.lit(1))).alias("m")).select("m.*")
        c = df[chk["column_name"]]
        keys = (
            parent.select(parent[chk["parent_column"]].alias("__parent_key"))
            .where(F.col("__parent_key").isNotNull())
            .distinct()
        )
        # One row per key goes into the join, however many children share the key or have none.
        children = df.groupBy(c.alias("__child_key")).agg(F.count(F.lit(1)).alias("__n"))
        linked = children.join(keys, F.col("__child_key") == F.col("__parent_key"), "left")
        lost = F.col("__child_key").isNotNull() & F.col("__parent_key").isNull()
        orphan, total = (F.coalesce(F.sum(x), F.lit(0)) for x in (F.when(lost, F.col("__n")), F.col("__n")))
        return linked.agg(_metric_row(cid, orphan, orphan, total).alias("m")).select("m.*")
    return None


def check_suite(
    tables: dict[str, DataFrame],
    checks: DataFrame,
    as_of: _dt.datetime | str,
) -> DataFrame:
    """Evaluate every check in ``checks`` whose table_name is a key of ``tables``.

    Returns one row per such check: id, table, column, kind, severity (NULL becomes
    'error'), dimension and issue type (the check's overrides, else the kind's defaults),
    violations, no_of_records (the table's row count), no_of_records_failed and outcome.
    A check of an unknown kind has NULL counts; one whose parent table is missing has NULL
    violations.
    """
    spark = checks.sparkSession
    config = checks.where(F.col("table_name").isin(list(tables))).select(*_CONFIG_COLUMNS)
    by_table: dict[str, list] = {}
    for row in config.collect():
        by_table.setdefault(row["table_name"], []).append(row.asDict())

    parts: list[DataFrame] = []
    for table, table_checks in sorted(by_table.items()):
        df = tables[table]
        row_checks = [c for c in table_checks if c["check_kind"] in ("not_null", "expression", "accepted_values", "recency")]
        per_check = _row_level(df, row_checks, as_of)
        if per_check is not None:
            parts.append(per_check)
        uniques = _unique_level(df, [c for c in table_checks if c["check_kind"] == "unique"])
        if uniques is not None:
            parts.append(uniques)
        for chk in table_checks:
            part = _set_level(chk, df, tables)
            if part is not None:
                parts.append(part)

    schema = "test_unique_id string, violations long, no_of_records long, no_of_records_failed long"
    metrics = spark.createDataFrame([], schema)
    for part in parts:
        metrics = metrics.unionByName(part)

    severity = F.coalesce(F.col("severity"), F.lit("error"))
    return (
        config.join(metrics, "test_unique_id", "left")
        .select(
            "test_unique_id",
            "table_name",
            "column_name",
            "check_kind",
            severity.alias("severity"),
            F.coalesce(F.col("kpi_category"), default_dimension(F.col("check_kind"))).alias("kpi_category"),
            F.coalesce(F.col("dq_issue_type"), default_issue_type(F.col("check_kind"))).alias("dq_issue_type"),
            "violations",
            "no_of_records",
            "no_of_records_failed",
            outcome(F.col("violations"), severity).alias("outcome"),
        )
    )


def _marked(df: DataFrame, column: str, bad_keys: DataFrame, mark: str) -> DataFrame:
    """``df`` with ``mark``, true where ``column`` holds one of the distinct ``bad_keys``.

    The keys are found from key columns alone and are mostly few, so that Spark can broadcast them
    to the rows instead of shuffling whole rows by a key that may be hot or missing.
    """
    keys = bad_keys.select("__key", F.lit(True).alias(mark))
    return df.join(keys, F.col(column) == F.col("__key"), "left").drop("__key")


def with_failed_checks(table: str, tables: dict[str, DataFrame], checks: list[dict]) -> DataFrame:
    """Rows of ``table`` with ``failed_checks``: the ids, in order, of the given checks that count the row as failed.

    Every row stays, with all its columns. Recency checks judge a table, not rows, so they mark none.
    """
    df = tables[table]
    columns = df.columns
    marks = []
    for i, chk in enumerate(sorted(checks, key=lambda c: c["test_unique_id"])):
        kind, column, mark = chk["check_kind"], chk["column_name"], f"__mark{i}"
        if kind == "not_null":
            df = df.withColumn(mark, F.col(column).isNull())
        elif kind == "expression":
            df = df.withColumn(mark, F.expr(chk["predicate"]))
        elif kind == "accepted_values":
            df = df.withColumn(mark, outside_accepted(F.col(column), chk["accepted_values"] or []))
        elif kind == "unique":
            counts = tables[table].where(F.col(column).isNotNull()).groupBy(F.col(column).alias("__key")).agg(F.count("*").alias("__n"))
            df = _marked(df, column, counts.where("__n > 1").select("__key"), mark)
        elif kind == "relationships" and chk["parent_table"] in tables:
            parents = tables[chk["parent_table"]].select(F.col(chk["parent_column"]).alias("__key"))
            children = tables[table].select(F.col(column).alias("__key")).where("__key IS NOT NULL").distinct()
            df = _marked(df, column, children.join(parents, "__key", "left_anti"), mark)
        else:
            continue
        marks.append(F.when(F.col(mark), F.lit(chk["test_unique_id"])))
    failed = F.array_compact(F.array(*marks)) if marks else F.array()
    return df.select(*columns, failed.cast("array<string>").alias("failed_checks"))


# An execution's log_id holds its day above so many bits, and below them a hash of its run and check.
_HASH_BITS = 46


def log_id_for(run_date: Column, run_id: Column, check_id: Column) -> Column:
    """Stable 64-bit id of one check execution: the same day, run and check always give the same id.

    Executions of different days never share an id. Two of the same day do with a probability of
    1 in 2^46; appending to the history refuses such a pair (see ``append_new_rows``).
    """
    day = F.shiftleft(F.unix_date(run_date).cast("long"), _HASH_BITS)
    return day.bitwiseOR(F.xxhash64(run_id, check_id).bitwiseAND(F.lit((1 << _HASH_BITS) - 1)))


def issue_log_rows(results: DataFrame, run_id: str, as_of: _dt.datetime | str) -> DataFrame:
    """Stamp suite results with the run: log_id, run_id, run_date and check_timestamp."""
    ts = ts_literal(as_of)
    return results.select(
        *SUITE_COLUMNS,
        log_id_for(F.to_date(ts), F.lit(run_id), F.col("test_unique_id")).alias("log_id"),
        F.lit(run_id).alias("run_id"),
        F.to_date(ts).alias("run_date"),
        ts.alias("check_timestamp"),
    )
