"""The batch build: load raw exports, build and store the marts, run the checks, log results."""

from __future__ import annotations

import datetime as _dt
from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dqlens.plans import models as M
from dqlens.plans.suite import SUITE_COLUMNS, STAMP_COLUMNS, check_suite, issue_log_rows, with_failed_checks
from dqlens.sources.history import append_new_rows, read_history, result_log_append
from dqlens.sources.tables import SHOP_SCHEMAS, publish_view, require_schema, store_table

LOG_ROW_COLUMNS = SUITE_COLUMNS + STAMP_COLUMNS


def seed_load(exports: dict[str, DataFrame], out_dir: str) -> DataFrame:
    """Validate the three raw exports, then store each as a table under ``out_dir``.

    Every input is checked against its declared schema before anything is written, so a
    missing or mistyped column stores nothing. Values are kept exactly. Each table replaces
    its earlier copy. Returns (table_name, rows_stored), counted on the stored copies.
    """
    validated = {name: require_schema(exports[name], SHOP_SCHEMAS[name], name) for name in SHOP_SCHEMAS}
    counts = None
    for name, df in validated.items():
        stored = store_table(df, f"{out_dir}/{name}")
        c = stored.agg(F.count(F.lit(1)).alias("rows_stored")).select(F.lit(name).alias("table_name"), "rows_stored")
        counts = c if counts is None else counts.unionByName(c)
    return counts


def shop_build(
    raw: dict[str, DataFrame],
    out_dir: str,
    as_of: _dt.datetime | str,
    methods: Sequence[str] = M.DEFAULT_METHODS,
) -> dict[str, DataFrame]:
    """Publish the three staging views and store the customers and orders marts.

    Both marts replace their earlier copies under ``out_dir`` (``customers`` and
    ``orders``), so a rerun leaves them unchanged. Returns the stored marts read back.
    """
    customers = publish_view(M.stg_customers(raw["raw_customers"]), "stg_customers")
    orders = publish_view(M.stg_orders(raw["raw_orders"]), "stg_orders")
    payments = publish_view(M.stg_payments(raw["raw_payments"]), "stg_payments")
    return {
        "customers": store_table(M.customers_mart(customers, orders, payments, as_of), f"{out_dir}/customers"),
        "orders": store_table(M.orders_mart(orders, payments, methods), f"{out_dir}/orders"),
    }


# The raw tables that each mart is made from.
MART_SOURCES = {
    "customers": ("raw_customers", "raw_orders", "raw_payments"),
    "orders": ("raw_orders", "raw_payments"),
}


def gated_build(
    raw: dict[str, DataFrame],
    checks: DataFrame,
    out_dir: str,
    as_of: _dt.datetime | str,
    methods: Sequence[str] = M.DEFAULT_METHODS,
) -> DataFrame:
    """Store each mart only if no error-severity check fails on the raw tables behind it.

    A mart held back keeps its earlier copy under ``out_dir``. One row per mart: mart, status
    ('built' or 'held_back'), blocking_checks (ids in order) and rows_stored (NULL if held back).
    """
    results = check_suite(raw, checks, as_of).where(F.col("outcome") == "fail")
    failed = results.select("table_name", "test_unique_id").collect()
    customers, orders, payments = (
        M.stg_customers(raw["raw_customers"]), M.stg_orders(raw["raw_orders"]), M.stg_payments(raw["raw_payments"])
    )
    marts = {
        "customers": M.customers_mart(customers, orders, payments, as_of),
        "orders": M.orders_mart(orders, payments, methods),
    }
    rows = []
    for mart, df in marts.items():
        blocking = sorted({r.test_unique_id for r in failed if r.table_name in MART_SOURCES[mart]})
        stored = None if blocking else store_table(df, f"{out_dir}/{mart}").count()
        rows.append((mart, "held_back" if blocking else "built", blocking, stored))
    schema = "mart string, status string, blocking_checks array<string>, rows_stored bigint"
    return checks.sparkSession.createDataFrame(rows, schema)


def quarantine_build(
    raw: dict[str, DataFrame],
    checks: DataFrame,
    out_dir: str,
    as_of: _dt.datetime | str,
    methods: Sequence[str] = M.DEFAULT_METHODS,
) -> DataFrame:
    """Set aside the raw rows that break error-severity checks, and build the marts from the others.

    Under ``out_dir``, ``raw/<table>`` holds every raw row with its ``failed_checks``, partitioned by
    whether it is ``quarantined``, and ``marts`` both marts, built from the rows that aren't; a rerun
    replaces them all. Checks judge the complete raw tables. Returns table_name, id and failed_checks
    of each bad row.
    """
    blocking = (F.coalesce("severity", F.lit("error")) != "warn") & (F.col("check_kind") != "recency")
    config = [row.asDict() for row in checks.where(F.col("table_name").isin(list(raw)) & blocking).collect()]
    clean, bad = {}, []
    for name in raw:
        judged = with_failed_checks(name, raw, [c for c in config if c["table_name"] == name])
        judged = judged.withColumn("quarantined", F.size("failed_checks") > 0)
        stored = store_table(judged, f"{out_dir}/raw/{name}", partition_by=["quarantined"])
        clean[name] = stored.where(~F.col("quarantined")).select(*raw[name].columns)
        bad.append(stored.where("quarantined").select(F.lit(name).alias("table_name"), "id", "failed_checks"))
    shop_build(clean, f"{out_dir}/marts", as_of, methods)
    return reduce(DataFrame.unionByName, bad)


def _empty_log(spark) -> DataFrame:
    schema = (
        "test_unique_id string, table_name string, column_name string, check_kind string, severity string, "
        "kpi_category string, dq_issue_type string, violations bigint, no_of_records bigint, "
        "no_of_records_failed bigint, outcome string, log_id bigint, run_id string, run_date date, "
        "check_timestamp timestamp_ntz"
    )
    return spark.createDataFrame([], schema)


def build_and_log(
    raw: dict[str, DataFrame],
    checks: DataFrame,
    out_dir: str,
    history_path: str,
    run_id: str,
    as_of: _dt.datetime | str,
    logging_enabled: bool = True,
    methods: Sequence[str] = M.DEFAULT_METHODS,
) -> DataFrame:
    """The whole build: models, shop checks, and an idempotent append of the stamped results.

    The marts are stored first and the checks of the marts read the stored copies. Checks
    of the raw tables and of the marts run in one suite. Results go to the run_date-
    partitioned history at ``history_path``; replaying a run stores nothing twice, and
    with logging disabled nothing is written. Returns the history's rows for ``run_id``.
    """
    marts = shop_build(raw, out_dir, as_of, methods)
    tables = {**raw, **marts}
    rows = issue_log_rows(check_suite(tables, checks, as_of), run_id, as_of)
    result_log_append(rows, history_path, logging_enabled)
    spark = checks.sparkSession
    stored = read_history(spark, history_path)
    if stored is None:
        return _empty_log(spark)
    return stored.where(F.col("run_id") == F.lit(run_id)).select(*LOG_ROW_COLUMNS)


def issue_log_append(log: DataFrame, history_path: str) -> DataFrame:
    """Append issue-log batches to the run_date-partitioned history, one row per log_id.

    Any batch may arrive again (a restart replays it); stored log_ids are skipped and rows
    of other runs are never rewritten. Returns the history read back with the log's columns.
    """
    append_new_rows(log, history_path, key="log_id", partition_col="run_date")
    return log.sparkSession.read.parquet(history_path).select(*log.columns)
