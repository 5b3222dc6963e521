"""Totals kept up to date day by day equal the check suite over all rows up to each day."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from dqlens import jobs
from dqlens.plans.incremental import record_days, totals_by_day
from dqlens.plans.suite import check_suite
from dqlens.sources.tables import SHOP_SCHEMAS, require_schema
from tests.conftest import data_dir

COLUMNS = ["test_unique_id", "violations", "no_of_records", "no_of_records_failed", "outcome"]
CHECK = {
    "table_name": "orders", "severity": None, "accepted_values": None, "parent_table": None, "parent_column": None, "recency_field": None,
    "recency_datepart": None, "recency_interval": None, "predicate": None, "kpi_category": None, "dq_issue_type": None, "column_name": None,
}
CHECKS = [
    CHECK | own
    for own in (
        {"test_unique_id": "u", "check_kind": "unique", "column_name": "id"},
        {"test_unique_id": "n", "check_kind": "not_null", "column_name": "id", "severity": "warn"},
        {"test_unique_id": "a", "check_kind": "accepted_values", "column_name": "status", "accepted_values": ["ok", None]},
        {"test_unique_id": "r", "check_kind": "relationships", "column_name": "id", "parent_table": "parents", "parent_column": "key"},
        {"test_unique_id": "l", "check_kind": "relationships", "column_name": "id", "parent_table": "lost", "parent_column": "key"},
        {"test_unique_id": "t", "check_kind": "recency", "recency_field": "seen", "recency_datepart": "day", "recency_interval": 2},
        {"test_unique_id": "e", "check_kind": "expression", "predicate": "id > 3"},
        {"test_unique_id": "x", "check_kind": "other"},
    )
]
CHECK_SCHEMA = ", ".join(
    f"{name} {'array<string>' if name == 'accepted_values' else 'int' if name == 'recency_interval' else 'string'}" for name in CHECKS[0]
)


def _expected(spark, orders, parents, day):
    arrived = orders.where(F.col("day").isNull() | (F.col("day") <= F.lit(day)))
    rows = [tuple(c.get(name) for name in CHECKS[0]) for c in CHECKS]
    suite = check_suite({"orders": arrived, "parents": parents}, spark.createDataFrame(rows, CHECK_SCHEMA), dt.datetime.combine(day, dt.time()) + dt.timedelta(1))
    return sorted(tuple(r) for r in suite.select(*COLUMNS).collect())


def test_every_day_equals_the_suite_over_what_has_arrived(spark, out_dir):
    day = dt.date(2024, 1, 1)
    rows = [
        (None, 1, "ok", None), (None, 9, "odd", None), (0, 1, "ok", 0), (0, 2, None, None), (0, 2, "ok", 0), (1, 3, "odd", None),
        (1, None, "new", None), (4, 3, "ok", None), (4, 3, "new", None), (5, 1, "ok", 5), (5, 1, "ok", 5),
    ]
    rows = [(None if d is None else day + dt.timedelta(d), i, s, None if t is None else day + dt.timedelta(t)) for d, i, s, t in rows]
    orders = spark.createDataFrame(rows, "day date, id long, status string, seen date")
    parents = spark.createDataFrame([(1,), (1,), (2,), (None,)], "key long")
    path, tables = f"{out_dir}/days", {"orders": orders, "parents": parents}
    last = F.col("day") == F.lit(day + dt.timedelta(5))
    # The last delivery comes twice, as after a stop.
    for delivery in (orders.where("day IS NULL"), orders.where(~last), orders.where(last), orders.where(last), orders.limit(0)):
        record_days(delivery, tables, CHECKS, path, "day")
    totals = {}
    for r in totals_by_day(spark, path, tables, CHECKS).collect():
        totals.setdefault(r.day, []).append(tuple(r[c] for c in COLUMNS))
    assert sorted(totals) == [day + dt.timedelta(d) for d in (0, 1, 4, 5)]
    for arrived, got in totals.items():
        assert sorted(got, key=lambda r: r[0]) == _expected(spark, orders, parents, arrived)


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_given_orders(spark, out_dir, folder):
    found = jobs.incremental_suite(spark, data_dir(folder), out_dir).cache()
    tables = {n: require_schema(spark.read.parquet(f"{data_dir(folder)}/{n}.parquet"), s) for n, s in SHOP_SCHEMAS.items()}
    checks = spark.read.parquet(f"{data_dir(folder)}/dq_checks.parquet").where("table_name = 'raw_orders'")
    days = [r[0] for r in found.select("order_date").distinct().orderBy("order_date").collect()]
    assert found.count() == len(days) * checks.count()
    for day in (days[0], days[len(days) // 2], days[-1]):
        arrived = tables["raw_orders"].where(F.col("order_date").isNull() | (F.col("order_date") <= F.lit(day)))
        suite = check_suite(tables | {"raw_orders": arrived}, checks, dt.datetime.combine(day, dt.time()) + dt.timedelta(1))
        want = sorted(tuple(r) for r in suite.select(*COLUMNS).collect())
        assert sorted(tuple(r) for r in found.where(F.col("order_date") == F.lit(day)).select(*COLUMNS).collect()) == want


def test_no_checks(spark, out_dir):
    assert totals_by_day(spark, out_dir, {}, []).isEmpty()
