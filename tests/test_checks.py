"""Checks on small hand-built tables: passing, failing, NULL and empty cases."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from dqlens.operators import checks as C
from dqlens.plans.suite import check_suite


def rows(df):
    return sorted(tuple(r) for r in df.collect())


@pytest.fixture
def ids(spark):
    return spark.createDataFrame([(1, "a"), (2, "b"), (2, "b"), (3, None), (None, "x"), (None, "y"), (3, "c")], "id long, v string")


def test_unique_reports_repeated_non_null_values(ids):
    assert rows(C.check_unique(ids, "id")) == [(2, 2), (3, 2)]


def test_unique_passes_on_nulls_and_empty(spark):
    df = spark.createDataFrame([(None,), (None,), (5,)], "id long")
    assert rows(C.check_unique(df, "id")) == []
    assert rows(C.check_unique(df.limit(0), "id")) == []


def test_not_null_returns_every_null_row(ids):
    assert rows(C.check_not_null(ids, "id")) == [(None, "x"), (None, "y")]


def test_accepted_values_is_exact_and_ignores_null_entries(spark):
    df = spark.createDataFrame([("a",), ("A",), (" a",), (None,), ("b",), ("b",)], "s string")
    assert rows(C.check_accepted_values(df, "s", ["a", None])) == [(" a", 1), ("A", 1), ("b", 2)]
    assert rows(C.check_accepted_values(df, "s", [None])) == [(" a", 1), ("A", 1), ("a", 1), ("b", 2)]


def test_accepted_numbers_compare_as_numbers(spark):
    df = spark.createDataFrame([(1,), (2,), (6,), (6,), (None,)], "n long")
    assert rows(C.check_accepted_values(df, "n", [1, 2, 3, 7])) == [(6, 2)]


def test_relationships_ignore_null_and_repeated_parent_keys(spark):
    child = spark.createDataFrame([(1, 10), (2, 11), (2, 11), (3, None)], "id long, p long")
    parent = spark.createDataFrame([(10,), (10,), (None,)], "k long")
    assert rows(C.check_relationships(child, "p", parent, "k")) == [(2, 11), (2, 11)]


def test_recency_threshold_equal_passes_and_empty_passes(spark):
    df = spark.createDataFrame([(dt.date(2024, 3, 29),)], "d date")
    assert rows(C.check_recency(df, "d", "day", 3, "2024-04-01 00:00:00")) == []
    stale = C.check_recency(df, "d", "day", 2, "2024-04-01 00:00:00").collect()
    assert [tuple(r) for r in stale] == [(dt.datetime(2024, 3, 29), dt.datetime(2024, 3, 30))]
    empty = spark.createDataFrame([(None,)], "d date")
    assert rows(C.check_recency(empty, "d", "day", 1, "2024-04-01 00:00:00")) == []
    assert rows(C.check_recency(df.limit(0), "d", "day", 1, "2024-04-01 00:00:00")) == []


def test_recency_in_hours(spark):
    df = spark.createDataFrame([(dt.datetime(2024, 3, 31, 17, 0),)], "t timestamp_ntz")
    assert rows(C.check_recency(df, "t", "hour", 6, "2024-03-31 23:00:00")) == []
    assert len(rows(C.check_recency(df, "t", "hour", 5, "2024-03-31 23:00:00"))) == 1


def test_predicate_null_is_no_violation(spark):
    df = spark.createDataFrame([(1, -5), (2, None), (3, 0)], "id long, amount long")
    assert rows(C.check_predicate(df, "amount < 0")) == [(1, -5)]


def test_across_stacks_tables_with_their_names(spark):
    a = spark.createDataFrame([(0,), (1,), (None,)], "id long")
    b = spark.createDataFrame([(-1,), (-1,)], "id long")
    got = rows(C.check_across({"a": a, "b": b}, ["id"], "id <= 0"))
    assert got == [("a", 0), ("b", -1), ("b", -1)]


def test_outcome_rules(spark):
    df = spark.createDataFrame(
        [(0, "warn"), (3, "warn"), (3, "error"), (3, None), (None, "warn"), (None, None), (2, "other")],
        "violations long, severity string",
    )
    got = [r.outcome for r in C.check_severity(df).collect()]
    assert got == ["pass", "warn", "fail", "fail", "warn", "fail", "fail"]


CHECKS_SCHEMA = (
    "test_unique_id string, table_name string, column_name string, check_kind string, severity string, "
    "accepted_values array<string>, parent_table string, parent_column string, recency_field string, "
    "recency_datepart string, recency_interval long, predicate string, kpi_category string, dq_issue_type string"
)


def _check(cid, table, col, kind, **kw):
    base = dict(
        test_unique_id=cid, table_name=table, column_name=col, check_kind=kind, severity=None,
        accepted_values=None, parent_table=None, parent_column=None, recency_field=None,
        recency_datepart=None, recency_interval=None, predicate=None, kpi_category=None, dq_issue_type=None,
    )
    base.update(kw)
    return base


@pytest.fixture
def shop(spark):
    orders = spark.createDataFrame(
        [(1, 10, dt.date(2024, 3, 1), "placed"), (1, 10, dt.date(2024, 3, 1), "Placed"), (2, 99, None, None),
         (3, None, dt.date(2024, 3, 2), "bogus"), (4, 10, dt.date(2024, 3, 2), "bogus")],
        "id long, user_id long, order_date date, status string",
    )
    customers = spark.createDataFrame([(10, "A"), (11, "B")], "id long, name string")
    checks = spark.createDataFrame(
        [
            _check("u", "orders", "id", "unique"),
            _check("n", "orders", "order_date", "not_null", severity="warn"),
            _check("a", "orders", "status", "accepted_values", accepted_values=["placed", None]),
            _check("r", "orders", "user_id", "relationships", parent_table="customers", parent_column="id"),
            _check("s", "orders", None, "recency", recency_field="order_date", recency_datepart="day", recency_interval=1),
            _check("e", "orders", None, "expression", predicate="id > 3", kpi_category="Validity", dq_issue_type="range"),
            _check("c", "customers", "id", "unique"),
            _check("x", "elsewhere", "id", "unique"),
        ],
        CHECKS_SCHEMA,
    )
    return {"orders": orders, "customers": customers}, checks


def test_suite_counts_match_standalone_checks(shop):
    tables, checks = shop
    got = {r.test_unique_id: r.asDict() for r in check_suite(tables, checks, "2024-04-01 00:00:00").collect()}
    assert set(got) == {"u", "n", "a", "r", "s", "e", "c"}
    o = tables["orders"]
    assert (got["u"]["violations"], got["u"]["no_of_records_failed"]) == (1, 2)
    assert (got["n"]["violations"], got["n"]["outcome"]) == (C.check_not_null(o, "order_date").count(), "warn")
    assert (got["a"]["violations"], got["a"]["no_of_records_failed"]) == (2, 3)
    assert (got["r"]["violations"], got["r"]["no_of_records_failed"]) == (1, 1)
    assert (got["s"]["violations"], got["s"]["no_of_records_failed"], got["s"]["outcome"]) == (1, 5, "fail")
    assert (got["e"]["violations"], got["e"]["kpi_category"], got["e"]["dq_issue_type"]) == (1, "Validity", "range")
    assert (got["c"]["violations"], got["c"]["outcome"], got["c"]["no_of_records"]) == (0, "pass", 2)
    assert got["u"]["kpi_category"] == "Uniqueness" and got["u"]["dq_issue_type"] == "duplicate"
    assert all(r["no_of_records"] == 5 for k, r in got.items() if k != "c")
    assert got["u"]["severity"] == "error"


def test_suite_on_empty_tables_passes_with_zero_counts(shop):
    tables, checks = shop
    empty = {k: v.limit(0) for k, v in tables.items()}
    got = check_suite(empty, checks, "2024-04-01 00:00:00").collect()
    assert len(got) == 7
    assert all((r.violations, r.no_of_records, r.no_of_records_failed, r.outcome) == (0, 0, 0, "pass") for r in got)


def test_suite_scans_each_table_once_for_row_level_checks(spark, shop, out_dir):
    tables, checks = shop
    stored = {}
    for name, df in tables.items():
        df.write.parquet(f"{out_dir}/{name}")
        stored[name] = spark.read.parquet(f"{out_dir}/{name}")
    row_level = checks.where(F.col("check_kind").isin("not_null", "accepted_values", "recency", "expression"))
    result = check_suite(stored, row_level, "2024-04-01 00:00:00")
    plan = result._jdf.queryExecution().executedPlan().toString()
    # Four row-level checks on orders share one scan; customers has none and is not read.
    assert plan.count(f"{out_dir}/orders]") == 1
    assert plan.count(f"{out_dir}/customers]") == 0
    assert result.count() == 4


def test_suite_on_shop_exports_equals_standalone_checks(spark):
    from dqlens import jobs
    from tests.conftest import data_dir

    folder = data_dir("odd")
    suite = {r.test_unique_id: r for r in jobs.check_suite(spark, folder).collect()}
    config = {r.test_unique_id: r for r in spark.read.parquet(f"{folder}/dq_checks.parquet").collect()}
    tables = {t: spark.read.parquet(f"{folder}/{t}.parquet") for t in jobs.SHOP_TABLES}
    assert set(suite) == {k for k, c in config.items() if c.table_name in tables}
    for cid, got in suite.items():
        c, df = config[cid], tables[config[cid].table_name]
        assert got.no_of_records == df.count()
        if c.check_kind == "unique":
            v = C.check_unique(df, c.column_name)
            want = (v.count(), v.agg(F.coalesce(F.sum("n_records"), F.lit(0))).first()[0])
        elif c.check_kind == "not_null":
            n = C.check_not_null(df, c.column_name).count()
            want = (n, n)
        elif c.check_kind == "accepted_values":
            v = C.check_accepted_values(df, c.column_name, c.accepted_values)
            want = (v.count(), v.agg(F.coalesce(F.sum("n_records"), F.lit(0))).first()[0])
        elif c.check_kind == "relationships":
            n = C.check_relationships(df, c.column_name, tables[c.parent_table], c.parent_column).count()
            want = (n, n)
        elif c.check_kind == "recency":
            stale = C.check_recency(df, c.recency_field, c.recency_datepart, c.recency_interval, "2024-04-01 00:00:00").count()
            want = (stale, df.count() if stale else 0)
        else:
            n = C.check_predicate(df, c.predicate).count()
            want = (n, n)
        assert (got.violations, got.no_of_records_failed) == want, cid
        assert got.outcome == ("pass" if want[0] == 0 else ("warn" if c.severity == "warn" else "fail"))


def test_unique_checks_of_a_table_share_one_scan(spark, out_dir):
    df = spark.createDataFrame(
        [(1, "a", 5), (1, "b", 5), (2, "b", None), (None, None, None), (None, "c", 7)], "id long, s string, n long"
    )
    df.write.parquet(f"{out_dir}/t")
    stored = spark.read.parquet(f"{out_dir}/t")
    checks = spark.createDataFrame(
        [_check("u_id", "t", "id", "unique"), _check("u_s", "t", "s", "unique"), _check("u_n", "t", "n", "unique"),
         _check("u_id2", "t", "id", "unique", severity="warn")],
        CHECKS_SCHEMA,
    )
    result = check_suite({"t": stored}, checks, "2024-04-01 00:00:00")
    # Count before running: a finished adaptive plan prints its initial form too.
    scans = plan_count(result, f"{out_dir}/t]")
    got = {r.test_unique_id: (r.violations, r.no_of_records_failed, r.no_of_records, r.outcome) for r in result.collect()}
    assert got == {
        "u_id": (1, 2, 5, "fail"), "u_id2": (1, 2, 5, "warn"), "u_s": (1, 2, 5, "fail"), "u_n": (1, 2, 5, "fail"),
    }
    assert scans == 1


def plan_count(df, needle):
    return df._jdf.queryExecution().executedPlan().toString().count(needle)
