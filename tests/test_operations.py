"""Reports on run times, errors, owners, schema changes, incidents and bad rows, on small made-up tables."""

import datetime as dt
from collections import Counter
from decimal import Decimal

from dqlens import jobs
from dqlens.plans import history as H
from dqlens.plans import models as M
from dqlens.plans import operations as O
from tests.conftest import data_dir

LOG_SCHEMA = (
    "log_id long, run_date date, run_id string, check_timestamp timestamp_ntz, test_unique_id string, table_name string, "
    "column_name string, severity string, no_of_records long, no_of_records_failed long"
)


def _log(spark, rows):
    """Rows of (log_id, day of March, run, check, table, severity, records, failed)."""
    full = [
        (i, dt.date(2024, 3, day), run, dt.datetime(2024, 3, day, 8), check, table, "c", severity, n, failed)
        for i, day, run, check, table, severity, n, failed in rows
    ]
    return spark.createDataFrame(full, LOG_SCHEMA)


def _rows(df):
    return sorted((tuple(r) for r in df.collect()), key=str)


def test_errors_fall_together_but_for_numbers_and_outer_white_space(spark):
    log = _log(spark, [(i, 1 + i, "r", f"c{i % 2}", "t", None, 1, None) for i in range(5)] + [(0, 1, "r", "c0", "t", None, 1, None)])
    messages = [(0, "Lost node 12\n"), (0, "Lost node 12\n"), (1, "\t Lost node 7"), (2, "lost node 7"), (3, None), (9, "Lost node 1")]
    found = _rows(O.check_error_report(log, spark.createDataFrame(messages, "log_id long, error_message string")))
    assert found == [
        ("Lost node #", 2, 2, 1, dt.datetime(2024, 3, 1, 8), dt.datetime(2024, 3, 2, 8)),
        ("lost node #", 1, 1, 1, dt.datetime(2024, 3, 3, 8), dt.datetime(2024, 3, 3, 8)),
    ]


def test_run_times_rank_with_ties_and_name_the_slowest_check(spark):
    log = _log(spark, [(1, 1, "r1", "b", "t", None, 1, 0), (2, 1, "r1", "a", "t", None, 1, 0), (3, 1, "r2", "c", "t", None, 1, 0)])
    timings = spark.createDataFrame([(1, 1500), (1, 1500), (2, 1500), (3, None)], "log_id long, duration_ms long")
    found = {(r.level, r.name): (r.executions, r.total_seconds, r.ended_at, r.day_rank, r.slowest_check) for r in O.check_runtime_report(log, timings).collect()}
    late, start = dt.datetime(2024, 3, 1, 8, 0, 1, 500000), dt.datetime(2024, 3, 1, 8)
    assert found == {
        ("check", "a"): (1, 1.5, late, 1, None),
        ("check", "b"): (1, 1.5, late, 1, None),
        ("check", "c"): (1, 0.0, start, 3, None),
        ("run", "r1"): (2, 3.0, late, 1, "a"),
        ("run", "r2"): (1, 0.0, start, 2, None),
    }


def test_profile_compares_numbers_as_numbers_and_takes_the_least_of_ties(spark):
    df = spark.createDataFrame([(9, None), (10, None), (10, None), (9, None), (None, None)], "n long, empty string")
    checks = spark.createDataFrame([("t", "n", "unique"), ("t", "n", "not_null"), ("u", "n", "recency")], "table_name string, column_name string, check_kind string")
    assert _rows(O.column_profile({"t": df}, checks)) == [
        ("t", "empty", 5, 5, 0, 0, None, None, None, []),
        ("t", "n", 5, 1, 2, 4, "9", "10", "9", ["not_null", "unique"]),
    ]
    assert [r.row_count for r in O.column_profile({"t": df.limit(0)}, checks).collect()] == [0, 0]


def test_schema_changes_between_snapshots_of_a_table(spark):
    days = [dt.datetime(2024, 3, d) for d in (1, 2, 3)]
    catalog = [
        ("OLD ", "A", "INT", days[0]), ("OLD", "B", "INT", days[0]),
        ("OLD", "A", "TEXT", days[1]), ("old", " a", "TEXT", days[1]), ("OLD", "C", "INT", days[1]), ("NEW", "A", "INT", days[1]),
        ("OLD", "A", "TEXT", days[2]), ("OLD", "C", "INT", days[2]),
    ]
    df = spark.createDataFrame(catalog, "table_name string, column_name string, data_type string, check_timestamp timestamp_ntz")
    assert _rows(O.schema_changes(df)) == [
        ("new", None, "table_added", days[1], None, None),
        ("old", "a", "type_changed", days[1], "INT", "TEXT"),
        ("old", "b", "column_removed", days[1], "INT", None),
        ("old", "c", "column_added", days[1], None, "INT"),
    ]


def test_alerts_go_to_the_team_of_the_day(spark):
    log = _log(spark, [
        (1, 1, "r", "x", "t", None, 10, 5), (1, 1, "r", "x", "t", None, 10, 5), (2, 4, "r", "x", "t", "warn", 10, 5),
        (3, 4, "r", "x", "t", "error", 10, None), (4, 6, "r", "x", "t", None, 0, 1), (5, 6, "r", "y", "t", None, 4, 0),
    ])
    owners = [("x", "Red", dt.date(2024, 3, 2)), ("x", "Red", dt.date(2024, 3, 2)), ("x", None, dt.date(2024, 3, 6))]
    owners = spark.createDataFrame(owners, "test_unique_id string, team string, valid_from date")
    assert _rows(O.owner_report(log, owners)) == [
        (dt.date(2024, 3, 1), None, 1, 1, 50.0), (dt.date(2024, 3, 4), "Red", 2, 1, 50.0), (dt.date(2024, 3, 6), None, 2, 1, 100.0),
    ]
    assert sorted((r.log_id, r.team) for r in O.team_alerts(log, owners).collect()) == [(1, None), (3, "Red"), (4, None)]


def test_incidents_follow_references_between_failing_tables_only(spark):
    failing = ["a", "b", "c", "d", "e", "f", "alone"]
    log = _log(spark, [(i, 2, "r", "x", t, None, 1, 1) for i, t in enumerate(failing)] + [(90, 2, "r", "x", "fine", None, 1, 0), (91, 1, "r", "x", "past", None, 1, 1)])
    links = [("d", "c"), ("c", "b"), ("b", "a"), ("a", "a"), ("e", "fine"), ("fine", "f"), ("e", "past"), ("d", "c"), ("f", None)]
    checks = spark.createDataFrame([(*link, "relationships") for link in links] + [("e", "f", "unique")], "table_name string, parent_table string, check_kind string")
    found = _rows(H.issue_incidents(checks, log))
    assert found == [
        ("a", "a", 4, True), ("alone", "alone", 1, True), ("b", "a", 4, False), ("c", "a", 4, False), ("d", "a", 4, False),
        ("e", "e", 1, True), ("f", "f", 1, True),
    ]


def test_contributions_add_up_to_the_change_of_the_score(spark):
    log = _log(spark, [(1, 1, "r", "x", "t", None, 10, 5), (2, 1, "r", "y", "t", None, 10, 0), (3, 3, "r", "x", "t", None, 10, 1), (4, 3, "r", "z", "t", None, 0, 1)])
    assert _rows(H.score_change_drivers(log)) == [("x", 10.0, 25.0, 15.0), ("y", 0.0, 0.0, 0.0)]
    assert H.score_change_drivers(log.where("run_date = '2024-03-01'")).count() == 0


def test_repeated_export_rows_inflate_customers(spark):
    day = dt.date(2024, 3, 1)
    orders = [(1, 7, day, "placed"), (1, 7, day, "shipped"), (2, 8, day, "placed"), (3, 9, day, "placed"), (3, None, day, "placed")]
    orders = spark.createDataFrame(orders, "id long, user_id long, order_date date, status string")
    payments = [(1, 1, "coupon", 100), (2, 2, "coupon", 50), (2, 2, "coupon", 50), (3, 3, "coupon", 10), (3, 3, "coupon", 20)]
    payments = spark.createDataFrame(payments, "id long, order_id long, payment_method string, amount long")
    assert _rows(M.duplicate_impact(orders, payments)) == [
        (7, 2, 1, Decimal("2.00"), Decimal("1.00")), (8, 1, 1, Decimal("1.00"), Decimal("0.50")),
    ]


def test_quarantine_holds_the_rows_that_the_suite_counts(spark, out_dir):
    folder = data_dir("odd")
    bad = jobs.quarantine_build(spark, folder, out_dir=out_dir).collect()
    marked = Counter(check for row in bad for check in row.failed_checks)
    suite = jobs.check_suite(spark, folder).where("severity <> 'warn' AND check_kind <> 'recency' AND table_name LIKE 'raw_%'")
    assert marked == Counter({r.test_unique_id: r.no_of_records_failed for r in suite.collect() if r.no_of_records_failed})
    for name in jobs.SHOP_TABLES:
        given = spark.read.parquet(f"{folder}/{name}.parquet")
        stored = spark.read.parquet(f"{out_dir}/raw/{name}")
        kept = stored.select(given.columns)
        assert given.exceptAll(kept).isEmpty() and kept.exceptAll(given).isEmpty()
        assert stored.where("CAST(quarantined AS BOOLEAN) <> (size(failed_checks) > 0)").isEmpty()
    for row in bad:
        assert row.failed_checks == sorted(row.failed_checks) and row.failed_checks
    assert spark.read.parquet(f"{out_dir}/marts/customers").count() == spark.read.parquet(f"{out_dir}/raw/raw_customers").where("quarantined = 'false'").count()
