"""Reports on a small invented history whose expected results are worked out by hand."""

import datetime as dt

import pytest

from dqlens.operators.days import date_spine
from dqlens.plans import reports as R
from dqlens.plans import history as H

# (log_id, day of March 2024, hour, check, dimension, issue type, records, failed) - made up for the test.
LOG = [
    (1, 5, 8, "up", "Completeness", "missing", 100, 50),
    (2, 7, 8, "up", "Completeness", "missing", 100, 10),
    (3, 7, 8, "down", "Validity", "invalid", 100, 20),
    (4, 7, 8, "flat", "Validity", "invalid", 100, 5),
    (5, 7, 8, "fixed", "Uniqueness", "duplicate", 100, 4),
    (6, 7, 8, "flaky", "Consistency", "orphan", 100, 0),
    (7, 7, 9, "flaky", "Consistency", "orphan", 100, 6),
    (8, 7, 8, "gone", "Timeliness", "stale", 100, 25),
    (9, 10, 8, "up", "Completeness", "missing", 100, 12),
    (10, 10, 9, "up", "Completeness", "missing", 100, 13),
    (11, 10, 8, "down", "Validity", "invalid", 100, 8),
    (12, 10, 8, "flat", "Validity", "invalid", 100, 5),
    (13, 10, 8, "fixed", "Uniqueness", "duplicate", 100, 0),
    (14, 10, 8, "flaky", "Consistency", "orphan", 100, 2),
    (15, 10, 9, "flaky", "Consistency", "orphan", 100, 0),
    (16, 10, 8, "new", "Accuracy", "rule", 20, 16),
    (17, 10, 8, "empty", "Accuracy", "rule", 0, 0),
]

SCHEMA = (
    "log_id long, run_id string, run_date date, check_timestamp timestamp_ntz, ingested_at timestamp_ntz, "
    "test_unique_id string, table_name string, column_name string, check_kind string, severity string, "
    "kpi_category string, dq_issue_type string, no_of_records long, no_of_records_failed long, violations long"
)


@pytest.fixture
def log(spark):
    rows = []
    for log_id, day, hour, check, dim, kind, records, failed in LOG:
        ts = dt.datetime(2024, 3, day, hour)
        rows.append((log_id, f"run-{day}-{hour}", ts.date(), ts, ts, check, "t", "c", "not_null", None, dim, kind, records, failed, failed))
    # A retried append: an exact copy that must not count twice.
    rows.append(rows[8])
    return spark.createDataFrame(rows, SCHEMA)


def test_score_overview(log):
    assert [tuple(r) for r in R.score_overview(log).collect()] == [pytest.approx((85.0, -5.0, 80, -20, 6, -4))]


def test_score_by_dimension(log):
    got = {r.dq_kpi: pytest.approx(tuple(r)[1:]) for r in R.score_by_dimension(log).collect()}
    assert got == {
        "Accuracy": (20.0, 0.0, 10, 0, 8, 0),
        "Completeness": (87.5, -2.5, 100, 0, 13, 3),
        "Consistency": (99.0, 2.0, 100, 0, 1, -2),
        "Uniqueness": (100.0, 4.0, 100, 0, 0, -4),
        "Validity": (93.5, 6.0, 100, 0, 7, -6),
    }
    assert R.score_for_dimension(log, "Timeliness").count() == 0
    assert R.score_for_dimension(log, "Validity").first().dq_score == 93.5


def test_today_issues_in_priority_order(log):
    got = [tuple(r) for r in R.today_issues(log).collect()]
    assert got == [
        ("fixed", "Uniqueness", "⬇(-4)", 0.0, 0.0),
        ("flaky", "Consistency", "❗(2)", 2.0, 0.0),
        ("flaky", "Consistency", "⬇(-6)", 0.0, 0.0),
        ("flaky", "Consistency", "⬇(-4)", 2.0, 0.0),
        ("flat", "Validity", "➖(0)", 5.0, 5.0),
        ("down", "Validity", "⬇(-12)", 8.0, 8.0),
        ("up", "Completeness", "⬆(3)", 12.5, 13.0),
        ("new", "Accuracy", "❗(16)", 16.0, 16.0),
    ]


def test_issue_daily_newest_count_only_in_its_group(log):
    got = {(r.test_unique_id, r.status, r.run_date.day): (r.avg_rows_failed, r.last_rows_failed) for r in R.issue_daily(log).collect()}
    assert got[("flaky", 0, 10)] == (0.0, 0.0)
    assert got[("flaky", 1, 10)] == (2.0, 0.0)
    assert got[("up", 1, 10)] == (12.5, 13.0)
    assert got[("up", 1, 7)] == (10.0, 0.0)


def test_issue_runs_numbers_newest_first_with_log_id_tiebreak(spark, log):
    got = {r.log_id: (r.status, r.run_number) for r in R.issue_runs(log).collect()}
    assert got[10] == (1, 1) and got[9] == (1, 2) and got[2] == (1, 3) and got[1] == (1, 4)
    assert got[15] == (0, 1) and got[14] == (1, 2)
    tie = spark.createDataFrame(
        [(1, "k", dt.datetime(2024, 1, 1), None), (2, "k", dt.datetime(2024, 1, 1), 0)],
        "log_id long, test_unique_id string, check_timestamp timestamp_ntz, no_of_records_failed long",
    )
    assert {r.log_id: (r.status, r.run_number) for r in R.issue_runs(tie).collect()} == {1: (1, 2), 2: (0, 1)}


def test_score_trend_follows_the_clock(spark, log):
    got = [pytest.approx((r.run_time.day, r.score, r.target)) for r in R.score_trend(log, "2024-03-10 12:00:00").collect()]
    assert got == [(10, 85.0, 90.0), (9, 0.0, 90.0), (8, 0.0, 90.0), (7, 90.0, 90.0), (6, 0.0, 90.0), (5, 50.0, 90.0)]
    assert R.score_trend(log, "2024-03-16 00:00:00").count() == 0
    assert date_spine(spark, log, "2024-03-10 12:00:00", days=8).count() == 7


def test_recent_logs_skip_empty_relations(log):
    got = [r.log_id for r in R.recent_logs(log).collect()]
    assert len(got) == 16 and got[:3] == [15, 10, 16]
    assert [r.log_id for r in R.recent_logs(log, 2).collect()] == [15, 10]


def test_latest_two_days_labels(log):
    got = {r.log_id: r.day_label for r in R.latest_two_days_report(log).collect()}
    assert got[9] == "latest" and got[2] == "previous" and 1 not in got


def test_empty_history_gives_no_rows(log):
    empty = log.limit(0)
    assert R.score_overview(empty).count() == 0
    assert R.score_by_dimension(empty).count() == 0
    assert R.today_issues(empty).count() == 0


def test_single_day_has_zero_deltas(log):
    one = log.where("run_date = date'2024-03-10'")
    assert [tuple(r) for r in R.score_overview(one).collect()] == [pytest.approx((85.0, 0.0, 80, 0, 6, 0))]


def test_every_row_with_zero_processed_scores_zero_and_overfailed_goes_negative(spark, log):
    zero = log.where("log_id = 17")
    assert R.score_overview(zero).first().dq_score == 0.0
    over = spark.createDataFrame([(1, "r", dt.date(2024, 1, 1), dt.datetime(2024, 1, 1), dt.datetime(2024, 1, 1), "x", "t", "c", "k", None, "Validity", "invalid", 10, 15, 15)], SCHEMA)
    assert R.score_overview(over).first().dq_score == -50.0


def test_null_dimension_row_kept_with_zero_deltas(spark, log):
    nulls = log.unionByName(
        spark.createDataFrame(
            [
                (30, "r", dt.date(2024, 3, 7), dt.datetime(2024, 3, 7, 8), dt.datetime(2024, 3, 7, 8), "z", "t", "c", "k", None, None, "rule", 10, 5, 5),
                (31, "r", dt.date(2024, 3, 10), dt.datetime(2024, 3, 10, 8), dt.datetime(2024, 3, 10, 8), "z", "t", "c", "k", None, None, "rule", 10, 1, 1),
            ],
            SCHEMA,
        )
    )
    got = {r.dq_kpi: tuple(r)[1:] for r in R.score_by_dimension(nulls).collect()}
    assert got[None] == pytest.approx((90.0, 0.0, 10, 0, 1, 0))


@pytest.fixture
def coverage(spark):
    return spark.createDataFrame(
        [
            (dt.datetime(2024, 3, 7, 1), "r1", "t", 40.0, 0.5),
            (dt.datetime(2024, 3, 10, 1), "r2", "t", 50.0, 0.8),
            (dt.datetime(2024, 3, 10, 2), "r3", "u", 60.0, 1.0),
            (dt.datetime(2024, 3, 10, 2), "r3", "u", 60.0, 1.0),
        ],
        "check_timestamp timestamp_ntz, run_id string, table_name string, coverage_pct double, test_to_column_ratio double",
    )


def test_coverage_overview_and_trend(coverage):
    (row,) = R.coverage_overview(coverage).collect()
    assert row.test_coverage == 55.0 and row.test_coverage_delta == 15.0
    assert abs(row.test_to_column - 0.9) < 1e-12 and abs(row.test_to_column_delta - 0.4) < 1e-12
    got = [r.test_coverage for r in R.coverage_trend(coverage, "2024-03-10 12:00:00").collect()]
    assert got == [55.0, 0.0, 0.0, 40.0, 0.0, 0.0]


def test_issue_transitions_and_score_by_table(log):
    got = {r.test_unique_id: r.transition for r in H.issue_transitions(log).collect()}
    assert got == {
        "up": "worsening", "down": "improving", "flat": "unchanged", "fixed": "resolved",
        "flaky": "improving", "new": "new", "gone": "resolved",
    }
    (t,) = H.score_by_table(log).collect()
    assert (t.table_name, t.dq_score, t.dq_score_delta) == ("t", pytest.approx(85.0), pytest.approx(-5.0))
