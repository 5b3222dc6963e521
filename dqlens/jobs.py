"""Ready-to-run jobs: each reads the tables it needs from a table folder and returns a DataFrame.

A table folder holds one ``<name>.parquet`` per table: the raw shop exports
(raw_customers, raw_orders, raw_payments), the check configuration (dq_checks), the issue
log (dq_issue_log), the column catalogue (dq_column_catalog) and the stored coverage
history (test_coverage). Every job takes ``(spark, tables_dir)`` and its own parameters
with defaults. Jobs that store tables write under the session's storage root (see
``sources.tables.storage_root``) in a folder of their own.
"""

from __future__ import annotations

import secrets

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dqlens.functions.columns import is_failing
from dqlens.operators import checks as C
from dqlens.operators import days as DAYS
from dqlens.operators.sketches import approx_distinct, heavy_hitters, key_distinct_report, quantiles
from dqlens.plans import build as B
from dqlens.plans import dashboards as D
from dqlens.plans import history as H
from dqlens.plans import incremental as I
from dqlens.plans import keys as K
from dqlens.plans import learn as L
from dqlens.plans import marts as MM
from dqlens.plans import models as M
from dqlens.plans import operations as O
from dqlens.plans import patterns as P
from dqlens.plans import reports as R
from dqlens.plans.suite import check_suite as _check_suite
from dqlens.plans.suite import issue_log_rows as _issue_log_rows
from dqlens.sources.tables import SHOP_SCHEMAS, new_output_dir, read_table, require_schema, store_table, table_output_dir
from dqlens.streaming import log_jobs as LJ
from dqlens.streaming.common import file_stream, run_available
from dqlens.streaming.missed_runs import read_missed_runs, start_missed_runs
from dqlens.streaming.payment_checks import read_payment_checks, start_payment_checks

SHOP_TABLES = ("raw_customers", "raw_orders", "raw_payments")
# Default clocks of the shop build and of the history reports.
BUILD_AS_OF = "2024-04-01 00:00:00"
REPORT_AS_OF = "2024-03-31 12:00:00"


def _t(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    return read_table(spark, tables_dir, name)


def _shop(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    return require_schema(_t(spark, tables_dir, name), SHOP_SCHEMAS[name], name)


def _log(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _t(spark, tables_dir, "dq_issue_log")


# ---- checks -------------------------------------------------------------------------------


def unique_payment_ids(spark, tables_dir):
    """Payment ids held by two or more raw payment rows, with their row counts."""
    return C.check_unique(_shop(spark, tables_dir, "raw_payments"), "id")


def null_order_dates(spark, tables_dir):
    """Raw order rows without an order date."""
    return C.check_not_null(_shop(spark, tables_dir, "raw_orders"), "order_date")


ORDER_STATUSES = ("placed", "shipped", "completed", "return_pending", "returned")


def invalid_order_status(spark, tables_dir, values=ORDER_STATUSES):
    """Order statuses outside the accepted list (exact comparison), with row counts."""
    return C.check_accepted_values(_shop(spark, tables_dir, "raw_orders"), "status", values)


def invalid_payment_methods(spark, tables_dir, values=M.DEFAULT_METHODS):
    """Payment methods outside the listed ones (exact comparison), with row counts."""
    return C.check_accepted_values(_shop(spark, tables_dir, "raw_payments"), "payment_method", values)


RECENCY_INTERVALS = (1, 2, 3, 7)


def unexpected_recency_intervals(spark, tables_dir, values=RECENCY_INTERVALS):
    """Configured recency intervals outside the accepted numbers, with row counts."""
    return C.check_accepted_values(_t(spark, tables_dir, "dq_checks"), "recency_interval", values)


def orphan_orders(spark, tables_dir):
    """Raw orders whose customer is missing from the raw customers."""
    return C.check_relationships(
        _shop(spark, tables_dir, "raw_orders"), "user_id", _shop(spark, tables_dir, "raw_customers"), "id"
    )


def orphan_payments(spark, tables_dir):
    """Raw payments whose order is missing from the raw orders."""
    return C.check_relationships(
        _shop(spark, tables_dir, "raw_payments"), "order_id", _shop(spark, tables_dir, "raw_orders"), "id"
    )


def stale_orders(spark, tables_dir, as_of=BUILD_AS_OF, datepart="day", interval=3):
    """A row when the newest order date is older than ``as_of`` minus the interval."""
    return C.check_recency(_shop(spark, tables_dir, "raw_orders"), "order_date", datepart, interval, as_of)


def negative_payments(spark, tables_dir):
    """Raw payments with a negative amount."""
    return C.check_predicate(_shop(spark, tables_dir, "raw_payments"), "amount < 0")


def bad_ids_across(spark, tables_dir):
    """Rows of the three raw shop tables, stacked, whose id is zero or negative."""
    tables = {name: _shop(spark, tables_dir, name) for name in SHOP_TABLES}
    return C.check_across(tables, ["id"], "id <= 0")


def check_severity(spark, tables_dir):
    """Outcome (pass / warn / fail) of every logged execution."""
    return H.check_severity_of_log(_log(spark, tables_dir))


def check_suite(spark, tables_dir, as_of=BUILD_AS_OF):
    """Every configured check on the raw shop tables, evaluated in one job."""
    tables = {name: _shop(spark, tables_dir, name) for name in SHOP_TABLES}
    return _check_suite(tables, _t(spark, tables_dir, "dq_checks"), as_of)


def issue_log_rows(spark, tables_dir, run_id="run-0001", as_of=BUILD_AS_OF):
    """The stamped rows a run of the shop check suite appends to the issue log."""
    return _issue_log_rows(check_suite(spark, tables_dir, as_of), run_id, as_of)


# ---- models -------------------------------------------------------------------------------


def stg_customers(spark, tables_dir):
    """Staged customers."""
    return M.stg_customers(_shop(spark, tables_dir, "raw_customers"))


def stg_orders(spark, tables_dir):
    """Staged orders."""
    return M.stg_orders(_shop(spark, tables_dir, "raw_orders"))


def stg_payments(spark, tables_dir):
    """Staged payments with dollar amounts."""
    return M.stg_payments(_shop(spark, tables_dir, "raw_payments"))


def customer_orders(spark, tables_dir):
    """First and latest order date and order count per customer."""
    return M.customer_orders(stg_orders(spark, tables_dir))


def customer_payments(spark, tables_dir):
    """Total paid per customer through their orders."""
    return M.customer_payments(stg_payments(spark, tables_dir), stg_orders(spark, tables_dir))


def customers_mart(spark, tables_dir, as_of=BUILD_AS_OF):
    """The customers mart."""
    return M.customers_mart(
        stg_customers(spark, tables_dir), stg_orders(spark, tables_dir), stg_payments(spark, tables_dir), as_of
    )


def order_payments(spark, tables_dir, methods=M.DEFAULT_METHODS):
    """Per-method and total amounts per order."""
    return M.order_payments(stg_payments(spark, tables_dir), methods)


def orders_mart(spark, tables_dir, methods=M.DEFAULT_METHODS):
    """The orders mart."""
    return M.orders_mart(stg_orders(spark, tables_dir), stg_payments(spark, tables_dir), methods)


def orders_status_or_null(spark, tables_dir, value="completed"):
    """Staged orders with the given status or none."""
    return M.filter_with_default(stg_orders(spark, tables_dir), "status", value)


# ---- history ------------------------------------------------------------------------------


def quality_metrics(spark, tables_dir):
    """One quality-metric row per logged execution."""
    return R.quality_metrics(_log(spark, tables_dir))


def check_coverage(spark, tables_dir):
    """Coverage per catalogue snapshot run, from the catalogue and the log."""
    return H.check_coverage(_t(spark, tables_dir, "dq_column_catalog"), _log(spark, tables_dir))


def coverage_from_catalog(spark, tables_dir):
    """Latest-day coverage overview computed from catalogue snapshots and the log."""
    return H.coverage_from_catalog(_t(spark, tables_dir, "dq_column_catalog"), _log(spark, tables_dir))


def late_log_rows(spark, tables_dir, limit_hours=24.0):
    """Executions logged more than ``limit_hours`` after they ran."""
    return H.late_log_rows(_log(spark, tables_dir), limit_hours)


def checks_never_run(spark, tables_dir):
    """Configured checks with no logged execution."""
    return H.checks_never_run(_t(spark, tables_dir, "dq_checks"), _log(spark, tables_dir))


def unchecked_columns(spark, tables_dir):
    """Latest catalogued columns that no column-level check covers."""
    return H.unchecked_columns(_t(spark, tables_dir, "dq_column_catalog"), _t(spark, tables_dir, "dq_checks"))


def run_summary(spark, tables_dir):
    """Start, end, checks run and checks failing per run."""
    return H.run_summary(_log(spark, tables_dir))


def daily_failures_by_kind(spark, tables_dir):
    """Executions, failing executions and failed records per day and check kind."""
    return H.daily_failures_by_kind(_log(spark, tables_dir))


def score_by_table(spark, tables_dir):
    """Latest-day score per checked table with its change."""
    return H.score_by_table(_log(spark, tables_dir))


def issue_transitions(spark, tables_dir):
    """New, worsening, improving, unchanged and resolved issues between the last two days."""
    return H.issue_transitions(_log(spark, tables_dir))


def issue_streaks(spark, tables_dir):
    """Current failing streak per check."""
    return H.issue_streaks(_log(spark, tables_dir))


def flapping_checks(spark, tables_dir):
    """Checks that keep switching between pass and fail."""
    return H.flapping_checks(_log(spark, tables_dir))


def stale_monitored_tables(spark, tables_dir, as_of="2024-03-31 23:59:59"):
    """Checked tables without an execution in the last 24 hours before ``as_of``."""
    return H.stale_monitored_tables(_t(spark, tables_dir, "dq_checks"), _log(spark, tables_dir), as_of)


def downstream_impact(spark, tables_dir):
    """Tables transitively exposed, through relationships, to tables failing on the latest day."""
    return H.downstream_impact(_t(spark, tables_dir, "dq_checks"), _log(spark, tables_dir))


# ---- reports ------------------------------------------------------------------------------


def latest_two_days(spark, tables_dir):
    """Log rows of the latest and previous day with data, labelled."""
    return R.latest_two_days_report(_log(spark, tables_dir))


def date_spine(spark, tables_dir, as_of=REPORT_AS_OF, days=7):
    """Report-window dates, cut at the latest day with data."""
    return DAYS.date_spine(spark, _log(spark, tables_dir), as_of, days)


def score_overview(spark, tables_dir):
    """Latest-day quality score with changes."""
    return R.score_overview(_log(spark, tables_dir))


def score_by_dimension(spark, tables_dir):
    """Latest-day quality score per dimension with changes."""
    return R.score_by_dimension(_log(spark, tables_dir))


def score_for_dimension(spark, tables_dir, dimension="Completeness"):
    """One dimension's latest-day score row."""
    return R.score_for_dimension(_log(spark, tables_dir), dimension)


def score_trend(spark, tables_dir, as_of=REPORT_AS_OF, days=7, target=90.0):
    """Daily quality score over the report window."""
    return R.score_trend(_log(spark, tables_dir), as_of, days, target)


def coverage_overview(spark, tables_dir):
    """Latest-day stored test coverage with changes."""
    return R.coverage_overview(_t(spark, tables_dir, "test_coverage"))


def coverage_trend(spark, tables_dir, as_of=REPORT_AS_OF, days=7, target=30.0):
    """Daily stored test coverage over the report window."""
    return R.coverage_trend(_t(spark, tables_dir, "test_coverage"), as_of, days, target)


def issue_runs(spark, tables_dir):
    """Pass/fail status and newest-first run number of every execution."""
    return R.issue_runs(_log(spark, tables_dir))


def issue_daily(spark, tables_dir):
    """Mean and newest failed counts per check, status and day over the last two days."""
    return R.issue_daily(_log(spark, tables_dir))


def today_issues(spark, tables_dir):
    """Checks failing on the last two days with change indicators, by priority."""
    return R.today_issues(_log(spark, tables_dir))


def recent_logs(spark, tables_dir, n=100):
    """The newest ``n`` executions over non-empty relations."""
    return R.recent_logs(_log(spark, tables_dir), n)


# ---- sinks --------------------------------------------------------------------------------


def seed_load(spark, tables_dir, out_dir=None):
    """Validate and store the three raw exports; rows stored per table."""

    out_dir = out_dir or table_output_dir(spark, "seed_load", tables_dir)
    return B.seed_load({name: _t(spark, tables_dir, name) for name in SHOP_TABLES}, out_dir)


def shop_build(spark, tables_dir, out_dir=None, as_of=BUILD_AS_OF, methods=M.DEFAULT_METHODS):
    """Build the staging views and store both marts; the stored customers mart read back."""

    out_dir = out_dir or table_output_dir(spark, "shop_build", tables_dir)
    raw = {name: _shop(spark, tables_dir, name) for name in SHOP_TABLES}
    return B.shop_build(raw, out_dir, as_of, methods)["customers"]


def build_and_log(spark, tables_dir, out_dir=None, run_id="run-0001", as_of=BUILD_AS_OF, logging_enabled=True):
    """Models, shop checks (raw tables and marts) and an idempotent append to the issue history."""

    out_dir = out_dir or new_output_dir(spark, "build_and_log")
    raw = {name: _shop(spark, tables_dir, name) for name in SHOP_TABLES}
    return B.build_and_log(
        raw, _t(spark, tables_dir, "dq_checks"), f"{out_dir}/marts", f"{out_dir}/dq_issue_log",
        run_id, as_of, logging_enabled,
    )


def gated_build(spark, tables_dir, out_dir=None, as_of=BUILD_AS_OF):
    """Store each mart only if the raw tables behind it pass their error-severity checks; a row per mart."""

    out_dir = out_dir or table_output_dir(spark, "gated_build", tables_dir)
    raw = {name: _shop(spark, tables_dir, name) for name in SHOP_TABLES}
    return B.gated_build(raw, _t(spark, tables_dir, "dq_checks"), out_dir, as_of)


def quarantine_build(spark, tables_dir, out_dir=None, as_of=BUILD_AS_OF):
    """Set aside raw rows that break error-severity checks, and build the marts from the others; the bad rows."""

    out_dir = out_dir or table_output_dir(spark, "quarantine_build", tables_dir)
    raw = {name: _shop(spark, tables_dir, name) for name in SHOP_TABLES}
    return B.quarantine_build(raw, _t(spark, tables_dir, "dq_checks"), out_dir, as_of)


def issue_log_append(spark, tables_dir, out_dir=None):
    """Append the issue log in one batch to a run_date-partitioned history; the history read back."""

    out_dir = out_dir or new_output_dir(spark, "issue_log_append")
    return B.issue_log_append(_log(spark, tables_dir), f"{out_dir}/dq_issue_log")


# ---- streams ------------------------------------------------------------------------------


def _log_stream(spark, tables_dir, max_files_per_trigger=None):

    schema = _log(spark, tables_dir).schema
    return file_stream(spark, f"{tables_dir.rstrip('/')}/dq_issue_log*.parquet", schema, max_files_per_trigger)


def stream_log_ingest(spark, tables_dir, out_dir=None):
    """Ingest the issue log as a stream into the partitioned history; the history read back."""

    out_dir = out_dir or new_output_dir(spark, "stream_log_ingest")
    history = f"{out_dir}/dq_issue_log"
    run_available(LJ.start_log_ingest(_log_stream(spark, tables_dir), history, f"{out_dir}/_checkpoint"))
    return spark.read.parquet(history).select(*R.LOG_COLUMNS)


def stream_failure_alerts(spark, tables_dir, out_dir=None):
    """One alert per failing error-severity execution, delivered once; the alerts read back."""

    out_dir = out_dir or new_output_dir(spark, "stream_failure_alerts")
    run_available(LJ.start_failure_alerts(_log_stream(spark, tables_dir), f"{out_dir}/alerts", f"{out_dir}/_checkpoint"))
    return LJ.read_alerts(spark, f"{out_dir}/alerts")


def stream_issue_daily_counts(spark, tables_dir, out_dir=None, late_hours=48):
    """Streaming daily counts per dimension with a 48-hour lateness limit; final counts."""

    out_dir = out_dir or new_output_dir(spark, "stream_issue_daily_counts")
    emitted = f"{out_dir}/daily_counts"
    run_available(LJ.start_daily_counts(_log_stream(spark, tables_dir), emitted, f"{out_dir}/_checkpoint", late_hours))
    return LJ.close_open_days(spark, emitted, _log(spark, tables_dir), late_hours)


def stream_score_by_day(spark, tables_dir, out_dir=None):
    """Streaming daily score per dimension, late rows included; the current scores."""

    out_dir = out_dir or new_output_dir(spark, "stream_score_by_day")
    run_available(LJ.start_score_by_day(_log_stream(spark, tables_dir), f"{out_dir}/partials", f"{out_dir}/_checkpoint"))
    return LJ.read_score_by_day(spark, f"{out_dir}/partials")


def stream_payment_checks(spark, tables_dir, out_dir=None):
    """Row-level payment checks over the payments export read as a stream; the rule report."""

    out_dir = out_dir or new_output_dir(spark, "stream_payment_checks")
    schema = _shop(spark, tables_dir, "raw_payments").schema
    stream = require_schema(file_stream(spark, f"{tables_dir.rstrip('/')}/raw_payments*.parquet", schema), SHOP_SCHEMAS["raw_payments"])
    run_available(start_payment_checks(stream, f"{out_dir}/tallies", f"{out_dir}/_checkpoint"))
    return read_payment_checks(spark, f"{out_dir}/tallies")


# ---- approximate statistics ---------------------------------------------------------------


def approx_key_distinct(spark, tables_dir):
    """Estimated distinct ids against row counts for each raw shop table."""
    return key_distinct_report({name: _shop(spark, tables_dir, name) for name in SHOP_TABLES})


def approx_rows_failed_quantiles(spark, tables_dir):
    """Approximate median, 95th and 99th percentile of failed counts per quality dimension."""

    rows = DAYS.one_per_key(_log(spark, tables_dir), columns=["kpi_category", "no_of_records_failed"])
    return quantiles(rows.where(F.col("no_of_records_failed").isNotNull()), ["kpi_category"], "no_of_records_failed")


def approx_heavy_hitter_keys(spark, tables_dir, min_share=0.01):
    """Customer ids owning at least ``min_share`` of the orders, with their order counts."""
    return heavy_hitters(_shop(spark, tables_dir, "raw_orders"), "user_id", min_share)


def approx_failing_checks_per_day(spark, tables_dir):
    """Per day: exact distinct executions and the estimated number of distinct failing checks."""

    log = _log(spark, tables_dir)
    # Two separate per-day aggregates: an exact distinct count next to a sketch in one
    # aggregate would make Spark keep a sketch per (day, log_id) while it de-duplicates.
    executions = log.select("run_date", "log_id").distinct().groupBy("run_date").agg(
        F.count(F.lit(1)).alias("executions")
    )
    failing = F.when(is_failing(F.col("no_of_records_failed")), F.col("test_unique_id"))
    estimates = log.groupBy("run_date").agg(approx_distinct(failing).alias("failing_checks"))
    return executions.join(estimates, "run_date")


# ---- learned ------------------------------------------------------------------------------


def failure_forecast(spark, tables_dir):
    """Probability that each check fails on its next run, learned from its executions."""
    return L.failure_forecast(_log(spark, tables_dir), _t(spark, tables_dir, "dq_checks"))


def rows_failed_anomalies(spark, tables_dir):
    """Executions whose failed count departs from the check's normal level at that hour."""
    return L.rows_failed_anomalies(_log(spark, tables_dir))


# ---- dashboards ---------------------------------------------------------------------------


def score_dashboard(spark, tables_dir, as_of=REPORT_AS_OF, dimension="Completeness"):
    """Panels of the quality-score app."""
    return D.score_dashboard(_log(spark, tables_dir), as_of, dimension)


def coverage_dashboard(spark, tables_dir, as_of=REPORT_AS_OF):
    """Panels of the test-coverage app."""
    return D.coverage_dashboard(_t(spark, tables_dir, "test_coverage"), _log(spark, tables_dir), as_of)


def issues_dashboard(spark, tables_dir):
    """Panels of the today's-issues app."""
    return D.issues_dashboard(_log(spark, tables_dir))


# ---- further reports ----------------------------------------------------------------------


def failure_forecast_backtest(spark, tables_dir, cutoff="2024-03-15 00:00:00"):
    """Held-out accuracy of the failure forecast: Brier score and log loss against the base rate."""
    return L.forecast_backtest(_log(spark, tables_dir), cutoff)


def score_trend_by_dimension(spark, tables_dir, as_of=REPORT_AS_OF, days=7):
    """Daily quality score per dimension over the report window."""
    return R.score_trend_by_dimension(_log(spark, tables_dir), as_of, days)


def coverage_by_table(spark, tables_dir):
    """Latest-day stored coverage per table with its change."""
    return R.coverage_by_table(_t(spark, tables_dir, "test_coverage"))


def payment_reconciliation(spark, tables_dir):
    """Paid dollars split into attributed to customers, on orders without customer and on unknown orders."""
    return M.payment_reconciliation(stg_orders(spark, tables_dir), stg_payments(spark, tables_dir), stg_customers(spark, tables_dir))


def table_health(spark, tables_dir):
    """Per checked table on the latest day: executions, failures, warnings and score."""
    return H.table_health(_log(spark, tables_dir))


def check_error_report(spark, tables_dir):
    """Errors that broke off check executions, grouped by kind of message."""
    return O.check_error_report(_log(spark, tables_dir), _t(spark, tables_dir, "dq_check_timings"))


def check_runtime_report(spark, tables_dir):
    """Run time of every check and run per day, ranked."""
    return O.check_runtime_report(_log(spark, tables_dir), _t(spark, tables_dir, "dq_check_timings"))


def column_profile(spark, tables_dir):
    """Profile of every raw shop column, beside the kinds of checks that it has."""
    return O.column_profile({name: _shop(spark, tables_dir, name) for name in SHOP_TABLES}, _t(spark, tables_dir, "dq_checks"))


def schema_changes(spark, tables_dir):
    """Columns added, removed or retyped between catalogue snapshots, and new tables."""
    return O.schema_changes(_t(spark, tables_dir, "dq_column_catalog"))


def owner_report(spark, tables_dir, out_dir=None):
    """Executions, alerts and score per day and owning team; the alerts are stored, partitioned by team."""

    out_dir = out_dir or table_output_dir(spark, "owner_report", tables_dir)
    log, owners = _log(spark, tables_dir), _t(spark, tables_dir, "dq_check_owners")
    store_table(O.team_alerts(log, owners), f"{out_dir}/alerts", partition_by=["team"])
    return O.owner_report(log, owners)


def duplicate_impact(spark, tables_dir):
    """Customers whose figures are inflated by repeated export rows."""
    return M.duplicate_impact(_shop(spark, tables_dir, "raw_orders"), _shop(spark, tables_dir, "raw_payments"))


def issue_incidents(spark, tables_dir):
    """Tables failing on the latest day, grouped into incidents along their references."""
    return H.issue_incidents(_t(spark, tables_dir, "dq_checks"), _log(spark, tables_dir))


def score_change_drivers(spark, tables_dir):
    """Points that each check added to the latest overall score or took away."""
    return H.score_change_drivers(_log(spark, tables_dir))


# ---- keys, patterns and living marts ------------------------------------------------------


def candidate_keys(spark, tables_dir, out_dir=None):
    """The smallest sets of columns that identify a row of each raw and history table."""
    names = (*SHOP_TABLES, "dq_column_catalog", "test_coverage")
    return K.candidate_keys({n: _t(spark, tables_dir, n) for n in names}, out_dir or new_output_dir(spark, "candidate_keys"))


def failure_rate_shifts(spark, tables_dir):
    """Days from which on a check failed lastingly more or less often than before."""
    return P.failure_rate_shifts(_log(spark, tables_dir))


def failing_together(spark, tables_dir, out_dir=None, least_runs=5, least_lift=2.0):
    """Pairs of checks that fail in the same runs more often than chance."""
    return P.failing_together(_log(spark, tables_dir), out_dir or new_output_dir(spark, "failing_together"), least_runs, least_lift)


def amount_drift(spark, tables_dir):
    """Months whose payment amounts are distributed differently from the month before."""
    return P.amount_drift(_shop(spark, tables_dir, "raw_orders"), _shop(spark, tables_dir, "raw_payments"))


def customers_mart_update(spark, tables_dir, out_dir=None, since="2024-03-01", as_of=BUILD_AS_OF):
    """Store the customers mart without the orders from ``since`` on, then bring it up to date; the mart read back."""

    out_dir = out_dir or new_output_dir(spark, "customers_mart_update")
    customers, orders, payments = stg_customers(spark, tables_dir), stg_orders(spark, tables_dir), stg_payments(spark, tables_dir)
    earlier = orders.where((F.col("order_date") < F.lit(since).cast("date")) | F.col("order_date").isNull())
    MM.store_customers_mart(M.customers_mart(customers, earlier, payments, f"{since} 00:00:00"), f"{out_dir}/customers")
    mart = M.customers_mart(customers, orders, payments, as_of)
    return MM.update_customers_mart(mart, f"{out_dir}/customers", f"{out_dir}/staging")


def shareable_marts(spark, tables_dir, out_dir=None, secret=None, as_of=BUILD_AS_OF):
    """Store copies of both marts without personal data; the customers copy. Without a ``secret``, the keys are new in each run."""

    out_dir = out_dir or table_output_dir(spark, "shareable_marts", tables_dir)
    customers, orders = customers_mart(spark, tables_dir, as_of), orders_mart(spark, tables_dir)
    return MM.shareable_marts(customers, orders, secret or secrets.token_hex(32), out_dir)["customers"]


def stream_missed_runs(spark, tables_dir, out_dir=None, max_silence_hours=24):
    """Checks that didn't run for more than a day, alerted once each; the alerts read back."""

    out_dir = out_dir or new_output_dir(spark, "stream_missed_runs")
    run_available(start_missed_runs(_log_stream(spark, tables_dir), f"{out_dir}/alerts", f"{out_dir}/_checkpoint", max_silence_hours))
    return read_missed_runs(spark, f"{out_dir}/alerts")


def incremental_suite(spark, tables_dir, out_dir=None, since="2024-03-01"):
    """Per order date and check of raw_orders, the result over all orders up to that day.

    Orders from ``since`` on are added to what is stored of the days before, whose rows aren't read again.
    """

    out_dir = out_dir or new_output_dir(spark, "incremental_suite")
    tables = {name: _shop(spark, tables_dir, name) for name in SHOP_TABLES}
    checks = [row.asDict() for row in _t(spark, tables_dir, "dq_checks").where(F.col("table_name") == "raw_orders").collect()]
    new = F.coalesce(F.col("order_date") >= F.lit(since).cast("date"), F.lit(False))
    for delivery in (~new, new):
        I.record_days(tables["raw_orders"].where(delivery), tables, checks, f"{out_dir}/days", "order_date")
    return I.totals_by_day(spark, f"{out_dir}/days", tables, checks).withColumnRenamed("day", "order_date")
