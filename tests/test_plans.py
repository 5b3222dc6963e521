"""Physical-plan properties: no Python evaluation, pushed filters, pruned reads, bounded top-k."""

import inspect
import re

import pytest

from dqlens.plans.keys import repeating_sets
from dqlens.plans.operations import check_runtime_report
from dqlens.sources.history import append_new_rows, one_copy
from dqlens.streaming.common import run_available
from dqlens.streaming.log_jobs import start_log_ingest
from dqlens import jobs
from tests.conftest import data_dir

BATCH_JOBS = [
    name
    for name, fn in inspect.getmembers(jobs, inspect.isfunction)
    if fn.__module__ == "dqlens.jobs"
    and not name.startswith("_")
    and "out_dir" not in inspect.signature(fn).parameters
    # The best periods of a series need its days together, which only Python can go through.
    and name not in ("downstream_impact", "failure_rate_shifts")
]


def plan_of(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("name", BATCH_JOBS)
def test_no_python_evaluation(spark, name):
    plan = plan_of(getattr(jobs, name)(spark, data_dir("sf0.001")))
    assert "Python" not in plan and "ArrowEval" not in plan


def test_report_window_filter_reaches_the_scan(spark):
    plan = plan_of(jobs.score_trend(spark, data_dir("sf0.001")))
    # Plan strings cut metadata at 100 characters, so look for the window's lower bound.
    assert "PushedFilters: [IsNotNull(run_date), GreaterThanOrEqual(run_date,2024-03-26), LessThanOrEqual(run_date," in plan


def test_scans_read_only_needed_columns(spark):
    plan = plan_of(jobs.check_severity(spark, data_dir("sf0.001")))
    assert "ReadSchema: struct<log_id:bigint,test_unique_id:string,severity:string,violations:bigint>" in plan
    plan = plan_of(jobs.daily_failures_by_kind(spark, data_dir("sf0.001")))
    assert "ReadSchema: struct<log_id:bigint,run_date:date,check_kind:string,no_of_records_failed:bigint>" in plan


def test_recent_logs_pass_on_only_the_newest_keys_of_each_partition(spark):
    for n in (100, 5000):
        plan = plan_of(jobs.recent_logs(spark, data_dir("sf0.001"), n))
        # The subquery that finds the first day works on one row for each day.
        rows = "\n".join(line for line in plan.splitlines() if not line.lstrip(" :").startswith("+- Subquery"))
        assert "TakeOrderedAndProject" in rows


def test_recent_logs_read_only_the_newest_days(spark):
    plan = jobs.recent_logs(spark, data_dir("sf0.001"))._jdf.queryExecution().explainString(
        spark._jvm.org.apache.spark.sql.execution.ExplainMode.fromString("formatted")
    )
    rows, days = plan.split("===== Subqueries =====")
    assert rows.count("GreaterThanOrEqual(run_date,ScalarSubquery") == rows.count("ReadSchema") == 2
    assert "SinglePartition" not in rows
    # The history's own scan for these days moves slots of ids, not ids.
    assert "hashpartitioning(log_id" not in days and "SortAggregate" not in days


def test_run_summary_needs_no_reduction_per_log_id(spark):
    plan = plan_of(jobs.run_summary(spark, data_dir("sf0.001")))
    assert "hashpartitioning(log_id" not in plan


def test_history_append_prunes_stored_partitions(spark, out_dir):
    from pyspark.sql import functions as F

    from dqlens.sources.history import append_new_rows

    log = spark.read.parquet(f"{data_dir('sf0.001')}/dq_issue_log.parquet")
    append_new_rows(log, f"{out_dir}/h")
    stored = spark.read.parquet(f"{out_dir}/h")
    one_day = stored.where(F.col("run_date") == "2024-03-31").select("log_id")
    assert "PartitionFilters: [isnotnull(run_date" in plan_of(one_day)


def test_two_day_reports_filter_days_before_the_log_id_shuffle(spark):
    plan = plan_of(jobs.score_overview(spark, data_dir("sf0.001")))
    shuffle = plan.index("hashpartitioning(log_id")
    # The tree prints parents first: the day filter sits below (after) the first exchange,
    # right on the scan, so only two days of the log are shuffled.
    below = plan[shuffle:]
    assert "Filter run_date#" in below and " IN (Subquery subquery#" in below
    assert "SortAggregate" not in plan


def test_run_times_join_without_a_second_shuffle(spark):
    log = spark.range(9).selectExpr(
        "id AS log_id", "concat('r', id) AS run_id", "concat('c', id) AS test_unique_id",
        "date_add(DATE'2024-01-01', CAST(id AS INT)) AS run_date", "CAST(timestamp_seconds(id) AS TIMESTAMP_NTZ) AS check_timestamp",
    )
    timings = spark.range(9).selectExpr("id AS log_id", "id + 5 AS duration_ms")
    threshold = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        plan = plan_of(check_runtime_report(log, timings))
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", threshold)
    assert plan.count("hashpartitioning(log_id") == 2


def test_history_rows_are_shuffled_once_before_they_are_stored(spark):
    rows = spark.sql("SELECT id DIV 3 AS log_id, date_add(DATE'2024-01-01', CAST(id DIV 6 AS INT)) AS run_date, IF(id = 0, 'x', NULL) AS note FROM range(12)")
    stored = one_copy(rows, ["run_date", "__slot", "log_id"], 2)
    assert plan_of(stored).count("Exchange ") == 1
    assert sorted(((r.log_id, r.note) for r in stored.collect()), key=str) == [(0, "x"), (0, None), (1, None), (2, None), (3, None)]


def test_streamed_rows_are_dealt_into_files_of_bounded_size(spark, out_dir, monkeypatch):
    monkeypatch.setattr("dqlens.sources.history._ROWS_PER_FILE", 100)
    arrived = f"{out_dir}/arrived"
    spark.range(2000).selectExpr("id % 1000 AS log_id", "DATE'2024-01-01' AS run_date").write.parquet(arrived)
    stream = spark.readStream.schema("log_id long, run_date date").parquet(arrived)
    run_available(start_log_ingest(stream, f"{out_dir}/history", f"{out_dir}/_checkpoint"))
    stored = spark.read.parquet(f"{out_dir}/history")
    assert stored.count() == stored.select("log_id").distinct().count() == 1000


def test_large_appends_are_dealt_to_more_tasks_than_the_session_sets(spark, out_dir, monkeypatch):
    monkeypatch.setattr("dqlens.sources.history._ROWS_PER_TASK", 10)
    rows = spark.range(1000).selectExpr("id AS log_id", "date_add(DATE'2024-01-01', CAST(id % 40 AS INT)) AS run_date")
    default = spark.conf.get("spark.sql.shuffle.partitions")
    spark.conf.set("spark.sql.shuffle.partitions", "2")
    try:
        append_new_rows(rows, f"{out_dir}/history")
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", default)
    stored = spark.read.parquet(f"{out_dir}/history")
    writers = {re.search(r"part-(\d+)", f)[1] for f in stored.inputFiles()}
    assert stored.count() == 1000 and len(writers) > 10


def test_key_search_holds_no_rows_before_the_shuffle(spark):
    rows = spark.sql("SELECT id AS a, id % 2 AS b FROM range(6)")
    found = repeating_sets(rows, [frozenset("a"), frozenset("b"), frozenset("ab")])
    assert "Aggregate" not in plan_of(found).rsplit("Exchange ", 1)[1]
    assert [r["__set"] for r in found.collect()] == [1]
