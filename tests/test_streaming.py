"""Streaming jobs: stopped and restarted part-way, they end with the same result as one run."""

import os

import pyarrow.parquet as pq
import pytest

from dqlens import jobs
from dqlens.streaming.common import file_stream, run_available
from dqlens.streaming.log_jobs import (
    close_open_days,
    read_alerts,
    read_score_by_day,
    start_daily_counts,
    start_failure_alerts,
    start_log_ingest,
    start_score_by_day,
)
from dqlens.streaming.payment_checks import read_payment_checks, start_payment_checks
from tests.compare import diff, duck_rows, sql_text
from tests.conftest import data_dir

PARTS = 6


def _split(src: str, dest: str, name: str, parts: int) -> list[str]:
    """Copies of a table cut into arrival-ordered files (the test's landing folder)."""
    table = pq.read_table(src)
    step = -(-table.num_rows // parts)
    paths = []
    for i in range(parts):
        path = os.path.join(dest, f"{name}-{i:02d}.parquet")
        pq.write_table(table.slice(i * step, step), path)
        paths.append(path)
    return paths


@pytest.fixture
def landing(out_dir):
    """Source folder fed in two deliveries: the first half of the files, then the rest."""
    staged = os.path.join(out_dir, "staged")
    os.makedirs(staged)
    files = _split(f"{data_dir('sf0.01')}/dq_issue_log.parquet", staged, "dq_issue_log", PARTS)
    folder = os.path.join(out_dir, "landing")
    os.makedirs(folder)

    def deliver(first: int, last: int) -> None:
        for p in files[first:last]:
            os.link(p, os.path.join(folder, os.path.basename(p)))

    return folder, deliver


def _log_stream(spark, folder):
    schema = spark.read.parquet(f"{data_dir('sf0.01')}/dq_issue_log.parquet").schema
    return file_stream(spark, f"{folder}/dq_issue_log*.parquet", schema, max_files_per_trigger=1)


def _expect(spark, name, result):
    cols, rows = duck_rows(data_dir("sf0.01"), sql_text(name))
    problem = diff(result.columns, result.collect(), cols, rows)
    assert problem is None, problem


def test_alerts_are_delivered_once(spark, out_dir, landing):
    folder, deliver = landing
    alerts, ckpt = f"{out_dir}/alerts", f"{out_dir}/ckpt"
    deliver(0, 3)
    run_available(start_failure_alerts(_log_stream(spark, folder), alerts, ckpt))
    deliver(3, PARTS)
    run_available(start_failure_alerts(_log_stream(spark, folder), alerts, ckpt))
    _expect(spark, "stream_failure_alerts", read_alerts(spark, alerts))


def test_daily_counts_emit_closed_days_once_and_close_the_rest(spark, out_dir, landing):
    folder, deliver = landing
    emitted, ckpt = f"{out_dir}/daily", f"{out_dir}/ckpt"
    deliver(0, 3)
    run_available(start_daily_counts(_log_stream(spark, folder), emitted, ckpt))
    deliver(3, PARTS)
    query = run_available(start_daily_counts(_log_stream(spark, folder), emitted, ckpt))
    out = spark.read.parquet(emitted)
    # Days were emitted as they closed, each once.
    assert out.count() > 0 and out.count() == out.select("run_date", "kpi_category").distinct().count()
    assert query.lastProgress["eventTime"].get("watermark")
    source = spark.read.option("pathGlobFilter", "dq_issue_log*.parquet").parquet(folder)
    _expect(spark, "stream_issue_daily_counts", close_open_days(spark, emitted, source))


def test_daily_scores_include_late_rows(spark, out_dir, landing):
    folder, deliver = landing
    parts, ckpt = f"{out_dir}/scores", f"{out_dir}/ckpt"
    deliver(0, 4)
    run_available(start_score_by_day(_log_stream(spark, folder), parts, ckpt))
    deliver(4, PARTS)
    run_available(start_score_by_day(_log_stream(spark, folder), parts, ckpt))
    _expect(spark, "stream_score_by_day", read_score_by_day(spark, parts))


def test_payment_checks_keep_running_totals(spark, out_dir):
    staged = os.path.join(out_dir, "payments")
    os.makedirs(staged)
    _split(f"{data_dir('sf0.01')}/raw_payments.parquet", staged, "raw_payments", 4)
    schema = spark.read.parquet(f"{data_dir('sf0.01')}/raw_payments.parquet").schema
    tallies, ckpt = f"{out_dir}/tallies", f"{out_dir}/ckpt"
    stream = file_stream(spark, f"{staged}/raw_payments*.parquet", schema, max_files_per_trigger=1)
    run_available(start_payment_checks(stream, tallies, ckpt))
    _expect(spark, "stream_payment_checks", read_payment_checks(spark, tallies))


def test_scores_count_every_execution_when_the_newest_arrive_first(spark, out_dir, landing):
    folder, deliver = landing
    rows, ckpt = f"{out_dir}/scores", f"{out_dir}/ckpt"
    for part in reversed(range(PARTS)):
        deliver(part, part + 1)
        run_available(start_score_by_day(_log_stream(spark, folder), rows, ckpt))
    _expect(spark, "stream_score_by_day", read_score_by_day(spark, rows))


@pytest.mark.parametrize(
    "job", ["stream_log_ingest", "stream_failure_alerts", "stream_issue_daily_counts", "stream_score_by_day", "stream_payment_checks"]
)
def test_tables_stored_as_folders_give_the_same_result(spark, out_dir, job):
    tables = os.path.join(out_dir, "tables")
    for name in ("dq_issue_log", "raw_payments"):
        spark.read.parquet(f"{data_dir('sf0.001')}/{name}.parquet").repartition(3).write.parquet(f"{tables}/{name}.parquet")
    stored_as = {kind: getattr(jobs, job)(spark, folder) for kind, folder in (("file", data_dir("sf0.001")), ("folder", tables))}
    assert stored_as["file"].count() > 0
    # Both ways, for repeated rows; scores are averages, whose last digits depend on the order.
    rows = {
        kind: sorted(str([round(v, 9) if isinstance(v, float) else v for v in r]) for r in df.collect()) for kind, df in stored_as.items()
    }
    assert rows["file"] == rows["folder"]


def test_daily_counts_stream_emits_days_of_a_folder(spark, out_dir):
    table = f"{out_dir}/dq_issue_log.parquet"
    log = spark.read.parquet(f"{data_dir('sf0.001')}/dq_issue_log.parquet")
    log.repartition(3).write.parquet(table)
    run_available(start_daily_counts(file_stream(spark, f"{out_dir}/dq_issue_log*.parquet", log.schema), f"{out_dir}/days", f"{out_dir}/ckpt"))
    assert spark.read.parquet(f"{out_dir}/days").select("run_date").distinct().count() > 80
