"""Dashboard feeds hold each report's rows in order; table scans resolve names and paths."""

import json

from dqlens import jobs
from dqlens.plans import reports as R
from dqlens.sources.tables import table_scan
from tests.conftest import data_dir


def _panels(df):
    out = {}
    for r in df.collect():
        out.setdefault(r.panel, []).append((r.position, json.loads(r.content)))
    return {k: [c for _, c in sorted(v, key=lambda x: x[0])] for k, v in out.items()}


def test_score_dashboard_panels_equal_the_reports(spark):
    folder = data_dir("sf0.001")
    panels = _panels(jobs.score_dashboard(spark, folder))
    log = spark.read.parquet(f"{folder}/dq_issue_log.parquet")
    assert set(panels) == {"overview", "by_dimension", "dimension_card", "trend", "recent_logs"}
    assert panels["overview"][0]["dq_score"] == R.score_overview(log).first().dq_score
    assert [p["run_time"] for p in panels["trend"]] == [r.run_time.isoformat() for r in R.score_trend(log, "2024-03-31 12:00:00").collect()]
    assert [p["log_id"] for p in panels["recent_logs"]] == [r.log_id for r in R.recent_logs(log).collect()]
    assert all(p["dq_kpi"] == "Completeness" for p in panels["dimension_card"])


def test_issues_and_coverage_dashboards_keep_report_order(spark):
    folder = data_dir("sf0.001")
    log = spark.read.parquet(f"{folder}/dq_issue_log.parquet")
    issues = _panels(jobs.issues_dashboard(spark, folder))["today_issues"]
    assert [(p["test_unique_id"], p["indicator"]) for p in issues] == [
        (r.test_unique_id, r.indicator) for r in R.today_issues(log).collect()
    ]
    cov = _panels(jobs.coverage_dashboard(spark, folder))
    assert set(cov) == {"overview", "trend", "recent_logs"} and all(p["target"] == 30.0 for p in cov["trend"])


def test_table_scan_resolves_views_and_paths(spark):
    folder = data_dir("sf0.001")
    by_path = table_scan(spark, f"{folder}/raw_orders.parquet")
    by_path.createOrReplaceTempView("scan_probe")
    assert table_scan(spark, "scan_probe").count() == by_path.count()
