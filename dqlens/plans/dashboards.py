"""Dashboard feeds: the panels of the quality-score, test-coverage and today's-issues apps.

A feed is one DataFrame with a row per panel row: ``panel``, ``position`` (1-based row
order within the panel) and ``content``, the panel row as a JSON object. A front end renders
each panel from its rows; every panel is bounded (one row, a row per dimension or date, the
newest ``n`` logs, or the checks failing now), so the feed is small whatever the history's size.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from dqlens.plans import reports as R


def _panel(name: str, df: DataFrame, order: Sequence[Column] | None = None) -> DataFrame:
    payload = F.to_json(F.struct(*[F.col(c) for c in df.columns]), {"ignoreNullFields": "false"})
    order = list(order) if order else [F.lit(1)]
    # A panel holds at most a few hundred rows, so numbering them in one window is cheap.
    position = F.row_number().over(Window.orderBy(*order))
    return df.select(F.lit(name).alias("panel"), position.cast("long").alias("position"), payload.alias("content"))


def _feed(panels: list[DataFrame]) -> DataFrame:
    out = panels[0]
    for p in panels[1:]:
        out = out.unionByName(p)
    return out


def score_dashboard(log: DataFrame, as_of, dimension: str = "Completeness", days: int = 7, target: float = 90.0, n: int = 100) -> DataFrame:
    """Latest-day overview, per-dimension scores, one dimension's card, the trend and the newest logs."""
    return _feed(
        [
            _panel("overview", R.score_overview(log)),
            _panel("by_dimension", R.score_by_dimension(log), [F.col("dq_kpi").asc_nulls_last()]),
            _panel("dimension_card", R.score_for_dimension(log, dimension)),
            _panel("trend", R.score_trend(log, as_of, days, target), [F.desc("run_time")]),
            _panel("recent_logs", R.recent_logs(log, n), [F.desc("check_timestamp"), F.desc("log_id")]),
        ]
    )


def coverage_dashboard(coverage: DataFrame, log: DataFrame, as_of, days: int = 7, target: float = 30.0, n: int = 100) -> DataFrame:
    """Latest-day coverage with deltas, the coverage trend against its target and the newest logs."""
    return _feed(
        [
            _panel("overview", R.coverage_overview(coverage)),
            _panel("trend", R.coverage_trend(coverage, as_of, days, target), [F.desc("run_time")]),
            _panel("recent_logs", R.recent_logs(log, n), [F.desc("check_timestamp"), F.desc("log_id")]),
        ]
    )


def issues_dashboard(log: DataFrame, n: int = 100) -> DataFrame:
    """Checks failing on the latest or previous day with change indicators, and the newest logs."""
    issues = R.today_issues_with_priority(log)
    return _feed(
        [
            _issues_panel(issues),
            _panel("recent_logs", R.recent_logs(log, n), [F.desc("check_timestamp"), F.desc("log_id")]),
        ]
    )


def _issues_panel(issues: DataFrame) -> DataFrame:
    cols = [c for c in issues.columns if c != "priority"]
    payload = F.to_json(F.struct(*[F.col(c) for c in cols]), {"ignoreNullFields": "false"})
    position = F.row_number().over(Window.orderBy("priority", "test_unique_id", "indicator"))
    return issues.select(F.lit("today_issues").alias("panel"), position.cast("long").alias("position"), payload.alias("content"))
