"""Learned models: held-out accuracy of the failure forecast, anomalies against brute force."""

import datetime as dt
import math

import pandas as pd
import pytest

from dqlens import jobs
from dqlens.plans.learn import forecast_backtest, rows_failed_anomalies
from tests.conftest import data_dir


def test_forecast_beats_the_overall_rate_on_held_out_runs(spark):
    log = spark.read.parquet(f"{data_dir('sf0.01')}/dq_issue_log.parquet")
    (r,) = forecast_backtest(log, "2024-03-15 00:00:00").collect()
    assert r.scored_checks > 50
    assert r.brier < r.baseline_brier


def test_forecast_probabilities_are_valid(spark):
    rows = jobs.failure_forecast(spark, data_dir("odd")).collect()
    assert rows and all(0.0 <= r.fail_probability <= 1.0 for r in rows)
    assert len({r.test_unique_id for r in rows}) == len(rows)
    for r in rows:
        assert r.fail_probability == (r.p_fail_after_fail if r.last_failed else r.p_fail_after_pass)


def test_anomalies_match_a_brute_force_robust_score(spark):
    # Invented executions: a steady check with a seasonal hour and one spike.
    rows = []
    log_id = 0
    for day in range(1, 15):
        for hour in (3, 15):
            log_id += 1
            failed = 10 if hour == 15 else 0
            if day == 9 and hour == 3:
                failed = 40
            rows.append((log_id, "c", dt.datetime(2024, 1, day, hour), failed))
    rows.append((rows[0][0], "c", rows[0][2], rows[0][3]))
    df = spark.createDataFrame(rows, "log_id long, test_unique_id string, check_timestamp timestamp_ntz, no_of_records_failed long")
    got = {r.log_id: r for r in rows_failed_anomalies(df).collect()}
    pdf = pd.DataFrame(rows[:-1], columns=["log_id", "c", "ts", "f"])

    def lower_median(values):
        v = sorted(values)
        return v[math.ceil(0.5 * len(v)) - 1]

    med = lower_median(pdf["f"])
    mad = lower_median((pdf["f"] - med).abs())
    scale = max(mad * 1.4826, 1.0)
    hour_med = pdf.groupby(pdf["ts"].dt.hour)["f"].agg(lower_median)
    want = {}
    for r in pdf.itertuples():
        z = (r.f - hour_med[r.ts.hour]) / scale
        if abs(z) > 3.5:
            want[r.log_id] = z
    assert set(got) == set(want) == {17}
    assert got[17].direction == "spike" and got[17].robust_z == pytest.approx(want[17])
