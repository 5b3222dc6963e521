"""Skew-safe sequence operators against brute-force pandas computations."""

import datetime as dt
import random

import pytest
from pyspark.sql import functions as F

from dqlens.functions.columns import is_failing
from dqlens.operators.sequences import current_streaks, number_newest_first, state_changes


@pytest.fixture(scope="module")
def executions(spark):
    """Random executions: one hot check holding most rows, timestamp ties, NULL counts."""
    rng = random.Random(7)
    rows = []
    start = dt.datetime(2024, 1, 1)
    for log_id in range(1, 3001):
        check = "hot" if rng.random() < 0.6 else f"c{rng.randrange(12)}"
        ts = start + dt.timedelta(minutes=rng.randrange(0, 60 * 24 * 5, 7))
        failed = rng.choice([0, 0, 0, 1, 5, None])
        rows.append((log_id, check, ts, failed))
    rows.append((5000, "single", start, None))
    return spark.createDataFrame(rows, "log_id long, test_unique_id string, check_timestamp timestamp_ntz, no_of_records_failed long")


def _pandas(df):
    pdf = df.toPandas()
    pdf["fail"] = pdf["no_of_records_failed"].isna() | (pdf["no_of_records_failed"] != 0)
    return pdf.sort_values(["test_unique_id", "check_timestamp", "log_id"])


def test_numbering_matches_row_number(executions):
    got = {r.log_id: r.run_number for r in number_newest_first(executions, "test_unique_id", "check_timestamp", "log_id").collect()}
    pdf = _pandas(executions)
    pdf["want"] = pdf.groupby("test_unique_id").cumcount(ascending=False) + 1
    assert got == dict(zip(pdf["log_id"], pdf["want"]))


def test_state_changes_match_consecutive_pairs(executions):
    got = {r.test_unique_id: r for r in state_changes(
        executions, "test_unique_id", "check_timestamp", "log_id", is_failing(F.col("no_of_records_failed"))
    ).collect()}
    pdf = _pandas(executions)
    for check, g in pdf.groupby("test_unique_id"):
        s = g["fail"].tolist()
        pairs = list(zip(s, s[1:]))
        r = got[check]
        assert r.executions == len(s)
        assert r.flips == sum(a != b for a, b in pairs)
        assert (r.pass_pass, r.pass_fail, r.fail_pass, r.fail_fail) == (
            pairs.count((False, False)), pairs.count((False, True)), pairs.count((True, False)), pairs.count((True, True))
        )
        assert r.newest_failing == s[-1]


def test_streaks_match_tail_of_failures(executions):
    got = {r.test_unique_id: r for r in current_streaks(
        executions, "test_unique_id", "check_timestamp", "log_id", is_failing(F.col("no_of_records_failed"))
    ).collect()}
    pdf = _pandas(executions)
    for check, g in pdf.groupby("test_unique_id"):
        fails = g["fail"].tolist()
        n = 0
        while n < len(fails) and fails[len(fails) - 1 - n]:
            n += 1
        r = got[check]
        assert r.streak_length == n
        assert r.last_run_at == g["check_timestamp"].iloc[-1].to_pydatetime()
        want_start = g["check_timestamp"].iloc[len(fails) - n].to_pydatetime() if n else None
        assert r.streak_started_at == want_start


@pytest.mark.parametrize("operator", [number_newest_first, current_streaks])
def test_rows_of_a_busy_key_spread_over_buckets(executions, operator):
    args = [is_failing(F.col("no_of_records_failed"))] if operator is current_streaks else []
    plan = operator(executions, "test_unique_id", "check_timestamp", "log_id", *args)._jdf.queryExecution().executedPlan().toString()
    # An exchange by the key alone may carry sums of buckets, but no single executions.
    for part in plan.split("Exchange hashpartitioning(test_unique_id#")[1:]:
        keys, below = part.split("\n", 1)
        assert "__b#" in keys or "__b#" in below.split("Scan")[0] and "Aggregate" in below.split("Scan")[0]
