"""Zone-free timestamps give the same answers whatever the session time zone is."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from dqlens.functions.columns import micros_since_epoch, order_key, seconds_between, shift, ts_literal
from dqlens.plans.history import late_log_rows
from dqlens.operators.sequences import time_bucket


@pytest.fixture
def new_york(spark):
    before = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", "America/New_York")
    yield spark
    spark.conf.set("spark.sql.session.timeZone", before)


def test_wall_clock_arithmetic_across_a_daylight_saving_gap(new_york):
    # 02:28 on 2024-03-10 does not exist in New York; the values are zone-free wall clocks.
    df = new_york.createDataFrame(
        [(dt.datetime(2024, 3, 10, 2, 28, 57), dt.datetime(2024, 3, 11, 9, 42, 31))], "a timestamp_ntz, b timestamp_ntz"
    )
    (r,) = df.select(
        seconds_between(F.col("a"), F.col("b")).alias("s"),
        micros_since_epoch(F.col("a")).alias("us"),
        time_bucket(F.col("a")).alias("h"),
        shift(F.col("a"), "day", -3).alias("back"),
        shift(ts_literal("2024-03-31 00:00:00"), "month", -1).alias("month_back"),
        (order_key(F.col("a"), F.lit(5)) < order_key(F.col("b"), F.lit(1))).alias("ordered"),
    ).collect()
    assert r.s == 31 * 3600 + 13 * 60 + 34
    assert r.us == int((dt.datetime(2024, 3, 10, 2, 28, 57) - dt.datetime(1970, 1, 1)).total_seconds()) * 1_000_000
    assert r.h == r.us // 3_600_000_000
    assert r.back == dt.datetime(2024, 3, 7, 2, 28, 57) and r.month_back == dt.datetime(2024, 2, 29)
    assert r.ordered


def test_late_rows_use_wall_clock_hours(new_york):
    log = new_york.createDataFrame(
        [
            (1, "c", dt.datetime(2024, 3, 10, 2, 30), dt.datetime(2024, 3, 11, 2, 30)),
            (2, "c", dt.datetime(2024, 3, 10, 2, 30), dt.datetime(2024, 3, 11, 2, 31)),
        ],
        "log_id long, test_unique_id string, check_timestamp timestamp_ntz, ingested_at timestamp_ntz",
    )
    got = {r.log_id: r.lateness_hours for r in late_log_rows(log).collect()}
    assert got == {2: pytest.approx(24 + 1 / 60)}
