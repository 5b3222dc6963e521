"""Alerts for checks that stopped running, from the issue log read as a stream."""

from __future__ import annotations

from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout

from dqlens.functions.columns import micros_since_epoch, ts_literal
from dqlens.sources.history import read_history
from dqlens.streaming.common import DRAIN, event_instant

_ALERT = "test_unique_id string, last_run long, due long"


def missed_runs_stream(log_stream: DataFrame, max_silence_hours: int = 24) -> DataFrame:
    """One row per check and run that no newer run followed in time: the run and when the alert was due, in microseconds.

    The log's arrival time is the clock. A check's state holds its newest run and whether an alert for it
    is still open, and a timer wakes it although no row of the check arrives. A run that arrives when its
    own alert would have been due raises none, and an alert once due is never taken back. Rows must
    arrive in the order of ``ingested_at``; within a batch, any order will do.
    """
    silence = max_silence_hours * 3_600_000_000

    def alerts(key: tuple, batches: Iterator[pd.DataFrame], state: GroupState) -> Iterator[pd.DataFrame]:
        newest, still_open = state.get if state.exists else (-(2**63), False)
        missed = []
        if state.hasTimedOut:
            missed.append(newest)
            still_open = False
        else:
            # One row for each run: a check's runs in a batch are few, whatever the size of the log.
            rows = pd.concat(batches).sort_values(["arrived", "ran"])
            for ran, arrived in zip(rows["ran"].tolist(), rows["arrived"].tolist()):
                if still_open and arrived > newest + silence:
                    missed.append(newest)
                    still_open = False
                if ran > newest:
                    newest, still_open = ran, arrived <= ran + silence
        state.update((newest, still_open))
        if still_open:
            # A timer goes off once the clock has passed its millisecond; an alert is due at its very time.
            due = -(-(newest + silence) // 1000)
            state.setTimeoutTimestamp(max(due - 1, state.getCurrentWatermarkMs() + 1))
        yield pd.DataFrame({"test_unique_id": [key[0]] * len(missed), "last_run": missed, "due": [m + silence for m in missed]})

    # Clock and delay are both a day ahead, so the watermark is the newest arrival, but rows a little out of order aren't dropped.
    arrived = event_instant(F.col("ingested_at"))
    runs = log_stream.withColumn("clock", arrived + F.expr("INTERVAL 24 HOURS")).withWatermark("clock", "24 hours")
    runs = runs.select(
        "test_unique_id", "clock", micros_since_epoch(F.col("check_timestamp")).alias("ran"), F.unix_micros(arrived).alias("arrived")
    )
    return runs.groupBy("test_unique_id").applyInPandasWithState(
        alerts, _ALERT, "newest long, still_open boolean", "append", GroupStateTimeout.EventTimeTimeout
    )


def start_missed_runs(
    log_stream: DataFrame, out_path: str, checkpoint: str, max_silence_hours: int = 24, trigger: dict | None = None
) -> StreamingQuery:
    """Deliver each alert once, also across restarts, through Spark's exactly-once file sink."""
    return (
        missed_runs_stream(log_stream, max_silence_hours)
        .writeStream.format("parquet")
        .option("path", out_path)
        .option("checkpointLocation", checkpoint)
        .outputMode("append")
        .trigger(**(trigger or DRAIN))
        .start()
    )


def read_missed_runs(spark: SparkSession, out_path: str) -> DataFrame:
    """The alerts delivered so far: test_unique_id, last_run_at and due_at."""
    stored = read_history(spark, out_path, _ALERT)
    rows = spark.createDataFrame([], _ALERT) if stored is None else stored
    instant = [
        ts_literal("1970-01-01 00:00:00") + F.make_dt_interval(secs=(F.col(c) / 1_000_000).cast("decimal(18,6)")) for c in ("last_run", "due")
    ]
    return rows.select("test_unique_id", instant[0].alias("last_run_at"), instant[1].alias("due_at"))
