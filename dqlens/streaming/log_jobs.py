"""Streaming jobs over the issue log: ingest, alerts, daily counts and daily scores."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from dqlens.functions.columns import is_failing, pass_ratio
from dqlens.sources.history import append_new_rows, read_history
from dqlens.streaming.common import DRAIN, event_instant

def _failed() -> Column:
    """The execution's failed-record count."""
    return F.col("no_of_records_failed")


# ---- ingest -------------------------------------------------------------------------------


def start_log_ingest(log_stream: DataFrame, history_path: str, checkpoint: str, trigger: dict | None = None) -> StreamingQuery:
    """Append arriving issue-log rows to the run_date-partitioned history.

    Every micro-batch goes through the idempotent append (one row per log_id, stored ids
    skipped), so a batch replayed after a stop stores nothing twice. No lateness limit
    applies: rows hours or days late are stored too.
    """
    return (
        log_stream.writeStream.foreachBatch(lambda batch, _id: append_new_rows(batch, history_path))
        .option("checkpointLocation", checkpoint)
        .trigger(**(trigger or DRAIN))
        .start()
    )


# ---- alerts -------------------------------------------------------------------------------

ALERT_COLUMNS = ["log_id", "test_unique_id", "table_name", "check_timestamp", "no_of_records_failed"]


def alerts_of(log_rows: DataFrame) -> DataFrame:
    """Failing executions of error-severity checks (a NULL severity means error)."""
    sev = F.col("severity")
    return log_rows.where(is_failing(_failed()) & (sev.isNull() | (sev == "error"))).select(
        *ALERT_COLUMNS, F.to_date("check_timestamp").alias("alert_date")
    )


def start_failure_alerts(
    log_stream: DataFrame, alerts_path: str, checkpoint: str, trigger: dict | None = None
) -> StreamingQuery:
    """Deliver one alert per failing error-severity execution, exactly once.

    Alerts are appended keyed by log_id, so repeated rows and replays after a restart add
    nothing; late rows alert too.
    """
    return (
        alerts_of(log_stream)
        .writeStream.foreachBatch(
            lambda batch, _id: append_new_rows(batch, alerts_path, key="log_id", partition_col="alert_date")
        )
        .option("checkpointLocation", checkpoint)
        .trigger(**(trigger or DRAIN))
        .start()
    )


def read_alerts(spark: SparkSession, alerts_path: str) -> DataFrame:
    stored = read_history(spark, alerts_path)
    if stored is None:
        return spark.createDataFrame(
            [], "log_id bigint, test_unique_id string, table_name string, check_timestamp timestamp_ntz, no_of_records_failed bigint"
        )
    return stored.select(*ALERT_COLUMNS)


# ---- daily counts with a lateness limit ---------------------------------------------------


def _counted(log_rows: DataFrame, late_hours: int) -> DataFrame:
    limit = F.make_dt_interval(hours=F.lit(int(late_hours)))
    return log_rows.where(F.col("ingested_at") - F.col("check_timestamp") <= limit)


def _daily_counts(rows: DataFrame, keys: list) -> DataFrame:
    return rows.groupBy(*keys).agg(
        F.count(F.lit(1)).alias("executions"),
        F.count_if(is_failing(_failed())).alias("failing"),
        F.coalesce(F.sum(_failed()), F.lit(0)).cast("long").alias("rows_failed"),
    )


def daily_counts_stream(log_stream: DataFrame, late_hours: int = 48) -> DataFrame:
    """Per (run_date, kpi_category): executions, failing executions and failed records.

    A row counts only if it reached the log at most ``late_hours`` after it ran; each
    log_id counts once. The watermark on the run time (same delay) bounds the dedup state
    and closes a day once no row of it can still count, so each day is emitted once, final,
    in append mode.
    """
    rows = (
        _counted(log_stream, late_hours)
        .withColumn("__event", event_instant(F.col("check_timestamp")))
        .withWatermark("__event", f"{int(late_hours)} hours")
        .dropDuplicatesWithinWatermark(["log_id"])
    )
    counts = _daily_counts(rows, [F.window("__event", "1 day").alias("__day"), "run_date", "kpi_category"])
    return counts.select("run_date", "kpi_category", "executions", "failing", "rows_failed")


def start_daily_counts(
    log_stream: DataFrame, out_path: str, checkpoint: str, late_hours: int = 48, trigger: dict | None = None
) -> StreamingQuery:
    """Run daily_counts_stream into Spark's exactly-once Parquet file sink."""
    return (
        daily_counts_stream(log_stream, late_hours)
        .writeStream.format("parquet")
        .option("path", out_path)
        .option("checkpointLocation", checkpoint)
        .outputMode("append")
        .trigger(**(trigger or DRAIN))
        .start()
    )


def close_open_days(spark: SparkSession, emitted_path: str, source: DataFrame, late_hours: int = 48) -> DataFrame:
    """Final daily counts once the input is known to be complete (a bounded replay).

    Days the stream already emitted are final and read back as they are. Days still open
    when the input ended are counted from the source rows of those days only, under the
    same lateness and one-count-per-log_id rules.
    """
    stored = read_history(spark, emitted_path)
    rows = _counted(source, late_hours)
    if stored is not None:
        emitted = stored.select("run_date", "kpi_category", "executions", "failing", "rows_failed")
        rows = rows.join(emitted.select("run_date").distinct(), "run_date", "left_anti")
    rows = rows.select("log_id", "run_date", "kpi_category", "no_of_records_failed").distinct()
    tail = _daily_counts(rows, ["run_date", "kpi_category"])
    return tail if stored is None else emitted.unionByName(tail)


# ---- daily scores, updated by late rows ---------------------------------------------------


SCORE_COLUMNS = ["log_id", "run_date", "kpi_category", "no_of_records", "no_of_records_failed"]


def start_score_by_day(log_stream: DataFrame, out_path: str, checkpoint: str, trigger: dict | None = None) -> StreamingQuery:
    """Keep what the daily scores need of every execution, once per log_id, however late it arrives.

    Each micro-batch goes through the idempotent history append, so repeated rows and replayed
    batches add nothing, and a late row changes the score of its own day.
    """
    return (
        log_stream.select(*SCORE_COLUMNS)
        .writeStream.foreachBatch(lambda batch, _id: append_new_rows(batch, out_path))
        .option("checkpointLocation", checkpoint)
        .trigger(**(trigger or DRAIN))
        .start()
    )


def read_score_by_day(spark: SparkSession, out_path: str) -> DataFrame:
    """Current daily scores of the stored executions: run_date, kpi_category, score, executions."""
    rows = read_history(spark, out_path)
    if rows is None:
        return spark.createDataFrame([], "run_date date, kpi_category string, score double, executions bigint")
    ratio = pass_ratio(F.col("no_of_records"), _failed())
    return rows.groupBy("run_date", "kpi_category").agg(
        (F.avg(ratio) * 100).alias("score"), F.count(F.lit(1)).alias("executions")
    )
