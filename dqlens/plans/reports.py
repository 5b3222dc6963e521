"""Reports over the check history: scores, coverage, trends, issues and recent logs.

Every report returns a lazy DataFrame. Reports that compare the latest day with data to the
previous one find both days with one scalar subquery (see ``operators.days``) and then
compute both days' measures in a single conditional aggregate, so no report joins a day
against another day of the full history.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from dqlens.functions.columns import is_failing, order_key, pass_ratio, round_to_long
from dqlens.operators.days import date_spine, day_pair, latest_two_days, one_per_key
from dqlens.operators.sequences import number_newest_first

LOG_COLUMNS = [
    "log_id",
    "run_id",
    "run_date",
    "check_timestamp",
    "ingested_at",
    "test_unique_id",
    "table_name",
    "column_name",
    "check_kind",
    "severity",
    "kpi_category",
    "dq_issue_type",
    "no_of_records",
    "no_of_records_failed",
    "violations",
]

def _records() -> Column:
    """The checked relation's row count."""
    return F.col("no_of_records")


def _failed() -> Column:
    """The execution's failed-record count."""
    return F.col("no_of_records_failed")


def _on(cond: Column, value: Column) -> Column:
    return F.when(cond, value)


def _score(rows: Column | None = None) -> Column:
    ratio = pass_ratio(_records(), _failed())
    return F.avg(ratio if rows is None else _on(rows, ratio)) * 100


def _delta(t: Column, p: Column) -> Column:
    # T - P, 0 when P is missing or either side is NULL.
    return F.coalesce(t - p, F.lit(0))


def last_two_days_rows(log: DataFrame, columns: list[str]) -> DataFrame:
    """One row per execution of the latest and previous day with data, labelled in day_label.

    The day filter runs before the reduction to one row per log_id: copies share their day,
    so only two days of the log are shuffled, not the whole history.
    """
    keep = ["log_id", "run_date"] + [c for c in columns if c not in ("log_id", "run_date")]
    return latest_two_days(log.select(*keep), key="log_id")


def _two_day_measures(log: DataFrame, keys: list[str]) -> DataFrame:
    """Score, mean processed and mean failed per key, for the latest (t_) and previous (p_) day."""
    labeled = last_two_days_rows(log, keys + ["no_of_records", "no_of_records_failed"])
    is_t = F.col("day_label") == "latest"
    is_p = F.col("day_label") == "previous"
    return labeled.groupBy(*keys).agg(
        F.count_if(is_t).alias("t_rows"),
        _score(is_t).alias("t_score"),
        round_to_long(F.avg(_on(is_t, _records()))).alias("t_processed"),
        round_to_long(F.avg(_on(is_t, _failed()))).alias("t_failed"),
        F.count_if(is_p).alias("p_rows"),
        _score(is_p).alias("p_score"),
        round_to_long(F.avg(_on(is_p, _records()))).alias("p_processed"),
        round_to_long(F.avg(_on(is_p, _failed()))).alias("p_failed"),
    )


def _score_columns(comparable: Column | None = None) -> list[Column]:
    def d(name: str) -> Column:
        delta = _delta(F.col(f"t_{name}"), F.col(f"p_{name}"))
        return delta if comparable is None else F.when(comparable, delta).otherwise(F.lit(0))

    return [
        F.coalesce(F.col("t_score"), F.lit(0.0)).alias("dq_score"),
        d("score").cast("double").alias("dq_score_delta"),
        F.coalesce(F.col("t_processed"), F.lit(0)).alias("rows_processed"),
        d("processed").cast("long").alias("rows_processed_delta"),
        F.coalesce(F.col("t_failed"), F.lit(0)).alias("rows_failed"),
        d("failed").cast("long").alias("rows_failed_delta"),
    ]


def score_overview(log: DataFrame) -> DataFrame:
    """One row: the latest day's dq_score, rows_processed, rows_failed, each with its _delta.

    score = 100 * mean of (processed - failed) / processed over rows where both are known
    and processed is not 0 (not clamped). rows_processed and rows_failed are means rounded
    half away from zero. Levels default to 0; deltas are 0 without a previous day. An empty
    log gives no row.
    """
    m = _two_day_measures(log, [])
    return m.where(F.col("t_rows") > 0).select(*_score_columns())


def score_by_dimension(log: DataFrame) -> DataFrame:
    """score_overview per quality dimension of the latest day, keyed as dq_kpi.

    A NULL dimension is its own row with deltas of 0; a dimension seen only on the
    previous day is omitted; a new dimension has deltas of 0.
    """
    m = _two_day_measures(log, ["kpi_category"])
    comparable = F.col("kpi_category").isNotNull() & (F.col("p_rows") > 0)
    return m.where(F.col("t_rows") > 0).select(
        F.col("kpi_category").alias("dq_kpi"), *_score_columns(comparable)
    )


DIMENSIONS = ("Accuracy", "Completeness", "Consistency", "Timeliness", "Uniqueness", "Validity")


def score_for_dimension(log: DataFrame, dimension: str = "Completeness") -> DataFrame:
    """score_by_dimension's row for one dimension (case-sensitive); none if it has no rows."""
    return score_by_dimension(log).where(F.col("dq_kpi") == F.lit(dimension))


def _window_dates(as_of, days: int) -> tuple[_dt.date, _dt.date]:
    base = as_of if isinstance(as_of, _dt.datetime) else _dt.datetime.fromisoformat(str(as_of))
    newest = base.date() + _dt.timedelta(days=1)
    return newest - _dt.timedelta(days=days - 1), newest


def score_trend(log: DataFrame, as_of, days: int = 7, target: float = 90.0) -> DataFrame:
    """(run_time, score, target) per report-window date, newest first; 0 on dates without data.

    The window's dates are known from ``as_of``, so the scan reads only those run_date
    partitions; the per-day aggregate is then joined to the (at most ``days``-row) spine.
    """
    spark = log.sparkSession
    lo, hi = _window_dates(as_of, days)
    rows = log.where(F.col("run_date").between(F.lit(lo), F.lit(hi)))
    rows = one_per_key(rows, columns=["run_date", "no_of_records", "no_of_records_failed"])
    daily = rows.groupBy("run_date").agg(_score().alias("score"))
    spine = date_spine(spark, log, as_of, days)
    return (
        spine.join(daily, "run_date", "left")
        .select(
            F.col("run_date").alias("run_time"),
            F.coalesce(F.col("score"), F.lit(0.0)).alias("score"),
            F.lit(float(target)).alias("target"),
        )
        .orderBy(F.desc("run_time"))
    )


def score_trend_by_dimension(log: DataFrame, as_of, days: int = 7) -> DataFrame:
    """(run_time, dq_kpi, score) per report-window date and dimension seen in the window,
    0 on dates without data for the dimension, newest first.

    The dimensions come from the window's own rows, so the date-by-dimension grid stays as
    small as the window.
    """
    lo, hi = _window_dates(as_of, days)
    rows = log.where(F.col("run_date").between(F.lit(lo), F.lit(hi)))
    rows = one_per_key(rows, columns=["run_date", "kpi_category", "no_of_records", "no_of_records_failed"])
    daily = rows.groupBy("run_date", "kpi_category").agg(_score().alias("score"))
    # Each dimension gets the window's dates, cut at the newest day with data, by exploding
    # a date sequence (a generator, not a join).
    newest = log.agg(F.max(F.to_date("check_timestamp"))).scalar()
    last = F.least(F.lit(hi), newest)
    dates = F.when(last >= F.lit(lo), F.sequence(F.lit(lo), last)).otherwise(F.array().cast("array<date>"))
    grid = daily.select(F.col("kpi_category").alias("dq_kpi")).distinct().select("dq_kpi", F.explode(dates).alias("run_date"))
    # Null-safe on the dimension: a NULL dimension is a row of its own.
    on = (grid["run_date"] == daily["run_date"]) & grid["dq_kpi"].eqNullSafe(daily["kpi_category"])
    return (
        grid.join(daily, on, "left")
        .select(
            grid["run_date"].alias("run_time"),
            F.col("dq_kpi"),
            F.coalesce(F.col("score"), F.lit(0.0)).alias("score"),
        )
        .orderBy(F.desc("run_time"), F.col("dq_kpi").asc_nulls_last())
    )


def coverage_by_table(coverage: DataFrame) -> DataFrame:
    """Latest-day mean coverage per table with its change from the previous day with data.

    Exact repeated rows count once; a table without rows on the previous day has delta 0.
    """
    rows = coverage.distinct()
    day = F.to_date("check_timestamp")
    latest, previous = day_pair(rows, day)
    is_t, is_p = day == latest, day == previous
    m = rows.where(day.isin(latest, previous)).groupBy("table_name").agg(
        F.count_if(is_t).alias("t_rows"),
        F.avg(_on(is_t, F.col("coverage_pct"))).alias("t_cov"),
        F.avg(_on(is_p, F.col("coverage_pct"))).alias("p_cov"),
        F.avg(_on(is_t, F.col("test_to_column_ratio"))).alias("t_ratio"),
    )
    return m.where(F.col("t_rows") > 0).select(
        "table_name",
        F.col("t_cov").alias("test_coverage"),
        _delta(F.col("t_cov"), F.col("p_cov")).cast("double").alias("test_coverage_delta"),
        F.col("t_ratio").alias("test_to_column"),
    )


def coverage_overview(coverage: DataFrame) -> DataFrame:
    """One row: the latest day's mean test_coverage and test_to_column, each with its _delta.

    Exact repeated rows count once. Levels stay NULL when every value is NULL; deltas are 0
    without a previous day or with a NULL side. Empty input gives no row.
    """
    rows = coverage.distinct()
    day = F.to_date("check_timestamp")
    latest, previous = day_pair(rows, day)
    is_t, is_p = day == latest, day == previous
    m = rows.where(day.isin(latest, previous)).agg(
        F.count_if(is_t).alias("t_rows"),
        F.avg(_on(is_t, F.col("coverage_pct"))).alias("t_cov"),
        F.avg(_on(is_p, F.col("coverage_pct"))).alias("p_cov"),
        F.avg(_on(is_t, F.col("test_to_column_ratio"))).alias("t_ratio"),
        F.avg(_on(is_p, F.col("test_to_column_ratio"))).alias("p_ratio"),
    )
    return m.where(F.col("t_rows") > 0).select(
        F.col("t_cov").alias("test_coverage"),
        _delta(F.col("t_cov"), F.col("p_cov")).cast("double").alias("test_coverage_delta"),
        F.col("t_ratio").alias("test_to_column"),
        _delta(F.col("t_ratio"), F.col("p_ratio")).cast("double").alias("test_to_column_delta"),
    )


def coverage_trend(coverage: DataFrame, as_of, days: int = 7, target: float = 30.0) -> DataFrame:
    """(run_time, test_coverage, target) per report-window date, newest first; 0 without data."""
    spark = coverage.sparkSession
    lo, hi = _window_dates(as_of, days)
    day = F.to_date("check_timestamp")
    rows = coverage.where(day.between(F.lit(lo), F.lit(hi))).distinct()
    daily = rows.groupBy(day.alias("run_date")).agg(F.avg("coverage_pct").alias("test_coverage"))
    spine = date_spine(spark, coverage, as_of, days)
    return (
        spine.join(daily, "run_date", "left")
        .select(
            F.col("run_date").alias("run_time"),
            F.coalesce(F.col("test_coverage"), F.lit(0.0)).alias("test_coverage"),
            F.lit(float(target)).alias("target"),
        )
        .orderBy(F.desc("run_time"))
    )


def quality_metrics(log: DataFrame) -> DataFrame:
    """One metric row per execution: run_time, run_date, dq_dimension, rows_processed, rows_failed."""
    rows = one_per_key(
        log, columns=["check_timestamp", "run_date", "kpi_category", "no_of_records", "no_of_records_failed"]
    )
    return rows.select(
        "log_id",
        F.col("check_timestamp").alias("run_time"),
        "run_date",
        F.col("kpi_category").alias("dq_dimension"),
        F.col("no_of_records").alias("rows_processed"),
        F.col("no_of_records_failed").alias("rows_failed"),
    )


def status_of(failed: Column) -> Column:
    """0 when the failed count is exactly 0, else 1 (NULL fails)."""
    return F.when(is_failing(failed), 1).otherwise(0).cast("int")


def issue_runs(log: DataFrame) -> DataFrame:
    """Each execution with a 0/1 failure status and its newest-first run_number per check.

    Ties in check_timestamp rank the higher log_id first. Numbering partitions by check and
    hour, so one check holding much of the log does not land on one task.
    """
    rows = one_per_key(log, columns=["test_unique_id", "check_timestamp", "no_of_records_failed"])
    numbered = number_newest_first(rows, "test_unique_id", "check_timestamp", "log_id")
    return numbered.select(
        "log_id",
        "test_unique_id",
        "check_timestamp",
        status_of(_failed()).alias("status"),
        "run_number",
    )


def _issue_daily_labeled(log: DataFrame) -> DataFrame:
    labeled = last_two_days_rows(
        log, ["test_unique_id", "kpi_category", "dq_issue_type", "no_of_records_failed", "check_timestamp"]
    ).withColumn("status", status_of(_failed()))
    # A check's newest execution overall lies in the last two days whenever the check has
    # any row there, so rank 1 is the newest row among these rows. It is found per group
    # by aggregation and compared per check over the (small) grouped result.
    order = order_key(F.col("check_timestamp"), F.col("log_id"))
    keys = ["test_unique_id", "kpi_category", "dq_issue_type", "status", "run_date"]
    groups = labeled.groupBy(*keys, "day_label").agg(
        F.avg(_failed()).alias("avg_rows_failed"),
        F.max(order).alias("__newest"),
        F.max_by(_failed(), order).alias("__newest_failed"),
        F.count(F.lit(1)).alias("__n"),
    )
    check_newest = F.max("__newest").over(Window.partitionBy("test_unique_id"))
    holds_newest = F.col("__newest") == check_newest
    newest_failed = F.col("__newest_failed")
    last = (
        F.when(~holds_newest, F.lit(0))
        .when(newest_failed.isNotNull(), newest_failed)
        .when(F.col("__n") > 1, F.lit(0))
    )
    return groups.select(
        *keys,
        F.col("avg_rows_failed").cast("double"),
        last.cast("double").alias("last_rows_failed"),
        "day_label",
    )


def issue_daily(log: DataFrame) -> DataFrame:
    """Per check, category, issue type, status and day of the latest two days with data:
    avg_rows_failed and last_rows_failed (the check's newest execution's count in the group
    that holds it, 0 in other groups)."""
    return _issue_daily_labeled(log).drop("day_label")


def today_issues_with_priority(log: DataFrame) -> DataFrame:
    """today_issues' rows, unordered, with their ``priority`` column."""
    return _today_pairs(log)


def _today_pairs(log: DataFrame) -> DataFrame:
    d = _issue_daily_labeled(log)
    today = d.where(F.col("day_label") == "latest").select(
        "test_unique_id", "kpi_category", "status", F.col("avg_rows_failed").alias("t"),
        F.col("last_rows_failed").alias("t_last"),
    )
    prev = d.where(F.col("day_label") == "previous").select(
        "test_unique_id", F.col("status").alias("p_status"), F.col("avg_rows_failed").alias("p")
    )
    pairs = today.join(prev, "test_unique_id", "left").where(
        (F.col("status") == 1) | (F.col("p_status") == 1)
    )
    p0 = F.coalesce(F.col("p"), F.lit(0.0))
    delta = F.coalesce(F.col("t") - p0, F.lit(0.0))
    symbol = (
        F.when(p0 == 0, F.lit("❗"))
        .when(delta > 0, F.lit("⬆"))
        .when(delta < 0, F.lit("⬇"))
        .otherwise(F.lit("➖"))
    )
    avg_failed = F.coalesce(F.col("t"), F.lit(0.0))
    return pairs.select(
        "test_unique_id",
        "kpi_category",
        F.concat(symbol, F.lit("("), round_to_long(delta).cast("string"), F.lit(")")).alias("indicator"),
        avg_failed.alias("avg_rows_failed"),
        F.coalesce(F.col("t_last"), F.lit(0.0)).alias("last_rows_failed"),
        F.when(F.col("p") == 0, F.lit(0.0)).otherwise(F.abs(avg_failed)).alias("priority"),
    )


def today_issues(log: DataFrame) -> DataFrame:
    """Checks failing on the latest or previous day with data, with a change indicator.

    Each latest-day group pairs with every previous-day group of the same check (or none),
    and pairs where either side failed are kept, so a check that both passed and failed on
    both days gives three rows. Ordered by priority ascending (0 when the previous mean is
    0, else the latest mean), then check id and indicator; the priority is not returned.
    """
    return (
        _today_pairs(log)
        .orderBy("priority", "test_unique_id", "indicator")
        .drop("priority")
    )


def _first_day_of_newest(rows: DataFrame, n: int) -> Column:
    """Scalar subquery: a day from which on ``rows`` hold at least ``n`` log_ids; a day before all rows if they hold fewer.

    Ids are dealt into numbered slots. The slots that a day fills are at most as many as its ids, however
    often a row is repeated. So only a bounded number of slots for each day travels, and no ids.
    """
    slots = rows.select("run_date", F.pmod("log_id", F.lit(max(1024, 4 * n))).alias("__slot")).distinct()
    by_day = slots.groupBy("run_date").agg(F.count("*").alias("__ids"))
    newer = Window.orderBy(F.desc("run_date"))
    enough = by_day.withColumn("__ids", F.sum("__ids").over(newer)).where(F.col("__ids") >= n)
    return enough.agg(F.coalesce(F.max("run_date"), F.lit("0001-01-01").cast("date"))).scalar()


def recent_logs(log: DataFrame, n: int = 100) -> DataFrame:
    """The ``n`` newest executions that checked a non-empty relation, newest first.

    Ties in check_timestamp put the higher log_id first, and copies of a row count once. Only the newest
    days that hold ``n`` executions are read. There, the newest ``n`` pairs of time and log_id are found
    from narrow rows, each task passing on its own newest ``n``; only then are the whole rows fetched.
    """
    order = [F.desc("check_timestamp"), F.desc("log_id")]
    rows = log.where(_records() != 0)
    rows = rows.where(F.col("run_date") >= _first_day_of_newest(rows, n))
    newest = rows.select(F.col("check_timestamp").alias("__t"), F.col("log_id").alias("__i")).distinct()
    newest = newest.orderBy(F.desc("__t"), F.desc("__i")).limit(n)
    same = F.col("check_timestamp").eqNullSafe(F.col("__t")) & F.col("log_id").eqNullSafe(F.col("__i"))
    return rows.join(newest, same, "left_semi").distinct().orderBy(*order)


def latest_two_days_report(log: DataFrame) -> DataFrame:
    """log_id, test_unique_id, run_date and day_label ('latest' / 'previous') of the last two days."""
    rows = last_two_days_rows(log, ["test_unique_id"])
    return rows.select("log_id", "test_unique_id", F.col("__day").alias("run_date"), "day_label")
