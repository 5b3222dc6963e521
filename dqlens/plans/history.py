"""Analytics over the check history, the check configuration and the column catalogue."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from dqlens.functions.columns import is_failing, pass_ratio, seconds_between, shift, ts_literal
from dqlens.operators.checks import outcome
from dqlens.operators.days import day_pair, latest_two_days, one_per_key
from dqlens.operators.graph import reachable_pairs, smallest_connected
from dqlens.operators.sequences import current_streaks, state_changes
from dqlens.plans.reports import coverage_overview, last_two_days_rows

def _failed() -> Column:
    """The execution's failed-record count."""
    return F.col("no_of_records_failed")


def _norm(c: str | Column) -> Column:
    """Name as compared across catalogue and checks: trimmed, lower case."""
    col = F.col(c) if isinstance(c, str) else c
    return F.lower(F.trim(col))


def check_severity_of_log(log: DataFrame) -> DataFrame:
    """Outcome of every logged execution (repeats kept): pass, warn or fail."""
    return log.select(
        "log_id", "test_unique_id", "severity", "violations",
        outcome(F.col("violations"), F.col("severity")).alias("outcome"),
    )


def check_coverage(catalog: DataFrame, log: DataFrame) -> DataFrame:
    """Per catalogue snapshot run: coverage_pct and test_to_column_ratio.

    Catalogue columns are the snapshot's distinct (table, column); a check counts when a
    log row of the same run names one of them (names trimmed, case ignored). Model-level
    checks (NULL column) never count. A snapshot without matching checks gives 0 and 0.
    """
    cols = catalog.select("run_id", _norm("table_name").alias("t"), _norm("column_name").alias("c")).distinct()
    snapshots = catalog.groupBy("run_id").agg(F.min("check_timestamp").alias("check_timestamp"))
    n_cols = cols.groupBy("run_id").agg(F.count(F.lit(1)).alias("n_cols"))
    named = (
        log.where(F.col("column_name").isNotNull())
        .select("run_id", _norm("table_name").alias("t"), _norm("column_name").alias("c"), "test_unique_id")
        .join(snapshots.select("run_id"), "run_id", "left_semi")
        .distinct()
        .join(cols, ["run_id", "t", "c"], "left_semi")
    )
    per_run = named.groupBy("run_id").agg(
        F.count_distinct("t", "c").alias("covered"),
        F.count_distinct("test_unique_id").alias("checks"),
    )
    return (
        snapshots.join(n_cols, "run_id")
        .join(per_run, "run_id", "left")
        .select(
            "run_id",
            "check_timestamp",
            (F.coalesce(F.col("covered"), F.lit(0)) * 100.0 / F.col("n_cols")).alias("coverage_pct"),
            (F.coalesce(F.col("checks"), F.lit(0)) / F.col("n_cols")).cast("double").alias("test_to_column_ratio"),
        )
    )


def coverage_from_catalog(catalog: DataFrame, log: DataFrame) -> DataFrame:
    """coverage_overview computed from catalogue snapshots and the log instead of stored coverage."""
    return coverage_overview(check_coverage(catalog, log))


def late_log_rows(log: DataFrame, limit_hours: float = 24.0) -> DataFrame:
    """Executions that reached the log more than ``limit_hours`` after they ran.

    The lateness filter runs before the one-row-per-log_id reduction (copies share both
    times), so only late rows are shuffled.
    """
    limit = F.make_dt_interval(secs=F.lit(float(limit_hours) * 3600.0).cast("decimal(18,6)"))
    late = log.where(F.col("ingested_at") - F.col("check_timestamp") > limit)
    rows = one_per_key(late, columns=["test_unique_id", "check_timestamp", "ingested_at"])
    return rows.select(
        "log_id",
        "test_unique_id",
        "check_timestamp",
        "ingested_at",
        (seconds_between(F.col("check_timestamp"), F.col("ingested_at")) / 3600.0).alias("lateness_hours"),
    )


def checks_never_run(checks: DataFrame, log: DataFrame) -> DataFrame:
    """Configured checks with no execution in the log (exact id comparison)."""
    ran = log.select("test_unique_id").distinct()
    return checks.join(ran, "test_unique_id", "left_anti").select(
        "test_unique_id", "table_name", "column_name", "check_kind"
    )


def unchecked_columns(catalog: DataFrame, checks: DataFrame) -> DataFrame:
    """Columns of each table's latest snapshot that no column-level check names.

    Names are compared and returned trimmed and lower case.
    """
    cat = catalog.select(
        _norm("table_name").alias("table_name"),
        _norm("column_name").alias("column_name"),
        "data_type",
        "check_timestamp",
    )
    latest = cat.groupBy("table_name").agg(F.max("check_timestamp").alias("check_timestamp"))
    current = cat.join(latest, ["table_name", "check_timestamp"], "left_semi")
    checked = checks.where(F.col("column_name").isNotNull()).select(
        _norm("table_name").alias("table_name"), _norm("column_name").alias("column_name")
    )
    return (
        current.select("table_name", "column_name", "data_type")
        .distinct()
        .join(checked, ["table_name", "column_name"], "left_anti")
        .groupBy("table_name", "column_name")
        .agg(F.min("data_type").alias("data_type"))
    )


def run_summary(log: DataFrame) -> DataFrame:
    """Per run: started_at, ended_at, checks_run and checks_failed (NULL failed counts fail).

    Min, max and distinct counts ignore repeated rows, so no reduction per log_id is needed;
    counting distinct checks is a two-level aggregate, first per (run, check).
    """
    per_check = log.groupBy("run_id", "test_unique_id").agg(
        F.min("check_timestamp").alias("s"),
        F.max("check_timestamp").alias("e"),
        F.max(is_failing(_failed()).cast("int")).alias("f"),
    )
    return per_check.groupBy("run_id").agg(
        F.min("s").alias("started_at"),
        F.max("e").alias("ended_at"),
        F.count(F.lit(1)).alias("checks_run"),
        F.sum("f").cast("long").alias("checks_failed"),
    )


def daily_failures_by_kind(log: DataFrame) -> DataFrame:
    """Per run_date and check kind: executions, failing executions and failed records."""
    rows = one_per_key(log, columns=["run_date", "check_kind", "no_of_records_failed"])
    return rows.groupBy("run_date", "check_kind").agg(
        F.count(F.lit(1)).alias("executions"),
        F.count_if(is_failing(_failed())).alias("failing"),
        F.coalesce(F.sum(_failed()), F.lit(0)).cast("long").alias("rows_failed"),
    )


def score_by_table(log: DataFrame) -> DataFrame:
    """Latest-day score per checked table with its change from the previous day with data."""
    labeled = last_two_days_rows(log, ["table_name", "no_of_records", "no_of_records_failed"])
    ratio = pass_ratio(F.col("no_of_records"), _failed())
    is_t, is_p = F.col("day_label") == "latest", F.col("day_label") == "previous"
    m = labeled.groupBy("table_name").agg(
        F.count_if(is_t).alias("t_rows"),
        (F.avg(F.when(is_t, ratio)) * 100).alias("t"),
        (F.avg(F.when(is_p, ratio)) * 100).alias("p"),
    )
    t = F.coalesce(F.col("t"), F.lit(0.0))
    return m.where(F.col("t_rows") > 0).select(
        "table_name",
        t.alias("dq_score"),
        F.when(F.col("p").isNull(), F.lit(0.0)).otherwise(t - F.col("p")).alias("dq_score_delta"),
    )


def table_health(log: DataFrame) -> DataFrame:
    """Per checked table on the latest day with data: executions, failures, warnings, score.

    An execution's outcome follows its violations and severity (pass / warn / fail, a NULL
    violation count failing unless the severity is warn). The score is the latest day's
    dq_score of score_by_table. Only the latest day's rows are read and reduced.
    """
    rows = latest_two_days(
        log.select("log_id", "run_date", "table_name", "severity", "violations", "no_of_records", "no_of_records_failed"),
        key="log_id",
    ).where(F.col("day_label") == "latest")
    result = outcome(F.col("violations"), F.col("severity"))
    ratio = pass_ratio(F.col("no_of_records"), _failed())
    return rows.groupBy("table_name").agg(
        F.count(F.lit(1)).alias("executions"),
        F.count_if(result == "fail").alias("failures"),
        F.count_if(result == "warn").alias("warnings"),
        F.coalesce(F.avg(ratio) * 100, F.lit(0.0)).alias("dq_score"),
    )


def issue_transitions(log: DataFrame) -> DataFrame:
    """Per check failing on either of the last two days: new, resolved, worsening, improving
    or unchanged, with the latest and previous mean failed counts."""
    labeled = last_two_days_rows(log, ["test_unique_id", "no_of_records_failed"])
    is_t, is_p = F.col("day_label") == "latest", F.col("day_label") == "previous"
    fail = is_failing(_failed())
    m = labeled.groupBy("test_unique_id").agg(
        F.coalesce(F.max(is_t & fail), F.lit(False)).alias("ft"),
        F.coalesce(F.max(is_p & fail), F.lit(False)).alias("fp"),
        F.avg(F.when(is_t, _failed())).alias("avg_latest"),
        F.avg(F.when(is_p, _failed())).alias("avg_previous"),
    )
    t, p = F.col("avg_latest"), F.col("avg_previous")
    transition = (
        F.when(F.col("ft") & ~F.col("fp"), "new")
        .when(F.col("fp") & ~F.col("ft"), "resolved")
        .when(t > p, "worsening")
        .when(t < p, "improving")
        .otherwise("unchanged")
    )
    return m.where(F.col("ft") | F.col("fp")).select(
        "test_unique_id", transition.alias("transition"), "avg_latest", "avg_previous"
    )


def issue_streaks(log: DataFrame) -> DataFrame:
    """Per check: the current run of consecutive failing executions and when it started."""
    rows = one_per_key(log, columns=["test_unique_id", "check_timestamp", "no_of_records_failed"])
    return current_streaks(rows, "test_unique_id", "check_timestamp", "log_id", is_failing(_failed()))


def flapping_checks(log: DataFrame) -> DataFrame:
    """Checks whose outcome switches between pass and fail: executions, flips, flip_rate."""
    rows = one_per_key(log, columns=["test_unique_id", "check_timestamp", "no_of_records_failed"])
    changes = state_changes(rows, "test_unique_id", "check_timestamp", "log_id", is_failing(_failed()))
    return changes.where(F.col("flips") >= 1).select(
        "test_unique_id",
        "executions",
        "flips",
        (F.col("flips") / (F.col("executions") - 1)).cast("double").alias("flip_rate"),
    )


def stale_monitored_tables(checks: DataFrame, log: DataFrame, as_of="2024-03-31 23:59:59") -> DataFrame:
    """Checked tables whose newest execution is older than ``as_of`` minus 24 hours, or never ran."""
    tables = checks.select("table_name").distinct()
    last = log.groupBy("table_name").agg(F.max("check_timestamp").alias("last_checked_at"))
    cutoff = shift(ts_literal(as_of), "hour", -24)
    return (
        tables.join(last, "table_name", "left")
        .where(F.col("last_checked_at").isNull() | (F.col("last_checked_at") < cutoff))
        .select("table_name", "last_checked_at")
    )


def downstream_impact(checks: DataFrame, log: DataFrame, max_hops: int | None = None) -> DataFrame:
    """Tables transitively exposed to tables failing checks on the latest day.

    Edges run from a relationships check's parent_table to its table_name (the child
    depends on the parent). Sources are tables with a failing execution on the latest date.
    One row per (source_table, table_name) reachable in one or more steps, hops = fewest
    edges; a source reaches itself only through a cycle.
    """
    edges = (
        checks.where((F.col("check_kind") == "relationships") & F.col("parent_table").isNotNull())
        .select(F.col("parent_table").alias("src"), F.col("table_name").alias("dst"))
        .distinct()
    )
    latest, _ = day_pair(log, F.col("run_date"))
    sources = (
        log.where((F.col("run_date") == latest) & is_failing(_failed()))
        .select(F.col("table_name").alias("source_table"))
        .distinct()
    )
    return reachable_pairs(sources, edges, max_hops=max_hops)


def issue_incidents(checks: DataFrame, log: DataFrame) -> DataFrame:
    """Tables that fail checks on the latest day, grouped along the references between them.

    ``possible_source`` marks a table that refers to no other failing table.
    """
    latest, _ = day_pair(log, F.col("run_date"))
    failing = log.where((F.col("run_date") == latest) & is_failing(_failed())).select(F.col("table_name").alias("node")).distinct()
    links = (
        checks.where(F.col("check_kind") == "relationships")
        .select(F.col("table_name").alias("src"), F.col("parent_table").alias("dst"))
        .where("src <> dst")
        .distinct()
        .join(failing.withColumnRenamed("node", "src"), "src", "left_semi")
        .join(failing.withColumnRenamed("node", "dst"), "dst", "left_semi")
    )
    incidents = smallest_connected(failing, links)
    sizes = incidents.groupBy("component").agg(F.count("*").alias("tables_in_incident"))
    children = links.select(F.col("src").alias("node"), F.lit(False).alias("possible_source")).distinct()
    return incidents.join(sizes, "component").join(children, "node", "left").select(
        F.col("node").alias("table_name"),
        F.col("component").alias("incident"),
        "tables_in_incident",
        F.coalesce("possible_source", F.lit(True)).alias("possible_source"),
    )


def score_change_drivers(log: DataFrame) -> DataFrame:
    """Points that each check added to the overall score, or took away, from the previous to the latest day.

    The contributions add up to the change of the score. Empty if either day has no scored execution.
    """
    rows = last_two_days_rows(log, ["test_unique_id", "no_of_records", "no_of_records_failed"])
    loss = F.when(F.col("no_of_records") != 0, 100 * _failed() / F.col("no_of_records"))
    is_t, is_p = F.col("day_label") == "latest", F.col("day_label") == "previous"
    per_check = (
        rows.withColumn("loss", loss)
        .where("loss IS NOT NULL")
        .groupBy("test_unique_id")
        .agg(
            F.coalesce(F.sum(F.when(is_t, F.col("loss"))), F.lit(0.0)).alias("latest"),
            F.coalesce(F.sum(F.when(is_p, F.col("loss"))), F.lit(0.0)).alias("previous"),
            F.count_if(is_t).alias("n_latest"),
            F.count_if(is_p).alias("n_previous"),
        )
    )
    scored = per_check.agg(F.struct(F.sum("n_latest").alias("latest"), F.sum("n_previous").alias("previous")).alias("n")).scalar()
    lost = [F.col(day) / scored[day] for day in ("latest", "previous")]
    return per_check.where((scored["latest"] > 0) & (scored["previous"] > 0)).select(
        "test_unique_id", lost[0].alias("lost_latest"), lost[1].alias("lost_previous"), (lost[1] - lost[0]).alias("contribution")
    )
