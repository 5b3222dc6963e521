"""Models learned from the check history: next-run failure probability and anomalous counts."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from dqlens.functions.columns import is_failing, ts_literal
from dqlens.operators.days import one_per_key
from dqlens.operators.sequences import state_changes
from dqlens.operators.sketches import QUANTILE_ACCURACY

def _failed() -> Column:
    """The execution's failed-record count."""
    return F.col("no_of_records_failed")


def _beta(num: Column, den: Column, prior: Column, strength: float) -> Column:
    return (num + F.lit(strength) * prior) / (den + F.lit(strength))


def failure_forecast(log: DataFrame, checks: DataFrame | None = None, prior_strength: float = 4.0) -> DataFrame:
    """Per check: probability that its next execution fails.

    A first-order Markov model per check: the chance of failing after a pass and after a
    failure, each estimated from the check's own consecutive executions and shrunk toward
    the same rate pooled over all checks of its kind (a Beta prior worth
    ``prior_strength`` transitions). The forecast applies the rate that follows the check's
    newest outcome. Pooling lets a check with few executions borrow from its kind; a check
    with many executions follows its own history.
    """
    rows = one_per_key(log, columns=["test_unique_id", "check_kind", "check_timestamp", "no_of_records_failed"])
    changes = state_changes(rows, "test_unique_id", "check_timestamp", "log_id", is_failing(_failed()))
    # A check's kind, from the (check, kind) pairs: a hash DISTINCT, then one pick per check.
    kinds = (
        rows.select("test_unique_id", "check_kind")
        .distinct()
        .groupBy("test_unique_id")
        .agg(F.max("check_kind").alias("check_kind"))
    )
    per_check = changes.join(kinds, "test_unique_id")
    # Pooled rates per kind, and over all checks for a kind with no transitions; the pooled
    # table has one row per kind, so the all-checks window over it is tiny.
    sums = ["pass_fail", "pass_pass", "fail_fail", "fail_pass", "failures", "executions"]
    pooled = per_check.groupBy("check_kind").agg(*[F.sum(c).alias(f"k_{c}") for c in sums])
    everyone = Window.partitionBy()
    pooled = pooled.select(
        "check_kind",
        F.try_divide(F.col("k_pass_fail"), F.col("k_pass_fail") + F.col("k_pass_pass")).alias("kind_after_pass"),
        F.try_divide(F.col("k_fail_fail"), F.col("k_fail_fail") + F.col("k_fail_pass")).alias("kind_after_fail"),
        F.try_divide(F.col("k_failures"), F.col("k_executions")).alias("kind_rate"),
        F.try_divide(F.sum("k_failures").over(everyone), F.sum("k_executions").over(everyone)).alias("all_rate"),
    )
    m = per_check.join(pooled, per_check["check_kind"].eqNullSafe(pooled["check_kind"]), "left").drop(pooled["check_kind"])
    base = F.coalesce(F.col("kind_rate"), F.col("all_rate"), F.lit(0.0))
    after_pass = _beta(
        F.col("pass_fail"), F.col("pass_fail") + F.col("pass_pass"), F.coalesce(F.col("kind_after_pass"), base), prior_strength
    )
    after_fail = _beta(
        F.col("fail_fail"), F.col("fail_fail") + F.col("fail_pass"), F.coalesce(F.col("kind_after_fail"), base), prior_strength
    )
    out = m.select(
        "test_unique_id",
        "check_kind",
        "executions",
        "failures",
        F.col("newest_failing").alias("last_failed"),
        after_pass.alias("p_fail_after_pass"),
        after_fail.alias("p_fail_after_fail"),
        F.when(F.col("newest_failing"), after_fail).otherwise(after_pass).alias("fail_probability"),
        F.col("all_rate").alias("base_rate"),
    )
    if checks is not None:
        out = out.join(checks.select("test_unique_id", "severity"), "test_unique_id", "left")
    return out


def forecast_backtest(log: DataFrame, cutoff: str, prior_strength: float = 4.0) -> DataFrame:
    """Held-out check of failure_forecast: train on executions before ``cutoff``, then score
    each check's first execution at or after it.

    Returns one row: scored checks, the model's Brier score and log loss, and the Brier
    score of always predicting the training failure rate (base_rate).
    """
    rows = one_per_key(log, columns=["test_unique_id", "check_kind", "check_timestamp", "no_of_records_failed"])
    cut = ts_literal(cutoff)
    train = rows.where(F.col("check_timestamp") < cut)
    model = failure_forecast(train, prior_strength=prior_strength)
    first_after = (
        rows.where(F.col("check_timestamp") >= cut)
        .groupBy("test_unique_id")
        .agg(F.min(F.struct("check_timestamp", "log_id", "no_of_records_failed")).alias("__first"))
        .select("test_unique_id", is_failing(F.col("__first.no_of_records_failed")).cast("double").alias("y"))
    )
    p = F.least(F.greatest(F.col("fail_probability"), F.lit(1e-6)), F.lit(1 - 1e-6))
    scored = first_after.join(model, "test_unique_id")
    return scored.agg(
        F.count(F.lit(1)).alias("scored_checks"),
        F.avg((F.col("fail_probability") - F.col("y")) ** 2).alias("brier"),
        F.avg(-(F.col("y") * F.log(p) + (1 - F.col("y")) * F.log(1 - p))).alias("log_loss"),
        F.avg((F.col("base_rate") - F.col("y")) ** 2).alias("baseline_brier"),
    )


def _median(c: Column) -> Column:
    return F.percentile_approx(c, 0.5, QUANTILE_ACCURACY)


def rows_failed_anomalies(
    log: DataFrame,
    threshold: float = 3.5,
    min_support: int = 5,
    min_scale: float = 1.0,
) -> DataFrame:
    """Executions whose failed-record count departs from the check's normal level.

    The normal level is the check's median failed count at that hour of day (its daily
    seasonality) when the check has at least ``min_support`` executions at that hour, else
    the check's overall median. The spread is the check's median absolute deviation, scaled
    to a standard deviation and floored at ``min_scale``. An execution is flagged when its
    robust z-score exceeds ``threshold`` in either direction. Medians are lower medians (an
    actual value of the group) taken from mergeable
    quantile sketches, so a hot check is summarised without being gathered on one task.
    """
    rows = one_per_key(log, columns=["test_unique_id", "check_timestamp", "no_of_records_failed"]).where(_failed().isNotNull())
    rows = rows.withColumn("hour", F.hour("check_timestamp"))
    per_check = rows.groupBy("test_unique_id").agg(_median(_failed()).alias("check_median"))
    per_hour = rows.groupBy("test_unique_id", "hour").agg(
        _median(_failed()).alias("hour_median"), F.count(F.lit(1)).alias("hour_n")
    )
    # Executions are joined by check and hour, so that those of a busy check spread over tasks.
    levels = per_hour.join(per_check, "test_unique_id")
    spread = (
        rows.join(levels, ["test_unique_id", "hour"])
        .groupBy("test_unique_id")
        .agg(_median(F.abs(_failed() - F.col("check_median"))).alias("mad"))
    )
    scored = (
        rows.join(levels.join(spread, "test_unique_id"), ["test_unique_id", "hour"])
        .withColumn(
            "expected_failed",
            F.when(F.col("hour_n") >= min_support, F.col("hour_median")).otherwise(F.col("check_median")).cast("double"),
        )
        .withColumn("scale", F.greatest(F.col("mad") * 1.4826, F.lit(float(min_scale))))
        .withColumn("robust_z", (_failed() - F.col("expected_failed")) / F.col("scale"))
    )
    return scored.where(F.abs(F.col("robust_z")) > threshold).select(
        "log_id",
        "test_unique_id",
        "check_timestamp",
        "no_of_records_failed",
        "expected_failed",
        "robust_z",
        F.when(F.col("robust_z") > 0, F.lit("spike")).otherwise(F.lit("drop")).alias("direction"),
    )
