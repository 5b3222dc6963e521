"""Ordered sequences per key (executions of a check), safe against hot keys.

A window partitioned by the key alone sends all rows of a key to one task; one check may
hold a third of the log. These operators partition by (key, time bucket) instead, so a hot
key's rows spread over as many tasks as it has buckets, and stitch buckets together through
a small per-(key, bucket) summary whose windows run over bucket counts, not rows.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from dqlens.functions.columns import micros_since_epoch, order_key

_UNIT_MICROS = {"MINUTE": 60_000_000, "HOUR": 3_600_000_000, "DAY": 86_400_000_000}


def time_bucket(ts: Column, unit: str = "HOUR") -> Column:
    """Whole ``unit``s (MINUTE, HOUR or DAY) since 1970 of a zone-free timestamp, monotone in ``ts``."""
    return F.floor(micros_since_epoch(ts) / F.lit(_UNIT_MICROS[unit.upper()]))


def number_newest_first(
    df: DataFrame,
    key: str,
    ts: str,
    tiebreak: str,
    out: str = "run_number",
    unit: str = "HOUR",
) -> DataFrame:
    """Add ``out`` = row_number() over (partition by key order by ts desc, tiebreak desc).

    Rank within a (key, bucket) plus the number of the key's rows in later buckets.
    """
    b = df.withColumn("__b", time_bucket(F.col(ts), unit))
    local = b.withColumn(
        "__local",
        F.row_number().over(Window.partitionBy(key, "__b").orderBy(F.desc(ts), F.desc(tiebreak))),
    )
    later = Window.partitionBy(key).orderBy(F.desc("__b")).rowsBetween(Window.unboundedPreceding, -1)
    offsets = (
        b.groupBy(key, "__b")
        .agg(F.count(F.lit(1)).alias("__n"))
        .withColumn("__off", F.coalesce(F.sum("__n").over(later), F.lit(0)))
        .drop("__n")
    )
    return (
        local.join(offsets, [key, "__b"])
        .withColumn(out, (F.col("__local") + F.col("__off")).cast("int"))
        .drop("__b", "__local", "__off")
    )


def current_streaks(df: DataFrame, key: str, ts: str, tiebreak: str, failing: Column, unit: str = "HOUR") -> DataFrame:
    """Per key: the run of consecutive failing rows that ends with the newest row.

    Returns key, streak_length (0 if the newest row passes), streak_started_at (NULL when 0)
    and last_run_at. Each (key, bucket) is reduced to its failures after its last passing row.
    The streak is what these add up to from the newest bucket with a passing row on.
    """
    rows = df.select(
        key,
        ts,
        order_key(F.col(ts), F.col(tiebreak)).alias("__order"),
        failing.alias("__fail"),
        time_bucket(F.col(ts), unit).alias("__b"),
    )
    last_pass = F.max(F.when(~F.col("__fail"), F.col("__order"))).over(Window.partitionBy(key, "__b"))
    tail = F.col("__last_pass").isNull() | (F.col("__order") > F.col("__last_pass"))
    per_bucket = rows.withColumn("__last_pass", last_pass).groupBy(key, "__b").agg(
        F.count_if(tail).alias("__n"),
        F.min(F.when(tail, F.col(ts))).alias("__first"),
        F.max(ts).alias("__newest"),
        F.max(F.when(F.col("__last_pass").isNotNull(), F.col("__b"))).alias("__passed"),
    )
    newest_pass = F.max("__passed").over(Window.partitionBy(key))
    current = F.col("__newest_pass").isNull() | (F.col("__b") >= F.col("__newest_pass"))
    return per_bucket.withColumn("__newest_pass", newest_pass).groupBy(key).agg(
        F.coalesce(F.sum(F.when(current, F.col("__n"))), F.lit(0)).cast("long").alias("streak_length"),
        F.min(F.when(current, F.col("__first"))).alias("streak_started_at"),
        F.max("__newest").alias("last_run_at"),
    )


def state_changes(
    df: DataFrame,
    key: str,
    ts: str,
    tiebreak: str,
    state: Column,
    unit: str = "HOUR",
) -> DataFrame:
    """Per key: rows, and counts of consecutive pairs (in ts, tiebreak order) by state change.

    ``state`` must be boolean. Returns key, executions, failures (rows with ``state`` true),
    flips (pairs whose states differ), the four transition counts pass_pass, pass_fail,
    fail_pass, fail_fail (fail meaning ``state`` true) and newest_failing. Consecutive pairs
    inside a bucket come from a lag window over the (key, bucket) partition; pairs across
    buckets from the first and last state of neighbouring buckets.
    """
    b = df.select(
        key, ts, tiebreak, state.cast("int").alias("__s"), time_bucket(F.col(ts), unit).alias("__b")
    )
    w = Window.partitionBy(key, "__b").orderBy(ts, tiebreak)
    inner = b.withColumn("__p", F.lag("__s").over(w)).withColumn("__nx", F.lead("__s").over(w))

    def pair(a: int, z: int) -> Column:
        return F.count_if((F.col("__p") == a) & (F.col("__s") == z))

    per_bucket = inner.groupBy(key, "__b").agg(
        F.count(F.lit(1)).alias("__n"),
        F.sum("__s").alias("__fails"),
        pair(0, 0).alias("__pp"),
        pair(0, 1).alias("__pf"),
        pair(1, 0).alias("__fp"),
        pair(1, 1).alias("__ff"),
        # The bucket's first row has no predecessor and its last no successor.
        F.max(F.when(F.col("__p").isNull(), F.col("__s"))).alias("__first"),
        F.max(F.when(F.col("__nx").isNull(), F.col("__s"))).alias("__last"),
    )
    before = F.lag("__last").over(Window.partitionBy(key).orderBy("__b"))
    edges = per_bucket.withColumn("__before", before)

    def edge(a: int, z: int) -> Column:
        return F.when((F.col("__before") == a) & (F.col("__first") == z), 1).otherwise(0)

    totals = edges.groupBy(key).agg(
        F.sum("__n").alias("executions"),
        F.sum("__fails").alias("failures"),
        F.sum(F.col("__pp") + edge(0, 0)).alias("pass_pass"),
        F.sum(F.col("__pf") + edge(0, 1)).alias("pass_fail"),
        F.sum(F.col("__fp") + edge(1, 0)).alias("fail_pass"),
        F.sum(F.col("__ff") + edge(1, 1)).alias("fail_fail"),
        F.max_by("__last", "__b").alias("__newest_state"),
    )
    return totals.select(
        key,
        F.col("executions").cast("long"),
        F.col("failures").cast("long"),
        (F.col("pass_fail") + F.col("fail_pass")).cast("long").alias("flips"),
        *[F.col(c).cast("long") for c in ("pass_pass", "pass_fail", "fail_pass", "fail_fail")],
        (F.col("__newest_state") == 1).alias("newest_failing"),
    )
