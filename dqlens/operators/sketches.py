"""Approximate statistics built on Spark's mergeable sketches.

HyperLogLog sketches, frequent-item sketches and Greenwald-Khanna summaries (percentile_approx)
are combined map-side and merged after the shuffle, so a hot group never has to be held
whole by one task, and only sketch states cross the network.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# 2^14 registers in a distinct-count sketch: the estimate is within 1% in two of three cases.
DISTINCT_REGISTERS = 14
# Keys that a frequent-item sketch tracks; a count is off by less than 0.1% of the rows.
TRACKED_KEYS = 10_000
# Quantile sketch accuracy: rank error at most n / 10000.
QUANTILE_ACCURACY = 10_000


def approx_distinct(c: Column) -> Column:
    """Estimated number of distinct non-NULL values of ``c``."""
    return F.coalesce(F.hll_sketch_estimate(F.hll_sketch_agg(c, DISTINCT_REGISTERS)), F.lit(0)).cast("double")


def key_distinct_report(tables: dict[str, DataFrame], key: str = "id") -> DataFrame:
    """Per table: exact rows, estimated distinct non-NULL keys, and the implied duplicate share."""
    out = None
    for name, df in tables.items():
        part = df.agg(
            F.count(F.lit(1)).alias("rows"), approx_distinct(df[key]).alias("distinct_ids")
        ).select(
            F.lit(name).alias("table_name"),
            "rows",
            "distinct_ids",
            F.when(F.col("rows") == 0, F.lit(0.0))
            .otherwise(1 - F.col("distinct_ids") / F.col("rows"))
            .alias("duplicate_share"),
        )
        out = part if out is None else out.unionByName(part)
    return out


def quantiles(df: DataFrame, group: list[str], value: str, probs=(0.5, 0.95, 0.99), names=("p50", "p95", "p99")) -> DataFrame:
    """Per group: exact row count and approximate quantiles of ``value`` (each an actual value)."""
    q = F.percentile_approx(F.col(value), list(probs), QUANTILE_ACCURACY)
    return df.groupBy(*group).agg(F.count(F.lit(1)).alias("executions"), q.alias("__q")).select(
        *group, "executions", *[F.col("__q")[i].alias(n) for i, n in enumerate(names)]
    )


def heavy_hitters(df: DataFrame, key: str, min_share: float = 0.01) -> DataFrame:
    """Keys holding at least ``min_share`` of the non-NULL rows, with their estimated row counts.

    A frequent-item sketch keeps a bounded number of keys, so neither memory nor the shuffle grows
    with the number of keys. The cut lies at three quarters of ``min_share``: no key that reaches the
    share is missed, and none with less than half of it comes in.
    """
    most = int(2 / min_share)
    top = df.where(F.col(key).isNotNull()).agg(
        F.count(F.lit(1)).alias("n"), F.expr(f"approx_top_k(`{key}`, {most}, {TRACKED_KEYS})").alias("top")
    )
    rows = top.select("n", F.explode("top").alias("t"))
    return rows.where(F.col("t.count") >= F.col("n") * F.lit(0.75 * min_share)).select(
        F.col("t.item").alias(key), F.col("t.count").cast("double").alias("approx_orders")
    )
