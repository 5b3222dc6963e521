"""Reachability against a brute-force search; sketches within their stated bounds."""

import collections

from pyspark.sql import functions as F

from dqlens import jobs
from dqlens.operators.graph import reachable_pairs
from tests.conftest import data_dir


def _bfs(edges, source):
    out, frontier, hops = {}, {source}, 0
    while frontier:
        hops += 1
        nxt = {d for s, d in edges if s in frontier}
        nxt = {n for n in nxt if n not in out}
        for n in nxt:
            out[n] = hops
        frontier = nxt
    return out


def test_reachability_with_cycles_and_repeats(spark):
    edges = [("a", "b"), ("b", "c"), ("c", "a"), ("c", "d"), ("a", "b"), ("x", "y"), ("d", "e"), ("a", "e")]
    e = spark.createDataFrame(edges, "src string, dst string")
    sources = spark.createDataFrame([("a",), ("x",), ("z",)], "source_table string")
    got = {(r.source_table, r.table_name): r.hops for r in reachable_pairs(sources, e).collect()}
    want = {(s, t): h for s in ("a", "x", "z") for t, h in _bfs(edges, s).items()}
    assert got == want
    assert got[("a", "a")] == 3 and got[("a", "e")] == 1


def test_key_distinct_estimates_within_five_percent(spark):
    folder = data_dir("sf0.01")
    for r in jobs.approx_key_distinct(spark, folder).collect():
        df = spark.read.parquet(f"{folder}/{r.table_name}.parquet")
        exact = df.where(F.col("id").isNotNull()).select("id").distinct().count()
        assert r.rows == df.count()
        assert abs(r.distinct_ids - exact) <= 0.05 * exact
        assert abs(r.duplicate_share - (1 - r.distinct_ids / r.rows)) < 1e-12


def test_quantiles_are_group_values_near_the_exact_rank(spark):
    folder = data_dir("sf0.01")
    log = spark.read.parquet(f"{folder}/dq_issue_log.parquet").dropDuplicates(["log_id"])
    values = collections.defaultdict(list)
    for r in log.where(F.col("no_of_records_failed").isNotNull()).select("kpi_category", "no_of_records_failed").collect():
        values[r.kpi_category].append(r.no_of_records_failed)
    for r in jobs.approx_rows_failed_quantiles(spark, folder).collect():
        v = sorted(values[r.kpi_category])
        assert r.executions == len(v)
        for q, got in ((0.5, r.p50), (0.95, r.p95), (0.99, r.p99)):
            assert got in v
            exact_rank = q * len(v)
            lo = sum(1 for x in v if x < got)
            hi = sum(1 for x in v if x <= got)
            assert lo - 0.01 * len(v) <= exact_rank <= hi + 0.01 * len(v)


def test_heavy_hitters_bounds(spark):
    folder = data_dir("sf0.01")
    orders = spark.read.parquet(f"{folder}/raw_orders.parquet").where(F.col("user_id").isNotNull())
    n = orders.count()
    exact = {r.user_id: r["count"] for r in orders.groupBy("user_id").count().collect()}
    got = {r.user_id: r.approx_orders for r in jobs.approx_heavy_hitter_keys(spark, folder).collect()}
    assert {k for k, c in exact.items() if c >= 0.01 * n} <= set(got)
    assert all(exact[k] >= 0.005 * n and abs(v - exact[k]) <= 0.005 * n for k, v in got.items())


def test_failing_checks_per_day_within_five_percent(spark):
    folder = data_dir("sf0.01")
    log = spark.read.parquet(f"{folder}/dq_issue_log.parquet")
    failing = F.col("no_of_records_failed").isNull() | (F.col("no_of_records_failed") != 0)
    exact = {
        r.run_date: (r.e, r.f)
        for r in log.groupBy("run_date").agg(
            F.count_distinct("log_id").alias("e"), F.count_distinct(F.when(failing, F.col("test_unique_id"))).alias("f")
        ).collect()
    }
    got = jobs.approx_failing_checks_per_day(spark, folder).collect()
    assert len(got) == len(exact)
    for r in got:
        e, f = exact[r.run_date]
        assert r.executions == e and abs(r.failing_checks - f) <= 0.05 * f
