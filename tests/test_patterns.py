"""Keys, patterns, living marts and missed runs, each against a plain computation."""

import datetime as dt
import hashlib
import hmac
import itertools
import math
import pathlib
from collections import Counter, defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F

from dqlens import jobs
from dqlens.plans.keys import candidate_keys
from dqlens.streaming.common import run_available
from dqlens.streaming.missed_runs import read_missed_runs, start_missed_runs
from tests.conftest import data_dir

FOLDERS = ["sf0.001", "odd"]


def _table(spark, folder, name):
    return spark.read.parquet(f"{data_dir(folder)}/{name}.parquet")


def _plain_keys(df):
    rows, columns, keys = {tuple(r) for r in df.collect()}, df.columns, []
    for size in range(len(columns) + 1):
        for at in itertools.combinations(range(len(columns)), size):
            if not any(set(k) <= set(at) for k in keys) and len({tuple(r[i] for i in at) for r in rows}) == len(rows):
                keys.append(at)
    return {(tuple(sorted(columns[i] for i in k)), any(r[i] is None for r in rows for i in k)) for k in keys}


@pytest.mark.parametrize("folder", FOLDERS)
def test_candidate_keys(spark, out_dir, folder):
    found = defaultdict(set)
    for r in jobs.candidate_keys(spark, data_dir(folder), out_dir).collect():
        found[r.table_name].add((tuple(r.key_columns), r.has_nulls))
    assert len(found) == 5
    for name, keys in found.items():
        assert keys == _plain_keys(_table(spark, folder, name))


def test_candidate_keys_of_small_tables(spark, out_dir):
    schema = "b int, a string, c int"
    tables = {
        "empty": spark.createDataFrame([], schema),
        "copies": spark.createDataFrame([(1, None, 1)] * 3, schema),
        "pair": spark.createDataFrame([(1, "x", 1), (1, None, 1), (2, "x", 1), (2, "x", 1)], schema),
    }
    found = {(r.table_name, tuple(r.key_columns), r.has_nulls) for r in candidate_keys(tables, out_dir).collect()}
    assert found == {("empty", (), False), ("copies", (), False), ("pair", ("a", "b"), True)}


@pytest.mark.parametrize("folder", FOLDERS)
def test_amount_drift(spark, folder):
    first = {}
    for r in _table(spark, folder, "raw_orders").where("order_date IS NOT NULL AND id IS NOT NULL").collect():
        first[r.id] = min(first.get(r.id, r.order_date), r.order_date)
    months = defaultdict(list)
    for r in _table(spark, folder, "raw_payments").where("amount IS NOT NULL").collect():
        if r.order_id in first:
            months[first[r.order_id].replace(day=1)].append(r.amount)
    want, ordered = {}, sorted(months)
    for before, month in zip(ordered, ordered[1:]):
        a, b = np.sort(months[month]), np.sort(months[before])
        at = np.concatenate([a, b])
        drift = np.abs(np.searchsorted(a, at, "right") / len(a) - np.searchsorted(b, at, "right") / len(b)).max()
        want[month] = (len(a), drift, drift > 1.63 * math.sqrt((len(a) + len(b)) / (len(a) * len(b))))
    found = {r.month: tuple(r)[1:] for r in jobs.amount_drift(spark, data_dir(folder)).collect()}
    assert found.keys() == want.keys() and want
    for month, (n, drift, drifted) in want.items():
        assert found[month][0] == n and found[month][2] == drifted and math.isclose(found[month][1], drift, abs_tol=1e-12)


def test_mart_update_rewrites_changed_customers_only(spark, out_dir):
    folder = data_dir("odd")
    updated = jobs.customers_mart_update(spark, folder, out_dir)
    full = jobs.customers_mart(spark, folder)
    figures = [c for c in full.columns if c != "loaded_at"]
    assert updated.select(figures).exceptAll(full.select(figures)).isEmpty() and updated.count() == full.count()
    orders = jobs.stg_orders(spark, folder).where("order_date < '2024-03-01' OR order_date IS NULL")
    before = jobs.M.customers_mart(jobs.stg_customers(spark, folder), orders, jobs.stg_payments(spark, folder), "2024-03-01")
    facts = ["customer_id", *jobs.MM.FIGURES]
    changed = {r.customer_id for r in full.select(facts).subtract(before.select(facts)).collect()}
    times = {(r.customer_id, r.loaded_at) for r in updated.collect()}
    ids = {i for i, _ in times}
    assert changed and changed != ids
    assert times == {(i, dt.datetime(2024, 4, 1) if i in changed else dt.datetime(2024, 3, 1)) for i in ids}
    again = jobs.MM.update_customers_mart(full.withColumn("loaded_at", F.lit("2024-05-01").cast("timestamp_ntz")), f"{out_dir}/customers", f"{out_dir}/again")
    assert {(r.customer_id, r.loaded_at) for r in again.collect()} == times and again.count() == full.count()


def test_shareable_marts_have_keys_for_ids(spark, out_dir):
    folder, secret = data_dir("odd"), "made up for the test"
    copy = jobs.shareable_marts(spark, folder, out_dir, secret)

    def key(i):
        return None if i is None else hmac.new(secret.encode(), str(i).encode(), hashlib.sha256).hexdigest()

    columns = ["first_order", "most_recent_order", "number_of_orders", "loaded_at"]
    mart = jobs.customers_mart(spark, folder).select("customer_id", *columns).collect()
    assert Counter(map(tuple, copy.collect())) == Counter((key(r[0]), *r[1:]) for r in mart)
    orders = jobs.orders_mart(spark, folder).select("order_id", "customer_id", "order_date", "status").collect()
    stored = spark.read.parquet(f"{out_dir}/orders")
    assert Counter(map(tuple, stored.collect())) == Counter((r[0], key(r[1]), *r[2:]) for r in orders)


def _plain_missed_runs(rows, silence=dt.timedelta(hours=24)):
    by_check, newest = defaultdict(list), max(r.ingested_at for r in rows)
    for r in rows:
        by_check[r.test_unique_id].append((r.ingested_at, r.check_timestamp))
    want = set()
    for check, runs in by_check.items():
        for ran in {ran for _, ran in runs}:
            known = [other for arrived, other in runs if arrived <= ran + silence]
            if ran + silence <= newest and known and max(known) == ran:
                want.add((check, ran, ran + silence))
    return want


@pytest.mark.parametrize("parts", [1, 4])
def test_missed_runs_alert_once_across_restarts(spark, out_dir, parts):
    log = _table(spark, "odd", "dq_issue_log").where("test_unique_id NOT LIKE '%monitor%'")
    checks = [r[0] for r in log.select("test_unique_id").distinct().orderBy("test_unique_id").limit(40).collect()]
    log = log.where(F.col("test_unique_id").isin(checks))
    ends = [dt.datetime(2024, 1, 1) + k * dt.timedelta(days=91 / parts) for k in range(parts)] + [dt.datetime(2030, 1, 1)]
    for start, end in zip(ends, ends[1:]):
        arrived = log.where((F.col("ingested_at") >= F.lit(start)) & (F.col("ingested_at") < F.lit(end)))
        arrived.coalesce(1).write.mode("append").parquet(f"{out_dir}/log")
        stream = spark.readStream.schema(log.schema).parquet(f"{out_dir}/log")
        run_available(start_missed_runs(stream, f"{out_dir}/alerts", f"{out_dir}/_checkpoint"))
    found = [tuple(r) for r in read_missed_runs(spark, f"{out_dir}/alerts").collect()]
    assert len(found) == len(set(found))
    assert set(found) == _plain_missed_runs(log.collect())
