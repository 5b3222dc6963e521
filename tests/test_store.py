"""Stored tables and the partitioned history: validation, replacement and idempotent appends."""

import datetime as dt
import os

import pytest
from pyspark.sql import functions as F

from dqlens import jobs
from dqlens.plans import build as B
from dqlens.sources.history import append_new_rows, result_log_append
from dqlens.sources.tables import SHOP_SCHEMAS, SchemaMismatch, load_seed_csv, storage_root
from tests.conftest import data_dir


def test_seed_csv_handles_crlf_empty_fields_and_bad_values(spark, out_dir):
    path = os.path.join(out_dir, "orders.csv")
    with open(path, "w", newline="") as f:
        f.write("id,user_id,order_date,status\r\n1,3,2018-01-01,placed\r\n2,,2018-01-02,shipped\r\n")
    got = [tuple(r) for r in load_seed_csv(spark, path, SHOP_SCHEMAS["raw_orders"]).orderBy("id").collect()]
    assert got[1][1] is None and got[0][3] == "placed" and got[1][3] == "shipped"
    bad = os.path.join(out_dir, "bad.csv")
    with open(bad, "w") as f:
        f.write("id,user_id,order_date,status\nx,3,2018-01-01,placed\n")
    with pytest.raises(Exception):
        load_seed_csv(spark, bad, SHOP_SCHEMAS["raw_orders"]).collect()


def test_seed_load_refuses_mistyped_input_before_storing(spark, out_dir):
    exports = {n: spark.read.parquet(f"{data_dir('sf0.001')}/{n}.parquet") for n in SHOP_SCHEMAS}
    exports["raw_payments"] = exports["raw_payments"].withColumn("amount", F.col("amount").cast("double"))
    with pytest.raises(SchemaMismatch):
        B.seed_load(exports, out_dir)
    assert os.listdir(out_dir) == []
    exports["raw_payments"] = exports["raw_payments"].drop("amount")
    with pytest.raises(SchemaMismatch, match="missing column amount"):
        B.seed_load(exports, out_dir)


def test_seed_load_replaces_on_rerun(spark, out_dir):
    first = {r.table_name: r.rows_stored for r in jobs.seed_load(spark, data_dir("odd"), out_dir).collect()}
    second = {r.table_name: r.rows_stored for r in jobs.seed_load(spark, data_dir("odd"), out_dir).collect()}
    assert first == second
    assert first["raw_orders"] == spark.read.parquet(f"{data_dir('odd')}/raw_orders.parquet").count()


def test_shop_build_reruns_leave_marts_unchanged(spark, out_dir):
    a = jobs.shop_build(spark, data_dir("sf0.001"), out_dir).collect()
    b = jobs.shop_build(spark, data_dir("sf0.001"), out_dir).collect()
    assert sorted(map(tuple, a), key=str) == sorted(map(tuple, b), key=str)
    assert spark.read.parquet(f"{out_dir}/orders").count() == spark.read.parquet(f"{data_dir('sf0.001')}/raw_orders.parquet").count()
    assert {t.name for t in spark.catalog.listTables()} >= {"stg_customers", "stg_orders", "stg_payments"}


def test_history_append_is_idempotent_and_keeps_other_runs(spark, out_dir):
    log = spark.read.parquet(f"{data_dir('odd')}/dq_issue_log.parquet")
    history = f"{out_dir}/history"
    runs = [r.run_id for r in log.select("run_id").distinct().orderBy("run_id").limit(3).collect()]
    first = log.where(F.col("run_id") == runs[0])
    append_new_rows(first, history)
    before = sorted(map(tuple, spark.read.parquet(history).select("log_id", "no_of_records_failed").collect()))
    append_new_rows(first, history)
    append_new_rows(log.where(F.col("run_id").isin(runs)), history)
    stored = spark.read.parquet(history)
    assert stored.count() == stored.select("log_id").distinct().count()
    assert stored.count() == log.where(F.col("run_id").isin(runs)).select("log_id").distinct().count()
    again = sorted(map(tuple, stored.where(F.col("run_id") == runs[0]).select("log_id", "no_of_records_failed").collect()))
    assert again == before
    assert {p.split("=")[0] for p in os.listdir(history) if not p.startswith(("_", "."))} == {"run_date"}


def test_build_and_log_replay_and_disabled_logging(spark, out_dir):
    folder = data_dir("sf0.001")
    rows = jobs.build_and_log(spark, folder, out_dir, run_id="r1").collect()
    checks = spark.read.parquet(f"{folder}/dq_checks.parquet")
    n = checks.where(F.col("table_name").isin("raw_customers", "raw_orders", "raw_payments", "customers", "orders")).count()
    assert len(rows) == n == len({r.log_id for r in rows})
    again = jobs.build_and_log(spark, folder, out_dir, run_id="r1").collect()
    assert len(again) == n
    off = jobs.build_and_log(spark, folder, out_dir, run_id="r2", logging_enabled=False).collect()
    assert off == []
    stored = spark.read.parquet(f"{out_dir}/dq_issue_log")
    assert stored.count() == n and stored.select("run_id").distinct().count() == 1
    raw_rows = {r.test_unique_id: r for r in jobs.issue_log_rows(spark, folder, run_id="r1").collect()}
    compared = [r for r in rows if r.test_unique_id in raw_rows]
    assert len(compared) == len(raw_rows) > 0
    for r in compared:
        assert tuple(r) == tuple(raw_rows[r.test_unique_id])


def test_a_run_goes_into_a_copy_of_the_given_log(spark, out_dir):
    log = spark.read.parquet(f"{data_dir('odd')}/dq_issue_log.parquet")
    history = f"{out_dir}/history"
    append_new_rows(log, history)
    given = spark.read.parquet(history).count()
    runs = []
    for run_id in ("r1", "r2", "r1"):
        rows = jobs.issue_log_rows(spark, data_dir("odd"), run_id)
        runs.append({r.log_id for r in rows.collect()})
        result_log_append(rows.withColumn("ingested_at", F.col("check_timestamp")).select(log.columns), history)
    assert runs[0] == runs[2] and not runs[0] & runs[1]
    stored = spark.read.parquet(history)
    assert stored.schema["log_id"].dataType == log.schema["log_id"].dataType
    assert stored.count() == stored.select("log_id").distinct().count() == given + len(runs[0]) + len(runs[1])


def test_an_id_that_stands_for_two_executions_stops_the_append(spark, out_dir):
    schema = "log_id long, run_id string, run_date date, test_unique_id string"
    day = dt.date(2024, 3, 1)
    one, other = (7, "r1", day, "a"), (7, "r1", day, "b")
    with pytest.raises(Exception, match="7"):
        result_log_append(spark.createDataFrame([one, other], schema), f"{out_dir}/history")
    result_log_append(spark.createDataFrame([one], schema), f"{out_dir}/history")
    with pytest.raises(Exception, match="7"):
        result_log_append(spark.createDataFrame([other], schema), f"{out_dir}/history")
    assert spark.read.parquet(f"{out_dir}/history").count() == 1


def test_an_unreadable_file_stops_the_append_and_changes_nothing(spark, out_dir):
    log = spark.read.parquet(f"{data_dir('sf0.001')}/dq_issue_log.parquet").where(F.col("run_date") >= "2024-03-30")
    history = f"{out_dir}/history"
    append_new_rows(log, history)
    day = next(p for p in sorted(os.listdir(history)) if p.startswith("run_date="))
    damaged = os.path.join(history, day, "part-damaged.parquet")
    # Made up for the test: a file that isn't Parquet.
    with open(damaged, "w") as f:
        f.write("not a table")
    before = sorted(os.listdir(os.path.join(history, day)))
    with pytest.raises(Exception):
        append_new_rows(log, history)
    assert sorted(os.listdir(os.path.join(history, day))) == before


def test_default_runs_leave_one_copy(spark):
    for _ in range(2):
        jobs.seed_load(spark, data_dir("sf0.001"))
    root = f"{storage_root(spark)}/dqlens"
    folders = [p for p in os.listdir(root) if p.startswith("seed_load")]
    assert len(folders) == 1 and len(os.listdir(f"{root}/{folders[0]}")) == 3


def test_gated_build_keeps_the_earlier_copy_of_a_mart_that_is_held_back(spark, out_dir):
    raw = {n: spark.read.parquet(f"{data_dir('sf0.001')}/{n}.parquet") for n in SHOP_SCHEMAS}
    checks = spark.read.parquet(f"{data_dir('sf0.001')}/dq_checks.parquet")
    rule = {"check_kind": "expression", "severity": "error", "table_name": "raw_customers", "test_unique_id": "ids"}

    def build(predicate):
        row = {f.name: None for f in checks.schema} | rule | {"predicate": predicate}
        return {r.mart: r for r in B.gated_build(raw, spark.createDataFrame([row], checks.schema), out_dir, "2024-04-01 00:00:00").collect()}

    good = build("false")
    assert {m: r.status for m, r in good.items()} == {"customers": "built", "orders": "built"}
    assert good["customers"].rows_stored == raw["raw_customers"].count()
    files = sorted(os.listdir(f"{out_dir}/customers"))
    bad = build("true")
    assert (bad["customers"].status, bad["customers"].blocking_checks, bad["customers"].rows_stored) == ("held_back", ["ids"], None)
    assert bad["orders"].status == "built"
    assert sorted(os.listdir(f"{out_dir}/customers")) == files
