"""Shop models on hand-built exports, including the NULL and repeat semantics."""

import datetime as dt
from decimal import Decimal

import pytest

from dqlens import jobs
from dqlens.plans import models as M
from tests.conftest import data_dir


@pytest.fixture
def raw(spark):
    customers = spark.createDataFrame(
        [(1, "Ann", "A."), (2, "Bo", None), (2, "Bo", "B."), (3, None, None)], "id long, first_name string, last_name string"
    )
    orders = spark.createDataFrame(
        [
            (10, 1, dt.date(2024, 1, 2), "completed"),
            (11, 1, dt.date(2024, 1, 5), "returned"),
            (11, 1, dt.date(2024, 1, 5), "returned"),
            (12, 2, None, "placed"),
            (13, None, dt.date(2024, 1, 7), None),
            (14, 9, dt.date(2024, 1, 8), "Completed"),
        ],
        "id long, user_id long, order_date date, status string",
    )
    payments = spark.createDataFrame(
        [
            (100, 10, "credit_card", 1),
            (101, 10, "credit_card", 250),
            (102, 11, "voucher", 1000),
            (103, 12, "coupon", None),
            (104, None, "gift_card", 500),
            (105, 77, "gift_card", 700),
            (106, 14, "bank_transfer", -250),
        ],
        "id long, order_id long, payment_method string, amount long",
    )
    return customers, orders, payments


def test_cents_become_exact_dollars(spark):
    df = spark.createDataFrame([(1, 1, "x", 1), (2, 1, "x", -250), (3, 1, "x", 99999999999), (4, 1, "x", None)],
                               "id long, order_id long, payment_method string, amount long")
    got = [r.amount for r in M.stg_payments(df).orderBy("payment_id").collect()]
    assert got == [Decimal("0.01"), Decimal("-2.50"), Decimal("999999999.99"), None]
    assert M.stg_payments(df).schema["amount"].dataType.simpleString() == "decimal(18,2)"


def test_customer_orders_counts_repeats_and_keeps_null_customer(raw):
    _, orders, _ = raw
    got = {r.customer_id: tuple(r)[1:] for r in M.customer_orders(M.stg_orders(orders)).collect()}
    assert got[1] == (dt.date(2024, 1, 2), dt.date(2024, 1, 5), 3)
    assert got[2] == (None, None, 1)
    assert None in got and got[9][2] == 1


def test_customers_mart_keeps_every_customer_row(raw):
    customers, orders, payments = raw
    mart = M.customers_mart(M.stg_customers(customers), M.stg_orders(orders), M.stg_payments(payments), "2024-04-01 00:00:00")
    got = sorted((tuple(r) for r in mart.collect()), key=lambda r: (r[0], str(r[2])))
    assert len(got) == 4
    ann = got[0]
    # Order 11 is stored twice, so its payment counts twice: 0.01 + 2.50 + 2 x 10.00.
    assert ann[3:7] == (dt.date(2024, 1, 2), dt.date(2024, 1, 5), 3, Decimal("22.51"))
    assert ann[7] == dt.datetime(2024, 4, 1)
    bo = [r for r in got if r[0] == 2]
    assert all(r[5] == 1 and r[6] is None for r in bo)
    assert got[-1][3:7] == (None, None, None, None)


def test_order_payments_zero_for_unused_null_for_all_null(raw):
    _, _, payments = raw
    got = {r.order_id: tuple(r)[1:] for r in M.order_payments(M.stg_payments(payments)).collect()}
    z = Decimal("0.00")
    assert got[10] == (Decimal("2.51"), z, z, z, Decimal("2.51"))
    assert got[11] == (z, z, z, z, Decimal("10.00"))
    assert got[12] == (None, z, z, z, None) or got[12] == (z, None, z, z, None)
    assert got[12][1] is None and got[12][4] is None
    assert None in got


def test_orders_mart_unpaid_orders_are_null(raw):
    _, orders, payments = raw
    mart = M.orders_mart(M.stg_orders(orders), M.stg_payments(payments))
    got = mart.collect()
    assert len(got) == 6
    unpaid = [r for r in got if r.order_id == 13][0]
    assert all(unpaid[c] is None for c in ("credit_card_amount", "coupon_amount", "bank_transfer_amount", "gift_card_amount", "amount"))
    assert [r.amount for r in got if r.order_id == 14] == [Decimal("-2.50")]


def test_filter_with_default_keeps_nulls(raw):
    _, orders, _ = raw
    got = sorted(r.order_id for r in M.filter_with_default(M.stg_orders(orders), "status", "completed").collect())
    assert got == [10, 13]


def test_customers_mart_matches_a_plain_computation_on_odd_rows(spark):
    raw = {n: spark.read.parquet(f"{data_dir('odd')}/{n}.parquet").collect() for n in ("raw_customers", "raw_orders", "raw_payments")}
    cents = {}
    for p in raw["raw_payments"]:
        if p.order_id is not None and p.amount is not None:
            cents.setdefault(p.order_id, []).append(p.amount)
    dates, counts, paid = {}, {}, {}
    for o in raw["raw_orders"]:
        if o.user_id is None:
            continue
        counts[o.user_id] = counts.get(o.user_id, 0) + (o.id is not None)
        if o.order_date is not None:
            dates.setdefault(o.user_id, []).append(o.order_date)
        paid.setdefault(o.user_id, []).extend(cents.get(o.id, []))
    want = [
        (c.id, c.first_name, c.last_name, min(dates.get(c.id, []), default=None), max(dates.get(c.id, []), default=None),
         counts.get(c.id), Decimal(sum(paid[c.id])) / 100 if paid.get(c.id) else None)
        for c in raw["raw_customers"]
    ]
    got = [tuple(r)[:-1] for r in jobs.customers_mart(spark, data_dir("odd")).collect()]
    assert sorted(got, key=str) == sorted([(*w[:6], w[6].quantize(Decimal("0.01")) if w[6] is not None else None) for w in want], key=str)
