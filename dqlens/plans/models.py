"""Shop models: staging relations and the customers and orders marts.

The staging relations only rename columns and convert money, so they are views; the two
marts aggregate payments per order and orders per customer *before* joining, which keeps
the joins at order and customer grain instead of payment grain.
"""

from __future__ import annotations

import datetime as _dt
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dqlens.functions.columns import cents_to_dollars, ts_literal

# Payment methods that get their own amount column in the orders mart, in column order.
DEFAULT_METHODS = ("credit_card", "coupon", "bank_transfer", "gift_card")

MONEY = "decimal(28,2)"


def stg_customers(raw_customers: DataFrame) -> DataFrame:
    """customer_id, first_name, last_name: one row per raw row, values untouched."""
    return raw_customers.select(
        F.col("id").alias("customer_id"), F.col("first_name"), F.col("last_name")
    )


def stg_orders(raw_orders: DataFrame) -> DataFrame:
    """order_id, customer_id, order_date, status: one row per raw row, values untouched."""
    return raw_orders.select(
        F.col("id").alias("order_id"),
        F.col("user_id").alias("customer_id"),
        F.col("order_date"),
        F.col("status"),
    )


def stg_payments(raw_payments: DataFrame) -> DataFrame:
    """payment_id, order_id, payment_method, amount in dollars (exact DECIMAL(18,2))."""
    return raw_payments.select(
        F.col("id").alias("payment_id"),
        F.col("order_id"),
        F.col("payment_method"),
        cents_to_dollars(F.col("amount")).alias("amount"),
    )


def customer_orders(orders: DataFrame) -> DataFrame:
    """Per customer_id (NULL included): first and latest order date and the order count.

    ``number_of_orders`` counts rows with a non-NULL order_id, so a repeated order row
    counts each time. No status is filtered out.
    """
    return orders.groupBy("customer_id").agg(
        F.min("order_date").alias("first_order"),
        F.max("order_date").alias("most_recent_order"),
        F.count("order_id").alias("number_of_orders"),
    )


def _order_totals(payments: DataFrame) -> DataFrame:
    # Per order_id (NULL included): exact sum of dollar amounts, NULL if all are NULL.
    return payments.groupBy("order_id").agg(F.sum("amount").cast(MONEY).alias("paid"))


def customer_payments(payments: DataFrame, orders: DataFrame) -> DataFrame:
    """Total paid per customer, payments linked to customers through their orders.

    A payment matches every order row with its order_id, so a repeated order row counts its
    payments again; a payment with a NULL or unknown order_id lands in the NULL customer.
    Payments are summed per order first, so the join runs at order grain.
    """
    per_order = _order_totals(payments)
    links = orders.select("order_id", "customer_id").where(F.col("order_id").isNotNull())
    return (
        per_order.join(links, "order_id", "left")
        .groupBy("customer_id")
        .agg(F.sum("paid").cast(MONEY).alias("total_amount"))
    )


def customers_mart(
    customers: DataFrame,
    orders: DataFrame,
    payments: DataFrame,
    as_of: _dt.datetime | str,
) -> DataFrame:
    """Every staged customer with first/latest order, order count, lifetime value and load time.

    One row per customer row (repeated ids included). Facts join on equal non-NULL
    customer_id, so a customer without orders has NULL (not 0) facts and the NULL customer
    group's money appears nowhere.
    """
    facts = customer_orders(orders).where(F.col("customer_id").isNotNull())
    value = (
        customer_payments(payments, orders)
        .where(F.col("customer_id").isNotNull())
        .withColumnRenamed("total_amount", "customer_lifetime_value")
    )
    return (
        customers.join(facts, "customer_id", "left")
        .join(value, "customer_id", "left")
        .select(
            "customer_id",
            "first_name",
            "last_name",
            "first_order",
            "most_recent_order",
            "number_of_orders",
            F.col("customer_lifetime_value").cast(MONEY).alias("customer_lifetime_value"),
            ts_literal(as_of).alias("loaded_at"),
        )
    )


def order_payments(payments: DataFrame, methods: Sequence[str] = DEFAULT_METHODS) -> DataFrame:
    """Per order_id (NULL included): ``<method>_amount`` for each listed method and the total.

    A method compares exactly. An unused method is 0; a method column is NULL only when
    every payment of the order has a NULL amount and is of that method. The total covers
    unlisted and NULL methods too and is NULL only when all amounts are NULL. One pass,
    conditional sums, no pivot (which would give NULL for unused methods).
    """
    zero = F.lit(0).cast("decimal(18,2)")
    per_method = [
        F.sum(F.when(F.col("payment_method") == m, F.col("amount")).otherwise(zero))
        .cast(MONEY)
        .alias(f"{m}_amount")
        for m in methods
    ]
    return payments.groupBy("order_id").agg(
        *per_method, F.sum("amount").cast(MONEY).alias("total_amount")
    )


def orders_mart(
    orders: DataFrame, payments: DataFrame, methods: Sequence[str] = DEFAULT_METHODS
) -> DataFrame:
    """Every staged order with its per-method amounts and total ``amount``.

    One row per order row (repeats included); an order without payments has NULL in every
    amount column and payments of unknown orders appear nowhere.
    """
    paid = (
        order_payments(payments, methods)
        .where(F.col("order_id").isNotNull())
        .withColumnRenamed("total_amount", "amount")
    )
    amount_cols = [f"{m}_amount" for m in methods] + ["amount"]
    return orders.join(paid, "order_id", "left").select(
        "order_id", "customer_id", "order_date", "status", *amount_cols
    )


def filter_with_default(df: DataFrame, column: str, value) -> DataFrame:
    """Rows whose ``column`` equals ``value`` exactly, plus every row where it is NULL."""
    c = df[column]
    return df.where((c == F.lit(value)) | c.isNull())


def payment_reconciliation(orders: DataFrame, payments: DataFrame, customers: DataFrame) -> DataFrame:
    """Where the money goes: one row splitting all paid dollars by how far they link.

    total_paid = attributed_to_customers + on_orders_without_customer + on_unknown_orders.
    This is the ledger view: each payment counts once, even when its order is stored twice
    (the lifetime value follows every order row instead). An order id stored with several
    customers belongs to the greatest of them. Payments without an amount are counted in
    payments_without_amount. The parts show how much money the customers mart cannot see
    and why.
    """
    order_owner = (
        orders.where(F.col("order_id").isNotNull())
        .groupBy("order_id")
        .agg(F.max("customer_id").alias("customer_id"))
        .withColumn("__order", F.lit(True))
    )
    known = customers.where(F.col("customer_id").isNotNull()).select("customer_id").distinct().withColumn("__known", F.lit(True))
    # Sums per order, and then per customer, keep busy and missing keys to one row in each join.
    sums = [F.sum("amount").alias("amount"), F.sum("missing").alias("missing")]
    per_order = payments.withColumn("missing", F.col("amount").isNull().cast("long")).groupBy("order_id").agg(*sums)
    owned = per_order.join(order_owner, "order_id", "left").groupBy("customer_id", "__order").agg(*sums)
    rows = owned.join(known, "customer_id", "left")
    amount, zero = F.col("amount"), F.lit(0).cast(MONEY)

    def paid(cond):
        return F.coalesce(F.sum(F.when(cond, amount)), zero).cast(MONEY)

    return rows.agg(
        paid(F.lit(True)).alias("total_paid"),
        paid(F.col("__known").isNotNull()).alias("attributed_to_customers"),
        paid(F.col("__order").isNotNull() & F.col("__known").isNull()).alias("on_orders_without_customer"),
        paid(F.col("__order").isNull()).alias("on_unknown_orders"),
        F.coalesce(F.sum("missing"), F.lit(0)).cast("long").alias("payments_without_amount"),
    )


def duplicate_impact(raw_orders: DataFrame, raw_payments: DataFrame) -> DataFrame:
    """Customers whose order count or paid total changes when repeated export rows count once.

    Orders are repeated if id and customer are equal, since a re-sent order may carry another status;
    payments if all columns are.
    """

    def figures(raw_orders: DataFrame, raw_payments: DataFrame, suffix: str) -> DataFrame:
        orders = stg_orders(raw_orders)
        totals = customer_payments(stg_payments(raw_payments), orders)
        counts = customer_orders(orders).where("customer_id IS NOT NULL")
        return counts.join(totals, "customer_id", "left").select(
            "customer_id", F.col("number_of_orders").alias(f"orders_{suffix}"), F.col("total_amount").alias(f"amount_{suffix}")
        )

    counted = figures(raw_orders, raw_payments, "counted")
    once = figures(raw_orders.dropDuplicates(["id", "user_id"]), raw_payments.distinct(), "once")
    same = (F.col("orders_counted") == F.col("orders_once")) & F.col("amount_counted").eqNullSafe(F.col("amount_once"))
    return counted.join(once, "customer_id").where(~same).select(
        "customer_id", "orders_counted", "orders_once", "amount_counted", "amount_once"
    )
