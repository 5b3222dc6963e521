"""Stored marts that live on: updates of changed customers only, and copies without personal data."""

from __future__ import annotations

import hashlib

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from dqlens.sources.tables import store_table

FIGURES = ["first_order", "most_recent_order", "number_of_orders", "customer_lifetime_value"]
# A stored mart is dealt into so many partitions by customer, the smallest unit that can be rewritten.
MART_PARTS = 64


def _in_parts(mart: DataFrame) -> DataFrame:
    return mart.withColumn("part", F.pmod(F.xxhash64("customer_id"), F.lit(MART_PARTS)).cast("int"))


def store_customers_mart(mart: DataFrame, path: str) -> DataFrame:
    """Store a customers mart so that ``update_customers_mart`` can bring it up to date."""
    return store_table(_in_parts(mart), path, partition_by=["part"]).select(*mart.columns)


def update_customers_mart(mart: DataFrame, path: str, staging: str) -> DataFrame:
    """Bring the mart stored at ``path`` up to date with ``mart``, computed from all rows; the stored mart read back.

    Customers with other figures than before, or none stored yet, take over their rows of ``mart``, load
    time included. All other stored rows stay as they were. Only the partitions of changed customers are
    written. Their new content is stored at ``staging`` first, so a run that breaks off can be repeated.
    """
    spark = mart.sparkSession
    fresh = _in_parts(mart)
    stored = spark.read.schema(fresh.schema).parquet(path)
    figures = ["part", "customer_id", *FIGURES]
    changed = store_table(fresh.select(*figures).subtract(stored.select(*figures)), f"{staging}/changed")
    changed = changed.select(F.col("part").alias("in_part"), F.col("customer_id").alias("changed_id")).distinct()
    same = (F.col("part") == F.col("in_part")) & F.col("customer_id").eqNullSafe(F.col("changed_id"))
    parts = changed.select(F.col("in_part").alias("part")).distinct()
    kept = stored.join(parts, "part", "left_semi").select(*fresh.columns).join(changed, same, "left_anti")
    rewritten = store_table(kept.union(fresh.join(changed, same, "left_semi")), f"{staging}/rows")
    writer = rewritten.hint("rebalance", "part").write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
    writer.partitionBy("part").parquet(path)
    return spark.read.schema(fresh.schema).parquet(path).select(*mart.columns)


def keyed_digest(value: Column, secret: str) -> Column:
    """HMAC-SHA-256 of ``value`` as text under ``secret``, in hexadecimal digits; NULL for NULL."""
    key = secret.encode()
    key = (hashlib.sha256(key).digest() if len(key) > 64 else key).ljust(64, b"\0")
    inner, outer = (F.lit(bytearray(b ^ pad for b in key)) for pad in (0x36, 0x5C))
    message = value.cast("string").cast("binary")
    return F.sha2(F.concat(outer, F.unhex(F.sha2(F.concat(inner, message), 256))), 256)


def shareable_marts(customers: DataFrame, orders: DataFrame, secret: str, out_dir: str) -> dict[str, DataFrame]:
    """Store copies of both marts without names, amounts and customer ids.

    ``customer_key`` stands for the customer in both copies. The same secret gives the same keys in every
    run; without it, nobody can tell a customer's key. The secret isn't stored, but Spark's plans show it,
    so keep event logs of such a run as safe as the secret.
    """
    key = keyed_digest(F.col("customer_id"), secret).alias("customer_key")
    return {
        "customers": store_table(
            customers.select(key, "first_order", "most_recent_order", "number_of_orders", "loaded_at"), f"{out_dir}/customers"
        ),
        "orders": store_table(orders.select("order_id", key, "order_date", "status"), f"{out_dir}/orders"),
    }
