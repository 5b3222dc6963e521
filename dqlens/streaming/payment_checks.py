"""Row-level payment checks kept running over the payments export read as a stream."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from dqlens.operators.checks import outside_accepted
from dqlens.plans.models import DEFAULT_METHODS
from dqlens.sources.history import read_history
from dqlens.streaming.common import DRAIN

# Rule names, in report order.
RULES = ("order_id_not_null", "amount_not_null", "method_accepted", "amount_not_negative", "id_unique")


def per_id_tallies(payments: DataFrame, methods=DEFAULT_METHODS) -> DataFrame:
    """Per payment id (NULL included): rows and rows breaking each row rule."""
    return payments.groupBy("id").agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_if(F.col("order_id").isNull()).alias("order_id_not_null"),
        F.count_if(F.col("amount").isNull()).alias("amount_not_null"),
        F.count_if(outside_accepted(F.col("payment_method"), methods)).alias("method_accepted"),
        F.count_if(F.col("amount") < 0).alias("amount_not_negative"),
    )


def start_payment_checks(
    payments_stream: DataFrame, out_path: str, checkpoint: str, methods=DEFAULT_METHODS, trigger: dict | None = None
) -> StreamingQuery:
    """Keep per-id running tallies in Spark's state store; write each batch's changed tallies.

    Update mode emits, per micro-batch, the new running totals of the ids that batch
    touched; the batch's output folder is replaced on replay. Totals only grow, so the
    current total of an id is the greatest one written. Map-side partial aggregation keeps
    a hot id (or the NULL id) from landing whole on one task.
    """

    def write(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(f"{out_path}/batch={batch_id}")

    return (
        per_id_tallies(payments_stream, methods)
        .writeStream.outputMode("update")
        .foreachBatch(write)
        .option("checkpointLocation", checkpoint)
        .trigger(**(trigger or DRAIN))
        .start()
    )


def rule_report(tallies: DataFrame) -> DataFrame:
    """One row per rule: failed (rows breaking it so far) and rows_seen, from per-id tallies.

    id_unique counts every row whose non-NULL id occurs more than once.
    """
    per_id = tallies.groupBy("id").agg(
        *[F.max(c).alias(c) for c in ("rows",) + RULES[:4]]
    )
    dup_rows = F.when(F.col("id").isNotNull() & (F.col("rows") > 1), F.col("rows")).otherwise(0)
    totals = per_id.agg(
        F.coalesce(F.sum("rows"), F.lit(0)).alias("rows_seen"),
        *[F.coalesce(F.sum(r), F.lit(0)).alias(r) for r in RULES[:4]],
        F.coalesce(F.sum(dup_rows), F.lit(0)).alias("id_unique"),
    )
    stacked = F.array(*[F.struct(F.lit(r).alias("rule"), F.col(r).cast("long").alias("failed")) for r in RULES])
    return totals.select(F.inline(stacked), F.col("rows_seen").cast("long").alias("rows_seen"))


def read_payment_checks(spark: SparkSession, out_path: str) -> DataFrame:
    """The current rule report from the stream's output."""
    parts = read_history(spark, out_path)
    if parts is None:
        parts = spark.createDataFrame(
            [], "id bigint, rows bigint, order_id_not_null bigint, amount_not_null bigint, "
            "method_accepted bigint, amount_not_negative bigint"
        )
    return rule_report(parts.drop("batch"))
