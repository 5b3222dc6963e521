"""The check history: an append-only Parquet table partitioned by run_date.

Appends are idempotent. A batch may be delivered twice (a retried run, a stream replayed
after a restart); rows whose key is already stored are skipped, so the history keeps one
row per key. The check against stored rows reads only the run_date partitions the batch
touches. There must be a single writer per history.
"""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

# A partition with more new rows than this gets several files from one append.
_ROWS_PER_FILE = 500_000
# Tasks sort their rows; with about so many for each, they do so in memory.
_ROWS_PER_TASK = 250_000


def read_history(spark: SparkSession, path: str, schema=None) -> DataFrame | None:
    """Read a partitioned history, or None when its path is missing or has no files yet.

    Any other error, such as an unreadable file, stops the caller: taking it for an empty history
    would store everything a second time.
    """
    try:
        reader = spark.read
        if schema is not None:
            reader = reader.schema(schema)
        return reader.parquet(path)
    except AnalysisException as error:
        if error.getCondition() in ("PATH_NOT_FOUND", "UNABLE_TO_INFER_SCHEMA"):
            return None
        raise


def append_new_rows(
    batch: DataFrame,
    path: str,
    key: str = "log_id",
    partition_col: str = "run_date",
    stands_for: tuple[str, ...] = (),
) -> None:
    """Append the rows of ``batch`` whose ``key`` the history at ``path`` does not hold yet.

    Rows sharing a key are copies and only one of them is stored; a key never changes partition. The
    anti-join against stored rows reads only the partitions present in the batch (a semi-join on the
    partition column, which Spark turns into partition pruning). The remaining rows are shuffled once:
    dealt by partition, and a large partition's by key, they meet their copies and are written as they
    lie, so each day gets a few well-sized files instead of one per task.
    Replaying a batch after a stop therefore stores nothing twice.

    Where keys are hashes, ``stands_for`` names the columns that a key was made from. A key that then
    turns up for two different things fails the job instead of losing a row. Such batches are taken to be small.
    """
    spark = batch.sparkSession
    fresh = batch
    clash = F.raise_error(F.concat(F.lit(f"{key} stands for two different rows: "), F.col(key).cast("string"))).cast("boolean")
    stored = read_history(spark, path)
    if stored is not None:
        days = fresh.select(partition_col).distinct()
        existing = stored.select(partition_col, key, *stands_for).join(days, partition_col, "left_semi")
        if stands_for:
            existing = existing.select(partition_col, key, F.struct(*stands_for).alias("__stored"))
            known = F.col("__stored").eqNullSafe(F.struct(*stands_for))
            unseen = F.when(F.col("__stored").isNull(), True).when(known, False).otherwise(clash)
            fresh = fresh.join(existing, [partition_col, key], "left").where(unseen)
        else:
            fresh = fresh.join(existing, [partition_col, key], "left_anti")
    slots, tasks = (1, None) if stands_for else _slots(batch, partition_col)
    place = [partition_col, "__slot", key]
    fresh = one_copy(fresh.select(*batch.columns), place, slots, tasks)
    if stands_for:
        rows_of_key = F.count("*").over(Window.partitionBy(*place))
        fresh = fresh.withColumn("__rows", rows_of_key).where(F.when(F.col("__rows") > 1, clash).otherwise(True))
    fresh.select(*batch.columns).write.mode("append").partitionBy(partition_col).parquet(path)


def one_copy(rows: DataFrame, place: list[str], slots: int, tasks: int | None = None) -> DataFrame:
    """The distinct rows, after a single shuffle, sorted by ``place``: partition column, added slot and key.

    They are dealt to so many ``tasks``, or to as many as the session sets.
    """
    partition_col, slot, key = place
    number = [tasks] if tasks else []
    dealt = rows.withColumn(slot, F.pmod(F.xxhash64(key), F.lit(slots))).repartition(*number, partition_col, slot)
    # Sorted by partition and key, copies are neighbours, and the writer needs no other order.
    copies = Window.partitionBy(*place, *[c for c in rows.columns if c not in place]).orderBy(key)
    return dealt.withColumn("__copy", F.row_number().over(copies)).where("__copy = 1")


def _slots(batch: DataFrame, partition_col: str) -> tuple[int, int | None]:
    """Into how many files to deal the rows of a partition, from the largest one's size, and to how many tasks.

    The session's number of tasks doesn't grow with the batch. It is left to the session where it is enough.
    """
    sizes = batch.groupBy(partition_col).count().agg(F.max("count").alias("largest"), F.sum("count").alias("rows")).first()
    tasks = (sizes["rows"] or 0) // _ROWS_PER_TASK
    enough = tasks <= int(batch.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return 1 + (sizes["largest"] or 0) // _ROWS_PER_FILE, None if enough else tasks


def result_log_append(log_rows: DataFrame, target: str, enabled: bool = True) -> bool:
    """Add a run's stamped check results to the history at ``target`` when logging is on.

    Returns whether anything was attempted; with ``enabled`` false nothing is written.
    """
    if not enabled:
        return False
    append_new_rows(log_rows, target, stands_for=("run_id", "test_unique_id"))
    return True
