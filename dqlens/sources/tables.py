"""Table scans, schema validation and table materialisation."""

from __future__ import annotations

import hashlib
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

# Declared schemas of the three raw shop exports. Amounts are integer cents.
SHOP_SCHEMAS: dict[str, T.StructType] = {
    "raw_customers": T.StructType(
        [
            T.StructField("id", T.LongType()),
            T.StructField("first_name", T.StringType()),
            T.StructField("last_name", T.StringType()),
        ]
    ),
    "raw_orders": T.StructType(
        [
            T.StructField("id", T.LongType()),
            T.StructField("user_id", T.LongType()),
            T.StructField("order_date", T.DateType()),
            T.StructField("status", T.StringType()),
        ]
    ),
    "raw_payments": T.StructType(
        [
            T.StructField("id", T.LongType()),
            T.StructField("order_id", T.LongType()),
            T.StructField("payment_method", T.StringType()),
            T.StructField("amount", T.LongType()),
        ]
    ),
}


class SchemaMismatch(ValueError):
    """Raised when an input lacks a declared column or holds it under another type."""


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """Scan table ``name`` of a folder that holds one ``<name>.parquet`` per table.

    The scan is lazy: Catalyst prunes its columns and pushes filters into the Parquet reader.
    """
    return spark.read.parquet(f"{tables_dir.rstrip('/')}/{name}.parquet")


def table_scan(spark: SparkSession, name_or_path: str) -> DataFrame:
    """A catalogue table (``name`` or ``schema.name``) or a stored Parquet table (a path).

    A string with a path separator or a URI scheme is a path; anything else is looked up in
    the session catalogue, so views published by a build resolve too.
    """
    if "/" in name_or_path or "://" in name_or_path:
        return spark.read.parquet(name_or_path)
    return spark.table(name_or_path)


def require_schema(df: DataFrame, schema: T.StructType, name: str = "input") -> DataFrame:
    """Check that ``df`` has every declared column with the declared type.

    Extra columns are allowed and dropped; the result has exactly the declared columns in
    declared order. Only the schema is inspected, so no Spark job runs.
    """
    actual = {f.name.lower(): f for f in df.schema.fields}
    problems = []
    for field in schema.fields:
        got = actual.get(field.name.lower())
        if got is None:
            problems.append(f"missing column {field.name}")
        elif got.dataType != field.dataType:
            problems.append(
                f"column {field.name} is {got.dataType.simpleString()}, expected {field.dataType.simpleString()}"
            )
    if problems:
        raise SchemaMismatch(f"{name}: " + "; ".join(problems))
    return df.select(*[actual[f.name.lower()].name for f in schema.fields]).toDF(*schema.names)


def load_seed_csv(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """Read a header CSV export under an explicit schema.

    CRLF and LF line ends both load, an empty field is NULL and a value that does not
    parse under the schema fails the job (FAILFAST) instead of turning into NULL.
    """
    return (
        spark.read.option("header", True)
        .option("mode", "FAILFAST")
        .option("dateFormat", "yyyy-MM-dd")
        .schema(schema)
        .csv(path)
    )


def storage_root(spark: SparkSession) -> str:
    """Shared folder for tables a job stores: the session's ``spark.checkpoint.dir``.

    Falls back to Spark's checkpoint directory on the context and then to the session's
    warehouse directory, which is where Spark itself keeps managed tables. On a cluster, a
    warehouse on the machine's own disk is refused: each executor would write to its own.
    """
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        root = spark.sparkContext.getCheckpointDir()
    if not root:
        root = spark.conf.get("spark.sql.warehouse.dir")
        own_disk = str(root).startswith("file:") or "://" not in str(root)
        if own_disk and not spark.sparkContext.master.startswith("local"):
            raise ValueError("set spark.checkpoint.dir to a folder that all executors share")
    return str(root).rstrip("/")


def new_output_dir(spark: SparkSession, purpose: str) -> str:
    """A fresh, never-used folder under the storage root for one job run."""
    return f"{storage_root(spark)}/dqlens/{purpose}-{uuid.uuid4().hex[:12]}"


def table_output_dir(spark: SparkSession, purpose: str, tables_dir: str) -> str:
    """The folder of the tables that a job stores from ``tables_dir``: the same for each run, so copies are replaced."""
    source = hashlib.sha256(tables_dir.rstrip("/").encode()).hexdigest()[:12]
    return f"{storage_root(spark)}/dqlens/{purpose}-of-{source}"


def store_table(df: DataFrame, path: str, partition_by: list[str] | None = None) -> DataFrame:
    """Materialise ``df`` as a Parquet table at ``path``, replacing the earlier copy.

    Returns the stored table read back, so later stages read the written files instead of
    recomputing the lineage.
    """
    if not partition_by:
        df.write.mode("overwrite").parquet(path)
        return df.sparkSession.read.parquet(path)
    df.write.mode("overwrite").partitionBy(*partition_by).parquet(path)
    # Folder names don't tell the type of a partition column, and an empty table has no folders.
    return df.sparkSession.read.schema(df.schema).parquet(path)


def publish_view(df: DataFrame, name: str) -> DataFrame:
    """Publish ``df`` as a session view without storing it (a model that is not a table)."""
    df.createOrReplaceTempView(name)
    return df
