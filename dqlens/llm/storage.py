"""Intermediate tables of one operator run, in a folder of their own on shared storage."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from dqlens.sources.tables import new_output_dir, store_table


class Workspace:
    """Stores intermediate results, so that later steps read files instead of computing anew.

    The tables survive lost executors. They lie below the session's storage root (see
    ``sources.tables.storage_root``) and can be deleted once the operator's result is stored.
    """

    def __init__(self, spark: SparkSession, purpose: str):
        self.folder = new_output_dir(spark, purpose)
        self.stored = 0

    def keep(self, df: DataFrame) -> DataFrame:
        self.stored += 1
        return store_table(df, f"{self.folder}/{self.stored}")
