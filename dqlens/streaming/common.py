"""Stream sources and the run-to-completion helper shared by the streaming jobs."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from dqlens.functions.columns import micros_since_epoch


# Default trigger: process what has landed, then stop. Pass e.g. {"processingTime": "1 minute"}
# to keep a job running.
DRAIN = {"availableNow": True}


def file_stream(
    spark: SparkSession,
    path: str,
    schema,
    max_files_per_trigger: int | None = None,
) -> DataFrame:
    """Parquet files arriving under ``path`` as a stream.

    ``path`` may hold wildcards. What it matches may be files or folders of part files.
    """
    reader = spark.readStream.schema(schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", int(max_files_per_trigger))
    return reader.parquet(path)


def event_instant(ts: Column) -> Column:
    """A zone-free timestamp as the instant whose UTC wall clock it shows.

    Watermarks need zoned timestamps; this keeps day windows on the stored wall-clock days
    whatever the session time zone is.
    """
    return F.timestamp_micros(micros_since_epoch(ts))


def run_available(query: StreamingQuery) -> StreamingQuery:
    """Wait for a query started with the default trigger to drain what has landed, then stop."""
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()
    return query
