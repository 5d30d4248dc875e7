"""Shared pieces of the streaming jobs: landing-folder sources and restart-safe batch sinks.

A job reads a landing folder of Parquet files as a stream, in file order, and writes through
``foreachBatch``. Every batch write is keyed by the batch id (``write_epoch``) or replaces whole
keyed groups, so a batch that is re-run after a restart replaces its own output instead of adding
to it; together with the checkpoint, every input row counts exactly once.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from ..sources.sinks import is_file


def landing_stream(spark: SparkSession, landing: str, files_per_batch: int | None = None) -> DataFrame:
    """Stream the Parquet files of the folder ``landing`` in arrival order, or the one file of that
    name. The schema is taken from the files already landed, so there must be one when the job starts."""
    schema = spark.read.parquet(landing).schema
    reader = spark.readStream.schema(schema)
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    if is_file(spark, landing):  # a stream reads folders only
        landing, name = landing.rsplit("/", 1)
        reader = reader.option("pathGlobFilter", name)
    return reader.parquet(landing)


def run(query: StreamingQuery, until_done: bool) -> StreamingQuery:
    """Wait for an ``availableNow`` query to finish when ``until_done``; otherwise return it
    running."""
    if until_done:
        query.awaitTermination()
        failure = query.exception()
        if failure is not None:
            raise failure
    return query
