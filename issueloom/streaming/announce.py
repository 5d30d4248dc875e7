"""Announce-once streams: the first sighting of each issue key, and each new remote file version.

Each is a stateful operator over the stream grouped by its key. State lives in the checkpointed
state store, so the work of a batch is proportional to that batch, not to everything announced
before, and after a restart nothing is announced twice or skipped.

* Issue keys are many and small, so they are aggregated by Spark itself. The state of a key also
  has the times of its first and latest batch; a batch announces the keys for which both are its own.
* For file versions (``applyInPandasWithState``) the state is one flag saying it was announced. A
  batch announces a version only if its flag is not set, choosing the winning row among its rows of
  that batch, and sets the flag.
"""

from __future__ import annotations

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming.state import GroupStateTimeout

from ..sources.sinks import new_scratch_path, path_exists, read_epochs, write_epoch
from ..sources.tables import table_path
from .common import landing_stream, run

FIRST_SEEN_SCHEMA = T.StructType([
    T.StructField("key", T.StringType()), T.StructField("project", T.StringType()),
    T.StructField("status", T.StringType()), T.StructField("first_exported_at", T.TimestampType()),
    T.StructField("first_run", T.LongType()),
])
VERSION_SCHEMA = T.StructType([
    T.StructField("remote_dir", T.StringType()), T.StructField("file_name", T.StringType()),
    T.StructField("modified_at", T.TimestampType()), T.StructField("first_listing_id", T.LongType()),
    T.StructField("length", T.LongType()), T.StructField("content", T.BinaryType()),
])
VERSION_KEY = ["remote_dir", "file_name", "modified_at"]
SEEN_STATE = "seen boolean"


def _version_announcer():
    """The state function of file versions, built as a closure so that it travels to the Python
    workers by value."""

    def first_version(key, batches, state):
        if state.exists:
            return
        rows = pd.concat(list(batches), ignore_index=True).sort_values(["listed_at", "listing_id"], kind="stable")
        first = rows.iloc[0]
        content = first["content"]
        state.update((True,))
        yield pd.DataFrame({
            "remote_dir": [key[0]], "file_name": [key[1]], "modified_at": [key[2]],
            "first_listing_id": [int(first["listing_id"])],
            "length": [None if content is None else len(content)], "content": [content],
        })

    return first_version


def start_first_seen_stream(spark: SparkSession, landing_dir: str, out_dir: str, checkpoint_dir: str,
                            until_done: bool = False, files_per_batch: int | None = 1):
    """Announce each issue key once, at the first batch of the export log that shows it: its
    earliest export time, the smallest run at that time, and the greatest project and status of
    that run's rows (NULL lowest). Rows of one append arrive together."""
    stream = landing_stream(spark, landing_dir, files_per_batch).withColumn("batch_time", F.current_timestamp())
    # the greatest of these has the earliest time, then the smallest run; ~x reverses the order of numbers
    earliest = [F.bitwise_not(F.unix_micros("exported_at")).alias("time"), F.bitwise_not("export_run").alias("run")]
    seen = stream.groupBy("key").agg(
        F.max(F.struct(*earliest, "project")).alias("first"), F.max(F.struct(*earliest, "status"))["status"].alias("status"),
        F.min("batch_time").alias("first_batch"), F.max("batch_time").alias("last_batch"))

    def announce(batch: DataFrame, epoch_id: int) -> None:
        new = batch.where("first_batch = last_batch").select(
            "key", "first.project", "status", F.timestamp_micros(F.bitwise_not("first.time")).alias("first_exported_at"),
            F.bitwise_not("first.run").alias("first_run"))
        write_epoch(new, out_dir, epoch_id)

    w = seen.writeStream.outputMode("update").foreachBatch(announce).option("checkpointLocation", checkpoint_dir)
    return run((w.trigger(availableNow=True) if until_done else w).start(), until_done)


def read_first_seen(spark: SparkSession, out_dir: str) -> DataFrame:
    return read_epochs(spark, out_dir, FIRST_SEEN_SCHEMA)


def start_file_arrivals_stream(spark: SparkSession, landing_dir: str, out_dir: str, checkpoint_dir: str,
                               until_done: bool = False, files_per_batch: int | None = 1):
    """Copy each new version (directory, name, modification time) of a remote file once, with its
    bytes from the earliest listing holding it, as listings land."""
    stream = landing_stream(spark, landing_dir, files_per_batch).where("kind = 'file'").select(
        *VERSION_KEY, "listed_at", "listing_id", "content")
    announced = stream.groupBy(*VERSION_KEY).applyInPandasWithState(
        _version_announcer(), VERSION_SCHEMA, SEEN_STATE, "append", GroupStateTimeout.NoTimeout)
    w = announced.writeStream.format("parquet").outputMode("append").option("path", out_dir).option(
        "checkpointLocation", checkpoint_dir)
    return run((w.trigger(availableNow=True) if until_done else w).start(), until_done)


def read_file_versions(spark: SparkSession, out_dir: str) -> DataFrame:
    if not path_exists(spark, out_dir):
        return spark.createDataFrame([], VERSION_SCHEMA)
    return spark.read.schema(VERSION_SCHEMA).parquet(out_dir)


def stream_first_seen_keys(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The first sighting of every issue key in the landed export log."""
    out = new_scratch_path(spark, "stream-first-seen")
    start_first_seen_stream(spark, table_path(tables_dir, "exported_issues"), f"{out}/keys", f"{out}/checkpoint",
                            until_done=True, files_per_batch=None)
    return read_first_seen(spark, f"{out}/keys")


def stream_file_arrivals(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every version of every remote file in the landed listings, without its bytes."""
    out = new_scratch_path(spark, "stream-files")
    start_file_arrivals_stream(spark, table_path(tables_dir, "remote_files"), f"{out}/versions", f"{out}/checkpoint",
                               until_done=True, files_per_batch=None)
    return read_file_versions(spark, f"{out}/versions").drop("content")
