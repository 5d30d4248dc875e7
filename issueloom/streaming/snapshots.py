"""Snapshot streams: the newest state per issue, and snapshot counts per fetch hour.

The newest state is a streaming aggregation (``max`` of an ordered struct per issue) held in the
checkpointed state store, so a late or redelivered snapshot can never roll an issue back. Each
batch adds its changed issues to the state table, whose readers take the newest row of each issue.

Hourly counts use a two-hour watermark on fetch time: duplicates of a snapshot are dropped while
they can still meet their original (``dropDuplicatesWithinWatermark``), and rows older than the
watermark are left out of their window as late. A window is written once, when the watermark closes it;
until then its count is in the state store, where readers find it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ..plans.snapshots import state_columns
from ..sources.sinks import new_scratch_path, read_epochs, read_newest, write_epoch
from ..sources.tables import table_path, use_json_rules
from .common import landing_stream, run

STATE_SCHEMA = T.StructType([
    T.StructField("issue_key", T.StringType()), T.StructField("snapshot_id", T.LongType()),
    T.StructField("fetched_at", T.TimestampType()), T.StructField("status", T.StringType()),
    T.StructField("assignee", T.StringType()), T.StructField("summary", T.StringType()),
    T.StructField("resolved", T.BooleanType()),
])
HOURLY_SCHEMA = T.StructType([
    T.StructField("window_start", T.TimestampType()), T.StructField("snapshots", T.LongType()),
])
LATE_ALLOWANCE = "2 hours"


def _writer(df: DataFrame, batch, checkpoint_dir: str, until_done: bool, mode: str):
    w = df.writeStream.outputMode(mode).foreachBatch(batch).option("checkpointLocation", checkpoint_dir)
    return w.trigger(availableNow=True) if until_done else w


def start_latest_snapshot_stream(spark: SparkSession, landing_dir: str, state_dir: str, checkpoint_dir: str,
                                 until_done: bool = False, files_per_batch: int | None = 1):
    """Keep ``state_dir`` (one row per issue) at the newest fetched snapshot of every issue:
    latest fetched_at, then greatest snapshot_id, then earliest arrival."""
    use_json_rules(spark)
    stream = landing_stream(spark, landing_dir, files_per_batch)
    # Each arriving snapshot is parsed once; the state store keeps only the few state fields of
    # the newest snapshot per issue, never the document.
    facts = stream.select("issue_key", "fetched_at", "snapshot_id", "ingested_at", *state_columns(F.col("doc")))
    newest = facts.groupBy("issue_key").agg(F.max(F.struct(
        "fetched_at", "snapshot_id", (-F.unix_micros("ingested_at")).alias("_early"),
        "status", "assignee", "summary", "resolved")).alias("_s"))

    def batch(df: DataFrame, epoch_id: int) -> None:
        changed = df.select("issue_key", *[F.col(f"_s.{c}").alias(c) for c in
                                           ("snapshot_id", "fetched_at", "status", "assignee", "summary", "resolved")])
        write_epoch(changed, state_dir, epoch_id)

    return run(_writer(newest, batch, checkpoint_dir, until_done, "update").start(), until_done)


def read_latest_snapshot_state(spark: SparkSession, state_dir: str) -> DataFrame:
    return read_newest(spark, state_dir, STATE_SCHEMA, ["issue_key"])


def start_hourly_counts_stream(spark: SparkSession, landing_dir: str, counts_dir: str, checkpoint_dir: str,
                               until_done: bool = False, files_per_batch: int | None = 1):
    """Count distinct snapshots per UTC hour of fetch time. Each hour is added to ``counts_dir`` once, when
    it closes."""
    stream = landing_stream(spark, landing_dir, files_per_batch)
    deduped = stream.withWatermark("fetched_at", LATE_ALLOWANCE).dropDuplicatesWithinWatermark(["snapshot_id"])
    counts = deduped.groupBy(F.window("fetched_at", "1 hour")).agg(F.count("*").alias("snapshots"))

    def batch(df: DataFrame, epoch_id: int) -> None:
        write_epoch(df.select(F.col("window.start").alias("window_start"), F.col("snapshots").cast("bigint")), counts_dir, epoch_id)

    return run(_writer(counts, batch, checkpoint_dir, until_done, "append").start(), until_done)


def read_closed_hours(spark: SparkSession, counts_dir: str) -> DataFrame:
    """The hours that ``start_hourly_counts_stream`` has closed; their counts are final."""
    return read_epochs(spark, counts_dir, HOURLY_SCHEMA)


def read_open_hours(spark: SparkSession, checkpoint_dir: str) -> DataFrame:
    """The counts so far of the hours that are still open, from the stream's checkpointed state."""
    operators = spark.read.format("state-metadata").load(checkpoint_dir)
    counting = operators.where("operatorName = 'stateStoreSave'").first()["operatorId"]
    state = spark.read.format("statestore").option("operatorId", counting).load(checkpoint_dir)
    return state.select(F.col("key.window.start").alias("window_start"), F.col("value.count").cast("bigint").alias("snapshots"))


def stream_latest_snapshot(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The newest state of every issue after all landed snapshots have passed through the stream."""
    out = new_scratch_path(spark, "stream-latest")
    start_latest_snapshot_stream(spark, table_path(tables_dir, "issue_snapshots"), f"{out}/state", f"{out}/checkpoint",
                                 until_done=True, files_per_batch=None)
    return read_latest_snapshot_state(spark, f"{out}/state")


def stream_snapshot_counts_hourly(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Snapshots per hour after all landed snapshots have passed through the stream."""
    out = new_scratch_path(spark, "stream-hourly")
    start_hourly_counts_stream(spark, table_path(tables_dir, "issue_snapshots"), f"{out}/counts", f"{out}/checkpoint",
                               until_done=True, files_per_batch=None)
    return read_closed_hours(spark, f"{out}/counts").unionByName(read_open_hours(spark, f"{out}/checkpoint"))
