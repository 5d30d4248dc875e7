"""The issue export and the uncapped flattening, run continuously as responses land.

The export keeps the newest ``n`` candidates of every (fetch_run, project), accepted and rejected
ones in one table. The ``n`` newest of a growing set only ever change by newer ones, so a batch
merges its candidates with those kept so far and needs no earlier response again. Issues and
rejections are read from that table, so they always equal the batch export over what has landed,
whatever the arrival order, also when a late response leaves a run without any issue.
"""

from __future__ import annotations

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ..operators import issues as iss
from ..operators import responses as resp
from ..operators.ranking import top_n
from ..plans.export import DEFAULT_LIMIT, DEFAULT_OPTION_FIELD, EXPORT_COLUMNS, ranked_candidates
from ..sources.sinks import new_scratch_path, read_epochs, write_epoch
from ..sources.tables import table_path, use_json_rules
from .common import landing_stream, run

# A ranked candidate with what orders it, and the batch that wrote it.
CANDIDATE_SCHEMA = T.StructType([
    T.StructField("batch", T.LongType()), T.StructField("fetch_run", T.LongType()),
    T.StructField("response_id", T.LongType()), T.StructField("pos", T.IntegerType()),
    T.StructField("created_at", T.TimestampType()), T.StructField("key_text", T.StringType()),
    T.StructField("rank", T.IntegerType()), T.StructField("reason", T.StringType()),
    *[T.StructField(c, T.StringType()) for c in iss.ISSUE_COLUMNS],
])
FLAT_SCHEMA = T.StructType([
    T.StructField("response_id", T.LongType()), T.StructField("pos", T.IntegerType()),
    *[T.StructField(c, T.StringType()) for c in iss.ISSUE_COLUMNS],
])


def _paths(out_dir: str) -> dict[str, str]:
    base = out_dir.rstrip("/")
    return {"candidates": f"{base}/candidates", "rejected_responses": f"{base}/rejected_responses",
            "rejected_issues": f"{base}/rejected_issues", "flat": f"{base}/flat"}


def start_export_stream(spark: SparkSession, landing_dir: str, out_dir: str, checkpoint_dir: str,
                        option_field: str = DEFAULT_OPTION_FIELD, n: int = DEFAULT_LIMIT,
                        until_done: bool = False, files_per_batch: int | None = 1):
    """Run the issue export as responses land in ``landing_dir``.

    Outputs under ``out_dir``: ``candidates`` (each batch adds the newest ``n`` of every
    (fetch_run, project) it touched) and ``rejected_responses``. A batch that runs again after a
    restart starts from the batches before it and replaces its own rows.
    """
    use_json_rules(spark)
    paths = _paths(out_dir)
    stream = landing_stream(spark, landing_dir, files_per_batch)

    def batch(df: DataFrame, epoch_id: int) -> None:
        parsed = resp.parse_responses(df).persist(StorageLevel.MEMORY_AND_DISK)
        try:
            write_epoch(parsed.where(~F.col("usable")).select("response_id", "fetch_run", "project", "reason"),
                        paths["rejected_responses"], epoch_id)
            landed = ranked_candidates(parsed, option_field, n).select(
                "fetch_run", "response_id", "pos", F.col("_created_at").alias("created_at"),
                F.col("_key_text").alias("key_text"), "reason", *iss.flat_columns())
            touched = landed.select(F.col("fetch_run").alias("_run"), F.col("project").alias("_project")).distinct()
            kept = _newest_candidates(spark, out_dir, before=epoch_id).join(
                touched, F.col("fetch_run").eqNullSafe(F.col("_run")) & F.col("project").eqNullSafe(F.col("_project")),
                "left_semi").select(*landed.columns)
            order = [F.col("created_at").desc_nulls_last(), F.col("key_text").desc_nulls_last(),
                     F.col("response_id").asc(), F.col("pos").asc()]
            merged = top_n(landed.unionByName(kept), ["fetch_run", "project"], order, n)
            write_epoch(merged.withColumn("batch", F.lit(epoch_id).cast("bigint")).select(*CANDIDATE_SCHEMA.fieldNames()),
                        paths["candidates"], epoch_id)
        finally:
            parsed.unpersist()

    writer = stream.writeStream.foreachBatch(batch).option("checkpointLocation", checkpoint_dir)
    if until_done:
        writer = writer.trigger(availableNow=True)
    return run(writer.start(), until_done)


def _newest_candidates(spark: SparkSession, out_dir: str, before: int | None = None) -> DataFrame:
    """The candidates of every (fetch_run, project) as the last batch that touched it left them."""
    rows = read_epochs(spark, _paths(out_dir)["candidates"], CANDIDATE_SCHEMA, before)
    last = F.max("batch").over(Window.partitionBy("fetch_run", "project"))
    return rows.withColumn("_last", last).where("batch = _last").drop("_last")


def read_export_stream(spark: SparkSession, out_dir: str) -> DataFrame:
    """The issue table maintained by ``start_export_stream``."""
    return _newest_candidates(spark, out_dir).where("reason IS NULL").select(*EXPORT_COLUMNS)


def read_rejected_issues(spark: SparkSession, out_dir: str) -> DataFrame:
    """The ranked candidates that ``start_export_stream`` set aside, with the reason."""
    return _newest_candidates(spark, out_dir).where("reason IS NOT NULL").select(
        "fetch_run", "response_id", "pos", "project", "reason")


def stream_export_issues(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The issue table after the landed responses have passed through the export stream."""
    out = new_scratch_path(spark, "stream-export")
    start_export_stream(spark, table_path(tables_dir, "responses"), out, f"{out}/checkpoint", until_done=True,
                        files_per_batch=None)
    return read_export_stream(spark, out)


def start_flatten_stream(spark: SparkSession, landing_dir: str, out_dir: str, checkpoint_dir: str,
                         option_field: str = DEFAULT_OPTION_FIELD, until_done: bool = False,
                         files_per_batch: int | None = 1):
    """Flatten every accepted issue of every response as it lands (no cap per project). Outputs
    under ``out_dir``: ``flat``, ``rejected_responses`` and ``rejected_issues``, one folder per
    batch id so a re-run batch replaces its own rows."""
    use_json_rules(spark)
    paths = _paths(out_dir)
    stream = landing_stream(spark, landing_dir, files_per_batch)

    def batch(df: DataFrame, epoch_id: int) -> None:
        parsed = resp.parse_responses(df).persist(StorageLevel.MEMORY_AND_DISK)
        try:
            write_epoch(parsed.where(~F.col("usable")).select("response_id", "fetch_run", "project", "reason"),
                        paths["rejected_responses"], epoch_id)
            elements = resp.explode_elements(parsed, ["response_id", "fetch_run", "project"])
            ok, rejected = iss.split_invalid_issues(elements, option_field)
            write_epoch(ok.select("response_id", "pos", *iss.flat_columns()), paths["flat"], epoch_id)
            write_epoch(rejected, paths["rejected_issues"], epoch_id)
        finally:
            parsed.unpersist()

    writer = stream.writeStream.foreachBatch(batch).option("checkpointLocation", checkpoint_dir)
    if until_done:
        writer = writer.trigger(availableNow=True)
    return run(writer.start(), until_done)


def read_flatten_stream(spark: SparkSession, out_dir: str) -> DataFrame:
    return read_epochs(spark, _paths(out_dir)["flat"], FLAT_SCHEMA)


def stream_flatten_responses(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The flat issues after the landed responses have passed through the flattening stream."""
    out = new_scratch_path(spark, "stream-flatten")
    start_flatten_stream(spark, table_path(tables_dir, "responses"), out, f"{out}/checkpoint", until_done=True,
                         files_per_batch=None)
    return read_flatten_stream(spark, out)
