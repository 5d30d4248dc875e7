"""Runnable jobs that write their results: the forms a scheduler starts with ``spark-submit``.

Each job reads the landed tables, computes with the query functions of this package and writes
through the sinks, so that a re-run after a failure replaces its own output instead of
duplicating it, while a new feed is added next to earlier ones.
"""

from __future__ import annotations

import re

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..operators import issues as iss
from ..operators import responses as resp
from ..sources import sinks
from ..sources.files import read_exact_csv, read_landed_responses
from ..sources.tables import materialize, table_path, use_json_rules
from . import export, filepull, merge, snapshots
from .archive import current_from_archive
from .exportlog import current_state, load_log
from .history import issue_status_history
from .register import issue_register

# Records of completed loads.
PULLED = "remote_dir string, files long"
COPIED = "listing_id long"


def _write_export(parsed: DataFrame, out_dir: str, feed: str, option_field: str, n: int, crlf: bool = False) -> DataFrame:
    """Export parsed responses as feed ``feed`` under ``out_dir``.

    Writes ``issues/feed=<feed>`` (CSV in the export dialect, header ``Project,Key,...``),
    ``rejected_responses/feed=<feed>`` and ``rejected_issues/feed=<feed>`` (Parquet quarantines with
    reasons). Another feed is added next to the earlier ones; a feed that runs again replaces its own
    folders, so no (fetch_run, project) batch is lost or repeated. Each body is parsed once: what the three
    outputs and the returned report need is saved first."""
    if not re.fullmatch(r"[A-Za-z0-9_.-]+", feed):
        raise ValueError("feed must be a simple name")
    base = out_dir.rstrip("/")
    facts = ["response_id", "fetch_run", "fetched_at", "is_fact", "usable", "response_reason", "total", "issue_count", "pos", "reason"]
    rows = materialize(export.export_rows(parsed, option_field, n).select(*facts, *iss.flat_columns()))
    issues = rows.where(~F.col("is_fact"))
    write = sinks.write_crlf_csv if crlf else sinks.write_csv
    write(issues.where("reason IS NULL").select(*iss.ISSUE_COLUMNS), f"{base}/issues/feed={feed}", list(iss.ISSUE_CSV_HEADER), mode="overwrite")
    rows.where(F.col("is_fact") & ~F.col("usable")).select(
        "response_id", "fetch_run", "project", "fetched_at", F.col("response_reason").alias("reason")).write.mode(
        "overwrite").parquet(f"{base}/rejected_responses/feed={feed}")
    issues.where("reason IS NOT NULL").select("fetch_run", "response_id", "pos", "project", "reason").write.mode(
        "overwrite").parquet(f"{base}/rejected_issues/feed={feed}")
    return export.report_of(rows, n)


def run_issue_export(spark: SparkSession, tables_dir: str, out_dir: str, feed: str,
                     option_field: str = export.DEFAULT_OPTION_FIELD, n: int = export.DEFAULT_LIMIT) -> DataFrame:
    """Export the landed responses as one feed and return the report of what was kept and lost."""
    return _write_export(resp.parse_responses(export.load_responses(spark, tables_dir)), out_dir, feed, option_field, n)


def run_captured_export(spark: SparkSession, tables_dir: str, out_dir: str, feed: str,
                        option_field: str = export.DEFAULT_OPTION_FIELD, n: int = export.DEFAULT_LIMIT) -> DataFrame:
    """The same export from browser-captured result pages. Pages without a payload are set aside too."""
    pages = export.load_captures_as_responses(spark, tables_dir)
    return _write_export(resp.parse_responses(pages, has_body=F.col("has_body")), out_dir, feed, option_field, n)


def run_landed_export(spark: SparkSession, folder: str, out_dir: str, feed: str,
                      option_field: str = export.DEFAULT_OPTION_FIELD, n: int = export.DEFAULT_LIMIT) -> DataFrame:
    """The same export from a folder with one file per response, for spreadsheets: records end in CRLF."""
    use_json_rules(spark)
    return _write_export(resp.parse_responses(read_landed_responses(spark, folder)), out_dir, feed, option_field, n, crlf=True)


def read_issue_export(spark: SparkSession, out_dir: str) -> DataFrame:
    """The accumulated issue table that the exports of all feeds wrote."""
    return read_exact_csv(spark, f"{out_dir.rstrip('/')}/issues", list(iss.ISSUE_COLUMNS))


def run_summary_merge(spark: SparkSession, tables_dir: str, output: str) -> DataFrame:
    """Merge the export's and the sheets' summaries into ``output`` (CSV, header
    ``summary,source``, replaced on every run, a header even for zero rows).

    Every input is checked before anything is written: a missing input raises and leaves an
    existing output untouched. Returns the row counts per source and in total."""
    for name in ("exported_issues", "sheet_files"):
        if not sinks.path_exists(spark, table_path(tables_dir, name)):
            raise FileNotFoundError(f"input table {name} is missing from {tables_dir}")
    merged = merge.merged_summaries(spark, tables_dir)
    sinks.write_csv(merged.select("summary", "source"), output, mode="overwrite")
    return merge.source_counts(spark, tables_dir)


def _completed(spark: SparkSession, dest_root: str, schema: str) -> DataFrame:
    """What earlier runs have finished loading into ``dest_root``, as they recorded it beside it."""
    path = f"{dest_root.rstrip('/')}-completed"
    return spark.read.schema(schema).parquet(path) if sinks.path_exists(spark, path) else spark.createDataFrame([], schema)


def _load(files: DataFrame, folder_of: str, completed: DataFrame, dest_root: str) -> None:
    """Write ``files`` with one folder for each value of ``folder_of``, then record what is ``completed``.

    A run that stops in between leaves no record, so the next one loads the same folders again and
    replaces what is in them. Spark escapes folder names, so different values never share a folder."""
    files.write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy(folder_of).parquet(dest_root)
    completed.write.mode("append").parquet(f"{dest_root.rstrip('/')}-completed")


def run_file_pull(spark: SparkSession, tables_dir: str, dest_root: str, skip_if: str = "exists") -> DataFrame:
    """Load each remote directory into a folder of its own under ``dest_root`` once.

    ``skip_if="exists"`` skips a directory that an earlier run has loaded; ``"non_empty"`` skips it only if
    that run found files in it, so a pull that loaded nothing is retried. Returns the rows loaded by this run."""
    if skip_if not in ("exists", "non_empty"):
        raise ValueError("skip_if must be 'exists' or 'non_empty'")
    done = _completed(spark, dest_root, PULLED).where(F.lit(skip_if == "exists") | (F.col("files") > 0))
    entries = filepull.load_entries(spark, tables_dir).join(materialize(done), "remote_dir", "left_anti")
    files = filepull.first_listing_files(entries, require_files=skip_if == "non_empty")
    loaded = files.groupBy("remote_dir").agg(F.count("*").alias("files"))
    completed = materialize(entries.select("remote_dir").distinct().join(loaded, "remote_dir", "left").select("remote_dir", F.coalesce("files", F.lit(0)).alias("files")))
    _load(files.withColumn("dest", F.col("remote_dir")), "dest", completed, dest_root)
    return files


def run_incremental_pull(spark: SparkSession, tables_dir: str, dest_root: str) -> DataFrame:
    """Copy only added and changed files of every listing into ``dest_root`` (one folder per listing, with
    the file bytes), and record removals. Listings that an earlier run has completed are skipped. Returns the
    changes that this run copied."""
    done = materialize(_completed(spark, dest_root, COPIED))
    changes = filepull.incremental_file_pull(spark, tables_dir).join(done, "listing_id", "left_anti")
    entries = filepull.load_entries(spark, tables_dir, ["listing_id", "remote_dir", "file_name", "kind", "content"])
    with_bytes = changes.join(entries.where(F.col("kind") == "file").drop("kind"),
                              ["listing_id", "remote_dir", "file_name"], "left")
    listings = materialize(entries.select("listing_id").distinct().join(done, "listing_id", "left_anti"))
    _load(with_bytes, "listing_id", listings, dest_root)
    return changes


def _update_keyed(table: DataFrame, root: str, version: int) -> DataFrame:
    """Add the rows of ``table`` that differ from the versions before ``version`` to the table in ``root``, which
    has one row for each ``key``. Running the same version again on the same input writes the same rows."""
    known = sinks.read_newest(table.sparkSession, root, table.schema, ["key"], before=version)
    sinks.write_epoch(table.subtract(known), root, version)
    return sinks.read_newest(table.sparkSession, root, table.schema, ["key"])


def run_state_upsert(spark: SparkSession, tables_dir: str, state_root: str, version: int) -> DataFrame:
    """Bring the current issue table in ``state_root`` up to date: the export's newest rows updated from
    newer snapshots and extended by issues only snapshots know."""
    return _update_keyed(snapshots.upsert_issue_snapshots(spark, tables_dir), state_root, version)


def run_issue_register(spark: SparkSession, tables_dir: str, root: str, version: int) -> DataFrame:
    """Bring the register of all known issues in ``root`` up to date."""
    return _update_keyed(issue_register(spark, tables_dir), root, version)


def run_current_state(spark: SparkSession, tables_dir: str, table: str, path: str, buckets: int = 64) -> DataFrame:
    """Write the current-state table (newest export row per issue key) as catalog table
    ``table`` stored at ``path``, bucketed and sorted by ``key``. Joins and aggregations on
    ``key`` with other tables bucketed the same way then need no shuffle."""
    state = current_state(load_log(spark, tables_dir))
    state.write.mode("overwrite").bucketBy(buckets, "key").sortBy("key").option("path", path).saveAsTable(table)
    return spark.table(table)


def run_archive_migration(spark: SparkSession, archive: str, path: str) -> DataFrame:
    """Write the current issue table, one row per key, from the CSV archive in the folder ``archive`` to
    ``path``, replacing what an earlier run wrote there."""
    current_from_archive(spark, archive).write.mode("overwrite").parquet(path)
    return spark.read.parquet(path)


def run_status_history(spark: SparkSession, tables_dir: str, path: str) -> DataFrame:
    """Write the status history of all issues to ``path``, replacing what an earlier run wrote there."""
    issue_status_history(spark, tables_dir).write.mode("overwrite").parquet(path)
    return spark.read.parquet(path)
