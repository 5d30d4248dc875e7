"""What was known of an issue at a given time: one status history from all feeds, and the weekly sheets
checked against it.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ..operators.issues import DEFAULT_STATUS
from ..operators.sequence import with_last_known, with_neighbours
from ..sources.sheets import sheet_records
from .exportlog import TEXT_COLUMNS, current_state, load_log
from .merge import load_sheets
from .snapshots import first_arrivals, load_snapshots, status_text

# Header names, in lower case, of a sheet column that holds issue keys, and of the one with statuses.
KEY_HEADERS = ("key", "issue key")
STATUS_HEADERS = ("status",)


def status_sightings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """``(key, at, status)``: the status of an issue at every instant at which the export log or a
    snapshot shows one. At one instant a snapshot counts before the log, then the greatest snapshot or run."""
    log = load_log(spark, tables_dir, ["key", "exported_at", "export_run", "status"]).select(
        "key", F.col("exported_at").alias("at"), F.struct(F.lit(0).alias("feed"), F.col("export_run").alias("id"), "status").alias("seen"))
    snapshots = first_arrivals(load_snapshots(spark, tables_dir).select(
        "snapshot_id", "issue_key", "fetched_at", "ingested_at", status_text().alias("status")))
    snapshots = snapshots.select(
        F.col("issue_key").alias("key"), F.col("fetched_at").alias("at"),
        F.struct(F.lit(1).alias("feed"), F.col("snapshot_id").alias("id"), "status").alias("seen"))
    known = log.unionByName(snapshots).where(~F.coalesce("seen.status", F.lit("")).isin("", DEFAULT_STATUS))
    return known.groupBy("key", "at").agg(F.max("seen").alias("seen")).select("key", "at", "seen.status")


def status_periods(sightings: DataFrame) -> DataFrame:
    """Gap-free periods of one status per ``key`` from ``(key, at, status)``, which has one row per key and
    instant: ``valid_from``, ``valid_to`` (NULL for the last), ``status`` and the sightings in it.

    A busy issue's sightings are spread over tasks. A period's length in sightings is the difference of
    two places in the issue's sequence, so nothing is gathered to count them."""
    seen = with_neighbours(sightings, "key", ["at"], ["status"], position="place")
    begins = seen.where(F.col("seq_first") | (F.col("status") != F.col("prev_status"))).select(
        "key", "at", F.lit(False).alias("ended"), "status", "place")
    ends = seen.where("seq_last").select(
        "key", "at", F.lit(True).alias("ended"), F.lit(None).cast("string").alias("status"), (F.col("place") + 1).alias("place"))
    periods = with_neighbours(begins.unionByName(ends), "key", ["at", "ended"], ["at", "ended", "place"]).where("NOT ended")
    return periods.select(
        "key", F.col("at").alias("valid_from"), F.when(~F.col("next_ended"), F.col("next_at")).alias("valid_to"), "status",
        (F.col("next_place") - F.col("place")).cast("bigint").alias("observations"))


def issue_status_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The status of every issue over time, from the export log and the snapshots together."""
    return status_periods(status_sightings(spark, tables_dir))


def named_cell(names: tuple[str, ...]) -> Column:
    """A record's cell in the first column whose name, in lower case, is one of ``names``. NULL if the
    sheet has no such column or the record is too short."""
    position = F.array_position(F.transform("header", lambda h: F.lower(h).isin(*names)), True)
    return F.get("cells", (position - 1).cast("int"))


def sheet_items_as_of_upload(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every issue that a weekly sheet names by key, with the status in the sheet, the status that the
    export log had when the sheet was uploaded, and the status it has now."""
    records = sheet_records(load_sheets(spark, tables_dir, ("file_id", "uploaded_at"))).where(F.col("record_no") >= 1)
    items = records.select("file_id", "uploaded_at", "record_no", named_cell(KEY_HEADERS).alias("issue_key"),
                           named_cell(STATUS_HEADERS).alias("sheet_status")).where(F.col("issue_key") != "")
    asked = items.select(F.col("issue_key").alias("key"), F.col("uploaded_at").alias("at")).distinct()
    log = load_log(spark, tables_dir).join(asked.select("key").distinct(), "key", "left_semi")

    newest = F.max(F.struct("export_run", *TEXT_COLUMNS))
    facts = log.groupBy("key", F.col("exported_at").alias("at")).agg(newest.alias("row")).select(
        "key", "at", F.lit(0).alias("asks"), F.struct("row.status").alias("state"))
    questions = asked.select("key", "at", F.lit(1).alias("asks"), F.lit(None).cast("struct<status:string>").alias("state"))
    then = with_last_known(facts.unionByName(questions), "key", ["at", "asks"], "state").where("asks = 1").select(
        F.col("key").alias("issue_key"), F.col("at").alias("uploaded_at"), F.col("last_state").alias("then"))
    now = current_state(log).select(F.col("key").alias("issue_key"), F.col("status").alias("status_now"))
    return items.join(then, ["issue_key", "uploaded_at"], "left").join(now, "issue_key", "left").select(
        "file_id", "record_no", "issue_key", "sheet_status", F.col("then").isNotNull().alias("known_at_upload"),
        F.col("then.status").alias("status_at_upload"), "status_now")
