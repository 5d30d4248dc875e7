"""Analyses of single-issue snapshots (``issue_snapshots``).

Snapshots arrive out of order: some are redelivered (same ``snapshot_id``; rows equal in
``snapshot_id`` and ``ingested_at`` are exact copies) and some arrive days late. Every job here
orders by fetch time, never by arrival. Documents are parsed once per row, after any reduction
that lets fewer rows be parsed.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions.jsonvalue import as_string
from ..functions.jsonwalk import with_matching_member_names
from ..functions.timefmt import hours_between, time_text_instant
from ..operators.sequence import with_neighbours
from ..sources.tables import read_table, spread_if_narrow, use_json_rules
from .exportlog import OPEN_STATUSES, current_state, key_prefix, load_log

SNAPSHOT_COLUMNS = ["snapshot_id", "issue_key", "fetched_at", "ingested_at", "doc"]
# Status recorded when a snapshot's status name is absent, null or not a string.
NO_STATUS = "none"
# Target values of the member search, in its list and string forms.
FIND_KEYS_TARGETS = ["Open", "Done"]
FIND_KEYS_SUBSTRING_TARGET = "In Progress / In Review"


def load_snapshots(spark: SparkSession, tables_dir: str, columns: list[str] | None = None) -> DataFrame:
    use_json_rules(spark)
    return spread_if_narrow(read_table(spark, tables_dir, "issue_snapshots", columns or SNAPSHOT_COLUMNS))


def first_arrivals(snapshots: DataFrame) -> DataFrame:
    """One row per ``snapshot_id``: its earliest arrival. Combined map-side, so a redelivery
    storm of one snapshot does not overload a task."""
    first = F.min(F.struct("ingested_at", *[c for c in snapshots.columns if c not in ("snapshot_id", "ingested_at")]))
    agg = snapshots.groupBy("snapshot_id").agg(first.alias("_row"))
    return agg.select("snapshot_id", "_row.*").select(*snapshots.columns)


def snapshot_dedupe(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Issue snapshots without redeliveries, keeping the first arrival of each."""
    return first_arrivals(load_snapshots(spark, tables_dir))


def state_columns(doc: Column) -> list[Column]:
    """Status, assignee and summary texts of a snapshot document (NULL when absent, null or not a
    string) and whether it carries a resolution date."""
    v = F.try_parse_json(doc)
    return [
        as_string(F.try_variant_get(v, "$.fields.status.name", "variant")).alias("status"),
        as_string(F.try_variant_get(v, "$.fields.assignee.displayName", "variant")).alias("assignee"),
        as_string(F.try_variant_get(v, "$.fields.summary", "variant")).alias("summary"),
        F.coalesce(as_string(F.try_variant_get(v, "$.fields.resolutiondate", "variant")).isNotNull(),
                   F.lit(False)).alias("resolved"),
    ]


def newest_snapshots(snapshots: DataFrame, values: list[Column]) -> DataFrame:
    """One row per ``issue_key`` with its ``snapshot_id``, ``fetched_at`` and ``values``: latest
    ``fetched_at``, then greatest ``snapshot_id``, then earliest arrival. Values are taken out of the
    documents first and reduced map-side with ``max`` of an ordered struct, so no document is shuffled."""
    order = F.struct("fetched_at", "snapshot_id", (-F.unix_micros("ingested_at")).alias("_early"), F.struct(*values).alias("_values"))
    return snapshots.select("issue_key", order.alias("_s")).groupBy("issue_key").agg(F.max("_s").alias("_s")).select(
        "issue_key", "_s.snapshot_id", "_s.fetched_at", "_s._values.*")


def latest_snapshot_per_issue(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The newest fetched state of every issue, whatever order its snapshots arrived in."""
    return newest_snapshots(load_snapshots(spark, tables_dir), state_columns(F.col("doc")))


def upsert_issue_snapshots(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The current issue table (newest export row per key) updated with newer snapshot state, and
    issues known only from snapshots inserted."""
    state = current_state(load_log(spark, tables_dir)).select(
        "key", "project", "status", "assignee", "summary", "last_exported_at"
    )
    latest = newest_snapshots(load_snapshots(spark, tables_dir), [
        *state_columns(F.col("doc"))[:3],
        as_string(F.try_variant_get(F.try_parse_json("doc"), "$.fields.project.key", "variant")).alias("_doc_project"),
    ]).withColumnRenamed("issue_key", "key")
    return upsert_state(state, latest)


def upsert_state(state: DataFrame, latest: DataFrame) -> DataFrame:
    """Merge ``latest`` snapshot rows into ``state`` by key: a snapshot fetched after the key's
    last export replaces status, assignee and summary; unknown keys are inserted."""
    s = state.alias("s")
    n = latest.select("key", "fetched_at", "status", "assignee", "summary", "_doc_project").alias("n")
    joined = s.join(n, F.col("s.key") == F.col("n.key"), "full_outer")
    in_state = F.col("s.key").isNotNull()
    newer = F.col("n.fetched_at").isNotNull() & (
        ~in_state | (F.col("n.fetched_at") > F.col("s.last_exported_at"))
    )

    def pick(c: str) -> Column:
        return F.when(newer, F.col(f"n.{c}")).otherwise(F.col(f"s.{c}")).alias(c)

    return joined.select(
        F.coalesce(F.col("s.key"), F.col("n.key")).alias("key"),
        F.when(in_state, F.col("s.project")).otherwise(F.col("n._doc_project")).alias("project"),
        pick("status"), pick("assignee"), pick("summary"),
        F.when(newer, F.col("n.fetched_at")).otherwise(F.col("s.last_exported_at")).alias("as_of"),
        F.when(newer, F.lit("snapshot")).otherwise(F.lit("export")).alias("origin"),
    )


def time_to_resolution(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per issue: creation (from its latest snapshot) to first recorded resolution, in hours."""
    snaps = load_snapshots(spark, tables_dir, ["snapshot_id", "issue_key", "fetched_at", "doc"])
    v = F.try_parse_json("doc")
    parsed = snaps.select(
        "issue_key", "fetched_at", "snapshot_id",
        time_text_instant(as_string(F.try_variant_get(v, "$.fields.resolutiondate", "variant"))).alias("_res"),
        as_string(F.try_variant_get(v, "$.fields.created", "variant")).alias("_created"),
    )
    per_key = parsed.groupBy("issue_key").agg(
        F.min(F.when(F.col("_res").isNotNull(), F.struct("fetched_at", "snapshot_id", "_res"))).alias("_first_res"),
        F.max(F.struct("fetched_at", "snapshot_id", "_created")).alias("_latest"),
    )
    out = per_key.select(
        "issue_key", key_prefix(F.col("issue_key")).alias("project"),
        time_text_instant(F.col("_latest._created")).alias("created_at"),
        F.col("_first_res._res").alias("resolved_at"),
    ).where(F.col("created_at").isNotNull() & F.col("resolved_at").isNotNull())
    return out.withColumn("resolution_hours", hours_between("resolved_at", "created_at"))


def _ordered_history(spark: SparkSession, tables_dir: str, value: Column, name: str) -> DataFrame:
    """Deduplicated snapshots of every issue with one value, taken out of the document before the
    deduplication, in fetch order."""
    snaps = load_snapshots(spark, tables_dir).select("snapshot_id", "issue_key", "fetched_at", "ingested_at", value.alias(name))
    return first_arrivals(snaps).select("issue_key", "fetched_at", "snapshot_id", name)


def status_text(doc_col: str = "doc") -> Column:
    """A snapshot document's status name, NULL when absent, null or not a string."""
    return as_string(F.try_variant_get(F.try_parse_json(doc_col), "$.fields.status.name", "variant"))


def time_in_status(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per issue and status: observed hours in that status between consecutive snapshots."""
    hist = _ordered_history(spark, tables_dir, F.coalesce(status_text(), F.lit(NO_STATUS)), "status")
    spans = with_neighbours(hist, "issue_key", ["fetched_at", "snapshot_id"], ["fetched_at"]).withColumn(
        "_hours", F.coalesce(hours_between("next_fetched_at", "fetched_at"), F.lit(0.0))
    )
    return spans.groupBy("issue_key", "status").agg(
        F.sum("_hours").alias("hours"), F.count("*").alias("snapshots")
    )


def status_transitions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How issues move between statuses: consecutive snapshots with different status names."""
    hist = _ordered_history(spark, tables_dir, status_text(), "status").where(F.col("status").isNotNull())
    pairs = with_neighbours(hist, "issue_key", ["fetched_at", "snapshot_id"], ["status"]).select(
        "issue_key", F.col("prev_status").alias("from_status"), F.col("status").alias("to_status")
    )
    return pairs.where(F.col("from_status").isNotNull() & (F.col("from_status") != F.col("to_status"))).groupBy(
        "from_status", "to_status"
    ).agg(F.count("*").alias("transitions"), F.countDistinct("issue_key").alias("issues"))


def reassignment_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per issue with two or more snapshots: how often the assignee changed and how many people
    held it."""
    assignee = as_string(F.try_variant_get(F.try_parse_json("doc"), "$.fields.assignee.displayName", "variant"))
    hist = _ordered_history(spark, tables_dir, assignee, "assignee")
    marked = with_neighbours(hist, "issue_key", ["fetched_at", "snapshot_id"], ["assignee"])
    agg = marked.groupBy("issue_key").agg(
        F.count("*").alias("snapshots"),
        F.count_if(~F.col("seq_first") & ~F.col("assignee").eqNullSafe(F.col("prev_assignee"))).alias("changes"),
        F.countDistinct("assignee").alias("distinct_assignees"),
    )
    return agg.where(F.col("snapshots") >= 2)


def _find(spark: SparkSession, tables_dir: str, targets: list[str] | None, target: str | None) -> DataFrame:
    snaps = load_snapshots(spark, tables_dir, ["snapshot_id", "doc"])
    found = with_matching_member_names(snaps, "doc", "_keys", targets=targets, target=target)
    # The outer form keeps Spark from inferring a size filter on the walk result, which would be
    # evaluated before the Arrow step that completes it.
    exploded = found.select("snapshot_id", F.posexplode_outer("_keys").alias("ordinal", "key"))
    return exploded.where(F.col("key").isNotNull()).withColumn("ordinal", F.col("ordinal").cast("int"))


def find_keys(spark: SparkSession, tables_dir: str, targets: list[str] | None = None) -> DataFrame:
    """Per snapshot row: names of members (any depth, objects only) whose value is one of the
    target strings, in document order."""
    return _find(spark, tables_dir, list(FIND_KEYS_TARGETS if targets is None else targets), None)


def find_keys_substring(spark: SparkSession, tables_dir: str, target: str = FIND_KEYS_SUBSTRING_TARGET) -> DataFrame:
    """Per snapshot row: names of members whose string value occurs inside ``target``."""
    return _find(spark, tables_dir, None, target)


# SQL statement of the result (DuckDB): the first arrival of every snapshot.
SNAPSHOT_DEDUPE_SQL = """
SELECT snapshot_id, issue_key, fetched_at, ingested_at, doc FROM (
  SELECT *, row_number() OVER (PARTITION BY snapshot_id ORDER BY ingested_at) AS rn FROM issue_snapshots)
WHERE rn = 1
"""


def resolution_hours_by_project(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per project: how many issues have a recorded resolution and how long resolution took
    (mean, and median and 90th percentile from a mergeable quantile sketch), in hours."""
    per_issue = time_to_resolution(spark, tables_dir)
    q = F.percentile_approx("resolution_hours", [0.5, 0.9], 10_000)
    return per_issue.groupBy("project").agg(
        F.count("*").alias("resolved_issues"), F.avg("resolution_hours").alias("mean_hours"), q.alias("_q")
    ).select("project", "resolved_issues", "mean_hours", F.col("_q")[0].alias("p50_hours"),
             F.col("_q")[1].alias("p90_hours"))


def stale_open_issues(spark: SparkSession, tables_dir: str, days: int = 30) -> DataFrame:
    """Unfinished issues left untouched: per project and assignee, the current issues (newest
    export row, updated from newer snapshots) whose status is unfinished and whose last known
    state is more than ``days`` days older than the newest state in the whole table."""
    current = upsert_issue_snapshots(spark, tables_dir)
    end = current.select(F.max("as_of")).scalar()
    stale = current.where(F.col("status").isin(*OPEN_STATUSES) & (F.col("as_of") < end - F.expr(f"INTERVAL {int(days)} DAYS")))
    return stale.groupBy("project", "assignee").agg(
        F.count("*").alias("stale_issues"), F.min("as_of").alias("oldest_as_of")
    )
