"""How much people have in hand at once."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..operators.sequence import with_neighbours
from .estimates import normalized_name
from .snapshots import first_arrivals, load_snapshots, state_columns

IN_PROGRESS = "In Progress"
MICROS_PER_HOUR = 3_600_000_000


def spans_in_hand(spark: SparkSession, tables_dir: str) -> DataFrame:
    """``(person, begins, ends)``: the stretches of time for which an issue was in progress and assigned to
    someone. A snapshot holds until the issue's next one, and its last snapshot for no time."""
    snapshots = first_arrivals(load_snapshots(spark, tables_dir).select(
        "snapshot_id", "issue_key", "fetched_at", "ingested_at", F.struct(*state_columns(F.col("doc"))[:2]).alias("state")))
    held = with_neighbours(snapshots.drop("ingested_at"), "issue_key", ["fetched_at", "snapshot_id"], ["fetched_at"]).where(
        (F.col("state.status") == IN_PROGRESS) & F.col("state.assignee").isNotNull() & (F.col("next_fetched_at") > F.col("fetched_at")))
    return held.select(normalized_name("state.assignee").alias("person"), F.col("fetched_at").alias("begins"),
                       F.col("next_fetched_at").alias("ends")).where("person != ''")


def peak_parallel_work(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per person: the most issues in progress at one time, when that was first reached and left, and the
    hours spent at that height in all.

    Every span adds one at its begin and takes one away at its end; the running total is the number in
    hand. A busy person's timeline is spread over tasks."""
    steps = spans_in_hand(spark, tables_dir).select("person", F.inline(F.array(
        F.struct(F.col("begins").alias("at"), F.lit(1).alias("change")), F.struct(F.col("ends").alias("at"), F.lit(-1).alias("change")))))
    # an issue seen twice in a row ends and begins again at one instant, which changes nothing
    steps = steps.groupBy("person", "at").agg(F.sum("change").alias("change")).where("change != 0")
    timeline = with_neighbours(steps, "person", ["at"], ["at"], totals=("change",))
    heights = timeline.groupBy("person", F.col("total_change").alias("height")).agg(
        F.min(F.struct("at", "next_at")).alias("first"), F.sum(F.unix_micros("next_at") - F.unix_micros("at")).alias("micros"))
    return heights.groupBy("person").agg(F.max_by(F.struct("*"), "height").alias("top")).select(
        "person", F.col("top.height").alias("peak"), F.col("top.first.at").alias("peak_from"),
        F.col("top.first.next_at").alias("peak_until"), (F.col("top.micros") / MICROS_PER_HOUR).alias("peak_hours"))
