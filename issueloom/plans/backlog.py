"""How a project's backlog develops: issues created, resolved and left open, by week and by age.

Both reports start from one small row per issue, taken from its newest snapshot, so a reopened issue is
open again.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ..functions.jsonvalue import as_string
from ..functions.timefmt import iso_week_monday, time_text_instant, utc_date
from .exportlog import key_prefix
from .snapshots import load_snapshots, newest_snapshots

MICROS_PER_DAY = 86_400_000_000


def issue_spans(spark: SparkSession, tables_dir: str) -> DataFrame:
    """``(project, created_at, resolved_at, fetched_at)`` of every issue with a readable creation time, by
    its newest snapshot. ``resolved_at`` is NULL while it is open."""
    doc = F.try_parse_json("doc")
    newest = newest_snapshots(load_snapshots(spark, tables_dir), [
        time_text_instant(as_string(F.try_variant_get(doc, "$.fields.created", "variant"))).alias("created_at"),
        time_text_instant(as_string(F.try_variant_get(doc, "$.fields.resolutiondate", "variant"))).alias("resolved_at")])
    return newest.where(F.col("created_at").isNotNull()).select(
        key_prefix(F.col("issue_key")).alias("project"), "created_at", "resolved_at", "fetched_at")


def weekly_backlog_flow(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per project and ISO week, quiet ones included: issues created, issues resolved, and those open at
    the week's end. Calendars run from a project's first event to the last week of the whole table."""
    def week(instant: str):
        return iso_week_monday(utc_date(instant))

    # one pass: an issue adds to the week in which it was created, to that of its resolution, and
    # its last fetch only makes the calendar longer
    events = issue_spans(spark, tables_dir).select("project", F.inline(F.array(
        F.struct(week("created_at").alias("week_start"), F.lit(1).alias("created"), F.lit(0).alias("resolved")),
        F.struct(week("resolved_at").alias("week_start"), F.lit(0).alias("created"), F.lit(1).alias("resolved")),
        F.struct(week("fetched_at").alias("week_start"), F.lit(0).alias("created"), F.lit(0).alias("resolved")))))
    counts = events.where(F.col("week_start").isNotNull()).groupBy("project", "week_start").agg(
        F.sum("created").alias("created_issues"), F.sum("resolved").alias("resolved_issues"))
    end = counts.agg(F.max("week_start").alias("end"))
    first = F.min(F.when(F.col("created_issues") + F.col("resolved_issues") > 0, F.col("week_start")))
    calendar = (counts.groupBy("project").agg(first.alias("first")).join(F.broadcast(end))
                .select("project", F.explode(F.expr("sequence(first, end, INTERVAL 7 DAYS)")).alias("week_start")))
    so_far = Window.partitionBy("project").orderBy("week_start")
    filled = calendar.join(counts, ["project", "week_start"], "left").select(
        "project", "week_start", *[F.coalesce(c, F.lit(0)).alias(c) for c in ("created_issues", "resolved_issues")])
    return filled.withColumn("open_issues", F.sum(F.col("created_issues") - F.col("resolved_issues")).over(so_far))


def open_share_by_age(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per project and age in days at which an issue was resolved: how many issues got that old, how many
    were resolved at that age, and the share of all issues that stays open beyond it.

    Issues that are still open count for as long as they were seen (the Kaplan-Meier estimate)."""
    end = F.coalesce("resolved_at", "fetched_at")
    age = F.unix_micros(end) - F.unix_micros("created_at")
    ages = issue_spans(spark, tables_dir).where(age >= 0).groupBy("project", F.floor(age / MICROS_PER_DAY).cast("int").alias("age_days")).agg(
        F.count("*").alias("issues"), F.count("resolved_at").alias("resolved"))
    # one row per project and day from here on, however many issues there are
    older = Window.partitionBy("project").orderBy(F.desc("age_days"))
    at_risk = ages.withColumn("at_risk", F.sum("issues").over(older)).where(F.col("resolved") > 0)
    younger = Window.partitionBy("project").orderBy("age_days")
    stays = F.col("resolved") < F.col("at_risk")
    survived = F.exp(F.sum(F.when(stays, F.log1p(-F.col("resolved") / F.col("at_risk"))).otherwise(0.0)).over(younger))
    none_left = F.max((~stays).cast("int")).over(younger) == 1
    return at_risk.select("project", "age_days", "at_risk", "resolved", F.when(none_left, 0.0).otherwise(survived).alias("open_share"))
