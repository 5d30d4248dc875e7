"""Per-group top-n by creation time, as the tracker's ``ORDER BY created DESC`` with a result cap.

Ranking uses ``row_number`` over a window and a ``<= n`` filter directly after it, so Spark plans
a partial ``WindowGroupLimit`` before the shuffle and a final one after it: each task forwards at
most ``n`` rows per group, and a project holding a large share of the rows cannot overload the
task that ranks it.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ..functions.timefmt import time_text_instant
from ..sources.tables import materialize
from .sizing import broadcast_if_small


def top_n(df: DataFrame, partition: list[str], order: list[Column], n: int, rank_col: str = "rank") -> DataFrame:
    """Rows ranked 1..n (INT) within each partition group by ``order``."""
    if n < 1:
        raise ValueError("n must be at least 1")
    w = Window.partitionBy(*partition).orderBy(*order)
    return df.withColumn(rank_col, F.row_number().over(w)).where(F.col(rank_col) <= F.lit(n)).withColumn(
        rank_col, F.col(rank_col).cast("int")
    )


def newest_first(created_text: str = "created", key: str = "key") -> list[Column]:
    """Creation instant descending (texts that are not tracker times last), then key descending."""
    return [time_text_instant(created_text).desc_nulls_last(), F.col(key).desc_nulls_last()]


def latest_per_project(issues: DataFrame, n: int = 50) -> DataFrame:
    """The ``n`` newest issues of each project, numbered ``rank`` 1..n."""
    return top_n(issues, ["project"], newest_first(), n).select("project", "rank", "key", "created", "status")


def order_newest(issues: DataFrame, projects: DataFrame) -> DataFrame:
    """All rows with a 1-based ``position`` in export order: projects in list order (unlisted ones
    after, by name), newest first, then key descending and the remaining columns ascending.

    The project list (one row per configured project) is broadcast after a size check. The global
    order itself is a range-partitioned sort; ``position`` is then a running count over the
    sorted data (no single-partition window).
    """
    listed = projects.where(F.col("list_pos").isNotNull()).select(
        F.col("project_key").alias("project"), "list_pos"
    ).groupBy("project").agg(F.min("list_pos").alias("list_pos"))
    rows = issues.join(broadcast_if_small(listed), "project", "left")
    order = [
        F.col("list_pos").asc_nulls_last(), F.col("project").asc_nulls_last(),
        *newest_first(),
        *[F.col(c).asc_nulls_first() for c in
          ("export_run", "exported_at", "status", "assignee", "summary", "improvement_type")],
        # Identical copies may take their consecutive places in any order; a random last key lets
        # the range partitioner split a large group of copies over several tasks.
        F.rand(7),
    ]
    return with_global_position(rows, order).select(
        "position", "export_run", "exported_at", "project", "key", "status", "assignee",
        "created", "summary", "improvement_type",
    )


def with_global_position(df: DataFrame, order: list[Column], col: str = "position") -> DataFrame:
    """Add a 1-based BIGINT position over the whole DataFrame in ``order`` without moving all rows
    into one partition.

    The sort range-partitions the rows. ``monotonically_increasing_id`` holds the partition index
    in its upper bits and the row's place inside the partition in its lower 33 bits, so the
    position is that place plus the row count of all earlier partitions. The per-partition counts
    are one small aggregate (one row per partition) joined back by broadcast; the numbered rows
    are materialized once so the counts and the rows agree.
    """
    sorted_df = df.orderBy(*order).withColumn("_mid", F.monotonically_increasing_id())
    sorted_df = sorted_df.withColumn("_part", F.shiftright("_mid", 33)).withColumn(
        "_in_part", F.col("_mid") - F.shiftleft(F.col("_part"), 33)
    )
    # The counts and the rows must come from one execution of the sort (its range bounds are
    # sampled), so the numbered rows are computed once and both branches read them.
    sorted_df = materialize(sorted_df)
    counts = sorted_df.groupBy("_part").agg(F.count("*").alias("_n"))
    offsets = counts.withColumn(
        "_offset",
        F.coalesce(F.sum("_n").over(Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)),
    ).select("_part", "_offset")
    # One row per partition of the sort: bounded by the partition count, not by the data.
    return sorted_df.join(F.broadcast(offsets), "_part").withColumn(
        col, (F.col("_offset") + F.col("_in_part") + F.lit(1)).cast("bigint")
    ).drop("_mid", "_part", "_in_part", "_offset")
