"""Choose how much of each source goes into training, and when.

Every source has a weight that changes in the course of training. Its integral gives the source's
share of all words. A source is repeated at most three times; what it can't give is shared by the
others. Cumulative demand, inverted, gives every copy of a document its position in training.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ..operators.sizing import broadcast_if_small
from ..sources.tables import read_table
from .saved import saved

#: Weight at the start and at the end of training, dealt out over the sources in order. The means
#: are 5, 2 and 1: the first kind grows towards the end, the last kind fades.
SCHEDULES = [(4.0, 6.0), (2.0, 2.0), (1.5, 0.5)]
MAX_REPEATS = 3
#: A source is summed in 2**PART_BITS parts, so that a large one needs no single task.
PART_BITS = 10
#: Documents longer than this part of their source come first, the longest ahead, so that the
#: target is reached among short ones. There are at most as many of them in a source.
LONG_PARTS = 100


def source_targets(sources: DataFrame, schedules: list[tuple[float, float]] = SCHEDULES) -> DataFrame:
    """Add the words to take of each source, ``target``, to ``sources`` (source, source_size).

    The targets add up to all sizes. With the sources in order of how soon they reach their limit,
    the level that the others share by weight is the largest one that any prefix of full sources
    leaves; each source gets its weight times that level, or its limit. The input has one row per
    source, so ordering it in one task is cheap."""
    rank = (F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last())) - 1) % len(schedules)
    starts, ends = (F.array(*[F.lit(float(x[i])) for x in schedules]) for i in (0, 1))
    weighed = (sources.withColumn("_rank", rank)
               .withColumns({"_start": starts[F.col("_rank")], "_end": ends[F.col("_rank")]})
               .withColumns({"_weight": (F.col("_start") + F.col("_end")) / 2,
                             "_limit": MAX_REPEATS * F.col("source_size")}))
    soonest = Window.orderBy(F.col("_limit") / F.col("_weight"), F.col("source").asc_nulls_last())
    before, onwards = soonest.rowsBetween(Window.unboundedPreceding, -1), soonest.rowsBetween(0, Window.unboundedFollowing)
    everything = Window.partitionBy()
    level = ((F.sum("source_size").over(everything) - F.coalesce(F.sum("_limit").over(before), F.lit(0)))
             / F.sum("_weight").over(onwards))
    return (weighed.withColumn("_level", level)
            .withColumn("target", F.least(F.col("_limit").cast("double"), F.col("_weight") * F.max("_level").over(everything)))
            .select("source", "source_size", "target", "_start", "_end"))


def plan_mix(documents: DataFrame, schedules: list[tuple[float, float]] = SCHEDULES) -> DataFrame:
    """How often each row of ``documents`` (doc_id, source, text) is taken, and when.

    Returns doc_id, size (words), source_size, target, taken (words, repeats counted) and positions,
    the place of every copy between 0 and 1. The documents of a source are taken in the order of a
    hash of their id, again from the start when it is used up, until the target is reached; so each
    source comes within half a document of its target, and reruns agree. A null text has no words; null
    sources count as one source. Documents without words are never taken."""
    return _planned(documents, schedules).drop("_row")


def _row_hash() -> Column:
    """Tells rows with the same doc_id apart by text and source."""
    return F.xxhash64(F.coalesce("text", F.lit("")), "source")


def _planned(documents: DataFrame, schedules: list[tuple[float, float]] = SCHEDULES) -> DataFrame:
    """The plan of ``plan_mix`` with the hash of each row, ``_row``."""
    size = F.coalesce(F.regexp_count("text", F.lit(r"[^\x20\x09-\x0D]+")), F.lit(0)).cast("long")
    sized = saved(documents.select("doc_id", _row_hash().alias("_row"), F.struct("source").alias("_key"), size.alias("size")))
    totals = sized.groupBy("_key").agg(F.sum("size").alias("source_size"))
    targets = saved(source_targets(totals.select("_key.source", "source_size"), schedules)
                    .select(F.struct("source").alias("_key"), "source_size", "target", "_start", "_end"))
    is_long = F.col("size") * LONG_PARTS > F.col("source_size")
    order = F.shiftrightunsigned(F.xxhash64("doc_id"), 1)
    placed = (sized.join(broadcast_if_small(targets), "_key")
              .withColumns({"_order": F.when(is_long, -F.col("size")).otherwise(order),
                            "_part": F.when(is_long, -1).otherwise(F.shiftright(order, 63 - PART_BITS))}))
    earlier = Window.partitionBy("_key").orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    parts = (placed.groupBy("_key", "_part").agg(F.sum("size").alias("_size"))
             .select("_key", "_part", F.coalesce(F.sum("_size").over(earlier), F.lit(0)).alias("_before")))
    within = (Window.partitionBy("_key", "_part").orderBy("_order", "doc_id", "size", "_row")
              .rowsBetween(Window.unboundedPreceding, -1))
    placed = (placed.withColumn("_within", F.coalesce(F.sum("size").over(within), F.lit(0)))
              .join(parts, ["_key", "_part"]).withColumn("_at", F.col("_before") + F.col("_within")))
    # a copy is taken if the target lies beyond its middle
    missing = F.col("target") - F.col("_at") - F.col("size") / 2
    copies = F.when(F.col("size") > 0, F.greatest(F.ceil(missing / F.col("source_size")), F.lit(0)))
    placed = placed.withColumn("_copies", F.coalesce(copies, F.lit(0)).cast("int"))

    def position(copy):
        """When the source's demand, the integral of its weight, has reached this copy's words."""
        share = (F.col("_at") + copy * F.col("source_size")) / F.col("target")
        start, end = F.col("_start"), F.col("_end")
        return (start + end) * share / (start + F.sqrt(start * start + (end * end - start * start) * share))

    positions = F.when(F.col("_copies") > 0, F.transform(F.sequence(F.lit(0), F.col("_copies") - 1), position))
    return placed.select("doc_id", "_row", "size", "source_size", "target", (F.col("size") * F.col("_copies")).alias("taken"),
                         F.coalesce(positions, F.array().cast("array<double>")).alias("positions"))


def source_mix(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The mix of all landed documents, in the order in which training first meets them."""
    planned = plan_mix(read_table(spark, tables_dir, "documents", ["doc_id", "source", "text"]))
    return planned.orderBy(F.try_element_at("positions", F.lit(1)), "doc_id")


def mixed_documents(documents: DataFrame, position: str | None = None) -> DataFrame:
    """The rows of ``documents`` that the mix takes, repeats included, in training order. Columns
    stay as they are; ``position`` names one to add or replace, the place of each copy between 0 and 1."""
    names = [c for c in documents.columns if c != position]
    planned = saved(_planned(documents).select(F.col("doc_id").alias("_id"), F.col("_row"), F.col("positions").alias("_positions")))
    # a row travels in one column, so that none of its own can clash
    packed, columns = documents.select(F.struct("*").alias("_all"), F.col("doc_id").alias("_doc_id"), _row_hash().alias("_hash")), ["_all"]
    same = F.col("_doc_id").eqNullSafe(F.col("_id")) & (F.col("_hash") == F.col("_row"))
    repeated = saved(planned.groupBy("_id", "_row").count().where("count > 1").drop("count"))
    taken = planned.where("size(_positions) > 0")
    if repeated.isEmpty():
        rows = packed.join(taken, same)
    else:
        # rows that are equal in all that the plan looks at are numbered on both sides, so that each meets one
        again = F.col("_id").eqNullSafe(F.col("_again_id")) & (F.col("_row") == F.col("_again_row"))
        keys = repeated.select(F.col("_id").alias("_again_id"), F.col("_row").alias("_again_row"))
        number = F.row_number().over(Window.partitionBy("_id", "_row").orderBy(F.lit(0)))
        plans = planned.join(keys, again, "left_semi").withColumn("_number", number)
        several = packed.join(repeated, same).withColumn("_number", number)
        plans = plans.select(F.col("_id").alias("_again_id"), F.col("_row").alias("_again_row"), F.col("_number").alias("_again_number"), "_positions")
        several = several.join(plans, again & (F.col("_number") == F.col("_again_number")))
        rows = (packed.join(taken.join(keys, again, "left_anti"), same).select(*columns, "_id", "_positions")
                .unionByName(several.select(*columns, "_id", "_positions")))
    return (rows.select(*columns, "_id", F.explode("_positions").alias("_position")).sort("_position", "_id")
            .select(*[F.col("_all")[c].alias(c) for c in names], *([F.col("_position").alias(position)] if position else [])))
