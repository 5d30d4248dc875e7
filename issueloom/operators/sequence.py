"""Previous, next and last known values within each key's ordered sequence, without gathering a key
in one task.

A plain ``lag``/``lead`` window sends every row of a key to one task, so a key holding a large
share of the rows would be sorted by a single task. Here the rows are range-partitioned on
(key, order): a hot key's rows span several partitions. Neighbours are taken inside each
(partition, key) piece, and the two rows at the edges of a piece take their outer neighbour from
a small table with one row per piece (first and last row of each piece, ordered by partition).
The partitioned rows are materialized once (``materialize``) so that both uses agree on the
partition of every row.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ..sources.tables import materialize


def _in_pieces(df: DataFrame, key: str, order: list[str], partitions: int | None) -> DataFrame:
    n = partitions or int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return df.repartitionByRange(n, key, *order).withColumn("_piece", F.spark_partition_id())


def with_neighbours(df: DataFrame, key: str, order: list[str], values: list[str],
                    partitions: int | None = None, position: str | None = None, totals: tuple[str, ...] = ()) -> DataFrame:
    """Add ``prev_<v>`` and ``next_<v>`` for every column ``v`` in ``values``: the values of the
    previous and next row of the same ``key`` in ``order`` (NULL at the ends), and ``seq_first``
    / ``seq_last`` flags. ``order`` must make rows of a key distinct. ``position`` names a column for
    each row's place in its key's sequence, from 1. For every column ``v`` in ``totals``, ``total_<v>`` is
    the sum of ``v`` over the row and those of its key before it."""
    ranged = _in_pieces(df, key, order, partitions)
    w = Window.partitionBy("_piece", key).orderBy(*order)
    local = ranged.select(
        "*",
        *[F.lag(v).over(w).alias(f"_lp_{v}") for v in values],
        *[F.lead(v).over(w).alias(f"_ln_{v}") for v in values],
        *[F.sum(v).over(w).alias(f"_t_{v}") for v in totals],
        F.row_number().over(w).alias("_i"),
        F.count("*").over(Window.partitionBy("_piece", key)).alias("_n"),
    )
    # Both the pieces table and the rows below must see the same partitioning; range bounds come
    # from sampling, so the partitioned rows are computed once and reused.
    local = materialize(local)
    edge = F.struct(*[F.col(c).alias(f"o{i}") for i, c in enumerate(order)],
                    *[F.col(v).alias(f"v_{v}") for v in values])
    pieces = local.groupBy("_piece", key).agg(F.min(edge).alias("_first"), F.max(edge).alias("_last"), F.max("_n").alias("_rows"),
                                              *[F.sum(v).alias(f"_sum_{v}") for v in totals])
    pw = Window.partitionBy(key).orderBy("_piece")
    earlier = pw.rowsBetween(Window.unboundedPreceding, -1)
    pieces = pieces.select(
        "_piece", key, F.lag("_last").over(pw).alias("_before"), F.lead("_first").over(pw).alias("_after"),
        F.coalesce(F.sum("_rows").over(earlier), F.lit(0)).alias("_earlier"),
        *[F.coalesce(F.sum(f"_sum_{v}").over(earlier), F.lit(0)).alias(f"_earlier_{v}") for v in totals],
    )
    joined = local.join(pieces, ["_piece", key])
    first_in_piece = F.col("_i") == 1
    last_in_piece = F.col("_i") == F.col("_n")
    out: list[Column] = [F.col(c) for c in df.columns]
    for v in values:
        out.append(F.when(first_in_piece, F.col("_before").getField(f"v_{v}")).otherwise(F.col(f"_lp_{v}"))
                   .alias(f"prev_{v}"))
        out.append(F.when(last_in_piece, F.col("_after").getField(f"v_{v}")).otherwise(F.col(f"_ln_{v}"))
                   .alias(f"next_{v}"))
    out.append((first_in_piece & F.col("_before").isNull()).alias("seq_first"))
    out.append((last_in_piece & F.col("_after").isNull()).alias("seq_last"))
    out += [(F.col(f"_earlier_{v}") + F.col(f"_t_{v}")).alias(f"total_{v}") for v in totals]
    if position:
        out.append((F.col("_earlier") + F.col("_i")).alias(position))
    return joined.select(*out)


def with_last_known(df: DataFrame, key: str, order: list[str], value: str, partitions: int | None = None) -> DataFrame:
    """Add ``last_<value>``: the newest value that is not NULL in the row itself or the rows of the same
    ``key`` before it. ``order`` must make rows of a key distinct, and ``key`` must not be NULL.

    This is an as-of join when facts and questions are rows of one table: a question has no value and
    takes that of the newest fact before it."""
    so_far = Window.partitionBy("_piece", key).orderBy(*order).rowsBetween(Window.unboundedPreceding, 0)
    local = materialize(_in_pieces(df, key, order, partitions).withColumn("_known", F.last(value, ignorenulls=True).over(so_far)))
    pieces = local.groupBy("_piece", key).agg(F.max_by("_known", F.struct(*order)).alias("_known"))
    before = Window.partitionBy(key).orderBy("_piece").rowsBetween(Window.unboundedPreceding, -1)
    pieces = pieces.select("_piece", key, F.last("_known", ignorenulls=True).over(before).alias("_before"))
    return local.join(pieces, ["_piece", key]).select(
        *[F.col(c) for c in df.columns], F.coalesce("_known", "_before").alias(f"last_{value}"))
