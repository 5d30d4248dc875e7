"""Reading the landed tables.

Each landed table is one Parquet dataset named after the table inside a tables directory. Readers
select only the columns a job needs so that the scan prunes the rest.
"""

from __future__ import annotations

import os

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession


def table_path(tables_dir: str, name: str) -> str:
    return os.path.join(tables_dir, f"{name}.parquet")


def read_table(spark: SparkSession, tables_dir: str, name: str, columns: list[str] | None = None) -> DataFrame:
    """Read landed table ``name`` from ``tables_dir``, optionally pruned to ``columns``."""
    df = spark.read.parquet(table_path(tables_dir, name))
    return df.select(*columns) if columns else df


def use_json_rules(spark: SparkSession) -> None:
    """Session settings the JSON jobs rely on: a repeated object member is allowed and the last
    one wins, as in the tracker's own client."""
    spark.conf.set("spark.sql.variant.allowDuplicateKeys", "true")


def spread_if_narrow(df: DataFrame) -> DataFrame:
    """Spread rows over all task slots when the scan yields fewer splits than there are slots.

    Parsing JSON bodies is CPU-bound. A landed table written as one large row group scans as a
    single task; a round-robin repartition of the raw rows then lets every core parse. When the
    scan is already wide (the usual case for large tables) nothing is added, so no shuffle is paid.
    The check reads only the planned split count; it runs no job.
    """
    slots = df.sparkSession.sparkContext.defaultParallelism
    if df.rdd.getNumPartitions() < slots:
        return df.repartition(slots)
    return df


def materialize(df: DataFrame) -> DataFrame:
    """Compute ``df`` once for repeated use (iterative model fitting).

    With a checkpoint directory configured on the session (shared storage on a cluster) the rows
    are written there and the lineage is cut, so a lost executor costs a re-read rather than a
    recomputation. Without one the rows are persisted in memory and on local disk.
    """
    if df.sparkSession.sparkContext.getCheckpointDir():
        return df.checkpoint(eager=True)
    kept = df.persist(StorageLevel.MEMORY_AND_DISK)
    kept.count()
    return kept
