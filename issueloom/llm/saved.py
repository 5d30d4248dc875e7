"""Intermediate results that several steps of a job read."""

from __future__ import annotations

import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F


def shared_folder(spark: SparkSession) -> str:
    """The folder of ``spark.checkpoint.dir``, which all executors can read. Without that setting a session
    on a single machine gets a temporary folder, and one on a cluster an error."""
    context = spark.sparkContext
    if not context.getCheckpointDir():
        if not context.master.startswith("local"):
            raise ValueError("set spark.checkpoint.dir to a folder that all executors share")
        context.setCheckpointDir(tempfile.mkdtemp(prefix="checkpoints-"))
    return context.getCheckpointDir()


#: Settings for the steps of a job. Spark removes the shuffle files of a query when it ends; otherwise they stay
#: until the driver's garbage collector finds them unused, and those of all steps add up. Python workers get
#: a few megabytes of rows at a time; a batch of 10,000 long texts would be held several times, by every task.
STEP_SETTINGS = {
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true",
    "spark.sql.execution.arrow.maxBytesPerBatch": "4m",
}


@contextmanager
def step_settings(spark: SparkSession) -> Iterator[None]:
    """Queries that run within this context leave no shuffle files and hold small batches."""
    before = {name: spark.conf.get(name) for name in STEP_SETTINGS}
    for name, value in STEP_SETTINGS.items():
        spark.conf.set(name, value)
    try:
        yield
    finally:
        for name, value in before.items():
            spark.conf.set(name, value)


def saved(df: DataFrame) -> DataFrame:
    """``df`` computed once and written to the shared folder, so that later steps neither repeat the
    work nor depend on the executor that did it."""
    shared_folder(df.sparkSession)
    return df.checkpoint(eager=True)


def written(df: DataFrame) -> DataFrame:
    """Like ``saved``, for loops: ``df`` as a Parquet table in the shared folder.

    A checkpoint keeps the size that Spark estimated for it, and estimates multiply with every join of
    a loop until planning runs out of memory. A table has its real size. It stays in the folder."""
    path = f"{shared_folder(df.sparkSession)}/{uuid.uuid4().hex}"
    with step_settings(df.sparkSession):
        df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def without(documents: DataFrame, dropped: DataFrame, digest: Column) -> DataFrame:
    """``documents`` without the rows that ``dropped`` names by ``doc_id`` and ``digest``. Each row is packed
    into one column for the join, so no column of the documents can clash."""
    rows = documents.select(F.struct("*").alias("row"), F.col("doc_id").alias("id"), digest.alias("digest"))
    named = dropped.select(F.col("doc_id").alias("_id"), F.col("digest").alias("_digest"))
    return rows.join(named, F.col("id").eqNullSafe(F.col("_id")) & (F.col("digest") == F.col("_digest")), "left_anti").select("row.*")
