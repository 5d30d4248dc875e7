"""The current issue table from an accumulated export CSV that holds no export times.

Only its place in the archive says which record of an issue is the newest. The archive may be too large
for one reader, so Spark reads it in splits. A split knows only its own lines: records are counted per
split, the counts are added up in the order of files and splits, and a record's number is its place in
its split plus all records before that.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ..operators.issues import ISSUE_COLUMNS
from ..sources.sinks import CSV_READ_OPTIONS
from ..sources.tables import materialize


def archive_records(spark: SparkSession, path: str) -> DataFrame:
    """The records of the CSV files under ``path`` as text, with the ``file`` and ``split`` that each was
    read from and a ``line`` number that rises by one from record to record within a split. Each file has
    a header, and each record is one line."""
    schema = ", ".join(f"`{c}` STRING" for c in ISSUE_COLUMNS)
    lines = (spark.read.options(**CSV_READ_OPTIONS | {"multiLine": "false", "lineSep": "\n", "enforceSchema": "true"}).schema(schema).csv(path))
    return lines.select(*[F.coalesce(c, F.lit("")).alias(c) for c in ISSUE_COLUMNS], F.col("_metadata.file_path").alias("file"),
                        F.col("_metadata.file_block_start").alias("split"), F.monotonically_increasing_id().alias("line"))


def current_from_archive(spark: SparkSession, path: str) -> DataFrame:
    """One row per issue key in the archive at ``path``: the values of its last record, that record's
    number (from 1, over all files by name, headers not counted) and how many records the key has."""
    others = [c for c in ISSUE_COLUMNS if c != "key"]
    # one row for each key and split, from a single read, so that all numbers come from the same splits
    per_split = materialize(archive_records(spark, path).groupBy("file", "split", "key").agg(
        F.max(F.struct("line", *others)).alias("last"), F.min("line").alias("first_line"), F.count("*").alias("records")))
    splits = per_split.groupBy("file", "split").agg(F.min("first_line").alias("first_line"), F.sum("records").alias("records"))
    # one row per split: a file of 1 TB has about 8,000
    before = Window.orderBy("file", "split").rowsBetween(Window.unboundedPreceding, -1)
    splits = splits.select("file", "split", "first_line", F.coalesce(F.sum("records").over(before), F.lit(0)).alias("before"))
    last = F.struct((F.col("before") + F.col("last.line") - F.col("s.first_line") + 1).alias("number"), "last")
    newest = (per_split.join(splits.alias("s"), ["file", "split"]).groupBy("key")
              .agg(F.max(last).alias("newest"), F.sum("records").alias("records")))
    return newest.select(*[F.col("key") if c == "key" else F.col(f"newest.last.{c}").alias(c) for c in ISSUE_COLUMNS],
                         F.col("newest.number").alias("last_record"), "records")
