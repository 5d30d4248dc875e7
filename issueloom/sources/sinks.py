"""Table sinks: the export's CSV dialect, write-once destinations and restart-safe batch writes, also
of changes to keyed tables.

All writers go through Spark's committed file output, so a failed task or a lost executor never
leaves a partial result behind; the re-run of a job that stopped part-way rewrites the same
place instead of adding to it.
"""

from __future__ import annotations

import re
import uuid
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

# CSV dialect of the issue export: header row, comma, '"' quoting with doubled quotes, values
# kept exactly (no trimming), NULL and '' both written as an empty field.
CSV_WRITE_OPTIONS = {
    "header": "true", "sep": ",", "quote": '"', "escape": '"', "emptyValue": "", "nullValue": "",
    "ignoreLeadingWhiteSpace": "false", "ignoreTrailingWhiteSpace": "false", "encoding": "UTF-8",
    "lineSep": "\n",
}
# Reading the same dialect back: quoted cells may span lines, so each file is read whole.
CSV_READ_OPTIONS = {
    "header": "true", "sep": ",", "quote": '"', "escape": '"', "multiLine": "true",
    "ignoreLeadingWhiteSpace": "false", "ignoreTrailingWhiteSpace": "false", "encoding": "UTF-8",
    "mode": "FAILFAST",
}


def write_csv(df: DataFrame, path: str, headers: list[str] | None = None, mode: str = "append") -> None:
    """Write ``df`` as CSV in the export dialect, optionally renaming columns to ``headers``.
    Every part file starts with the header, including the one written for zero rows."""
    out = df if headers is None else df.toDF(*headers)
    out.write.mode(mode).options(**CSV_WRITE_OPTIONS).csv(path)


def write_crlf_csv(df: DataFrame, path: str, headers: list[str], mode: str = "append") -> None:
    """``write_csv`` for spreadsheets: every record, and each file's header, ends in CRLF, while line breaks
    inside a field stay as they are. Spark's CSV writer would turn those into record ends, so the records
    are put together here and written as text."""
    def field(name: str):
        text = F.coalesce(F.col(name), F.lit(""))
        return F.when(text.rlike('[,"\r\n]'), F.concat(F.lit('"'), F.replace(text, F.lit('"'), F.lit('""')), F.lit('"'))).otherwise(text)

    header = ",".join(headers)

    def with_header(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        yield pa.RecordBatch.from_arrays([pa.array([header])], ["value"])
        yield from (pa.RecordBatch.from_arrays([batch["value"]], ["value"]) for batch in batches)

    records = df.select(F.concat_ws(",", *map(field, df.columns)).alias("value"))
    if records.rdd.getNumPartitions() == 0:
        records = records.repartition(1)
    records.mapInArrow(with_header, "value string").write.mode(mode).option("lineSep", "\r\n").text(path)


def read_csv(spark: SparkSession, path: str, columns: list[str], headers: list[str] | None = None) -> DataFrame:
    """Read a CSV table written by ``write_csv``; all values as text, an empty field as ''."""
    names = headers or columns
    schema = ", ".join(f"`{h}` STRING" for h in names)
    df = spark.read.options(**CSV_READ_OPTIONS).schema(schema).csv(path)
    return df.select(*[F.coalesce(F.col(f"`{h}`"), F.lit("")).alias(c) for h, c in zip(names, columns)])


def scratch_root(spark: SparkSession) -> str:
    """A shared folder for intermediate tables: the session's checkpoint directory, else the
    warehouse directory (both name storage every executor can reach)."""
    root = spark.sparkContext.getCheckpointDir()
    if not root:
        root = spark.conf.get("spark.sql.warehouse.dir")
    return root.rstrip("/")


def new_scratch_path(spark: SparkSession, label: str) -> str:
    return f"{scratch_root(spark)}/issueloom-{label}-{uuid.uuid4().hex}"


def _hadoop_fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    return hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), hpath


def path_exists(spark: SparkSession, path: str) -> bool:
    fs, hpath = _hadoop_fs(spark, path)
    return bool(fs.exists(hpath))


def subfolders(spark: SparkSession, path: str) -> list[str]:
    """Addresses (with ``scheme://``) of the folders directly in ``path``."""
    fs, hpath = _hadoop_fs(spark, path)
    return [re.sub(r"^(\w+):/(?!/)", r"\1:///", x.getPath().toString()) for x in fs.listStatus(hpath) if x.isDirectory()]


def is_file(spark: SparkSession, path: str) -> bool:
    fs, hpath = _hadoop_fs(spark, path)
    return bool(fs.getFileStatus(hpath).isFile())


def holds_data(spark: SparkSession, path: str) -> bool:
    """Whether ``path`` exists and holds at least one data file (names starting with '_' or '.',
    such as commit markers, do not count)."""
    fs, hpath = _hadoop_fs(spark, path)
    if not fs.exists(hpath):
        return False
    files = fs.listFiles(hpath, True)
    while files.hasNext():
        name = files.next().getPath().getName()
        if not name.startswith(("_", ".")):
            return True
    return False


def write_once(df: DataFrame, path: str, skip_if: str = "non_empty", fmt: str = "parquet") -> bool:
    """Load ``df`` into ``path`` unless the destination is already taken.

    ``skip_if="exists"`` skips any existing destination, even an empty one; ``"non_empty"``
    skips only a destination that holds data, so a load that wrote nothing is retried.
    Returns whether the load ran."""
    spark = df.sparkSession
    if skip_if == "exists":
        taken = path_exists(spark, path)
    elif skip_if == "non_empty":
        taken = holds_data(spark, path)
    else:
        raise ValueError("skip_if must be 'exists' or 'non_empty'")
    if taken:
        return False
    df.write.mode("overwrite").format(fmt).save(path)
    return True


def write_epoch(df: DataFrame, root: str, epoch: int | str, fmt: str = "parquet") -> None:
    """Write one batch under ``root/epoch=<epoch>``, replacing what an interrupted attempt of the
    same batch may have left. A restart therefore neither loses nor repeats a batch, while a new
    batch (a new epoch) is added next to the others."""
    df.write.mode("overwrite").format(fmt).save(f"{root.rstrip('/')}/epoch={epoch}")


def read_epochs(spark: SparkSession, root: str, schema: T.StructType, before: int | None = None) -> DataFrame:
    """All batches written by ``write_epoch`` as Parquet, optionally only those before epoch
    ``before`` (the epoch number is read from the folder names)."""
    if not path_exists(spark, root):
        return spark.createDataFrame([], schema)
    fields = [f for f in schema.fields if f.name != "epoch"]
    df = spark.read.schema(T.StructType([*fields, T.StructField("epoch", T.LongType())])).parquet(root)
    if before is not None:
        df = df.where(F.col("epoch") < F.lit(before))
    return df.select(*schema.fieldNames())


def read_newest(spark: SparkSession, root: str, schema: T.StructType, keys: list[str], before: int | None = None) -> DataFrame:
    """A keyed table whose changes were written by ``write_epoch``: the row of each key's last epoch.

    A writer adds only the rows that changed, so its work doesn't grow with the table."""
    with_epoch = T.StructType([*schema.fields, T.StructField("epoch", T.LongType())])
    rows = read_epochs(spark, root, with_epoch, before)
    others = [c for c in schema.fieldNames() if c not in keys]
    newest = rows.groupBy(*keys).agg(F.max_by(F.struct(*others), "epoch").alias("_row"))
    return newest.select(*[F.col(c) if c in keys else F.col("_row")[c].alias(c) for c in schema.fieldNames()])
