"""Files on storage as tables: whole files as bytes, CSV files parsed in the sheets' dialect, and
landed search responses stored one JSON document per file.

Spark's ``binaryFile`` source skips empty files and names starting with '_' or '.' (Hadoop's
hidden-file rule). Landed responses, where an empty file means something, are listed and read by tasks.
"""

from __future__ import annotations

from collections.abc import Iterator
from urllib.parse import quote, unquote

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from .sheets import sheet_records
from .sinks import subfolders


def ingest_directory(spark: SparkSession, path: str, recursive: bool = False) -> DataFrame:
    """``(file_name, length, content)`` for the files of one directory (not its subdirectories
    unless ``recursive``), names and bytes unchanged."""
    reader = spark.read.format("binaryFile")
    if recursive:
        reader = reader.option("recursiveFileLookup", "true")
    df = reader.load(path)
    return df.select(
        F.regexp_extract("path", r"([^/]*)$", 1).alias("file_name"), F.col("length").cast("bigint"), "content"
    ).select(F.expr("url_decode(file_name)").alias("file_name"), "length", "content")


def scan_csv(spark: SparkSession, path: str) -> DataFrame:
    """CSV files under ``path`` parsed as text in the sheets' dialect (quoted cells may hold
    commas and line breaks; a byte-order mark is dropped): one row per data record with the
    file's header, ``(file_name, record_no, header, cells)``. Every value is a string and every
    record is kept, short ones included."""
    files = spark.read.format("binaryFile").load(path).select(F.col("path").alias("file_name"), "content")
    return sheet_records(files).where(F.col("record_no") >= 1).select("file_name", "record_no", "header", "cells")


def read_exact_csv(spark: SparkSession, path: str, columns: list[str]) -> DataFrame:
    """The records of the CSV files anywhere under ``path``, whose headers have the order of ``columns``, with
    every value exactly as written. Spark's own reader changes a CRLF inside a cell when records end in CRLF."""
    files = spark.read.format("binaryFile").option("recursiveFileLookup", "true").load(path).select("content")
    records = sheet_records(files, unify_breaks=False).where(F.col("record_no") >= 1)
    return records.select(*[F.coalesce(F.get("cells", F.lit(i)), F.lit("")).alias(c) for i, c in enumerate(columns)])


LANDED_FILE = "fetch_run={fetch_run}/project={project}/{response_id}.json"
LANDED_COLUMNS = "response_id long, fetch_run long, project string, fetched_at timestamp, body string"
# Bytes of landed files that are handed to Spark at a time.
LANDED_BATCH_BYTES = 16 << 20


def landed_file(response_id: int, fetch_run: int, project: str) -> str:
    """The place of a response's file in a landing folder. The project's name is percent-encoded."""
    return LANDED_FILE.format(response_id=response_id, fetch_run=fetch_run, project=quote(project, safe=""))


def read_landed_responses(spark: SparkSession, folder: str) -> DataFrame:
    """The search responses in the files of ``folder``, one per file and laid out by ``landed_file``, as a
    table of responses. ``fetched_at`` is the time at which the file was written.

    Only the folders of fetch runs are listed here; tasks list and read the files in them. Unlike Spark's
    file sources this keeps empty files, which stand for responses without a body."""
    runs = [(path,) for path in subfolders(spark, folder) if "fetch_run=" in path]

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for run in (path for batch in batches for path in batch["path"].to_pylist()):
            storage, place = fs.FileSystem.from_uri(run)
            rows, size = [], 0
            for file in storage.get_file_info(fs.FileSelector(place, recursive=True)):
                parts = file.path.split("/")
                if file.type != fs.FileType.File or not file.path.endswith(".json"):
                    continue
                with storage.open_input_stream(file.path) as stream:
                    body = stream.read().decode("utf-8", errors="replace")
                fetch_run, project = (x.partition("=")[2] for x in parts[-3:-1])
                rows.append((int(parts[-1].removesuffix(".json")), int(fetch_run), unquote(project), file.mtime, body))
                size += len(body)
                if size > LANDED_BATCH_BYTES:
                    yield _landed_batch(rows)
                    rows, size = [], 0
            yield _landed_batch(rows)

    slots = spark.sparkContext.defaultParallelism
    return spark.createDataFrame(runs, "path string").repartition(max(1, min(len(runs), 4 * slots))).mapInArrow(read, LANDED_COLUMNS)


def _landed_batch(rows: list[tuple]) -> pa.RecordBatch:
    types = [pa.int64(), pa.int64(), pa.string(), pa.timestamp("us", "UTC"), pa.string()]
    columns = list(zip(*rows, strict=True)) or [[]] * len(types)
    return pa.RecordBatch.from_arrays([pa.array(x, t) for x, t in zip(columns, types, strict=True)], [x.split()[0] for x in LANDED_COLUMNS.split(", ")])
