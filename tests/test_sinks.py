"""Write rules of the sinks: CSV dialect round trip, repeated appends, empty writes, write-once."""

from __future__ import annotations

import os
import tempfile

from pyspark.sql import functions as F

from issueloom.operators.issues import ISSUE_COLUMNS, ISSUE_CSV_HEADER
from issueloom.sources import files, sinks


def _issues(spark):
    # Made-up issue rows with commas, quotes, line breaks, spaces, NULL and non-ASCII text.
    rows = [
        ("ALPHA", "ALPHA-3", "Open", "Zoë Example", "2024-03-03T09:00:00.000+0800", "Retry, then fail", "PERF"),
        ("ALPHA", "ALPHA-2", "Closed", "user_2", "2024-03-02T09:00:00.000+0800", 'Rename ""fast" mode ', "Others"),
        ("BETA", "BETA-9", "", None, "No Created Date", "line one\nline two\r\nthree", None),
        ("BETA", "BETA-8", " padded ", "x", "", "  ", "QUAL"),
    ]
    return spark.createDataFrame(rows, ", ".join(f"{c} string" for c in ISSUE_COLUMNS))


def test_csv_round_trip_and_append(spark):
    path = os.path.join(tempfile.mkdtemp(prefix="run-"), "issues")
    df = _issues(spark)
    sinks.write_csv(df, path, list(ISSUE_CSV_HEADER))
    back = sinks.read_csv(spark, path, list(ISSUE_COLUMNS), list(ISSUE_CSV_HEADER))
    want = df.select(*[F.coalesce(c, F.lit("")).alias(c) for c in ISSUE_COLUMNS])
    assert sorted(back.collect()) == sorted(want.collect())
    sinks.write_csv(df, path, list(ISSUE_CSV_HEADER))
    assert sinks.read_csv(spark, path, list(ISSUE_COLUMNS), list(ISSUE_CSV_HEADER)).count() == 8
    with open(next(os.path.join(path, f) for f in os.listdir(path) if f.endswith(".csv")), encoding="utf-8") as fh:
        assert fh.readline().rstrip("\n") == ",".join(ISSUE_CSV_HEADER)


def test_empty_write_leaves_header(spark):
    path = os.path.join(tempfile.mkdtemp(prefix="run-"), "empty")
    sinks.write_csv(_issues(spark).limit(0), path, list(ISSUE_CSV_HEADER), mode="overwrite")
    texts = [open(os.path.join(path, f), encoding="utf-8").read() for f in os.listdir(path) if f.endswith(".csv")]
    assert texts and all(t.startswith("Project,Key,") for t in texts)


def test_write_once_rules(spark):
    base = tempfile.mkdtemp(prefix="run-")
    df = spark.range(3)
    absent = os.path.join(base, "absent")
    assert sinks.write_once(df, absent, "exists") is True
    assert sinks.write_once(df, absent, "exists") is False
    empty = os.path.join(base, "empty")
    os.makedirs(empty)
    assert sinks.write_once(df, empty, "exists") is False
    assert sinks.write_once(df, empty, "non_empty") is True
    assert sinks.write_once(df, empty, "non_empty") is False
    assert spark.read.parquet(empty).count() == 3


def test_epoch_writes_replace_a_rerun(spark):
    root = os.path.join(tempfile.mkdtemp(prefix="run-"), "t")
    sinks.write_epoch(spark.range(2), root, 0)
    sinks.write_epoch(spark.range(3), root, 1)
    sinks.write_epoch(spark.range(3), root, 1)
    schema = spark.range(1).schema
    assert sinks.read_epochs(spark, root, schema).count() == 5
    assert sinks.read_epochs(spark, root, schema, before=1).count() == 2


def test_newest_row_of_each_key(spark):
    root = os.path.join(tempfile.mkdtemp(prefix="run-"), "state")
    a = spark.createDataFrame([("k1", 1), ("k2", 1)], "key string, v int")
    assert sinks.read_newest(spark, root, a.schema, ["key"]).count() == 0
    sinks.write_epoch(a, root, 0)
    b = spark.createDataFrame([("k2", None), ("k3", 2)], "key string, v int")
    sinks.write_epoch(b, root, 1)
    sinks.write_epoch(b, root, 1)
    got = sorted(tuple(r) for r in sinks.read_newest(spark, root, a.schema, ["key"]).collect())
    assert got == [("k1", 1), ("k2", None), ("k3", 2)]
    assert sorted(tuple(r) for r in sinks.read_newest(spark, root, a.schema, ["key"], before=1).collect()) == [("k1", 1), ("k2", 1)]


def test_crlf_ends_records_only(spark, tmp_path):
    """Invented texts with every kind of line break inside fields."""
    rows = [("a\nb", 'say "x"'), ("c\r\nd", "plain"), ("e\rf", None), (" g ", ""), ("", "\u2028,")]
    table = spark.createDataFrame(rows, "x string, y string").coalesce(1)
    path = f"{tmp_path}/csv"
    sinks.write_crlf_csv(table, path, ["X", "Y"])
    written = b"".join(x.read_bytes() for x in (tmp_path / "csv").glob("part-*"))
    assert written == 'X,Y\r\n"a\nb","say ""x"""\r\n"c\r\nd",plain\r\n"e\rf",\r\n g ,\r\n,"\u2028,"\r\n'.encode()
    sinks.write_crlf_csv(table, path, ["X", "Y"])
    sinks.write_crlf_csv(table.limit(0), path, ["X", "Y"])
    found = sorted(tuple(x) for x in files.read_exact_csv(spark, path, ["x", "y"]).collect())
    assert found == sorted([(x, y or "") for x, y in rows] * 2)
