"""File sources and the generic union operators on small files and frames made for the test."""

from __future__ import annotations

import os
import tempfile

from pyspark.sql import functions as F

from issueloom.operators import combine
from issueloom.operators import responses as resp
from issueloom.sources import files


def test_ingest_directory_keeps_names_and_bytes(spark):
    d = tempfile.mkdtemp(prefix="run-")
    blobs = {"a.cfg": b"key=value\r\n", "name with space.txt": "caf\xe9".encode("latin-1"), "bin.bin": bytes(range(256))}
    for name, data in blobs.items():
        with open(os.path.join(d, name), "wb") as fh:
            fh.write(data)
    os.makedirs(os.path.join(d, "sub"))
    got = {r.file_name: (r.length, bytes(r.content)) for r in files.ingest_directory(spark, d).collect()}
    assert got == {n: (len(b), b) for n, b in blobs.items()}


def test_scan_csv_dialect(spark):
    d = tempfile.mkdtemp(prefix="run-")
    # Made-up sheet with a byte-order mark, quoted commas, doubled quotes and a line break in a cell.
    with open(os.path.join(d, "WW2401.csv"), "wb") as fh:
        fh.write(b'\xef\xbb\xbfid,Summary\r\n1,"a, b"\r\n\r\n2,"say ""hi"""\r\n3,"x\r\ny"\r\n4\r\n')
    rows = sorted((r.record_no, list(r.cells)) for r in files.scan_csv(spark, d).collect())
    assert rows == [(1, ["1", "a, b"]), (2, ["2", 'say "hi"']), (3, ["3", "x\ny"]), (4, ["4"])]


def test_read_landed_responses(spark, tmp_path):
    # Made-up landed responses: one usable, one truncated, one empty, one in a project with an odd name.
    bodies = {(1, 7, "ALPHA"): '{"total":1,"issues":[{"key":"ALPHA-1","fields":{}}]}', (2, 7, "BETA"): '{"tot', (3, 8, "BETA"): "", (4, 8, "a/b =%"): " {}"}
    for place, body in bodies.items():
        path = tmp_path / files.landed_file(*place)
        path.parent.mkdir(parents=True, exist_ok=True)
        path.write_text(body)
    parsed = resp.parse_responses(files.read_landed_responses(spark, str(tmp_path)))
    got = {(r.response_id, r.fetch_run, r.project): (r.usable, r.reason, r.total) for r in parsed.collect()}
    assert list(got) and got == {(1, 7, "ALPHA"): (True, None, 1), (2, 7, "BETA"): (False, "invalid_json", None),
                                 (3, 8, "BETA"): (False, "invalid_json", None), (4, 8, "a/b =%"): (True, None, None)}


def test_union_sources_and_counts(spark):
    a = spark.createDataFrame([("x", 1), (None, 2), ("x", 3)], "Summary string, n int")
    b = spark.createDataFrame([("y", "q")], "SUMMARY string, other string")
    c = spark.createDataFrame([(1,)], "id int")
    merged = combine.union_sources({"a": a, "b": b, "c": c})
    assert sorted(tuple(r) for r in merged.collect()) == [("", "a"), ("", "c"), ("x", "a"), ("x", "a"), ("y", "b")]
    empty = merged.where("source = 'none'")
    counts = {r.source: r.rows for r in combine.source_counts(merged, ["a", "b", "c", "d"]).collect()}
    assert counts == {"a": 3, "b": 1, "c": 1, "d": 0, "total": 5}
    assert {r.source: r.rows for r in combine.source_counts(empty, ["a"]).collect()} == {"a": 0, "total": 0}
    assert combine.concat_tables([a, a]).count() == 6
