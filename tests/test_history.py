"""Status histories and as-of statuses against plain Python statements of them."""

from __future__ import annotations

import csv
import io
import json
from datetime import datetime

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from landed import data_dir
from issueloom.operators.sequence import with_last_known
from issueloom.plans import history


def rows_of(name: str, table: str) -> list[dict]:
    return pq.read_table(f"{data_dir(name)}/{table}.parquet").to_pylist()


def newest(row: dict) -> tuple:
    """The order in which the last row of an issue is its state; None is the lowest value."""
    columns = ("exported_at", "export_run", "project", "status", "assignee", "created", "summary", "improvement_type")
    return tuple((row[c] is not None, row[c] if row[c] is not None else "") for c in columns)


@pytest.mark.parametrize("name", ["odd", "sf0.001"])
def test_issue_status_history(spark, name):
    seen: dict[tuple[str, datetime], tuple] = {}

    def see(key, at, entry):
        if isinstance(entry[2], str) and entry[2] not in ("", "No Status"):
            seen[key, at] = max(seen.get((key, at), (-1,)), entry)

    for x in rows_of(name, "exported_issues"):
        see(x["key"], x["exported_at"], (0, x["export_run"], x["status"]))
    for x in {x["snapshot_id"]: x for x in sorted(rows_of(name, "issue_snapshots"), key=lambda x: x["ingested_at"], reverse=True)}.values():
        fields = json.loads(x["doc"]).get("fields")
        status = fields.get("status") if isinstance(fields, dict) else None
        see(x["issue_key"], x["fetched_at"], (1, x["snapshot_id"], status.get("name") if isinstance(status, dict) else None))
    expected: list[list] = []
    for (key, at), (_, _, status) in sorted(seen.items()):
        if expected and expected[-1][0] == key:
            if expected[-1][3] == status:
                expected[-1][4] += 1
                continue
            expected[-1][2] = at
        expected.append([key, at, None, status, 1])
    found = history.issue_status_history(spark, data_dir(name)).toArrow().to_pylist()
    utc = [[x["key"], *(t and t.replace(tzinfo=None) for t in (x["valid_from"], x["valid_to"])), x["status"], x["observations"]] for x in found]
    assert sorted(utc, key=lambda x: x[:2]) == [[k, a.replace(tzinfo=None), b and b.replace(tzinfo=None), s, n] for k, a, b, s, n in expected]


def test_a_busy_issue_is_spread_over_tasks(spark):
    sightings = spark.range(4000).select(
        F.lit("HOT-1").alias("key"), F.timestamp_seconds("id").alias("at"), F.when(F.col("id") % 1000 < 990, "Open").otherwise("Closed").alias("status"))
    found = sorted(history.status_periods(sightings).collect(), key=lambda x: x.valid_from)
    assert [x.observations for x in found] == [990, 10] * 4 and [x.status for x in found] == ["Open", "Closed"] * 4
    assert [x.valid_to for x in found] == [x.valid_from for x in found[1:]] + [None]


@pytest.mark.parametrize("name", ["odd", "sf0.01"])
def test_sheet_items_as_of_upload(spark, name):
    log: dict[str, list[dict]] = {}
    for x in rows_of(name, "exported_issues"):
        log.setdefault(x["key"], []).append(x)
    expected = []
    for sheet in rows_of(name, "sheet_files"):
        text = (sheet["content"] or b"").decode("utf-8-sig", errors="replace")
        records = [x for x in csv.reader(io.StringIO(text, newline="")) if x]
        names = [x.lower() for x in records[0]] if records else []
        key_at = next((i for i, x in enumerate(names) if x in ("key", "issue key")), None)
        if key_at is None:
            continue
        for number, cells in enumerate(records[1:], 1):
            if len(cells) > key_at and cells[key_at]:
                key = cells[key_at]
                status = cells[names.index("status")] if "status" in names and len(cells) > names.index("status") else None
                then = max((x for x in log.get(key, []) if x["exported_at"] <= sheet["uploaded_at"]), key=newest, default=None)
                now = max(log.get(key, []), key=newest, default=None)
                expected.append((sheet["file_id"], number, key, status, then is not None, then and then["status"], now and now["status"]))
    found = [tuple(x) for x in history.sheet_items_as_of_upload(spark, data_dir(name)).collect()]
    assert sorted(found, key=repr) == sorted(expected, key=repr)


def test_status_at_the_time_of_upload(spark, tmp_path):
    """An invented issue that is exported three times, and sheets uploaded in between."""
    def day(n: int) -> datetime:
        return datetime(2024, 1, n)

    log = [(n, day(n), "P", "P-1", status, None, None, None, None) for n, status in ((2, "Open"), (4, None), (6, "Closed"))]
    log.append((1, day(2), "P", "P-1", "Blocked", None, None, None, None))
    spark.createDataFrame(log, "export_run long, exported_at timestamp, project string, key string, status string, assignee string,"
                          "created string, summary string, improvement_type string").write.parquet(f"{tmp_path}/exported_issues.parquet")
    sheet = b"Owner,KEY,Status\nme,P-1,Open\nme,P-1\nme,,Open\nme\nme,p-1,Open\n"
    spark.createDataFrame([(n, "x.csv", day(n), sheet) for n in (1, 2, 5, 9)],
                          "file_id long, file_name string, uploaded_at timestamp, content binary").write.parquet(f"{tmp_path}/sheet_files.parquet")
    found = {(x.file_id, x.record_no): tuple(x)[2:] for x in history.sheet_items_as_of_upload(spark, str(tmp_path)).collect()}
    assert len(found) == 12 and all(found[n, 5] == ("p-1", "Open", False, None, None) for n in (1, 2, 5, 9))
    assert [found[n, 1][2:] for n in (1, 2, 5, 9)] == [(False, None, "Closed"), (True, "Open", "Closed"), (True, None, "Closed"), (True, "Closed", "Closed")]
    assert found[1, 2][:2] == ("P-1", None)


def test_last_known_value_crosses_pieces(spark):
    rows = [("a", i, str(i) if i in (3, 500) else None) for i in range(1000)] + [("b", 1, None)]
    found = with_last_known(spark.createDataFrame(rows, "k string, at int, v string"), "k", ["at"], "v", partitions=8).collect()
    assert all(x.last_v == (None if x.k == "b" or x.at < 3 else "3" if x.at < 500 else "500") for x in found) and len(found) == 1001
