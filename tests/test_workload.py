"""Peaks of parallel work against a count at every instant."""

from __future__ import annotations

import json
import unicodedata
from collections import defaultdict
from datetime import datetime, timedelta

import pyarrow.parquet as pq
import pytest

from landed import data_dir
from issueloom.plans import workload


def peaks(snapshots: list[dict]) -> dict[str, tuple]:
    """person -> (peak, from, until, hours), counting the spans that hold at each change."""
    arrivals: dict[int, dict] = {}
    for x in snapshots:
        arrivals[x["snapshot_id"]] = min(arrivals.get(x["snapshot_id"], x), x, key=lambda row: row["ingested_at"])
    issues, spans = defaultdict(list), defaultdict(list)
    for x in arrivals.values():
        issues[x["issue_key"]].append(x)
    for rows in issues.values():
        rows.sort(key=lambda row: (row["fetched_at"], row["snapshot_id"]))
        for x, later in zip(rows, rows[1:]):
            fields = json.loads(x["doc"]).get("fields") or {}
            status, assignee = (fields.get("status") or {}).get("name"), (fields.get("assignee") or {}).get("displayName")
            if status == "In Progress" and isinstance(assignee, str) and x["fetched_at"] < later["fetched_at"]:
                person = " ".join(unicodedata.normalize("NFKC", assignee).casefold().split())
                if person:
                    spans[person].append((x["fetched_at"], later["fetched_at"]))
    found = {}
    for person, held in spans.items():
        times = sorted({at for span in held for at in span})
        counts = [sum(a <= at < b for a, b in held) for at in times]
        peak = max(counts)
        first = counts.index(peak)
        until = next(at for at, n in zip(times[first:], counts[first:]) if n < peak)
        total = sum((b - a for a, b, n in zip(times, times[1:], counts) if n == peak), timedelta())
        found[person] = (peak, times[first], until, total / timedelta(hours=1))
    return found


def check(got: list, expected: dict[str, tuple]) -> None:
    assert {x.person for x in got} == expected.keys()
    for x in got:
        peak, begins, ends, hours = expected[x.person]
        assert (x.peak, x.peak_from, x.peak_until) == (peak, begins.replace(tzinfo=None), ends.replace(tzinfo=None))
        assert x.peak_hours == pytest.approx(hours, rel=1e-9)


def in_utc(df):
    return df.selectExpr("person", "peak", "CAST(peak_from AS TIMESTAMP_NTZ) AS peak_from", "CAST(peak_until AS TIMESTAMP_NTZ) AS peak_until", "peak_hours")


@pytest.mark.parametrize("name", ["odd", "sf0.01"])
def test_peak_parallel_work(spark, name):
    expected = peaks(pq.read_table(f"{data_dir(name)}/issue_snapshots.parquet").to_pylist())
    check(in_utc(workload.peak_parallel_work(spark, data_dir(name))).collect(), expected)


def test_overlaps_spellings_and_equal_peaks(spark, tmp_path):
    rows = []

    def seen(issue: str, day: int, status: str | None, person: str | None) -> None:
        doc = {"fields": {"status": status and {"name": status}, "assignee": person and {"displayName": person}}}
        rows.append((len(rows), issue, datetime(2024, 1, day), datetime(2024, 1, day), json.dumps(doc)))

    # names and issues are made up for this test
    for issue, begins, ends, person in [("A-1", 1, 5, "Ada X"), ("A-2", 3, 5, "ada  x"), ("A-3", 5, 7, "Ada X "), ("A-4", 6, 9, "ADA X")]:
        seen(issue, begins, "In Progress", person)
        seen(issue, begins + 1, "In Progress", person)
        seen(issue, ends, "Closed", person)
    seen("A-5", 1, "In Progress", " ")
    seen("A-5", 2, None, None)
    seen("A-6", 1, "In Progress", "Only Last")
    columns = "snapshot_id long, issue_key string, fetched_at timestamp, ingested_at timestamp, doc string"
    spark.createDataFrame(rows + rows[:4], columns).write.parquet(str(tmp_path / "issue_snapshots.parquet"))
    got = in_utc(workload.peak_parallel_work(spark, str(tmp_path))).collect()
    assert [tuple(x)[:2] for x in got] == [("ada x", 2)]
    assert (got[0].peak_until - got[0].peak_from, got[0].peak_hours) == (timedelta(days=2), 72.0)
