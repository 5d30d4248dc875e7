"""The snapshot upsert and the summary overlap against plain Python."""

from __future__ import annotations

import json
from collections import defaultdict

import duckdb
import pyarrow.parquet as pq
import pytest

from compare import norm
from landed import data_dir
from issueloom.plans import merge as M
from issueloom.plans import snapshots as S
from issueloom.plans.exportlog import LATEST_ISSUE_STATE_SQL
from test_sheets_merge import _pos, _records, _sheets


def _state(name):
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    con.execute(f"CREATE VIEW exported_issues AS SELECT * FROM read_parquet('{data_dir(name)}/exported_issues.parquet')")
    rel = con.sql(LATEST_ISSUE_STATE_SQL)
    cols = [d[0] for d in rel.description]
    return {r[0]: dict(zip(cols, r)) for r in rel.fetchall()}


def _str(doc, *path):
    cur = doc
    for p in path:
        if not isinstance(cur, dict) or p not in cur:
            return None
        cur = cur[p]
    return cur if isinstance(cur, str) else None


@pytest.mark.parametrize("name", ["odd", "sf0.01"])
def test_upsert_issue_snapshots(spark, name):
    state = _state(name)
    t = pq.read_table(f"{data_dir(name)}/issue_snapshots.parquet")
    best = {}
    for r in t.to_pylist():
        k = (r["fetched_at"], r["snapshot_id"], -r["ingested_at"].timestamp())
        if r["issue_key"] not in best or k > best[r["issue_key"]][0]:
            best[r["issue_key"]] = (k, r)
    expected = {}
    for key, s in state.items():
        snap = best.get(key)
        if snap and snap[1]["fetched_at"] > s["last_exported_at"]:
            d = json.loads(snap[1]["doc"])
            expected[key] = (s["project"], _str(d, "fields", "status", "name"), _str(d, "fields", "assignee", "displayName"),
                             _str(d, "fields", "summary"), snap[1]["fetched_at"], "snapshot")
        else:
            expected[key] = (s["project"], s["status"], s["assignee"], s["summary"], s["last_exported_at"], "export")
    for key, (_, r) in best.items():
        if key not in state:
            d = json.loads(r["doc"])
            expected[key] = (_str(d, "fields", "project", "key"), _str(d, "fields", "status", "name"),
                             _str(d, "fields", "assignee", "displayName"), _str(d, "fields", "summary"),
                             r["fetched_at"], "snapshot")
    got = {r.key: tuple(norm(x) for x in r[1:]) for r in S.upsert_issue_snapshots(spark, data_dir(name)).collect()}
    assert got == {k: tuple(norm(x) for x in v) for k, v in expected.items()}


@pytest.mark.parametrize("name", ["odd", "sf0.01"])
def test_summary_overlap_sources(spark, name):
    t = pq.read_table(f"{data_dir(name)}/exported_issues.parquet", columns=["summary"])
    issue = defaultdict(int)
    for s in t.column("summary").to_pylist():
        if s:
            issue[s] += 1
    sheet_rows, sheet_files = defaultdict(int), defaultdict(set)
    for fid, _, content in _sheets(name):
        recs = _records(content)
        if not recs:
            continue
        pos = _pos(recs[0])
        for cells in recs[1:]:
            v = cells[pos - 1] if pos is not None and len(cells) >= pos else ""
            if v:
                sheet_rows[v] += 1
                sheet_files[v].add(fid)
    expected = {s: (issue[s], sheet_rows[s], len(sheet_files[s])) for s in issue if s in sheet_rows}
    got = {r.summary: (r.issue_rows, r.sheet_rows, r.sheets) for r in M.summary_overlap_sources(spark, data_dir(name)).collect()}
    assert got == expected


@pytest.mark.parametrize("name", ["odd", "sf0.01"])
def test_stale_open_issues(spark, name):
    import datetime as dt

    current = S.upsert_issue_snapshots(spark, data_dir(name)).collect()
    end = max(r.as_of for r in current)
    unfinished = {"Open", "In Progress", "In Review", "Blocked", "Reopened"}
    expected = defaultdict(list)
    for r in current:
        if r.status in unfinished and r.as_of < end - dt.timedelta(days=30):
            expected[(r.project, r.assignee)].append(r.as_of)
    got = {(r.project, r.assignee): (r.stale_issues, r.oldest_as_of)
           for r in S.stale_open_issues(spark, data_dir(name)).collect()}
    assert got == {k: (len(v), min(v)) for k, v in expected.items()}
