"""Snapshot jobs against plain Python statements of their results."""

from __future__ import annotations

import json
import re
from collections import defaultdict
from datetime import datetime, timezone

import pyarrow.parquet as pq
import pytest

from compare import assert_same_rows, norm
from landed import data_dir
from issueloom.plans import snapshots as S

TIME_RE = re.compile(r"^[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}:[0-9]{2}\.[0-9]{3}[+-][0-9]{4}$")


def _rows(name):
    t = pq.read_table(f"{data_dir(name)}/issue_snapshots.parquet")
    cols = {c: t.column(c).to_pylist() for c in t.column_names}
    return [dict(zip(cols, vals)) for vals in zip(*cols.values())]


def _doc(text):
    try:
        return json.loads(text)
    except ValueError:
        return None


def _get(doc, *path):
    cur = doc
    for p in path:
        if not isinstance(cur, dict) or p not in cur:
            return None
        cur = cur[p]
    return cur


def _str(v):
    return v if isinstance(v, str) else None


def _instant(text):
    if not isinstance(text, str) or not TIME_RE.match(text):
        return None
    try:
        return datetime.strptime(text, "%Y-%m-%dT%H:%M:%S.%f%z").astimezone(timezone.utc).replace(tzinfo=None)
    except ValueError:
        return None


def _utc(ts):
    return ts.astimezone(timezone.utc).replace(tzinfo=None) if ts.tzinfo else ts


def _first_arrivals(rows):
    best = {}
    for r in rows:
        s = best.get(r["snapshot_id"])
        if s is None or r["ingested_at"] < s["ingested_at"]:
            best[r["snapshot_id"]] = r
    return list(best.values())


def _histories(rows):
    by_key = defaultdict(list)
    for r in _first_arrivals(rows):
        by_key[r["issue_key"]].append(r)
    for v in by_key.values():
        v.sort(key=lambda r: (r["fetched_at"], r["snapshot_id"]))
    return by_key


def _collect(df):
    return [tuple(norm(x) for x in r) for r in df.collect()]


@pytest.mark.parametrize("name", ["odd", "sf0.01"])
def test_latest_snapshot_per_issue(spark, name):
    best = {}
    for r in _rows(name):
        k = (r["fetched_at"], r["snapshot_id"], -r["ingested_at"].timestamp())
        if r["issue_key"] not in best or k > best[r["issue_key"]][0]:
            best[r["issue_key"]] = (k, r)
    expected = []
    for key, (_, r) in best.items():
        d = _doc(r["doc"])
        expected.append(norm((key, r["snapshot_id"], _utc(r["fetched_at"]), _str(_get(d, "fields", "status", "name")),
                              _str(_get(d, "fields", "assignee", "displayName")), _str(_get(d, "fields", "summary")),
                              isinstance(_get(d, "fields", "resolutiondate"), str))))
    assert_same_rows(_collect(S.latest_snapshot_per_issue(spark, data_dir(name))), expected)


@pytest.mark.parametrize("name", ["odd", "sf0.01"])
def test_time_to_resolution(spark, name):
    by_key = defaultdict(list)
    for r in _rows(name):
        by_key[r["issue_key"]].append(r)
    expected = []
    for key, rs in by_key.items():
        rs.sort(key=lambda r: (r["fetched_at"], r["snapshot_id"]))
        resolved = [(r, _instant(_get(_doc(r["doc"]), "fields", "resolutiondate"))) for r in rs]
        resolved = [x for x in resolved if x[1] is not None]
        if not resolved:
            continue
        created = _instant(_get(_doc(rs[-1]["doc"]), "fields", "created"))
        if created is None:
            continue
        res = resolved[0][1]
        project = key.rsplit("-", 1)[0] if "-" in key else key
        expected.append(norm((key, project, created, res, (res - created).total_seconds() / 3600)))
    assert_same_rows(_collect(S.time_to_resolution(spark, data_dir(name))), expected)


@pytest.mark.parametrize("name", ["odd", "sf0.01"])
def test_time_in_status_transitions_and_reassignments(spark, name):
    hist = _histories(_rows(name))
    tis, trans, reas = defaultdict(lambda: [0.0, 0]), defaultdict(lambda: [0, set()]), []
    for key, rs in hist.items():
        statuses = [_str(_get(_doc(r["doc"]), "fields", "status", "name")) for r in rs]
        for i, r in enumerate(rs):
            nxt = rs[i + 1]["fetched_at"] if i + 1 < len(rs) else r["fetched_at"]
            cell = tis[(key, statuses[i] if statuses[i] is not None else "none")]
            cell[0] += (nxt - r["fetched_at"]).total_seconds() / 3600
            cell[1] += 1
        named = [s for s in statuses if s is not None]
        for a, b in zip(named, named[1:]):
            if a != b:
                trans[(a, b)][0] += 1
                trans[(a, b)][1].add(key)
        if len(rs) >= 2:
            people = [_str(_get(_doc(r["doc"]), "fields", "assignee", "displayName")) for r in rs]
            changes = sum(1 for a, b in zip(people, people[1:]) if a != b)
            reas.append((key, len(rs), changes, len({p for p in people if p is not None})))
    got = [(r.issue_key, r.status, r.hours, r.snapshots) for r in S.time_in_status(spark, data_dir(name)).collect()]
    assert_same_rows(got, [(k[0], k[1], v[0], v[1]) for k, v in tis.items()])
    got_t = {(r.from_status, r.to_status): (r.transitions, r.issues)
             for r in S.status_transitions(spark, data_dir(name)).collect()}
    assert got_t == {k: (v[0], len(v[1])) for k, v in trans.items()}
    assert sorted(tuple(r) for r in S.reassignment_counts(spark, data_dir(name)).collect()) == sorted(reas)


@pytest.mark.parametrize("name", ["odd", "sf0.01"])
def test_find_keys_both_forms(spark, name):
    """In issue documents only these members hold a status name as text."""
    places = [("status", "name"), ("status", "statusCategory", "name"), ("summary",), ("priority", "name")]
    found = S.find_keys(spark, data_dir(name)).collect()
    assert found and {x[2] for x in found} <= {p[-1] for p in places}
    open_ids = {r["snapshot_id"] for r in _rows(name)
                if ((_doc(r["doc"]) or {}).get("fields", {}).get("status") or {}).get("name") == "Open"}
    assert open_ids <= {x[0] for x in found}
    assert {x[0] for x in S.find_keys_substring(spark, data_dir(name)).collect()}


def test_find_keys_nested_document_cases(spark):
    # Made-up documents covering arrays as leaves, nulls, repeated members and deep nesting.
    from issueloom.functions.jsonwalk import with_matching_member_names

    docs = [
        (1, '{"z":"x","a":{"z":"x","l":[{"q":"x"}],"n":null},"b":"y"}'),
        (2, '{"a":"ab","b":"ac"}'),
        (3, '{"z":"q","k":"x","z":"x"}'),
        (4, '{"a":{"b":{"c":{"d":{"e":{"f":{"g":{"h":{"i":{"j":"x"}}}}}}}}}}'),
        (5, '[1,2]'),
    ]
    df = spark.createDataFrame(docs, "id int, doc string")

    def run(**kw):
        out = with_matching_member_names(df, "doc", "m", **kw).select("id", "m").collect()
        return {r.id: list(r.m) for r in out}

    assert run(targets=["x"]) == {1: ["z", "z"], 2: [], 3: ["z", "k"], 4: ["j"], 5: []}
    assert run(targets=["y", "x"])[1] == ["z", "z", "b"]
    assert run(targets=[])[1] == []
    assert run(target="abc")[2] == ["a"]


@pytest.mark.parametrize("name", ["odd", "sf0.01"])
def test_resolution_hours_by_project(spark, name):
    per_issue = S.time_to_resolution(spark, data_dir(name)).collect()
    hours = defaultdict(list)
    for r in per_issue:
        hours[r.project].append(r.resolution_hours)
    got = {r.project: r for r in S.resolution_hours_by_project(spark, data_dir(name)).collect()}
    assert set(got) == set(hours)
    for project, values in hours.items():
        values.sort()
        r = got[project]
        n = len(values)
        assert r.resolved_issues == n
        assert abs(r.mean_hours - sum(values) / n) < 1e-6 * max(1.0, abs(r.mean_hours))
        for q, v in ((0.5, r.p50_hours), (0.9, r.p90_hours)):
            assert v in values
            assert min(abs(i - q * n) for i, x in enumerate(values) if x == v) <= 0.01 * n + 1
