"""Response-level reports, captured pages and field reports against plain Python statements."""

from __future__ import annotations

import json
import re
from collections import defaultdict

import pyarrow.parquet as pq
import pytest

from brute_export import OPTION, export as brute_export, falsy, parse, scan, text
from compare import assert_same_rows, norm
from landed import data_dir
from issueloom.plans import export as E


def _table(name, table, cols):
    t = pq.read_table(f"{data_dir(name)}/{table}.parquet", columns=cols)
    return list(zip(*[t.column(c).to_pylist() for c in cols]))


def _responses(name):
    return _table(name, "responses", ["response_id", "fetch_run", "project", "body"])


@pytest.mark.parametrize("name", ["odd", "sf0.01"])
def test_run_report_and_reject_reasons(spark, name):
    rows = _responses(name)
    per = defaultdict(lambda: {"responses": 0, "usable": 0, "total": None, "candidates": 0})
    for rid, run, project, body in rows:
        usable, _, total, issues = scan(body)
        p = per[(run, project)]
        p["responses"] += 1
        if usable:
            p["usable"] += 1
            if total is not None:
                p["total"] = total if p["total"] is None else max(p["total"], total)
            p["candidates"] += len(issues) if issues is not None else 0
    accepted_rows, rejected = brute_export(rows)
    accepted = defaultdict(int)
    for r in accepted_rows:
        accepted[(r[0], r[1])] += 1
    expected = []
    for (run, project), p in per.items():
        ranked = min(p["candidates"], 50)
        a = accepted[(run, project)]
        expected.append((run, project, p["responses"], p["usable"], p["total"], p["candidates"], ranked, a, ranked - a))
    got = [tuple(r) for r in E.export_run_report(spark, data_dir(name)).collect()]
    assert sorted(got, key=repr) == sorted(expected, key=repr)
    reasons = defaultdict(lambda: [0, set()])
    for run, project, _, _, why in rejected:
        reasons[(project, why)][0] += 1
        reasons[(project, why)][1].add(run)
    got_r = {(r.project, r.reason): (r.rejected, r.runs) for r in E.rejected_issue_reasons(spark, data_dir(name)).collect()}
    assert got_r == {k: (v[0], len(v[1])) for k, v in reasons.items()}


PRE = re.compile(r"<pre(?:>|\s[^>]*>)(.*?)</pre>", re.I | re.S)


def _payload(page):
    m = PRE.search(page)
    if not m:
        return None
    t = m.group(1)
    for a, b in (("&lt;", "<"), ("&gt;", ">"), ("&quot;", '"'), ("&#39;", "'"), ("&amp;", "&")):
        t = t.replace(a, b)
    return t


@pytest.mark.parametrize("name", ["odd", "sf0.01"])
def test_captured_pages(spark, name):
    pages = _table(name, "captures", ["capture_id", "fetch_run", "project", "html"])
    expected_payload = [(cid, run, project, _payload(h) is not None, _payload(h)) for cid, run, project, h in pages]
    got = [tuple(r) for r in E.extract_payload(spark, data_dir(name)).collect()]
    assert sorted(got, key=repr) == sorted(expected_payload, key=repr)
    as_responses = [(cid, run, project, _payload(h)) for cid, run, project, h in pages if _payload(h) is not None]
    expected, _ = brute_export(as_responses)
    got_rows = [tuple(r) for r in E.export_captured_issues(spark, data_dir(name)).collect()]
    assert sorted(got_rows, key=repr) == sorted(expected, key=repr)


def _elements(name):
    for rid, run, project, body in _responses(name):
        usable, _, _, issues = scan(body)
        if usable and issues is not None:
            for pos, e in enumerate(issues):
                yield rid, run, project, pos, e


@pytest.mark.parametrize("name", ["odd", "sf0.01"])
def test_element_level_jobs(spark, name):
    els = list(_elements(name))
    # explode_issues: element JSON compared by parsed value.
    got = {(r.response_id, r.pos): json.loads(r.issue) for r in E.explode_issues(spark, data_dir(name)).collect()}
    assert got == {(rid, pos): e for rid, _, _, pos, e in els}
    # select_fields
    wanted = ("summary", "status", "assignee", "created", OPTION)
    exp_sel = {}
    for rid, _, project, pos, e in els:
        if not isinstance(e, dict):
            continue
        out = {k: e[k] for k in ("key", "fields") if k in e}
        if isinstance(out.get("fields"), dict):
            out["fields"] = {k: v for k, v in out["fields"].items() if k in wanted}
        exp_sel[(rid, pos)] = (project, out)
    got_sel = {(r.response_id, r.pos): (r.project, json.loads(r.issue)) for r in E.select_fields(spark, data_dir(name)).collect()}
    assert got_sel == exp_sel
    # first_option
    exp_opt = {}
    for rid, _, _, pos, e in els:
        if not isinstance(e, dict) or not isinstance(e.get("fields"), dict):
            continue
        f = e["fields"]
        v = f.get(OPTION)
        if falsy(v):
            exp_opt[(rid, pos)] = ("Others", True)
        elif isinstance(v, list) and isinstance(v[0], dict):
            exp_opt[(rid, pos)] = (text(v[0]["value"]) if "value" in v[0] else "Others", True)
        else:
            exp_opt[(rid, pos)] = (None, False)
    got_opt = {(r.response_id, r.pos): (r.improvement_type, r.option_valid) for r in E.first_option(spark, data_dir(name)).collect()}
    assert got_opt == exp_opt


@pytest.mark.parametrize("name", ["odd", "sf0.01"])
def test_rejected_responses_and_paging(spark, name):
    rows = _table(name, "responses", ["response_id", "fetch_run", "project", "body"])
    exp_rej = []
    for rid, run, project, body in rows:
        usable, why, _, _ = scan(body)
        if not usable:
            exp_rej.append((rid, run, project, why, len(body)))
    got_rej = [(r.response_id, r.fetch_run, r.project, r.reason, r.body_length)
               for r in E.rejected_responses(spark, data_dir(name)).collect()]
    assert sorted(got_rej) == sorted(exp_rej)
    sets = defaultdict(list)
    for rid, run, project, body in rows:
        usable, _, _, issues = scan(body)
        if not usable or issues is None:
            continue
        _, doc = parse(body)
        s, m = doc.get("startAt"), doc.get("maxResults")
        if not all(isinstance(x, int) and not isinstance(x, bool) for x in (s, m)):
            continue
        sets[(run, project)].append((s, m, issues))
    expected = []
    for (run, project), pages in sets.items():
        step = min(m for _, m, _ in pages)
        starts = {s for s, _, _ in pages}
        top = max(starts)
        slots = top // step + 1 if step > 0 else None
        present = len({s for s in starts if step > 0 and 0 <= s <= top and s % step == 0})
        missing = max(slots - present, 0) if slots is not None else None
        keys = {e["key"] for _, _, iss in pages for e in iss if isinstance(e, dict) and isinstance(e.get("key"), str)}
        expected.append((run, project, step, len(starts), top, missing, len(pages) - len(starts), len(keys),
                         missing == 0 if missing is not None else False))
    got = [tuple(r) for r in E.assemble_paged_results(spark, data_dir(name)).collect()]
    assert sorted(got, key=repr) == sorted(expected, key=repr)


def _paths(value, prefix=None, out=None):
    out = [] if out is None else out
    if isinstance(value, dict):
        for k, v in value.items():
            p = k if prefix is None else f"{prefix}.{k}"
            out.append(p)
            _paths(v, p, out)
    elif isinstance(value, list):
        step = "[]" if prefix is None else f"{prefix}[]"
        for v in value:
            _paths(v, step, out)
    return out


@pytest.mark.parametrize("name", ["odd", "sf0.01"])
def test_response_field_paths(spark, name):
    t = pq.read_table(f"{data_dir(name)}/responses.parquet")
    fetched = dict(zip(t.column("response_id").to_pylist(), t.column("fetched_at").to_pylist()))
    agg = {}
    for rid, _, project, pos, e in _elements(name):
        if not isinstance(e, dict):
            continue
        for p in set(_paths(e)):
            n, first = agg.get((project, p), (0, None))
            ts = fetched[rid]
            agg[(project, p)] = (n + 1, ts if first is None or ts < first else first)
    expected = [norm((p, path, n, ts)) for (p, path), (n, ts) in agg.items()]
    got = [tuple(norm(x) for x in r) for r in E.response_field_paths(spark, data_dir(name)).collect()]
    assert_same_rows(got, expected)


def test_concat_exports_keeps_every_row(spark, tables):
    name = "odd"
    df = E.concat_exports(spark, data_dir(name))
    log_rows = pq.read_table(f"{data_dir(name)}/exported_issues.parquet").num_rows
    fresh, _ = brute_export(_responses(name))
    counts = {r.origin: r["count"] for r in df.groupBy("origin").count().collect()}
    assert counts == {"exported_issues": log_rows, "responses": len(fresh)}
