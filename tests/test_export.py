"""The issue export against a row-by-row Python statement of its rules, on real and odd rows."""

from __future__ import annotations

import pyarrow.parquet as pq
import pytest

from brute_export import export as brute_export
from brute_export import flat, reason, scan, text
from landed import data_dir
from issueloom.plans import export


def _responses(name):
    t = pq.read_table(f"{data_dir(name)}/responses.parquet", columns=["response_id", "fetch_run", "project", "body"])
    return list(zip(*[t.column(c).to_pylist() for c in t.column_names]))


@pytest.mark.parametrize("name", ["odd", "sf0.01"])
def test_export_issues_matches_row_rules(spark, name):
    expected, _ = brute_export(_responses(name))
    got = [tuple(r) for r in export.export_issues(spark, data_dir(name)).collect()]
    assert sorted(got, key=repr) == sorted(expected, key=repr)


@pytest.mark.parametrize("name", ["odd", "sf0.01"])
def test_scan_responses_matches_row_rules(spark, name):
    rows = _responses(name)
    expected = []
    for rid, run, project, body in rows:
        usable, why, total, issues = scan(body)
        expected.append((rid, usable, why, total, len(issues) if usable and issues is not None else 0))
    got = [(r.response_id, r.usable, r.reason, r.total, r.issue_count)
           for r in export.scan_responses(spark, data_dir(name)).collect()]
    assert sorted(got) == sorted(expected, key=lambda x: x[0])


@pytest.mark.parametrize("name", ["odd", "sf0.01"])
def test_flatten_and_reject_partition_elements(spark, name):
    expected_flat, expected_rej = set(), set()
    for rid, run, project, body in _responses(name):
        usable, _, _, issues = scan(body)
        if not usable or issues is None:
            continue
        for pos, e in enumerate(issues):
            r = reason(e)
            if r is None:
                expected_flat.add((rid, pos) + flat(project, e))
            else:
                expected_rej.add((rid, pos, project, r))
    got_flat = {tuple(r) for r in export.flatten_issues(spark, data_dir(name)).collect()}
    got_rej = {tuple(r) for r in export.split_invalid_issues(spark, data_dir(name)).collect()}
    assert got_flat == expected_flat
    assert got_rej == expected_rej


@pytest.mark.parametrize("name", ["odd", "sf0.01"])
def test_export_coverage_per_run(spark, name):
    responses = _responses(name)
    totals, fetched, exported = {}, {}, {}
    for _, run, project, body in responses:
        usable, _, total, issues = scan(body)
        totals.setdefault((run, project), []).extend([total] if usable and total is not None else [])
        keys = [text(x["key"]) for x in issues or [] if isinstance(x, dict) and "key" in x]
        fetched.setdefault((run, project), set()).update(x for x in keys if x)
    for row in brute_export(responses)[0]:
        exported.setdefault(row[:2], set()).update([row[3]] if row[3] else [])
    expected = []
    for pair, found in totals.items():
        total, kept = max(found, default=None), len(exported.get(pair, ()))
        expected.append((*pair, total, len(fetched[pair]), kept, None if total is None else total - kept, kept / total if total and total > 0 else None))
    assert sorted(tuple(x) for x in export.export_coverage_per_run(spark, data_dir(name)).collect()) == sorted(expected)
