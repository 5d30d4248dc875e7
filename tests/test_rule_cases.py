"""The export's rules case by case, on made-up responses."""

from __future__ import annotations

import json
import os
import tempfile

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from issueloom.plans import export

OPTION = "customfield_20100"
DEFAULTS = ("No Status", "Unassigned", "No Created Date", "No Summary", "Others")


def _tables(bodies: list[tuple[int, str, str]]) -> str:
    """A tables folder whose responses are (fetch_run, project, body), made up for the test."""
    d = tempfile.mkdtemp(prefix="run-")
    pq.write_table(pa.table({
        "response_id": pa.array(range(1, len(bodies) + 1), pa.int64()),
        "fetch_run": pa.array([b[0] for b in bodies], pa.int64()),
        "project": pa.array([b[1] for b in bodies], pa.string()),
        "fetched_at": pa.array([0] * len(bodies), pa.timestamp("us", tz="UTC")),
        "body": pa.array([b[2] for b in bodies], pa.string()),
    }), os.path.join(d, "responses.parquet"))
    return d


def _one(spark, fields_json: str):
    body = '{"issues":[{"key":"K","fields":' + fields_json + "}]}"
    d = _tables([(1, "P", body)])
    flat = export.flatten_issues(spark, d).collect()
    rejected = export.split_invalid_issues(spark, d).collect()
    return flat, rejected


@pytest.mark.parametrize("fields_json,expected", [
    ("{}", DEFAULTS),
    ('{"status":{},"assignee":{}}', DEFAULTS),
    ('{"summary":null,"created":null}', ("No Status", "Unassigned", "", "", "Others")),
    ('{"status":{"name":null},"assignee":{"displayName":null}}', ("", "", "No Created Date", "No Summary", "Others")),
    ('{"summary":7}', ("No Status", "Unassigned", "No Created Date", "7", "Others")),
    ('{"summary":true}', ("No Status", "Unassigned", "No Created Date", "True", "Others")),
    ('{"' + OPTION + '":null}', DEFAULTS), ('{"' + OPTION + '":[]}', DEFAULTS), ('{"' + OPTION + '":{}}', DEFAULTS),
    ('{"' + OPTION + '":[{}]}', DEFAULTS), ('{"' + OPTION + '":""}', DEFAULTS), ('{"' + OPTION + '":0}', DEFAULTS),
    ('{"' + OPTION + '":false}', DEFAULTS),
    ('{"' + OPTION + '":[{"value":"A"},{"value":"B"}]}', DEFAULTS[:4] + ("A",)),
    ('{"' + OPTION + '":[{"value":null}]}', DEFAULTS[:4] + ("",)),
])
def test_accepted_issue_cases(spark, fields_json, expected):
    flat, rejected = _one(spark, fields_json)
    assert not rejected
    (row,) = flat
    assert (row.status, row.assignee, row.created, row.summary, row.improvement_type) == expected
    assert row.key == "K" and row.project == "P"


@pytest.mark.parametrize("fields_json,reason", [
    ('{"assignee":null}', "assignee_invalid"), ('{"status":null}', "status_invalid"),
    ('{"status":"Open"}', "status_invalid"), ("null", "fields_invalid"),
    ('{"' + OPTION + '":{"value":"A"}}', "option_invalid"), ('{"' + OPTION + '":["A"]}', "option_invalid"),
    ('{"' + OPTION + '":[null]}', "option_invalid"), ('{"' + OPTION + '":"x"}', "option_invalid"),
    ('{"' + OPTION + '":2}', "option_invalid"), ('{"' + OPTION + '":true}', "option_invalid"),
])
def test_rejected_issue_cases(spark, fields_json, reason):
    flat, rejected = _one(spark, fields_json)
    assert not flat
    assert [r.reason for r in rejected] == [reason]


@pytest.mark.parametrize("element,reason", [
    ('{"fields":{}}', "key_absent"), ('{"key":"K"}', "fields_invalid"), ("3", "not_object"), ("null", "not_object"),
])
def test_whole_issue_cases(spark, element, reason):
    d = _tables([(1, "P", '{"issues":[' + element + "]}")])
    assert [r.reason for r in export.split_invalid_issues(spark, d).collect()] == [reason]


def test_null_key_is_kept_empty(spark):
    d = _tables([(1, "P", '{"issues":[{"key":null,"fields":{}}]}')])
    assert [r.key for r in export.flatten_issues(spark, d).collect()] == [""]


@pytest.mark.parametrize("body,usable,reason,total,count", [
    ('{"total":0,"issues":[]}', True, None, 0, 0),
    ('{"message":"denied"}', True, None, None, 0),
    ('{"issues":"x"}', True, None, None, 0),
    ('{"issues":{"a":1}}', True, None, None, 0),
    ('{"issues":null}', False, "issues_invalid", None, 0),
    ('{"issues":3}', False, "issues_invalid", None, 0),
    ('{"issues":true}', False, "issues_invalid", None, 0),
    ("[1]", False, "root_not_object", None, 0),
    ("{bad", False, "invalid_json", None, 0),
    ("", False, "invalid_json", None, 0),
    ('{"total":5,"total":7,"issues":[1,2]}', True, None, 7, 2),
    ('{"total":5.5,"issues":[]}', True, None, None, 0),
])
def test_response_cases(spark, body, usable, reason, total, count):
    (row,) = export.scan_responses(spark, _tables([(1, "P", body)])).collect()
    assert (row.usable, row.reason, row.total, row.issue_count) == (usable, reason, total, count)


def test_cap_comes_before_rejection_and_costs_only_its_batch(spark):
    issues = []
    for i in range(60):
        fields = {"created": f"2024-01-{1 + i // 24:02d}T{i % 24:02d}:00:00.000+0000"}
        if i in (59, 58, 40):
            fields["assignee"] = None
        issues.append({"key": f"A-{i}", "fields": fields})
    d = _tables([(1, "A", json.dumps({"issues": issues})), (1, "B", "{bad"),
                 (1, "C", '{"issues":[{"key":"C-1","fields":{}}]}')])
    rows = export.export_issues(spark, d).collect()
    a = [r for r in rows if r.project == "A"]
    assert len(a) == 47
    assert {r.key for r in a} == {f"A-{i}" for i in range(10, 60)} - {"A-59", "A-58", "A-40"}
    assert [r.key for r in rows if r.project == "C"] == ["C-1"]
    assert max(r.rank for r in a) == 50


def test_ties_and_unreadable_times_rank_last(spark):
    issues = [{"key": "A-1", "fields": {"created": "2024-01-01T00:00:00.000+0000"}},
              {"key": "A-3", "fields": {"created": "2024-01-01T00:00:00.000+0000"}},
              {"key": "A-2", "fields": {"created": "No Created Date"}},
              {"key": "A-9", "fields": {}}]
    d = _tables([(1, "A", json.dumps({"issues": issues}))])
    got = sorted((r.rank, r.key) for r in export.export_issues(spark, d).collect())
    assert got == [(1, "A-3"), (2, "A-1"), (3, "A-9"), (4, "A-2")]


def test_captured_pages(spark):
    d = tempfile.mkdtemp(prefix="run-")
    payload = '{"issues":[{"key":"A-1","fields":{"summary":"a &lt; b &amp;lt;"}}]}'
    pages = ["<html><PRE style='x'>" + payload.replace('"', "&quot;") + "</pre><pre>{}</pre></html>",
             "<html>login</html>", "<pre>unclosed"]
    pq.write_table(pa.table({
        "capture_id": pa.array([1, 2, 3], pa.int64()), "fetch_run": pa.array([1, 1, 1], pa.int64()),
        "project": pa.array(["A", "B", "C"]), "captured_at": pa.array([0, 0, 0], pa.timestamp("us", tz="UTC")),
        "html": pa.array(pages),
    }), os.path.join(d, "captures.parquet"))
    got = {r.capture_id: (r.has_payload, r.payload) for r in export.extract_payload(spark, d).collect()}
    # Entities decode once, '&amp;' last: '&amp;lt;' becomes '&lt;', not '<'.
    assert got[1] == (True, '{"issues":[{"key":"A-1","fields":{"summary":"a < b &lt;"}}]}')
    assert got[2] == (False, None) and got[3] == (False, None)
    rows = export.export_captured_issues(spark, d).collect()
    assert [(r.project, r.key, r.summary) for r in rows] == [("A", "A-1", "a < b &lt;")]


def test_null_as_missing_keeps_the_issue(spark):
    body = '{"issues":[{"key":"K","fields":{"assignee":null,"status":null}}]}'
    d = _tables([(1, "P", body)])
    assert export.export_issues(spark, d).count() == 0
    (row,) = export.export_issues(spark, d, null_as_missing=True).collect()
    assert (row.status, row.assignee) == ("No Status", "Unassigned")


def test_split_invalid_responses_and_filter_projects(spark):
    from issueloom.operators import combine
    from issueloom.operators import responses as resp

    d = _tables([(1, "A", '{"issues":[]}'), (1, "B", "{bad"), (2, "C", "[1]")])
    ok, rejected = resp.split_invalid_responses(spark.read.parquet(os.path.join(d, "responses.parquet")))
    assert [r.project for r in ok.collect()] == ["A"]
    assert sorted((r.project, r.reason) for r in rejected.collect()) == [("B", "invalid_json"), ("C", "root_not_object")]
    df = spark.createDataFrame([("A",), ("a",), ("A ",), ("B",)], "project string")
    assert sorted(r.project for r in combine.filter_projects(df, ["A", "B"]).collect()) == ["A", "B"]
    names = spark.createDataFrame([("A",)], "project_key string")
    assert [r.project for r in combine.filter_projects(df, names).collect()] == ["A"]
