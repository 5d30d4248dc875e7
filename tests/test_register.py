"""The issue register against a plain Python statement of it."""

from __future__ import annotations

import html
import re
from datetime import datetime, timedelta, timezone

import pyarrow.parquet as pq
import pytest

from brute_export import OPTION, falsy, option_ok, parse, scan, text
from landed import data_dir
from issueloom.plans import register, runs

FIELDS = ("status", "assignee", "summary", "created", "improvement_type")


def micros(at: datetime) -> int:
    return (at.replace(tzinfo=timezone.utc) - datetime(1970, 1, 1, tzinfo=timezone.utc)) // timedelta(microseconds=1)


def values(issue: dict) -> dict:
    """The texts that one JSON issue knows of itself."""
    fields = issue.get("fields")
    if not isinstance(fields, dict):
        return {}
    found = {"summary": fields.get("summary"), "created": fields.get("created")}
    for field, member in (("status", "name"), ("assignee", "displayName")):
        value = fields.get(field)
        found[field] = value.get(member) if isinstance(value, dict) else None
    if "assignee" in fields and fields["assignee"] is None:
        found["assignee"] = "Unassigned"
    if option_ok(fields):
        option = fields.get(OPTION)
        found["improvement_type"] = "Others" if falsy(option) else text(option[0]["value"]) if "value" in option[0] else "Others"
    return found


def sightings(name: str):
    def rows(table: str) -> list[dict]:
        return pq.read_table(f"{data_dir(name)}/{table}.parquet").to_pylist()

    for x in rows("exported_issues"):
        yield x["key"], x["exported_at"], x, True
    bodies = [(x["fetched_at"], x["body"]) for x in rows("responses")]
    for x in rows("captures"):
        page = re.search(r"<pre[^>]*>(.*?)</pre>", x["html"], re.S | re.I)
        if page:
            bodies.append((x["captured_at"], html.unescape(page[1])))
    for at, body in bodies:
        usable, _, _, issues = scan(body)
        for issue in issues or [] if usable else []:
            if isinstance(issue, dict):
                yield issue.get("key"), at, values(issue), False
    for x in rows("issue_snapshots"):
        doc = parse(x["doc"])[1]
        yield x["issue_key"], x["fetched_at"], values(doc) if isinstance(doc, dict) else {}, False


@pytest.mark.parametrize("name", ["odd", "sf0.01"])
def test_issue_register(spark, name):
    expected: dict[str, dict] = {}
    for key, at, found, exported in sightings(name):
        if not isinstance(key, str) or not key:
            continue
        row = expected.setdefault(key, {"first": at, "last": at, "in_export": False})
        row["first"], row["last"] = min(row["first"], at), max(row["last"], at)
        row["in_export"] |= exported
        for field in FIELDS:
            value = found.get(field)
            if isinstance(value, str) and value not in ("", "No Status", "No Summary", "No Created Date"):
                row[field] = max(row.get(field, (at, value)), (at, value))
    got = register.issue_register(spark, data_dir(name)).selectExpr("*", "unix_micros(first_seen) AS a", "unix_micros(last_seen) AS b").collect()
    assert len(got) == len(expected)
    for x in got:
        row = expected[x.key]
        assert [x[c] for c in FIELDS] == [row[c][1] if c in row else None for c in FIELDS], x.key
        assert x.in_export == row["in_export"]
        assert [x.a, x.b] == [micros(row[c]) for c in ("first", "last")]


def test_register_keeps_one_row_for_each_key(spark, tmp_path):
    first = runs.run_issue_register(spark, data_dir("odd"), str(tmp_path / "register"), 1)
    size = first.count()
    assert size == first.select("key").distinct().count()
    # a second run over the same feeds finds nothing to change
    again = runs.run_issue_register(spark, data_dir("odd"), str(tmp_path / "register"), 2)
    assert again.count() == size
    assert spark.read.parquet(str(tmp_path / "register" / "epoch=2")).isEmpty()
