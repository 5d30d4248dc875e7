"""Backlog reports, page requests and config changes against plain Python statements of them."""

from __future__ import annotations

import json
import math
import re
from collections import Counter, defaultdict
from datetime import datetime, timedelta, timezone

import pyarrow.parquet as pq
import pytest

from landed import data_dir
from issueloom.plans import backlog, export, filepull

TIME = re.compile(r"\d{4}-\d\d-\d\dT\d\d:\d\d:\d\d\.\d{3}[+-]\d{4}", re.ASCII)


def instant(text) -> datetime | None:
    return datetime.strptime(text, "%Y-%m-%dT%H:%M:%S.%f%z") if isinstance(text, str) and TIME.fullmatch(text) else None


def utc(at: datetime) -> datetime:
    return at.astimezone(timezone.utc) if at.tzinfo else at.replace(tzinfo=timezone.utc)


def arrival(row: dict) -> tuple:
    return row["fetched_at"], row["snapshot_id"], -row["ingested_at"].timestamp()


def issues(name: str) -> list[tuple[str, datetime, datetime | None, datetime]]:
    newest: dict[str, dict] = {}
    for x in pq.read_table(f"{data_dir(name)}/issue_snapshots.parquet").to_pylist():
        newest[x["issue_key"]] = max(newest.get(x["issue_key"], x), x, key=arrival)
    found = []
    for key, x in newest.items():
        fields = json.loads(x["doc"]).get("fields")
        fields = fields if isinstance(fields, dict) else {}
        if instant(fields.get("created")):
            found.append((key.rsplit("-", 1)[0], instant(fields["created"]), instant(fields.get("resolutiondate")), utc(x["fetched_at"])))
    return found


@pytest.mark.parametrize("name", ["odd", "sf0.01"])
def test_weekly_backlog_flow(spark, name):
    def week(at: datetime):
        day = utc(at).date()
        return day - timedelta(days=day.weekday())

    created, resolved, first, end = Counter(), Counter(), {}, None
    for project, start, done, fetched in issues(name):
        created[project, week(start)] += 1
        weeks = [week(start)]
        if done:
            resolved[project, week(done)] += 1
            weeks.append(week(done))
        first[project] = min([first.get(project, weeks[0]), *weeks])
        end = max([end or weeks[0], week(fetched), *weeks])
    expected = []
    for project, at in first.items():
        left = 0
        while at <= end:
            left += created[project, at] - resolved[project, at]
            expected.append((project, at, created[project, at], resolved[project, at], left))
            at += timedelta(days=7)
    assert sorted(tuple(x) for x in backlog.weekly_backlog_flow(spark, data_dir(name)).collect()) == sorted(expected)


@pytest.mark.parametrize("name", ["odd", "sf0.01"])
def test_open_share_by_age(spark, name):
    ages = defaultdict(list)
    for project, start, done, fetched in issues(name):
        if (done or fetched) >= start:
            ages[project].append((((done or fetched) - start).days, done is not None))
    expected = {}
    for project, rows in ages.items():
        share = 1.0
        for age in sorted({a for a, done in rows if done}):
            at_risk, done = sum(a >= age for a, _ in rows), sum(a == age and d for a, d in rows)
            share *= 1 - done / at_risk
            expected[project, age] = (at_risk, done, share)
    found = {(x.project, x.age_days): (x.at_risk, x.resolved, x.open_share) for x in backlog.open_share_by_age(spark, data_dir(name)).collect()}
    assert found.keys() == expected.keys()
    assert all(found[k][:2] == x[:2] and math.isclose(found[k][2], x[2], rel_tol=1e-9, abs_tol=1e-12) for k, x in expected.items())


@pytest.mark.parametrize("name", ["odd", "sf0.01"])
def test_missing_page_requests(spark, name):
    sets = defaultdict(list)
    for x in pq.read_table(f"{data_dir(name)}/responses.parquet").to_pylist():
        try:
            doc = json.loads(x["body"])
        except ValueError:
            continue
        if isinstance(doc, dict) and isinstance(doc.get("issues"), list) and all(type(doc.get(k)) is int for k in ("startAt", "maxResults")):
            sets[x["project"], x["fetch_run"]].append((x["fetched_at"], doc))
    latest = {}
    for (project, run), pages in sets.items():
        latest[project] = max(latest.get(project, (pages[0][0], -1)), (max(at for at, _ in pages), run))
    expected = set()
    for project, (_, run) in latest.items():
        docs = [doc for _, doc in sets[project, run]]
        step, total = min(x["maxResults"] for x in docs), max((x["total"] for x in docs if type(x.get("total")) is int), default=0)
        if step > 0:
            expected |= {(run, project, at) for at in range(0, total, step)} - {(run, project, x["startAt"]) for x in docs}
    found = export.missing_page_requests(spark, data_dir(name)).collect()
    assert {tuple(x)[:3] for x in found} == expected and len(found) == len(expected) > 0
    assert all(x.url.startswith(f"https://tracker.example/rest/api/2/search?jql=project%3D{x.project}+ORDER") for x in found)
    assert all(re.search(rf"&maxResults=\d+&startAt={x.start_at}$", x.url) for x in found)


def settings(content: bytes) -> dict[str, str]:
    lines = re.split("\r\n|\n|\r", content.decode("utf-8", errors="replace"))
    return dict(x.split("=", 1) for x in lines if "=" in x and not x.startswith("#"))


@pytest.mark.parametrize("name", ["odd", "sf0.01"])
def test_config_setting_changes(spark, name):
    files = defaultdict(list)
    for x in pq.read_table(f"{data_dir(name)}/remote_files.parquet").to_pylist():
        if x["kind"] == "file" and x["file_name"].lower().endswith(".cfg") and x["content"] is not None:
            files[x["remote_dir"], x["file_name"]].append((x["listed_at"], x["listing_id"], x["entry_id"], settings(x["content"])))
    expected = []
    for (folder, file), versions in files.items():
        versions.sort(key=lambda x: x[:3])
        for (*_, old), (_, listing, entry, new) in zip(versions, versions[1:]):
            for k in old.keys() | new.keys():
                if old.get(k) != new.get(k):
                    change = "added" if k not in old else "removed" if k not in new else "changed"
                    expected.append((entry, listing, folder, file, k, change, old.get(k), new.get(k)))
    found = [tuple(x) for x in filepull.config_setting_changes(spark, data_dir(name)).collect()]
    assert sorted(found, key=repr) == sorted(expected, key=repr) and expected


def test_repeated_and_odd_settings(spark):
    """Invented config lines."""
    text = b"a=1\r\n#b=2\rb==3 \n c = \xff\na=4\nnone\n=x"
    found = filepull.config_settings(spark.createDataFrame([(1, text)], "entry_id long, content binary")).collect()
    assert [(x.setting, x.value) for x in found] == [("a", "1"), ("b", "=3 "), (" c ", " \ufffd"), ("a", "4"), ("", "x")]
