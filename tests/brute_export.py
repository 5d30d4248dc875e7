"""A deliberately plain, row-by-row Python statement of the export rules, used only to check the
Spark jobs. It parses with the standard ``json`` module (a repeated member: the last wins)."""

from __future__ import annotations

import json
import re
from datetime import datetime

OPTION = "customfield_20100"
TIME_RE = re.compile(r"^[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}:[0-9]{2}\.[0-9]{3}[+-][0-9]{4}$")


def _reject_constant(name):
    raise ValueError(name)


def parse(text):
    try:
        return True, json.loads(text, parse_constant=_reject_constant)
    except (ValueError, TypeError):
        return False, None


def scan(body):
    """(usable, reason, total, issues list or None)."""
    ok, doc = parse(body)
    if not ok:
        return False, "invalid_json", None, None
    if not isinstance(doc, dict):
        return False, "root_not_object", None, None
    if "issues" in doc:
        v = doc["issues"]
        if v is None or isinstance(v, (bool, int, float)):
            return False, "issues_invalid", None, None
    total = doc.get("total")
    total = total if isinstance(total, int) and not isinstance(total, bool) else None
    issues = doc.get("issues")
    return True, None, total, issues if isinstance(issues, list) else None


def falsy(v):
    return v is None or v is False or v == "" or v == [] or v == {} or (
        isinstance(v, (int, float)) and not isinstance(v, bool) and v == 0)


def option_ok(fields):
    if OPTION not in fields:
        return True
    v = fields[OPTION]
    if falsy(v):
        return True
    return isinstance(v, list) and isinstance(v[0], dict)


def reason(e):
    if not isinstance(e, dict):
        return "not_object"
    if "key" not in e:
        return "key_absent"
    f = e.get("fields")
    if not isinstance(f, dict):
        return "fields_invalid"
    if "status" in f and not isinstance(f["status"], dict):
        return "status_invalid"
    if "assignee" in f and not isinstance(f["assignee"], dict):
        return "assignee_invalid"
    if not option_ok(f):
        return "option_invalid"
    return None


def text(v):
    if v is None:
        return ""
    if isinstance(v, bool):
        return "True" if v else "False"
    if isinstance(v, str):
        return v
    if isinstance(v, int):
        return str(v)
    return json.dumps(v, separators=(",", ":"), ensure_ascii=False)


def flat(project, e):
    f = e["fields"]

    def get(d, k, default):
        return text(d[k]) if k in d else default

    opt = f.get(OPTION)
    improvement = "Others" if falsy(opt) else get(opt[0], "value", "Others")
    return (project, text(e["key"]), get(f.get("status") or {}, "name", "No Status"),
            get(f.get("assignee") or {}, "displayName", "Unassigned"), get(f, "created", "No Created Date"),
            get(f, "summary", "No Summary"), improvement)


def instant(e):
    if not isinstance(e, dict) or not isinstance(e.get("fields"), dict):
        return None
    c = e["fields"].get("created")
    if not isinstance(c, str) or not TIME_RE.match(c):
        return None
    try:
        return datetime.strptime(c, "%Y-%m-%dT%H:%M:%S.%f%z").timestamp()
    except ValueError:
        return None


def export(responses, n=50):
    """responses: iterable of (response_id, fetch_run, project, body). Returns the export rows
    (fetch_run, project, rank, key, status, assignee, created, summary, improvement_type) and the
    rejected ranked candidates (fetch_run, project, response_id, pos, reason)."""
    groups = {}
    for rid, run, project, body in responses:
        usable, _, _, issues = scan(body)
        if not usable or issues is None:
            continue
        for pos, e in enumerate(issues):
            groups.setdefault((run, project), []).append((rid, pos, e))
    rows, rejected = [], []
    for (run, project), cands in groups.items():
        def sort_key(c):
            rid, pos, e = c
            t = instant(e)
            k = e.get("key") if isinstance(e, dict) else None
            k = k if isinstance(k, str) else None
            return (t is None, -(t or 0.0), k is None, _desc(k), rid, pos)
        ranked = sorted(cands, key=sort_key)[:n]
        for rank, (rid, pos, e) in enumerate(ranked, start=1):
            r = reason(e)
            if r is None:
                rows.append((run, project, rank) + flat(project, e)[1:])
            else:
                rejected.append((run, project, rid, pos, r))
    return rows, rejected


class _desc:
    """Sort helper: orders strings descending by code point."""

    def __init__(self, s):
        self.s = s

    def __lt__(self, other):
        if self.s is None or other.s is None:
            return False
        return self.s > other.s

    def __eq__(self, other):
        return self.s == other.s
