"""Sheet parsing and the summary merge against Python's csv module."""

from __future__ import annotations

import csv
import io
import re
from collections import Counter

import pyarrow.parquet as pq
import pytest

from landed import data_dir
from issueloom.plans import merge as M


def _sheets(name):
    t = pq.read_table(f"{data_dir(name)}/sheet_files.parquet", columns=["file_id", "file_name", "content"])
    return list(zip(*[t.column(c).to_pylist() for c in t.column_names]))


def _records(content: bytes):
    text = content.decode("utf-8", errors="replace")
    if content.startswith(b"\xef\xbb\xbf"):
        text = text[1:]
    out = []
    for rec in csv.reader(io.StringIO(text, newline="")):
        if rec:
            out.append([c.replace("\r\n", "\n").replace("\r", "\n") for c in rec])
    return out


def _pos(header):
    matches = [h for h in header if h.lower() == "summary"]
    if not matches:
        return None
    return len(header) - header[::-1].index(matches[0])


@pytest.mark.parametrize("name", ["odd", "sf0.01"])
def test_scan_sheet_csv_and_column_choice(spark, name):
    expected, expected_pos = [], []
    for fid, _, content in _sheets(name):
        recs = _records(content)
        if not recs:
            continue
        expected_pos.append((fid, _pos(recs[0])))
        for i, cells in enumerate(recs[1:], start=1):
            expected.append((fid, i, tuple(recs[0]), tuple(cells)))
    got = [(r.file_id, r.record_no, tuple(r.header), tuple(r.cells)) for r in M.scan_sheet_csv(spark, data_dir(name)).collect()]
    assert sorted(got) == sorted(expected)
    got_pos = [(r.file_id, r.column_pos) for r in M.select_column_ci(spark, data_dir(name)).collect()]
    assert sorted(got_pos, key=repr) == sorted(expected_pos, key=repr)


@pytest.mark.parametrize("name", ["odd", "sf0.01"])
def test_merge_and_counts(spark, name):
    t = pq.read_table(f"{data_dir(name)}/exported_issues.parquet", columns=["summary"])
    expected = Counter((s if s is not None else "", "exported_issues") for s in t.column("summary").to_pylist())
    labels = Counter({"exported_issues": 0})
    for fid, fname, content in _sheets(name):
        label = re.sub(r"(?i)\.csv$", "", fname)
        labels[label] += 0
        recs = _records(content)
        if not recs:
            continue
        pos = _pos(recs[0])
        for cells in recs[1:]:
            value = cells[pos - 1] if pos is not None and len(cells) >= pos else ""
            expected[(value, label)] += 1
    got = Counter((r.summary, r.source) for r in M.merge_summaries(spark, data_dir(name)).collect())
    assert got == expected
    per_source = Counter()
    for (_, label), n in expected.items():
        per_source[label] += n
    want = {label: per_source.get(label, 0) for label in labels}
    want["total"] = sum(expected.values())
    assert {r.source: r.rows for r in M.source_counts(spark, data_dir(name)).collect()} == want


@pytest.mark.parametrize("name", ["odd", "sf0.01"])
def test_sheet_header_audit(spark, name):
    got = {r.file_id: r for r in M.sheet_header_audit(spark, data_dir(name)).collect()}
    for fid, _, content in _sheets(name):
        recs = _records(content)
        header = recs[0] if recs else []
        r = got[fid]
        assert list(r.header) == header
        assert r.column_pos == (_pos(header) if header else None)
        assert r.records == max(len(recs) - 1, 0)
        assert r.short_records == sum(len(x) < len(header) for x in recs[1:])
        assert r.bom == content.startswith(b"\xef\xbb\xbf")
        lowered = [h.lower() for h in header]
        assert r.case_clash == (len(set(lowered)) < len(lowered))


def test_parser_dialect_cases():
    # Made-up sheet bytes covering quoting, line endings, blank lines and a byte-order mark.
    from issueloom.sources.sheets import _sheet_parser

    parse = _sheet_parser()
    recs, endings, bom = parse(b'\xef\xbb\xbfid,Summary\r\n1,"a, b"\r\n\r\n2,"say ""hi"" "\r\n3,"x\r\ny"\n4')
    assert bom and endings == {"\r\n", "\n"}
    assert recs == [["id", "Summary"], ["1", "a, b"], ["2", 'say "hi" '], ["3", "x\ny"], ["4"]]
    assert parse(b"") == ([], set(), False)
    assert parse(b"h\rv")[0] == [["h"], ["v"]]
    assert parse(b"a,\n")[0] == [["a", ""]]
