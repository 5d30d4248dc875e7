"""The continuous export follows late responses, also when they leave a run without issues."""

from __future__ import annotations

import json

from issueloom.operators.responses import parse_responses
from issueloom.plans.export import export_from_parsed, ranked_candidates
from issueloom.streaming.export import read_export_stream, read_rejected_issues, start_export_stream

OPTION = "customfield_1"


def _response(number: int, run: int, project: str | None, *issues: tuple[str | None, int]) -> tuple:
    """A made-up search response; an issue without a key is malformed."""
    rows = [{"fields": {"created": f"2024-01-{day:02d}T00:00:00.000+0000", "summary": f"s{number}"}} | ({"key": key} if key else {})
            for key, day in issues]
    return number, run, project, json.dumps({"issues": rows})


def _rows(df) -> list:
    return sorted(df.collect(), key=str)


def test_late_responses_replace_earlier_results(spark, tmp_path):
    landing, out, checkpoint = (str(tmp_path / x) for x in ("landing", "out", "checkpoint"))
    batches = [
        [_response(1, 1, "A", ("A-1", 1)), _response(2, 2, "B", (None, 1)), _response(3, 3, None, ("C-1", 5), ("C-2", 4))],
        [_response(4, 1, "A", (None, 9)), _response(5, 2, "B", ("B-1", 9)), _response(6, 3, None, ("C-3", 1))],
    ]
    for rows in batches:
        landed = spark.createDataFrame(rows, "response_id long, fetch_run long, project string, body string")
        landed.coalesce(1).write.mode("append").parquet(landing)
        start_export_stream(spark, landing, out, checkpoint, OPTION, n=1, until_done=True)
        parsed = parse_responses(spark.read.parquet(landing))
        issues, rejected = read_export_stream(spark, out), read_rejected_issues(spark, out)
        assert _rows(issues) == _rows(export_from_parsed(parsed, OPTION, 1))
        assert _rows(rejected) == _rows(ranked_candidates(parsed, OPTION, 1).where("reason IS NOT NULL").select(*rejected.columns))
    assert [x.key for x in _rows(issues)] == ["B-1", "C-1"]
    assert [x.response_id for x in _rows(rejected)] == [4]
