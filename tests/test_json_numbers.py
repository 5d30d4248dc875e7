"""Numbers and depths that JSON allows and parsers often don't. All documents are made up."""

from __future__ import annotations

import json

from issueloom.operators import issues, responses
from issueloom.plans import snapshots
from issueloom.sources.tables import use_json_rules

LONG = "1" * 40


def test_numbers_are_exported_as_written(spark):
    use_json_rules(spark)

    def issue(number: str) -> str:
        return (f'{{"key": {number}, "fields": {{"summary": {number}, "created": {number}, "status": {{"name": "x"}}, "status": {{"name": {number}}},'
                f'"assignee": {{"displayName": {number}}}, "opt": [{{"value": {number}}}]}}}}')

    numbers = [LONG, "-" + LONG, "1.0", "7", "123456789012345678901234567890", "-0.5"]
    body = f'{{"issues": [3, "a, 1.5", {", ".join(map(issue, numbers))}], "total": 2.5}}'
    plain = f'{{"issues": [{issue("12")}]}}'
    table = spark.createDataFrame([(1, 1, "P", body), (2, 1, "P", plain)], "response_id long, fetch_run long, project string, body string")
    elements = responses.explode_elements(responses.parse_responses(table), ["response_id", "fetch_run", "project"])
    found = {(x.response_id, x.pos): tuple(x)[3:] for x in issues.flatten_issues(elements, "opt").collect()}
    assert found == {(1, i + 2): (n,) * 6 for i, n in enumerate(numbers)} | {(2, 0): ("12",) * 6}
    options = {x.pos: x.improvement_type for x in issues.first_option(elements.where("response_id = 1"), "opt").collect()}
    assert options == {i + 2: n for i, n in enumerate(numbers)}


def test_members_are_found_at_any_depth_and_beside_any_number(spark, tmp_path):
    deep = '{"a":' * 100_000 + '{"status":"Open"}' + "}" * 100_000
    docs = [deep, deep[:-1], f'{{"n": {"9" * 5000}, "status": "Done"}}', "[" * 100_000, json.dumps({"x": ["Open"], "y": {"z": "Open"}})]
    spark.createDataFrame(list(enumerate(docs)), "snapshot_id long, doc string").write.parquet(f"{tmp_path}/issue_snapshots.parquet")
    found = snapshots.find_keys(spark, str(tmp_path)).collect()
    assert sorted((x.snapshot_id, x.ordinal, x.key) for x in found) == [(0, 0, "status"), (2, 0, "status"), (4, 0, "z")]
