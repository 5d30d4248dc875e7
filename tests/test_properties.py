"""Properties of the export over generated issue elements, and checks of the physical plans."""

from __future__ import annotations

import json
import os
import tempfile

import pyarrow as pa
import pyarrow.parquet as pq
from hypothesis import HealthCheck, Phase, given, settings
from hypothesis import strategies as st

from brute_export import export as brute_export
from brute_export import flat, reason, scan
from landed import data_dir
from issueloom.plans import export, exportlog

OPTION = "customfield_20100"
scalars = st.one_of(st.none(), st.booleans(), st.integers(-5, 5), st.text(max_size=4),
                    st.sampled_from(["", "0", "Open", "No Status"]))
values = st.recursive(scalars, lambda inner: st.one_of(st.lists(inner, max_size=2),
                                                        st.dictionaries(st.sampled_from(["name", "value", "x"]), inner, max_size=2)),
                      max_leaves=4)
created = st.one_of(values, st.sampled_from(["2024-03-03T09:00:00.000+0800", "2024-03-03T09:00:00.000-0530",
                                             "2023-02-30T09:00:00.000+0800", "No Created Date"]))
option = st.one_of(values, st.lists(st.fixed_dictionaries({}, optional={"value": values}), min_size=1, max_size=2))
fields = st.fixed_dictionaries({}, optional={
    "summary": values, "created": created, OPTION: option,
    "status": st.one_of(values, st.fixed_dictionaries({}, optional={"name": values})),
    "assignee": st.one_of(values, st.fixed_dictionaries({}, optional={"displayName": values})),
})
element = st.one_of(values, st.fixed_dictionaries({}, optional={
    "key": st.one_of(st.none(), st.integers(0, 9), st.sampled_from(["A-1", "A-2", "B-7"])),
    "fields": st.one_of(values, fields)}))


def _write(rows) -> str:
    d = tempfile.mkdtemp(prefix="run-")
    table = pa.table({
        "response_id": pa.array([r[0] for r in rows], pa.int64()),
        "fetch_run": pa.array([r[1] for r in rows], pa.int64()),
        "project": pa.array([r[2] for r in rows], pa.string()),
        "fetched_at": pa.array([0] * len(rows), pa.timestamp("us", tz="UTC")),
        "body": pa.array([r[3] for r in rows], pa.string()),
    })
    pq.write_table(table, os.path.join(d, "responses.parquet"))
    return d


def _by_value(row):
    """Compact JSON texts compared by parsed value: object members may come in any order."""
    out = []
    for v in row:
        if isinstance(v, str) and v[:1] in ("{", "["):
            try:
                v = ("json", json.dumps(json.loads(v), sort_keys=True))
            except ValueError:
                pass
        out.append(v)
    return tuple(out)


@settings(max_examples=12, deadline=None, suppress_health_check=list(HealthCheck),
          phases=(Phase.explicit, Phase.reuse, Phase.generate))
@given(st.lists(st.lists(element, max_size=6), min_size=1, max_size=4), st.integers(1, 3))
def test_generated_elements_follow_the_rules(spark, responses, n):
    # Made-up responses built from generated elements, some sharing a fetch run and project.
    rows = [(i + 1, 1 + i % 2, "P", json.dumps({"total": len(els), "issues": els})) for i, els in enumerate(responses)]
    tables = _write(rows)
    expected_flat, expected_rej = set(), set()
    for rid, _, project, body in rows:
        _, _, _, issues = scan(body)
        for pos, e in enumerate(issues):
            r = reason(e)
            if r is None:
                expected_flat.add((rid, pos) + flat(project, e))
            else:
                expected_rej.add((rid, pos, project, r))
    assert {_by_value(r) for r in export.flatten_issues(spark, tables).collect()} == {_by_value(r) for r in expected_flat}
    assert {tuple(r) for r in export.split_invalid_issues(spark, tables).collect()} == expected_rej
    got = sorted((_by_value(r) for r in export.export_issues(spark, tables, n=n).collect()), key=repr)
    assert got == sorted((_by_value(r) for r in brute_export(rows, n)[0]), key=repr)


def _physical(df) -> str:
    df.write.format("noop").mode("overwrite").save()
    return df._jdf.queryExecution().executedPlan().toString()


def test_export_plan_limits_before_the_shuffle_and_stays_in_the_jvm(spark):
    plan = _physical(export.export_issues(spark, data_dir("sf0.01")))
    assert "WindowGroupLimit" in plan and "Partial" in plan
    assert "Python" not in plan
    optimized = export.export_issues(spark, data_dir("sf0.01"))._jdf.queryExecution().optimizedPlan().toString()
    assert optimized.count("parseJson") == 1


def test_latest_per_project_uses_partial_limit(spark):
    plan = _physical(exportlog.latest_per_project(spark, data_dir("sf0.01")))
    assert "WindowGroupLimit" in plan


def test_results_do_not_depend_on_partitioning(spark):
    base = sorted(tuple(r) for r in export.export_issues(spark, data_dir("odd")).collect())
    spark.conf.set("spark.sql.shuffle.partitions", "3")
    try:
        again = sorted(tuple(r) for r in export.export_issues(spark, data_dir("odd")).collect())
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", "8")
    assert again == base
