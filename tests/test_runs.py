"""The writing jobs: repeat and restart rules of each destination."""

from __future__ import annotations

import os
import shutil
import tempfile
from datetime import datetime

import pytest

from landed import data_dir
from issueloom.plans import export, filepull, merge, runs


def _scratch():
    return tempfile.mkdtemp(prefix="run-")


def test_issue_export_feeds_append_and_reruns_replace(spark):
    out = _scratch()
    tables = data_dir("odd")
    expected = export.export_issues(spark, tables).count()
    runs.run_issue_export(spark, tables, out, "f1")
    assert runs.read_issue_export(spark, out).count() == expected
    runs.run_issue_export(spark, tables, out, "f1")
    assert runs.read_issue_export(spark, out).count() == expected
    runs.run_issue_export(spark, tables, out, "f2")
    assert runs.read_issue_export(spark, out).count() == 2 * expected
    assert spark.read.parquet(os.path.join(out, "rejected_issues")).count() > 0


def test_summary_merge_checks_inputs_first(spark):
    out = os.path.join(_scratch(), "merged")
    counts = {r.source: r.rows for r in runs.run_summary_merge(spark, data_dir("odd"), out).collect()}
    written = spark.read.option("header", True).option("multiLine", True).option("escape", '"').csv(out)
    assert written.columns == ["summary", "source"]
    assert written.count() == counts["total"] == merge.merge_summaries(spark, data_dir("odd")).count()
    partial = _scratch()
    # A tables folder with the export log but without the sheets.
    shutil.copy(os.path.join(data_dir("odd"), "exported_issues.parquet"), partial)
    before = sorted(os.listdir(out))
    with pytest.raises(FileNotFoundError):
        runs.run_summary_merge(spark, partial, out)
    assert sorted(os.listdir(out)) == before


def test_captured_export(spark, tmp_path):
    tables = data_dir("sf0.1")
    report = runs.run_captured_export(spark, tables, str(tmp_path), "f1")
    expected = export.export_captured_issues(spark, tables).select("project", "key", "summary")
    written = runs.read_issue_export(spark, str(tmp_path)).select("project", "key", "summary")
    assert sorted(written.collect()) == sorted(expected.collect())
    assert spark.read.parquet(f"{tmp_path}/rejected_responses").where("reason = 'no_payload'").count() > 0
    rejected = spark.read.parquet(f"{tmp_path}/rejected_issues").count()
    assert (written.count(), rejected) == tuple(report.selectExpr("sum(accepted)", "sum(rejected)").first())


def listings(spark, folder, *rows):
    """An invented table of listed files, (listing, directory, file name, kind)."""
    spark.createDataFrame([(n, listing, datetime(2024, 1, listing), where, name, kind, datetime(2024, 1, 1), b"x" if kind == "file" else None)
                           for n, (listing, where, name, kind) in enumerate(rows)],
                          "entry_id long, listing_id long, listed_at timestamp, remote_dir string, file_name string, kind string,"
                          "modified_at timestamp, content binary").write.mode("overwrite").parquet(f"{folder}/remote_files.parquet")


@pytest.mark.parametrize("rule", ["exists", "non_empty"])
def test_directories_are_pulled_once(spark, tmp_path, rule):
    dest = f"{tmp_path}/pulled"
    first = [(1, "/a b", "x", "file"), (1, "/a_b", "x", "file"), (1, "/a%2Fb", "y", "file"), (1, "/a/b", "y", "file"), (2, "/empty", "sub", "dir")]
    listings(spark, tmp_path, *first)
    assert runs.run_file_pull(spark, str(tmp_path), dest, rule).count() == 4
    assert len([x for x in os.listdir(dest) if x.startswith("dest=")]) == 4
    listings(spark, tmp_path, *first, (3, "/a b", "z", "file"), (3, "/new", "z", "file"), (4, "/empty", "late", "file"))
    again = {x.remote_dir for x in runs.run_file_pull(spark, str(tmp_path), dest, rule).collect()}
    assert again == ({"/new"} if rule == "exists" else {"/new", "/empty"})
    assert runs.run_file_pull(spark, str(tmp_path), dest, rule).count() == 0
    assert spark.read.parquet(dest).count() == 4 + len(again)


def test_a_stopped_pull_is_repeated(spark, tmp_path, monkeypatch):
    """The run stops after some files are written and before it records that it is done."""
    dest = f"{tmp_path}/pulled"
    listings(spark, tmp_path, (1, "/a", "x", "file"), (1, "/b", "x", "file"))
    with monkeypatch.context() as patched:
        patched.setattr(runs, "_load", lambda files, folder, _, root: files.where("dest = '/a'").write.partitionBy(folder).parquet(root))
        runs.run_file_pull(spark, str(tmp_path), dest)
    assert spark.read.parquet(dest).count() == 1
    assert runs.run_file_pull(spark, str(tmp_path), dest).count() == 2 == spark.read.parquet(dest).count()


def test_pulled_tables(spark):
    for rule, job in (("exists", filepull.pull_remote_files), ("non_empty", filepull.pull_remote_files_retry)):
        dest = os.path.join(_scratch(), "pulled")
        expected = job(spark, data_dir("odd")).count()
        assert runs.run_file_pull(spark, data_dir("odd"), dest, rule).count() == expected == spark.read.parquet(dest).count()


def test_incremental_pull_resumes(spark):
    tables = data_dir("odd")
    dest = os.path.join(_scratch(), "copies")
    total = filepull.incremental_file_pull(spark, tables).count()
    assert runs.run_incremental_pull(spark, tables, dest).count() == total
    assert runs.run_incremental_pull(spark, tables, dest).count() == 0
    assert spark.read.parquet(dest).count() == total


def test_state_upsert_is_repeatable(spark):
    root = os.path.join(_scratch(), "state")
    a = sorted(tuple(r) for r in runs.run_state_upsert(spark, data_dir("odd"), root, 1).collect())
    b = sorted(tuple(r) for r in runs.run_state_upsert(spark, data_dir("odd"), root, 1).collect())
    assert a == b and len({r[0] for r in a}) == len(a)
    assert sorted(tuple(r) for r in runs.run_state_upsert(spark, data_dir("odd"), root, 2).collect()) == a
    assert spark.read.parquet(root).count() == len(a)  # the second version adds nothing


def test_current_state_table_is_bucketed_by_key(spark):
    path = os.path.join(_scratch(), "state_table")
    table = runs.run_current_state(spark, data_dir("odd"), "issue_state_test", path, buckets=4)
    assert table.count() == table.select("key").distinct().count()
    plan = table.groupBy("key").count()._jdf.queryExecution().executedPlan().toString()
    assert "Exchange" not in plan
