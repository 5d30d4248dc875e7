"""Spark jobs against independent DuckDB statements of their results."""

from __future__ import annotations

import pytest

from compare import assert_same_rows, duck, rows_of_spark, rows_of_sql
from landed import data_dir
from issueloom.plans import export as E
from issueloom.plans import exportlog as X
from issueloom.plans import filepull as P
from issueloom.plans import snapshots as S

CASES = [
    ("latest_issue_state", X.latest_issue_state, X.LATEST_ISSUE_STATE_SQL),
    ("dedupe_exported_issues", X.dedupe_exported_issues, X.DEDUPE_EXPORTED_ISSUES_SQL),
    ("doubled_appends", X.doubled_appends, X.DOUBLED_APPENDS_SQL),
    ("status_counts_per_project", X.status_counts_per_project, X.STATUS_COUNTS_PER_PROJECT_SQL),
    ("assignee_open_load", X.assignee_open_load, X.ASSIGNEE_OPEN_LOAD_SQL),
    ("improvement_type_share", X.improvement_type_share, X.IMPROVEMENT_TYPE_SHARE_SQL),
    ("weekly_created_counts", X.weekly_created_counts, X.WEEKLY_CREATED_COUNTS_SQL),
    ("resolution_from_exports", X.resolution_from_exports, X.RESOLUTION_FROM_EXPORTS_SQL),
    ("run_over_run_status_changes", X.run_over_run_status_changes, X.RUN_OVER_RUN_STATUS_CHANGES_SQL),
    ("new_keys_per_run", X.new_keys_per_run, X.NEW_KEYS_PER_RUN_SQL),
    ("dropped_from_window", X.dropped_from_window, X.DROPPED_FROM_WINDOW_SQL),
    ("created_parse_audit", X.created_parse_audit, X.CREATED_PARSE_AUDIT_SQL),
    ("key_project_mismatch", X.key_project_mismatch, X.KEY_PROJECT_MISMATCH_SQL),
    ("issue_number_gaps", X.issue_number_gaps, X.ISSUE_NUMBER_GAPS_SQL),
    ("project_activity_rank", X.project_activity_rank, X.PROJECT_ACTIVITY_RANK_SQL),
    ("status_mix_per_run", X.status_mix_per_run, X.STATUS_MIX_PER_RUN_SQL),
    ("repeated_summaries", X.repeated_summaries, X.REPEATED_SUMMARIES_SQL),
    ("latest_per_project", X.latest_per_project, X.LATEST_PER_PROJECT_SQL),
    ("order_newest", X.order_newest, X.ORDER_NEWEST_SQL),
    ("filter_projects", X.filter_projects, X.FILTER_PROJECTS_SQL),
]
CASES += list(P.SQL_STATEMENTS)
CASES += [
    ("build_search_requests", E.build_search_requests, E.BUILD_SEARCH_REQUESTS_SQL),
    ("snapshot_dedupe", S.snapshot_dedupe, S.SNAPSHOT_DEDUPE_SQL),
]


@pytest.mark.parametrize("dataset", ["odd", "sf0.01"])
@pytest.mark.parametrize("name,job,sql", CASES, ids=[c[0] for c in CASES])
def test_job_matches_sql_statement(spark, dataset, name, job, sql):
    tables = data_dir(dataset)
    df = job(spark, tables)
    expected = rows_of_sql(duck(tables), sql, df.columns)
    assert_same_rows(rows_of_spark(df), expected)
