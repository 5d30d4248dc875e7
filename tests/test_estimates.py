"""Estimates, samples and models against exact answers and their stated bounds."""

from __future__ import annotations

import itertools
import math
import random
import re
import unicodedata
from collections import Counter, defaultdict
from datetime import datetime

import duckdb
import pytest

from landed import data_dir
from issueloom.plans import estimates as Q
from issueloom.plans.exportlog import LATEST_ISSUE_STATE_SQL


def _log(name):
    con = duckdb.connect()
    return con.sql(f"SELECT * FROM read_parquet('{data_dir(name)}/exported_issues.parquet')").fetchall(), con


def _state(name):
    con = duckdb.connect()
    con.execute(f"CREATE VIEW exported_issues AS SELECT * FROM read_parquet('{data_dir(name)}/exported_issues.parquet')")
    rel = con.sql(LATEST_ISSUE_STATE_SQL)
    cols = [d[0] for d in rel.description]
    return [dict(zip(cols, r)) for r in rel.fetchall()]


@pytest.mark.parametrize("name", ["odd", "sf0.01"])
def test_distinct_assignees_within_bound(spark, name):
    rows, _ = _log(name)
    exact = defaultdict(set)
    for r in rows:
        if r[5] is not None:
            exact[r[2]].add(r[5])
    got = {r.project: r.assignees for r in Q.approx_distinct_assignees(spark, data_dir(name)).collect()}
    for project, names in exact.items():
        assert abs(got[project] - len(names)) <= 0.05 * len(names)


@pytest.mark.parametrize("name", ["odd", "sf0.01"])
def test_length_quantiles_within_rank_bound(spark, name):
    rows, _ = _log(name)
    lengths = defaultdict(list)
    for r in rows:
        if r[7] is not None:
            lengths[r[2]].append(len(r[7]))
    for r in Q.approx_summary_length_quantiles(spark, data_dir(name)).collect():
        values = sorted(lengths[r.project])
        n = len(values)
        assert r.rows == n
        for q, v in ((0.5, r.p50), (0.9, r.p90), (0.99, r.p99)):
            positions = [i for i, x in enumerate(values) if x == v]
            assert positions and min(abs(p - q * n) for p in positions) <= 0.01 * n + 1


@pytest.mark.parametrize("name", ["odd", "sf0.01"])
def test_top_assignees_within_bound(spark, name):
    rows, _ = _log(name)
    counts = defaultdict(Counter)
    for r in rows:
        if r[5] is not None:
            counts[r[2]][r[5]] += 1
    got = defaultdict(list)
    for r in Q.approx_top_assignees(spark, data_dir(name)).collect():
        got[r.project].append(r)
    for project, c in counts.items():
        n = sum(c.values())
        ordered = sorted(c.values(), reverse=True)
        c10 = ordered[min(9, len(ordered) - 1)]
        returned = {r.assignee for r in got[project]}
        assert len(got[project]) <= 10
        for r in got[project]:
            assert c[r.assignee] >= c10 - 0.001 * n and abs(r.rows_est - c[r.assignee]) <= 0.001 * n
        for person, k in c.items():
            if k > c10 + 0.001 * n:
                assert person in returned


@pytest.mark.parametrize("name", ["odd", "sf0.01"])
def test_sample_size_and_rows(spark, name):
    state = {r["key"]: r for r in _state(name)}
    per_project = Counter(r["project"] for r in state.values())
    got = Q.sample_issues_per_project(spark, data_dir(name)).collect()
    assert len({r.key for r in got}) == len(got)
    sampled = Counter()
    for r in got:
        s = state[r.key]
        assert (r.project, r.status, r.assignee, r.summary) == (s["project"], s["status"], s["assignee"], s["summary"])
        sampled[r.project] += 1
    for project, n in per_project.items():
        assert abs(sampled[project] - 0.1 * n) <= 3 * math.sqrt(0.09 * n) + 1
    again = {r.key for r in Q.sample_issues_per_project(spark, data_dir(name)).collect()}
    assert again == {r.key for r in got}


@pytest.mark.parametrize("name", ["odd", "sf0.01"])
def test_name_variants_exact(spark, name):
    rows, _ = _log(name)
    groups, counts = defaultdict(set), Counter()
    for r in rows:
        a = r[5]
        if a is not None:
            norm = " ".join(unicodedata.normalize("NFKC", a).casefold().split())
            groups[norm].add(a)
            counts[norm] += 1
    expected = {k: (sorted(v), counts[k]) for k, v in groups.items() if len(v) >= 2}
    got = {r.norm: (list(r.spellings), r.rows) for r in Q.assignee_name_variants(spark, data_dir(name)).collect()}
    assert got == expected


def _tokens(s):
    return set(re.findall(r"[^\W_]+", (s or "").casefold()))


def test_summary_tokens_are_case_folded(spark):
    rows = spark.createDataFrame([("Größe 12",), ("GRÖSSE-12",), (None,)], "summary string")
    found = [r[0] for r in rows.select(Q.summary_tokens(rows["summary"])).collect()]
    assert found == [["grösse", "12"], ["grösse", "12"], None]


@pytest.mark.parametrize("name", ["odd", "sf0.01"])
def test_near_duplicates_precision_and_recall(spark, name):
    by_project = defaultdict(list)
    for r in _state(name):
        t = _tokens(r["summary"])
        if t:
            by_project[r["project"]].append((r["key"], t))
    truth = {}
    for project, items in by_project.items():
        for i in range(len(items)):
            for j in range(i + 1, len(items)):
                (ka, ta), (kb, tb) = items[i], items[j]
                if ta != tb:
                    sim = len(ta & tb) / len(ta | tb)
                    if sim >= 0.8:
                        truth[tuple(sorted((ka, kb)))] = sim
    got = {(r.key_a, r.key_b): r.similarity for r in Q.summary_near_duplicates(spark, data_dir(name)).collect()}
    for pair, sim in got.items():
        assert pair in truth and math.isclose(sim, truth[pair])
    assert len(set(got) & set(truth)) >= 0.9 * len(truth)


@pytest.mark.parametrize("name", ["sf0.01"])
def test_classifier_beats_majority(spark, name):
    state = [r for r in _state(name) if r["improvement_type"] in ("PERF", "QUAL", "Others")]
    train = Counter(r["improvement_type"] for r in state if not r["key"].endswith("0"))
    truth = {r["key"]: r["improvement_type"] for r in state if r["key"].endswith("0")}
    majority = train.most_common(1)[0][0]
    got = {r.key: r.predicted for r in Q.predict_improvement_type(spark, data_dir(name)).collect()}
    assert set(got) == set(truth)
    acc = sum(got[k] == v for k, v in truth.items()) / len(truth)
    base = sum(v == majority for v in truth.values()) / len(truth)
    assert acc >= base + 0.10


def test_topic_clusters_cover_every_issue(spark, tables):
    got = Q.summary_topic_clusters(spark, data_dir("sf0.01")).collect()
    assert sum(r.issues for r in got) == len(_state("sf0.01"))
    assert all(0 < len(r.top_words) <= 5 for r in got)


def test_near_duplicates_compare_few_pairs(spark, tmp_path):
    """Summaries made up for this test, from few words: most share two or three, and hardly any four."""
    words, chance, at = [f"w{i}" for i in range(24)], random.Random(5), datetime(2024, 1, 1)
    sets = [frozenset(chance.sample(words, chance.choice([4, 5, 6, 9, 10, 11, 12, 13]))) for _ in range(500)]
    sets += [s - {min(s)} for s in sets[:60]] + [s - {min(s)} | {"other"} for s in sets[60:120]]
    long = frozenset(f"v{i}" for i in range(40))
    sets += [long, long - {"v1", "v2", "v3"}, long - {f"v{i}" for i in range(9)}]
    rows = [(1, at, "P", f"P-{i}", "Open", None, None, " ".join(sorted(s)), None) for i, s in enumerate(sets)]
    spark.createDataFrame(rows, "export_run long, exported_at timestamp, project string, key string, status string, assignee string, "
                          "created string, summary string, improvement_type string").write.parquet(f"{tmp_path}/exported_issues.parquet")
    for threshold in (0.5, 0.8):
        truth = {}
        for (i, a), (j, b) in itertools.combinations(enumerate(sets), 2):
            if a != b and len(a & b) >= threshold * len(a | b):
                truth[tuple(sorted((f"P-{i}", f"P-{j}")))] = len(a & b) / len(a | b)
        found = Q.summary_near_duplicates(spark, str(tmp_path), threshold).collect()
        assert {(r.key_a, r.key_b): r.similarity for r in found} == truth and len(found) == len(truth)
    # a set of few tokens is never looked up by a single one, which many others have
    choices, above = Q._meeting_places(0.8)
    assert above == 30 and min(len(places) for n, _, _, places in choices if n <= 8) == 4
