"""Collocations against counts of all phrases of short invented texts."""

from __future__ import annotations

import random
import re
from collections import Counter

from issueloom.llm import phrases


def brute_collocations(rows, least: int, covered: int) -> dict[tuple[str, str], tuple[int, ...]]:
    counts: dict[str, Counter] = {}
    for lang, text in rows:
        found = counts.setdefault(lang or "und", Counter())
        for piece in re.split(r"[.,;:!?\x0A-\x0D]", (text or "").translate({65 + i: 97 + i for i in range(26)})):
            words = re.findall(r"[^\x20\x09]+", piece)
            found[()] += len(words)
            found.update(tuple(words[i: i + n]) for n in range(1, 5) for i in range(len(words) - n + 1))
    expected = {}
    for lang, f in counts.items():
        candidates = {p: a for p, a in f.items() if len(p) > 1 and a >= least}
        for p, a in candidates.items():
            around = [q for q in candidates if len(q) > len(p) and any(q[i: i + len(p)] == p for i in range(len(q)))]
            if not any(100 * f[q] >= covered * a for q in around):
                score, _, left, right = min((2000000 * a // (f[p[:k]] + f[p[k:]]), k, f[p[:k]], f[p[k:]]) for k in range(1, len(p)))
                expected[lang, " ".join(p)] = (a, left, right, f[()], score)
    return expected


def texts(count: int) -> list[tuple[str | None, str]]:
    chance = random.Random(5)
    words = ["Über", "the", "of", "New", "york", "\x1f", "x\x85y", "a", "b", "c"]
    marks = [" ", " ", " ", " ", "\t", "  ", ". ", ",", "\n", "\x0b"]
    return [(chance.choice(["en", "de", None, "und"]),
             "".join(chance.choice(["New York City", "b b", *words]) + chance.choice(marks) for _ in range(chance.randint(0, 60))))
            for _ in range(count)]


def test_collocations_equal_brute_force(spark):
    rows = [*texts(150), ("en", None), ("en", ""), ("fr", "  ..  "), ("en", "one phrase in a long text " * 500)]
    table = spark.createDataFrame([(*x, 1, "y") for x in rows], "lang string, text string, n long, phrase string").repartition(3)
    found = phrases.find_collocations(table, min_count=5, covered_percent=80).collect()
    expected = brute_collocations(rows, 5, 80)
    assert len(expected) > 50
    assert {(x.lang, x.phrase): (x.a, x.l, x.r, x.n, x.score) for x in found} == expected and len(found) == len(expected)


def test_runs_let_through_by_mistake_change_nothing(spark, monkeypatch):
    rows = texts(60)
    monkeypatch.setattr(phrases, "frequent_runs", lambda *_: phrases.np.full(phrases.FILTER_BITS // 32, 2**32 - 1, phrases.np.uint32))
    found = phrases.find_collocations(spark.createDataFrame(rows, "lang string, text string"), min_count=5).collect()
    assert {(x.lang, x.phrase): (x.a, x.l, x.r, x.n, x.score) for x in found} == brute_collocations(rows, 5, 80)


def test_no_documents(spark, odd_documents):
    table = odd_documents.selectExpr("CAST(NULL AS STRING) lang", "text")
    assert phrases.find_collocations(table.limit(0)).count() == 0
    assert {x.lang for x in phrases.find_collocations(table, min_count=5).collect()} == {"und"}


def test_ranks(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(phrases, "PHRASES_PER_LANG", 7)
    rows = texts(60) * 8
    spark.createDataFrame(rows, "lang string, text string").write.parquet(f"{tmp_path}/documents.parquet")
    expected = brute_collocations(rows, 30, 80)
    found = phrases.strongest_collocations(spark, str(tmp_path)).collect()
    for lang in ("en", "de", "und"):
        best = sorted((-x[4], -x[0], phrase.encode()) for (of, phrase), x in expected.items() if of == lang)[:7]
        assert [(-x.score, -x.a, x.phrase.encode()) for x in sorted(found, key=lambda x: x.rank) if x.lang == lang] == best and len(best) == 7
