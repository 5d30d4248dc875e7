"""Periodic runs against a search over all periods of short invented texts."""

from __future__ import annotations

import hashlib
import random

import numpy as np
import pytest

from issueloom.llm import periods


def brute_runs(words: list[str], least: int = 12) -> list[tuple[int, int, int]]:
    """(start, period, length) of every run, trying each period from the smallest up."""
    found: dict[tuple[int, int], int] = {}
    for q in range(1, len(words) // 2 + 1):
        start = 0
        for i in range(len(words) - q + 1):
            if i == len(words) - q or words[i] != words[i + q]:
                if i + q - start >= max(least, 2 * q):
                    found.setdefault((start, i + q), q)
                start = i + 1
    return sorted((a, q, b - a) for (a, b), q in found.items())


def collapsed(words: list[str], runs: list[tuple[int, int, int]]) -> str:
    gone = {i for start, q, length in runs for i in range(start + q, start + length)}
    return " ".join(x for i, x in enumerate(words) if i not in gone)


def periodic_words(chance: random.Random) -> list[str]:
    """Pieces that repeat one to nine times, some within each other, from a small alphabet."""
    words: list[str] = []
    for _ in range(chance.randint(1, 6)):
        piece = [chance.choice("abc") for _ in range(chance.choice([1, 2, 3, 5, 8, 30]))]
        words += piece * chance.randint(1, 9) + piece[: chance.randint(0, len(piece))]
        if chance.random() < 0.3:
            words += words[-chance.randint(1, len(words)):]
    return words


@pytest.fixture(scope="module")
def texts():
    chance = random.Random(3)
    rows = {n: periodic_words(chance) for n in range(150)}
    rows |= {200: [], 201: ["x"] * 11, 202: ["x"] * 12, 203: ["x"] * 900, 204: ["ab", "a"] * 200 + ["c"] + ["ab", "a"] * 200,
             205: [f"w{i % 611}" for i in range(1300)], 206: [f"w{i}" for i in range(500)] * 2}
    return rows


@pytest.mark.parametrize("tile_words", [16, periods.TILE_WORDS])
def test_runs_equal_brute_force(spark, texts, tile_words):
    """Small tiles cut most runs, so that their parts are stitched."""
    rows = [(n, " \n".join(words), "x") for n, words in texts.items()]
    found = periods.collapse_runs(spark.createDataFrame(rows, "doc_id long, text string, runs string").repartition(3), tile_words=tile_words)
    digests = {x.doc_id: x for x in periods.run_digests(found).collect()}
    for x in found.collect():
        runs = brute_runs(texts[x.doc_id])
        assert [tuple(r) for r in x.runs] == runs and x.text == collapsed(texts[x.doc_id], runs)
        got = digests[x.doc_id]
        longest = min(((-length, start, q) for start, q, length in runs), default=None)
        expected = (longest[1], -longest[0], longest[2], -longest[0] * 1000 // longest[2]) if longest else (None,) * 4
        assert (got.n_runs, got.start, got.length, got.period, got.exponent_milli) == (len(runs), *expected)
        assert got.runs_sha256 == hashlib.sha256("".join(f"{a},{n},{q}\n" for a, q, n in runs).encode()).hexdigest()
        assert got.collapsed_sha256 == hashlib.sha256(x.text.encode()).hexdigest()


def test_odd_rows(spark, odd_documents):
    repeated = "ha " * 20
    rows = [(None, repeated), (1, repeated), (1, repeated), (1, "a b"), (2, None), (3, "")]
    found = periods.collapse_runs(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert sorted((x.doc_id or 0, len(x.runs), x.text) for x in found) == [
        (0, 1, "ha"), (1, 0, "a b"), (1, 1, "ha"), (1, 1, "ha"), (2, 0, ""), (3, 0, "")]
    assert periods.collapse_runs(odd_documents).count() == odd_documents.count()
    assert periods.run_digests(periods.collapse_runs(odd_documents.limit(0))).count() == 0


def test_a_tile_may_hold_everything():
    words = np.zeros(5000, np.uint64)
    tile, (period, start, stop) = periods._intervals(words, np.array([0, 5000]), {
        "low": np.array([0]), "high": np.array([11]), "first": np.array([0]), "total": np.array([5000])}, 12)
    assert (tile.tolist(), period.tolist(), start.tolist(), stop.tolist()) == ([0], [1], [0], [4999])
