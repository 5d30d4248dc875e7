"""Small documents that the tests of the text operators share."""

from __future__ import annotations

import random

import pytest

WORDS = [a + b for a in "ba de fi go ku ma ne po ru ti".split() for b in "lan mer sto vin zul".split()]


def prose(words: int, seed: int) -> str:
    """Invented words; not real text."""
    chosen = random.Random(seed)
    return " ".join(chosen.choice(WORDS) for _ in range(words))


@pytest.fixture(scope="session")
def odd_texts() -> dict[int, str | None]:
    """Texts by doc_id: null, empty, blank, long, equal, nearly equal, and with shared passages."""
    base, passage = prose(300, 1), prose(30, 2)
    texts: dict[int, str | None] = {1: None, 2: "", 3: " \t\n", 4: prose(20000, 3), 5: base, 6: base, 7: base.replace(" ", "  "),
                                    8: base + " końcówka", 9: base.upper(), 10: "a b c", 11: "a b c", 12: "ż\0ółw ** " * 9}
    texts |= {n: f"{prose(60, n)} {passage} {prose(60, -n)}" for n in range(20, 40)}
    return texts


@pytest.fixture(scope="session")
def odd_documents(spark, odd_texts):
    """The texts with two sources, one null, and columns whose names operators use themselves."""
    rows = [(n, text, None if n % 5 == 0 else f"s{n % 2}", n, "x") for n, text in odd_texts.items()]
    return spark.createDataFrame(rows, "doc_id long, text string, source string, size long, kept string").repartition(3)
