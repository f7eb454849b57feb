"""Small corpora made up for the tests: ordinary, odd and empty."""

from __future__ import annotations

import random

import pytest

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, id long, row string, spans string"


def words(seed: int, n: int) -> str:
    rng = random.Random(seed)
    return " ".join("".join(rng.choice("abcdefghij") for _ in range(rng.randint(2, 9))) for _ in range(n))


@pytest.fixture(scope="session")
def texts() -> list[tuple[int | None, str | None]]:
    """(doc_id, text): near copies, exact copies, short, empty, null and very long texts,
    repeated rows, and rows without an id."""
    base = words(1, 120)
    near = base.split()
    near[60] = "changed"
    shared = words(2, 60)
    return [(5, base), (3, base), (9, " ".join(near)), (9, " ".join(near)), (11, base.upper()),
            (20, words(3, 80) + " " + shared), (21, words(4, 30) + "\n" + shared + "\n" + words(5, 30)),
            (30, "two words"), (31, "Two  Words"), (32, "two words more"), (40, ""), (41, None),
            (42, " \n\t "), (None, base), (None, None), (50, words(6, 30000)), (51, "x" * 300_000),
            (52, "na " * 400), (60, "é漢字 " * 90), (61, "it's  <|endoftext|>\n \n ok ")]


@pytest.fixture(scope="session")
def corpus(spark, texts):
    """The texts with extra columns, some of them named like columns the operators make."""
    return spark.createDataFrame([(i, t, None, "s", len(t or ""), 7, "r", None) for i, t in texts], SCHEMA)


@pytest.fixture(scope="session")
def nothing(spark):
    return spark.createDataFrame([], SCHEMA)
