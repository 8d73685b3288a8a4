"""A small table of documents with odd rows, made up for the tests."""

from __future__ import annotations

import random

import pytest

DOCUMENTS = "doc_id long, text string, source string, n_words string, size int"


def prose(seed: int, n_words: int) -> str:
    """Made-up words in lines of ten."""
    pick = random.Random(seed)
    words = ["".join(pick.choices("abcdefgh", k=pick.randint(2, 7))) for _ in range(n_words)]
    return "\n".join(" ".join(words[at:at + 10]) for at in range(0, n_words, 10))


@pytest.fixture(scope="session")
def rows() -> list[tuple]:
    base, long = prose(1, 120), prose(2, 6000)
    passage = prose(3, 60)
    return [
        (5, base, "a", "x", 1), (3, base, "a", "x", 1), (9, base.upper(), "b", "x", 1),
        (7, base + " one two three", "b", "x", 1), (1, base.replace("a", "z"), None, "x", 1),
        (2, long, "a", "x", 1), (4, prose(4, 40) + passage, "a", "x", 1),
        (6, passage + prose(5, 40), None, "x", 1), (8, "", "a", "x", 1), (10, None, "b", None, None),
        (11, " \n\t ", "c", "x", 1), (12, "one two", "c", "x", 1), (13, "One  two", "c", "x", 1),
        (14, "# | é日本 # " * 30, "é", "x", 1), (14, "# | é日本 # " * 30, "é", "x", 1),
        (15, "word " * 50, "b", "x", 1), (None, prose(6, 80), "b", "x", 1),
    ]


@pytest.fixture(scope="session")
def docs(spark, rows):
    return spark.createDataFrame(rows, DOCUMENTS).repartition(3)


@pytest.fixture(scope="session")
def no_docs(spark):
    return spark.createDataFrame([], DOCUMENTS)
