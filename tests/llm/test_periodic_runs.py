"""Runs of repeated words against a search that tries every period at every place."""

from __future__ import annotations

import random
from fractions import Fraction

import numpy as np

from marketlake.llm import periodic_runs


def all_runs(words: list, least_words: int, least_repeats: int) -> list[tuple[int, int, int]]:
    found = []
    for period in range(1, len(words) // least_repeats + 1):
        start = 0
        while start + period < len(words):
            end = start
            while end + period < len(words) and words[end] == words[end + period]:
                end += 1
            run = words[start:end + period]
            if len(run) >= max(least_words, least_repeats * period) and not any(
                    run[:-p] == run[p:] for p in range(1, period)):
                found.append((start, len(run), period))
            start = end + 1
    return sorted(found, key=lambda run: (run[0], run[2]))


def repetitive(pick: random.Random) -> list[int]:
    words = []
    while len(words) < pick.randint(0, 90):
        unit = [pick.randint(0, pick.choice([0, 1, 2, 5])) for _ in range(pick.randint(1, 9))]
        words += unit * pick.randint(1, 6) + unit[:pick.randint(0, len(unit))]
    return words


def test_all_runs_of_random_texts():
    pick = random.Random(8)
    for _ in range(200):
        texts = [repetitive(pick) for _ in range(pick.randint(1, 4))]
        least = pick.choice([1, 6, 24])
        bounds = np.cumsum([0] + [len(text) for text in texts])
        words = np.array([word for text in texts for word in text], np.int64)
        found = periodic_runs.find_runs(words, bounds, least)
        expected = [(start + first, length, period) for text, first in zip(texts, bounds.tolist())
                    for start, length, period in all_runs(text, least, 3)]
        assert list(zip(*[column.tolist() for column in found])) == expected


def test_documents(spark, docs, rows):
    pick = random.Random(9)
    more = [(100 + at, " ".join(f"é{word}" for word in repetitive(pick)), "a", "x", 1)
            for at in range(30)]
    found = periodic_runs.periodic_runs(docs.unionByName(spark.createDataFrame(more, docs.schema)))
    expected = []
    for doc_id, text, *_ in rows + more:
        words = (text or "").split()
        runs = all_runs(words, 24, 3)
        dropped = {at for start, length, period in runs for at in range(start + period, start + length)}
        left = " ".join(word for at, word in enumerate(words) if at not in dropped)
        expected.append((doc_id, len(words), [tuple(run) for run in runs], left))
    result = [(r.doc_id, r.n_words, [tuple(run) for run in r.runs], r.collapsed)
              for r in found.collect()]
    assert sorted(result, key=repr) == sorted(expected, key=repr)
    assert any(len(row[2]) > 1 for row in result)


def test_digests_name_the_strongest_run(spark):
    runs = [(0, 30, 7), (2, 44, 10), (50, 88, 20), (60, 24, 9)]  # 30/7 < 44/10 = 88/20
    found = spark.createDataFrame(
        [(1, runs, "a"), (2, [], "")], f"doc_id long, runs {periodic_runs.RUNS}, collapsed string")
    first, second = periodic_runs.digests(found).orderBy("doc_id").collect()
    assert max(Fraction(length, period) for _, length, period in runs) == Fraction(44, 10)
    assert tuple(first)[:6] == (1, 4, 2, 44, 10, 4400)
    assert tuple(second)[:6] == (2, 0, None, None, None, None)


def test_empty_table(no_docs):
    assert periodic_runs.periodic_runs(no_docs).collect() == []
