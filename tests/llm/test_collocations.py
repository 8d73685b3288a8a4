"""Phrases against a plain count of all word sequences."""

from __future__ import annotations

import random
import re
from collections import Counter

import pyarrow as pa
import pytest

from marketlake.llm import collocations
from marketlake.llm.count_automata import CountAutomaton


def plain_collocations(rows, most: int, least: int) -> list[tuple]:
    counts, totals = Counter(), Counter()
    for lang, text in rows:
        lang = "und" if lang is None else lang
        lowered = re.sub("[A-Z]", lambda letter: letter[0].lower(), text or "")
        for piece in re.split(r"[.,;:!?\n\v\f\r]", lowered):
            words = re.findall(r"[^ \t]+", piece)
            totals[lang] += len(words)
            counts.update((lang, tuple(words[at:at + length])) for length in range(1, 5)
                          for at in range(len(words) - length + 1))
    frequent = {key: a for key, a in counts.items() if len(key[1]) > 1 and a >= least}
    hidden = {(lang, phrase[at:at + length]) for (lang, phrase), a in frequent.items()
              for length in range(2, len(phrase)) for at in range(len(phrase) - length + 1)
              if 100 * a >= 80 * counts[lang, phrase[at:at + length]]}
    found = []
    for (lang, phrase), a in frequent.items():
        if (lang, phrase) not in hidden:
            score, _, left, right = min(
                (2_000_000 * a // (left + right), k, left, right) for k in range(1, len(phrase))
                for left, right in [(counts[lang, phrase[:k]], counts[lang, phrase[k:]])])
            found.append((lang, -score, -a, " ".join(phrase).encode(), left, right))
    found.sort()
    ranks, result = Counter(), []
    for lang, score, a, phrase, left, right in found:
        ranks[lang] += 1
        if ranks[lang] <= most:
            result.append((lang, ranks[lang], phrase.decode(), -a, left, right, totals[lang], -score))
    return result


@pytest.fixture(scope="module")
def texts() -> list[tuple]:
    pick = random.Random(5)
    words = ["a", "B", "é", "the", "The", "of", "x#1", "日本", "end"]
    rows = [(pick.choice(["en", "pt", None, "und", "x\ty"]),
             "".join(pick.choice(words) + pick.choice([" ", " ", " ", "\t", ", ", "\n", " . "])
                     for _ in range(pick.randint(0, 60)))) for _ in range(300)]
    return rows + [("en", None), ("en", ""), ("fr", "once"), ("en", "one common phrase " * 2000)]


@pytest.mark.parametrize(("most", "least"), [(10, 30), (2000, 5)])
def test_phrases_of_all_languages(spark, texts, most, least):
    docs = spark.createDataFrame([(*row, 1) for row in texts], "lang string, text string, phrase int")
    found = collocations.collocations(docs.repartition(5), most, least)
    assert sorted(tuple(row) for row in found.collect()) == plain_collocations(texts, most, least)


def test_empty_table(spark):
    docs = spark.createDataFrame([], "lang string, text string")
    assert collocations.collocations(docs, 10).collect() == []


def test_automata_keep_their_counts():
    words = pa.array(["en\ta", "en\tb", "en\tc"])
    parts = [CountAutomaton.build(words, [pa.array(column).to_numpy() for column in columns],
                                  pa.array(counts).to_numpy())
             for columns, counts in [
                 ([[1, 1, 2], [2, 2, 0], [3, 1, 0], [0, 2, 0]], [5, 1, 7]),
                 ([[1, 1], [2, 2], [3, 3], [1, 0]], [2, 1])]]
    united = CountAutomaton.unpacked(CountAutomaton.union(parts).packed())
    asked = pa.array([["en\ta", "en\tb"], ["en\ta", "en\tb", "en\tc"], ["en\tb"], ["en\tb", "en\ta"],
                      ["en\tz"], ["en\ta", "en\tb", "en\tb"]])
    assert united.counts(asked).tolist() == [9, 8, 7, 0, 0, 0]
    assert united.pruned(7).counts(asked).tolist() == [9, 8, 7, 0, 0, 0]
    assert len(united.pruned(9).words) == 2
