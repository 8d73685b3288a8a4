"""Benchmark phrases in documents against a search word by word."""

from __future__ import annotations

import random
import re
from collections import Counter

import pytest

from marketlake.llm import benchmark_index


def words(text: str | None) -> list[str]:
    folded = re.sub("[A-Z]+", lambda found: found[0].lower(), text or "")
    return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", folded)


@pytest.fixture(scope="module")
def items(rows):
    passage = " ".join((rows[6][1]).split()[45:75])
    # Made-up benchmark items: a passage of a document, short ones, and odd ones.
    return [(1, passage.upper()), (20, "one two"), (3, "é日本"), (4, None), (5, ""), (None, "word"),
            (6, "nothing like this is anywhere")]


def test_matches_equal_a_plain_search(spark, docs, rows, items):
    phrases = []
    for item, text in items:
        own = words(text)
        size = min(13, len(own))
        phrases += [(item, own[i:i + size]) for i in range(len(own) - size + 1) if own]
    expected = Counter()
    for row in rows:
        text, hit, found = words(row[1]), set(), set()
        for item, phrase in phrases:
            for at in range(len(text) - len(phrase) + 1):
                if text[at:at + len(phrase)] == phrase:
                    hit.update(range(at, at + len(phrase)))
                    found.update([] if item is None else [str(item)])
        expected[row[0], len(text), len(hit), tuple(sorted(found)),
                 bool(hit) and 20 * len(hit) >= len(text)] += 1
    benchmark = spark.createDataFrame(items, "item_id long, text string")
    result = benchmark_index.contamination(docs, benchmark).collect()
    assert expected == Counter(
        (r.doc_id, r.n_words, r.n_hit, tuple(r["items"]), r.contaminated) for r in result)


def test_near_matches_need_all_words_close_by(spark):
    docs = spark.createDataFrame(
        [(1, "blue x y sky is very clear"), (2, "blue " + "x " * 30 + "sky is clear")],
        "doc_id long, text string")
    benchmark = spark.createDataFrame([(1, "clear blue sky")], "item_id long, text string")
    found = benchmark_index.search(benchmark_index.build_index(docs), benchmark, reach=8).collect()
    assert [(row.kind, row.start, row.end) for row in found] == [("near", 0, 7)]


def near_spans(text: str, phrase: str, reach: int) -> list[tuple[int, int]]:
    """Joined stretches that hold every word of the phrase, found by trying all of them."""
    text, phrase = text.split(), phrase.split()
    inside = set()
    for start in range(len(text)):
        for end in range(start + 1, min(start + len(phrase) + reach, len(text)) + 1):
            # Stretches begin and end with a word of the phrase.
            if text[start] in phrase and text[end - 1] in phrase and set(phrase) <= set(text[start:end]):
                if not set(phrase) <= set(text[start + 1:end]):
                    inside.add((start, end))
    joined = []
    for start, end in sorted(inside):
        if joined and start <= joined[-1][1]:
            joined[-1][1] = max(end, joined[-1][1])
        else:
            joined.append([start, end])
    return [tuple(span) for span in joined]


def test_near_matches_depend_on_their_document_alone(spark):
    pick = random.Random(6)
    rows = [(at, " ".join(pick.choices(["blue", "clear", "sky", *"uvwxyz"], pick.choice(
        [[1] * 9, [1, 9, 9, 2, 2, 2, 2, 2, 2], [9, 1, 1, 9, 9, 9, 9, 9, 9]]), k=pick.randint(0, 40))))
        for at in range(120)]
    phrase = "clear blue sky blue"
    expected = {(at, *span) for at, text in rows for span in near_spans(text, phrase, 3)}
    benchmark = spark.createDataFrame([(1, phrase)], "item_id long, text string")
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    for parts in (1, 7):
        index = benchmark_index.build_index(docs.repartition(parts))
        found = benchmark_index.search(index, benchmark, reach=3).where("kind = 'near'")
        ids = index.selectExpr("segment", "posexplode(doc_ids) as (doc, doc_id)")
        assert {(r.doc_id, r.start, r.end)
                for r in found.join(ids, ["segment", "doc"]).collect()} == expected
    assert len(expected) > 30


def test_near_matches_stay_in_their_document(spark):
    docs = spark.createDataFrame(
        [(1, "a b sky"), (2, "blue clear x x x sky"), (3, "clear blue"), (4, "sky")],
        "doc_id long, text string").coalesce(1)
    benchmark = spark.createDataFrame([(1, "clear blue sky")], "item_id long, text string")
    found = benchmark_index.contamination(docs, benchmark, reach=8).collect()
    assert {row.doc_id: (row.n_hit, row["items"], row.near_items) for row in found} == {
        1: (0, [], []), 2: (0, [], ["1"]), 3: (0, [], []), 4: (0, [], [])}


def test_empty_tables(spark, docs, no_docs):
    nothing = spark.createDataFrame([], "item_id long, text string")
    assert benchmark_index.clean_documents(docs, nothing).exceptAll(docs).count() == 0
    assert benchmark_index.clean_documents(docs, nothing).count() == docs.count()
    assert benchmark_index.clean_documents(no_docs, nothing).count() == 0
