"""Removed bytes against a look-up of every string."""

from __future__ import annotations

from collections import Counter

import pytest

from marketlake.llm import repeated_passages as passages


def cut(rows: list[tuple]) -> Counter:
    ids = [float("inf") if row[0] is None else row[0] for row in rows]
    texts = [(row[1] or "").encode() for row in rows]
    first: dict[bytes, float] = {}
    for own, text in zip(ids, texts):
        for at in range(len(text) - 49):
            first[text[at:at + 50]] = min(own, first.get(text[at:at + 50], own))
    result = Counter()
    for row, own, text in zip(rows, ids, texts):
        gone = bytearray(len(text))
        for at in range(len(text) - 49):
            if first[text[at:at + 50]] < own:
                gone[at:at + 50] = b"\1" * 50
        spans = sum(1 for at, bit in enumerate(gone) if bit and (at == 0 or not gone[at - 1]))
        result[row[0], len(text), spans, bytes(b for b, bit in zip(text, gone) if not bit)] += 1
    return result


def test_removed_bytes_match_plain_python(docs, rows):
    left = passages.without_repeats(docs).collect()
    found = Counter((row.doc_id, row.n_bytes, len(row.spans), bytes(row.kept)) for row in left)
    assert found == cut(rows)


def test_small_passes_give_the_same(docs, rows, monkeypatch):
    monkeypatch.setattr(passages, "RANGE_BYTES", 5_000)
    test_removed_bytes_match_plain_python(docs, rows)


def test_empty_table(no_docs):
    assert passages.without_repeats(no_docs).count() == 0


@pytest.mark.parametrize("gap", ["\0", "x"])
def test_strings_that_end_in_zero_bytes_differ(spark, gap):
    rows = [(1, "a" * 49 + "\0" + "b" * 20), (2, "a" * 49 + gap + "c" * 20)]
    left = passages.without_repeats(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    found = Counter((row.doc_id, row.n_bytes, len(row.spans), bytes(row.kept)) for row in left)
    assert found == cut(rows)
