"""The rule ledger against plain Python, and what policies make of it."""

from __future__ import annotations

import re
from collections import Counter

from marketlake.llm import quality_rules as rules


def measured(text: str | None) -> tuple:
    text = text or ""
    words = re.findall(r"[^\x20\x09-\x0D]+", text)
    windows = [tuple(words[i:i + 8]) for i in range(len(words) - 7)]
    counts = Counter(windows)
    repeated = {i + k for i, window in enumerate(windows) if counts[window] > 1 for k in range(8)}
    lines = [line for line in text.split("\n") if re.search(r"[^\x20\x09-\x0D]", line)]
    return (len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)),
            len(lines) - len(set(lines)), len(repeated))


def test_measurements_match_plain_python(docs, rows):
    found = rules.ledger(docs).select(
        "doc.doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words").collect()
    assert Counter(map(tuple, found)) == Counter((row[0], *measured(row[1])) for row in rows)


def test_policies_read_the_same_ledger(docs, rows):
    ledger = rules.ledger(docs)
    short = sum(measured(row[1])[0] < 20 for row in rows)
    assert ledger.filter(rules.rejected(rules.Policy("short", ("too_few_words",)))).count() == short
    kept = rules.kept_documents(docs)
    assert kept.schema == docs.schema
    assert {row.doc_id for row in kept.collect()} == {1, 2, 3, 4, 5, 6, 7, 9, None}


def test_ablation_counts_documents_kept_without_a_rule(docs):
    ledger = rules.ledger(docs)
    for row in rules.ablations(ledger).collect():
        rest = tuple(name for name, _ in rules.RULES if name != row.rule)
        gained = (rules.rejected(rules.DEFAULT_POLICY)
                  & ~rules.rejected(rules.Policy("rest", rest)))
        assert row.only_this_rule == ledger.filter(gained).count(), row.rule


def test_empty_table(no_docs):
    assert rules.kept_documents(no_docs).count() == 0
