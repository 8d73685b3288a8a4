"""Components and link counts against a comparison of all pairs."""

from __future__ import annotations

import re
import tracemalloc
from collections import Counter

import numpy as np
import pyarrow as pa

from marketlake.llm import shingle_join
from marketlake.llm.components import connected_components


def shingles(text: str | None) -> set:
    folded = re.sub("[A-Z]+", lambda found: found[0].lower(), text or "")
    words = re.findall(r"[^\x20\x09-\x0D]+", folded)
    if len(words) < 5:
        return {tuple(words)} if words else set()
    return {tuple(words[i:i + 5]) for i in range(len(words) - 4)}


def compared(rows: list[tuple]) -> Counter:
    sets = [shingles(row[1]) for row in rows]
    linked = [[j for j, b in enumerate(sets) if i != j and a and b
               and 100 * len(a & b) >= 80 * len(a | b)] for i, a in enumerate(sets)]
    result = Counter()
    for i, row in enumerate(rows):
        seen, ahead = {i}, [i]
        while ahead:
            ahead = [k for j in ahead for k in linked[j] if k not in seen and not seen.add(k)]
        ids = [rows[j][0] for j in seen if rows[j][0] is not None]
        result[row[0], len(sets[i]), min(ids, default=None), len(linked[i])] += 1
    return result


def test_components_match_all_pairs(docs, rows):
    found = shingle_join.near_duplicates(docs).select(
        "doc_id", "n_shingles", "component_id", "n_links").collect()
    assert Counter(map(tuple, found)) == compared(rows)


def test_chains_of_near_copies(spark):
    # Each text changes the last one a little: neighbours link, the ends do not.
    words = [f"w{i}" for i in range(300)]
    rows = []
    for step in range(40):
        rows.append((100 - step, " ".join(words)))
        words[(step * 7) % 300] = f"new{step}"
        words[(step * 11 + 150) % 300] = f"other{step}"
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    found = shingle_join.near_duplicates(docs).select(
        "doc_id", "n_shingles", "component_id", "n_links").collect()
    assert Counter(map(tuple, found)) == compared(rows)


def test_one_document_of_each_component_stays(docs, no_docs):
    kept = shingle_join.distinct_documents(docs)
    assert kept.schema == docs.schema
    ids = sorted(-1 if row.doc_id is None else row.doc_id for row in kept.collect())
    assert ids == [-1, 1, 2, 3, 4, 6, 8, 10, 11, 12, 14, 15]
    assert shingle_join.distinct_documents(no_docs).count() == 0


def test_components_of_a_long_path(spark):
    edges = spark.createDataFrame([(i, i + 1) for i in range(60)] + [(100, 101)], "a long, b long")
    found = {row.node: row.component for row in connected_components(edges).collect()}
    assert found == {**{i: 0 for i in range(61)}, 100: 100, 101: 100}


def test_packing_a_block_takes_a_few_times_its_text():
    rng = np.random.default_rng(8)
    # Made-up texts of about 4 kB.
    texts = [" ".join(map(str, rng.integers(10_000, 99_999, 700))) for _ in range(3_500)]
    docs = pa.record_batch([pa.array(range(len(texts))), pa.array(texts), pa.array(range(len(texts)))],
                           names=["doc_id", "text", "text_hash"])
    shingle_join._packed_block(docs.slice(0, 10), 0, 4)
    tracemalloc.start()
    try:
        shingle_join._packed_block(docs, 0, 4)
        peak = tracemalloc.get_traced_memory()[1]
    finally:
        tracemalloc.stop()
    assert peak < 8 * docs.column(1).nbytes
