"""Token tables read back against the tokenizer's own ids."""

from __future__ import annotations

import os

import numpy as np
import pytest
from tokenizers import Tokenizer

from marketlake.llm import token_planes


@pytest.fixture(scope="module")
def tokenizer_path() -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


@pytest.mark.parametrize("unit", ["byte", "bit"])
def test_ids_come_back_in_order(spark, docs, rows, scratch, tokenizer_path, unit):
    token_planes.write_tokens(docs, scratch, tokenizer_path, 1, unit)
    read = token_planes.read_tokens(spark, scratch).orderBy("start").collect()
    tokenizer = Tokenizer.from_file(tokenizer_path)
    ordered = sorted(rows, key=lambda row: -1 if row[0] is None else row[0])
    assert [row.doc_id for row in read] == [row[0] for row in ordered]
    start = 0
    for found, given in zip(read, ordered):
        ids = tokenizer.encode(given[1] or "", add_special_tokens=False).ids + [1]
        assert (found.start, found.n_tokens) == (start, len(ids))
        assert np.frombuffer(found.ids, "<u4").tolist() == ids
        start += len(ids)


def test_empty_table(spark, no_docs, scratch, tokenizer_path):
    token_planes.write_tokens(no_docs, scratch, tokenizer_path, 1)
    assert token_planes.read_tokens(spark, scratch).count() == 0


def test_planes_keep_all_bits():
    ids = np.random.default_rng(1).integers(0, 1 << 32, 1001, np.uint32)
    for bits in (1, 8):
        assert (token_planes.from_planes(token_planes.to_planes(ids, bits), 1001, bits) == ids).all()
