"""Encoding and decoding against the tokenizers library, for a vocabulary that drops white space and one
that keeps it."""

from __future__ import annotations

import os
import random

import numpy as np
import pyarrow as pa
import pytest
from tokenizers import Tokenizer

from marketlake.llm import merge_encoder

# Made-up texts: special tokens, runs of one letter, marks that normalization joins, control characters.
ODD_TEXTS = [
    None, "", " ", "It's <|endoftext|>wörld a<|startoftext|><|endoftext|>", "a" * 999, "!?" * 40 + "--==",
    "\x00\x1c á ́a İ ÅΣΣς 日本語　x", "don't 'll 12345 \U0001f600‍",
]


@pytest.fixture(params=["word_bpe_49k.json", "byte_bpe_50k.json"])
def tokenizer_path(request) -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], request.param)


def test_documents(docs, rows, tokenizer_path):
    tokenizer = Tokenizer.from_file(tokenizer_path)
    read = merge_encoder.decode(merge_encoder.encode(docs, tokenizer_path), tokenizer_path).collect()
    expected = []
    for doc_id, text, *_ in rows:
        ids = tokenizer.encode(text or "", add_special_tokens=False).ids
        expected.append((doc_id, len(ids), ids, tokenizer.decode(ids, skip_special_tokens=False)))
    result = [(r.doc_id, r.n_tokens, np.frombuffer(r.ids, "<u4").tolist(), r.text) for r in read]
    assert sorted(result, key=repr) == sorted(expected, key=repr)


def test_odd_and_random_texts(tokenizer_path):
    with open(tokenizer_path, encoding="utf-8") as file:
        settings = file.read()
    pick = random.Random(4)
    letters = "aaabbeeiinntthhsor's''0123..,!?-é日 \n\t"
    texts = ODD_TEXTS + ["".join(pick.choices(letters, k=pick.randint(1, 60))) for _ in range(3000)]
    ids = merge_encoder.TextEncoder(settings).encode(pa.array(texts, pa.string()))
    decoded = merge_encoder.TokenTexts(settings).decode(ids)
    tokenizer = Tokenizer.from_file(tokenizer_path)
    expected = [tokenizer.encode(text or "", add_special_tokens=False).ids for text in texts]
    assert ids.to_pylist() == expected
    assert decoded.to_pylist() == [
        tokenizer.decode(row, skip_special_tokens=False) for row in expected]


def test_cut_characters_are_replaced(tokenizer_path):
    # One byte of a character of three, as a model might give it.
    tokenizer = Tokenizer.from_file(tokenizer_path)
    ids = tokenizer.encode("日", add_special_tokens=False).ids[:1] + [5]
    with open(tokenizer_path, encoding="utf-8") as file:
        texts = merge_encoder.TokenTexts(file.read())
    assert texts.decode(pa.array([ids], pa.list_(pa.uint32()))).to_pylist() == [
        tokenizer.decode(ids, skip_special_tokens=False)]


def test_empty_table(no_docs, tokenizer_path):
    encoded = merge_encoder.encode(no_docs, tokenizer_path)
    assert merge_encoder.decode(encoded, tokenizer_path).collect() == []
