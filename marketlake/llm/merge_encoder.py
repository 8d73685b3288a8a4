"""Byte-pair encoding by backtracking over longest token matches, and decoding by a token table.

An encoding is right if and only if each pair of neighbouring tokens is: no merge across their
border would have come before the merges that made them. So a word is cut greedily into longest
tokens, found by an Aho-Corasick automaton; where a token doesn't go with the one before it, the
next shorter one is tried, and where none is left, the last token is taken back. A place in the
word that led nowhere is not tried again, so the time is linear in the word's length. Which pairs
go together is worked out once and kept in a table.

Decoding takes the tokens' texts from one table of bytes with offsets.

Documents are encoded like ``tokenizers`` does it, special tokens in texts included. A null text is
an empty text and has no tokens. Rows with equal ids are encoded each by itself; an empty table gives
an empty one.
"""

from __future__ import annotations

import json
import re
from collections.abc import Iterator
from functools import lru_cache
from itertools import accumulate, chain

import ahocorasick
import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from tokenizers import Tokenizer

from marketlake.llm.hashing import SPACED_WORD_BYTES, text_parts
from marketlake.llm.word_columns import word_column

PART_BYTES = 3_000_000
REMEMBERED_WORDS = 400_000
WORDS_AT_ONCE = 500
NEVER = 1 << 40
# Characters that end a word are told apart from the same ones inside it by this distance.
AT_END = 0x10000


class MergeTable:
    """What the merges of a vocabulary say about its tokens, and words encoded by it."""

    def __init__(self, model: dict):
        vocabulary = model["vocab"]
        suffix = model.get("end_of_word_suffix") or ""
        self.has_ends = bool(suffix)
        size = max(vocabulary.values()) + 1
        self.rank = [-1] * size  # of the merge that makes a token; -1 for single characters
        self.halves = [None] * size
        self.merged = {}
        spelled = {i: text for text, i in vocabulary.items() if len(text) == 1}
        if suffix:
            spelled |= {i: chr(ord(text[0]) + AT_END) for text, i in vocabulary.items()
                        if len(text) == 1 + len(suffix) and text.endswith(suffix)}
        for rank, pair in enumerate(model["merges"]):
            left, right = pair if isinstance(pair, list) else pair.split(" ")
            made = vocabulary[left + right]
            left, right = vocabulary[left], vocabulary[right]
            if made in spelled or left not in spelled or right not in spelled:
                raise ValueError("the merges are not in the order in which they were learned")
            spelled[made] = spelled[left] + spelled[right]
            self.rank[made], self.halves[made] = rank, (left, right)
            self.merged[left, right] = rank
        self.pairs = {}
        # A token that its own text isn't encoded to never occurs.
        spelled = {token: text for token, text in spelled.items() if self.halves[token] is None
                   or self.first_merge_across(*self.halves[token]) == self.rank[token]}
        self.length = {token: len(text) for token, text in spelled.items()}
        self.by_text = by_text = {text: token for token, text in spelled.items()}
        self.matches = ahocorasick.Automaton(ahocorasick.STORE_ANY)
        for text, token in by_text.items():
            self.matches.add_word(text, token)
        self.matches.make_automaton()
        self.shorter = {token: next((by_text[text[:end]] for end in range(len(text) - 1, 0, -1)
                                     if text[:end] in by_text), None)
                        for token, text in spelled.items()}

    def first_merge_across(self, left: int, right: int) -> int | None:
        """Rank of the merge that joins ``left`` and ``right``, or parts of them, across their border.

        None if both stay as they are. While merges go on, the tokens beside the border are the last
        halves of ``left`` and the first halves of ``right``, each until its own merge comes.
        """
        left_side, right_side = [(left, NEVER)], [(right, NEVER)]
        while self.halves[left]:
            rank, left = self.rank[left], self.halves[left][1]
            left_side.append((left, rank))
        while self.halves[right]:
            rank, right = self.rank[right], self.halves[right][0]
            right_side.append((right, rank))
        while left_side and right_side:
            (left, left_until), (right, right_until) = left_side[-1], right_side[-1]
            rank = self.merged.get((left, right))
            # Of equal merges the one further left comes first.
            if rank is not None and rank < left_until and rank <= right_until:
                return rank
            if left_until <= right_until:
                left_side.pop()
            if right_until <= left_until:
                right_side.pop()
        return None

    def go_together(self, left: int, right: int) -> bool:
        """Whether ``left`` followed by ``right`` is how their common text is encoded."""
        pair = left << 32 | right
        known = self.pairs.get(pair)
        if known is None:
            known = self.pairs[pair] = self.first_merge_across(left, right) is None
        return known

    def encode(self, word: str) -> list[int]:
        """Token ids of one word, given in the vocabulary's own characters."""
        if self.has_ends:
            word = word[:-1] + chr(ord(word[-1]) + AT_END)
        whole = self.by_text.get(word)
        if whole is not None:
            return [whole]
        longest = [None] * (len(word) + 1)
        for end, token in self.matches.iter(word):
            # Matches come by their end, so the last one from a place is the longest.
            longest[end + 1 - self.length[token]] = token
        ids, at, token = [], 0, longest[0]
        leads_nowhere = bytearray(len(word) + 1)
        while at < len(word):
            while token is not None and (
                    leads_nowhere[at + self.length[token]]
                    or ids and not self.go_together(ids[-1], token)):
                token = self.shorter[token]
            if token is not None:
                ids.append(token)
                at += self.length[token]
                token = longest[at]
            elif ids:
                leads_nowhere[at] = 1
                token = ids.pop()
                at -= self.length[token]
                token = self.shorter[token]
            else:
                raise ValueError("a character is missing from the vocabulary")
        return ids


class TextEncoder:
    """Token ids of text columns for one byte-pair tokenizer; each distinct word is encoded once.

    Cutting texts into words (normalization, split patterns, special tokens) follows the tokenizer's
    own file. Where that drops white space, texts are cut there first.
    """

    def __init__(self, tokenizer_json: str):
        settings = json.loads(tokenizer_json)
        self.tokenizer = Tokenizer.from_str(tokenizer_json)
        self.merges = MergeTable(settings["model"])
        self.special = {}
        for token in settings["added_tokens"]:
            if token["single_word"] or token["lstrip"] or token["rstrip"] or (
                    token["normalized"] and settings["normalizer"]):
                raise ValueError(f"special token {token['content']} is matched in an unknown way")
            self.special[token["content"]] = token["id"]
        # Longer ones first, as they win at the same place.
        contents = sorted(self.special, key=len, reverse=True)
        self.special_text = re.compile("(" + "|".join(map(re.escape, contents)) + ")"
                                       if contents else r"((?!))")
        self.drops_spaces = self._pieces("a b") == self._pieces("a") + self._pieces("b")
        self.known = {}  # ids of words between white space
        self.known_pieces = {}  # ids of the tokenizer's own pieces

    def _pieces(self, text: str) -> list[str]:
        if self.tokenizer.normalizer:
            text = self.tokenizer.normalizer.normalize_str(text)
        return [piece for piece, _ in self.tokenizer.pre_tokenizer.pre_tokenize_str(text)]

    def _encode_piece(self, piece: str) -> tuple[int, ...]:
        ids = self.known_pieces.get(piece)
        if ids is None:
            ids = self.known_pieces[piece] = tuple(self.merges.encode(piece))
        return ids

    def encode_text(self, text: str) -> list[int]:
        ids = []
        for part in self.special_text.split(text):
            if part in self.special:
                ids.append(self.special[part])
            elif part:
                for piece in self._pieces(part):
                    ids += self._encode_piece(piece)
        return ids

    def encode_words(self, words: list[str]) -> list[list[int]]:
        """The ids of each word, where white space is dropped; the words are cut up together."""
        text = " ".join(words)
        is_special = self.special_text.search(text)
        if self.tokenizer.normalizer:
            text = self.tokenizer.normalizer.normalize_str(text)
        ends = list(accumulate(len(word) + 1 for word in text.split(" ")))
        # Special tokens, and white space beyond ASCII, need a look at each word by itself.
        if len(ends) != len(words) or len(text.split()) != len(words) or is_special:
            return [self.encode_text(word) for word in words]
        ids = [[] for _ in words]
        at = 0
        for piece, (start, _) in self.tokenizer.pre_tokenizer.pre_tokenize_str(text):
            while start >= ends[at]:
                at += 1
            ids[at] += self._encode_piece(piece)
        return ids

    def encode(self, texts: pa.Array) -> pa.ListArray:
        """One list of ids (unsigned 32-bit) for each text."""
        if len(self.known) > REMEMBERED_WORDS:
            self.known = {}
        if len(self.known_pieces) > REMEMBERED_WORDS:
            self.known_pieces = {}
        if len(self.merges.pairs) > REMEMBERED_WORDS:
            self.merges.pairs = {}
        if not self.drops_spaces:
            return pa.array([self.encode_text(text or "") for text in texts.to_pylist()],
                            pa.list_(pa.uint32()))
        cut = word_column(texts, SPACED_WORD_BYTES)
        distinct = cut.words.dictionary_encode()
        words = distinct.dictionary.to_pylist()
        new = [word for word in words if word not in self.known]
        for at in range(0, len(new), WORDS_AT_ONCE):
            some = new[at:at + WORDS_AT_ONCE]
            self.known.update(zip(some, map(tuple, self.encode_words(some))))
        ids = [self.known[word] for word in words]
        ends = np.zeros(len(ids) + 1, np.int64)
        np.cumsum(np.fromiter(map(len, ids), np.int64, len(ids)), out=ends[1:])
        values = np.fromiter(chain.from_iterable(ids), np.uint32, ends[-1])
        which = distinct.indices.to_numpy()
        counts = np.diff(ends)[which]
        word_ends = np.zeros(len(which) + 1, np.int64)
        np.cumsum(counts, out=word_ends[1:])
        places = np.repeat(ends[which] - word_ends[:-1], counts)
        places += np.arange(len(places))
        return pa.ListArray.from_arrays(
            pa.array(word_ends[cut.bounds], pa.int32()), pa.array(values[places]))


class TokenTexts:
    """The texts of all tokens in one run of bytes with offsets, for decoding."""

    def __init__(self, tokenizer_json: str):
        settings = json.loads(tokenizer_json)
        tokens = {i: text for text, i in settings["model"]["vocab"].items()}
        special = {token["id"]: token["content"] for token in settings["added_tokens"]}
        decoder = settings["decoder"]
        if decoder is None:
            self.between, texts = b" ", {i: text.encode() for i, text in tokens.items()}
        elif decoder["type"] == "ByteLevel":
            letters = _letter_bytes()
            self.between, texts = b"", {
                i: bytes(letters[letter] for letter in text) for i, text in tokens.items()}
        else:
            raise ValueError(f"decoder {decoder['type']} is not supported")
        texts |= {i: text.encode() for i, text in special.items()}
        self.texts = pa.array([texts.get(i, b"") for i in range(max(texts) + 1)], pa.binary())

    def decode(self, ids: pa.ListArray) -> pa.Array:
        """The text of each list of ids; bytes that are no UTF-8 become replacement characters."""
        tokens = self.texts.take(ids.flatten())
        offsets = ids.offsets.to_numpy() - ids.offsets[0].as_py()
        joined = pc.binary_join(
            pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), tokens), self.between)
        try:
            return joined.cast(pa.string())
        except pa.ArrowInvalid:
            return pa.array([text.decode(errors="replace") for text in joined.to_pylist()])


def _letter_bytes() -> dict[str, int]:
    """The printable letter that stands for each byte in byte-level vocabularies, and its byte.

    Printable bytes of Latin-1 stand for themselves, the others for letters from U+0100 on.
    """
    plain = [*range(33, 127), *range(161, 173), *range(174, 256)]
    others = [byte for byte in range(256) if byte not in plain]
    return {chr(byte): byte for byte in plain} | {
        chr(256 + at): byte for at, byte in enumerate(others)}


@lru_cache(maxsize=1)
def _encoder(tokenizer_json: str) -> TextEncoder:
    """One encoder for all tasks that a Python worker runs after another."""
    return TextEncoder(tokenizer_json)


@lru_cache(maxsize=1)
def _token_texts(tokenizer_json: str) -> TokenTexts:
    return TokenTexts(tokenizer_json)


def _broadcast_file(df: DataFrame, path: str):
    with open(path, encoding="utf-8") as file:
        return df.sparkSession.sparkContext.broadcast(file.read())


def encode(docs: DataFrame, tokenizer_path: str) -> DataFrame:
    """Token ids of each document (``doc_id``, ``text``): ``doc_id, n_tokens, ids``.

    ``ids`` are little-endian unsigned 32-bit integers. The tokenizer's file is read here and handed
    to the tasks.
    """
    tokenizer = _broadcast_file(docs, tokenizer_path)

    def encoded(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = _encoder(tokenizer.value)
        for batch in batches:
            for part in text_parts(batch, 1, PART_BYTES):
                ids = encoder.encode(part.column(1))
                ends = ids.offsets.to_numpy()
                data = ids.values.to_numpy().astype("<u4", copy=False)
                yield pa.RecordBatch.from_arrays([
                    part.column(0), pa.array(np.diff(ends), pa.int64()),
                    pa.BinaryArray.from_buffers(
                        pa.binary(), len(ids), [None, pa.py_buffer(4 * ends), pa.py_buffer(data)]),
                ], names=["doc_id", "n_tokens", "ids"])

    return docs.select("doc_id", "text").mapInArrow(
        encoded, "doc_id long, n_tokens long, ids binary")


def decode(tokens: DataFrame, tokenizer_path: str) -> DataFrame:
    """``tokens`` (with ``ids`` as written by ``encode``) and the ``text`` that their ids stand for.

    The text is what the tokenizer's own decoder gives, with special tokens kept. Null ids give an
    empty text.
    """
    tokenizer = _broadcast_file(tokens, tokenizer_path)
    others = [name for name in tokens.columns if name != "text"]
    schema = tokens.select(*others).schema.add("text", "string")

    def decoded(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        texts = _token_texts(tokenizer.value)
        for batch in batches:
            sizes = pc.binary_length(batch.column("ids")).fill_null(0).to_numpy(zero_copy_only=False)
            ends = np.cumsum(sizes, dtype=np.int64)
            start = 0
            while start < batch.num_rows:
                done = ends[start] - sizes[start]
                stop = max(start + 1, int(np.searchsorted(ends, done + PART_BYTES, "right")))
                part = batch.slice(start, stop - start)
                ids = np.frombuffer(b"".join(part.column("ids").drop_null().to_pylist()), "<u4")
                bounds = np.concatenate([[0], ends[start:stop] - done]) // 4
                lists = pa.ListArray.from_arrays(pa.array(bounds, pa.int32()), pa.array(ids))
                yield pa.RecordBatch.from_arrays(
                    [*part.columns, texts.decode(lists)], names=[*others, "text"])
                start = stop

    return tokens.select(*others).mapInArrow(decoded, schema)
