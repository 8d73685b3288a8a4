"""Acyclic automata that accept short word sequences and give each one a count.

A sequence has two to four words, or is a single word followed by nothing. Its first two words lead to a
head state, its last two along a tail. Tails are shared by all heads, so the many sequences that occur
once take little room. The arcs from heads to tails are sorted, which makes all sequences that begin alike
a range of arcs: the count of any beginning is the sum over its range.

Words are numbered within each automaton; number 0 is "nothing", after the end of a sequence.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import zstandard

from marketlake.llm.hashing import text_bytes

FIELDS = ["head_1", "head_2", "tail_1", "tail_2", "arc_head", "arc_tail", "arc_count"]
# Stored as steps from one value to the next, which compress well.
ASCENDING = {"head_1", "tail_1", "arc_head"}


def _numbered(first: np.ndarray, second: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray]:
    """The distinct pairs, ascending and packed into one number each, and the place of each pair."""
    return np.unique(first.astype(np.int64) * size + second, return_inverse=True)


@dataclass(frozen=True)
class CountAutomaton:
    """``words[i - 1]`` is word i; heads, tails and arcs are ascending."""

    words: pa.Array
    head_1: np.ndarray
    head_2: np.ndarray
    tail_1: np.ndarray
    tail_2: np.ndarray
    arc_head: np.ndarray
    arc_tail: np.ndarray
    arc_count: np.ndarray

    @staticmethod
    def build(words: pa.Array, sequences: list[np.ndarray], counts: np.ndarray) -> CountAutomaton:
        """From four columns of word numbers; equal sequences are added up."""
        size = len(words) + 1
        heads, head = _numbered(sequences[0], sequences[1], size)
        tails, tail = _numbered(sequences[2], sequences[3], size)
        arcs = head * len(tails) + tail
        order = np.argsort(arcs, kind="stable")
        arcs = arcs[order]
        first = np.flatnonzero(np.append(True, arcs[1:] != arcs[:-1])[:len(arcs)])
        arcs = arcs[first]
        sums = np.add.reduceat(counts[order], first) if len(first) else counts[:0]
        return CountAutomaton(words, heads // size, heads % size, tails // size, tails % size,
                              arcs // max(len(tails), 1), arcs % max(len(tails), 1), sums)

    def sequences(self) -> list[np.ndarray]:
        """Four columns of word numbers, one row for each accepted sequence."""
        return [self.head_1[self.arc_head], self.head_2[self.arc_head],
                self.tail_1[self.arc_tail], self.tail_2[self.arc_tail]]

    @staticmethod
    def union(parts: list[CountAutomaton]) -> CountAutomaton:
        """Accepts what any of ``parts`` accepts, with the sum of their counts."""
        words = pa.concat_arrays([part.words for part in parts]).dictionary_encode()
        number = words.indices.to_numpy() + 1
        bounds = np.cumsum([len(part.words) for part in parts])[:-1]
        numbers = [np.append(0, own) for own in np.split(number, bounds)]
        columns = [np.concatenate([own[column] for own, column in zip(numbers, same)])
                   for same in zip(*[part.sequences() for part in parts])]
        return CountAutomaton.build(
            words.dictionary, columns, np.concatenate([part.arc_count for part in parts]))

    def part(self, arcs: np.ndarray) -> CountAutomaton:
        """The automaton of some of the arcs (ascending), with only the words that they use."""
        heads, head = np.unique(self.arc_head[arcs], return_inverse=True)
        tails, tail = np.unique(self.arc_tail[arcs], return_inverse=True)
        columns = [self.head_1[heads], self.head_2[heads], self.tail_1[tails], self.tail_2[tails]]
        used, number = np.unique(np.concatenate([[0], *columns]), return_inverse=True)
        bounds = np.cumsum([1] + [len(column) for column in columns])
        return CountAutomaton(self.words.take(pa.array(used[1:] - 1)),
                              *np.split(number, bounds)[1:5], head, tail, self.arc_count[arcs])

    def pruned(self, least_count: int) -> CountAutomaton:
        """Counts beginnings of up to three words as before if they occur ``least_count`` times."""
        first, second, third, _ = self.sequences()
        nothing = np.zeros(len(first), np.int64)
        short = CountAutomaton.build(self.words, [first, second, third, nothing], self.arc_count)
        first, second, third, fourth = short.sequences()
        # What rarely follows two words is counted with them alone.
        third = np.where(short.arc_count >= least_count, third, 0)
        short = CountAutomaton.build(self.words, [first, second, third, fourth[:len(first)]],
                                     short.arc_count)
        of_head = np.bincount(short.arc_head, short.arc_count, len(short.head_1))
        return short.part(np.flatnonzero(of_head[short.arc_head] >= least_count))

    def beginnings(self, length: int) -> tuple[list[np.ndarray], np.ndarray]:
        """All distinct beginnings of ``length`` words, as columns of word numbers, and their counts.

        Single words count only where they stand alone, followed by nothing.
        """
        columns = self.sequences()
        here = columns[length - 1] > 0
        if length == 1:
            here = columns[1] == 0
        columns = [column[here] for column in columns[:length]]
        changes = np.zeros(len(columns[0]), bool)
        changes[:1] = True
        for column in columns:
            changes[1:] |= column[1:] != column[:-1]
        first = np.flatnonzero(changes)
        counts = self.arc_count[here]
        return [column[first] for column in columns], (
            np.add.reduceat(counts, first) if len(first) else counts)

    def counts(self, phrases: pa.ListArray) -> np.ndarray:
        """Count of each phrase (a list of one to three words), 0 for unknown ones.

        The phrases are followed through the automaton together, word by word.
        """
        size, tails = len(self.words) + 1, len(self.tail_1)
        number = pc.fill_null(pc.index_in(phrases.flatten(), self.words), -1).to_numpy() + 1
        starts = phrases.offsets.to_numpy()[:-1] - phrases.offsets[0].as_py()
        length = np.diff(phrases.offsets.to_numpy())
        word = [np.where(length > at, number[np.minimum(starts + at, max(len(number) - 1, 0))], 0)
                for at in range(3)]
        known = (word[0] > 0) & ((length < 2) | (word[1] > 0)) & ((length < 3) | (word[2] > 0))
        heads = self.head_1.astype(np.int64) * size + self.head_2
        wanted = word[0].astype(np.int64) * size + word[1]
        head = np.searchsorted(heads, wanted)
        known &= head < len(heads)
        known[known] = heads[head[known]] == wanted[known]
        # All tails, or those that begin with the third word, are a range of numbers.
        low = np.where(length > 2, np.searchsorted(self.tail_1, word[2]), 0)
        high = np.where(length > 2, np.searchsorted(self.tail_1, word[2], "right"), tails)
        arcs = self.arc_head.astype(np.int64) * tails + self.arc_tail
        sums = np.append(0, np.cumsum(self.arc_count))
        found = (sums[np.searchsorted(arcs, head * tails + high)]
                 - sums[np.searchsorted(arcs, head * tails + low)])
        return np.where(known, found, 0)

    def packed(self) -> bytes:
        """All columns, each compressed by itself, after their compressed sizes."""
        text, bounds = text_bytes(self.words)
        columns = [text, np.diff(bounds).astype(np.int32)]
        for name in FIELDS:
            column = getattr(self, name)
            if name in ASCENDING:
                column = np.diff(column, prepend=0)
            columns.append(column.astype(np.int64 if name == "arc_count" else np.int32))
        frames = [zstandard.compress(column.tobytes(), 1) for column in columns]
        return np.array([len(frame) for frame in frames], np.int64).tobytes() + b"".join(frames)

    @staticmethod
    def unpacked(data: bytes) -> CountAutomaton:
        n_columns = 2 + len(FIELDS)
        ends = 8 * n_columns + np.cumsum(np.frombuffer(data, np.int64, n_columns))
        text, lengths, *columns = [
            zstandard.decompress(data[start:end])
            for start, end in zip([8 * n_columns, *ends[:-1]], ends)]
        offsets = np.append(0, np.cumsum(np.frombuffer(lengths, np.int32))).astype(np.int32)
        words = pa.StringArray.from_buffers(len(offsets) - 1, pa.py_buffer(offsets), pa.py_buffer(text))
        numbers = [np.frombuffer(column, np.int64 if name == "arc_count" else np.int32)
                   for name, column in zip(FIELDS, columns)]
        return CountAutomaton(words, *[
            np.cumsum(column, dtype=np.int32) if name in ASCENDING else column
            for name, column in zip(FIELDS, numbers)])
