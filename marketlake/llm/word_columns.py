"""The words of whole Arrow text columns as one string column, exact and without Python objects."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa

from marketlake.llm.hashing import text_bytes


@dataclass(frozen=True)
class WordColumn:
    """The words of some texts in a row; text i has those from ``bounds[i]`` to ``bounds[i+1]``.

    ``starts`` holds the byte at which each word begins, counted over all texts.
    """

    words: pa.StringArray
    bounds: np.ndarray
    starts: np.ndarray

    @property
    def lists(self) -> pa.ListArray:
        """One list of words for each text."""
        return pa.ListArray.from_arrays(pa.array(self.bounds, pa.int32()), self.words)


def word_column(texts: pa.Array, is_word_byte: np.ndarray) -> WordColumn:
    """Every longest run of bytes that ``is_word_byte`` marks; null texts have no words.

    The marked bytes must include all of 128 and above, so that no character is cut.
    """
    data, text_bounds = text_bytes(texts)
    inside = is_word_byte[data]
    edges = text_bounds[text_bounds < len(data)]
    opens = inside.copy()
    opens[1:] &= ~inside[:-1]
    opens[edges] = inside[edges]
    closes = inside.copy()
    closes[:-1] &= ~inside[1:]
    edges = text_bounds[text_bounds > 0] - 1
    closes[edges] = inside[edges]
    starts = np.flatnonzero(opens)
    offsets = np.zeros(len(starts) + 1, np.int32)
    np.cumsum(np.flatnonzero(closes) + 1 - starts, out=offsets[1:])
    words = pa.StringArray.from_buffers(
        len(starts), pa.py_buffer(offsets), pa.py_buffer(data[inside]))
    return WordColumn(words, np.searchsorted(starts, text_bounds), starts)
