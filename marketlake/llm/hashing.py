"""Word and byte-window hashes of whole Arrow text columns, without a Python object per word.

Texts are read as UTF-8 bytes. Bytes get random 64-bit values, and the hash of a run of bytes is a
polynomial in them, so the hash of any run comes from running sums. Two different runs share a
hash with a chance of about 2**-60.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import lru_cache

import numpy as np
import pyarrow as pa

PIECE_BYTES = 1 << 18
BASE = np.uint64(0x9E3779B97F4A7C15)
BASE_INVERSE = np.uint64(pow(0x9E3779B97F4A7C15, -1, 1 << 64))
BYTE_VALUES = np.random.default_rng(20).integers(1, 1 << 64, 256, np.uint64)
# The same with A-Z read as a-z.
FOLDED_VALUES = BYTE_VALUES.copy()
FOLDED_VALUES[65:91] = BYTE_VALUES[97:123]


@dataclass(frozen=True)
class Words:
    """All words of some texts; text i has those from ``bounds[i]`` to ``bounds[i+1]``.

    Word j has hash ``hashes[j]`` and the bytes from ``starts[j]`` to ``ends[j]`` of all texts.
    """

    hashes: np.ndarray
    bounds: np.ndarray
    starts: np.ndarray
    ends: np.ndarray


def text_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The bytes of a string column and the bounds of its texts; null is empty."""
    if texts.null_count:
        texts = texts.fill_null("")
    texts = texts.cast(pa.large_string())
    _, offsets, data = texts.buffers()
    bounds = np.frombuffer(offsets, np.int64)[texts.offset:texts.offset + len(texts) + 1]
    everything = np.frombuffer(data, np.uint8) if data else np.zeros(0, np.uint8)
    return everything[bounds[0]:bounds[-1]], bounds - bounds[0]


def text_parts(batch: pa.RecordBatch, column: int, most_bytes: int,
               most_rows: int = 1 << 31) -> Iterator[pa.RecordBatch]:
    """``batch`` in parts of about ``most_bytes`` of text in ``column``, cut between rows."""
    _, bounds = text_bytes(batch.column(column))
    start = 0
    while start < batch.num_rows:
        stop = int(np.searchsorted(bounds, bounds[start] + most_bytes, "right")) - 1
        stop = min(max(stop, start + 1), start + most_rows, batch.num_rows)
        yield batch.slice(start, stop - start)
        start = stop


@lru_cache(maxsize=4)
def _powers(base: int, size: int) -> np.ndarray:
    powers = np.full(size, base, np.uint64)
    powers[0] = 1
    return np.multiply.accumulate(powers)


def mixed(hashes: np.ndarray) -> np.ndarray:
    """``hashes`` with every bit spread over all others, so that they can be ordered or cut."""
    hashes = (hashes ^ (hashes >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    hashes = (hashes ^ (hashes >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return hashes ^ (hashes >> np.uint64(31))


def word_hashes(texts: pa.Array, is_word_byte: np.ndarray, fold: bool = True) -> Words:
    """Hash every word of ``texts``: a longest run of bytes that ``is_word_byte`` marks.

    With ``fold``, A-Z equal a-z. The bytes are taken in pieces that end between words, so the working memory
    stays at a few times the piece and the longest word.
    """
    data, bounds = text_bytes(texts)
    opens = np.zeros(len(data) + 1, bool)
    opens[bounds] = True
    values = FOLDED_VALUES if fold else BYTE_VALUES
    hashes, starts, ends = [np.zeros(0, np.uint64)], [np.zeros(0, np.int64)], [np.zeros(0, np.int64)]
    at = 0
    while at < len(data):
        stop = _piece_end(data, at, is_word_byte)
        piece = data[at:stop]
        inside = is_word_byte[piece]
        first = inside.copy()
        first[1:] &= ~inside[:-1] | opens[at + 1:stop]
        last = inside.copy()
        last[:-1] &= ~inside[1:] | opens[at + 1:stop]
        first, last = np.flatnonzero(first), np.flatnonzero(last)
        hashes.append(_runs(values[piece], first, last))
        starts.append(first + at)
        ends.append(last + (at + 1))
        at = stop
    starts = np.concatenate(starts)
    return Words(np.concatenate(hashes), np.searchsorted(starts, bounds), starts,
                 np.concatenate(ends))


def _piece_end(data: np.ndarray, at: int, is_word_byte: np.ndarray) -> int:
    size = PIECE_BYTES
    while at + size < len(data):
        # Cut after the last byte between words.
        gaps = np.flatnonzero(~is_word_byte[data[at:at + size]])
        if len(gaps):
            return at + int(gaps[-1]) + 1
        size *= 2
    return len(data)


def _runs(values: np.ndarray, first: np.ndarray, last: np.ndarray) -> np.ndarray:
    size = 1 << max(18, int(len(values) - 1).bit_length())
    terms = values * _powers(int(BASE), size)[:len(values)]
    sums = np.cumsum(terms)
    return mixed((sums[last] - sums[first] + terms[first])
                 * _powers(int(BASE_INVERSE), size)[first])


def rolling_hashes(data: np.ndarray, length: int) -> np.ndarray:
    """Hash of the ``length`` bytes that start at each place of ``data``."""
    hashes = []
    for at in range(0, len(data) - length + 1, PIECE_BYTES - length):
        piece = data[at:at + PIECE_BYTES]
        sums = np.zeros(len(piece) + 1, np.uint64)
        np.cumsum(BYTE_VALUES[piece] * _powers(int(BASE), PIECE_BYTES)[:len(piece)], out=sums[1:])
        count = min(len(piece) - length + 1, PIECE_BYTES - length)
        hashes.append(mixed((sums[length:length + count] - sums[:count])
                            * _powers(int(BASE_INVERSE), PIECE_BYTES)[:count]))
    return np.concatenate(hashes)


def packed_48(numbers: np.ndarray) -> bytes:
    """48-bit numbers, all lowest bytes first, so that the even high bytes of sorted ones compress."""
    return numbers.astype("<u8").view(np.uint8).reshape(-1, 8)[:, :6].T.tobytes()


def unpacked_48(data: bytes) -> np.ndarray:
    """The inverse of ``packed_48``."""
    planes = np.frombuffer(data, np.uint8).reshape(6, -1)
    numbers = np.zeros((planes.shape[1], 8), np.uint8)
    numbers[:, :6] = planes.T
    return numbers.view("<u8").reshape(-1)


def byte_class(between: str) -> np.ndarray:
    """A table of the bytes that belong to words: all but the ASCII characters ``between`` them."""
    table = np.ones(256, bool)
    table[[ord(c) for c in between]] = False
    return table


# Words as runs of anything but white space.
SPACED_WORD_BYTES = byte_class(" \t\n\v\f\r")
