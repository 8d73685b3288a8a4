"""Sorting the windows of a byte string: shallow by multikey quicksort, deep by blind tries.

Windows are first sorted by their leading bytes only: buckets by two bytes, then three-way quicksort
over keys of eight bytes, in which windows equal to the pivot go on to the next key. Groups that
still tie have long common prefixes, of which comparisons would read every byte again and again. Each
gets a blind trie: a node keeps only the place at which its windows first differ, and a branch for each
byte found there.

All groups of one depth are handled together in whole-array steps.
"""

from __future__ import annotations

import numpy as np

KEY_BYTES = 8
SHALLOW_KEYS = 2


def _runs(first: np.ndarray, size: np.ndarray) -> np.ndarray:
    """The numbers ``first[i], first[i] + 1, ...``, ``size[i]`` of them, for each i in turn."""
    before = np.cumsum(size) - size
    return np.repeat(first - before, size) + np.arange(size.sum())


def sorted_windows(data: np.ndarray, starts: np.ndarray, length: int) -> tuple[np.ndarray, np.ndarray]:
    """Order of the windows of ``length`` bytes at ``starts``, and where each distinct one begins in it.

    ``length`` is at least ``KEY_BYTES * SHALLOW_KEYS``; all windows lie inside ``data``.
    """
    order = np.arange(len(starts))
    opens = np.zeros(len(starts), bool)
    if len(starts):
        first, size = _shallow(data, starts, order, opens)
        _deep(data, starts, length, order, opens, first, size)
    return order, np.flatnonzero(opens)


def _shallow(data, starts, order, opens) -> tuple[np.ndarray, np.ndarray]:
    """Multikey quicksort of ``order``; the groups that tie in all keys."""
    bytes_at = np.lib.stride_tricks.sliding_window_view(data, KEY_BYTES)
    keys = np.stack([bytes_at[starts + KEY_BYTES * key].view(">u8").reshape(-1).astype(np.uint64)
                     for key in range(SHALLOW_KEYS)])
    # Buckets by the first two bytes save the first partitions.
    bucket = (keys[0] >> np.uint64(8 * KEY_BYTES - 16)).astype(np.uint16)
    order[:] = np.argsort(bucket, kind="stable")
    first = np.flatnonzero(np.r_[True, np.diff(bucket[order]) != 0])
    size, depth = np.diff(np.r_[first, len(starts)]), np.zeros(len(first), np.int64)
    opens[first] = True
    tied_first, tied_size = [], []
    while True:
        tied = (depth == SHALLOW_KEYS) & (size > 1)
        tied_first.append(first[tied])
        tied_size.append(size[tied])
        left = (depth < SHALLOW_KEYS) & (size > 1)
        first, size, depth = first[left], size[left], depth[left]
        if not len(first):
            return np.concatenate(tied_first), np.concatenate(tied_size)
        items = order[_runs(first, size)]
        values = keys[np.repeat(depth, size), items]
        begin = np.cumsum(size) - size
        # The middle one of three values is the pivot.
        three = np.sort(values[[begin, begin + size // 2, begin + size - 1]], axis=0)
        pivots = np.repeat(three[1], size)
        sides = [values < pivots, values == pivots, values > pivots]
        counts = [np.add.reduceat(side, begin, dtype=np.int64) for side in sides]
        firsts = [first, first + counts[0], first + counts[0] + counts[1]]
        for side, start, count in zip(sides, firsts, counts):
            order[_runs(start, count)] = items[side]
            opens[start[count > 0]] = True
        first, size = np.concatenate(firsts), np.concatenate(counts)
        depth = np.concatenate([depth, depth + 1, depth])


def _deep(data, starts, length, order, opens, first, size) -> None:
    """Order each tied group by a blind trie, level by level."""
    whole = np.lib.stride_tricks.sliding_window_view(data, length)
    while len(first):
        items = order[_runs(first, size)]
        begin = np.cumsum(size) - size
        group = np.repeat(np.arange(len(first)), size)
        # A group branches at the first byte in which any of its windows differs from the first one.
        differs = whole[starts[items]] != whole[starts[items[begin]]][group]
        place = np.where(differs.any(axis=1), differs.argmax(axis=1), length)
        branch = np.minimum.reduceat(place, begin)
        inner = branch < length
        split = inner[group]
        items, group = items[split], group[split]
        if not len(items):
            return
        edge = group * 256 + data[starts[items] + branch[group]]
        by_edge = np.argsort(edge, kind="stable")
        places = _runs(first[inner], size[inner])
        order[places] = items[by_edge]
        new = np.flatnonzero(np.r_[True, np.diff(edge[by_edge]) > 0])
        opens[places[new]] = True
        first, size = places[new], np.diff(np.r_[new, len(items)])
        first, size = first[size > 1], size[size > 1]
