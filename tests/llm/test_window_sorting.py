"""Sorted windows against plain sorting of the same strings."""

from __future__ import annotations

import numpy as np
import pytest

from marketlake.llm.window_sorting import sorted_windows

LENGTH = 50


@pytest.mark.parametrize("letters, size", [(1, 60), (2, 3000), (256, 3000), (4, 50)])
def test_order_and_distinct_windows(letters, size):
    random = np.random.default_rng(letters)
    text = random.integers(0, letters, size).astype(np.uint8)
    # Copies that part at different depths, and one at the very end.
    data = np.concatenate([text, text[:size // 2], text[5:], text])
    starts = random.permutation(len(data) - LENGTH + 1)
    order, opens = sorted_windows(data, starts, LENGTH)
    windows = [data[start:start + LENGTH].tobytes() for start in starts]
    assert sorted(order) == list(range(len(starts)))
    found = [windows[place] for place in order]
    assert found == sorted(windows)
    assert opens.tolist() == [i for i in range(len(found)) if not i or found[i] != found[i - 1]]


def test_no_windows():
    order, opens = sorted_windows(np.zeros(0, np.uint8), np.zeros(0, np.int64), LENGTH)
    assert len(order) == len(opens) == 0
