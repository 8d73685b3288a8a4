"""Chat windows read back, their size and their loss mask. All conversations are made up."""

from __future__ import annotations

import hashlib

import pytest

from marketlake.llm import chat_windows

MARKS = "\\### Assistant: </turn>\n ok \\\\ ####  \\"


@pytest.fixture(scope="module")
def turns() -> list[tuple]:
    long = [(1, 0, "system", "be brief")] + [
        (1, i, ("user", "assistant")[i % 2], f"turn {i} " + "text " * (i * 7 % 60)) for i in range(1, 60)]
    return long + [(2, 0, "user", MARKS), (2, 1, "assistant", MARKS), (3, None, None, None),
                   (3, 1, "assistant", ""), (3, 1, "assistant", ""), (4, 0, "a: b", "x" * 5000)]


@pytest.mark.parametrize("budget", [200, 2048])
def test_windows_read_back(spark, turns, budget):
    table = spark.createDataFrame(turns, "conv_id long, turn long, role string, text string")
    windows = chat_windows.windows(table, budget=budget, history=40)
    found = {row.conv_id: row for row in chat_windows.digests(windows).collect()}
    for conv in {turn[0] for turn in turns}:
        own = sorted((t[1] is not None, t[1] or 0, t[2] or "", t[3] or "") for t in turns if t[0] == conv)
        said = "".join(f"{role}\n{text}\n" for _, _, role, text in own)
        learned = "".join(text for _, _, role, text in own if role == "assistant")
        row = found[conv]
        assert row.n_turns == len(own)
        assert row.turns_sha256 == hashlib.sha256(said.encode()).hexdigest()
        assert row.loss_chars == len(learned)
        assert row.loss_sha256 == hashlib.sha256(learned.encode()).hexdigest()


def test_later_windows_keep_the_system_turn_and_fit_the_budget(spark, turns):
    table = spark.createDataFrame(turns, "conv_id long, turn long, role string, text string")
    rows = chat_windows.windows(table, budget=200, history=40).filter("conv_id = 1").collect()
    assert len(rows) > 5
    for row in rows:
        assert row.text.startswith("### system: be brief</turn>\n")
        parts = row.text.split("</turn>\n")[:-1]
        assert sum(-(-len(part.split(": ", 1)[1]) // 4) + 4 for part in parts) <= 200
