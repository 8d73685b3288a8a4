"""License notices in made-up documents."""

from __future__ import annotations

import random
import textwrap

from marketlake.llm import license_scan


def test_notices_are_told_apart_by_wording(spark):
    rows = [
        (1, "text\nLicensed  under the Apache License, version 2.0. And more text."),
        (2, "This work is licensed under the GNU General Public License, version 2."),
        (3, "x " * 5000 + "Released under the MIT License." + " y" * 5000 + " Licensed under CC BY-NC 4.0."),
        (4, "He has a driving licence."), (5, ""), (6, None),
    ]
    found = license_scan.license_notices(spark.createDataFrame(rows, "doc_id long, text string"))
    confirmed = sorted((r.doc_id, r.license) for r in found.collect() if r.confirmed)
    assert confirmed == [(1, "Apache-2.0"), (2, "GPL-2.0"), (3, "CC-BY-NC-4.0"), (3, "MIT")]


def test_notices_inside_varied_prose_are_found(spark):
    pick = random.Random(7)
    prose = [" ".join("".join(pick.choices("abcdefghijklmnoprstuvw", k=pick.randint(2, 9)))
                      for _ in range(80)) for _ in range(2 * len(license_scan.NOTICES))]
    rows = [(at, f"{prose[2 * at]}. {notice} {prose[2 * at + 1]}")
            for at, (_, notice) in enumerate(license_scan.NOTICES)]
    found = license_scan.license_notices(spark.createDataFrame(rows, "doc_id long, text string"))
    confirmed = sorted((r.doc_id, r.license) for r in found.collect() if r.confirmed)
    assert confirmed == [(at, name) for at, (name, _) in enumerate(license_scan.NOTICES)]


def confirmed(text: str) -> list[tuple[str, str]]:
    found = license_scan.NoticeMatcher(license_scan.NOTICES).notices(text)
    assert all(text[row["start"]:].startswith(row["notice"]) for row in found)
    return [(row["license"], row["notice"]) for row in found if row["confirmed"]]


def test_every_notice_of_a_line_is_returned():
    assert [name for name, _ in confirmed(
        "Code: Released under the MIT License. Text: Licensed under CC BY 4.0.")] == ["MIT", "CC-BY-4.0"]
    assert [name for name, _ in confirmed(
        "Licensed under the MIT License or the Apache License, Version 2.0.")] == ["Apache-2.0", "MIT"]
    assert [name for name, _ in confirmed(
        "Licensed under the GNU Lesser General Public License, version 3.")] == ["LGPL-3.0"]
    assert confirmed("Released under the Acme License.") == []
    # Mentions at any distance before a notice do not cut it.
    for n_words in range(0, 120, 7):
        text = "A license. " + "word " * n_words + "Licensed under the Apache License, Version 2.0. "
        assert [name for name, _ in confirmed(text * 3)] == ["Apache-2.0"] * 3


def test_all_usual_notices_in_one_text():
    text = " ".join(notice for _, notice in license_scan.NOTICES)
    assert [name for name, _ in confirmed(text)] == [name for name, _ in license_scan.NOTICES]


def test_notices_and_license_texts_may_run_over_lines():
    assert [name for name, _ in confirmed(
        "# Licensed under the Apache License,\n# Version 2.0.\n")] == ["Apache-2.0"]
    for name, notice in license_scan.NOTICES:
        wrapped = "\n".join(" * " + line for line in textwrap.wrap(notice, 40))
        assert [found for found, _ in confirmed(f"/*\n{wrapped}\n */\nint main();")] == [name], notice
