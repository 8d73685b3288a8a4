"""Held-out accuracy of the text models on made-up texts."""

from __future__ import annotations

import random

import pytest
from pyspark.sql import functions as F

from marketlake.llm import quality_grades, toxicity


def made_up(first: int, count: int) -> list[tuple]:
    """Texts in which ``vile`` marks category a, and ``vile`` with ``grim`` category b as well."""
    rows = []
    for number in range(first, first + count):
        pick = random.Random(number)
        words = pick.choices([f"w{i}" for i in range(40)], k=30)
        grade = number % 3
        words += ["vile"] * (grade > 0) + ["grim"] * (grade > 1)
        pick.shuffle(words)
        rows.append((number, " ".join(words), int(grade > 0), int(grade > 1), grade))
    return rows


SCHEMA = "doc_id long, text string, a int, b int, grade int"


@pytest.fixture(scope="module")
def labelled(spark):
    odd = [(-1, None, 0, None, None), (-2, "", 0, 0, 0), (-2, "", 0, 0, 0)]
    return spark.createDataFrame(made_up(0, 240) + odd, SCHEMA).coalesce(2)


def test_chain_finds_held_out_categories(spark, labelled):
    new = spark.createDataFrame(made_up(1000, 90) + [(1, None, 0, 0, 0)], SCHEMA)
    found = toxicity.toxicity(new, labelled, ("a", "b")).join(new.select("doc_id", "a", "b"), "doc_id")
    rows = found.collect()
    assert len(rows) == 91
    right = sum((row.p_a > 0.5) == row.a and (row.p_b > 0.5) == row.b for row in rows)
    assert right >= 86


def test_grades_rise_with_quality(spark, labelled):
    new = spark.createDataFrame(made_up(1000, 90) + [(1, None, 0, 0, 0)], SCHEMA)
    rows = quality_grades.expected_grades(new, labelled, 3).join(
        new.select("doc_id", "grade"), "doc_id").collect()
    assert len(rows) == 91
    assert sum(round(row.expected_grade) == row.grade for row in rows) >= 80
    assert all(0 <= row.p_top <= row.expected_grade <= 2 for row in rows)


def test_without_labels_results_are_null(spark, labelled):
    nothing = labelled.limit(0)
    assert toxicity.toxicity(labelled, nothing, ("a",)).filter("p_a is null").count() == 243
    assert quality_grades.expected_grades(labelled, nothing, 3).filter("p_top is null").count() == 243


def test_category_without_labels_is_null(spark, labelled):
    some = labelled.withColumn("b", F.lit(None).cast("int"))
    rows = toxicity.toxicity(labelled, some, ("b", "a")).collect()
    assert len(rows) == 243
    assert all(row.p_b is None and 0 <= row.p_a <= 1 for row in rows)


def test_equal_texts_get_the_shares_of_their_grades(spark):
    """Without anything to tell texts apart, the likeliest chances are the shares of the grades."""
    rows = [(number, "same words", 0 if number < 20 else 1 if number < 70 else 2) for number in range(100)]
    labelled = spark.createDataFrame(rows, "doc_id long, text string, grade int")
    row = quality_grades.expected_grades(labelled, labelled, 3).first()
    assert row.p_top == pytest.approx(0.3, abs=0.01)
    assert row.expected_grade == pytest.approx(0.5 + 2 * 0.3, abs=0.02)


def test_no_documents_and_repeated_ones(spark, labelled):
    repeated = labelled.unionByName(labelled)
    assert quality_grades.expected_grades(labelled.limit(0), labelled, 3).count() == 0
    assert quality_grades.expected_grades(repeated, labelled, 3).count() == 486
    assert toxicity.toxicity(labelled.limit(0), labelled, ("a",)).count() == 0
