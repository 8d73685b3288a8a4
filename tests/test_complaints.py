"""Terms of made-up reviews, worked out by hand."""

from __future__ import annotations

from marketlake.plans.complaints import complaint_terms


def test_terms_and_lift(spark):
    rows = [("negative", "Não veio", "veio... NÃO!"), ("negative", "", "3 dias"), ("positive", "veio", ""),
            ("neutral", "", "tudo bem"), ("positive", "", "10/10 👍")]
    reviews = spark.createDataFrame(
        rows, "sentiment string, review_comment_title string, review_comment_message string")
    found = {row.term: tuple(row)[1:] for row in complaint_terms(reviews).collect()}
    assert found == {"não": (1, 0, None), "veio": (1, 1, 1.0), "não veio": (1, 0, None),
                     "veio não": (1, 0, None), "dias": (1, 0, None)}
    assert complaint_terms(reviews.limit(0)).count() == 0
