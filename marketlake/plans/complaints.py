"""What unhappy buyers write about."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from marketlake.functions import expressions as X
from marketlake.operators.rows import with_one_row

WORD = r"\p{L}[\p{L}\p{M}]*"
FIELDS = ["review_comment_title", "review_comment_message"]


def terms(text) -> Column:
    """The lower-case words of a text, and its pairs of successive words, joined by a space."""
    words = F.regexp_extract_all(F.lower(text), F.lit(WORD), F.lit(0))
    following = F.slice(words, 2, F.greatest(F.size(words), F.lit(1)))
    # The last word has none after it.
    pairs = F.array_compact(F.zip_with(words, following, lambda a, b: F.concat(a, F.lit(" "), b)))
    return F.concat(words, pairs)


def complaint_terms(reviews: DataFrame) -> DataFrame:
    """Terms of negative reviews, with how many reviews have them and their ``lift``.

    ``lift`` is a term's share of the negative reviews over its share of the others; null if no other
    review has it. A review counts once per term. Reviews without words don't count.
    """
    negative = F.col("sentiment") == "negative"
    counts = [F.count_if(negative).alias("negative_reviews"), F.count_if(~negative).alias("other_reviews")]
    written = reviews.select(
        "sentiment", F.array_distinct(F.concat(*[terms(field) for field in FIELDS])).alias("terms")
    ).where(F.size("terms") > 0)
    totals = written.agg(*counts).toDF("all_negative", "all_other")
    by_term = written.select("sentiment", F.explode("terms").alias("term")).groupBy("term").agg(
        *counts).where(F.col("negative_reviews") > 0)
    return with_one_row(by_term, totals).select(
        "term", "negative_reviews", "other_reviews",
        (F.col("negative_reviews") / F.col("all_negative")
         / X.ratio(F.nullif("other_reviews", F.lit(0)), F.col("all_other"))).alias("lift"))
