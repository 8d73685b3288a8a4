"""Sketch-based queries against exact answers, and the review-text model's held-out accuracy."""

from __future__ import annotations

import random
from collections import Counter
from datetime import datetime

from marketlake.plans import approximate, text_sentiment
from marketlake.plans.cleaning import clean_reviews
from marketlake.schemas import RAW_REVIEWS
from pyspark.sql import Observation
from pyspark.sql import functions as F


def test_approx_buyers_close_to_exact_with_a_hot_state(spark):
    rng = random.Random(3)
    rows = []
    for i in range(30_000):
        # A third of all rows sit in one state; buyers repeat across customer ids.
        state = "SP" if i % 3 == 0 else rng.choice(["RJ", "MG", "BA", None])
        rows.append((f"c{i}", f"u{rng.randint(0, 12_000)}", state))
    customers = spark.createDataFrame(rows, "customer_id string, customer_unique_id string, "
                                            "customer_state string")
    got = {r.customer_state: r.approx_buyers
           for r in approximate.approx_buyers_by_state(customers).collect()}
    exact = {}
    for _, buyer, state in rows:
        if state is not None:
            exact.setdefault(state, set()).add(buyer)
    assert set(got) == set(exact)
    for state, buyers in exact.items():
        assert abs(got[state] - len(buyers)) <= 0.04 * len(buyers)


def test_approx_delay_quantiles_within_rank_error(spark):
    rng = random.Random(5)
    delays = [rng.randint(-30, 5) for _ in range(20_000)] + [120] * 50 + [None] * 100
    delivered = spark.createDataFrame([(d,) for d in delays], "delivery_delay_days int")
    got = {r.quantile: r.delay_days
           for r in approximate.approx_delay_quantiles(delivered).collect()}
    values = sorted(d for d in delays if d is not None)
    n = len(values)
    for q in approximate.DELAY_QUANTILES:
        rank_lo = sum(v < got[q] for v in values)
        rank_hi = sum(v <= got[q] for v in values)
        target = q * n
        assert rank_lo - n / 1000 <= target <= rank_hi + n / 1000


def test_approx_delay_quantiles_without_values(spark):
    empty = spark.createDataFrame([(None,)], "delivery_delay_days int")
    got = approximate.approx_delay_quantiles(empty).collect()
    assert [(r.quantile, r.delay_days) for r in got] == [(0.5, None), (0.9, None), (0.99, None)]


def test_approx_top_products_equals_exact_counts(spark):
    rng = random.Random(9)
    products = ["hot"] * 3000 + [f"p{rng.randint(0, 400)}" for _ in range(6000)]
    items = spark.createDataFrame([(p,) for p in products], "product_id string")
    got = {r.product_id: r.approx_items
           for r in approximate.approx_top_products(items).collect()}
    counts = Counter(products)
    assert got == {p: c for p, c in counts.items() if c >= 0.01 * len(products)}


# Review texts below are made up for the test.
POSITIVE = ["produto excelente chegou rapido", "otimo vendedor recomendo", "amei a compra perfeito",
            "entrega antes do prazo excelente", "muito bom recomendo otimo"]
NEGATIVE = ["produto nao chegou pessimo", "veio quebrado horrivel", "atraso enorme pessimo vendedor",
            "nao recebi o produto ruim", "defeito horrivel nao recomendo"]
NEUTRAL = ["produto razoavel mediano", "chegou ok mediano", "regular nada demais razoavel"]


def _reviews(spark):
    rng = random.Random(13)
    rows = []
    for i in range(1500):
        kind = rng.choice(["pos", "pos", "neg", "neu"])
        text = rng.choice({"pos": POSITIVE, "neg": NEGATIVE, "neu": NEUTRAL}[kind])
        score = {"pos": rng.choice([4, 5]), "neg": rng.choice([1, 2]), "neu": 3}[kind]
        if i % 50 == 0:
            score = None
        title = None if i % 7 else "titulo"
        rows.append((f"r{i}", f"o{i % 900}", score, title, text, datetime(2018, 1, 1),
                     datetime(2018, 1, 2)))
    rows.append(("empty", "o1", 5, None, None, datetime(2018, 1, 1), None))
    return clean_reviews(spark.createDataFrame(rows, RAW_REVIEWS))


def test_text_model_beats_majority_label_on_held_out_reviews(spark):
    reviews = _reviews(spark)
    result = text_sentiment.held_out_accuracy(reviews, num_features=1 << 12).first()
    assert result.test_reviews > 100
    assert result.accuracy > 0.9
    assert result.accuracy > result.majority_accuracy + 0.2


def test_every_unscored_review_gets_a_label(spark):
    reviews = _reviews(spark)
    labelled = text_sentiment.label_missing_scores(reviews, num_features=1 << 12)
    assert labelled.count() == reviews.where(F.col("review_score").isNull()).count()
    assert {r.predicted_sentiment for r in labelled.collect()} <= set(text_sentiment.SENTIMENTS)


def test_reviews_without_text_follow_the_label_shares(spark):
    # Made-up reviews, none of them with text; the last one has no score.
    rows = [("a", "o", None, None, score, label) for score, label in
            [(5, "positive"), (4, "positive"), (1, "negative"), (None, "negative")]]
    reviews = spark.createDataFrame(
        rows, "review_id string, order_id string, review_comment_title string, "
        "review_comment_message string, review_score int, sentiment string").withColumn(
        "review_creation_date", F.lit(None).cast("timestamp_ntz"))
    found = text_sentiment.label_missing_scores(reviews).collect()
    assert [(r.predicted_sentiment, round(r.confidence, 3)) for r in found] == [("positive", 0.667)]
    nothing = text_sentiment.label_missing_scores(reviews.where("review_score is null")).collect()
    assert [(r.predicted_sentiment, r.confidence) for r in nothing] == [(None, None)]


def test_negations_reach_the_model():
    stop_words = text_sentiment.sentiment_pipeline().getStages()[1].getStopWords()
    assert "não" not in stop_words and "de" in stop_words


def test_two_sentiments_are_learnt_after_an_observed_query(spark):
    spark.range(3).observe(Observation(), F.count(F.lit(1)).alias("n")).collect()
    reviews = _reviews(spark).where("review_score <= 3")
    model = text_sentiment.train_text_sentiment(text_sentiment.labelled_reviews(reviews), 1 << 10, (0.03,))
    found = text_sentiment.predict_sentiment(model, reviews).select("sentiment", "predicted_sentiment").collect()
    assert found and all(row.sentiment == row.predicted_sentiment for row in found)
