"""Cleaning rules on small hand-built tables with nulls, repeated rows and repeated keys."""

from __future__ import annotations

import statistics
from datetime import datetime
from decimal import Decimal

from marketlake.operators.aggregates import exact_medians, latest_per_key
from marketlake.plans import cleaning, warehouse
from marketlake.schemas import (
    PRODUCT_MEASURES,
    RAW_CATEGORY_NAMES,
    RAW_ORDER_ITEMS,
    RAW_ORDERS,
    RAW_PAYMENTS,
    RAW_PRODUCTS,
    RAW_REVIEWS,
)
from pyspark.sql import functions as F

T = datetime


def _order(oid, status, approved=T(2018, 1, 2), delivered=None, due=T(2018, 1, 10)):
    return (oid, "c1", status, T(2018, 1, 1, 13, 5), approved, None, delivered, due)


def test_orders_split_dedup_and_flags(spark):
    rows = [
        _order("a", "delivered", delivered=T(2018, 1, 12, 8)),   # late by two days
        _order("a", "delivered", delivered=T(2018, 1, 12, 8)),   # exact copy
        _order("a", "delivered", delivered=T(2018, 1, 9)),       # same key, other values
        _order("b", "canceled"),
        _order("b", "canceled"),                                 # cancelled repeats stay
        _order("c", "unavailable"),
        _order("d", "Canceled"),                                 # statuses match exactly
        _order("e", "shipped", approved=None),                   # never approved
        _order("f", None),                                       # missing status is kept
    ]
    raw = spark.createDataFrame(rows, RAW_ORDERS)
    clean = cleaning.clean_orders(raw)
    got = sorted((r.order_id, r.order_status, r.is_delivered, r.is_late, r.delivery_delay_days)
                 for r in clean.collect())
    assert got == [
        ("a", "delivered", True, False, -1),
        ("a", "delivered", True, True, 2),
        ("d", "Canceled", False, False, None),
        ("f", None, False, False, None),
    ]
    cancelled = sorted(r.order_id for r in cleaning.cancelled_orders(raw).collect())
    assert cancelled == ["b", "b", "c"]
    first = clean.where(F.col("order_id") == "d").first()
    assert (first.purchase_hour, first.purchase_dayofweek, first.purchase_month_name) == (
        13, "Monday", "Jan")


def test_items_payments_reviews(spark):
    items = spark.createDataFrame(
        [
            ("o1", 1, "p1", "s1", T(2018, 1, 1), Decimal("10.00"), Decimal("2.50")),
            ("o1", 1, "p1", "s1", T(2018, 1, 1), Decimal("10.00"), Decimal("2.50")),
            ("o1", 2, "p2", "s1", T(2018, 1, 1), Decimal("0.00"), Decimal("1.00")),
            ("o2", 1, "p1", "s2", T(2018, 1, 1), None, Decimal("1.00")),
            ("o3", 1, "p3", "s2", T(2018, 1, 1), Decimal("5.00"), None),
        ],
        RAW_ORDER_ITEMS,
    )
    clean_items = cleaning.clean_order_items(items)
    got = sorted((r.order_id, r.order_item_id, r.item_total_value) for r in clean_items.collect())
    assert [(o, i) for o, i, _ in got] == [("o1", 1), ("o3", 1)]
    assert float(got[0][2]) == 12.5
    totals = {r.order_id: r for r in warehouse.order_totals(clean_items).collect()}
    assert totals["o3"].total_freight_value == Decimal("0.00")
    assert totals["o1"].total_items == 1

    payments = spark.createDataFrame(
        [
            ("o1", 1, "credit_card", 1, Decimal("12.50")),
            ("o1", 1, "credit_card", 1, Decimal("12.50")),
            ("o2", 1, "not_defined", 1, Decimal("3.00")),
            ("o3", 1, "voucher", 1, Decimal("0.00")),
            ("o4", 1, None, 2, Decimal("4.00")),
        ],
        RAW_PAYMENTS,
    )
    kept = sorted((r.order_id, r.payment_type) for r in cleaning.clean_payments(payments).collect())
    assert kept == [("o1", "credit_card"), ("o4", None)]

    reviews = spark.createDataFrame(
        [
            ("r1", "o1", 5, None, None, T(2018, 1, 3), T(2018, 1, 4)),
            ("r1", "o1", 5, None, None, T(2018, 1, 3), T(2018, 1, 4)),
            ("r2", "o2", 3, "ok", None, T(2018, 1, 3), None),
            ("r3", "o3", None, None, "sem nota", T(2018, 1, 3), T(2018, 1, 5)),
            ("r4", "o3", 1, None, None, T(2018, 1, 3), T(2018, 1, 4)),
        ],
        RAW_REVIEWS,
    )
    clean_reviews = cleaning.clean_reviews(reviews)
    got = sorted((r.review_id, r.review_comment_title, r.sentiment) for r in clean_reviews.collect())
    assert got == [("r1", "", "positive"), ("r2", "ok", "neutral"), ("r3", "", "negative"),
                   ("r4", "", "negative")]
    latest = {r.order_id: (r.review_score, r.sentiment)
              for r in warehouse.latest_review_per_order(clean_reviews).collect()}
    # o3: the later answer has no score, so the score comes from the earlier review.
    assert latest == {"o1": (5, "positive"), "o2": (3, "neutral"), "o3": (1, "negative")}


def test_products_medians_counted_before_dedup(spark):
    measures = [None] * len(PRODUCT_MEASURES)
    rows = [
        ("p1", "beleza", 10.0, *measures[1:]),
        ("p1", "beleza", 10.0, *measures[1:]),          # copy: counted for the median
        ("p2", None, 40.0, *measures[1:]),
        ("p3", "sem_traducao", None, *measures[1:]),
    ]
    products = spark.createDataFrame(rows, RAW_PRODUCTS)
    names = spark.createDataFrame([("beleza", "beauty")], RAW_CATEGORY_NAMES)
    clean = {r.product_id: r for r in cleaning.clean_products(products, names).collect()}
    assert len(clean) == 3
    assert clean["p3"].product_name_lenght == 10.0          # median of 10, 10, 40
    assert clean["p2"].product_category_name == "unknown"
    assert clean["p2"].product_category_name_english == "unknown"
    assert clean["p3"].product_category_name_english == "unknown"
    assert clean["p1"].product_category_name_english == "beauty"
    assert clean["p1"].product_width_cm is None              # no values to take a median of


def test_exact_medians_match_brute_force(spark):
    import random

    rng = random.Random(7)
    rows = []
    for _ in range(501):
        rows.append((rng.choice([None, float(rng.randint(0, 30))]),
                     float(rng.randint(-5, 5)) if rng.random() < 0.9 else None))
    rows += [(3.0, None)] * 200                              # one value holding many rows
    df = spark.createDataFrame(rows, "x double, y double")
    got = {r.measure: (r.median, r.non_null) for r in exact_medians(df, ["x", "y"]).collect()}
    for i, name in enumerate(["x", "y"]):
        values = [r[i] for r in rows if r[i] is not None]
        assert got[name] == (statistics.median(values), len(values))


def test_latest_per_key_matches_brute_force(spark):
    import random

    rng = random.Random(11)
    rows = [(f"k{rng.randint(0, 20)}", rng.choice([None, rng.randint(0, 9)]),
             rng.choice([None, rng.randint(0, 50)])) for _ in range(400)]
    df = spark.createDataFrame(rows, "k string, t int, v int")
    got = {r.k: r.v for r in latest_per_key(
        df, "k", [F.col("t").isNull(), F.col("t"), F.col("v")], ["v"]).collect()}

    def rank(row):
        return (row[1] is None, row[1] if row[1] is not None else 0, row[2])

    expected = {}
    for key in {r[0] for r in rows}:
        candidates = [r for r in rows if r[0] == key and r[2] is not None]
        expected[key] = max(candidates, key=rank)[2] if candidates else None
    assert got == expected


def test_exact_medians_stay_exact_when_the_summary_is_approximate(spark):
    # Enough distinct values, and a coarse summary, that the quantile bounds are approximate.
    df = spark.range(200_001).select(
        ((F.col("id") * 7919) % 100_003).cast("double").alias("x"),
        F.when(F.col("id") % 5 == 0, None).otherwise((F.col("id") % 1000) / 3).alias("y"),
    )
    values = df.collect()
    got = {r.measure: (r.median, r.non_null)
           for r in exact_medians(df, ["x", "y"], accuracy=100).collect()}
    for i, name in enumerate(["x", "y"]):
        column = [r[i] for r in values if r[i] is not None]
        assert got[name][1] == len(column)
        assert abs(got[name][0] - statistics.median(column)) < 1e-9
