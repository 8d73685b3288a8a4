"""Readable labels, and order facts read from text with unreadable fields; all rows are made up."""

from __future__ import annotations

import os
from decimal import ROUND_HALF_EVEN, Decimal

import pytest
from pyspark.sql import functions as F

from marketlake import catalog
from marketlake.functions import expressions as X
from marketlake.plans import labels, lenient_load


@pytest.mark.parametrize(("part", "whole", "places", "expected"), [
    ("0.50", 1, 0, "0"), ("1.50", 1, 0, "2"), ("2.50", 1, 0, "2"), ("2.51", 1, 0, "3"),
    ("1225000.00", 1_000_000, 2, "1.22"), ("1235000.00", 1_000_000, 2, "1.24"),
    ("1225000.01", 1_000_000, 2, "1.23"), ("300.00", 2000, 1, "0.2"), ("500.00", 2000, 1, "0.2"),
    ("0.00", 7, 1, "0.0"), ("5.00", 0, 1, None), (None, 3, 1, None),
])
def test_quotients_round_halves_to_the_even_digit(spark, part, whole, places, expected):
    row = spark.range(1).select(X.rounded_quotient(
        F.lit(part).cast("decimal(28,2)"), F.lit(whole), places).cast("string")).first()
    assert row[0] == expected


def test_labels_look_as_people_write_them(spark):
    def shown(column, **values):
        frame = spark.createDataFrame([tuple(values.values())], ", ".join(
            f"{name} {'decimal(28,2)' if isinstance(value, Decimal) else 'long'}"
            for name, value in values.items()))
        return frame.select(column).first()[0]

    assert shown(labels.millions("x"), x=Decimal("1234567.89")) == "R$1.23M"
    assert shown(labels.millions("x"), x=Decimal("1234567890.00")) == "R$1234.57M"
    assert shown(labels.millions("x"), x=Decimal("400.00")) == "R$0.00M"
    assert shown(labels.whole_amount("x"), x=Decimal("456788.50")) == "R$456,788"
    assert shown(labels.percent("late", "total"), late=74, total=1000) == "7.4%"
    assert shown(labels.percent("late", "total"), late=1, total=16) == "6.2%"


def test_every_chart_has_its_labels(spark, data_root):
    folder = os.path.join(data_root, "sf0.01")
    found = {(r.chart_name, r.position): (r["item"], r.label)
             for r in catalog.chart_labels(spark, folder).collect()}

    def rounded(value, places="1"):
        return Decimal(value).quantize(Decimal(places), ROUND_HALF_EVEN)

    expected = {}
    for at, r in enumerate(catalog.top_categories(spark, folder).collect(), 1):
        expected["top_categories", at] = (
            r.product_category_name_english, f"R${rounded(r.revenue / 1_000_000, '0.01')}M")
    for at, r in enumerate(catalog.late_rate_by_state(spark, folder).collect(), 1):
        expected["late_rate_by_state", at] = (
            r.customer_state, f"{rounded(Decimal(100 * r.late) / r.total, '0.1')}%")
    for at, r in enumerate(catalog.payment_mix(spark, folder).collect(), 1):
        expected["payment_mix", at] = (
            r.payment_type, f"R${rounded(r.total_value / r.transactions)}")
    for at, r in enumerate(catalog.top_cities(spark, folder).collect(), 1):
        expected["top_cities", at] = (r.label, f"R${rounded(r.revenue / 1_000_000, '0.01')}M")
    for at, r in enumerate(catalog.review_score_counts(spark, folder).collect(), 1):
        expected["review_score_counts", at] = (str(r.review_score), f"{r.reviews:,}")
    facts = catalog.key_findings(spark, folder).first()
    total = catalog.on_time_rate(spark, folder).first().total
    expected |= {
        ("key_findings", 1): ("peak_month", f"{facts.peak_month} — R${rounded(facts.peak_revenue):,}"),
        ("key_findings", 2): (
            "late", f"{facts.late:,} ({rounded(Decimal(100 * facts.late) / total, '0.1')}%)"),
        ("key_findings", 3): (
            "top_category", f"{facts.top_category} — R${rounded(facts.top_category_revenue):,}"),
        ("key_findings", 4): ("top_city", f"{facts.top_city} — R${rounded(facts.top_city_revenue):,}"),
    }
    assert found == expected


def test_unreadable_fields_are_set_aside(spark, scratch):
    names = list(lenient_load.FACT_FIELDS)
    good = ("a1,c,delivered,2022-03-04,2022-03-04,2022-03-09 10:11:12,2022-03-20,True,False,-11.0,2022.0,"
            "3.0,Mar,1.0,Friday,0.0,10.50,2.00,1.0,5.0,positive").split(",")
    bad = {
        "purchase_date": "2022-02-30", "is_late": "maybe", "delivery_delay_days": "soon",
        "purchase_year": "NaN", "purchase_hour": "99999999999", "total_order_value": "R$ 5",
        "total_items": "?", "review_score": "five",
    }
    rows = [good, [bad.get(name, value) for name, value in zip(names, good)], ["a3"] + [""] * 20]
    path = os.path.join(scratch, "in")
    # The columns come in another order than the fact's.
    spark.createDataFrame([",".join(reversed(row)) for row in [names] + rows], "string").coalesce(
        1).write.text(path)
    loaded = lenient_load.load_facts(spark, path, os.path.join(scratch, "out"))

    first, second, third = loaded.facts.orderBy("order_id", "bad_fields").collect()
    assert (first.delivered_date.isoformat(), first.total_order_value, first.delivery_delay_days,
            first.total_items, first.bad_fields) == ("2022-03-09", Decimal("10.50"), -11, 1, 0)
    defaults = {"is_late": False, "purchase_year": 0, "purchase_hour": 0, "total_items": 0}
    assert second.asDict() == first.asDict() | {
        name: defaults.get(name) for name in bad} | {"bad_fields": len(bad)}
    assert (third.is_delivered, third.total_items, third.review_score, third.bad_fields) == (
        False, 0, None, 0)

    (kept,) = loaded.quarantine.collect()
    assert [kept[name] for name in names] == rows[1]
    assert set(kept.bad_columns) == set(bad)
    counts = {r.column_name: r.bad_values for r in loaded.unreadable.collect()}
    assert counts == {name: int(name in bad) for name in names}
