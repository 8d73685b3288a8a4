"""The texts that people read on the charts and in the key findings.

Amounts, counts and percentages are rounded exactly, halves to the even digit.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from marketlake.functions import expressions as X

MILLION = 1_000_000


def millions(amount) -> Column:
    """``R$1.23M``"""
    return F.concat(F.lit("R$"), X.rounded_quotient(amount, F.lit(MILLION), 2).cast("string"), F.lit("M"))


def whole_amount(amount) -> Column:
    """``R$456,789``"""
    return F.concat(F.lit("R$"), X.grouped(X.rounded_quotient(amount, F.lit(1)).cast("long")))


def percent(part, whole) -> Column:
    """``7.4%``"""
    return F.concat(
        X.rounded_quotient(F.col(part) * 100, whole, 1).cast("string"), F.lit("%"))


def _ranked(chart: DataFrame, name: str, order: list[Column], item: Column, label: Column) -> DataFrame:
    """Labels of one chart; its few rows are numbered in ``order``."""
    position = F.row_number().over(Window.orderBy(*order))
    return chart.select(F.lit(name).alias("chart_name"), position.alias("position"),
                        item.cast("string").alias("item"), label.alias("label"))


def _findings(findings: DataFrame, on_time: DataFrame) -> DataFrame:
    def named(item: str, amount: str) -> Column:
        return F.concat(F.col(item), F.lit(" — "), whole_amount(amount))

    late = on_time.select(F.concat(
        X.grouped("late"), F.lit(" ("), percent("late", "total"), F.lit(")"))).scalar()
    labels = {
        "peak_month": named("peak_month", "peak_revenue"),
        "late": late,
        "top_category": named("top_category", "top_category_revenue"),
        "top_city": named("top_city", "top_city_revenue"),
    }
    rows = F.array(*[F.struct(F.lit(at).alias("position"), F.lit(item).alias("item"), label.alias("label"))
                     for at, (item, label) in enumerate(labels.items(), 1)])
    return findings.select(F.inline(rows)).where(F.col("label").isNotNull()).select(
        F.lit("key_findings").alias("chart_name"), "position", "item", "label")


def chart_labels(categories: DataFrame, states: DataFrame, payments: DataFrame, cities: DataFrame,
                 scores: DataFrame, on_time: DataFrame, findings: DataFrame) -> DataFrame:
    """``chart_name, position, item, label`` for every bar of the charts and every key finding.

    Positions follow each chart's own order. A finding with a missing part has no row.
    """
    by = F.desc("revenue")
    return reduce(DataFrame.unionByName, [
        _ranked(categories, "top_categories", [by, F.col("product_category_name_english")],
                F.col("product_category_name_english"), millions("revenue")),
        _ranked(states, "late_rate_by_state", [F.desc("late_pct"), F.col("customer_state")],
                F.col("customer_state"), percent("late", "total")),
        _ranked(payments, "payment_mix", [F.desc("total_value"), F.col("payment_type")],
                F.col("payment_type"), F.concat(F.lit("R$"), X.rounded_quotient(
                    "total_value", "transactions").cast("string"))),
        _ranked(cities, "top_cities", [by, F.col("customer_city"), F.col("customer_state")],
                F.col("label"), millions("revenue")),
        _ranked(scores, "review_score_counts", [F.col("review_score")],
                F.col("review_score"), X.grouped("reviews")),
        _findings(findings, on_time),
    ])
