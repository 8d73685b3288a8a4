"""The chart tables of the sales analysis, and the one-row key findings.

Populations differ on purpose: the monthly, delivery, city and shopping-time charts use delivered
orders; the category, payment and review charts use every clean item, payment and review,
cancelled orders included. Revenue is item price without freight, except in the payment mix.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marketlake.functions import expressions as X
from marketlake.operators.aggregates import histogram, share_of_total
from marketlake.operators.rows import align_to_domain, nonnull, top_k

MONEY_SUM = "decimal(28,2)"
WEEKDAYS = ["Monday", "Tuesday", "Wednesday", "Thursday", "Friday", "Saturday", "Sunday"]


def revenue_sum(c: str = "total_order_value"):
    """Sum of money where a missing value (an order without items) adds 0."""
    return F.coalesce(F.sum(c), F.lit(0)).cast(MONEY_SUM)


def rows_count():
    return F.count(F.lit(1))


def late_count():
    return F.count_if(F.col("is_late"))


def monthly_revenue(delivered: DataFrame) -> DataFrame:
    """Item revenue and delivered orders per purchase month, in time order; empty months absent."""
    return (
        delivered.where(nonnull("purchase_year", "purchase_month"))
        .groupBy("purchase_year", "purchase_month")
        .agg(revenue_sum().alias("revenue"), rows_count().alias("orders"))
        .withColumn("period", X.month_start("purchase_year", "purchase_month"))
        .orderBy("period")
    )


def items_with_category(items: DataFrame, products: DataFrame) -> DataFrame:
    """Clean items with their product's English category; items of absent products drop out."""
    return items.join(
        products.select("product_id", "product_category_name_english"), "product_id", "inner"
    )


def category_revenue(items: DataFrame, products: DataFrame) -> DataFrame:
    """Revenue (price) and item rows per English category over the given items.

    Items are first reduced to one row per product, so the join with the products carries
    per-product sums instead of item rows and a best-selling product cannot skew it.
    """
    per_product = items.groupBy("product_id").agg(
        F.sum("price").alias("revenue"), rows_count().alias("orders")
    )
    return (
        items_with_category(per_product, products)
        .groupBy("product_category_name_english")
        .agg(F.sum("revenue").cast(MONEY_SUM).alias("revenue"), F.sum("orders").alias("orders"))
    )


def top_categories(items: DataFrame, products: DataFrame, k: int = 15) -> DataFrame:
    """The ``k`` English categories with the most item revenue over all clean items."""
    return top_k(category_revenue(items, products), "revenue", k, ["product_category_name_english"])


def weakest_categories(items: DataFrame, products: DataFrame, k: int = 15) -> DataFrame:
    """The ``k`` English categories with the least item revenue over all clean items."""
    return top_k(
        category_revenue(items, products), "revenue", k, ["product_category_name_english"],
        ascending=True,
    )


def on_time_rate(delivered: DataFrame) -> DataFrame:
    """Late and on-time counts and percentages; an unknown delivery time counts as on time."""
    return delivered.agg(rows_count().alias("total"), late_count().alias("late")).select(
        "total",
        "late",
        (F.col("total") - F.col("late")).alias("on_time"),
        X.percentage("late", "total").alias("late_pct"),
        X.percentage(F.col("total") - F.col("late"), "total").alias("on_time_pct"),
    )


def late_delays(delivered: DataFrame) -> DataFrame:
    """Delivered orders that arrived late and have a known delay."""
    return delivered.where(F.col("is_late") & F.col("delivery_delay_days").isNotNull())


def delay_histogram(delivered: DataFrame, cap: int = 60, bins: int = 30) -> DataFrame:
    """Days late of late orders, capped at ``cap``, in ``bins`` equal bins over the observed range."""
    capped = late_delays(delivered).select(
        X.clip_upper("delivery_delay_days", cap).alias("days_late")
    )
    return histogram(capped, "days_late", bins)


def mean_days_late(delivered: DataFrame) -> DataFrame:
    """Mean days late of late orders, not capped; null without late orders."""
    return late_delays(delivered).agg(
        F.avg(F.col("delivery_delay_days").cast("double")).alias("avg_days_late")
    )


def with_customer(delivered: DataFrame, customers: DataFrame) -> DataFrame:
    """Delivered orders joined to every clean customer row with their customer id.

    A customer id with two distinct rows counts its orders twice; no match drops the order.
    """
    return delivered.join(
        customers.select("customer_id", "customer_unique_id", "customer_city", "customer_state"),
        "customer_id",
        "inner",
    )


def state_late_rates(delivered: DataFrame, customers: DataFrame) -> DataFrame:
    """Per customer state: joined orders, late ones and the late percentage."""
    return (
        with_customer(delivered, customers)
        .where(F.col("customer_state").isNotNull())
        .groupBy("customer_state")
        .agg(rows_count().alias("total"), late_count().alias("late"))
        .withColumn("late_pct", X.percentage("late", "total"))
    )


def late_rate_by_state(
    delivered: DataFrame, customers: DataFrame, min_orders: int = 100, k: int = 10
) -> DataFrame:
    """The ``k`` states with the highest late rate among those with ``min_orders`` or more."""
    rates = state_late_rates(delivered, customers).where(F.col("total") >= min_orders)
    return top_k(rates, "late_pct", k, ["customer_state"])


def payment_mix_from_totals(by_type: DataFrame) -> DataFrame:
    """Mean value and share of value added to per-type ``transactions`` and ``total_value``."""
    with_mean = by_type.withColumn("avg_value", X.ratio("total_value", "transactions"))
    return share_of_total(with_mean, "total_value", "share_pct").orderBy(
        F.col("total_value").desc(), "payment_type"
    )


def payment_mix(payments: DataFrame) -> DataFrame:
    """Count, value, mean value and share of value per payment type, largest value first."""
    by_type = (
        payments.where(F.col("payment_type").isNotNull())
        .groupBy("payment_type")
        .agg(rows_count().alias("transactions"), F.sum("payment_value").cast(MONEY_SUM).alias("total_value"))
    )
    return payment_mix_from_totals(by_type)


def city_revenue(delivered: DataFrame, customers: DataFrame) -> DataFrame:
    """Delivered item revenue and orders per (city, state), as written; null places left out."""
    return (
        with_customer(delivered, customers)
        .where(nonnull("customer_city", "customer_state"))
        .groupBy("customer_city", "customer_state")
        .agg(revenue_sum().alias("revenue"), rows_count().alias("orders"))
    )


def top_cities(delivered: DataFrame, customers: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` (city, state) pairs with the most delivered revenue, with a display label."""
    top = top_k(city_revenue(delivered, customers), "revenue", k, ["customer_city", "customer_state"])
    return top.withColumn("label", X.place_label("customer_city", "customer_state"))


def review_score_counts(reviews: DataFrame) -> DataFrame:
    """Clean reviews per non-null score."""
    return (
        reviews.where(F.col("review_score").isNotNull())
        .groupBy("review_score")
        .agg(rows_count().alias("reviews"))
        .orderBy("review_score")
    )


def sentiment_mix(reviews: DataFrame) -> DataFrame:
    """Clean reviews and their share per sentiment, most frequent first."""
    counts = reviews.groupBy("sentiment").agg(rows_count().alias("reviews"))
    return share_of_total(counts, "reviews", "share_pct").orderBy(
        F.col("reviews").desc(), "sentiment"
    )


def orders_by_weekday(delivered: DataFrame) -> DataFrame:
    """Delivered orders for Monday to Sunday: always seven rows, null for a day without orders."""
    spark = delivered.sparkSession
    counts = (
        delivered.where(F.col("purchase_dayofweek").isNotNull())
        .groupBy("purchase_dayofweek")
        .agg(rows_count().alias("orders"))
    )
    return (
        align_to_domain(spark, counts, "purchase_dayofweek", WEEKDAYS, "day_number")
        .select(
            "day_number",
            "purchase_dayofweek",
            "orders",
            (F.col("day_number") >= 6).alias("is_weekend"),
        )
        .orderBy("day_number")
    )


def orders_by_hour(delivered: DataFrame) -> DataFrame:
    """Delivered orders per purchase hour; hours without orders absent."""
    return (
        delivered.where(F.col("purchase_hour").isNotNull())
        .groupBy("purchase_hour")
        .agg(rows_count().alias("orders"))
        .orderBy("purchase_hour")
    )


def key_findings(
    monthly: DataFrame, on_time: DataFrame, categories: DataFrame, cities: DataFrame
) -> DataFrame:
    """One row: peak month, late deliveries, top category and top city (title-cased).

    Each part is a frame of at most one row, evaluated once as a scalar subquery, so a part
    whose source is empty is null instead of emptying the whole row, and nothing is joined.
    """
    spark = monthly.sparkSession
    peak = monthly.orderBy(F.col("revenue").desc(), F.col("period").asc()).limit(1).select(
        X.month_year_name("period").alias("peak_month"), F.col("revenue").alias("peak_revenue")
    )
    late = on_time.select("late", "late_pct")
    category = categories.orderBy(
        F.col("revenue").desc(), F.col("product_category_name_english").asc()
    ).limit(1).select(
        F.col("product_category_name_english").alias("top_category"),
        F.col("revenue").alias("top_category_revenue"),
    )
    city = cities.orderBy(
        F.col("revenue").desc(), F.col("customer_city").asc(), F.col("customer_state").asc()
    ).limit(1).select(
        X.title_case("customer_city").alias("top_city"), F.col("revenue").alias("top_city_revenue")
    )
    parts = [peak, late, category, city]
    packed = spark.range(1).select(
        *[p.select(F.struct(*p.columns)).scalar().alias(f"__part{i}") for i, p in enumerate(parts)]
    )
    return packed.select(
        *[F.col(f"__part{i}").getField(c).alias(c) for i, p in enumerate(parts) for c in p.columns]
    )
