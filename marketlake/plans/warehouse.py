"""The star schema: six dimensions and the order fact, built from the clean tables.

Items and reviews are reduced to order grain before they meet the orders, so the fact keeps one
row per clean order row and the shuffles carry per-order aggregates, not item rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marketlake.functions import expressions as X
from marketlake.operators.aggregates import latest_per_key
from marketlake.operators.rows import date_spine

MONEY_SUM = "decimal(28,2)"


def order_totals(items: DataFrame) -> DataFrame:
    """Per order of the clean items: item revenue (price only), freight and number of items.

    Freight of an order whose freight values are all missing is 0.
    """
    return items.groupBy("order_id").agg(
        F.sum("price").cast(MONEY_SUM).alias("total_order_value"),
        F.coalesce(F.sum("freight_value"), F.lit(0)).cast(MONEY_SUM).alias("total_freight_value"),
        F.count(F.lit(1)).alias("total_items"),
    )


def latest_review_per_order(reviews: DataFrame) -> DataFrame:
    """Per order, the latest non-null score and the latest non-null sentiment.

    Reviews are ordered by answer time with a missing time counting as the latest; reviews with
    the same time are ordered by score, a missing score first. Score and sentiment are picked
    independently, so they can come from different reviews.
    """
    answered = F.col("review_answer_timestamp")
    score = F.col("review_score")
    order = [answered.isNull(), answered, score.isNotNull(), score]
    return latest_per_key(reviews, "order_id", order, ["review_score", "sentiment"])


def delivered_orders(orders: DataFrame, totals: DataFrame) -> DataFrame:
    """Clean orders whose status is exactly ``delivered``, with their item totals (null when the
    order has no items). Catalyst pushes the status filter below the join into the scan."""
    return orders.join(totals, "order_id", "left").filter(F.col("order_status") == "delivered")


def fact_orders(orders: DataFrame, totals: DataFrame, latest: DataFrame) -> DataFrame:
    """One row per distinct clean order row with its totals and latest review; times as dates.

    Missing item counts and numeric purchase parts become 0; money, score and sentiment stay
    null for orders without items or reviews.
    """
    zero = F.lit(0)
    joined = orders.join(totals, "order_id", "left").join(latest, "order_id", "left")
    return joined.select(
        "order_id",
        "customer_id",
        "order_status",
        F.to_date("order_purchase_timestamp").alias("purchase_date"),
        F.to_date("order_approved_at").alias("approved_date"),
        F.to_date("order_delivered_customer_date").alias("delivered_date"),
        F.to_date("order_estimated_delivery_date").alias("estimated_delivery_date"),
        "is_delivered",
        "is_late",
        "delivery_delay_days",
        F.coalesce("purchase_year", zero).alias("purchase_year"),
        F.coalesce("purchase_month", zero).alias("purchase_month"),
        "purchase_month_name",
        F.coalesce("purchase_quarter", zero).alias("purchase_quarter"),
        "purchase_dayofweek",
        F.coalesce("purchase_hour", zero).alias("purchase_hour"),
        F.col("total_order_value").cast("decimal(18,2)").alias("total_order_value"),
        F.col("total_freight_value").cast("decimal(18,2)").alias("total_freight_value"),
        F.coalesce("total_items", F.lit(0).cast("long")).alias("total_items"),
        "review_score",
        "sentiment",
    ).distinct()


def dim_customers(customers: DataFrame) -> DataFrame:
    """Customer rows offered to the warehouse, location columns renamed."""
    return customers.select(
        "customer_id",
        "customer_unique_id",
        F.col("customer_zip_code_prefix").alias("zip_code"),
        F.col("customer_city").alias("city"),
        F.col("customer_state").alias("state"),
    ).distinct()


def dim_products(products: DataFrame) -> DataFrame:
    """Product rows offered to the warehouse, with the two misspelt length columns renamed."""
    return products.select(
        "product_id",
        "product_category_name",
        "product_category_name_english",
        F.col("product_name_lenght").alias("product_name_length"),
        F.col("product_description_lenght").alias("product_description_length"),
        "product_photos_qty",
        "product_weight_g",
        "product_length_cm",
        "product_height_cm",
        "product_width_cm",
    ).distinct()


SELLER_DIMENSION_COLUMNS = ["seller_id", "zip_code", "city", "state"]


def dim_sellers(sellers: DataFrame) -> DataFrame:
    """Seller rows renamed by position; fails unless the input has exactly four columns."""
    if len(sellers.columns) != len(SELLER_DIMENSION_COLUMNS):
        raise ValueError(
            f"seller input has {len(sellers.columns)} columns, expected "
            f"{len(SELLER_DIMENSION_COLUMNS)}"
        )
    return sellers.toDF(*SELLER_DIMENSION_COLUMNS).distinct()


def dim_dates(orders: DataFrame) -> DataFrame:
    """One row per day from the first to the last purchase date of the clean orders."""
    days = date_spine(orders, "order_purchase_timestamp", "date_id")
    d = F.col("date_id")
    return days.select(
        "date_id",
        F.year(d).alias("year"),
        F.quarter(d).alias("quarter"),
        F.month(d).alias("month"),
        X.month_abbrev(d).alias("month_name"),
        F.dayofmonth(d).alias("day"),
        X.weekday_name(d).alias("day_of_week"),
        X.weekend_flag(d).alias("is_weekend"),
    )


def dim_payments(payments: DataFrame) -> DataFrame:
    """Payment rows offered to the warehouse; no filter against the orders."""
    return payments.select(
        "order_id", "payment_sequential", "payment_type", "payment_installments", "payment_value"
    ).distinct()


def dim_order_items(items: DataFrame) -> DataFrame:
    """Item rows offered to the warehouse, without the shipping limit."""
    return items.select(
        "order_id", "order_item_id", "product_id", "seller_id",
        "price", "freight_value", "item_total_value",
    ).distinct()
