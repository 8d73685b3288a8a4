"""The cleaning layer: raw marketplace tables in, clean tables out.

Steps keep a fixed order because it changes results: orders lose unapproved rows before the
status split; product medians are taken after the category join and before deduplication;
cancelled orders are kept with all their repeats. Orders, reviews and customers are deduplicated on
whole rows, so an order sent twice with different values keeps both versions. Items, payments,
products and sellers are deduplicated by key: rows with equal keys are copies there, and columns
that a query does not use are then neither read nor shuffled.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marketlake.functions import expressions as X
from marketlake.operators.aggregates import impute_median
from marketlake.operators.rows import filter_not_equal, split_by_values
from marketlake.schemas import PRODUCT_MEASURES

# Order statuses that remove an order from the clean orders (matched exactly).
REMOVED_STATUSES = ["canceled", "unavailable"]


def _approved_with_flags(orders: DataFrame) -> DataFrame:
    """Approved raw orders with delivery flags and purchase-time parts."""
    delivered = F.col("order_delivered_customer_date")
    due = F.col("order_estimated_delivery_date")
    bought = F.col("order_purchase_timestamp")
    return orders.dropna(subset=["order_approved_at"]).withColumns(
        {
            "is_delivered": X.present_flag(delivered),
            "is_late": X.late_flag(delivered, due),
            "delivery_delay_days": X.floor_day_diff(due, delivered),
            "purchase_year": F.year(bought),
            "purchase_month": F.month(bought),
            "purchase_month_name": X.month_abbrev(bought),
            "purchase_dayofweek": X.weekday_name(bought),
            "purchase_hour": F.hour(bought),
            "purchase_quarter": F.quarter(bought),
        }
    )


def clean_order_rows(orders: DataFrame) -> DataFrame:
    """The row-by-row part of order cleaning (everything but deduplication).

    Approved orders, enriched, without cancelled or unavailable ones. Each row is treated on its
    own, so the same rules apply to a stream of arriving rows.
    """
    _, kept = split_by_values(_approved_with_flags(orders), "order_status", REMOVED_STATUSES)
    return kept


def clean_orders(orders: DataFrame) -> DataFrame:
    """Approved orders, enriched, without cancelled or unavailable ones, one copy of each row."""
    # Equal rows share their order, so one shuffle serves this step and the joins by order.
    return clean_order_rows(orders).repartition("order_id").distinct()


def cancelled_orders(orders: DataFrame) -> DataFrame:
    """Approved orders whose status is exactly canceled or unavailable, repeats included."""
    removed, _ = split_by_values(_approved_with_flags(orders), "order_status", REMOVED_STATUSES)
    return removed


def clean_products(products: DataFrame, category_names: DataFrame) -> DataFrame:
    """Products with their English category, ``unknown`` for missing names, medians for missing
    measures, one copy of each row.

    The category lookup is small, so the planner broadcasts it when its measured size is under
    ``spark.sql.autoBroadcastJoinThreshold`` and shuffles both sides otherwise. The medians are
    exact and are taken over every product row, duplicates included, before deduplication.
    """
    named = products.join(category_names, "product_category_name", "left").fillna(
        {"product_category_name": "unknown", "product_category_name_english": "unknown"}
    )
    filled = impute_median(named, PRODUCT_MEASURES)
    return filled.select(
        "product_id", "product_category_name", *PRODUCT_MEASURES, "product_category_name_english"
    ).dropDuplicates(["product_id"])


def clean_review_rows(reviews: DataFrame) -> DataFrame:
    """Reviews with empty strings for missing text and a score-based sentiment (row by row)."""
    return reviews.fillna({"review_comment_title": "", "review_comment_message": ""}).withColumn(
        "sentiment", X.score_sentiment("review_score")
    )


def clean_reviews(reviews: DataFrame) -> DataFrame:
    """Reviews with empty strings for missing text and a score-based sentiment, one copy each."""
    return clean_review_rows(reviews).distinct()


def clean_item_rows(items: DataFrame) -> DataFrame:
    """Items with a positive price and their total with freight (row by row)."""
    return items.withColumn("item_total_value", X.item_total("price", "freight_value")).filter(
        F.col("price") > 0
    )


def clean_order_items(items: DataFrame) -> DataFrame:
    """Items with a positive price and their total with freight, one copy of each row."""
    return clean_item_rows(items).repartition("order_id").dropDuplicates(
        ["order_id", "order_item_id"])


def clean_payment_rows(payments: DataFrame) -> DataFrame:
    """Payments without the ``not_defined`` type and with a positive value (row by row)."""
    defined = filter_not_equal(payments, "payment_type", "not_defined")
    return defined.filter(F.col("payment_value") > 0)


def clean_payments(payments: DataFrame) -> DataFrame:
    """Payments without the ``not_defined`` type and with a positive value, one copy each."""
    return clean_payment_rows(payments).repartition("order_id").dropDuplicates(
        ["order_id", "payment_sequential"])


def clean_customers(customers: DataFrame) -> DataFrame:
    """Customers with exact duplicate rows removed; text is left as sent."""
    return customers.distinct()


def clean_sellers(sellers: DataFrame) -> DataFrame:
    """Sellers with exact duplicate rows removed; text is left as sent."""
    return sellers.dropDuplicates(["seller_id"])


@dataclass(frozen=True)
class CleanTables:
    """The clean layer as lazy DataFrames (or as tables read back after the cleaning job)."""

    orders: DataFrame
    cancelled_orders: DataFrame
    products: DataFrame
    reviews: DataFrame
    order_items: DataFrame
    payments: DataFrame
    customers: DataFrame
    sellers: DataFrame


# Written table name of each clean table, in the order the cleaning job writes them.
CLEAN_TABLE_NAMES = {
    "orders": "orders_clean",
    "cancelled_orders": "cancelled_orders",
    "products": "products_clean",
    "reviews": "reviews_clean",
    "order_items": "order_items_clean",
    "payments": "payments_clean",
    "customers": "customers_clean",
    "sellers": "sellers_clean",
}


def clean_all(raw) -> CleanTables:
    """Build every clean table from the raw tables (see ``marketlake.sources.tables``)."""
    return CleanTables(
        orders=clean_orders(raw.orders),
        cancelled_orders=cancelled_orders(raw.orders),
        products=clean_products(raw.products, raw.category_names),
        reviews=clean_reviews(raw.reviews),
        order_items=clean_order_items(raw.order_items),
        payments=clean_payments(raw.payments),
        customers=clean_customers(raw.customers),
        sellers=clean_sellers(raw.sellers),
    )
