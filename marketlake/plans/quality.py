"""Validation of the raw tables before cleaning, and the product-measure medians.

The audit reports what cleaning will act on (duplicate rows, missing values, removed statuses,
broken references); it never stops the cleaning. Every check is a count over whole raw tables.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marketlake.operators.aggregates import exact_medians
from marketlake.plans.cleaning import REMOVED_STATUSES
from marketlake.schemas import ORDER_STATUSES, PRODUCT_MEASURES


def product_attribute_medians(products: DataFrame) -> DataFrame:
    """Exact median and number of values of each product measure over all raw product rows."""
    return exact_medians(products, PRODUCT_MEASURES)


def _checks(table_name: str, df: DataFrame, checks: dict) -> DataFrame:
    """One aggregate pass over ``df`` computing every named count, then one row per check."""
    wide = df.agg(*[expr.cast("long").alias(name) for name, expr in checks.items()])
    stacked = F.explode(
        F.array(*[F.struct(F.lit(n).alias("check_name"), F.col(n).alias("bad_rows")) for n in checks])
    )
    return wide.select(stacked.alias("c")).select(
        F.lit(table_name).alias("table_name"), "c.check_name", "c.bad_rows"
    )


def _duplicates(table_name: str, df: DataFrame) -> DataFrame:
    """Rows minus distinct rows, from a count of each distinct row."""
    copies = df.groupBy(*df.columns).agg(F.count(F.lit(1)).alias("n"))
    return copies.agg(F.coalesce(F.sum(F.col("n") - 1), F.lit(0)).cast("long").alias("bad_rows")).select(
        F.lit(table_name).alias("table_name"), F.lit("duplicate_rows").alias("check_name"), "bad_rows"
    )


def _dangling(df: DataFrame, key: str, parent: DataFrame, parent_key: str) -> DataFrame:
    """Rows of ``df`` whose non-null ``key`` has no row in ``parent``."""
    known = parent.select(F.col(parent_key).alias(key)).distinct()
    return df.where(F.col(key).isNotNull()).join(known, key, "left_anti")


def _count_row(table_name: str, check_name: str, df: DataFrame) -> DataFrame:
    return df.agg(F.count(F.lit(1)).cast("long").alias("bad_rows")).select(
        F.lit(table_name).alias("table_name"), F.lit(check_name).alias("check_name"), "bad_rows"
    )


def raw_quality_audit(raw) -> DataFrame:
    """Bad-row counts per (raw table, check), every check listed even when it finds nothing."""
    status = F.col("order_status")
    parts = [
        _checks(
            "shop_orders",
            raw.orders,
            {
                "unapproved": F.count_if(F.col("order_approved_at").isNull()),
                "cancelled_status": F.count_if(F.coalesce(status.isin(REMOVED_STATUSES), F.lit(False))),
                "odd_status": F.count_if(status.isNotNull() & ~status.isin(ORDER_STATUSES)),
            },
        ),
        _checks(
            "shop_order_items",
            raw.order_items,
            {"bad_price": F.count_if(~F.coalesce(F.col("price") > 0, F.lit(False)))},
        ),
        _count_row("shop_order_items", "unknown_order",
                   _dangling(raw.order_items, "order_id", raw.orders, "order_id")),
        _count_row("shop_order_items", "unknown_product",
                   _dangling(raw.order_items, "product_id", raw.products, "product_id")),
        _count_row("shop_order_items", "unknown_seller",
                   _dangling(raw.order_items, "seller_id", raw.sellers, "seller_id")),
        _checks(
            "shop_payments",
            raw.payments,
            {
                "bad_value": F.count_if(~F.coalesce(F.col("payment_value") > 0, F.lit(False))),
                "not_defined_type": F.count_if(
                    F.coalesce(F.col("payment_type") == "not_defined", F.lit(False))
                ),
            },
        ),
        _count_row("shop_payments", "unknown_order",
                   _dangling(raw.payments, "order_id", raw.orders, "order_id")),
        _checks("shop_reviews", raw.reviews,
                {"null_score": F.count_if(F.col("review_score").isNull())}),
        _count_row("shop_reviews", "unknown_order",
                   _dangling(raw.reviews, "order_id", raw.orders, "order_id")),
        _checks("shop_products", raw.products,
                {"no_category": F.count_if(F.col("product_category_name").isNull())}),
    ]
    for name, df in [
        ("shop_orders", raw.orders), ("shop_customers", raw.customers),
        ("shop_order_items", raw.order_items), ("shop_payments", raw.payments),
        ("shop_reviews", raw.reviews), ("shop_products", raw.products),
        ("shop_sellers", raw.sellers),
    ]:
        parts.append(_duplicates(name, df))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out
