"""Where, when and why revenue changes: fewer items sold, or lower prices."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marketlake.functions import expressions as X
from marketlake.operators.rows import nonnull, with_one_row

MONEY_SUM = "decimal(28,2)"
WIDE = "decimal(38,0)"


def monthly_sales(delivered: DataFrame, items: DataFrame, customers: DataFrame,
                  products: DataFrame) -> DataFrame:
    """``revenue`` and ``items`` per purchase month, customer state and category; ``unknown`` where
    an order's state or a product is missing.

    Items are summed per product before they meet the products, so a best-seller can't skew the join.
    """
    states = customers.groupBy("customer_id").agg(F.min("customer_state").alias("customer_state"))
    orders = delivered.where(nonnull("purchase_year", "purchase_month")).select(
        "order_id", "customer_id", X.month_start("purchase_year", "purchase_month").alias("period")
    ).join(states, "customer_id", "left").select(
        "order_id", "period", F.coalesce("customer_state", F.lit("unknown")).alias("customer_state"))
    per_product = orders.join(items.select("order_id", "product_id", "price"), "order_id").groupBy(
        "period", "customer_state", "product_id").agg(
        F.sum("price").alias("revenue"), F.count(F.lit(1)).alias("items"))
    category = F.coalesce("product_category_name_english", F.lit("unknown"))
    return per_product.join(
        products.select("product_id", "product_category_name_english"), "product_id", "left").groupBy(
        "period", "customer_state", category.alias("product_category_name_english")).agg(
        F.sum("revenue").cast(MONEY_SUM).alias("revenue"), F.sum("items").alias("items"))


def revenue_change_drivers(sales: DataFrame) -> DataFrame:
    """Each month's revenue next to the month before, per state and category of ``monthly_sales``.

    A group that sold in one of the two months has a row, with 0 for the other. ``volume_effect`` is what
    the change in items would have brought at last month's mean price, in whole cents with halves away from
    zero; the rest of the change is ``price_effect``. Without items in the month before all of it is volume.
    """
    keys = ["period", "customer_state", "product_category_name_english"]
    nothing = [F.lit(0).cast(MONEY_SUM), F.lit(0).cast("long")]
    now = sales.select(*keys, "revenue", "items", nothing[0].alias("prior_revenue"),
                       nothing[1].alias("prior_items"))
    # Last month's sales are carried forward instead of joined, so that groups that stopped selling stay.
    before = sales.select(
        F.add_months("period", 1).alias("period"), *keys[1:], nothing[0].alias("revenue"),
        nothing[1].alias("items"), F.col("revenue").alias("prior_revenue"),
        F.col("items").alias("prior_items"))
    both = now.unionByName(before).groupBy(*keys).agg(
        *[F.sum(name).cast(MONEY_SUM if "revenue" in name else "long").alias(name)
          for name in ["revenue", "items", "prior_revenue", "prior_items"]])
    months = sales.agg(F.min("period").alias("first_month"), F.max("period").alias("last_month"))
    inside = with_one_row(both, months).where(
        (F.col("period") > F.col("first_month")) & (F.col("period") <= F.col("last_month")))

    change = (F.col("revenue") - F.col("prior_revenue")).cast(MONEY_SUM)
    more = (F.col("items") - F.col("prior_items")).cast(WIDE)
    prior_items = F.nullif(F.col("prior_items"), F.lit(0)).cast("decimal(19,0)")
    cents = (F.col("prior_revenue") * 100).cast(WIDE)
    # Whole cents, from whole numbers only.
    size = F.call_function("div", 2 * F.abs(more) * cents + prior_items, 2 * prior_items)
    volume = F.coalesce((F.signum(more).cast("int") * size).cast("decimal(20,0)") * F.expr("0.01BD"), change)
    return inside.select(
        *keys, "revenue", "prior_revenue", change.alias("change"),
        volume.cast(MONEY_SUM).alias("volume_effect"),
        (change - volume).cast(MONEY_SUM).alias("price_effect"))
