"""Totals for every choice of month, state and category that a dashboard's filters offer."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from marketlake.functions import expressions as X
from marketlake.operators.rows import nonnull

MONEY_SUM = "decimal(28,2)"
LEVELS = ["period", "customer_state", "product_category_name_english"]
COUNTED = ["orders", "late_orders", "buyers"]


def sold_items(delivered: DataFrame, items: DataFrame, customers: DataFrame,
               products: DataFrame) -> DataFrame:
    """Revenue and items per order, buyer, month, state and category; missing names are ``unknown``."""
    buyers = customers.groupBy("customer_id").agg(
        F.min("customer_state").alias("customer_state"), F.min("customer_unique_id").alias("buyer"))
    orders = delivered.where(nonnull("purchase_year", "purchase_month")).select(
        "order_id", "customer_id", "is_late", X.month_start("purchase_year", "purchase_month").alias("period")
    ).join(buyers, "customer_id", "left").withColumn(
        "customer_state", F.coalesce("customer_state", F.lit("unknown")))
    sold = orders.join(items.select("order_id", "product_id", "price"), "order_id").join(
        products.select("product_id", "product_category_name_english"), "product_id", "left").withColumn(
        "product_category_name_english", F.coalesce("product_category_name_english", F.lit("unknown")))
    return sold.groupBy("order_id", "buyer", *LEVELS).agg(
        F.sum("price").cast(MONEY_SUM).alias("revenue"), F.count(F.lit(1)).alias("items"),
        F.max("is_late").alias("is_late"))


def sales_cube(sold: DataFrame) -> DataFrame:
    """Totals of ``sold_items`` for every combination of its levels; null in a level means all values.

    Orders and buyers can have sales in several cells, and several sales in one. Each is brought together
    once, and its first sale in a cell is the one that counts there. Only the totals of cells are shuffled
    after that, not a row for every order and cell.
    """
    def counted(kind: str, key: Column, revenue=F.lit(0).cast(MONEY_SUM), items=F.lit(0).cast("long")) -> Column:
        return F.struct(F.lit(kind).alias("kind"), key.alias("key"), revenue.alias("revenue"), items.alias("items"))

    sales = sold.select(*LEVELS, F.inline(F.array(
        counted("orders", F.col("order_id"), F.col("revenue"), F.col("items")),
        counted("late_orders", F.when(F.col("is_late"), F.col("order_id"))),
        counted("buyers", F.col("buyer")),
    ))).where(F.col("key").isNotNull()).repartition("key").groupBy("kind", "key", *LEVELS).agg(
        F.sum("revenue").cast(MONEY_SUM).alias("revenue"), F.sum("items").alias("items"))

    cells = [_cell(LEVELS, F.lit(True))]
    for turn in range(len(LEVELS)):
        # One sort by these columns serves all choices of the first few of them.
        order = LEVELS[turn:] + LEVELS[:turn]
        for chosen in range(min(turn, 1), len(LEVELS)):
            same_cell = Window.partitionBy("kind", "key", *order[:chosen]).orderBy(*order[chosen:])
            first = f"first_{turn}_{chosen}"
            sales = sales.withColumn(first, F.row_number().over(same_cell) == 1)
            cells.append(_cell(order[:chosen], F.col(first)))
    return sales.select("kind", "revenue", "items", F.inline(F.array(*cells))).groupBy(*LEVELS).agg(
        F.sum("revenue").cast(MONEY_SUM).alias("revenue"), F.sum("items").alias("items"),
        *[F.count_if(F.col("first") & (F.col("kind") == kind)).alias(kind) for kind in COUNTED])


def _cell(chosen: list[str], first: Column) -> Column:
    """A sale's cell where only the ``chosen`` levels have a value, and whether it is the first one there."""
    return F.struct(*[(F.col(name) if name in chosen else F.lit(None)).alias(name) for name in LEVELS],
                    first.alias("first"))
