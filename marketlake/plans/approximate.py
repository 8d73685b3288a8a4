"""Approximate answers where an exact one would need a full distinct set or a full sort.

Each uses a mergeable sketch that Spark combines per partition before the shuffle:
HyperLogLog++ for distinct counts and the Greenwald-Khanna summary for quantiles.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marketlake.operators.rows import with_one_row

# Quantiles reported for delivery delays.
DELAY_QUANTILES = [0.5, 0.9, 0.99]


def approx_buyers_by_state(customers: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Estimated distinct buyers per customer state (HyperLogLog++, relative error ``rsd``)."""
    return (
        customers.where(F.col("customer_state").isNotNull())
        .groupBy("customer_state")
        .agg(F.approx_count_distinct("customer_unique_id", rsd).cast("double").alias("approx_buyers"))
    )


def approx_delay_quantiles(delivered: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Approximate quantiles of days between estimate and delivery, early deliveries negative.

    The rank error is at most ``1 / accuracy`` of the count. Always one row per quantile; the
    value is null when there are no delays.
    """
    spark = delivered.sparkSession
    q = F.array(*[F.lit(x) for x in DELAY_QUANTILES])
    summary = delivered.where(F.col("delivery_delay_days").isNotNull()).agg(
        F.percentile_approx("delivery_delay_days", q, accuracy).alias("values")
    )
    domain = spark.range(1).select(F.posexplode(q).alias("pos", "quantile"))
    return with_one_row(domain, summary).select(
        "quantile", F.element_at("values", F.col("pos") + 1).cast("int").alias("delay_days")
    )


def approx_top_products(items: DataFrame, share: float = 0.01) -> DataFrame:
    """Products holding at least ``share`` of the clean item rows, with their row counts.

    The counts are exact: a partial aggregate reduces each partition to one row per product
    before the shuffle, which costs less than shipping sketches, and exact counts meet any error
    bound. The threshold is a one-row aggregate attached as a scalar.
    """
    total = items.agg(F.count(F.lit(1)).alias("__n"))
    per_product = items.groupBy("product_id").agg(F.count(F.lit(1)).alias("approx_items"))
    return (
        with_one_row(per_product, total)
        .where(F.col("approx_items") >= F.col("__n") * share)
        .select("product_id", "approx_items")
    )
