"""Which recent orders are likely to arrive late, learnt from earlier deliveries.

Orders are judged by what is known when they are approved: their dates, items, and the states of buyer
and sellers. A logistic regression gives probabilities that agree with the late share on average.
"""

from __future__ import annotations

from pyspark.ml import Pipeline
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import FeatureHasher
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marketlake.session import fresh_dir
from marketlake.sources.models import stored_model

RECENT_DAYS = 90
# Of orders bought in the last weeks before the cutoff only the quick ones have been delivered by then.
SETTLED_DAYS = 60
# Earlier orders used for training at most, about; chosen by a hash of their id.
TRAINING_ORDERS = 2_000_000

NUMBERS = ["promised_days", "approval_hours", "n_items", "n_sellers", "price", "freight"]
NAMES = ["buyer_state", "seller_state", "same_state", "month", "weekday"]


def known_at_approval(orders: DataFrame, items: DataFrame, customers: DataFrame,
                      sellers: DataFrame) -> DataFrame:
    """One row per order id with what is known at approval, and when and whether it arrived late."""
    days = F.lit(86_400)
    purchased, approved = F.col("purchased"), F.col("approved")
    by_order = orders.groupBy("order_id").agg(
        F.max("order_purchase_timestamp").alias("purchased"), F.min("order_approved_at").alias("approved"),
        F.min("order_estimated_delivery_date").alias("due"), F.min("customer_id").alias("customer_id"),
        F.max("order_delivered_customer_date").alias("delivered"), F.max("is_late").alias("is_late"))
    states = customers.groupBy("customer_id").agg(F.min("customer_state").alias("buyer_state"))
    # Items are summed per seller first, so a large seller can't skew the join.
    parcels = items.groupBy("order_id", "seller_id").agg(
        F.count(F.lit(1)).alias("n_items"), F.sum("price").alias("price"), F.sum("freight_value").alias("freight"))
    baskets = parcels.join(sellers.groupBy("seller_id").agg(F.min("seller_state").alias("seller_state")),
                           "seller_id", "left").groupBy("order_id").agg(
        F.sum("n_items").cast("double").alias("n_items"), F.count(F.lit(1)).cast("double").alias("n_sellers"),
        F.log1p(F.sum("price")).alias("price"), F.log1p(F.sum("freight")).alias("freight"),
        F.min("seller_state").alias("seller_state"))
    return by_order.join(states, "customer_id", "left").join(baskets, "order_id", "left").withColumns({
        "promised_days": F.timestamp_diff("SECOND", purchased, F.col("due")) / days,
        "approval_hours": F.log1p(F.greatest(F.timestamp_diff("HOUR", purchased, approved), F.lit(0))),
        "same_state": (F.col("buyer_state") == F.col("seller_state")).cast("string"),
        "month": F.month("purchased").cast("string"), "weekday": F.dayofweek("purchased").cast("string"),
    })


def late_delivery_risk(orders: DataFrame, items: DataFrame, customers: DataFrame, sellers: DataFrame,
                       most: int = TRAINING_ORDERS) -> DataFrame:
    """``order_id`` and ``late_probability`` of the orders bought in the last ``RECENT_DAYS`` days.

    Missing facts count as average ones. If all earlier deliveries were late, or none, or there are none,
    every order gets the same probability: (late + 1) / (delivered + 2).
    """
    last = orders.agg(F.max("order_purchase_timestamp")).first()[0]
    cutoff = F.lit(last).cast("timestamp_ntz") - F.expr(f"INTERVAL {RECENT_DAYS} DAYS")
    # Written once, as training reads the facts many times.
    path = fresh_dir(orders.sparkSession, "late-risk")
    known_at_approval(orders, items, customers, sellers).write.parquet(path)
    facts = orders.sparkSession.read.parquet(path)
    recent = facts.where(F.col("purchased") >= cutoff)
    settled = F.col("purchased") < cutoff - F.expr(f"INTERVAL {SETTLED_DAYS} DAYS")
    earlier = facts.where((F.col("delivered") < cutoff) & settled).withColumn(
        "label", F.col("is_late").cast("double"))
    delivered, late, *means = earlier.agg(
        F.count(F.lit(1)), F.coalesce(F.sum("label"), F.lit(0.0)), *[F.avg(name) for name in NUMBERS]).first()
    if late in (0, delivered):
        return recent.select("order_id", F.lit((late + 1) / (delivered + 2)).alias("late_probability"))

    average = {name: mean or 0.0 for name, mean in zip(NUMBERS, means)}
    drawn = F.pmod(F.xxhash64("order_id"), F.lit(1_000_000)) < 1_000_000 * most / delivered
    model = Pipeline(stages=[
        FeatureHasher(inputCols=NUMBERS + NAMES, outputCol="features", numFeatures=1 << 12),
        LogisticRegression(maxIter=50, regParam=1e-3),
    ]).fit(earlier.where(drawn).fillna(average))
    model = stored_model(orders.sparkSession, model, "late-risk-model")
    return model.transform(recent.fillna(average)).select(
        "order_id", vector_to_array("probability")[1].alias("late_probability"))
