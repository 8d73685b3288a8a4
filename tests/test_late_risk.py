"""The late-delivery forecast against what later happened to the orders."""

from __future__ import annotations

import os
from datetime import datetime, timedelta

from pyspark.sql import Observation
from pyspark.sql import functions as F

from marketlake import catalog
from marketlake.plans import late_risk


def test_late_orders_get_higher_probabilities(spark, data_root):
    folder = os.path.join(data_root, "sf0.1")
    risk = catalog.late_delivery_risk(spark, folder)
    clean = catalog.layers(spark, folder).clean
    outcome = clean.orders.where("order_status = 'delivered' AND is_delivered").groupBy("order_id").agg(
        F.max("is_late").alias("late"))
    rows = risk.join(outcome, "order_id", "left").collect()
    assert len({row.order_id for row in rows}) == len(rows)
    assert all(0 <= row.late_probability <= 1 for row in rows)
    known = sorted((row.late_probability, row.late) for row in rows if row.late is not None)
    late = sum(is_late for _, is_late in known)
    assert late >= 100
    # Pairs of a late and an on-time order in which the late one ranks higher.
    ranks = sum(rank for rank, (_, is_late) in enumerate(known) if is_late) - late * (late - 1) / 2
    assert ranks / (late * (len(known) - late)) >= 0.7
    assert 0.5 <= sum(chance for chance, _ in known) / late <= 2


def test_without_earlier_deliveries_all_are_equal(spark, data_root):
    clean = catalog.layers(spark, os.path.join(data_root, "odd")).clean
    tables = clean.order_items, clean.customers, clean.sellers
    undelivered = clean.orders.withColumn("order_delivered_customer_date", F.lit(None).cast("timestamp_ntz"))
    rows = late_risk.late_delivery_risk(undelivered, *tables).collect()
    assert rows and {row.late_probability for row in rows} == {0.5}
    assert late_risk.late_delivery_risk(clean.orders.limit(0), *tables).count() == 0


def test_forecast_works_after_an_observed_query(spark):
    counted = Observation()
    spark.range(3).observe(counted, F.count(F.lit(1)).alias("n")).collect()
    assert counted.get == {"n": 3}
    rows = []
    for i in range(300):
        bought = datetime(2018, 1, 1) + timedelta(days=i)
        late = i % 3 == 0
        rows.append((f"o{i}", f"c{i}", bought, bought, bought + timedelta(days=10),
                     bought + timedelta(days=12 if late else 8), late))
    orders = spark.createDataFrame(
        rows, "order_id string, customer_id string, order_purchase_timestamp timestamp_ntz, order_approved_at "
        "timestamp_ntz, order_estimated_delivery_date timestamp_ntz, order_delivered_customer_date timestamp_ntz, "
        "is_late boolean")
    customers = spark.createDataFrame(
        [(f"c{i}", "SP" if i % 3 == 0 else "RJ") for i in range(300)], "customer_id string, customer_state string")
    items = spark.createDataFrame(
        [(f"o{i}", "s", 10.0, 1.0) for i in range(300)],
        "order_id string, seller_id string, price double, freight_value double")
    sellers = spark.createDataFrame([("s", "SP")], "seller_id string, seller_state string")
    chances = {row.order_id: row.late_probability
               for row in late_risk.late_delivery_risk(orders, items, customers, sellers).collect()}
    assert set(chances) == {f"o{i}" for i in range(209, 300)}
    assert all((chance > 0.5) == (int(order[1:]) % 3 == 0) for order, chance in chances.items())
