"""Streaming jobs agree with the batch plans and survive restarts without loss or repeats."""

from __future__ import annotations

import os

from marketlake.plans import charts, cleaning, warehouse
from marketlake.schemas import RAW_ORDER_ITEMS, RAW_ORDERS
from marketlake.sources.tables import read_raw_table
from marketlake.streaming import live_tables as live
from marketlake.streaming.sources import read_raw_stream
from pyspark.sql import functions as F

from row_compare import same_rows


def _land(df, landing, part):
    """Deliver ``df`` as one finished Parquet file into the landing folder."""
    folder = f"{landing}_staging/{part}"
    df.coalesce(1).write.mode("overwrite").parquet(folder)
    os.makedirs(landing, exist_ok=True)
    for name in os.listdir(folder):
        if name.endswith(".parquet"):
            os.replace(os.path.join(folder, name), os.path.join(landing, f"batch{part}.parquet"))


def _split(raw, n):
    ids = raw.withColumn("__b", F.pmod(F.hash(*raw.columns), F.lit(n)))
    return [ids.where(F.col("__b") == i).drop("__b") for i in range(n)]


def test_clean_orders_stream_restarts_without_loss_or_repeats(spark, data_root, scratch):
    raw = read_raw_table(spark, os.path.join(data_root, "odd"), "orders")
    landing = os.path.join(scratch, "landing")
    out, ck = os.path.join(scratch, "orders_clean"), os.path.join(scratch, "_ck")
    first, second = _split(raw, 2)
    _land(first, landing, 1)
    live.run_to_end(live.start_clean_orders(read_raw_stream(spark, landing, "orders"), out, ck))
    # The second delivery also repeats every row of the first.
    _land(second.unionByName(first), landing, 2)
    live.run_to_end(live.start_clean_orders(read_raw_stream(spark, landing, "orders"), out, ck))
    live.run_to_end(live.start_clean_orders(read_raw_stream(spark, landing, "orders"), out, ck))
    streamed = live.read_clean_table(spark, out)
    batch = cleaning.clean_orders(raw)
    assert streamed.columns == batch.columns
    assert same_rows(streamed.collect(), batch.collect())


def test_order_state_does_not_depend_on_arrival_order(spark, scratch):
    t = __import__("datetime").datetime
    rows = [
        ("o1", "c", "approved", t(2018, 1, 1), t(2018, 1, 1), None, None, t(2018, 1, 9)),
        ("o1", "c", "shipped", t(2018, 1, 1), t(2018, 1, 1), t(2018, 1, 2), None, t(2018, 1, 9)),
        ("o1", "c", "delivered", t(2018, 1, 1), t(2018, 1, 1), t(2018, 1, 2), t(2018, 1, 5),
         t(2018, 1, 9)),
        ("o2", "c", "canceled", t(2018, 1, 1), t(2018, 1, 1), None, None, t(2018, 1, 9)),
        ("o3", "c", "shipped", t(2018, 1, 1), None, None, None, t(2018, 1, 9)),
        (None, "c", "created", t(2018, 1, 1), t(2018, 1, 1), None, None, t(2018, 1, 9)),
    ]
    results = []
    for order in ([0, 1, 2, 3, 4, 5], [2, 5, 1, 0, 4, 3]):
        work = os.path.join(scratch, "run" + "".join(map(str, order)))
        landing = os.path.join(work, "landing")
        log, ck = os.path.join(work, "state"), os.path.join(work, "_ck")
        for step, i in enumerate(order):
            _land(spark.createDataFrame([rows[i]], RAW_ORDERS), landing, step)
            live.run_to_end(live.start_order_state(read_raw_stream(spark, landing, "orders"), log, ck))
        results.append(sorted(tuple(r) for r in live.read_order_state(spark, log).collect()))
    assert results[0] == results[1]
    assert [(r[0], r[2]) for r in results[0]] == [("o1", "delivered")]


def test_monthly_revenue_from_two_streams_matches_batch(spark, data_root, scratch):
    extract = os.path.join(data_root, "odd")
    orders = read_raw_table(spark, extract, "orders")
    items = read_raw_table(spark, extract, "order_items")
    work = os.path.join(scratch, "work")
    order_landing, item_landing = os.path.join(scratch, "orders"), os.path.join(scratch, "items")
    # Items arrive first, their orders later.
    _land(items, item_landing, 1)
    _land(spark.createDataFrame([], RAW_ORDERS), order_landing, 1)

    def streams():
        return (read_raw_stream(spark, order_landing, "orders"),
                read_raw_stream(spark, item_landing, "order_items"))

    live.run_to_end(live.start_monthly_revenue(*streams(), work))
    _land(orders, order_landing, 2)
    _land(spark.createDataFrame([], RAW_ORDER_ITEMS), item_landing, 2)
    live.run_to_end(live.start_monthly_revenue(*streams(), work))
    got = live.read_monthly_revenue(spark, work).collect()
    clean_orders = cleaning.clean_orders(orders)
    totals = warehouse.order_totals(cleaning.clean_order_items(items))
    expected = charts.monthly_revenue(warehouse.delivered_orders(clean_orders, totals)).collect()
    assert same_rows(got, expected)
