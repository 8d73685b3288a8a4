"""Keyed tables after inserts, updates, deletes and replays, and the order fact kept in one."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import functions as F

from marketlake.plans import fact_update
from marketlake.sources.keyed import merge, read_keyed
from marketlake.sources.tables import read_raw_tables

from row_compare import same_rows

SCHEMA = "id string, n int"


def greatest(stored, batch):
    return stored.unionByName(batch).groupBy("id").agg(F.max("n").alias("n"))


def test_one_row_per_key_after_many_batches(spark, scratch):
    batches = [[("a", 1), ("b", 5)], [], [("a", 3), ("a", 2), (None, 1)], [("a", 1), ("c", None)]]
    # The last batch is delivered twice.
    for batch in [*batches, batches[-1]]:
        merge(spark.createDataFrame(batch, SCHEMA), scratch, "id", greatest, buckets=3)
    rows = sorted(map(tuple, read_keyed(spark, scratch).collect()), key=str)
    assert rows == [("a", 3), ("b", 5), ("c", None), (None, 1)]


def test_deleting_all_rows_and_a_batch_that_fails(spark, scratch):
    rows = spark.createDataFrame([("a", 1), ("b", 2)], SCHEMA)
    merge(rows, scratch, "id", greatest)
    with pytest.raises(Exception, match="broken"):
        merge(rows, scratch, "id", lambda stored, batch: batch.withColumn(
            "n", F.raise_error(F.lit("broken")).cast("int")))
    assert read_keyed(spark, scratch).count() == 2
    merge(rows, scratch, "id", lambda stored, batch: stored.join(batch, "id", "left_anti"))
    assert read_keyed(spark, scratch).count() == 0
    assert read_keyed(spark, scratch).columns == ["id", "n"]


def test_table_without_batches(spark, scratch):
    with pytest.raises(FileNotFoundError):
        read_keyed(spark, scratch)


def test_order_fact_follows_the_extract(spark, data_root, scratch):
    raw = read_raw_tables(spark, os.path.join(data_root, "odd"))
    latest = fact_update.order_facts(raw.orders, raw.order_items, raw.reviews)
    ids = [row.order_id for row in latest.select("order_id").orderBy("order_id").limit(4).collect()]
    earlier = latest.where(F.col("order_id") != ids[0]).withColumns({
        "total_items": F.when(F.col("order_id") == ids[1], F.lit(99)).otherwise(F.col("total_items")).cast("long"),
        "order_status": F.when(F.col("order_id") == ids[1], F.lit("earlier")).otherwise(F.col("order_status")),
        "order_id": F.when(F.col("order_id") == ids[2], F.lit("gone")).otherwise(F.col("order_id")),
    })
    assert {row.change for row in fact_update.update_fact(earlier, scratch).collect()} == {"inserted"}
    changes = {row.order_id: (row.change, row.changed_columns)
               for row in fact_update.update_fact(latest, scratch).collect()}
    assert changes == {
        ids[0]: ("inserted", []), ids[1]: ("updated", ["order_status", "total_items"]),
        ids[2]: ("inserted", []), "gone": ("removed", [])}
    assert same_rows(read_keyed(spark, scratch).collect(), latest.collect())
    assert fact_update.update_fact(latest, scratch).count() == 0
