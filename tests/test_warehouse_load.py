"""The keyed insert-if-absent load: reruns add nothing, existing rows win, one row per key."""

from __future__ import annotations

import os

import pytest

from marketlake import catalog
from marketlake.plans import jobs
from marketlake.sources.warehouse import ParquetTarget, Target, insert_if_absent


def test_insert_if_absent_is_idempotent(spark, scratch):
    target = ParquetTarget(scratch)
    first = spark.createDataFrame(
        [("k1", 1, "old"), ("k2", 1, "x"), ("k2", 1, "y"), (None, 1, "null key")],
        "key string, part int, value string",
    )
    assert insert_if_absent(spark, first, target, "t", ["key", "part"]) == (4, 3)
    second = spark.createDataFrame(
        [("k1", 1, "new"), ("k3", 1, "z"), (None, 1, "null key again")],
        "key string, part int, value string",
    )
    assert insert_if_absent(spark, second, target, "t", ["key", "part"]) == (3, 1)
    assert insert_if_absent(spark, second, target, "t", ["key", "part"]) == (3, 0)
    rows = spark.read.parquet(target.path("t")).collect()
    by_key = {}
    for r in rows:
        by_key.setdefault(r.key, []).append(r.value)
    assert set(by_key) == {None, "k1", "k2", "k3"}
    assert all(len(v) == 1 for v in by_key.values())
    assert by_key["k1"] == ["old"]


def test_star_schema_load_twice_inserts_nothing_new(spark, data_root, scratch):
    extract = os.path.join(data_root, "odd")
    clean_dir = os.path.join(scratch, "clean")
    jobs.clean_raw_tables(spark, extract, clean_dir)
    clean = jobs.read_clean_tables(spark, clean_dir)
    target = ParquetTarget(os.path.join(scratch, "warehouse"))
    first = {r.table_name: r for r in jobs.load_star_schema(spark, clean, target).collect()}
    second = {r.table_name: r for r in jobs.load_star_schema(spark, clean, target).collect()}
    assert set(first) == set(second) == {
        "dim_customers", "dim_products", "dim_sellers", "dim_dates", "dim_payments",
        "dim_order_items", "fact_orders"}
    for name, row in second.items():
        assert row.rows_inserted == 0
        assert row.rows_offered == first[name].rows_offered
        stored = spark.read.parquet(target.path(name))
        assert stored.count() == first[name].rows_inserted
    fact = spark.read.parquet(target.path("fact_orders"))
    assert fact.count() == fact.select("order_id").distinct().count()
    assert first["fact_orders"].rows_inserted == catalog.fact_orders(
        spark, extract).select("order_id").distinct().count()


def test_failed_read_appends_nothing(spark):
    class Unreachable(Target):
        appended = []

        def read(self, spark, table, like):
            raise OSError("host not found")

        def append(self, df, table):
            self.appended.append(table)

    target = Unreachable()
    rows = spark.createDataFrame([(1, "a")], "id long, name string")
    with pytest.raises(OSError):
        insert_if_absent(spark, rows, target, "t", ["id"])
    assert target.appended == []


def test_same_row_of_a_key_survives_every_run(spark, scratch):
    rows = [(1, "b", 2), (1, "a", 3), (1, "a", 3), (2, None, 1), (2, "x", 1)]
    for run, given in enumerate([rows, rows[::-1]]):
        target = ParquetTarget(f"{scratch}/{run}")
        batch = spark.createDataFrame(given, "id long, name string, n long").repartition(3)
        assert insert_if_absent(spark, batch, target, "t", ["id"]) == (5, 2)
        found = spark.read.parquet(target.path("t")).orderBy("id").collect()
        assert [tuple(row) for row in found] == [(1, "a", 3), (2, None, 1)]
