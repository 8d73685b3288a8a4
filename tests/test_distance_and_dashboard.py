"""Distances and revenue changes worked out by hand, and dashboard tables that change together.

All rows are made up for the tests.
"""

from __future__ import annotations

import os
from datetime import date
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from marketlake import catalog
from marketlake.plans import dashboard, distance, revenue_change
from marketlake.sources.published import current_version, publish


def test_distances_of_known_places(spark):
    # A quarter of the equator, both poles, no distance, and an unknown place.
    rows = [(0.0, 0.0, 0.0, 90.0), (90.0, 0.0, -90.0, 5.0), (-23.5, -46.6, -23.5, -46.6),
            (1.0, 1.0, None, 1.0)]
    pairs = spark.createDataFrame(rows, "a double, b double, c double, d double")
    found = pairs.select(distance.great_circle_km("a", "b", "c", "d").alias("km")).select(
        F.round("km", 1), distance.distance_band("km")).collect()
    assert [tuple(row) for row in found] == [
        (10007.5, "2000+"), (20015.1, "2000+"), (0.0, "0-100"), (None, "unknown")]


def test_bad_coordinates_are_ignored(spark):
    points = [("01000", -23.0, -46.0), ("01000", -23.0, -46.0), ("01000", -25.0, -48.0),
              ("01000", -2350000.0, -46.0), ("01000", None, -46.0), ("02000", 1.0, 181.0)]
    places = distance.prefix_places(spark.createDataFrame(
        points, "geolocation_zip_code_prefix string, geolocation_lat double, geolocation_lng double"))
    assert [tuple(row) for row in places.collect()] == [("01000", -24.0, -47.0)]


def test_revenue_changes_split_into_volume_and_price(spark):
    sales = spark.createDataFrame([
        (date(2022, 1, 1), "SP", "toys", Decimal("100.00"), 3),
        (date(2022, 2, 1), "SP", "toys", Decimal("150.00"), 4),
        (date(2022, 4, 1), "SP", "toys", Decimal("10.00"), 1),
    ], "period date, customer_state string, product_category_name_english string, "
       "revenue decimal(28,2), items long")
    found = revenue_change.revenue_change_drivers(sales).orderBy("period").collect()
    assert [(r.period.month, *map(float, list(r)[3:])) for r in found] == [
        (2, 150.0, 100.0, 50.0, 33.33, 16.67),
        (3, 0.0, 150.0, -150.0, -150.0, 0.0),
        (4, 10.0, 0.0, 10.0, 10.0, 0.0)]


def test_readers_never_see_half_a_version(spark, scratch):
    def write(text):
        def run(folder):
            spark.createDataFrame([(text,)], "text string").write.parquet(os.path.join(folder, "table"))
            if text == "stopped":
                raise RuntimeError("stopped midway")
        return run

    def read():
        return spark.read.parquet(os.path.join(current_version(spark, scratch), "table")).first()[0]

    assert current_version(spark, scratch) is None
    publish(spark, scratch, write("first"))
    assert read() == "first"
    with pytest.raises(RuntimeError):
        publish(spark, scratch, write("stopped"))
    assert read() == "first"
    publish(spark, scratch, write("second"))
    assert read() == "second"


def test_dashboard_tables_equal_their_queries(spark, data_root, scratch):
    folder = os.path.join(data_root, "sf0.001")
    first = catalog.dashboard_refresh(spark, folder, scratch)
    again = catalog.dashboard_refresh(spark, folder, scratch)
    assert first.count() == 12 and sorted(first.collect()) == sorted(again.collect())
    version = current_version(spark, os.path.join(scratch, "pages"))
    for page, table, rows in first.collect():
        written = spark.read.parquet(dashboard.table_folder(version, page, table))
        expected = getattr(catalog, table)(spark, folder)
        assert written.columns == expected.columns
        assert written.count() == rows == expected.count()
