"""Keeping a stored order fact equal to the latest extract.

The insert-only load never changes a row. Here new orders come in, changed ones are updated and those
that were cancelled leave.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marketlake.plans import warehouse
from marketlake.plans.cleaning import clean_order_items, clean_order_rows, clean_review_rows
from marketlake.session import fresh_dir
from marketlake.sources.keyed import merge, read_keyed
from marketlake.streaming.live_tables import latest_versions

KEY = "order_id"


def order_facts(raw_orders: DataFrame, raw_items: DataFrame, raw_reviews: DataFrame) -> DataFrame:
    """The order fact with one row per order, from the most advanced of its rows."""
    orders = latest_versions(clean_order_rows(raw_orders).where(F.col(KEY).isNotNull()))
    totals = warehouse.order_totals(clean_order_items(raw_items))
    return warehouse.fact_orders(
        orders, totals, warehouse.latest_review_per_order(clean_review_rows(raw_reviews)))


def fact_changes(stored: DataFrame, latest: DataFrame) -> DataFrame:
    """Orders whose row differs: ``change``, ``changed_columns`` and the ``latest`` row, null if removed.

    ``changed_columns`` names the columns of an updated order that differ, in the fact's order.
    """
    others = [name for name in latest.columns if name != KEY]
    both = stored.select(KEY, F.struct(*others).alias("stored")).join(
        latest.select(KEY, F.struct(*others).alias("latest")), KEY, "full")
    differing = F.array_compact(F.array(*[
        F.when(~F.col(f"stored.{name}").eqNullSafe(F.col(f"latest.{name}")), F.lit(name))
        for name in others]))
    change = F.when(F.col("stored").isNull(), "inserted").when(F.col("latest").isNull(), "removed").when(
        F.size(differing) > 0, "updated")
    return both.select(
        KEY, change.alias("change"),
        F.when(change == "updated", differing).otherwise(F.array().cast("array<string>"))
        .alias("changed_columns"), "latest").where(F.col("change").isNotNull())


def update_fact(latest: DataFrame, table_path: str) -> DataFrame:
    """Make the fact stored at ``table_path`` equal to ``latest``; ``order_id, change, changed_columns``.

    Only buckets with a changed order are written. A second update with the same rows changes nothing.
    """
    spark = latest.sparkSession
    stored = read_keyed(spark, table_path, latest.schema)
    # Written once, as the update and the report both read the changes.
    report = fresh_dir(spark, "fact-changes")
    fact_changes(stored, latest).write.parquet(report)
    changes = spark.read.parquet(report)

    def applied(old: DataFrame, changed: DataFrame) -> DataFrame:
        new = changed.where(F.col("latest").isNotNull()).select(KEY, "latest.*")
        return old.join(changed.select(KEY), KEY, "left_anti").unionByName(new)

    merge(changes, table_path, KEY, applied, latest.schema)
    return changes.select(KEY, "change", "changed_columns")
