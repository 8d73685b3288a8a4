"""Checks of the star schema: repeated keys that a keyed load leaves out, and references without a row."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from marketlake.schemas import WAREHOUSE_KEYS

# Table with the key -> the columns of other tables that refer to it.
REFERENCES = {
    "dim_customers": [("fact_orders", "customer_id")],
    "dim_products": [("dim_order_items", "product_id")],
    "dim_sellers": [("dim_order_items", "seller_id")],
    "dim_dates": [("fact_orders", name) for name in
                  ["purchase_date", "approved_date", "delivered_date", "estimated_delivery_date"]],
    "fact_orders": [("dim_order_items", "order_id"), ("dim_payments", "order_id")],
}
REPEATED_KEY = "repeated_key"


def _rows(counts: DataFrame, checks: list[tuple[str, str]]) -> DataFrame:
    """One row per check from one row with a column ``c0``, ``c1``, ... for each; null counts as 0."""
    return counts.select(F.inline(F.array(*[
        F.struct(F.lit(table).alias("table_name"), F.lit(check).alias("check_name"),
                 F.coalesce(F.col(f"c{at}"), F.lit(0)).cast("long").alias("bad_rows"))
        for at, (table, check) in enumerate(checks)])))


def _repeats(count: Column) -> Column:
    return F.sum(F.greatest(count - 1, F.lit(0)))


def _check_key(tables: dict[str, DataFrame], name: str) -> DataFrame:
    """Repeats of one table's key and all references to it, from a single shuffle by the key's value.

    Equal values are counted before the shuffle, so a value that very many rows refer to is no burden.
    """
    (key,) = WAREHOUSE_KEYS[name]
    values = tables[name].select(F.col(key).alias("value"), F.lit(0).alias("origin"))
    by_table: dict[str, list[tuple[int, str]]] = {}
    for at, (table, column) in enumerate(REFERENCES[name], 1):
        by_table.setdefault(table, []).append((at, column))
    for table, columns in by_table.items():
        # All columns of a table in one pass over it.
        pairs = F.array(*[F.struct(F.col(column).alias("value"), F.lit(at).alias("origin"))
                          for at, column in columns])
        values = values.unionByName(
            tables[table].select(F.inline(pairs)).where(F.col("value").isNotNull()))
    origins = range(len(REFERENCES[name]) + 1)
    per_value = values.groupBy("value").agg(
        *[F.count_if(F.col("origin") == at).alias(f"n{at}") for at in origins])
    lost = [F.sum(F.when(F.col("n0") == 0, F.col(f"n{at}"))).alias(f"c{at}") for at in origins[1:]]
    return _rows(per_value.agg(_repeats(F.col("n0")).alias("c0"), *lost),
                 [(name, REPEATED_KEY), *REFERENCES[name]])


def star_schema_audit(tables: dict[str, DataFrame]) -> DataFrame:
    """``table_name, check_name, bad_rows`` for every check, also where nothing is wrong.

    ``tables`` are the star schema as offered to the load. ``repeated_key`` counts the rows that a load
    into an empty target leaves out. The other checks are named after a column and count its non-null
    values that are no key of the table they refer to.
    """
    checks = [_check_key(tables, name) for name in REFERENCES]
    for name, keys in WAREHOUSE_KEYS.items():
        if name not in REFERENCES:
            counts = tables[name].groupBy(*keys).count().agg(_repeats(F.col("count")).alias("c0"))
            checks.append(_rows(counts, [(name, REPEATED_KEY)]))
    return reduce(DataFrame.unionByName, checks)
