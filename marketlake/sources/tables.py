"""Reading the raw marketplace tables with their declared schemas."""

from __future__ import annotations

import os
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from marketlake.schemas import RAW_GEOLOCATION, RAW_TABLES


def raw_table_path(data_dir: str, name: str) -> str:
    """Path of raw table ``name`` (logical name such as ``orders``) in an extract folder."""
    stem, _ = RAW_TABLES[name]
    return os.path.join(data_dir, f"{stem}.parquet")


def read_raw_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read one raw table (logical name such as ``orders``) from ``data_dir``.

    The declared schema binds Parquet columns by name, so column order in the file does not
    matter and no type is inferred.
    """
    _, schema = RAW_TABLES[name]
    return spark.read.schema(schema).parquet(raw_table_path(data_dir, name))


def read_geolocation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Surveyed points of the zip prefixes; the cleaning jobs don't need them."""
    return spark.read.schema(RAW_GEOLOCATION).parquet(os.path.join(data_dir, "shop_geolocation.parquet"))


@dataclass(frozen=True)
class RawTables:
    """The eight raw input tables, as lazy DataFrames."""

    orders: DataFrame
    customers: DataFrame
    order_items: DataFrame
    payments: DataFrame
    reviews: DataFrame
    products: DataFrame
    sellers: DataFrame
    category_names: DataFrame


def read_raw_tables(spark: SparkSession, data_dir: str) -> RawTables:
    """All raw tables of one extract folder."""
    return RawTables(**{name: read_raw_table(spark, data_dir, name) for name in RAW_TABLES})
