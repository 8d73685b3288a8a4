"""Loading the order fact from CSV text in which some fields can't be read.

A field that can't be read never stops the load or drops a row: it gets the value that a missing one has
in the fact. Rows with such fields are also kept in a quarantine table with their original text, so that
they can be repaired and loaded again, and the unreadable fields of each column are counted.
"""

from __future__ import annotations

import os
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from marketlake.functions import expressions as X
from marketlake.sources.csv import read_csv

# How each column of the fact is read from text, and its value where that fails or nothing is there.
TEXT = (lambda c: F.col(c), None)
DATE = (X.readable_date, None)
MONEY = (X.readable_money, None)
NUMBER = (X.readable_int, None)
NUMBER_OR_ZERO = (X.readable_int, 0)
FLAG = (X.readable_flag, False)

FACT_FIELDS = {
    "order_id": TEXT, "customer_id": TEXT, "order_status": TEXT,
    "purchase_date": DATE, "approved_date": DATE, "delivered_date": DATE,
    "estimated_delivery_date": DATE, "is_delivered": FLAG, "is_late": FLAG,
    "delivery_delay_days": NUMBER, "purchase_year": NUMBER_OR_ZERO, "purchase_month": NUMBER_OR_ZERO,
    "purchase_month_name": TEXT, "purchase_quarter": NUMBER_OR_ZERO, "purchase_dayofweek": TEXT,
    "purchase_hour": NUMBER_OR_ZERO, "total_order_value": MONEY, "total_freight_value": MONEY,
    "total_items": (lambda c: X.readable_int(c, "long"), 0), "review_score": NUMBER, "sentiment": TEXT,
}


@dataclass(frozen=True)
class LenientLoad:
    """The loaded ``facts``, the ``quarantine`` of rows with unreadable fields, and their number per
    column in ``unreadable`` (``column_name, bad_values``)."""

    facts: DataFrame
    quarantine: DataFrame
    unreadable: DataFrame


def _is_unreadable(column: str) -> Column:
    read, _ = FACT_FIELDS[column]
    return F.col(column).isNotNull() & read(column).isNull()


def _value(column: str) -> Column:
    read, default = FACT_FIELDS[column]
    return (read(column) if default is None else F.coalesce(read(column), F.lit(default))).alias(column)


def load_facts(spark: SparkSession, csv_path: str, out_dir: str) -> LenientLoad:
    """Load the headed CSV of order facts at ``csv_path`` into tables under ``out_dir``.

    ``facts`` has one row per CSV row, with the number of its unreadable fields as ``bad_fields``.
    ``quarantine`` has the rows where that isn't 0, with their text as it was and the names of the
    unreadable columns. Empty fields are missing, not unreadable. Earlier output is replaced.
    """
    as_text = StructType([StructField(name, StringType()) for name in FACT_FIELDS])
    rows = read_csv(spark, csv_path, as_text)
    bad_columns = F.filter(
        F.array(*[F.when(_is_unreadable(name), F.lit(name)) for name in FACT_FIELDS]),
        lambda name: name.isNotNull())

    counts = Observation("unreadable_fields")
    facts = rows.observe(counts, *[F.count_if(_is_unreadable(name)).alias(name) for name in FACT_FIELDS])
    facts_path, quarantine_path = os.path.join(out_dir, "facts"), os.path.join(out_dir, "quarantine")
    facts.select(*map(_value, FACT_FIELDS), F.size(bad_columns).alias("bad_fields")).write.mode(
        "overwrite").parquet(facts_path)
    rows.withColumn("bad_columns", bad_columns).where(F.size("bad_columns") > 0).write.mode(
        "overwrite").parquet(quarantine_path)
    per_column = [(name, int(counts.get.get(name) or 0)) for name in FACT_FIELDS]
    return LenientLoad(
        spark.read.parquet(facts_path), spark.read.parquet(quarantine_path),
        spark.createDataFrame(per_column, "column_name string, bad_values long"))
