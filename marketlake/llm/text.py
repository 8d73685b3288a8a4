"""Shared pieces of the corpus operators: what a word is, and tables kept between passes."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from marketlake.session import fresh_dir

# A word is a run of anything but ASCII white space, in Java's and in Python's patterns alike.
WHITE_SPACE = r"[\x20\x09-\x0D]+"
WORD = r"[^\x20\x09-\x0D]+"


def words(text: Column) -> Column:
    """The words of a text, in order; an empty array for null."""
    return F.array_remove(F.split(F.coalesce(text, F.lit("")), WHITE_SPACE), "")


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Table ``name`` of an extract folder."""
    return spark.read.parquet(os.path.join(data_dir, f"{name}.parquet"))


def stored(df: DataFrame, purpose: str) -> DataFrame:
    """``df`` written once under the session's shared work folder and read back.

    Later passes start from the files, so they neither repeat the work behind them nor lose it
    with an executor.
    """
    path = fresh_dir(df.sparkSession, purpose)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
