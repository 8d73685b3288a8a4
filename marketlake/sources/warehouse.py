"""Keyed warehouse targets and the insert-if-absent load.

A warehouse table has a natural key. A load inserts only rows whose key is not yet in the
target and never changes an existing row, so a rerun, or a run restarted after a stop, adds
nothing twice. Within one batch a single row per key is inserted. Parquet folders and JDBC
tables are both supported; the load is the same anti join followed by an append.
"""

from __future__ import annotations

import os
from collections.abc import Sequence
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from marketlake.session import path_exists


class Target:
    """Where warehouse tables live. Subclasses read existing rows and append new ones."""

    def read(self, spark: SparkSession, table: str, like: DataFrame) -> DataFrame:
        raise NotImplementedError

    def append(self, df: DataFrame, table: str) -> None:
        raise NotImplementedError


@dataclass(frozen=True)
class ParquetTarget(Target):
    """Warehouse tables as Parquet folders ``root/<table>``."""

    root: str

    def path(self, table: str) -> str:
        return os.path.join(self.root, table)

    def read(self, spark, table, like):
        path = self.path(table)
        if not path_exists(spark, path):
            return spark.createDataFrame([], like.schema)
        return spark.read.schema(like.schema).parquet(path)

    def append(self, df, table):
        df.write.mode("append").parquet(self.path(table))


# SQL states by which databases report that a table does not exist.
ABSENT_TABLE_STATES = {"42P01", "42S02", "42X05"}


def _names_absent_table(spark: SparkSession, error: Exception) -> bool:
    """Whether the database itself said that the table is absent; a lost connection is not that."""
    cause = getattr(error, "java_exception", None) or getattr(error, "_origin", None)
    sql_error = spark.sparkContext._jvm.java.lang.Class.forName("java.sql.SQLException")
    while cause is not None:
        if sql_error.isInstance(cause):
            return cause.getSQLState() in ABSENT_TABLE_STATES
        cause = cause.getCause()
    return False


@dataclass(frozen=True)
class JdbcTarget(Target):
    """Warehouse tables in a database reached over JDBC (for example PostgreSQL).

    ``properties`` holds the driver class, user and password. ``batchsize`` rows go in one
    insert batch; each Spark partition writes in its own transaction. A plain JDBC read is one
    task, so for large tables give ``read_predicates``: per table, a list of SQL conditions that
    split its rows without overlap (for example ``mod(hashtext(order_id), 64) = i`` on
    PostgreSQL); each condition is read by its own task.
    """

    url: str
    properties: dict = field(default_factory=dict)
    batchsize: int = 10_000
    read_predicates: dict = field(default_factory=dict)

    def read(self, spark, table, like):
        predicates = self.read_predicates.get(table)
        try:
            if predicates:
                return spark.read.jdbc(
                    self.url, table, predicates=list(predicates), properties=self.properties
                )
            return spark.read.jdbc(self.url, table, properties=self.properties)
        except Exception as error:
            if _names_absent_table(spark, error):
                return spark.createDataFrame([], like.schema)
            raise

    def append(self, df, table):
        props = dict(self.properties, batchsize=str(self.batchsize))
        df.write.jdbc(self.url, table, mode="append", properties=props)


def one_row_per_key(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """One row for each key value, with the number of its ``copies``.

    Of several rows with a key, the least by the other columns stays, so every run keeps the same.
    """
    others = [name for name in df.columns if name not in keys]
    kept = df.groupBy(*keys).agg(
        F.min(F.struct(*others, F.lit(1).alias("copy"))).alias("kept"), F.count("*").alias("copies"))
    return kept.select(
        *[F.col(name) if name in keys else F.col("kept").getField(name).alias(name)
          for name in df.columns], "copies")


def _key_match(left: DataFrame, right: DataFrame, keys: Sequence[str]):
    """Join condition on the keys, equal also when both sides are null."""
    cond = None
    for k in keys:
        c = left[k].eqNullSafe(right[k])
        cond = c if cond is None else cond & c
    return cond


def insert_if_absent(
    spark: SparkSession, rows: DataFrame, target: Target, table: str, keys: Sequence[str]
) -> tuple[int, int]:
    """Insert the rows of ``rows`` whose key is absent from ``target.table``.

    Returns ``(rows_offered, rows_inserted)``. Both are counted in the writing stage, after the
    last shuffle, so a recomputed stage counts nothing twice.
    """
    counts = Observation(f"load_{table}")
    candidates = one_row_per_key(rows, keys)
    existing = target.read(spark, table, rows).select(*keys).withColumn("present", F.lit(True))
    matched = candidates.join(existing, _key_match(candidates, existing, keys), "left").select(
        *[candidates[name] for name in candidates.columns], "present")
    counted = matched.observe(
        counts, F.sum("copies").alias("offered"), F.count_if(F.col("present").isNull()).alias("inserted"))
    target.append(counted.filter(F.col("present").isNull()).select(*rows.columns), table)
    return int(counts.get.get("offered") or 0), int(counts.get.get("inserted") or 0)
