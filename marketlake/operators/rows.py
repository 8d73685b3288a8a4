"""Row-level operators: null-aware filters, complementary splits, rankings and fixed domains."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def split_by_values(df: DataFrame, column: str, values: Sequence) -> tuple[DataFrame, DataFrame]:
    """Split rows into those whose ``column`` is one of ``values`` and all the others.

    A null value goes with the others, so the two halves always add up to the input.
    """
    matched = F.coalesce(F.col(column).isin(list(values)), F.lit(False))
    return df.filter(matched), df.filter(~matched)


def filter_not_equal(df: DataFrame, column: str, value) -> DataFrame:
    """Drop rows equal to a placeholder ``value``; rows where ``column`` is null stay."""
    return df.filter(~F.col(column).eqNullSafe(F.lit(value)))


def top_k(df: DataFrame, by: str, k: int, tie_keys: Sequence[str] = (), ascending: bool = False):
    """The ``k`` rows with the largest (or smallest) ``by``; ties go to the smallest ``tie_keys``.

    Planned as a single ``TakeOrderedAndProject``: each partition keeps its own top ``k`` before
    one small merge, so no full sort of the input happens.
    """
    order = F.col(by).asc_nulls_last() if ascending else F.col(by).desc_nulls_last()
    return df.orderBy(order, *[F.col(t).asc_nulls_last() for t in tie_keys]).limit(k)


def label_domain(spark, labels: Sequence[str], position: str, label: str) -> DataFrame:
    """A fixed, ordered list of labels as rows (``position`` from 1), built inside the JVM."""
    arr = F.array(*[F.lit(v) for v in labels])
    return spark.range(1).select(F.posexplode(arr).alias("pos", label)).select(
        (F.col("pos") + 1).cast("int").alias(position), label
    )


def align_to_domain(spark, counts: DataFrame, column: str, labels: Sequence[str], position: str):
    """Lay per-label values over a fixed ordered list of labels; absent labels get nulls."""
    domain = label_domain(spark, labels, position, column)
    return domain.join(F.broadcast(counts), column, "left")


def date_spine(df: DataFrame, column: str, name: str = "date_id") -> DataFrame:
    """Every date from the earliest to the latest non-null value of ``column``, both included.

    No values give no rows. The calendar is generated from one aggregated row, so its size is
    bounded by the date range, not by the data.
    """
    bounds = df.agg(F.min(F.to_date(column)).alias("lo"), F.max(F.to_date(column)).alias("hi"))
    return bounds.where(F.col("lo").isNotNull()).select(
        F.explode(F.sequence("lo", "hi")).alias(name)
    )


def with_one_row(df: DataFrame, one_row: DataFrame) -> DataFrame:
    """Attach the columns of a one-row frame (a scalar result) to every row.

    The one-row frame runs once as a scalar subquery and its values are projected onto each
    row, so there is no join and nothing is shuffled. When ``one_row`` has no row, the result has
    no rows either.
    """
    packed = one_row.select(F.struct(*one_row.columns)).scalar()
    return (
        df.withColumn("__one", packed)
        .where(F.col("__one").isNotNull())
        .select(*df.columns, *[F.col("__one").getField(c).alias(c) for c in one_row.columns])
    )


def nonnull(*cols: str) -> Column:
    """A predicate: all the named columns are not null."""
    cond = F.lit(True)
    for c in cols:
        cond = cond & F.col(c).isNotNull()
    return cond
