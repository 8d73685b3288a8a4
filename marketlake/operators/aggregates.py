"""Keyed and global reductions that go beyond a single built-in aggregate call."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from marketlake.operators.rows import with_one_row


def exact_medians(df: DataFrame, columns: Sequence[str], accuracy: int = 100_000) -> DataFrame:
    """Exact median of each column: ``(measure, median, non_null)``, one row per column.

    Nulls are ignored; an even count averages the two middle values; a column without values
    gets a null median. The work stays distributed:

    1. Rows become (measure, value, count) with a partial aggregate, so repeated values merge
       before the shuffle.
    2. A Greenwald-Khanna summary per measure (``percentile_approx``, rank error at most
       ``n / accuracy``) gives a low and a high bound whose ranks lie safely below and above the
       middle, so the middle value or values are inside ``[low, high]``.
    3. All values below ``low`` become one row with their count, all above ``high`` another; the
       values inside the band, at most a few ``n / accuracy``, are ranked between them.
    """
    spark = df.sparkSession
    long = df.select(
        F.explode(
            F.array(
                *[
                    F.struct(F.lit(c).alias("measure"), F.col(c).cast("double").alias("value"))
                    for c in columns
                ]
            )
        ).alias("m")
    ).select("m.measure", "m.value").where(F.col("value").isNotNull())
    margin = 2.0 / accuracy
    bounds = long.groupBy("measure").agg(
        F.percentile_approx(
            "value", F.array(F.lit(max(0.0, 0.5 - margin)), F.lit(min(1.0, 0.5 + margin))), accuracy
        ).alias("b")
    ).select("measure", F.col("b")[0].alias("lo"), F.col("b")[1].alias("hi"))
    # The bounds are used once: a recomputed summary may differ a little, and one set of bounds
    # must decide both what lies below the band and what is in it.
    side = F.when(F.col("value") < F.col("lo"), -1).when(F.col("value") > F.col("hi"), 1).otherwise(0)
    band = (
        long.groupBy("measure", "value").count().join(F.broadcast(bounds), "measure")
        .withColumn("side", side)
        .groupBy("measure", "side", F.when(F.col("side") == 0, F.col("value")).alias("value"))
        .agg(F.sum("count").alias("count"))
    )
    measure = Window.partitionBy("measure")
    running = measure.orderBy("side", "value").rowsBetween(
        Window.unboundedPreceding, Window.currentRow)
    ranked = band.select(
        "measure", "side", "value", F.sum("count").over(measure).alias("n"),
        F.sum("count").over(running).alias("upto"),
    )
    in_band = F.col("side") == 0
    medians = ranked.groupBy("measure").agg(
        F.min(F.when(in_band & (F.col("upto") >= F.floor((F.col("n") + 1) / 2)), F.col("value")))
        .alias("lo"),
        F.min(F.when(in_band & (F.col("upto") >= F.floor(F.col("n") / 2) + 1), F.col("value")))
        .alias("hi"),
        F.first("n").alias("non_null"),
    )
    names = F.array(*[F.lit(c) for c in columns])
    domain = spark.range(1).select(F.posexplode(names).alias("pos", "measure"))
    return (
        domain.join(F.broadcast(medians), "measure", "left")
        .orderBy("pos")
        .select(
            "measure",
            ((F.col("lo") + F.col("hi")) / 2).alias("median"),
            F.coalesce(F.col("non_null"), F.lit(0)).cast("long").alias("non_null"),
        )
    )


def impute_median(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Fill the nulls of each column with that column's exact median over all rows of ``df``.

    The medians are pivoted into one row and read as scalars, so the fill is a map-side projection
    that disappears, medians and all, from queries that use none of the columns.
    """
    med = exact_medians(df, columns)
    wide = med.agg(
        *[F.first(F.when(F.col("measure") == c, F.col("median")), True).alias(c) for c in columns]
    )
    medians = wide.select(F.struct(*columns)).scalar()
    return df.withColumns({c: F.coalesce(F.col(c), medians.getField(c)) for c in columns})


def latest_per_key(
    df: DataFrame, key: str, order: Sequence[Column], values: Sequence[str]
) -> DataFrame:
    """Per ``key``, the last non-null value of each column in ``values`` under ``order``.

    Each column is chosen on its own, so two columns may come from different rows. ``order`` is
    a list of sort expressions (ascending); put ``isNull`` flags first to sort nulls last.
    Written as ``max_by`` aggregates, which combine within each partition before the shuffle,
    instead of a window that sorts every row of the key.
    """
    ordering = F.struct(*order)
    return df.groupBy(key).agg(
        *[F.max_by(F.col(v), F.when(F.col(v).isNotNull(), ordering)).alias(v) for v in values]
    )


def share_of_total(df: DataFrame, value: str, out: str, within: Sequence[str] = ()) -> DataFrame:
    """Add ``out`` = 100 * value / total of ``value`` (per ``within`` groups, or overall).

    The overall total is a one-row aggregate attached as a scalar; group totals are a window over
    the rows of each group, so ``df`` is computed once. Either way no window runs over all rows in
    one partition.
    """
    if within:
        joined = df.withColumn("__total", F.sum(value).over(Window.partitionBy(*within)))
    else:
        joined = with_one_row(df, df.agg(F.sum(value).alias("__total")))
    return joined.withColumn(
        out, F.try_divide(F.col(value).cast("double"), F.col("__total").cast("double")) * 100.0
    ).drop("__total")


def histogram(df: DataFrame, column: str, bins: int) -> DataFrame:
    """Equal-width histogram of ``column`` over its observed range: ``(bin, bin_lo, bin_hi, orders)``.

    The range runs from the smallest to the largest value, widened by 0.5 on each side when they
    are equal. A value x falls in bin floor((x - lo) * bins / (hi - lo)) + 1, capped at ``bins``,
    so the maximum lands in the last bin. Every bin appears, empty ones with 0; no values give no
    rows.
    """
    spark = df.sparkSession
    vals = df.select(F.col(column).cast("double").alias("x")).where(F.col("x").isNotNull())
    raw = vals.agg(F.min("x").alias("mn"), F.max("x").alias("mx"))
    bounds = raw.where(F.col("mn").isNotNull()).select(
        F.when(F.col("mn") == F.col("mx"), F.col("mn") - 0.5).otherwise(F.col("mn")).alias("lo"),
        F.when(F.col("mn") == F.col("mx"), F.col("mx") + 0.5).otherwise(F.col("mx")).alias("hi"),
    )
    binned = with_one_row(vals, bounds).select(
        F.least(
            F.floor((F.col("x") - F.col("lo")) * bins / (F.col("hi") - F.col("lo"))) + 1,
            F.lit(bins),
        ).cast("int").alias("bin")
    )
    counts = binned.groupBy("bin").agg(F.count(F.lit(1)).alias("orders"))
    all_bins = spark.range(1, bins + 1).select(F.col("id").cast("int").alias("bin"))
    width = (F.col("hi") - F.col("lo")) / bins
    return (
        with_one_row(all_bins, bounds)
        .join(counts, "bin", "left")
        .select(
            "bin",
            (F.col("lo") + (F.col("bin") - 1) * width).alias("bin_lo"),
            (F.col("lo") + F.col("bin") * width).alias("bin_hi"),
            F.coalesce(F.col("orders"), F.lit(0)).cast("long").alias("orders"),
        )
    )
