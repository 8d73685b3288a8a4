"""Mixing document sources to target weights.

Each source gets a share of the word budget by its weight. A document enters in whole epochs
first: a source whose target is 2.4 times its size gives every document twice, and the missing
0.4 comes from a weighted sample without replacement (Efraimidis and Spirakis): each document
draws an exponential key scaled by its quality weight, and the documents with the smallest keys
are taken until their words fill the budget.

The keys come from a hash of the document and a seed, so reruns agree. Running totals are taken
in two steps, over buckets of keys and then inside the one bucket where the budget ends, so a
source that holds most of the corpus is never sorted in one task.

Null and empty texts have size 0 and are taken only with whole epochs. The null source is a
source of its own. Rows repeated in every column share a key and are counted one by one.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from marketlake.llm.text import stored, words

MAX_EPOCHS = 3
KEY_BUCKETS = 4096
# Sources up to this number are broadcast to the documents; more are joined by shuffle.
BROADCAST_SOURCES = 10_000


def source_targets(sizes: DataFrame, weights: tuple[int, ...] = (5, 2, 1),
                   share: float = 1.0, max_epochs: int = MAX_EPOCHS) -> DataFrame:
    """Word target per source: ``source, source_size, target``.

    ``sizes`` has one row per source (``source, source_size``). Sources by code point, null last,
    get the ``weights`` in turn. Together they share ``share`` of all words; a target stops at
    ``max_epochs`` times its source's size and the excess goes to the others by weight. The
    result is the level at which capped and uncapped targets add up: sources are ordered by the
    level that fills them, and each one that fills below the common level gets its cap.
    """
    by_name = Window.orderBy(F.col("source").isNull(), "source")
    place = (F.row_number().over(by_name) - 1) % len(weights)
    ranked = sizes.select(
        "source", "source_size",
        F.element_at(F.array(*map(F.lit, weights)), place + 1).cast("double").alias("weight"),
        (F.col("source_size") * F.lit(float(max_epochs))).alias("cap"),
    ).withColumn("fills_at", F.col("cap") / F.col("weight"))
    by_level = Window.orderBy("fills_at", F.col("source").isNull(), "source")
    before = by_level.rowsBetween(Window.unboundedPreceding, -1)
    everything = Window.partitionBy()
    levels = ranked.select(
        "*",
        (F.sum("source_size").over(everything) * F.lit(float(share))).alias("budget"),
        F.coalesce(F.sum("cap").over(before), F.lit(0.0)).alias("capped"),
        F.sum("weight").over(
            by_level.rowsBetween(Window.currentRow, Window.unboundedFollowing)).alias("open"),
    ).withColumn("level", (F.col("budget") - F.col("capped")) / F.col("open"))
    # The first source that the level leaves unfilled fixes the common level; without one, every
    # source is at its cap.
    common = F.min(F.when(F.col("level") < F.col("fills_at"), F.struct("fills_at", "level"))
                   ).over(everything)["level"]
    return levels.withColumn("common", common).select(
        "source", "source_size",
        F.coalesce(F.least("cap", F.col("common") * F.col("weight")), F.col("cap"))
        .alias("target"),
    )


def variety_weight(text_words: Column) -> Column:
    """Quality weight from 1 to 4: the share of a document's words that are distinct."""
    variety = F.size(F.array_distinct(text_words)) / F.greatest(F.size(text_words), F.lit(1))
    return 1 + 3 * variety


def mix(docs: DataFrame, keep: list[str], weights: tuple[int, ...] = (5, 2, 1),
        share: float = 1.0, max_epochs: int = MAX_EPOCHS, seed: int = 17) -> DataFrame:
    """How often each document enters the mix: the ``keep`` columns in struct ``doc``, then
    ``size, source_size, target, copies``.

    ``docs`` needs the columns ``doc_id``, ``text`` and ``source``.
    """
    read = docs.select(
        F.struct(*keep).alias("doc"), "source",
        # Uniform in (0, 1), the same in every run.
        ((F.xxhash64("doc_id", "source", "text", F.lit(seed)).bitwiseAND((1 << 52) - 1) + 0.5)
         / float(1 << 52)).alias("uniform"),
        words(F.col("text")).alias("words"),
    )
    measured = stored(read.select(
        "doc", "source", F.size("words").cast("long").alias("size"),
        # The exponential key -ln(u) / weight in falling form, u ** (1 / weight): larger first.
        F.pow("uniform", 1 / variety_weight(F.col("words"))).alias("key"),
    ), "mix-measured")

    by_source = measured.groupBy("source").agg(F.sum("size").alias("source_size"))
    targets = stored(source_targets(by_source, weights, share, max_epochs).select(
        "*",
        F.when(F.col("source_size") > 0, F.floor(F.col("target") / F.col("source_size")))
        .otherwise(0).cast("int").alias("epochs"),
    ).withColumn("rest", F.col("target") - F.col("epochs") * F.col("source_size")), "mix-targets")

    bucketed = measured.withColumn(
        "bucket", F.floor((1 - F.col("key")) * KEY_BUCKETS).cast("int"))
    running = Window.partitionBy("source").orderBy("bucket")
    per_bucket = (
        bucketed.groupBy("source", "bucket").agg(F.sum("size").alias("words"))
        .withColumn("through", F.sum("words").over(running))
        .select("source", "bucket", (F.col("through") - F.col("words")).alias("before"), "through")
    )
    # The bucket in which each source's remaining budget ends, and what lies before it.
    ends = _with_targets(per_bucket, targets).filter(
        (F.col("before") <= F.col("rest")) & (F.col("rest") < F.col("through"))
    ).groupBy("source").agg(F.min(F.struct("bucket", "before")).alias("end"))
    plan = stored(
        targets.alias("t").join(
            ends.alias("e"), F.expr("t.source <=> e.source"), "left"
        ).select("t.*", "e.end.bucket", "e.end.before"), "mix-plan"
    ).withColumnsRenamed({"bucket": "end_bucket", "before": "end_before"})

    placed = _with_targets(bucketed, plan)
    # Only rows of an end bucket need an order among themselves.
    at_end = F.col("bucket").eqNullSafe(F.col("end_bucket"))
    in_order = Window.partitionBy("source").orderBy(F.desc("key"), "size").rowsBetween(
        Window.unboundedPreceding, Window.currentRow)
    last = placed.filter(at_end).withColumn(
        "through", F.col("end_before") + F.sum("size").over(in_order))
    # The document on the edge is taken if at least half of it fits.
    fits = F.col("through") - F.col("size") / 2 <= F.col("rest")
    last = last.withColumn("extra", fits & (F.col("size") > 0))
    others = placed.filter(~at_end).withColumn(
        "extra", F.coalesce(F.col("bucket") < F.col("end_bucket"), F.lit(False)) & (F.col("size") > 0))
    columns = ["doc", "size", "source_size", "target",
               (F.col("epochs") + F.col("extra").cast("int")).alias("copies")]
    return others.select(*columns).unionByName(last.select(*columns))


def _with_targets(rows: DataFrame, targets: DataFrame) -> DataFrame:
    """``rows`` joined to the per-source table, broadcast while that is small."""
    few = targets.limit(BROADCAST_SOURCES + 1).count() <= BROADCAST_SOURCES
    right = targets.withColumnRenamed("source", "target_source")
    joined = rows.join(F.broadcast(right) if few else right,
                       F.col("source").eqNullSafe(F.col("target_source")))
    return joined.drop("target_source")


def mixed_documents(docs: DataFrame, **options) -> DataFrame:
    """The mix itself: every document as often as it is taken, with its own columns."""
    return (
        mix(docs, docs.columns, **options).filter("copies > 0")
        .withColumn("copy", F.explode(F.sequence(F.lit(1), F.col("copies"))))
        .select("doc.*")
    )
