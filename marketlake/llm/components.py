"""Connected components of a large edge list, by alternating star steps on Spark tables."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marketlake.llm.text import stored


def connected_components(edges: DataFrame) -> DataFrame:
    """``node, component`` for every node of ``edges`` (``a, b``); the component is its least node.

    Each round links every node's larger neighbours, then its smaller ones, to the least node it
    knows (the star steps of Kiveris and others), until every component is one star. Rounds start
    from stored tables, and the least neighbours are aggregated before they are joined back, so
    neither a lost executor nor a node with very many neighbours matters.
    """
    links = _directed(edges.filter(F.col("a") != F.col("b")))
    links, state = _settled(links)
    while True:
        links, new_state = _settled(_small_star(_large_star(links)))
        if new_state == state:
            break
        state = new_state
    stars = links.select(F.col("high").alias("node"), F.col("low").alias("component"))
    alone = edges.select(F.explode(F.array("a", "b")).alias("node")).distinct()
    return alone.join(stars, "node", "left").select(
        "node", F.coalesce("component", "node").alias("component"))


def _directed(edges: DataFrame) -> DataFrame:
    return edges.select(F.greatest("a", "b").alias("high"), F.least("a", "b").alias("low")).distinct()


def _settled(links: DataFrame) -> tuple[DataFrame, tuple]:
    """``links`` stored, with a summary that tells whether they changed."""
    links = stored(links, "links")
    summary = links.agg(
        F.count("*"), F.sum(F.xxhash64("high", "low").cast("decimal(38,0)"))).first()
    return links, tuple(summary)


def _large_star(links: DataFrame) -> DataFrame:
    """Every larger neighbour of a node goes to the least node in its neighbourhood."""
    # The least neighbour is below the node if it has any smaller neighbour.
    lows = links.groupBy("high").agg(F.min("low").alias("least"))
    joined = links.join(lows.withColumnRenamed("high", "node"), F.col("low") == F.col("node"), "left")
    return joined.select("high", F.coalesce("least", "low").alias("low"))


def _small_star(links: DataFrame) -> DataFrame:
    """Every smaller neighbour of a node, and the node itself, go to the least of them."""
    lows = links.groupBy("high").agg(F.min("low").alias("least"))
    joined = links.join(lows, "high")
    # Repeated links are dropped here, after both steps.
    moved = joined.filter(F.col("low") != F.col("least")).select(
        F.col("low").alias("high"), F.col("least").alias("low"))
    return moved.unionByName(lows.withColumnRenamed("least", "low")).distinct()
