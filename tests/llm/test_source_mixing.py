"""Targets by hand, and what the mix takes from each source."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from marketlake.llm import source_mixing as mixing


def test_targets_stop_at_three_epochs_and_share_the_excess(spark):
    sizes = spark.createDataFrame([("a", 10), ("b", 70), (None, 120)], "source string, source_size long")
    targets = {row.source: row.target for row in mixing.source_targets(sizes).collect()}
    # 200 words at 5:2:1 would give a 125; it stops at 30, and 170 go to the others at 2:1.
    assert targets == pytest.approx({"a": 30.0, "b": 170 * 2 / 3, None: 170 / 3})


def test_taken_words_come_near_the_targets(spark):
    docs = spark.range(3000).select(
        F.col("id").alias("doc_id"), F.concat(F.lit("s"), (F.sqrt("id") / 20).cast("int")).alias("source"),
        F.repeat(F.lit("word "), (F.col("id") % 40).cast("int")).alias("text"))
    mix = mixing.mix(docs, ["doc_id", "source"])
    first = sorted(map(tuple, mix.select("doc.doc_id", "copies").collect()))
    assert first == sorted(map(tuple, mixing.mix(docs, ["doc_id"]).select("doc.doc_id", "copies").collect()))
    assert max(copies for _, copies in first) <= 3
    by_source = mix.groupBy("doc.source", "target").agg(
        F.sum(F.col("copies") * F.col("size")).alias("taken"))
    for row in by_source.collect():
        assert abs(row.taken - row.target) <= 40


def test_odd_rows_and_columns_survive(docs, no_docs):
    mixed = mixing.mixed_documents(docs)
    assert mixed.schema == docs.schema
    assert mixed.exceptAll(docs.union(docs).union(docs)).count() == 0
    assert mixing.mixed_documents(no_docs).count() == 0
