"""Queries over the corpus tables, each a function of ``(spark, data_dir)``."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marketlake.llm import (
    benchmark_index,
    collocations,
    license_scan,
    merge_encoder,
    quality_grades,
    quality_rules,
    repeated_passages,
    shingle_join,
    source_mixing,
    text_models,
    token_planes,
    toxicity,
)
from marketlake.llm.text import read_table
from marketlake.session import fresh_dir

WORD_TOKENIZER = "word_bpe_49k.json"
END_ID = 1


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many words of each document enter a mix of the sources at weights 5, 2 and 1."""
    mix = source_mixing.mix(read_table(spark, data_dir, "documents"), ["doc_id"])
    return mix.select("doc.doc_id", "size", "source_size", "target",
                      (F.col("copies") * F.col("size")).alias("taken"), "copies")


def license_notices(spark: SparkSession, data_dir: str) -> DataFrame:
    """License notices in the documents, with what their wording adds or leaves out."""
    return license_scan.license_notices(read_table(spark, data_dir, "documents"))


def near_duplicate_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Documents whose word shingles are nearly the same, as connected components."""
    return shingle_join.near_duplicates(read_table(spark, data_dir, "documents")).select(
        "doc_id", "n_shingles", "component_id", "n_links")


def repeated_passage_removal(spark: SparkSession, data_dir: str) -> DataFrame:
    """What is left of each document without the passages that earlier documents hold."""
    left = repeated_passages.without_repeats(read_table(spark, data_dir, "documents"))
    return left.select(
        "doc_id", "n_bytes",
        (F.col("n_bytes") - F.octet_length("kept")).cast("long").alias("n_removed"),
        F.size("spans").cast("long").alias("n_spans"), F.sha2("kept", 256).alias("kept_sha256"))


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measurements, failed rules and verdict of the quality rules for each document."""
    rows = quality_rules.ledger(read_table(spark, data_dir, "documents"))
    return rows.select(
        "doc.doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words",
        quality_rules.rejected(quality_rules.BASE_POLICY).alias("base_failed"),
        (~quality_rules.rejected(quality_rules.DEFAULT_POLICY)).alias("kept"),
        "failed",
    )


def token_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all documents as token ids and return each one's place and checksum, read back."""
    return written_tokens(spark, read_table(spark, data_dir, "documents"))


def written_tokens(spark: SparkSession, docs: DataFrame) -> DataFrame:
    """``docs`` written as a token table in the work folder: place and checksum per document."""
    path = fresh_dir(spark, "tokens")
    tokenizer = os.path.join(os.environ["TOKENIZER_DIR"], WORD_TOKENIZER)
    token_planes.write_tokens(docs, path, tokenizer, END_ID)
    return token_planes.read_tokens(spark, path).select(
        "doc_id", "start", "n_tokens", F.crc32("ids").alias("ids_crc32"))


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Benchmark phrases found in each document, and whether they make up too much of it.

    ``near_items`` lists the items of which a phrase's words stand close together, in any order.
    """
    found = benchmark_index.contamination(
        read_table(spark, data_dir, "documents"), read_table(spark, data_dir, "benchmark"),
        reach=benchmark_index.NEAR_WORDS)
    return found.select(
        "doc_id", "n_words", "n_hit", F.size("items").cast("long").alias("n_items"),
        F.sha2(F.array_join("items", ","), 256).alias("items_sha256"), "contaminated", "items",
        "near_items")


def toxic_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Chance that each document is toxic, and that it is toxic and of low quality as well."""
    docs = read_table(spark, data_dir, "documents")
    labels = read_table(spark, data_dir, "labels").select(
        "doc_id", "toxic", ((F.col("toxic") == 1) & (F.col("quality") == 0)).cast("int")
        .alias("toxic_junk"))
    found = toxicity.toxicity(
        docs, text_models.labelled_texts(docs, labels), ("toxic", "toxic_junk"))
    return found.withColumn("toxic", F.col("p_toxic") >= 0.5)


def document_grades(spark: SparkSession, data_dir: str) -> DataFrame:
    """Expected grade of each document: 0 for low quality, 1 for good but toxic, 2 for good."""
    docs = read_table(spark, data_dir, "documents")
    grade = F.when(F.col("quality") == 0, 0).when(F.col("toxic") == 1, 1).when(
        F.col("quality") == 1, 2)
    labels = read_table(spark, data_dir, "labels").select("doc_id", grade.alias("grade"))
    grades = quality_grades.expected_grades(docs, text_models.labelled_texts(docs, labels), 3)
    return grades.withColumn("kept", F.col("expected_grade") >= 1)


def encoded_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Token ids of all documents and the texts they decode to, as digests."""
    tokenizer = os.path.join(os.environ["TOKENIZER_DIR"], WORD_TOKENIZER)
    tokens = merge_encoder.encode(read_table(spark, data_dir, "documents"), tokenizer)
    return merge_encoder.decode(tokens, tokenizer).select(
        "doc_id", "n_tokens", F.sha2("ids", 256).alias("ids_sha256"),
        F.sha2("text", 256).alias("decoded_sha256"))


def common_phrases(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 2,000 phrases of each language whose words belong together most."""
    return collocations.collocations(read_table(spark, data_dir, "documents"), most=2000)
