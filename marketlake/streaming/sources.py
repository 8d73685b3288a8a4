"""Streaming reads of raw tables with their declared schemas."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from marketlake.schemas import RAW_TABLES
from marketlake.session import is_directory


def read_raw_stream(
    spark: SparkSession, path: str, name: str, max_files_per_trigger: int | None = None
) -> DataFrame:
    """Raw table ``name`` (such as ``orders``) as a stream of arriving Parquet files.

    ``path`` is a landing folder that receives new files, or a single Parquet file. The declared
    schema is always used, so nothing is inferred from the first file. ``max_files_per_trigger``
    bounds the files of one micro-batch.
    """
    _, schema = RAW_TABLES[name]
    reader = spark.readStream.schema(schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", int(max_files_per_trigger))
    if is_directory(spark, path):
        return reader.parquet(path)
    parent, _, leaf = path.rstrip("/").rpartition("/")
    # A one-character class makes the file name a pattern; the file source then accepts it.
    pattern = f"{parent}/{leaf[:-1]}[{leaf[-1]}]"
    return reader.option("basePath", parent).parquet(pattern)
