"""Tables with one row per key that batches insert into, update and delete from.

Rows lie in buckets by a hash of their key. A batch rewrites only the buckets that hold its keys, in a
version folder of its own; a short list in that folder says where every bucket's current rows are. The
version is published in one step (``published``), so readers see all of a batch or nothing of it, and
reading costs the same after any number of batches. A table has one writer at a time.
"""

from __future__ import annotations

import json
import os
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from marketlake.session import path_exists, read_text, write_text
from marketlake.sources.published import current_version, publish

LIST_NAME = "_current_buckets.json"
# Buckets of a new table; a bucket should hold some hundred megabytes.
BUCKETS = 16

# Makes the new rows of some keys out of their stored rows and the batch.
Combine = Callable[[DataFrame, DataFrame], DataFrame]


def _current(spark: SparkSession, root: str) -> dict | None:
    version = current_version(spark, root)
    return json.loads(read_text(spark, os.path.join(version, LIST_NAME))) if version else None


def _rows(spark: SparkSession, root: str, schema: StructType, folders: list[str]) -> DataFrame:
    if not folders:
        return spark.createDataFrame([], schema)
    return spark.read.schema(schema).parquet(*[os.path.join(root, folder) for folder in folders])


def read_keyed(spark: SparkSession, root: str, schema: StructType | None = None) -> DataFrame:
    """The table as its last batch left it; before the first one, an empty table of ``schema``."""
    current = _current(spark, root)
    if current:
        return _rows(spark, root, StructType.fromJson(current["schema"]), list(current["folders"].values()))
    if schema is None:
        raise FileNotFoundError(f"no batch has been merged into {root}")
    return spark.createDataFrame([], schema)


def merge(batch: DataFrame, root: str, key: str, combine: Combine, schema: StructType | None = None,
          buckets: int = BUCKETS) -> None:
    """Let ``combine(stored, batch)`` replace the stored rows of every bucket that ``batch`` has keys of.

    ``stored`` holds whole buckets, so ``combine`` must return the rows of other keys as they are.
    ``schema`` (that of ``batch`` unless given) and ``buckets`` are those of a new table.
    """
    spark = batch.sparkSession
    batch = batch.persist()
    try:
        current = _current(spark, root)
        new = current is None
        if new:
            current = {"buckets": buckets, "folders": {}, "schema": (schema or batch.schema).jsonValue()}
        folders, table_schema = current["folders"], StructType.fromJson(current["schema"])
        bucket = F.pmod(F.xxhash64(key), F.lit(current["buckets"])).cast("int")
        touched = [str(row.bucket) for row in batch.select(bucket.alias("bucket")).distinct().collect()]
        if not touched and not new:
            return
        stored = _rows(spark, root, table_schema, [folders[b] for b in touched if b in folders])
        result = combine(stored, batch).select(*table_schema.names)

        def write(folder: str) -> None:
            result.withColumn("_bucket", bucket).repartition("_bucket").write.partitionBy(
                "_bucket").parquet(folder)
            # A bucket whose last row was deleted has no folder.
            written = {b: f"{os.path.basename(folder)}/_bucket={b}" for b in touched
                       if path_exists(spark, os.path.join(folder, f"_bucket={b}"))}
            kept = {b: path for b, path in folders.items() if b not in touched}
            write_text(spark, os.path.join(folder, LIST_NAME),
                       json.dumps(current | {"folders": kept | written}))

        publish(spark, root, write)
    finally:
        batch.unpersist()
