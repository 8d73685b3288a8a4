"""Headed CSV exchange files with free text: read by header name, write without losing text."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

TIMESTAMP_TEXT = "yyyy-MM-dd HH:mm:ss"


def _text_options(multiline: bool) -> dict:
    return {
        "header": "true",
        "quote": '"',
        "escape": '"',
        "multiLine": "true" if multiline else "false",
        "ignoreLeadingWhiteSpace": "false",
        "ignoreTrailingWhiteSpace": "false",
        "timestampNTZFormat": TIMESTAMP_TEXT,
    }


def read_csv(
    spark: SparkSession, path: str, schema: StructType, multiline: bool = False
) -> DataFrame:
    """Read a headed CSV file or folder and bind its columns to ``schema`` by header name.

    Every field is read as text first, because Spark binds a supplied CSV schema by position; the
    typed columns are then cast by name, so a file with its columns in another order still reads
    correctly. ``multiline`` keeps quoted line breaks inside one row; it makes each file a single
    split, so use it only for tables with free text. Empty fields, quoted or not, are null.
    """
    raw = spark.read.options(**_text_options(multiline), inferSchema="false").csv(path)
    missing = [f.name for f in schema.fields if f.name not in raw.columns]
    if missing:
        raise ValueError(f"CSV at {path} lacks columns {missing}")
    return raw.select(*[F.nullif(F.col(f.name), F.lit("")).cast(f.dataType).alias(f.name)
                        for f in schema.fields])


def write_csv(df: DataFrame, path: str, multiline: bool = True) -> None:
    """Overwrite ``path`` with a folder of headed CSV parts.

    Commas, quotes and line breaks are quoted with doubled inner quotes and spaces are never
    trimmed. Nulls and empty strings both read back as null.
    """
    df.write.mode("overwrite").options(**_text_options(multiline)).csv(path)
