"""Folders of tables that readers see change all at once.

A run writes its tables into a version folder of its own. When all are there, one empty marker file makes
the version the current one. Creating a file is a single step on every file system, so readers find either
all tables of the run before or all of this one; a run that stops midway changes nothing for them. Earlier
versions stay, for readers that still use them, and may be deleted by hand.
"""

from __future__ import annotations

import os
import uuid
from collections.abc import Callable
from typing import TypeVar

from pyspark.sql import SparkSession

Result = TypeVar("Result")

MARKERS = "_published"
DIGITS = 9


def _folder(spark: SparkSession, path: str):
    hadoop_path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    return hadoop_path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), hadoop_path


def _markers(spark: SparkSession, root: str) -> list[str]:
    """Names of the markers, oldest first: a running number and the version's folder."""
    fs, path = _folder(spark, os.path.join(root, MARKERS))
    return sorted(status.getPath().getName() for status in fs.listStatus(path)) if fs.exists(path) else []


def current_version(spark: SparkSession, root: str) -> str | None:
    """Folder of the tables published last under ``root``; None before the first time."""
    markers = _markers(spark, root)
    return os.path.join(root, markers[-1].split("-", 1)[1]) if markers else None


def publish(spark: SparkSession, root: str, write: Callable[[str], Result]) -> Result:
    """Let ``write`` fill a new folder under ``root``, then make that folder the current version."""
    version = f"version-{uuid.uuid4().hex[:12]}"
    result = write(os.path.join(root, version))
    markers = _markers(spark, root)
    number = int(markers[-1].split("-", 1)[0]) + 1 if markers else 1
    fs, marker = _folder(spark, os.path.join(root, MARKERS, f"{number:0{DIGITS}}-{version}"))
    fs.create(marker, False).close()
    return result
