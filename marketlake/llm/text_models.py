"""Hashed text features and a sparse logistic regression, shared by the text models."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marketlake.llm.benchmark_index import WORD_BYTES
from marketlake.llm.hashing import text_bytes, word_hashes

FEATURES = 1 << 18
# Labelled documents used for training at most, about; chosen by a hash of their id.
MOST_LABELLED = 20_000
PASSES = 150
STEP = 0.3
SPARSITY = 2e-4
PART_BYTES = 4_000_000


@dataclass(frozen=True)
class Features:
    """Which features each text has: text i those from ``bounds[i]`` to ``bounds[i+1]``."""

    columns: np.ndarray
    bounds: np.ndarray

    def sums(self, weights: np.ndarray) -> np.ndarray:
        """Per text, the sum of its features' weights."""
        totals = np.concatenate([[0.0], np.cumsum(weights[self.columns])])
        return totals[self.bounds[1:]] - totals[self.bounds[:-1]]


def features(texts: pa.Array) -> Features:
    """The distinct hashed words of each text, and three measures of it in steps.

    The measures are the share of distinct words, the share of ASCII symbols and the length.
    """
    found = word_hashes(texts, WORD_BYTES)
    data, bounds = text_bytes(texts)
    symbol = ((data > 32) & (data < 128) & ~WORD_BYTES[data]).astype(np.int64)
    symbols = np.diff(np.concatenate([[0], np.cumsum(symbol)])[bounds])
    columns = []
    for text, (start, end) in enumerate(zip(found.bounds, found.bounds[1:])):
        own = np.unique(found.hashes[start:end] % np.uint64(FEATURES - 64)).astype(np.int64)
        size = max(1, bounds[text + 1] - bounds[text])
        measures = (int(15 * len(own) / max(1, end - start)),
                    16 + min(15, int(50 * symbols[text] / size)),
                    32 + min(31, int(end - start).bit_length()))
        columns.append(np.concatenate([own, FEATURES - 64 + np.array(measures)]))
    sizes = np.array([0, *map(len, columns)])
    return Features(np.concatenate(columns) if columns else np.zeros(0, np.int64), np.cumsum(sizes))


@dataclass(frozen=True)
class Logistic:
    """Weights of the text features and of the further inputs, the last one a constant."""

    words: np.ndarray
    further: np.ndarray

    def chances(self, given: Features, further: np.ndarray) -> np.ndarray:
        return logistic(given.sums(self.words) + further @ self.further[:-1] + self.further[-1])


def logistic(score: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(score, -40, 40)))


def step_and_shrink(weights: np.ndarray, past: np.ndarray, slope: np.ndarray) -> None:
    """One step of each weight down its ``slope``, scaled by its ``past`` squared slopes.

    Small weights shrink to zero, so that a few telling words count and the many chance ones of long
    texts do not.
    """
    past += slope ** 2
    pace = STEP / np.sqrt(past)
    weights -= pace * slope
    weights[:] = np.sign(weights) * np.maximum(abs(weights) - pace * SPARSITY, 0)


def fit_logistic(given: Features, further: np.ndarray, truth: np.ndarray,
                 rows: np.ndarray) -> Logistic:
    """Fit ``truth`` (0 or 1) of the texts ``rows``; ``further`` has a row of inputs per text."""
    inputs = np.column_stack([further, np.ones(len(further))])
    counted = np.zeros(len(inputs))
    counted[rows] = 1 / max(1, len(rows))
    owners = np.repeat(np.arange(len(inputs)), np.diff(given.bounds))
    weights, past = np.zeros(FEATURES), np.full(FEATURES, 1e-12)
    others, others_past = np.zeros(inputs.shape[1]), np.full(inputs.shape[1], 1e-12)
    for _ in range(PASSES):
        error = (logistic(given.sums(weights) + inputs @ others) - truth) * counted
        step_and_shrink(weights, past, np.bincount(given.columns, error[owners], FEATURES))
        slope = inputs.T @ error
        others_past += slope ** 2
        others -= STEP * slope / np.sqrt(others_past)
    return Logistic(weights, others)


def labelled_texts(docs: DataFrame, labels: DataFrame, most: int = MOST_LABELLED) -> DataFrame:
    """About ``most`` rows of ``labels`` (``doc_id`` and label columns) with their texts."""
    known = labels.count()
    share = min(1.0, most / max(known, 1))
    chosen = labels.filter(F.pmod(F.xxhash64("doc_id", F.lit(3)), F.lit(1 << 20)) < share * (1 << 20))
    # The sample's size is bounded by ``most``, so it can go to every task.
    return docs.select("doc_id", "text").join(F.broadcast(chosen), "doc_id")


def training_rows(labelled: DataFrame, names: list[str]) -> tuple[Features, np.ndarray, np.ndarray]:
    """Features, ids and label columns of the bounded training sample; texts stay in the tasks."""
    def read(batches):
        for batch in batches:
            found = features(batch.column(0))
            rows = [found.columns[a:b].astype("<i4").tobytes()
                    for a, b in zip(found.bounds, found.bounds[1:])]
            yield pa.RecordBatch.from_arrays(
                [pa.array(rows, pa.binary()), *batch.columns[1:]], names=["columns", "fold", *names])

    schema = ", ".join(["columns binary", "fold long", *(f"{name} double" for name in names)])
    rows = labelled.select(
        "text", F.xxhash64("doc_id", F.lit(5)).alias("fold"),
        *(F.col(name).cast("double").alias(name) for name in names),
    ).mapInArrow(read, schema).collect()
    rows.sort(key=lambda row: (row.fold, row["columns"]))
    columns = [np.frombuffer(row["columns"], "<i4") for row in rows]
    given = Features(
        np.concatenate([np.zeros(0, np.int64), *columns]), np.cumsum([0, *map(len, columns)]))
    truth = np.array([[np.nan if row[name] is None else row[name] for name in names] for row in rows])
    return given, np.array([row.fold for row in rows], np.int64), truth.reshape(-1, len(names))
