"""Quality grades by ordinal regression on hashed text.

A cumulative-link model: one weight per text feature, shared by all grades, and one threshold
between each grade and the next. The chance that a document's grade is above ``k`` is the logistic
function of its score less threshold ``k``; the chance of one grade is the difference of two such
chances. Weights and thresholds are fitted together so that the labelled grades become most likely.

The result is the expected grade and the chance of the highest one, by which documents can be
selected. Null and empty texts are scored by their measures alone. Without any labelled rows the
results are null. A repeated document is scored as often as it is there; no documents give no rows.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marketlake.llm.hashing import text_parts
from marketlake.llm.text_models import (
    FEATURES,
    PART_BYTES,
    PASSES,
    STEP,
    features,
    logistic,
    step_and_shrink,
    training_rows,
)


def fit(labelled: DataFrame, grades: int) -> tuple[np.ndarray, np.ndarray] | None:
    """The weights of the text features, and the ascending thresholds between the grades."""
    given, _, truth = training_rows(labelled.filter(F.col("grade").isNotNull()), ["grade"])
    if not len(truth):
        return None
    grade = truth[:, 0].astype(np.int64)
    row = np.arange(len(grade))
    owners = np.repeat(row, np.diff(given.bounds))
    weights, past = np.zeros(FEATURES), np.full(FEATURES, 1e-12)
    # The first threshold and the logarithms of the gaps to the next ones, which keeps them in order.
    first_and_gaps, gaps_past = np.zeros(grades - 1), np.full(grades - 1, 1e-12)
    for _ in range(PASSES):
        thresholds = _thresholds(first_and_gaps)
        above = logistic(given.sums(weights)[:, None] - thresholds)
        # Chance that the grade is above g - 1, for g from 0 (certain) to the number of grades (none).
        chances = np.column_stack([np.ones(len(grade)), above, np.zeros(len(grade))])
        lower, upper = chances[row, grade], chances[row, grade + 1]
        likelihood = np.maximum(lower - upper, 1e-12)
        # Slopes of the mean negative log-likelihood.
        by_score = (lower + upper - 1) / len(grade)
        step_and_shrink(weights, past, np.bincount(given.columns, by_score[owners], FEATURES))
        steepness = np.bincount(grade, lower * (1 - lower) / likelihood, grades)[1:]
        steepness -= np.bincount(grade, upper * (1 - upper) / likelihood, grades)[:-1]
        # A gap moves all thresholds after it.
        slope = np.cumsum(steepness[::-1])[::-1] / len(grade)
        slope[1:] *= np.exp(first_and_gaps[1:])
        gaps_past += slope ** 2
        first_and_gaps -= STEP * slope / np.sqrt(gaps_past)
    return weights, _thresholds(first_and_gaps)


def _thresholds(first_and_gaps: np.ndarray) -> np.ndarray:
    return np.cumsum(np.r_[first_and_gaps[:1], np.exp(first_and_gaps[1:])])


def expected_grades(docs: DataFrame, labelled: DataFrame, grades: int) -> DataFrame:
    """Per document: ``doc_id``, ``expected_grade`` and ``p_top``, the chance of the top grade.

    ``labelled`` has ``doc_id``, ``text`` and ``grade``, a whole number from 0 to ``grades - 1``.
    """
    fitted = fit(labelled, grades)
    if fitted is None:
        return docs.select("doc_id", F.lit(None).cast("double").alias("expected_grade"),
                           F.lit(None).cast("double").alias("p_top"))
    model = docs.sparkSession.sparkContext.broadcast(fitted)

    def scored(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        weights, thresholds = model.value
        for batch in batches:
            for part in text_parts(batch, 1, PART_BYTES):
                score = features(part.column(1)).sums(weights)
                above = logistic(score[:, None] - thresholds)
                yield pa.RecordBatch.from_arrays(
                    [part.column(0), pa.array(above.sum(axis=1)), pa.array(above[:, -1].copy())],
                    names=["doc_id", "expected_grade", "p_top"])

    return docs.select("doc_id", "text").mapInArrow(
        scored, "doc_id long, expected_grade double, p_top double")
