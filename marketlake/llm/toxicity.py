"""Toxicity categories predicted by a chain of linear classifiers.

Categories are predicted one after another. Each model sees the text's features and the
probabilities that the models before it gave, so a later category can build on an earlier one. For
training, those probabilities come from models that did not see the document (out-of-fold
predictions), as they will when new documents are scored. Training uses a bounded sample of
labelled documents; scoring runs over all documents in parallel.

Null and empty texts are scored by their measures alone. Labelled rows with a null category are
left out of that category's training; a category without any labels has null probabilities, and later
ones take no account of it. A repeated document is scored as often as it is there; no documents give no
rows.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marketlake.llm.hashing import text_parts
from marketlake.llm.text_models import (
    PART_BYTES,
    Logistic,
    features,
    fit_logistic,
    training_rows,
)

FOLDS = 3


def fit(labelled: DataFrame, categories: tuple[str, ...]) -> list[Logistic | None]:
    """One model per category from ``labelled``: ``doc_id``, ``text`` and a 0/1 column for each."""
    given, ids, truth = training_rows(labelled, list(categories))
    folds = ids % FOLDS
    earlier = np.zeros((len(ids), 0))
    chain = []
    for category in range(len(categories) if len(ids) else 0):
        known = ~np.isnan(truth[:, category])
        if not known.any():
            chain.append(None)
            earlier = np.column_stack([earlier, np.zeros(len(ids))])
            continue
        wanted = np.nan_to_num(truth[:, category])
        chain.append(fit_logistic(given, earlier, wanted, np.flatnonzero(known)))
        held_out = np.zeros(len(ids))
        if category + 1 < len(categories):
            for fold in range(FOLDS):
                model = fit_logistic(given, earlier, wanted, np.flatnonzero(known & (folds != fold)))
                held_out[folds == fold] = model.chances(given, earlier)[folds == fold]
        earlier = np.column_stack([earlier, held_out])
    return chain


def toxicity(docs: DataFrame, labelled: DataFrame, categories: tuple[str, ...]) -> DataFrame:
    """``doc_id`` and the probability ``p_<category>`` of each category, for every document."""
    names = [f"p_{category}" for category in categories]
    chain = fit(labelled, categories)
    if not chain:
        return docs.select("doc_id", *(F.lit(None).cast("double").alias(name) for name in names))
    models = docs.sparkSession.sparkContext.broadcast(chain)

    def scored(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in text_parts(batch, 1, PART_BYTES):
                found = features(part.column(1))
                chances = np.zeros((part.num_rows, 0))
                for model in models.value:
                    given = model.chances(found, chances) if model else np.zeros(part.num_rows)
                    chances = np.column_stack([chances, given])
                columns = [pa.array(chance) if model else pa.nulls(part.num_rows, pa.float64())
                           for model, chance in zip(models.value, chances.T.copy())]
                yield pa.RecordBatch.from_arrays([part.column(0), *columns], names=["doc_id", *names])

    return docs.select("doc_id", "text").mapInArrow(
        scored, ", ".join(["doc_id long", *(f"{name} double" for name in names)]))
