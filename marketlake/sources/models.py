"""Fitted Spark ML pipelines kept in files."""

from __future__ import annotations

from pyspark.ml import PipelineModel
from pyspark.sql import SparkSession

from marketlake.session import fresh_dir


def stored_model(spark: SparkSession, model: PipelineModel, purpose: str) -> PipelineModel:
    """``model`` written under the session's shared work folder and read back, without its training summary.

    The summary of a logistic regression with two classes holds the session, and a session that has
    observed a query can't be sent to tasks, so a model fresh from training fails there.
    """
    path = fresh_dir(spark, purpose)
    model.write().save(path)
    return PipelineModel.load(path)
