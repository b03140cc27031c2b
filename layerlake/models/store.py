"""Persistence for fitted models and their holdout metrics."""

import json
from collections.abc import Mapping

from pyspark.ml import PipelineModel
from pyspark.sql import SparkSession

from layerlake.functions.expressions import text_literal


def save_model(model: PipelineModel, folder: str) -> None:
    """Save the model under a new folder."""
    model.save(f"{folder}/model")


def load_model(folder: str) -> PipelineModel:
    """Load a saved model for scoring.

    Always score with the loaded model: a freshly fitted classifier still references its training
    session, which Spark cannot always serialize for the executors.
    """
    return PipelineModel.load(f"{folder}/model")


def save_metrics(
    spark: SparkSession, metrics: Mapping[str, float | None], folder: str
) -> None:
    """Write evaluation metrics as JSON alongside the model."""
    spark.sql(f"SELECT {text_literal(json.dumps(metrics))}").write.text(
        f"{folder}/quality"
    )
