"""Versioned model storage, so that retraining never overwrites the model in use."""

import time

from pyspark.ml import PipelineModel
from pyspark.sql import SparkSession

from formtide.sources.files import iter_committed_folders, mark_committed


def save_model(spark: SparkSession, model: PipelineModel, model_dir: str) -> None:
    """Save a model as the latest version under ``model_dir``."""
    version_dir = f"{model_dir}/{time.time_ns()}"
    model.save(version_dir)
    mark_committed(spark, version_dir)


def load_model(spark: SparkSession, model_dir: str) -> PipelineModel:
    """Load the latest committed model version under ``model_dir``."""
    latest_dir = next(iter_committed_folders(spark, model_dir), None)
    if latest_dir is None:
        raise FileNotFoundError(f"No model has been saved under {model_dir}.")
    return PipelineModel.load(latest_dir)
