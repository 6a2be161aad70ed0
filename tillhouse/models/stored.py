"""Persist fitted models in a warehouse for later scoring."""

from __future__ import annotations

import uuid

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame

from tillhouse.operators.rows import create_literal_df
from tillhouse.warehouse.store import Warehouse


def save_model(
    warehouse: Warehouse, name: str, model: PipelineModel, metrics_df: DataFrame
) -> None:
    """Save a model to a new directory, and commit it as the current version along with the `<name>_quality` table."""
    model_dir = f"_models/{name}/{uuid.uuid4().hex}"
    model.save(f"{warehouse.root}/{model_dir}")
    pointer_df = create_literal_df(warehouse.spark, [(model_dir,)], "folder string")
    warehouse.replace_all({f"{name}_model": pointer_df, f"{name}_quality": metrics_df})


def load_model(warehouse: Warehouse, name: str) -> PipelineModel:
    """Load the latest model saved under `name`."""
    return PipelineModel.load(
        f"{warehouse.root}/{warehouse.read(f'{name}_model').first().folder}"
    )
