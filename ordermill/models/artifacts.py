"""Persist models and their evaluation metrics."""

from __future__ import annotations

import logging
from collections.abc import Mapping, Sequence
from typing import TypeVar

from pyspark.ml.functions import array_to_vector
from pyspark.ml.util import MLWritable
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ordermill.sources import files
from ordermill.sources.folder import FolderStore
from ordermill.sources.json_files import write_json

log = logging.getLogger(__name__)

Model = TypeVar("Model", bound=MLWritable)


def with_features(
    df: DataFrame, features: Sequence[Column], output_col: str = "features"
) -> DataFrame:
    return df.withColumn(
        output_col, array_to_vector(F.array(*features).cast("array<double>"))
    )


def save_and_reload(model: Model, store: FolderStore, name: str) -> Model:
    """Save and reload ``model`` so that scoring uses the same artifact a later job would load."""
    path = files.join(store.folder, f"{name}.model")
    with files.replacing(store.spark, path) as staging_path:
        model.write().save(staging_path)
    return type(model).load(path)


def write_model_metrics(
    store: FolderStore, name: str, metrics: Mapping[str, float | None]
) -> None:
    log.info("%s: %s", name, dict(metrics))
    write_json(store.spark, files.join(store.folder, f"{name}_quality.json"), metrics)
