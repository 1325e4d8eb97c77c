"""Persistence of forecasters and the statistics used to preprocess their inputs."""

from collections.abc import Sequence
from dataclasses import asdict

import numpy as np
from pyspark.ml import PipelineModel
from pyspark.sql import SparkSession

from featurecast.operators.fitted import Statistics
from featurecast.operators.forecasters import Forecaster, ForecasterSpec
from featurecast.operators.linear_forecaster import LinearForecaster
from featurecast.operators.mllib_forecaster import MllibForecaster
from featurecast.sources import files


def save_models(
    spark: SparkSession,
    model_dir: str,
    forecasters: Sequence[Forecaster],
    stats: Statistics,
) -> None:
    """Save each forecaster in ``model_dir`` under its name, overwriting any existing model."""
    for forecaster in forecasters:
        name = forecaster.spec.name
        metadata = {
            "spec": asdict(forecaster.spec),
            "statistics": stats,
            "n_train": forecaster.n_train,
            "losses": forecaster.losses,
        }
        if isinstance(forecaster, MllibForecaster):
            forecaster.pipeline.write().overwrite().save(
                _pipeline_path(model_dir, name)
            )
            metadata["base_weights"] = (
                forecaster.base and forecaster.base.weights.tolist()
            )
            metadata["base_spec"] = forecaster.base and asdict(forecaster.base.spec)
        else:
            metadata["weights"] = forecaster.weights.tolist()
        files.write_json(spark, _metadata_path(model_dir, name), metadata)


def has_model(spark: SparkSession, model_dir: str, name: str) -> bool:
    """Return whether a forecaster with this name has been fully saved."""
    return files.exists(spark, _metadata_path(model_dir, name))


def load_models(
    spark: SparkSession, model_dir: str, names: Sequence[str]
) -> tuple[list[Forecaster], Statistics]:
    """Load forecasters from the same training run, along with their shared statistics."""
    all_metadata = [
        files.read_json(spark, _metadata_path(model_dir, name)) for name in names
    ]
    stats = all_metadata[0]["statistics"]
    if any(metadata["statistics"] != stats for metadata in all_metadata):
        raise ValueError(f"The models in {model_dir} come from different training runs")
    return [_load_forecaster(model_dir, metadata) for metadata in all_metadata], stats


def _load_forecaster(model_dir: str, metadata: dict) -> Forecaster:
    spec = ForecasterSpec(**metadata["spec"])
    losses = [tuple(pair) for pair in metadata["losses"]]
    if "weights" in metadata:
        return LinearForecaster(
            spec, np.array(metadata["weights"]), metadata["n_train"], losses
        )
    pipeline = PipelineModel.load(_pipeline_path(model_dir, spec.name))
    base = None
    if weights := metadata.get("base_weights"):
        base_spec = ForecasterSpec(**metadata["base_spec"])
        base = LinearForecaster(base_spec, np.array(weights), metadata["n_train"])
    return MllibForecaster(spec, pipeline, metadata["n_train"], losses, base)


def _metadata_path(model_dir: str, name: str) -> str:
    return f"{model_dir}/{name}/model.json"


def _pipeline_path(model_dir: str, name: str) -> str:
    return f"{model_dir}/{name}/pipeline"
