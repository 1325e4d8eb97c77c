"""Save and load fitted text models, so that one training run can serve many scoring runs.

A model is stored as one JSON file with its arrays in NumPy's ``.npy`` format, plus a sidecar
Parquet directory if it has a word vector table. Nothing is pickled, so loading a file cannot
execute arbitrary code.
"""

import base64
import inspect
import io
from typing import Any

import numpy as np
from pyspark.sql import DataFrame, SparkSession

from featurecast.llm.byte_gru import ByteGru
from featurecast.llm.isolation_forest import IsolationForest, IsolationTree
from featurecast.llm.language_id import LanguageModel
from featurecast.llm.quality_classifier import Network, QualityModel
from featurecast.llm.quality_rules import BaseRules, QualityRules
from featurecast.llm.random_indexing import WordVectors
from featurecast.llm.string_kernel import LandmarkKernel, SpanSvm
from featurecast.llm.toxicity import ToxicityModel
from featurecast.sources import files, tables

TextModel = ToxicityModel | QualityModel | LanguageModel | QualityRules

# Each of these classes stores its constructor arguments as attributes with the same names.
COMPONENT_TYPES = {
    cls.__name__: cls
    for classes in (
        (ToxicityModel, SpanSvm, LandmarkKernel),
        (QualityModel, WordVectors, Network),
        (LanguageModel, ByteGru),
        (QualityRules, BaseRules, IsolationForest, IsolationTree),
    )
    for cls in classes
}


def save_model(spark: SparkSession, path: str, model: TextModel) -> None:
    """Write a model to any Hadoop-compatible file system, overwriting an existing file."""
    files.write_json(spark, path, _to_json(model, path))


def load_model(spark: SparkSession, path: str) -> TextModel:
    """Load a model written by ``save_model``. Its scores are identical to the original's."""
    return _from_json(files.read_json(spark, path), spark, path)


def _to_json(value: Any, path: str) -> Any:
    if isinstance(value, DataFrame):
        tables.store(value, f"{path}.parquet")
        return {"table": "beside"}
    if isinstance(value, list):
        return [_to_json(item, path) for item in value]
    if isinstance(value, np.ndarray):
        buffer = io.BytesIO()
        np.save(buffer, value, allow_pickle=False)
        return {"array": base64.b64encode(buffer.getvalue()).decode()}
    if type(value) not in COMPONENT_TYPES.values():
        return value
    param_names = inspect.signature(type(value)).parameters
    fields = {name: _to_json(getattr(value, name), path) for name in param_names}
    return {"part": type(value).__name__, "fields": fields}


def _from_json(value: Any, spark: SparkSession, path: str) -> Any:
    match value:
        case list():
            return [_from_json(item, spark, path) for item in value]
        case {"table": "beside"}:
            return spark.read.parquet(f"{path}.parquet")
        case {"array": encoded}:
            return np.load(io.BytesIO(base64.b64decode(encoded)), allow_pickle=False)
        case {"part": class_name, "fields": fields} if class_name in COMPONENT_TYPES:
            kwargs = {
                name: _from_json(field, spark, path) for name, field in fields.items()
            }
            return COMPONENT_TYPES[class_name](**kwargs)
        case dict():
            raise ValueError("The file holds something other than a text model")
    return value
