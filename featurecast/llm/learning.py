"""Shared training utilities for text models: stratified sampling and an optimizer."""

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from featurecast.llm.batches import sanitize_text
from featurecast.operators.lookup import lookup_join
from featurecast.runtime.scratch import materialize


def sample_labelled_texts(
    docs: DataFrame, labels: DataFrame, max_rows: int, seed: int
) -> DataFrame:
    """Sample up to ``max_rows`` distinct (``text``, ``label``) pairs with ``weight`` and ``draw``.

    ``labels`` has ``doc_id`` and ``label``; rows where either is null are ignored. The sample is
    stratified with an equal quota per label, so rare labels are kept in full, and ``weight``
    corrects for the sampling rate. If several texts share an id, the first in byte order is used.
    ``draw`` is a hash of the pair, used to order and split the sample deterministically regardless
    of input partitioning.
    """
    valid_labels = labels.select("doc_id", "label").dropna()
    label_counts = materialize(
        valid_labels.groupBy("label").agg(F.count("*").alias("size"))
    )
    quota = max_rows / max(label_counts.count(), 1)
    uniform = F.pmod(F.xxhash64("doc_id", F.lit(seed)), 2**52) / 2**52
    weight = F.greatest(F.col("size") / quota, F.lit(1.0))
    sampled_labels = (
        lookup_join(valid_labels, label_counts, "label", "doc_id")
        .select(
            "doc_id", "label", weight.alias("weight"), (uniform * weight).alias("rank")
        )
        .filter("rank < 1")
        .distinct()
        .orderBy("rank", "label")
        .limit(max_rows)
    )
    parallelism = docs.sparkSession.sparkContext.defaultParallelism
    return materialize(
        docs.select("doc_id", "text")
        .join(F.broadcast(sampled_labels), "doc_id")
        .groupBy("doc_id", "label", "weight")
        .agg(F.min(sanitize_text()).alias("text"))
        .select(
            "text",
            "label",
            "weight",
            F.xxhash64("text", "label", F.lit(seed)).alias("draw"),
        )
        .distinct()
        .repartition(min(parallelism, 1 + max_rows // 500), "draw")
    )


def smoothed_targets(labels: np.ndarray) -> np.ndarray:
    """Smooth binary labels by their class counts (Platt, 1999) so that calibration stays finite."""
    positives = labels.sum()
    return np.where(
        labels, (positives + 1) / (positives + 2), 1 / (len(labels) - positives + 2)
    )


def sigmoid(values: np.ndarray) -> np.ndarray:
    """Compute the logistic function without overflow."""
    return 0.5 + 0.5 * np.tanh(0.5 * values)


class Adam:
    """Adam optimizer (Kingma and Ba, 2015) with linear learning rate decay to 0 over ``steps``."""

    def __init__(self, parameters: list[np.ndarray], lr: float, steps: int):
        self._parameters = parameters
        self._rate = lr
        self._steps = steps
        self._taken = 0
        self._means = [np.zeros_like(parameter) for parameter in parameters]
        self._squares = [np.zeros_like(parameter) for parameter in parameters]

    def step(self, gradients: list[np.ndarray]) -> None:
        """Apply one optimization step, updating the parameters in place."""
        lr = self._rate * (1 - self._taken / self._steps)
        self._taken += 1
        lr *= (1 - 0.999**self._taken) ** 0.5 / (1 - 0.9**self._taken)
        state = zip(
            self._parameters, self._means, self._squares, gradients, strict=True
        )
        for parameter, first_moment, second_moment, gradient in state:
            first_moment += 0.1 * (gradient - first_moment)
            second_moment += 0.001 * (gradient**2 - second_moment)
            parameter -= lr * first_moment / (np.sqrt(second_moment) + 1e-8)
