"""Score text quality from pooled word vectors using a two-layer MLP with temperature scaling."""

from dataclasses import dataclass, replace

import numpy as np
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from featurecast.llm.learning import (
    Adam,
    sample_labelled_texts,
    sigmoid,
    smoothed_targets,
)
from featurecast.llm.random_indexing import WordVectors, fit_word_vectors

BATCH_ROWS = 128
LEARNING_RATE = 0.01
WEIGHT_DECAY = 1e-4
CALIBRATION_FOLDS = 5
TEMPERATURES = np.geomspace(0.1, 10, 201)


@dataclass(frozen=True)
class Network:
    """An MLP with standardized inputs, one ReLU hidden layer, and a temperature-scaled logit."""

    center: np.ndarray
    spread: np.ndarray
    parameters: list[np.ndarray]
    temperature: float = 1.0

    def logits(self, inputs: np.ndarray) -> np.ndarray:
        """Return the logits before temperature scaling."""
        return self._forward(inputs)[-1]

    def probabilities(self, inputs: np.ndarray) -> np.ndarray:
        """Return the calibrated probability of label 1."""
        return sigmoid(self.logits(inputs) / self.temperature)

    def gradients(
        self, inputs: np.ndarray, labels: np.ndarray, weights: np.ndarray
    ) -> list[np.ndarray]:
        """Return the gradient of the weighted mean cross-entropy with respect to each parameter."""
        scaled, hidden, logits = self._forward(inputs)
        logit_grad = (sigmoid(logits) - labels) * weights / weights.sum()
        hidden_grad = np.outer(logit_grad, self.parameters[2]) * (hidden > 0)
        first_layer_grads = [scaled.T @ hidden_grad, hidden_grad.sum(axis=0)]
        return [*first_layer_grads, logit_grad @ hidden, logit_grad.sum(keepdims=True)]

    def calibrated(
        self, inputs: np.ndarray, labels: np.ndarray, weights: np.ndarray
    ) -> "Network":
        """Return the network with the temperature minimizing held-out loss (Guo et al., 2017)."""
        if not len(inputs):
            return self
        logits = self.logits(inputs) / TEMPERATURES[:, None]
        losses = (np.logaddexp(0, logits) - smoothed_targets(labels) * logits) @ weights
        return replace(self, temperature=float(TEMPERATURES[losses.argmin()]))

    def _forward(self, inputs: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        hidden_weights, hidden_bias, output_weights, output_bias = self.parameters
        scaled = (inputs - self.center) / self.spread
        hidden = np.maximum(scaled @ hidden_weights + hidden_bias, 0)
        return scaled, hidden, hidden @ output_weights + output_bias


@dataclass(frozen=True)
class QualityModel:
    """Word vectors fitted on a corpus and the classifier trained on them."""

    vectors: WordVectors
    network: Network


def fit_quality(
    docs: DataFrame,
    labels: DataFrame,
    max_rows: int = 12_000,
    hidden_units: int = 32,
    steps: int = 1500,
    seed: int = 42,
    **vector_options,
) -> QualityModel:
    """Fit word vectors on all of ``docs`` and train the network on at most ``max_rows`` of them.

    ``labels`` has ``doc_id`` and ``label``, 1 for good and 0 for bad; other values are ignored. One
    fifth of the sample is held out for temperature calibration. With no labelled rows, every text
    scores 0.5; with a single class, scores are biased toward that class. ``vector_options`` are
    passed to ``fit_word_vectors``.
    """
    vectors = fit_word_vectors(docs, **vector_options)
    binary_labels = labels.filter("label IN (0, 1)").selectExpr(
        "doc_id", "int(label) AS label"
    )
    sample = sample_labelled_texts(docs, binary_labels, max_rows, seed)
    pooled = vectors.map_pooled(
        sample, lambda inputs: [list(inputs)], "inputs array<double>"
    )
    table = pooled.toArrow().sort_by("draw")
    group_sizes = vectors.pooled_sizes
    inputs = pc.list_flatten(table["inputs"]).to_numpy().reshape(-1, sum(group_sizes))
    examples = (inputs, table["label"].to_numpy(), table["weight"].to_numpy())
    is_holdout = np.arange(len(inputs)) % CALIBRATION_FOLDS == CALIBRATION_FOLDS - 1
    network = train_network(
        *(array[~is_holdout] for array in examples),
        group_sizes,
        hidden_units,
        steps,
        seed,
    )
    return QualityModel(
        vectors, network.calibrated(*(array[is_holdout] for array in examples))
    )


def score_quality(docs: DataFrame, model: QualityModel) -> DataFrame:
    """Return each row's ``doc_id`` and ``score``, the probability of label 1.

    All words of a text are pooled, without truncation. Null and empty texts get the same score.
    Rows with null or duplicate ids are all scored, other columns are ignored, and empty input gives
    empty output.
    """
    texts_df = docs.select("doc_id", "text")
    network = model.network
    return model.vectors.map_pooled(
        texts_df, lambda x: [network.probabilities(x)], "score double"
    )


def train_network(
    inputs: np.ndarray,
    labels: np.ndarray,
    weights: np.ndarray,
    group_sizes: list[int],
    hidden_units: int,
    steps: int,
    seed: int,
) -> Network:
    """Train the network by minimizing cross-entropy on random mini-batches, with weight decay.

    The input features are grouped by ``group_sizes``. Each group is scaled to the same total
    variance, so that a high-dimensional, noisy group does not dominate one informative feature.
    """
    rng = np.random.default_rng(seed)
    n_features = inputs.shape[1]
    hidden_weights = rng.normal(0, n_features**-0.5, (n_features, hidden_units))
    parameters = [
        hidden_weights,
        np.zeros(hidden_units),
        np.zeros(hidden_units),
        np.zeros(1),
    ]
    if not len(inputs):
        return Network(np.zeros(n_features), np.ones(n_features), parameters)
    scale = (inputs.std(axis=0) + 1e-3) * np.repeat(group_sizes, group_sizes) ** 0.5
    network = Network(inputs.mean(axis=0), scale, parameters)
    optimizer = Adam(parameters, LEARNING_RATE, steps)
    for batch in rng.integers(len(inputs), size=(steps, BATCH_ROWS)):
        gradients = network.gradients(inputs[batch], labels[batch], weights[batch])
        optimizer.step(
            [g + WEIGHT_DECAY * p for g, p in zip(gradients, parameters, strict=True)]
        )
    return network
