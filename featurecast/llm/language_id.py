"""Language identification using per-byte predictions from a recurrent network."""

import math
from copy import deepcopy
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from featurecast.llm.batches import map_texts
from featurecast.llm.byte_gru import BATCH_WINDOWS, PAD_BYTE, ByteGru
from featurecast.llm.learning import sample_labelled_texts
from featurecast.llm.words import pack_runs, unpack_runs, utf8_bytes
from featurecast.runtime.scratch import materialize

UNDETERMINED = "und"
WINDOW_BYTES = 64
WINDOWS_PER_PASS = 512
ROUNDS = 4
IS_LETTER_BYTE = np.array(
    [127 < b < PAD_BYTE or bytes([b]).isalpha() for b in range(256)]
)


@dataclass(frozen=True)
class LanguageModel:
    """A sorted list of languages and a trained network with one output class per language."""

    languages: list[str]
    network: ByteGru


def fit_languages(
    docs: DataFrame,
    labels: DataFrame,
    max_rows: int = 4000,
    units: int = 8,
    steps: int = 300,
    seed: int = 42,
) -> LanguageModel:
    """Train a language identification model on a sample of at most ``max_rows`` full texts.

    All windows that contain a letter are hash-partitioned into shards of bounded size. In each of
    the ``ROUNDS``, every task trains a replica of the network on one shard for that round's share
    of ``steps``, and the replicas' weights are averaged (Zinkevich et al., 2010).

    ``labels`` has ``doc_id`` and the language as ``label``. Rows without a label or without letters
    are ignored; if no rows remain, the model has no languages.
    """
    sample = sample_labelled_texts(
        docs, labels.selectExpr("doc_id", "string(label)"), max_rows, seed
    )
    windows = materialize(_labelled_windows(sample))
    counts = dict(windows.groupBy("label").count().collect())
    languages = sorted(counts)
    round_steps = math.ceil(steps / ROUNDS)
    network = ByteGru.random(units, len(languages), np.random.default_rng(seed))
    model = LanguageModel(languages, network)
    num_shards = math.ceil(sum(counts.values()) / (round_steps * BATCH_WINDOWS))
    for round_idx in range(ROUNDS if languages else 0):
        sharded = windows.withColumn("portion", F.pmod("draw", num_shards))
        round_windows = sharded.filter(
            (sharded.portion - round_idx) % min(ROUNDS, num_shards) == 0
        )
        model = _train_round(
            model, round_windows, round_steps, pace=1 - round_idx / ROUNDS
        )
    return model


def identify_languages(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """Return ``doc_id``, ``lang_pred``, its ``score`` and per-language ``shares`` for each row.

    A share is the language's mean probability over all letters, which exposes mixed-language text.
    The network processes the lowercased text in both directions, without truncation. Ties go to
    the first language in ``model.languages``. The prediction is ``und`` with score 0 if the text is
    null or has no letters, or if the model has no languages. Rows with null or duplicate ids all
    get a result, other columns are ignored, and empty input gives empty output.
    """
    class_names = np.array([*model.languages, UNDETERMINED], object)

    def predict_batch(texts):
        probs = np.zeros((len(texts), len(class_names)))
        if model.languages:
            probs[:, :-1] = _pool_probabilities(model.network, texts)
        best_idx = np.where(_has_letter(texts), probs.argmax(axis=1), -1)
        return (
            class_names[best_idx],
            probs[np.arange(len(texts)), best_idx],
            list(probs[:, :-1]),
        )

    schema = "lang_pred string, score double, shares array<double>"
    predictions = map_texts(docs.select("doc_id", "text"), predict_batch, schema)
    languages = F.lit(model.languages).cast("array<string>")
    return predictions.withColumn("shares", F.map_from_arrays(languages, "shares"))


def _labelled_windows(sample: DataFrame) -> DataFrame:
    def extract_windows(texts):
        windows, text_indices = _split_into_windows(texts)
        is_valid = (
            IS_LETTER_BYTE[windows].any(axis=1) & _has_letter(texts)[text_indices]
        )
        packed = pack_runs(
            windows[is_valid].ravel(), np.arange(is_valid.sum() + 1) * WINDOW_BYTES
        )
        offsets = np.searchsorted(text_indices[is_valid], range(len(texts) + 1))
        return [pa.ListArray.from_arrays(offsets, packed)]

    return (
        map_texts(
            sample.select("draw", "label", "text"),
            extract_windows,
            "windows array<binary>",
        )
        .selectExpr("draw", "label", "posexplode(windows) AS (place, bytes)")
        .selectExpr("xxhash64(draw, place) AS draw", "label", "bytes")
    )


def _train_round(
    model: LanguageModel, windows: DataFrame, steps: int, pace: float
) -> LanguageModel:
    def train_replica(shard):
        rows = shard.sort_by("draw")
        data = unpack_runs(rows["bytes"], np.uint8)[0].reshape(-1, WINDOW_BYTES)
        classes = pc.index_in(rows["label"], pa.array(model.languages)).to_numpy()
        network = deepcopy(model.network)
        rng = np.random.default_rng(len(rows))
        network.train(data, classes, IS_LETTER_BYTE[data], steps, pace, rng)
        flat_weights = np.concatenate([param.ravel() for param in network.parameters])
        return pa.table({"place": np.arange(len(flat_weights)), "weight": flat_weights})

    parallelism = windows.sparkSession.sparkContext.defaultParallelism
    shards = windows.repartition(4 * parallelism, "portion").groupBy("portion")
    replicas = shards.applyInArrow(train_replica, "place long, weight float")
    means = (
        replicas.groupBy("place")
        .agg(F.avg("weight").alias("weight"))
        .toArrow()
        .sort_by("place")
    )
    return LanguageModel(
        model.languages, model.network.with_weights(means["weight"].to_numpy())
    )


def _pool_probabilities(network: ByteGru, texts: pa.Array) -> np.ndarray:
    windows, text_indices = _split_into_windows(texts)
    totals = np.zeros((len(texts), len(network.bias)))
    initial_states = network.entering_states(windows, text_indices)
    for start in range(0, len(windows), WINDOWS_PER_PASS):
        batch = slice(start, start + WINDOWS_PER_PASS)
        is_letter = IS_LETTER_BYTE[windows[batch].T].astype(np.float32, order="C")[
            :, None
        ]
        byte_probs = (
            network.probabilities(windows[batch], initial_states[:, batch]) * is_letter
        )
        np.add.at(totals, text_indices[batch], byte_probs.sum(axis=0).T)
    return totals / np.maximum(totals.sum(axis=1, keepdims=True), 1e-9)


def _split_into_windows(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the lowercased texts as padded fixed-size byte windows, and each one's text index."""
    data, offsets = utf8_bytes(pc.utf8_lower(texts))
    lengths = np.diff(offsets)
    counts = -(-lengths // WINDOW_BYTES)
    padded = np.full(counts.sum() * WINDOW_BYTES, PAD_BYTE, np.uint8)
    shifts = (np.cumsum(counts) - counts) * WINDOW_BYTES - offsets[:-1]
    padded[np.arange(len(data)) + np.repeat(shifts, lengths)] = data
    return padded.reshape(-1, WINDOW_BYTES), np.repeat(np.arange(len(texts)), counts)


def _has_letter(texts: pa.Array) -> np.ndarray:
    return pc.match_substring_regex(texts, r"\pL").to_numpy(zero_copy_only=False)
