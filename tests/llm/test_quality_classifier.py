import re
from collections import Counter, defaultdict
from dataclasses import replace

import numpy as np
import pyarrow as pa
import pytest

from featurecast.llm import random_indexing
from featurecast.llm.learning import sample_labelled_texts, sigmoid
from featurecast.llm.quality_classifier import Network, fit_quality, score_quality
from featurecast.llm.words import hash_words
from tests.llm.samples import (
    collect_by_doc_id,
    documents,
    make_labels_df,
    make_edge_case_documents,
    generate_text,
)
from tests.support import settings


def make_corpus(seeds):
    """Generate texts, corrupting every third one with symbols or repeated words."""

    def corrupt_text(i, text):
        return (
            text.replace(" ", " ## ")
            if i % 2
            else " ".join(sorted(text.split()[:4] * 20))
        )

    return [
        generate_text(i, 40 + i % 50) if i % 3 else corrupt_text(i, generate_text(i))
        for i in seeds
    ]


@pytest.fixture(scope="module")
def model(spark):
    labels = make_labels_df(spark, [int(i % 3 > 0) for i in range(450)] + [None])
    return fit_quality(documents(spark, make_corpus(range(600))), labels)


def test_classifies_unseen_texts(spark, model):
    predictions = collect_by_doc_id(
        score_quality(documents(spark, make_corpus(range(600, 900))), model)
    )
    assert sum((row.score >= 0.5) != (i % 3 > 0) for i, row in predictions.items()) <= 3


def pooled(vectors, docs):
    rows_by_id = collect_by_doc_id(
        vectors.map_pooled(docs, lambda inputs: [list(inputs)], "inputs array<double>")
    )
    return np.array([row.inputs for _, row in sorted(rows_by_id.items())])


def words_of(text):
    return re.findall(r"\w+|[^\w\s]+", text.lower())


def compute_reference_pooled_vectors(texts, corpus_texts, min_count):
    """Yield pooled vectors from a dict-based reference, where rare words share the key None."""
    counts = Counter(word for text in corpus_texts for word in words_of(text))
    index, hashes = (
        np.zeros((len(counts), 64)),
        hash_words(pa.array(counts), with_marks=True)[0],
    )
    for positions, signs in random_indexing.index_entries(hashes.view(np.int64), 64):
        index[range(len(counts)), positions] += signs
    index, contexts = dict(zip(counts, index, strict=True)), defaultdict(list)
    for words in map(words_of, corpus_texts):
        for i, word in enumerate(words):
            context = sum(
                index[neighbour]
                for neighbour in words[max(i - 2, 0) : i] + words[i + 1 : i + 3]
            )
            contexts[word if counts[word] >= min_count else None].append(context)
    global_mean = np.mean(
        [context for vectors in contexts.values() for context in vectors], axis=0
    )
    centred = {
        word: np.mean(vectors, axis=0) - global_mean
        for word, vectors in contexts.items()
    }
    for words in map(words_of, texts):
        vectors = np.array(
            [centred[word if word in centred else None] for word in words]
        )
        vectors /= np.linalg.norm(vectors, axis=1, keepdims=True)
        cosines = [
            (vectors[lag:] * vectors[:-lag]).sum() / len(vectors) for lag in (1, 2)
        ]
        mean = vectors.mean(axis=0)
        yield [
            *mean,
            *vectors.std(axis=0),
            *cosines,
            np.linalg.norm(mean),
            len(vectors) ** -0.5,
        ]


@pytest.mark.parametrize("broadcast_words", [2**18, 300, 0])
def test_word_vectors_match_reference(spark, monkeypatch, broadcast_words):
    monkeypatch.setattr(random_indexing, "LOT_BYTES", 20_000)
    texts = [*make_corpus(range(150)), "ka ri " * 500]
    docs = documents(spark, texts)
    with settings(spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": "50"}):
        vectors = random_indexing.fit_word_vectors(docs, min_count=1)
    assert vectors.table.count() == len(
        {word for text in texts for word in words_of(text)}
    )
    actual = pooled(replace(vectors, broadcast_words=broadcast_words), docs)
    assert np.allclose(
        actual, list(compute_reference_pooled_vectors(texts, texts, 1)), atol=0.01
    )


def test_scores_match_reference_forward_pass(spark, model):
    texts = make_corpus(range(600, 630))
    network = model.network
    predictions = collect_by_doc_id(score_quality(documents(spark, texts), model))
    hidden_weights, hidden_bias, output_weights, output_bias = network.parameters
    for i, inputs in enumerate(
        compute_reference_pooled_vectors(texts, make_corpus(range(600)), 20)
    ):
        scaled = (inputs - network.center) / network.spread
        hidden = [
            max(scaled @ weights + bias, 0)
            for weights, bias in zip(hidden_weights.T, hidden_bias)
        ]
        logit = (np.dot(hidden, output_weights) + output_bias[0]) / network.temperature
        assert predictions[i].score == pytest.approx(1 / (1 + np.exp(-logit)), abs=0.01)


def test_shared_contexts_give_similar_vectors_regardless_of_partitioning(spark):
    texts = [f"the old {pet} sleeps here" for pet in ("cat", "dog")] + [
        "we pay taxes every year"
    ]
    docs = documents(spark, texts * 20)
    words_df = documents(spark, ["cat", "DOG", "taxes"])
    actual = pooled(random_indexing.fit_word_vectors(docs.coalesce(1)), words_df)
    assert np.array_equal(
        actual, pooled(random_indexing.fit_word_vectors(docs), words_df)
    )
    cat, dog, taxes = actual[:, :64]
    assert cat @ dog > 0.99 and abs(cat @ taxes) < 0.5


def test_pooling_is_independent_of_chunk_size(spark, model, monkeypatch):
    docs = documents(spark, [generate_text(1, 1000)])
    expected = pooled(model.vectors, docs)
    monkeypatch.setattr(random_indexing, "WORDS_PER_PASS", 7)
    assert np.allclose(pooled(model.vectors, docs), expected, atol=1e-5)


def test_gradients_match_finite_differences():
    rng = np.random.default_rng(0)
    parameters = [rng.normal(size=shape) for shape in [(3, 4), 4, 4, 1]]
    network = Network(np.zeros(3), np.ones(3), parameters)
    inputs = rng.normal(size=(9, 3))
    labels = rng.integers(2, size=9)
    weights = rng.random(9)

    def compute_loss():
        logits = network.logits(inputs)
        return np.average(np.logaddexp(0, logits) - labels * logits, weights=weights)

    for parameter, gradient in zip(
        parameters, network.gradients(inputs, labels, weights)
    ):
        base_loss = compute_loss()
        delta = 1e-7 * rng.normal(size=parameter.shape)
        parameter += delta
        assert compute_loss() - base_loss == pytest.approx(
            (gradient * delta).sum(), rel=1e-3
        )


def test_temperature_scaling_corrects_overconfidence():
    rng = np.random.default_rng(0)
    true_logits = rng.normal(0, 2, (20_000, 1))
    labels = rng.random(20_000) < sigmoid(true_logits[:, 0])
    overconfident = Network(
        0, 1, [np.array([[1, -1]]), np.zeros(2), np.array([3, -3]), np.zeros(1)]
    )
    calibrated = overconfident.calibrated(true_logits, labels, np.ones(20_000))
    assert calibrated.temperature == pytest.approx(3, rel=0.06)


def test_sample_is_bounded_balanced_and_weighted(spark):
    docs = documents(spark, map(str, range(3030)))
    rows = sample_labelled_texts(
        docs, make_labels_df(spark, [1] * 3000 + [0] * 30), 400, seed=1
    ).collect()
    assert len(rows) <= 400
    assert [row.weight for row in rows if row.label == 0] == [1] * 30
    assert sum(row.weight for row in rows if row.label == 1) == pytest.approx(
        3000, rel=0.2
    )


def test_handles_edge_cases(spark, model):
    mostly_corrupted = (
        f"{generate_text(2, 2000)} {generate_text(3, 200_000).replace(' ', ' ## ')}"
    )
    predictions = collect_by_doc_id(
        score_quality(
            make_edge_case_documents(spark, generate_text(1), mostly_corrupted), model
        ),
        7,
    )
    assert (
        0 <= predictions[1].score == predictions[2].score == predictions[3].score <= 1
    )
    assert (
        predictions[5].score
        < 0.3
        < predictions[4].score
        == pytest.approx(predictions[None].score)
    )


def test_model_fit_on_empty_table_returns_neutral_score(spark):
    untrained = fit_quality(documents(spark, []), make_labels_df(spark, []))
    assert score_quality(documents(spark, []), untrained).collect() == []
    assert score_quality(documents(spark, ["text"]), untrained).collect() == [(0, 0.5)]
