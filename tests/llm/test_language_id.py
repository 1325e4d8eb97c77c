from copy import deepcopy

import numpy as np
import pytest

from featurecast.llm import language_id
from featurecast.llm.byte_gru import ByteGru
from featurecast.llm.language_id import LanguageModel, fit_languages, identify_languages
from tests.llm.samples import (
    collect_by_doc_id,
    documents,
    make_labels_df,
    make_edge_case_documents,
    generate_text,
)

LANGUAGES = ["north", "south", "east", "mirror"]


def generate_language_text(language, seed, n_words=30):
    """Generate sample text. "mirror" is "north" reversed, so only byte order distinguishes them."""
    return (
        generate_text(seed, n_words)[::-1]
        if language == "mirror"
        else generate_text(seed, n_words, language)
    )


@pytest.fixture(scope="module")
def model(spark):
    texts = [
        generate_language_text(language, i) for i, language in enumerate(LANGUAGES * 50)
    ]
    labels = make_labels_df(
        spark, [*LANGUAGES * 50, None, "digits", "nothing"], "string"
    )
    return fit_languages(
        documents(spark, [*texts, "unlabelled", "123", None]), labels, steps=150
    )


def test_identifies_language_of_unseen_texts(spark, model):
    texts = [
        generate_language_text(language, 1000 + i).upper()
        for i, language in enumerate(LANGUAGES * 40)
    ]
    predictions = collect_by_doc_id(identify_languages(documents(spark, texts), model))
    assert model.languages == sorted(LANGUAGES)
    assert [predictions[i].lang_pred for i in range(160)] == LANGUAGES * 40
    assert all(0.5 < row.score <= 1 for row in predictions.values())


def test_handles_edge_cases_and_long_mixed_language_text(spark, model):
    mostly_south = f"{generate_language_text('north', 1, 50_000)} {generate_language_text('south', 2, 150_000)}"
    predictions = collect_by_doc_id(
        identify_languages(
            make_edge_case_documents(spark, "12 € + 😀", mostly_south), model
        ),
        7,
    )
    mixed = predictions.pop(5)
    assert (mixed.lang_pred, mixed.score) == ("south", mixed.shares["south"])
    assert (mixed.shares["south"], mixed.shares["north"]) == pytest.approx(
        (0.75, 0.25), abs=0.1
    )
    assert {row[1:3] for row in predictions.values()} == {("und", 0)}


def compute_reference_shares(network, text):
    """Compute language shares by running the GRU over the full text, one byte at a time."""
    data, logits = text.lower().encode(), 0
    for direction, step in enumerate([1, -1]):
        state = np.zeros(network.inputs.shape[2])
        step_logits = []
        for byte in data[::step]:
            input_proj = network.inputs[:, 256 * direction + byte]
            hidden_proj = state @ network.recurrent[:, direction]
            update, reset = 1 / (1 + np.exp(-input_proj[:2] - hidden_proj[:2]))
            state = update * state + (1 - update) * np.tanh(
                input_proj[2] + reset * hidden_proj[2]
            )
            step_logits.append(network.readout[direction] @ state)
        logits = logits + np.array(step_logits[::step])
    exp_logits = np.exp(logits + network.bias.T)[
        [byte > 127 or chr(byte).isalpha() for byte in data]
    ]
    return (exp_logits / exp_logits.sum(axis=1, keepdims=True)).mean(axis=0)


@pytest.mark.parametrize("retention", [0, 7], ids=["as trained", "with a long memory"])
def test_shares_match_full_sequence_reference(spark, model, retention):
    network = deepcopy(model.network)
    network.inputs[0] += retention
    texts = [
        f"{generate_language_text('east', n, n)} {generate_language_text('south', n, n)}"
        for n in (1, 9, 300, 2, 70)
    ]
    docs = documents(spark, texts).coalesce(1)
    predictions = collect_by_doc_id(
        identify_languages(docs, LanguageModel(model.languages, network))
    )
    for i, text in enumerate(texts):
        shares = [predictions[i].shares[language] for language in model.languages]
        assert shares == pytest.approx(
            compute_reference_shares(network, text), abs=1e-4
        )


def test_training_uses_every_window_of_long_text(spark):
    sample_df = documents(spark, ["ka" * 3200]).selectExpr(
        "doc_id AS draw", "'north' label", "text"
    )
    assert (
        language_id._labelled_windows(sample_df).count()
        == 6400 / language_id.WINDOW_BYTES
    )


def test_ties_resolve_to_first_language(spark):
    uniform_model = LanguageModel(
        ["a", "b"], ByteGru.random(2, 2, np.random.default_rng(0))
    )
    assert identify_languages(documents(spark, ["text"]), uniform_model).first()[
        1:3
    ] == ("a", 0.5)


def test_model_fit_on_empty_table_predicts_undetermined(spark):
    untrained = fit_languages(documents(spark, []), make_labels_df(spark, [], "string"))
    assert identify_languages(documents(spark, []), untrained).collect() == []
    assert identify_languages(documents(spark, ["text"]), untrained).first() == (
        0,
        "und",
        0,
        {},
    )


def test_backpropagation_through_time_matches_finite_differences():
    rng = np.random.default_rng(0)
    network = ByteGru.random(units=3, classes=4, random=rng, dtype=np.float64)
    network.inputs[:] = rng.normal(size=network.inputs.shape)
    windows = rng.integers(5, size=(6, 7))
    labels = rng.integers(4, size=6)
    loss_mask = rng.random((6, 7)) < 0.7

    def compute_loss():
        return -np.log(
            network.probabilities(windows)[:, labels, range(6)].T[loss_mask]
        ).mean()

    gradients = network.gradients(windows, labels, loss_mask)
    for parameter, gradient in zip(network.parameters, gradients, strict=True):
        base_loss = compute_loss()
        delta = 1e-7 * rng.normal(size=parameter.shape)
        parameter += delta
        assert compute_loss() - base_loss == pytest.approx(
            (gradient * delta).sum(), rel=1e-3
        )


def test_predictions_use_bidirectional_context(model):
    windows = np.frombuffer(b"karivo" b"xarivo" b"karivx", np.uint8).reshape(3, 6)
    middle_probs = model.network.probabilities(windows)[3, 0]
    assert len(set(middle_probs)) == 3
