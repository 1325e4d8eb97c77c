"""Toxicity classifier tests. The insults and their obfuscated variants are synthetic test data."""

import re
from collections import Counter
from dataclasses import replace
from itertools import combinations

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from featurecast.llm import string_kernel
from featurecast.llm.spans import Characters
from featurecast.llm.toxicity import (
    SPAN_LENGTH,
    ToxicityModel,
    fit_toxicity,
    score_toxicity,
)
from tests.llm.samples import (
    collect_by_doc_id,
    documents,
    make_labels_df,
    make_edge_case_documents,
    generate_text,
    replace_words,
)

INSULTS = ["blockhead", "nincompoop", "dimwit", "buffoon"]
words = st.lists(st.text("a я😀", min_size=4, max_size=12), min_size=1, max_size=4)


def make_corpus(seeds):
    """Generate texts, with an insult in every fourth one."""
    return [
        replace_words(generate_text(i), () if i % 4 else {i % 60}, INSULTS[i // 4 % 4])
        for i in seeds
    ]


def count_subsequences_brute_force(string, max_skipped):
    weights = Counter()
    for start, stop in combinations(range(len(string) + 1), 2):
        for n_skipped in range(max_skipped + 1):
            if (
                string_kernel.SHORTEST
                <= stop - start - n_skipped
                <= string_kernel.LONGEST
            ):
                for gaps in combinations(range(start + 1, stop - 1), n_skipped):
                    subsequence = "".join(
                        string[i] for i in range(start, stop) if i not in gaps
                    )
                    weights[subsequence] += string_kernel.DECAY**n_skipped
    return weights


def compute_kernel_brute_force(strings, landmarks):
    columns = [count_subsequences_brute_force(landmark, 0) for landmark in landmarks]
    rows = (
        count_subsequences_brute_force(string, string_kernel.MAX_SKIPPED)
        for string in strings
    )
    products = [
        [sum(row[key] * n for key, n in column.items()) for column in columns]
        for row in rows
    ]
    return np.array(products) / [
        sum(n * n for n in column.values()) for column in columns
    ]


@pytest.fixture(scope="module")
def model(spark):
    labels = make_labels_df(spark, [int(i % 4 == 0) for i in range(400)] + [None])
    return fit_toxicity(
        documents(spark, [*make_corpus(range(400)), "kari dimwit"]), labels
    )


@settings(deadline=None)
@given(words, words)
def test_kernel_matches_brute_force(landmarks, strings):
    actual = string_kernel.LandmarkKernel(landmarks)(strings + landmarks)
    assert np.allclose(
        actual, compute_kernel_brute_force(strings + landmarks, landmarks), atol=1e-5
    )


def test_scores_match_brute_force_over_all_spans(spark, model):
    texts = [
        "Kari, dim wit!",
        "volen tus",
        "xBUFFOONx mi",
        "tus blocxkhead kari nincompoop volen",
    ]
    predictions = collect_by_doc_id(
        score_toxicity(documents(spark, texts).coalesce(1), model)
    )
    for i, text in enumerate(texts):
        normalized = f" {' '.join(re.findall('[a-z]+', text.lower()))} "
        spans = [
            normalized[start : start + SPAN_LENGTH] for start in range(len(normalized))
        ]
        span_scores = (
            compute_kernel_brute_force(spans, model.svm.kernel.landmarks)
            @ model.svm.coefficients
        )
        logit = (span_scores.max() + model.svm.bias) * model.slope + model.intercept
        assert predictions[i].score == pytest.approx(1 / (1 + np.exp(-logit)), abs=1e-4)


def test_margins_are_unaffected_by_chunking_and_hashed_edges(model, monkeypatch):
    code_points = Characters.plain(make_corpus(range(8)), SPAN_LENGTH).points
    expected = model.svm.sliding_margins(code_points, SPAN_LENGTH)
    monkeypatch.setattr(string_kernel, "PLACES_PER_PASS", 7)
    monkeypatch.setattr(string_kernel, "DENSE_EDGES", 0)
    hashed_svm = replace(
        model.svm, kernel=string_kernel.LandmarkKernel(model.svm.kernel.landmarks)
    )
    assert np.array_equal(
        hashed_svm.sliding_margins(code_points, SPAN_LENGTH), expected
    )


def test_classifies_unseen_texts(spark, model):
    predictions = collect_by_doc_id(
        score_toxicity(documents(spark, make_corpus(range(400, 700))), model)
    )
    assert [
        i for i, row in predictions.items() if (row.score >= 0.5) != (i % 4 == 0)
    ] == []
    assert predictions[0].evidence == "blockhead"


def test_detects_obfuscated_insults(spark, model):
    variants = [
        "DIMWIT!",
        "d.i.m.w.i.t",
        "b u f f o o n",
        "b - u - f - f - o - o - n",
        "blocxkhead",
        "nincom7poop",
        "buffoooon",
        "ninxcompoqop",
        "dim\u200bwit",
        "kari,dimwit/volen",
        "di mwit",
        "youdimwityou",
        "block head",
        *("x," * count + "dimwit" for count in range(120, 135)),
        *("ka" * count + "nincompoop" + "ri" * 99 for count in range(120, 135)),
    ]
    texts = [
        f"{generate_text(1, 20)} {variant} {generate_text(2, 20)}"
        for variant in variants
    ]
    predictions = collect_by_doc_id(score_toxicity(documents(spark, texts), model))
    assert [variants[i] for i, row in predictions.items() if row.score < 0.5] == []


def test_learns_toxic_phrase_of_benign_words_from_sentence_labels(spark):
    benign_phrases = ["go kiss kari", "mi kiss mud", "go tus mud", "mud go kiss"]

    def make_sentence(i):
        return f"{generate_text(i, 5)} {benign_phrases[i % 5 - 1] if i % 5 else 'go kiss mud'} {generate_text(-i, 4)}"

    labels = make_labels_df(spark, [int(i % 5 == 0) for i in range(600)])
    phrase_model = fit_toxicity(
        documents(spark, map(make_sentence, range(600))), labels
    )
    predictions = collect_by_doc_id(
        score_toxicity(
            documents(spark, map(make_sentence, range(600, 800))), phrase_model
        )
    )
    assert [
        i for i, row in predictions.items() if (row.score >= 0.5) != (i % 5 == 0)
    ] == []


def test_evidence_ties_resolve_to_first_span(spark):
    kernel = string_kernel.LandmarkKernel([" dolt ", " numb "])
    equal_weight_model = ToxicityModel(
        string_kernel.SpanSvm(kernel, np.array([2.0, 2.0]), -1.0), 1.0, 0.0
    )
    texts = [
        f"{a} {generate_text(1)} {b}" for a, b in [("dolt", "numb"), ("numb", "dolt")]
    ]
    predictions = collect_by_doc_id(
        score_toxicity(documents(spark, texts), equal_weight_model)
    )
    assert (predictions[0].evidence, predictions[1].evidence) == ("dolt", "numb")
    assert predictions[0].score == predictions[1].score


def test_spans_do_not_cross_document_boundaries(spark, model):
    docs = documents(spark, ["d i", "m w", "i t"]).coalesce(1)
    assert all(row.score < 0.5 for row in score_toxicity(docs, model).collect())


def test_handles_edge_cases_and_insult_at_end_of_long_text(spark, model):
    docs = make_edge_case_documents(
        spark,
        generate_text(1),
        f"{generate_text(2, 200_000)} {'long' * 1_000_000} dimwit",
    )
    predictions = collect_by_doc_id(score_toxicity(docs, model), 7)
    assert {i for i, row in predictions.items() if row.score >= 0.5} == {5}
    assert (
        predictions[1][1:]
        == predictions[2][1:]
        == predictions[3][1:]
        == (predictions[1].score, None)
    )
    assert score_toxicity(documents(spark, []), model).collect() == []


@pytest.mark.parametrize(("labels", "expected"), [([], 0.5), ([0, 0, 0], 0.2)])
def test_scores_fall_back_to_prior_when_a_class_is_missing(spark, labels, expected):
    docs = documents(spark, [generate_text(1), generate_text(2), None])
    scores = score_toxicity(
        docs, fit_toxicity(docs, make_labels_df(spark, labels))
    ).collect()
    assert [row.score for row in scores] == pytest.approx([expected] * 3, abs=0.01)
