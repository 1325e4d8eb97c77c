import hashlib
import random
import re
from collections import Counter
from itertools import product

import numpy as np
import pytest

from featurecast.llm.periodic_runs import find_runs, summarize_runs
from featurecast.llm.suffix_automaton import find_maximal_runs
from tests.llm.samples import (
    collect_by_doc_id,
    documents,
    make_edge_case_documents,
    generate_text,
)


def words_of(text):
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def find_runs_brute_force(words, min_words=6, min_periods=4):
    ids = np.unique(words, return_inverse=True)[1]
    periods = {}
    for period in range(1, len(words) // min_periods + 1):
        boundaries = np.flatnonzero(
            np.diff(ids[period:] == ids[:-period], prepend=False, append=False)
        )
        for start, stop in boundaries.reshape(-1, 2).tolist():
            if stop + period - start >= max(min_words, min_periods * period):
                periods.setdefault((start, stop + period - start), period)
    return sorted(
        ((*run, period) for run, period in periods.items()), key=lambda run: run[::2]
    )


def collapse_reference_runs(runs, words):
    dropped_indices = {
        i
        for start, length, period in runs
        for i in range(start + period, start + length)
    }
    return " ".join(word for i, word in enumerate(words) if i not in dropped_indices)


def compute_reference_summary(words):
    runs = find_runs_brute_force(words)
    longest = [None] * 4
    if runs:
        start, length, period = max(runs, key=lambda run: run[1])
        longest = [start, length, period, 1000 * length // period]
    texts = "".join("{},{},{}\n".format(*run) for run in runs), collapse_reference_runs(
        runs, words
    )
    return (
        len(runs),
        *longest,
        *(hashlib.sha256(text.encode()).hexdigest() for text in texts),
    )


def generate_nested_repeats(rng, depth=3):
    if not depth:
        return rng.choices(["a", "A", "b", "é\xa0😀"], k=rng.randint(1, 2))
    parts = (generate_nested_repeats(rng, depth - 1) for _ in range(rng.randint(1, 2)))
    return [
        word for part in parts for word in (part * 6)[: rng.randint(1, 6 * len(part))]
    ]


def test_automaton_finds_all_maximal_runs_in_short_sequences():
    fibonacci = ["a", "ab"]
    while len(fibonacci[-1]) < 600:
        fibonacci.append(fibonacci[-1] + fibonacci[-2])
    for words in [
        *product("ab", repeat=11),
        *product("abc", repeat=7),
        *map(tuple, fibonacci),
    ]:
        assert sorted(find_maximal_runs(words)) == sorted(
            find_runs_brute_force(words, 2, 2)
        )


@pytest.mark.parametrize("limits", [(6, 4), (2, 2), (20, 3)])
def test_runs_and_collapsed_texts_match_brute_force(spark, limits):
    rng = random.Random(0)
    separators = [" ", " ", "\n", "\t\v", "\f\r "]
    texts = [
        "".join(word + rng.choice(separators) for word in generate_nested_repeats(rng))
        for _ in range(300)
    ]
    actual = collect_by_doc_id(find_runs(documents(spark, texts), *limits), 300)
    for i, words in enumerate(map(words_of, texts)):
        runs = find_runs_brute_force(words, *limits)
        assert actual[i][1:] == (runs, collapse_reference_runs(runs, words))
    assert sum(len(row.runs) for row in actual.values()) > 300


def test_summary_reports_first_longest_run(spark):
    texts = ["x " + "a b " * 4 + "c " * 8, "a a a a a", "y " * 6 + "p q r " * 4 + "p"]
    actual = sorted(summarize_runs(find_runs(documents(spark, texts))).collect())
    expected = [(2, 1, 8, 2, 4000), (0, None, None, None, None), (2, 6, 13, 3, 4333)]
    assert [row[1:6] for row in actual] == expected
    assert [row[1:] for row in actual] == [
        compute_reference_summary(words_of(text)) for text in texts
    ]


def test_runs_do_not_cross_document_boundaries(spark):
    runs_df = find_runs(
        documents(spark, ["a a a", "a a a", "a a a a a a"] * 2).coalesce(1)
    )
    assert [row.runs for row in runs_df.collect()] == [[], [], [(0, 6, 1)]] * 2


def test_handles_edge_cases_and_very_long_period(spark):
    repeat_unit = " ".join(f"w{i}" for i in range(40_000))
    docs = make_edge_case_documents(
        spark, "so " * 7, f"{generate_text(1, 10)} {' '.join([repeat_unit] * 5)}"
    )
    actual = [
        (row.doc_id, *row.runs, row.collapsed) for row in find_runs(docs).collect()
    ]
    expected = [
        (1, ""),
        (2, ""),
        (3, ""),
        *((i, (0, 7, 1), "so") for i in (None, 4, 4)),
    ]
    expected_long_row = (
        5,
        (10, 200_000, 40_000),
        f"{generate_text(1, 10)} {repeat_unit}",
    )
    assert Counter(actual) == Counter([*expected, expected_long_row])
    assert summarize_runs(find_runs(docs)).filter("doc_id = 1").first()[
        1:
    ] == compute_reference_summary([])
    assert summarize_runs(find_runs(documents(spark, []))).collect() == []
