import random
from collections import Counter
from functools import cache

import pytest

from featurecast.llm import decontamination, seed_index
from featurecast.runtime.frames import create_local_df
from tests.llm.samples import (
    NO_BROADCASTS,
    collect_by_doc_id,
    documents,
    make_edge_case_documents,
    generate_text,
    replace_words,
)
from tests.support import settings


def make_benchmark_df(spark, texts):
    return create_local_df(spark, enumerate(texts), "item_id long, text string")


@cache
def needed_in(window):
    return window - max(
        seed_index.max_tolerated_substitutions(seed_index.SEED_MASKS, window, 4), 0
    )


def find_alignments_brute_force(text, item):
    text_words = dict(enumerate(text.split()))
    item_words = item.split()
    window = min(len(item_words), 16)
    min_matches = needed_in(window)
    n_alignments = 0
    for shift in range(-len(item_words), len(text_words)):
        matches = [
            text_words.get(i + shift) == word for i, word in enumerate(item_words)
        ]
        n_alignments += any(
            sum(matches[i : i + window]) >= min_matches for i in range(len(item_words))
        )
    return n_alignments


@pytest.mark.parametrize(("changes", "words"), [({}, 2**20), (NO_BROADCASTS, 16)])
def test_overlap_counts_match_brute_force(spark, changes, words):
    rng = random.Random(0)

    def random_words(count):
        return rng.choices("abcdefg", k=count)

    items = [" ".join(random_words(count)) for count in (8, 12, 15, 16, 25, 60)]
    texts = []
    for i in range(240):
        perturbed = [
            "x" if rng.random() < i / 600 else word for word in items[i % 6].split()
        ]
        texts.append(
            " ".join(
                random_words(i % 5 * 4) + perturbed[i % 4 :] + random_words(i % 7 * 3)
            )
        )
    with settings(spark, changes):
        docs = documents(spark, texts)
        benchmark = make_benchmark_df(spark, items)
        actual = collect_by_doc_id(
            decontamination.flag_contamination(docs, benchmark, filter_words=words), 240
        )
    expected = [
        sum(find_alignments_brute_force(text, item) for item in items) for text in texts
    ]
    assert 60 < expected.count(0) < 180
    assert [actual[i].n_overlaps for i in range(240)] == expected
    assert all(row.contaminated == (row.n_overlaps > 0) for row in actual.values())


def test_extending_frequent_seeds_preserves_all_alignments(spark):
    rng = random.Random(1)

    def random_words(count):
        return rng.choices(["a", "bb", "c", "ddd", "e", "f", "g"], k=count)

    phrases = [random_words(count) for count in (6, 9, 11, 13, 22)]
    items = [
        " ".join(random_words(i % 7 * 2) + phrases[i % 5] + random_words(i % 9))
        for i in range(30)
    ]
    texts = []
    for i in range(120):
        perturbed = [
            "x" if rng.random() < i / 300 else word for word in items[i % 30].split()
        ]
        texts.append(
            " ".join(random_words(i % 4 * 3) + perturbed + random_words(i % 3 * 3))
        )
    docs = documents(spark, texts)
    benchmark = make_benchmark_df(spark, items)
    baseline, extended = (
        sorted(
            decontamination.find_overlaps(docs, benchmark, crowd=threshold).collect()
        )
        for threshold in (1000, 1)
    )
    assert extended == baseline
    assert len(baseline) == sum(
        find_alignments_brute_force(t, i) for t in set(texts) for i in items
    )


def test_common_phrase_does_not_cause_quadratic_candidate_growth(spark):
    def count_candidates(n_texts, n_items):
        phrase = "which of the following is the"
        items = [
            f"{generate_text(-i, 5)} {phrase} {generate_text(f'item {i}', 20)}"
            for i in range(n_items)
        ]
        texts = [
            f"{generate_text(f'a{i}', 20)} {phrase} {generate_text(f'z{i}', 20)}"
            for i in range(n_texts)
        ]
        index = seed_index.index_benchmark(make_benchmark_df(spark, items))
        return decontamination._find_candidate_alignments(
            documents(spark, texts), index, 2**20, 1024
        ).count()

    small_count = count_candidates(500, 200)
    large_count = count_candidates(2000, 800)
    assert large_count < 4 * small_count
    assert large_count < 2000 * 800 / 100


def test_short_items_and_unspaced_scripts_match_in_full(spark):
    items = [
        "name three primes",
        "who wrote the novel war and peace",
        "水的沸点是多少？请解释原因。",
    ]
    matches = ["Name three primes!", f"{items[1]}?", f"今天的问题{items[2]}谢谢"]
    near_misses = [
        "name two primes",
        "who wrote the novel war and love",
        "水的冰点很低",
    ]
    docs = documents(
        spark,
        [
            f"{generate_text(1)} {text} {generate_text(2)}"
            for text in matches + near_misses
        ],
    )
    actual = collect_by_doc_id(
        decontamination.flag_contamination(docs, make_benchmark_df(spark, items))
    )
    assert [actual[i].matched_tokens for i in range(6)] == [3, 7, 12, 0, 0, 0]


def test_locates_passage_with_every_fourth_word_replaced(spark):
    item = generate_text("item", 39)
    text = f"{generate_text(1, 100)} {replace_words(item, range(3, 39, 4)).upper()}!! {generate_text(2)}"
    overlaps = decontamination.find_overlaps(
        documents(spark, [text]), make_benchmark_df(spark, [item])
    )
    assert overlaps.drop("text_key").collect() == [(0, 100, 139, 0, 30)]


@pytest.mark.parametrize("changes", [{}, NO_BROADCASTS])
def test_phrase_shared_by_all_items_causes_no_false_positives_or_negatives(
    spark, changes
):
    phrase = "which of the following is the"
    passage = generate_text("passage", 20)
    items = [
        f"{phrase} {generate_text(i, 20)} {passage * (i % 3 == 0)}" for i in range(90)
    ]
    texts = [
        f"{generate_text('start')} {snippet} {generate_text('end')}"
        for snippet in (phrase, items[88], passage)
    ]
    with settings(spark, changes):
        docs = documents(spark, texts)
        benchmark = make_benchmark_df(spark, items)
        actual = collect_by_doc_id(
            decontamination.flag_contamination(docs, benchmark, alignments_per_row=7), 3
        )
    assert [actual[i].n_overlaps for i in range(3)] == [0, 1, 30]


def test_rejects_masks_that_can_miss_overlaps(spark):
    with pytest.raises(ValueError, match="can miss"):
        decontamination.find_overlaps(documents(spark, []), None, masks=["11111"])


def test_handles_edge_case_documents_and_benchmark_items(spark):
    item = generate_text("item", 30)
    docs = make_edge_case_documents(
        spark, "a short item", f"{generate_text(2, 150_000)} {item}"
    )
    benchmark = make_benchmark_df(spark, [None, "", "another short item", item])
    clean_df = decontamination.drop_contaminated(docs, benchmark.union(benchmark))
    assert clean_df.columns == docs.columns
    assert Counter(clean_df.collect()) == Counter(docs.collect()[:-1])
    flagged_rows = decontamination.flag_contamination(
        docs, benchmark.union(benchmark)
    ).collect()
    expected_clean = [(doc_id, False, 0, 0) for doc_id in (1, 2, 3, None, 4, 4)]
    assert Counter(flagged_rows) == Counter([*expected_clean, (5, True, 1, 30)])


def test_handles_empty_tables(spark):
    non_empty, empty = [generate_text(1)], []
    flagged_df = decontamination.flag_contamination(
        documents(spark, non_empty), make_benchmark_df(spark, empty)
    )
    assert flagged_df.collect() == [(0, False, 0, 0)]
    flagged_df = decontamination.flag_contamination(
        documents(spark, empty), make_benchmark_df(spark, non_empty)
    )
    assert flagged_df.collect() == []
