from collections import Counter

import pytest

from featurecast.llm.bloom import split_by_bloom_filter
from featurecast.llm.verdicts import text_key, exclude_texts
from tests.event_log import shuffled_bytes
from tests.llm.samples import (
    NO_BROADCASTS,
    documents,
    make_edge_case_documents,
    generate_text,
)
from tests.support import settings


@pytest.mark.parametrize(("words", "most_strangers"), [(1000, 400), (1, 40_000)])
def test_bloom_filter_has_no_false_negatives_even_when_saturated(
    spark, words, most_strangers
):
    splits = split_by_bloom_filter(
        spark.range(44_000), spark.range(4000), "xxhash64(id)", words
    )
    candidate_ids, absent_ids = (df.toArrow()["id"].to_pylist() for df in splits)
    assert sorted(candidate_ids + absent_ids) == list(range(44_000))
    assert set(candidate_ids) >= set(range(4000))
    assert len(candidate_ids) - 4000 <= most_strangers


def test_unmatched_texts_are_not_shuffled(spark, event_log):
    texts = [generate_text(i, 500) for i in range(300)]
    docs = documents(spark, texts)
    with settings(spark, NO_BROADCASTS):
        remaining_rows = exclude_texts(
            docs, docs.filter("doc_id < 3").select(text_key())
        ).collect()
    assert sorted(remaining_rows) == list(enumerate(texts))[3:]
    assert shuffled_bytes(event_log.read_new()) < 0.05 * sum(map(len, texts))


@pytest.mark.parametrize("changes", [{}, NO_BROADCASTS])
def test_excludes_all_duplicates_in_edge_case_documents(spark, changes):
    docs = make_edge_case_documents(spark, generate_text(1), generate_text(2, 5000))
    with settings(spark, changes):
        filtered_df = exclude_texts(
            docs, docs.filter("doc_id IN (1, 4)").select(text_key())
        )
        assert filtered_df.dtypes == docs.dtypes
        assert Counter(filtered_df.collect()) == Counter(
            docs.filter("doc_id IN (3, 5)").collect()
        )
