import re

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from featurecast.llm.batches import chunk_by_size
from featurecast.llm.words import hash_words

parts = st.sampled_from(["a", "A", "abcdefgh", "é", "É", "1", " ", "\n", "|", ".", "!"])
texts = st.lists(st.lists(parts, max_size=12).map("".join), min_size=1, max_size=5)


@pytest.mark.parametrize(
    ("with_marks", "pattern"),
    [(True, r"\w+|[^\w\s]+"), (False, r"\w+|(?<!\S)[^\w\s]+(?!\S)")],
)
@settings(deadline=None)
@given(texts=texts)
def test_hashes_are_equal_iff_words_are_equal(with_marks, pattern, texts):
    hashes, offsets = hash_words(pa.array(["cut off", *texts]).slice(1), with_marks)
    expected = [re.findall(pattern, text.lower()) for text in texts]
    assert np.diff(offsets).tolist() == [len(words) for words in expected]
    pairs = set(zip(hashes.tolist(), sum(expected, []), strict=True))
    assert len(pairs) == len(set(hashes.tolist())) == len({word for _, word in pairs})


@given(st.lists(st.integers(0, 30)))
def test_chunks_cover_all_items_and_exceed_limit_by_at_most_one_item(sizes):
    chunks = [
        sizes[start:stop] for start, stop in chunk_by_size(np.array(sizes, int), 10)
    ]
    assert sum(chunks, []) == sizes
    assert all(chunk and sum(chunk[1:]) <= 10 for chunk in chunks)
