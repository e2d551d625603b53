"""Property-based tests that check vectorised word splitting and hashing against plain Python."""

import re

import numpy as np
import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st

from tillcast.llm import arrays
from tillcast.llm.arrays import Words

TEXTS = st.lists(st.text(" \t\n\x0b\x00ab.9é😀 ", max_size=40), max_size=6)


@settings(deadline=None)
@given(TEXTS)
def test_word_splitting_matches_regex(texts):
    sliced = pa.array(["before", *texts], pa.string())[1:]
    for word_bytes, pattern in (
        (arrays.NON_SPACE, r"[^ \t-\r]+"),
        (arrays.ALPHANUMERIC, r"[^\x00-/:-`{-\x7f]+"),
    ):
        words, expected = Words.split(sliced, word_bytes), [
            re.findall(pattern, text) for text in texts
        ]
        assert words.values.to_pylist() == [
            word for matches in expected for word in matches
        ]
        assert words.counts.tolist() == [len(matches) for matches in expected]


@settings(deadline=None)
@given(TEXTS)
def test_hashes_are_equal_iff_words_are_equal(texts):
    words = Words.split(pa.array(texts * 2, pa.string()))
    values = words.values.to_pylist()
    hashes = words.hashes().tolist()
    assert len(set(values)) == len(set(hashes)) == len(set(zip(values, hashes)))


@given(st.lists(st.integers(0, 30), max_size=20), st.integers(1, 40))
def test_split_by_weight_covers_all_rows_and_exceeds_limit_by_at_most_one_row(
    weights, limit
):
    ranges = list(arrays.split_by_weight(np.array(weights, np.int64), limit))
    assert [row for start, end in ranges for row in range(start, end)] == list(
        range(len(weights))
    )
    assert all(sum(weights[start : end - 1]) < limit for start, end in ranges)
