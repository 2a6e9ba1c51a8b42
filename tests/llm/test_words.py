"""Test the vectorized text and array helpers against plain-Python reference implementations."""

from __future__ import annotations

import re
from itertools import pairwise

import numpy as np
import pyarrow as pa
from hypothesis import given
from hypothesis import strategies as st

from chartverse.llm.arrays import SortedHashes, slices_by_weight, sum_runs
from chartverse.llm.words import (
    LOWER_ALPHANUMERIC_OR_NON_ASCII,
    NON_SPACE,
    hash_char_ngrams,
    split_words,
)

TEXTS = st.lists(
    st.text(st.sampled_from("aB9é😀 \t\n\x00\x1c\x7f-_") | st.characters(codec="utf-8"))
)
HASHES = (
    st.integers(0, 2**64 - 1) | st.integers(0, 9) | st.integers(2**64 - 9, 2**64 - 1)
)


def words_per_text(texts, alphabet):
    # Use a sliced array because Arrow batches often start at a non-zero buffer offset.
    words = split_words(pa.array(["before", *texts])[1:], alphabet)
    tokens = words.vocabulary.take(words.ids).to_pylist()
    return [tokens[start:end] for start, end in pairwise(words.offsets)]


@given(TEXTS)
def test_splits_words_on_ascii_whitespace(texts):
    assert words_per_text(texts, NON_SPACE) == [
        re.findall(r"[^\x20\x09-\x0D]+", text) for text in texts
    ]


@given(TEXTS)
def test_lowercases_only_ascii_letters(texts):
    pattern = r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+"
    expected = [re.findall(pattern, text.encode().lower().decode()) for text in texts]
    assert words_per_text(texts, LOWER_ALPHANUMERIC_OR_NON_ASCII) == expected


@given(st.lists(st.text("abé😀", min_size=1)))
def test_ngram_hashes_are_consistent_and_do_not_collide(words):
    for length, word_indices, hashes in hash_char_ngrams(
        pa.array(words, pa.string()), 5
    ):
        ngrams = [
            (word_idx, ngram)
            for word_idx, word in enumerate(words)
            for start in range(len(word) + 3 - length)
            if (ngram := f" {word} "[start : start + length]) != " "
        ]
        assert word_indices.tolist() == [word_idx for word_idx, _ in ngrams]
        texts = [ngram for _, ngram in ngrams]
        assert len(set(zip(texts, hashes))) == len(set(texts)) == len(set(hashes))


@given(st.lists(st.integers(0, 30)), st.integers(1, 20))
def test_slices_cover_input_and_exceed_limit_by_at_most_one_element(weights, limit):
    parts = [weights[part] for part in slices_by_weight(np.array(weights, int), limit)]
    assert [weight for part in parts for weight in part] == weights
    assert all(sum(part[:-1]) < limit for part in parts)


def test_empty_runs_sum_to_zero():
    assert sum_runs(np.array([1, 2, 3]), np.array([0, 0, 2, 2, 3, 3])).tolist() == [
        0,
        3,
        0,
        3,
        0,
    ]


@given(st.sets(HASHES).map(sorted), st.lists(HASHES))
def test_sorted_hash_lookup_handles_skewed_distributions(hashes, extra_hashes):
    lookup_hashes = [*extra_hashes, *hashes, 0, 2**64 - 1]
    indices = SortedHashes(np.array(hashes, np.uint64)).find(
        np.array(lookup_hashes, np.uint64)
    )
    assert indices.tolist() == [
        hashes.index(value) if value in hashes else -1 for value in lookup_hashes
    ]
