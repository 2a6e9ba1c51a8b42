"""Vectorised tokenisation of text batches, dictionary-encoded so that later steps run once per distinct word."""

from __future__ import annotations

import re
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

from chartverse.llm.arrays import (
    binary_array,
    binary_buffers,
    sizes_to_offsets,
    sizes_to_run_ids,
)

# An odd multiplier with well-mixed bits: 2**64 divided by the golden ratio.
HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)


def _build_translation_table(separators: bytes, lower: bool) -> bytes:
    """Build a ``bytes.translate`` table that maps separators to spaces and optionally lowercases ASCII letters."""
    table = bytes(range(256))
    return re.sub(separators, b" ", table.lower() if lower else table)


NON_SPACE = _build_translation_table(rb"\s", lower=False)
LOWER_NON_SPACE = _build_translation_table(rb"\s", lower=True)
LOWER_ALPHANUMERIC = _build_translation_table(rb"[^0-9a-z]", lower=True)
LOWER_ALPHANUMERIC_OR_NON_ASCII = _build_translation_table(
    rb"[^0-9a-z\x80-\xff]", lower=True
)
LOWER_LETTER_OR_NON_ASCII = _build_translation_table(rb"[^a-z\x80-\xff]", lower=True)


@dataclass(frozen=True)
class TokenizedTexts:
    """The dictionary-encoded words of a batch of texts, in order.

    Text ``t`` contains words ``offsets[t]`` to ``offsets[t + 1]``. Word ``w`` is ``vocabulary[ids[w]]`` and spans
    ``data[starts[w]:ends[w]]``. Text ``t`` starts at ``byte_offsets[t]`` in ``data``.
    """

    vocabulary: pa.StringArray
    ids: np.ndarray
    offsets: np.ndarray
    data: bytes
    byte_offsets: np.ndarray
    starts: np.ndarray
    ends: np.ndarray

    @property
    def counts(self) -> np.ndarray:
        return np.diff(self.offsets)


def split_words(texts: pa.Array, translation_table: bytes) -> TokenizedTexts:
    """Normalise texts with ``translation_table`` and split them into words on spaces."""
    byte_offsets, data = binary_buffers(texts)
    normalised = data.translate(translation_table)
    in_word = np.frombuffer(b" " + normalised + b" ", np.uint8) != ord(" ")
    is_boundary = in_word[1:] != in_word[:-1]
    is_boundary[byte_offsets] = True
    starts = np.flatnonzero(is_boundary & in_word[1:])
    ends = np.flatnonzero(is_boundary & in_word[:-1])
    words = binary_array(
        sizes_to_offsets(ends - starts), normalised.translate(None, b" ")
    ).dictionary_encode()
    return TokenizedTexts(
        vocabulary=words.dictionary.view(pa.string()),
        ids=words.indices.to_numpy(),
        offsets=np.searchsorted(starts, byte_offsets),
        data=data,
        byte_offsets=byte_offsets,
        starts=starts,
        ends=ends,
    )


def hash_words(words: pa.Array) -> np.ndarray:
    values = words.cast(pa.binary()).to_numpy(zero_copy_only=False)
    return np.fromiter(map(xxhash.xxh64_intdigest, values), np.uint64, len(values))


def to_code_points(strings: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the offsets and Unicode code points of ``strings``, which must not contain nulls."""
    code_points = np.frombuffer(
        binary_buffers(strings)[1].decode().encode("utf-32-le"), "<u4"
    )
    return sizes_to_offsets(pc.utf8_length(strings).to_numpy()), code_points


def hash_char_ngrams(
    words: pa.Array, max_length: int
) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """Yield ``(length, word indices, hashes)`` for the character n-grams of each length from 1 to ``max_length``.

    Words are padded with a space on each side to mark prefixes and suffixes. Padding is excluded from unigrams.
    """
    offsets, code_points = to_code_points(
        pc.binary_join_element_wise(" ", words, " ", "")
    )
    word_ids = sizes_to_run_ids(np.diff(offsets))
    hashes = np.ones(len(code_points) + 1, np.uint64)
    for length in range(1, max_length + 1):
        hashes = (hashes[:-1] + code_points[length - 1 :]) * HASH_MULTIPLIER
        is_valid = (
            code_points != ord(" ")
            if length == 1
            else word_ids[: len(hashes)] == word_ids[length - 1 :]
        )
        yield length, word_ids[: len(hashes)][is_valid], hashes[is_valid]
