"""Detect license texts and notices by comparing word bigram sets with templates using the Dice coefficient.

The coefficient is twice the size of the intersection divided by the sum of the set sizes. It can reach ``t`` only
if the smaller set is at least ``t / (2 - t)`` times the size of the larger. This bound prunes most templates for a
text without a comparison, and limits the passages compared with the remaining ones.

A passage that meets the threshold must also contain the template's name and version, so a similar license with no
template of its own is left unmatched rather than mislabelled.
"""

from __future__ import annotations

import re
from collections.abc import Iterator, Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import from_arrow_type

from chartverse.llm.arrays import find_sorted, sizes_to_run_ids
from chartverse.llm.frames import with_batch_column
from chartverse.llm.license_templates import SPDX_TAG, Template, standard_templates
from chartverse.llm.words import LOWER_ALPHANUMERIC, TokenizedTexts, split_words

MATCHES_TYPE = pa.list_(
    pa.struct(
        {
            "license": pa.string(),
            "dice": pa.float64(),
            "start": pa.int32(),
            "end": pa.int32(),
        }
    )
)

# Equivalent spellings, normalized before matching.
SPELLINGS = {
    "licence": "license",
    "licenced": "licensed",
    "sublicence": "sublicense",
    "https": "http",
    "v": "version",
}

# Matches a suffix that changes a license name or version, as in "MIT-0" or "2.1", but not "3.0" or "3-or-later".
VERSION_CONTINUATION = re.compile(rb"(?:\.0)*+(?:\.\d|-(?!only|or-later)\w)")

# Patterns for the expression after an SPDX tag (ids joined by operators) and for one id with its preceding operator.
_ID = r"[a-z0-9](?:[\w.:-]*[a-z0-9])?\+?"
TAG_EXPRESSION = re.compile(
    rf"""["']? ?:[ \t("']*({_ID}(?:[ \t)]+(?:AND|OR|WITH)[ \t(]+{_ID})*)""".encode(),
    re.I,
)
TAG_OPERAND = re.compile(rf"(?:(AND|OR|WITH)[ \t(]+)?({_ID})".encode(), re.I)

# Prevents floating-point rounding from excluding a size that falls exactly on a bound.
TOLERANCE = 1e-9


def scan_licenses(
    docs: DataFrame, templates: Sequence[Template] | None = None, min_dice: float = 0.9
) -> DataFrame:
    """Add a ``licenses`` column listing the passages anywhere in ``text`` that match a template, ordered by position.

    Each match is ``(license, dice, start, end)``, with zero-based, end-exclusive code point offsets. Matching is
    case-insensitive and uses only ASCII letters and digits. When passages overlap, the one with the highest count
    of shared minus unshared bigrams is reported; ties go to the earlier passage, then the earlier template. Text
    with no match, including null or empty text, gets an empty list.

    An SPDX tag produces one match per id in its expression, even for ids with no template. License exceptions (ids
    after ``WITH``) are omitted. All rows are preserved, including duplicates, and empty input gives empty output.
    An existing ``licenses`` column is overwritten.
    """
    matcher = LicenseMatcher(
        standard_templates() if templates is None else templates, min_dice
    )
    return with_batch_column(
        docs, "licenses", from_arrow_type(MATCHES_TYPE), matcher.match
    )


class _Passage(NamedTuple):
    """A candidate match spanning bigrams ``start`` to ``end`` of a text. Sorts from best to worst match."""

    doubt: int
    start: int
    template: int
    end: int
    dice: float


class _TokenizedText(NamedTuple):
    """A text in which word ``w`` has token id ``numbers[w]`` and spans the bytes ``data[starts[w]:ends[w]]``."""

    data: bytes
    starts: np.ndarray
    ends: np.ndarray
    numbers: np.ndarray

    def find(self, phrase: np.ndarray) -> np.ndarray:
        """Return the word positions where ``phrase`` starts, unless it is a prefix of a longer name or version."""
        positions = np.arange(len(self.numbers) - len(phrase) + 1)
        for offset, token_id in enumerate(phrase):
            positions = positions[self.numbers[positions + offset] == token_id]
        return positions[
            [
                not VERSION_CONTINUATION.match(self.data, end)
                for end in self.ends[positions + len(phrase) - 1]
            ]
        ]


class LicenseMatcher:
    """Matches texts against license templates, each indexed as a set of bigram ids."""

    def __init__(self, templates: Sequence[Template], min_dice: float):
        words = split_words(
            pa.array([template.text for template in templates], pa.string()),
            LOWER_ALPHANUMERIC,
        )
        if not templates or words.counts.min() < 2:
            raise ValueError("a licence scan needs templates of two words or more")
        self._licenses = [template.license for template in templates]
        self._known_ids = {name.lower(): name for name in self._licenses}
        self._min_dice = min_dice
        self._size_ratio = min_dice / (2 - min_dice) - TOLERANCE
        self._vocabulary = pc.unique(_normalize_spelling(words.vocabulary))
        _, template_ids, keys = self._bigrams(words, self._numbers(words))
        self._keys, bigram_ids = np.unique(keys, return_inverse=True)
        self._holds = np.zeros((len(self._keys), len(templates)), bool)
        self._holds[bigram_ids, template_ids] = True
        self._sizes = self._holds.sum(axis=0)
        self._required = [
            [self._numbers_of(phrase) for phrase in template.required]
            for template in templates
        ]
        self._longest_passages = ((words.counts - 1) / self._size_ratio).astype(int)

    def match(self, texts: pa.Array) -> pa.Array:
        words = split_words(texts, LOWER_ALPHANUMERIC)
        token_ids = self._numbers(words)
        positions, text_ids, keys = self._bigrams(words, token_ids)
        bigram_ids = find_sorted(self._keys, keys)
        positions, text_ids, bigram_ids = (
            values[bigram_ids >= 0] for values in (positions, text_ids, bigram_ids)
        )
        offsets = np.searchsorted(text_ids, np.arange(len(texts) + 1))
        min_overlaps = self._sizes * self._size_ratio

        matches: list[list[tuple]] = [[] for _ in range(len(texts))]
        for row in np.flatnonzero(np.diff(offsets) >= min_overlaps.min()):
            row_slice = slice(offsets[row], offsets[row + 1])
            unique_bigrams = np.unique(bigram_ids[row_slice])
            size_candidates = np.flatnonzero(min_overlaps <= len(unique_bigrams))
            overlaps = self._holds[unique_bigrams][:, size_candidates].sum(axis=0)
            if len(
                candidates := size_candidates[overlaps >= min_overlaps[size_candidates]]
            ):
                word_start, word_end = words.offsets[row : row + 2]
                byte_start, byte_end = words.byte_offsets[row : row + 2]
                bounds = (
                    words.starts[word_start:word_end] - byte_start,
                    words.ends[word_start:word_end] - byte_start,
                )
                text = _TokenizedText(
                    words.data[byte_start:byte_end],
                    *bounds,
                    token_ids[word_start:word_end],
                )
                selected = self._choose(
                    text,
                    positions[row_slice] - word_start,
                    bigram_ids[row_slice],
                    candidates,
                )
                matches[row] = list(self._report(text, selected))
        return pa.array(matches, MATCHES_TYPE)

    def _numbers(self, words: TokenizedTexts) -> np.ndarray:
        """Encode words as template vocabulary ids, giving each distinct unknown word its own negative id."""
        vocab_ids = (
            pc.index_in(_normalize_spelling(words.vocabulary), self._vocabulary)
            .fill_null(-1)
            .to_numpy()
        )
        return np.where(vocab_ids < 0, -1 - np.arange(len(vocab_ids)), vocab_ids)[
            words.ids
        ]

    def _numbers_of(self, phrase: str) -> np.ndarray:
        return self._numbers(split_words(pa.array([phrase]), LOWER_ALPHANUMERIC))

    @staticmethod
    def _bigrams(
        words: TokenizedTexts, token_ids: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the position, text index and key of each bigram whose words are both in the template vocabulary."""
        text_ids = sizes_to_run_ids(words.counts)
        positions = np.flatnonzero(
            (token_ids[:-1] >= 0)
            & (token_ids[1:] >= 0)
            & (text_ids[:-1] == text_ids[1:])
        )
        return (
            positions,
            text_ids[positions],
            (token_ids[positions] << 32) + token_ids[positions + 1],
        )

    def _choose(
        self,
        text: _TokenizedText,
        positions: np.ndarray,
        bigram_ids: np.ndarray,
        candidates: np.ndarray,
    ) -> list[_Passage]:
        previous = _previous_equal_bigram(text.numbers)
        passages = []
        for template_id in candidates:
            shared = np.zeros(len(previous), bool)
            shared[positions] = self._holds[bigram_ids, template_id]
            passages += self._passages(template_id, text, shared, previous)

        selected = []
        covered = np.zeros(len(previous), bool)
        for passage in sorted(passages):
            if not covered[passage.start : passage.end].any():
                covered[passage.start : passage.end] = True
                selected.append(passage)
        return sorted(selected, key=lambda passage: passage.start)

    def _passages(
        self,
        template_id: int,
        text: _TokenizedText,
        shared: np.ndarray,
        previous: np.ndarray,
    ) -> Iterator[_Passage]:
        """Yield the best passage from each run of shared bigrams that has the required phrases and meets ``min_dice``.

        Adding a shared bigram never lowers the coefficient, so start positions inside a run can be skipped.
        """
        template_size = self._sizes[template_id]
        max_length = self._longest_passages[template_id]
        positions = np.flatnonzero(shared)
        shared_in_window = np.searchsorted(
            positions, positions + max_length
        ) - np.arange(len(positions))
        starts = positions[shared_in_window >= template_size * self._size_ratio]
        # Exception: allow a start inside a run if starting earlier would push a shared bigram past the length limit.
        at_length_limit = shared.take(starts + max_length - 1, mode="clip") & (
            starts + max_length <= len(shared)
        )
        starts = starts[(starts == 0) | ~shared[starts - 1] | at_length_limit]
        if not len(starts):
            return

        min_ends = starts + 1
        for phrase in self._required[template_id]:
            phrase_starts = np.append(text.find(phrase), 2 * len(shared) + max_length)
            min_ends = np.maximum(
                min_ends,
                phrase_starts[np.searchsorted(phrase_starts, starts)] + len(phrase) - 1,
            )
        for start, min_end in zip(
            starts[min_ends <= starts + max_length],
            min_ends[min_ends <= starts + max_length],
        ):
            is_first = previous[start : start + max_length] < start
            in_template = shared[start : start + max_length]
            sizes = np.cumsum(is_first)
            overlaps = np.cumsum(is_first & in_template)
            dice = 2 * overlaps / (sizes + template_size) * in_template
            dice[: min_end - start - 1] = 0
            # Take the last maximum: trailing duplicate bigrams do not change the score but are part of the passage.
            best = np.flatnonzero(dice == dice.max())[-1]
            if dice[best] >= self._min_dice:
                unshared = sizes[best] + template_size - 2 * overlaps[best]
                yield _Passage(
                    unshared - overlaps[best],
                    start,
                    template_id,
                    start + best + 1,
                    dice[best],
                )

    def _report(
        self, text: _TokenizedText, passages: list[_Passage]
    ) -> Iterator[tuple]:
        """Yield ``(license, dice, start, end)`` matches, converting byte offsets to code point offsets."""
        spans = []
        for passage in passages:
            name = self._licenses[passage.template]
            start = text.starts[passage.start]
            end = text.ends[passage.end]
            license_spans = (
                self._tagged(text.data, end)
                if name == SPDX_TAG.license
                else [(start, end, name)]
            )
            spans += [(*span, passage.dice) for span in license_spans]
        byte_offset = char_offset = 0
        for start, end, name, dice in sorted(spans):
            byte_offset, char_offset = start, char_offset + len(
                text.data[byte_offset:start].decode()
            )
            yield name, dice, char_offset, char_offset + len(
                text.data[start:end].decode()
            )

    def _tagged(self, data: bytes, tag_end: int) -> Iterator[tuple[int, int, str]]:
        """Yield the byte span and id of each license after an SPDX tag, skipping unknown lowercase words as prose."""
        if expression := TAG_EXPRESSION.match(data, tag_end):
            for operand in TAG_OPERAND.finditer(data, *expression.span(1)):
                name = self._known_ids.get(
                    operand[2].decode().lower(), operand[2].decode()
                )
                if (operand[1] or b"").upper() != b"WITH" and not (
                    name.isalpha() and name.islower()
                ):
                    yield *operand.span(2), name


def _normalize_spelling(words: pa.Array) -> pa.Array:
    canonical = pa.array(list(SPELLINGS.values())).take(
        pc.index_in(words, pa.array(list(SPELLINGS)))
    )
    return pc.coalesce(canonical, words)


def _previous_equal_bigram(token_ids: np.ndarray) -> np.ndarray:
    """Return the position of each bigram's previous occurrence, or -1. Used to count distinct bigrams in a passage."""
    keys = (token_ids[:-1] << 32) + token_ids[1:]
    order = np.argsort(keys, kind="stable")
    previous = np.full(len(keys), -1)
    previous[order[1:]] = np.where(keys[order[1:]] == keys[order[:-1]], order[:-1], -1)
    return previous
