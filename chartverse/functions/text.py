"""Normalize track titles and artist credits into provider search terms."""

from __future__ import annotations

import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql.functions import (
    array_distinct,
    arrow_udf,
    concat,
    contains,
    lit,
    lower,
    nullif,
    regexp_extract_all,
    regexp_replace,
    substring_index,
    trim,
    when,
)

ColumnOrName = Column | str

# Separators between a title and a suffix such as "Live", and between the title and artist in a search term.
SUFFIX_SEPARATOR = " - "
TERM_SEPARATOR = " by "

# Match the shortest non-empty span on one line; nesting is deliberately not tracked.
PARENTHESISED = r"\([^\n]+?\)"
BRACKETED = r"\[[^\n]+?\]"

# Unicode whitespace plus the four ASCII information separators.
WHITESPACE = r"(?U)[\s\x1c-\x1f]+"


def normalize_whitespace(text: ColumnOrName) -> Column:
    """Collapse each run of whitespace into a single space and trim the result."""
    return trim(regexp_replace(text, WHITESPACE, " "))


def title_stem(title: ColumnOrName) -> Column:
    """Return the lowercased text before the first dash that has a space on both sides."""
    return lower(substring_index(title, SUFFIX_SEPARATOR, 1))


def strip_parentheses(title: ColumnOrName) -> Column:
    return normalize_whitespace(regexp_replace(title, PARENTHESISED, ""))


def strip_brackets(title: ColumnOrName) -> Column:
    return normalize_whitespace(regexp_replace(title, BRACKETED, ""))


def simplify_title(title: ColumnOrName) -> Column:
    """Simplify a title for searching: ``Song (feat. X) - Live`` becomes ``song``.

    Not idempotent: removing a bracketed span can expose another dash, so a second call may shorten the title.
    """
    stem = title_stem(title)
    # Most titles have no parentheses or brackets, and this check is far cheaper than the regexes it skips.
    has_brackets = contains(title, lit("(")) | contains(title, lit("["))
    return when(has_brackets, strip_brackets(strip_parentheses(stem))).otherwise(
        normalize_whitespace(stem)
    )


def main_artist(artist_names: ColumnOrName) -> Column:
    """Return the first artist in a comma-separated list, exactly as written."""
    return substring_index(artist_names, ",", 1)


def build_search_term(title: ColumnOrName, artist_names: ColumnOrName) -> Column:
    """Build the lowercase ``<title> by <main artist>`` term from an already simplified title."""
    return lower(concat(title, lit(TERM_SEPARATOR), main_artist(artist_names)))


def search_term(
    track_name: ColumnOrName = "track_name", artist_names: ColumnOrName = "artist_names"
) -> Column:
    """Return a track's search term, or null if either input is null."""
    return build_search_term(simplify_title(track_name), artist_names)


def empty_to_null(text: ColumnOrName) -> Column:
    """Convert empty strings to null, leaving whitespace-only strings unchanged."""
    return nullif(text, lit(""))


def has_text(text: ColumnOrName) -> Column:
    """True if ``text`` is neither null nor empty. Never returns null."""
    return empty_to_null(text).isNotNull()


def distinct_lyric_words(lyrics: ColumnOrName) -> Column:
    """Return the distinct lowercase words in the lyrics, excluding section headings such as ``[Chorus]``."""
    cleaned = lower(regexp_replace(lyrics, r"\[[^\]\[]*+\]", " "))
    return array_distinct(regexp_extract_all(cleaned, lit(r"[\p{L}\p{N}_]+"), 0))


def fold_accents(text: ColumnOrName) -> Column:
    """Lowercase the text, apply NFD normalization and remove combining marks."""
    return _decompose_and_strip(r"\p{M}+", lower(text))


def normalize_name(text: ColumnOrName) -> Column:
    """Lowercase a name and remove accents, whitespace and punctuation."""
    return _decompose_and_strip(r"[^\p{L}\p{N}]+", lower(text))


def _decompose_and_strip(pattern: str, text: Column) -> Column:
    """Normalize to NFD and remove ``pattern`` with vectorized Arrow kernels; Spark has no Unicode normalization."""

    def normalize_batch(values):
        return pc.replace_substring_regex(pc.utf8_normalize(values, "NFD"), pattern, "")

    return arrow_udf(normalize_batch, "string")(text)
