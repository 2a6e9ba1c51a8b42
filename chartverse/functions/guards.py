"""Validation rules that distinguish a song's lyrics page from other search results."""

from __future__ import annotations

import re
from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql.functions import when

PASSED = "ok"

_WORD = r"\p{L}\p{N}_"
_MIX_WORD = rf"(?iu)(?<![{_WORD}])(?:re)?mix(?![{_WORD}])"

# Match "remix" as a whole word of the form-encoded query. Encoding turns most punctuation into %XX, which
# removes the word boundary, so only a space or one of the unencoded characters . ~ - may precede the word.
_REMIX_QUERY = r"(?i)(?:^|[ .~-])remix(?![A-Za-z0-9_])"


@dataclass(frozen=True)
class GuardRules:
    """Keywords used to accept or reject a search hit. All are matched case-sensitively."""

    # Accounts that publish translations and playlists instead of songs.
    editorial_accounts: tuple[str, ...] = ("Genius", "Spotify", "Apple")
    blocked_url_word: str = "emulation"
    required_url_word: str = "lyrics"

    def verdict(
        self, full_title: Column, url: Column, is_remix_query: Column
    ) -> Column:
        """Return the name of the first guard rule that rejects a hit, or ``ok`` if all pass."""
        accounts_pattern = "|".join(map(re.escape, self.editorial_accounts)) or "(?!)"
        return (
            when(full_title.isNull() | url.isNull(), "incomplete")
            .when(full_title.rlike(rf"by[^{_WORD}](?:{accounts_pattern})"), "editorial")
            .when(~is_remix_query & is_mix(full_title), "remix")
            .when(url.contains(self.blocked_url_word), "emulation")
            .when(~url.contains(self.required_url_word), "not_lyrics")
            .otherwise(PASSED)
        )


DEFAULT_GUARD_RULES = GuardRules()


def is_mix(title: Column) -> Column:
    """True if a title contains the whole word "mix" or "remix", ignoring case."""
    return title.rlike(_MIX_WORD)


def query_is_remix(query: Column) -> Column:
    """True if the query is for a remix, which exempts its hits from the remix guard."""
    return query.rlike(_REMIX_QUERY)
