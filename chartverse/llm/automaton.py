"""Word-level suffix automaton that tracks the earliest document containing each substring."""

from __future__ import annotations

import marshal
import sys
import zlib
from collections.abc import Iterable, Iterator
from typing import NamedTuple

# Terminates each passage. Words are never empty, so a match cannot cross a passage boundary.
SEPARATOR = ""


class SuffixAutomaton(NamedTuple):
    """Stores each state's transitions, suffix link, longest substring length and earliest document id.

    For ``n`` words there are at most ``2n`` states and ``3n`` transitions (Blumer et al., "The Smallest
    Automaton Recognizing the Subwords of a Text", 1985).
    """

    edges: list[dict[str, int]]
    link: list[int]
    length: list[int]
    earliest: list[int]

    @classmethod
    def build(cls, passages: Iterable[tuple[int, list[str]]]) -> SuffixAutomaton:
        """Build an automaton from ``(doc_id, words)`` passages, inserted in document id order."""
        edges, link, length, earliest = automaton = cls([{}], [-1], [0], [0])
        last = 0
        for doc_id, words in sorted(passages):
            for word in map(sys.intern, (*words, SEPARATOR)):
                state, last = last, len(edges)
                edges.append({})
                link.append(0)
                length.append(length[state] + 1)
                earliest.append(doc_id)
                while state >= 0 and word not in edges[state]:
                    edges[state][word] = last
                    state = link[state]
                if state >= 0:
                    link[last] = automaton._follow_exactly(state, word)
        return automaton

    @classmethod
    def from_bytes(cls, data: bytes) -> SuffixAutomaton:
        return cls(*marshal.loads(zlib.decompress(data)))

    def to_bytes(self) -> bytes:
        return zlib.compress(marshal.dumps(tuple(self)), 1)

    def matching_statistics(self, words: Iterable[str], doc_id: int) -> Iterator[int]:
        """Yield the length of the longest match ending at each word, against documents before ``doc_id``."""
        edges, link, length, earliest = self
        state = match_length = 0
        for word in words:
            while True:
                target = edges[state].get(word)
                if target is not None and earliest[target] < doc_id:
                    state, match_length = target, match_length + 1
                    break
                if not state:
                    break
                state = link[state]
                match_length = length[state]
            yield match_length

    def repeated_spans(
        self, words: Iterable[str], doc_id: int, min_words: int
    ) -> list[list[int]]:
        """Return the merged ``[start, end]`` spans (end exclusive) of matches at least ``min_words`` long."""
        spans: list[list[int]] = []
        for end, match_length in enumerate(self.matching_statistics(words, doc_id), 1):
            if match_length < min_words:
                continue
            if spans and end - match_length <= spans[-1][1]:
                spans[-1][1] = end
            else:
                spans.append([end - match_length, end])
        return spans

    def _follow_exactly(self, state: int, word: str) -> int:
        """Return the state whose longest substring is that of ``state`` plus ``word``, cloning a state if needed."""
        edges, link, length, earliest = self
        target = edges[state][word]
        if length[target] == length[state] + 1:
            return target
        clone = len(edges)
        edges.append(edges[target].copy())
        link.append(link[target])
        length.append(length[state] + 1)
        earliest.append(earliest[target])
        link[target] = clone
        while state >= 0 and edges[state][word] == target:
            edges[state][word] = clone
            state = link[state]
        return clone
