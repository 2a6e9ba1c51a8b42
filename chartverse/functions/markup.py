"""Extract text from HTML that may be malformed.

Spark's XML functions reject such pages, so this step runs in Python, on Arrow batches. Each page is parsed
in a single pass. An element is closed by its own end tag, an ancestor's end tag, or the end of the
page. Comments, scripts and styles are skipped.
"""

from __future__ import annotations

import re
from collections.abc import Sequence
from dataclasses import dataclass
from html import unescape

import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql.functions import arrow_udf

# The HTML elements that never have content.
VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta param source track wbr".split()
)

_ATTRIBUTES = r"""[^>=]*+(?:=\s*+(?:"[^"]*+"|'[^']*+')?+[^>=]*+)*+"""
_MARKUP = re.compile(
    rf"""<(?:
        br/?>                                    # by far the most common tag
      | (?i:script(?=[\s/>]){_ATTRIBUTES}[^<]*+(?:<(?!/script[\s/>])[^<]*+)*+)
      | (?i:style(?=[\s/>]){_ATTRIBUTES}[^<]*+(?:<(?!/style[\s/>])[^<]*+)*+)
      | (/?[a-zA-Z][^\s/>]*+)({_ATTRIBUTES})>?   # any other tag: its name and its attributes
      | !--.*?(?:-->|\Z)
      | [!?/][^>]*+>?                            # declarations and the like
    )""",
    re.ASCII | re.DOTALL | re.VERBOSE,
)
_ATTRIBUTE = re.compile(r"""([^\s/=]+)(?:\s*=\s*(?:"([^"]*)"|'([^']*)'|(\S*)))?""")
_SELF_CLOSING = re.compile(r"""(?:^|[\s"'])[^\s="']*/\Z""")
_OVERSIZED_CHAR_REF = re.compile(r"&#[0-9]{100,};?")


@dataclass(eq=False, slots=True)
class Element:
    """An HTML element and the ``start:end`` slice of the page's text nodes that it contains."""

    tag: str
    attributes: str
    parent: Element | None
    start: int
    end: int

    def attribute(self, name: str) -> str | None:
        if name not in self.attributes.lower():
            return None
        values = {
            key.lower(): "".join(value)
            for key, *value in _ATTRIBUTE.findall(self.attributes)
        }
        return _decode(values[name]) if name in values else None


@dataclass(frozen=True)
class Selector:
    """Criteria for matching elements, and the separator used to join their text nodes.

    ``equals`` matches the whole value of ``attribute``, while ``word_prefix`` matches the start of any word in
    it, which is useful for ``class``. Tag and attribute names must be lowercase.
    """

    tag: str
    attribute: str | None = None
    equals: str | None = None
    word_prefix: str | None = None
    separator: str = "\n"

    def matches(self, element: Element) -> bool:
        if element.tag != self.tag:
            return False
        if self.attribute is None:
            return True
        value = element.attribute(self.attribute)
        if value is None or self.equals not in (None, value):
            return False
        return self.word_prefix is None or any(
            word.startswith(self.word_prefix) for word in value.split()
        )


def parse_html(html: str) -> tuple[list[Element], list[str]]:
    """Return a page's elements in document order, and its decoded text nodes."""
    elements: list[Element] = []
    open_tag_counts: dict[str, int] = {}
    current: Element | None = None

    tokens = iter(_MARKUP.split(html))
    texts = [_decode(leading_text)] if (leading_text := next(tokens)) else []
    for name, attributes, text in zip(tokens, tokens, tokens):
        if name is None or (tag := name.lower()) in VOID_TAGS:
            pass
        elif tag[0] != "/":
            elements.append(Element(tag, attributes, current, len(texts), len(texts)))
            if not (attributes.endswith("/") and _SELF_CLOSING.search(attributes)):
                current = elements[-1]
                open_tag_counts[tag] = open_tag_counts.get(tag, 0) + 1
        elif open_tag_counts.get(tag := tag[1:]):
            closed_tag = None
            while closed_tag != tag:
                closed_tag, current.end = current.tag, len(texts)
                open_tag_counts[closed_tag] -= 1
                current = current.parent
        if text:
            texts.append(_decode(text) if "&" in text else text)
    while current:
        current.end, current = len(texts), current.parent
    return elements, texts


def select_text(html: Column | str, selectors: Sequence[Selector]) -> Column:
    """Return the text of each selector's matching elements in document order, as ``array<array<string>>``."""

    def extract_batch(pages):
        extracted = [
            extract_selected_texts(*parse_html(page.as_py() or ""), selectors)
            for page in pages
        ]
        return pa.array(extracted, pa.list_(pa.list_(pa.string())))

    return arrow_udf(extract_batch, "array<array<string>>")(html)


def extract_selected_texts(
    elements: list[Element], texts: list[str], selectors: Sequence[Selector]
) -> list[list[str]]:
    """Return the ``select_text`` result for one page, given its ``parse_html`` output."""
    tags = {selector.tag for selector in selectors}
    elements = [element for element in elements if element.tag in tags]
    return [
        [
            selector.separator.join(texts[e.start : e.end])
            for e in elements
            if selector.matches(e)
        ]
        for selector in selectors
    ]


def _decode(text: str) -> str:
    """Decode HTML entities. Numeric character references too long for Python to parse become U+FFFD."""
    return unescape(_OVERSIZED_CHAR_REF.sub("\N{REPLACEMENT CHARACTER}", text))
