"""Single-value rules, built on the standard library's own string, JSON, CSV and HTML handling."""

from __future__ import annotations

import csv
import json
import re
import unicodedata
from dataclasses import dataclass, field
from html.parser import HTMLParser
from urllib.parse import quote_plus

INSTRUMENTAL = "This song is an instrumental"
UNRELEASED = "Lyrics for this song have yet to be released. Please check back once the song has been released."


def remove_spans(text, opener, closer):
    chars, pos = [], 0
    while pos < len(text):
        end = text.find(closer, pos + 2) if text[pos] == opener else -1
        if end >= 0 and "\n" not in text[pos:end]:
            pos = end
        else:
            chars.append(text[pos])
        pos += 1
    return " ".join("".join(chars).split())


def stem(name):
    return name.partition(" - ")[0].lower()


def title(name):
    return (
        None
        if name is None
        else remove_spans(remove_spans(stem(name), "(", ")"), "[", "]")
    )


def artist(names):
    return None if names is None else names.partition(",")[0]


def lower(text):
    return None if text is None else text.lower()


def term(row):
    if row.track_name is None or row.artist_names is None:
        return None
    return f"{title(row.track_name)} by {artist(row.artist_names)}".lower()


def strip_accents(text):
    return "".join(
        c
        for c in unicodedata.normalize("NFD", text.lower())
        if unicodedata.category(c)[0] != "M"
    )


def alphanumeric(text):
    return "".join(filter(str.isalnum, strip_accents(text)))


def grams(text):
    return {text[i : i + 3] for i in range(len(text) - 2)}


def jaccard(left, right):
    return len(left & right) / len(left | right) if left or right else 0


def get_nested(value, *path):
    for key in path:
        value = value.get(key) if isinstance(value, dict) else None
    return value


def parse_json(text):
    def reject_constant(constant):
        raise ValueError(constant)

    try:
        return json.loads(text or "", parse_constant=reject_constant)
    except ValueError:
        return None


def words(text):
    return {word.lower() for word in re.findall(r"\w+", text)}


def is_remix_query(query):
    return "remix" in words(quote_plus(query))


def verdict(query, full_title, url):
    if full_title is None or url is None:
        return "incomplete"
    rejection_checks = {
        "editorial": re.search(r"by\W(Genius|Spotify|Apple)", full_title),
        "remix": words(full_title) & {"mix", "remix"} and not is_remix_query(query),
        "emulation": "emulation" in url,
        "not_lyrics": "lyrics" not in url,
    }
    return next(
        (reason for reason, applies in rejection_checks.items() if applies), "ok"
    )


def parse_csv_line(line):
    """Parse one CSV line into fields. Return None if an unclosed quote would consume the next line."""
    records = list(csv.reader([line.replace("\r", "\0"), "next"]))
    return (
        [value.replace("\0", "\r") for value in records[0]] or [""]
        if len(records) == 2
        else None
    )


@dataclass
class Node:
    tag: str
    attributes: dict
    children: list = field(default_factory=list)

    def texts(self):
        return [
            text
            for child in self.children
            for text in ([child] if isinstance(child, str) else child.texts())
        ]

    def find(self, tag):
        descendants = [
            node
            for child in self.children
            if isinstance(child, Node)
            for node in child.find(tag)
        ]
        return [self, *descendants] if self.tag == tag else descendants


class _TreeBuilder(HTMLParser):
    def __init__(self):
        super().__init__()
        self.path = [Node("", {})]
        self.in_text = False

    def handle_starttag(self, tag, attrs):
        self.in_text = False
        node = Node(tag, dict(attrs))
        self.path[-1].children.append(node)
        if tag not in {"br", "img", "meta", "link", "hr", "input"}:
            self.path.append(node)

    def handle_endtag(self, tag):
        self.in_text = False
        depths = [depth for depth, node in enumerate(self.path) if node.tag == tag]
        if depths:
            del self.path[depths[-1] :]

    def handle_comment(self, data):
        self.in_text = False

    handle_decl = handle_comment

    def handle_data(self, data):
        node = self.path[-1]
        if node.tag not in {"script", "style"}:
            node.children.append(node.children.pop() + data if self.in_text else data)
            self.in_text = True


def parse_html(html):
    builder = _TreeBuilder()
    builder.feed(html or "")
    builder.close()
    return builder.path[0]


def blocks(html, tag="div", attribute="data-lyrics-container", value="true"):
    nodes = parse_html(html).find(tag)
    return [
        "\n".join(node.texts())
        for node in nodes
        if node.attributes.get(attribute) == value
    ]


def page(response):
    """Return the (state, lyrics) pair for a page response."""
    if response.status != 200:
        return "http_error", None
    if lyrics_blocks := blocks(response.html):
        text = "\n".join(lyrics_blocks)
        return ("text", text) if text else ("empty", None)
    notices = [
        "".join(node.texts())
        for node in parse_html(response.html).find("div")
        if any(
            class_name.startswith("LyricsPlaceholder__Message")
            for class_name in (node.attributes.get("class") or "").split()
        )
    ]
    result_by_notice = {
        INSTRUMENTAL: ("instrumental", INSTRUMENTAL),
        UNRELEASED: ("unreleased", None),
    }
    return result_by_notice.get(notices[0] if notices else None, ("unrecognized", None))
