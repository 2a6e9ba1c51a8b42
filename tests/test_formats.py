"""Tests for parsing malformed JSON, CSV and HTML. All documents are synthetic and deliberately corrupted."""

from __future__ import annotations

import json
import time

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from chartverse.functions.formats import csv_fields, extract_json_value
from chartverse.functions.markup import parse_html
from chartverse.operators.pages import LYRICS_CONTAINER, read_pages
from chartverse.schemas import PAGE
from tests.compare import evaluate, collect_records
from tests.model import values
from tests.tables import make_df, lyrics_page, notice_page, response

LYRICS_OPEN_TAG = '<div data-lyrics-container="true">'


def test_json_extraction_requires_fully_valid_document(spark):
    valid_json = '{"a": {"b": [1, 2]}}'
    cases = {
        valid_json: [1, 2],
        f" \n{valid_json}\t": [1, 2],
        '{"a": {"b": [1, {}, null, 4]}}': [1, None, None, 4],
        '{"a": {"b": 1}}': None,
        '{"a": {"b": [1]}, "c": NaN}': None,
        '{"c": tru, "a": {"b": [1]}}': None,
        valid_json + ',"meta":{"status":200}': None,
        valid_json + ',"closed":true} junk': None,
        '{"a": {"b": [0], "b": [1, {}]}}': [1, None],
        **dict.fromkeys(
            [
                valid_json[:-1],
                valid_json + "}",
                valid_json + "x",
                valid_json * 2,
                f"[{valid_json}]",
                valid_json.replace('"', "'"),
                "",
                None,
            ]
        ),
    }
    assert evaluate(
        spark, lambda body: extract_json_value(body, "a.b", "array<int>"), cases
    ) == list(cases.values())


JSON_BODIES = st.sampled_from(
    ['{"a": {"b": [1, 2]}, "c": "x\\"]}"}', '{"c": [], "c": 0, "a": {"b": [{}, 3]}}']
)
JSON_FRAGMENTS = st.lists(
    st.sampled_from([*'{}[],:" \n0', '"a":', "null", '{"b":[7]}', "]}", ",{}"]),
    max_size=5,
)


@settings(max_examples=10)
@given(
    edits=st.lists(
        st.tuples(JSON_BODIES, st.none() | st.integers(-40, -1), JSON_FRAGMENTS),
        min_size=200,
    )
)
def test_truncated_and_extended_json_matches_stdlib_parser(spark, edits):
    def parse_with_stdlib(body):
        try:
            numbers = json.loads(body)["a"]["b"]
        except (ValueError, KeyError, TypeError):
            return None
        return (
            [n if isinstance(n, int) else None for n in numbers]
            if isinstance(numbers, list)
            else None
        )

    bodies = [body[:end] + "".join(fragments) for body, end, fragments in edits]
    assert evaluate(
        spark, lambda body: extract_json_value(body, "a.b", "array<int>"), bodies
    ) == [*map(parse_with_stdlib, bodies)]


def expected_fields(line):
    fields = values.parse_csv_line(line)
    return fields and [field or None for field in fields]


@settings(max_examples=10)
@given(
    lines=st.lists(
        st.lists(
            st.sampled_from(
                [*',,,"a \\#\t\r\x03ñ\N{BOM}', '"x"', '"x,""y"', '""', ',"",', '""""']
            ),
            max_size=18,
        ).map("".join),
        min_size=200,
        max_size=250,
    )
)
def test_csv_fields_match_stdlib_parser(spark, lines):
    assert evaluate(spark, csv_fields, lines) == list(map(expected_fields, lines))


def test_long_and_wide_csv_lines_are_not_truncated(spark):
    lines = [
        '"' + 'a""' * 30_000 + '",b',
        '"' + 'a""' * 30_000 + '\t",b',
        *(",".join("x" * width) for width in range(1, 40)),
    ]
    assert evaluate(spark, csv_fields, lines) == list(map(expected_fields, lines))


def blocks(html):
    elements, texts = parse_html(html)
    return [
        "\n".join(texts[element.start : element.end])
        for element in elements
        if LYRICS_CONTAINER.matches(element)
    ]


@pytest.mark.parametrize(
    ("html", "expected"),
    [
        (lyrics_page("a <i>b</i><br><br>c"), ["a \nb\nc"]),
        (lyrics_page("a<div>b</div>c"), ["a\nb\nc"]),
        (lyrics_page("a" + lyrics_page("b")), ["a\nb", "b"]),
        (lyrics_page("a<!-- <div> -->b<style></div></style>c"), ["a\nb\nc"]),
        (lyrics_page("1 < 2 &amp;&#241;&nbsp;&unknown;"), ["1 < 2 &ñ\xa0&unknown;"]),
        (lyrics_page("a</p>b<div/>c") + "d", ["a\nb\nc"]),
        (lyrics_page("<div id=x/>a</div>b"), ["a\nb"]),
        (f"<main>{LYRICS_OPEN_TAG}a<b>b</main>c", ["a\nb"]),
        (f"{LYRICS_OPEN_TAG}cut off<a href='x", ["cut off"]),
        ("<DIV title='a > b' DATA-LYRICS-CONTAINER = true>a</div>", ["a"]),
        (
            "<div title='data-lyrics-container=true'>a</div><div data-lyrics-container='TRUE'>b",
            [],
        ),
        (
            f"<SCRIPT>if (a<b) x = '{LYRICS_OPEN_TAG}'</script ><span data-lyrics-container='true'>a</span>",
            [],
        ),
    ],
)
def test_extracts_blocks_from_malformed_html(html, expected):
    assert blocks(html) == expected


_MARKUP = [
    LYRICS_OPEN_TAG,
    "<div>",
    "</div>",
    "</DIV >",
    "<b>",
    "</b>",
    "<p a='>'>",
    "</p>",
    "<br/>",
    "<img a=b>",
    "<i/>",
]


@settings(max_examples=500)
@given(
    st.lists(
        st.sampled_from(
            [
                *_MARKUP,
                "<!-- </div> -->",
                "<script></b></script>",
                "x",
                " ",
                "&lt;",
                "< ",
            ]
        ),
        max_size=25,
    ).map("".join)
)
def test_blocks_match_stdlib_parser(html):
    assert blocks(html) == values.blocks(html)


@pytest.mark.parametrize(
    "piece",
    ["<b>x</i>", "<a b='", '<a b="', "<!--", "<script>", "<", "<a ", "<div a=b /"],
)
def test_pathological_html_parses_in_linear_time(piece):
    start_time = time.process_time()
    blocks(LYRICS_OPEN_TAG + piece * 100_000)
    assert time.process_time() - start_time < 5


def test_oversized_character_reference_decodes_to_replacement_character():
    assert blocks(lyrics_page(f"a&#{'9' * 5000};b")) == ["a\N{REPLACEMENT CHARACTER}b"]


def test_pages_are_classified(spark):
    cases = {
        lyrics_page("a<br>b", "c"): ("text", "a\nb\nc"),
        lyrics_page(""): ("empty", None),
        lyrics_page("", ""): ("text", "\n"),
        lyrics_page("") + notice_page(values.INSTRUMENTAL): ("empty", None),
        notice_page("This song is an <b>instrumental</b>"): (
            "instrumental",
            values.INSTRUMENTAL,
        ),
        notice_page(values.UNRELEASED)
        + notice_page(values.INSTRUMENTAL): ("unreleased", None),
        notice_page(values.INSTRUMENTAL + " "): ("unrecognized", None),
        "<p>Prove that you are a person": ("unrecognized", None),
    }
    rows = [response(PAGE, html, html) for html in cases] + [
        response(PAGE, "gone", lyrics_page("a"), status=404)
    ]
    actual = {
        row.url: (row.page_state, row.lyrics)
        for row in collect_records(read_pages(make_df(spark, PAGE.table, rows)))
    }
    assert actual == cases | {"gone": ("http_error", None)}
