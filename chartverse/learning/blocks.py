"""Train a classifier to detect lyrics blocks, making extraction robust to changes in the provider's markup."""

from __future__ import annotations

from collections import Counter
from datetime import datetime
from itertools import accumulate

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import arrow_udf, col, expr
from pyspark.sql.pandas.types import from_arrow_type

from chartverse.functions.markup import parse_html, extract_selected_texts
from chartverse.learning.classifier import HOLDOUT_START, Classifier, PredictionResult
from chartverse.operators.frames import with_expensive_column
from chartverse.operators.pages import LYRICS_CONTAINER, PAGE_SELECTORS, classify_pages
from chartverse.operators.responses import (
    HTTP_OK,
    get_latest_responses,
    successful_payload,
    deduplicate_hot_keys,
)
from chartverse.schemas import PAGE
from chartverse.scratch import materialize
from chartverse.sources.workspace import Workspace

# Features use only tags, nesting and text. Attributes are used only to derive the training label.
LYRICS_BLOCK_CLASSIFIER = Classifier(
    "lyrics_block",
    {
        "is_div": "tag = 'div'",
        "in_div": "parent_tag = 'div'",
        "depth": "depth",
        "lines": "lines",
        "own_lines": "own_lines",
        "parent_own_lines": "parent_own_lines",
        "characters": "characters",
        "line_length": "characters / lines",
        "opens_with_heading": "startswith(texts[start], '[')",
        "opens_in_lower_case": r"texts[start] RLIKE r'^\s*\p{Ll}'",
    },
    trees=10,
    depth=7,
    min_leaf_rows=2,
)

_ELEMENT = pa.struct(
    {
        "tag": pa.string(),
        "parent_tag": pa.string(),
        "depth": pa.int32(),
        "start": pa.int32(),
        "lines": pa.int32(),
        "own_lines": pa.int32(),
        "parent_own_lines": pa.int32(),
        "characters": pa.int32(),
        "is_container": pa.bool_(),
    }
)
_TEXTS = pa.list_(pa.string())
_LAYOUT = pa.struct(
    {"texts": _TEXTS, "found": pa.list_(_TEXTS), "elements": pa.list_(_ELEMENT)}
)


def predict_lyrics(
    workspace: Workspace, pages: DataFrame, holdout_start: datetime = HOLDOUT_START
) -> PredictionResult:
    """Train on lyrics containers fetched before ``holdout_start`` and predict lyrics for the holdout pages."""
    layouts = materialize(parse_page_layouts(pages), "layouts")
    is_holdout = col("fetched_at") >= holdout_start
    model = LYRICS_BLOCK_CLASSIFIER.train(
        workspace,
        _explode_elements(layouts.where(~is_holdout)).where("tag IS NOT NULL"),
        "is_container",
    )

    scored = model.score(
        _explode_elements(layouts.where(is_holdout), "url", "page_state")
    )
    text_sql = r"array_join(slice(texts, start + 1, lines), '\n') AS text"
    block_sql = f"IF(tag IS NOT NULL AND score > 0.5, struct(position, {text_sql}), NULL) AS block"
    concat_blocks_sql = (
        r"nullif(array_join(sort_array(collect_list(block)).text, '\n'), '')"
    )
    # collect_list is bounded: each group holds only the selected elements of a single page.
    page_lyrics = (
        scored.selectExpr("url", "page_state", block_sql)
        .groupBy("url", "page_state")
        .agg(expr(concat_blocks_sql).alias("predicted_lyrics"))
    )
    predictions = workspace.snapshot("predicted_lyrics").publish(page_lyrics).read()
    metrics = predictions.where("page_state = 'unrecognized'").selectExpr(
        "count(*) AS unrecognized_pages", "count(predicted_lyrics) AS gained_text"
    )
    return PredictionResult(predictions, model.report(**metrics.first().asDict()))


def parse_page_layouts(pages: DataFrame) -> DataFrame:
    """Return the ``page_state`` and ``layout`` of each URL's latest page, parsing the HTML once at scan time."""
    layout = arrow_udf(_parse_layouts, from_arrow_type(_LAYOUT))(
        successful_payload(PAGE)
    )
    parsed = with_expensive_column(
        deduplicate_hot_keys(pages, PAGE), "layout", layout
    ).drop("html")
    unnested = parsed.withColumns(
        {"found": col("layout.found"), "layout": col("layout").dropFields("found")}
    )
    return get_latest_responses(classify_pages(unnested).drop("lyrics"), PAGE).where(
        col("status") == HTTP_OK
    )


def _explode_elements(layouts: DataFrame, *columns: str) -> DataFrame:
    """Return one row per element with text, or one row with null element fields for a page with none."""
    exploded = layouts.selectExpr(
        *columns,
        "layout.texts",
        "posexplode_outer(layout.elements) AS (position, element)",
    )
    return exploded.selectExpr(*columns, "texts", "position", "element.*")


def _parse_layouts(pages):
    return pa.array([_parse_layout(page.as_py() or "") for page in pages], _LAYOUT)


def _parse_layout(html: str) -> tuple[list[str], list[list[str]], list[tuple]]:
    """Parse a page and compute features for each element with text. ``own_lines`` excludes lines in children."""
    elements, texts = parse_html(html)
    char_offsets = [0, *accumulate(map(len, texts))]
    depth, own_lines = Counter(), Counter()
    for element in elements:
        depth[element] = depth[element.parent] + 1
        own_lines[element] += element.end - element.start
        own_lines[element.parent] -= element.end - element.start
    element_features = [
        (
            element.tag,
            element.parent and element.parent.tag,
            depth[element],
            element.start,
            element.end - element.start,
            own_lines[element],
            element.parent and own_lines[element.parent],
            char_offsets[element.end] - char_offsets[element.start],
            LYRICS_CONTAINER.matches(element),
        )
        for element in elements
        if element.end > element.start
    ]
    return (
        texts,
        extract_selected_texts(elements, texts, PAGE_SELECTORS),
        element_features,
    )
