"""Extract and classify the text of the primary provider's song pages."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql.functions import lit, map_from_arrays

from chartverse.functions.markup import Selector, select_text
from chartverse.operators.frames import with_expensive_column
from chartverse.operators.responses import (
    HTTP_OK,
    decode_latest_responses,
    successful_payload,
)
from chartverse.schemas import PAGE

# Selectors for a song page's lyrics and for the notice that explains why they are missing.
LYRICS_CONTAINER = Selector("div", "data-lyrics-container", equals="true")
NOTICE = Selector(
    "div", "class", word_prefix="LyricsPlaceholder__Message", separator=""
)
PAGE_SELECTORS = (LYRICS_CONTAINER, NOTICE)

# The notices that the provider shows in place of lyrics.
INSTRUMENTAL_NOTICE = "This song is an instrumental"
UNRELEASED_NOTICE = "Lyrics for this song have yet to be released. Please check back once the song has been released."


def extract_blocks(pages: DataFrame, selectors: Mapping[str, Selector]) -> DataFrame:
    """Parse ``html`` into one row per matching element: ``selector``, ``block_idx`` and ``block_text``.

    Each page is parsed once, regardless of the number of selectors. The ``html`` column is dropped.
    """
    return _explode_blocks(_select_blocks(pages, selectors))


def get_latest_blocks(
    responses: DataFrame, selector: Selector = LYRICS_CONTAINER
) -> DataFrame:
    """Return the text blocks of each URL's latest response, if it succeeded."""

    def parse_blocks(pages: DataFrame) -> DataFrame:
        return _select_blocks(
            pages.withColumn("html", successful_payload(PAGE)), {selector.tag: selector}
        )

    return _explode_blocks(
        decode_latest_responses(responses, PAGE, parse_blocks)
    ).select("url", "block_idx", "block_text")


def get_latest_pages(responses: DataFrame) -> DataFrame:
    """Return the ``page_state`` and ``lyrics`` of each URL's latest response."""
    return decode_latest_responses(responses, PAGE, read_pages).select(
        "url", "page_state", "lyrics"
    )


def read_pages(pages: DataFrame) -> DataFrame:
    """Parse ``html`` and replace it with ``page_state`` and ``lyrics``."""
    extracted_text = select_text(successful_payload(PAGE), PAGE_SELECTORS)
    return classify_pages(
        with_expensive_column(pages, "found", extracted_text).drop("html")
    )


def classify_pages(pages: DataFrame) -> DataFrame:
    """Replace ``found``, the text extracted by ``PAGE_SELECTORS``, with ``page_state`` and ``lyrics``.

    The instrumental notice is treated as lyrics so that the track is not retried indefinitely.
    """
    classified = pages.selectExpr(
        "*",
        f"""CASE
            WHEN status IS DISTINCT FROM {HTTP_OK} THEN 'http_error'
            WHEN found[0] = array('') THEN 'empty'
            WHEN size(found[0]) > 0 THEN 'text'
            WHEN get(found[1], 0) = '{INSTRUMENTAL_NOTICE}' THEN 'instrumental'
            WHEN get(found[1], 0) = '{UNRELEASED_NOTICE}' THEN 'unreleased'
            ELSE 'unrecognized'
        END AS page_state""",
    )
    return classified.selectExpr(
        "* EXCEPT (found)",
        rf"""CASE page_state
            WHEN 'text' THEN array_join(found[0], '\n')
            WHEN 'instrumental' THEN '{INSTRUMENTAL_NOTICE}'
        END AS lyrics""",
    )


def _select_blocks(pages: DataFrame, selectors: Mapping[str, Selector]) -> DataFrame:
    blocks_by_selector = map_from_arrays(
        lit(list(selectors)), select_text("html", list(selectors.values()))
    )
    return pages.withColumn("found", blocks_by_selector).drop("html")


def _explode_blocks(parsed_pages: DataFrame) -> DataFrame:
    per_selector = parsed_pages.selectExpr(
        "* EXCEPT (found)", "explode_outer(found) AS (selector, blocks)"
    )
    return per_selector.selectExpr(
        "* EXCEPT (blocks)", "posexplode(blocks) AS (block_idx, block_text)"
    )
