"""Change history for track names, matches and lyrics. The stores keep only the latest state."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, date_add

from chartverse.functions.text import search_term
from chartverse.functions.times import utc_midnight
from chartverse.operators.catalog import get_latest_lines
from chartverse.operators.frames import spread
from chartverse.operators.ordered import Timeline, as_of
from chartverse.operators.pages import read_pages
from chartverse.operators.responses import FETCH_ORDER, HTTP_OK
from chartverse.operators.search import with_best_hit
from chartverse.schemas import TRACK_NAMES


def match_history(searches: DataFrame) -> DataFrame:
    """Return validity periods for each query's matched URL (null if unmatched), ignoring unusable responses."""
    valid_searches = with_best_hit(spread(searches)).filter(
        "outcome IN ('hits', 'no_hits')"
    )
    matches = valid_searches.select("query", *FETCH_ORDER, "hit.url").distinct()
    return (
        Timeline(matches, ["query"], FETCH_ORDER)
        .sliced()
        .periods(["url"], count="responses")
    )


def page_text_history(pages: DataFrame) -> DataFrame:
    """Return validity periods for each page's state and lyrics, ignoring failed fetches and markup-only changes."""
    parsed_pages = read_pages(spread(pages.filter(col("status") == HTTP_OK)))
    revisions = parsed_pages.select(
        "url", *FETCH_ORDER, "page_state", "lyrics"
    ).distinct()
    return (
        Timeline(revisions, ["url"], FETCH_ORDER)
        .sliced()
        .periods(["page_state", "lyrics"], count="responses")
    )


def track_name_history(charts: DataFrame) -> DataFrame:
    """Return validity periods for the title and artist names under which each track charted.

    Tracks are first deduplicated to one line per date, so each timeline is small enough not to need slicing.
    """
    weekly_lines = get_latest_lines(
        charts.dropna(subset=["uri", *TRACK_NAMES]), ["uri", "chart_date"]
    )
    return Timeline(weekly_lines, ["uri"], ["chart_date"]).periods(
        TRACK_NAMES, count="weeks_seen"
    )


def lyrics_known_by_week(
    charts: DataFrame, searches: DataFrame, pages: DataFrame, grace_days: int = 7
) -> DataFrame:
    """Return each charting track's lyrics state at the primary provider as of ``grace_days`` after the chart date."""
    valid_lines = charts.dropna(subset=["uri", *TRACK_NAMES])
    entries = valid_lines.select(
        "chart_date", "uri", search_term().alias("query")
    ).distinct()
    matches = with_best_hit(spread(searches)).selectExpr(
        "query", *FETCH_ORDER, "struct(hit.url) AS match"
    )
    page_flags = read_pages(spread(pages)).selectExpr(
        "url", *FETCH_ORDER, "lyrics IS NOT NULL AS has_text"
    )

    join_as_of_cutoff = partial(
        as_of, at=utc_midnight(date_add("chart_date", grace_days)), order=FETCH_ORDER
    )
    matched = join_as_of_cutoff(entries, matches.distinct(), "query", value="match")
    with_url = matched.selectExpr(*entries.columns, "match.url")
    return join_as_of_cutoff(
        with_url, page_flags.distinct(), "url", value="has_text"
    ).selectExpr(
        "chart_date",
        "uri",
        "query AS search_term",
        "CASE WHEN url IS NULL THEN 'NONE' WHEN has_text THEN 'TEXT' ELSE 'EMPTY' END AS state",
        "url",
    )
