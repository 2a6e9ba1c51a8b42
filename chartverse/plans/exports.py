"""Export derived tables for downstream consumers. Each function reads back and returns what it wrote."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import count_distinct, desc, year

from chartverse.operators.backfill import with_text
from chartverse.operators.charts import deduplicate_lines
from chartverse.operators.keyed import first_per_key, lookup_join
from chartverse.operators.ordered import with_row_number
from chartverse.operators.pages import get_latest_pages
from chartverse.operators.responses import get_latest_responses
from chartverse.operators.search import get_latest_hits, song_directory
from chartverse.schemas import TRACK_NAMES, Responses
from chartverse.sources.workspace import Workspace

_ENTRY_COLUMNS = ("rank", "uri", *TRACK_NAMES, "streams")


def export_ordered_charts(workspace: Workspace, charts: DataFrame) -> DataFrame:
    """Export each dataset's lines in ``position`` order: source file name descending, then line number."""
    lines = deduplicate_lines(charts, *_ENTRY_COLUMNS)
    numbered_lines = with_row_number(
        lines, ["dataset"], [desc("source_file"), "line_no"], "position"
    )
    output_lines = numbered_lines.selectExpr(
        "dataset", "position", "source_file", "line_no", *_ENTRY_COLUMNS
    )
    table = workspace.partitioned("ordered_charts", "dataset")
    return table.publish(
        output_lines.sortWithinPartitions("dataset", "position")
    ).read()


def export_charts_with_lyrics(
    workspace: Workspace, charts: DataFrame, stored_lyrics: DataFrame
) -> DataFrame:
    """Export every chart entry with its track's lyrics, partitioned by chart year.

    A track in the new charts may be stored under ``old``, so lyrics are looked up across all datasets.
    """
    lyrics = first_per_key(
        with_text(stored_lyrics).filter("uri IS NOT NULL"), ["uri"], ["dataset"]
    )
    entries = deduplicate_lines(charts, "market", "chart_date", *_ENTRY_COLUMNS)
    joined = lookup_join(
        entries, lyrics.select("uri", "lyrics_source", "lyrics"), ["uri"]
    )
    table = workspace.partitioned("charts_with_lyrics", "chart_year")
    return table.publish(joined.withColumn("chart_year", year("chart_date"))).read()


def export_search_hits(workspace: Workspace, searches: DataFrame) -> DataFrame:
    """Export one flattened, typed row per hit in each query's latest response."""
    hits = get_latest_hits(searches).drop("response_id", "fetched_at")
    return workspace.snapshot("search_hits").publish(hits).read()


def export_song_directory(workspace: Workspace, searches: DataFrame) -> DataFrame:
    """Export one row per song returned by any search."""
    return workspace.snapshot("song_directory").publish(song_directory(searches)).read()


def export_page_texts(workspace: Workspace, pages: DataFrame) -> DataFrame:
    """Export the state and lyrics of the latest page for each URL, without the HTML."""
    return workspace.snapshot("page_texts").publish(get_latest_pages(pages)).read()


def compact_responses(workspace: Workspace, responses: Responses) -> Responses:
    """Write the full latest response for each request, with its fetch count in ``fetches``.

    The result can replace the landing tables in any job that needs only the latest responses.
    """
    compacted = {}
    for endpoint, raw_responses in responses.items():
        fetch_counts = raw_responses.groupBy(endpoint.key).agg(
            count_distinct("response_id").alias("fetches")
        )
        latest_responses = get_latest_responses(raw_responses, endpoint).join(
            fetch_counts, endpoint.key
        )
        compacted[endpoint] = (
            workspace.snapshot(f"current_{endpoint.table}")
            .publish(latest_responses)
            .read()
        )
    return compacted
