"""Input table schemas and constants shared between jobs."""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass

from pyspark.sql import DataFrame

DATASETS = ("old", "new")

TRACK_KEY = ("dataset", "uri")
TRACK_NAMES = ("artist_names", "track_name")
FILE_KEY = ("dataset", "source_file")
LINE_KEY = (*FILE_KEY, "line_no")
REQUEST_KEY = ("kind", "request_key")

CATALOG_COLUMNS = ("uri", *TRACK_NAMES, "search_term")
LYRICS_VALUES = (*TRACK_NAMES, "search_term", "lyrics_source", "lyrics")
LYRICS_COLUMNS = (*TRACK_KEY, *LYRICS_VALUES)

# The columns of a weekly chart file, in their usual order.
CHART_FIELDS = {
    "rank": "int",
    "uri": "string",
    "artist_names": "string",
    "track_name": "string",
    "source": "string",
    "peak_rank": "int",
    "previous_rank": "int",
    "weeks_on_chart": "int",
    "streams": "bigint",
}


@dataclass(frozen=True)
class Endpoint:
    """A provider request type and the landing table for its responses."""

    kind: str
    provider: str
    table: str
    key: str
    payload: str

    @property
    def schema(self) -> str:
        return (
            f"response_id bigint, {self.key} string, status int, {self.payload} string,"
            " fetched_at timestamp, landed_at timestamp"
        )


SEARCH = Endpoint("search", "primary", "search_responses", "query", "body")
PAGE = Endpoint("page", "primary", "page_responses", "url", "html")
FALLBACK_SEARCH = Endpoint(
    "fallback_search", "fallback", "fallback_search", "query", "body"
)
FALLBACK_TEXT = Endpoint(
    "fallback_text", "fallback", "fallback_text", "song_id", "body"
)

PRIMARY_ENDPOINTS = (SEARCH, PAGE)
FALLBACK_ENDPOINTS = (FALLBACK_SEARCH, FALLBACK_TEXT)
ENDPOINTS = (*PRIMARY_ENDPOINTS, *FALLBACK_ENDPOINTS)

# The landed responses available to a job, keyed by endpoint.
Responses = Mapping[Endpoint, DataFrame]

TABLE_SCHEMAS = {
    "chart_rows": (
        "source_file string, line_no int, dataset string, market string, chart_date date, "
        + "".join(f"{name} {data_type}, " for name, data_type in CHART_FIELDS.items())
        + "landed_at timestamp"
    ),
    "chart_files": "source_file string, dataset string, landed_at timestamp, content string",
    "catalog_tracks": "uri string, dataset string, artist_names string, track_name string",
    "stored_lyrics": (
        "uri string, dataset string, artist_names string, track_name string, search_term string,"
        " lyrics_source string, lyrics string"
    ),
    "retry_results": (
        "result_id bigint, uri string, dataset string, artist_names string, track_name string,"
        " search_term string, lyrics_source string, lyrics string, finished_at timestamp"
    ),
    "match_reviews": "review_id bigint, query string, url string, is_match boolean, reviewed_at timestamp",
    "provider_replies": (
        "reply_id bigint, kind string, request_key string, status int, payload string, retry_after int"
    ),
    "pages": "page_id bigint, url string, html string",
    **{endpoint.table: endpoint.schema for endpoint in ENDPOINTS},
}


def validate_dataset(name: str) -> str:
    """Return ``name`` if it is a known dataset and raise ``ValueError`` otherwise."""
    if name not in DATASETS:
        raise ValueError(
            f"unknown dataset {name!r}; expected one of {', '.join(DATASETS)}"
        )
    return name
