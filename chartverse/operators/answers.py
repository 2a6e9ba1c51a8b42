"""Resolve queries against provider responses.

Both providers use a two-step lookup: a search returns a ``target`` (a page URL or song ID), and a second
request fetches that target's text. Responses from all four endpoints are parsed into a common schema, so
a single join links searches to texts for both providers.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import partial
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql.functions import desc, expr, get

from chartverse.functions.text import empty_to_null
from chartverse.operators.frames import (
    with_expensive_column,
    estimate_size_bytes,
    union_by_name,
)
from chartverse.operators.keyed import anti_join, first_per_key, lookup_join
from chartverse.operators.pages import read_pages
from chartverse.operators.responses import (
    FETCH_ORDER,
    HTTP_OK,
    to_request_schema,
    decode_latest_responses,
    extract_payload_value,
)
from chartverse.operators.search import with_best_hit
from chartverse.schemas import (
    FALLBACK_SEARCH,
    FALLBACK_TEXT,
    PAGE,
    REQUEST_KEY,
    SEARCH,
    Endpoint,
    Responses,
)
from chartverse.scratch import materialize

SEARCH_ENDPOINTS = (SEARCH, FALLBACK_SEARCH)
TEXT_ENDPOINTS = (PAGE, FALLBACK_TEXT)

_CONTENT_COLUMNS = {
    SEARCH: ("target", "hit"),
    PAGE: ("lyrics",),
    FALLBACK_SEARCH: ("target",),
    FALLBACK_TEXT: ("lyrics",),
}

# Search hit fields required by the lyrics store.
STORED_HIT_FIELDS = ("artist_names", "url")

# Error messages for fallback provider failures; %s is the HTTP status.
SEARCH_FAILED = "1) Term not found. Status code: %s"
SEARCH_EMPTY = "2) No data for the term passed"
TEXT_FAILED = "1) Lyrics not found. Status code: %s"


class ParsedResponses(NamedTuple):
    """The latest parsed responses from the search and text endpoints."""

    searches: DataFrame
    texts: DataFrame


class ParsedResponseCache:
    """An incrementally updated cache of parsed responses for a set of queries, backed by shared storage."""

    def __init__(self, responses: Responses, queries: DataFrame):
        self._earlier = {
            endpoint: rows
            for endpoint, rows in responses.items()
            if estimate_size_bytes(rows)
        }
        searches, texts = parse_responses_for_queries(responses, queries)
        self._searches = [searches]
        self._texts = [materialize(texts, "texts")]

    def add(self, new_responses: Responses) -> None:
        """Parse and cache ``new_responses``, plus any uncached earlier texts that the new searches reference."""
        texts = (
            [_parse_latest_responses(new_responses, TEXT_ENDPOINTS, ())]
            if new_responses.keys() & TEXT_ENDPOINTS
            else []
        )
        if new_responses.keys() & SEARCH_ENDPOINTS:
            self._searches.append(
                materialize(
                    _parse_latest_responses(
                        new_responses, SEARCH_ENDPOINTS, STORED_HIT_FIELDS
                    ),
                    "searches",
                )
            )
            if self._earlier.keys() & TEXT_ENDPOINTS:
                targets_df = self._searches[-1].selectExpr(
                    "provider", "target AS request_key"
                )
                uncached_df = anti_join(
                    targets_df, union_by_name(self._texts), targets_df.columns
                ).select("request_key")
                texts.append(
                    _parse_latest_responses(
                        self._earlier, TEXT_ENDPOINTS, (), uncached_df
                    )
                )
        if texts:
            self._texts.append(materialize(union_by_name(texts), "texts"))

    def current(self) -> ParsedResponses:
        latest_first = [desc(name) for name in FETCH_ORDER]
        return ParsedResponses(
            *(
                first_per_key(union_by_name(dfs), REQUEST_KEY, latest_first)
                for dfs in (self._searches, self._texts)
            )
        )


def parse_responses(
    rows: DataFrame, endpoint: Endpoint, hit_fields: Sequence[str] = STORED_HIT_FIELDS
) -> DataFrame:
    """Parse one endpoint's responses row by row. Supports batch and streaming DataFrames."""
    return _to_parsed_schema(_decode(rows, endpoint, hit_fields), endpoint)


def join_searches_to_texts(searches: DataFrame, texts: DataFrame) -> DataFrame:
    """Join the latest search responses to the latest text responses, returning one row per provider and query.

    ``state`` is NONE if there is no target, EMPTY if the target has no text, and TEXT otherwise. A timestamp is
    null if the corresponding request has no response.
    """
    search_results_df = searches.selectExpr(
        "provider",
        "request_key AS query",
        "status AS search_status",
        "fetched_at AS searched_at",
        "target",
        *(["hit"] if "hit" in searches.columns else []),
    )
    lyrics_df = texts.selectExpr(
        "provider",
        "request_key AS target",
        "status AS target_status",
        "fetched_at AS target_fetched_at",
        "lyrics",
    )
    return lookup_join(search_results_df, lyrics_df, ["target", "provider"]).selectExpr(
        "*",
        "CASE WHEN target IS NULL THEN 'NONE' WHEN lyrics IS NULL THEN 'EMPTY' ELSE 'TEXT' END AS state",
    )


def parse_all_responses(
    responses: Responses, hit_fields: Sequence[str] = STORED_HIT_FIELDS
) -> ParsedResponses:
    """Parse the latest response for every request."""
    return ParsedResponses(
        *(
            _parse_latest_responses(responses, endpoints, hit_fields)
            for endpoints in (SEARCH_ENDPOINTS, TEXT_ENDPOINTS)
        )
    )


def parse_responses_for_queries(
    responses: Responses, queries: DataFrame
) -> ParsedResponses:
    """Parse the responses for the values of ``queries.query``, skipping most unrelated searches and pages."""
    searches = _parse_latest_responses(
        responses, SEARCH_ENDPOINTS, STORED_HIT_FIELDS, queries.select("query")
    )
    searches = materialize(searches, "searches")
    return ParsedResponses(
        searches,
        _parse_latest_responses(
            responses, TEXT_ENDPOINTS, (), searches.select("target")
        ),
    )


def resolve_all_queries(
    responses: Responses, hit_fields: Sequence[str] = STORED_HIT_FIELDS
) -> DataFrame:
    """Resolve every query that has a response."""
    return join_searches_to_texts(*parse_all_responses(responses, hit_fields))


def resolve_selected_queries(responses: Responses, queries: DataFrame) -> DataFrame:
    """Resolve the values of ``queries.query``. Rows for other queries may appear and should not be relied on."""
    return join_searches_to_texts(*parse_responses_for_queries(responses, queries))


def with_fallback_error(resolved_df: DataFrame) -> DataFrame:
    """Add ``error_case``, describing which step of the fallback lookup failed. Empty text is not an error."""
    return resolved_df.selectExpr(
        "*",
        f"""CASE
            WHEN search_status IS DISTINCT FROM {HTTP_OK}
                THEN format_string('{SEARCH_FAILED}', coalesce(string(search_status), 'none'))
            WHEN target IS NULL THEN '{SEARCH_EMPTY}'
            WHEN target_status IS DISTINCT FROM {HTTP_OK}
                THEN format_string('{TEXT_FAILED}', coalesce(string(target_status), 'none'))
        END AS error_case""",
    )


def _parse_latest_responses(
    responses: Responses,
    endpoints: Sequence[Endpoint],
    hit_fields: Sequence[str],
    keys_df: DataFrame | None = None,
) -> DataFrame:
    def parse_endpoint(endpoint: Endpoint) -> DataFrame:
        decode = partial(_decode, endpoint=endpoint, hit_fields=hit_fields)
        return _to_parsed_schema(
            decode_latest_responses(responses[endpoint], endpoint, decode, keys_df),
            endpoint,
        )

    return union_by_name(
        parse_endpoint(endpoint) for endpoint in endpoints if endpoint in responses
    )


def _decode(
    rows: DataFrame, endpoint: Endpoint, hit_fields: Sequence[str]
) -> DataFrame:
    """Decode response payloads into the endpoint's ``_CONTENT_COLUMNS``."""
    if endpoint == SEARCH:
        return with_best_hit(rows, hit_fields).withColumn("target", expr("hit.url"))
    if endpoint == PAGE:
        return read_pages(rows)
    if endpoint == FALLBACK_SEARCH:
        songs = extract_payload_value(
            rows, endpoint, "results.data", "array<struct<id: string>>"
        )
        return rows.withColumn("target", get(songs, 0)["id"])
    text = extract_payload_value(rows, endpoint, "results.description.text", "string")
    return with_expensive_column(rows, "text", text).withColumn(
        "lyrics", empty_to_null("text")
    )


def _to_parsed_schema(decoded_df: DataFrame, endpoint: Endpoint) -> DataFrame:
    return to_request_schema(
        decoded_df,
        endpoint,
        f"'{endpoint.provider}' AS provider",
        *_CONTENT_COLUMNS[endpoint],
    )
