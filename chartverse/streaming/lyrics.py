"""Incrementally update matches, page texts and the lyrics store from responses and retry results.

Responses may be late, duplicated or out of order, and none may be dropped, so these streams use no
watermark. Responses are parsed on read to keep raw payloads out of state and shuffles.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, desc, expr

from chartverse.operators.answers import (
    SEARCH_ENDPOINTS,
    TEXT_ENDPOINTS,
    ParsedResponses,
    parse_responses,
)
from chartverse.operators.backfill import (
    get_first_results,
    nullify_empty_lyrics,
    with_text,
    filter_missing_lyrics,
)
from chartverse.operators.cascade import enrich, explode_track_queries
from chartverse.operators.frames import union_by_name
from chartverse.operators.keyed import anti_join, first_per_key, apply_non_null_updates
from chartverse.operators.pages import read_pages
from chartverse.operators.responses import FETCH_ORDER
from chartverse.operators.search import with_best_hit
from chartverse.schemas import (
    LYRICS_COLUMNS,
    REQUEST_KEY,
    TRACK_KEY,
    Endpoint,
    Responses,
)
from chartverse.scratch import cached, materialize, temporary_scratch
from chartverse.sources.workspace import Workspace
from chartverse.streaming.runner import Stream


def track_best_hits(workspace: Workspace, searches: DataFrame) -> Stream:
    """Upsert the best hit from each query's latest response into ``live_best_hits``; a failure clears the hit."""
    matched_df = with_best_hit(searches, ["id", "url"])
    latest_df = matched_df.groupBy("query").agg(
        _latest_by_fetch_order("response_id", "hit").alias("newest")
    )
    best_hits = latest_df.selectExpr("query", "newest.response_id", "newest.hit.*")
    return Stream.upserting(best_hits, workspace.keyed("live_best_hits", ["query"]))


def track_page_texts(workspace: Workspace, pages: DataFrame) -> Stream:
    """Upsert each URL's latest state and text into ``live_page_texts``. A failed fetch keeps the previous text."""
    latest_text = _latest_by_fetch_order(
        "lyrics", "fetched_at", among="lyrics IS NOT NULL"
    )
    latest_df = (
        read_pages(pages)
        .groupBy("url")
        .agg(
            _latest_by_fetch_order("page_state").alias("page"),
            latest_text.alias("text"),
        )
    )
    page_texts = latest_df.selectExpr(
        "url",
        "page.page_state",
        "text.lyrics AS last_lyrics",
        "text.fetched_at AS text_fetched_at",
    )
    return Stream.upserting(page_texts, workspace.keyed("live_page_texts", ["url"]))


def enrich_incrementally(
    workspace: Workspace, catalog: DataFrame, responses: Responses
) -> Stream:
    """Incrementally update ``live_lyrics`` to match a full enrichment of ``catalog`` over all responses so far.

    Three bucketed tables map a response to the tracks it can affect: the latest responses, a target-to-query
    index and a query-to-track index. Each micro-batch reads only the relevant buckets and reruns the cascade for
    the affected tracks. The catalog is read once, at setup, to add tracks that are not yet stored.
    Searches and texts are looked up sequentially, so they use separate files and neither lookup scans the other's.
    """
    response_stream = union_by_name(
        parse_responses(df, endpoint) for endpoint, df in responses.items()
    )
    response_table = workspace.bucketed(
        "live_current_answers", "request_key", _current, part=_is_from(SEARCH_ENDPOINTS)
    )
    response_table.create(response_stream.schema)
    queries_by_target = workspace.bucketed(
        "live_target_queries", "target", _distinct
    ).create(_search_targets(response_stream).schema)
    tracks_by_query = workspace.bucketed("live_query_tracks", "query", _distinct)
    lyrics_table = workspace.keyed("live_lyrics", TRACK_KEY)

    def enrich_and_upsert(tracks: DataFrame, batch_id: int | None) -> None:
        with cached(tracks.drop("query", "bucket").distinct()) as unique_tracks:
            searches = _split_by_hop(
                response_table.find(
                    explode_track_queries(unique_tracks).select("query")
                )
            ).searches
            with cached(searches), temporary_scratch(workspace.spark):
                # Materialize the texts: the cascade joins them twice, and Spark won't reuse a shuffle of cached data.
                texts = materialize(
                    _split_by_hop(response_table.find(searches.select("target"))).texts,
                    "texts",
                )
                lyrics_table.upsert(
                    enrich(unique_tracks, ParsedResponses(searches, texts)), batch_id
                )

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        response_table.append(batch_df, batch_id)
        with cached(
            response_table.read_last_batch().select(*REQUEST_KEY, "target")
        ) as new_responses:
            searches, texts = _split_by_hop(new_responses)
            # Look up only prior target-to-query mappings; this batch's queries are already in new_mappings.
            new_mappings = _search_targets(searches)
            prior_mappings = queries_by_target.find(texts.select("request_key"))
            queries_by_target.append(
                new_mappings.filter("target IS NOT NULL"), batch_id
            )
            with cached(
                new_mappings.unionByName(prior_mappings).select("query").distinct()
            ) as affected_queries:
                enrich_and_upsert(tracks_by_query.find(affected_queries), batch_id)

    new_tracks = (
        anti_join(catalog, lyrics_table.read_unmerged(), TRACK_KEY)
        if lyrics_table.exists()
        else catalog
    )
    tracks_by_query.append(explode_track_queries(new_tracks))
    enrich_and_upsert(tracks_by_query.read_last_batch(), None)
    return Stream(response_stream, lyrics_table, process_batch)


def fill_from_retries(
    workspace: Workspace, stored_lyrics: DataFrame, retry_results: DataFrame
) -> Stream:
    """Backfill missing lyrics from each track's first retry result with text, recording its ``result_id``.

    The ``live_retried_lyrics`` table is initialized from ``stored_lyrics``.
    """
    lyrics_table = workspace.keyed("live_retried_lyrics", TRACK_KEY)
    if not lyrics_table.exists():
        lyrics_table.publish(
            nullify_empty_lyrics(stored_lyrics).selectExpr(
                *LYRICS_COLUMNS, "bigint(NULL) AS result_id"
            )
        )

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        merged_df = apply_non_null_updates(
            filter_missing_lyrics(lyrics_table.read()),
            get_first_results(with_text(batch_df)),
            TRACK_KEY,
            "filled",
        )
        lyrics_table.upsert(merged_df.filter("filled").drop("filled"), batch_id)

    return Stream(retry_results, lyrics_table, process_batch)


def _latest_by_fetch_order(*columns: str, among: str = "true") -> Column:
    return expr(
        f"max_by(struct({', '.join(columns)}), IF({among}, struct({', '.join(FETCH_ORDER)}), NULL))"
    )


def _split_by_hop(answers: DataFrame) -> ParsedResponses:
    # Filter both sides with IN: Parquet can skip files for IN predicates, but not for NOT IN.
    return ParsedResponses(
        answers.filter(_is_from(SEARCH_ENDPOINTS)),
        answers.filter(_is_from(TEXT_ENDPOINTS)),
    )


def _is_from(endpoints: Sequence[Endpoint]) -> Column:
    return col("kind").isin([endpoint.kind for endpoint in endpoints])


def _search_targets(searches: DataFrame) -> DataFrame:
    return searches.selectExpr("request_key AS query", "target")


def _current(answers: DataFrame) -> DataFrame:
    return first_per_key(answers, REQUEST_KEY, [desc(name) for name in FETCH_ORDER])


def _distinct(rows: DataFrame) -> DataFrame:
    return rows.distinct()
