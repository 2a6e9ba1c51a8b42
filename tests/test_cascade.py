"""Test the provider cascade with one synthetic track per combination of outcomes at the two providers."""

from __future__ import annotations

from collections import Counter
from itertools import product

import pytest

from chartverse.operators.answers import (
    parse_all_responses,
    parse_responses_for_queries,
    resolve_all_queries,
)
from chartverse.operators.cascade import CascadePolicy, enrich, explode_track_queries
from chartverse.operators.requests import MAX_REQUESTS_PER_TRACK, plan_requests
from chartverse.schemas import ENDPOINTS, FALLBACK_SEARCH, FALLBACK_TEXT, PAGE, SEARCH
from tests.compare import collect_records, collect_tuples
from tests.model.facts import first_by_key
from tests.tables import (
    make_df,
    ids_body,
    lyrics_page,
    response,
    search_body,
    text_body,
    track,
)

STATES = ("none", "empty", "text")
COMBINATIONS = list(product(STATES, STATES, ("neither", "term", "title")))


@pytest.fixture(scope="module")
def catalog(spark):
    return make_df(
        spark,
        "catalog_tracks",
        [track(name, name) for name in map(" ".join, COMBINATIONS)],
    )


@pytest.fixture(scope="module")
def responses(spark):
    rows_by_endpoint = {endpoint: [] for endpoint in ENDPOINTS}
    for term_state, title_state, fallback in COMBINATIONS:
        title = f"{term_state} {title_state} {fallback}"
        for level, query, state in (
            ("term", f"{title} by artist", term_state),
            ("title", title, title_state),
        ):
            url = f"/{query}-lyrics"
            payloads = {
                SEARCH: (
                    query,
                    search_body(
                        *[url] * (state != "none"), artist_names=f"hit for {level}"
                    ),
                ),
                PAGE: (url, lyrics_page(f"primary {level}" * (state == "text"))),
                FALLBACK_SEARCH: (query, ids_body(*[url] * (fallback == level))),
                FALLBACK_TEXT: (url, text_body(f"fallback {level}")),
            }
            for endpoint, (key, payload) in payloads.items():
                rows_by_endpoint[endpoint].append(response(endpoint, key, payload))
    return {
        endpoint: make_df(spark, endpoint.table, rows)
        for endpoint, rows in rows_by_endpoint.items()
    }


@pytest.mark.parametrize(
    ("policy", "winners", "with_text"),
    [
        (
            CascadePolicy.DEFAULT,
            {"Genius 1": 3, "Genius 2": 12, "RapidApi 1": 5, "RapidApi 2": 5, None: 2},
            16,
        ),
        (
            CascadePolicy.FIRST_TEXT,
            {"Genius 1": 11, "Genius 2": 7, "RapidApi 1": 4, "RapidApi 2": 4, None: 1},
            23,
        ),
    ],
)
def test_selects_expected_source_for_all_combinations(
    catalog, responses, policy, winners, with_text
):
    rows = collect_records(enrich(catalog, parse_all_responses(responses), policy))
    assert Counter(row.lyrics_source for row in rows) == winners
    assert sum(row.lyrics is not None for row in rows) == with_text
    for row in rows:
        is_primary = row.lyrics_source in ("Genius 1", "Genius 2")
        level = "title" if row.lyrics_source in ("Genius 2", "RapidApi 2") else "term"
        assert row.search_term == (
            row.uri if level == "title" else f"{row.uri} by artist"
        )
        assert row.artist_names == (f"hit for {level}" if is_primary else None)
        assert row.lyrics in (
            None,
            f"{'primary' if is_primary else 'fallback'} {level}",
        )


def test_only_first_text_policy_keeps_successful_first_attempt(catalog, responses):
    default_by_uri, first_text_by_uri = (
        first_by_key(
            collect_records(enrich(catalog, parse_all_responses(responses), policy)),
            "uri",
        )
        for policy in CascadePolicy
    )
    assert default_by_uri["text text neither"].lyrics == "primary title"
    assert default_by_uri["text empty term"].lyrics is None
    assert default_by_uri["text none neither"].lyrics_source is None
    assert {
        row.lyrics for uri, row in first_text_by_uri.items() if uri.startswith("text")
    } == {"primary term"}


def test_parsing_only_required_queries_matches_full_parse(catalog, responses):
    subset_df = catalog.filter("uri LIKE '%title'")
    assert collect_tuples(
        enrich(
            subset_df,
            parse_responses_for_queries(responses, explode_track_queries(subset_df)),
        )
    ) == collect_tuples(enrich(subset_df, parse_all_responses(responses)))


def test_requests_stop_once_source_is_selected(catalog, responses):
    planned = collect_records(plan_requests(catalog, resolve_all_queries(responses)))
    kinds = {
        row.uri: " ".join(request["kind"] for request in row.requests)
        for row in planned
    }
    assert kinds["text text term"] == "search page search page"
    assert kinds["empty text term"] == "search page fallback_search fallback_text"
    assert (
        kinds["none none title"]
        == "search search fallback_search fallback_search fallback_text"
    )
    assert max(len(row.requests) for row in planned) <= MAX_REQUESTS_PER_TRACK
