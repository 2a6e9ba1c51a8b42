"""Test fetching against fake providers. No test opens a network connection or uses real credentials."""

from __future__ import annotations

import io
import sys
import urllib.error
import urllib.request
import urllib.response
from collections import Counter
from datetime import UTC, datetime
from itertools import pairwise
from pathlib import Path

import pytest
from pyspark import cloudpickle

from chartverse.operators import answers
from chartverse.plans.fetch import (
    fetch_all,
    fetch_missing,
    land_replies,
    publish_rounds,
    read_refetch_effort,
    refetch_lyrics,
)
from chartverse.plans.lyrics import import_lyrics, update_lyrics
from chartverse.schemas import PAGE
from chartverse.sources.providers import NO_REPLY, RateLimit, read_provider_settings
from chartverse.sources.sending import LiveProviders, RecordedProviders
from chartverse.sources.snapshots import AppendTable
from chartverse.sources.tables import read_attempts, read_responses, read_table
from tests import tables
from tests.compare import collect_records, collect_tuples
from tests.model.facts import group
from tests.tables import make_df, track

cloudpickle.register_pickle_by_value(sys.modules[__name__])

EXAMPLE_SETTINGS = (Path(__file__).parents[1] / "providers.example.toml").read_text()
FAST_RATE_LIMITS = dict.fromkeys(
    ["primary", "fallback"], RateLimit(1000, connections=1, pause_seconds=0)
)
KNOWN_RESPONSES = {
    ("search", "luna by artist"): tables.search_body("/luna-lyrics"),
    ("fallback_search", "luna by artist"): tables.ids_body("s1"),
    ("fallback_text", "s1"): tables.text_body("luna text"),
}


def made_up_providers(kind, key):
    return (
        (200, KNOWN_RESPONSES[kind, key])
        if (kind, key) in KNOWN_RESPONSES
        else (404, None)
    )


PROVIDERS = LiveProviders(made_up_providers, FAST_RATE_LIMITS)


def test_initial_fetch_sends_each_request_once(spark, workspace, tmp_path):
    tracks_df = make_df(
        spark, "catalog_tracks", [track("a", "Luna"), track("b", "Luna (En Vivo)")]
    )

    def fetch(stale_before=None):
        return fetch_missing(
            workspace, tracks_df, str(tmp_path), PROVIDERS, stale_before
        ).counts

    assert [fetch()["replies"] for _ in range(5)] == [1, 1, 1, 1, 0]
    update_lyrics(workspace, tracks_df, read_responses(spark, str(tmp_path)))
    assert (
        collect_tuples(workspace.lyrics.read(), "lyrics_source", "lyrics")
        == [("RapidApi 1", "luna text")] * 2
    )
    assert fetch(stale_before=datetime.now(UTC)) == {
        "replies": 1,
        "ok": 1,
        "throttled": 0,
    }


def test_rate_limit_is_enforced_across_connections(spark):
    requests_df = spark.range(60).selectExpr(
        "IF(id < 30, 'search', 'page') AS kind", "string(id) AS request_key"
    )
    replies_df = LiveProviders(
        made_up_providers, {"primary": RateLimit(20, connections=3)}
    ).send(requests_df)
    fetch_times = sorted(reply.fetched_at for reply in collect_records(replies_df))
    assert len(fetch_times) == 60
    assert all(
        (later - earlier).total_seconds() >= 1
        for earlier, later in zip(fetch_times, fetch_times[20 + 3 :])
    )
    assert (
        sorted(reply.fetched_at for reply in collect_records(replies_df)) == fetch_times
    )


def test_throttled_requests_are_retried_with_backoff(spark):
    requests_df = spark.sql(
        "VALUES ('search', 'a'), ('fallback_search', 'b') AS requests(kind, request_key)"
    )
    limits = {"primary": RateLimit(1000, retries=2, pause_seconds=0.2)}
    replies = collect_records(
        LiveProviders(lambda kind, key: (429, None), limits).send(requests_df)
    )
    first, second, third = sorted(reply.fetched_at for reply in replies)
    assert (second - first).total_seconds() >= 0.2 and (
        third - second
    ).total_seconds() >= 0.4
    assert len({reply.response_id for reply in replies}) == 3


def test_restart_resends_at_most_one_chunk_and_completes(
    spark, workspace, tmp_path, monkeypatch
):
    tracks_df = make_df(
        spark,
        "catalog_tracks",
        [track(str(number), f"song {number}") for number in range(60)],
    )
    log_path = tmp_path / "sent.txt"
    landing_dir = str(tmp_path / "landed")
    chunks = []

    def log_request(kind, key):
        with log_path.open("a") as log_file:
            print(key, file=log_file)
        return 404, None

    def interrupt_on_third_chunk(replies_df, *args):
        chunks.append({reply.request_key for reply in collect_records(replies_df)})
        if len(chunks) == 3:
            raise KeyboardInterrupt
        land_replies(replies_df, *args)

    providers = LiveProviders(
        log_request, {"primary": FAST_RATE_LIMITS["primary"]}, chunk_requests=15
    )
    with monkeypatch.context() as patch, pytest.raises(KeyboardInterrupt):
        patch.setattr("chartverse.plans.fetch.land_replies", interrupt_on_third_chunk)
        fetch_all(workspace, tracks_df, landing_dir, providers)
    fetch_all(workspace, tracks_df, landing_dir, providers)

    terms = Counter(
        f"song {number}{suffix}"
        for number in range(60)
        for suffix in ("", " by artist")
    )
    assert Counter(log_path.read_text().splitlines()) == terms + Counter(chunks[-1])
    assert (
        Counter(
            row.query
            for row in collect_records(
                read_table(spark, landing_dir, "search_responses")
            )
        )
        == terms
    )


def test_restart_resumes_same_worklist_from_next_attempt(
    spark, workspace, tmp_path, monkeypatch
):
    tracks_df = make_df(
        spark, "catalog_tracks", [track("a", "Luna"), track("b", "Sol")]
    )
    landing_dir = str(tmp_path / "landed")
    recorded_replies = [
        ("luna by artist", 200, None),
        ("sol by artist", 429, 60),
        ("sol by artist", 404, None),
    ]
    base_reply = {"kind": "search", "payload": tables.search_body("/luna-lyrics")}
    rows = [
        base_reply
        | {
            "reply_id": reply_id,
            "request_key": key,
            "status": status,
            "retry_after": retry_after,
        }
        for reply_id, (key, status, retry_after) in enumerate(recorded_replies)
    ]
    providers = RecordedProviders(
        make_df(spark, "provider_replies", rows), {"primary": RateLimit(5)}
    )

    def interrupt_after_first_attempts(replies_df, *args):
        land_replies(replies_df.filter("attempt = 1"), *args)
        raise KeyboardInterrupt

    with monkeypatch.context() as patch, pytest.raises(KeyboardInterrupt):
        patch.setattr(
            "chartverse.plans.fetch.land_replies", interrupt_after_first_attempts
        )
        fetch_missing(workspace, tracks_df, landing_dir, providers)
    assert (
        fetch_missing(workspace, tracks_df, landing_dir, providers).counts["replies"]
        == 1
    )

    searches_df, pages_df, *_ = read_attempts(spark, landing_dir).values()
    assert pages_df.isEmpty()
    assert collect_tuples(
        searches_df, "query", "attempt", "status", "pause_seconds"
    ) == [
        ("luna by artist", 1, 200, None),
        ("sol by artist", 1, 429, 60),
        ("sol by artist", 2, 404, None),
    ]
    (first,), (second,) = collect_tuples(
        searches_df.filter("query = 'sol by artist'"), "fetched_at"
    )
    assert (second - first).total_seconds() >= 60
    assert all(
        attempt.landed_at >= attempt.fetched_at
        for attempt in collect_records(searches_df)
    )


def test_empty_worklist_writes_nothing(spark, workspace, tmp_path):
    null_names_df = make_df(spark, "catalog_tracks", [track("a", None, None)])
    assert (
        fetch_missing(
            workspace, null_names_df, str(tmp_path / "landed"), PROVIDERS
        ).counts["replies"]
        == 0
    )
    assert not list(tmp_path.iterdir())


def test_refetch_decodes_each_response_once_and_reuses_landed_pages(
    spark, workspace, tmp_path, monkeypatch
):
    tables.append_table_file(
        tmp_path / "run",
        PAGE.table,
        [tables.response(PAGE, "/luna-lyrics", "<p>no text</p>")],
    )
    import_lyrics(workspace, make_df(spark, "stored_lyrics", [track("a")]))
    original_decode = answers._decode
    decode_counts = Counter()

    def decode_and_count(rows, endpoint, hit_fields):
        decode_counts.update(
            (endpoint.kind, key) for (key,) in collect_tuples(rows, endpoint.key)
        )
        return original_decode(rows, endpoint, hit_fields)

    monkeypatch.setattr(answers, "_decode", decode_and_count)
    tracks_df = make_df(spark, "catalog_tracks", [track("a", "Luna")])
    counts = refetch_lyrics(
        workspace, tracks_df, str(tmp_path / "run"), PROVIDERS
    ).counts
    assert (counts["replies"], counts["recovered"]) == (3, 1)
    assert collect_tuples(
        read_refetch_effort(workspace), "uri", "requests", "given_up"
    ) == [("a", 4, 0)]
    assert decode_counts == Counter([*KNOWN_RESPONSES, ("page", "/luna-lyrics")])


def test_recorded_replies_replay_in_order_and_honor_retry_after(spark):
    outcomes = {
        "slow": [(429, 900), (503, -1), (200, None), (500, None)],
        "gone": [(404, None)],
        "cut": [(502, 0)],
    }
    rows = [
        {
            "reply_id": reply_id,
            "kind": "page",
            "request_key": key,
            "status": status,
            "retry_after": retry_after,
        }
        for key, replies in outcomes.items()
        for reply_id, (status, retry_after) in enumerate(replies)
    ]
    providers = RecordedProviders(
        make_df(spark, "provider_replies", rows[::-1]), {"primary": RateLimit(5)}
    )
    requests_df = spark.createDataFrame(
        [("page", key) for key in (*outcomes, "unknown")], ["kind", "request_key"]
    )
    replies_by_key = group(
        sorted(
            collect_records(providers.send(requests_df)),
            key=lambda reply: reply.fetched_at,
        ),
        "request_key",
    )
    assert {
        key: [reply.status for reply in replies]
        for key, replies in replies_by_key.items()
    } == {
        "slow": [429, 503, 200],
        "gone": [404],
        "cut": [502, None, None, None],
        "unknown": [None] * 4,
    }
    retry_delays = [
        (later.fetched_at - earlier.fetched_at).total_seconds()
        for earlier, later in pairwise(replies_by_key["slow"])
    ]
    assert retry_delays == [900, 10]


def test_refetch_backfills_lyrics_and_is_idempotent(spark, workspace, tmp_path):
    tracks_df = make_df(
        spark, "catalog_tracks", [track("a", "Luna"), track("unstored", "Sol")]
    )
    import_lyrics(workspace, make_df(spark, "stored_lyrics", [track("a")]))
    counts = refetch_lyrics(
        workspace, tracks_df, str(tmp_path / "first"), PROVIDERS
    ).counts
    assert [
        counts[name] for name in ("replies", "pending", "recovered", "written")
    ] == [4, 1, 1, 1]

    version = workspace.lyrics.current()
    counts = refetch_lyrics(
        workspace, tracks_df, str(tmp_path / "second"), PROVIDERS
    ).counts
    assert [counts[name] for name in ("replies", "already_filled", "written")] == [
        0,
        1,
        0,
    ]
    assert workspace.lyrics.current() == version and not (tmp_path / "second").exists()
    assert collect_tuples(read_refetch_effort(workspace), "uri", "requests") == [
        ("a", 4)
    ]


def test_publish_rounds_resumes_after_last_written_worklist(
    spark, workspace, monkeypatch
):
    steps_sql = "VALUES ('a', 1, 'x'), ('a', 2, 'y'), ('a', 3, 'z'), ('b', 1, 'y'), ('b', 2, 'z'), ('b', 3, 'w')"
    steps_df = spark.sql(f"{steps_sql} AS steps(uri, step, request_key)").selectExpr(
        "*", "'old' AS dataset", "'search' AS kind", "true AS landed"
    )
    original_append = AppendTable.append

    def interrupt_after_append(self, rows, batch_id):
        original_append(self, rows, batch_id)
        raise KeyboardInterrupt

    with monkeypatch.context() as patch, pytest.raises(KeyboardInterrupt):
        patch.setattr(AppendTable, "append", interrupt_after_append)
        publish_rounds(workspace, steps_df)
    planned_requests = collect_tuples(
        publish_rounds(workspace, steps_df), "round_no", "request_key", "tracks"
    )
    assert planned_requests == [(1, "x", 1), (1, "y", 1), (2, "z", 2), (3, "w", 1)]


@pytest.fixture
def transport(monkeypatch):
    monkeypatch.setenv("PRIMARY_TOKEN", "made-up")
    monkeypatch.setenv("FALLBACK_KEY", "made-up")
    return read_provider_settings(EXAMPLE_SETTINGS)[0]


def test_requests_are_url_encoded_and_restricted_to_configured_host(transport):
    search = transport.routes["search"].request("sol & mar by ñu")
    assert (
        search.full_url == "https://api.primary.example/search?q=sol+%26+mar+by+%C3%B1u"
    )
    assert search.unredirected_hdrs == {"Authorization": "Bearer made-up"}

    fallback = transport.routes["fallback_search"].request("sol & mar")
    assert (fallback.method, fallback.data) == (
        "POST",
        b"q=sol+%26+mar&country=US&shelf=song",
    )

    assert (
        transport.routes["page"].request("https://primary.example/ñ").full_url
        == "https://primary.example/%C3%B1"
    )
    for url in (
        "file:///etc/hosts",
        "https://primary.example.other.example/",
        "https://primary.example@x/",
    ):
        assert transport("page", url) == NO_REPLY


@pytest.mark.parametrize(
    ("outcome", "reply"),
    [
        (
            urllib.response.addinfourl(io.BytesIO("ñ".encode()), {}, "", 200),
            (200, "ñ", None),
        ),
        (
            urllib.error.HTTPError(
                "", 429, "", {"Retry-After": "7"}, io.BytesIO(b"wait")
            ),
            (429, "wait", 7),
        ),
        (TimeoutError(), NO_REPLY),
    ],
)
def test_transport_returns_reply_on_success_http_error_and_timeout(
    transport, monkeypatch, outcome, reply
):
    def fake_urlopen(request, timeout):
        if isinstance(outcome, Exception):
            raise outcome
        return outcome

    monkeypatch.setattr(urllib.request, "urlopen", fake_urlopen)
    assert transport("search", "luna") == reply


def test_provider_with_missing_route_is_rejected():
    with pytest.raises(ValueError, match=r"routes\.page"):
        read_provider_settings(EXAMPLE_SETTINGS.replace("routes.page", "routes.pages"))
