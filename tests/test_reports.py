"""Tests for reports, using hand-written cases. All lyrics are synthetic."""

from __future__ import annotations

from chartverse.operators.pages import INSTRUMENTAL_NOTICE
from chartverse.reports import coverage
from chartverse.reports.charts import summarize_files
from chartverse.reports.matching import provider_text_similarity
from chartverse.reports.recovery import recover_lyrics_from_clusters
from tests.compare import collect_tuples
from tests.tables import chart_line, make_df, track


def test_file_total_is_exact_when_partial_sum_overflows(spark):
    max_long = 2**63 - 1
    streams_by_file = {
        "fits": [max_long, 5, None, -9],
        "none": [None],
        "too high": [max_long, 1],
        "too low": [-max_long, -2],
    }
    rows = [
        ("old", name, "uri", streams)
        for name, values in streams_by_file.items()
        for streams in values
    ]
    charts_df = spark.createDataFrame(
        rows, "dataset string, source_file string, uri string, streams long"
    ).coalesce(1)
    assert collect_tuples(
        summarize_files(charts_df), "source_file", "total_streams"
    ) == [("fits", max_long - 4), ("none", 0), ("too high", None), ("too low", None)]


def test_overflowing_total_is_null_without_affecting_other_metrics(spark):
    max_long = 2**63 - 1
    lines = [
        chart_line("huge", artists="Loud", streams=max_long),
        chart_line("huge", artists="Loud", line_no=3, streams=max_long),
        chart_line("sung", artists="Loud", line_no=4, streams=max_long),
        chart_line("small", artists="Quiet", week=1, streams=7),
    ]
    charts_df = make_df(spark, "chart_rows", lines)
    catalog_df = make_df(
        spark,
        "catalog_tracks",
        [track(uri) for uri in ("huge", "small", "sung", "uncharted")],
    )
    lyrics_df = make_df(
        spark,
        "stored_lyrics",
        [track("huge"), track("small"), track("sung", lyrics="la")],
    )

    weekly_df = coverage.weekly_coverage(charts_df, lyrics_df)
    assert collect_tuples(
        weekly_df, "total_streams", "streams_with_text", "stream_share"
    ) == [(None, max_long, 1 / 3), (7, 0, 0)]
    artists_df = coverage.artist_coverage(charts_df, lyrics_df)
    assert collect_tuples(
        artists_df, "main_artist", "total_streams", "missing_streams"
    ) == [("loud", None, None), ("quiet", 7, 7)]
    priority_df = coverage.backfill_priority(charts_df, catalog_df, lyrics_df)
    assert collect_tuples(priority_df, "priority", "uri", "total_streams") == [
        (1, "huge", None),
        (2, "small", 7),
    ]
    facts_df = coverage.track_facts(
        charts_df, catalog_df, make_df(spark, "search_responses", [])
    )
    assert collect_tuples(facts_df, "uri", "total_streams") == [
        ("huge", None),
        ("small", 7),
        ("sung", max_long),
        ("uncharted", 0),
    ]


def test_similarity_is_null_unless_both_texts_contain_lyrics(spark):
    pairs = {
        "blank": ("la luna", " \r\n"),
        "headings": ("[Intro]", "la luna"),
        "instrumental": (INSTRUMENTAL_NOTICE, "this is la luna"),
        "other song": ("la luna", "el sol"),
        "same song": ("[Coro]\nLa luna, la luna sale", "la luna sale hoy"),
    }
    rows = [
        (query, *provider_text)
        for query, texts in pairs.items()
        for provider_text in zip(("primary", "fallback"), texts)
    ]
    resolved_df = spark.createDataFrame(
        [*rows, ("alone", "primary", "la luna")], ["query", "provider", "lyrics"]
    )
    assert collect_tuples(
        provider_text_similarity(resolved_df.selectExpr("*", "'TEXT' AS state"))
    ) == [
        ("blank", 2, 0, None, "no_words"),
        ("headings", 0, 2, None, "no_words"),
        ("instrumental", 0, 4, None, "instrumental"),
        ("other song", 2, 2, 0, None),
        ("same song", 3, 4, 0.75, None),
    ]


def test_cluster_recovery_ignores_whitespace_only_lyrics_regardless_of_frequency(spark):
    lyrics_by_uri = {
        "a1": None,
        "a2": " \n",
        "a3": " \n",
        "a4": "la luna",
        "b1": "",
        "b2": "\N{NO-BREAK SPACE}",
    }
    lyrics_df = make_df(
        spark,
        "stored_lyrics",
        [track(uri, lyrics=text) for uri, text in lyrics_by_uri.items()],
    )
    clusters_df = spark.createDataFrame(
        [(uri, uri[0]) for uri in lyrics_by_uri], ["uri", "cluster_uri"]
    )
    assert collect_tuples(recover_lyrics_from_clusters(clusters_df, lyrics_df)) == [
        ("old", "a1", "a4", 1, "la luna")
    ]
