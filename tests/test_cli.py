from __future__ import annotations

import pytest

from chartverse import cli
from chartverse.cli import STREAMS, main
from chartverse.schemas import PAGE, SEARCH, TABLE_SCHEMAS
from chartverse.sources.providers import RateLimit
from tests.compare import collect_tuples
from tests.tables import (
    chart_line,
    append_table_file,
    write_chart_file,
    lyrics_page,
    response,
    search_body,
    track,
    write_tables,
)


@pytest.fixture
def data(tmp_path):
    """Write synthetic input tables in which the primary provider has lyrics for the title "Luna"."""
    return write_tables(
        tmp_path,
        search_responses=[response(SEARCH, "luna", search_body("/luna-lyrics"))],
        page_responses=[response(PAGE, "/luna-lyrics", lyrics_page("luna text"))],
        chart_rows=[chart_line("a", "Luna"), chart_line("b", "Sol", line_no=3)],
        catalog_tracks=[track("b", "Sol")],
        stored_lyrics=[track("b", "Sol")],
        retry_results=[track("b", "Sol", lyrics="sol text", result_id=1)],
    )


@pytest.fixture
def run(spark, workspace):
    return lambda *args: main([*args, "--workspace", workspace.root], spark)


def test_pipeline_runs_from_load_to_export(run, workspace, data, tmp_path, capsys):
    write_chart_file(tmp_path, "history", "2022-01-06", "a,Ana,Luna (Demo)")
    write_chart_file(
        tmp_path / "downloads", "new", "2023-01-05", "a,Ana,Luna", "b,Beto,Sol"
    )
    run("load", str(tmp_path / "history"), "--as-dataset", "old")
    run("load", str(tmp_path / "downloads"))
    run("catalog", "old")
    run("catalog", "new")
    run("lyrics", "--data", data, "--no-fallback", "--policy", "first_text")
    run("export")
    exported_df = workspace.partitioned("charts_with_lyrics", "chart_year").read()
    assert collect_tuples(exported_df, "chart_year", "uri", "lyrics") == [
        (2022, "a", "luna text"),
        (2023, "a", "luna text"),
        (2023, "b", None),
    ]

    run("inspect")
    assert "sol by beto" in capsys.readouterr().out


def test_imports_existing_tables_and_rejects_reimport(run, workspace, data):
    for command in ("import", "refresh", "merge-retries"):
        run(command, "--data", data)
    assert collect_tuples(workspace.lyrics.read(), "uri", "lyrics") == [
        ("a", "luna text"),
        ("b", "sol text"),
    ]
    with pytest.raises(SystemExit, match="in use"):
        run("import", "--data", data)


def test_stream_processes_available_data_and_stops(run, workspace, tmp_path):
    append_table_file(
        tmp_path / "inbox",
        SEARCH.table,
        [response(SEARCH, "luna", search_body("/luna-lyrics"))],
    )
    run("stream", "best-hits", "--data", str(tmp_path / "inbox"))
    assert collect_tuples(
        workspace.keyed("live_best_hits", ["query"]).read(), "url"
    ) == [("/luna-lyrics",)]


def test_all_streams_start_with_empty_sources(run, workspace, data, tmp_path):
    run("import", "--data", data)
    run("catalog", "old")
    for name in TABLE_SCHEMAS:
        (tmp_path / "inbox" / f"{name}.parquet").mkdir(parents=True)
    for stream in STREAMS:
        run("stream", stream, "--data", str(tmp_path / "inbox"))
    assert workspace.appended("live_ledger").read().isEmpty()
    live_lyrics_df = workspace.keyed("live_lyrics", ["dataset", "uri"]).read()
    assert collect_tuples(live_lyrics_df, "uri", "lyrics") == [("a", None), ("b", None)]


def test_fetch_terminates_and_skips_tracks_with_lyrics(
    spark, run, data, tmp_path, monkeypatch
):
    settings = (lambda kind, key: (404, None)), {
        "primary": RateLimit(1000, connections=1)
    }
    monkeypatch.setattr(cli, "read_provider_settings", lambda toml: settings)
    (tmp_path / "providers.toml").touch()
    for command in ("import", "merge-retries"):
        run(command, "--data", data)
    run("catalog", "old")
    run(
        "fetch",
        "--data",
        str(tmp_path / "landed"),
        "--providers",
        str(tmp_path / "providers.toml"),
    )
    searches_df = spark.read.parquet(
        str(tmp_path / "landed" / "search_responses.parquet")
    )
    assert collect_tuples(searches_df, "query", "status") == [
        ("luna", 404),
        ("luna by artist", 404),
    ]


def test_queries_are_listed_and_run_by_name(spark, data, tmp_path, capsys):
    main(["queries"])
    assert "search_terms" in capsys.readouterr().out
    main(
        ["query", "search_terms", "--data", data, "--output", str(tmp_path / "terms")],
        spark,
    )
    assert collect_tuples(
        spark.read.parquet(str(tmp_path / "terms")), "search_term"
    ) == [("luna by artist",), ("sol by artist",)]


def test_missing_table_exits_with_error_message(run):
    with pytest.raises(
        SystemExit, match="no complete version of the table at .*charts"
    ):
        run("catalog", "old")
