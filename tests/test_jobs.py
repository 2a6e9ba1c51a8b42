"""Tests for batch jobs: initial runs, reruns and recovery after interruption. All tracks and lyrics are synthetic."""

from __future__ import annotations

from pathlib import Path

import pyarrow.parquet as pq
import pytest

from chartverse.plans import exports
from chartverse.plans.catalog import update_catalog
from chartverse.plans.charts import read_dataset_charts, load_charts
from chartverse.plans.lyrics import (
    BackfillError,
    import_lyrics,
    merge_retries,
    update_lyrics,
)
from chartverse.plans.refresh import refresh
from chartverse.schemas import FALLBACK_SEARCH, FALLBACK_TEXT, PAGE, SEARCH
from chartverse.sources.chart_files import to_arrow_uri, read_chart_files
from chartverse.sources.snapshots import MissingTableError
from chartverse.sources.workspace import RunLog
from tests.compare import collect_records, collect_tuples
from tests.tables import (
    START,
    chart_line,
    write_chart_file,
    make_df,
    ids_body,
    lyrics_page,
    response,
    search_body,
    text_body,
    track,
)


def get_file_mtimes(path):
    return {
        file: file.stat().st_mtime_ns
        for file in Path(path).rglob("*")
        if file.is_file()
    }


@pytest.fixture
def charts(spark):
    return lambda *lines: make_df(
        spark, "chart_rows", [line.but(line_no=n) for n, line in enumerate(lines, 2)]
    )


@pytest.fixture
def catalog(spark):
    return lambda *tracks: make_df(spark, "catalog_tracks", tracks)


@pytest.fixture
def store(spark, workspace):
    return lambda *rows: import_lyrics(workspace, make_df(spark, "stored_lyrics", rows))


@pytest.fixture(scope="module")
def responses(spark):
    """Return responses with lyrics for "Luna" from the primary provider and for "Sol" from the fallback only."""
    rows_by_endpoint = {
        SEARCH: ("luna", search_body("/luna-lyrics", artist_names="Hit Artist")),
        PAGE: ("/luna-lyrics", lyrics_page("luna text")),
        FALLBACK_SEARCH: ("sol by artist", ids_body("s1")),
        FALLBACK_TEXT: ("s1", text_body("sol text")),
    }
    return {
        endpoint: make_df(spark, endpoint.table, [response(endpoint, *row)])
        for endpoint, row in rows_by_endpoint.items()
    }


def test_load_quarantines_rejects_and_overwrites_entire_editions(
    spark, workspace, tmp_path
):
    write_chart_file(tmp_path / "first", "old", "2022-01-06", "a,Ana,Luna")
    write_chart_file(
        tmp_path / "first", "new", "2023-01-05", "b,Ana,Sol", "c,Ana,Mar", '"cut'
    )
    write_chart_file(tmp_path / "first", "new", "2023-01-12", "d,Ana,Río")
    report = load_charts(workspace, read_chart_files(spark, str(tmp_path / "first")))
    assert report.counts == {"loaded_rows": 4, "rejected_files": 0, "rejected_lines": 1}
    assert collect_tuples(workspace.quarantine.read(), "line_no", "reason", "raw") == [
        (4, "malformed", '"cut')
    ]

    old_files = read_dataset_charts(workspace, "old").inputFiles()
    write_chart_file(tmp_path / "second", "new", "2023-01-05", "e,Ana,Nube")
    write_chart_file(tmp_path / "second", "new", "2023-01-12").write_bytes(b"")
    for _ in range(2):
        load_charts(workspace, read_chart_files(spark, str(tmp_path / "second")))
        assert collect_tuples(workspace.charts.read(), "uri") == [
            ("a",),
            ("d",),
            ("e",),
        ]
    assert collect_tuples(workspace.quarantine.read(), "line_no", "reason") == [
        (0, "empty")
    ]
    assert read_dataset_charts(workspace, "old").inputFiles() == old_files

    all_files = set(workspace.charts.read().inputFiles())
    write_chart_file(tmp_path / "third", "new", "2023-01-19", "f,Ana,Viento")
    load_charts(workspace, read_chart_files(spark, str(tmp_path / "third")))
    assert (
        workspace.charts.read().count() == 4
        and set(workspace.charts.read().inputFiles()) > all_files
    )


def test_hidden_files_and_directories_are_reported(spark, workspace, tmp_path):
    root = tmp_path / "down loads"
    valid_file = write_chart_file(root, "old", "2022-01-06", "a,Ana,Luna")
    write_chart_file(root / "_unfinished", "old", "2022-01-13", "b,Ana,Sol")
    for name in (".partial", "_copy.csv", "x.csv._COPYING_"):
        valid_file.with_name(name).write_bytes(valid_file.read_bytes())
    load_charts(workspace, read_chart_files(spark, str(root)))
    assert collect_tuples(workspace.ledger.read(), "source_file", "file_reason") == [
        (".partial", "bad_name"),
        ("_copy.csv", "bad_name"),
        ("_unfinished", "bad_dataset"),
        (valid_file.name, None),
        ("x.csv._COPYING_", "bad_name"),
    ]


def test_converts_hadoop_uris_to_arrow_uris():
    cases = {
        "s3a://bucket/a b": "s3://bucket/a%20b",
        "hdfs://host:8020/a": "hdfs://host:8020/a",
        "file:/a b": "/a b",
        "file:///a": "/a",
    }
    assert {uri: to_arrow_uri(uri) for uri in cases} == cases


def test_load_preserves_line_numbers_in_long_file(spark, workspace, tmp_path):
    write_chart_file(
        tmp_path / "downloads",
        "old",
        "2022-01-06",
        *(f"{line_no},Ana,Luna" for line_no in range(2, 3002)),
    )
    load_charts(workspace, read_chart_files(spark, str(tmp_path / "downloads")))
    assert collect_tuples(workspace.charts.read(), "line_no", "uri") == [
        (n, str(n)) for n in range(2, 3002)
    ]


@pytest.mark.parametrize("dataset", ["NEW", "", "../old"])
def test_jobs_reject_unknown_datasets(workspace, charts, catalog, responses, dataset):
    for run_job in (
        lambda: read_dataset_charts(workspace, dataset),
        lambda: update_catalog(workspace, charts(), dataset),
        lambda: update_lyrics(workspace, catalog(), responses, dataset),
    ):
        with pytest.raises(ValueError, match="unknown dataset"):
            run_job()


def test_new_catalog_requires_baseline_and_does_not_modify_it(workspace, charts):
    charts_df = charts(
        chart_line("a"),
        chart_line(None),
        *(chart_line(uri, dataset="new") for uri in ("a", None, "b")),
    )
    with pytest.raises(MissingTableError, match="baseline"):
        update_catalog(workspace, charts_df, "new")

    update_catalog(workspace, charts_df, "old")
    baseline_mtimes = get_file_mtimes(workspace.baseline.path)
    assert update_catalog(workspace, charts_df, "new").counts == {
        "unique_tracks": 3,
        "appended": 1,
    }
    assert collect_tuples(workspace.catalog.read("new"), "uri", "search_term") == [
        ("b", "song by artist")
    ]
    assert get_file_mtimes(workspace.baseline.path) == baseline_mtimes


def test_catalog_update_appends_only_new_tracks(workspace, charts):
    initial_lines = [chart_line("a", "Luna"), chart_line(None), chart_line("")]
    assert update_catalog(workspace, charts(*initial_lines), "old").counts == {
        "unique_tracks": 3,
        "appended": 3,
    }
    mtimes_before = get_file_mtimes(workspace.catalog.path)

    assert update_catalog(workspace, charts(*initial_lines), "old").counts == {
        "unique_tracks": 3,
        "appended": 0,
    }
    assert get_file_mtimes(workspace.catalog.path) == mtimes_before

    later_lines = [chart_line("a", "Renamed", week=1), chart_line("b", "Sol", week=1)]
    assert (
        update_catalog(workspace, charts(*initial_lines, *later_lines), "old").counts[
            "appended"
        ]
        == 1
    )
    assert collect_tuples(workspace.catalog.read(), "uri", "track_name") == [
        (None, "Song"),
        ("", "Song"),
        ("a", "Luna"),
        ("b", "Sol"),
    ]
    assert ("a", "Renamed") in collect_tuples(
        workspace.baseline.read(), "uri", "track_name"
    )
    assert get_file_mtimes(workspace.catalog.path).items() >= mtimes_before.items()


def test_uncommitted_files_from_aborted_append_do_not_create_duplicates(
    workspace, charts
):
    task_output_dir = Path(
        workspace.catalog.path,
        "_temporary/0/task_202301010000_0001_m_000000/dataset=old",
    )
    task_output_dir.mkdir(parents=True)
    (task_output_dir / "part-0.csv").write_text(
        "uri,artist_names,track_name,search_term\na,Artist,Song,x\n"
    )
    update_catalog(workspace, charts(chart_line("a")), "old")
    assert collect_tuples(workspace.catalog.read(), "uri") == [("a",)]


def test_empty_charts_produce_header_only_catalog(workspace, charts):
    assert update_catalog(workspace, charts(), "old").counts == {
        "unique_tracks": 0,
        "appended": 0,
    }
    contents = [
        file.read_text() for file in Path(workspace.catalog.path).rglob("*.csv")
    ]
    assert contents == ["uri,artist_names,track_name,search_term\n"]


def test_initial_lyrics_load_runs_per_dataset(workspace, catalog, responses):
    catalog_df = catalog(
        track("a", "Luna"),
        track("b", "Sol", dataset="new"),
        track("c", "Mar", dataset="new"),
    )
    assert update_lyrics(workspace, catalog_df, responses, "old").counts == {
        "written": 1,
        "with_text": 1,
    }
    old_files = workspace.lyrics.read("old").inputFiles()

    assert update_lyrics(workspace, catalog_df, responses).counts["inserted"] == 2
    assert collect_tuples(workspace.lyrics.read(), "uri", "lyrics") == [
        ("a", "luna text"),
        ("b", "sol text"),
        ("c", None),
    ]
    assert workspace.lyrics.read("old").inputFiles() == old_files


def test_backfill_merges_per_column_and_reports_counts(
    workspace, catalog, store, responses
):
    store(
        track("a", lyrics="kept"),
        track("b", artists="Stored Artist", lyrics=""),
        track("c"),
        track("orphan"),
    )
    catalog_df = catalog(
        track("a", "Luna"), track("b", "Sol"), track("c", "Mar"), track("added", "Luna")
    )
    report = update_lyrics(workspace, catalog_df, responses, "old", strict=True)
    input_counts = {"stored": 4, "already_filled": 1, "pending": 2, "not_stored": 1}
    assert report.counts == input_counts | {
        "written": 4,
        "recovered": 1,
        "inserted": 0,
        "kept": 3,
    }
    assert collect_tuples(
        workspace.lyrics.read().dropna(subset="lyrics"),
        "uri",
        "artist_names",
        "track_name",
        "lyrics",
    ) == [
        ("a", "Artist", "Song", "kept"),
        ("b", "Stored Artist", "Sol", "sol text"),
    ]

    for expected_inserts in (1, 0):
        assert (
            update_lyrics(workspace, catalog_df, responses, insert_new=True).counts[
                "inserted"
            ]
            == expected_inserts
        )
        assert workspace.lyrics.read().count() == 5


def test_backfill_without_pending_tracks_writes_nothing(
    workspace, catalog, store, responses
):
    store(track("a", lyrics=" "))
    mtimes_before = get_file_mtimes(workspace.root)
    report = update_lyrics(
        workspace,
        catalog(track("a", "Luna"), track("b", "Luna")),
        responses,
        strict=True,
    )
    assert report.counts["written"] == 0
    assert get_file_mtimes(workspace.root) == mtimes_before


def test_strict_backfill_fails_on_empty_store_or_no_recovered_lyrics(
    workspace, catalog, store, responses
):
    update_lyrics(workspace, catalog(), responses, "old")
    with pytest.raises(BackfillError, match="empty"):
        update_lyrics(workspace, catalog(), responses, "old", strict=True)

    store(track("a", lyrics=""))
    version = workspace.lyrics.current()
    with pytest.raises(BackfillError, match="recovered"):
        update_lyrics(
            workspace, catalog(track("a", "Mar")), responses, "old", strict=True
        )
    assert workspace.lyrics.current() == version


def test_merge_retries_is_idempotent(spark, workspace, store):
    store(track("a", lyrics="before"), track("b"))
    retry_rows = [
        track("a", artists=None, lyrics="after"),
        track("b"),
        track("b", lyrics="hidden"),
        track("c", lyrics="x"),
    ]
    retries_df = make_df(
        spark,
        "retry_results",
        [row.but(result_id=n, finished_at=START) for n, row in enumerate(retry_rows)],
    )
    for _ in range(2):
        assert merge_retries(workspace, retries_df).counts == {
            "written": 2,
            "applied": 1,
            "ignored": 1,
        }
        assert collect_tuples(
            workspace.lyrics.read(), "uri", "artist_names", "lyrics"
        ) == [("a", "Artist", "after"), ("b", "Artist", None)]


@pytest.mark.parametrize("finished", [0, 1, 2])
def test_interrupted_refresh_resumes_without_duplicates(
    workspace, charts, responses, monkeypatch, finished
):
    stages = ["old_catalog", "new_catalog", "lyrics"]
    charts_df = charts(
        chart_line("a", "Luna"),
        chart_line("a", dataset="new"),
        chart_line(None, "Sol", dataset="new"),
    )
    original_add = RunLog.add

    def interrupt_before_logging(self, run_id, stage, *args):
        if stage == stages[finished]:
            raise KeyboardInterrupt
        original_add(self, run_id, stage, *args)

    with monkeypatch.context() as patch, pytest.raises(KeyboardInterrupt):
        patch.setattr(RunLog, "add", interrupt_before_logging)
        refresh(workspace, charts_df, responses, run_id="week 1")
    assert workspace.lyrics.exists() == (finished == 2)

    assert (
        list(refresh(workspace, charts_df, responses, run_id="week 1"))
        == stages[finished:]
    )
    assert collect_tuples(workspace.catalog.read(), "dataset", "uri") == [
        ("new", None),
        ("old", "a"),
    ]
    assert collect_tuples(workspace.lyrics.read(), "uri", "lyrics") == [
        (None, "sol text"),
        ("a", "luna text"),
    ]
    log_entries = collect_records(workspace.run_log.read().orderBy("finished_at"))
    assert [entry.stage for entry in log_entries] == stages and all(
        entry.counts for entry in log_entries
    )


def test_ordered_export_is_sorted_by_position_across_files(
    workspace, charts, configure
):
    configure({"spark.sql.adaptive.coalescePartitions.enabled": "false"})
    lines = [
        chart_line(f"u{n}", dataset=("old", "new")[n % 2], week=n % 7)
        for n in range(300)
    ]
    exports.export_ordered_charts(workspace, charts(*lines))
    for dataset in ("old", "new"):
        files = sorted(Path(workspace.root).rglob(f"dataset={dataset}/*.parquet"))
        positions = [
            position
            for file in files
            for position in pq.ParquetFile(file).read()["position"].to_pylist()
        ]
        assert len(files) > 1 and positions == list(range(1, 151))


def test_rerun_overwrites_charts_with_lyrics_export(spark, workspace, charts):
    lyrics_df = make_df(spark, "stored_lyrics", [track("a", lyrics="text")])
    exports.export_charts_with_lyrics(
        workspace, charts(chart_line("a"), chart_line("b", week=1)), lyrics_df
    )
    exported_df = exports.export_charts_with_lyrics(
        workspace, charts(chart_line("a", week=1)), lyrics_df
    )
    assert collect_tuples(exported_df, "chart_year", "uri", "lyrics") == [
        (2023, "a", "text")
    ]
    assert all("chart_year=2023" in file for file in exported_df.inputFiles())
