"""Tests for the year-end close. All names and lyrics are synthetic."""

from __future__ import annotations

import pytest

from chartverse.cli import main
from chartverse.plans.catalog import import_catalog, update_catalog
from chartverse.plans.lyrics import import_lyrics
from chartverse.plans.year_end import close_year, fold_charts
from chartverse.schemas import FILE_KEY
from chartverse.sources.catalog_csv import CatalogCsv
from chartverse.sources.snapshots import MissingTableError
from chartverse.sources.workspace import RunLog
from tests.compare import collect_tuples
from tests.tables import chart_line, make_df, track


def make_chart_line(uri, title, dataset, source_file, week, line_no=2):
    return {
        **chart_line(uri, title, dataset=dataset, week=week, line_no=line_no),
        "source_file": source_file,
    }


CHARTS = [
    *[make_chart_line("a", "Luna", "old", "first.csv", 0)] * 2,
    make_chart_line("withdrawn", "Mar", "old", "second.csv", 1),
    make_chart_line("b", "Sol", "new", "second.csv", 1),
    *[make_chart_line("a", "Luna Nueva", "new", "third.csv", 2)] * 2,
    make_chart_line(None, "Nadie", "new", "third.csv", 2, line_no=3),
    make_chart_line("z", "Otra", "trial", "first.csv", 0),
]
CATALOG = [
    track("a", "Luna"),
    track(None, "Antes"),
    track("a", "Luna Nueva", dataset="new"),
    track("b", 'Sol,\n"Sol"', dataset="new"),
    track(None, "Nadie", dataset="new"),
    track("b", "Otra", dataset="trial"),
]
TEXTS = {
    "old": {"a": "old text", "blank": " ", "empty": "", "neither": "", None: None},
    "new": {
        "a": "new text",
        "blank": "words",
        "empty": "found",
        "neither": None,
        None: "nameless",
        "b": None,
    },
    "trial": {"neither": "elsewhere"},
}
EXPECTED_CLOSED_TABLES = {
    "charts": [("old", None), ("old", "a"), ("old", "a"), ("old", "b"), ("trial", "z")],
    "baseline": [
        (None, "nadie by artist"),
        ("a", "luna nueva by artist"),
        ("b", "sol by artist"),
    ],
    "catalog": [
        ("old", None, "Antes"),
        ("old", "a", "Luna"),
        ("old", "b", 'Sol,\n"Sol"'),
        ("trial", "b", "Otra"),
    ],
    "lyrics": [
        ("old", None, "nameless"),
        ("old", "a", "old text"),
        ("old", "b", None),
        ("old", "blank", " "),
        ("old", "empty", "found"),
        ("old", "neither", ""),
        ("trial", "neither", "elsewhere"),
    ],
}
EXPECTED_COUNTS = {
    "charts_moved": 3,
    "charts_dropped": 3,
    "baseline": 3,
    "catalog_moved": 1,
    "catalog_dropped": 2,
    "lyrics_moved": 3,
    "lyrics_dropped": 5,
}


@pytest.fixture
def year(spark, workspace):
    lyrics_rows = [
        track(uri, dataset=dataset, lyrics=text)
        for dataset, texts in TEXTS.items()
        for uri, text in texts.items()
    ]
    workspace.charts.publish(make_df(spark, "chart_rows", CHARTS))
    import_catalog(workspace, make_df(spark, "catalog_tracks", CATALOG))
    import_lyrics(workspace, make_df(spark, "stored_lyrics", lyrics_rows))
    return workspace


def read_workspace_tables(workspace):
    return {
        "charts": collect_tuples(workspace.charts.read(), "dataset", "uri"),
        "baseline": collect_tuples(workspace.baseline.read(), "uri", "search_term"),
        "catalog": collect_tuples(
            workspace.catalog.read(), "dataset", "uri", "track_name"
        ),
        "lyrics": collect_tuples(workspace.lyrics.read(), "dataset", "uri", "lyrics"),
    }


def new_is_empty(workspace):
    return [
        table.read("new").isEmpty()
        for table in (workspace.charts, workspace.catalog, workspace.lyrics)
    ]


def test_close_year_is_idempotent_and_next_year_uses_updated_baseline(spark, year):
    assert close_year(year).counts == EXPECTED_COUNTS
    assert read_workspace_tables(year) == EXPECTED_CLOSED_TABLES and all(
        new_is_empty(year)
    )

    assert close_year(year).counts == dict.fromkeys(EXPECTED_COUNTS, 0) | {
        "baseline": 3
    }
    assert read_workspace_tables(year) == EXPECTED_CLOSED_TABLES

    new_rows = [
        make_chart_line("b", "Sol", "new", "fourth.csv", 3),
        make_chart_line("c", "Rio", "new", "fourth.csv", 3, line_no=3),
    ]
    update_catalog(year, make_df(spark, "chart_rows", new_rows), "new")
    assert collect_tuples(year.catalog.read("new"), "uri") == [("c",)]

    old_partitions = [
        folder for folder in year.charts.current().folders if folder.endswith("=old")
    ]
    year.charts.upsert_groups(make_df(spark, "chart_rows", new_rows), FILE_KEY)
    main(["close-year", "--workspace", year.root], spark)
    assert set(old_partitions) < set(year.charts.current().folders)
    assert year.charts.read("old").count() == 6 and all(new_is_empty(year))


def test_close_year_produces_same_tables_after_two_interruptions(year, monkeypatch):
    original_add = RunLog.add

    def interrupt_before_logging_lyrics(self, run_id, stage, *args):
        if stage == "fold_lyrics":
            raise KeyboardInterrupt
        original_add(self, run_id, stage, *args)

    def interrupt(*_):
        raise KeyboardInterrupt

    with monkeypatch.context() as patch, pytest.raises(KeyboardInterrupt):
        patch.setattr(RunLog, "add", interrupt_before_logging_lyrics)
        close_year(year, "run")
    assert not any(new_is_empty(year))

    with monkeypatch.context() as patch, pytest.raises(KeyboardInterrupt):
        patch.setattr(CatalogCsv, "clear", interrupt)
        close_year(year, "run")
    counts = close_year(year, "run").counts
    assert read_workspace_tables(year) == EXPECTED_CLOSED_TABLES and all(
        new_is_empty(year)
    )
    assert all(
        counts[name] == count
        for name, count in EXPECTED_COUNTS.items()
        if not name.startswith("lyrics")
    )


def test_fold_charts_avoids_redundant_scans(spark, workspace, rows_read):
    old_rows = [
        make_chart_line(f"t{i}", "Luna", "old", "first.csv", 0, line_no=i)
        for i in range(300)
    ]
    new_rows = [
        make_chart_line(f"t{i}", "Sol", "new", "second.csv", 1, line_no=i)
        for i in range(300)
    ]
    workspace.charts.publish(
        make_df(spark, "chart_rows", [*old_rows, *new_rows, new_rows[0]])
    )
    assert rows_read(lambda: fold_charts(workspace)) < 3 * len(old_rows + new_rows)
    assert workspace.charts.read("old").count() == 600


def test_fold_charts_rewrites_only_loads_with_stale_files_including_null_filenames(
    spark, workspace
):
    loads = [
        [make_chart_line("kept", "Luna", "old", "first.csv", 0)],
        [
            make_chart_line("withdrawn", "Mar", "old", None, 1),
            make_chart_line("beside", "Mar", "old", "second.csv", 1),
        ],
        [make_chart_line(None, "Sol", "old", "third.csv", 2, line_no=None)] * 2,
        [make_chart_line("edited", "Mar", "new", None, 1)],
    ]
    unchanged_folders = (
        workspace.charts.publish(make_df(spark, "chart_rows", loads[0]))
        .current()
        .folders
    )
    for load in loads[1:]:
        workspace.charts.upsert_groups(make_df(spark, "chart_rows", load), FILE_KEY)
    folders_before = workspace.charts.current().folders
    fold_charts(workspace)
    assert collect_tuples(workspace.charts.read("old"), "uri") == [
        (None,),
        ("beside",),
        ("edited",),
        ("kept",),
    ]
    assert [
        folder
        for folder in workspace.charts.current().folders
        if folder in folders_before and "=old" in folder
    ] == unchanged_folders


def test_close_year_fails_before_writing_if_table_is_missing(spark, workspace):
    snapshot_before = workspace.charts.publish(
        make_df(spark, "chart_rows", CHARTS)
    ).current()
    with pytest.raises(MissingTableError, match="catalog"):
        close_year(workspace)
    assert workspace.charts.current() == snapshot_before
