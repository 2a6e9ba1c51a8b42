"""Tests for multi-table queries when a single input table is empty or incomplete."""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor

import pytest

from chartverse.plans.lyrics import BackfillError, import_lyrics, update_lyrics
from chartverse.queries.index import all_queries
from chartverse.sources.tables import read_responses, read_table
from tests.compare import assert_same_rows
from tests.model import expected
from tests.model.facts import Facts
from tests.tables import make_df, make_edge_case_tables, track, write_tables

QUERIES_BY_INPUT_TABLE = {
    "stored_lyrics": (
        "backfill_lyrics backfill_with_new_tracks weekly_refresh merge_retry_results run_counts retry_worklist"
        " store_integrity export_charts_with_lyrics stream_retry_merge refetch_missing_lyrics"
    ),
    "catalog_tracks": "backfill_lyrics weekly_refresh append_catalog run_counts store_integrity",
    "chart_rows": "weekly_refresh append_catalog run_counts track_chart_facts",
    "search_responses": "enrich_catalog backfill_lyrics request_worklist",
    "page_responses": "enrich_catalog backfill_lyrics request_worklist",
    "fallback_search": "enrich_catalog request_worklist",
    "fallback_text": "enrich_catalog request_worklist",
    "retry_results": "merge_retry_results stream_retry_merge",
}


def assert_matches_reference(spark, data_dir, query_names):
    with ThreadPoolExecutor(6) as pool:
        results = list(
            pool.map(
                lambda name: all_queries()[name](spark, data_dir).toArrow(), query_names
            )
        )
    for name, result in zip(query_names, results):
        assert_same_rows(
            result.to_pylist(),
            getattr(expected, name)(Facts(data_dir)),
            result.column_names,
        )


@pytest.mark.parametrize("table", QUERIES_BY_INPUT_TABLE)
def test_queries_handle_one_empty_input_table(spark, tmp_path, table):
    assert_matches_reference(
        spark,
        write_tables(tmp_path, **make_edge_case_tables() | {table: []}),
        QUERIES_BY_INPUT_TABLE[table].split(),
    )


def test_backfill_skips_datasets_missing_from_store(spark, tmp_path):
    tables = make_edge_case_tables()
    tables["stored_lyrics"] = [
        row for row in tables["stored_lyrics"] if row.dataset == "old"
    ]
    tables["catalog_tracks"].append(track("stray", "Luna", dataset="other"))
    assert_matches_reference(
        spark,
        write_tables(tmp_path, **tables),
        ["backfill_lyrics", "backfill_with_new_tracks"],
    )


def test_strict_backfill_fails_on_imported_empty_store(spark, workspace, odd_dir):
    import_lyrics(workspace, make_df(spark, "stored_lyrics", []))
    catalog_df = read_table(spark, odd_dir, "catalog_tracks")
    with pytest.raises(BackfillError, match="is empty"):
        update_lyrics(
            workspace, catalog_df, read_responses(spark, odd_dir), strict=True
        )
