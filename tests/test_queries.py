"""End-to-end tests for every query on sample, edge-case and empty data, plus edge cases with large-table plans."""

from __future__ import annotations

import importlib.util
import inspect
from collections import Counter
from concurrent.futures import ThreadPoolExecutor
from datetime import UTC, datetime
from functools import cache
from itertools import pairwise, product

import duckdb
import pytest

from chartverse.operators.responses import PAYLOAD_SHUFFLE_SETTING
from chartverse.queries.index import all_queries
from chartverse.schemas import TABLE_SCHEMAS
from tests.compare import assert_same_rows
from tests.model import expected, values
from tests.model.facts import (
    KINDS,
    EMPTY_ROW,
    Facts,
    RefetchedFacts,
    Row,
    group,
    non_null_values,
    first_by_key,
    with_term,
)
from tests.tables import make_edge_case_tables, write_tables

QUERIES = all_queries()
EXACT_MATCH_QUERIES = [
    name for name in QUERIES if inspect.isfunction(getattr(expected, name, None))
]
HOLDOUT_START = datetime(2023, 1, 1, tzinfo=UTC)

pytestmark = pytest.mark.parametrize("tables", ["sample", "odd", "large", "empty"])
read_facts = cache(Facts)


def query(*names):
    return pytest.mark.parametrize("name", names)


def stated_sql(name):
    """Return the query's reference SQL from its sibling `_sql` module, or None if it has none."""
    module_name = f"{QUERIES[name].__module__}_sql"
    return importlib.util.find_spec(module_name) and getattr(
        importlib.import_module(module_name), f"{name.upper()}_SQL", None
    )


@pytest.fixture(scope="module")
def large_spark(spark):
    """Return a session that forces large-table query plans and uses non-default SQL settings."""
    session = spark.newSession()
    session.conf.set(PAYLOAD_SHUFFLE_SETTING, 0)
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", -1)
    session.conf.set("spark.sql.adaptive.coalescePartitions.enabled", False)
    session.conf.set("spark.sql.shuffle.partitions", 3)
    session.conf.set("spark.sql.ansi.enabled", False)
    return session


@pytest.fixture(scope="module")
def large_dir(tmp_path_factory):
    return write_tables(
        tmp_path_factory.mktemp("large"), **make_edge_case_tables(seed=1)
    )


@pytest.fixture(scope="module")
def runs(request, spark, large_spark):
    """Run the selected queries concurrently, since planning dominates the runtime on tables this small."""

    def run_query(name, tables, data_dir):
        return QUERIES[name](
            large_spark if tables == "large" else spark, data_dir
        ).toArrow()

    selected_params = [
        item.callspec.params
        for item in request.session.items
        if item.module is request.module
    ]
    with ThreadPoolExecutor(6) as pool:
        yield {
            (name, tables): pool.submit(
                run_query, name, tables, request.getfixturevalue(f"{tables}_dir")
            )
            for name, tables in dict.fromkeys(
                (params["name"], params["tables"]) for params in selected_params
            )
        }
        pool.shutdown(cancel_futures=True)


@pytest.fixture
def result(runs, name, tables):
    return runs[name, tables].result()


@pytest.fixture
def rows(result):
    return [Row(row) for row in result.to_pylist()]


@pytest.fixture
def facts(request, tables):
    return read_facts(request.getfixturevalue(f"{tables}_dir"))


@query(*EXACT_MATCH_QUERIES)
def test_matches_reference_implementation(name, result, rows, facts):
    assert_same_rows(rows, getattr(expected, name)(facts), result.column_names)


@query(*filter(stated_sql, QUERIES))
def test_matches_reference_sql(name, result, rows, facts):
    with duckdb.connect() as conn:
        for table in TABLE_SCHEMAS:
            conn.read_parquet(f"{facts.data_dir}/{table}.parquet").create_view(table)
        sql_result = conn.sql(stated_sql(name))
        assert sql_result.columns == result.column_names
        assert_same_rows(
            rows,
            [dict(zip(sql_result.columns, row)) for row in sql_result.fetchall()],
            sql_result.columns,
        )


@query("fetch_and_land_responses")
def test_fetches_only_worklist_and_records_each_attempt_with_backoff(
    result, rows, facts
):
    refetched_facts = RefetchedFacts(facts.data_dir)
    expected_rows = []
    for request in expected.request_worklist(facts):
        responses = list(refetched_facts.attempts(request.kind, request.request_key))
        delays = [
            min(max(min_delay, response.retry_after or 0), 900)
            for min_delay, response in zip((5, 10, 20), responses[:-1])
        ]
        for attempt, (response, delay) in enumerate(zip(responses, [*delays, None]), 1):
            expected_rows.append(
                request.but(
                    attempt=attempt,
                    status=response.status,
                    payload=response.payload,
                    pause_seconds=delay,
                )
            )
    assert result.column_names == [
        "kind",
        "request_key",
        "attempt",
        "status",
        "payload",
        "pause_seconds",
    ]
    assert_same_rows(rows, expected_rows, result.column_names)


@query("approx_catalog_size")
def test_catalog_size_is_within_five_percent(rows, facts):
    cube_rows = [
        with_term(line).but(market=market, chart_year=year)
        for line in facts.table("chart_rows")
        for market, year in product([line.market, None], [line.chart_date.year, None])
    ]
    groups = group(cube_rows, "market", "chart_year")
    assert_same_rows(
        rows,
        [g[0].but(row_count=len(g)) for g in groups.values()],
        ["market", "chart_year", "row_count"],
    )
    for row, (estimate_col, source_col) in product(
        rows, [("approx_tracks", "uri"), ("approx_terms", "search_term")]
    ):
        exact_count = len(
            set(non_null_values(groups[row.market, row.chart_year], source_col))
        )
        assert abs(row[estimate_col] - exact_count) <= max(3, 0.05 * exact_count)


@query("approx_hot_requests")
def test_hot_requests_are_keys_with_at_least_half_a_percent_of_rows(
    result, rows, facts
):
    expected_rows = [
        Row(
            kind=kind,
            request_key=key,
            approx_rows=count,
            table_rows=len(facts.table(table)),
        )
        for kind, (table, column, _) in KINDS.items()
        for key, count in Counter(non_null_values(facts.table(table), column)).items()
        if count * 200 >= len(facts.table(table))
    ]
    assert_same_rows(rows, expected_rows, result.column_names)


@query("approx_lyrics_lengths")
def test_length_quantiles_are_within_one_percent(rows, facts):
    rows_by_source = group(expected.publish_lyrics_snapshot(facts), "lyrics_source")
    assert len(rows) == len(rows_by_source)
    for row in rows:
        lengths = [len(record.lyrics) for record in rows_by_source[row.lyrics_source]]
        assert (row.texts, row.min_length, row.max_length) == (
            len(lengths),
            min(lengths),
            max(lengths),
        )
        for quantile, estimate in {0.05: row.p05, 0.5: row.p50, 0.95: row.p95}.items():
            assert estimate in lengths
            assert sum(length <= estimate for length in lengths) >= (
                quantile - 0.01
            ) * len(lengths)
            assert sum(length < estimate for length in lengths) <= (
                quantile + 0.01
            ) * len(lengths)


@query("fuzzy_match_unmatched")
def test_fuzzy_matches_have_high_recall_and_no_false_positives(rows, facts):
    unmatched_terms = set(non_null_values(facts.catalog.values(), "search_term")) - set(
        non_null_values(expected.best_hits(facts), "query")
    )
    songs = [
        song
        for song in expected.song_directory(facts)
        if None not in (song.title, song.artist_names)
    ]
    pairs = product(
        [(term, values.grams(values.strip_accents(term))) for term in unmatched_terms],
        [
            (
                song,
                values.grams(
                    values.strip_accents(f"{song.title} by {song.artist_names}")
                ),
            )
            for song in songs
        ],
    )
    scored_pairs = (
        (term, song.id, song.url, values.jaccard(left, right))
        for (term, left), (song, right) in pairs
    )
    expected_matches = {pair for pair in scored_pairs if pair[-1] >= 0.7}
    actual_matches = [tuple(row.values()) for row in rows]
    assert (
        len(set(actual_matches)) == len(actual_matches) >= 0.95 * len(expected_matches)
    )
    assert set(actual_matches) <= expected_matches


def assert_min_auc(rows, label_col, min_auc):
    rows_by_label = group(rows, label_col)
    pairs = list(
        product(
            non_null_values(rows_by_label[True], "score"),
            non_null_values(rows_by_label[False], "score"),
        )
    )
    assert (
        sum((pos > neg) + (pos == neg) / 2 for pos, neg in pairs) / len(pairs)
        >= min_auc
    )


@query("learned_hit_match")
def test_hit_scores_meet_min_auc_on_holdout(tables, rows, facts):
    holdout_reviews = [
        review
        for review in facts.table("match_reviews")
        if review.reviewed_at >= HOLDOUT_START
    ]
    assert_same_rows(rows, holdout_reviews, ["review_id", "query", "url", "is_match"])
    assert all(0 <= row.score <= 1 for row in rows)
    assert len(group(rows, "query", "url", "score")) == len(group(rows, "query", "url"))
    if tables == "sample":
        assert_min_auc(rows, "is_match", 0.85)


@query("learned_best_hit")
def test_ranking_selects_confirmed_holdout_matches(tables, rows, facts):
    hits = [
        hit
        for hit in expected.flatten_search_hits(facts)
        if hit.verdict != "incomplete"
    ]
    assert_same_rows(
        rows,
        [g[0].but(candidates=len(g)) for g in group(hits, "query").values()],
        ["query", "candidates"],
    )
    assert (
        group(rows, "query", "hit_idx", "url").keys()
        <= group(hits, "query", "hit_idx", "url").keys()
    )
    if tables == "sample":
        positive_reviews = [
            r
            for r in facts.table("match_reviews")
            if r.is_match and r.reviewed_at >= HOLDOUT_START
        ]
        true_matches = (
            group(positive_reviews, "query", "url").keys()
            & group(hits, "query", "url").keys()
        )
        assert sum((row.query, row.url) in true_matches for row in rows) >= 0.85 * len(
            {query for query, _ in true_matches}
        )


@query("learned_retry_success")
def test_retry_scores_meet_min_auc_on_holdout(tables, rows, facts):
    examples = [
        fetch.but(
            page_state=values.page(fetch)[0],
            next_has_text=bool(values.page(next_fetch)[1]) if next_fetch else None,
        )
        for fetches in facts.fetches("page").values()
        for fetch, next_fetch in pairwise([*fetches, EMPTY_ROW])
        if fetch.fetched_at >= HOLDOUT_START and not values.page(fetch)[1]
    ]
    assert_same_rows(
        rows, examples, ["response_id", "url", "page_state", "next_has_text"]
    )
    assert all(0 <= row.score <= 1 for row in rows)
    if tables == "sample":
        assert_min_auc(rows, "next_has_text", 0.65)


@query("learned_lyrics_blocks")
def test_predicted_lyrics_match_holdout_lyrics(tables, rows, facts):
    pages = [
        page
        for page in expected.page_text(facts)
        if page.status == 200 and page.fetched_at >= HOLDOUT_START
    ]
    assert_same_rows(rows, pages, ["url", "page_state"])
    if tables == "sample":
        predictions = first_by_key(rows, "url")
        text_pages = group(pages, "page_state")["text"]
        matches = [
            "".join((predictions[page.url].predicted_lyrics or "").split())
            == "".join(page.lyrics.split())
            for page in text_pages
        ]
        assert sum(matches) >= 0.9 * len(text_pages)
