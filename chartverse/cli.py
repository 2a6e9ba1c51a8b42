"""Turn weekly music charts into a track catalog with lyrics."""

from __future__ import annotations

import argparse
import logging
from collections.abc import Callable, Sequence
from datetime import UTC, datetime, timedelta
from functools import partial
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from chartverse.operators.backfill import with_text
from chartverse.operators.cascade import CascadePolicy
from chartverse.operators.keyed import anti_join
from chartverse.plans.catalog import import_catalog, update_catalog
from chartverse.plans.charts import load_charts
from chartverse.plans.exports import export_charts_with_lyrics
from chartverse.plans.fetch import fetch_all, refetch_lyrics
from chartverse.plans.lyrics import (
    BackfillError,
    import_lyrics,
    merge_retries,
    update_lyrics,
)
from chartverse.plans.refresh import refresh
from chartverse.plans.year_end import close_year
from chartverse.queries.index import all_queries
from chartverse.reports.inspection import preview_tables, profile_tables
from chartverse.schemas import (
    DATASETS,
    ENDPOINTS,
    PAGE,
    PRIMARY_ENDPOINTS,
    SEARCH,
    TRACK_KEY,
    Responses,
)
from chartverse.session import build_session
from chartverse.sources.chart_files import read_chart_files
from chartverse.sources.providers import read_provider_settings
from chartverse.sources.sending import LiveProviders
from chartverse.sources.snapshots import MissingTableError
from chartverse.sources.tables import (
    read_responses,
    read_table,
    watch_responses,
    watch_table,
)
from chartverse.sources.workspace import Workspace
from chartverse.streaming import charts, lyrics, monitoring

MAX_PREVIEW_ROWS = 60

STREAMS = (
    "chart-files",
    "catalog",
    "catalog-from-files",
    "best-hits",
    "page-texts",
    "enrichment",
    "retries",
    "search-outcomes",
    "throttling",
    "search-pages",
)

ARGUMENTS = {
    "downloads": {
        "help": "folder with the subfolders old/ and new/ of weekly CSV files"
    },
    "dataset": {"choices": DATASETS},
    "stream": {"choices": STREAMS},
    "query": {
        "choices": all_queries(),
        "metavar": "QUERY",
        "help": "a name listed by the queries command",
    },
    "--workspace": {
        "required": True,
        "help": "folder in which the jobs keep their state",
    },
    "--data": {
        "required": True,
        "help": "folder of input tables, each named <table>.parquet",
    },
    "--dataset": {"choices": DATASETS, "help": "only this dataset"},
    "--as-dataset": {
        "choices": DATASETS,
        "help": "load a folder of any name as this dataset",
    },
    "--policy": {
        "type": CascadePolicy,
        "choices": list(CascadePolicy),
        "default": CascadePolicy.DEFAULT,
    },
    "--no-fallback": {
        "action": "store_true",
        "help": "consult the primary provider only",
    },
    "--insert-new": {
        "action": "store_true",
        "help": "also enrich tracks cataloged since the first run",
    },
    "--strict": {
        "action": "store_true",
        "help": "fail on an empty store or if nothing is recovered",
    },
    "--run-id": {"help": "repeat an id to resume that run"},
    "--providers": {
        "type": Path,
        "required": True,
        "help": "TOML file of routes and rate limits",
    },
    "--max-age-days": {
        "type": float,
        "help": "ask again where the last response is older than this",
    },
    "--interval": {
        "help": 'keep running with one batch per interval, such as "5 minutes"'
    },
    "--max-batch-bytes": {
        "type": int,
        "help": "leave the files beyond this size for the next batch",
    },
    "--output": {
        "help": "write the result to this new Parquet folder instead of showing it"
    },
}


def main(argv: Sequence[str] | None = None, spark: SparkSession | None = None) -> None:
    options = _build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(message)s")
    logging.getLogger("chartverse").setLevel(logging.INFO)
    if "workspace" in options:
        options.workspace = Workspace(spark or build_session(), options.workspace)
    elif "data" in options:
        options.workspace = Workspace.scratch(spark or build_session())
    try:
        options.run(options)
    except (MissingTableError, BackfillError) as error:
        raise SystemExit(str(error)) from error


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="chartverse", description=__doc__)
    commands = parser.add_subparsers(required=True, metavar="COMMAND")

    def add_command(
        name: str, handler: Callable[[argparse.Namespace], None], arguments: str
    ) -> None:
        command = commands.add_parser(
            name, help=handler.__doc__, description=handler.__doc__
        )
        command.set_defaults(run=handler)
        for argument in arguments.split():
            command.add_argument(argument, **ARGUMENTS[argument])

    add_command("import", _import_tables, "--workspace --data")
    add_command("load", _load_charts, "downloads --workspace --as-dataset")
    add_command("catalog", _update_catalog, "dataset --workspace")
    add_command(
        "fetch",
        _fetch_lyrics,
        "--workspace --data --providers --dataset --max-age-days",
    )
    add_command("refetch", _refetch_lyrics, "--workspace --data --providers --dataset")
    add_command(
        "lyrics",
        _lyrics,
        "--workspace --data --dataset --policy --no-fallback --insert-new --strict",
    )
    add_command(
        "refresh", _refresh, "--workspace --data --policy --no-fallback --run-id"
    )
    add_command("merge-retries", _merge_retries, "--workspace --data")
    add_command("close-year", _close_year, "--workspace --run-id")
    add_command("export", _export, "--workspace")
    add_command("inspect", _inspect, "--workspace")
    add_command(
        "stream", _run_stream, "stream --workspace --data --interval --max-batch-bytes"
    )
    add_command("query", _run_query, "query --data --output")
    add_command("queries", _list_queries, "")
    return parser


def _import_tables(options: argparse.Namespace) -> None:
    """Initialize a workspace from the chart_rows, catalog_tracks and stored_lyrics tables."""
    workspace = options.workspace
    if workspace.charts.exists() or workspace.lyrics.exists():
        raise SystemExit(f"{workspace.root} is in use; import into an empty workspace")
    import_catalog(workspace, _read_input_table(options, "catalog_tracks"))
    import_lyrics(workspace, _read_input_table(options, "stored_lyrics"))
    workspace.charts.publish(_read_input_table(options, "chart_rows").distinct())


def _load_charts(options: argparse.Namespace) -> None:
    """Validate downloaded chart files and merge them into the chart table."""
    files = read_chart_files(options.workspace.spark, options.downloads)
    if options.as_dataset:
        files = files.withColumn("dataset", lit(options.as_dataset))
    load_charts(options.workspace, files)


def _update_catalog(options: argparse.Namespace) -> None:
    """Append a dataset's unseen tracks to its catalog."""
    update_catalog(
        options.workspace,
        options.workspace.charts.read(options.dataset),
        options.dataset,
    )


def _fetch_lyrics(options: argparse.Namespace) -> None:
    """Fetch provider responses for tracks without lyrics until no requests are pending."""
    workspace = options.workspace
    tracks = workspace.catalog.read(options.dataset)
    if workspace.lyrics.exists():
        tracks = anti_join(tracks, with_text(workspace.lyrics.read()), TRACK_KEY)
    cutoff = (
        None
        if options.max_age_days is None
        else datetime.now(UTC) - timedelta(options.max_age_days)
    )
    fetch_all(workspace, tracks, options.data, _providers(options), cutoff)


def _refetch_lyrics(options: argparse.Namespace) -> None:
    """Refetch responses for tracks without lyrics into a new data folder and merge any lyrics found."""
    catalog = options.workspace.catalog.read(options.dataset)
    refetch_lyrics(options.workspace, catalog, options.data, _providers(options))


def _lyrics(options: argparse.Namespace) -> None:
    """Enrich the catalog from the landed responses, or backfill stored tracks that have no lyrics."""
    update_lyrics(
        options.workspace,
        options.workspace.catalog.read(options.dataset),
        _load_responses(options),
        options.dataset,
        policy=options.policy,
        insert_new=options.insert_new,
        strict=options.strict,
    )


def _refresh(options: argparse.Namespace) -> None:
    """Update both catalogs and both lyrics stores from the chart table."""
    chart_rows = options.workspace.charts.read()
    refresh(
        options.workspace,
        chart_rows,
        _load_responses(options),
        run_id=options.run_id,
        policy=options.policy,
    )


def _merge_retries(options: argparse.Namespace) -> None:
    """Merge the retry_results table into the lyrics stores."""
    merge_retries(options.workspace, _read_input_table(options, "retry_results"))


def _close_year(options: argparse.Namespace) -> None:
    """Merge the new charts, catalog and lyrics into the old ones, rebuild the baseline and clear the new dataset."""
    close_year(options.workspace, options.run_id)


def _export(options: argparse.Namespace) -> None:
    """Write every chart entry with its lyrics to the charts_with_lyrics table."""
    workspace = options.workspace
    export_charts_with_lyrics(
        workspace, workspace.charts.read(), workspace.lyrics.read()
    )


def _inspect(options: argparse.Namespace) -> None:
    """Profile and preview the baseline, the catalogs and the lyrics stores."""
    workspace = options.workspace
    stored_tables = {
        "baseline": workspace.baseline,
        "catalog": workspace.catalog,
        "lyrics": workspace.lyrics,
    }
    tables = {
        name: table.read() for name, table in stored_tables.items() if table.exists()
    }
    if not tables:
        raise SystemExit(f"nothing is stored in {workspace.root} yet")
    profile_tables(tables).show(MAX_PREVIEW_ROWS)
    for name, df in tables.items():
        preview_tables({name: df}).show(MAX_PREVIEW_ROWS)


def _run_stream(options: argparse.Namespace) -> None:
    """Process the files that have arrived in the data folder since this stream last ran."""
    workspace = options.workspace
    spark = options.workspace.spark
    data_dir = options.data
    table_stream = partial(
        watch_table, spark, data_dir, max_batch_bytes=options.max_batch_bytes
    )
    response_streams = partial(
        watch_responses, spark, data_dir, max_batch_bytes=options.max_batch_bytes
    )
    match options.stream:
        case "chart-files":
            stream = charts.ingest_arriving_files(
                workspace, data_dir, options.max_batch_bytes
            )
        case "catalog":
            stream = charts.extend_catalog(workspace, table_stream("chart_rows"))
        case "catalog-from-files":
            stream = charts.catalog_arriving_files(
                workspace, data_dir, options.max_batch_bytes
            )
        case "best-hits":
            stream = lyrics.track_best_hits(workspace, table_stream(SEARCH.table))
        case "page-texts":
            stream = lyrics.track_page_texts(workspace, table_stream(PAGE.table))
        case "enrichment":
            stream = lyrics.enrich_incrementally(
                workspace, workspace.catalog.read(), response_streams()
            )
        case "retries":
            stream = lyrics.fill_from_retries(
                workspace, workspace.lyrics.read(), table_stream("retry_results")
            )
        case "search-outcomes":
            stream = monitoring.count_search_outcomes(
                workspace, table_stream(SEARCH.table)
            )
        case "throttling":
            stream = monitoring.track_throttling(workspace, response_streams())
        case "search-pages":
            stream = monitoring.pair_searches_with_pages(
                workspace, table_stream(SEARCH.table), table_stream(PAGE.table)
            )
    if options.interval:
        stream.start(options.interval).awaitTermination()
    else:
        stream.catch_up()


def _run_query(options: argparse.Namespace) -> None:
    """Run one named query over the input tables."""
    result = all_queries()[options.query](options.workspace.spark, options.data)
    if options.output:
        result.write.parquet(options.output)
    else:
        result.show(MAX_PREVIEW_ROWS)


def _list_queries(_options: argparse.Namespace) -> None:
    """List the named queries."""
    for name, query in all_queries().items():
        print(f"{name:30} {query.__doc__}")


def _read_input_table(options: argparse.Namespace, name: str) -> DataFrame:
    return read_table(options.workspace.spark, options.data, name)


def _providers(options: argparse.Namespace) -> LiveProviders:
    return LiveProviders(
        *read_provider_settings(options.providers.read_text(encoding="utf-8"))
    )


def _load_responses(options: argparse.Namespace) -> Responses:
    endpoints = PRIMARY_ENDPOINTS if options.no_fallback else ENDPOINTS
    return read_responses(options.workspace.spark, options.data, endpoints)
