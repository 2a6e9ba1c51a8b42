"""Build the track catalog, derive its search terms and validate it against the charts."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from chartverse.functions.text import (
    main_artist,
    simplify_title,
    strip_brackets,
    strip_parentheses,
    title_stem,
)
from chartverse.operators.catalog import with_search_term
from chartverse.operators.keyed import flag_existing_keys
from chartverse.plans.catalog import import_catalog, update_catalog
from chartverse.plans.charts import read_dataset_charts
from chartverse.queries.charts import load_downloads
from chartverse.reports import coverage, history, stores
from chartverse.schemas import DATASETS, TRACK_KEY, TRACK_NAMES
from chartverse.sources.tables import read_table, read_tables
from chartverse.sources.workspace import Workspace


def build_old_catalog(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the baseline by deduplicating the old charts to one row per track, with its search term."""
    workspace = Workspace.scratch(spark)
    update_catalog(workspace, read_table(spark, data_dir, "chart_rows"), "old")
    return workspace.baseline.read().drop("dataset")


def build_new_catalog(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the catalog of tracks that first charted in the new period."""
    charts = read_table(spark, data_dir, "chart_rows")
    workspace = Workspace.scratch(spark)
    for dataset in DATASETS:
        update_catalog(workspace, charts, dataset)
    return workspace.catalog.read("new").drop("dataset")


def catalog_from_chart_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the catalogs for both datasets from directories of raw weekly CSV files."""
    workspace = load_downloads(spark, data_dir)
    for dataset in DATASETS:
        update_catalog(workspace, read_dataset_charts(workspace, dataset), dataset)
    return workspace.catalog.read()


def append_catalog(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rerun the catalog job on the existing catalog and flag the appended tracks."""
    charts, existing_tracks = read_tables(
        spark, data_dir, "chart_rows", "catalog_tracks"
    )
    workspace = Workspace.scratch(spark)
    import_catalog(workspace, existing_tracks)
    for dataset in DATASETS:
        update_catalog(workspace, charts, dataset)
    tracks = flag_existing_keys(
        workspace.catalog.read(), existing_tracks, TRACK_KEY, "existed"
    )
    return tracks.selectExpr("* EXCEPT (existed)", "NOT existed AS appended")


def catalog_csv_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the catalog as CSV with a header and read it back with empty fields as null, as other tools do."""
    workspace = Workspace.scratch(spark)
    import_catalog(workspace, read_table(spark, data_dir, "catalog_tracks"))
    return workspace.catalog.read(empty_as_null=True)


def simplify_titles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the output of each search normalization step for every distinct charted title."""
    return (
        read_table(spark, data_dir, "chart_rows")
        .select("track_name")
        .dropna()
        .distinct()
        .withColumn("stem", title_stem("track_name"))
        .withColumn("without_parens", strip_parentheses("stem"))
        .withColumn("title", strip_brackets("without_parens"))
        .withColumn("title_again", simplify_title("title"))
    )


def search_terms(spark: SparkSession, data_dir: str) -> DataFrame:
    """Derive the main artist and search term for each distinct artist and title pair in the charts."""
    name_variants = (
        read_table(spark, data_dir, "chart_rows").select(*TRACK_NAMES).distinct()
    )
    return with_search_term(
        name_variants.withColumn("main_artist", main_artist("artist_names"))
    )


def shared_search_terms(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find search terms and title-only queries shared by multiple tracks, which all get the same match."""
    return stores.shared_queries(read_table(spark, data_dir, "catalog_tracks"))


def catalog_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find catalog rows with stale names and flag whether their search term would change."""
    return stores.catalog_drift(
        *read_tables(spark, data_dir, "chart_rows", "catalog_tracks")
    )


def track_name_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the change history of each track's title and artists, which the catalog does not retain."""
    return history.track_name_history(read_table(spark, data_dir, "chart_rows"))


def track_chart_facts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each catalog track's chart metrics and the release date of its matched song."""
    return coverage.track_facts(
        *read_tables(
            spark, data_dir, "chart_rows", "catalog_tracks", "search_responses"
        )
    )
