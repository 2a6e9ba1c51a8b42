"""Load, store, export and audit the weekly charts."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from chartverse.operators.charts import validate_files, rejected_lines
from chartverse.operators.frames import union_by_name
from chartverse.operators.keyed import flag_existing_keys
from chartverse.plans.charts import read_dataset_charts, load_charts
from chartverse.plans.exports import export_ordered_charts
from chartverse.reports import charts as reports
from chartverse.schemas import DATASETS, FILE_KEY
from chartverse.sources.chart_files import read_chart_files, unpack_chart_files
from chartverse.sources.tables import read_table, read_tables
from chartverse.sources.workspace import Workspace


def load_downloads(spark: SparkSession, data_dir: str) -> Workspace:
    """Unpack the archived downloads into their dataset directories and load them into a scratch workspace."""
    workspace = Workspace.scratch(spark)
    downloads_dir = workspace.path("downloads")
    unpack_chart_files(read_table(spark, data_dir, "chart_files"), downloads_dir)
    load_charts(workspace, read_chart_files(spark, downloads_dir))
    return workspace


def ingest_chart_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest raw chart CSV files with varying schemas into one typed table."""
    return load_downloads(spark, data_dir).charts.read().drop("landed_at")


def chart_file_rejects(spark: SparkSession, data_dir: str) -> DataFrame:
    """List every rejected chart file and line with its rejection reason."""
    rejects = rejected_lines(validate_files(read_table(spark, data_dir, "chart_files")))
    return Workspace.scratch(spark).quarantine.publish(rejects).read().drop("raw")


def merge_chart_downloads(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge the downloads into the chart table and report whether each file was added, replaced or kept."""
    existing_charts, files = read_tables(spark, data_dir, "chart_rows", "chart_files")
    workspace = Workspace.scratch(spark)
    load_charts(workspace, files, onto=existing_charts.distinct())

    summary = reports.summarize_files(workspace.charts.read())
    summary = flag_existing_keys(
        summary, existing_charts.select(*FILE_KEY).distinct(), FILE_KEY, "was_loaded"
    )
    summary = flag_existing_keys(
        summary,
        workspace.ledger.read().filter("loaded_rows > 0"),
        FILE_KEY,
        "downloaded",
    )
    return summary.selectExpr(
        *FILE_KEY,
        "CASE WHEN NOT downloaded THEN 'kept' WHEN was_loaded THEN 'replaced' ELSE 'added' END AS action",
        "row_count",
        "track_count",
        "total_streams",
    )


def route_datasets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Partition the charts by dataset, read each dataset by name and summarize its markets."""
    workspace = Workspace.scratch(spark)
    workspace.charts.publish(read_table(spark, data_dir, "chart_rows"))
    return reports.summarize_markets(
        union_by_name(read_dataset_charts(workspace, dataset) for dataset in DATASETS)
    )


def export_charts_newest_first(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export each dataset's chart lines globally sorted by file name descending, then line number."""
    return export_ordered_charts(
        Workspace.scratch(spark), read_table(spark, data_dir, "chart_rows")
    )


def chart_file_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check each loaded file for duplicate loads and tracks, rank gaps, missing names and late arrival."""
    return reports.audit_files(read_table(spark, data_dir, "chart_rows"))


def missing_chart_weeks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the gaps in each market's weekly charts, so that the missing files can be downloaded."""
    return reports.missing_weeks(read_table(spark, data_dir, "chart_rows"))


def chart_rank_contradictions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find entries whose published previous rank does not match the previous week's loaded chart."""
    return reports.find_rank_contradictions(read_table(spark, data_dir, "chart_rows"))


def approx_catalog_size(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct tracks and terms per market and year, to size a catalog and its request quota."""
    return reports.estimate_catalog_size(read_table(spark, data_dir, "chart_rows"))
