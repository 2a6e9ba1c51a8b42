"""Summary statistics and data quality checks for the chart table."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import count, datediff, expr, year

from chartverse.functions.text import search_term
from chartverse.functions.times import utc_date
from chartverse.functions.totals import exact_sum_sql, try_cast_long_sql
from chartverse.operators.catalog import get_latest_lines
from chartverse.operators.keyed import semi_join
from chartverse.schemas import FILE_KEY, LINE_KEY

# Sentinel previous_rank for a track that was not in the previous week's chart.
NOT_RANKED = -1

# 2**14 registers give a standard error below 1% in 16 KB per sketch.
_SKETCH_BITS = 14


def summarize_markets(charts: DataFrame) -> DataFrame:
    """Return the file count, row count and date range per dataset and market."""
    return charts.groupBy("dataset", "market").agg(
        expr("count(DISTINCT source_file) AS file_count"),
        expr("count(*) AS row_count"),
        expr("min(chart_date) AS first_date"),
        expr("max(chart_date) AS last_date"),
    )


def summarize_files(charts: DataFrame) -> DataFrame:
    """Return row, track and stream totals per file. Bigint overflow yields null rather than failing the report."""
    return charts.groupBy(*FILE_KEY).agg(
        expr("count(*) AS row_count"),
        expr("count(DISTINCT uri) AS track_count"),
        expr(try_cast_long_sql(exact_sum_sql("streams"))).alias("total_streams"),
    )


def audit_files(charts: DataFrame) -> DataFrame:
    """Report duplicate rows, null keys and names, duplicate tracks, rank gaps and arrival delay per file."""
    line_counts = (
        charts.withColumn("unnamed", expr("artist_names IS NULL OR track_name IS NULL"))
        .groupBy(*LINE_KEY, "uri", "rank", "unnamed", "chart_date", "landed_at")
        .agg(expr("count(*) AS copies"))
    )
    file_stats = line_counts.groupBy(*FILE_KEY).agg(
        expr("count(*) AS line_count"),
        expr("sum(copies - 1) AS repeated_rows"),
        expr("count_if(uri IS NULL) AS null_uris"),
        expr("count_if(unnamed) AS unnamed_rows"),
        expr(
            "greatest(max(rank), 0) - count(DISTINCT IF(rank > 0, rank, NULL)) AS skipped_ranks"
        ),
        datediff(utc_date(F.max("landed_at")), F.max("chart_date")).alias(
            "days_to_land"
        ),
    )
    tracks = (
        charts.filter("uri IS NOT NULL")
        .groupBy(*FILE_KEY, "uri")
        .agg(expr("min(line_no) < max(line_no) AS repeated"))
    )
    duplicate_counts = tracks.filter("repeated").groupBy(*FILE_KEY).count()
    return file_stats.join(duplicate_counts, list(FILE_KEY), "left").selectExpr(
        *FILE_KEY,
        "line_count",
        "repeated_rows",
        "null_uris",
        "unnamed_rows",
        "zeroifnull(count) AS repeated_uris",
        "skipped_ranks",
        "days_to_land",
    )


def missing_weeks(charts: DataFrame) -> DataFrame:
    """Find gaps in each market's chart dates. Dates are deduplicated first to keep window partitions small."""
    weeks = (
        charts.select("market", "chart_date")
        .distinct()
        .selectExpr(
            "market",
            "lag(chart_date) OVER (PARTITION BY market ORDER BY chart_date) AS last_before",
            "chart_date AS first_after",
        )
    )
    gaps = weeks.selectExpr(
        "*", "int((datediff(first_after, last_before) - 1) DIV 7) AS missing_weeks"
    )
    return gaps.filter("missing_weeks > 0")


def find_rank_contradictions(charts: DataFrame) -> DataFrame:
    """Find entries whose published ``previous_rank`` does not match the previous week's loaded chart.

    Many mismatches in one week suggest a truncated file or a republished chart. A week is skipped if the
    previous week is not loaded. If a track is listed twice, its first line is used.
    """
    week_key = ["market", "chart_date"]
    entry_key = ["market", "chart_date", "uri"]
    entries = get_latest_lines(charts.filter("uri IS NOT NULL"), entry_key).selectExpr(
        *entry_key,
        "previous_rank",
        "lag(struct(chart_date, rank)) OVER (PARTITION BY market, uri ORDER BY chart_date) AS before",
    )
    next_weeks = charts.selectExpr(
        "market", "date_add(chart_date, 7) AS chart_date"
    ).distinct()
    rank_comparison = semi_join(entries, next_weeks, week_key).selectExpr(
        *entry_key,
        "previous_rank",
        f"IF(datediff(chart_date, before.chart_date) = 7, before.rank, {NOT_RANKED}) AS loaded_rank",
    )
    return rank_comparison.filter("previous_rank != loaded_rank")


def estimate_catalog_size(charts: DataFrame) -> DataFrame:
    """Estimate distinct track and search term counts per market and year, with subtotals and a grand total.

    Only HyperLogLog sketches are shuffled. Totals are computed by merging sketches instead of rescanning rows.
    """
    sketches = (
        charts.select(
            "market",
            year("chart_date").alias("chart_year"),
            "uri",
            search_term().alias("term"),
        )
        .groupBy("market", "chart_year")
        .agg(
            count("*").alias("rows"),
            _hll_sketch("uri").alias("tracks"),
            _hll_sketch("term").alias("terms"),
        )
    )
    return sketches.cube("market", "chart_year").agg(
        expr("sum(rows) AS row_count"),
        expr("hll_sketch_estimate(hll_union_agg(tracks)) AS approx_tracks"),
        expr("hll_sketch_estimate(hll_union_agg(terms)) AS approx_terms"),
    )


def _hll_sketch(column: str) -> Column:
    """Build a HyperLogLog sketch of ``column``, prefixing each value because the sketch ignores empty strings."""
    return expr(f"hll_sketch_agg('.' || {column}, {_SKETCH_BITS})")
