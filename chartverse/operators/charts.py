"""Validate raw chart files and parse their lines into typed rows."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, expr

from chartverse.functions.formats import csv_fields
from chartverse.operators.frames import with_expensive_column
from chartverse.schemas import (
    CHART_FIELDS,
    DATASETS,
    FILE_KEY,
    LINE_KEY,
    validate_dataset,
)

FILE_NAME_PATTERN = (
    r"^regional-([a-z0-9]+)-weekly-((?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2})\.csv\z"
)
REQUIRED_FIELDS = ("uri", "artist_names", "track_name")
FILE_LEVEL_LINE_NO = 0

_LINES = r"split(replace(content, '\r\n', '\n'), '\n')"
_LINES_PER_CHUNK = 1000
_FIRST_LINE = r"regexp_replace(split(content, '\r?\n', 2)[0], r'^\x{FEFF}', '')"
_NUMBER_FIELDS = [
    name for name, data_type in CHART_FIELDS.items() if data_type != "string"
]


def select_dataset(df: DataFrame, dataset: str) -> DataFrame:
    """Filter to the ``old`` or ``new`` dataset; any other name raises an error."""
    return df.filter(col("dataset") == validate_dataset(dataset))


def deduplicate_lines(charts_df: DataFrame, *columns: str) -> DataFrame:
    """Drop duplicates from repeated loads, reading only the line key and ``columns``."""
    return charts_df.selectExpr(*LINE_KEY, *columns).distinct()


def validate_files(files_df: DataFrame) -> DataFrame:
    """Validate every file and line.

    A rejected file produces one row with ``line_no`` 0. Other files produce one row per non-empty line, including
    the header. ``reason`` is null for valid rows, and ``raw`` holds the original text.
    """
    lines_df = _split_lines(_validate_headers(files_df)).filter(
        "file_reason IS NOT NULL OR raw != ''"
    )
    parsed_df = with_expensive_column(
        lines_df, "fields", csv_fields(expr("IF(offset > 0, raw, NULL)"))
    )

    raw_fields = ", ".join(f"get(fields, {name}_at) AS {name}" for name in CHART_FIELDS)
    has_invalid_number = " OR ".join(
        rf"cell.{name} IS NOT NULL AND (cell.{name} NOT RLIKE r'^-?[0-9]+\z' OR {name} IS NULL)"
        for name in _NUMBER_FIELDS
    )
    typed_df = parsed_df.selectExpr("*", f"struct({raw_fields}) AS cell").selectExpr(
        "*",
        *(
            f"try_cast(cell.{name} AS {data_type}) AS {name}"
            for name, data_type in CHART_FIELDS.items()
        ),
    )
    return typed_df.selectExpr(
        *FILE_KEY,
        f"IF(file_reason IS NULL, offset + 1, {FILE_LEVEL_LINE_NO}) AS line_no",
        "market",
        "chart_date",
        *CHART_FIELDS,
        "landed_at",
        f"""CASE
            WHEN offset = 0 THEN file_reason
            WHEN fields IS NULL OR size(fields) != field_count THEN 'malformed'
            WHEN {has_invalid_number} THEN 'bad_number'
        END AS reason""",
        "raw",
    )


def get_valid_lines(validated_df: DataFrame) -> DataFrame:
    """Return the valid, typed chart rows from the output of ``validate_files``."""
    return validated_df.filter("reason IS NULL AND line_no > 1").drop("reason", "raw")


def rejected_lines(validated_df: DataFrame) -> DataFrame:
    """Return the rejected files and lines with their rejection reason and raw text."""
    return validated_df.filter("reason IS NOT NULL").selectExpr(
        *LINE_KEY, "reason", "raw"
    )


def build_load_summary(validated_df: DataFrame) -> DataFrame:
    """Return one row per file with any file-level rejection reason and its loaded and rejected line counts."""
    return validated_df.groupBy(*FILE_KEY).agg(
        expr(
            f"max(reason) FILTER (WHERE line_no = {FILE_LEVEL_LINE_NO}) AS file_reason"
        ),
        expr("count_if(line_no > 1 AND reason IS NULL) AS loaded_rows"),
        expr("count_if(line_no > 1 AND reason IS NOT NULL) AS rejected_lines"),
    )


def _validate_headers(files_df: DataFrame) -> DataFrame:
    """Parse and validate each file's name and header. ``<field>_at`` is the field's index, or -1 if missing."""
    parsed_df = with_expensive_column(
        files_df, "header", csv_fields(expr(_FIRST_LINE))
    ).selectExpr(
        "*",
        f"regexp_extract(source_file, r'{FILE_NAME_PATTERN}', 1) AS market",
        f"try_cast(regexp_extract(source_file, r'{FILE_NAME_PATTERN}', 2) AS date) AS chart_date",
    )
    has_missing_field = " OR ".join(
        f"array_position(header, '{name}') = 0" for name in REQUIRED_FIELDS
    )
    return parsed_df.selectExpr(
        *FILE_KEY,
        "landed_at",
        "market",
        "chart_date",
        "content",
        "size(header) AS field_count",
        *(
            f"int(array_position(header, '{name}')) - 1 AS {name}_at"
            for name in CHART_FIELDS
        ),
        f"""CASE
            WHEN dataset NOT IN {DATASETS} THEN 'bad_dataset'
            WHEN chart_date IS NULL THEN 'bad_name'
            WHEN content IS NULL OR content = '' THEN 'empty'
            WHEN header IS NULL OR header != array_distinct(header) OR {has_missing_field} THEN 'bad_header'
        END AS file_reason""",
    )


def _split_lines(files_df: DataFrame) -> DataFrame:
    """Explode ``content`` into one row per ``raw`` line with its ``offset``. Rejected files are not split.

    Lines are shuffled in chunks, which both coalesces small files and distributes large ones across tasks.
    """
    line_arrays_df = files_df.selectExpr(
        "* EXCEPT (content)",
        f"IF(file_reason IS NULL, {_LINES}, array(content)) AS lines",
    )
    starts_expr = f"sequence(1, size(lines), {_LINES_PER_CHUNK})"
    slices_expr = (
        f"transform({starts_expr}, start -> slice(lines, start, {_LINES_PER_CHUNK}))"
    )
    chunks_df = line_arrays_df.selectExpr(
        "* EXCEPT (lines)", f"posexplode({slices_expr}) AS (number, chunk)"
    )
    return (
        chunks_df.hint("rebalance")
        .selectExpr("* EXCEPT (chunk)", "posexplode(chunk) AS (in_chunk, raw)")
        .withColumn("offset", expr(f"number * {_LINES_PER_CHUNK} + in_chunk"))
    )
