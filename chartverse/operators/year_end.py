"""Select the rows of the ``new`` period to archive into the ``old`` history at year end.

Only the rows to write are returned, with ``dataset`` already set to ``old``. The history is far larger than one
period, so only its key columns are read. Rows of other datasets are ignored, and URI comparison is null-safe.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, expr, lit

from chartverse.operators.charts import select_dataset
from chartverse.operators.keyed import anti_join, semi_join, lookup_join
from chartverse.schemas import DATASETS, FILE_KEY

_HAS_TEXT = "coalesce(lyrics != '', false)"


def compute_file_stats(charts: DataFrame) -> DataFrame:
    """Compute each chart file's ``row_count``, distinct ``lines`` and whether a new version has ``replaced`` it.

    The result includes the ``folder_no`` in which the file's rows are stored.
    """
    grouped = charts.filter(col("dataset").isin(*DATASETS)).groupBy(
        *FILE_KEY, "folder_no"
    )
    counts = grouped.agg(
        expr("count(*) AS row_count"), expr("count(DISTINCT line_no) AS lines")
    )
    return counts.selectExpr(
        "*",
        "dataset = 'old' AND count(*) OVER (PARTITION BY source_file) > 1 AS replaced",
    )


def get_outdated_files(file_stats: DataFrame) -> DataFrame:
    """Return the old files whose stored rows are superseded by those of ``get_lines_to_archive``."""
    return select_dataset(file_stats, "old").filter("replaced OR row_count > lines")


def get_lines_to_archive(charts: DataFrame, file_stats: DataFrame) -> DataFrame:
    """Return the deduplicated lines of new files and of old files that have duplicates and are not replaced.

    Only files with duplicate rows are shuffled for deduplication.
    """
    files_with_duplicates = file_stats.filter("row_count > lines AND NOT replaced")
    unique_lines = anti_join(
        select_dataset(charts, "new"), files_with_duplicates, FILE_KEY
    )
    return _mark_as_old_dataset(
        unique_lines.unionByName(
            semi_join(charts, files_with_duplicates, FILE_KEY).distinct()
        )
    )


def get_tracks_to_archive(catalog: DataFrame) -> DataFrame:
    """Return the new catalog rows whose URI is not in the old catalog."""
    return _mark_as_old_dataset(
        anti_join(
            select_dataset(catalog, "new"), select_dataset(catalog, "old"), ["uri"]
        )
    )


def moving_lyrics(lyrics: DataFrame) -> DataFrame:
    """Return new rows whose URI is not in the history or that backfill missing text. Whitespace counts as text."""
    history = select_dataset(lyrics, "old").selectExpr("uri", f"{_HAS_TEXT} AS _filled")
    joined = lookup_join(select_dataset(lyrics, "new"), history, ["uri"])
    return _mark_as_old_dataset(
        joined.filter(f"_filled IS NULL OR NOT _filled AND {_HAS_TEXT}").drop("_filled")
    )


def _mark_as_old_dataset(df: DataFrame) -> DataFrame:
    return df.withColumn("dataset", lit("old"))
