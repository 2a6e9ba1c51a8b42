"""Reports on the historical tables after the year-end rollover."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr, first

from chartverse.operators.frames import union_by_name
from chartverse.operators.keyed import flag_existing_keys
from chartverse.schemas import LYRICS_VALUES


def with_former_dataset(history: DataFrame, moved: DataFrame) -> DataFrame:
    """Add a ``former_dataset`` column: "new" if the row's uri is in ``moved``, otherwise "old"."""
    flagged = flag_existing_keys(history, moved, ["uri"], "moved")
    return flagged.selectExpr(
        "* EXCEPT (moved)", "IF(moved, 'new', 'old') AS former_dataset"
    )


def history_by_track(
    charts: DataFrame, baseline: DataFrame, catalog: DataFrame, stored_lyrics: DataFrame
) -> DataFrame:
    """Return one row per uri across all inputs. Missing values are null, except ``chart_lines``, which is 0."""
    name_exprs = ("artist_names AS catalog_artists", "track_name AS catalog_title")
    combined = union_by_name(
        [
            charts.groupBy("uri").agg(expr("count(*) AS chart_lines")),
            baseline.selectExpr("uri", "search_term AS baseline_term"),
            catalog.selectExpr("uri", "former_dataset AS catalog_from", *name_exprs),
            stored_lyrics.selectExpr(
                "uri", "former_dataset AS store_from", *LYRICS_VALUES
            ),
        ]
    )
    agg_exprs = [
        first(name, ignorenulls=True).alias(name)
        for name in combined.columns
        if name != "uri"
    ]
    return combined.groupBy("uri").agg(*agg_exprs).fillna(0, ["chart_lines"])
