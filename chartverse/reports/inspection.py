"""Column profiles and row previews for stored tables."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql.functions import get, lit

from chartverse.operators.frames import union_by_name
from chartverse.operators.keyed import top_n_per_key

PREVIEW_ROWS = 15


def profile_tables(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Return each column's type and non-null count with its table's row and column counts, in one scan per table."""
    return union_by_name(
        _profile_table(table_name, df) for table_name, df in tables.items()
    )


def preview_tables(
    tables: Mapping[str, DataFrame], limit: int = PREVIEW_ROWS
) -> DataFrame:
    """Return the first ``limit`` tracks per table and dataset, ordered by URI."""
    return union_by_name(
        top_n_per_key(df, ["dataset"], ["uri"], limit, "position").withColumn(
            "table_name", lit(table_name)
        )
        for table_name, df in tables.items()
    )


def _profile_table(table_name: str, df: DataFrame) -> DataFrame:
    column_names, data_types = map(list, zip(*df.dtypes))
    renamed = df.toDF(*(f"column_{position}" for position in range(len(column_names))))
    non_null_counts_sql = ", ".join(f"count({column})" for column in renamed.columns)
    counts = renamed.selectExpr(
        "count(*) AS row_count",
        f"posexplode(array({non_null_counts_sql})) AS (position, non_null)",
    )
    return counts.select(
        lit(table_name).alias("table_name"),
        get(lit(column_names), "position").alias("column_name"),
        "position",
        get(lit(data_types), "position").alias("data_type"),
        "non_null",
        "row_count",
        lit(len(column_names)).alias("column_count"),
    )
