"""Assign ids to the connected components formed by near-duplicate links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce

from chartverse.operators.components import connected_components
from chartverse.operators.keyed import lookup_join


def min_per_component(
    nodes_df: DataFrame, key_col: str, edges_df: DataFrame
) -> DataFrame:
    """Replace each node's ``least`` value with the minimum over its connected component.

    ``key_col`` is the unique key of ``nodes_df``, referenced by the ``node`` and ``root`` columns of ``edges_df``.
    """
    roots_df = connected_components(edges_df).withColumnRenamed("node", key_col)
    with_root_df = lookup_join(nodes_df, roots_df, [key_col]).withColumn(
        "root", coalesce("root", key_col)
    )
    component_min_df = with_root_df.groupBy("root").agg(F.min("least").alias("least"))
    return lookup_join(with_root_df.drop("least"), component_min_df, ["root"]).drop(
        "root"
    )
