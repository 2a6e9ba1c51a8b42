"""Connected components of a graph whose nodes are strings or integers.

The edges are rewritten until every component is a star around its minimum node, by alternating the large-star
and small-star steps of Kiveris et al., "Connected Components in MapReduce and Beyond" (2014). The number of
iterations is logarithmic in the path length. Neighbours are only aggregated or joined, so high-degree nodes
are handled safely.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr

from chartverse.operators.keyed import lookup_join
from chartverse.scratch import materialize

# Approximate limit on the edges a task merges at once, because Python worker memory cannot spill to disk.
LOCAL_MERGE_LIMIT = 500_000


def build_membership_edges(memberships_df: DataFrame) -> DataFrame:
    """Build an edge from each ``node`` to the minimum node in its ``group``, excluding self-loops."""
    roots_df = memberships_df.groupBy("group").agg(F.min("node").alias("root"))
    return (
        lookup_join(memberships_df, roots_df, ["group"])
        .filter("node != root")
        .select("node", "root")
    )


def connected_components(
    edges_df: DataFrame, local_merge_limit: int = LOCAL_MERGE_LIMIT
) -> DataFrame:
    """Map each ``node`` to its ``root``, the minimum node in its component. Roots themselves are omitted."""
    schema = "node {0}, root {0}".format(
        edges_df.schema["node"].dataType.simpleString()
    )
    merge_partition = partial(_merge_locally, limit=local_merge_limit)
    while True:
        edges_df = materialize(edges_df.select("node", "root"), "edges")
        # Local merging is more effective on larger partitions, so coalesce them up to the merge limit.
        num_partitions = edges_df.count() // local_merge_limit + 1
        edges_df = materialize(
            edges_df.coalesce(num_partitions).mapInArrow(merge_partition, schema),
            "stars",
        )
        if num_partitions == 1 or _has_converged(edges_df):
            return edges_df
        edges_df = _small_star(_large_star(edges_df))


def merge_labels(labels: np.ndarray, left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Run union-find over the ``(left, right)`` index pairs. ``labels`` maps each index to its set's minimum."""
    labels = labels.copy()
    while (needs_merge := labels[left] != labels[right]).any():
        left = labels[left[needs_merge]]
        right = labels[right[needs_merge]]
        np.minimum.at(labels, np.maximum(left, right), np.minimum(left, right))
        while (labels[labels] != labels).any():
            labels = labels[labels]
    return labels


def _large_star(edges_df: DataFrame) -> DataFrame:
    """Replace each edge's root with that root's minimum parent, if it has one."""
    grandparents_df = edges_df.groupBy(col("node").alias("_parent")).agg(
        F.min("root").alias("_above")
    )
    joined_df = lookup_join(
        edges_df.withColumnRenamed("root", "_parent"), grandparents_df, ["_parent"]
    )
    return joined_df.selectExpr("node", "coalesce(_above, _parent) AS root").distinct()


def _small_star(edges_df: DataFrame) -> DataFrame:
    """Connect each node and its other roots to its minimum root."""
    min_roots_df = edges_df.groupBy("node").agg(F.min("root").alias("_least"))
    relinked_df = lookup_join(edges_df, min_roots_df, ["node"]).selectExpr(
        "IF(root = _least, node, root) AS node", "_least AS root"
    )
    return relinked_df.distinct()


def _has_converged(edges_df: DataFrame) -> bool:
    """Return True if no node has multiple roots and no root has a root of its own."""
    endpoints_df = edges_df.selectExpr(
        "stack(2, node, true, root, false) AS (name, points)"
    )
    node_status_df = endpoints_df.groupBy("name").agg(
        expr("bool_or(points) AND count(*) > 1 AS unsettled")
    )
    return node_status_df.filter("unsettled").isEmpty()


def _merge_locally(
    batches: Iterator[pa.RecordBatch], limit: int
) -> Iterator[pa.RecordBatch]:
    """Collapse a partition's edges into stars, like a map-side combiner, to reduce the number of iterations."""
    buffer: list[pa.RecordBatch] = []
    for batch in batches:
        buffer.append(batch)
        if sum(map(len, buffer)) >= limit:
            yield _collapse_to_stars(buffer)
            buffer = []
    if buffer:
        yield _collapse_to_stars(buffer)


def _collapse_to_stars(edge_batches: list[pa.RecordBatch]) -> pa.RecordBatch:
    nodes, roots = pa.Table.from_batches(edge_batches).columns
    node_ids = pc.unique(pa.chunked_array(nodes.chunks + roots.chunks)).sort()
    indices = np.arange(len(node_ids))
    labels = merge_labels(
        indices,
        *(pc.index_in(endpoints, node_ids).to_numpy() for endpoints in (nodes, roots)),
    )
    non_root_indices = indices[labels != indices]
    return pa.record_batch(
        {
            "node": node_ids.take(non_root_indices),
            "root": node_ids.take(labels[non_root_indices]),
        }
    )
