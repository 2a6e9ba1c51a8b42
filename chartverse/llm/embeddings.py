"""Detect near-duplicate embeddings using product quantisation.

Exact duplicates are counted and indexed once. Each distinct vector is stored in its nearest inverted list as a
quantised residual, and also probes its nearest lists as a query. Lookup tables estimate its distance to the members
of those lists, and the resulting candidates are reranked by exact cosine similarity.

All lists of a region are processed in the same task. Each vector is scalar-quantised to one byte per component and
shuffled once to each nearby region, where its probes are selected, so extra probes add no shuffle cost. Full-precision
vectors are fetched only for the remaining candidates. Every estimate accounts for its quantisation error, so false
negatives can only come from lists that were not probed.

Oversized regions and large candidate groups are split into query-by-member tiles. Each tile returns link counts and
a spanning forest, so even a large group of near-duplicates is never materialised as a table of pairs.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from functools import partial
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    col,
    desc,
    expr,
    first,
    monotonically_increasing_id,
    pmod,
    size,
    when,
)

from chartverse.llm.arrays import (
    binary_array,
    binary_buffers,
    list_array,
    sizes_to_offsets,
    sizes_to_run_ids,
    concat_ranges,
    run_offsets,
    sum_runs,
)
from chartverse.llm.frames import (
    limit_batch_bytes,
    map_groups,
    map_sorted_groups,
    settle,
)
from chartverse.llm.groups import min_per_component
from chartverse.llm.quantizer import (
    RESIDUAL_CODES,
    RESIDUAL_PARTS,
    InvertedLists,
    ScalarQuantizedVectors,
    split_into_blocks,
)
from chartverse.operators.components import merge_labels
from chartverse.operators.frames import broadcast_if_small
from chartverse.operators.keyed import approx_semi_join, lookup_join

ENCODED_SCHEMA = "home int, visits array<int>, list int, code long, error float, levels binary, step float"

# A query-member pair occurs in at most one tile, so (first_query, first_member) uniquely identifies a candidate group.
CANDIDATES_SCHEMA = "first_query long, first_member long, blocks long, node long, visitor boolean, query boolean, member boolean"
LINKS_SCHEMA = "node long, root long, links long"
VALID_VECTOR_SQL = """
    label IS NOT NULL
    AND forall(embedding, x -> x IS NOT NULL AND abs(x) < double('Infinity'))
    AND exists(embedding, x -> x != 0)
"""

# Tolerance for rounding error in the single-precision distance tables.
ROUNDING_TOLERANCE = 1e-4

# A group of ``k * k`` times this many candidates is reranked in ``k * k`` tiles, which copies each vector 2k - 1 times.
RERANK_UNIT = 64

MIN_SAMPLE_PER_REGION = 16


def near_duplicate_vectors(
    vectors_df: DataFrame,
    min_cosine: float = 0.98,
    recall: float = 0.999,
    list_size: int = 256,
    region_size: int = 16_384,
    tile_size: int = 65_536,
    sample_values: int = 4_000_000,
) -> DataFrame:
    """Link rows that share a ``label`` and have an ``embedding`` cosine similarity of at least ``min_cosine``.

    Returns one row per input row with ``vec_id``, ``n_links`` (number of linked rows), ``component_id`` (minimum id
    in the connected component) and ``kept`` (whether that is the row's own id). A row has no links if its label is
    null or its vector is null, empty, zero or has a null or non-finite component. Vectors of different lengths never
    link. Repeated rows link like any other duplicates. A row with a null id can link but cannot supply the component
    id. All other input columns are dropped regardless of name, and empty input produces empty output.

    ``recall`` is the fraction of pairs exactly at the threshold that the probes must find. The quantisers are fitted
    on a sample of at most ``sample_values`` scalar values, and every row is indexed. ``list_size`` and ``region_size``
    are the target vector counts per list and region for the largest label. ``tile_size`` limits the queries and
    members that a task holds in memory at once and does not affect the result.
    """
    content_hash_sql = (
        "struct(xxhash64(label, embedding) AS high, xxhash64(embedding, label) AS low)"
    )
    hashed_df = vectors_df.selectExpr(
        "vec_id",
        "label",
        "embedding",
        f"IF({VALID_VECTOR_SQL}, {content_hash_sql}, NULL) AS content",
    )
    distinct_df = (
        hashed_df.filter("content IS NOT NULL")
        .groupBy("content")
        .agg(
            F.min("vec_id").alias("least"),
            F.count("*").alias("copies"),
            first("label").alias("label"),
            first("embedding").alias("embedding"),
        )
    )
    distinct_df = settle(
        distinct_df.withColumn("node", monotonically_increasing_id()),
        "distinct-vectors",
    )

    index = _fit_index(
        distinct_df, min_cosine, recall, list_size, region_size, sample_values
    )
    assigned_df = _assign_regions(
        settle(_encode(distinct_df, index), "coded-vectors"), tile_size
    )
    tiles = assigned_df.groupBy("label", "length", "region", "tile")
    candidates_df = map_groups(
        tiles,
        _find_tile_candidates,
        CANDIDATES_SCHEMA,
        index=index,
        min_cosine=min_cosine,
    )
    links_df = settle(
        _rerank(settle(candidates_df, "vector-candidates"), distinct_df, min_cosine),
        "vector-links",
    )

    link_counts_df = links_df.groupBy("node").agg(F.sum("links").alias("links"))
    duplicates_df = lookup_join(
        distinct_df.drop("label", "embedding"), link_counts_df, ["node"]
    ).filter("copies > 1 OR links > 0")
    components_df = min_per_component(
        duplicates_df, "node", links_df.filter("node != root")
    )
    return (
        lookup_join(hashed_df.select("vec_id", "content"), components_df, ["content"])
        .selectExpr(
            "vec_id",
            "coalesce(copies - 1, 0) + coalesce(links, 0) AS n_links",
            "coalesce(least, vec_id) AS component_id",
        )
        .withColumn("kept", expr("vec_id <=> component_id"))
    )


def _fit_index(
    distinct_df: DataFrame,
    min_cosine: float,
    recall: float,
    list_size: int,
    region_size: int,
    sample_values: int,
) -> InvertedLists:
    group_counts_df = distinct_df.groupBy(
        "label", size("embedding").alias("length")
    ).count()
    _, length, count = group_counts_df.orderBy(desc("count"), "length").first() or (
        None,
        1,
        1,
    )
    dimensions = RESIDUAL_PARTS * math.ceil(length / RESIDUAL_PARTS)
    same_length_df = distinct_df.filter(size("embedding") == length)
    sample_size = max(1, sample_values // dimensions)
    # Downsample first so that each partition does not send a full sample to the task that applies the limit.
    downsampled_df = same_length_df.filter(
        pmod("content.low", max(1, same_length_df.count() // (2 * sample_size))) == 0
    )
    raw_sample = (
        downsampled_df.orderBy("content")
        .select("embedding")
        .limit(sample_size)
        .toArrow()["embedding"]
        .combine_chunks()
    )
    sample = (
        _normalize_embeddings(raw_sample, dimensions)
        if len(raw_sample)
        else np.eye(1, dimensions)
    )
    # Cap the region count: calibrating on vectors that have their own centroid would overestimate recall.
    num_regions = min(
        math.ceil(count / region_size), len(sample) // MIN_SAMPLE_PER_REGION + 1
    )
    num_lists = math.ceil(count / num_regions / list_size)
    return InvertedLists.fit(
        sample.astype(np.float32), num_lists, min_cosine, recall, num_regions
    )


def _encode(distinct_df: DataFrame, index: InvertedLists) -> DataFrame:
    def encode(embeddings: pa.Array) -> pa.Array:
        unit_vectors = _normalize_embeddings(embeddings, index.dimensions).astype(
            np.float32
        )
        home_regions = index.regions.homes(unit_vectors)
        quantized = ScalarQuantizedVectors.of(unit_vectors)
        nearby_counts, nearby_regions = index.regions.visits(unit_vectors, home_regions)
        region_residuals = unit_vectors - index.regions.centroids[home_regions]
        list_ids = index.home_lists(region_residuals)
        residuals = region_residuals - index.centroids(list_ids)
        codes = index.residual.encode(residuals)
        fields = {
            "home": home_regions.astype(np.int32),
            "visits": list_array(
                sizes_to_offsets(nearby_counts), nearby_regions.astype(np.int32)
            ),
            "list": list_ids.astype(np.int32),
            "code": codes.astype(np.uint8).ravel().view(np.int64),
            "error": np.linalg.norm(residuals - index.residual.decode(codes), axis=1),
            "levels": binary_array(
                np.arange(len(unit_vectors) + 1) * index.dimensions,
                quantized.levels.tobytes(),
            ),
            "step": quantized.steps,
        }
        return pa.StructArray.from_arrays(list(fields.values()), list(fields))

    encoded_col = arrow_udf(encode, ENCODED_SCHEMA)("embedding")
    encoded_df = limit_batch_bytes(distinct_df).select(
        "node", "label", size("embedding").alias("length"), encoded_col.alias("coded")
    )
    return encoded_df.select("node", "label", "length", "coded.*")


def _assign_regions(encoded_df: DataFrame, tile_size: int) -> DataFrame:
    """Assign each vector to its home region as both query and member, and to nearby regions as a query only."""
    region_keys = ["label", "length", "region"]
    df = encoded_df.selectExpr("*", "explode(array_append(visits, home)) AS region")
    df = df.selectExpr("* EXCEPT (home, visits)", "region != home AS visitor")
    block_counts_df = df.groupBy(*region_keys).agg(
        expr(f"ceil(count(*) / {tile_size}) AS query_blocks"),
        expr(f"count_if(NOT visitor) div {tile_size} + 1 AS member_blocks"),
    )
    # Few regions are oversized, so this lookup can usually be broadcast to avoid shuffling the vectors.
    oversized_df = settle(block_counts_df.filter("query_blocks > 1"), "crowded-regions")
    df = lookup_join(
        df, broadcast_if_small(oversized_df, "128 + length(string(label))"), region_keys
    )
    df = df.fillna(1, ["query_blocks", "member_blocks"]).selectExpr(
        "*", "true AS query", "NOT visitor AS member"
    )
    member_only_cols = {
        name: when(col("member"), col(name)) for name in ("list", "code", "error")
    }
    return _replicate_to_tiles(df, "region").withColumns(member_only_cols)


def _replicate_to_tiles(df: DataFrame, salt_col: str) -> DataFrame:
    """Replicate rows over a grid of ``query`` and ``member`` blocks so that each pair occurs in exactly one ``tile``."""
    query_block_sql, member_block_sql = (
        f"pmod(xxhash64(node, {salt_col}), {count_col})"
        for count_col in ("query_blocks", "member_blocks")
    )
    tiles_sql = """array_union(
        IF(query, sequence(across * member_blocks, (across + 1) * member_blocks - 1), array()),
        IF(member, sequence(down, query_blocks * member_blocks - 1, member_blocks), array())
    )"""
    return (
        df.selectExpr(
            "*", f"{query_block_sql} AS across", f"{member_block_sql} AS down"
        )
        .selectExpr("*", f"explode({tiles_sql}) AS tile")
        .withColumn("query", expr("query AND tile div member_blocks = across"))
        .withColumn("member", expr("member AND tile % member_blocks = down"))
        .drop("across", "down", "query_blocks", "member_blocks")
    )


def _find_tile_candidates(
    tile: pa.Table, index: InvertedLists, min_cosine: float
) -> pa.Table:
    """Return the tile's candidate nodes, grouped by connected component of the candidate pairs."""
    group_ids, (is_query, is_member) = np.arange(len(tile)), np.zeros(
        (2, len(tile)), bool
    )
    for queries, members in _find_candidate_pairs(tile, index, min_cosine):
        is_query[queries] = is_member[members] = True
        group_ids = merge_labels(group_ids, queries, members)

    nodes = tile["node"].to_numpy()
    candidate_idx = np.flatnonzero(is_query | is_member)

    def min_node_per_group(mask: np.ndarray) -> np.ndarray:
        min_nodes = np.full(len(tile), nodes.max())
        np.minimum.at(min_nodes, group_ids[mask], nodes[mask])
        return min_nodes[group_ids[candidate_idx]]

    return pa.table(
        {
            "first_query": min_node_per_group(is_query),
            "first_member": min_node_per_group(is_member),
            "blocks": np.ceil(
                np.sqrt(np.bincount(group_ids)[group_ids[candidate_idx]] / RERANK_UNIT)
            ).astype(np.int64),
            "node": nodes[candidate_idx],
            "visitor": tile["visitor"].take(candidate_idx),
            "query": is_query[candidate_idx],
            "member": is_member[candidate_idx],
        }
    )


def _find_candidate_pairs(
    tile: pa.Table, index: InvertedLists, min_cosine: float
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield batches of query-member index pairs, filtered by product-quantised and then scalar-quantised distance."""
    levels = np.frombuffer(
        binary_buffers(tile["levels"].combine_chunks())[1], np.int8
    ).reshape(len(tile), -1)
    quantized = ScalarQuantizedVectors(levels, tile["step"].to_numpy())
    region_centroid = index.regions.centroids[tile["region"][0].as_py()]
    nodes = tile["node"].to_numpy()
    is_visitor = tile["visitor"].to_numpy()
    error_bounds = quantized.slack()
    list_ids, codes, residual_errors = (
        tile[name].fill_null(-1).to_numpy() for name in ("list", "code", "error")
    )
    codes = codes.view(np.uint8).reshape(-1, RESIDUAL_PARTS)
    search_radii = math.sqrt(2 - 2 * min_cosine) + error_bounds

    all_queries = np.flatnonzero(tile["query"].to_numpy())
    query_blocks = split_into_blocks(all_queries, index.dimensions)
    probes = np.concatenate(
        [
            index.nearest_lists(quantized.values(block) - region_centroid)
            for block in query_blocks
        ]
    )
    order = np.argsort(probes, axis=None)
    for start, end in pairwise(run_offsets(probes.take(order))):
        probed_list = probes.take(order[start : start + 1])
        if not len(members := np.flatnonzero(list_ids == probed_list)):
            continue
        list_centroid = region_centroid + index.centroids(probed_list)
        list_queries = all_queries[order[start:end] // probes.shape[1]]
        for queries in split_into_blocks(
            list_queries,
            4 * len(members) + RESIDUAL_PARTS * RESIDUAL_CODES + index.dimensions,
        ):
            estimates = index.residual.distances(
                quantized.values(queries) - list_centroid, codes[members]
            )
            shortlist = (
                estimates
                <= (search_radii[queries, None] + residual_errors[members]) ** 2
                + ROUNDING_TOLERANCE
            )
            shortlist &= _is_canonical_pair(nodes, is_visitor, queries, members)
            row_mask = shortlist.any(axis=1)
            col_mask = shortlist.any(axis=0)
            left, right = queries[row_mask], members[col_mask]
            is_close = (
                quantized.squared_distances(left, right)
                <= (search_radii[left, None] + error_bounds[right]) ** 2
                + ROUNDING_TOLERANCE
            )
            query_idx, member_idx = np.nonzero(
                is_close & shortlist[row_mask][:, col_mask]
            )
            yield left[query_idx], right[member_idx]


def _is_canonical_pair(
    nodes: np.ndarray, is_visitor: np.ndarray, queries: np.ndarray, members: np.ndarray
) -> np.ndarray:
    """Return a mask that deduplicates pairs: the query must be from another region or have the smaller node id."""
    return is_visitor[queries, None] | (nodes[queries, None] < nodes[members])


def _rerank(
    candidates_df: DataFrame, distinct_df: DataFrame, min_cosine: float
) -> DataFrame:
    embeddings_df = approx_semi_join(
        distinct_df.select("node", "copies", "embedding"),
        candidates_df.select("node"),
        "node",
    )
    with_blocks_df = candidates_df.selectExpr(
        "* EXCEPT (blocks)", "blocks AS query_blocks", "blocks AS member_blocks"
    )
    tiles_df = _replicate_to_tiles(
        with_blocks_df.join(embeddings_df, "node"), "first_query"
    )
    link_func = partial(_link_tiles, min_cosine=min_cosine)
    return map_sorted_groups(
        tiles_df, ["first_query", "first_member", "tile"], link_func, LINKS_SCHEMA
    )


def _link_tiles(tiles: pa.Table, offsets: np.ndarray, min_cosine: float) -> pa.Table:
    """Link the queries and members of each tile by exact cosine similarity."""
    nodes, copies, is_visitor, is_query, is_member = (
        tiles[name].to_numpy()
        for name in ("node", "copies", "visitor", "query", "member")
    )
    embeddings = tiles["embedding"].combine_chunks()
    roots = nodes.copy()
    link_counts = np.zeros(len(nodes), np.int64)
    for start, end in pairwise(offsets):
        unit_vectors = _normalize_embeddings(
            embeddings[start:end], len(embeddings[start])
        )
        component_labels = np.arange(end - start)
        members = np.flatnonzero(is_member[start:end])
        for queries in split_into_blocks(
            np.flatnonzero(is_query[start:end]), 4 * len(members)
        ):
            is_canonical = _is_canonical_pair(
                nodes, is_visitor, start + queries, start + members
            )
            query_idx, member_idx = np.nonzero(
                (unit_vectors[queries] @ unit_vectors[members].T >= min_cosine)
                & is_canonical
            )
            left = queries[query_idx]
            right = members[member_idx]
            np.add.at(link_counts, start + left, copies[start + right])
            np.add.at(link_counts, start + right, copies[start + left])
            component_labels = merge_labels(component_labels, left, right)
        roots[start:end] = nodes[start + component_labels]
    return pa.table({"node": nodes, "root": roots, "links": link_counts}).filter(
        pc.field("links") > 0
    )


def _normalize_embeddings(embeddings: pa.ListArray, width: int) -> np.ndarray:
    """L2-normalise in double precision, then pad or truncate to ``width``. Resizing never increases a distance."""
    values = embeddings.flatten().to_numpy().astype(np.float64)
    lengths = embeddings.value_lengths().to_numpy()
    offsets = sizes_to_offsets(lengths)
    row_ids = sizes_to_run_ids(lengths)
    # Divide by the largest component first so that squaring does not overflow or underflow.
    values /= np.maximum.reduceat(np.abs(values), offsets[:-1])[row_ids]
    values /= np.sqrt(sum_runs(values**2, offsets))[row_ids]
    normalized = np.zeros((len(lengths), width))
    normalized[np.arange(width) < lengths[:, None]] = values[
        concat_ranges(offsets[:-1], np.minimum(lengths, width))
    ]
    return normalized
