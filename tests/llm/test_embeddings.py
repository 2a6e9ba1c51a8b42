"""Test embedding deduplication against brute-force pairwise cosine similarity."""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
import pytest

from chartverse.llm.embeddings import near_duplicate_vectors
from chartverse.llm.quantizer import InvertedLists, ScalarQuantizedVectors
from chartverse.llm.queries import embedding_near_duplicates
from tests.compare import collect_tuples
from tests.llm.corpus import (
    NO_BROADCASTS,
    min_component_ids,
    stored,
    with_colliding_columns,
)

SCHEMA = "vec_id long, embedding array<double>, label int"


def unit(vectors):
    return vectors / np.linalg.norm(vectors, axis=1, keepdims=True)


def rotate_vectors(vectors, cosines, rng):
    """Return randomly rotated copies of unit vectors with exactly the given cosine similarities to the originals."""
    noise = rng.normal(size=vectors.shape)
    orthogonal = unit(noise - vectors * (noise * vectors).sum(axis=1, keepdims=True))
    return vectors * cosines[:, None] + orthogonal * np.sqrt(1 - cosines**2)[:, None]


def make_embeddings_df(spark, vectors, labels):
    return spark.createDataFrame(
        pa.table(
            {"vec_id": range(len(labels)), "embedding": list(vectors), "label": labels}
        )
    )


def brute_force_groups(vectors, labels):
    adjacency = (unit(vectors) @ unit(vectors).T >= 0.98) & (labels[:, None] == labels)
    np.fill_diagonal(adjacency, False)
    ids = list(range(len(labels)))
    adjacency_rows = adjacency.tolist()
    component_ids = min_component_ids(
        ids, lambda row, other: adjacency_rows[row][other]
    )
    return [
        (row, adjacency[row].sum(), component_ids[row], component_ids[row] == row)
        for row in ids
    ]


@pytest.mark.parametrize("region_size", [16_384, 100])
def test_high_recall_and_no_false_positives_near_threshold(spark, region_size):
    rng = np.random.default_rng(1)
    originals = unit(rng.normal(size=(1500, 64)))
    vectors = np.vstack(
        [originals, rotate_vectors(originals, rng.uniform(0.979, 0.982, 1500), rng)]
    )
    labels = np.zeros(3000, int)
    index_options = {
        "list_size": 8,
        "region_size": region_size,
        "sample_values": 64_000,
    }
    result = collect_tuples(
        near_duplicate_vectors(
            make_embeddings_df(spark, vectors, labels), **index_options
        )
    )
    match_counts, expected_counts = (
        np.array([row[1] for row in rows])
        for rows in (result, brute_force_groups(vectors, labels))
    )
    assert (match_counts <= expected_counts).all()
    assert match_counts.sum() >= 0.99 * expected_counts.sum() > 1000


def test_skewed_list_is_tiled_without_missing_or_duplicate_pairs(spark, configure):
    configure(NO_BROADCASTS)
    rng = np.random.default_rng(2)
    centres = unit(rng.normal(size=(100, 20)))
    dense_cluster = rotate_vectors(centres[[0] * 200], rng.uniform(0.98, 1, 200), rng)
    vectors = np.vstack(
        [centres, dense_cluster, dense_cluster[[0] * 50], 7 * centres[:10]]
    )
    labels = (rng.random(len(vectors)) < 0.2).astype(int)
    result = near_duplicate_vectors(
        make_embeddings_df(spark, vectors, labels), list_size=10_000, tile_size=40
    )
    assert collect_tuples(result) == brute_force_groups(vectors, labels)


def test_near_duplicates_across_regions_are_matched_once(spark):
    rng = np.random.default_rng(6)
    vectors = rotate_vectors(unit(np.ones((600, 16))), rng.uniform(0.998, 1, 600), rng)
    result = near_duplicate_vectors(
        make_embeddings_df(spark, vectors, np.zeros(600, int)),
        region_size=60,
        tile_size=150,
    )
    assert collect_tuples(result) == [(row, 599, 0, row == 0) for row in range(600)]


def test_vector_replication_does_not_grow_with_probe_count():
    sample = unit(np.random.default_rng(7).normal(size=(4000, 64))).astype(np.float32)
    small_index, large_index = (
        InvertedLists.fit(sample, num_lists, 0.98, 0.999, regions=32)
        for num_lists in (4, 4096)
    )
    replication = [
        index.regions.visits(sample, index.regions.homes(sample))[0].mean()
        for index in (small_index, large_index)
    ]
    assert (
        large_index.probes > 5 * small_index.probes
        and replication[0] == replication[1] < 2.5
    )


def test_index_probes_few_lists_and_lookup_distances_match_decoded_vectors():
    sample = unit(np.random.default_rng(3).normal(size=(4000, 64))).astype(np.float32)
    index = InvertedLists.fit(sample, lists=1024, min_cosine=0.98, recall=0.99)
    assert 1 < index.probes < 64

    centroid_distances = np.linalg.norm(
        sample[:20, None] - index.centroids(np.arange(1024)), axis=2
    )
    probed_distances = np.take_along_axis(
        centroid_distances, index.nearest_lists(sample[:20]), axis=1
    )
    assert probed_distances == pytest.approx(
        np.sort(centroid_distances)[:, : index.probes], abs=1e-5
    )

    codes = index.residual.encode(sample[:30])
    expected = ((sample[:20, None] - index.residual.decode(codes)) ** 2).sum(axis=2)
    assert index.residual.distances(sample[:20], codes) == pytest.approx(
        expected, abs=1e-5
    )


def test_quantization_error_is_within_bound():
    rng = np.random.default_rng(4)
    worst_case = np.append(127, np.full(63, 0.5))
    vectors = np.vstack(
        [unit(rng.standard_cauchy((500, 64))), unit(worst_case[None]), np.zeros(64)]
    ).astype(np.float32)
    quantized = ScalarQuantizedVectors.of(vectors)
    assert (
        np.linalg.norm(vectors - quantized.values(), axis=1) <= quantized.slack()
    ).all()


def test_exact_cosine_resolves_pairs_within_quantization_error(spark):
    rng = np.random.default_rng(5)
    originals = unit(rng.standard_cauchy((200, 32)))
    vectors = np.vstack(
        [
            originals,
            rotate_vectors(originals, 0.98 + rng.choice([-1e-9, 1e-9], 200), rng),
        ]
    )
    labels = np.zeros(400, int)
    result = near_duplicate_vectors(
        make_embeddings_df(spark, vectors, labels), list_size=10_000
    )
    assert collect_tuples(result) == brute_force_groups(vectors, labels)


def test_edge_case_rows(spark):
    invalid_vectors = [
        None,
        [],
        [0.0, 0.0],
        [1.0, None],
        [1.0, math.nan],
        [1.0, math.inf],
        [1.0, -math.inf],
    ]
    singletons = [
        *((vector, 1) for vector in invalid_vectors * 2),
        ([1.0, 2.0], None),
        ([1.0, 2.0], None),
        ([1.0, 2.0], 2),
    ]
    rows = [
        (None, [1.0, 2.0], 1),
        (1, [1e-200, 2e-200], 1),
        (2, [1e200, 2e200], 1),
        (2, [1e200, 2e200], 1),
        (3, [1.0, 2.0] + [0.0] * 20, 1),
        (4, [1.0, 2.0] + [0.01] * 20, 1),
        *((10 + i, *row) for i, row in enumerate(singletons)),
    ]
    assert collect_tuples(
        near_duplicate_vectors(
            with_colliding_columns(spark.createDataFrame(rows, SCHEMA))
        )
    ) == [
        (None, 3, 1, False),
        (1, 3, 1, True),
        (2, 3, 1, False),
        (2, 3, 1, False),
        (3, 1, 3, True),
        (4, 1, 3, False),
        *((10 + i, 0, 10 + i, True) for i in range(len(singletons))),
    ]


def test_empty_input(spark):
    assert near_duplicate_vectors(spark.createDataFrame([], SCHEMA)).collect() == []


def test_sample_embeddings_match_brute_force(spark, sample_dir):
    rows = sorted(stored(sample_dir, "embeddings"), key=lambda row: row.vec_id)
    vectors = np.array([row.embedding for row in rows])
    labels = np.array([row.label for row in rows])
    assert collect_tuples(
        embedding_near_duplicates(spark, sample_dir)
    ) == brute_force_groups(vectors, labels)
