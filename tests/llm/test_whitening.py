"""Test whitening against covariance matrices computed with exact rational arithmetic."""

from __future__ import annotations

import math
from fractions import Fraction

import numpy as np
import pyarrow as pa
import pytest

from chartverse.llm.queries import whitened_embeddings
from chartverse.llm.tables import TABLE_SCHEMAS
from chartverse.llm.whitening import (
    QUANTIZATION_LIMIT,
    QuantizationGrid,
    fit_whitening,
    identity_error,
    whiten,
)
from tests.compare import collect_records, collect_tuples
from tests.llm.corpus import (
    TINY_BATCHES,
    assert_colliding_columns_preserved,
    index_by_id,
    stored,
    with_colliding_columns,
)

GRID = QuantizationGrid(scale=1024, offset=100_000)


def make_embeddings_df(spark, vectors, partitions=3):
    table = pa.table({"vec_id": pa.array(range(len(vectors)), pa.int64())})
    table = table.append_column(
        "embedding", pa.array(list(vectors), pa.list_(pa.float64()))
    )
    return spark.createDataFrame(table).repartition(partitions)


def scale_and_centre(vectors):
    """Return ``n * x - S`` in arbitrary-precision integers, where ``S`` is the sum of the ``n`` quantized vectors ``x``."""
    quantized = np.array(
        [
            [math.floor(1024 * value) + 100_000 for value in vector]
            for vector in vectors
        ],
        object,
    )
    return len(quantized) * quantized - quantized.sum(axis=0)


def reference_covariance(vectors):
    centred = scale_and_centre(vectors)
    return np.array(
        [
            [float(Fraction(total, len(vectors) ** 3)) for total in row]
            for row in centred.T @ centred
        ]
    )


def make_correlated_vectors(num_rows, dimensions):
    rng = np.random.default_rng(0)
    return rng.normal(size=(num_rows, dimensions)) @ rng.normal(
        size=(dimensions, dimensions)
    )


@pytest.mark.parametrize(("spread", "shift"), [(1, 0), (0.01, -1e12), (1e12, 0)])
def test_covariance_is_exact_regardless_of_magnitude_and_partitioning(
    spark, configure, spread, shift
):
    vectors = make_correlated_vectors(101, 5) * spread + shift
    assert np.array_equal(
        fit_whitening(make_embeddings_df(spark, vectors, 1), grid=GRID).covariance,
        reference_covariance(vectors),
    )
    configure(TINY_BATCHES)
    model = fit_whitening(make_embeddings_df(spark, vectors[::-1], 7), grid=GRID)
    assert np.array_equal(model.covariance, reference_covariance(vectors))

    rows_by_id = index_by_id(
        whiten(make_embeddings_df(spark, vectors), model), "vec_id"
    )
    assert [rows_by_id[vec_id].deviation for vec_id in range(101)] == (
        scale_and_centre(vectors) ** 2
    ).sum(axis=1).tolist()
    whitened = np.array([row.whitened for row in rows_by_id.values()])
    assert whitened.mean(axis=0) == pytest.approx(0, abs=1e-9)
    assert np.cov(whitened.T, bias=True) == pytest.approx(np.eye(5), abs=1e-9)


def test_identity_error_uses_empirical_covariance(spark):
    vectors = make_correlated_vectors(50, 3) + 1e6
    actual = identity_error(
        make_embeddings_df(spark, vectors, 60).withColumnRenamed(
            "embedding", "whitened"
        )
    )
    assert actual == pytest.approx(
        np.abs(np.cov(vectors.T, bias=True) - np.eye(3)).max()
    )


def test_pads_short_vectors_and_drops_invalid_rows(spark):
    valid_vectors = [[1.0, 2.0, 3.0], [1.0, 2.0, 3.0], [4.0], [], [0.0, 0.0, -7.5]]
    embeddings_df = with_colliding_columns(
        make_embeddings_df(
            spark,
            [*valid_vectors, None, [1.0, None], [math.nan], [0.0, 0.0, 0.0, -math.inf]],
        )
    )
    embeddings_df = embeddings_df.selectExpr(
        "*", "1 AS whitened", "2 AS deviation", "int(NULL) AS label"
    )
    model = fit_whitening(embeddings_df, grid=GRID)
    assert np.array_equal(
        model.covariance,
        reference_covariance([(vector + [0.0] * 3)[:3] for vector in valid_vectors]),
    )
    assert collect_tuples(whiten(embeddings_df, model), "vec_id") == [
        (vec_id,) for vec_id in range(5)
    ]
    assert identity_error(whiten(embeddings_df, model)) < 1e-9
    assert_colliding_columns_preserved(whiten(embeddings_df, model))
    assert whiten(make_embeddings_df(spark, [[1.0] * 4]), model).collect() == []


def test_clips_values_to_quantization_limit(spark):
    embeddings_df = make_embeddings_df(spark, [[1e308], [-1e308]] * 10)
    model = fit_whitening(embeddings_df)
    assert model.covariance.tolist() == [[QUANTIZATION_LIMIT**2]]
    assert {
        (*row.whitened, row.deviation)
        for row in collect_records(whiten(embeddings_df, model))
    } == {(1, None), (-1, None)}


def test_handles_tied_variances_and_drops_zero_variance_components(spark):
    embeddings_df = make_embeddings_df(
        spark, [[x, y, x + y, x - y, 5.0] for x in (-1.0, 1.0) for y in (-1.0, 1.0)]
    )
    model = fit_whitening(embeddings_df, components=4)
    assert model.explained == pytest.approx([0.5, 0.5])
    assert identity_error(whiten(embeddings_df, model)) < 1e-9


def test_rejects_too_many_dimensions(spark):
    with pytest.raises(ValueError, match="max_dimensions"):
        fit_whitening(make_embeddings_df(spark, [[0.0] * 5000]))


@pytest.mark.parametrize(
    "rows",
    [[], [(1, None, 1)], [(1, [], 1)], [(1, [0.5, 2.0], None), (None, [0.5, 2.0], 1)]],
)
def test_zero_variance_input_returns_no_rows(spark, tmp_path, rows):
    spark.createDataFrame(rows, TABLE_SCHEMAS["embeddings"]).write.parquet(
        f"{tmp_path}/embeddings.parquet"
    )
    assert whitened_embeddings(spark, str(tmp_path)).collect() == []


def test_sample_embeddings_match_reference(spark, sample_dir):
    input_rows = sorted(stored(sample_dir, "embeddings"), key=lambda row: row.vec_id)
    vectors = [row.embedding for row in input_rows]
    num_rows = len(input_rows)
    eigenvalues, eigenvectors = (
        array[..., ::-1] for array in np.linalg.eigh(reference_covariance(vectors))
    )
    expected = (
        (scale_and_centre(vectors) / num_rows).astype(float)
        @ eigenvectors[:, :8]
        / np.sqrt(eigenvalues[:8])
    )
    deviations = (scale_and_centre(vectors) ** 2).sum(axis=1)

    actual = collect_tuples(whitened_embeddings(spark, sample_dir))
    assert [row[:4] for row in actual] == [
        (row.vec_id, component, num_rows, deviation)
        for row, deviation in zip(input_rows, deviations)
        for component in range(1, 9)
    ]
    whitened, explained_ratio, error = np.array([row[4:] for row in actual]).T.reshape(
        3, num_rows, 8
    )
    assert whitened * np.sign(whitened[0]) == pytest.approx(
        expected * np.sign(expected[0]), abs=1e-8
    )
    assert explained_ratio == pytest.approx(
        np.tile(eigenvalues[:8] / eigenvalues.sum(), (num_rows, 1))
    )
    assert error.min() == error.max() < 1e-10
