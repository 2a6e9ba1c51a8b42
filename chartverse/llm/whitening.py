"""Whiten embeddings using a covariance matrix computed in exact integer arithmetic up to the final division.

Vectors are quantised to an integer grid and centred. Each task computes the integer sum of squares for every
dimension and every pairwise sum of dimensions. The polarisation identity
``2 cov(a, b) = var(a + b) - var(a) - var(b)`` then gives all cross-covariances. With no intermediate rounding, the
matrix is independent of row order, partitioning and the vectors' distance from the origin.

Only aggregates are shuffled or collected to the driver, and their number depends only on the dimensionality.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import asdict, dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf, avg, col, posexplode, size
from pyspark.sql.pandas.types import from_arrow_type

from chartverse.llm.arrays import list_array
from chartverse.llm.frames import limit_batch_bytes
from chartverse.llm.saved_models import SavedModel

IS_FINITE_EXPR = "forall(embedding, x -> x IS NOT NULL AND abs(x) < double('Infinity'))"
WHITENED_TYPE = pa.struct(
    {"whitened": pa.list_(pa.float64()), "deviation": pa.decimal128(38)}
)

# Maximum magnitude of a quantised value, so that differences fit in 64 bits.
QUANTIZATION_LIMIT = 2**61

# Components below this fraction of the largest variance cannot be whitened in double precision.
MIN_VARIANCE_RATIO = 1e-11

# Arbitrary-precision sums are split into digits of this base for the shuffle.
DIGIT_BASE = 10**18


@dataclass(frozen=True)
class QuantizationGrid:
    """Quantise a value ``c`` to ``floor(scale * c) + offset``, clipping the scaled value to ``QUANTIZATION_LIMIT``."""

    scale: float = 1 << 16
    offset: int = 0

    def points(self, embeddings: pa.ListArray, dimensions: int) -> np.ndarray:
        lengths = embeddings.value_lengths().to_numpy()
        padded = np.zeros((len(lengths), dimensions))
        padded[np.arange(dimensions) < lengths[:, None]] = (
            embeddings.flatten().to_numpy()
        )
        bound = QUANTIZATION_LIMIT / self.scale
        return (
            np.floor(padded.clip(-bound, bound) * self.scale).astype(np.int64)
            + self.offset
        )


@dataclass(frozen=True)
class WhiteningModel:
    """A PCA whitening model fitted on ``count`` quantised vectors, whose exact sums are ``count * centre + excess``.

    The columns of ``axes`` are unit eigenvectors of ``covariance``, and ``variances`` holds their eigenvalues in
    descending order. Each eigenvector's sign is chosen so that its largest-magnitude entry is positive.
    """

    grid: QuantizationGrid
    count: int
    centre: np.ndarray
    excess: np.ndarray
    covariance: np.ndarray
    variances: np.ndarray
    axes: np.ndarray

    @property
    def explained(self) -> np.ndarray:
        """The explained variance ratio of each component."""
        return self.variances / np.trace(self.covariance)

    def save(self, spark: SparkSession, path: str) -> None:
        """Save the model to a new directory, so that future vectors can be projected into the same space."""
        arrays = {
            name: value
            for name, value in vars(self).items()
            if isinstance(value, np.ndarray)
        }
        SavedModel(
            "whitening", {"grid": asdict(self.grid), "count": self.count}, arrays
        ).write(spark, path)

    @staticmethod
    def load(spark: SparkSession, path: str) -> WhiteningModel:
        """Load a saved model. Its parameters are bit-for-bit identical to the fitted ones."""
        saved = SavedModel.read(spark, path, "whitening")
        return WhiteningModel(
            QuantizationGrid(**saved.values["grid"]),
            saved.values["count"],
            **saved.arrays,
        )

    def transform(self, embeddings: pa.ListArray) -> pa.StructArray:
        centred = self.grid.points(embeddings, len(self.centre)) - self.centre
        whitened = (centred - self.excess / max(self.count, 1)) @ (
            self.axes / np.sqrt(self.variances)
        )
        vectors = list_array(
            np.arange(len(centred) + 1) * len(self.variances), whitened.ravel()
        )
        return pa.StructArray.from_arrays(
            [vectors, self._deviations(centred)], fields=list(WHITENED_TYPE)
        )

    def _deviations(self, centred: np.ndarray) -> pa.Array:
        """Sum ``(count * centred - excess)**2`` per row, expanded so that only three terms can overflow 64 bits."""
        terms = _upcast_if_overflow(np.vstack([centred, self.excess]), len(self.centre))
        squares = (terms * terms).sum(axis=1).astype(object)
        products = (terms @ terms[-1]).astype(object)
        deviations = (
            self.count**2 * squares - 2 * self.count * products + squares[-1]
        )[:-1]
        return pa.array(
            np.where(deviations < 10**38, deviations, None),
            WHITENED_TYPE["deviation"].type,
        )


def fit_whitening(
    df: DataFrame,
    components: int | None = None,
    grid: QuantizationGrid = QuantizationGrid(),
    max_dimensions: int = 4096,
) -> WhiteningModel:
    """Fit a whitening model on ``embedding``, keeping up to ``components`` principal components (default: all).

    Null vectors and vectors with null or non-finite entries are skipped. Shorter vectors are zero-padded to the
    longest length, and rows are not deduplicated. Zero-variance components are dropped, so an empty table or one
    of identical vectors yields no components. For tied variances, the axes are an arbitrary orthonormal basis of
    the eigenspace.

    The covariance matrix must fit in driver memory, so vectors longer than ``max_dimensions`` raise ``ValueError``.
    """
    finite_df = df.select("embedding").where(IS_FINITE_EXPR)
    count, *sums = _aggregate_exact_sums(
        finite_df, partial(_count_and_sums, grid=grid)
    ).tolist() or [0]
    if len(sums) > max_dimensions:
        raise ValueError(
            f"a vector has {len(sums)} dimensions, and max_dimensions is {max_dimensions}"
        )
    centre = np.array([total // count + grid.offset for total in sums], np.int64)
    excess = np.array([total % count for total in sums], np.int64)

    sums_of_squares = _aggregate_exact_sums(
        finite_df, partial(_centred_sums_of_squares, grid=grid, centre=centre)
    )
    covariance = _covariance_from_squares(sums_of_squares, excess, count)
    variances, axes = np.linalg.eigh(covariance)
    top_indices = np.flatnonzero(
        variances > MIN_VARIANCE_RATIO * variances.max(initial=0)
    )[::-1][:components]
    signs = [np.sign(axis[np.abs(axis).argmax()]) for axis in axes.T[top_indices]]
    return WhiteningModel(
        grid,
        count,
        centre,
        excess,
        covariance,
        variances[top_indices],
        axes[:, top_indices] * signs,
    )


def whiten(df: DataFrame, model: WhiteningModel) -> DataFrame:
    """Add ``whitened`` (``embedding`` projected onto the model's axes and scaled to unit variance) and ``deviation``.

    ``deviation`` is the exact sum of ``(count * point - sums)**2``: the squared distance from the mean, scaled to
    an integer. It is null if it exceeds 38 digits. Existing columns with these names are overwritten.

    Rows are dropped if their vector is null, has a null or non-finite entry, or has more dimensions than the
    model. All other rows are kept, including duplicates and rows with nulls in other columns.
    """

    def transform(embeddings: pa.Array) -> pa.Array:
        return model.transform(embeddings)

    valid_df = (
        limit_batch_bytes(df)
        .where(IS_FINITE_EXPR)
        .where(size("embedding") <= len(model.centre))
    )
    result_df = valid_df.withColumn(
        "whitened", arrow_udf(transform, from_arrow_type(WHITENED_TYPE))("embedding")
    )
    return result_df.withColumns(
        {field.name: col("whitened")[field.name] for field in WHITENED_TYPE}
    )


def identity_error(df: DataFrame) -> float:
    """Return the maximum absolute difference between the covariance of ``whitened`` and the identity matrix.

    Returns 0 for empty input. ``df`` is scanned twice: once for the mean and once for the covariance.
    """
    df = df.select("whitened")
    by_component = df.select(posexplode("whitened")).groupBy("pos")
    means = (
        by_component.agg(avg("col").alias("mean"), F.count("*").alias("n"))
        .toArrow()
        .sort_by("pos")
    )
    if not len(means):
        return 0.0
    mean = means["mean"].to_numpy()

    def sum_outer_products(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        total = np.zeros((len(mean), len(mean)))
        for batch in batches:
            centred = (
                batch["whitened"].flatten().to_numpy().reshape(-1, len(mean)) - mean
            )
            total += centred.T @ centred
        yield pa.record_batch({"cell": np.arange(total.size), "total": total.ravel()})

    partial_df = limit_batch_bytes(df).mapInArrow(
        sum_outer_products, "cell long, total double"
    )
    totals = (
        partial_df.groupBy("cell")
        .agg(F.sum("total").alias("total"))
        .toArrow()
        .sort_by("cell")["total"]
        .to_numpy()
    )
    return float(
        np.abs(totals / means["n"][0].as_py() - np.eye(len(mean)).ravel()).max()
    )


def _count_and_sums(embeddings: pa.ListArray, grid: QuantizationGrid) -> np.ndarray:
    """Return the row count and per-dimension sums, excluding the offset so that missing dimensions contribute zero."""
    quantised = (
        grid.points(embeddings, embeddings.value_lengths().to_numpy().max())
        - grid.offset
    )
    return np.array(
        [
            len(quantised),
            *_upcast_if_overflow(quantised, len(quantised)).sum(axis=0).tolist(),
        ],
        object,
    )


def _centred_sums_of_squares(
    embeddings: pa.ListArray, grid: QuantizationGrid, centre: np.ndarray
) -> np.ndarray:
    """Return the centred sum of squares of each dimension, then of each pairwise sum in upper-triangular order."""
    centred = grid.points(embeddings, len(centre)) - centre
    columns = _upcast_if_overflow(centred.T.copy(), 4 * len(centred))
    totals = [np.vecdot(columns, columns)]
    for i, column in enumerate(columns):
        pair_sums = column + columns[i + 1 :]
        totals.append(np.vecdot(pair_sums, pair_sums))
    return np.concatenate(totals).astype(object)


def _covariance_from_squares(
    sums_of_squares: np.ndarray, excess: np.ndarray, count: int
) -> np.ndarray:
    """Build the covariance matrix from sums of squares. ``excess`` corrects for centring on the floored mean."""
    i, j = np.triu_indices(len(excess), 1)
    scaled_variances = (
        count * sums_of_squares
        - np.append(excess, excess[i] + excess[j]).astype(object) ** 2
    )
    diagonal, pairwise = np.split(scaled_variances, [len(excess)])
    covariance = np.diag((diagonal / count**2).astype(float))
    covariance[i, j] = covariance[j, i] = (pairwise - diagonal[i] - diagonal[j]) / (
        2 * count**2
    )
    return covariance


def _upcast_if_overflow(values: np.ndarray, num_terms: int) -> np.ndarray:
    """Upcast ``values`` to Python integers if summing ``num_terms`` of their products could overflow int64."""
    return (
        values
        if num_terms * int(np.abs(values).max(initial=0)) ** 2 < 2**63
        else values.astype(object)
    )


def _aggregate_exact_sums(
    df: DataFrame, aggregate_batch: Callable[[pa.ListArray], np.ndarray]
) -> np.ndarray:
    """Sum the integer results of ``aggregate_batch`` over all embeddings, within and then across partitions."""

    def aggregate_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        totals = np.zeros(0, object)
        for batch in batches:
            shorter, totals = sorted(
                [totals, aggregate_batch(batch["embedding"])], key=len
            )
            totals[: len(shorter)] += shorter
        yield from _to_digit_batches(totals)

    digits_df = limit_batch_bytes(df).mapInArrow(
        aggregate_partition, "cell long, power long, digit long"
    )
    sums = (
        digits_df.groupBy("cell", "power")
        .agg(F.sum(col("digit").cast("decimal(38)")).alias("sum"))
        .toArrow()
    )
    indices = sums["cell"].to_numpy()
    powers = sums["power"].to_numpy().astype(object)
    totals = np.zeros(indices.max(initial=-1) + 1, object)
    np.add.at(
        totals,
        indices,
        np.array([int(value.as_py()) for value in sums["sum"]], object)
        * DIGIT_BASE**powers,
    )
    return totals


def _to_digit_batches(totals: np.ndarray) -> Iterator[pa.RecordBatch]:
    indices = np.arange(len(totals))
    signs = np.sign(totals)
    remaining = np.abs(totals)
    power = 0
    while len(indices):
        digits = (signs[indices] * (remaining % DIGIT_BASE)).astype(np.int64)
        yield pa.record_batch(
            {"cell": indices, "power": np.full(len(indices), power), "digit": digits}
        )
        has_more_digits = remaining >= DIGIT_BASE
        indices = indices[has_more_digits]
        remaining = remaining[has_more_digits] // DIGIT_BASE
        power = power + 1
