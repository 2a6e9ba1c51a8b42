"""Inverted file index with product-quantised residuals (IVF-PQ), for unit vectors.

See Jégou et al., "Product Quantization for Nearest Neighbor Search" (2011). The coarse quantiser has two levels.
The first partitions the space into regions that each fit in one task. The second splits each region into inverted lists
using a shared product quantiser with two subspaces (Babenko and Lempitsky, "The Inverted Multi-Index", 2012).
"""

from __future__ import annotations

import math
from dataclasses import dataclass, replace

import numpy as np

RESIDUAL_PARTS = 8
RESIDUAL_CODES = 256
LLOYD_PASSES = 8
POINTS_PER_CENTROID = 40
CELLS_PER_BLOCK = 4_000_000
TRIAL_PAIRS = 8192


@dataclass(frozen=True)
class ProductQuantizer:
    """Quantiser with one codebook per equal-sized subvector: ``codebooks[subspace, code]`` is a centroid."""

    codebooks: np.ndarray

    @classmethod
    def fit(
        cls,
        vectors: np.ndarray,
        n_subspaces: int,
        n_codes: int,
        rng: np.random.Generator,
    ) -> ProductQuantizer:
        """Train the codebooks by running k-means in each subspace."""
        vectors = rng.permutation(vectors)[: n_codes * POINTS_PER_CENTROID]
        subspaces = np.stack(np.split(vectors, n_subspaces, axis=1))
        quantizer = cls(subspaces[:, :n_codes].copy())
        for _ in range(LLOYD_PASSES):
            for codebook, subvectors, assignments in zip(
                quantizer.codebooks, subspaces, quantizer.encode(vectors).T
            ):
                sums = np.zeros_like(codebook)
                counts = np.bincount(assignments, minlength=len(codebook))
                np.add.at(sums, assignments, subvectors)
                codebook[counts > 0] = sums[counts > 0] / counts[counts > 0, None]
        return quantizer

    def tables(self, vectors: np.ndarray) -> np.ndarray:
        """Return lookup tables of squared subvector-to-centroid distances, indexed by ``[subspace, vector, code]``."""
        subvectors = np.stack(np.split(vectors, len(self.codebooks), axis=1))
        tables = subvectors @ (-2 * self.codebooks.transpose(0, 2, 1))
        tables += (subvectors**2).sum(axis=2)[:, :, None]
        tables += (self.codebooks**2).sum(axis=2)[:, None, :]
        return tables

    def encode(self, vectors: np.ndarray) -> np.ndarray:
        blocks = split_into_blocks(vectors, math.prod(self.codebooks.shape[:2]))
        return np.concatenate([self.tables(block).argmin(axis=2).T for block in blocks])

    def decode(self, codes: np.ndarray) -> np.ndarray:
        return np.hstack(
            [codebook[column] for codebook, column in zip(self.codebooks, codes.T)]
        )

    def distances(self, vectors: np.ndarray, codes: np.ndarray) -> np.ndarray:
        """Compute asymmetric squared distances from raw vectors to encoded ones, with one table lookup per subspace."""
        return sum(
            table.take(column, axis=1)
            for table, column in zip(self.tables(vectors), codes.T)
        )


@dataclass(frozen=True)
class Regions:
    """Voronoi regions. A vector is assigned to the nearest one and probes those with a boundary within ``margin``."""

    quantizer: ProductQuantizer
    margin: float = 0

    @classmethod
    def fit(
        cls, sample: np.ndarray, n_regions: int, trials: np.ndarray, recall: float
    ) -> Regions:
        """Fit the centroids and pick the smallest margin that achieves ``recall`` on the pairs in ``trials``."""
        regions = cls(
            ProductQuantizer.fit(sample, 1, n_regions, np.random.default_rng(0))
        )
        min_margins = [
            regions.border_distances(trials[0, rows])[
                np.arange(len(rows)), regions.homes(trials[1, rows])
            ]
            for rows in split_into_blocks(np.arange(TRIAL_PAIRS), 4 * n_regions)
        ]
        return replace(
            regions,
            margin=float(
                np.quantile(np.concatenate(min_margins), recall, method="higher")
            ),
        )

    @property
    def centroids(self) -> np.ndarray:
        return self.quantizer.codebooks[0]

    def homes(self, vectors: np.ndarray) -> np.ndarray:
        return self.quantizer.encode(vectors)[:, 0]

    def border_distances(self, vectors: np.ndarray) -> np.ndarray:
        """Return each vector's distance to the bisecting hyperplane between its centroid and every other centroid."""
        [sq_dists] = self.quantizer.tables(vectors)
        [centroid_sq_dists] = self.quantizer.tables(
            self.centroids[sq_dists.argmin(axis=1)]
        )
        return (sq_dists - sq_dists.min(axis=1, keepdims=True)) / (
            2 * np.sqrt(centroid_sq_dists.clip(1e-6))
        )

    def visits(
        self, vectors: np.ndarray, assigned_regions: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the number of neighbouring regions each vector probes, and their flattened ids.

        A pair only needs to be compared once, so probing between two regions goes in one direction. The parity of
        their id difference picks the direction, which roughly balances the load across regions.
        """
        counts = []
        probed_regions = []
        region_ids = np.arange(len(self.centroids))
        for rows in split_into_blocks(np.arange(len(vectors)), 4 * len(region_ids)):
            id_diff = region_ids - assigned_regions[rows, None]
            probe_mask = (self.border_distances(vectors[rows]) <= self.margin) & (
                (id_diff > 0) != (id_diff % 2 == 1)
            )
            counts.append(probe_mask.sum(axis=1))
            probed_regions.append(np.nonzero(probe_mask)[1])
        return np.concatenate(counts), np.concatenate(probed_regions)


@dataclass(frozen=True)
class InvertedLists:
    """IVF-PQ index. The ``coarse`` and ``residual`` quantisers encode a vector's offset from a region centroid."""

    regions: Regions
    coarse: ProductQuantizer
    residual: ProductQuantizer
    probes: int = 1

    @classmethod
    def fit(
        cls,
        sample: np.ndarray,
        lists: int,
        min_cosine: float,
        recall: float,
        regions: int = 1,
    ) -> InvertedLists:
        """Train ``regions`` x ``lists`` inverted lists, with the smallest margin and probe count that reach ``recall``.

        Recall is measured on trial pairs: a sample vector and a copy rotated towards another until their cosine equals
        ``min_cosine``. Real pairs are at least as similar. Each of the two levels gets half the false-negative budget.
        """
        rng = np.random.default_rng(0)
        recall = (1 + recall) / 2
        queries, directions = sample[rng.integers(len(sample), size=(2, TRIAL_PAIRS))]
        directions -= queries * (queries * directions).sum(axis=1, keepdims=True)
        directions /= np.linalg.norm(directions, axis=1, keepdims=True).clip(1e-6)
        trials = np.stack(
            [queries, queries * min_cosine + directions * math.sqrt(1 - min_cosine**2)]
        )

        region_model = Regions.fit(sample, regions, trials, recall)
        offsets = sample - region_model.centroids[region_model.homes(sample)]
        coarse = ProductQuantizer.fit(offsets, 2, math.isqrt(lists - 1) + 1, rng)
        residuals = offsets - coarse.decode(coarse.encode(offsets))
        index = cls(
            region_model,
            coarse,
            ProductQuantizer.fit(residuals, RESIDUAL_PARTS, RESIDUAL_CODES, rng),
        )

        queries, targets = (
            trials - region_model.centroids[region_model.homes(trials[1])]
        )
        target_lists = index.nearest_lists(targets)
        while True:
            cumulative_hits = (
                (index.nearest_lists(queries) == target_lists).sum(axis=0).cumsum()
            )
            if cumulative_hits[-1] >= recall * TRIAL_PAIRS:
                return replace(
                    index,
                    probes=1
                    + int(np.searchsorted(cumulative_hits, recall * TRIAL_PAIRS)),
                )
            index = replace(index, probes=2 * index.probes)

    @property
    def dimensions(self) -> int:
        return 2 * self.coarse.codebooks.shape[2]

    def home_lists(self, vectors: np.ndarray) -> np.ndarray:
        """Return the id of the inverted list each vector is assigned to."""
        return self.coarse.encode(vectors) @ [self.coarse.codebooks.shape[1], 1]

    def nearest_lists(self, vectors: np.ndarray) -> np.ndarray:
        """Return the ids of the inverted lists each vector probes, nearest first."""
        n_codes = self.coarse.codebooks.shape[1]
        # The cell that pairs the i-th and j-th nearest subspace centroids cannot rank in the top i * j - 1.
        ranks = np.arange(1, min(n_codes, self.probes) + 1)
        left_ranks, right_ranks = np.nonzero(np.outer(ranks, ranks) <= self.probes)
        lists = []
        for block in split_into_blocks(vectors, 2 * n_codes + len(left_ranks)):
            tables = self.coarse.tables(block)
            codes = np.argsort(tables, axis=2)
            distances = np.take_along_axis(tables, codes, axis=2)
            nearest = np.argsort(
                distances[0][:, left_ranks] + distances[1][:, right_ranks],
                axis=1,
                kind="stable",
            )
            cells = codes[0][:, left_ranks] * n_codes + codes[1][:, right_ranks]
            lists.append(np.take_along_axis(cells, nearest[:, : self.probes], axis=1))
        return np.concatenate(lists)

    def centroids(self, lists: np.ndarray) -> np.ndarray:
        return self.coarse.decode(
            np.stack(np.divmod(lists, self.coarse.codebooks.shape[1]), axis=1)
        )


@dataclass(frozen=True)
class ScalarQuantizedVectors:
    """Vectors quantised to int8: ``levels`` holds the quantised values and ``steps`` the per-vector scale factors."""

    levels: np.ndarray
    steps: np.ndarray

    @classmethod
    def of(cls, vectors: np.ndarray) -> ScalarQuantizedVectors:
        steps = np.abs(vectors).max(axis=1).clip(1e-6) / np.iinfo(np.int8).max
        return cls(np.rint(vectors / steps[:, None]).astype(np.int8), steps)

    def values(self, rows: np.ndarray | slice = slice(None)) -> np.ndarray:
        return self.levels[rows] * self.steps[rows, None]

    def squared_distances(
        self, left_rows: np.ndarray, right_rows: np.ndarray
    ) -> np.ndarray:
        left = self.values(left_rows)
        right = self.values(right_rows)
        return (
            (left**2).sum(axis=1, keepdims=True)
            + (right**2).sum(axis=1)
            - 2 * left @ right.T
        )

    def slack(self) -> np.ndarray:
        """Return the maximum L2 quantisation error of each vector, which is half a step in every component."""
        return self.steps * (math.sqrt(self.levels.shape[1]) / 2)


def split_into_blocks(rows: np.ndarray, cells_per_row: int) -> list[np.ndarray]:
    """Split ``rows`` into blocks that each need at most about ``CELLS_PER_BLOCK`` array elements of working memory."""
    return np.array_split(rows, 1 + len(rows) * cells_per_row // CELLS_PER_BLOCK)
