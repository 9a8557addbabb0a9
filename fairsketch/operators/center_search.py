"""Exact nearest-centre search for a batch of points, used inside tasks when centres are many or high-dimensional."""

from __future__ import annotations

from collections.abc import Iterable
from functools import reduce

import numpy as np

# Points are processed in blocks whose work arrays have about this many elements, so they fit in the CPU cache.
BLOCK_ELEMENTS = 2**15
MIN_BLOCK_POINTS = 64

# A grid index pays off for many centres in few dimensions. Building it compares every cell with every centre.
MIN_GRID_CENTERS = 512
MAX_GRID_DIM = 2
MAX_GRID_PAIRS = 2**24
CELLS_PER_CENTER = 4
MAX_CELL_CANDIDATES = 512
GRID_BLOCK_POINTS = 1024


class CenterSearch:
    """Finds nearest centres using a grid index where possible, falling back to brute-force search."""

    def __init__(self, centers: np.ndarray):
        self.ids = np.sort(np.unique(centers, axis=0, return_index=True)[1]).astype(
            np.int32
        )
        self.centers = centers[self.ids]
        k, dim = self.centers.shape
        self.grid = (
            _GridIndex(self.centers)
            if k >= MIN_GRID_CENTERS and dim <= MAX_GRID_DIM
            else None
        )
        self.origin = self.centers.mean(axis=0)
        shifted = self.centers - self.origin
        self.weights = np.ascontiguousarray(-2 * shifted.T)
        self.norms = np.einsum("ij,ij->i", shifted, shifted)
        self.rounding = 16 * (dim + 4) * np.finfo(float).eps

    def nearest(self, points: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return each point's nearest centre index and squared distance, breaking ties by lowest index."""
        best = np.full(len(points), -1)
        cost = np.empty(len(points))
        with np.errstate(over="ignore", invalid="ignore"):
            if self.grid is not None:
                cells = self.grid.cells(points)
                for rows in _split_into_blocks(cells >= 0, GRID_BLOCK_POINTS):
                    best[rows], cost[rows] = self.grid.nearest(
                        points.take(rows, axis=0), cells[rows]
                    )
            for rows in _split_into_blocks(
                best < 0,
                max(MIN_BLOCK_POINTS, BLOCK_ELEMENTS // max(self.centers.shape)),
            ):
                best[rows], cost[rows] = self._among_all(points.take(rows, axis=0))
        return self.ids[best], cost

    def _among_all(self, points: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Rank all centres by a matrix product, using direct distances where rounding error could change the result."""
        shifted = points - self.origin
        scores = shifted @ self.weights
        scores += self.norms
        rows = np.arange(len(points))
        best = scores.argmin(axis=1)
        min_scores = scores[rows, best]
        scores[rows, best] = np.inf
        margin = scores[rows, scores.argmin(axis=1)] - min_scores
        max_error = (
            self.rounding * (np.einsum("ij,ij->i", shifted, shifted) + self.norms.max())
            + np.finfo(float).tiny
        )
        near_tie = ~(margin > max_error)
        if near_tie.any():
            best[near_tie] = _sum_of_squares(
                map(np.subtract.outer, points[near_tie].T, self.centers.T)
            ).argmin(axis=1)
        return best, _sum_of_squares((points - self.centers.take(best, axis=0)).T)


def _split_into_blocks(mask: np.ndarray, size: int) -> list[np.ndarray]:
    rows = np.flatnonzero(mask)
    return [rows[start : start + size] for start in range(0, len(rows), size)]


def _sum_of_squares(differences: Iterable[np.ndarray]) -> np.ndarray:
    """Sum squares from the first dimension to the last, so the result is bit-identical to the SQL expression."""
    return sum(difference * difference for difference in differences)


class _GridIndex:
    """Grid over quantiles of the centres, storing the candidate nearest centres for each cell.

    A centre is pruned if its minimum distance to the cell exceeds another centre's maximum distance.
    """

    def __init__(self, centers: np.ndarray):
        k, dim = centers.shape
        n_bins = max(1, int(min(CELLS_PER_CENTER * k, MAX_GRID_PAIRS / k) ** (1 / dim)))
        self.axes = centers.T.copy()
        self.edges = np.quantile(centers, np.linspace(0, 1, n_bins + 1), axis=0).T
        low = self.edges[:, :-1, None]
        high = self.edges[:, 1:, None]
        axes = self.axes[:, None, :]
        min_sq = (axes - axes.clip(low, high)) ** 2
        max_sq = np.maximum(axes - low, high - axes) ** 2

        def sum_slab(bounds: np.ndarray, slab: int) -> np.ndarray:
            return reduce(
                lambda acc, axis: (acc[:, None] + axis).reshape(-1, k),
                bounds[1:],
                bounds[0, [slab]],
            )

        mask = np.vstack(
            [
                sum_slab(min_sq, i) <= sum_slab(max_sq, i).min(axis=1, keepdims=True)
                for i in range(n_bins)
            ]
        )
        self.candidates = mask.nonzero()[1].astype(np.int32)
        self.sizes = mask.sum(axis=1)
        self.offsets = self.sizes.cumsum() - self.sizes

    def cells(self, points: np.ndarray) -> np.ndarray:
        """Return each point's cell index, or -1 if it is outside the grid or its cell has too many candidates."""
        n_bins = self.edges.shape[1] - 1
        bin_indices = [
            np.searchsorted(edges[1:-1], axis)
            for edges, axis in zip(self.edges, points.T)
        ]
        cells = np.ravel_multi_index(bin_indices, [n_bins] * len(bin_indices))
        in_bounds = ((self.edges[:, 0] <= points) & (points <= self.edges[:, -1])).all(
            axis=1
        )
        return np.where(
            in_bounds & (self.sizes[cells] <= MAX_CELL_CANDIDATES), cells, -1
        )

    def nearest(
        self, points: np.ndarray, cells: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Find each point's nearest centre among its cell's candidates, flattening all candidate lists into one array."""
        sizes = self.sizes[cells]
        starts = sizes.cumsum() - sizes
        candidates = self.candidates[
            np.arange(sizes.sum()) + np.repeat(self.offsets[cells] - starts, sizes)
        ]
        distances = _sum_of_squares(
            np.repeat(x, sizes) - axis.take(candidates)
            for x, axis in zip(points.T, self.axes)
        )
        min_distances = np.minimum.reduceat(distances, starts)
        min_indices = np.flatnonzero(distances == np.repeat(min_distances, sizes))
        return (
            candidates[min_indices[np.searchsorted(min_indices, starts)]],
            min_distances,
        )
