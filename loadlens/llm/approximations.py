"""Quantization, distance bounds and exact refinement for one block of a vector-approximation file (VA-file).

Each dimension is split into a few equal-frequency cells, and a vector is approximated by the cells it falls into.
Distance is either the negated inner product or the squared Euclidean distance, so smaller is always better.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from typing import Literal

import numpy as np

Metric = Literal["inner_product", "euclidean"]

_QUERIES_PER_SCAN = 64
# Bounds are widened by this fraction of the vector magnitude, which far exceeds any rounding error.
_ROUNDING_TOLERANCE = 1e-10


@dataclass(frozen=True)
class QuantizedVectors:
    """Component ``d`` of vector ``i`` is between ``lows[c, d]`` and ``highs[c, d]``, where ``c = cells[i, d]``."""

    ids: np.ndarray
    cells: np.ndarray
    lows: np.ndarray
    highs: np.ndarray

    @classmethod
    def of(cls, ids: np.ndarray, vectors: np.ndarray, bits: int) -> QuantizedVectors:
        order = np.argsort(vectors, axis=0)
        sorted_values = np.take_along_axis(vectors, order, axis=0).astype(np.float64)
        cell_by_rank = np.arange(len(ids)) * min(2**bits, len(ids)) // len(ids)
        cells = np.empty(vectors.shape, np.uint8)
        np.put_along_axis(cells, order, cell_by_rank[:, None], axis=0)
        bounds = np.searchsorted(cell_by_rank, np.arange(cell_by_rank[-1] + 2))
        return cls(
            ids, cells, sorted_values[bounds[:-1]], sorted_values[bounds[1:] - 1]
        )

    def scan(
        self,
        queries: np.ndarray,
        metric: Metric,
        excluded_ids: np.ndarray | None = None,
    ) -> Iterator[tuple[slice, np.ndarray, np.ndarray]]:
        """Yield each query batch's slice, with lower and upper bounds on the distance to every vector.

        Both bounds are infinite for the vector whose ID is excluded for that query.
        """
        lows, highs = (
            np.take_along_axis(bounds, self.cells, axis=0)
            for bounds in (self.lows, self.highs)
        )
        centres = (lows + highs) / 2
        half_widths = (highs - lows) / 2
        half_widths += _ROUNDING_TOLERANCE * (np.abs(centres) + half_widths)
        squared_norms = (centres**2).sum(axis=1)
        radii = np.linalg.norm(half_widths, axis=1)
        shared_dims = min(queries.shape[1], centres.shape[1])
        for start in range(0, len(queries), _QUERIES_PER_SCAN):
            batch_slice = slice(start, start + _QUERIES_PER_SCAN)
            batch = queries[batch_slice].astype(np.float64)
            estimate = -batch[:, :shared_dims] @ centres[:, :shared_dims].T
            if metric == "inner_product":
                max_error = (
                    np.abs(batch[:, :shared_dims]) @ half_widths[:, :shared_dims].T
                )
                lower = estimate - max_error
                upper = estimate + max_error
            else:
                magnitude = (batch**2).sum(axis=1)[:, None] + squared_norms
                estimate = np.sqrt(np.maximum(magnitude + 2 * estimate, 0))
                max_error = radii + np.sqrt(_ROUNDING_TOLERANCE * magnitude)
                lower = np.maximum(estimate - max_error, 0) ** 2
                upper = (estimate + max_error) ** 2
            if excluded_ids is not None:
                is_excluded = excluded_ids[batch_slice, None] == self.ids
                lower[is_excluded] = upper[is_excluded] = np.inf
            yield batch_slice, lower, upper


def refine_candidates(
    vectors: np.ndarray,
    query: np.ndarray,
    lower: np.ndarray,
    limit: float,
    k: int,
    metric: Metric,
) -> tuple[np.ndarray, np.ndarray, int]:
    """Compute exact distances in ``lower`` bound order, until the bound exceeds ``limit`` or the kth best distance.

    Return the rows and distances of the k nearest vectors read, breaking ties by lowest row, and the number read.
    """
    candidates = np.flatnonzero(lower <= limit)
    candidates = candidates[np.argsort(lower[candidates])]
    rows = candidates[:0]
    distances = np.empty(0, np.result_type(vectors, query))
    num_read = 0
    while num_read < len(candidates) and (
        len(rows) < k or lower[candidates[num_read]] <= distances[-1]
    ):
        batch = candidates[num_read : num_read + max(k, num_read // 2)]
        num_read += len(batch)
        rows = np.concatenate([rows, batch])
        distances = np.concatenate(
            [distances, _distances(vectors[batch], query, metric)]
        )
        top_k = np.lexsort((rows, distances))[:k]
        rows, distances = rows[top_k], distances[top_k]
    return rows, distances, num_read


def _distances(vectors: np.ndarray, query: np.ndarray, metric: Metric) -> np.ndarray:
    shared_dims = min(vectors.shape[1], len(query))
    if metric == "inner_product":
        return -(vectors[:, :shared_dims] * query[:shared_dims]).sum(axis=1)
    extra_dims_distance = (vectors[:, shared_dims:] ** 2).sum(axis=1) + (
        query[shared_dims:] ** 2
    ).sum()
    return ((vectors[:, :shared_dims] - query[:shared_dims]) ** 2).sum(
        axis=1
    ) + extra_dims_distance
