"""An array-backed vantage-point tree with batched k-nearest-neighbour search.

Each subtree is stored contiguously: its vantage point, then the nearer half of the remaining
points, then the farther half. At each vantage point's index, ``radii`` holds the radius that splits
the two halves. The tree therefore needs no pointers and is stored as three flat arrays.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from typing import Self

import numpy as np

# Well above the relative rounding error of a squared distance computed from dot products.
_DISTANCE_TOLERANCE = 1e-9


@dataclass(frozen=True)
class VantagePointTree:
    """Points and their unique ids, stored in tree order."""

    ids: np.ndarray
    points: np.ndarray
    radii: np.ndarray
    leaf_size: int

    @classmethod
    def build(cls, ids: np.ndarray, points: np.ndarray, leaf_size: int) -> Self:
        """Build a tree, splitting by rank so that it stays balanced even with duplicate points."""
        order = np.argsort(ids)
        radii = np.zeros(len(ids))
        rng = np.random.default_rng(0)
        stack = [(0, len(ids))]
        while stack:
            start, end = stack.pop()
            if end - start <= leaf_size:
                continue
            vantage_idx = rng.integers(start, end)
            order[[start, vantage_idx]] = order[[vantage_idx, start]]
            distances = euclidean_distance(
                points[order[start + 1 : end]], points[order[start]]
            )
            distance_order = np.argsort(distances, kind="stable")
            order[start + 1 : end] = order[start + 1 : end][distance_order]
            inner, outer = _get_child_ranges(start, end)
            radii[start] = distances[distance_order[outer[0] - inner[0]]]
            stack += [inner, outer]
        return cls(ids[order], points[order], radii, leaf_size)


class KnnSearch:
    """Finds each query's ``k`` nearest neighbours in one or more trees, excluding its own id.

    By the triangle inequality, a query's distance to a split boundary is a lower bound for all
    points on the other side. A subtree is pruned when ``factor`` times that bound exceeds the
    current k-th distance. A factor of 1 gives an exact search; otherwise each returned distance is
    within that factor of the true distance at the same rank. ``n_compared`` counts the query-point
    pairs evaluated.
    """

    def __init__(
        self,
        tree: VantagePointTree,
        ids: np.ndarray,
        queries: np.ndarray,
        k: int,
        factor: float,
    ) -> None:
        self._own_ids = ids
        self._queries = queries
        self._factor = factor
        self._query_squares = np.einsum("ij,ij->i", queries, queries)
        # Unfilled slots hold NaN, which sorts last and never triggers pruning.
        self._distances = np.full((len(queries), k), np.nan)
        self._ids = np.zeros((len(queries), k), np.int64)
        self.n_compared = 0
        self.extend(tree)

    def extend(self, tree: VantagePointTree) -> None:
        """Search another tree, using the results from earlier trees for pruning."""
        self._tree, self._point_squares = tree, np.einsum(
            "ij,ij->i", tree.points, tree.points
        )
        self._home = np.zeros(len(self._queries), np.int64)
        all_query_idx = np.arange(len(self._queries))
        for start, end, query_idx in self._home_leaves(0, len(tree.ids), all_query_idx):
            self._home[query_idx] = start
            self._compare(start, end, query_idx)
        self._visit(0, len(tree.ids), all_query_idx, np.zeros(len(all_query_idx)))

    def found(self) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return query ids, point ids and distances, sorted per query by distance, then id."""
        rows, ranks = np.nonzero(~np.isnan(self._distances))
        return self._own_ids[rows], self._ids[rows, ranks], self._distances[rows, ranks]

    def _home_leaves(
        self, start: int, end: int, query_idx: np.ndarray
    ) -> Iterator[tuple]:
        """Route each query to its containing leaf, whose points give a good initial bound."""
        if end - start <= self._tree.leaf_size:
            if start < end:
                yield start, end, query_idx
        elif len(query_idx):
            is_outside = self._gaps(start, query_idx) >= 0
            inner, outer = _get_child_ranges(start, end)
            yield from self._home_leaves(*inner, query_idx[~is_outside])
            yield from self._home_leaves(*outer, query_idx[is_outside])

    def _visit(
        self, start: int, end: int, query_idx: np.ndarray, lower_bounds: np.ndarray
    ) -> None:
        can_improve = ~(self._factor * lower_bounds > self._distances[query_idx, -1])
        query_idx = query_idx[can_improve]
        lower_bounds = lower_bounds[can_improve]
        if end - start <= self._tree.leaf_size:
            self._compare(start, end, query_idx[self._home[query_idx] != start])
        elif len(query_idx):
            self._compare(start, start + 1, query_idx)
            gaps = self._gaps(start, query_idx)
            tolerance = _DISTANCE_TOLERANCE * (np.abs(gaps) + self._tree.radii[start])
            inner, outer = _get_child_ranges(start, end)
            self._visit(*inner, query_idx, np.maximum(lower_bounds, gaps - tolerance))
            self._visit(*outer, query_idx, np.maximum(lower_bounds, -gaps - tolerance))

    def _gaps(self, vantage_idx: int, query_idx: np.ndarray) -> np.ndarray:
        return (
            euclidean_distance(self._queries[query_idx], self._tree.points[vantage_idx])
            - self._tree.radii[vantage_idx]
        )

    def _compare(self, start: int, end: int, query_idx: np.ndarray) -> None:
        """Prefilter points with one matrix product, then update the top k using exact distances."""
        points = self._tree.points[start:end]
        ids = self._tree.ids[start:end]
        self.n_compared += len(query_idx) * len(points)
        sq_norm_sums = (
            self._query_squares[query_idx, None] + self._point_squares[start:end]
        )
        sq_lower_bounds = (
            sq_norm_sums * (1 - _DISTANCE_TOLERANCE)
            - 2 * self._queries[query_idx] @ points.T
        )
        is_too_far = sq_lower_bounds > self._distances[query_idx, -1:] ** 2
        rows, columns = np.nonzero(
            ~is_too_far & (self._own_ids[query_idx, None] != ids)
        )
        if not len(rows):
            return
        active_idx, rows = np.unique(query_idx[rows], return_inverse=True)
        new_distances = np.full((len(active_idx), len(points)), np.nan)
        new_distances[rows, columns] = euclidean_distance(
            self._queries[active_idx[rows]], points[columns]
        )
        distances = np.hstack([self._distances[active_idx], new_distances])
        candidate_ids = np.hstack(
            [self._ids[active_idx], np.broadcast_to(ids, new_distances.shape)]
        )
        top_k = np.lexsort((candidate_ids, distances))[:, : self._ids.shape[1]]
        self._distances[active_idx] = np.take_along_axis(distances, top_k, axis=1)
        self._ids[active_idx] = np.take_along_axis(candidate_ids, top_k, axis=1)


def euclidean_distance(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Return Euclidean distances along the last axis."""
    return np.sqrt(np.square(left - right).sum(axis=-1))


def _get_child_ranges(start: int, end: int) -> tuple[tuple[int, int], tuple[int, int]]:
    middle = (start + 1 + end) // 2
    return (start + 1, middle), (middle, end)
