"""An array-backed k-d tree that partitions space into cells for Spark, and each cell into leaves.

Node 1 is the root, and node ``n`` has the children ``2n`` and ``2n + 1``. All distances in this
module are squared.
"""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np

LEAF_ROWS = 256
# Conservative bound on the rounding error of a distance computed by matrix multiplication.
_PRODUCT_ERROR = 1e-12


@dataclass(frozen=True)
class KdTree:
    """Split axes and thresholds of a complete tree whose leaf count is a power of two."""

    axes: np.ndarray
    cuts: np.ndarray

    @classmethod
    def fit(cls, points: np.ndarray, max_leaves: int) -> "KdTree":
        """Build a tree of at most ``max_leaves`` leaves by median splits along the widest axis."""
        num_leaves = 1 << (max(max_leaves, 1).bit_length() - 1)
        axes = np.zeros(num_leaves, np.intp)
        thresholds = np.zeros(num_leaves)
        pending = {1: points}
        for node in range(1, num_leaves):
            node_points = pending.pop(node)
            if len(node_points):
                axes[node], thresholds[node] = _choose_split(node_points)
            is_right = node_points[:, axes[node]] > thresholds[node]
            pending[2 * node], pending[2 * node + 1] = (
                node_points[~is_right],
                node_points[is_right],
            )
        return cls(axes, thresholds)

    @property
    def leaves(self) -> int:
        return len(self.cuts)

    def locate(self, points: np.ndarray) -> np.ndarray:
        """Return the index of the leaf containing each point."""
        rows = np.arange(len(points))
        nodes = np.ones(len(points), np.intp)
        for _ in range(self.leaves.bit_length() - 1):
            nodes = 2 * nodes + (points[rows, self.axes[nodes]] > self.cuts[nodes])
        return nodes - self.leaves


class BoundingBoxes:
    """The minimum bounding box of each tree node. Empty nodes have inverted bounds (low > high)."""

    def __init__(
        self, tree: KdTree, leaves: np.ndarray, lows: np.ndarray, highs: np.ndarray
    ):
        self.leaves = tree.leaves
        self.low = np.full((2 * self.leaves, lows.shape[1]), np.inf)
        self.high = -self.low
        np.minimum.at(self.low, self.leaves + leaves, lows)
        np.maximum.at(self.high, self.leaves + leaves, highs)
        for node in range(self.leaves - 1, 0, -1):
            self.low[node] = np.minimum(self.low[2 * node], self.low[2 * node + 1])
            self.high[node] = np.maximum(self.high[2 * node], self.high[2 * node + 1])

    def within(self, points: np.ndarray, radii: np.ndarray) -> tuple[np.ndarray, ...]:
        """Return the row, leaf and distance for each box within a point's radius, sorted by row."""
        rows = np.arange(len(points))
        nodes = np.ones(len(points), np.intp)
        for depth in range(self.leaves.bit_length()):
            if depth:
                rows = np.repeat(rows, 2)
                nodes = (2 * nodes[:, None] + [0, 1]).ravel()
            dists = np.zeros(len(rows))
            for values, low, high in zip(points.T, self.low.T, self.high.T):
                dists += np.square(
                    values[rows] - np.clip(values[rows], low[nodes], high[nodes])
                )
            in_radius = (dists <= radii[rows]) & np.isfinite(dists)
            rows = rows[in_radius]
            nodes = nodes[in_radius]
            dists = dists[in_radius]
        return rows, nodes - self.leaves, dists


class PointIndex:
    """An in-memory index for exact nearest-neighbour search within one task."""

    def __init__(self, points: np.ndarray, folds: np.ndarray):
        self.points, self.folds = points, folds
        self.tree = KdTree.fit(points, len(points) // LEAF_ROWS)
        leaves = self.tree.locate(points)
        self.boxes = BoundingBoxes(self.tree, leaves, points, points)
        self.members = dict(_positions_by_value(leaves))

    def nearest(
        self, queries: np.ndarray, folds: np.ndarray, radii: np.ndarray, k: int
    ) -> tuple[np.ndarray, ...]:
        """Find each query's ``k`` nearest points in other folds.

        Returns query rows, point rows and distances. Points outside a query's radius are
        excluded, and ties are broken by the lowest point index.
        """
        rows, point_rows = self._candidates(queries, folds, radii.copy(), k)
        dists = np.zeros(len(rows))
        for query_values, point_values in zip(queries.T, self.points.T):
            dists += np.square(query_values[rows] - point_values[point_rows])
        order = np.lexsort((point_rows, dists, rows))
        rows = rows[order]
        point_rows = point_rows[order]
        dists = dists[order]
        ranks = np.arange(len(rows)) - np.searchsorted(rows, rows)
        is_neighbour = (ranks < k) & (dists <= radii[rows])
        return rows[is_neighbour], point_rows[is_neighbour], dists[is_neighbour]

    def _candidates(
        self, queries: np.ndarray, folds: np.ndarray, radii: np.ndarray, k: int
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return a small superset of the top k, using approximate distances and shrinking radii."""
        top_k = np.full((len(queries), k), np.inf)
        pairs = [(np.empty(0, np.intp), np.empty(0, np.intp), np.empty(0))]

        def search_leaf(leaf: int, rows: np.ndarray) -> None:
            members = self.members[leaf]
            dists, error = _approximate_distances(queries[rows], self.points[members])
            dists[folds[rows, None] == self.folds[members]] = np.inf
            top_k[rows] = np.partition(np.hstack([top_k[rows], dists + error]), k - 1)[
                :, :k
            ]
            radii[rows] = np.minimum(radii[rows], top_k[rows, k - 1])
            i, j = np.nonzero((dists <= radii[rows, None] + error) & (dists < np.inf))
            pairs.append((rows[i], members[j], dists[i, j] - error[i, 0]))

        home_leaves = self.tree.locate(queries)
        for leaf, rows in _positions_by_value(home_leaves):
            if leaf in self.members:
                search_leaf(leaf, rows)
        rows, leaves, box_dists = self.boxes.within(queries, radii)
        for leaf, idx in _positions_by_value(leaves):
            search_leaf(
                leaf,
                rows[
                    idx[
                        (box_dists[idx] <= radii[rows[idx]])
                        & (home_leaves[rows[idx]] != leaf)
                    ]
                ],
            )

        rows, point_rows, lower_bounds = map(np.concatenate, zip(*pairs))
        in_radius = lower_bounds <= radii[rows]
        return rows[in_radius], point_rows[in_radius]


def _choose_split(points: np.ndarray) -> tuple[int, float]:
    """Return the axis with the largest interquartile range (robust to outliers) and its median."""
    ranks = np.arange(5) * (len(points) - 1) // 4
    minimum, q1, median, q3, maximum = np.partition(points, ranks, axis=0)[ranks]
    axis = np.argmax(q3 - q1 if (q3 > q1).any() else maximum - minimum)
    # Splitting at the maximum would leave one side empty.
    return axis, min(median[axis], np.nextafter(maximum[axis], -np.inf))


def _approximate_distances(
    queries: np.ndarray, points: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Compute distances to a leaf's points by matrix product, with an error bound per query."""
    query_norms = np.square(queries).sum(axis=1, keepdims=True)
    point_norms = np.square(points).sum(axis=1)
    dists = query_norms + point_norms - 2 * queries @ points.T
    return dists, _PRODUCT_ERROR * (query_norms + point_norms.max())


def _positions_by_value(values: np.ndarray) -> Iterator[tuple[int, np.ndarray]]:
    order = np.argsort(values, kind="stable")
    distinct, starts = np.unique(values[order], return_index=True)
    return zip(distinct.tolist(), np.split(order, starts[1:]))
