"""Vector search within a single task, over a bounded set of points and queries."""

from collections.abc import Iterator

import numpy as np

from tunemesh.functions.numbers import DECIMALS

LEAF_SIZE = 512
# Costs within this tolerance may tie after rounding, so pruning bounds are widened by it.
TIE_TOLERANCE = 2 * 10.0**-DECIMALS
APPROX_ERROR_BOUND = 1e-13
# Each query scans its closest leaves first, tightening its radius after each of these leaf counts.
LEAVES_PER_PASS = (1, 6)
MAX_PENDING_HITS = 100_000
# Approximate number of vector elements per batch when computing exact costs.
COST_VALUES = 1 << 16


def positions_within_groups(keys: np.ndarray) -> np.ndarray:
    """Return each key's zero-based position within its group of equal keys. `keys` must be sorted."""
    return np.arange(len(keys)) - np.searchsorted(keys, keys)


def _count_prior_duplicates(points: np.ndarray) -> np.ndarray:
    """Return the number of earlier duplicates of each point."""
    rows = points.view(f"V{points.shape[1] * points.itemsize}").ravel()
    order = np.argsort(rows, kind="stable")
    counts = np.empty(len(points), np.int64)
    counts[order] = positions_within_groups(rows[order])
    return counts


class Tile:
    """In-memory index of points, split into leaves scanned with one matrix product each. Input order breaks ties."""

    def __init__(self, metric: type, points: np.ndarray):
        self.points = np.ascontiguousarray(points)
        self.leaves, self.members = metric.fit(
            self.points, -(-len(points) // LEAF_SIZE), covering=False
        )
        self.lifted = [
            self.leaves.lift_points(self.points[members]).T for members in self.members
        ]
        self.errors = [
            np.abs(lifted).max(axis=1) * APPROX_ERROR_BOUND for lifted in self.lifted
        ]
        self.copy_numbers = _count_prior_duplicates(self.points)
        self.first_copies = np.array(
            [self.copy_numbers[members].min() for members in self.members]
        )
        self.leaf_of, self.slot_of = np.empty((2, len(points)), np.int64)
        for leaf, members in enumerate(self.members):
            self.leaf_of[members], self.slot_of[members] = leaf, np.arange(len(members))

    def _costs(
        self, queries: np.ndarray, query_idx: np.ndarray, point_idx: np.ndarray
    ) -> np.ndarray:
        costs = np.empty(len(query_idx))
        batch_size = COST_VALUES // self.points.shape[1] + 1
        for start in range(0, len(query_idx), batch_size):
            batch = slice(start, start + batch_size)
            costs[batch] = self.leaves.cost(
                queries[query_idx[batch]], self.points[point_idx[batch]]
            )
        return np.round(costs, DECIMALS)

    def within(self, queries: np.ndarray, radius: np.ndarray) -> Iterator[tuple]:
        """Yield (query indices, point indices, costs) for all points within each query's radius, leaf by leaf."""
        lifted = self.leaves.lift_queries(queries)
        limit = radius + TIE_TOLERANCE
        for leaf, scan_mask in enumerate(
            (self.leaves.floors(queries) <= limit[:, None]).T
        ):
            query_idx = np.flatnonzero(scan_mask)
            bound = (
                self.leaves.to_rough(limit[query_idx])
                + np.abs(lifted[query_idx]) @ self.errors[leaf]
            )
            hit_rows, slots = np.nonzero(
                lifted[query_idx] @ self.lifted[leaf] <= bound[:, None]
            )
            query_idx = query_idx[hit_rows]
            point_idx = self.members[leaf][slots]
            costs = self._costs(queries, query_idx, point_idx)
            in_radius = costs <= radius[query_idx]
            yield query_idx[in_radius], point_idx[in_radius], costs[in_radius]

    def nearest(
        self, queries: np.ndarray, radius: np.ndarray, excluded: np.ndarray, k: int
    ) -> tuple:
        """Return sorted (query indices, point indices, costs) for each query's top `k` points within its radius.

        `excluded` lists (query index, point index) pairs to skip. Leaves entirely outside the radius are pruned.
        """
        lower_bounds, lifted, radius = (
            self.leaves.floors(queries),
            self.leaves.lift_queries(queries),
            radius.copy(),
        )
        excluded = excluded[np.argsort(self.leaf_of[excluded[:, 1]])]
        excluded_by_leaf = np.split(
            excluded,
            np.searchsorted(
                self.leaf_of[excluded[:, 1]], np.arange(1, len(self.leaves))
            ),
        )
        max_copies = k + np.bincount(excluded[:, 0], minlength=len(queries))
        best = (np.empty(0, np.int64), np.empty(0, np.int64), np.empty(0))

        def merge_top_k(hits: list) -> tuple:
            query_idx, point_idx = (
                np.concatenate(part) for part in zip(best[:2], *hits, strict=True)
            )
            costs = np.concatenate(
                [
                    best[2],
                    self._costs(
                        queries, query_idx[len(best[2]) :], point_idx[len(best[2]) :]
                    ),
                ]
            )
            order = np.lexsort((point_idx, costs, query_idx))
            ranks = positions_within_groups(query_idx[order])
            kth_idx = order[ranks == k - 1]
            top_k_idx = order[ranks < k]
            radius[query_idx[kth_idx]] = np.minimum(
                radius[query_idx[kth_idx]], costs[kth_idx]
            )
            return query_idx[top_k_idx], point_idx[top_k_idx], costs[top_k_idx]

        unvisited = self.first_copies < max_copies[:, None]
        for leaf_count in [
            *(count for count in LEAVES_PER_PASS if count < len(self.leaves)),
            None,
        ]:
            scan_mask = unvisited & (lower_bounds <= (radius + TIE_TOLERANCE)[:, None])
            if leaf_count is not None:
                scan_mask &= (
                    lower_bounds
                    <= np.partition(lower_bounds, leaf_count - 1, axis=1)[
                        :, leaf_count - 1 : leaf_count
                    ]
                )
            unvisited &= ~scan_mask
            hits, pending_count = [], 0
            for leaf in np.flatnonzero(scan_mask.any(axis=0)):
                query_idx = np.flatnonzero(scan_mask[:, leaf])
                hits.append(
                    self._scan(
                        leaf,
                        query_idx,
                        lifted[query_idx],
                        radius[query_idx],
                        excluded_by_leaf[leaf],
                        max_copies[query_idx],
                        k,
                    )
                )
                if (
                    pending_count := pending_count + len(hits[-1][0])
                ) > MAX_PENDING_HITS:
                    best, hits, pending_count = merge_top_k(hits), [], 0
            best = merge_top_k(hits)
        return best

    def _scan(
        self, leaf: int, query_idx, lifted, radius, excluded, max_copies, k: int
    ) -> tuple:
        """Return (query indices, point indices) for the top-`k` candidates in one leaf."""
        approx_costs = lifted @ self.lifted[leaf]
        error = np.abs(lifted) @ self.errors[leaf]
        members = self.members[leaf]
        # Mask pairs with NaN, which fails every comparison and sorts last.
        if len(excluded):
            positions = np.searchsorted(query_idx, excluded[:, 0]).clip(
                max=len(query_idx) - 1
            )
            is_present = query_idx[positions] == excluded[:, 0]
            approx_costs[
                positions[is_present], self.slot_of[excluded[is_present, 1]]
            ] = np.nan
        if (prior_duplicates := self.copy_numbers[members]).max() >= k:
            approx_costs[prior_duplicates >= max_copies[:, None]] = np.nan
        is_candidate = (
            approx_costs
            <= (self.leaves.to_rough(radius + TIE_TOLERANCE) + error)[:, None]
        )
        if np.count_nonzero(is_candidate) > 2 * k * len(query_idx):
            radius = np.fmin(
                radius,
                self.leaves.from_rough(
                    np.partition(approx_costs, k - 1, axis=1)[:, k - 1] + error
                ),
            )
            is_candidate = (
                approx_costs
                <= (self.leaves.to_rough(radius + TIE_TOLERANCE) + error)[:, None]
            )
        hit_rows, slots = np.divmod(np.flatnonzero(is_candidate), len(members))
        return query_idx[hit_rows], members[slots]
