"""Strategies for partitioning a vector space into balanced regions that a search can prune without scanning.

Each class defines a cost (lower for better neighbors) and a lower bound on that cost per region. The cost also has
an approximate (*rough*) form, a single matrix product of lifted vectors, which is fast but subject to rounding error.
"""

from dataclasses import dataclass

import numpy as np

BOX_AXES = 8


@dataclass(frozen=True)
class Boxes:
    """Partitioning for Euclidean distance, using median splits along the top principal axes (Sproull, 1991)."""

    centre: np.ndarray
    axes: np.ndarray
    lows: np.ndarray
    highs: np.ndarray

    @classmethod
    def fit(
        cls, points: np.ndarray, num_regions: int, covering: bool
    ) -> tuple["Boxes", list[np.ndarray]]:
        """Return the boxes and their point indices. Boxes tile the space if `covering`, else they have tight bounds."""
        centre = np.median(points[:: len(points) // 2048 + 1], axis=0)
        centred = points - centre
        max_offsets = np.abs(centred).max(axis=1)
        # Exclude outliers so that a few unscaled tracks do not dominate the principal axes.
        inliers = centred[max_offsets <= np.quantile(max_offsets, 0.9)]
        axes = np.linalg.eigh(inliers.T @ inliers)[1][:, ::-1][:, :BOX_AXES]
        projected = centred @ axes
        unbounded = np.full(axes.shape[1], np.inf)
        stack = [
            (
                np.arange(len(points)),
                -unbounded,
                unbounded,
                min(num_regions, len(points)),
            )
        ]
        boxes = []
        while stack:
            members, low, high, num_leaves = stack.pop()
            box_points = projected[members]
            if num_leaves == 1:
                boxes.append(
                    (members, low, high)
                    if covering
                    else (members, box_points.min(axis=0), box_points.max(axis=0))
                )
                continue
            quartiles = np.quantile(
                box_points[:: len(box_points) // 256 + 1], [0.25, 0.75], axis=0
            )
            axis = np.argmax(quartiles[1] - quartiles[0])
            split_index = len(members) * (num_leaves // 2) // num_leaves
            order = np.argpartition(box_points[:, axis], split_index)
            axis_mask = np.arange(len(low)) == axis
            split_value = box_points[order[split_index], axis]
            stack.append(
                (
                    members[order[:split_index]],
                    low,
                    np.where(axis_mask, split_value, high),
                    num_leaves // 2,
                )
            )
            stack.append(
                (
                    members[order[split_index:]],
                    np.where(axis_mask, split_value, low),
                    high,
                    num_leaves - num_leaves // 2,
                )
            )
        members, lows, highs = zip(*boxes, strict=True)
        return cls(centre, axes, np.array(lows), np.array(highs)), list(members)

    def __len__(self) -> int:
        return len(self.lows)

    def floors(self, queries: np.ndarray) -> np.ndarray:
        """Return the distance from each query to each box, a lower bound for the points in that box."""
        squared_distances = np.zeros((len(queries), len(self)))
        delta = np.empty_like(squared_distances)
        for coords, low, high in zip(
            ((queries - self.centre) @ self.axes).T,
            self.lows.T,
            self.highs.T,
            strict=True,
        ):
            np.minimum(
                np.maximum(coords[:, None], low.copy(), out=delta),
                high.copy(),
                out=delta,
            )
            delta -= coords[:, None]
            squared_distances += np.square(delta, out=delta)
        return np.sqrt(squared_distances, out=squared_distances)

    def home(self, points: np.ndarray) -> np.ndarray:
        return self.floors(points).argmin(axis=1)

    def lift_points(self, points: np.ndarray) -> np.ndarray:
        centred = points - self.centre
        return np.column_stack(
            [-2 * centred, np.square(centred).sum(axis=1), np.ones(len(points))]
        )

    def lift_queries(self, queries: np.ndarray) -> np.ndarray:
        centred = queries - self.centre
        return np.column_stack(
            [centred, np.ones(len(queries)), np.square(centred).sum(axis=1)]
        )

    @staticmethod
    def to_rough(cost: np.ndarray) -> np.ndarray:
        return np.square(cost)

    @staticmethod
    def from_rough(approx_cost: np.ndarray) -> np.ndarray:
        return np.sqrt(np.maximum(approx_cost, 0))

    @staticmethod
    def cost(queries: np.ndarray, points: np.ndarray) -> np.ndarray:
        return np.sqrt(np.square(queries - points).sum(axis=1))


@dataclass(frozen=True)
class NormBands:
    """Partitioning for negative inner product by descending norm, which bounds a vector's score (Teflioudi, 2015)."""

    ceilings: np.ndarray

    @classmethod
    def fit(
        cls, points: np.ndarray, num_regions: int, covering: bool
    ) -> tuple["NormBands", list[np.ndarray]]:
        norms = np.linalg.norm(points, axis=1)
        members = np.array_split(
            np.argsort(-norms, kind="stable"), min(num_regions, len(points))
        )
        max_norms = np.array([norms[band[0]] for band in members])
        if covering:
            max_norms[0] = np.finfo(np.float32).max
        return cls(max_norms), members

    def __len__(self) -> int:
        return len(self.ceilings)

    def floors(self, queries: np.ndarray) -> np.ndarray:
        return -np.outer(np.linalg.norm(queries, axis=1), self.ceilings)

    def home(self, points: np.ndarray) -> np.ndarray:
        return np.searchsorted(
            -self.ceilings[1:], -np.linalg.norm(points, axis=1), side="right"
        )

    @staticmethod
    def lift_points(points: np.ndarray) -> np.ndarray:
        return -points

    @staticmethod
    def lift_queries(queries: np.ndarray) -> np.ndarray:
        return queries

    @staticmethod
    def to_rough(cost: np.ndarray) -> np.ndarray:
        return cost

    from_rough = to_rough

    @staticmethod
    def cost(queries: np.ndarray, points: np.ndarray) -> np.ndarray:
        return -(queries * points).sum(axis=1)


METRICS = {"euclidean": Boxes, "inner_product": NormBands}
