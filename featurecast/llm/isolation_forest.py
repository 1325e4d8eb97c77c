"""An isolation forest (Liu, Ting and Zhou, 2008): anomalies take fewer random splits to isolate."""

import math
from dataclasses import dataclass

import numpy as np


def average_path_length(n_samples: int) -> float:
    """Return the mean number of random splits needed to isolate one of ``n_samples`` points."""
    if n_samples <= 2:
        return max(n_samples - 1, 0)
    return (
        2 * (math.log(n_samples - 1) + np.euler_gamma) - 2 * (n_samples - 1) / n_samples
    )


@dataclass(frozen=True)
class IsolationTree:
    """A tree stored as per-node arrays. Children are ``left`` and ``left + 1``; -1 marks a leaf."""

    feature: np.ndarray
    split: np.ndarray
    left: np.ndarray
    low: np.ndarray
    high: np.ndarray
    path_left: np.ndarray

    @classmethod
    def grow(cls, points: np.ndarray, rng: np.random.Generator) -> "IsolationTree":
        """Fit a tree by splitting on random features and values, up to a balanced tree's depth."""
        max_depth = math.ceil(math.log2(len(points)))
        queue, nodes = [(points, 0)], []
        for node_points, depth in queue:
            low = node_points.min(axis=0)
            high = node_points.max(axis=0)
            splittable = np.flatnonzero(high > low)
            if depth == max_depth or not len(splittable):
                nodes.append(
                    (0, 0.0, -1, low, high, average_path_length(len(node_points)))
                )
                continue
            feature = splittable[rng.integers(len(splittable))]
            split = rng.uniform(low[feature], np.nextafter(high[feature], -np.inf))
            nodes.append((feature, split, len(queue), low, high, 1.0))
            goes_right = node_points[:, feature] > split
            queue += [
                (node_points[~goes_right], depth + 1),
                (node_points[goes_right], depth + 1),
            ]
        return cls(*map(np.array, zip(*nodes, strict=True)))

    def path_lengths(self, points: np.ndarray, resolution: float) -> np.ndarray:
        """Return each point's expected depth as if it had been in the training sample.

        A point outside a node's bounding box would have widened the box, and a split in the added
        region would have isolated it immediately. Without this correction, a point far outside the
        training data would score as no more anomalous than the outermost training point.
        """
        lengths = np.zeros(len(points))
        active = np.arange(len(points))
        node = np.zeros(len(points), int)
        survival_prob = np.ones(len(points))
        while len(active):
            coords = points[active]
            low = self.low[node]
            high = self.high[node]
            extent = (high - low).sum(axis=1) + resolution
            survival_prob *= extent / (
                extent + np.abs(coords - coords.clip(low, high)).sum(axis=1)
            )
            lengths[active] += survival_prob * self.path_left[node]
            child = self.left[node] + (
                points[active, self.feature[node]] > self.split[node]
            )
            is_internal = self.left[node] >= 0
            active = active[is_internal]
            node = child[is_internal]
            survival_prob = survival_prob[is_internal]
        return lengths


@dataclass(frozen=True)
class IsolationForest:
    """A forest over similarly scaled features, where differences below ``resolution`` are minor."""

    trees: list[IsolationTree]
    tree_size: int
    resolution: float

    @classmethod
    def grow(
        cls,
        points: np.ndarray,
        n_trees: int,
        tree_size: int,
        resolution: float,
        seed: int,
    ) -> "IsolationForest":
        """Fit each tree on its own subsample. With fewer than two points, the forest is empty."""
        rng = np.random.default_rng(seed)
        n_samples = min(tree_size, len(points))
        samples = [
            rng.choice(points, n_samples, replace=False)
            for _ in range(n_trees * (n_samples > 1))
        ]
        return cls(
            [IsolationTree.grow(sample, rng) for sample in samples],
            n_samples,
            resolution,
        )

    def anomaly_scores(self, points: np.ndarray) -> np.ndarray:
        """Score points from 0 to 1, where about 0.5 or less is normal. An empty forest scores 0.5."""
        if not self.trees:
            return np.full(len(points), 0.5)
        total = sum(tree.path_lengths(points, self.resolution) for tree in self.trees)
        return 2 ** (-total / len(self.trees) / average_path_length(self.tree_size))
