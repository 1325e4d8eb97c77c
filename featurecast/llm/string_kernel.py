"""Gap-weighted subsequence kernel and a landmark-based support vector machine (SVM).

The kernel (Lodhi et al., 2002) counts the subsequences that two strings share, each discounted for
the characters it skips. An inserted character thus weakens a match without breaking it. Spaces are
treated as ordinary characters, so subsequences can cross word boundaries and skip spaces.

Landmarks contribute only contiguous subsequences. Allowing skips on the landmark side would make a
word with a deleted letter look as similar to the landmark as a word with an inserted letter.
"""

from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import cached_property
from itertools import accumulate, product

import numpy as np
import pandas as pd

from featurecast.llm.spans import Characters
from featurecast.llm.words import positions_in_runs

SHORTEST, LONGEST = 4, 22
MAX_SKIPPED = 2
DECAY = 0.5

DENSE_EDGES = 2**21
STRINGS_PER_PASS = 512
PLACES_PER_PASS = 2**16

# Weights are quantized to this step so that sums are exact in any order and ties compare equal.
WEIGHT_STEP = 2.0**-20


class TrieLevel:
    """Maps edges to 1-based state ids, using a dense lookup table if the key space is small."""

    def __init__(self, edges: np.ndarray, n_keys: int):
        self.size = len(edges) + 1
        self._index = pd.Index(edges)
        self._table = None
        if n_keys <= DENSE_EDGES:
            self._table = np.zeros(n_keys, np.min_scalar_type(self.size))
            self._table[edges] = np.arange(1, self.size)

    def follow(self, edges: np.ndarray) -> np.ndarray:
        """Return the state id for each edge, or 0 if the edge is not in this level."""
        if self._table is None:
            return self._index.get_indexer(edges) + 1
        return self._table.take(edges)


class LandmarkKernel:
    """String kernel against a fixed list of landmarks, scaled so a full match scores about 1.

    The landmarks' subsequences are stored in a trie. A string is compared with all landmarks at
    once by traversing the trie and pruning the subsequences that it does not contain.
    """

    def __init__(self, landmarks: Sequence[str]):
        self.landmarks = list(landmarks)
        chars = Characters.verbatim(self.landmarks, MAX_SKIPPED + 1)
        alphabet = np.unique(chars.points)
        self._width = len(alphabet)
        self._letters = np.zeros(alphabet[-1] + 2, np.intp)
        self._letters[alphabet] = np.arange(len(alphabet))
        self._levels: list[TrieLevel] = []
        landmark_ids, nodes, _ = self._occurrences(chars, max_skipped=0)
        self.n_nodes = sum(level.size for level in self._levels[1:])
        cells, counts = np.unique(
            nodes * len(self.landmarks) + landmark_ids, return_counts=True
        )
        self._nodes, self._columns = np.divmod(cells, len(self.landmarks))
        self._squares = np.bincount(self._columns, counts**2)
        self._values = counts / self._squares[self._columns]
        self._firsts = np.searchsorted(self._nodes, np.arange(self.n_nodes + 1))

    def __reduce__(self):
        return type(self), (self.landmarks,)

    def __call__(
        self, strings: Sequence[str], max_skipped: int = MAX_SKIPPED
    ) -> np.ndarray:
        """Return the kernel matrix, with one row per string and one column per landmark."""
        result = np.zeros((len(strings), len(self.landmarks)), np.float32)
        for start in range(0, len(strings), STRINGS_PER_PASS):
            batch = slice(start, start + STRINGS_PER_PASS)
            chars = Characters.verbatim(strings[batch], MAX_SKIPPED + 1)
            rows, nodes, values = self._occurrences(chars, max_skipped)
            counts = self._firsts[nodes + 1] - self._firsts[nodes]
            entries = np.repeat(self._firsts[nodes], counts) + positions_in_runs(counts)
            cells = (
                np.repeat(rows * len(self.landmarks), counts) + self._columns[entries]
            )
            products = np.repeat(values, counts) * self._values[entries]
            result[batch].flat = np.bincount(cells, products, result[batch].size)
        return result

    def cosines(self) -> np.ndarray:
        """Return the cosine-normalized Gram matrix of the landmarks."""
        norms = np.sqrt(self._squares)
        return self(self.landmarks, max_skipped=0) * norms / norms[:, None]

    def node_weights(self, coefficients: np.ndarray) -> np.ndarray:
        """Return what a contiguous match of each trie node adds to a weighted sum of landmarks."""
        return np.bincount(
            self._nodes, self._values * coefficients[self._columns], self.n_nodes
        )

    def walk(
        self, code_points: np.ndarray, max_skipped: int = MAX_SKIPPED
    ) -> Iterator[tuple[int, int, np.ndarray, np.ndarray]]:
        """Yield ``(length, skipped, starts, nodes)`` for the subsequences found in the trie.

        The trie is built lazily during the first traversal, which runs over the landmarks.
        """
        letters = self._letters.take(
            np.pad(code_points, (0, LONGEST + MAX_SKIPPED)), mode="clip"
        )
        frontier, node_offset = (
            self._openings(letters, len(code_points), max_skipped),
            0,
        )
        for level, length in enumerate(range(SHORTEST, LONGEST + 1), start=1):
            for skipped, (starts, states) in enumerate(frontier):
                yield length, skipped, starts, node_offset + states
            sizes = list(accumulate(len(starts) for starts, _ in frontier))
            if length == LONGEST or not sizes[-1]:
                return
            node_offset += self._levels[level].size
            starts, states = map(np.concatenate, zip(*frontier, strict=True))
            states *= self._width
            frontier = []
            for skipped, size in enumerate(sizes):
                edges = states[:size] + letters[length + skipped :].take(starts[:size])
                matched, next_states = _active_states(
                    self._follow(level + 1, edges, self._width)
                )
                frontier.append((starts.take(matched), next_states))

    def _openings(
        self, letters: np.ndarray, count: int, max_skipped: int
    ) -> list[tuple[np.ndarray, np.ndarray]]:
        """Return the start offsets and states of four-letter matches, grouped by skip count.

        Nearly every shorter subsequence is in the trie, so pruning letter by letter gains nothing.
        Instead, four letters are looked up as two pairs, vectorized over all positions.
        """
        skips = range(max_skipped + 1)
        limit = count + 2 + max_skipped
        bases = letters[:limit] * self._width
        pairs = [
            self._follow(0, bases + letters[1 + gap :][:limit], self._width)
            for gap in skips
        ]
        pairs, n_pairs = [ids.astype(np.intp) for ids in pairs], self._levels[0].size
        prefixes = [ids[:count] * n_pairs for ids in pairs]
        matches = [[] for _ in skips]
        for left_gap, mid_gap, right_gap in product(skips, repeat=3):
            if (skipped := left_gap + mid_gap + right_gap) <= max_skipped:
                edges = (
                    prefixes[left_gap]
                    + pairs[right_gap][2 + left_gap + mid_gap :][:count]
                )
                matches[skipped].append(_active_states(self._follow(1, edges, n_pairs)))
        return [
            tuple(map(np.concatenate, zip(*group, strict=True))) for group in matches
        ]

    def _follow(self, level: int, edges: np.ndarray, width: int) -> np.ndarray:
        """Return the target state of each edge ``state * width + step``, or 0 if it is absent."""
        if level == len(self._levels):
            valid_edges = np.unique(edges[(edges > width) & (edges % width > 0)])
            n_parents = self._levels[-1].size if level else self._width
            self._levels.append(TrieLevel(valid_edges, n_parents * width))
        return self._levels[level].follow(edges)

    def _occurrences(
        self, held: Characters, max_skipped: int
    ) -> tuple[np.ndarray, ...]:
        """Return the string index, trie node and decay factor of every matching subsequence."""
        matches = [
            (starts, nodes, np.full(len(nodes), DECAY**skipped))
            for _, skipped, starts, nodes in self.walk(held.points, max_skipped)
        ]
        starts, nodes, values = map(np.concatenate, zip(*matches, strict=True))
        return np.searchsorted(held.bounds, starts, "right") - 1, nodes, values


@dataclass(frozen=True)
class SpanSvm:
    """Kernel SVM using a landmark-based Nystroem approximation (Williams and Seeger, 2001)."""

    kernel: LandmarkKernel
    coefficients: np.ndarray
    bias: float

    @classmethod
    def fit(
        cls,
        landmarks: Sequence[str],
        spans: Sequence[str],
        labels: np.ndarray,
        costs: np.ndarray,
    ) -> "SpanSvm":
        """Minimize the squared hinge loss on the Nystroem features using Newton's method."""
        kernel = LandmarkKernel(landmarks)
        eigvals, eigvecs = np.linalg.eigh(kernel.cosines())
        whitening = eigvecs[:, eigvals > 1e-4] / np.sqrt(eigvals[eigvals > 1e-4])
        features = np.column_stack([kernel(spans) @ whitening, np.ones(len(spans))])
        solution = _fit_squared_hinge(features, labels, costs)
        return cls(kernel, whitening @ solution[:-1], float(solution[-1]))

    def margins(self, spans: Sequence[str]) -> np.ndarray:
        """Return the decision value of each span; values above 0 indicate the positive class."""
        return self.kernel(spans) @ self.coefficients + self.bias

    def sliding_margins(self, code_points: np.ndarray, width: int) -> np.ndarray:
        """Return the decision value of a sliding window of ``width`` characters at every offset.

        The value is a sum over the window's subsequences, so all windows share one trie traversal.
        Prefix sums give the matches that end by the window's end, minus those that start before it.
        """
        margins = np.empty(len(code_points))
        for offset in range(0, len(code_points), PLACES_PER_PASS):
            chunk = code_points[offset : offset + PLACES_PER_PASS + width]
            by_start, by_end = np.zeros((2, len(chunk) + width))
            for length, skipped, starts, nodes in self.kernel.walk(chunk):
                weights = self._weights[skipped].take(nodes)
                np.add.at(by_start[1:], starts, weights)
                np.add.at(by_end[length + skipped - 1 :], starts, weights)
            out = margins[offset : offset + PLACES_PER_PASS]
            out[:] = (
                by_end.cumsum()[width - 1 :][: len(out)] - by_start.cumsum()[: len(out)]
            )
        return margins + self.bias

    @cached_property
    def _weights(self) -> np.ndarray:
        discounts = DECAY ** np.arange(MAX_SKIPPED + 1)
        raw_weights = np.outer(discounts, self.kernel.node_weights(self.coefficients))
        return np.round(raw_weights / WEIGHT_STEP) * WEIGHT_STEP


def _active_states(states: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    indices = np.flatnonzero(states > 0)
    return indices, states.take(indices).astype(np.intp)


def _fit_squared_hinge(
    features: np.ndarray, labels: np.ndarray, costs: np.ndarray
) -> np.ndarray:
    def objective(weights):
        return (
            weights @ weights
            + costs @ np.maximum(1 - labels * (features @ weights), 0) ** 2
        )

    weights = np.zeros(features.shape[1])
    for _ in range(50):
        is_active = labels * (features @ weights) < 1
        sqrt_costs = np.sqrt(costs[is_active])
        scaled = features[is_active]
        scaled *= sqrt_costs[:, None]
        hessian = np.eye(len(weights)) + scaled.T @ scaled
        step = (
            np.linalg.solve(hessian, (sqrt_costs * labels[is_active]) @ scaled)
            - weights
        )
        previous_loss = objective(weights)
        while objective(weights + step) > previous_loss and step.any():
            step /= 2
        weights += step
        if objective(weights) > previous_loss * (1 - 1e-4):
            break
    return weights
