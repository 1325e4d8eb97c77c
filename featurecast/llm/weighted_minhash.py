"""Weighted MinHash sketches using improved consistent weighted sampling (Ioffe, 2010).

Two sketches match at any given position with a probability equal to the weighted Jaccard similarity
of their sets: the sum of the element-wise minimum weights divided by the sum of the maximums.
"""

import math
from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
import pandas as pd

from featurecast.llm.shingles import Bag
from featurecast.llm.words import mix64

SAMPLE_TYPE = np.dtype("<u2")
SHINGLES_PER_PASS = 256
GAMMA_TABLE_ROWS = 1024
EXPECTED_CANDIDATES = 8

# Scales a 32-bit integer to a float that stays below 1 even after rounding.
UNIFORM_SCALE = np.float32(2**-32 * (1 - 2**-23))

# About 1 in 10,000 pairs at the threshold match at a rate this many standard deviations below it.
AGREEMENT_DEVIATIONS = 4

# Target probabilities that a pair at the threshold matches on a given band, and on no band.
BAND_AGREEMENT = 0.25
FALSE_NEGATIVE_RATE = 0.002


class WeightedMinHashSampler:
    """Draws ``n_samples`` consistent weighted samples from a bag, deterministically by ``seed``."""

    def __init__(self, n_samples: int, seed: int):
        rng = np.random.default_rng(seed)
        self._factors = rng.integers(2**32, size=(3, n_samples), dtype=np.uint32) | 1
        self._c = rng.gamma(2, size=(n_samples, GAMMA_TABLE_ROWS)).T.astype(
            np.float32, order="C"
        )

    def sketch(self, bag: Bag) -> np.ndarray:
        """Return a 16-bit fingerprint of each sample (a shingle and its quantized weight ``t``)."""
        shingles, weights = bag
        # The minimum ``a`` of a sample is exponentially distributed with the total weight as rate.
        upper_bound = EXPECTED_CANDIDATES / weights.sum()
        while True:
            min_log_a, selected = self._winners(shingles, weights, upper_bound)
            if min_log_a.max() <= np.log(upper_bound):
                return mix64(selected).astype(SAMPLE_TYPE)
            upper_bound *= 2

    def _winners(
        self, shingles: np.ndarray, weights: np.ndarray, upper_bound: float
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the minimum ``ln a`` and the selected element for each sample.

        Results are exact only where ``a`` is below ``upper_bound``. The draws are r = -ln(u1 * u2),
        c ~ Gamma(2, 1) and a uniform beta. Since ``a`` is at least c * u1 * u2 / weight, most draws
        are pruned before any logarithm is computed.
        """
        rehashed = mix64(shingles)
        n_samples = self._c.shape[1]
        seeds = np.stack([shingles, shingles >> 32, rehashed]).astype(np.uint32) | 1
        c_rows = (rehashed >> 32).view(np.int64) % GAMMA_TABLE_ROWS
        limits = (upper_bound * weights * 2.0**64).astype(np.float32)
        candidates = []
        for start in range(0, len(shingles), SHINGLES_PER_PASS):
            batch = slice(start, start + SHINGLES_PER_PASS)
            product = (seeds[0, batch, None] * self._factors[0]).astype(np.float32)
            product *= (seeds[1, batch, None] * self._factors[1]).astype(np.float32)
            c = self._c.take(c_rows[batch], axis=0)
            cells = np.flatnonzero(c * product <= limits[batch, None])
            candidates.append(
                (cells + start * n_samples, product.take(cells), c.take(cells))
            )

        cells, product, c = map(np.concatenate, zip(*candidates, strict=True))
        shingle_idx = cells // n_samples
        sample_idx = cells - shingle_idx * n_samples
        r = -np.log(product * UNIFORM_SCALE**2)
        beta = (seeds[2].take(shingle_idx) * self._factors[2].take(sample_idx)).astype(
            np.float32
        ) * UNIFORM_SCALE
        t = np.floor(np.log(weights).astype(np.float32).take(shingle_idx) / r + beta)
        log_a = np.log(c) - r * (t - beta + 1)
        min_log_a = np.full(n_samples, np.inf, np.float32)
        selected = np.zeros(n_samples, np.uint64)
        np.minimum.at(min_log_a, sample_idx, log_a)
        argmin = np.flatnonzero(log_a == min_log_a.take(sample_idx))
        selected[sample_idx[argmin]] = shingles[shingle_idx[argmin]] + t[argmin].astype(
            np.int64
        ).view(np.uint64)
        return min_log_a, selected


@dataclass(frozen=True)
class Banding:
    """LSH layout of ``bands`` bands of ``rows`` samples; texts that share a band are candidates.

    The defaults find a pair at similarity 0.8 with probability 0.998, and one at 0.85 with 0.99995.
    """

    threshold: float = 0.8
    bands: int = 21
    rows: int = 6

    @classmethod
    def for_threshold(cls, threshold: float) -> "Banding":
        """Choose bands and rows whose recall at ``threshold`` matches that of the defaults."""
        if not 0 < threshold < 1:
            raise ValueError("The threshold must lie between 0 and 1")
        rows = max(int(math.log(BAND_AGREEMENT, threshold)), 2)
        return cls(
            threshold,
            math.ceil(math.log(FALSE_NEGATIVE_RATE, 1 - threshold**rows)),
            rows,
        )

    @property
    def samples(self) -> int:
        """The length of a sketch."""
        return self.bands * self.rows

    def promising(self, sketch: np.ndarray, others: np.ndarray) -> np.ndarray:
        """Return a mask of ``others`` that share a band with the sketch and may meet the threshold."""
        std_dev = (self.threshold * (1 - self.threshold) / self.samples) ** 0.5
        min_matches = (self.threshold - AGREEMENT_DEVIATIONS * std_dev) * self.samples
        matches = others == sketch
        mask = matches.sum(axis=1) >= min_matches
        mask[mask] = (
            matches[mask].reshape(-1, self.bands, self.rows).all(axis=2).any(axis=1)
        )
        return mask


class WeightedJaccardScorer:
    """Computes exact weighted Jaccard similarities within a group of non-empty bags."""

    def __init__(self, bags: Sequence[Bag]):
        shingles, self._weights = zip(*bags, strict=True)
        ids, distinct = pd.factorize(np.concatenate(shingles))
        self._sizes = np.array([len(bag_shingles) for bag_shingles in shingles])
        self._ids = np.split(ids, self._sizes.cumsum()[:-1])
        self._totals = np.array([weights.sum() for weights in self._weights])
        self._dense = np.zeros(len(distinct))

    def similarities(self, query: int, others: np.ndarray) -> np.ndarray:
        """Return the similarity of the bag at index ``query`` to each bag indexed by ``others``."""
        self._dense[self._ids[query]] = self._weights[query]
        query_weights = self._dense[np.concatenate([self._ids[i] for i in others])]
        self._dense[self._ids[query]] = 0
        min_weights = np.minimum(
            query_weights, np.concatenate([self._weights[i] for i in others])
        )
        overlap = np.add.reduceat(
            min_weights, self._sizes[others].cumsum() - self._sizes[others]
        )
        # Round so that summation order cannot push an exact tie below the threshold.
        return (overlap / (self._totals[query] + self._totals[others] - overlap)).round(
            12
        )
