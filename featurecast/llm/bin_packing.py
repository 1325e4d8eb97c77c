"""Best-fit decreasing bin packing for one partition, and lower bounds on the optimal bin count."""

import numpy as np

STAIRCASE_STEPS = 20


def best_fit_decreasing(lengths: np.ndarray, capacity: int) -> np.ndarray:
    """Assign items, longest first, to the fullest bin they fit in. Return zero-based bin ids."""
    bin_ids = np.empty(len(lengths), np.int64)
    bins_by_space = [[] for _ in range(capacity + 1)]
    # Bit r of the mask is set while some bin has a remaining capacity of exactly r.
    space_mask, n_bins = 0, 0
    order = np.argsort(-lengths, kind="stable")
    for item, length in zip(order.tolist(), lengths[order].tolist(), strict=True):
        if fit_mask := space_mask >> length:
            free_space = length + (fit_mask & -fit_mask).bit_length() - 1
            bin_id = bins_by_space[free_space].pop()
            if not bins_by_space[free_space]:
                space_mask ^= 1 << free_space
        else:
            free_space = capacity
            bin_id = n_bins
            n_bins = n_bins + 1
        bins_by_space[free_space - length].append(bin_id)
        space_mask |= 1 << (free_space - length)
        bin_ids[item] = bin_id
    return bin_ids


def lower_bound(lengths: np.ndarray, capacity: int) -> int:
    """Return a lower bound on the number of bins required (Fekete and Schepers, 2001).

    A dual-feasible function rescales items so that any set that fit in a bin still fits, so the
    rescaled total gives a lower bound. This tries the identity and staircase functions with 1 to
    ``STAIRCASE_STEPS`` steps. Each is combined with every size threshold: items below the threshold
    are dropped, and items that leave less free space than the threshold count as a full bin.
    """
    counts = np.bincount(lengths, minlength=capacity + 1)
    sizes = np.arange(capacity + 1)
    thresholds = np.arange(1, max(capacity // 2, 1) + 1)
    n_large = counts.sum() - counts.cumsum()[capacity - thresholds]
    functions = [sizes]
    for steps in range(1, STAIRCASE_STEPS + 1):
        level, remainder = np.divmod((steps + 1) * sizes, capacity)
        functions.append(np.where(remainder == 0, steps * sizes, level * capacity))

    def compute_bound(scaled_sizes):
        cumulative = (counts * scaled_sizes).cumsum()
        bin_size = scaled_sizes[capacity]
        totals = (
            cumulative[capacity - thresholds]
            - cumulative[thresholds - 1]
            + n_large * bin_size
        )
        return int(-(-totals.max() // bin_size))

    return max(map(compute_bound, functions))
