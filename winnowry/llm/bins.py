"""Per-partition bin packing: best-fit decreasing and a lower bound on the number of bins."""

import numpy as np

_STAIRCASES = range(1, 21)
_CUTOFFS = 512


def best_fit_decreasing(
    sizes: np.ndarray, capacity: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return each item's bin ID (the index of the bin's first item) and its offset in that bin.

    Items are placed in descending size order, ties in input order, into the fullest bin they fit.
    """
    bin_ids, offsets = np.empty((2, len(sizes)), np.int64)
    bins_by_free_space: dict[int, list[int]] = {}
    # Bit r is set while a bin has exactly r free; the best fit is the lowest set bit r >= size.
    free_space_mask = 0
    order = np.argsort(-sizes, kind="stable")
    for item, size in zip(order.tolist(), sizes[order].tolist()):
        bin_id, free_space = item, capacity
        if fit_mask := free_space_mask >> size:
            free_space = size + (fit_mask & -fit_mask).bit_length() - 1
            bin_id = bins_by_free_space[free_space].pop()
            if not bins_by_free_space[free_space]:
                free_space_mask ^= 1 << free_space
        bin_ids[item], offsets[item] = bin_id, capacity - free_space
        bins_by_free_space.setdefault(free_space - size, []).append(bin_id)
        free_space_mask |= 1 << (free_space - size)
    return bin_ids, offsets


def lower_bound(sizes: np.ndarray, capacity: int) -> int:
    """Return a lower bound on the number of bins needed to pack ``sizes``.

    A dual-feasible function maps sizes so that any items that fit in one bin still fit, so the
    mapped volume gives a lower bound. This uses the tightest bound from the functions of Fekete and
    Schepers (2001): sizes below a cutoff map to 0 and their complements to the full capacity,
    optionally rounded down by a staircase function with k + 1 steps. All arithmetic is in integers.
    """
    distinct, counts = np.unique(sizes.astype(np.int64), return_counts=True)
    half = capacity // 2
    cutoffs = np.unique(np.linspace(0, half, min(half, _CUTOFFS) + 1).astype(np.int64))[
        :, None
    ]
    mapped = np.where(
        distinct > capacity - cutoffs, capacity, distinct * (distinct >= cutoffs)
    )
    bounds = [-(-(mapped @ counts).max() // capacity)]
    for k in _STAIRCASES:
        steps, remainder = np.divmod((k + 1) * mapped, capacity)
        volume = np.where(remainder == 0, k * mapped, steps * capacity) @ counts
        bounds.append(-(-volume.max() // (k * capacity)))
    return int(max(bounds))
