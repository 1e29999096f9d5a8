"""Bin packing for one pool of items: best-fit decreasing, then swap-based local search."""

from bisect import bisect_left, insort
from itertools import combinations, groupby, islice

import numpy as np


def best_fit_decreasing(lengths: np.ndarray, capacity: int) -> np.ndarray:
    """Assign items, longest first, to the fullest bin they fit in, and return each item's bin."""
    bins = np.empty(len(lengths), np.int64)
    open_bins, num_bins = [], 0
    for item in np.argsort(-lengths, kind="stable").tolist():
        length = int(lengths[item])
        idx = bisect_left(open_bins, (length, 0))
        if idx < len(open_bins):
            free_space, bin_id = open_bins.pop(idx)
        else:
            free_space = capacity
            bin_id = num_bins
            num_bins = num_bins + 1
        bins[item] = bin_id
        if free_space > length:
            insort(open_bins, (free_space - length, bin_id))
    return bins


def improve_by_swaps(
    lengths: np.ndarray, bins: np.ndarray, capacity: int
) -> np.ndarray:
    """Swap items between underfull bins to increase the sum of squared bin loads.

    This shifts load from lighter bins to heavier ones, which can empty the lighter bins. The search
    stops when no swap improves the objective or the bin count reaches its lower bound.
    """
    bins = bins.copy()
    loads = np.bincount(bins, lengths).astype(np.int64)
    min_bins = bin_count_lower_bound(lengths, capacity)
    movable_items = np.flatnonzero(loads[bins] < capacity)
    improved = True
    while improved:
        improved = False
        for target_bin in np.argsort(-loads, kind="stable").tolist():
            while 0 < loads[target_bin] < capacity:
                if np.count_nonzero(loads) <= min_bins:
                    return bins
                swap = _find_best_swap(
                    target_bin, movable_items, lengths, bins, loads, capacity
                )
                if swap is None:
                    break
                outgoing, incoming = swap
                source_bin = bins[incoming]
                delta = lengths[incoming] - lengths[outgoing].sum()
                bins[outgoing], bins[incoming] = source_bin, target_bin
                loads[target_bin] += delta
                loads[source_bin] -= delta
                movable_items = movable_items[loads[bins[movable_items]] < capacity]
                improved = True
    return bins


def bin_count_lower_bound(lengths: np.ndarray, capacity: int) -> int:
    """Return a lower bound on the bin count, accounting for gaps too small for longer items."""
    counts = np.bincount(lengths, minlength=capacity + 1)
    cum_items = np.cumsum(counts)
    cum_tokens = np.cumsum(counts * np.arange(capacity + 1))
    thresholds = np.arange(1, (capacity + 1) // 2 + 1)
    dedicated_bins = cum_items[-1] - cum_items[capacity - thresholds]
    shared_bins = -(
        (cum_tokens[thresholds - 1] - cum_tokens[capacity - thresholds]) // capacity
    )
    return int(
        max(
            (dedicated_bins + shared_bins).max(),
            cum_items[-1] - cum_items[capacity // 2],
        )
    )


def _find_best_swap(
    target_bin: int,
    movable_items: np.ndarray,
    lengths: np.ndarray,
    bins: np.ndarray,
    loads: np.ndarray,
    capacity: int,
) -> tuple[list[int], int] | None:
    """Find the best improving swap of up to two items in `target_bin` for one in another bin."""
    in_target = bins[movable_items] == target_bin
    other_items = movable_items[~in_target]
    if not len(other_items):
        return None
    candidates = _swap_candidates_by_length(movable_items[in_target], lengths)
    other_loads = loads[bins[other_items]]
    delta = lengths[other_items] - np.array(list(candidates))[:, None]
    fits = (delta <= capacity - loads[target_bin]) & (delta >= other_loads - capacity)
    gains = delta * (delta + loads[target_bin] - other_loads) * fits
    row, col = np.unravel_index(gains.argmax(), gains.shape)
    return (
        (list(candidates.values())[row], other_items[col])
        if gains[row, col] > 0
        else None
    )


def _swap_candidates_by_length(
    items: np.ndarray, lengths: np.ndarray
) -> dict[int, list[int]]:
    """Map each achievable total length to one subset of up to two items."""
    item_lengths = dict(zip(items.tolist(), lengths[items].tolist(), strict=True))
    by_length = groupby(
        sorted(item_lengths, key=item_lengths.get), key=item_lengths.get
    )
    representatives = [item for _, group in by_length for item in islice(group, 2)]
    subsets = (
        subset for size in (2, 1, 0) for subset in combinations(representatives, size)
    )
    return {sum(map(item_lengths.get, subset)): list(subset) for subset in subsets}
