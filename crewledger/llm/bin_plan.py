"""Bin packing of items into fixed-capacity sequences, planned from a length histogram alone.

Items of equal length are interchangeable, so the size of the plan is bounded by the sequence
capacity, regardless of the number of items.
"""

from bisect import bisect_left, insort
from collections import Counter
from collections.abc import Iterator, Mapping
from typing import NamedTuple

import numpy as np


class PlacementRun(NamedTuple):
    """Consecutive sequences that each hold ``each`` items of one length, starting at ``offset``."""

    length: int
    first_sequence: int
    sequences: int
    offset: int
    each: int


def plan_sequences(histogram: Mapping[int, int], capacity: int) -> list[PlacementRun]:
    """Apply dominance reduction, then pack the remaining items with best-fit decreasing."""
    counts = np.zeros(capacity + 1, np.int64)
    counts[list(histogram)] = list(histogram.values())
    runs, next_sequence = [], 0
    for lengths, copies in reduce_by_dominance(counts):
        offset = 0
        for length in lengths:
            runs.append(PlacementRun(length, next_sequence, copies, offset, each=1))
            offset += length
        next_sequence += copies
    return [*runs, *best_fit_decreasing(counts, next_sequence)]


def reduce_by_dominance(counts: np.ndarray) -> list[tuple[tuple[int, ...], int]]:
    """Remove dominating sets of up to three items from ``counts``, each as often as possible.

    A set dominates another with the same longest item if the other can be partitioned into subsets
    that each fit in place of one of its own items. A set that dominates all others is part of some
    optimal packing, so fixing it preserves optimality (Martello and Toth, 1990). Removing items
    only eliminates competing sets: further copies still dominate, and other sets may start to.
    """
    fixed_sets, previous_count = [], None
    while previous_count != len(fixed_sets):
        previous_count = len(fixed_sets)
        for length in np.flatnonzero(counts)[::-1].tolist():
            while counts[length] and (lengths := _find_dominating_set(counts, length)):
                required = Counter(lengths)
                copies = int(
                    min(counts[size] // count for size, count in required.items())
                )
                counts[list(required)] -= copies * np.array(list(required.values()))
                fixed_sets.append((lengths, copies))
    return fixed_sets


def _find_dominating_set(counts: np.ndarray, length: int) -> tuple[int, ...] | None:
    """Return the set that dominates all others containing an item of this length, or None."""
    residual = len(counts) - 1 - length
    other_counts = counts[: residual + 1] - (np.arange(residual + 1) == length)
    candidates = np.repeat(np.arange(residual + 1), np.minimum(other_counts, 3))
    if not len(candidates):
        return (length,)
    largest = int(candidates[-1])
    if largest == residual:
        return length, largest
    if len(candidates) >= 3 and candidates[:3].sum() <= residual:
        return None

    # At most two more items fit. Pair each candidate with the longest earlier one that still fits.
    upper_bounds = np.searchsorted(candidates, residual - candidates, side="right")
    partner_indices = np.minimum(upper_bounds, np.arange(len(candidates))) - 1
    has_partner = partner_indices >= 0
    partner_lengths = candidates[partner_indices[has_partner]]
    if (candidates[has_partner] + partner_lengths).max(initial=0) <= largest:
        return length, largest
    if has_partner[-1] and partner_lengths[-1] == partner_lengths.max():
        return length, largest, int(partner_lengths[-1])
    return None


def best_fit_decreasing(
    counts: np.ndarray, next_sequence: int = 0
) -> Iterator[PlacementRun]:
    """Assign each item, longest first, to the fullest sequence that has room for it.

    Sequences with identical contents form one group, which is split at most twice per length.
    """
    capacity = len(counts) - 1
    groups: list[tuple[int, int, int]] = []
    for length in np.flatnonzero(counts)[::-1].tolist():
        remaining = int(counts[length])
        while remaining:
            best_fit_index = bisect_left(groups, (length,))
            if best_fit_index < len(groups):
                residual, start, n_sequences = groups.pop(best_fit_index)
            else:
                residual = capacity
                start = next_sequence
                n_sequences = -(-remaining // (capacity // length))
                next_sequence += n_sequences

            items_per_sequence = min(residual // length, remaining)
            n_filled = min(n_sequences, remaining // items_per_sequence)
            yield PlacementRun(
                length, start, n_filled, capacity - residual, items_per_sequence
            )
            remaining -= n_filled * items_per_sequence
            insort(groups, (residual - items_per_sequence * length, start, n_filled))
            if n_filled < n_sequences:
                insort(groups, (residual, start + n_filled, n_sequences - n_filled))
