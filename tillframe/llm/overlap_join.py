"""Size-aware overlap set similarity join within one tile.

Implements Deng, Tao and Li, "Overlap Set Similarity Joins with Theoretical Guarantees" (2018), for
an overlap threshold of two. Small sets are joined on their two-element subsets. Large sets would
generate too many subsets, so their overlaps are counted by scanning inverted lists. The size
boundary between small and large sets is chosen to minimise the estimated total cost.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np

from tillframe.llm.arrays import (
    lengths_to_offsets,
    concat_ranges,
    sum_segments,
    find_runs,
)

MIN_OVERLAP = 2

# Costs of starting one set's scan and of sorting one subset, in units of inverted list entries.
SCAN_SETUP_COST = 3_000
SUBSET_COST = 10

OverlapMatches = Iterator[tuple[int, np.ndarray]]


def choose_size_boundary(elements: np.ndarray, sizes: np.ndarray) -> int:
    """Return the number of sets to treat as small. Sets must be sorted by ascending size."""
    scan_lengths = sum_segments(np.bincount(elements)[elements], sizes)
    # A subset occurs in no more sets than either of its elements, which also bounds its matches.
    small_costs = SUBSET_COST * scan_lengths * (sizes - 1) // 2
    large_costs = SCAN_SETUP_COST + scan_lengths
    return int(np.argmin(lengths_to_offsets(small_costs - large_costs)))


def find_overlapping_sets(
    elements: np.ndarray, sizes: np.ndarray, boundary: int
) -> OverlapMatches:
    """Yield each set's index with the indices of earlier sets that share at least two elements.

    ``elements`` holds the concatenated sets as small integers, ordered consistently across sets.
    The first ``boundary`` sets are treated as small; the boundary does not affect the result.
    """
    set_ids = np.repeat(np.arange(len(sizes)), sizes)
    if boundary > 1:
        is_small = set_ids < boundary
        yield from _match_subsets(elements[is_small], set_ids[is_small])
    if boundary < len(sizes):
        yield from _scan_inverted_lists(
            elements, set_ids, lengths_to_offsets(sizes), boundary
        )


def _match_subsets(elements: np.ndarray, set_ids: np.ndarray) -> OverlapMatches:
    first, second = _pairs_within_runs(set_ids)
    subset_keys = elements[first] * (elements.max(initial=0) + 1) + elements[second]
    order = np.argsort(subset_keys, kind="stable")
    pair_ids = set_ids[first][order]
    earlier, later = _pairs_within_runs(subset_keys[order])
    later, earlier = np.divmod(
        np.unique(pair_ids[later] << 32 | pair_ids[earlier]), 1 << 32
    )
    for start, length in zip(*find_runs(later), strict=True):
        yield later[start], earlier[start : start + length]


def _scan_inverted_lists(
    elements: np.ndarray, set_ids: np.ndarray, set_offsets: np.ndarray, boundary: int
) -> OverlapMatches:
    postings = set_ids[np.argsort(elements, kind="stable")]
    lengths = np.bincount(elements)
    starts = lengths_to_offsets(lengths)
    for probe_id in range(max(boundary, 1), len(set_offsets) - 1):
        probe_set = elements[set_offsets[probe_id] : set_offsets[probe_id + 1]]
        overlaps = np.bincount(
            postings[concat_ranges(starts[probe_set], lengths[probe_set])]
        )
        matched_ids = np.flatnonzero(overlaps[:probe_id] >= MIN_OVERLAP)
        if len(matched_ids):
            yield probe_id, matched_ids


def _pairs_within_runs(sorted_values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    starts, lengths = find_runs(sorted_values)
    indices = np.arange(len(sorted_values))
    num_following = np.repeat(starts + lengths, lengths) - indices - 1
    return np.repeat(indices, num_following), concat_ranges(indices + 1, num_following)
