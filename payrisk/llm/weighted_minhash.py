"""Weighted MinHash via improved consistent weighted sampling (Ioffe, 2010), and exact weighted Jaccard similarity."""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce
from itertools import pairwise

import numpy as np
from numpy.lib.stride_tricks import sliding_window_view

from payrisk.llm.arrays import lengths_to_bounds, expand_ranges, mix64, hash_windows
from payrisk.llm.shingles import ShingleBags

_POOL_BITS = 16
# Ranks are fixed-point with the shingle's position packed into the low bits, so one reduction gives min and argmin.
_POSITION_BITS = 9
_RANK_SCALE = 1 << 15
# Prevents floating-point error in weight sums from rejecting a similarity exactly at the threshold.
_TOLERANCE = 1e-9


class ConsistentSampler:
    """Draws samples whose collision probability for two weighted sets equals their weighted Jaccard similarity.

    Each shingle needs three random variates per sample. These are precomputed in three pools, and bits of
    the shingle's hash determine its offsets into them.
    """

    def __init__(self, bands: int, rows: int, seed: int) -> None:
        self._bands, self._rows = bands, rows
        rng = np.random.default_rng(seed)
        pool_size = (1 << _POOL_BITS) + bands * rows
        self._rates, self._shifts = np.array(
            [rng.gamma(2, size=pool_size), rng.random(pool_size)], np.float32
        )
        self._log_costs = _to_fixed_point(np.log(rng.gamma(2, size=pool_size)))

    def samples(self, bags: ShingleBags) -> np.ndarray:
        """Return one signature per non-empty bag. Each sample hashes the selected shingle and its quantised weight."""
        n_samples = self._bands * self._rows
        grid_offsets, cost_offsets = (
            (bags.hashes >> bits & (1 << _POOL_BITS) - 1).view(np.int64)
            for bits in (48, 32)
        )
        log_weights = np.log(bags.amounts).astype(np.float32)
        # Most shingles are rare and occur once, so precompute the upper bounds for the weight they share.
        median_log_weight = np.median(log_weights) if len(log_weights) else 0
        pools = (
            self._rates,
            self._shifts,
            self._log_costs,
            _log_upper_bound(median_log_weight, self._rates, self._shifts),
        )
        rates, shifts, log_costs, median_upper_bounds = (
            sliding_window_view(pool, n_samples) for pool in pools
        )
        positions = np.arange(1 << _POSITION_BITS, dtype=np.int32)[:, None]

        def find_min_packed_ranks(start: int, end: int) -> np.ndarray:
            upper_bounds = median_upper_bounds[grid_offsets[start:end]]
            if (
                non_median := np.flatnonzero(
                    log_weights[start:end] != median_log_weight
                )
            ).size:
                grid_idx = grid_offsets[start + non_median]
                upper_bounds[non_median] = _log_upper_bound(
                    log_weights[start + non_median, None],
                    rates[grid_idx],
                    shifts[grid_idx],
                )
            ranks = log_costs[cost_offsets[start:end]]
            ranks -= upper_bounds
            ranks += positions[: end - start]
            rank, position = np.divmod(
                ranks.min(axis=0).astype(np.int64), len(positions)
            )
            return rank << 32 | start + position

        selected = np.array(
            [
                reduce(
                    np.minimum,
                    (
                        find_min_packed_ranks(i, min(i + len(positions), end))
                        for i in range(start, end, len(positions))
                    ),
                )
                for start, end in pairwise(bags.bounds.tolist())
                if start < end
            ],
            np.int64,
        ).reshape(-1, n_samples)
        selected &= 0xFFFFFFFF
        grid_idx = grid_offsets[selected] + np.arange(n_samples)
        levels = _quantise_log_weight(
            log_weights[selected], self._rates[grid_idx], self._shifts[grid_idx]
        )
        return bags.hashes[selected] + mix64(levels.astype(np.int64).view(np.uint64))

    def buckets(self, bags: ShingleBags) -> np.ndarray:
        """Return the LSH band hashes of each non-empty bag, for both its weighted and unweighted signatures."""
        signatures = np.hstack(
            [
                self.samples(bags),
                self.samples(bags._replace(amounts=np.ones_like(bags.amounts))),
            ]
        )
        band_hashes = hash_windows(signatures.ravel(), self._rows)[
            :: self._rows
        ].reshape(-1, 2 * self._bands)
        return mix64(band_hashes + np.arange(2 * self._bands, dtype=np.uint64)).view(
            np.int64
        )


def _quantise_log_weight(
    log_weight: np.ndarray, rate: np.ndarray, shift: np.ndarray
) -> np.ndarray:
    """Return the index of the interval on a shingle's random grid that contains its log weight."""
    return np.floor(log_weight / rate + shift)


def _log_upper_bound(
    log_weight: np.ndarray, rate: np.ndarray, shift: np.ndarray
) -> np.ndarray:
    """Return the fixed-point upper bound of the log weight's interval. A shingle's rank is its log cost minus this."""
    return _to_fixed_point(
        rate * (_quantise_log_weight(log_weight, rate, shift) - shift + 1)
    )


def _to_fixed_point(values: np.ndarray) -> np.ndarray:
    return (values * _RANK_SCALE).astype(np.int32) << _POSITION_BITS


def find_spanning_edges(
    bags: ShingleBags, buckets: np.ndarray, components: np.ndarray, threshold: float
) -> Iterator[tuple[int, int]]:
    """Yield spanning forest edges over rows that share an LSH bucket and meet the similarity threshold.

    A pair qualifies by either weighted or unweighted Jaccard similarity. Rows already in the same connected
    component are not compared, so a cluster of near-duplicates costs about one comparison per row.
    """
    components = components.copy()
    unique_hashes, shingle_ids = np.unique(bags.hashes, return_inverse=True)
    sizes = np.diff(bags.bounds)
    total_weights = np.add.reduceat(bags.amounts, bags.bounds[:-1])
    dense_weights = np.zeros(len(unique_hashes))
    for row, (start, end) in enumerate(pairwise(bags.bounds.tolist())):
        candidates = row + 1 + np.flatnonzero(components[row + 1 :] != components[row])
        candidates = candidates[(buckets[candidates] == buckets[row]).any(axis=1)]
        if not candidates.size:
            continue
        dense_weights[shingle_ids[start:end]] = bags.amounts[start:end]
        indices = expand_ranges(bags.bounds[candidates], sizes[candidates])
        overlap = np.minimum(dense_weights[shingle_ids[indices]], bags.amounts[indices])
        starts = lengths_to_bounds(sizes[candidates])[:-1]
        dense_weights[shingle_ids[start:end]] = 0
        weighted_jaccard = _jaccard(
            np.add.reduceat(overlap, starts),
            total_weights[row],
            total_weights[candidates],
        )
        unweighted_jaccard = _jaccard(
            np.add.reduceat(overlap > 0, starts, dtype=np.int32),
            sizes[row],
            sizes[candidates],
        )
        for neighbour in candidates[
            np.maximum(weighted_jaccard, unweighted_jaccard) >= threshold - _TOLERANCE
        ].tolist():
            if components[neighbour] != components[row]:
                components[components == components[neighbour]] = components[row]
                yield row, neighbour


def _jaccard(
    intersection: np.ndarray, size: float, candidate_sizes: np.ndarray
) -> np.ndarray:
    return intersection / (size + candidate_sizes - intersection)
