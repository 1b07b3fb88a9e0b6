"""An FM-index over a sequence of word ids (Ferragina and Manzini, 2000). All methods are vectorised."""

from __future__ import annotations

import numpy as np

from payrisk.llm.arrays import lengths_to_bounds, run_start_mask

SUFFIX_SAMPLE_INTERVAL = 8
WILDCARD = -1


class FMIndex:
    """An index of positive ids: their Burrows-Wheeler transform in a wavelet tree, plus a sampled suffix array."""

    def __init__(self, symbols: np.ndarray) -> None:
        text = np.append(symbols, 0).astype(np.int32)
        suffix_array = build_suffix_array(text)
        counts = np.bincount(text)
        self._size = len(text)
        self._tree = WaveletTree(text[suffix_array - 1], len(counts))
        self._smaller = lengths_to_bounds(counts)
        is_sampled = suffix_array % SUFFIX_SAMPLE_INTERVAL == 0
        self._sampled = RankBitVector(is_sampled)
        self._samples = suffix_array[is_sampled]

    def search(self, patterns: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Run backward search on each row of ``patterns``, returning matching row indices and suffix array ranges.

        Pad shorter patterns with ``WILDCARD``. All other ids must occur in the text.
        """
        candidates = np.arange(len(patterns))
        low = np.zeros(len(patterns), np.int64)
        high = np.full(len(patterns), self._size)
        for column in reversed(patterns.T):
            active = np.flatnonzero(column[candidates] != WILDCARD)
            symbols = column[candidates[active]]
            low[active], high[active] = self._smaller[symbols] + self._tree.rank(
                symbols, np.stack([low[active], high[active]])
            )
            has_match = low < high
            candidates = candidates[has_match]
            low = low[has_match]
            high = high[has_match]
        return candidates, low, high

    def locate(self, rows: np.ndarray) -> np.ndarray:
        """Convert suffix array rows to text positions by following the LF mapping to the nearest sample."""
        positions = np.empty(len(rows), np.int64)
        pending = np.arange(len(rows))
        for steps in range(SUFFIX_SAMPLE_INTERVAL):
            is_sampled = self._sampled.get(rows)
            positions[pending[is_sampled]] = (
                self._samples[self._sampled.rank(rows[is_sampled])] + steps
            )
            symbols, ranks = self._tree.symbol_and_rank(rows[~is_sampled])
            rows = self._smaller[symbols] + ranks
            pending = pending[~is_sampled]
        return positions


class WaveletTree:
    """A wavelet tree stored as a wavelet matrix: one bit vector per level, with zeros before ones in the next."""

    def __init__(self, symbols: np.ndarray, n_symbols: int) -> None:
        self._levels: list[tuple[int, RankBitVector]] = []
        for mask in (1 << bit for bit in reversed(range((n_symbols - 1).bit_length()))):
            is_set = symbols & mask != 0
            self._levels.append((mask, RankBitVector(is_set)))
            symbols = np.concatenate(
                [symbols.compress(~is_set), symbols.compress(is_set)]
            )
        run_starts = np.flatnonzero(run_start_mask(symbols))
        self._leaf_starts = np.zeros(n_symbols, np.int64)
        self._leaf_starts[symbols[run_starts]] = run_starts

    def rank(self, symbols: np.ndarray, positions: np.ndarray) -> np.ndarray:
        """Count each symbol's occurrences before the corresponding position. Every symbol must be in the tree."""
        for mask, bit_vector in self._levels:
            positions = bit_vector.descend(positions, symbols & mask != 0)
        return positions - self._leaf_starts[symbols]

    def symbol_and_rank(self, positions: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the symbol at each position and its number of earlier occurrences."""
        symbols = np.zeros(len(positions), np.int64)
        for mask, bit_vector in self._levels:
            is_set = bit_vector.get(positions)
            symbols += mask * is_set
            positions = bit_vector.descend(positions, is_set)
        return symbols, positions - self._leaf_starts[symbols]


class RankBitVector:
    """A bit vector with constant-time rank queries."""

    def __init__(self, flags: np.ndarray) -> None:
        packed = np.packbits(flags, bitorder="little")
        self._words = np.zeros(len(flags) // 64 + 1, "<u8")
        self._words.view(np.uint8)[: len(packed)] = packed
        self._before = lengths_to_bounds(np.bitwise_count(self._words))
        self._zeros = len(flags) - self._before[-1]

    def get(self, positions: np.ndarray) -> np.ndarray:
        """Return the bit at each position."""
        return (
            self._words[positions >> 6] >> (positions & 63).astype(np.uint64) & 1 == 1
        )

    def rank(self, positions: np.ndarray) -> np.ndarray:
        """Count the set bits before each position."""
        low_bits_mask = (1 << (positions & 63).astype(np.uint64)) - 1
        return self._before[positions >> 6] + np.bitwise_count(
            self._words[positions >> 6] & low_bits_mask
        )

    def descend(self, positions: np.ndarray, is_set: np.ndarray) -> np.ndarray:
        """Map positions to the next wavelet matrix level, where all zeros precede all ones."""
        rank = self.rank(positions)
        return np.where(is_set, self._zeros + rank, positions - rank)


def build_suffix_array(text: np.ndarray) -> np.ndarray:
    """Build the suffix array of a text that ends in a unique 0 sentinel.

    Uses prefix doubling, where each pass sorts only the suffixes that are still tied.
    """
    size = len(text)
    suffix_array = np.arange(size)
    rank = text.astype(np.int64)
    base = max(size, int(text.max()) + 1)
    tied, prefix_length = np.arange(size), 1
    while tied.size:
        suffixes = suffix_array[tied]
        keys = rank[suffixes] * base + rank.take(suffixes + prefix_length, mode="clip")
        sort_order = np.argsort(keys)
        suffixes = suffixes[sort_order]
        is_run_start = run_start_mask(keys[sort_order])
        suffix_array[tied] = suffixes
        rank[suffixes] = np.maximum.accumulate(tied * is_run_start)
        tied = tied.compress(~(is_run_start & np.append(is_run_start[1:], True)))
        prefix_length *= 2
    return suffix_array
