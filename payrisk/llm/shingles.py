"""Represent texts as TF-IDF weighted sets of word shingles.

A shingle's weight is ``(1 + log10(term frequency)) * (1 + log10(n_docs / document frequency))``.
Document frequencies are counted exactly for every shingle across the whole corpus.

Texts are processed in blocks. Each block pre-aggregates its shingle counts, which are packed by hash range (span),
shuffled and summed. Totals are returned in the order the counts were sent, so hashes are not shuffled back. A common
shingle is shuffled once per block, and no task holds more than one block or span in memory.
"""

from __future__ import annotations

import math
import zlib
from collections.abc import Callable
from dataclasses import dataclass
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from payrisk.llm.arrays import lengths_to_bounds, run_start_mask, hash_windows
from payrisk.llm.batches import Columns, map_cogroups, map_groups
from payrisk.llm.texts import PLAIN_WORDS_TRANSLATION, Texts, Words

# Each hash span receives roughly this many blocks' worth of shingles.
_BLOCKS_PER_SPAN = 4


class ShingleBags(NamedTuple):
    """Sorted distinct shingle ``hashes`` per text, their counts or weights in ``amounts``, and per-text ``bounds``."""

    hashes: np.ndarray
    amounts: np.ndarray
    bounds: np.ndarray


def count_shingles(texts: pa.Array, width: int) -> ShingleBags:
    """Count the ``width``-word shingles in each text. A shorter text yields one shingle, or none if it has no words."""
    words = Words(Texts.of(texts), PLAIN_WORDS_TRANSLATION)
    window_hashes = hash_windows(words.hashes, width)
    parts = [
        (
            np.sort(window_hashes[start : end - width + 1])
            if end - start >= width
            else hash_windows(words.hashes[start:end], max(end - start, 1))
        )
        for start, end in pairwise(words.bounds.tolist())
    ]
    hashes = np.concatenate(parts)
    bounds = lengths_to_bounds(np.array([len(part) for part in parts]))
    is_run_start = run_start_mask(hashes)
    is_run_start[bounds[bounds < len(hashes)]] = True
    run_starts = np.flatnonzero(is_run_start)
    return ShingleBags(
        hashes[run_starts],
        np.diff(run_starts, append=len(hashes)),
        np.searchsorted(run_starts, bounds),
    )


@dataclass(frozen=True)
class ShingleWeights:
    """TF-IDF weights for shingles of ``width`` words in a corpus of ``n_docs`` documents."""

    width: int
    n_docs: int

    def of_counts(self, counts: ShingleBags, frequencies: np.ndarray) -> ShingleBags:
        """Compute TF-IDF weights from shingle counts and document frequencies."""
        return counts._replace(
            amounts=(1 + np.log10(counts.amounts))
            * (1 + np.log10(self.n_docs / frequencies))
        )

    def of(self, texts: pa.Array, frequencies: pa.Array) -> ShingleBags:
        """Compute TF-IDF shingle weights for ``texts``, given document frequencies from ``pack_frequencies``."""
        unpacked = np.frombuffer(
            b"".join(map(zlib.decompress, frequencies.to_pylist())), np.int64
        )
        return self.of_counts(count_shingles(texts, self.width), unpacked)


def pack_frequencies(counts: ShingleBags, frequencies: np.ndarray) -> list[bytes]:
    """Compress each text's shingle document frequencies into one small binary value to store in its row."""
    return [
        zlib.compress(frequencies[start:end].tobytes(), 1)
        for start, end in pairwise(counts.bounds.tolist())
    ]


def map_with_frequencies(
    texts: DataFrame,
    width: int,
    n_blocks: int,
    func: Callable[[pa.Table, ShingleBags, np.ndarray], Columns],
    schema: str,
) -> DataFrame:
    """Apply ``func`` to each block's rows, shingle counts and corresponding document frequencies.

    Each row must have a ``text``, the number of documents it represents in ``copies``, and a ``block`` id. The
    caller is responsible for bounding the size of each of the ``n_blocks`` blocks.
    """
    n_spans = math.ceil(n_blocks / _BLOCKS_PER_SPAN)

    def count_block_frequencies(block: pa.Table) -> Columns:
        bags = count_shingles(block["text"].combine_chunks(), width)
        hashes, _, doc_counts = _sum_by_hash(
            bags.hashes, np.repeat(block["copies"].to_numpy(), np.diff(bags.bounds))
        )
        spans = ((hashes >> 32) * n_spans >> 32).view(np.int64)
        bounds = np.append(np.flatnonzero(run_start_mask(spans)), len(spans))
        return {
            "block": np.full(len(bounds) - 1, block["block"][0].as_py()),
            "span": spans[bounds[:-1]],
            "hashes": _build_binary_array(hashes, bounds),
            "documents": _build_binary_array(doc_counts, bounds),
        }

    def sum_span_frequencies(span: pa.Table) -> Columns:
        _, inverse_indices, totals = _sum_by_hash(
            _numbers(span["hashes"]), _numbers(span["documents"])
        )
        bounds = lengths_to_bounds(
            pc.binary_length(span["documents"]).to_numpy() // totals.itemsize
        )
        return {
            "block": span["block"].to_numpy(),
            "span": span["span"].to_numpy(),
            "documents": _build_binary_array(totals[inverse_indices], bounds),
        }

    def apply_to_block(block: pa.Table, totals: pa.Table) -> Columns:
        bags = count_shingles(block["text"].combine_chunks(), width)
        _, inverse_indices = np.unique(bags.hashes, return_inverse=True)
        return func(
            block, bags, _numbers(totals.sort_by("span")["documents"])[inverse_indices]
        )

    partial_counts = map_groups(
        texts,
        "block",
        count_block_frequencies,
        "block long, span long, hashes binary, documents binary",
    )
    total_counts = map_groups(
        partial_counts,
        "span",
        sum_span_frequencies,
        "block long, span long, documents binary",
    )
    return map_cogroups(texts, total_counts, "block", apply_to_block, schema)


def _sum_by_hash(
    hashes: np.ndarray, counts: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the sorted unique hashes, the inverse indices into them, and the sum of ``counts`` per hash."""
    unique_hashes, inverse_indices = np.unique(hashes, return_inverse=True)
    return (
        unique_hashes,
        inverse_indices,
        np.bincount(inverse_indices, counts).astype(np.int64),
    )


def _build_binary_array(values: np.ndarray, bounds: np.ndarray) -> pa.Array:
    buffers = [None, pa.py_buffer(bounds * values.itemsize), pa.py_buffer(values)]
    return pa.Array.from_buffers(pa.large_binary(), len(bounds) - 1, buffers).cast(
        pa.binary()
    )


def _numbers(column: pa.ChunkedArray) -> np.ndarray:
    return np.frombuffer(b"".join(column.to_numpy()), np.int64)
