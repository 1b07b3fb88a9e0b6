"""Static range asymmetric numeral system (rANS) codec (Duda, 2013), with interleaving from Giesen (2014).

All blocks in a sequence share one frequency table. Blocks are independent, and each has a checksum. Within a
block, ids are assigned round-robin to ``LANES`` coders that share one stream of 32-bit words. Each checkpoint
stores all coder states and the stream offset, so decoding can run from all checkpoints in parallel.
"""

from __future__ import annotations

import zlib
from dataclasses import dataclass

import numpy as np
import pyarrow as pa

from payrisk.llm.arrays import lengths_to_bounds

SCALE_BITS = 20
LANES = 32
CHECKPOINT_STEPS = 512
CHECKPOINTS_PER_BLOCK = 4
CHECKPOINT_IDS = LANES * CHECKPOINT_STEPS
BLOCK_IDS = CHECKPOINT_IDS * CHECKPOINTS_PER_BLOCK

_TOTAL = 1 << SCALE_BITS
_WORD_BITS = 32
_STATE_LOWER_BOUND = 1 << 31


@dataclass(frozen=True, eq=False)
class EncodedSequence:
    """An rANS-encoded sequence of ``count`` ids.

    ``symbols`` and ``frequencies`` form the frequency table, and ``checksums`` holds the CRC-32 of each block's
    ids. ``states`` and ``offsets`` hold each checkpoint's coder states and offset into ``words``.
    """

    count: int
    symbols: np.ndarray
    frequencies: np.ndarray
    checksums: np.ndarray
    states: np.ndarray
    offsets: np.ndarray
    words: np.ndarray


def encode(ids: np.ndarray) -> EncodedSequence:
    """Encode a non-empty array of unsigned 32-bit ids using a frequency table built from those ids."""
    dict_encoded = pa.array(ids, pa.uint32()).dictionary_encode()
    symbol_indices = dict_encoded.indices.to_numpy()
    frequencies = _normalise_frequencies(np.bincount(symbol_indices))
    # Pad the last block with an extra symbol of probability 1, which leaves the coder state unchanged.
    freq_table = np.append(frequencies, _TOTAL).astype(np.uint64)
    cumulative_freqs = np.append(lengths_to_bounds(frequencies)[:-1], 0).astype(
        np.uint64
    )
    padded = np.pad(
        symbol_indices, (0, -len(ids) % BLOCK_IDS), constant_values=len(frequencies)
    )
    grid = padded.reshape(-1, BLOCK_IDS // LANES, LANES)

    low_words = np.empty(grid.shape, "<u4")
    emitted = np.empty(grid.shape, bool)
    states = np.empty((len(grid), CHECKPOINTS_PER_BLOCK, LANES), "<u8")
    state = np.full((len(grid), LANES), _STATE_LOWER_BOUND, np.uint64)
    for step in reversed(range(grid.shape[1])):
        symbol_freqs = freq_table[grid[:, step]]
        needs_renorm = state >= symbol_freqs * (
            _STATE_LOWER_BOUND >> SCALE_BITS << _WORD_BITS
        )
        low_words[:, step], emitted[:, step] = state, needs_renorm
        quotient, remainder = np.divmod(
            np.where(needs_renorm, state >> _WORD_BITS, state), symbol_freqs
        )
        state = (quotient << SCALE_BITS) + remainder + cumulative_freqs[grid[:, step]]
        if step % CHECKPOINT_STEPS == 0:
            states[:, step // CHECKPOINT_STEPS] = state

    n_checkpoints = -(-len(ids) // CHECKPOINT_IDS)
    return EncodedSequence(
        count=len(ids),
        symbols=dict_encoded.dictionary.to_numpy(),
        frequencies=frequencies.astype("<u4"),
        checksums=_compute_block_checksums(ids),
        states=states.reshape(-1, LANES)[:n_checkpoints],
        offsets=lengths_to_bounds(emitted.reshape(-1, CHECKPOINT_IDS).sum(axis=1))[
            :n_checkpoints
        ],
        words=low_words[emitted],
    )


def decode(
    encoded: EncodedSequence, first_block: int = 0, end_block: int | None = None
) -> np.ndarray:
    """Decode the ids in a range of blocks (all by default). Raise ``ValueError`` on a checksum mismatch."""
    end_block = len(encoded.checksums) if end_block is None else end_block
    checkpoints = slice(
        first_block * CHECKPOINTS_PER_BLOCK, end_block * CHECKPOINTS_PER_BLOCK
    )
    state = encoded.states[checkpoints]
    last_read = encoded.offsets[checkpoints, None] - 1
    freq_table = encoded.frequencies.astype(np.uint64)
    cumulative_freqs = lengths_to_bounds(encoded.frequencies).astype(np.uint64)
    slot_to_symbol = np.repeat(
        np.arange(len(freq_table), dtype=np.int32), encoded.frequencies
    )
    # Lanes that run past the last id read arbitrary words, so the stream must not be empty.
    words = encoded.words if len(encoded.words) else np.zeros(1, np.uint32)

    grid = np.empty((len(state), CHECKPOINT_STEPS, LANES), np.uint32)
    for step in range(CHECKPOINT_STEPS):
        slot = state & (_TOTAL - 1)
        symbol_indices = slot_to_symbol[slot.view(np.int64)].astype(np.intp)
        grid[:, step] = encoded.symbols[symbol_indices]
        state = (
            freq_table[symbol_indices] * (state >> SCALE_BITS)
            + slot
            - cumulative_freqs[symbol_indices]
        )
        needs_renorm = state < _STATE_LOWER_BOUND
        read_offsets = last_read + needs_renorm.cumsum(axis=1)
        state = np.where(
            needs_renorm,
            state << _WORD_BITS | words.take(read_offsets, mode="clip"),
            state,
        )
        last_read = read_offsets[:, -1:]

    ids = grid.ravel()[: encoded.count - first_block * BLOCK_IDS]
    if (
        corrupt_blocks := np.flatnonzero(
            _compute_block_checksums(ids) != encoded.checksums[first_block:end_block]
        )
    ).size:
        raise ValueError(f"block {first_block + corrupt_blocks[0]} fails its checksum")
    return ids


def _normalise_frequencies(counts: np.ndarray) -> np.ndarray:
    """Scale counts to frequencies that are at least 1 and sum to ``_TOTAL``."""
    if len(counts) > _TOTAL:
        raise ValueError(f"one table holds at most {_TOTAL} distinct ids")
    frequencies = 1 + counts * (_TOTAL - len(counts)) // counts.sum()
    frequencies[counts.argmax()] += _TOTAL - frequencies.sum()
    return frequencies


def _compute_block_checksums(ids: np.ndarray) -> np.ndarray:
    ids = np.ascontiguousarray(ids, "<u4")
    return np.array(
        [
            zlib.crc32(ids[start : start + BLOCK_IDS])
            for start in range(0, len(ids), BLOCK_IDS)
        ],
        "<u4",
    )
