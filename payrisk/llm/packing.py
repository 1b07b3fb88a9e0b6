"""Pack tokenised documents into training sequences using best-two-fit bin packing (Friesen and Langston, 1991)."""

from __future__ import annotations

from bisect import bisect_left, bisect_right, insort
from collections.abc import Iterator
from functools import partial
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from payrisk.llm.arrays import lengths_to_bounds, expand_ranges, bounds_to_row_indices
from payrisk.llm.batches import (
    BATCH_BYTES,
    Batches,
    Columns,
    iter_chunks,
    map_batches,
    map_groups,
    sanitise_utf8,
)
from payrisk.llm.tokens import DocumentEncoder, build_ids_array
from payrisk.sources.scratch import materialize_as_parquet

SEQUENCE_TOKENS = 4096
GROUP_PIECES = 100_000


def split_into_pieces(
    docs: DataFrame, tokenizer: str, end_id: int, capacity: int = SEQUENCE_TOKENS
) -> DataFrame:
    """Tokenise each document, append ``end_id``, and split into pieces of ``capacity`` tokens plus any remainder.

    Each row has ``doc_id``, a zero-based ``piece`` index, the ``start`` token offset in the document, ``length``,
    and ``ids`` as little-endian unsigned 32-bit integers. Null or empty text yields one piece with only the end id.
    Duplicate rows and null ids are processed normally, other columns are ignored, and empty input produces
    empty output.
    """
    encoder = DocumentEncoder(docs.sparkSession, tokenizer, end_id)

    def tokenise_and_split(batches: Batches) -> Iterator[Columns]:
        for chunk in iter_chunks(batches, BATCH_BYTES):
            ids, bounds = encoder(chunk["text"])
            piece_counts = -(-np.diff(bounds) // capacity)
            row_indices = bounds_to_row_indices(lengths_to_bounds(piece_counts))
            piece_indices = expand_ranges(np.zeros_like(piece_counts), piece_counts)
            piece_bounds = np.append(
                bounds[row_indices] + piece_indices * capacity, len(ids)
            )
            yield {
                "doc_id": chunk["doc_id"].take(row_indices),
                "piece": piece_indices,
                "start": piece_indices * capacity,
                "length": np.diff(piece_bounds),
                "ids": build_ids_array(ids, piece_bounds),
            }

    texts = docs.select(F.col("doc_id").cast("long"), sanitise_utf8())
    return map_batches(
        texts,
        tokenise_and_split,
        "doc_id long, piece int, start long, length long, ids binary",
    )


def pack_pieces(
    pieces: DataFrame, capacity: int = SEQUENCE_TOKENS, group_pieces: int = GROUP_PIECES
) -> DataFrame:
    """Assign each piece a ``sequence_id`` and an ``offset`` in that sequence, preserving its other columns.

    Pieces are hash-partitioned into groups of about ``group_pieces``, and the task that packs a group receives
    only their ``length``, not their payload. Each group follows the corpus length distribution, so waste is mostly
    limited to its last sequence, and neither large sources nor heavily duplicated rows cause skew. Duplicate rows
    are packed separately, and pieces of equal length are interchangeable. A null length is treated as 0, and a
    length above ``capacity`` raises an error.
    """
    rows = pieces.drop("sequence_id", "offset").select(F.struct("*").alias("piece"))
    numbered = materialize_as_parquet(
        rows.withColumn("number", F.monotonically_increasing_id())
    )
    n_groups = numbered.count() // group_pieces + 1
    lengths = numbered.select(
        "number", "piece.length", F.pmod(F.xxhash64("number"), n_groups).alias("group")
    )
    assignments = map_groups(
        lengths,
        "group",
        partial(_pack_group, capacity),
        "number long, sequence_id long, offset long",
    )
    return numbered.join(assignments, "number").select(
        "piece.*", "sequence_id", "offset"
    )


def assemble_sequences(packed: DataFrame) -> DataFrame:
    """Return one row per sequence, with the concatenated ``ids`` and the ``doc_ids`` and ``offsets`` of its pieces."""
    pieces = F.array_sort(F.collect_list(F.struct("offset", "doc_id", "ids"))).alias(
        "pieces"
    )
    return (
        packed.groupBy("sequence_id")
        .agg(pieces)
        .select(
            "sequence_id",
            F.aggregate(
                "pieces.ids", F.lit(b""), lambda acc, ids: F.concat(acc, ids)
            ).alias("ids"),
            F.col("pieces.doc_id").alias("doc_ids"),
            F.col("pieces.offset").alias("offsets"),
        )
    )


def best_two_fit(lengths: np.ndarray, capacity: int) -> Iterator[list[int]]:
    """Pack pieces into bins and yield the piece lengths in each bin.

    Each bin is filled greedily with the longest piece that fits. Its shortest piece is then swapped for the
    best-fitting pair of unpacked pieces if that leaves less unused space.
    """
    if len(lengths) and not 0 <= lengths.min() <= lengths.max() <= capacity:
        raise ValueError(f"every length must lie between 0 and {capacity}")
    unpacked = _UnpackedPieces(lengths)
    while unpacked.lengths:
        bin_lengths, remaining = [], capacity
        while n_fitting := bisect_right(unpacked.lengths, remaining):
            bin_lengths.append(unpacked.take(unpacked.lengths[n_fitting - 1]))
            remaining -= bin_lengths[-1]
        # Swapping out a bin's only piece would just defer it to a later bin.
        if (
            remaining
            and len(bin_lengths) > 1
            and sum(pair := unpacked.tightest_pair(remaining + bin_lengths[-1]))
            > bin_lengths[-1]
        ):
            unpacked.put_back(bin_lengths.pop())
            bin_lengths += map(unpacked.take, pair)
        yield bin_lengths


class _UnpackedPieces:
    """Multiset of unpacked piece lengths. ``lengths`` holds the remaining distinct lengths in sorted order."""

    def __init__(self, lengths: np.ndarray) -> None:
        self._counts = np.bincount(lengths)
        self.lengths: list[int] = np.flatnonzero(self._counts).tolist()

    def take(self, length: int) -> int:
        self._counts[length] -= 1
        if not self._counts[length]:
            del self.lengths[bisect_left(self.lengths, length)]
        return length

    def put_back(self, length: int) -> None:
        if not self._counts[length]:
            insort(self.lengths, length)
        self._counts[length] += 1

    def tightest_pair(self, free_space: int) -> tuple[int, ...]:
        """Return the two lengths with the largest sum within ``free_space``, or an empty tuple if no pair fits.

        Ties go to the most balanced pair, which saves short pieces for later bins.
        """
        available = np.flatnonzero(self._counts[: free_space + 1])
        shorter = available[2 * available <= free_space][::-1]
        longer = available[
            np.searchsorted(available, free_space - shorter, side="right") - 1
        ]
        sums = (shorter + longer) * ((shorter < longer) | (self._counts[shorter] > 1))
        return (
            (int(longer[sums.argmax()]), int(shorter[sums.argmax()]))
            if sums.any()
            else ()
        )


def _pack_group(capacity: int, group: pa.Table) -> Columns:
    row_ids = group["number"].to_numpy()
    lengths = group["length"].fill_null(0).to_numpy()
    bins = list(best_two_fit(lengths, capacity))
    packed_lengths = np.fromiter(chain.from_iterable(bins), np.int64)
    bin_bounds = lengths_to_bounds(np.array([len(bin_lengths) for bin_lengths in bins]))
    token_bounds = lengths_to_bounds(packed_lengths)
    bin_indices = bounds_to_row_indices(bin_bounds)
    length_order = np.argsort(packed_lengths, kind="stable")
    return {
        # The result must not depend on input row order, or a task retry could produce different assignments.
        "number": row_ids[np.lexsort([row_ids, lengths])],
        "sequence_id": (group["group"][0].as_py() << 32 | bin_indices)[length_order],
        "offset": (token_bounds[:-1] - token_bounds[bin_bounds[bin_indices]])[
            length_order
        ],
    }
