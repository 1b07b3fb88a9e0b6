"""Detect and remove benchmark contamination in training documents.

Each task splits its documents into shards, builds an FM-index of each shard's words, and searches it for every
n-gram of every benchmark item. Documents are never shuffled. The benchmark is neither collected nor
broadcast: tasks stream it from shared storage in batches, so its size is not limited.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import pyarrow.parquet as pq
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from payrisk.llm.arrays import (
    count_flags_per_row,
    build_list_array,
    expand_ranges,
    find_row_indices,
    build_struct_array,
    count_values,
)
from payrisk.llm.batches import (
    Columns,
    annotate,
    iter_chunks,
    unique_column_name,
    sanitise_utf8,
)
from payrisk.llm.fm_index import WILDCARD, FMIndex
from payrisk.llm.storage import open_file
from payrisk.llm.texts import PLAIN_WORDS_TRANSLATION, Texts, Words
from payrisk.sources.files import Folder
from payrisk.sources.scratch import new_scratch_path

SHARD_BYTES = 4 << 20

# Separates documents in a shard's index. Word ids start at the next value.
_BOUNDARY_ID = 1
_UNKNOWN_WORD_ID = 0
_SPANS_TYPE = "array<struct<start: long, end: long>>"


@dataclass(frozen=True)
class ContaminationRule:
    """The n-gram size in words, and the minimum percentage of matched words that marks a document contaminated."""

    window: int = 13
    percent: int = 5


def find_contamination(
    docs_df: DataFrame,
    benchmark_df: DataFrame,
    rule: ContaminationRule = ContaminationRule(),
    keep: Sequence[str] | None = None,
    shard_bytes: int = SHARD_BYTES,
) -> DataFrame:
    """Annotate each document with its benchmark overlap, retaining the ``keep`` columns (all by default).

    Text is split into words on ASCII punctuation and whitespace, and A-Z is lowercased. A benchmark item
    (``item_id``, ``text``) shorter than ``rule.window`` counts as one n-gram, and an item without words has none.
    A document word is a hit if any matching n-gram covers it.

    The result has ``n_words``, ``n_hit``, ``contaminated``, the sorted distinct ``item_ids`` as strings, and
    ``spans``: runs of hit words as zero-based, end-exclusive character offsets. Null or empty text has no
    words and is not contaminated. Items with a null id still match but are omitted from ``item_ids``. Increase
    ``shard_bytes`` for a very large benchmark, because the full benchmark is scanned for every shard.

    Each row is evaluated independently and in full, regardless of length or id, so duplicates are preserved and
    empty input gives empty output. Output columns overwrite input columns of the same name.
    """
    searcher = _ShardSearcher(_write_benchmark_items(benchmark_df), rule)
    added_ddl = f"n_words long, n_hit long, contaminated boolean, item_ids array<string>, spans {_SPANS_TYPE}"
    return annotate(docs_df, searcher, added_ddl, keep, shard_bytes)


def decontaminate(
    docs_df: DataFrame,
    benchmark_df: DataFrame,
    rule: ContaminationRule = ContaminationRule(),
) -> DataFrame:
    """Drop contaminated documents and remove matched spans from the rest, preserving all columns."""
    searcher = _ShardSearcher(_write_benchmark_items(benchmark_df), rule)
    contaminated_col = unique_column_name(docs_df, "contaminated")
    spans_col = unique_column_name(docs_df, "spans")

    def detect_contamination(texts: pa.Array) -> Columns:
        result = searcher(texts)
        return {contaminated_col: result["contaminated"], spans_col: result["spans"]}

    annotated_df = annotate(
        docs_df,
        detect_contamination,
        f"{contaminated_col} boolean, {spans_col} {_SPANS_TYPE}",
        chunk_bytes=SHARD_BYTES,
    )
    cleaned_df = annotated_df.filter(~F.col(contaminated_col)).withColumn(
        "text", remove_spans(F.col("text"), F.col(spans_col))
    )
    return cleaned_df.drop(contaminated_col, spans_col)


def remove_spans(text: Column, spans: Column) -> Column:
    """Remove the given spans from the text. Spans must be sorted and non-overlapping."""
    starts = F.array_prepend(spans["end"], F.lit(0))
    ends = F.array_append(spans["start"], F.length(text))
    segments = F.zip_with(
        starts, ends, lambda start, end: F.substr(text, start + 1, end - start)
    )
    return F.when(F.size(spans) > 0, F.array_join(segments, "")).otherwise(text)


def _write_benchmark_items(benchmark_df: DataFrame) -> list[str]:
    folder = Folder(
        benchmark_df.sparkSession,
        new_scratch_path(benchmark_df.sparkSession, "benchmark"),
    )
    benchmark_df.select(
        F.col("item_id").cast("string"), sanitise_utf8()
    ).distinct().coalesce(8).write.parquet(folder.path)
    return [
        f"{folder.path}/{name}" for name in folder.names() if name.endswith(".parquet")
    ]


@dataclass(frozen=True)
class _ShardSearcher:
    item_files: Sequence[str]
    rule: ContaminationRule

    def __call__(self, texts: pa.Array) -> Columns:
        shard = _Shard(Words(Texts.of(texts), PLAIN_WORDS_TRANSLATION))
        for items in self._item_blocks():
            shard.search(items, self.rule.window)
        words, hit_mask = shard.words, shard.hit_words()
        n_hit = count_flags_per_row(hit_mask, words.bounds)
        return {
            "n_words": words.counts,
            "n_hit": n_hit,
            "contaminated": (n_hit > 0)
            & (100 * n_hit >= self.rule.percent * words.counts),
            "item_ids": [sorted(ids - {None}) for ids in shard.item_ids],
            "spans": _merge_hit_spans(words, hit_mask),
        }

    def _item_blocks(self) -> Iterator[pa.RecordBatch]:
        for path in self.item_files:
            with open_file(path) as file:
                yield from iter_chunks(
                    pq.ParquetFile(file).iter_batches(
                        batch_size=4096, use_threads=False
                    )
                )


class _Shard:
    """An FM-index over a batch of documents, with the matches accumulated so far."""

    def __init__(self, words: Words) -> None:
        self.words = words
        self.item_ids: list[set[str | None]] = [set() for _ in range(len(words.texts))]
        self._index = FMIndex(
            np.insert(words.ids + _BOUNDARY_ID + 1, words.bounds[1:], _BOUNDARY_ID)
        )
        self._index_bounds = words.bounds + np.arange(len(words.bounds))
        self._hit_until = np.zeros(len(words), np.int64)

    def search(self, items: pa.RecordBatch, ngram_size: int) -> None:
        """Record every occurrence of the given benchmark items' n-grams."""
        ngrams, item_indices = self._windows(
            Words(Texts.of(items["text"]), PLAIN_WORDS_TRANSLATION), ngram_size
        )
        matched, low, high = self._index.search(ngrams)
        lengths = (ngrams[matched] != WILDCARD).sum(axis=1)
        # Deduplicate n-grams shared by several items so that each is located only once.
        _, unique_indices, inverse = np.unique(
            low * (ngram_size + 1) + lengths, return_index=True, return_inverse=True
        )
        item_ids_by_ngram: list[set[str | None]] = [set() for _ in unique_indices]
        for ngram_id, item_id in zip(
            inverse.tolist(), items["item_id"].take(item_indices[matched]).to_pylist()
        ):
            item_ids_by_ngram[ngram_id].add(item_id)

        match_counts = (high - low)[unique_indices]
        ngram_ids = np.repeat(np.arange(len(unique_indices)), match_counts)
        positions = self._index.locate(expand_ranges(low[unique_indices], match_counts))
        row_indices = find_row_indices(self._index_bounds, positions)
        starts = positions - row_indices
        np.maximum.at(
            self._hit_until, starts, starts + lengths[unique_indices][ngram_ids]
        )
        for packed_pair in count_values(row_indices << 32 | ngram_ids)[0].tolist():
            self.item_ids[packed_pair >> 32] |= item_ids_by_ngram[
                packed_pair & 0xFFFFFFFF
            ]

    def hit_words(self) -> np.ndarray:
        """Return a mask of the words covered by a match."""
        return np.maximum.accumulate(self._hit_until) > np.arange(len(self.words))

    def _windows(self, items: Words, ngram_size: int) -> tuple[np.ndarray, np.ndarray]:
        """Return the items' n-grams as shard word ids, and their item indices. Skip n-grams with unknown words."""
        vocab_indices = pc.index_in(items.vocabulary, self.words.vocabulary)
        word_ids = (
            pc.add(vocab_indices, _BOUNDARY_ID + 1)
            .fill_null(_UNKNOWN_WORD_ID)
            .to_numpy()[items.ids]
        )
        widths = np.minimum(items.counts, ngram_size)
        ngram_counts = np.where(widths > 0, items.counts - widths + 1, 0)
        item_indices = np.repeat(np.arange(len(ngram_counts)), ngram_counts)
        offsets = np.arange(ngram_size)
        ngrams = word_ids.take(
            expand_ranges(items.bounds[:-1], ngram_counts)[:, None] + offsets,
            mode="clip",
        )
        ngrams[offsets >= widths[item_indices, None]] = WILDCARD
        in_vocabulary = (ngrams != _UNKNOWN_WORD_ID).all(axis=1)
        return ngrams[in_vocabulary], item_indices[in_vocabulary]


def _merge_hit_spans(words: Words, hit_mask: np.ndarray) -> pa.ListArray:
    hit_positions = np.flatnonzero(hit_mask)
    row_indices = find_row_indices(words.bounds, hit_positions)
    # Adding the row index leaves a gap between documents, so spans never merge across them.
    is_span_start = np.diff(hit_positions + row_indices, prepend=-2) > 1
    is_span_end = np.roll(is_span_start, -1)
    spans = build_struct_array(
        start=words.texts.offsets_in(
            row_indices[is_span_start], words.start[hit_positions[is_span_start]]
        ),
        end=words.texts.offsets_in(
            row_indices[is_span_end], words.end[hit_positions[is_span_end]]
        ),
    )
    return build_list_array(row_indices[is_span_start], len(words.texts), spans)
