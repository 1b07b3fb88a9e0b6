"""Text quality filtering using heuristic rules and a classifier over hashed word and character n-grams."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from payrisk.llm.arrays import (
    lengths_to_bounds,
    count_flags_per_row,
    expand_ranges,
    hash_row_windows,
    bounds_to_row_indices,
    mix64,
    count_values,
)
from payrisk.llm.batches import Columns, annotate, iter_chunks
from payrisk.llm.logistic import (
    SparseRows,
    fit_calibration,
    fit_weights,
    compute_margins,
    sigmoid,
)
from payrisk.llm.sampling import collect_first_keys, build_labelled_keys, collect_texts
from payrisk.llm.texts import WHITESPACE_TRANSLATION, Texts, Words

SYMBOLS = b"#*$%&|<>"
REPEAT_WINDOW = 3
WORD_NGRAMS = (1, 2)
CHARACTER_NGRAMS = (2, 4)
FEATURE_BITS = 18

_IS_SYMBOL = bytes(byte in SYMBOLS for byte in range(256))
_CALIBRATION_INTERVAL = 4
# Each character produces several 64-bit features, so use smaller chunks than other operators.
_CHUNK_BYTES = 256 << 10
_OUTPUT_SCHEMA = (
    "n_words long, word_chars long, n_symbols long, n_dup_lines long, n_repeat_words long, "
    "base_failed boolean, kept boolean, quality double, grade string"
)


@dataclass(frozen=True)
class QualityThresholds:
    """Thresholds for keeping a text and for grading it ``high``."""

    min_words: int = 50
    max_repeat_percent: int = 50
    keep_probability: float = 0.5
    high_probability: float = 0.9


@dataclass(frozen=True, eq=False)
class QualityModel:
    """Logistic regression weights for the hashed features, with a calibration slope and intercept."""

    weights: np.ndarray
    slope: float
    intercept: float

    def probabilities(self, words: Words) -> np.ndarray:
        """Return the probability that each text would be labelled good quality."""
        return sigmoid(
            self.slope * extract_hashed_features(words).times(self.weights)
            + self.intercept
        )


def fit_quality_model(
    docs: DataFrame,
    labels: DataFrame,
    max_rows: int = 4000,
    max_bytes: int = 10 << 20,
    penalty: float = 0.1,
) -> QualityModel:
    """Fit a quality model on the documents whose ``quality`` in ``labels`` is 0 or 1.

    The sample is limited to ``max_rows`` distinct texts and ``max_bytes``. Three quarters are used to fit a
    logistic regression and the rest to calibrate it. A text with both labels counts once per label. With no
    labels, the model predicts 0.5 for every text.
    """
    sampled_keys = collect_first_keys(
        build_labelled_keys(docs, labels, "quality"), max_rows, max_bytes
    )
    sample = pa.record_batch({"text": collect_texts(docs, sampled_keys)})
    feature_blocks = [
        extract_hashed_features(_words(chunk["text"]))
        for chunk in iter_chunks([sample], _CHUNK_BYTES)
    ]
    targets = np.array([row.label for row in sampled_keys], float)
    held_out = np.arange(1, len(sampled_keys) + 1) % _CALIBRATION_INTERVAL == 0
    weights = fit_weights(
        feature_blocks, targets, ~held_out, 1 << FEATURE_BITS, penalty
    )
    return QualityModel(
        weights,
        *fit_calibration(
            compute_margins(feature_blocks, weights)[held_out], targets[held_out]
        ),
    )


def score_quality(
    docs: DataFrame,
    model: QualityModel,
    thresholds: QualityThresholds = QualityThresholds(),
    keep: Sequence[str] | None = None,
) -> DataFrame:
    """Add ``text_statistics`` and quality columns to the documents, retaining only the ``keep`` columns if given.

    ``base_failed`` flags texts with too few words or too many repeated words, including null and empty texts.
    ``quality`` is the model's probability and ``grade`` is ``low``, ``fair`` or ``high``. Probability
    thresholds are inclusive. A text is ``kept`` unless it fails the base rules or is graded low.

    Each row is scored independently and in full, regardless of length or id, so duplicate rows are preserved
    and empty input produces empty output. Input columns that share a name with an output column are overwritten.
    """
    broadcast_model = docs.sparkSession.sparkContext.broadcast(model)

    def score_batch(texts: pa.Array) -> Columns:
        words = _words(texts)
        stats = text_statistics(words)
        repetitive = (
            100 * stats["n_repeat_words"] > thresholds.max_repeat_percent * words.counts
        )
        failed = (words.counts < thresholds.min_words) | repetitive
        quality = broadcast_model.value.probabilities(words)
        grade = np.digitize(
            quality, [thresholds.keep_probability, thresholds.high_probability]
        )
        return stats | {
            "base_failed": failed,
            "kept": ~failed & (grade > 0),
            "quality": quality,
            "grade": pa.array(["low", "fair", "high"]).take(grade),
        }

    return annotate(docs, score_batch, _OUTPUT_SCHEMA, keep, _CHUNK_BYTES)


def text_statistics(words: Words) -> dict[str, np.ndarray]:
    """Count the words, word characters, symbols, duplicate lines and words in repeated windows for each text."""
    texts = words.texts
    lengths = texts.characters_before(words.end) - texts.characters_before(words.start)
    return {
        "n_words": words.counts,
        "word_chars": np.diff(lengths_to_bounds(lengths)[words.bounds]),
        "n_symbols": count_flags_per_row(
            np.frombuffer(texts.data.translate(_IS_SYMBOL), bool), texts.bounds
        ),
        "n_dup_lines": np.array(
            [_count_duplicate_lines(text) for text in texts.each()]
        ),
        "n_repeat_words": count_flags_per_row(
            _repeated_window_mask(words), words.bounds
        ),
    }


def extract_hashed_features(words: Words) -> SparseRows:
    """Return a sparse feature row per text.

    Values are the square roots of relative n-gram frequencies (L2-normalised), with a bias term in column 0.
    """
    texts = words.texts
    characters = texts.code_points.astype(np.uint64)
    ngrams = [
        hash_row_windows(words.hashes, words.bounds, width) for width in WORD_NGRAMS
    ]
    ngrams += [
        hash_row_windows(characters, texts.character_bounds, width)
        for width in CHARACTER_NGRAMS
    ]
    row_offsets = np.arange(len(texts) + 1) << FEATURE_BITS
    ngram_indices = [
        np.repeat(row_offsets[:-1], np.diff(bounds))
        | (hashes >> np.uint64(64 - FEATURE_BITS)).view(np.int64)
        for hashes, bounds in ngrams
    ]
    flat_indices, counts = count_values(
        np.concatenate([row_offsets[:-1], *ngram_indices])
    )
    bounds = np.searchsorted(flat_indices, row_offsets)
    values = np.sqrt(
        counts / np.repeat(np.add.reduceat(counts, bounds[:-1]), np.diff(bounds))
    )
    values[bounds[:-1]] = 1
    return SparseRows(
        bounds,
        (flat_indices & (1 << FEATURE_BITS) - 1).astype(np.int32),
        values.astype(np.float32),
    )


def _words(texts: pa.Array) -> Words:
    return Words(Texts.of(texts), WHITESPACE_TRANSLATION)


def _count_duplicate_lines(text: bytes) -> int:
    lines = list(filter(bytes.strip, text.split(b"\n")))
    return len(lines) - len(set(lines))


def _repeated_window_mask(words: Words) -> np.ndarray:
    hashes, bounds = hash_row_windows(words.hashes, words.bounds, REPEAT_WINDOW)
    keys = hashes + mix64(bounds_to_row_indices(bounds).astype(np.uint64))
    order = np.argsort(keys)
    duplicates = np.flatnonzero(np.diff(keys[order]) == 0)
    window_starts = expand_ranges(words.bounds[:-1], np.diff(bounds))[
        order[np.concatenate([duplicates, duplicates + 1])]
    ]
    mask = np.zeros(len(words), bool)
    mask[window_starts[:, None] + np.arange(REPEAT_WINDOW)] = True
    return mask
