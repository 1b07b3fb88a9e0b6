"""Score document toxicity using fuzzy lexicon matches weighted by their context."""

from __future__ import annotations

from collections.abc import Iterable, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from payrisk.llm.arrays import (
    lengths_to_bounds,
    build_list_array,
    find_row_indices,
    build_struct_array,
)
from payrisk.llm.batches import Columns, annotate, unique_column_name
from payrisk.llm.levenshtein import NO_TERM
from payrisk.llm.lexicon import Lexicon, extract_normalised_words
from payrisk.llm.texts import Texts, Words

TOXICITY_THRESHOLD = 0.3
QUOTATION_MARKS = '"“”„«»'
# English, German, French and Spanish cues for reported speech or discussion of a word, and for direct address.
REPORTING_WORDS = frozenset(
    """said says wrote writes called shouted quoted quote word term insult slur
    sagte schrieb nannte wort zitat dit écrit traité mot citation dijo escribió llamó palabra insulto""".split()
)
SECOND_PERSON_WORDS = frozenset(
    "you your yourself du dich dir dein tu toi vous tú eres usted".split()
)

_HITS_SCHEMA = "hits array<struct<start: long, end: long, term: string, edits: int, quoted: boolean, score: double>>"


@dataclass(frozen=True)
class ContextSettings:
    """Context window size (words on each side of a term) and weight multipliers for quoted or reported terms."""

    window: int = 6
    quoted_share: float = 0.35
    reported_share: float = 0.4


def score_toxicity(
    docs: DataFrame,
    lexicon: Lexicon,
    context: ContextSettings = ContextSettings(),
    keep: Sequence[str] | None = None,
) -> DataFrame:
    """Add a toxicity ``score`` from 0 to 1 and its lexicon ``hits``, retaining all input columns or those in ``keep``.

    A hit starts from its term's standalone or co-occurrence weight. That weight is heavily discounted inside
    quotation marks, and again near a reported-speech cue. It is boosted near a second-person word outside a
    quotation. Each distinct spelling contributes only its highest-scoring hit, and these are combined as
    independent evidence (noisy-OR). Texts with no hits, including null and empty ones, score 0. ``start`` and
    ``end`` are zero-based character offsets, with ``end`` exclusive.

    Each row is scored independently and in full, regardless of length or id, so duplicates are kept and empty
    input produces empty output. Input columns with the same name as an output column are overwritten.
    """
    return annotate(
        docs, _ToxicityScorer(lexicon, context), f"score double, {_HITS_SCHEMA}", keep
    )


def drop_toxic(
    docs: DataFrame,
    lexicon: Lexicon,
    threshold: float = TOXICITY_THRESHOLD,
    context: ContextSettings = ContextSettings(),
) -> DataFrame:
    """Return the documents that score below the threshold, preserving all columns."""
    scorer = _ToxicityScorer(lexicon, context)
    score_column = unique_column_name(docs, "score")
    scored = annotate(
        docs,
        lambda texts: {score_column: scorer(texts)["score"]},
        f"{score_column} double",
    )
    return scored.filter(F.col(score_column) < threshold).drop(score_column)


class _ToxicityScorer:
    """Scores batches of texts. The automaton is built lazily and reused across batches within a task."""

    def __init__(self, lexicon: Lexicon, context: ContextSettings) -> None:
        self._lexicon = lexicon
        self._context = context
        self._automaton = lexicon.automaton()

    def __call__(self, batch: pa.Array) -> Columns:
        texts = Texts.of(batch)
        words = extract_normalised_words(texts)
        term_ids, edits, weights = self._match_vocabulary(words)
        hit_indices = np.flatnonzero(weights.any(axis=1)[words.ids])
        row_indices = find_row_indices(words.bounds, hit_indices)
        word_ids = words.ids[hit_indices]
        row_word_keys, key_indices = np.unique(
            row_indices << 32 | word_ids, return_inverse=True
        )
        toxic_counts = np.bincount(
            row_word_keys >> 32,
            weights[row_word_keys & 0xFFFFFFFF, 0] >= TOXICITY_THRESHOLD,
        )
        hit_weights = np.where(toxic_counts[row_indices] > 1, *weights[word_ids].T)
        quoted = _is_quoted(
            texts, words.texts.characters_before(words.start[hit_indices])
        )
        scores = self._in_context(hit_weights, words, hit_indices, row_indices, quoted)
        hits = build_struct_array(
            start=words.texts.offsets_in(row_indices, words.start[hit_indices]),
            end=words.texts.offsets_in(row_indices, words.end[hit_indices]),
            term=pa.array(
                [term.pattern.text for term in self._lexicon.terms], pa.string()
            ).take(term_ids[word_ids]),
            edits=edits[word_ids],
            quoted=quoted,
            score=scores,
        )
        max_scores = np.zeros(len(row_word_keys))
        non_toxic_probs = np.ones(len(texts))
        np.maximum.at(max_scores, key_indices, scores)
        np.multiply.at(non_toxic_probs, row_word_keys >> 32, 1 - max_scores)
        return {
            "score": 1 - non_toxic_probs,
            "hits": build_list_array(row_indices, len(texts), hits),
        }

    def _match_vocabulary(
        self, words: Words
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        term_ids, edits = self._automaton.match(Texts.of(words.vocabulary))
        weights = np.zeros((len(term_ids), 2))
        for word_id in np.flatnonzero(
            (term_ids != NO_TERM) & ~_vocabulary_mask(words, self._lexicon.harmless)
        ):
            weights[word_id] = self._lexicon.terms[term_ids[word_id]].weights_at(
                edits[word_id]
            )
        return term_ids, edits, weights

    def _in_context(
        self,
        weights: np.ndarray,
        words: Words,
        hit_indices: np.ndarray,
        row_indices: np.ndarray,
        quoted: np.ndarray,
    ) -> np.ndarray:
        context = self._context
        window_start = np.maximum(
            hit_indices - context.window, words.bounds[row_indices]
        )
        window_end = np.minimum(
            hit_indices + context.window + 1, words.bounds[row_indices + 1]
        )

        def is_near(cues: frozenset[str]) -> np.ndarray:
            prefix_counts = lengths_to_bounds(_vocabulary_mask(words, cues)[words.ids])
            return prefix_counts[window_end] > prefix_counts[window_start]

        discount = np.where(quoted, context.quoted_share, 1) * np.where(
            is_near(REPORTING_WORDS), context.reported_share, 1
        )
        return np.where(
            is_near(SECOND_PERSON_WORDS) & ~quoted,
            1 - (1 - weights) ** 2,
            weights * discount,
        )


def _vocabulary_mask(words: Words, target_words: Iterable[str]) -> np.ndarray:
    value_set = pa.array(
        [word.encode() for word in target_words], words.vocabulary.type
    )
    return pc.is_in(words.vocabulary, value_set).to_numpy(zero_copy_only=False)


def _is_quoted(texts: Texts, char_offsets: np.ndarray) -> np.ndarray:
    """Check whether each character offset is inside a quotation that opens and closes on the same line."""
    quote_offsets = np.flatnonzero(
        np.isin(texts.code_points, [ord(mark) for mark in QUOTATION_MARKS], kind="sort")
    )
    line_bounds = np.concatenate(
        [[0], np.flatnonzero(texts.code_points == ord("\n")) + 1]
    )
    line_ids = find_row_indices(line_bounds, char_offsets)
    start_count, hit_count, end_count = (
        np.searchsorted(quote_offsets, offsets)
        for offsets in (line_bounds[line_ids], char_offsets, line_bounds[line_ids + 1])
    )
    return ((hit_count - start_count) % 2 == 1) & (end_count > hit_count)
