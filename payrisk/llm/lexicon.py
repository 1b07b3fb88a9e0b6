"""A lexicon of abusive terms, seeded with common insults and extended from labelled documents."""

from __future__ import annotations

import math
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from payrisk.llm.arrays import lengths_to_bounds, bounds_to_row_indices, count_values
from payrisk.llm.batches import iter_chunks
from payrisk.llm.levenshtein import NO_TERM, LexiconAutomaton, Pattern
from payrisk.llm.sampling import collect_first_keys, build_labelled_keys, collect_texts
from payrisk.llm.texts import WHITESPACE_TRANSLATION, Texts, Words, lower_case_letters
from payrisk.sources.scratch import materialize_as_parquet

# English seed terms. Training on labelled data adjusts their weights and adds terms from other languages.
COMMON_INSULTS = tuple(
    """asshole bastard bitch clown cretin degenerate dimwit disgusting douchebag dumbass idiot imbecile jackass
    loser moron pathetic scum scumbag stupid trash vermin worthless""".split()
)
# Digits used as substitutes for the letters they resemble.
LEETSPEAK_MAP = {"0": "o", "1": "i", "3": "e", "4": "a", "5": "s", "7": "t"}
STEM_LENGTHS = range(3, 13)
MIN_PRECISION = 0.6

_CHUNK_BYTES = 512 << 10
_MIN_OCCURRENCES = 4
_MAX_TERM_LENGTH = 40
_PRIOR_WEIGHT = 0.7
_UNPROVEN_SHARE = 0.25
_WEIGHT_PER_EDIT = 0.7


@dataclass(frozen=True)
class Term:
    """A pattern and the probability that a text containing it is toxic.

    ``weight`` applies when it co-occurs with other terms, and ``alone`` when it is the only match. The two
    differ for words that also have a harmless meaning.
    """

    pattern: Pattern
    weight: float = _PRIOR_WEIGHT
    alone: float = _PRIOR_WEIGHT
    harmless_neighbours: int = 0

    def weights_at(self, edits: int) -> tuple[float, float]:
        """Return both weights, discounting fuzzy matches by edit distance and the number of similar harmless words."""
        discount = (
            _WEIGHT_PER_EDIT**edits / (1 + 2 * self.harmless_neighbours) if edits else 1
        )
        return self.weight * discount, self.alone * discount


@dataclass(frozen=True)
class Lexicon:
    """Weighted terms, plus an allowlist of words that match a term but are known from clean texts."""

    terms: tuple[Term, ...]
    harmless: frozenset[str] = frozenset()

    @classmethod
    def of(cls, words: Sequence[str] = COMMON_INSULTS) -> Lexicon:
        """Build a lexicon from lowercase words, for use without labels."""
        return cls(tuple(Term(build_word_pattern(word)) for word in words))

    def automaton(self) -> LexiconAutomaton:
        """Build a new matcher for the terms."""
        return LexiconAutomaton([term.pattern for term in self.terms])


def build_word_pattern(word: str, stem: bool = False) -> Pattern:
    """Build a whole-word or stem pattern, allowing one edit for five or more letters and two for nine or more."""
    return Pattern(word, max_edits=(len(word) >= 5) + (len(word) >= 9), stem=stem)


def extract_normalised_words(texts: Texts) -> Words:
    """Tokenise texts into lowercase words, mapping leetspeak digits to letters and preserving character offsets."""
    return Words(texts.translated(_build_normalisation_table()), WHITESPACE_TRANSLATION)


def learn_lexicon(
    docs: DataFrame,
    labels: DataFrame,
    seed_words: Sequence[str] = COMMON_INSULTS,
    max_rows: int = 8000,
    max_bytes: int = 28 << 20,
) -> Lexicon:
    """Learn a lexicon from the documents whose ``toxic`` value in ``labels`` is 0 or 1.

    Samples at most ``max_rows`` distinct texts and ``max_bytes``, reserving a quarter of each limit for toxic
    texts. Words and stems significantly associated with toxic texts are added to ``seed_words``, and all
    terms are weighted by precision. Returns ``Lexicon.of(seed_words)`` if there are no labels.
    """
    keys = materialize_as_parquet(build_labelled_keys(docs, labels, "toxic"))
    toxic_keys = collect_first_keys(
        keys.filter(F.col("label") == 1), max_rows // 4, max_bytes // 4
    )
    clean_keys = collect_first_keys(
        keys.filter(F.col("label") == 0), max_rows * 3 // 4, max_bytes * 3 // 4
    )
    occurrences = _WordOccurrences(
        collect_texts(docs, toxic_keys + clean_keys), len(toxic_keys)
    )
    return _build_weighted_lexicon(
        list(_select_discriminative_patterns(occurrences)),
        [build_word_pattern(word) for word in seed_words],
        occurrences,
    )


class _WordOccurrences:
    """A sample's sorted ``vocabulary`` and its distinct (word, row) pairs. Toxic rows come first."""

    def __init__(self, texts: pa.Array, n_toxic: int) -> None:
        sample = pa.record_batch({"row": np.arange(len(texts)), "text": texts})
        parts = [
            _distinct_word_occurrences(chunk)
            for chunk in iter_chunks([sample], _CHUNK_BYTES)
        ]
        encoded_words = pa.chunked_array(
            [words for _, words in parts], pa.dictionary(pa.int32(), pa.string())
        ).combine_chunks()
        order = pc.sort_indices(encoded_words.dictionary).to_numpy()
        self.n_toxic = n_toxic
        self.vocabulary = encoded_words.dictionary.take(order)
        self.words = np.argsort(order).astype(np.int32)[
            encoded_words.indices.to_numpy()
        ]
        self.rows = np.concatenate(
            [np.zeros(0, np.int32), *(rows for rows, _ in parts)]
        )
        self.is_toxic = self.rows < n_toxic
        self.toxic = np.bincount(self.words[self.is_toxic], minlength=len(order))
        self.clean = np.bincount(self.words[~self.is_toxic], minlength=len(order))


def _build_weighted_lexicon(
    learned_patterns: Sequence[Pattern],
    seed_patterns: Sequence[Pattern],
    occurrences: _WordOccurrences,
) -> Lexicon:
    patterns = list(dict.fromkeys([*learned_patterns, *seed_patterns]))
    term_ids, edits = LexiconAutomaton(patterns).match(Texts.of(occurrences.vocabulary))
    is_harmless = (term_ids != NO_TERM) & (
        occurrences.clean > np.where(edits > 0, 0, occurrences.toxic + 1)
    )
    hits = np.flatnonzero(
        ((term_ids != NO_TERM) & (edits == 0) & ~is_harmless)[occurrences.words]
    )
    is_only_hit = np.bincount(occurrences.rows[hits])[occurrences.rows[hits]] == 1

    def estimate_precision(
        hit_indices: np.ndarray, prior: np.ndarray | float
    ) -> np.ndarray:
        hit_term_ids = term_ids[occurrences.words[hit_indices]]
        toxic_counts = np.bincount(
            hit_term_ids, occurrences.is_toxic[hit_indices], len(patterns)
        )
        return (toxic_counts + prior) / (
            np.bincount(hit_term_ids, minlength=len(patterns)) + 1
        )

    weights = estimate_precision(hits, _PRIOR_WEIGHT)
    # A learned pattern never seen on its own may only co-occur with toxic terms, so discount its prior.
    standalone_weights = estimate_precision(
        hits[is_only_hit],
        weights
        * [1 if pattern in seed_patterns else _UNPROVEN_SHARE for pattern in patterns],
    )
    neighbour_counts = np.bincount(
        term_ids[is_harmless & (edits > 0)], minlength=len(patterns)
    )
    terms = map(
        Term,
        patterns,
        weights.tolist(),
        standalone_weights.tolist(),
        neighbour_counts.tolist(),
    )
    return Lexicon(
        tuple(terms), frozenset(occurrences.vocabulary.filter(is_harmless).to_pylist())
    )


def _distinct_word_occurrences(
    chunk: pa.RecordBatch,
) -> tuple[np.ndarray, pa.DictionaryArray]:
    words = extract_normalised_words(Texts.of(chunk["text"]))
    packed_pairs, _ = count_values(
        chunk["row"].to_numpy()[bounds_to_row_indices(words.bounds)] << 32 | words.ids
    )
    rows, word_ids = (
        part.astype(np.int32) for part in np.divmod(packed_pairs, 1 << 32)
    )
    return rows, pa.DictionaryArray.from_arrays(
        word_ids, words.vocabulary.cast(pa.string())
    )


def _select_discriminative_patterns(occurrences: _WordOccurrences) -> Iterator[Pattern]:
    """Greedily select words and stems by log-likelihood ratio until no significant candidate remains.

    A text's weight is halved for each selected pattern that matches it. This avoids selecting harmless
    words from a heavily duplicated toxic text.
    """
    toxic_rows = occurrences.rows[occurrences.is_toxic][
        np.argsort(occurrences.words[occurrences.is_toxic], kind="stable")
    ]
    toxic_bounds = lengths_to_bounds(occurrences.toxic)
    clean_bounds = lengths_to_bounds(occurrences.clean)
    vocab_start, vocab_end, stem_length = np.hstack(
        [
            spans[
                :, toxic_bounds[spans[1]] - toxic_bounds[spans[0]] >= _MIN_OCCURRENCES
            ]
            for spans in _generate_candidates(occurrences)
        ]
    )
    start = toxic_bounds[vocab_start]
    end = toxic_bounds[vocab_end]
    clean_counts = clean_bounds[vocab_end] - clean_bounds[vocab_start]
    # Break near-ties in favour of whole words, then longer stems, which risk fewer false positives.
    length_bonus = 1 + 0.01 * np.where(stem_length == 0, STEM_LENGTHS.stop, stem_length)

    remaining = np.arange(len(vocab_start))
    row_weights = np.ones(occurrences.n_toxic)
    while True:
        cum_weights = np.concatenate([[0], np.cumsum(row_weights[toxic_rows])])
        toxic_counts = cum_weights[end[remaining]] - cum_weights[start[remaining]]
        is_precise = toxic_counts > MIN_PRECISION * (
            toxic_counts + clean_counts[remaining]
        )
        remaining = remaining[is_precise]
        toxic_counts = toxic_counts[is_precise]
        llr = _log_likelihood_ratio(
            toxic_counts,
            clean_counts[remaining],
            (cum_weights[-1] + 1) / (cum_weights[-1] + clean_bounds[-1] + 2),
        )
        # Correct for multiple testing. There are about as many stems as words, hence the factor of 2.
        if llr.max(initial=0) <= math.log(2 * len(occurrences.vocabulary) + 1):
            return
        best = remaining[np.argmax(llr * length_bonus[remaining])]
        word = occurrences.vocabulary[vocab_start[best]].as_py()
        yield (
            build_word_pattern(word[: stem_length[best]], stem=True)
            if stem_length[best]
            else build_word_pattern(word)
        )
        row_weights[toxic_rows[start[best] : end[best]]] /= 2
        remaining = remaining[
            (end[remaining] <= start[best]) | (start[remaining] >= end[best])
        ]


def _log_likelihood_ratio(
    toxic_counts: np.ndarray, clean_counts: np.ndarray, base_rate: float
) -> np.ndarray:
    """Return the log-likelihood ratio of the observed toxic rate against ``base_rate``, or 0 if it is not higher."""
    toxic_rate = toxic_counts / (toxic_counts + clean_counts)
    llr = toxic_counts * np.log(toxic_rate / base_rate) + clean_counts * np.log(
        np.maximum(1 - toxic_rate, 1e-12) / (1 - base_rate)
    )
    return np.where(toxic_rate > base_rate, llr, 0)


def _generate_candidates(occurrences: _WordOccurrences) -> Iterator[np.ndarray]:
    """Yield arrays whose rows are the candidates' vocabulary start index, exclusive end index and stem length.

    Candidates are whole words (stem length 0) and stems shared by multiple words.
    """
    word_ids = np.flatnonzero(
        pc.utf8_length(occurrences.vocabulary).to_numpy() <= _MAX_TERM_LENGTH
    )
    yield np.stack([word_ids, word_ids + 1, np.zeros_like(word_ids)])
    for stem_length in STEM_LENGTHS:
        stems = pc.utf8_slice_codeunits(occurrences.vocabulary, 0, stem_length)
        bounds = np.append(0, pc.run_end_encode(stems).run_ends.to_numpy())
        shared_stems = np.flatnonzero(np.diff(bounds) > 1)
        yield np.stack(
            [
                bounds[shared_stems],
                bounds[shared_stems + 1],
                np.full_like(shared_stems, stem_length),
            ]
        )


@cache
def _build_normalisation_table() -> np.ndarray:
    table = lower_case_letters().copy()
    for digit in "0123456789":
        table[ord(digit)] = ord(LEETSPEAK_MAP.get(digit, digit))
    return table
