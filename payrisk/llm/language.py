"""Document language identification by cross-parsing (Ziv and Merhav, 1993).

A text is greedily split into the longest phrases that occur in a language's reference text. The phrase
count, times the bits needed to encode an offset into that reference, estimates their cross entropy.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from functools import partial
from itertools import chain, groupby, zip_longest

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from payrisk.llm.batches import Columns, annotate
from payrisk.llm.sampling import (
    sample_keys_per_group,
    build_text_keys,
    collect_texts,
    take_within_byte_limit,
)
from payrisk.llm.suffix_automaton import TextSegments, SuffixAutomaton
from payrisk.llm.texts import WHITESPACE_TRANSLATION, Texts, Words, lower_case_letters

UNDETERMINED = "und"
MAX_LANGUAGES = 200

_PASSAGE_WORDS = 32
# Adjacent phrases are highly correlated, so it takes a difference of this many bits to double the odds.
_BITS_PER_DOUBLING = 8

LanguageModel = Mapping[str, SuffixAutomaton]


def fit_language_model(
    docs: DataFrame,
    max_rows: int = 250,
    max_bytes: int = 1 << 20,
    reference_bytes: int = 48 << 10,
) -> LanguageModel:
    """Build one suffix automaton per ``lang`` value, ignoring rows with a null ``lang`` or no letters.

    Samples at most ``max_rows`` distinct texts per language, up to ``max_bytes`` in total. Passages are
    selected by hash from across each text and interleaved round-robin into a reference text of up to
    ``reference_bytes``. Raises ``ValueError`` for more than ``MAX_LANGUAGES`` languages, which bounds the
    size of the broadcast model.
    """
    keys = build_text_keys(docs.filter(F.col("lang").isNotNull()), "lang")
    sampled_keys = (
        sample_keys_per_group(keys, "lang", max_rows)
        .orderBy("lang", "key")
        .limit(MAX_LANGUAGES * max_rows + 1)
    )
    keys_by_lang = {
        lang: take_within_byte_limit(rows, max_bytes)
        for lang, rows in groupby(sampled_keys.collect(), lambda row: row.lang)
    }
    if len(keys_by_lang) > MAX_LANGUAGES:
        raise ValueError(f"lang has more than {MAX_LANGUAGES} values")

    texts = collect_texts(docs, list(chain.from_iterable(keys_by_lang.values())))
    model, start = {}, 0
    for lang, rows in keys_by_lang.items():
        if reference := _build_reference_text(
            texts[start : start + len(rows)], reference_bytes
        ):
            model[str(lang)] = SuffixAutomaton.of(reference)
        start += len(rows)
    return model


def identify_language(
    docs: DataFrame, model: LanguageModel, keep: Sequence[str] | None = None
) -> DataFrame:
    """Annotate the documents, or their ``keep`` columns, with the language of lowest estimated cross entropy.

    ``lang_pred`` is the predicted language, with ties broken alphabetically. ``score`` is its normalised
    probability and ``mean_match`` its mean phrase length in bytes. Null texts and texts without letters get
    ``und`` with both values set to 0, as do all texts if the model is empty.

    Rows are processed independently and without truncation, regardless of id, so duplicates are preserved
    and empty input gives empty output. Input columns with the same name as an output column are overwritten.
    """
    broadcast_model = docs.sparkSession.sparkContext.broadcast(
        dict(sorted(model.items()))
    )
    output_schema = "lang_pred string, score double, mean_match double"
    return annotate(
        docs,
        lambda texts: _identify_batch(texts, broadcast_model.value),
        output_schema,
        keep,
    )


def _identify_batch(texts: pa.Array, model: LanguageModel) -> Columns:
    if not model:
        zeros = np.zeros(len(texts))
        return {
            "lang_pred": [UNDETERMINED] * len(texts),
            "score": zeros,
            "mean_match": zeros,
        }
    data, bounds = _normalise_texts(texts)
    segments = TextSegments(data, bounds)
    phrase_counts = np.array(
        [automaton.phrases(segments) for automaton in model.values()]
    )
    # Charge at least one byte per phrase; otherwise a tiny reference would have the lowest cost for every text.
    bits = phrase_counts * np.log2(
        [[automaton.text_length + 256] for automaton in model.values()]
    )
    best = bits.argmin(axis=0)
    has_letter = (
        pc.match_substring_regex(texts, r"\pL")
        .fill_null(False)
        .to_numpy(zero_copy_only=False)
    )
    return {
        "lang_pred": pa.array([*model, UNDETERMINED]).take(
            np.where(has_letter, best, len(model))
        ),
        "score": has_letter
        / np.exp2((bits.min(axis=0) - bits) / _BITS_PER_DOUBLING).sum(axis=0),
        "mean_match": has_letter
        * np.diff(bounds)
        / np.maximum(phrase_counts[best, np.arange(len(best))], 1),
    }


def _normalise_texts(texts: pa.Array) -> tuple[bytes, np.ndarray]:
    """Return a buffer of lowercased letter runs, each followed by a space, and the texts' offsets in it."""
    words = Words(
        Texts.of(texts).translated(lower_case_letters()), WHITESPACE_TRANSLATION
    )
    data, word_bounds = words.spaced()
    return data, word_bounds[words.bounds]


def _build_reference_text(texts: pa.Array, size: int) -> bytes:
    data, bounds = _normalise_texts(texts)
    passages_by_text = []
    for start, end in zip(bounds, bounds[1:]):
        words = data[start:end].split()
        passages = [
            b" ".join(words[i : i + _PASSAGE_WORDS])
            for i in range(0, len(words), _PASSAGE_WORDS)
        ]
        # Seed the hash per text so that a passage shared by many texts does not get the same rank in all of them.
        sort_key = partial(
            xxhash.xxh3_64_intdigest, seed=xxhash.xxh3_64_intdigest(data[start:end])
        )
        passages_by_text.append(sorted(passages, key=sort_key))
    interleaved = filter(None, chain.from_iterable(zip_longest(*passages_by_text)))
    return b"".join(passage + b" " for passage in dict.fromkeys(interleaved))[:size]
