"""Encode texts as token ids using a tokenizer file from the ``tokenizers`` library."""

from __future__ import annotations

import os
import re
from array import array
from functools import lru_cache, partial
from itertools import chain
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import SparkSession
from tokenizers import Tokenizer

from payrisk.llm.arrays import lengths_to_bounds
from payrisk.llm.texts import WHITESPACE_TRANSLATION, Texts, Words

ID_TYPE = np.dtype("<u4")

_REMEMBERED_BYTES = 32 << 20
# Latin and Cyrillic letters whose normalisation is context-independent, and allowed trailing punctuation.
_SIMPLE_LETTER = "[A-Za-zÀ-ÖØ-öø-ÿА-я]"
_SIMPLE_LETTERS = "".join(
    re.findall(_SIMPLE_LETTER, "".join(map(chr, range(ord("я") + 1))))
)
_PUNCTUATION = ".,;:!?"
# Probe texts used to check that each fast path is safe for a given tokenizer.
_WHITESPACE_PROBE = "It's  two\twords,\n then 12 more "
_SIMPLE_PROBES = [_SIMPLE_LETTERS, "Déjà.", "camelCase,", "STRAßE?!", "Слово;", "a:"]


def resolve_tokenizer_path(name: str, folder: str | None = None) -> str:
    """Return the path of a tokenizer in ``folder``, which defaults to the ``TOKENIZER_DIR`` environment variable."""
    return str(Path(folder or os.environ["TOKENIZER_DIR"], name))


class DocumentEncoder:
    """Tokenizes texts on executors, appending ``end_id`` to each and adding no other special tokens.

    The tokenizer file is read on the driver and broadcast, so executors do not need a local copy.
    """

    def __init__(self, spark: SparkSession, path: str, end_id: int) -> None:
        self._definition = spark.sparkContext.broadcast(
            Path(path).read_text(encoding="utf-8")
        )
        self._end_id = end_id

    def __call__(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return a flat array of token ids and the text boundaries within it."""
        ids, bounds = _get_cached_encoder(self._definition.value).encode(
            Texts.of(texts)
        )
        return np.insert(ids, bounds[1:], self._end_id), bounds + np.arange(len(bounds))


def build_ids_array(ids: np.ndarray, bounds: np.ndarray) -> pa.Array:
    """Pack each row's token ids into one binary value of little-endian unsigned 32-bit integers."""
    offsets = (bounds * ID_TYPE.itemsize).astype(np.int32)
    buffers = [
        None,
        pa.py_buffer(offsets),
        pa.py_buffer(np.ascontiguousarray(ids, ID_TYPE)),
    ]
    return pa.Array.from_buffers(pa.binary(), len(bounds) - 1, buffers)


class _Encoder:
    """A tokenizer wrapper with two fast paths, each enabled only if it produces the same ids on the probe texts.

    If the tokenizer discards whitespace, each distinct word is encoded once and cached. Words made of simple
    letters also bypass the full normaliser, which is several times more expensive than the model itself.
    """

    def __init__(self, tokenizer_json: str) -> None:
        # Spark already runs one task per core.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        self._tokenizer = Tokenizer.from_str(tokenizer_json)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        self._spelling = {
            ord(letter): self._as_the_model_sees(letter) for letter in _SIMPLE_LETTERS
        }

        full_text_ids, *per_word_ids = self._tokenize(
            [_WHITESPACE_PROBE, *_WHITESPACE_PROBE.split()]
        )
        self._word_by_word = full_text_ids == b"".join(per_word_ids)
        self._known = _build_parts_table([], [])
        self._simple_words = True
        fast_path_ids = self._word_ids(pa.array(_SIMPLE_PROBES)).to_pylist()
        self._known, self._simple_words = _build_parts_table(
            [], []
        ), fast_path_ids == self._tokenize(_SIMPLE_PROBES)

    def encode(self, texts: Texts) -> tuple[np.ndarray, np.ndarray]:
        if not self._word_by_word:
            return _flatten_ids(
                pa.array(
                    self._tokenize([text.decode() for text in texts.each()]),
                    pa.binary(),
                )
            )
        words = Words(texts, WHITESPACE_TRANSLATION)
        ids, bounds = _flatten_ids(
            self._word_ids(words.vocabulary.cast(pa.string())).take(words.ids)
        )
        return ids, bounds[words.bounds]

    def _word_ids(self, words: pa.Array) -> pa.Array:
        is_simple = self._is_simple(words, f"[{_PUNCTUATION}]*")
        base_words = pc.if_else(
            is_simple, pc.utf8_lower(pc.ascii_rtrim(words, _PUNCTUATION)), words
        )
        punctuation = pc.if_else(is_simple, pc.utf8_ltrim(words, _SIMPLE_LETTERS), "")
        parts = pa.concat_arrays([base_words, punctuation]).dictionary_encode()
        ids = self._recall(parts.dictionary).take(parts.indices)
        return pc.binary_join_element_wise(ids[: len(words)], ids[len(words) :], b"")

    def _recall(self, parts: pa.Array) -> pa.Array:
        cache_hits = self._known.filter(pc.is_in(self._known["part"], parts))
        cache_misses = parts.filter(pc.invert(pc.is_in(parts, cache_hits["part"])))
        is_simple = self._is_simple(cache_misses)
        simple, others = (
            cache_misses.filter(mask).to_pylist()
            for mask in (is_simple, pc.invert(is_simple))
        )
        new_entries = _build_parts_table(
            simple + others, self._tokenize_letters(simple) + self._tokenize(others)
        )
        self._known = pa.concat_tables([self._known, new_entries])
        if self._known.nbytes > _REMEMBERED_BYTES:
            # Evict the newest entries, since frequent words tend to be cached first.
            self._known = self._known.take(
                np.arange((len(self._known) - len(new_entries)) * 3 // 4)
            )
        lookup = pa.concat_tables([cache_hits, new_entries])
        return lookup["ids"].take(pc.index_in(parts, lookup["part"])).combine_chunks()

    def _is_simple(self, words: pa.Array, suffix_pattern: str = "") -> pa.Array:
        return pc.and_(
            pc.match_substring_regex(words, f"^{_SIMPLE_LETTER}+{suffix_pattern}$"),
            self._simple_words,
        )

    def _as_the_model_sees(self, letter: str) -> str:
        normaliser = self._tokenizer.normalizer
        pre_tokenizer = self._tokenizer.pre_tokenizer
        letter = normaliser.normalize_str(letter) if normaliser else letter
        return (
            "".join(piece for piece, _ in pre_tokenizer.pre_tokenize_str(letter))
            if pre_tokenizer
            else letter
        )

    def _tokenize_letters(self, words: list[str]) -> list[bytes]:
        tokens = map(
            self._tokenizer.model.tokenize,
            (word.translate(self._spelling) for word in words),
        )
        return [
            array("I", [token.id for token in word_tokens]).tobytes()
            for word_tokens in tokens
        ]

    def _tokenize(self, texts: list[str]) -> list[bytes]:
        encode = partial(self._tokenizer.encode_batch_fast, add_special_tokens=False)
        encodings = chain.from_iterable(
            encode(texts[start : start + 256]) for start in range(0, len(texts), 256)
        )
        return [array("I", encoding.ids).tobytes() for encoding in encodings]


# Each Python worker reuses its encoder, including the word cache, across tasks.
_get_cached_encoder = lru_cache(maxsize=1)(_Encoder)


def _build_parts_table(parts: list[str], ids: list[bytes]) -> pa.Table:
    return pa.table(
        {"part": pa.array(parts, pa.string()), "ids": pa.array(ids, pa.binary())}
    )


def _flatten_ids(encoded: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    bounds = lengths_to_bounds(pc.binary_length(encoded).to_numpy() // ID_TYPE.itemsize)
    return np.frombuffer(encoded.buffers()[2] or b"", np.uint32, bounds[-1]), bounds
