"""Flat-array representations of text batches and their words, avoiding per-word and per-character Python loops."""

from __future__ import annotations

import sys
import unicodedata
from dataclasses import dataclass
from functools import cache, cached_property
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

from payrisk.llm.arrays import lengths_to_bounds

SPACE = ord(" ")

# Byte translation tables that map word delimiters to spaces. The first leaves words unchanged and splits
# on ASCII whitespace. The second lowercases A-Z and splits on any non-alphanumeric ASCII character.
WHITESPACE_TRANSLATION = bytes(
    SPACE if bytes([byte]).isspace() else byte for byte in range(256)
)
PLAIN_WORDS_TRANSLATION = bytes(
    byte if byte > 127 or bytes([byte]).isalnum() else SPACE for byte in range(256)
).lower()


@cache
def lower_case_letters() -> np.ndarray:
    """Build a code point table that lowercases letters, keeps combining marks and maps everything else to a space."""
    table = np.full(sys.maxunicode + 1, SPACE, np.uint32)
    # Unicode assigns no letters beyond its first four planes.
    for character in map(chr, range(4 << 16)):
        if unicodedata.category(character)[0] in "LM":
            table[ord(character)] = ord(character.lower()[0])
    return table


@dataclass(frozen=True, eq=False)
class Texts:
    """A batch of texts in one UTF-8 buffer, each terminated by a newline so that no word spans two texts."""

    data: bytes
    bounds: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array) -> Texts:
        """Build a batch from a string array, treating nulls as empty strings."""
        terminated = pc.binary_join_element_wise(
            texts.cast(pa.string()).fill_null(""), "", "\n"
        )
        bounds = lengths_to_bounds(pc.binary_length(terminated).to_numpy())
        return cls(
            (
                terminated.buffers()[2][: bounds[-1]].to_pybytes()
                if len(terminated)
                else b""
            ),
            bounds,
        )

    def __len__(self) -> int:
        return len(self.bounds) - 1

    def each(self) -> list[bytes]:
        """Return the bytes of each text, without the terminator."""
        return [
            self.data[start : end - 1] for start, end in pairwise(self.bounds.tolist())
        ]

    @cached_property
    def code_points(self) -> np.ndarray:
        """The Unicode code points of the whole batch."""
        return np.frombuffer(self.data.decode().encode("utf-32-le"), np.uint32)

    @cached_property
    def character_bounds(self) -> np.ndarray:
        """The text boundaries as offsets into ``code_points``."""
        return self.characters_before(self.bounds)

    @cached_property
    def _continuation_bytes(self) -> np.ndarray:
        return np.flatnonzero(np.frombuffer(self.data, np.uint8) & 0xC0 == 0x80)

    def characters_before(self, byte_offsets: np.ndarray) -> np.ndarray:
        """Convert byte offsets in ``data`` to offsets in ``code_points``."""
        return byte_offsets - np.searchsorted(self._continuation_bytes, byte_offsets)

    def offsets_in(
        self, row_indices: np.ndarray, byte_offsets: np.ndarray
    ) -> np.ndarray:
        """Convert byte offsets in ``data`` to character offsets relative to the start of the given texts."""
        return self.characters_before(byte_offsets) - self.character_bounds[row_indices]

    def translated(self, table: np.ndarray) -> Texts:
        """Return a new batch with every code point mapped through the translation table."""
        data = table[self.code_points].tobytes().decode("utf-32-le").encode()
        character_starts = np.flatnonzero(
            np.frombuffer(data + b"\n", np.uint8) & 0xC0 != 0x80
        )
        return Texts(data, character_starts[self.character_bounds])


class Words:
    """The words of a batch. ``start`` and ``end`` are byte offsets; ``bounds`` holds text boundaries as word indices."""

    def __init__(self, texts: Texts, translation: bytes) -> None:
        self.texts = texts
        self._bytes = np.frombuffer(texts.data.translate(translation), np.uint8)
        self._inside = self._bytes != SPACE
        word_boundaries = np.flatnonzero(np.diff(self._inside, prepend=False))
        self.start = word_boundaries[0::2]
        self.end = word_boundaries[1::2]
        self.bounds = np.searchsorted(self.start, texts.bounds)

    def __len__(self) -> int:
        return len(self.start)

    @property
    def counts(self) -> np.ndarray:
        """The word count of each text."""
        return np.diff(self.bounds)

    @property
    def vocabulary(self) -> pa.Array:
        """The distinct words, as a binary array."""
        return self._encoded.dictionary

    @property
    def ids(self) -> np.ndarray:
        """The vocabulary index of each word."""
        return self._encoded.indices.to_numpy()

    @cached_property
    def hashes(self) -> np.ndarray:
        """A 64-bit hash of each word, stable across batches."""
        distinct_words = self.vocabulary.to_numpy(zero_copy_only=False)
        return np.fromiter(
            map(xxhash.xxh3_64_intdigest, distinct_words),
            np.uint64,
            len(distinct_words),
        )[self.ids]

    def spaced(self) -> tuple[bytes, np.ndarray]:
        """Return a buffer of all words, each followed by one space, and the word boundaries within it."""
        mask = self._inside.copy()
        mask[self.end] = True
        return self._bytes[mask].tobytes(), lengths_to_bounds(self.end - self.start + 1)

    @cached_property
    def _encoded(self) -> pa.DictionaryArray:
        buffers = [
            None,
            pa.py_buffer(lengths_to_bounds(self.end - self.start)),
            pa.py_buffer(self._bytes[self._inside]),
        ]
        return pa.Array.from_buffers(
            pa.large_binary(), len(self), buffers
        ).dictionary_encode()
