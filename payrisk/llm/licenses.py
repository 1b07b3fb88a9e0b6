"""Detection of short license notices in documents, tolerant of typos and OCR errors.

A notice that allows k edits is split into k + 1 seeds, so every occurrence contains at least one exact
seed. A single Aho-Corasick pass finds all seeds, and fuzzy matching runs only on the text around them.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from typing import NamedTuple

import ahocorasick
import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame

from payrisk.llm.arrays import build_list_array, find_row_indices, build_struct_array
from payrisk.llm.batches import Columns, annotate
from payrisk.llm.texts import PLAIN_WORDS_TRANSLATION, Texts, Words


@dataclass(frozen=True)
class Notice:
    """A phrase to match, its license label, and the maximum edit distance in characters."""

    phrase: str
    label: str
    max_edits: int = 0


# License names that match in any context, but only with exact spelling.
LICENSE_NAMES = (
    Notice("mit license", "mit"),
    Notice("apache license", "apache"),
    Notice("general public license", "gpl"),
)
# Standard notice phrases. Those that closely resemble another license's phrase require an exact match.
NOTICES = (
    *LICENSE_NAMES,
    Notice("under the mit license", "mit", 1),
    Notice("permission is hereby granted free of charge", "mit", 3),
    Notice("apache license version 2", "apache", 2),
    Notice("under the apache license", "apache", 2),
    Notice("gnu general public license", "gpl", 2),
    Notice("lesser general public license", "lgpl", 2),
    Notice("affero general public license", "agpl", 2),
    Notice("mozilla public license", "mpl", 2),
    Notice("eclipse public license", "epl", 2),
    Notice("redistribution and use in source and binary forms", "bsd", 4),
    Notice("under the bsd license", "bsd", 1),
    Notice("creative commons attribution", "cc-by", 2),
    Notice("licensed under cc by", "cc-by", 1),
    Notice("attribution noncommercial", "cc-by-nc", 2),
    Notice("cc by nc", "cc-by-nc"),
    Notice("attribution sharealike", "cc-by-sa", 2),
    Notice("cc by sa", "cc-by-sa"),
    Notice("released into the public domain", "public-domain", 2),
    Notice("all rights reserved", "all-rights-reserved", 2),
)

_OUTPUT_SCHEMA = (
    "n_words long, notices array<struct<label: string, phrase: string, word: long, start: long, end: long, "
    "edits: int, score: double>>"
)


def scan_licenses(
    docs: DataFrame,
    notices: Sequence[Notice] = NOTICES,
    keep: Sequence[str] | None = None,
) -> DataFrame:
    """Annotate the documents, or their ``keep`` columns, with ``n_words`` and the matched ``notices`` in text order.

    Matching is on whole words, ignoring ASCII punctuation and ASCII case. Each match has the index of its
    first ``word``, its ``start`` and ``end`` character offsets (all zero-based, end exclusive), its ``edits``,
    and a ``score`` giving the fraction of the phrase left unchanged. All exact matches are reported. A fuzzy
    match is dropped if it overlaps a match of the same phrase with fewer edits, with ties going to the
    earlier one. Null or empty texts have no words and no notices.

    Rows are processed independently and without truncation, regardless of id, so duplicates are preserved
    and empty input gives empty output. Input columns with the same name as an output column are overwritten.
    """
    return annotate(docs, _LicenseScanner(notices), _OUTPUT_SCHEMA, keep)


class _Match(NamedTuple):
    edits: int
    start: int
    end: int
    notice: int


class _LicenseScanner:
    def __init__(self, notices: Sequence[Notice]) -> None:
        self._notices = notices
        self._phrases = [
            b" ".join(
                notice.phrase.encode().translate(PLAIN_WORDS_TRANSLATION).split()
            ).decode()
            for notice in notices
        ]
        if not notices or any(
            len(phrase) <= notice.max_edits
            for phrase, notice in zip(self._phrases, notices)
        ):
            raise ValueError(
                "give at least one notice, each with more characters than edits"
            )
        self._patterns = [
            [
                regex.compile(f"(?:{regex.escape(phrase)}){{e<={edits}}}")
                for edits in range(notice.max_edits + 1)
            ]
            for phrase, notice in zip(self._phrases, notices)
        ]
        self._seeds = ahocorasick.Automaton()
        for notice_id, (phrase, notice) in enumerate(zip(self._phrases, notices)):
            seed_bounds = (
                np.linspace(0, len(phrase), notice.max_edits + 2)
                .round()
                .astype(int)
                .tolist()
            )
            for start, end in zip(seed_bounds, seed_bounds[1:]):
                seed = phrase[start:end]
                self._seeds.add_word(
                    seed, [*self._seeds.get(seed, []), (notice_id, end)]
                )
        self._seeds.make_automaton()

    def __call__(self, batch: pa.Array) -> Columns:
        words = Words(Texts.of(batch), PLAIN_WORDS_TRANSLATION)
        normalised = Texts(*words.spaced())
        text = normalised.data.decode()
        word_bounds = normalised.character_bounds
        text_bounds = word_bounds[words.bounds].tolist()
        matches = [
            match
            for start, end in zip(text_bounds, text_bounds[1:])
            for match in self._scan(text, start, end)
        ]
        edits, start, end, notice_ids = np.array(matches, np.int64).reshape(-1, 4).T
        first_word = find_row_indices(word_bounds, start)
        last_word = find_row_indices(word_bounds, end)
        rows = find_row_indices(words.bounds, first_word)
        notices = build_struct_array(
            label=pa.array([notice.label for notice in self._notices]).take(notice_ids),
            phrase=pa.array([notice.phrase for notice in self._notices]).take(
                notice_ids
            ),
            word=first_word - words.bounds[rows],
            start=words.texts.offsets_in(rows, words.start[first_word]),
            end=words.texts.offsets_in(rows, words.end[last_word]),
            edits=edits,
            score=1
            - edits / np.array([len(phrase) for phrase in self._phrases])[notice_ids],
        )
        return {
            "n_words": words.counts,
            "notices": build_list_array(rows, len(batch), notices),
        }

    def _scan(self, batch_text: str, start: int, end: int) -> list[_Match]:
        """Find the matches in the document at ``batch_text[start:end]``, with offsets relative to the batch."""
        text = batch_text[start:end]
        candidates = {
            (notice_id, pos + 1 - seed_end)
            for pos, entries in self._seeds.iter(text)
            for notice_id, seed_end in entries
        }
        matches = {
            match
            for notice_id, expected_start in candidates
            for match in self._verify(text, notice_id, expected_start)
        }
        selected, covered = [], set()
        for match in sorted(matches):
            positions = {(match.notice, pos) for pos in range(match.start, match.end)}
            if match.edits == 0 or covered.isdisjoint(positions):
                selected.append(
                    match._replace(start=start + match.start, end=start + match.end)
                )
                covered |= positions
        return sorted(selected, key=lambda match: (match.start, match.notice))

    def _verify(
        self, text: str, notice_id: int, expected_start: int
    ) -> Iterator[_Match]:
        """Yield whole-word matches that start near ``expected_start`` and are within the notice's edit limit."""
        patterns = self._patterns[notice_id]
        length = len(self._phrases[notice_id])
        max_edits = len(patterns) - 1
        for start in range(
            max(expected_start - max_edits, 0),
            min(expected_start + max_edits + 1, len(text)),
        ):
            if start and text[start - 1] != " ":
                continue
            for end in range(
                start + length - max_edits,
                min(start + length + max_edits + 1, len(text)),
            ):
                if text[end] == " " and patterns[-1].fullmatch(
                    candidate := text[start:end]
                ):
                    edits = next(
                        edits
                        for edits, pattern in enumerate(patterns)
                        if pattern.fullmatch(candidate)
                    )
                    yield _Match(edits, start, end, notice_id)
