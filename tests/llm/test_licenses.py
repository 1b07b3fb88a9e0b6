"""Tests for seed-based fuzzy matching of license notices against a brute-force search of all word spans."""

import random

import pytest

from payrisk.llm.licenses import Notice, scan_licenses
from tests.builders import collect_by_key
from tests.llm.corpora import documents, edit_distance, generate_text


def test_seeded_search_finds_all_matches_within_max_edits(spark):
    phrase = "free to copy and share"
    rng = random.Random(0)
    texts = []
    for i in range(300):
        # Corrupt the notice with random character edits.
        chars = list(phrase)
        for _ in range(i % 6):
            pos = rng.randrange(len(chars))
            chars[pos : pos + rng.randint(0, 1)] = rng.choice(["", " ", "é", "x"])
        texts.append(
            f"{generate_text(i, i % 3)} {''.join(chars)} {generate_text(-i, i % 2)}"
        )

    def compute_expected_edits(text):
        words = text.split()
        spans = (
            " ".join(words[start:end])
            for end in range(len(words) + 1)
            for start in range(end)
        )
        return [
            edits
            for edits in [min(edit_distance(span, phrase) for span in spans)]
            if edits <= 3
        ]

    scanned_df = scan_licenses(documents(spark, texts), [Notice(phrase, "free", 3)])
    rows = scanned_df.select("text", "notices.edits").collect()
    assert all(edits == compute_expected_edits(text) for text, edits in rows)
    assert {tuple(edits) for _, edits in rows} == {(), (0,), (1,), (2,), (3,)}


def test_notices_match_on_word_boundaries_and_report_offsets(spark):
    texts = [
        "Déjà vu: MIT-License; all rihgts reserved.",
        "submit license, mit licenses",
        "the mit",
        "license",
    ]
    notices_by_doc = collect_by_key(
        scan_licenses(documents(spark, texts, partitions=1)), "doc_id", "notices"
    )
    assert [
        (notice.label, notice.word, texts[0][notice.start : notice.end], notice.edits)
        for notice in notices_by_doc.pop(0)
    ] == [
        ("mit", 2, "MIT-License", 0),
        ("all-rights-reserved", 4, "all rihgts reserved", 2),
    ]
    assert not any(notices_by_doc.values())


def test_reports_all_overlapping_exact_matches(spark):
    (row,) = scan_licenses(
        documents(spark, ["cc cc cc"]), [Notice("cc cc", "cc")]
    ).collect()
    assert [(notice.word, notice.score) for notice in row.notices] == [(0, 1), (1, 1)]


def test_notice_length_must_exceed_max_edits(spark):
    with pytest.raises(ValueError, match="more characters"):
        scan_licenses(documents(spark, []), [Notice("cc", "cc", 2)])
