"""Tests for cross-parsing against a brute-force reference and for language identification on unseen texts."""

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from payrisk.llm import language
from payrisk.llm.arrays import lengths_to_bounds
from payrisk.llm.language import fit_language_model, identify_language
from payrisk.llm.suffix_automaton import SEGMENT_BYTES, TextSegments, SuffixAutomaton
from tests.builders import collect_by_key
from tests.llm.corpora import SYLLABLES, documents, generate_text

# Synthetic languages; the first two share an alphabet.
LANGUAGES = {
    "aa": SYLLABLES,
    "bb": [syllable[::-1] for syllable in SYLLABLES],
    "cc": "жа ло ми ту".split(),
}


def count_phrases_brute_force(text, reference):
    count = 0
    while text:
        match_length = 1
        while match_length < len(text) and text[: match_length + 1] in reference:
            match_length += 1
        text, count = text[match_length:], count + 1
    return count


def count_phrases_with_automaton(texts, reference):
    segments = TextSegments(
        b"".join(texts), lengths_to_bounds([len(text) for text in texts])
    )
    return SuffixAutomaton.of(reference).phrases(segments).tolist()


@settings(deadline=None, derandomize=True, database=None)
@given(
    st.text("abc", max_size=60),
    st.lists(st.text("abcd", max_size=40), min_size=1),
    st.sampled_from([1, 20]),
)
def test_phrase_counts_match_brute_force(reference, texts, repeats):
    texts, reference = [(text * repeats).encode() for text in texts], reference.encode()
    assert count_phrases_with_automaton(texts, reference) == [
        count_phrases_brute_force(text, reference) for text in texts
    ]


def test_phrases_span_segments_even_when_parses_never_synchronise():
    passage = generate_text(0, 600).encode()
    reference = passage + b"z" * 7
    texts = [
        passage,
        b"",
        b"z" * 7 * SEGMENT_BYTES,
        passage[:SEGMENT_BYTES],
        b"?".join([passage] * 3),
    ]
    assert len(passage) > 10 * SEGMENT_BYTES
    assert count_phrases_with_automaton(texts, reference) == [1, 0, SEGMENT_BYTES, 1, 5]


def test_identifies_unseen_texts_with_imbalanced_training_data(spark):
    train_langs = ["aa"] * 40 + ["bb"] * 2 + ["cc"] * 10
    expected_langs = train_langs + list(LANGUAGES) * 20
    texts = [
        generate_text(i, 60, LANGUAGES[lang]) for i, lang in enumerate(expected_langs)
    ]
    texts[-1] = texts[-1].upper()
    docs = documents(spark, texts, lang=train_langs + [None] * 60)
    predicted = collect_by_key(
        identify_language(docs, fit_language_model(docs)),
        "doc_id",
        "lang_pred",
        "score",
    )
    assert [
        predicted[doc_id][0] for doc_id in range(len(expected_langs))
    ] == expected_langs
    assert all(0.9 < score <= 1 for _, score in predicted.values())


def test_trains_on_full_texts_despite_foreign_language_prefix(spark):
    prefixed_texts = [
        f"{generate_text(i, 32, LANGUAGES['cc'])} {generate_text(i, 640)}"
        for i in range(40)
    ]
    monolingual_texts = [
        generate_text(100 + i, 640, LANGUAGES["bb"]) for i in range(40)
    ]
    docs = documents(
        spark, prefixed_texts + monolingual_texts, lang=["aa"] * 40 + ["bb"] * 40
    )
    model = fit_language_model(docs, reference_bytes=6000)
    predictions_df = identify_language(
        documents(spark, [generate_text(200 + i) for i in range(20)]), model
    )
    assert {row.lang_pred for row in predictions_df.collect()} == {"aa"}


def test_prediction_uses_full_text_and_breaks_ties_alphabetically(spark):
    model = {
        lang: SuffixAutomaton.of(generate_text(0, 500, syllables).encode())
        for lang, syllables in LANGUAGES.items()
    }
    texts = [
        f"{generate_text(1, 2000)} {generate_text(2, 9000, LANGUAGES['bb'])}",
        generate_text(3),
        "12 + 3 = ́",
        "",
        None,
    ]
    predictions_df = identify_language(
        documents(spark, texts), {"twin": model["aa"]} | model
    )
    assert collect_by_key(predictions_df, "doc_id", "lang_pred", "score") == {
        0: ("bb", 1),
        1: ("aa", pytest.approx(0.5)),
        **dict.fromkeys([2, 3, 4], ("und", 0)),
    }


def test_rejects_too_many_languages(spark, monkeypatch):
    monkeypatch.setattr(language, "MAX_LANGUAGES", 2)
    with pytest.raises(ValueError, match="more than 2"):
        fit_language_model(documents(spark, list("abc"), lang=list("abc")))
