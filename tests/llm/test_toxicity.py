"""Tests for fuzzy lexicon matching, contextual scoring and lexicon learning. All insults are synthetic test data."""

import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st

from payrisk.llm.levenshtein import NO_TERM, LexiconAutomaton, Pattern
from payrisk.llm.lexicon import Lexicon, learn_lexicon
from payrisk.llm.texts import Texts
from payrisk.llm.toxicity import TOXICITY_THRESHOLD, score_toxicity, drop_toxic
from tests.builders import collect_by_key
from tests.llm.corpora import documents, edit_distance, labels, generate_text

PATTERNS = st.builds(
    Pattern, st.text("abé", min_size=1, max_size=6), st.integers(0, 2), st.booleans()
)


def find_closest_term_reference(word, patterns):
    matches = []
    for term_id, pattern in enumerate(patterns):
        prefix_lengths = range(len(word) + 1) if pattern.stem else [len(word)]
        edits = min(
            edit_distance(word[:length], pattern.text) for length in prefix_lengths
        )
        if edits <= pattern.max_edits:
            matches.append((edits, term_id))
    return min(matches, default=(0, NO_TERM))


@settings(deadline=None, derandomize=True, database=None, max_examples=300)
@given(
    st.lists(PATTERNS, max_size=6),
    st.lists(st.text("abéz", max_size=8), min_size=1, max_size=30),
)
def test_automaton_matches_edit_distance_reference(patterns, words):
    terms, edits = LexiconAutomaton(patterns).match(Texts.of(pa.array(words)))
    assert list(zip(edits, terms)) == [
        find_closest_term_reference(word, patterns) for word in words
    ]


def test_flags_misspellings_but_not_quotations(spark):
    expected = {
        "What an IDIOT.": True,
        "what an 1d10t": True,
        "what an idiiot": True,
        "simply dizgustng": True,
        "an idiomatic phrase about an oxymoron": False,
        "He called her an “idiot”, the paper reports.": False,
        '"Fine" you idiot "go"': True,
        'a stray " and\nthen idiot and another "': True,
    }
    scored_df = score_toxicity(documents(spark, list(expected)), Lexicon.of())
    assert {
        row.text: row.score >= TOXICITY_THRESHOLD for row in scored_df.collect()
    } == expected


def test_context_affects_scores_only_within_a_document(spark):
    texts = [
        'they said "idiot"',
        'the "idiot"',
        "idiot idiot idiot",
        "you",
        "you idiot",
        "é “idiiot”",
    ]
    rows = score_toxicity(documents(spark, texts, partitions=1), Lexicon.of()).collect()
    assert 0 < rows[0].score < rows[1].score < rows[2].score < rows[4].score < 1
    assert (rows[2].score, rows[3].score) == (rows[2].hits[0].score, 0)
    assert [hit[:5] for hit in rows[5].hits] == [(3, 9, "idiot", 1, True)]


def test_learns_new_stems_and_harmless_words_from_labels(spark):
    def make_text(doc_id):
        insult = (
            f"zrak{generate_text(doc_id, 1)} zrak{generate_text(-doc_id, 1)}"
            if doc_id % 5 == 0
            else "trash crash morons"
        )
        return f"{generate_text(doc_id, 40)} {insult} {generate_text(doc_id + 0.5, 40)}"

    docs = documents(
        spark, [make_text(doc_id) for doc_id in range(1, 301)], range(1, 301)
    )
    lexicon = learn_lexicon(
        docs, labels(spark, "toxic", [int(doc_id % 5 == 0) for doc_id in range(200)])
    )
    non_toxic_texts = collect_by_key(
        drop_toxic(docs.filter("doc_id >= 200"), lexicon), "doc_id", "text"
    )
    assert set(non_toxic_texts) == {doc_id for doc_id in range(200, 301) if doc_id % 5}
    assert "morons" in lexicon.harmless


def test_learned_stem_matches_with_one_edit_at_any_position(spark):
    def make_text(doc_id):
        insult = (
            f"zrakvyp{'aeiou'[doc_id // 5 % 5]}{generate_text(doc_id, 1)}"
            if doc_id % 5 == 0
            else "zrakvyl"
        )
        return f"{generate_text(doc_id, 40)} {insult} {generate_text(doc_id + 0.5, 40)}"

    docs = documents(spark, [make_text(doc_id) for doc_id in range(200)])
    lexicon = learn_lexicon(
        docs, labels(spark, "toxic", [int(doc_id % 5 == 0) for doc_id in range(200)])
    )
    # Score synthetic misspellings of the stem, plus the similar word from the non-toxic documents.
    misspellings = [
        "zrokvypa",
        "zrkvypa",
        "zrakkvypa",
        "srakvypa",
        "rakvypa",
        "azrakvypa",
    ]
    scored = score_toxicity(
        documents(spark, [*misspellings, "zrakvyl"]), lexicon
    ).collect()
    hits_by_text = {
        row.text: [(hit.term, hit.edits) for hit in row.hits] for row in scored
    }
    assert hits_by_text == dict.fromkeys(misspellings, [("zrakvyp", 1)]) | {
        "zrakvyl": []
    }


def test_falls_back_to_default_lexicon_without_labels(spark):
    assert (
        learn_lexicon(
            documents(spark, ["text", None]), labels(spark, "toxic", [None, 1])
        )
        == Lexicon.of()
    )
