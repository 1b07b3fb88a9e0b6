"""Test the FM-index and the contamination rule against brute-force reference implementations."""

import random
import re

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from payrisk.llm.decontamination import (
    ContaminationRule,
    decontaminate,
    find_contamination,
)
from payrisk.llm.fm_index import WILDCARD, FMIndex, build_suffix_array
from tests.builders import collect_by_key
from tests.llm.corpora import EDGE_CASE_TEXTS, benchmark, documents

BENCHMARK_ITEM = " ".join(f"q{i}" for i in range(13))


@settings(deadline=None, derandomize=True, database=None)
@given(
    st.lists(st.integers(1, 5), min_size=1, max_size=40),
    st.sampled_from([1, 9]),
    st.data(),
)
def test_fm_index_locates_every_occurrence(symbols, repeats, data):
    symbols *= repeats
    terminated = [*symbols, 0]
    assert build_suffix_array(np.array(terminated)).tolist() == sorted(
        range(len(terminated)), key=lambda start: terminated[start:]
    )

    patterns = data.draw(
        st.lists(st.lists(st.sampled_from(symbols), min_size=1, max_size=4), min_size=1)
    )
    index = FMIndex(np.array(symbols))
    match_ranges = index.search(
        np.array([pattern + [WILDCARD] * (4 - len(pattern)) for pattern in patterns])
    )
    positions = {
        pattern_id: sorted(index.locate(np.arange(low, high)))
        for pattern_id, low, high in zip(*match_ranges)
    }
    for pattern_id, pattern in enumerate(patterns):
        assert positions.get(pattern_id, []) == [
            pos
            for pos in range(len(symbols))
            if symbols[pos : pos + len(pattern)] == pattern
        ]


def find_contamination_brute_force(text, items, window_size):
    def find_words(text):
        return list(re.finditer(r"[0-9A-Za-z\x80-\U0010ffff]+", text or ""))

    def normalize_words(matches):
        return [match[0].encode().lower() for match in matches]

    word_matches = find_words(text)
    hit_positions = set()
    matched_item_ids = set()
    words = normalize_words(word_matches)
    for item_id, item in items.items():
        item = normalize_words(find_words(item))
        ngram_size = min(window_size, len(item))
        ngrams = {
            tuple(item[pos : pos + ngram_size])
            for pos in range(len(item) - ngram_size + 1)
            if ngram_size
        }
        for pos in range(len(words)):
            if tuple(words[pos : pos + ngram_size]) in ngrams:
                hit_positions.update(range(pos, pos + ngram_size))
                matched_item_ids.add(item_id)
    starts = [
        word_matches[pos].start()
        for pos in sorted(hit_positions)
        if pos - 1 not in hit_positions
    ]
    ends = [
        word_matches[pos].end()
        for pos in sorted(hit_positions)
        if pos + 1 not in hit_positions
    ]
    return (
        len(words),
        len(hit_positions),
        sorted(map(str, matched_item_ids - {None})),
        list(zip(starts, ends)),
    )


@pytest.mark.parametrize("shard_bytes", [300, 1 << 20])
def test_hits_items_and_spans_match_brute_force(spark, shard_bytes):
    rng = random.Random(0)

    def random_text(n_words):
        return "".join(
            rng.choice(["a", "A", "b", "é", "É"]) + rng.choice([" ", ", ", "_"])
            for _ in range(n_words)
        )

    texts = [random_text(rng.randrange(30)) for _ in range(80)] + EDGE_CASE_TEXTS
    items = {item_id: random_text(rng.randrange(3, 8)) for item_id in range(12)}
    items |= {20: "AGAIN", 21: "again", 22: None, 23: "...", None: "one"}
    rule = ContaminationRule(window=4)
    result_df = find_contamination(
        documents(spark, texts), benchmark(spark, items), rule, shard_bytes=shard_bytes
    )
    assert collect_by_key(
        result_df, "doc_id", "n_words", "n_hit", "item_ids", "spans"
    ) == {
        doc_id: find_contamination_brute_force(text, items, 4)
        for doc_id, text in enumerate(texts)
    }


def test_drops_documents_at_five_percent_overlap_and_removes_spans_below_it(spark):
    texts = [
        "é " * 247 + BENCHMARK_ITEM,
        "é " * 247 + f"({BENCHMARK_ITEM.upper()}) end",
        BENCHMARK_ITEM[:-4],
        BENCHMARK_ITEM[-4:],
        None,
    ]
    clean_df = decontaminate(
        documents(spark, texts, partitions=1), benchmark(spark, {1: BENCHMARK_ITEM})
    )
    assert collect_by_key(clean_df, "doc_id", "text") == {
        1: "é " * 247 + "() end",
        2: texts[2],
        3: texts[3],
        4: None,
    }


def test_empty_benchmark_leaves_documents_unchanged(spark):
    assert decontaminate(
        documents(spark, [BENCHMARK_ITEM]), benchmark(spark, {})
    ).collect() == [(0, BENCHMARK_ITEM)]
