"""Tests for weighted MinHash clustering against a brute-force pairwise comparison."""

import math
import random
import re
from collections import Counter
from itertools import combinations
from unittest.mock import Mock

import numpy as np
import pyarrow as pa
import pytest

from payrisk.llm import near_duplicates
from payrisk.llm.joins import split_by_bloom_filter
from payrisk.llm.near_duplicates import (
    NearDuplicateSettings,
    find_near_duplicate_classes,
)
from payrisk.llm.shingles import ShingleBags, ShingleWeights
from payrisk.llm.weighted_minhash import ConsistentSampler
from tests.builders import collect_by_key
from tests.llm.corpora import EDGE_CASE_TEXTS, documents, generate_text


def compute_reference_tfidf(texts):
    bags = []
    for text in texts:
        words = re.findall(rb"[0-9a-z\x80-\xff]+", (text or "").encode().lower())
        bags.append(
            Counter(
                tuple(words[start : start + 5])
                for start in range(max(len(words) - 4, bool(words)))
            )
        )
    doc_frequency = Counter(shingle for bag in bags for shingle in bag)
    idf = {
        shingle: 1 + math.log10(len(texts) / count)
        for shingle, count in doc_frequency.items()
    }
    return [
        Counter(
            {shingle: (1 + math.log10(n)) * idf[shingle] for shingle, n in bag.items()}
        )
        for bag in bags
    ]


def cluster_brute_force(texts):
    weights, classes = compute_reference_tfidf(texts), list(range(len(texts)))
    for left, right in combinations(range(len(texts)), 2):
        intersection_weight = (weights[left] & weights[right]).total()
        union_weight = (weights[left] | weights[right]).total()
        intersection_size = len(weights[left] & weights[right])
        union_size = len(weights[left] | weights[right])
        is_similar = (
            intersection_weight >= 0.8 * union_weight - 1e-9
            or 5 * intersection_size >= 4 * union_size
        )
        if (texts[left] or "") == (texts[right] or "") or (
            intersection_weight and is_similar
        ):
            min_label, max_label = sorted([classes[left], classes[right]])
            classes = [min_label if label == max_label else label for label in classes]
    return {
        doc_id: (label, classes.count(label), label == doc_id)
        for doc_id, label in enumerate(classes)
    }


def apply_random_edits(text, seed, n_edits):
    words, rng = text.split(), random.Random(seed)
    for pos in rng.sample(range(len(words)), n_edits):
        words[pos] = f"edit{seed}"
    return " ".join(words)


@pytest.mark.parametrize("factor", [1, 1.25, 3])
def test_sample_collision_rate_approximates_weighted_jaccard(factor):
    rng = np.random.default_rng(0)
    hashes = np.sort(rng.integers(2**64, size=1500, dtype=np.uint64))
    left = rng.choice([1.0, 1.0, 1.0, 4.0], 1500)
    right = left * factor
    left[:100] = right[-50:] = 0
    weights = np.concatenate([left, right])
    bags = ShingleBags(
        np.tile(hashes, 2)[weights > 0], weights[weights > 0], np.array([0, 1400, 2850])
    )
    left_samples, right_samples = ConsistentSampler(bands=1000, rows=4, seed=1).samples(
        bags
    )
    similarity = np.minimum(left, right).sum() / np.maximum(left, right).sum()
    assert (left_samples == right_samples).mean() == pytest.approx(similarity, abs=0.03)


@pytest.mark.parametrize(("n_blocks", "partitions"), [(1, 1), (30, 7)])
def test_document_frequencies_are_exact_regardless_of_partitioning(
    spark, n_blocks, partitions
):
    texts = [
        f"{generate_text(i, 30)} {generate_text(-(i % 3), 8)} {generate_text(0.5 + i % 40, 8)}"
        for i in range(120)
    ]
    texts += [*EDGE_CASE_TEXTS, texts[0]]
    doc_ids = [*range(len(texts)), 7, 7]
    texts += [texts[7]] * 2
    docs = documents(spark, texts, doc_ids).repartition(partitions)
    weights = ShingleWeights(5, len(texts))
    signatures = (
        near_duplicates._compute_signatures(
            docs, n_blocks, weights, NearDuplicateSettings()
        )
        .toArrow()
        .sort_by("doc_id")
    )
    bags = weights.of(pa.array(texts[:-2]), signatures["frequencies"].combine_chunks())
    for actual, expected in zip(
        np.split(bags.amounts, bags.bounds[1:-1]),
        compute_reference_tfidf(texts)[:-2],
        strict=True,
    ):
        assert sorted(actual) == pytest.approx(sorted(expected.values()))


def test_boilerplate_is_downweighted_even_as_small_fraction_of_corpus(spark):
    article = generate_text(1, 604)
    footers = [generate_text(2, 88), generate_text(3, 88)]
    texts = [f"{article} {footer}" for footer in footers]
    texts += [f"{generate_text(10 + i)} {footers[i % 2]}" for i in range(14)]
    texts += [
        " ".join(map(str, range(start, start + 100_000)))
        for start in range(0, 1_200_000, 100_000)
    ]
    # The first two documents have a weighted similarity of 0.82; without downweighting the footers it would be 0.77.
    class_by_doc = collect_by_key(
        find_near_duplicate_classes(documents(spark, texts)), "doc_id", "class_id"
    )
    assert class_by_doc == {doc_id: doc_id for doc_id in range(len(texts))} | {1: 0}


@pytest.mark.parametrize("block_bytes", [8_000, 1 << 20])
def test_classes_match_brute_force(spark, block_bytes):
    words = generate_text(1, 700).split()
    sliding_windows = [
        " ".join(words[start : start + 200]) for start in range(0, 400, 18)
    ]
    edited_copies = [
        apply_random_edits(generate_text(2, 200), i, i % 9) for i in range(60)
    ]
    boilerplate = [
        f"{generate_text(3, 80)} {generate_text(100 + i, i)}" for i in range(30)
    ]
    texts = [
        *sliding_windows,
        *edited_copies,
        *boilerplate,
        *EDGE_CASE_TEXTS,
        "ONE!",
        "???",
        edited_copies[8],
        sliding_windows[3].upper(),
    ]
    random.Random(0).shuffle(texts)
    settings = NearDuplicateSettings(bands=40, rows=4, block_bytes=block_bytes)
    classes_df = find_near_duplicate_classes(documents(spark, texts), settings)
    assert collect_by_key(
        classes_df, "doc_id", "class_id", "class_size", "kept"
    ) == cluster_brute_force(texts)


def test_large_near_duplicate_class_uses_small_tiles_and_linear_work(
    spark, monkeypatch
):
    links_spy = Mock(wraps=near_duplicates._links)
    monkeypatch.setattr(near_duplicates, "_links", links_spy)
    texts = [f"{generate_text(0)} copy{i}" for i in range(2000)]
    classes_df = find_near_duplicate_classes(
        documents(spark, texts), NearDuplicateSettings(block_bytes=100_000)
    )
    assert classes_df.select("class_id", "class_size").distinct().collect() == [
        (0, 2000)
    ]

    tiles_by_phase = [
        call.args[3].groupBy("tile").count().collect()
        for call in links_spy.call_args_list
    ]
    tile_sizes = [row["count"] for phase in tiles_by_phase for row in phase]
    assert max(tile_sizes) < 100 and sum(tile_sizes) < 2200


def test_near_duplicates_share_a_class_despite_high_document_frequency(spark):
    # Editing three words leaves at least 131 of 161 shingles in common, but a weighted similarity of only about 0.6.
    copies = [
        generate_text(0, 150),
        *(apply_random_edits(generate_text(0, 150), i, 3) for i in range(600)),
    ]
    non_duplicates = [
        f"{generate_text(0, 100)} {generate_text(i, 50)}" for i in range(1, 21)
    ]
    class_by_doc = collect_by_key(
        find_near_duplicate_classes(documents(spark, copies + non_duplicates)),
        "doc_id",
        "class_id",
    )
    assert class_by_doc == {
        doc_id: 0 if doc_id < len(copies) else doc_id
        for doc_id in range(len(copies + non_duplicates))
    }


def test_bloom_filter_has_no_false_negatives_and_few_false_positives(spark):
    df = spark.range(50_000).selectExpr("nullif(id, 0) AS id")
    candidates_df, unmatched_df = split_by_bloom_filter(
        df, df.filter("id IS NULL OR id < 10000"), "id"
    )
    assert 10_000 <= candidates_df.count() == 50_000 - unmatched_df.count() < 10_020
    assert unmatched_df.filter("id IS NULL OR id < 10000").isEmpty()
