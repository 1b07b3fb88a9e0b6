"""Tests for best-two-fit bin packing against a brute-force reference and for sequence packing round trips."""

import math
import random
from itertools import combinations

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from payrisk.llm.packing import (
    assemble_sequences,
    best_two_fit,
    split_into_pieces,
    pack_pieces,
)
from payrisk.llm.tokens import resolve_tokenizer_path
from tests.builders import collect_by_key
from tests.llm.corpora import EDGE_CASE_TEXTS, documents, generate_text
from tests.llm.test_token_files import WORD_TOKENIZER, encode_with_reference_tokenizer


def pack_brute_force(lengths, capacity):
    remaining = sorted(lengths, reverse=True)
    while remaining:
        current_bin = []
        for length in list(remaining):
            if sum(current_bin) + length <= capacity:
                current_bin.append(length)
                remaining.remove(length)
        pairs = [
            pair
            for pair in combinations(remaining, 2)
            if current_bin[-1] < sum(pair) <= capacity - sum(current_bin[:-1])
        ]
        if pairs and len(current_bin) > 1:
            remaining.append(current_bin.pop())
            for length in max(pairs, key=lambda pair: (sum(pair), min(pair))):
                current_bin.append(length)
                remaining.remove(length)
            remaining.sort(reverse=True)
        yield current_bin


@settings(deadline=None, derandomize=True, database=None, max_examples=300)
@given(st.lists(st.integers(0, 30), max_size=40))
def test_bins_match_brute_force(lengths):
    assert list(best_two_fit(np.array(lengths, int), 30)) == list(
        pack_brute_force(lengths, 30)
    )


def test_pair_swap_uses_fewer_bins_than_greedy_packing():
    assert list(best_two_fit(np.array([5, 4, 4, 3, 2, 2]), 10)) == [
        [5, 3, 2],
        [4, 4, 2],
    ]
    with pytest.raises(ValueError, match="between 0 and 10"):
        list(best_two_fit(np.array([11]), 10))


def test_documents_round_trip_through_packed_sequences(spark):
    rng = random.Random(0)
    texts = [
        *EDGE_CASE_TEXTS[:-1],
        "a " * 255,
        "a " * 256,
        *(generate_text(i, rng.randrange(90)) for i in range(300)),
    ]
    pieces_df = split_into_pieces(
        documents(spark, texts), resolve_tokenizer_path(WORD_TOKENIZER), 1, capacity=256
    )
    packed_df = pack_pieces(pieces_df, capacity=256, group_pieces=200)
    sequences = collect_by_key(assemble_sequences(packed_df), "sequence_id", "ids")

    restored = [[] for _ in texts]
    for row in packed_df.orderBy("doc_id", "piece").collect():
        assert row.start == len(restored[row.doc_id]) == 256 * row.piece
        restored[row.doc_id] += np.frombuffer(sequences[row.sequence_id], "<u4")[
            row.offset :
        ][: row.length].tolist()
    assert restored == encode_with_reference_tokenizer(texts, 1)
    assert max(map(len, sequences.values())) == 4 * 256
    assert len(sequences) <= math.ceil(sum(map(len, restored)) / 256) + 2


def test_duplicate_pieces_are_distributed_across_bounded_groups(spark):
    pieces_df = spark.range(3000).select(
        F.lit(7).alias("doc_id"), F.lit(5).alias("length"), F.lit("x").alias("group")
    )
    packed_df = pack_pieces(pieces_df, capacity=10, group_pieces=500)
    group_sizes = [
        row["count"]
        for row in packed_df.groupBy(F.shiftright("sequence_id", 32), "group")
        .count()
        .collect()
    ]
    assert sum(group_sizes) == 3000 and max(group_sizes) < 550
