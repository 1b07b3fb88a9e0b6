"""Tests for bounded sampling of classifier training data."""

from collections import Counter

from payrisk.llm.sampling import sample_keys_per_group, build_text_keys
from tests.llm.corpora import documents


def test_per_group_sample_is_bounded_and_independent_of_partitioning(spark):
    texts = [f"text {i}" for i in range(3000)] + ["copied"] * 1000 + ["rare", None, ""]
    docs = documents(
        spark, texts, lang=["large"] * 3000 + ["copies"] * 1000 + ["small"] * 3
    )

    def collect_sample(n_partitions):
        return sorted(
            sample_keys_per_group(
                build_text_keys(docs.repartition(n_partitions), "lang"), "lang", 20
            ).collect()
        )

    sampled_keys = collect_sample(1)
    assert Counter(row.lang for row in sampled_keys) == {
        "large": 20,
        "copies": 1,
        "small": 1,
    }
    assert set(sampled_keys) <= set(build_text_keys(docs, "lang").collect())
    assert sampled_keys == collect_sample(7)
