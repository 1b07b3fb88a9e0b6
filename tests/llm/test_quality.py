"""Tests for the rule-based quality filters and the quality classifier."""

import numpy as np
import pytest

from payrisk.llm.logistic import fit_calibration, sigmoid
from payrisk.llm.quality import QualityThresholds, fit_quality_model, score_quality
from payrisk.llm.sampling import collect_first_keys, build_labelled_keys
from tests.builders import collect_by_key
from tests.llm.corpora import documents, labels, generate_text


@pytest.fixture(scope="module")
def untrained(spark):
    return fit_quality_model(
        documents(spark, ["some text"]), labels(spark, "quality", [None])
    )


def test_text_statistics_match_known_values(spark, untrained):
    text = "a b c | é\n \na b c | é\n \nx <y>"
    (row,) = score_quality(documents(spark, [text]), untrained, keep=[]).collect()
    assert row == (12, 14, 4, 1, 10, True, False, 0.5, "fair")


def test_base_rule_thresholds_are_inclusive(spark, untrained):
    def make_text(n_distinct, n_repeated=0):
        return " ".join([f"w{i}" for i in range(n_distinct)] + ["same"] * n_repeated)

    docs = documents(
        spark, [make_text(49), make_text(50), make_text(30, 30), make_text(30, 31)]
    )
    assert collect_by_key(score_quality(docs, untrained), "doc_id", "kept") == {
        0: False,
        1: True,
        2: True,
        3: False,
    }
    assert (
        not score_quality(docs, untrained, QualityThresholds(keep_probability=0.51))
        .filter("kept")
        .count()
    )


def test_detects_low_quality_unlabelled_documents(spark):
    transforms = [
        str,
        str,
        str,
        lambda text: text.upper().replace(" ", "!! "),
        lambda text: text.replace("a", "xq"),
    ]
    texts = [transforms[i % 5](generate_text(i)) for i in range(300)]
    quality_labels = [int(i % 5 < 3) for i in range(300)]
    docs = documents(spark, texts)
    model = fit_quality_model(docs, labels(spark, "quality", quality_labels[:200]))

    scored = score_quality(docs.filter("doc_id >= 200"), model).collect()
    assert all(row.kept == quality_labels[row.doc_id] for row in scored)
    assert (
        np.mean([(row.quality - quality_labels[row.doc_id]) ** 2 for row in scored])
        < 0.01
    )
    repartitioned_model = fit_quality_model(
        docs.repartition(5), labels(spark, "quality", quality_labels[:200])
    )
    assert np.array_equal(repartitioned_model.weights, model.weights)


def test_calibration_recovers_slope_and_intercept():
    rng = np.random.default_rng(0)
    margins = rng.normal(0, 4, 20_000)
    outcomes = rng.random(len(margins)) < sigmoid(0.3 * margins - 1)
    assert fit_calibration(margins, outcomes) == pytest.approx((0.3, -1), abs=0.05)


def test_sample_respects_size_limits_and_deduplicates(spark):
    texts = ["copy"] * 50 + ["x" * 1000] + [f"text {i:05}" for i in range(30)]
    keys_df = build_labelled_keys(
        documents(spark, texts), labels(spark, "quality", [1] * 80 + [7]), "quality"
    )
    assert len(collect_first_keys(keys_df, max_rows=100, max_bytes=10_000)) == 31
    assert len(collect_first_keys(keys_df, max_rows=5, max_bytes=10_000)) == 5
    assert (
        90
        <= sum(
            row.size for row in collect_first_keys(keys_df, max_rows=100, max_bytes=100)
        )
        <= 100
    )
