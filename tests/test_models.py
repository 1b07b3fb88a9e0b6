"""Tests for the models on held-out data and on ledgers with little or no training signal."""

import random
from datetime import date
from unittest.mock import patch

import numpy as np
import pytest
from pyspark.sql import functions as F

from payrisk import Book, Policy, Tables
from payrisk.functions.bounces import match_bounce_label
from payrisk.functions.parsing import ledger_date
from payrisk.models import bounce_risk, reason_suggestions, repayment
from payrisk.models.regression import METRICS
from payrisk.models.segments import shop_payment_segments, with_segment
from payrisk.operators.joins import filter_to_cohort
from payrisk.sources.archive import ReportArchive
from tests.builders import (
    account,
    bounce,
    collect_by_key,
    cheque,
    make_collection,
    shop,
    tables,
)

CUTOFF = date(2017, 9, 1)
TODAY = date(2017, 11, 28)


def auc(scores, labels):
    pairwise_signs = np.sign(
        np.subtract.outer(
            scores[labels == 1].to_numpy(), scores[labels == 0].to_numpy()
        )
    )
    return (pairwise_signs.mean() + 1) / 2


def override_scoring_rows(source_tables, table_name, date_column, **overrides):
    """Return the tables with column overrides applied to the scoring rows (on or after CUTOFF) of one table."""
    is_scoring_row = ledger_date(F.col(date_column)) >= CUTOFF
    column_exprs = {
        name: F.when(is_scoring_row, value).otherwise(F.col(name))
        for name, value in overrides.items()
    }
    return source_tables.replacing(
        **{table_name: source_tables[table_name].withColumns(column_exprs)}
    )


def test_bounce_risk_beats_shop_rate_baseline_without_label_leakage(
    spark, data_root, tmp_path
):
    book = Book.open(spark, str(data_root / "sf0.1"))
    scored_pdf = bounce_risk.bounce_risk_model(
        spark, book.tables, output_dir=tmp_path
    ).toPandas()
    cheques_pdf = (
        filter_to_cohort(book.cheques, book.shops).dropna(subset="date").toPandas()
    )
    train_pdf = cheques_pdf[cheques_pdf.date < CUTOFF]
    assert sorted(scored_pdf.sheet_row) == sorted(
        cheques_pdf[cheques_pdf.date >= CUTOFF].sheet_row
    )

    shop_stats_pdf = (
        train_pdf.groupby("bid")
        .custBounce.agg(["sum", "count"])
        .reindex(scored_pdf.bid, fill_value=0)
    )
    baseline = (
        (shop_stats_pdf["sum"] + 0.4) / (shop_stats_pdf["count"] + 4)
    ).reset_index(drop=True)
    model_auc = auc(scored_pdf.bounce_probability, scored_pdf.custBounce)
    baseline_auc = auc(baseline, scored_pdf.custBounce)
    assert model_auc > baseline_auc
    base_rate_brier_score = (
        (scored_pdf.custBounce - train_pdf.custBounce.mean()) ** 2
    ).mean()
    assert (
        (scored_pdf.custBounce - scored_pdf.bounce_probability) ** 2
    ).mean() < base_rate_brier_score

    metrics = (
        ReportArchive(spark, tmp_path, bounce_risk.BOUNCE_RISK)
        .read(TODAY, METRICS)
        .first()
    )
    assert (metrics.model_auc, metrics.baseline_auc) == pytest.approx(
        (model_auc, baseline_auc), abs=1e-3
    )

    altered_tables = override_scoring_rows(
        book.tables, "cheque_ledger", "cheque_date", bounce_reason="blocked"
    )
    altered_tables = override_scoring_rows(
        altered_tables, "credit_ledger", "cheque_collected_date", ever_bounced="Yes"
    )
    rescored = collect_by_key(
        bounce_risk.bounce_risk_model(spark, altered_tables),
        "sheet_row",
        "bounce_probability",
    )
    assert rescored == pytest.approx(
        dict(zip(scored_pdf.sheet_row, scored_pdf.bounce_probability)), rel=1e-9
    )


def test_repayment_forecast_beats_mean_baseline_without_label_leakage(
    spark, sample_dir, tmp_path
):
    book = Book.open(spark, sample_dir)
    scored_pdf = repayment.repayment_days_model(
        spark, book.tables, output_dir=tmp_path
    ).toPandas()
    collections_pdf = (
        filter_to_cohort(book.collections, book.shops)
        .dropna(subset="cheque_collected_date")
        .toPandas()
    )
    train_mask = collections_pdf.cheque_collected_date < CUTOFF
    assert sorted(scored_pdf.sheet_row) == sorted(
        collections_pdf[~train_mask].sheet_row
    )

    mean_days = collections_pdf[
        train_mask
        & (collections_pdf.status == "Cleared")
        & collections_pdf.repayDays.between(1, 90)
    ].repayDays.mean()
    maes = (scored_pdf.actual_days - scored_pdf.predicted_days).abs().mean(), (
        scored_pdf.actual_days - mean_days
    ).abs().mean()
    assert maes[0] < 0.9 * maes[1]
    metrics = (
        ReportArchive(spark, tmp_path, repayment.REPAYMENT_DAYS)
        .read(TODAY, METRICS)
        .first()
    )
    assert (metrics.model_mae, metrics.baseline_mae) == pytest.approx(maes)

    altered_tables = override_scoring_rows(
        book.tables,
        "credit_ledger",
        "cheque_collected_date",
        confirmed_cleared="Cleared",
        days_to_repay="80",
    )
    rescored = collect_by_key(
        repayment.repayment_days_model(spark, altered_tables),
        "sheet_row",
        "predicted_days",
    )
    assert rescored == pytest.approx(
        dict(zip(scored_pdf.sheet_row, scored_pdf.predicted_days)), rel=1e-9
    )


def test_models_learn_synthetic_signal_and_generalise_to_unseen_shops(spark):
    rng = random.Random(2)
    train_bids = [f"K{i}" for i in range(600)]
    products = {bid: rng.choice(["Lender-CASH", "Lender-PDC"]) for bid in train_bids}
    repay_days = {"Lender-CASH": "5", "Lender-PDC": "30"}
    source_tables = tables(
        spark,
        businesses=[shop(bid) for bid in [*train_bids, *repay_days]],
        credit_accounts=[
            account(bid, product)
            for bid, product in [*products.items(), *zip(repay_days, repay_days)]
        ],
        cheque_ledger=[
            cheque("Lender-CASH", "2017-10-01", "1000"),
            cheque("Lender-PDC", "2017-10-01", "90000"),
            *(
                (bounce if rng.random() < bounce_rate else cheque)(bid, amount=amount)
                for bid in train_bids
                for amount, bounce_rate in (("1000", 0.03), ("90000", 0.4))
            ),
        ],
        credit_ledger=[
            *(
                make_collection(
                    bid, status="Pending", cheque_collected_date="2017-10-01"
                )
                for bid in repay_days
            ),
            *(
                make_collection(
                    bid,
                    cheque_collected_date="2017-06-01",
                    days_to_repay=repay_days[products[bid]],
                )
                for bid in train_bids
            ),
        ],
    )
    risks = collect_by_key(
        bounce_risk.bounce_risk_model(spark, source_tables),
        "sheet_row",
        "bounce_probability",
    )
    assert risks == pytest.approx({1: 0.03, 2: 0.4}, abs=0.05)
    forecasts = collect_by_key(
        repayment.repayment_days_model(spark, source_tables), "bid", "predicted_days"
    )
    assert forecasts == pytest.approx({"Lender-CASH": 5, "Lender-PDC": 30}, rel=0.1)


@pytest.mark.parametrize("history", ["none", "all good", "all bad", "awkward"])
def test_predictions_stay_in_range_with_degenerate_training_data(
    spark, awkward_dir, history
):
    train_cheques = {
        "all good": [cheque("B1")] * 300,
        "all bad": [bounce("B1")] * 300,
    }.get(history, [])
    amounts = ["NaN", "-5", "0", "9999999999999999"]
    source = tables(
        spark,
        businesses=[shop("B1"), shop("B2", businesstype="NEW")],
        cheque_ledger=train_cheques
        + [
            cheque(bid, "2017-09-01", amount)
            for bid in ("B1", "B2")
            for amount in amounts
        ],
        credit_ledger=[
            make_collection(
                "B1", cheque_collected_date="2017-06-01", days_to_repay="90"
            )
            for _ in train_cheques
        ]
        + [
            make_collection("B2", amount, cheque_collected_date="2017-09-01")
            for amount in amounts
        ],
    )
    source = awkward_dir if history == "awkward" else source
    risks = bounce_risk.bounce_risk_model(spark, source).collect()
    assert risks and all(0 < row.bounce_probability < 1 for row in risks)
    forecasts = repayment.repayment_days_model(spark, source).collect()
    assert forecasts and all(1 <= row.predicted_days <= 90 for row in forecasts)


@pytest.mark.parametrize("data", ["sample_dir", "awkward_dir"])
def test_shops_are_assigned_to_nearest_centroid(spark, request, data):
    shops_pdf = shop_payment_segments(spark, request.getfixturevalue(data)).toPandas()
    features_pdf = shops_pdf.drop(columns=["bid", "segment"])
    scaled_pdf = (
        (features_pdf - features_pdf.mean()) / features_pdf.std(ddof=0)
    ).fillna(0)
    centroids_pdf = scaled_pdf.groupby(shops_pdf.segment).mean()
    assert list(centroids_pdf.index) == [0, 1, 2, 3, 4]
    assert centroids_pdf.log_order_days.is_monotonic_increasing
    nearest_segment = np.linalg.norm(
        scaled_pdf.to_numpy()[:, None] - centroids_pdf.to_numpy(), axis=2
    ).argmin(axis=1)
    assert (nearest_segment == shops_pdf.segment).mean() >= 0.98
    assert len(shops_pdf.drop(columns="bid").drop_duplicates()) == len(
        features_pdf.drop_duplicates()
    )


@pytest.mark.parametrize("cheques", [[], [0, 0], [0, 0, 9]])
def test_segment_count_is_capped_by_distinct_feature_vectors(spark, cheques):
    source_tables = tables(
        spark,
        businesses=[shop(f"S{i}") for i in range(len(cheques))],
        cheque_ledger=[
            cheque(f"S{i}") for i, count in enumerate(cheques) for _ in range(count)
        ],
    )
    segments = collect_by_key(
        shop_payment_segments(spark, source_tables), "bid", "segment"
    )
    assert segments == {f"S{i}": int(count > 0) for i, count in enumerate(cheques)}


def test_suggests_original_label_for_misspelt_reasons(spark, sample_dir):
    source_tables = Tables.of(spark, sample_dir)
    label = match_bounce_label(F.col("bounce_reason"), Policy())
    labelled_df = source_tables["cheque_ledger"].select("bounce_reason", label).dropna()
    rows = sorted(labelled_df.collect())
    rng = random.Random(5)
    rng.shuffle(rows)
    holdout_rows, train_rows = rows[:100], rows[100:]

    # Generate typos that are absent from the training data by dropping one character and uppercasing.
    expected_labels = {}
    for text, label in holdout_rows:
        drop_index = rng.randrange(len(text))
        expected_labels[(text[:drop_index] + text[drop_index + 1 :]).upper()] = label
    texts = [
        *(text for text, _ in train_rows),
        *expected_labels,
        "zzqq",
        "12345",
        "leaf torn",
        " ",
    ]
    ledger_tables = tables(
        spark, cheque_ledger=[cheque("B1", bounce_reason=text) for text in texts]
    )
    result_df = reason_suggestions.bounce_reason_suggestions(spark, ledger_tables)
    suggestions = collect_by_key(
        result_df, "reason_text", "suggested_label", "confident"
    )

    assert (
        suggestions.pop("zzqq")
        == suggestions.pop("12345")
        == suggestions.pop("leaf torn")
        == (None, False)
    )
    assert len(suggestions) > 60
    assert (
        np.mean(
            [label == expected_labels[text] for text, (label, _) in suggestions.items()]
        )
        >= 0.95
    )
    assert all(
        label == expected_labels[text]
        for text, (label, confident) in suggestions.items()
        if confident
    )


def test_segmentation_raises_when_cluster_stays_empty(spark):
    shops_df = spark.range(9).selectExpr("id AS bid", "id * 1.0D AS size")
    with patch("payrisk.models.segments.KMeans") as mock_kmeans, pytest.raises(
        RuntimeError, match="segment empty"
    ):
        mock_kmeans.return_value.fit.return_value.summary.clusterSizes = [5, 4, 0]
        with_segment(shops_df, 3)
