"""Predict how many days a shop will take to repay a credit purchase.

The target is log-transformed so that a few very late payments do not inflate every prediction.
The baseline is the shop's own mean, smoothed towards a prior. A linear regression adjusts it,
mainly using the credit product for shops with little history.
"""

from __future__ import annotations

import math
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from payrisk.models.regression import (
    SCORES,
    SHOP_RECORDS,
    Regression,
    log_relative_amount,
    report_metrics,
)
from payrisk.operators import credit
from payrisk.operators.joins import join_shop_metrics
from payrisk.operators.salting import with_shop_columns
from payrisk.plans.book import Book
from payrisk.settings import DEFAULTS, Settings
from payrisk.sources.archive import ReportArchive
from payrisk.sources.scratch import resolve_output_dir
from payrisk.sources.store import Draft, Version
from payrisk.sources.tables import Source

REPAYMENT_DAYS = "repayment_days"

# Day counts outside this range are treated as data entry errors.
MIN_DAYS, MAX_DAYS = 1, 90
# Smoothing prior: the pseudo-count of repayments added to each shop's history, and their duration in days.
PRIOR_REPAYMENTS, PRIOR_DAYS = 3, 10
_PRIOR_LOG_DAYS = math.log(PRIOR_DAYS)

_REGRESSION = Regression(
    family="gaussian",
    features=("record", "unproven", "unproven_cash", "unproven_post_dated", "size"),
    prior_label=_PRIOR_LOG_DAYS,
    prior_offset=_PRIOR_LOG_DAYS,
    prior_rows=10,
)


def train(book: Book, cutoff_date: date, draft: Draft) -> None:
    """Train on repaid collections that began before ``cutoff_date``, and save the model and per-shop statistics."""
    past_collections = _with_actual_days(
        book.collections.filter(F.col("cheque_collected_date") < cutoff_date)
    )
    repaid = past_collections.dropna(subset="actual_days").withColumn(
        "label", F.log("actual_days")
    )
    product = F.col("creditProduct")
    shop_stats = join_shop_metrics(
        book.shops.select("bid"),
        book.credit_terms.select(
            "bid",
            (product == book.policy.cash_product).cast("int").alias("cash"),
            (product == book.policy.post_dated_product).cast("int").alias("post_dated"),
        ),
        repaid.groupBy("bid").agg(
            F.count("*").alias("repayments"),
            F.sum("actual_days").alias("days"),
            F.sum("label").alias("log_days"),
        ),
    )
    shop_stats = draft.replace(SHOP_RECORDS, shop_stats.fillna(0))
    # Exclude each repayment from its own shop's statistics to avoid target leakage.
    leave_one_out = {
        "repayments": F.col("repayments") - 1,
        "log_days": F.col("log_days") - F.col("label"),
    }
    _REGRESSION.fit(
        _with_features(
            with_shop_columns(repaid, shop_stats).withColumns(leave_one_out)
        ),
        draft,
    )


def score(collections: DataFrame, model_version: Version) -> DataFrame:
    """Return the saved model's ``predicted_days`` for each collection, with ``actual_days`` where known."""
    features = _with_features(
        with_shop_columns(
            _with_actual_days(collections), model_version.read(SHOP_RECORDS)
        )
    )
    clamped_days = F.least(
        F.greatest(F.exp("prediction"), F.lit(MIN_DAYS)), F.lit(MAX_DAYS)
    )
    return _REGRESSION.predict(features, model_version).select(
        "sheet_row", "bid", "actual_days", clamped_days.alias("predicted_days")
    )


def evaluate(scores: DataFrame, model_version: Version) -> DataFrame:
    """Compute the mean absolute error, in days, for the model and for a baseline that predicts the training mean."""
    training_mean = (
        model_version.read(SHOP_RECORDS)
        .select(F.try_divide(F.sum("days"), F.sum("repayments")))
        .scalar()
    )
    actual = F.col("actual_days")
    return scores.withColumn("baseline", training_mean).agg(
        F.count(actual).alias("repaid_collections"),
        F.avg(F.abs(actual - F.col("predicted_days"))).alias("model_mae"),
        F.avg(F.abs(actual - F.col("baseline"))).alias("baseline_mae"),
    )


def repayment_days_model(
    spark: SparkSession,
    source: Source,
    settings: Settings = DEFAULTS,
    output_dir: str | None = None,
) -> DataFrame:
    """Train on collections dated before ``settings.train_before`` and score those dated on or after it.

    The model, predictions and evaluation metrics are saved together under the run date.
    """
    book = Book.open(spark, source, settings)
    store = ReportArchive(
        spark, resolve_output_dir(spark, output_dir), REPAYMENT_DAYS
    ).report(settings.as_of)
    with store.change() as draft:
        train(book, settings.train_before, draft)
        holdout_df = book.collections.filter(
            F.col("cheque_collected_date") >= settings.train_before
        )
        scores = draft.replace(SCORES, score(holdout_df, draft))
        report_metrics(draft, evaluate(scores, draft))
    return scores


def _with_actual_days(collections: DataFrame) -> DataFrame:
    has_valid_days = ~credit.UNPAID.condition() & F.col("repayDays").between(
        MIN_DAYS, MAX_DAYS
    )
    return collections.withColumn(
        "actual_days", F.when(has_valid_days, F.col("repayDays"))
    )


def _with_features(df: DataFrame) -> DataFrame:
    smoothed_count = F.col("repayments") + PRIOR_REPAYMENTS
    smoothed_log_days = (
        F.col("log_days") + PRIOR_REPAYMENTS * _PRIOR_LOG_DAYS
    ) / smoothed_count
    prior_weight = PRIOR_REPAYMENTS / smoothed_count
    return df.withColumns(
        {
            "offset": smoothed_log_days,
            "record": smoothed_log_days - _PRIOR_LOG_DAYS,
            "unproven": prior_weight,
            "unproven_cash": prior_weight * F.col("cash"),
            "unproven_post_dated": prior_weight * F.col("post_dated"),
            "size": log_relative_amount(),
        }
    )
