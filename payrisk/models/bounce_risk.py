"""Predict the probability that a new cheque bounces through the shop's fault.

The baseline is the shop's historical bounce rate, smoothed towards a prior. A logistic regression
adjusts it using the cheque amount and the shop's credit bounces. Order history is excluded: it adds
very little signal and is by far the largest input to read.
"""

from __future__ import annotations

import math
from datetime import date

from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.sql import Column, DataFrame, SparkSession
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
from payrisk.sources.concurrency import run_concurrently
from payrisk.sources.scratch import resolve_output_dir
from payrisk.sources.store import Draft, Version
from payrisk.sources.tables import Source

BOUNCE_RISK = "bounce_risk"

# Smoothing prior: the pseudo-count of payments added to each shop's history, and their bounce rate.
PRIOR_PAYMENTS, PRIOR_RATE = 4, 0.1
_PRIOR_LOG_ODDS = math.log(PRIOR_RATE / (1 - PRIOR_RATE))

_REGRESSION = Regression(
    family="binomial",
    features=("cheque_record", "credit_record", "unproven", "size"),
    prior_label=PRIOR_RATE,
    prior_offset=_PRIOR_LOG_ODDS,
    prior_rows=200,
)


def train(book: Book, cutoff_date: date, draft: Draft) -> None:
    """Train on ledger rows dated before ``cutoff_date``, and save the model and per-shop statistics."""
    past_cheques = book.cheques.filter(F.col("date") < cutoff_date)
    past_collections = book.collections.filter(
        F.col("cheque_collected_date") < cutoff_date
    )
    shop_stats = join_shop_metrics(
        book.shops.select("bid"),
        past_cheques.groupBy("bid").agg(
            F.count("*").alias("cheques"), F.sum("custBounce").alias("bounces")
        ),
        past_collections.groupBy("bid").agg(
            credit.USED.count(), credit.BOUNCED_EVER.count()
        ),
    )
    shop_stats = draft.replace(SHOP_RECORDS, shop_stats.fillna(0))
    # Exclude each cheque from its own shop's statistics to avoid target leakage.
    leave_one_out = {
        "cheques": F.col("cheques") - 1,
        "bounces": F.col("bounces") - F.col("custBounce"),
    }
    train_df = _with_features(
        with_shop_columns(past_cheques, shop_stats).withColumns(leave_one_out)
    )
    _REGRESSION.fit(train_df.withColumn("label", F.col("custBounce")), draft)


def score(cheques: DataFrame, model_version: Version) -> DataFrame:
    """Predict ``bounce_probability`` with the saved model, and include the smoothed bounce rate as ``baseline``."""
    features = _with_features(
        with_shop_columns(cheques, model_version.read(SHOP_RECORDS))
    )
    return _REGRESSION.predict(features, model_version).select(
        "sheet_row",
        "bid",
        "custBounce",
        F.col("prediction").alias("bounce_probability"),
        "baseline",
    )


def evaluate(scores: DataFrame) -> DataFrame:
    """Compute ROC AUC for the model and the baseline. AUC is null unless both classes are present."""
    n_cheques, n_bounces = scores.agg(
        F.count("*"), F.count_if(F.col("custBounce") == 1)
    ).first()

    def compute_auc(score_col: str) -> float | None:
        evaluator = BinaryClassificationEvaluator(
            rawPredictionCol=score_col, labelCol="custBounce"
        )
        return evaluator.evaluate(scores) if 0 < n_bounces < n_cheques else None

    auc_by_column = run_concurrently(compute_auc, ["bounce_probability", "baseline"])
    return scores.sparkSession.range(1, numPartitions=1).select(
        F.lit(n_cheques).cast("bigint").alias("scored_cheques"),
        F.lit(auc_by_column["bounce_probability"]).cast("double").alias("model_auc"),
        F.lit(auc_by_column["baseline"]).cast("double").alias("baseline_auc"),
    )


def bounce_risk_model(
    spark: SparkSession,
    source: Source,
    settings: Settings = DEFAULTS,
    output_dir: str | None = None,
) -> DataFrame:
    """Train on cheques dated before ``settings.train_before`` and score those dated on or after it.

    The model, scores and evaluation metrics are saved together under the run date.
    """
    book = Book.open(spark, source, settings)
    store = ReportArchive(
        spark, resolve_output_dir(spark, output_dir), BOUNCE_RISK
    ).report(settings.as_of)
    with store.change() as draft:
        train(book, settings.train_before, draft)
        holdout_df = book.cheques.filter(F.col("date") >= settings.train_before)
        scores = draft.replace(SCORES, score(holdout_df, draft))
        report_metrics(draft, evaluate(scores))
    return scores.drop("baseline")


def _with_features(df: DataFrame) -> DataFrame:
    cheque_bounce_rate = _smoothed_rate("bounces", "cheques")
    credit_bounce_rate = _smoothed_rate("creditEverBouncedCount", "creditEverUseCount")
    return df.withColumns(
        {
            "baseline": cheque_bounce_rate,
            "offset": _log_odds(cheque_bounce_rate),
            "cheque_record": _log_odds(cheque_bounce_rate) - _PRIOR_LOG_ODDS,
            "credit_record": _log_odds(credit_bounce_rate) - _PRIOR_LOG_ODDS,
            "unproven": PRIOR_PAYMENTS / (F.col("cheques") + PRIOR_PAYMENTS),
            "size": log_relative_amount(),
        }
    )


def _smoothed_rate(bounces_col: str, payments_col: str) -> Column:
    return (F.col(bounces_col) + PRIOR_PAYMENTS * PRIOR_RATE) / (
        F.col(payments_col) + PRIOR_PAYMENTS
    )


def _log_odds(rate: Column) -> Column:
    return F.log(rate / (1 - rate))
