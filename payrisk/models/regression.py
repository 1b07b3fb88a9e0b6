"""A generalised linear model that adjusts a baseline estimate derived from each shop's history.

The baseline is a fixed offset, and L2 regularisation keeps the coefficients near zero until there is
enough data to support them. With little or no training data, the model falls back to the baseline.
"""

from __future__ import annotations

import logging
from dataclasses import dataclass

from pyspark.ml.feature import VectorAssembler
from pyspark.ml.regression import (
    GeneralizedLinearRegression,
    GeneralizedLinearRegressionModel,
)
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from payrisk.sources.scratch import materialize
from payrisk.sources.store import Draft, Version

log = logging.getLogger(__name__)

# Names of the artifacts in a model's store.
MODEL = "model"
SHOP_RECORDS = "shop_records"
SCORES = "scores"
METRICS = "metrics"

TYPICAL_AMOUNT = 10_000


@dataclass(frozen=True)
class Regression:
    """A GLM over rows with ``label``, ``offset`` and the given numeric feature columns.

    ``prior_label`` is the expected label when there is no data. ``prior_rows`` is the regularisation
    strength, expressed as the number of training rows needed to outweigh the penalty.
    """

    family: str
    features: tuple[str, ...]
    prior_label: float
    prior_offset: float
    prior_rows: int

    def fit(self, train_df: DataFrame, draft: Draft) -> None:
        """Fit the model and save it in the draft."""
        # Add one row at the prior so the fit is defined even when the input is empty or all labels are equal.
        prior_row = train_df.sparkSession.range(1).select(
            F.lit(self.prior_label).alias("label"),
            F.lit(self.prior_offset).alias("offset"),
        )
        df = train_df.unionByName(prior_row, allowMissingColumns=True)
        df = materialize(self._vectorised(df).select("label", "offset", "features"))
        estimator = GeneralizedLinearRegression(
            family=self.family,
            offsetCol="offset",
            regParam=self.prior_rows / df.count(),
            tol=1e-3,
        )
        estimator.fit(df).save(draft.attach(MODEL))

    def predict(self, df: DataFrame, model_version: Version) -> DataFrame:
        """Add a ``prediction`` column using the saved model."""
        return GeneralizedLinearRegressionModel.load(
            model_version.attachment(MODEL)
        ).transform(self._vectorised(df))

    def _vectorised(self, df: DataFrame) -> DataFrame:
        feature_cols = list(self.features)
        return VectorAssembler(inputCols=feature_cols, outputCol="features").transform(
            df.fillna(0, feature_cols)
        )


def log_relative_amount() -> Column:
    """Return ``log(amount / TYPICAL_AMOUNT)``, or 0 if ``amount`` is null or non-positive."""
    return F.coalesce(
        F.log(F.col("amount").cast("double") / TYPICAL_AMOUNT), F.lit(0.0)
    )


def report_metrics(draft: Draft, metrics: DataFrame) -> None:
    """Save a single-row table of evaluation metrics alongside the model, and log each metric."""
    for name, value in draft.replace(METRICS, metrics).first().asDict().items():
        log.info("%s: %s", name, value)
