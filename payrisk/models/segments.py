"""Cluster shops by ordering and payment behaviour, as a basis for limit tiers."""

from __future__ import annotations

from pyspark.ml.clustering import KMeans, KMeansModel
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from payrisk.functions import rules
from payrisk.operators import limits
from payrisk.plans.book import Book
from payrisk.settings import DEFAULTS, Settings
from payrisk.sources.scratch import materialize
from payrisk.sources.tables import Source

_MAX_STARTS = 10


def build_behaviour_features(shop_metrics: DataFrame) -> DataFrame:
    """Build five features per shop. Counts are log-scaled so that a retail chain does not form its own cluster."""
    return shop_metrics.select(
        "bid",
        F.log1p("order_dates").alias("log_order_days"),
        F.log1p("totalChequesEver").alias("log_cheques"),
        F.log1p("creditEverUseCount").alias("log_credit_uses"),
        F.log1p(rules.lifetime_bounces()).alias("log_bounces"),
        "reattempt_pct",
    )


def with_segment(shops: DataFrame, segments: int) -> DataFrame:
    """Add ``segment`` by running k-means on all columns except ``bid``, standardised to zero mean and unit variance.

    Segments are numbered from 0 in ascending order of their centroid's first feature.
    """
    shops = materialize(shops)
    scaled = shops.withColumn("features", _standardise_features(shops.drop("bid")))
    # Many shops have identical feature vectors, so deduplicate them and weight each by its count.
    weighted_points = materialize(scaled.groupBy("features").count())
    n_distinct_points = weighted_points.count()
    if n_distinct_points < 2:
        return shops.withColumn("segment", F.lit(0))

    model = _fit_kmeans(weighted_points, min(segments, n_distinct_points))
    centroids = [tuple(centroid) for centroid in model.clusterCenters()]
    segment_ids = F.lit([sorted(centroids).index(centroid) for centroid in centroids])
    return model.transform(scaled).select(
        *shops.columns, F.get(segment_ids, "prediction").alias("segment")
    )


def _standardise_features(features: DataFrame) -> Column:
    column_stats = features.agg(
        *(
            F.struct(F.avg(name), F.stddev_pop(name), F.min(name) < F.max(name))
            for name in features.columns
        )
    ).first()
    scaled = (
        (F.col(name) - mean) / stddev if has_variance else F.lit(0.0)
        for name, (mean, stddev, has_variance) in zip(features.columns, column_stats)
    )
    return array_to_vector(F.array(*scaled))


def _fit_kmeans(weighted_points: DataFrame, segments: int) -> KMeansModel:
    """Fit k-means, retrying with a new seed if any cluster is empty."""
    for seed in range(_MAX_STARTS):
        model = KMeans(
            k=segments, weightCol="count", seed=seed, maxIter=200, tol=5e-3
        ).fit(weighted_points)
        if sum(size > 0 for size in model.summary.clusterSizes) == segments:
            return model
    raise RuntimeError(
        f"{_MAX_STARTS} starts of k-means all left a segment empty; ask for fewer than {segments}"
    )


def shop_payment_segments(
    spark: SparkSession,
    source: Source,
    settings: Settings = DEFAULTS,
    segments: int = 5,
) -> DataFrame:
    """Return each shop's ordering and payment features with its assigned segment."""
    book = Book.open(spark, source, settings)
    metric_tables = book.order_features, book.cheque_totals, book.credit_totals
    return with_segment(
        build_behaviour_features(limits.build_rule_inputs(book.shops, *metric_tables)),
        segments,
    )
