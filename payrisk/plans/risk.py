"""Queries for exposure, bounce trends and trust scoring."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from payrisk.operators import cheques, exposure, links, shops, trends, trust, visits
from payrisk.operators.joins import filter_to_cohort, join_shop_metrics
from payrisk.plans.book import Book
from payrisk.settings import DEFAULTS, Settings
from payrisk.sources.tables import Source


def exposure_rollup(
    spark: SparkSession, source: Source, settings: Settings = DEFAULTS
) -> DataFrame:
    """Roll up cheque and credit exposure by business subtype, by type and overall."""
    book = Book.open(spark, source, settings)
    return exposure.rollup(
        exposure.compute_shop_exposures(
            book.shops, book.cheque_totals, book.credit_totals
        )
    )


def exposure_aging(
    spark: SparkSession, source: Source, settings: Settings = DEFAULTS
) -> DataFrame:
    """Break down each shop's uncleared cheques, open bounces and credit debt by age as of the run date."""
    book = Book.open(spark, source, settings)
    return exposure.compute_aging(
        book.cheques, book.collections, book.shops, settings.as_of
    )


def top_exposures_by_locality(
    spark: SparkSession, source: Source, settings: Settings = DEFAULTS, top: int = 10
) -> DataFrame:
    """Return the shops with the highest exposure in each delivery locality, for collection agents."""
    book = Book.open(spark, source, settings)
    exposures = exposure.compute_shop_exposures(
        book.shops, book.cheque_totals, book.credit_totals
    )
    return exposure.get_top_exposures_by_locality(
        shops.explode_shipping_localities(exposures), top
    )


def daily_credit_balance(
    spark: SparkSession, source: Source, settings: Settings = DEFAULTS
) -> DataFrame:
    """Reconstruct the lender's daily outstanding balance from collection dates and repayment times."""
    collections = Book.open(spark, source, settings).collections
    return exposure.daily_credit_balance(
        collections, settings.history_start, settings.as_of
    )


def bounce_trend_monthly(
    spark: SparkSession, source: Source, settings: Settings = DEFAULTS
) -> DataFrame:
    """Compute each bounce reason's monthly share of cheques."""
    return trends.compute_monthly_bounce_shares(
        Book.open(spark, source, settings).cheques, settings.policy
    )


def bounce_vintage(
    spark: SparkSession, source: Source, settings: Settings = DEFAULTS
) -> DataFrame:
    """Compare cohorts of new cheque payers by time to first customer-fault bounce."""
    book = Book.open(spark, source, settings)
    return trends.bounce_vintage(
        filter_to_cohort(cheques.get_first_cheque_dates(book.cheques), book.shops),
        settings.as_of,
    )


def bounce_recovery_curve(
    spark: SparkSession, source: Source, settings: Settings = DEFAULTS
) -> DataFrame:
    """Compute the recovery curve for each bounce reason, accounting for cheques that are still unpaid."""
    book = Book.open(spark, source, settings)
    return trends.compute_recovery_curve(book.cheques, book.shops, settings.as_of)


def orders_around_first_bounce(
    spark: SparkSession, source: Source, settings: Settings = DEFAULTS
) -> DataFrame:
    """Compare orders before and after a shop's first bounce to measure lost business."""
    book = Book.open(spark, source, settings)
    first_cheque_dates = filter_to_cohort(
        cheques.get_first_cheque_dates(book.cheques), book.shops
    )
    return trends.orders_around_first_bounce(
        first_cheque_dates, book.order_days, settings
    )


def visits_during_open_bounce(
    spark: SparkSession, source: Source, settings: Settings = DEFAULTS
) -> DataFrame:
    """Find days when a shop was visited although a bounced cheque should have blocked delivery."""
    book = Book.open(spark, source, settings)
    return visits.find_visits_during_open_bounce(
        book.tables["store_visits"], book.cheques
    )


def active_payers_estimate(
    spark: SparkSession, source: Source, settings: Settings = DEFAULTS
) -> DataFrame:
    """Estimate distinct visited shops and cheque payers over the trailing period for each day."""
    tables = Book.open(spark, source, settings).tables
    return visits.estimate_active_payers(tables["store_visits"], settings.period_days)


def trust_factors(
    spark: SparkSession, source: Source, settings: Settings = DEFAULTS
) -> DataFrame:
    """Rank each shop on reattempts, returns, repayment speed, cheque bounces and credit bounces."""
    return _ranked_factors(Book.open(spark, source, settings)).drop("has_history")


def trust_score(
    spark: SparkSession, source: Source, settings: Settings = DEFAULTS
) -> DataFrame:
    """Score each shop out of 100 from its five weighted ranks, reporting the factor with the largest penalty."""
    return trust.score(_ranked_factors(Book.open(spark, source, settings)))


def linked_shop_groups(
    spark: SparkSession, source: Source, settings: Settings = DEFAULTS
) -> DataFrame:
    """Group shops connected by shared phone numbers to show each owner's combined bounces."""
    book = Book.open(spark, source, settings)
    shop_metrics = join_shop_metrics(book.tagged_shops, book.cheque_totals).fillna(0)
    return links.find_shop_groups(
        shop_metrics, links.build_shared_phone_edges(book.tables["buyers"], book.shops)
    )


def blacklist_distance(
    spark: SparkSession, source: Source, settings: Settings = DEFAULTS
) -> DataFrame:
    """Find possible blacklist evasion by distance to a blacklisted shop in the shared-phone graph."""
    book = Book.open(spark, source, settings)
    return links.compute_blacklist_distance(
        book.tagged_shops,
        links.build_shared_phone_edges(book.tables["buyers"], book.shops),
    )


def _ranked_factors(book: Book) -> DataFrame:
    return trust.with_ranks(
        trust.compute_factors(
            book.shops, book.order_features, book.cheques, book.credit_totals
        )
    )
