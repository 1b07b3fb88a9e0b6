"""Queries that reconcile the run date's limits with the legacy report for the same date."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from payrisk.functions import labels
from payrisk.operators import cheques, credit, legacy, limits, reconcile, views
from payrisk.operators.salting import with_shop_columns
from payrisk.plans.book import ORDER_TABLES, ACCOUNT_STATUS_TABLES, Book
from payrisk.settings import DEFAULTS, Settings
from payrisk.sources.tables import Source


def date_label(
    spark: SparkSession, source: Source, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return the row count and the zero-padded and unpadded labels for each legacy report date."""
    reports_by_date = (
        Book.open(spark, source, settings)
        .tables["legacy_report"]
        .groupBy("report_date")
    )
    report_date = F.col("report_date")
    return reports_by_date.agg(
        labels.format_date_label(report_date).alias("label"),
        labels.format_date_label(report_date, padded=False).alias("short_label"),
        F.count("*").alias("report_rows"),
    )


def legacy_flag_normalise(
    spark: SparkSession, source: Source, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return the raw legacy delivery and credit codes with their normalised yes/no flags."""
    return (
        Book.open(spark, source, settings)
        .tables["legacy_report"]
        .select(
            "sheet_row",
            F.col("deliver").alias("deliver_code"),
            legacy.deliver_flag(F.col("deliver")).alias("deliver"),
            F.col("take_credit").alias("take_credit_code"),
            legacy.credit_flag(F.col("take_credit")).alias("take_credit"),
        )
    )


def legacy_report_clean(
    spark: SparkSession, source: Source, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return the legacy reports parsed into typed columns, one row per date and shop."""
    return Book.open(spark, source, settings).legacy_reports


def snapshot_align(
    spark: SparkSession,
    source: Source,
    settings: Settings = DEFAULTS,
    keep_new_shops: bool = False,
) -> DataFrame:
    """Join each shop's legacy report row to its new row and the metrics that explain changes."""
    book = Book.open(spark, source, settings)
    return reconcile.align_with_limits(book.legacy_report, book.limits, keep_new_shops)


def column_mismatch_counts(
    spark: SparkSession, source: Source, settings: Settings = DEFAULTS
) -> DataFrame:
    """Count the shops whose legacy and new values differ, per report column."""
    return reconcile.count_mismatches(snapshot_align(spark, source, settings))


def column_diff_rows(
    spark: SparkSession,
    source: Source,
    settings: Settings = DEFAULTS,
    column: str = "maxcheckamountaccepted_today",
) -> DataFrame:
    """Return the legacy and new values for shops with a mismatch in ``column``."""
    return reconcile.get_mismatched_rows(
        snapshot_align(spark, source, settings), column
    )


def snapshot_drilldown(
    spark: SparkSession,
    source: Source,
    settings: Settings = DEFAULTS,
    tag: str = labels.WHITELISTED,
    bids: Sequence[str] = (),
) -> DataFrame:
    """Return both systems' full rows for ``bids`` or, if it is empty, for shops currently tagged ``tag``."""
    book = Book.open(spark, source, settings)
    predicate = F.col("bid").isin(list(bids)) if bids else F.col("note") == tag
    return reconcile.drilldown(
        book.legacy_report, views.to_legacy_layout(book.limits), predicate
    )


def report_coverage_gaps(
    spark: SparkSession, source: Source, settings: Settings = DEFAULTS
) -> DataFrame:
    """Find shops reported by only one of the two systems."""
    book = Book.open(spark, source, settings)
    return reconcile.find_coverage_gaps(
        book.legacy_reports, book.known_shops, book.shops, settings.as_of
    )


def cheque_change_v0(
    spark: SparkSession, source: Source, settings: Settings = DEFAULTS
) -> DataFrame:
    """Explain differences in cheque decisions between the legacy report and the live rule."""
    live_settings = settings.with_policy(cheque_version="v0")
    return reconcile.explain_cheque_changes(
        snapshot_align(spark, source, live_settings), live_settings.policy
    )


def cheque_change_v1(
    spark: SparkSession, source: Source, settings: Settings = DEFAULTS
) -> DataFrame:
    """Explain differences in cheque decisions between the legacy report and the alternative rule."""
    book = Book.open(spark, source, settings)
    return reconcile.compare_with_alternative(
        book.legacy_report, book.limits, book.policy
    )


def credit_change(
    spark: SparkSession, source: Source, settings: Settings = DEFAULTS
) -> DataFrame:
    """Explain differences in credit decisions between the legacy and new systems."""
    return reconcile.explain_credit_changes(
        snapshot_align(spark, source, settings), settings.policy
    )


def change_reason_counts(
    spark: SparkSession, source: Source, settings: Settings = DEFAULTS
) -> DataFrame:
    """Rank the reasons for changed credit decisions by the number of shops affected."""
    return reconcile.count_credit_change_reasons(
        snapshot_align(spark, source, settings), settings.policy
    )


def cohort_semi_join(
    spark: SparkSession, source: Source, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return all cheques from shops that would lose cheque eligibility because they have credit."""
    book = Book.open(spark, source, settings)
    cohort = reconcile.filter_has_credit_changes(
        cheque_change_v1(spark, book.tables, settings)
    )
    return with_shop_columns(book.cheques, cohort.select("bid")).select(
        *book.cheques.columns
    )


def lost_cheque_usage(
    spark: SparkSession, source: Source, settings: Settings = DEFAULTS
) -> DataFrame:
    """Summarise recent cheque usage by shops that would lose cheque eligibility because they have credit."""
    book = Book.open(spark, source, settings)
    changes = cheque_change_v1(spark, book.tables, settings)
    return reconcile.lost_cheque_usage(changes, book.cheques, settings)


def lost_cheque_impact(
    spark: SparkSession, source: Source, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return audit rows and credit usage for recent cheque payers that would lose eligibility due to credit."""
    book = Book.open(spark, source, settings)
    book.tables.open(*ACCOUNT_STATUS_TABLES, *ORDER_TABLES, "legacy_report")
    # Only shops with credit can be affected. Each ledger's totals and recent usage are aggregated in one pass.
    inputs = limits.build_rule_inputs(
        book.tagged_shops.select("bid", "storename", "exceptions").join(
            book.credit_terms, "bid"
        ),
        credit.totals(book.collections, reconcile.recent_credit_use(settings)),
        cheques.aggregate_totals(
            book.cheques, book.policy, reconcile.recent_cheque_use(settings)
        ),
        book.order_features,
    )
    audit = views.audit_dump(
        limits.decide_limits(inputs, book.policy, "cheque_use", "credit_use")
    )
    audit_struct = F.struct(*audit.columns).alias("audit")
    aligned = reconcile.align_with_alternative(
        book.legacy_report, audit, book.policy, audit_struct
    )
    affected_shops = reconcile.filter_has_credit_changes(
        reconcile.explain_alternative_changes(aligned, book.policy, "audit")
    )
    return reconcile.lost_cheque_impact(affected_shops.select("audit.*"))
