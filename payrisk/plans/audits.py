"""Queries that detect data quality issues and measure their impact on published metrics."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from payrisk.operators import cheques, payments, quality, visits, what_if
from payrisk.plans.book import Book
from payrisk.settings import DEFAULTS, Settings
from payrisk.sources.tables import Source


def warehouse_link_audit(
    spark: SparkSession, source: Source, settings: Settings = DEFAULTS
) -> DataFrame:
    """Report the count and value of order rows dropped from order history by broken foreign keys."""
    book = Book.open(spark, source, settings)
    tables = book.tables
    return quality.summarise_orphaned_orders(
        tables["order_items"], tables["buyers"], book.known_shops, tables["listings"]
    )


def repeated_item_inflation(
    spark: SparkSession, source: Source, settings: Settings = DEFAULTS
) -> DataFrame:
    """Measure how much repeated attempts and reloaded rows inflate each shop's order value and reattempt rate."""
    book = Book.open(spark, source, settings)
    return quality.measure_duplicate_inflation(
        book.line_outcomes, book.buyer_shops, book.policy
    )


def credit_amount_misreads(
    spark: SparkSession, source: Source, settings: Settings = DEFAULTS
) -> DataFrame:
    """Find shops whose outstanding balance and credit limit are wrong due to digits-only amount parsing."""
    book = Book.open(spark, source, settings)
    return what_if.credit_amount_misreads(
        book.tables["credit_ledger"], book.credit_decisions, book.policy
    )


def duplicate_cheque_entries(
    spark: SparkSession, source: Source, settings: Settings = DEFAULTS
) -> DataFrame:
    """Find duplicate cheque ledger entries and the value and bounces they add to a shop's totals."""
    ledger = Book.open(spark, source, settings).tables["cheque_ledger"]
    return quality.find_duplicate_cheques(
        cheques.filter_numbered_cheques(ledger, settings.policy)
    )


def visit_ledger_match(
    spark: SparkSession, source: Source, settings: Settings = DEFAULTS
) -> DataFrame:
    """Match cheques collected on visits to ledger entries, flagging unrecorded cheques."""
    tables = Book.open(spark, source, settings).tables
    collected = visits.cheques_taken(tables["store_visits"])
    return visits.match_to_ledger(
        collected,
        cheques.filter_numbered_cheques(tables["cheque_ledger"], settings.policy),
    )


def delivery_payment_match(
    spark: SparkSession, source: Source, settings: Settings = DEFAULTS
) -> DataFrame:
    """Reconcile daily delivered goods with recorded payments, including payments without a delivery."""
    book = Book.open(spark, source, settings)
    delivered_goods = payments.aggregate_delivered_goods(
        book.tables["order_items"],
        book.tables["listings"],
        book.tables["item_attempts"],
        book.buyer_shops,
    )
    return payments.match_payments(
        delivered_goods, book.cheques, book.collections, book.shops
    )


def unknown_ledger_ids(
    spark: SparkSession, source: Source, settings: Settings = DEFAULTS
) -> DataFrame:
    """Find ledger ids that match no shop, with their unattributed open bounces and the likely intended shop."""
    book = Book.open(spark, source, settings)
    return quality.unknown_ledger_ids(book.cheques, book.collections, book.known_shops)


def frequent_unmatched_reasons(
    spark: SparkSession, source: Source, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return the most frequent bounce reasons that match no pattern, as candidates for new patterns."""
    ledger = Book.open(spark, source, settings).tables["cheque_ledger"]
    return quality.frequent_unmatched_reasons(ledger, settings.policy)
