"""Queries over the manually entered ledgers, from field parsing to per-shop payment profiles."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from payrisk.functions import parsing
from payrisk.functions.bounces import bounce_label
from payrisk.operators import cheques, credit, quality
from payrisk.operators.joins import join_shop_metrics
from payrisk.plans.book import Book
from payrisk.settings import DEFAULTS, Settings
from payrisk.sources.tables import Source


def clean_amounts(
    spark: SparkSession, source: Source, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return each raw cheque amount with its parsed value."""
    ledger = Book.open(spark, source, settings).tables["cheque_ledger"]
    raw_col = F.col("amount")
    return ledger.select(
        "sheet_row", raw_col.alias("typed"), parsing.money(raw_col).alias("amount")
    )


def clean_digits(
    spark: SparkSession, source: Source, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return each raw replacement time with the number parsed from its digits."""
    ledger = Book.open(spark, source, settings).tables["cheque_ledger"]
    raw_col = F.col("replacement_days")
    return ledger.select(
        "sheet_row", raw_col.alias("typed"), parsing.digits(raw_col).alias("repldays")
    )


def clean_dates(
    spark: SparkSession, source: Source, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return each raw cheque date with its parsed value."""
    ledger = Book.open(spark, source, settings).tables["cheque_ledger"]
    raw_col = F.col("cheque_date")
    return ledger.select(
        "sheet_row", raw_col.alias("typed"), parsing.ledger_date(raw_col).alias("date")
    )


def ledger_dates(
    spark: SparkSession, source: Source, settings: Settings = DEFAULTS
) -> DataFrame:
    """Profile the date formats in both ledgers, flagging unparseable or ambiguous ones."""
    tables = Book.open(spark, source, settings).tables
    return quality.profile_date_formats(
        tables["cheque_ledger"], tables["credit_ledger"]
    )


def classify_bounce_reason(
    spark: SparkSession, source: Source, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return each raw bounce reason with its label."""
    ledger = Book.open(spark, source, settings).tables["cheque_ledger"]
    raw_col = F.col("bounce_reason")
    return ledger.select(
        "sheet_row",
        raw_col.alias("typed"),
        bounce_label(raw_col, settings.policy).alias("bouncereason"),
    )


def customer_fault_flag(
    spark: SparkSession, source: Source, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return each cheque's bounce label and customer-fault flag."""
    return Book.open(spark, source, settings).cheques.select(
        "sheet_row", "bid", "bouncereason", "custBounce"
    )


def bounce_reason_labels(
    spark: SparkSession, source: Source, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return the distinct raw bounce reasons with their frequency, label and customer-fault flag."""
    return cheques.summarise_bounce_reasons(
        Book.open(spark, source, settings).tables["cheque_ledger"], settings.policy
    )


def cheque_ledger_clean(
    spark: SparkSession, source: Source, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return the cheque ledger parsed into typed columns."""
    return Book.open(spark, source, settings).cheques


def cheque_totals(
    spark: SparkSession, source: Source, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return the count of dated cheques, value of all cheques and mean replacement time per ledger id."""
    totals = Book.open(spark, source, settings).cheque_totals
    return totals.select("bid", "totalChequesEver", "totalChequesValue", "avgRepayTime")


def cheque_outstanding(
    spark: SparkSession, source: Source, settings: Settings = DEFAULTS
) -> DataFrame:
    """Aggregate collected but uncleared cheques by ledger id."""
    return cheques.UNCLEARED.per_shop(Book.open(spark, source, settings).cheques)


def cheque_bounced_now(
    spark: SparkSession, source: Source, settings: Settings = DEFAULTS
) -> DataFrame:
    """Aggregate unpaid customer-fault cheque bounces by ledger id."""
    return cheques.BOUNCED_NOW.per_shop(Book.open(spark, source, settings).cheques)


def cheque_bounced_ever(
    spark: SparkSession, source: Source, settings: Settings = DEFAULTS
) -> DataFrame:
    """Aggregate all-time customer-fault cheque bounces by ledger id."""
    return cheques.BOUNCED_EVER.per_shop(Book.open(spark, source, settings).cheques)


def grandfather_max(
    spark: SparkSession, source: Source, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return each ledger id's largest good cheque from before limits were introduced."""
    return (
        Book.open(spark, source, settings)
        .cheque_totals.select("bid", "grandpaMax")
        .dropna()
    )


def cheque_profile(
    spark: SparkSession, source: Source, settings: Settings = DEFAULTS
) -> DataFrame:
    """Build the daily run's cheque stage: totals, open cheques, bounces and grandfathered maximum per shop."""
    book = Book.open(spark, source, settings)
    return cheques.build_profile(book.shops, book.cheque_totals)


def first_cheque_bounced(
    spark: SparkSession, source: Source, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return each shop's first cheque date, and 1 if it bounced a cheque of that date (null if no cheques)."""
    book = Book.open(spark, source, settings)
    return join_shop_metrics(
        book.shops.select("bid"), cheques.get_first_cheque_dates(book.cheques)
    ).drop("first_bounce")


def active_credit_flag(
    spark: SparkSession, source: Source, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return the ids that have an active credit account."""
    return Book.open(spark, source, settings).credit_terms.select("bid", "creditActive")


def active_credit_terms(
    spark: SparkSession, source: Source, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return the applicable credit terms, one row per id with an active account."""
    return Book.open(spark, source, settings).credit_terms


def credit_ledger_clean(
    spark: SparkSession, source: Source, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return the credit ledger parsed into typed columns."""
    return Book.open(spark, source, settings).collections


def credit_bounced_now(
    spark: SparkSession, source: Source, settings: Settings = DEFAULTS
) -> DataFrame:
    """Aggregate unpaid bounced credit collections by ledger id, regardless of fault."""
    return credit.BOUNCED_NOW.per_shop(Book.open(spark, source, settings).collections)


def credit_outstanding(
    spark: SparkSession, source: Source, settings: Settings = DEFAULTS
) -> DataFrame:
    """Aggregate uncleared credit collections by ledger id."""
    return credit.UNPAID.per_shop(Book.open(spark, source, settings).collections)


def credit_bounced_ever(
    spark: SparkSession, source: Source, settings: Settings = DEFAULTS
) -> DataFrame:
    """Aggregate all-time bounced credit collections by ledger id."""
    return credit.BOUNCED_EVER.per_shop(Book.open(spark, source, settings).collections)


def credit_usage(
    spark: SparkSession, source: Source, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return the collection count and value, and the mean days and attempts to repay, per ledger id."""
    totals = Book.open(spark, source, settings).credit_totals
    return totals.select(
        "bid", *credit.USED.columns, "creditAvgRepayDays", "creditAvgRepayAttempts"
    )


def credit_profile(
    spark: SparkSession, source: Source, settings: Settings = DEFAULTS
) -> DataFrame:
    """Build the daily run's credit stage: terms, debt, bounces and repayment metrics per shop."""
    book = Book.open(spark, source, settings)
    return credit.profile(book.shops, book.credit_terms, book.credit_totals)
