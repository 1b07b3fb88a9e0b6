"""Daily decision queries: individual rule results, the limits table, the call list and reports."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from payrisk.functions import arithmetic, rules
from payrisk.functions.labels import to_yes_no
from payrisk.operators import calls, credit, limits, release, views
from payrisk.plans.book import Book
from payrisk.settings import DEFAULTS, Settings
from payrisk.sources.tables import Source


def zero_fill(
    spark: SparkSession, source: Source, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return the credit profile used by the rules, with numeric and string nulls filled with 0."""
    book = Book.open(spark, source, settings)
    return limits.zero_fill(
        credit.profile(book.shops, book.credit_terms, book.credit_totals)
    )


def limit_inputs(
    spark: SparkSession, source: Source, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return each shop's rule inputs, before any rule is applied."""
    return Book.open(spark, source, settings).limit_inputs


def bounced_outstanding(
    spark: SparkSession, source: Source, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return each shop's unpaid bounce counts: cheque, credit and total."""
    decisions = Book.open(spark, source, settings).credit_decisions
    return decisions.select(
        "bid", "currBouncedCount", "currCreditBouncedCount", "totalBouncedOutstanding"
    )


def deliver_gate(
    spark: SparkSession, source: Source, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return each shop's delivery eligibility for today."""
    return Book.open(spark, source, settings).credit_decisions.select("bid", "deliver")


def cheque_eligibility_v0(
    spark: SparkSession, source: Source, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return each shop's cheque eligibility under the production rule (v0)."""
    book = Book.open(spark, source, settings.with_policy(cheque_version="v0"))
    return book.standing.select(
        "bid", to_yes_no(rules.may_pay_by_cheque(book.policy)).alias("takeCheque")
    )


def cheque_eligibility_v1(
    spark: SparkSession, source: Source, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return each shop's cheque eligibility under the alternative rule (v1)."""
    return daily_limits(
        spark, source, settings.with_policy(cheque_version="v1")
    ).select("bid", "takeCheque")


def round_up_to_step(
    spark: SparkSession, source: Source, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return each id's largest cheque predating limits, and that amount rounded up to the grandfather step."""
    book = Book.open(spark, source, settings)
    rounded_max = arithmetic.round_up_to_step(
        F.col("grandpaMax"), book.policy.grandfather_step
    )
    return book.cheque_totals.select(
        "bid", "grandpaMax", rounded_max.alias("rounded_max")
    ).dropna()


def cheque_limit(
    spark: SparkSession, source: Source, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return each shop's cheque limit for today, with the inputs it is derived from."""
    decisions = daily_limits(spark, source, settings)
    return decisions.select(
        "bid", "takeCheque", "grandpaMax", "order_dates", "maxChequeAmountToday"
    )


def cash_credit_limit(
    spark: SparkSession, source: Source, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return each shop's credit product and transaction limit, which is fixed for the cash product."""
    decisions = Book.open(spark, source, settings).credit_decisions
    return decisions.select("bid", "creditProduct", "creditTransactionLimit")


def credit_eligibility(
    spark: SparkSession, source: Source, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return each shop's credit eligibility for today."""
    return Book.open(spark, source, settings).credit_decisions.select(
        "bid", "creditActive", "takeCredit"
    )


def credit_limit(
    spark: SparkSession, source: Source, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return each shop's credit limit for today, with the inputs it is derived from."""
    return Book.open(spark, source, settings).credit_decisions.select(
        "bid",
        "takeCredit",
        "creditTransactionLimit",
        "creditOverallLimit",
        "currCreditOutsValue",
        "credit_limit_today",
    )


def daily_limits(
    spark: SparkSession, source: Source, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return today's delivery, cheque and credit decisions and limits for every shop."""
    return Book.open(spark, source, settings).limits


def cheque_limits_v1(
    spark: SparkSession, source: Source, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return the cheque decisions from ``daily_limits`` with the alternative rule (v1) enabled."""
    return daily_limits(
        spark, source, settings.with_policy(cheque_version="v1")
    ).select(
        "bid",
        "exceptions",
        "deliver",
        "creditActive",
        "reattempt_pct",
        rules.lifetime_bounces().alias("totalEverBounced"),
        "takeCheque",
        "maxChequeAmountToday",
    )


def delivery_limit_join(
    spark: SparkSession, source: Source, settings: Settings = DEFAULTS
) -> DataFrame:
    """Left join today's deliveries to shop limits and add unset call-tracking columns."""
    book = Book.open(spark, source, settings)
    return calls.with_call_tracking(calls.with_limits(book.deliveries, book.limits))


def call_reason(
    spark: SparkSession, source: Source, settings: Settings = DEFAULTS
) -> DataFrame:
    """Classify all of today's deliveries by call reason, including those that need no call."""
    return calls.with_call_reason(
        delivery_limit_join(spark, source, settings), settings.policy
    )


def call_list(
    spark: SparkSession, source: Source, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return today's deliveries that are blocked or reach a limit, with the reason to call the shop."""
    return Book.open(spark, source, settings).calls


def credit_item_release(
    spark: SparkSession, source: Source, settings: Settings = DEFAULTS
) -> DataFrame:
    """Determine which of today's order lines fit each shop's credit limit, to offer a partial delivery."""
    book = Book.open(spark, source, settings)
    return release.release_on_credit(
        book.due_lines(), book.real_buyers, book.credit_decisions
    )


def support_view(
    spark: SparkSession, source: Source, settings: Settings = DEFAULTS
) -> DataFrame:
    """Build the support team's daily report."""
    return views.support_view(daily_limits(spark, source, settings))


def recode_export_values(
    spark: SparkSession, source: Source, settings: Settings = DEFAULTS
) -> DataFrame:
    """Map each shop's payment flags and credit product to the supply-chain system's codes."""
    encoded_limits = views.to_export_codes(
        daily_limits(spark, source, settings), settings.policy
    )
    return encoded_limits.select("bid", "takeCheque", "takeCredit", "creditProduct")


def supply_chain_view(
    spark: SparkSession, source: Source, settings: Settings = DEFAULTS
) -> DataFrame:
    """Build the daily export for the supply-chain system."""
    return views.supply_chain_view(
        daily_limits(spark, source, settings), settings.policy
    )


def legacy_view(
    spark: SparkSession, source: Source, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return today's limits in the legacy report layout."""
    return views.to_legacy_layout(daily_limits(spark, source, settings))
