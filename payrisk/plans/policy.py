"""Queries that evaluate the current policy and the impact of alternative rules or thresholds."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from payrisk.operators import calls, cheques, trends, what_if
from payrisk.operators.joins import filter_to_cohort
from payrisk.plans.book import Book
from payrisk.settings import BOUNCE_REASONS, DEFAULTS, BounceReason, Settings
from payrisk.sources.tables import Source

# The current reasons plus three customer-fault patterns, all matched case-insensitively.
PROPOSED_REASONS = tuple(
    reason._replace(pattern=f"(?i){reason.pattern}")
    for reason in (
        *BOUNCE_REASONS,
        BounceReason("Account Closed", "closed", True),
        BounceReason("Payment Stopped", "stopped", True),
        BounceReason("Insufficient Funds", "no funds", True),
    )
)


def policy_switch_impact(
    spark: SparkSession, source: Source, settings: Settings = DEFAULTS
) -> DataFrame:
    """Measure the impact of switching from the live cheque rule to the alternative, by business type."""
    book = Book.open(spark, source, settings)
    recent_cheques = cheques.filter_recent(book.cheques, settings)
    return what_if.compute_policy_switch_impact(
        book.limit_inputs, book.shops, recent_cheques, book.policy
    )


def policy_threshold_sweep(
    spark: SparkSession, source: Source, settings: Settings = DEFAULTS
) -> DataFrame:
    """Compute the number of cheque-eligible shops and their limits for each threshold combination."""
    return what_if.sweep_thresholds(
        Book.open(spark, source, settings).limit_inputs, settings.policy
    )


def bounce_rule_impact(
    spark: SparkSession,
    source: Source,
    settings: Settings = DEFAULTS,
    reasons: Sequence[BounceReason] = PROPOSED_REASONS,
) -> DataFrame:
    """Find shops whose bounces, decisions and limits would change under the given bounce reasons."""
    book = Book.open(spark, source, settings)
    proposed = settings.with_policy(bounce_reasons=tuple(reasons))
    return what_if.bounce_rule_impact(
        book.tables["cheque_ledger"], book.limits, book.policy, proposed.policy
    )


def cheque_limit_backtest(
    spark: SparkSession, source: Source, settings: Settings = DEFAULTS
) -> DataFrame:
    """Backtest each historical cheque against its shop's point-in-time limit."""
    book = Book.open(spark, source, settings)
    return what_if.backtest_limits(
        book.cheques, book.order_days, book.shops, book.policy
    )


def cheque_amount_quantiles(
    spark: SparkSession, source: Source, settings: Settings = DEFAULTS
) -> DataFrame:
    """Estimate cheque amount quantiles per business type and month, for comparison with the fixed limits."""
    book = Book.open(spark, source, settings)
    return trends.estimate_amount_quantiles(book.cheques, book.shops)


def corrected_call_list(
    spark: SparkSession, source: Source, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return the call list with its three known issues corrected, alongside the original decision."""
    book = Book.open(spark, source, settings)
    return calls.corrected_call_list(book.deliveries, book.limits, book.policy)


def rolling_reattempt_rate(
    spark: SparkSession, source: Source, settings: Settings = DEFAULTS
) -> DataFrame:
    """Compute each shop's trailing-period reattempt rate. The alternative rule uses the all-time rate."""
    book = Book.open(spark, source, settings)
    attempts = book.tables["item_attempts"]
    return trends.rolling_reattempt_rate(
        book.order_lines, attempts, book.buyer_shops, settings
    )


def whitelist_review(
    spark: SparkSession, source: Source, settings: Settings = DEFAULTS
) -> DataFrame:
    """Report what each whitelisted shop is granted solely because of the whitelist."""
    return what_if.whitelist_review(
        Book.open(spark, source, settings).limits, settings.policy
    )


def cheques_above_credit_limit(
    spark: SparkSession, source: Source, settings: Settings = DEFAULTS
) -> DataFrame:
    """Check whether shops with active credit still pay by cheque because their credit limit is too low."""
    book = Book.open(spark, source, settings)
    terms = filter_to_cohort(book.credit_terms, book.shops)
    return what_if.cheques_above_credit_limit(
        cheques.filter_recent(book.cheques, settings), terms, book.policy
    )
