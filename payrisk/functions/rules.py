"""Payment policy rules as column expressions over the limits table.

The rules assume that nulls in their numeric inputs have already been filled.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from payrisk.functions.arithmetic import MONEY_TYPE, MONEY_TOTAL_TYPE, round_up_to_step
from payrisk.functions.labels import BLACKLISTED, WHITELISTED, is_yes
from payrisk.settings import Policy

NO_CALL = "Call Not Required"


def open_bounces() -> Column:
    """Return the number of bounced cheques and credit collections that are still unpaid."""
    return F.col("currBouncedCount") + F.col("currCreditBouncedCount")


def lifetime_bounces() -> Column:
    """Return the all-time number of bounced cheques and credit collections, including repaid ones."""
    return F.col("everBouncedCount") + F.col("creditEverBouncedCount")


def may_deliver() -> Column:
    """Check delivery eligibility. Any unpaid bounce blocks deliveries, even for whitelisted shops."""
    return open_bounces() == 0


def _is_whitelisted() -> Column:
    return F.col("exceptions") == WHITELISTED


def _is_in_good_standing(policy: Policy) -> Column:
    within_bounce_limit = lifetime_bounces() <= policy.tolerated_total_bounces
    return (F.col("exceptions") != BLACKLISTED) & may_deliver() & within_bounce_limit


def may_pay_by_cheque(policy: Policy) -> Column:
    """Check cheque eligibility under ``policy.cheque_version``.

    ``v0`` rejects shops with repeated cheque bounces. ``v1`` instead rejects shops with a high
    delivery reattempt rate. It also rejects shops with active credit, even if they are whitelisted.
    """
    if policy.cheque_version == "v0":
        is_reliable = F.col("everBouncedCount") < policy.barring_cheque_bounces
        return _is_whitelisted() | (_is_in_good_standing(policy) & is_reliable)
    is_reliable = F.col("reattempt_pct") <= policy.tolerated_reattempt_rate
    return ~is_yes("creditActive") & (
        _is_whitelisted() | (_is_in_good_standing(policy) & is_reliable)
    )


def cheque_limit(
    is_eligible: Column,
    grandfathered_amount: Column,
    order_days: Column,
    policy: Policy,
) -> Column:
    """Compute the maximum accepted cheque amount. Uncleared cheques do not reduce it."""
    return (
        F.when(~is_eligible, 0)
        .when(
            grandfathered_amount > policy.standard_cheque_limit,
            round_up_to_step(grandfathered_amount, policy.grandfather_step),
        )
        .when(order_days > policy.new_shop_order_days, policy.standard_cheque_limit)
        .otherwise(policy.new_shop_cheque_limit)
        .cast(MONEY_TOTAL_TYPE)
    )


def may_use_credit(policy: Policy) -> Column:
    """Check credit eligibility. An active account is required; whitelisted shops bypass all other checks."""
    return is_yes("creditActive") & (_is_whitelisted() | _is_in_good_standing(policy))


def transaction_limit(policy: Policy) -> Column:
    """Return the per-transaction credit limit. The cash product's fixed limit overrides even a lower account limit."""
    is_cash = F.col("creditProduct") == policy.cash_product
    return (
        F.when(is_cash, policy.cash_transaction_limit)
        .otherwise(F.col("creditTransactionLimit"))
        .cast(MONEY_TYPE)
    )


def credit_limit(is_eligible: Column, debt: Column, policy: Policy) -> Column:
    """Compute today's available credit. It is negative for overdrawn shops unless ``floor_credit_limit`` is set."""
    available_credit = F.least(
        F.col("creditTransactionLimit"), F.col("creditOverallLimit") - debt
    )
    if policy.floor_credit_limit:
        available_credit = F.greatest(available_credit, F.lit(0))
    return F.when(is_eligible, available_credit).otherwise(0).cast(MONEY_TOTAL_TYPE)


def call_reason(policy: Policy) -> Column:
    """Return the reason support must call about a delivery worth ``order_value``.

    A limit triggers a call when the value meets or exceeds it and the shop regularly uses that payment
    method. For shops that regularly use both, the combined limit is twice the credit limit, or the sum
    of both limits if ``add_cheque_and_credit_limits`` is set. Null values or limits do not trigger a call.
    """
    value = F.col("order_value").try_cast("decimal(38,2)")
    max_cheque = F.col("maxChequeAmountToday")
    max_credit = F.col("credit_limit_today")
    combined_limit = max_credit + (
        max_cheque if policy.add_cheque_and_credit_limits else max_credit
    )

    cheque_count = F.col("totalChequesEver")
    is_early_cheque_user = (cheque_count >= policy.early_cheques) & (
        F.col("order_dates") <= policy.early_order_days
    )
    is_cheque_user = (cheque_count >= policy.regular_cheques) | is_early_cheque_user
    is_credit_user = is_yes("creditActive") & (
        F.col("creditEverUseCount") >= policy.regular_credit_uses
    )
    return (
        F.when(~is_yes("deliver"), "Bounced Cheques Outstanding")
        .when(
            is_cheque_user & is_credit_user & (value >= combined_limit),
            "Credit and Cheque Limits Insufficient",
        )
        .when(is_cheque_user & (value >= max_cheque), "Cheque Limit Insufficient")
        .when(is_credit_user & (value >= max_credit), "Credit Limit Insufficient")
        .otherwise(NO_CALL)
    )
