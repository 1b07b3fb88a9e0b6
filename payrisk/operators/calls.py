"""Identify deliveries that require a support call to the shop before dispatch."""

from __future__ import annotations

from dataclasses import replace

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from payrisk.functions import rules
from payrisk.functions.labels import is_yes, to_yes_no
from payrisk.operators.joins import lookup_join
from payrisk.settings import Policy

CALL_LIMIT_COLUMNS = (
    "deliver",
    "takeCheque",
    "maxChequeAmountToday",
    "takeCredit",
    "credit_limit_today",
    "currBouncedCount",
    "currBouncedValue",
    "currCreditBouncedCount",
    "currCreditBouncedValue",
    "creditActive",
    "creditProduct",
    "creditEverUseCount",
    "totalChequesEver",
    "exceptions",
    "order_dates",
)
# Left blank for the support agent to fill in.
CALL_LOG_COLUMNS = ("cdName", "calledTimestamp", "custResponse")


def with_limits(
    deliveries: DataFrame, limits: DataFrame, how: str = "left"
) -> DataFrame:
    """Join each delivery to its shop's limits and payment history."""
    return lookup_join(
        deliveries, limits.select("bid", *CALL_LIMIT_COLUMNS), ["bid"], how
    )


def with_call_tracking(deliveries: DataFrame) -> DataFrame:
    """Add the call decision and call log columns as nulls, to be populated by ``with_call_reason``."""
    null_string = F.lit(None).cast("string")
    return deliveries.withColumns(
        dict.fromkeys(("callRequired", "callReason", *CALL_LOG_COLUMNS), null_string)
    )


def with_call_reason(deliveries: DataFrame, policy: Policy) -> DataFrame:
    """Add ``callRequired``, ``callReason`` and blank call log columns to deliveries already joined to limits."""
    reason = rules.call_reason(policy)
    decision_cols = {
        "callRequired": to_yes_no(reason != rules.NO_CALL),
        "callReason": reason,
    }
    return deliveries.withColumns(
        decision_cols | dict.fromkeys(CALL_LOG_COLUMNS, F.lit(""))
    )


def call_list(deliveries: DataFrame, limits: DataFrame, policy: Policy) -> DataFrame:
    """Return deliveries that are blocked or reach a limit, checking each independently against the full limits."""
    return with_call_reason(with_limits(deliveries, limits, "inner"), policy).filter(
        is_yes("callRequired")
    )


def corrected_call_list(
    deliveries: DataFrame, limits: DataFrame, policy: Policy
) -> DataFrame:
    """Return each flagged shop's call reason under corrected rules, and whether the original policy flags it.

    The corrected rules sum a shop's deliveries across its phone numbers, clamp a negative credit
    limit to 0, and check shops that pay by both cheque and credit against the sum of the two limits.
    """
    per_shop = deliveries.groupBy("bid").agg(
        F.max("order_value").alias("order_value"),
        F.sum("order_value").alias("total_value"),
    )
    # At least one of a shop's phone numbers needs a call if and only if its largest delivery does.
    originally_flagged = rules.call_reason(policy) != rules.NO_CALL
    corrections = {
        "order_value": F.col("total_value"),
        "credit_limit_today": F.greatest("credit_limit_today", F.lit(0)),
    }
    return (
        with_limits(per_shop, limits, "inner")
        .withColumn("called_before", originally_flagged)
        .withColumns(corrections)
        .select(
            "bid",
            "order_value",
            "maxChequeAmountToday",
            "credit_limit_today",
            rules.call_reason(replace(policy, add_cheque_and_credit_limits=True)).alias(
                "callReason"
            ),
            "called_before",
        )
        .filter(F.col("called_before") | (F.col("callReason") != rules.NO_CALL))
    )
