"""Projections of the limits table for downstream reports and exports."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from payrisk.functions.labels import format_export_flag, format_provider_code
from payrisk.settings import Policy

# The columns of the support team's report, in order.
SUPPORT_LAYOUT = (
    "bid",
    "storename",
    "exceptions",
    "deliver",
    "takeCheque",
    "maxChequeAmountToday",
    "maxChequeAmountAccepted",
    "currBouncedCount",
    "currBouncedValue",
    "paidPenalty",
    "totalChequesEver",
    "totalChequesValue",
    "everBouncedCount",
    "everBouncedValue",
    "takeCredit",
    "creditProduct",
    "credit_limit_today",
    "currCreditBouncedCount",
    "currCreditBouncedValue",
    "currCreditOutsCount",
    "currCreditOutsValue",
    "creditTransactionLimit",
    "creditOverallLimit",
    "creditEverBouncedCount",
    "creditEverBouncedValue",
    "creditEverUseCount",
    "creditEverUseValue",
)

# Maps each supply-chain import header to its source column in the limits table.
SUPPLY_CHAIN_LAYOUT = {
    "BusinessId": "bid",
    "Business Name": "storename",
    "chequeProfileId": None,
    "creditProfileId": None,
    "eligibleForCheque": "takeCheque",
    "currentChequeLimit": "maxChequeAmountToday",
    "maxChequeLimit": "maxChequeAmountToday",
    "outstandingBouncedCheques": "currOutsCount",
    "outstandingBouncedChequesAmount": "currOutsValue",
    "totalBouncedCheques": "everBouncedCount",
    "eligibleForCredit": "takeCredit",
    "creditProvider": "creditProduct",
    "currentCreditLimit": "credit_limit_today",
    "totalCreditLimit": "creditOverallLimit",
    "creditTransactionLimit": "creditTransactionLimit",
    "bouncedPDC": "currCreditBouncedCount",
    "outstandingPDC": "currCreditOutsCount",
    "outstandingPDCAmount": "currCreditOutsValue",
    "cheque_createdTime": None,
    "cheque_lastUpdatedTime": None,
    "cheque_lastUpdatedBy": None,
    "credit_createdTime": None,
    "credit_lastUpdatedTime": None,
    "credit_lastUpdatedBy": None,
}
_BOUNCED_AS_OUTSTANDING = {
    "outstandingBouncedCheques": "currBouncedCount",
    "outstandingBouncedChequesAmount": "currBouncedValue",
}

# Maps each legacy report header to its source column in the audit dump.
LEGACY_LAYOUT = {
    "bid": "bid",
    "storename": "storename",
    "note": "exceptions",
    "deliver": "deliver",
    "takecheck": "takeCheque",
    "maxcheckamountaccepted_today": "maxChequeAmountToday",
    "maxcheckamountaccepted": "maxChequeAmountAccepted",
    "bounced_check_outstanding": "currBouncedCount",
    "bounced_check_outstanding_amount": "currBouncedValue",
    "total_everbounced": "everBouncedCount",
    "cum_bounce_amount": "everBouncedValue",
    "hasclearedbounce": "paidPenalty",
    "remainingtoclear": None,
    "take_credit": "takeCredit",
    "credit_product": "creditProduct",
    "credit_limit_today": "credit_limit_today",
    "pdc_bounced_cheques": "currCreditBouncedCount",
    "pdc_oustanding_count": "currCreditOutsCount",
    "pdc_oustanding_amount": "currCreditOutsValue",
    "overall_credit_limit_available": None,
    "credit_transaction_limit": "creditTransactionLimit",
    "credit_overall_limit": "creditOverallLimit",
    "oldbid": None,
}


def audit_dump(limits: DataFrame) -> DataFrame:
    """Return the full limits table with the two report-only columns added."""
    return limits.withColumns(
        {
            "maxChequeAmountAccepted": F.col("maxChequeAmountToday"),
            "paidPenalty": F.lit("NoPenaltyData"),
        }
    )


def support_view(limits: DataFrame) -> DataFrame:
    """Select each shop's decisions, limits, bounces and payment history for the support team."""
    return audit_dump(limits).select(*SUPPORT_LAYOUT)


def supply_chain_view(limits: DataFrame, policy: Policy) -> DataFrame:
    """Project the limits to the supply-chain import schema, with flags and products encoded.

    Despite their names, the two ``outstandingBouncedCheques`` columns hold uncleared cheques, unless
    the policy sets ``export_bounced_as_outstanding``.
    """
    layout = SUPPLY_CHAIN_LAYOUT | (
        _BOUNCED_AS_OUTSTANDING if policy.export_bounced_as_outstanding else {}
    )
    return to_export_codes(limits, policy).select(*_layout_columns(layout, filler=""))


def to_export_codes(limits: DataFrame, policy: Policy) -> DataFrame:
    """Map the two payment flags and the credit product to the supply-chain system's codes."""
    flags = {flag: format_export_flag(flag) for flag in ("takeCheque", "takeCredit")}
    return limits.withColumns(
        flags | {"creditProduct": format_provider_code(F.col("creditProduct"), policy)}
    )


def to_legacy_layout(limits: DataFrame, *extra_cols: Column) -> DataFrame:
    """Project today's limits to the legacy report layout, appending any ``extra_cols`` expressions."""
    return audit_dump(limits).select(
        *_layout_columns(LEGACY_LAYOUT, filler="Removed"), *extra_cols
    )


def _layout_columns(layout: Mapping[str, str | None], filler: str) -> list[Column]:
    return [
        (F.col(source) if source else F.lit(filler)).alias(header)
        for header, source in layout.items()
    ]
