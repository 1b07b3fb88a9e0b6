"""Report formatting for flags, tags, products and dates."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from payrisk.settings import Policy

YES, NO = "yes", "no"
WHITELISTED = "WL"
BLACKLISTED = "BL"
UNLISTED = "NONE"
# Placeholder for null strings in the limits table.
TEXT_FILLER = "0"


def to_yes_no(condition: Column) -> Column:
    """Return ``yes`` if the condition is true and ``no`` if it is false or null."""
    return F.when(condition, YES).otherwise(NO)


def is_yes(flag_col: str) -> Column:
    """Check whether the named column equals ``yes``."""
    return F.col(flag_col) == YES


def format_export_flag(flag_col: str) -> Column:
    """Format a yes/no column as ``TRUE``/``FALSE`` for the supply-chain system."""
    return F.when(is_yes(flag_col), "TRUE").otherwise("FALSE")


def format_provider_code(product: Column, policy: Policy) -> Column:
    """Map a credit product to its supply-chain provider code, e.g. ``Lender-PDC`` to ``LENDER_PDC``.

    The missing-product placeholder maps to an empty string. Products not in the policy pass through unchanged.
    """
    is_known = product.isin(policy.cash_product, policy.post_dated_product)
    code = F.upper(F.translate(product, "-", "_"))
    return F.when(is_known, code).when(product == TEXT_FILLER, "").otherwise(product)


def format_date_label(report_date: Column, padded: bool = True) -> Column:
    """Format a date as a report label: ``Nov_07_2017``, or ``Nov_7_2017`` without zero padding."""
    return F.date_format(report_date, "MMM_dd_yyyy" if padded else "MMM_d_yyyy")
