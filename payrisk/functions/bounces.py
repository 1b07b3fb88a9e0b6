"""Map free-text cheque bounce reasons to standard labels."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from payrisk.functions.parsing import as_typed
from payrisk.settings import Policy

NO_BOUNCE = "NA"


def match_bounce_label(text: Column, policy: Policy) -> Column:
    """Return the label of the first matching pattern, or null if none matches."""
    labels = (
        F.when(text.rlike(reason.pattern), reason.label)
        for reason in policy.bounce_reasons
    )
    return F.coalesce(*labels, F.lit(None).cast("string"))


def bounce_label(text: Column, policy: Policy) -> Column:
    """Return the matching label, falling back to the raw text. Null or empty text maps to ``NA``."""
    return F.when(as_typed(text) == "", NO_BOUNCE).otherwise(
        F.coalesce(match_bounce_label(text, policy), text)
    )


def customer_fault(text: Column, policy: Policy) -> Column:
    """Return 1 if the first matching bounce reason is the customer's fault, otherwise 0."""
    flags = (
        F.when(text.rlike(reason.pattern), int(reason.customer_fault))
        for reason in policy.bounce_reasons
    )
    return F.coalesce(F.when(as_typed(text) == "", 0), *flags, F.lit(0))
