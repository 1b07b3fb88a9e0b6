"""Monetary decimal types and arithmetic helpers shared by the operators."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql import functions as F

MONEY_TYPE = "decimal(18,2)"
MONEY_TOTAL_TYPE = "decimal(28,2)"

# Floating-point error in a sum of doubles is far below this fraction of the sum of their absolute values.
_ROUNDING_TOLERANCE = 1e-12


def sum_money(amount: Column | str) -> Column:
    """Sum amounts exactly, returning 0 if there are no non-null values."""
    return F.coalesce(F.sum(amount), F.lit(0)).cast(MONEY_TOTAL_TYPE)


def sum_counts(count: Column | str) -> Column:
    """Sum partial counts, returning 0 if there are no non-null values."""
    return F.coalesce(F.sum(count), F.lit(0))


def sum_columns(columns: Iterable[str]) -> list[Column]:
    """Return a sum aggregate for each column, aliased to the original column name."""
    return [F.sum(name).alias(name) for name in columns]


def prorated_value(units: Column, line_amount: Column, quantity: Column) -> Column:
    """Prorate a line amount by ``units / quantity``, returning null if the quantity is zero."""
    return F.try_divide(units * line_amount.cast("double"), quantity)


def prorated_money(units: Column, line_amount: Column, quantity: Column) -> Column:
    """Prorate a line amount with exact decimal arithmetic, rounding half away from zero to cents."""
    cents = (line_amount * 100).cast("decimal(18,0)") * units.cast("decimal(10,0)")
    divisor = F.nullif(F.abs(quantity.cast("decimal(10,0)")), F.lit(0))
    # Subtract the remainder before dividing so that the division is exact.
    remainder = F.abs(cents) % divisor
    rounded = ((F.abs(cents) - remainder) / divisor).cast("decimal(28,0)") + (
        2 * remainder >= divisor
    ).cast("int")
    return (
        F.when((cents < 0) == (quantity < 0), rounded).otherwise(-rounded) / 100
    ).cast(MONEY_TOTAL_TYPE)


def snap_to_zero(total: Column, absolute_total: Column) -> Column:
    """Return ``total``, or exactly 0 if it is within floating-point tolerance of zero."""
    return F.when(F.abs(total) <= absolute_total * _ROUNDING_TOLERANCE, 0.0).otherwise(
        total
    )


def guarded_ratio(numerator: Column, denominator: Column) -> Column:
    """Divide as doubles, returning 0 if the denominator is 0. Otherwise, nulls propagate."""
    return F.when(denominator == 0, 0.0).otherwise(
        numerator.cast("double") / denominator
    )


def round_up_to_step(amount: Column, step: int) -> Column:
    """Round the amount up to the nearest multiple of ``step``."""
    return (F.ceil(amount / step) * step).cast(MONEY_TOTAL_TYPE)
