"""Parsers for manually entered cells. Malformed values parse to null instead of failing the job."""

from __future__ import annotations

import string

from pyspark.sql import Column
from pyspark.sql import functions as F

from payrisk.functions.arithmetic import MONEY_TYPE, MONEY_TOTAL_TYPE

MONTHS = (
    "Jan",
    "Feb",
    "Mar",
    "Apr",
    "May",
    "Jun",
    "Jul",
    "Aug",
    "Sep",
    "Oct",
    "Nov",
    "Dec",
)

# The patterns end in \z because $ would also match before a trailing newline.
_NUMBER_PATTERN = r"^[+-]?(?:\d++(?:\.\d*+)?|\.\d++)\z"
_YEAR_PATTERN = r"(?!0000)\d{4}"
_TIME_PATTERN = r"(?:[01]?\d|2[0-3]):[0-5]?\d:[0-5]?\d"
_ISO_DATE_PATTERN = rf"^ *{_YEAR_PATTERN}-\d\d?-\d\d?(?: {_TIME_PATTERN})? *\z"
_SLASH_DATE_PATTERN = rf"^ *(\d\d?)/(\d\d?)/({_YEAR_PATTERN}) *\z"
_NAMED_MONTH_DATE_PATTERN = rf"^ *\d\d?-[A-Za-z]{{3}}-(?:{_YEAR_PATTERN}|\d\d) *\z"


def as_typed(cell: Column) -> Column:
    """Return the raw, untrimmed value, replacing null with an empty string."""
    return F.coalesce(cell, F.lit(""))


def ascii_lower(cell: Column) -> Column:
    """Lowercase ASCII letters, leaving all other characters unchanged."""
    return F.translate(cell, string.ascii_uppercase, string.ascii_lowercase)


def remove_commas(cell: Column) -> Column:
    """Remove commas (digit-group separators)."""
    return F.replace(cell, F.lit(","))


def money(cell: Column, decimal_type: str = MONEY_TYPE) -> Column:
    """Parse a signed decimal, ignoring commas and surrounding spaces, and round half up to cents."""
    number = F.trim(remove_commas(cell))
    return F.when(number.rlike(_NUMBER_PATTERN), number.try_cast(decimal_type))


def whole_number(cell: Column) -> Column:
    """Parse an integer formatted as an amount (``1,200`` or ``3.0``). Fractional values return null."""
    number = money(cell, MONEY_TOTAL_TYPE)
    return F.when(number == F.floor(number), number.try_cast("bigint"))


def digits(cell: Column, number_type: str = "bigint") -> Column:
    """Strip non-digits and cast to a number, defaulting to 0. For example, ``2-3 days`` becomes 23."""
    return F.concat(F.lit("0"), F.regexp_replace(as_typed(cell), r"\D+", "")).try_cast(
        number_type
    )


def ledger_date(cell: Column) -> Column:
    """Parse a ledger date, ignoring surrounding spaces.

    Supported formats are ``2017-3-9``, ``2017-03-09 8:05:00``, ``3/9/2017``, ``9-Mar-2017`` and
    ``09-Mar-17``. Slash-separated dates are parsed month-first, falling back to day-first if that is
    invalid. The result does not depend on the session's time zone or parser policy.
    """
    return (
        F.when(cell.rlike(_ISO_DATE_PATTERN), cell.try_cast("date"))
        .when(
            cell.rlike(_SLASH_DATE_PATTERN),
            F.coalesce(*_parse_slash_date_candidates(cell)),
        )
        .when(
            cell.rlike(_NAMED_MONTH_DATE_PATTERN), _parse_named_month_date(F.trim(cell))
        )
    )


def is_ambiguous_date(cell: Column) -> Column:
    """Check whether month-first and day-first parsing produce two different valid dates."""
    month_first, day_first = _parse_slash_date_candidates(cell)
    return F.coalesce(
        cell.rlike(_SLASH_DATE_PATTERN) & (month_first != day_first), F.lit(False)
    )


def _parse_slash_date_candidates(text: Column) -> tuple[Column, Column]:
    month_first = F.regexp_replace(text, _SLASH_DATE_PATTERN, "$3-$1-$2").try_cast(
        "date"
    )
    day_first = F.regexp_replace(text, _SLASH_DATE_PATTERN, "$3-$2-$1").try_cast("date")
    return month_first, day_first


def _parse_named_month_date(text: Column) -> Column:
    day = F.substring_index(text, "-", 1)
    month_name = F.substring(F.substring_index(text, "-", 2), -3, 3)
    month = F.find_in_set(F.initcap(month_name), F.lit(",".join(MONTHS)))
    year = F.lpad(F.substring_index(text, "-", -1), 4, "20")
    return F.concat_ws("-", year, month, day).try_cast("date")


def cheque_number(cell: Column) -> Column:
    """Strip non-digits and leading zeros (``#004217`` becomes ``4217``). Return null if nothing remains."""
    return F.nullif(F.regexp_replace(cell, r"^[^1-9]+|\D+", ""), F.lit(""))


def phone_digits(cell: Column) -> Column:
    """Normalise a phone number to digits only. Blanks and all-zero placeholders return null."""
    return F.when(cell.rlike("[1-9]"), F.regexp_replace(cell, r"\D+", ""))


def repaired_shop_id(cell: Column) -> Column:
    """Normalise a shop id on a best-effort basis: ``b12``, ``B-12`` and ``12`` all become ``B12``."""
    cleaned_id = F.upper(F.regexp_replace(cell, "[^A-Za-z0-9]+", ""))
    return F.regexp_replace(cleaned_id, r"^(?=\d)", "B")
