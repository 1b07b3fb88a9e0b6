"""Parse the legacy system's reports into typed rows."""

from __future__ import annotations

from functools import partial

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from payrisk.functions.arithmetic import MONEY_TOTAL_TYPE
from payrisk.functions.labels import to_yes_no
from payrisk.functions.parsing import as_typed, money, whole_number
from payrisk.operators.views import LEGACY_LAYOUT

_parse_large_money = partial(money, decimal_type=MONEY_TOTAL_TYPE)


def deliver_flag(cell: Column) -> Column:
    """Map the legacy code ``no - call CD`` to ``no`` and everything else, including a plain ``no``, to ``yes``."""
    return to_yes_no(~cell.eqNullSafe("no - call CD"))


def credit_flag(cell: Column) -> Column:
    """Return ``no`` if the cell parses as 0, otherwise ``yes``."""
    return to_yes_no(~money(cell).eqNullSafe(0))


# Parsers for the columns that are not plain text.
_COLUMN_PARSERS = {
    "deliver": deliver_flag,
    "maxcheckamountaccepted_today": _parse_large_money,
    "maxcheckamountaccepted": _parse_large_money,
    "bounced_check_outstanding": whole_number,
    "bounced_check_outstanding_amount": _parse_large_money,
    "total_everbounced": whole_number,
    "cum_bounce_amount": _parse_large_money,
    "take_credit": credit_flag,
    "credit_limit_today": _parse_large_money,
    "pdc_bounced_cheques": whole_number,
    "pdc_oustanding_count": whole_number,
    "pdc_oustanding_amount": _parse_large_money,
    "credit_transaction_limit": money,
    "credit_overall_limit": money,
}


def clean_reports(reports: DataFrame) -> DataFrame:
    """Deduplicate by report date and shop, keeping the entire last row, and parse its columns."""
    dedup_window = Window.partitionBy("report_date", "bid").orderBy(F.desc("sheet_row"))
    latest = (
        reports.filter(F.col("bid") != "")
        .withColumn("recency", F.row_number().over(dedup_window))
        .filter(F.col("recency") == 1)
    )
    columns = (
        _COLUMN_PARSERS.get(name, as_typed)(F.col(name)).alias(name)
        for name in LEGACY_LAYOUT
        if name != "bid"
    )
    return latest.select("report_date", "bid", *columns)
