"""Tests for parsing manually entered spreadsheet values."""

from datetime import date
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from payrisk import Policy
from payrisk.functions import parsing
from payrisk.functions.bounces import bounce_label, customer_fault
from tests.sessions import configured

DATES = {
    "2017-03-09": date(2017, 3, 9),
    " 2017-3-9 ": date(2017, 3, 9),
    "2017-03-09 8:05:00": date(2017, 3, 9),
    "2011-12-30 23:59:59": date(2011, 12, 30),
    "3/4/2017": date(2017, 3, 4),
    "13/4/2017": date(2017, 4, 13),
    "9-MAR-2017": date(2017, 3, 9),
    "09-mar-99": date(2099, 3, 9),
    "29-Feb-16": date(2016, 2, 29),
    "1582-10-10": date(1582, 10, 10),
    **dict.fromkeys(
        [
            None,
            "",
            "42990",
            "14.09.17",
            "3/4/17",
            "2017-03",
            "2017-03-09\n",
            "0000-01-01",
        ]
    ),
    **dict.fromkeys(
        ["29-Feb-17", "9-March-2017", "9-Mrz-2017", "13/13/2017", "2017-03-09 24:00:00"]
    ),
}


def assert_parses(spark, parser, expected):
    input_df = spark.createDataFrame([(raw,) for raw in expected], "cell string")
    assert dict(input_df.select("cell", parser(F.col("cell"))).collect()) == expected


def test_money_preserves_sign_and_decimals(spark):
    valid_cases = {
        "1,23,456": "123456",
        " 1,234.50 ": "1234.50",
        "-3": "-3",
        "+.5": "0.50",
        "7.": "7",
        "0.005": "0.01",
        "-0.005": "-0.01",
        "0.00499999999999999999999999999999999999999999": "0",
        "9999999999999999.99": "9999999999999999.99",
    }
    invalid_inputs = [
        None,
        "",
        " ",
        ".",
        "NaN",
        "1e3",
        "Rs 40",
        "40/-",
        "40\n",
        "\t40",
        "٤٠",
        "9999999999999999.995",
    ]
    expected = {
        raw: Decimal(amount) for raw, amount in valid_cases.items()
    } | dict.fromkeys(invalid_inputs)
    assert_parses(spark, parsing.money, expected)


def test_digits_strips_non_digit_characters(spark):
    expected = {
        None: 0,
        "": 0,
        "same day": 0,
        "-3": 3,
        "2-3 days": 23,
        "1,234.50": 123450,
        "٣": 0,
    }
    assert_parses(
        spark,
        parsing.digits,
        expected | {"0" * 40 + "7": 7, str(2**63 - 1): 2**63 - 1, str(2**63): None},
    )


def test_whole_number_rejects_fractions(spark):
    assert_parses(
        spark,
        parsing.whole_number,
        {"1,200": 1200, "-3.0": -3, "2.5": None, "#N/A": None, "9" * 20: None},
    )


@pytest.mark.parametrize(
    "config",
    [
        {},
        {"spark.sql.session.timeZone": "Pacific/Apia"},
        {
            "spark.sql.legacy.timeParserPolicy": "LEGACY",
            "spark.sql.ansi.enabled": "false",
        },
    ],
)
def test_date_parsing_is_independent_of_session_config(spark, config):
    with configured(spark, config):
        assert_parses(spark, parsing.ledger_date, DATES)


def test_only_slash_dates_with_two_distinct_parses_are_ambiguous(spark):
    unambiguous_cases = dict.fromkeys(
        [None, "4/4/2017", "13/4/2017", "4/13/2017", "2017-03-04"], False
    )
    assert_parses(
        spark, parsing.is_ambiguous_date, unambiguous_cases | {" 03/4/2017": True}
    )


def test_identifiers_are_normalised(spark):
    assert_parses(
        spark,
        parsing.cheque_number,
        {"#004217": "4217", "0-0 40 0": "400", "000": None, "cash": None},
    )
    assert_parses(
        spark,
        parsing.phone_digits,
        {"(0555) 01-00": "05550100", "000": None, "n/a": None},
    )
    assert_parses(
        spark,
        parsing.repaired_shop_id,
        {"b12": "B12", "B-12 ": "B12", "12": "B12", "ß": "", "x1": "X1"},
    )


def test_bounce_label_uses_first_matching_pattern(spark):
    expected = {
        None: ("NA", 0),
        "": ("NA", 0),
        " ": (" ", 0),
        "funds insufficient": ("Insufficient Funds", 1),
        "insufficient amount": ("Insufficient Funds", 1),
        "INSUFFICIENT FUNDS": ("INSUFFICIENT FUNDS", 0),
        "No connectivity": ("Connectivity", 0),
        "Others, see signature": ("Other Reasons", 0),
        "Drawers signature differs": ("Signature Mismatch", 1),
        "amount EXCEEDS limit": ("Exceeds Arrangement", 1),
        "Amount in words": ("Words_Figures Differ", 0),
        "mandate blocked": ("Wrong Date", 0),
        "Account blocked": ("Customer Blocked", 1),
        "Refer to drawer": ("Drawer Issue", 1),
        "x" * 50_000 + "\nblock": ("Customer Blocked", 1),
        "Payment stopped": ("Payment stopped", 0),
    }
    assert_parses(
        spark,
        lambda text: F.struct(
            bounce_label(text, Policy()), customer_fault(text, Policy())
        ),
        expected,
    )
