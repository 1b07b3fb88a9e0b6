"""Tests for which deliveries require a call and which order lines can be released on credit."""

import random
from datetime import datetime, timedelta
from decimal import Decimal

import pytest

from payrisk import Book, Policy
from payrisk.functions import rules
from payrisk.operators import release
from payrisk.plans.decisions import credit_item_release
from tests.builders import (
    account,
    make_buyer,
    collect_by_key,
    cheque,
    line,
    promise,
    shop,
    tables,
)
from tests.sessions import LARGE_DATA_CONF, configured

BOUNCED = "Bounced Cheques Outstanding"
BOTH = "Credit and Cheque Limits Insufficient"
CHEQUE = "Cheque Limit Insufficient"
CREDIT = "Credit Limit Insufficient"
NONE = "Call Not Required"

# Columns: deliver, lifetime cheque count, order days, credit use count, order value, then the expected
# call reason under the published policy and with the cheque and credit limits summed.
DELIVERIES = [
    ("no", 0, 9, 0, None, BOUNCED, BOUNCED),
    ("yes", 5, 9, 0, 30_000.0, CHEQUE, CHEQUE),
    ("yes", 5, 9, 0, 29_999.996, CHEQUE, CHEQUE),
    ("yes", 5, 9, 0, 29_999.99, NONE, NONE),
    ("yes", 4, 6, 0, 40_000.0, NONE, NONE),
    ("yes", 2, 5, 0, 40_000.0, CHEQUE, CHEQUE),
    ("yes", 1, 5, 0, 40_000.0, NONE, NONE),
    ("yes", 0, 9, 2, 40_000.0, NONE, NONE),
    ("yes", 0, 9, 3, 10_000.0, CREDIT, CREDIT),
    ("yes", 5, 9, 3, 19_999.0, CREDIT, CREDIT),
    ("yes", 5, 9, 3, 20_000.0, BOTH, CREDIT),
    ("yes", 5, 9, 3, 40_000.0, BOTH, BOTH),
    ("yes", 5, 9, 3, None, NONE, NONE),
    (None, None, None, None, 40_000.0, NONE, NONE),
]


def test_call_reasons_at_the_thresholds(spark):
    schema = "deliver string, totalChequesEver int, order_dates int, creditEverUseCount int, order_value double"
    deliveries_df = spark.createDataFrame(
        [row[:5] for row in DELIVERIES], schema
    ).selectExpr(
        "*",
        "30000 AS maxChequeAmountToday",
        "10000 AS credit_limit_today",
        "'yes' AS creditActive",
    )
    policies = Policy(), Policy(add_cheque_and_credit_limits=True)
    assert deliveries_df.select(*map(rules.call_reason, policies)).collect() == [
        row[5:] for row in DELIVERIES
    ]


def test_each_phone_number_is_checked_separately_against_full_limit(spark):
    book = Book(
        tables(
            spark,
            businesses=[shop("B1")],
            buyers=[
                make_buyer("C1", "B1", "1"),
                make_buyer("C2", "B1", "2"),
                make_buyer("C3", "B1"),
                make_buyer("C8", "B1", "1"),
            ],
            order_items=[
                line(item_id, f"C{item_id}", 6000) for item_id in (1, 2, 3, 8)
            ],
            promises=[
                *map(promise, (1, 2, 3, 3, 8)),
                promise(1, datetime(2017, 11, 29)),
            ],
            cheque_ledger=[cheque("B1")] * 5,
        )
    )
    assert collect_by_key(book.calls, "phonenumber", "order_value", "callReason") == {
        None: (12_000, CHEQUE)
    }


def test_release_continues_after_a_line_exceeds_remaining_credit(spark):
    lines = [
        line(1, "C1", 5, src_created_time=None),
        line(2, "C1", 60),
        line(3, "C2", 50),
        line(4, "C2", "70.01", quantity=2, cancelled_units=1),
        line(5, "C1", 10, quantity=0),
    ]
    inputs = tables(
        spark,
        businesses=[shop("B1")],
        buyers=[make_buyer("C1", "B1"), make_buyer("C2", "B1")],
        credit_accounts=[account("B1", per_purchase="100")],
        order_items=lines * 2,
        promises=[promise(row["order_item_id"]) for row in lines] * 2,
    )
    assert collect_by_key(
        credit_item_release(spark, inputs),
        "order_item_id",
        "item_value",
        "released",
        "remaining",
    ) == {
        2: (60, True, 40),
        3: (50, False, 40),
        4: (Decimal("35.01"), True, Decimal("4.99")),
        1: (5, False, Decimal("4.99")),
    }


@pytest.mark.parametrize("config", [{}, LARGE_DATA_CONF])
def test_release_matches_sequential_reference(spark, config):
    rng = random.Random(7)
    cases_in_cents = {
        "chain": (500_000, [rng.randrange(1, 90_000) for _ in range(6000)]),
        "generous limit": (10**8, [rng.randrange(1, 90_000) for _ in range(3000)]),
        "dearest first": (1000, [5000, 600, 5000, 600, 400]),
        "last of its band fits": (
            1000,
            [500, 600, 255, *[255] * 20, 250, 246, 250, 245, 245],
        ),
        "falling": (10_000, list(range(3000, 0, -1))),
        "just too dear": (
            1000,
            [value for step in range(500) for value in (1, 1000 - step)],
        ),
        "equal": (1000, [300] * 500),
        "exact fit": (1000, [500, 500, 1]),
        "overdrawn": (-100, [1, 2]),
    } | {
        f"shop {i}": (rng.randrange(300), [rng.randrange(1, 130) for _ in range(40)])
        for i in range(150)
    }
    rows = []
    expected = {}
    line_ids = iter(rng.sample(range(10**6), 25_000))
    for bid, (limit, values) in cases_in_cents.items():
        balance = limit
        for minute, value in enumerate(values):
            line_id = next(line_ids)
            created_at = datetime(2017, 11, 1) + timedelta(minutes=minute)
            rows.append(
                (line_id, bid, created_at, Decimal(value) / 100, Decimal(limit) / 100)
            )
            is_released = value <= balance
            balance -= value * is_released
            expected[line_id] = (is_released, Decimal(balance) / 100)

    schema = (
        "order_item_id long, bid string, src_created_time timestamp_ntz, "
        "item_value decimal(28,2), credit_limit_today decimal(28,2)"
    )
    with configured(spark, config):
        result_df = release.release_in_order(
            spark.createDataFrame(rng.sample(rows, len(rows)), schema)
        )
        assert (
            collect_by_key(result_df, "order_item_id", "released", "remaining")
            == expected
        )
