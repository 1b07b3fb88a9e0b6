"""Boundary tests for each policy threshold, from raw input rows to decisions."""

from collections import defaultdict
from datetime import datetime
from itertools import count

import pytest
from pyspark.sql import functions as F

from payrisk import Book, Settings, Tables
from payrisk.operators import views
from tests.builders import (
    account,
    bounce,
    make_buyer,
    collect_by_key,
    cheque,
    make_collection,
    line,
    make_list_entry,
    make_listing,
    shop,
    tables,
)
from tests.compare import assert_same_rows


def history(
    bid,
    order_days=5,
    reattempts=0,
    old_cheque=None,
    bounces=0,
    credit_bounces=0,
    **row_factories,
):
    """Build the order lines, four delivery attempts and remaining table rows for one shop."""
    lines = [
        line(None, bid, src_created_time=datetime(2017, 6, 1 + day))
        for day in range(order_days)
    ]
    rows = defaultdict(
        list,
        {
            table: [factory(bid) for factory in factories]
            for table, factories in row_factories.items()
        },
    )
    rows["cheque_ledger"] += [bounce(bid)] * bounces
    rows["cheque_ledger"] += [cheque(bid, "2017-03-31", old_cheque)]
    rows["credit_ledger"] += [make_collection(bid, ever_bounced="Yes")] * credit_bounces
    attempts = [{"reattempt_quantity": int(i < reattempts)} for i in range(4)]
    return (
        lines,
        attempts,
        rows | {"businesses": [shop(bid)], "buyers": [make_buyer(bid, bid)]},
    )


def on(*list_names):
    return [lambda bid, name=name: make_list_entry(bid, name) for name in list_names]


def unpaid_cheque(bid):
    return bounce(bid, status="Bounced")


# Maps each shop to its history() kwargs and expected (deliver, v0 cheque limit, v1 cheque limit, takeCredit, credit limit).
SHOPS = {
    "plain": ({}, ("yes", 30_000, 30_000, "no", 0)),
    "never ordered": ({"order_days": 0}, ("yes", 10_000, 10_000, "no", 0)),
    "new": (
        {"order_days": 4, "old_cheque": "30,000"},
        ("yes", 10_000, 10_000, "no", 0),
    ),
    "grandfathered": (
        {"order_days": 4, "old_cheque": "30000.01"},
        ("yes", 31_000, 31_000, "no", 0),
    ),
    "grandfathered on a step": (
        {"old_cheque": "45000"},
        ("yes", 45_000, 45_000, "no", 0),
    ),
    "large cheque too late": (
        {"cheque_ledger": [lambda bid: cheque(bid, "2017-04-01", "90000")]},
        ("yes", 30_000, 30_000, "no", 0),
    ),
    "three bounces": ({"bounces": 3}, ("yes", 0, 30_000, "no", 0)),
    "five in all": (
        {"bounces": 2, "credit_bounces": 3},
        ("yes", 30_000, 30_000, "no", 0),
    ),
    "six in all": (
        {"bounces": 2, "credit_bounces": 4, "credit_accounts": [account]},
        ("yes", 0, 0, "no", 0),
    ),
    "a quarter reattempted": ({"reattempts": 1}, ("yes", 30_000, 30_000, "no", 0)),
    "half reattempted": ({"reattempts": 2}, ("yes", 30_000, 0, "no", 0)),
    "unpaid cheque": (
        {"cheque_ledger": [unpaid_cheque], "credit_accounts": [account]},
        ("no", 0, 0, "no", 0),
    ),
    "bank's fault": (
        {
            "cheque_ledger": [
                lambda bid: unpaid_cheque(bid) | {"bounce_reason": "Connectivity"}
            ]
        },
        ("yes", 30_000, 30_000, "no", 0),
    ),
    "unpaid credit": (
        {"credit_ledger": [lambda bid: make_collection(bid, status="Bounced")]},
        ("no", 0, 0, "no", 0),
    ),
    "whitelisted": (
        {"exception_lists": on("whitelist"), "cheque_ledger": [unpaid_cheque]},
        ("no", 30_000, 30_000, "no", 0),
    ),
    "whitelisted with credit": (
        {
            "exception_lists": on("whitelist"),
            "bounces": 9,
            "credit_accounts": [account],
        },
        ("yes", 30_000, 0, "yes", 20_000),
    ),
    "on both lists": (
        {"exception_lists": on("whitelist", "blacklist"), "credit_accounts": [account]},
        ("yes", 0, 0, "no", 0),
    ),
    "cash product": (
        {
            "credit_accounts": [
                lambda bid: account(bid, "Lender-CASH", per_purchase="5000")
            ]
        },
        ("yes", 30_000, 0, "yes", 15_000),
    ),
    "two accounts": (
        {"credit_accounts": [account, lambda bid: account(bid, overall="tbd")]},
        ("yes", 30_000, 0, "yes", 0),
    ),
    "overdrawn": (
        {
            "credit_accounts": [account],
            "credit_ledger": [lambda bid: make_collection(bid, "600.00", status=None)],
        },
        ("yes", 30_000, 0, "yes", -10_000),
    ),
}


@pytest.fixture(scope="module")
def inputs(spark):
    rows = defaultdict(list, listings=[make_listing()])
    line_ids = count()
    for bid, (overrides, _) in SHOPS.items():
        lines, attempts, other_tables = history(bid, **overrides)
        lines = [row | {"order_item_id": next(line_ids)} for row in lines]
        rows["order_items"] += lines
        rows["item_attempts"] += [
            row | {"orderitem_id": item["order_item_id"]}
            for item, row in zip(lines, attempts)
        ]
        for table, table_rows in other_tables.items():
            rows[table] += table_rows
    return tables(spark, **rows)


def compute_limits_with_policy(inputs, **policy):
    return Book(inputs, Settings().with_policy(**policy)).limits


def test_decisions_at_policy_thresholds(inputs):
    v1_limits_df = compute_limits_with_policy(inputs, cheque_version="v1").select(
        "bid", F.col("maxChequeAmountToday").alias("v1")
    )
    joined_df = compute_limits_with_policy(inputs).join(v1_limits_df, "bid")
    decisions = collect_by_key(
        joined_df,
        "bid",
        "deliver",
        "maxChequeAmountToday",
        "v1",
        "takeCredit",
        "credit_limit_today",
    )
    assert decisions == {bid: expected for bid, (_, expected) in SHOPS.items()}


@pytest.mark.parametrize(
    ("policy", "bid", "column", "expected"),
    [
        ({"floor_credit_limit": True}, "overdrawn", "credit_limit_today", 0),
        (
            {"read_credit_amounts_as_money": True},
            "overdrawn",
            "currCreditOutsValue",
            600,
        ),
        ({"barring_cheque_bounces": 4}, "three bounces", "takeCheque", "yes"),
        ({"grandfather_step": 7_000}, "grandfathered", "maxChequeAmountToday", 35_000),
        ({"cash_product": "Other-CASH"}, "cash product", "credit_limit_today", 5_000),
        (
            {"excluded_shops": ("plain",), "test_shop_names": ()},
            "plain",
            "deliver",
            None,
        ),
    ],
)
def test_policy_overrides_change_decisions(inputs, policy, bid, column, expected):
    assert (
        collect_by_key(compute_limits_with_policy(inputs, **policy), "bid", column).get(
            bid
        )
        == expected
    )


def test_export_can_report_bounced_instead_of_uncleared_cheques(inputs):
    def get_outstanding_cheques(**overrides):
        view_df = views.supply_chain_view(
            compute_limits_with_policy(inputs),
            Settings().with_policy(**overrides).policy,
        )
        return collect_by_key(
            view_df,
            "BusinessId",
            "outstandingBouncedCheques",
            "outstandingBouncedChequesAmount",
        )

    assert get_outstanding_cheques()["unpaid cheque"] == (0, 0)
    assert get_outstanding_cheques(export_bounced_as_outstanding=True)[
        "unpaid cheque"
    ] == (1, 1000)


def test_limits_table_invariants(spark, awkward_dir):
    rows = Book.open(spark, awkward_dir).limits.collect()
    assert len({row.bid for row in rows}) == len(rows)
    for row in rows:
        assert None not in tuple(row)
        assert row.currBouncedCount <= row.everBouncedCount
        assert row.exceptions != "BL" or (row.takeCheque, row.takeCredit) == (
            "no",
            "no",
        )
        assert (row.takeCheque == "no") == (row.maxChequeAmountToday == 0)
        assert row.takeCredit == "yes" or row.credit_limit_today == 0


def test_limits_are_independent_of_partitioning(spark, awkward_dir):
    source_tables = Tables.of(spark, awkward_dir)
    repartitioned_tables = Tables(lambda table: source_tables[table].repartition(7))
    assert_same_rows(Book(repartitioned_tables).limits, Book(source_tables).limits)


def test_order_line_counts_once_per_duplicate_and_attempt(spark):
    duplicated_line = line(
        1, "C1", 100, quantity=4, cancelled_units=1, returned_units=1
    )
    attempts = [{"orderitem_id": 1, "reattempt_quantity": units} for units in (2, 2, 0)]
    book = Book(
        tables(
            spark,
            businesses=[shop("B1")],
            buyers=[make_buyer("C1", "B1"), make_buyer("C2", "B1")],
            listings=[make_listing(), make_listing(2, pvid=None)],
            order_items=[
                duplicated_line,
                duplicated_line,
                line(2, "C2", 7),
                line(3, "C1", listing_id=2),
            ],
            item_attempts=attempts,
        )
    )
    assert collect_by_key(
        book.order_features, "bid", "order_dates", "order_value", "reattempt_pct"
    ) == {"B1": (1, 307, 4)}


def test_distinct_order_day_count_is_exact_over_any_date_range(spark):
    days = [
        datetime(year, month, 1)
        for year in (1900, 1969, 1970, 2017, 9999)
        for month in range(1, 13)
    ]
    lines = [
        line(line_id, "C1", src_created_time=day)
        for line_id, day in enumerate([*days, *days, None])
    ]
    rows = {
        "businesses": [shop("B1")],
        "buyers": [make_buyer("C1", "B1")],
        "listings": [make_listing()],
    }
    assert Book(
        tables(spark, order_items=lines, **rows)
    ).order_history.first().order_dates == len(days)
