"""Boundary tests for metrics computed over date windows."""

from datetime import date, datetime, timedelta

import pytest

from payrisk import Settings
from payrisk.plans.audits import visit_ledger_match
from payrisk.plans.policy import rolling_reattempt_rate
from payrisk.plans.risk import orders_around_first_bounce, visits_during_open_bounce
from tests.builders import (
    bounce,
    make_buyer,
    collect_by_key,
    cheque,
    line,
    make_listing,
    shop,
    tables,
)


def day(offset):
    return date(2017, 6, 1) + timedelta(days=offset)


def make_single_shop_tables(spark, **rows):
    return tables(
        spark,
        businesses=[shop("B1")],
        buyers=[make_buyer("C1", "B1")],
        listings=[make_listing()],
        **rows,
    )


@pytest.mark.parametrize("period", [30, 7])
def test_order_line_counts_once_per_window_regardless_of_attempt_gap(spark, period):
    gaps = range(40)
    attempts = [(gap, offset) for gap in gaps for offset in (0, gap, 2 * gap)]
    source_tables = make_single_shop_tables(
        spark,
        order_items=[line(gap, "C1") for gap in gaps],
        item_attempts=[
            {"orderitem_id": gap, "attempt_date": day(offset), "reattempt_quantity": 1}
            for gap, offset in attempts
        ],
    )
    line_ids_by_window = {
        end: [gap for gap, offset in attempts if end - period < offset <= end]
        for _, end in attempts
    }
    rates_df = rolling_reattempt_rate(
        spark, source_tables, Settings(period_days=period)
    )
    assert collect_by_key(
        rates_df, "attempt_date", "reattempts", "attempted_items"
    ) == {
        day(end): (len(line_ids), len(set(line_ids)))
        for end, line_ids in line_ids_by_window.items()
    }


def test_visit_matches_ledger_cheque_dated_zero_to_seven_days_later(spark):
    lags = {"1": -1, "2": 0, "3": 7, "4": 8}
    source_tables = tables(
        spark,
        store_visits=[
            {"store_id": "B1", "attempt_date": day(0), "cheque": f"#00{cheque_no}"}
            for cheque_no in lags
        ],
        cheque_ledger=[
            cheque("B1", str(day(lag)), cheque_no=cheque_no)
            for cheque_no, lag in lags.items()
        ],
    )
    matched_lags = collect_by_key(
        visit_ledger_match(spark, source_tables), "cheque_number", "lag_days"
    )
    assert matched_lags == {"1": None, "2": 0, "3": 7, "4": None}


def test_oldest_open_bounce_advances_as_bounces_are_settled(spark):
    source_tables = tables(
        spark,
        store_visits=[
            {"store_id": "B1", "attempt_date": day(offset)} for offset in range(8)
        ],
        cheque_ledger=[
            bounce("B1", str(day(offset)), replacement_days=days)
            for offset, days in enumerate("4241")
        ],
    )
    assert collect_by_key(
        visits_during_open_bounce(spark, source_tables),
        "attempt_date",
        "open_bounces",
        "oldest_bounce",
    ) == {
        day(1): (1, day(0)),
        day(2): (2, day(0)),
        day(3): (2, day(0)),
        day(4): (1, day(2)),
        day(5): (1, day(2)),
    }


def test_first_bounce_date_is_excluded_from_before_and_after_windows(spark):
    values_by_offset = {-31: 1, -30: 2, -1: 4, 0: 8, 1: 16, 30: 32, 31: 64}
    lines = [
        line(
            offset,
            "C1",
            value,
            src_created_time=datetime(2017, 6, 1) + timedelta(days=offset),
        )
        for offset, value in values_by_offset.items()
    ]
    source_tables = make_single_shop_tables(
        spark, order_items=lines * 2, cheque_ledger=[bounce("B1", str(day(0)))]
    )
    assert orders_around_first_bounce(spark, source_tables).collect() == [
        ("B1", day(0), 2, 2, 6, 48)
    ]
