"""Test audits, exposure reports and what-if analyses on small inputs with hand-calculated results."""

from datetime import date, datetime
from decimal import Decimal

import pytest
from pytest import approx

from payrisk import Book, Settings
from payrisk.catalog import entry_points
from payrisk.settings import BOUNCE_REASONS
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
    promise,
    shop,
    tables,
)

QUERIES = entry_points()
SHOPS = ("B1", "B2", "B3", "B4")


@pytest.fixture
def run(spark):
    """Return a query runner; input defaults to four shops with one buyer each and two listings (one FMCG)."""

    def run_query(name, settings=Settings(), options=None, **rows):
        default_rows = {
            "businesses": [shop(bid) for bid in SHOPS],
            "buyers": [make_buyer(bid.replace("B", "C"), bid) for bid in SHOPS],
            "listings": [make_listing(1), make_listing(2, distributed=True)],
        }
        return QUERIES[name](
            spark, tables(spark, **default_rows | rows), settings, **options or {}
        )

    return run_query


def collect_row_set(df, *columns):
    rows = df.select(*columns or df.columns).collect()
    assert len(set(rows)) == len(rows)
    return set(rows)


def make_delivery_attempt(line_id, attempt_date=None, again=0, back=0, ours=None):
    return {
        "orderitem_id": line_id,
        "attempt_date": attempt_date,
        "reattempt_quantity": again,
        "return_quantity": back,
        "isfillrate": ours,
    }


def shipping(*localities):
    return [
        {"addresstype": "SHIPPING", "addresslocality": locality}
        for locality in localities
    ]


@pytest.mark.parametrize("partitions", [1, 2, 5])
def test_offsetting_order_values_give_zero_denominator(spark, partitions):
    one_third_net = {"quantity": 3, "cancelled_units": 2}
    negative_net = {"returned_units": 2}
    lines = [
        line(1, "C1", "100.10", listing_id=2),
        line(2, "C1", "200.20", listing_id=2),
        line(3, "C1", "300.30", **negative_net),
        *(
            line(line_id, "C2", amount, listing_id=2, **one_third_net)
            for line_id, amount in [(4, "0.1"), (5, "0.7"), (6, "100")]
        ),
        line(7, "C2", "33.60", **negative_net),
        line(8, "C3", "300.31", listing_id=2),
        line(9, "C3", "300.30", **negative_net),
    ]
    source = tables(
        spark,
        businesses=[shop(bid) for bid in SHOPS],
        buyers=[make_buyer(bid.replace("B", "C"), bid) for bid in SHOPS],
        listings=[make_listing(1), make_listing(2, distributed=True)],
        order_items=lines,
    )
    features_df = Book(
        source.replacing(order_items=source["order_items"].repartition(partitions))
    ).order_features
    assert collect_by_key(features_df, "bid", "order_value", "fmcg_share") == {
        "B1": (0, 0),
        "B2": (0, 0),
        "B3": (approx(0.01), approx(30031)),
    }


def test_return_and_fmcg_shares(run):
    shares_df = run(
        "guarded_ratio",
        order_items=[
            line(1, "C1", 100, listing_id=2),
            line(2, "C1", 300),
            line(3, "C1", 600),
            line(4, "C2"),
        ],
        item_attempts=[
            make_delivery_attempt(1, back=1, ours=False),
            make_delivery_attempt(2, back=1, ours=True),
            make_delivery_attempt(3, back=1),
        ],
    )
    assert collect_by_key(shares_df, "bid", "return_pct", "fmcg_share") == {
        "B1": (1 / 3, 0.1),
        "B2": (0, None),
    }


def test_profile_has_one_row_per_distinct_shipping_locality(run):
    billing = [{"addresstype": "BILLING", "addresslocality": "Mill"}]
    profile_df = run(
        "business_profile",
        businesses=[
            shop("B1", addresses=shipping("Dock", "Dock", "Hill") + billing),
            shop("B2", addresses=billing),
            shop("B3", displayname="Test"),
        ],
        exception_lists=[
            make_list_entry("B1", "whitelist"),
            make_list_entry("B1", "blacklist"),
        ],
    )
    assert collect_row_set(profile_df, "custbid", "exceptions", "addresslocality") == {
        ("B1", "BL", "Dock"),
        ("B1", "BL", "Hill"),
        ("B2", "NONE", None),
    }


def test_any_bounce_on_first_day_flags_first_cheque(run):
    ledger = [
        cheque("B1"),
        bounce("B1"),
        cheque("B2"),
        bounce("B2", "2017-06-02"),
        bounce("B2", ""),
    ]
    ledger.append(cheque("B3", bounce_reason="Connectivity"))
    flagged_df = run("first_cheque_bounced", cheque_ledger=ledger).filter(
        "bouncedFirstCheque = 1"
    )
    assert collect_row_set(flagged_df, "bid", "firstChequeDate") == {
        ("B1", date(2017, 6, 1))
    }


def test_only_exact_legacy_codes_normalise_to_no(run):
    codes = [("no - call CD", "0"), ("yes", "1"), ("no", "no"), (None, "")]
    report = [
        {"report_date": date(2017, 11, 28), "deliver": flag, "take_credit": credit}
        for flag, credit in codes
    ]
    flags = collect_by_key(
        run("legacy_flag_normalise", legacy_report=report),
        "sheet_row",
        "deliver",
        "take_credit",
    )
    assert flags == {
        1: ("no", "no"),
        2: ("yes", "yes"),
        3: ("yes", "yes"),
        4: ("yes", "yes"),
    }


def test_only_exact_product_names_map_to_provider_codes(run):
    accounts = [
        account("B1", "Lender-CASH"),
        account("B2", "Lender-PDC"),
        account("B3", "Lender-PDC30"),
    ]
    providers = collect_by_key(
        run("supply_chain_view", credit_accounts=accounts),
        "BusinessId",
        "creditProvider",
    )
    assert providers == {
        "B1": "LENDER_CASH",
        "B2": "LENDER_PDC",
        "B3": "Lender-PDC30",
        "B4": "",
    }


AT_RISK = {
    "businesses": [
        shop(
            "B1",
            businesstype="Retail",
            businesssubtype="Kiosk",
            addresses=shipping("Dock", "Hill"),
        ),
        shop("B2", businesstype="Retail", addresses=shipping("Dock")),
        shop("B3", businesstype="Retail", addresses=shipping("Dock")),
    ],
    "cheque_ledger": [
        cheque("B1", "2017-11-21", "100", final_status="Collected"),
        cheque("B1", "2017-11-20", "200", final_status="Collected"),
        bounce("B2", "2017-08-29", "Bounced", amount="400"),
        cheque("B3", amount="9999"),
    ],
    "credit_ledger": [
        make_collection("B3", "300", "Pending", cheque_collected_date="2017-11-29")
    ],
}


def test_exposure_rollup_distinguishes_null_subtype_from_subtotal(run):
    assert collect_row_set(run("exposure_rollup", **AT_RISK)) == {
        ("subtype", "Retail", "Kiosk", 1, 0, 300, 0),
        ("subtype", "Retail", None, 2, 1, 400, 300),
        ("type", "Retail", None, 3, 1, 700, 300),
        ("total", None, None, 3, 1, 700, 300),
    }


def test_exposure_by_aging_bucket(run):
    assert collect_row_set(run("exposure_aging", **AT_RISK)) == {
        ("B1", "cheque_collected", "0-7", 1, 100),
        ("B1", "cheque_collected", "8-30", 1, 200),
        ("B2", "cheque_bounced", "91+", 1, 400),
        ("B3", "credit", "unknown", 1, 300),
    }


def test_locality_share_denominator_includes_shops_outside_top_n(run):
    assert collect_row_set(
        run("top_exposures_by_locality", options={"top": 2}, **AT_RISK)
    ) == {
        ("Dock", 1, "B2", 400, 0.4),
        ("Dock", 2, "B1", 300, 0.3),
        ("Hill", 1, "B1", 300, 1),
    }


def test_credit_is_outstanding_from_collection_until_repayment(run):
    ledger = [
        make_collection(
            "B1", "100", cheque_collected_date="2017-11-24", days_to_repay="3"
        ),
        make_collection("B1", "20", "Pending", cheque_collected_date="2017-11-26"),
        make_collection(
            "B2", "3", cheque_collected_date="2017-11-27", days_to_repay="1"
        ),
        make_collection(
            "B3", "5000", cheque_collected_date="2017-11-26", days_to_repay="same day"
        ),
    ]
    balance_df = run(
        "daily_credit_balance",
        Settings(history_start=date(2017, 11, 25)),
        credit_ledger=ledger,
    )
    assert {(row[0].day, *row[1:]) for row in balance_df.collect()} == {
        (25, 1, 100, 1),
        (26, 2, 120, 1),
        (27, 2, 23, 2),
        (28, 1, 20, 1),
    }


def test_trust_score_penalises_by_rank_and_is_null_without_history(run):
    scores_df = run(
        "trust_score",
        cheque_ledger=[
            cheque("B1"),
            bounce("B2", replacement_days="4"),
            bounce("B3"),
            bounce("B3"),
        ],
        credit_ledger=[make_collection("B2", ever_bounced="Yes")],
    )
    assert collect_by_key(scores_df, "bid", "trust_score", "weakest_factor") == {
        "B1": (100, None),
        "B2": (100 - 20 * 3 / 4 - 30 * 2 / 4 - 25 * 3 / 4, "creditEverBouncedCount"),
        "B3": (100 - 30 * 3 / 4, "everBouncedCount"),
        "B4": (None, None),
    }


def test_policy_switch_impact(run):
    impact_df = run(
        "policy_switch_impact",
        credit_accounts=[account("B1")],
        cheque_ledger=[
            cheque("B1", "2017-11-01", "700"),
            cheque("B1"),
            *[bounce("B2")] * 3,
        ],
    )
    assert collect_row_set(impact_df.drop("businesstype")) == {
        ("yes", "no", 1, 10_000, 0, 1, 700),
        ("no", "yes", 1, 0, 10_000, 0, 0),
        ("yes", "yes", 2, 20_000, 20_000, 0, 0),
    }


def test_threshold_sweep_counts_shops_gained_and_lost(run):
    sweep_df = run(
        "policy_threshold_sweep", cheque_ledger=[bounce("B1"), *[bounce("B2")] * 4]
    ).filter("order_days = 4")
    outcomes = {
        (row.cheque_bounces, row.total_bounces): tuple(row[3:])
        for row in sweep_df.collect()
    }
    assert outcomes[3, 5] == (3, 30_000, 0, 0)
    assert outcomes[1, 5] == (2, 20_000, 0, 1)
    assert outcomes[5, 4] == (4, 40_000, 1, 0)
    assert outcomes[5, 3] == (3, 30_000, 0, 0)


def test_whitelist_review_reports_additional_limits_granted(run):
    review_df = run(
        "whitelist_review",
        exception_lists=[
            make_list_entry("B1", "whitelist"),
            make_list_entry("B2", "whitelist"),
        ],
        credit_accounts=[account("B1")],
        cheque_ledger=[bounce("B1", status="Bounced")],
    )
    assert collect_by_key(
        review_df,
        "bid",
        "takeCheque_unlisted",
        "needs_whitelist",
        "granted_by_whitelist",
    ) == {
        "B1": ("no", True, 10_000 + 20_000),
        "B2": ("yes", False, 0),
    }


def test_shortfall_counts_only_cheques_above_credit_limit(run):
    ledger = [
        cheque("B1", "2017-11-01", amount)
        for amount in ("15000", "15000.01", "16000", "16000")
    ]
    result_df = run(
        "cheques_above_credit_limit",
        credit_accounts=[account("B1", "Lender-CASH")],
        cheque_ledger=ledger,
    )
    assert collect_row_set(result_df) == {
        ("B1", "Lender-CASH", 15_000, 4, 16_000, 3, Decimal("2000.01"))
    }


def test_backtest_uses_only_prior_days(run):
    ledger = [
        cheque("B1", "2017-03-31", "30500"),
        *[bounce("B1", "2017-05-01")] * 3,
        cheque("B1", "2017-05-02"),
    ]
    backtest_df = run("cheque_limit_backtest", cheque_ledger=ledger)
    assert collect_by_key(
        backtest_df, "sheet_row", "prior_bounces", "limit_then", "over_limit"
    ) == {
        **dict.fromkeys([2, 3, 4], (0, 31_000, False)),
        5: (3, 0, True),
    }


def test_stripped_decimal_point_overdraws_account(run):
    ledger = [
        make_collection("B1", "1,234.50", "Pending"),
        make_collection("B1", "100", "Pending"),
        make_collection("B2", "Rs 5"),
    ]
    misparsed_df = run(
        "credit_amount_misreads", credit_accounts=[account("B1")], credit_ledger=ledger
    )
    assert collect_row_set(misparsed_df) == {
        ("B1", 1, 123_550, Decimal("1334.50"), -73_550, 20_000)
    }


def test_alternative_bounce_reasons_change_decisions(run):
    ledger = [
        cheque("B1", final_status="Bounced", bounce_reason="Payment STOPPED"),
        cheque("B2", "2017-01-01", "40000", bounce_reason="AMOUNT blocked"),
        bounce("B3"),
    ]
    assert collect_row_set(run("bounce_rule_impact", cheque_ledger=ledger)) == {
        ("B1", 1, 0, 1, "yes", "no", "yes", "no", 10_000, 0, "no", "no", 0, 0),
        ("B2", 1, 1, 0, "yes", "yes", "yes", "yes", 10_000, 40_000, "no", "no", 0, 0),
    }
    assert run(
        "bounce_rule_impact", options={"reasons": BOUNCE_REASONS}, cheque_ledger=ledger
    ).isEmpty()

    stopped_reason = {"label": "Stopped", "pattern": "STOP", "customer_fault": True}
    settings = Settings.from_mapping({"policy": {"bounce_reasons": [stopped_reason]}})
    assert collect_row_set(
        run("deliver_gate", settings, cheque_ledger=ledger).filter("deliver = 'no'"),
        "bid",
    ) == {("B1",)}
    with pytest.raises(ValueError, match="pattern"):
        Settings.from_mapping({"policy": {"bounce_reasons": ["stopped"]}})


SPLIT_DELIVERY = {
    "buyers": [make_buyer("C1", "B1", "1"), make_buyer("C2", "B1", "2")],
    "order_items": [line(1, "C1", 6_000), line(2, "C2", 4_000)],
    "promises": [promise(1), promise(2)],
    "cheque_ledger": [cheque("B1")] * 5,
}


def test_corrected_call_list_sums_per_shop_across_phone_numbers(run):
    calls_df = run("corrected_call_list", **SPLIT_DELIVERY)
    assert collect_row_set(calls_df) == {
        ("B1", 10_000, 10_000, 0, "Cheque Limit Insufficient", False)
    }


def test_joined_deliveries_have_null_call_columns(run):
    joined_df = run("delivery_limit_join", **SPLIT_DELIVERY)
    assert joined_df.columns[19:] == [
        "callRequired",
        "callReason",
        "cdName",
        "calledTimestamp",
        "custResponse",
    ]
    assert [row[19:] for row in joined_df.collect()] == [(None,) * 5] * 2


def test_coverage_gaps_list_ids_reported_by_only_one_system(run):
    days = {"B1": 28, "B2": 21, "B7": 28, "B99": 28}
    report = [
        {"report_date": date(2017, 11, day), "bid": bid, "storename": "Old"}
        for bid, day in days.items()
    ]
    gaps_df = run(
        "report_coverage_gaps",
        businesses=[shop(bid) for bid in ("B1", "B2", "B3", "B7")],
        legacy_report=report,
    )
    assert collect_row_set(gaps_df) == {
        ("B2", "only_new", "Shop B2", date(2017, 11, 21)),
        ("B3", "only_new", "Shop B3", None),
        ("B7", "excluded", "Shop B7", date(2017, 11, 28)),
        ("B99", "unknown", "Old", date(2017, 11, 28)),
    }


BOUNCE_HISTORY = [
    cheque("B1", "2017-10-01"),
    cheque("B2", "2017-10-31", bounce_reason="torn"),
    bounce("B1", "2017-11-01"),
    cheque("B3", "2017-11-02"),
]


def test_monthly_bounce_shares(run):
    trend_df = run("bounce_trend_monthly", cheque_ledger=BOUNCE_HISTORY)
    assert {
        (row.cheque_month.month, row.label, row.share, row.previous_share)
        for row in trend_df.collect()
    } == {
        (10, "NA", 0.5, None),
        (10, "Unmatched", 0.5, None),
        (11, "NA", 0.5, 0.5),
        (11, "Insufficient Funds", 0.5, 0),
    }


def test_vintage_tracks_cohorts_by_months_to_first_bounce(run):
    assert collect_row_set(run("bounce_vintage", cheque_ledger=BOUNCE_HISTORY)) == {
        (date(2017, 10, 1), 0, 2, 0, 0),
        (date(2017, 10, 1), 1, 2, 1, 0.5),
        (date(2017, 11, 1), 0, 1, 0, 0),
    }


def test_recovery_curve_censors_unpaid_cheques_at_current_age(run):
    repaid = [bounce("B1", replacement_days=days) for days in ("2", "5", "9", "")]
    curve_df = run(
        "bounce_recovery_curve",
        cheque_ledger=[*repaid, bounce("B2", "2017-11-25", "Bounced")],
    )
    assert collect_by_key(
        curve_df, "days", "at_risk", "repaid", "still_open", "recovered_share"
    ) == {
        2: (4, 1, 0, 0.25),
        3: (3, 0, 1, 0.25),
        5: (2, 1, 0, 0.625),
        9: (1, 1, 0, 1),
    }


def test_duplicate_cheque_detection_ignores_leading_zeros(run):
    ledger = [
        bounce("B1", cheque_no="004217"),
        cheque("B2", cheque_no="4217"),
        bounce("B1", cheque_no="#4217"),
    ]
    assert collect_row_set(run("duplicate_cheque_entries", cheque_ledger=ledger)) == {
        ("B1", "4217", 1000, 2, 1, 3, 1000, 1)
    }


def test_unknown_ledger_ids_report_unattributed_bounces(run):
    unknown_ids_df = run(
        "unknown_ledger_ids",
        cheque_ledger=[
            bounce("b-2", status="Bounced"),
            cheque("B1"),
            cheque(""),
            cheque("B77"),
        ],
        credit_ledger=[make_collection("b-2", status="Bounced"), make_collection("3")],
    )
    assert collect_row_set(unknown_ids_df) == {
        ("b-2", 2, 2, "B2"),
        ("3", 1, 0, "B3"),
        ("B77", 1, 0, None),
    }


def test_unmatched_reasons_are_trimmed_and_lowercased_before_counting(run):
    reasons = ["Torn", " torn ", "stale", "Insufficient Funds", " ", None]
    counts_df = run(
        "frequent_unmatched_reasons",
        cheque_ledger=[{"bounce_reason": text} for text in reasons],
    )
    assert collect_row_set(counts_df) == {("torn", 2, 3), ("stale", 1, 3)}


def test_order_line_is_classified_by_first_failed_join(run):
    audit_df = run(
        "warehouse_link_audit",
        buyers=[make_buyer("C1", "B1"), make_buyer("C2", "B99")],
        listings=[make_listing(1), make_listing(2, product_id=None, pvid=None)],
        order_items=[
            line(1, "C1", 1),
            line(2, "C1", 2, listing_id=2),
            line(3, "C1", 4, listing_id=9),
            line(4, "C2", 8, listing_id=9),
            *[line(5, None, 16)] * 2,
        ],
    )
    assert collect_by_key(audit_df, "outcome", "item_rows", "amount") == {
        "linked": (1, 1),
        "no_product": (1, 2),
        "no_listing": (1, 4),
        "no_business": (1, 8),
        "no_buyer": (2, 32),
    }


def test_attempts_inflate_value_and_reattempt_rate(run):
    inflation_df = run(
        "repeated_item_inflation",
        order_items=[line(line_id, "C1") for line_id in (1, 2, 3, 4)],
        item_attempts=[
            make_delivery_attempt(1, again=1),
            make_delivery_attempt(1, again=1),
            make_delivery_attempt(2),
            make_delivery_attempt(3),
            make_delivery_attempt(4),
        ],
    )
    assert collect_row_set(inflation_df) == {("B1", 1, 500, 400, 0.5, 0.25, True)}


def test_payment_matches_latest_delivery_within_prior_week(run):
    first_date = date(2017, 6, 1)
    second_date = date(2017, 6, 3)
    half_cancelled = {"quantity": 2, "cancelled_units": 1}
    matched_df = run(
        "delivery_payment_match",
        order_items=[
            *[line(1, "C1", "100.01", **half_cancelled)] * 2,
            line(2, "C1", "0.01", **half_cancelled, returned_units=2),
        ],
        item_attempts=[
            make_delivery_attempt(1, first_date, again=None),
            make_delivery_attempt(2, first_date, again=1),
            make_delivery_attempt(2, second_date),
        ],
        cheque_ledger=[
            cheque("B1", day, "10")
            for day in ("2017-05-31", "2017-06-02", "2017-06-10", "2017-06-11", "")
        ],
        credit_ledger=[make_collection("B1", "5", cheque_collected_date="2017-06-01")],
    )
    assert collect_row_set(matched_df) == {
        ("B1", first_date, 1, 2, Decimal("50.01"), 10, 5, Decimal("35.01")),
        ("B1", second_date, 1, 1, Decimal("-0.01"), 10, 0, Decimal("-10.01")),
        ("B1", None, 0, 3, 0, 30, 0, -30),
    }


def test_limits_backfill_uses_point_in_time_bounces_and_balances(run):
    history_df = run(
        "limits_backfill",
        options={"first_day": date(2017, 6, 1), "last_day": date(2017, 6, 30)},
        businesses=[shop("B1")],
        credit_accounts=[account("B1")],
        cheque_ledger=[bounce("B1", "2017-05-30", replacement_days="4")],
        credit_ledger=[
            make_collection(
                "B1", "45000", cheque_collected_date="2017-06-10", days_to_repay="5"
            )
        ],
        order_items=[
            line(day, "C1", src_created_time=datetime(2017, 6, day))
            for day in (16, 17, 18, 19, 20)
        ],
    )
    decision_columns = ("deliver", "maxChequeAmountToday", "credit_limit_today")
    assert sorted(
        history_df.selectExpr(
            "day(first_day)", "day(last_day)", *decision_columns
        ).collect()
    ) == [
        (1, 2, "no", 0, 0),
        (3, 9, "yes", 10_000, 20_000),
        (10, 14, "yes", 10_000, 5_000),
        (15, 19, "yes", 10_000, 20_000),
        (20, 30, "yes", 30_000, 20_000),
    ]
