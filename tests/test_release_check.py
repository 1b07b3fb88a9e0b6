"""Tests for report reconciliation."""

from datetime import date
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from payrisk import Book, Policy, Settings
from payrisk.jobs import publish, release_check
from payrisk.operators import reconcile, views
from payrisk.plans.reconciliation import lost_cheque_impact, lost_cheque_usage
from payrisk.sources.archive import ReportArchive
from payrisk.sources.scratch import materialize
from payrisk.sources.store import MissingTableError, TableStore
from payrisk.sql_definitions import get_definition_sql
from tests.builders import (
    account,
    bounce,
    collect_by_key,
    cheque,
    make_collection,
    shop,
    tables,
)
from tests.compare import assert_matches_sql


@pytest.fixture(scope="module")
def limits(spark):
    """Return limits for shops whose IDs encode their number of past bounces."""
    bounce_counts = (0, 3, 4, 5, 6)
    ledger = [bounce(f"B{count}") for count in bounce_counts for _ in range(count)]
    shops = [shop(f"B{count}") for count in bounce_counts]
    return materialize(
        Book(tables(spark, businesses=shops, cheque_ledger=ledger)).limits
    )


def test_identical_reports_have_no_mismatches(limits):
    aligned = reconcile.align_with_limits(views.to_legacy_layout(limits), limits)
    mismatch_counts = collect_by_key(
        reconcile.count_mismatches(aligned), "column_name", "mismatches"
    )
    assert mismatch_counts == dict.fromkeys(reconcile.COMPARED_COLUMNS, 0)
    assert reconcile.explain_cheque_changes(aligned, Policy()).isEmpty()
    assert reconcile.count_credit_change_reasons(aligned, Policy()).isEmpty()


@pytest.mark.parametrize(
    ("corrected", "three_bounces"),
    [(False, "Unclear"), (True, "RelaxedAllowedBounces")],
)
def test_three_bounces_are_classified_as_relaxed_only_when_enabled(
    limits, corrected, three_bounces
):
    policy = Policy(explain_three_bounces_as_relaxed=corrected)
    changes = reconcile.compare_with_alternative(
        views.to_legacy_layout(limits), limits, policy
    )
    assert collect_by_key(changes, "bid", "takeChequeStatus", "why_reason") == {
        "B3": ("no->yes", three_bounces),
        "B4": ("no->yes", "RelaxedAllowedBounces"),
        "B5": ("no->yes", "RelaxedAllowedBounces"),
    }


def test_mismatches_include_removed_shops_and_optionally_new_shops(limits):
    report = views.to_legacy_layout(limits)
    current_df = report.filter("bid != 'B0'")
    new_df = report.filter("bid != 'B6'")

    def get_mismatched_bids(**options):
        return {
            row.bid
            for row in reconcile.get_mismatched_rows(
                reconcile.align_reports(current_df, new_df, **options), "note"
            ).collect()
        }

    assert get_mismatched_bids() == {"B6"}
    assert get_mismatched_bids(keep_new_shops=True) == {"B0", "B6"}
    drilldown_df = reconcile.drilldown(
        current_df, new_df, F.col("bid").isin("B0", "B3", "B6")
    ).select("bid", "side")
    assert sorted(drilldown_df.collect()) == [
        ("B0", "new"),
        ("B3", "current"),
        ("B3", "new"),
    ]
    with pytest.raises(ValueError, match="not a compared column"):
        reconcile.get_mismatched_rows(
            reconcile.align_reports(current_df, new_df), "bid"
        )


def test_reconciliation_fails_when_staging_run_is_missing(spark, tiny_dir, tmp_path):
    with pytest.raises(MissingTableError, match="earlier/staging/Nov_28_2017"):
        release_check.reconcile_reports(
            spark, tiny_dir, output_dir=tmp_path, staged_dir=tmp_path / "earlier"
        )
    assert not list(tmp_path.iterdir())


def test_findings_are_logged_and_stored_without_overwriting_other_tables(
    spark, tiny_dir, tmp_path, caplog
):
    book = Book.open(spark, tiny_dir)
    staging_store = TableStore(spark, tmp_path / "staged")
    results_store = TableStore(spark, tmp_path / "results")
    results_store.replace({"notes": spark.range(3)})
    with pytest.raises(MissingTableError, match="audit_dump"):
        release_check.check_candidate(book, staging_store, results_store)

    release_check.stage_candidate(book, staging_store)
    with pytest.raises(MissingTableError, match="2017-11-27"):
        release_check.check_candidate(
            Book(book.tables, Settings(as_of=date(2017, 11, 27))),
            staging_store,
            results_store,
        )

    with caplog.at_level("INFO", logger="payrisk"):
        stored = release_check.check_candidate(book, staging_store, results_store)
    assert stored.tables == [
        "ChequeUsersWhoLose",
        "chequeStatusChanged",
        "creditStatusChanged",
        "notes",
    ]
    assert stored.read("notes").count() == 3
    assert [record.args[0] for record in caplog.records] == list(
        reconcile.COMPARED_COLUMNS
    )


def test_published_staging_run_is_reconciled_without_modification(
    spark, tiny_dir, tmp_path
):
    def get_staging_mtimes():
        return {
            path: path.stat().st_mtime_ns for path in (tmp_path / "staging").rglob("*")
        }

    publish.publish_staging_reports(spark, tiny_dir, output_dir=tmp_path)
    original_mtimes = get_staging_mtimes()
    findings = release_check.reconcile_reports(
        spark, tiny_dir, output_dir=tmp_path, staged_dir=tmp_path
    )
    assert_matches_sql(findings, get_definition_sql("reconcile_reports"), tiny_dir)
    release_check.reconcile_reports(
        spark, tiny_dir, Settings().with_policy(cheque_version="v1"), tmp_path
    )
    assert get_staging_mtimes() == original_mtimes


def test_compare_with_production_reports_row_and_cell_differences(spark, tmp_path):
    def write_reports(namespace, calls, cheque_limit):
        shops = spark.createDataFrame(
            [("B1", Decimal(cheque_limit))], "bid string, `cheque limit` decimal(28,2)"
        )
        reports = {
            publish.CALL_LIST: spark.createDataFrame(
                calls, "bid string, phonenumber string, order_value double"
            ),
            publish.SUPPORT_VIEW: shops,
            publish.SUPPLY_CHAIN_VIEW: shops.selectExpr(
                "bid AS BusinessId", "'' AS note"
            ),
        }
        ReportArchive(spark, tmp_path, namespace).report(Settings().as_of).replace(
            reports
        )

    def compare():
        return release_check.compare_with_production(
            spark, tmp_path, output_dir=tmp_path
        )

    write_reports(
        "production",
        [
            ("B1", None, 0.1 + 0.2),
            ("B1", "1", None),
            ("B1", "2", 5.0),
            ("B2", None, None),
        ],
        30000,
    )
    with pytest.raises(MissingTableError, match="staging"):
        compare()
    write_reports(
        "staging",
        [("B1", None, 0.3), ("B1", "1", None), ("B1", "2", None), ("B3", "", 1.0)],
        0,
    )
    assert set(compare().collect()) == {
        ("call_list", "B1", "2", "order_value", "changed", "5.0", None),
        ("call_list", "B2", None, None, "removed", None, None),
        ("call_list", "B3", "", None, "added", None, None),
        ("support_view", "B1", None, "cheque limit", "changed", "30000.00", "0.00"),
    }


# Column overrides that trigger each change reason in an otherwise neutral aligned row.
LISTED = {"note_y": "BL"}
PRODUCT = {"credit_product_y": "Lender-PDC"}
CREDIT = {"creditActive": "yes"}
OPEN_CHEQUE = {"bounced_check_outstanding_y": 1}
OPEN_CREDIT = {"pdc_bounced_cheques_y": 1}
SIX_BOUNCES = {"totalEverBounced": 6}
REATTEMPTS = {"reattempt_pct": 0.26}


def make_changed_shops(spark, *row_overrides):
    """Build aligned rows, with IDs starting at 0, for shops that lost both cheque and credit eligibility."""
    shared_defaults = {
        "note": "NONE",
        "credit_product": "0",
        "bounced_check_outstanding": 0,
        "pdc_bounced_cheques": 0,
    }
    base_row = {
        f"{name}_{side}": value
        for name, value in shared_defaults.items()
        for side in "xy"
    }
    base_row |= {
        "takecheck_x": "yes",
        "takecheck_y": "no",
        "take_credit_x": "yes",
        "take_credit_y": "no",
    }
    base_row |= {"creditActive": "0", "totalEverBounced": 0, "reattempt_pct": 0.0}
    return spark.createDataFrame(
        [
            base_row | overrides | {"bid": bid}
            for bid, overrides in enumerate(row_overrides)
        ]
    )


def assert_explains(spark, explain_fn, cases):
    reasons_df = explain_fn(
        make_changed_shops(spark, *(overrides for overrides, _ in cases))
    )
    expected = {bid: reason for bid, (_, reason) in enumerate(cases) if reason}
    assert collect_by_key(reasons_df, "bid", "why_reason") == expected


def test_cheque_change_reasons_under_default_policy(spark):
    cases = [
        (LISTED | OPEN_CHEQUE, "changeInBL/WL"),
        (OPEN_CHEQUE | OPEN_CREDIT, "BouncedChequeOutstanding"),
        (OPEN_CREDIT | SIX_BOUNCES, "BouncedCreditOutstanding"),
        (SIX_BOUNCES, "5+BouncesCreditCheque"),
        ({"totalEverBounced": 5}, "Too Many Cheque Bounces"),
        ({"totalEverBounced": 3}, "Too Many Cheque Bounces"),
        ({"totalEverBounced": 2} | CREDIT | PRODUCT | REATTEMPTS, "Unclear"),
        (LISTED | {"takecheck_y": "yes"}, None),
    ]
    assert_explains(
        spark,
        lambda aligned: reconcile.explain_cheque_changes(aligned, Policy()),
        cases,
    )


def test_cheque_change_reasons_under_v1_policy(spark):
    cases = [
        (LISTED | CREDIT, "changeInBL/WL"),
        (CREDIT | PRODUCT, "HasCreditNoCheque"),
        (PRODUCT | OPEN_CHEQUE, "creditProductChange"),
        (OPEN_CHEQUE | OPEN_CREDIT, "BouncedChequeOutstanding"),
        (OPEN_CREDIT | SIX_BOUNCES, "BouncedCreditOutstanding"),
        (SIX_BOUNCES | REATTEMPTS, "5+BouncesCreditCheque"),
        (REATTEMPTS | {"totalEverBounced": 5}, "25pctReattempt"),
        ({"reattempt_pct": 0.25, "totalEverBounced": 4}, "RelaxedAllowedBounces"),
        ({"totalEverBounced": 3}, "Unclear"),
    ]
    assert_explains(
        spark,
        lambda aligned: reconcile.explain_cheque_changes(
            aligned, Policy(cheque_version="v1")
        ),
        cases,
    )


def test_credit_change_reasons(spark):
    cases = [
        (LISTED, "changeInBL/WL"),
        (PRODUCT, None),
        (CREDIT | PRODUCT | OPEN_CHEQUE, "creditProductChange"),
        (CREDIT | OPEN_CHEQUE | OPEN_CREDIT, "BouncedChequeOutstanding"),
        (CREDIT | OPEN_CREDIT | SIX_BOUNCES, "BouncedCreditOutstanding"),
        (CREDIT | SIX_BOUNCES | REATTEMPTS, "5+BouncesCreditCheque"),
        (CREDIT | REATTEMPTS | {"totalEverBounced": 5}, "25pctReattempt"),
        (CREDIT | {"reattempt_pct": 0.25}, "Unclear"),
    ]
    assert_explains(
        spark,
        lambda aligned: reconcile.explain_credit_changes(aligned, Policy()),
        cases,
    )


def test_credit_reason_ranking_includes_shops_without_an_account(spark):
    aligned = make_changed_shops(
        spark, CREDIT, LISTED, {}, {"take_credit_x": "no", "take_credit_y": "yes"}
    )
    assert reconcile.count_credit_change_reasons(aligned, Policy()).collect() == [
        ("Not Activated for Credit", 2, 1),
        ("Unclear", 1, 2),
        ("changeInBL/WL", 1, 3),
    ]


def test_shop_missing_from_new_report_is_classified_as_exception_list_change(limits):
    aligned = reconcile.align_with_limits(
        views.to_legacy_layout(limits), limits.filter("bid NOT IN ('B0', 'B6')")
    )
    assert collect_by_key(
        reconcile.explain_cheque_changes(aligned, Policy()),
        "bid",
        "takeChequeStatus",
        "why_reason",
    ) == {
        "B0": ("yes->no", "changeInBL/WL"),
        "B6": ("no->yes", "changeInBL/WL"),
    }


def test_lost_cheque_lookback_starts_on_october_29(spark):
    bids = ("B1", "B2", "B3", "B4", "B5")
    legacy_row = {"report_date": date(2017, 11, 28), "note": "NONE", "takecheck": "yes"}
    source = tables(
        spark,
        businesses=[shop(bid) for bid in bids],
        credit_accounts=[account(bid) for bid in bids[:4]],
        legacy_report=[legacy_row | {"bid": bid} for bid in bids],
        cheque_ledger=[
            *(cheque(bid, "2017-10-28", "1") for bid in bids),
            *(cheque(bid, "2017-10-29", "20") for bid in ("B1", "B2", "B3", "B5")),
            cheque("B1", "2018-01-01", "300"),
            cheque("B4", "2017-11-01", "Rs 5"),
        ],
        credit_ledger=[
            make_collection(
                "B1", cheque_collected_date="2017-10-29", net_collection_amount="700"
            ),
            make_collection(
                "B2", cheque_collected_date="2017-10-28", net_collection_amount="700"
            ),
            make_collection(
                "B3", cheque_collected_date="2017-10-29", net_collection_amount="tbd"
            ),
        ],
    )
    assert sorted(lost_cheque_usage(spark, source).collect()) == [
        ("B1", 2, 320),
        ("B2", 1, 20),
        ("B3", 1, 20),
    ]
    impact = lost_cheque_impact(spark, source)
    assert collect_by_key(impact, "bid", "takeCheque", *impact.columns[-4:]) == {
        "B1": ("yes", 2, 320, 1, 700),
        "B2": ("yes", 1, 20, None, None),
        "B3": ("yes", 1, 20, 0, 0),
    }
