"""Tests for reruns, failure handling and write isolation in the publish, snapshot and validation jobs."""

from dataclasses import replace
from datetime import date, datetime

import pytest

from payrisk import Settings, Tables
from payrisk.jobs import publish, snapshot, validate
from payrisk.sources.archive import PRODUCTION, STAGING, ReportArchive
from payrisk.sources.schemas import WAREHOUSE_SCHEMAS, SchemaError
from payrisk.sources.store import Draft
from tests.builders import bounce, make_buyer, cheque, line, promise, shop, tables

TODAY = date(2017, 11, 28)
TOMORROW = date(2017, 11, 29)


def make_single_shop_tables(spark, status):
    """Build input tables for one shop with deliveries today and tomorrow and a bounce with the given status."""
    return tables(
        spark,
        businesses=[shop("B1")],
        buyers=[make_buyer("C1", "B1")],
        order_items=[line(1, "C1")],
        promises=[promise(1), promise(1, datetime(2017, 11, 29))],
        cheque_ledger=[bounce("B1", status=status)],
    )


def count_report_rows(spark, root, namespace, report_date):
    report = ReportArchive(spark, root, namespace).report(report_date).current()
    return {table: report.read(table).count() for table in report.tables}


def test_rerun_atomically_overwrites_only_its_run_date(spark, tmp_path, monkeypatch):
    blocked_inputs = make_single_shop_tables(spark, "Bounced")
    paid_inputs = make_single_shop_tables(spark, "Replaced")
    initial_counts = {"call_list": 1, "support_view": 1, "supply_chain_view": 1}
    for run_date in (TODAY, TOMORROW):
        publish.publish_daily_reports(
            spark, blocked_inputs, Settings(as_of=run_date), tmp_path
        )

    original_replace = Draft.replace

    def fail_on_export(draft, table, df):
        if table == publish.SUPPLY_CHAIN_VIEW:
            raise OSError("no space")
        return original_replace(draft, table, df)

    with monkeypatch.context() as patcher, pytest.raises(OSError, match="no space"):
        patcher.setattr(Draft, "replace", fail_on_export)
        publish.publish_daily_reports(spark, paid_inputs, output_dir=tmp_path)
    assert count_report_rows(spark, tmp_path, PRODUCTION, TODAY) == initial_counts

    (summary,) = publish.publish_daily_reports(
        spark, paid_inputs, output_dir=tmp_path
    ).collect()
    assert (summary.deliver, summary.eligibleForCheque, summary.calls) == (
        "yes",
        "TRUE",
        0,
    )
    assert count_report_rows(spark, tmp_path, PRODUCTION, TODAY) == initial_counts | {
        "call_list": 0
    }
    assert count_report_rows(spark, tmp_path, PRODUCTION, TOMORROW) == initial_counts


def test_staging_never_writes_to_production(spark, tmp_path):
    publish.publish_staging_reports(
        spark, make_single_shop_tables(spark, "Bounced"), output_dir=tmp_path
    )
    expected_counts = dict.fromkeys(
        ["audit_dump", "call_list", "support_view", "supply_chain_view"], 1
    )
    assert count_report_rows(spark, tmp_path, STAGING, TODAY) == expected_counts
    with pytest.raises(ValueError, match="production"):
        publish.publish_staging_reports(
            spark, tables(spark), output_dir=tmp_path, namespace=PRODUCTION
        )
    assert [folder.name for folder in tmp_path.iterdir()] == [STAGING]


@pytest.mark.parametrize(
    ("job", "table", "column"),
    [
        (publish.publish_daily_reports, "promises", "updated_promise_time"),
        (publish.publish_staging_reports, "credit_ledger", "ever_bounced"),
        (snapshot.warehouse_load, "store_visits", "cheque"),
        (validate.ledger_validation, "credit_accounts", "product"),
    ],
)
def test_missing_column_fails_before_any_write(spark, tmp_path, job, table, column):
    inputs = tables(spark)
    with pytest.raises(SchemaError, match=column):
        job(
            spark,
            inputs.replacing(**{table: inputs[table].drop(column)}),
            output_dir=tmp_path,
        )
    assert not list(tmp_path.iterdir())


def test_call_list_by_day_overwrites_only_requested_date_range(spark, tmp_path):
    assert (
        publish.call_list_by_day(
            spark, make_single_shop_tables(spark, "Bounced"), output_dir=tmp_path
        ).count()
        == 2
    )
    rerun_df = publish.call_list_by_day(
        spark,
        make_single_shop_tables(spark, "Replaced"),
        output_dir=tmp_path,
        first_day=TOMORROW,
        last_day=TOMORROW,
    )
    assert rerun_df.count() == 0
    assert count_report_rows(spark, tmp_path, publish.CALLS_AHEAD, TODAY) == {
        "call_list": 1
    }
    assert count_report_rows(spark, tmp_path, publish.CALLS_AHEAD, TOMORROW) == {
        "call_list": 0
    }
    with pytest.raises(ValueError, match="before"):
        publish.call_list_by_day(
            spark, tables(spark), first_day=TOMORROW, last_day=TODAY
        )


def test_snapshot_matches_latest_load_for_its_date(spark, awkward_dir, tmp_path):
    source = Tables.of(spark, awkward_dir)
    snapshot.warehouse_load(
        spark, make_single_shop_tables(spark, "Bounced"), output_dir=tmp_path
    )
    snapshot.warehouse_load(spark, source, output_dir=tmp_path)
    snapshot.warehouse_load(
        spark, tables(spark), replace(Settings(), as_of=TOMORROW), tmp_path
    )

    stored = Tables(
        ReportArchive(spark, tmp_path, snapshot.SNAPSHOTS).report(TODAY).read
    )
    for table in WAREHOUSE_SCHEMAS:
        assert stored[table].dtypes == source[table].dtypes
        assert sorted(map(repr, stored[table].collect())) == sorted(
            map(repr, source[table].collect())
        )


def test_strict_validation_fails_on_unparseable_cells_but_not_on_unknown_shops(
    spark, tmp_path
):
    unknown_shop_inputs = tables(
        spark, cheque_ledger=[cheque("B9", day="", amount=None)]
    )
    assert validate.ledger_validation(
        spark, unknown_shop_inputs, strict=True
    ).collect() == [("cheque_ledger", 1, "bid", "B9", "unknown_shop")]
    unparseable_inputs = tables(
        spark,
        businesses=[shop("B1")],
        cheque_ledger=[cheque("B1", day="soon", amount=" ")],
    )
    with pytest.raises(validate.UnparseableCellsError, match="2 dates or amounts"):
        validate.ledger_validation(
            spark, unparseable_inputs, output_dir=tmp_path, strict=True
        )
    assert count_report_rows(spark, tmp_path, validate.VALIDATION, TODAY) == {
        "quarantine": 2
    }
