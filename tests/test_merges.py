"""Tests for jobs that merge new input into stored tables."""

from datetime import date
from pathlib import Path

import pytest
from pyspark.sql import functions as F

from payrisk import Book, Settings, Tables
from payrisk.jobs import history, incremental, ledger_merge, sync
from payrisk.settings import SourceNames
from payrisk.sources.files import Folder
from payrisk.sources.schemas import SchemaError
from payrisk.sources.store import TableStore
from tests.builders import bounce, collect_by_key, cheque, shop, tables
from tests.compare import assert_same_rows


@pytest.fixture
def stopped_before_publishing(monkeypatch):
    """Return a helper that runs a job and interrupts it after the data is written but before the commit."""

    def raise_interrupted(*args):
        raise InterruptedError

    def run_interrupted(job):
        with monkeypatch.context() as patcher, pytest.raises(InterruptedError):
            patcher.setattr(Folder, "create_text", raise_interrupted)
            job()

    return run_interrupted


def test_updated_export_is_merged_and_logged_exactly_once(
    spark, tmp_path, stopped_before_publishing
):
    initial_export = tables(
        spark,
        cheque_ledger=[
            cheque("B1", day=None),
            bounce("B2", status="Bounced"),
            cheque("B3"),
        ],
    )
    updated_export = tables(
        spark, cheque_ledger=[cheque("B1", day=None), bounce("B2"), {}, cheque("B4")]
    )
    store = TableStore(spark, tmp_path / "cheque_ledger")

    def merge_export(export):
        return ledger_merge.merge_cheque_export(spark, export, output_dir=tmp_path)

    assert {row.action for row in merge_export(initial_export).collect()} == {
        "inserted"
    }
    stopped_before_publishing(lambda: merge_export(updated_export))
    assert_same_rows(
        store.read(ledger_merge.LEDGER_TABLE.name), Book(initial_export).cheques
    )

    assert sorted(merge_export(updated_export).collect()) == [
        (2, "updated", "B2", "Bounced", "Replaced"),
        (3, "deleted", None, "Cleared", None),
        (4, "inserted", "B4", None, "Cleared"),
    ]
    assert merge_export(updated_export).isEmpty()
    assert_same_rows(
        store.read(ledger_merge.LEDGER_TABLE.name), Book(updated_export).cheques
    )
    assert collect_by_key(
        store.read(ledger_merge.CHANGE_LOG_TABLE).groupBy("merge").count(),
        "merge",
        "count",
    ) == {1: 3, 2: 3}
    assert store.current().number == 2


def test_incremental_limits_match_full_recompute(
    spark, awkward_dir, tmp_path, stopped_before_publishing
):
    source_tables = Tables.of(spark, awkward_dir)

    def get_batch(batch_id):
        ledgers = source_tables.open("cheque_ledger", "credit_ledger")
        return source_tables.replacing(
            **{
                name: df.filter(F.col("sheet_row") % 3 == batch_id)
                for name, df in ledgers.items()
            }
        )

    def apply_batch(batch_id):
        return incremental.update_limits(
            spark, get_batch(batch_id), output_dir=tmp_path
        )

    store = TableStore(spark, tmp_path / "live_limits")
    initial_limits_df = incremental.store_limits(
        spark, get_batch(0), output_dir=tmp_path
    )
    stopped_before_publishing(lambda: apply_batch(1))
    assert_same_rows(store.read(incremental.LIMITS_TABLE.name), initial_limits_df)

    for batch_id in (1, 2, 1):
        apply_batch(batch_id)
    assert_same_rows(
        store.read(incremental.LIMITS_TABLE.name), Book(source_tables).limits
    )


def test_reassigning_bounce_updates_both_shops(spark, tmp_path):
    shops = [shop("B1"), shop("B2"), shop("B3")]
    initial_tables = tables(
        spark, businesses=shops, cheque_ledger=[bounce("B1", status="Bounced")]
    )
    incremental.store_limits(spark, initial_tables, output_dir=tmp_path)
    corrected_tables = tables(
        spark, cheque_ledger=[bounce("B2", status="Bounced"), cheque("B9")]
    )
    result_df = incremental.update_limits(spark, corrected_tables, output_dir=tmp_path)
    assert collect_by_key(
        result_df, "bid", "deliver_before", "deliver", "new_rows"
    ) == {
        "B1": ("no", "yes", 0),
        "B2": ("yes", "no", 1),
        "B3": ("yes", "yes", 0),
    }


def test_history_merge_resumes_and_skips_already_merged_days(
    spark, tmp_path, stopped_before_publishing
):
    days = [date(2017, 11, day) for day in (7, 14, 21)]
    notes = {
        "steady": ["WL", "WL", "WL"],
        "changed": ["WL", "BL", "BL"],
        "returned": ["WL", None, "WL"],
    }
    reports = [
        {"report_date": day, "bid": bid, "note": note, "storename": str(day)}
        for bid in notes
        for day, note in zip(days, notes[bid])
        if note
    ]

    def merge_reports(end_date):
        source_tables = tables(
            spark,
            legacy_report=[row for row in reports if row["report_date"] <= end_date],
        )
        return history.decision_history_merge(spark, source_tables, output_dir=tmp_path)

    merge_reports(days[0])
    stopped_before_publishing(lambda: merge_reports(days[2]))
    merge_reports(days[2])
    assert sorted(
        merge_reports(days[2])
        .select("bid", "valid_from", "valid_to", "is_current", "note")
        .collect()
    ) == [
        ("changed", days[0], days[1], False, "WL"),
        ("changed", days[1], None, True, "BL"),
        ("returned", days[0], days[1], False, "WL"),
        ("returned", days[2], None, True, "WL"),
        ("steady", days[0], None, True, "WL"),
    ]
    assert TableStore(spark, tmp_path / "decision_history").current().number == len(
        days
    )


def test_sync_rewrites_only_changed_partitions(
    spark, tmp_path, stopped_before_publishing
):
    def make_visit(day, store_id="B1", cheque=None):
        return {
            "store_id": store_id,
            "attempt_date": day and date(2017, 11, day),
            "cheque": cheque,
        }

    initial_tables = tables(
        spark,
        store_visits=[
            make_visit(1),
            make_visit(2, "x"),
            make_visit(3),
            make_visit(None),
            make_visit(None),
        ],
    )
    updated_tables = tables(
        spark,
        store_visits=[
            make_visit(1),
            make_visit(2, None, "x"),
            make_visit(4),
            make_visit(4),
            make_visit(None),
        ],
    )
    store = sync.get_replica_store(spark, tmp_path)

    def run_sync(source_tables):
        report_df = sync.warehouse_sync(
            spark, source_tables, output_dir=tmp_path
        ).withColumn("day", F.day("row_day"))
        return collect_by_key(
            report_df, "day", "rows_added", "rows_removed", "stored_rows", "rewritten"
        )

    def get_data_files():
        return set(store.read("store_visits").inputFiles())

    run_sync(initial_tables)
    initial_files = get_data_files()
    stopped_before_publishing(lambda: run_sync(updated_tables))
    assert get_data_files() == initial_files

    assert run_sync(updated_tables) == {
        1: (0, 0, 1, False),
        2: (1, 1, 1, True),
        3: (0, 1, 0, True),
        4: (2, 0, 2, True),
        None: (0, 1, 1, True),
    }
    assert_same_rows(store.read("store_visits"), updated_tables["store_visits"])
    assert [Path(file).parent.name for file in get_data_files() & initial_files] == [
        "partition=2017-11-01"
    ]
    updated_files = get_data_files()
    assert not any(rewritten for *_, rewritten in run_sync(updated_tables).values())
    assert get_data_files() == updated_files


def test_sync_writes_nothing_when_mapped_column_is_missing(spark, empty_dir, tmp_path):
    source_names = SourceNames(columns={"promises": {"made_at": "recorded_at"}})
    with pytest.raises(SchemaError, match="recorded_at"):
        sync.warehouse_sync(spark, empty_dir, Settings(names=source_names), tmp_path)
    assert not list(tmp_path.iterdir())
