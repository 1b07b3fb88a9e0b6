"""Streaming results match batch results regardless of row order, micro-batching and restarts."""

import csv
import random
import time
from concurrent.futures import ThreadPoolExecutor
from datetime import date
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.errors import AnalysisException, StreamingQueryException

from payrisk import Book, Settings
from payrisk.catalog import entry_points
from payrisk.operators.joins import filter_to_cohort
from payrisk.sources.files import Folder
from payrisk.sources.schemas import SHEET_SCHEMAS, SchemaError
from payrisk.sources.store import TableStore
from payrisk.sources.tables import table_path
from payrisk.sql_definitions import get_definition_sql
from payrisk.streaming import ledgers, orders
from payrisk.streaming.inbox import stream_sheet_inbox
from payrisk.streaming.runner import TriggerConfig
from tests.awkward import generate_edge_case_tables
from tests.builders import (
    account,
    make_arrow_table,
    bounce,
    make_buyer,
    collect_by_key,
    cheque,
    line,
    promise,
    shop,
    write_tables,
)
from tests.compare import assert_matches_sql, assert_same_rows

STREAMED_TABLES = {
    "stream_cheque_ingest": ["cheque_ledger"],
    "stream_delivery_blocks": ["cheque_ledger", "credit_ledger"],
    "stream_credit_headroom": ["credit_ledger"],
    "stream_bounce_episodes": ["cheque_ledger"],
    "stream_unrecorded_cheques": ["store_visits", "cheque_ledger"],
    "stream_daily_orders": ["order_items"],
    "stream_latest_promise": ["promises"],
    "stream_call_alerts": ["promises"],
}
LEDGER_STREAMS = [
    name
    for name, streamed in STREAMED_TABLES.items()
    if SHEET_SCHEMAS.keys() & streamed
]


def deliver(data_dir, table, rows):
    """Atomically add a Parquet file of Arrow rows to a streaming source table."""
    table_dir = Path(table_path(data_dir, table))
    staging_path = table_dir / "_upload"
    pq.write_table(rows, staging_path)
    staging_path.rename(table_dir / f"part-{len(list(table_dir.iterdir()))}.parquet")


def write_csv_export(path, rows, reordered=False):
    """Write Arrow rows as CSV; ``reordered`` mimics another spreadsheet program (reversed columns, BOM, CRLF)."""
    rows = rows.select(rows.column_names[::-1]) if reordered else rows
    path.parent.mkdir(parents=True, exist_ok=True)
    with path.open(
        "w", newline="", encoding="utf-8-sig" if reordered else "utf-8"
    ) as file:
        writer = csv.DictWriter(
            file, rows.column_names, lineterminator="\r\n" if reordered else "\n"
        )
        writer.writeheader()
        writer.writerows(rows.to_pylist())


@pytest.fixture(scope="module")
def planned_stops():
    """Map an output directory to a failure point: ``before`` or ``after`` its job's next commit."""
    failure_points = {}
    original_create_text = Folder.create_text

    def create_text_or_fail(folder, name, text):
        failure_point = next(
            (
                failure_points.pop(root)
                for root in list(failure_points)
                if folder.path.startswith(root)
            ),
            None,
        )
        if failure_point != "before":
            original_create_text(folder, name, text)
        if failure_point:
            raise InterruptedError(f"stopped {failure_point} publishing")

    with pytest.MonkeyPatch.context() as monkeypatch:
        monkeypatch.setattr(Folder, "create_text", create_text_or_fail)
        yield failure_points


@pytest.fixture(scope="module")
def interrupted_runs(spark, tmp_path_factory, planned_stops):
    """Run each stream on shuffled, multi-file input with two injected failures; return futures by name."""
    rows = generate_edge_case_tables(seed=1)

    def run_with_failures(name, base_dir):
        streamed_tables = STREAMED_TABLES[name]
        output_dir = str(base_dir / "out")
        data_dir = write_tables(base_dir / "in", streamed=streamed_tables, **rows)
        files = []
        for table in streamed_tables:
            arrow_table = make_arrow_table(table, rows[table])
            shuffled_indices = random.Random(0).sample(
                range(len(arrow_table)), len(arrow_table)
            )
            files += [
                (part, table, arrow_table.take(shuffled_indices[part::4]))
                for part in range(4)
            ]
        first, second, *rest = sorted(files, key=lambda file: file[0])

        def run_stream():
            return entry_points()[name](
                spark,
                data_dir,
                output_dir=output_dir,
                pace=TriggerConfig(files_per_batch=1),
            )

        run_stream()
        for failure_point, (_, table, part) in {
            "after": first,
            "before": second,
        }.items():
            deliver(data_dir, table, part)
            planned_stops[output_dir] = failure_point
            with pytest.raises(
                StreamingQueryException, match=f"stopped {failure_point}"
            ):
                run_stream()
        for _, table, part in rest:
            deliver(data_dir, table, part)
        run_stream()
        return run_stream()

    with ThreadPoolExecutor(4) as pool:
        return {
            name: pool.submit(run_with_failures, name, tmp_path_factory.mktemp(name))
            for name in STREAMED_TABLES
        }


@pytest.mark.parametrize("name", STREAMED_TABLES)
def test_stream_matches_batch_despite_order_batching_and_restarts(
    interrupted_runs, awkward_dir, name
):
    assert_matches_sql(
        interrupted_runs[name].result(), get_definition_sql(name), awkward_dir
    )


def test_late_arriving_bounce_merges_two_episodes(spark, tmp_path):
    data_dir = write_tables(tmp_path / "in", streamed=["cheque_ledger"])

    def ingest_and_get_episodes(*days):
        deliver(
            data_dir,
            "cheque_ledger",
            make_arrow_table("cheque_ledger", [bounce("B1", day) for day in days]),
        )
        episodes_df = ledgers.stream_bounce_episodes(
            spark, data_dir, output_dir=tmp_path
        )
        return sorted(
            (str(row.first_date), row.bounces) for row in episodes_df.collect()
        )

    separate_episodes = [("2017-06-01", 1), ("2017-06-29", 1), ("2017-07-14", 1)]
    assert (
        ingest_and_get_episodes(*(day for day, _ in separate_episodes))
        == separate_episodes
    )
    assert ingest_and_get_episodes("2017-06-15") == [
        ("2017-06-01", 3),
        ("2017-07-14", 1),
    ]


def test_stale_alert_is_retracted(spark, tmp_path):
    data_dir = write_tables(
        tmp_path / "in",
        streamed=["promises"],
        businesses=[shop("B1")],
        buyers=[make_buyer("C1", "B1")],
        order_items=[line(1, "C1", 11_000), line(2, "C1", -2_000)],
        cheque_ledger=[cheque("B1")] * 5,
    )

    def ingest_and_get_alerts(line_id):
        deliver(data_dir, "promises", make_arrow_table("promises", [promise(line_id)]))
        return orders.stream_call_alerts(spark, data_dir, output_dir=tmp_path).collect()

    assert ingest_and_get_alerts(1) == [
        ("B1", None, 11_000, "Cheque Limit Insufficient")
    ]
    assert ingest_and_get_alerts(2) == []


def test_interval_trigger_keeps_polling_for_new_files(spark, tmp_path):
    data_dir = write_tables(tmp_path / "in", streamed=["promises"])
    store = TableStore(spark, tmp_path / "latest_promise")
    trigger = TriggerConfig(interval="100 milliseconds")
    with ThreadPoolExecutor(1) as pool:
        future = pool.submit(
            orders.stream_latest_promise,
            spark,
            data_dir,
            output_dir=tmp_path,
            pace=trigger,
        )
        try:
            for batch_id in range(2):
                deliver(
                    data_dir,
                    "promises",
                    make_arrow_table("promises", [promise(batch_id)]),
                )
                deadline = time.monotonic() + 60
                while not store.current().has_reached(batch_id):
                    assert time.monotonic() < deadline and not future.done()
                    time.sleep(0.1)
        finally:
            for query in spark.streams.active:
                query.processAllAvailable()
                query.stop()
    assert future.result().count() == 2


def test_rejects_store_with_missing_checkpoint(spark, empty_dir, tmp_path):
    with TableStore(spark, tmp_path / "latest_promise").change(
        position=4
    ) as transaction:
        transaction.replace("promises", spark.range(1))
    with pytest.raises(RuntimeError, match="has lost"):
        orders.stream_latest_promise(spark, empty_dir, output_dir=tmp_path)


def test_malformed_rows_are_quarantined_with_raw_values(spark, tmp_path):
    ledger = [
        cheque("B1"),
        cheque("B1", day=""),
        cheque("B1", day="soon"),
        cheque("B1", amount="Rs 5"),
        {},
    ]
    ledgers.stream_cheque_ingest(
        spark, write_tables(tmp_path / "in", cheque_ledger=ledger), output_dir=tmp_path
    )
    quarantined_df = TableStore(spark, tmp_path / "cheque_ingest").read("quarantine")
    assert sorted(
        quarantined_df.select("sheet_row", "cheque_date", "amount").collect()
    ) == [
        (3, "soon", "1000"),
        (4, "2017-06-01", "Rs 5"),
    ]


def test_delivery_blocks_match_batch_under_v1_cheque_policy(spark, awkward_dir):
    v1_settings = Settings().with_policy(cheque_version="v1")
    streamed_df = ledgers.stream_delivery_blocks(spark, awkward_dir, v1_settings)
    limits_df = Book.open(spark, awkward_dir, v1_settings).limits
    assert_same_rows(
        streamed_df,
        filter_to_cohort(limits_df, streamed_df).select(*streamed_df.columns),
    )


def test_missing_column_fails_schema_validation_at_startup(spark, tmp_path):
    data_dir = write_tables(tmp_path, streamed=["promises"])
    deliver(
        data_dir,
        "promises",
        make_arrow_table("promises", [promise(1)]).drop_columns("recorded_at"),
    )
    with pytest.raises(SchemaError, match="recorded_at"):
        orders.stream_latest_promise(spark, data_dir)


@pytest.fixture(scope="module")
def runs_on_csv(spark, tmp_path_factory):
    """Run the ledger streams with each sheet in two CSV files of different layouts; return futures by name."""
    data_dir = tmp_path_factory.mktemp("csv")
    for table, rows in generate_edge_case_tables(seed=1).items():
        arrow_table = make_arrow_table(table, rows)
        if table in SHEET_SCHEMAS:
            write_csv_export(
                data_dir / f"{table}.csv" / "first.csv",
                arrow_table[: len(arrow_table) // 2],
            )
            write_csv_export(
                data_dir / f"{table}.csv" / "second.csv",
                arrow_table[len(arrow_table) // 2 :],
                reordered=True,
            )
        else:
            pq.write_table(arrow_table, table_path(data_dir, table))
    with ThreadPoolExecutor(5) as pool:
        return {
            name: pool.submit(
                entry_points()[name],
                spark,
                str(data_dir),
                pace=TriggerConfig(files_per_batch=1),
            )
            for name in LEDGER_STREAMS
        }


@pytest.mark.parametrize("name", LEDGER_STREAMS)
def test_ledger_streams_match_batch_on_csv(runs_on_csv, awkward_dir, name):
    assert_matches_sql(
        runs_on_csv[name].result(), get_definition_sql(name), awkward_dir
    )


def test_streams_single_csv_file_and_rejects_missing_source(spark, tmp_path):
    with pytest.raises(AnalysisException, match="PATH_NOT_FOUND"):
        ledgers.stream_bounce_episodes(spark, str(tmp_path))
    write_csv_export(
        tmp_path / "cheque_ledger.csv",
        make_arrow_table("cheque_ledger", [bounce("B1")]),
    )
    assert collect_by_key(
        ledgers.stream_bounce_episodes(spark, str(tmp_path)), "bid", "bounces"
    ) == {"B1": 1}


def test_stored_days_waiting_reflect_run_date(spark, tmp_path):
    visit = {"store_id": "B1", "attempt_date": date(2017, 11, 21), "cheque": "42"}
    data_dir = write_tables(tmp_path / "in", store_visits=[visit])
    for day, expected in {28: (7, False), 29: (8, True)}.items():
        ledgers.stream_unrecorded_cheques(
            spark, data_dir, Settings(as_of=date(2017, 11, day)), tmp_path
        )
        stored_df = TableStore(spark, tmp_path / "unrecorded_cheques").read(
            "unrecorded"
        )
        assert collect_by_key(stored_df, "bid", "days_waiting", "overdue") == {
            "B1": expected
        }


def test_inbox_routes_files_by_header(spark, tmp_path):
    inbox = tmp_path / "inbox"
    accounts = make_arrow_table("credit_accounts", [account("B1"), account("B2")])

    def ingest_inbox():
        return sorted(stream_sheet_inbox(spark, inbox, output_dir=tmp_path).collect())

    with pytest.raises(FileNotFoundError):
        ingest_inbox()
    write_csv_export(inbox / "a", accounts)
    write_csv_export(
        inbox / "b",
        make_arrow_table("cheque_ledger", [cheque("B1"), {"sheet_row": None}]),
        reordered=True,
    )
    write_csv_export(inbox / "c", accounts.drop_columns("product"))
    expected = [
        ("cheque_ledger", 1, "2017-06-01|B1|1000|Cleared||||"),
        ("credit_accounts", 1, "B1||ACTIVE|20000|50000|Lender-PDC"),
        ("credit_accounts", 2, "B2||ACTIVE|20000|50000|Lender-PDC"),
    ]
    assert ingest_inbox() == expected

    write_csv_export(
        inbox / "a again",
        make_arrow_table("credit_accounts", [account("B1"), {}]),
        reordered=True,
    )
    assert ingest_inbox() == [*expected[:2], ("credit_accounts", 2, "|||||")]
    quarantined = TableStore(spark, tmp_path / "sheets").read("quarantine").collect()
    assert sorted((Path(file).name, reason) for file, reason in quarantined) == [
        ("b", "some rows have no sheet_row"),
        ("c", "the header fits 0 sheets"),
    ]
