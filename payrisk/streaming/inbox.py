"""Streaming ingestion of sheet exports from a single inbox folder, regardless of file name."""

from __future__ import annotations

from collections.abc import Mapping
from functools import partial, reduce

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from payrisk.settings import DEFAULTS, Settings, SourceNames
from payrisk.sources import sheets
from payrisk.sources.concurrency import run_concurrently
from payrisk.sources.files import Folder
from payrisk.sources.keyed import KeyedTable, partition_by_id_range
from payrisk.sources.store import Draft
from payrisk.streaming.runner import (
    AVAILABLE_NOW,
    StreamSource,
    TriggerConfig,
    stream_file_paths,
    read_csv_headers,
    run_stream,
    stream_store,
)

INBOX_SHEETS = ("cheque_ledger", "credit_ledger", "credit_accounts")
QUARANTINE = "quarantine"


def stream_sheet_inbox(
    spark: SparkSession,
    inbox: str,
    settings: Settings = DEFAULTS,
    output_dir: str | None = None,
    pace: TriggerConfig = AVAILABLE_NOW,
) -> DataFrame:
    """Route each incoming CSV file to a sheet by its header and upsert it into that sheet's table.

    Rows are upserted by ``sheet_row``, so a file may safely be delivered twice. A file whose header matches
    zero or multiple sheets is skipped and recorded in the ``quarantine`` table. A file with rows missing
    ``sheet_row`` is also recorded there, but its valid rows are ingested. Returns each stored row's sheet,
    row number and remaining values, concatenated with ``|`` into ``cells``.
    """
    if not Folder(spark, str(inbox)).holds("."):
        raise FileNotFoundError(f"there is no inbox {inbox}")
    source = StreamSource(stream_file_paths(spark, str(inbox), pace))
    stored_tables = run_stream(
        stream_store(spark, output_dir, "sheets"),
        source,
        partial(_ingest_batch, settings.names),
        pace,
    )

    def format_sheet_rows(sheet: str) -> DataFrame:
        df = stored_tables.read(sheet)
        cells = F.concat_ws("|", *df.drop("sheet_row").columns)
        return df.select(F.lit(sheet).alias("sheet"), "sheet_row", cells.alias("cells"))

    return reduce(DataFrame.union, map(format_sheet_rows, INBOX_SHEETS))


def _ingest_batch(names: SourceNames, draft: Draft, batch: DataFrame) -> None:
    spark = batch.sparkSession
    headers = read_csv_headers(batch)
    column_mappings = {sheet: names.columns.get(sheet, {}) for sheet in INBOX_SHEETS}
    sheets_by_path = {
        path: [
            sheet
            for sheet in INBOX_SHEETS
            if not header.missing(sheet, column_mappings[sheet])
        ]
        for path, header in headers.items()
    }

    def ingest_sheet(sheet: str) -> DataFrame:
        sheet_headers = {
            path: headers[path]
            for path, matches in sheets_by_path.items()
            if matches == [sheet]
        }
        return _upsert_rows(
            draft,
            sheet,
            sheets.read_cells(spark, sheet_headers, sheet, column_mappings[sheet]),
        )

    missing_key_dfs = run_concurrently(ingest_sheet, INBOX_SHEETS).values()
    quarantine_df = reduce(
        DataFrame.union,
        missing_key_dfs,
        _build_rejected_files_df(spark, sheets_by_path),
    )
    if QUARANTINE not in draft or not quarantine_df.isEmpty():
        draft.append(QUARANTINE, quarantine_df)


def _upsert_rows(draft: Draft, sheet: str, raw_df: DataFrame) -> DataFrame:
    """Upsert the latest file's row for each ``sheet_row`` and return the files with missing or invalid keys."""
    has_valid_key = F.col("sheet_row").try_cast("bigint").isNotNull()
    row_struct = F.struct("file", *raw_df.drop("file", "sheet_row").columns)
    grouped = raw_df.filter(has_valid_key).groupBy(
        F.col("sheet_row").try_cast("bigint").alias("sheet_row")
    )
    latest_df = (
        grouped.agg(F.max(row_struct).alias("row"))
        .select("sheet_row", "row.*")
        .drop("file")
    )
    KeyedTable(sheet, ("sheet_row",), partition_by_id_range("sheet_row")).upsert(
        draft, latest_df
    )
    return (
        raw_df.filter(~has_valid_key)
        .select("file.file_path", F.lit("some rows have no sheet_row"))
        .distinct()
    )


def _build_rejected_files_df(
    spark: SparkSession, sheets_by_path: Mapping[str, list[str]]
) -> DataFrame:
    reasons = {
        path: f"the header fits {len(matches)} sheets"
        for path, matches in sheets_by_path.items()
        if len(matches) != 1
    }
    columns = {
        "file": pa.array(list(reasons), pa.string()),
        "reason": pa.array(reasons.values(), pa.string()),
    }
    return spark.createDataFrame(pa.table(columns))
