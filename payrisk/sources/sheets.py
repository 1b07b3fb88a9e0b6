"""Read and write CSV exports of spreadsheets, preserving cell values exactly."""

from __future__ import annotations

import csv
import io
import re
from collections import defaultdict
from collections.abc import Iterable, Mapping
from functools import partial, reduce
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from payrisk.functions.parsing import as_typed
from payrisk.sources.concurrency import run_concurrently
from payrisk.sources.files import Folder
from payrisk.sources.schemas import SHEET_SCHEMAS, SchemaError

# RFC 4180 dialect: quotes are escaped by doubling, and backslashes are literal.
_CSV_OPTIONS = {
    "header": True,
    "encoding": "UTF-8",
    "quote": '"',
    "escape": '"',
    "charToEscapeQuoteEscaping": '"',
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
    "lineSep": "\n",
}
_MAX_HEADER_BYTES = 1 << 16


class CsvHeader(NamedTuple):
    """The header row of a CSV file and whether the file uses CRLF line endings."""

    cells: tuple[str, ...]
    windows_line_ends: bool

    def names(self, column_mapping: Mapping[str, str]) -> list[str]:
        """Return the column names, with source names mapped to schema names."""
        return [column_mapping.get(cell, cell) for cell in self.cells]

    def missing(self, sheet: str, column_mapping: Mapping[str, str]) -> list[str]:
        """Return the columns in the sheet's schema that are missing from this header."""
        return [
            name
            for name in SHEET_SCHEMAS[sheet].names
            if name not in self.names(column_mapping)
        ]


def read_sheet(
    spark: SparkSession, path: str, sheet: str, headers: Mapping[str, str] | None = None
) -> DataFrame:
    """Read a sheet from a CSV file or folder, resolving columns from each file's own header.

    Files may differ in column order, extra columns, line ending and byte order mark. Cells stay strings and
    blanks are empty strings, never null. A missing column raises ``SchemaError`` before any rows are read.
    ``headers`` maps source column names to schema names. Cells may contain line breaks, so files are not
    splittable: a large export should be delivered as many files.
    """
    return cast_cells(
        read_cells(
            spark, read_headers(spark, list_files(spark, path)), sheet, headers or {}
        ),
        sheet,
    )


def list_files(spark: SparkSession, path: str) -> list[str]:
    """List the files at ``path``, which may be a single file or a folder."""
    return [
        file for (file,) in spark.read.load(path, "binaryFile").select("path").collect()
    ]


def read_headers(spark: SparkSession, paths: Iterable[str]) -> dict[str, CsvHeader]:
    """Return the header of each non-empty file, reading only the start of the file."""
    headers = run_concurrently(partial(_read_header, spark), paths)
    return {path: header for path, header in headers.items() if header}


def read_cells(
    spark: SparkSession,
    headers_by_path: Mapping[str, CsvHeader],
    sheet: str,
    column_mapping: Mapping[str, str],
) -> DataFrame:
    """Read the sheet's columns as strings, plus ``file`` metadata. Files with the same header share one scan."""
    paths_by_header = defaultdict(list)
    for path, header in headers_by_path.items():
        if missing := header.missing(sheet, column_mapping):
            raise SchemaError(
                f"{sheet} lacks the columns {', '.join(missing)} in {path}"
            )
        paths_by_header[header].append(path)
    scans = []
    for header, paths in paths_by_header.items() or [
        (CsvHeader(tuple(SHEET_SCHEMAS[sheet].names), False), [])
    ]:
        names = header.names(column_mapping)
        columns = (
            as_typed(F.col(f"c{names.index(name)}")).alias(name)
            for name in SHEET_SCHEMAS[sheet].names
        )
        scans.append(_scan(spark, header, paths).select(*columns, "file"))
    return reduce(DataFrame.union, scans)


def cast_cells(raw_df: DataFrame, sheet: str) -> DataFrame:
    """Cast the sheet's columns to their schema types and drop the ``file`` column."""
    target_types = {
        field.name: field.dataType
        for field in SHEET_SCHEMAS[sheet]
        if field.dataType != StringType()
    }
    return raw_df.withColumns(
        {name: F.col(name).cast(data_type) for name, data_type in target_types.items()}
    ).drop("file")


def _read_header(spark: SparkSession, path: str) -> CsvHeader | None:
    folder, _, name = path.rpartition("/")
    head = (
        Folder(spark, folder)
        .read_start(name, _MAX_HEADER_BYTES)
        .decode("utf-8-sig", errors="replace")
    )
    buffer = io.StringIO(head, newline="")
    cells = next(filter(None, csv.reader(buffer)), None)
    return cells and CsvHeader(tuple(cells), head[: buffer.tell()].endswith("\r\n"))


def _scan(spark: SparkSession, header: CsvHeader, paths: list[str]) -> DataFrame:
    columns = [f"c{index}" for index in range(len(header.cells))]
    reader = spark.read.schema(", ".join(f"{name} string" for name in columns)).options(
        **_CSV_OPTIONS, multiLine=True
    )
    df = reader.csv([re.sub(r"[\\*?\[\]{}]", r"\\\g<0>", path) for path in paths])
    df = df.withColumn(
        "file", F.struct("_metadata.file_modification_time", "_metadata.file_path")
    )
    if not header.windows_line_ends:
        return df
    # Strip the trailing CR here, since setting lineSep to CRLF would also rewrite line breaks inside cells.
    return df.withColumn(columns[-1], F.regexp_replace(columns[-1], r"\r\z", ""))


def write_sheet(df: DataFrame, path: str) -> None:
    """Write the DataFrame to a new folder as spreadsheet-compatible CSV files, each with a header."""
    df.write.options(**_CSV_OPTIONS, quoteAll=True).csv(path)
