"""Access a run's input tables independently of where they are stored."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from payrisk.settings import SourceNames
from payrisk.sources.concurrency import run_concurrently
from payrisk.sources.files import Folder
from payrisk.sources.schemas import SHEET_SCHEMAS, conform_to_schema
from payrisk.sources.sheets import read_sheet

OpenTable = Callable[[str], DataFrame]


def table_path(data_dir: str, table: str, suffix: str = "parquet") -> str:
    """Return the path of a table's export file or folder under ``data_dir``."""
    return f"{str(data_dir).rstrip('/')}/{table}.{suffix}"


def is_csv_only_sheet(
    spark: SparkSession, data_dir: str, table: str, names: SourceNames
) -> bool:
    """Return whether the table is a sheet with a CSV export but no Parquet export in ``data_dir``."""
    folder = Folder(spark, str(data_dir))
    stem = names.table(table)
    return (
        table in SHEET_SCHEMAS
        and not folder.holds(f"{stem}.parquet")
        and folder.holds(f"{stem}.csv")
    )


def read_export(
    spark: SparkSession, data_dir: str, table: str, names: SourceNames = SourceNames()
) -> DataFrame:
    """Read ``<table>.parquet``, or ``<table>.csv`` for a CSV-only sheet, and apply the column mapping."""
    if is_csv_only_sheet(spark, data_dir, table, names):
        return read_sheet(
            spark,
            table_path(data_dir, names.table(table), "csv"),
            table,
            names.columns.get(table),
        )
    return apply_column_mapping(
        spark.read.parquet(table_path(data_dir, names.table(table))), table, names
    )


def apply_column_mapping(df: DataFrame, table: str, names: SourceNames) -> DataFrame:
    """Rename source columns to their schema names, dropping unmapped columns that collide with a target name."""
    if not (column_mapping := names.columns.get(table)):
        return df
    df = df.drop(*(set(column_mapping.values()) - set(column_mapping)))
    return df.toDF(*(column_mapping.get(name, name) for name in df.columns))


class Tables:
    """Input tables by name. Each is loaded lazily and conformed to its schema.

    ``open_table`` maps a name to a DataFrame: ``spark.table``, a snapshot's ``read``, or any other callable.
    """

    def __init__(self, open_table: OpenTable) -> None:
        self._open_table = open_table
        self._opened: dict[str, DataFrame] = {}

    @classmethod
    def of(
        cls, spark: SparkSession, source: Source, names: SourceNames = SourceNames()
    ) -> Tables:
        """Create ``Tables`` from a folder of exports. An existing instance is returned unchanged."""
        return (
            source
            if isinstance(source, Tables)
            else cls(lambda table: read_export(spark, source, table, names))
        )

    def replacing(self, **overrides: DataFrame) -> Tables:
        """Return a new ``Tables`` with the named tables overridden by the given DataFrames."""
        return Tables(
            lambda table: overrides[table] if table in overrides else self[table]
        )

    def open(self, *tables: str) -> dict[str, DataFrame]:
        """Load and validate several tables concurrently, since file listing is slow."""
        run_concurrently(
            self.__getitem__, (table for table in tables if table not in self._opened)
        )
        return {table: self[table] for table in tables}

    def __getitem__(self, table: str) -> DataFrame:
        if table not in self._opened:
            self._opened[table] = conform_to_schema(self._open_table(table), table)
        return self._opened[table]


Source = str | Tables
