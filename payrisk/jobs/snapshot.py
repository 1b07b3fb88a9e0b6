"""Snapshot the warehouse so that all jobs for a run date read the same data."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from payrisk.functions.arithmetic import sum_counts
from payrisk.settings import DEFAULTS, Settings
from payrisk.sources.archive import ReportArchive
from payrisk.sources.schemas import WAREHOUSE_SCHEMAS
from payrisk.sources.scratch import resolve_output_dir
from payrisk.sources.store import TableStore, Version
from payrisk.sources.tables import Source, Tables

SNAPSHOTS = "warehouse"


def take_snapshot(tables: Tables, snapshot_store: TableStore) -> Version:
    """Copy the warehouse tables, validating every schema before writing any table."""
    return snapshot_store.replace(tables.open(*WAREHOUSE_SCHEMAS))


def compute_control_totals(table_name: str, df: DataFrame) -> DataFrame:
    """Return one row with counts of rows, distinct rows, null keys and distinct keys. The key is the first column."""
    row_counts_df = df.groupBy(*df.columns).agg(F.count("*").alias("copies"))
    key_counts_df = row_counts_df.groupBy(F.col(df.columns[0]).alias("key")).agg(
        F.sum("copies").alias("rows"), F.count("*").alias("distinct_rows")
    )
    return key_counts_df.agg(
        F.lit(table_name).alias("table_name"),
        sum_counts("rows").alias("row_count"),
        sum_counts(F.when(F.col("key").isNull(), F.col("rows"))).alias("null_keys"),
        F.count("key").alias("distinct_keys"),
        sum_counts("distinct_rows").alias("distinct_rows"),
    )


def warehouse_load(
    spark: SparkSession,
    source: Source,
    settings: Settings = DEFAULTS,
    output_dir: str | None = None,
) -> DataFrame:
    """Snapshot the warehouse exports under the run date and return the snapshot's control totals."""
    archive = ReportArchive(spark, resolve_output_dir(spark, output_dir), SNAPSHOTS)
    snapshot = take_snapshot(
        Tables.of(spark, source, settings.names), archive.report(settings.as_of)
    )
    return reduce(
        DataFrame.union,
        (
            compute_control_totals(table, snapshot.read(table))
            for table in WAREHOUSE_SCHEMAS
        ),
    )
