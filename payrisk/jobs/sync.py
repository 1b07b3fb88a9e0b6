"""Incrementally sync a warehouse replica by overwriting only the daily partitions that changed."""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from payrisk.functions.arithmetic import sum_counts
from payrisk.operators.joins import lookup_join
from payrisk.settings import DEFAULTS, Settings
from payrisk.sources.concurrency import run_concurrently
from payrisk.sources.scratch import resolve_output_dir, materialize_as_parquet
from payrisk.sources.store import Draft, TableStore
from payrisk.sources.tables import Source, Tables

# Maps each large table to the column its partition date is derived from.
DAY_COLUMNS = {
    "order_items": "src_created_time",
    "item_attempts": "attempt_date",
    "promises": "recorded_at",
    "store_visits": "attempt_date",
}


def get_replica_store(spark: SparkSession, output_dir: str | None) -> TableStore:
    """Return the table store that holds the warehouse replica."""
    return TableStore(spark, f"{resolve_output_dir(spark, output_dir)}/warehouse_copy")


def overwrite_day_partitions(
    draft: Draft, table_name: str, df: DataFrame, days: Sequence[str] | None = None
) -> None:
    """Overwrite the given daily partitions (all by default). Rows with a null date get their own partition."""
    draft.replace_partitions(
        table_name, df, _partition_name(_partition_date(table_name)), days
    )


def warehouse_sync(
    spark: SparkSession,
    source: Source,
    settings: Settings = DEFAULTS,
    output_dir: str | None = None,
) -> DataFrame:
    """Sync the replica of the four large tables with the source and return a per-day change report.

    Partitions are first compared by row count and a 128-bit checksum of row hashes, which avoids shuffling
    the rows. Only changed partitions are diffed row by row and rewritten. All tables are validated before
    any is written, and are committed together.
    """
    tables = Tables.of(spark, source, settings.names).open(*DAY_COLUMNS)
    with get_replica_store(spark, output_dir).change() as draft:
        reports = run_concurrently(
            lambda table_name: _sync_table(draft, table_name, tables[table_name]),
            tables,
        )
    return reduce(DataFrame.union, reports.values())


def _sync_table(draft: Draft, table_name: str, source_df: DataFrame) -> DataFrame:
    row_day = _partition_date(table_name).alias("row_day")
    sign = F.col("_sign")
    # xxhash64 ignores nulls, so also hash a null indicator for each column.
    hash_cols = [
        *source_df.columns,
        *(F.col(name).isNull() for name in source_df.columns),
    ]
    mismatches = (
        F.sum(sign * F.xxhash64(F.lit(seed), *hash_cols).cast("decimal(19,0)")) != 0
        for seed in range(2)
    )
    day_stats_df = materialize_as_parquet(
        _union_with_sign(source_df, draft.read_or_empty(table_name, source_df))
        .groupBy(row_day)
        .agg(
            F.count_if(sign > 0).alias("stored_rows"),
            F.greatest(F.sum(sign) != 0, *mismatches).alias("rewritten"),
        )
    )
    # Safe to collect: there is at most one row per day.
    changed_days = [
        name
        for (name,) in day_stats_df.filter("rewritten")
        .select(_partition_name(F.col("row_day")))
        .collect()
    ]
    new_df = source_df.filter(_partition_name(row_day).isin(changed_days))
    old_df = draft.read_or_empty(table_name, source_df, changed_days)
    count_delta = F.col("surplus")
    change_counts_df = (
        _union_with_sign(new_df, old_df)
        .groupBy(*source_df.columns)
        .agg(F.sum(sign).alias("surplus"))
        .groupBy(row_day)
        .agg(
            sum_counts(F.when(count_delta > 0, count_delta)).alias("rows_added"),
            sum_counts(F.when(count_delta < 0, -count_delta)).alias("rows_removed"),
        )
    )
    report_df = materialize_as_parquet(
        lookup_join(day_stats_df, change_counts_df, ["row_day"], "left").fillna(0)
    )
    if changed_days or table_name not in draft:
        overwrite_day_partitions(draft, table_name, new_df, changed_days)
    table_name_col = F.lit(table_name).alias("table_name")
    return report_df.select(
        table_name_col,
        "row_day",
        "rows_added",
        "rows_removed",
        "stored_rows",
        "rewritten",
    )


def _union_with_sign(source_df: DataFrame, replica_df: DataFrame) -> DataFrame:
    return source_df.withColumn("_sign", F.lit(1)).unionByName(
        replica_df.withColumn("_sign", F.lit(-1))
    )


def _partition_date(table_name: str) -> Column:
    return F.col(DAY_COLUMNS[table_name]).cast("date")


def _partition_name(day: Column) -> Column:
    return F.coalesce(day.cast("string"), F.lit("undated"))
