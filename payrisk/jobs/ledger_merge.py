"""Sync the stored cheque ledger with its manually edited source sheet and maintain a change log."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from payrisk.plans.book import Book
from payrisk.settings import DEFAULTS, Settings
from payrisk.sources.keyed import KeyedTable, partition_by_id_range
from payrisk.sources.scratch import materialize, resolve_output_dir
from payrisk.sources.store import TableStore
from payrisk.sources.tables import Source

LEDGER_TABLE = KeyedTable("cheques", ("sheet_row",), partition_by_id_range("sheet_row"))
CHANGE_LOG_TABLE = "change_log"


def merge_export(store: TableStore, export: DataFrame) -> DataFrame:
    """Sync the stored ledger with a cleaned full export and return the inserts, updates and deletes.

    Only changed partitions are rewritten. Changes are tagged with the merge number and appended to the
    change log in the same transaction. Nothing is written if the export has no changes.
    """
    changes = materialize(
        _detect_changes(
            store.current().read_or_empty(LEDGER_TABLE.name, export), export
        )
    )
    change_log = changes.select(
        "sheet_row",
        "action",
        "new.bid",
        F.col("old.finalstatus").alias("old_status"),
        F.col("new.finalstatus").alias("new_status"),
    )
    if LEDGER_TABLE.name in store.current() and changes.isEmpty():
        return change_log
    with store.change() as txn:
        updates = changes.select(
            "sheet_row", "new.*", F.col("new").isNull().alias("deleted")
        )
        LEDGER_TABLE.upsert(txn, updates, remove_if="deleted")
        txn.append(CHANGE_LOG_TABLE, change_log.withColumn("merge", F.lit(txn.number)))
    return change_log


def _detect_changes(existing: DataFrame, export: DataFrame) -> DataFrame:
    payload = F.struct(*export.drop("sheet_row").columns)
    old, new = F.col("old"), F.col("new")
    action = (
        F.when(old.isNull(), "inserted")
        .when(new.isNull(), "deleted")
        .otherwise("updated")
    )
    joined = existing.select("sheet_row", payload.alias("old")).join(
        export.select("sheet_row", payload.alias("new")), "sheet_row", "full"
    )
    return joined.filter(~old.eqNullSafe(new)).withColumn("action", action)


def merge_cheque_export(
    spark: SparkSession,
    source: Source,
    settings: Settings = DEFAULTS,
    output_dir: str | None = None,
) -> DataFrame:
    """Merge a new cheque ledger export into the stored ledger and return the change log."""
    store = TableStore(spark, f"{resolve_output_dir(spark, output_dir)}/cheque_ledger")
    return merge_export(store, Book.open(spark, source, settings).cheques)
