"""Incremental updates to the stored limits table for ledger rows added or edited between daily runs.

The store holds the limits and both cleaned ledgers. An update reads no orders and parses only the
incoming rows. Ledger rows are keyed by ``sheet_row``, so replaying a batch is idempotent.
Rows deleted or cleared in the source sheet are removed only by the next full run.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from payrisk.operators import cheques, credit, limits
from payrisk.operators.joins import filter_to_cohort, join_shop_metrics
from payrisk.plans.book import Book
from payrisk.settings import DEFAULTS, Policy, Settings
from payrisk.sources.concurrency import run_concurrently
from payrisk.sources.keyed import KeyedTable, partition_by_id_range, by_shop
from payrisk.sources.scratch import resolve_output_dir, materialize_as_parquet
from payrisk.sources.store import TableStore
from payrisk.sources.tables import Source

LIMITS_TABLE = KeyedTable("limits", ("bid",), by_shop)
CHEQUES_TABLE = KeyedTable(
    "cheques", ("sheet_row",), partition_by_id_range("sheet_row")
)
COLLECTIONS_TABLE = KeyedTable(
    "collections", ("sheet_row",), partition_by_id_range("sheet_row")
)


def start(store: TableStore, book: Book) -> DataFrame:
    """Write a full load of the limits and their source ledgers, and return the stored limits."""
    table_dfs = {
        LIMITS_TABLE: book.limits,
        CHEQUES_TABLE: book.cheques,
        COLLECTIONS_TABLE: book.collections,
    }
    with store.change() as txn:
        run_concurrently(lambda table: table.replace(txn, table_dfs[table]), table_dfs)
    return store.read(LIMITS_TABLE.name)


def apply_ledger_updates(
    store: TableStore,
    new_cheques: DataFrame,
    new_collections: DataFrame,
    policy: Policy,
) -> DataFrame:
    """Upsert cleaned ledger rows and recompute decisions for the affected shops in a single transaction.

    Return every stored shop's current decisions, three of its previous decisions, and its ``new_rows`` count.
    """
    snapshot = store.current()
    incoming = {
        CHEQUES_TABLE: materialize_as_parquet(new_cheques),
        COLLECTIONS_TABLE: materialize_as_parquet(new_collections),
    }
    shop_id_dfs = []
    for table, df in incoming.items():
        # An edit may reassign a row to another shop, so the previous shop is affected too.
        replaced = snapshot.read(table.name).join(df, "sheet_row", "left_semi")
        shop_id_dfs += [
            df.select("bid", F.lit(1).alias("new_rows")),
            replaced.select("bid", F.lit(0)),
        ]
    affected_shops = materialize_as_parquet(
        reduce(DataFrame.union, shop_id_dfs)
        .groupBy("bid")
        .agg(F.sum("new_rows").alias("new_rows"))
    )

    def merge_ledger(table: KeyedTable) -> DataFrame:
        existing = filter_to_cohort(snapshot.read(table.name), affected_shops)
        return existing.join(incoming[table], "sheet_row", "left_anti").unionByName(
            incoming[table]
        )

    old_limits = snapshot.read(LIMITS_TABLE.name)
    shop_attrs = filter_to_cohort(old_limits, affected_shops).select(
        *limits.SHOP_COLUMNS, *limits.TERMS_COLUMNS, "creditActive"
    )
    totals = credit.totals(merge_ledger(COLLECTIONS_TABLE)), cheques.aggregate_totals(
        merge_ledger(CHEQUES_TABLE), policy
    )
    upserts = incoming | {
        LIMITS_TABLE: limits.decide_limits(
            limits.build_rule_inputs(shop_attrs, *totals), policy
        )
    }
    with store.change() as txn:
        run_concurrently(lambda table: table.upsert(txn, upserts[table]), upserts)

    previous_decisions = old_limits.select(
        "bid",
        F.col("deliver").alias("deliver_before"),
        F.col("takeCheque").alias("takeCheque_before"),
        F.col("credit_limit_today").alias("credit_limit_before"),
    )
    decisions = store.read(LIMITS_TABLE.name).select("bid", *limits.DECISION_COLUMNS)
    return join_shop_metrics(decisions, previous_decisions, affected_shops).fillna(
        {"new_rows": 0}
    )


def store_limits(
    spark: SparkSession,
    source: Source,
    settings: Settings = DEFAULTS,
    output_dir: str | None = None,
) -> DataFrame:
    """Compute limits from the full history and store them as the baseline for incremental updates."""
    return start(_store(spark, output_dir), Book.open(spark, source, settings))


def update_limits(
    spark: SparkSession,
    source: Source,
    settings: Settings = DEFAULTS,
    output_dir: str | None = None,
) -> DataFrame:
    """Update the stored limits from new or edited rows in the source's cheque and collection ledgers."""
    incoming = Book.open(spark, source, settings)
    return apply_ledger_updates(
        _store(spark, output_dir),
        incoming.cheques,
        incoming.collections,
        settings.policy,
    )


def _store(spark: SparkSession, output_dir: str | None) -> TableStore:
    return TableStore(spark, f"{resolve_output_dir(spark, output_dir)}/live_limits")
