"""Streaming jobs for the cheque and credit ledgers. Both are append-only: incoming rows are never updates."""

from __future__ import annotations

from datetime import date
from functools import partial

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from payrisk.functions import rules
from payrisk.functions.arithmetic import MONEY_TOTAL_TYPE, sum_money, sum_columns
from payrisk.functions.labels import to_yes_no
from payrisk.functions.parsing import as_typed
from payrisk.operators import cheques, credit, limits, visits
from payrisk.operators.joins import filter_to_cohort, null_safe_semi_join
from payrisk.operators.ordering import preceding_rows_frame
from payrisk.plans.book import Book
from payrisk.settings import DEFAULTS, Settings
from payrisk.sources.keyed import KeyedTable, partition_by_month, by_shop
from payrisk.sources.scratch import cached, materialize
from payrisk.sources.store import Draft, TableStore
from payrisk.streaming.runner import (
    AVAILABLE_NOW,
    ExportFolder,
    TriggerConfig,
    run_stream,
    stream_store,
    union_sources,
)

# Maximum gap in days between consecutive bounces in the same episode.
EPISODE_GAP_DAYS = 14

BOUNCES = KeyedTable("bounces", ("bid",), by_shop)
DECISIONS = KeyedTable("decisions", ("bid",), by_shop)
DEBTS = KeyedTable("debts", ("bid",), by_shop)
ACCOUNTS = KeyedTable("accounts", ("bid",), by_shop)
EPISODES = KeyedTable("episodes", ("bid", "first_date"), by_shop)
ENTRIES = KeyedTable(
    "entries", (*visits.CHEQUE_KEY, "date"), partition_by_month("date")
)
UNRECORDED = KeyedTable(
    "unrecorded",
    ("bid", "attempt_date", "cheque_number"),
    partition_by_month("attempt_date"),
)


def stream_cheque_ingest(
    spark: SparkSession,
    data_dir: str,
    settings: Settings = DEFAULTS,
    output_dir: str | None = None,
    pace: TriggerConfig = AVAILABLE_NOW,
) -> DataFrame:
    """Append cleaned cheques to a typed table and copy rows that fail parsing to a quarantine table."""

    def clean_and_flag(ledger_df: DataFrame) -> DataFrame:
        has_invalid_date = (as_typed(F.col("raw.cheque_date")) != "") & F.col(
            "date"
        ).isNull()
        cleaned_df = cheques.clean_ledger(
            ledger_df, settings.policy, F.struct(*ledger_df.columns).alias("raw")
        )
        return cleaned_df.withColumn(
            "needs_review", F.col("amount").isNull() | has_invalid_date
        )

    def append_batch(draft: Draft, batch: DataFrame) -> None:
        draft.append("cheques", batch.drop("raw"))
        draft.append("quarantine", batch.filter("needs_review").select("raw.*"))

    source = ExportFolder(spark, data_dir, settings.names, pace).of(
        "cheque_ledger", clean_and_flag
    )
    return run_stream(
        stream_store(spark, output_dir, "cheque_ingest"), source, append_batch, pace
    ).read("cheques")


def stream_delivery_blocks(
    spark: SparkSession,
    data_dir: str,
    settings: Settings = DEFAULTS,
    output_dir: str | None = None,
    pace: TriggerConfig = AVAILABLE_NOW,
) -> DataFrame:
    """Incrementally update each shop's delivery block and cheque decision from both ledgers."""
    book = Book.open(spark, data_dir, settings)
    shops_df = book.tagged_shops.select("bid", "exceptions")
    if book.policy.cheque_version == "v1":
        shops_df = materialize(
            limits.build_rule_inputs(shops_df, book.credit_terms, book.order_features)
        )

    exports = ExportFolder(spark, data_dir, settings.names, pace)
    source = union_sources(
        exports.of("cheque_ledger", partial(cheques.clean_ledger, policy=book.policy)),
        exports.of("credit_ledger", partial(credit.clean_ledger, policy=book.policy)),
    )
    bounce_metrics = (
        cheques.BOUNCED_NOW,
        cheques.BOUNCED_EVER,
        credit.BOUNCED_NOW,
        credit.BOUNCED_EVER,
    )

    def upsert_decisions(draft: Draft, batch: DataFrame) -> None:
        with cached(
            batch.groupBy("bid").agg(*(metric.count() for metric in bounce_metrics))
        ) as increments_df:
            BOUNCES.accumulate(
                draft, increments_df, *sum_columns(increments_df.drop("bid").columns)
            )
            changed_df = filter_to_cohort(
                BOUNCES.near(draft, increments_df), increments_df
            )
            decisions_df = limits.decide_delivery(
                changed_df.join(shops_df, "bid")
            ).select(
                "bid",
                "exceptions",
                "totalBouncedOutstanding",
                "everBouncedCount",
                "creditEverBouncedCount",
                "deliver",
                to_yes_no(rules.may_pay_by_cheque(book.policy)).alias("takeCheque"),
            )
            DECISIONS.upsert(draft, decisions_df)

    store = stream_store(spark, output_dir, "delivery_blocks")
    return run_stream(store, source, upsert_decisions, pace).read(DECISIONS.name)


def stream_credit_headroom(
    spark: SparkSession,
    data_dir: str,
    settings: Settings = DEFAULTS,
    output_dir: str | None = None,
    pace: TriggerConfig = AVAILABLE_NOW,
) -> DataFrame:
    """Update each active credit account's outstanding balance and headroom as collections arrive."""
    accounts_df = Book.open(spark, data_dir, settings).credit_terms.select(
        "bid", "creditOverallLimit"
    )
    exports = ExportFolder(spark, data_dir, settings.names, pace)
    source = exports.of(
        "credit_ledger", partial(credit.clean_ledger, policy=settings.policy)
    )
    headroom = (F.col("creditOverallLimit") - F.col("open_value")).cast(
        MONEY_TOTAL_TYPE
    )

    def upsert_balances(draft: Draft, batch: DataFrame) -> None:
        with cached(
            credit.UNPAID.per_shop(batch).toDF("bid", "open_collections", "open_value")
        ) as increments_df:
            DEBTS.accumulate(
                draft,
                increments_df,
                *sum_columns(["open_collections"]),
                sum_money("open_value").alias("open_value"),
            )
            changed_df = filter_to_cohort(
                DEBTS.near(draft, increments_df), increments_df
            )
            # Left join on the first batch so accounts with no outstanding balance are stored too.
            balances_df = accounts_df.join(
                changed_df, "bid", "inner" if ACCOUNTS.name in draft else "left"
            ).fillna(0)
            ACCOUNTS.upsert(
                draft,
                balances_df.withColumns(
                    {"headroom": headroom, "overdrawn": headroom < 0}
                ),
            )

    store = stream_store(spark, output_dir, "credit_headroom")
    return run_stream(store, source, upsert_balances, pace).read(ACCOUNTS.name)


def stream_bounce_episodes(
    spark: SparkSession,
    data_dir: str,
    settings: Settings = DEFAULTS,
    output_dir: str | None = None,
    pace: TriggerConfig = AVAILABLE_NOW,
) -> DataFrame:
    """Sessionize the bounces attributable to each shop into episodes, to separate one-off from recurring problems."""

    def select_shop_bounces(ledger_df: DataFrame) -> DataFrame:
        return cheques.filter_dated_bounces(
            cheques.clean_ledger(ledger_df, settings.policy)
        ).select("bid", "date", "amount")

    source = ExportFolder(spark, data_dir, settings.names, pace).of(
        "cheque_ledger", select_shop_bounces
    )
    store = stream_store(spark, output_dir, "bounce_episodes")
    return run_stream(store, source, _upsert_episodes, pace).read(EPISODES.name)


def _upsert_episodes(draft: Draft, bounces: DataFrame) -> None:
    daily_df = bounces.groupBy(
        "bid", F.col("date").alias("first_date"), F.col("date").alias("last_date")
    ).agg(F.count("*").alias("bounces"), sum_money("amount").alias("bounced_value"))
    # A late-arriving bounce can move an episode's start or bridge two episodes, so re-merge the stored episodes.
    EPISODES.update(
        draft,
        daily_df,
        lambda stored_df: _merge_date_ranges(stored_df.unionByName(daily_df)),
    )


def _merge_date_ranges(ranges_df: DataFrame) -> DataFrame:
    """Merge each shop's date ranges that overlap or are within the episode gap. A shop has at most two per day."""
    shop_window = Window.partitionBy("bid").orderBy("first_date")
    gap_days = F.datediff(
        "first_date", F.max("last_date").over(preceding_rows_frame(shop_window))
    )
    return (
        ranges_df.withColumn(
            "starts", F.when(gap_days <= EPISODE_GAP_DAYS, 0).otherwise(1)
        )
        .withColumn("episode", F.sum("starts").over(shop_window))
        .groupBy("bid", "episode")
        .agg(
            F.min("first_date").alias("first_date"),
            F.max("last_date").alias("last_date"),
            F.sum("bounces").alias("bounces"),
            sum_money("bounced_value").alias("bounced_value"),
        )
        .drop("episode")
    )


def stream_unrecorded_cheques(
    spark: SparkSession,
    data_dir: str,
    settings: Settings = DEFAULTS,
    output_dir: str | None = None,
    pace: TriggerConfig = AVAILABLE_NOW,
) -> DataFrame:
    """Track cheques collected on visits but missing from the ledger, with the waiting time of each."""

    def select_ledger_entries(ledger_df: DataFrame) -> DataFrame:
        return cheques.filter_numbered_cheques(ledger_df, settings.policy).select(
            *ENTRIES.key, "sheet_row", "amount"
        )

    exports = ExportFolder(spark, data_dir, settings.names, pace)
    source = union_sources(
        exports.of("store_visits", visits.cheques_taken),
        exports.of("cheque_ledger", select_ledger_entries),
    )
    store = stream_store(spark, output_dir, "unrecorded_cheques")
    _refresh_waiting_times(store, settings.as_of)
    return run_stream(
        store, source, partial(_merge_unrecorded, settings.as_of), pace
    ).read(UNRECORDED.name)


def _merge_unrecorded(as_of: date, draft: Draft, batch: DataFrame) -> None:
    with cached(batch):
        collected_df = batch.select(*UNRECORDED.key).dropna()
        entries_df = (
            batch.drop("attempt_date").dropna(subset="date").dropDuplicates(ENTRIES.key)
        )
        # Retain ledger entries indefinitely, since the matching visit can arrive arbitrarily late.
        ENTRIES.upsert(draft, entries_df)

        candidates_df = ENTRIES.near(
            draft,
            _explode_date_bounds(
                collected_df, "attempt_date", visits.MAX_RECORDING_LAG_DAYS
            ).toDF("date"),
        )
        changes_df = visits.match_to_ledger(
            collected_df,
            null_safe_semi_join(candidates_df, collected_df, visits.CHEQUE_KEY),
        ).filter("NOT recorded")
        if UNRECORDED.name in draft:
            unrecorded_df = UNRECORDED.near(
                draft,
                _explode_date_bounds(
                    entries_df, "date", -visits.MAX_RECORDING_LAG_DAYS
                ).toDF("attempt_date"),
            )
            pending_df = null_safe_semi_join(
                unrecorded_df, entries_df, visits.CHEQUE_KEY
            )
            changes_df = changes_df.union(
                visits.match_to_ledger(pending_df, entries_df).filter("recorded")
            )
        UNRECORDED.upsert(
            draft,
            _with_waiting_time(changes_df.select(*UNRECORDED.key, "recorded"), as_of),
            "recorded",
        )


def _explode_date_bounds(df: DataFrame, date_col: str, offset_days: int) -> DataFrame:
    return df.select(F.explode(F.array(date_col, F.date_add(date_col, offset_days))))


def _with_waiting_time(unrecorded_df: DataFrame, as_of: date) -> DataFrame:
    days_waiting = F.datediff(F.lit(as_of), "attempt_date")
    return unrecorded_df.withColumns(
        {
            "days_waiting": days_waiting,
            "overdue": days_waiting > visits.MAX_RECORDING_LAG_DAYS,
        }
    )


def _refresh_waiting_times(store: TableStore, as_of: date) -> None:
    """Recompute waiting times if the run date changed. All stored rows share a run date, so checking one is enough."""
    if UNRECORDED.name not in store.current():
        return
    unrecorded_df = store.read(UNRECORDED.name)
    if any(
        stored_as_of != as_of
        for (stored_as_of,) in unrecorded_df.select(
            F.date_add("attempt_date", "days_waiting")
        ).take(1)
    ):
        with store.change() as draft:
            UNRECORDED.replace(draft, _with_waiting_time(unrecorded_df, as_of))
