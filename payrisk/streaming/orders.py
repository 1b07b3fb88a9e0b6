"""Streaming jobs for order lines and delivery promises."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from payrisk.functions import rules
from payrisk.functions.arithmetic import sum_columns
from payrisk.operators import calls, deliveries, orders
from payrisk.operators.joins import null_safe_semi_join
from payrisk.plans.book import Book
from payrisk.settings import DEFAULTS, Settings
from payrisk.sources.archive import format_dated_name
from payrisk.sources.keyed import (
    KeyedTable,
    partition_by_month,
    partition_by_id_range,
    by_shop,
)
from payrisk.sources.scratch import cached, materialize
from payrisk.sources.store import Draft
from payrisk.streaming.runner import (
    AVAILABLE_NOW,
    ExportFolder,
    TriggerConfig,
    run_stream,
    stream_store,
)

SEEN_LINES = KeyedTable(
    "lines", ("order_item_id",), partition_by_id_range("order_item_id")
)
DAYS = KeyedTable("days", ("bid", "order_date"), partition_by_month("order_date"))
PROMISES = KeyedTable(
    "promises", ("promised_entity_id",), partition_by_id_range("promised_entity_id")
)
DELIVERIES = KeyedTable("deliveries", ("bid", "phonenumber"), by_shop)
ALERTS = KeyedTable("alerts", ("bid", "phonenumber"), by_shop)


def stream_daily_orders(
    spark: SparkSession,
    data_dir: str,
    settings: Settings = DEFAULTS,
    output_dir: str | None = None,
    pace: TriggerConfig = AVAILABLE_NOW,
) -> DataFrame:
    """Maintain daily order totals per shop, deduplicating order lines no matter how late they are reloaded."""
    buyer_shops_df = (
        Book.open(spark, data_dir, settings)
        .real_buyers.select("buyer_id", "bid")
        .dropna()
    )
    measures = {"order_lines": F.lit(1), "order_value": F.col("value")}

    def compute_line_values(order_items_df: DataFrame) -> DataFrame:
        return order_items_df.filter(F.col("src_created_time").isNotNull()).select(
            "order_item_id",
            "buyer_id",
            F.col("src_created_time").cast("date").alias("order_date"),
            F.coalesce(deliveries.delivery_value(), F.lit(0.0)).alias("value"),
        )

    def update_daily_totals(draft: Draft, batch: DataFrame) -> None:
        seen_df = SEEN_LINES.near(draft, batch)
        with cached(
            orders.deduplicate_lines(batch).join(seen_df, "order_item_id", "left_anti")
        ) as new_lines_df:
            SEEN_LINES.upsert(draft, new_lines_df.select(*SEEN_LINES.key))
            DAYS.accumulate(
                draft,
                orders.sum_per_shop(
                    new_lines_df, buyer_shops_df, ["order_date"], **measures
                ),
                *sum_columns(measures),
            )

    source = ExportFolder(spark, data_dir, settings.names, pace).of(
        "order_items", compute_line_values
    )
    return run_stream(
        stream_store(spark, output_dir, "daily_orders"),
        source,
        update_daily_totals,
        pace,
    ).read(DAYS.name)


def stream_latest_promise(
    spark: SparkSession,
    data_dir: str,
    settings: Settings = DEFAULTS,
    output_dir: str | None = None,
    pace: TriggerConfig = AVAILABLE_NOW,
) -> DataFrame:
    """Track each order line's latest recorded promise and whether it was ever rescheduled to a different day."""
    exports = ExportFolder(spark, data_dir, settings.names, pace)
    source = exports.of("promises", lambda df: df.dropna(subset="updated_promise_time"))

    # The same aggregates reduce each batch and merge it into the table, so the result is independent of arrival order.
    latest_promise = F.max(F.struct("recorded_at", "updated_promise_time"))
    promised_date = F.col("updated_promise_time").cast("date")
    agg_exprs = (
        latest_promise.updated_promise_time.alias("updated_promise_time"),
        latest_promise.recorded_at.alias("recorded_at"),
        (
            F.bool_or("rescheduled") | (F.min(promised_date) < F.max(promised_date))
        ).alias("rescheduled"),
    )

    def merge_promises(draft: Draft, batch: DataFrame) -> None:
        latest_df = (
            batch.withColumn("rescheduled", F.lit(False))
            .groupBy("promised_entity_id")
            .agg(*agg_exprs)
        )
        PROMISES.accumulate(draft, latest_df, *agg_exprs)

    return run_stream(
        stream_store(spark, output_dir, "latest_promise"), source, merge_promises, pace
    ).read(PROMISES.name)


def stream_call_alerts(
    spark: SparkSession,
    data_dir: str,
    settings: Settings = DEFAULTS,
    output_dir: str | None = None,
    pace: TriggerConfig = AVAILABLE_NOW,
) -> DataFrame:
    """Raise a call alert when a delivery promised for the run date reaches a limit; clear it when it no longer does."""
    book = Book.open(spark, data_dir, settings)
    run_date = settings.as_of
    limits_df = materialize(book.limits.select("bid", *calls.CALL_LIMIT_COLUMNS))
    exports = ExportFolder(spark, data_dir, settings.names, pace)
    source = exports.of(
        "promises",
        lambda df: df.filter(deliveries.is_promised_between(run_date, run_date)),
    )
    call_reason = rules.call_reason(book.policy)

    def upsert_alerts(draft: Draft, batch: DataFrame) -> None:
        due_lines_df = deliveries.get_promised_lines(
            book.tables["order_items"], batch, run_date, run_date
        )
        with cached(
            deliveries.aggregate_delivery_values(due_lines_df, book.real_buyers).drop(
                "delivery_day"
            )
        ) as increments_df:
            DELIVERIES.accumulate(draft, increments_df, *sum_columns(["order_value"]))
            changed_df = null_safe_semi_join(
                DELIVERIES.near(draft, increments_df), increments_df, DELIVERIES.key
            )
            alerts_df = calls.with_limits(changed_df, limits_df, "inner").select(
                *ALERTS.key,
                "order_value",
                call_reason.alias("callReason"),
                (call_reason == rules.NO_CALL).alias("settled"),
            )
            ALERTS.upsert(draft, alerts_df, remove_if="settled")

    store = stream_store(
        spark, output_dir, f"call_alerts/{format_dated_name(run_date)}"
    )
    return run_stream(store, source, upsert_alerts, pace).read(ALERTS.name)
