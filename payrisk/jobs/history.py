"""SCD Type 2 history of shop decisions, merged from daily reports or backfilled from source records."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from payrisk.operators import limits, timeline
from payrisk.plans.book import Book
from payrisk.settings import DEFAULTS, Settings
from payrisk.sources.scratch import resolve_output_dir, materialize_as_parquet
from payrisk.sources.store import TableStore
from payrisk.sources.tables import Source

HISTORY_TABLE = "history"
TRACKED_COLUMNS = ("note", "deliver", "takecheck", "take_credit")

# Partition for current records. Closed records are partitioned by their valid_to date.
_OPEN_PARTITION = "open"


def merge_report(store: TableStore, report: DataFrame, day: date) -> None:
    """Apply a daily report to the history as an SCD Type 2 merge. Closed records are never rewritten.

    A record is closed when a tracked column changes or the shop is missing from the report. Reports must
    be merged in chronological order: a date on or before the last merged date is a no-op.
    """
    if store.current().has_reached(day.toordinal()):
        return
    incoming = _build_open_records(report, day)
    with store.change(position=day.toordinal()) as txn:
        current = txn.read_or_empty(HISTORY_TABLE, incoming, [_OPEN_PARTITION])
        record = F.struct(*incoming.columns)
        joined = current.select("bid", record.alias("old")).join(
            incoming.select("bid", record.alias("new")), "bid", "full"
        )
        # Include bid in the comparison: it is null on the missing side, so unmatched rows always differ.
        old, new = (
            F.struct(*(f"{side}.{name}" for name in ("bid", *TRACKED_COLUMNS)))
            for side in ("old", "new")
        )

        closed = (
            F.col("old")
            .withField("valid_to", F.lit(day))
            .withField("is_current", F.lit(False))
        )
        merged = joined.select(
            F.inline(
                F.when(old != new, F.array(closed, "new")).otherwise(F.array("old"))
            )
        )
        partition = F.coalesce(F.col("valid_to").cast("string"), F.lit(_OPEN_PARTITION))
        txn.replace_partitions(
            HISTORY_TABLE,
            merged.filter(F.col("bid").isNotNull()),
            partition,
            [_OPEN_PARTITION, str(day)],
        )


def merge_reports(store: TableStore, reports: DataFrame) -> DataFrame:
    """Merge all cleaned reports dated after the last merged date and return the history table."""
    high_water_mark = store.current().position
    pending = reports.select("report_date", "bid", *TRACKED_COLUMNS)
    if high_water_mark is not None:
        pending = pending.filter(
            F.col("report_date") > date.fromordinal(high_water_mark)
        )
    pending = materialize_as_parquet(pending, partition_by="report_date")
    for (day,) in sorted(pending.select("report_date").distinct().collect()):
        merge_report(store, pending.filter(F.col("report_date") == day), day)
    return store.current().read_or_empty(
        HISTORY_TABLE, _build_open_records(pending, date.max)
    )


def _build_open_records(report: DataFrame, day: date) -> DataFrame:
    return report.select(
        "bid",
        F.lit(day).alias("valid_from"),
        F.lit(None).cast("date").alias("valid_to"),
        F.lit(True).alias("is_current"),
        *TRACKED_COLUMNS,
    )


def decision_history_merge(
    spark: SparkSession,
    source: Source,
    settings: Settings = DEFAULTS,
    output_dir: str | None = None,
) -> DataFrame:
    """Incrementally update the decision history through the latest report and return it."""
    store = TableStore(
        spark, f"{resolve_output_dir(spark, output_dir)}/decision_history"
    )
    return merge_reports(store, Book.open(spark, source, settings).legacy_reports)


def limits_backfill(
    spark: SparkSession,
    source: Source,
    settings: Settings = DEFAULTS,
    output_dir: str | None = None,
    first_day: date | None = None,
    last_day: date | None = None,
) -> DataFrame:
    """Backfill each shop's decisions over a date range and store them as validity intervals.

    The range defaults to the introduction of cheque limits through the run date. Exception lists and credit
    accounts have no history, so their current values apply throughout. A rerun overwrites the stored table.
    """
    first_day = first_day or settings.policy.grandfather_before
    last_day = last_day or settings.as_of
    if last_day < first_day:
        raise ValueError(
            f"the last day, {last_day}, lies before the first, {first_day}"
        )
    book = Book.open(spark, source, settings)
    deltas = [
        timeline.compute_order_deltas(book.line_outcomes, book.buyer_shops),
        timeline.compute_cheque_deltas(book.cheques, book.policy),
        timeline.compute_credit_deltas(book.collections),
    ]
    shops = limits.build_rule_inputs(
        book.tagged_shops.select("bid", "exceptions"), book.credit_terms
    )
    intervals = timeline.build_decision_intervals(
        shops, deltas, book.policy, first_day, last_day
    )
    store = TableStore(
        spark, f"{resolve_output_dir(spark, output_dir)}/limits_backfill"
    )
    return store.replace({HISTORY_TABLE: intervals}).read(HISTORY_TABLE)
