"""Daily jobs that publish the call list and the support and supply-chain reports."""

from __future__ import annotations

from datetime import date, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from payrisk.operators import calls, deliveries, views
from payrisk.operators.joins import join_shop_metrics
from payrisk.operators.limits import DECISION_COLUMNS
from payrisk.plans.book import Book
from payrisk.settings import DEFAULTS, Settings
from payrisk.sources.archive import PRODUCTION, STAGING, ReportArchive
from payrisk.sources.scratch import materialize, resolve_output_dir
from payrisk.sources.store import Version
from payrisk.sources.tables import Source

CALL_LIST = "call_list"
SUPPORT_VIEW = "support_view"
SUPPLY_CHAIN_VIEW = "supply_chain_view"
AUDIT_DUMP = "audit_dump"
CALLS_AHEAD = "calls_ahead"


def publish(
    book: Book, archive: ReportArchive, with_audit_dump: bool = False
) -> Version:
    """Publish the run date's reports from a single materialization of the limits.

    The reports are committed atomically. Before the commit, or after a failure, readers see the
    previous version for that date, if any.
    """
    due_deliveries = book.deliveries
    limits = materialize(book.limits)
    reports = {
        CALL_LIST: calls.call_list(due_deliveries, limits, book.policy),
        SUPPORT_VIEW: views.support_view(limits),
        SUPPLY_CHAIN_VIEW: views.supply_chain_view(limits, book.policy),
    }
    if with_audit_dump:
        reports[AUDIT_DUMP] = views.audit_dump(limits)
    return archive.report(book.settings.as_of).replace(reports)


def publish_daily_reports(
    spark: SparkSession,
    source: Source,
    settings: Settings = DEFAULTS,
    output_dir: str | None = None,
) -> DataFrame:
    """Publish the three daily reports and return a per-shop summary."""
    archive = ReportArchive(spark, resolve_output_dir(spark, output_dir), PRODUCTION)
    published = publish(Book.open(spark, source, settings), archive)

    decisions = published.read(SUPPORT_VIEW).select("bid", *DECISION_COLUMNS)
    eligibility = published.read(SUPPLY_CHAIN_VIEW).select(
        F.col("BusinessId").alias("bid"),
        "eligibleForCheque",
        "eligibleForCredit",
        "creditProvider",
    )
    call_counts = (
        published.read(CALL_LIST).groupBy("bid").agg(F.count("*").alias("calls"))
    )
    return _add_as_of_date(
        join_shop_metrics(decisions, eligibility, call_counts).fillna({"calls": 0}),
        settings,
    )


def publish_staging_reports(
    spark: SparkSession,
    source: Source,
    settings: Settings = DEFAULTS,
    output_dir: str | None = None,
    namespace: str = STAGING,
) -> DataFrame:
    """Publish the daily reports and a limits audit dump to a staging namespace, and return the audit dump."""
    if namespace.lower() == PRODUCTION:
        raise ValueError("a staging run must not write to the production namespace")
    archive = ReportArchive(spark, resolve_output_dir(spark, output_dir), namespace)
    published = publish(
        Book.open(spark, source, settings), archive, with_audit_dump=True
    )
    return _add_as_of_date(published.read(AUDIT_DUMP), settings)


def call_list_by_day(
    spark: SparkSession,
    source: Source,
    settings: Settings = DEFAULTS,
    output_dir: str | None = None,
    first_day: date | None = None,
    last_day: date | None = None,
) -> DataFrame:
    """Publish one call list per delivery day using today's limits, so that support can call ahead.

    The range defaults to one day before through three days after the run date. All days are computed
    in a single pass, and each is checked against the full limits independently.
    """
    first_day = first_day or settings.as_of - timedelta(days=1)
    last_day = last_day or settings.as_of + timedelta(days=3)
    if last_day < first_day:
        raise ValueError(
            f"the last day, {last_day}, lies before the first, {first_day}"
        )
    days = [
        first_day + timedelta(days=offset)
        for offset in range((last_day - first_day).days + 1)
    ]

    book = Book.open(spark, source, settings)
    due_deliveries = deliveries.aggregate_delivery_values(
        book.due_lines(first_day, last_day), book.real_buyers
    )
    required_calls = calls.call_list(due_deliveries, book.limits, book.policy).select(
        "delivery_day", "bid", "phonenumber", "order_value", "callReason"
    )
    archive = ReportArchive(spark, resolve_output_dir(spark, output_dir), CALLS_AHEAD)
    return archive.publish_by_day(CALL_LIST, required_calls, "delivery_day", days)


def _add_as_of_date(df: DataFrame, settings: Settings) -> DataFrame:
    return df.select(F.lit(settings.as_of).alias("as_of"), "*")
