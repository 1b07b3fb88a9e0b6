"""Pre-release checks that reconcile a staged run against the legacy report or production."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from payrisk.jobs.publish import AUDIT_DUMP, CALL_LIST, SUPPLY_CHAIN_VIEW, SUPPORT_VIEW
from payrisk.operators import reconcile, views
from payrisk.operators.joins import filter_to_cohort, union_by_name, join_shop_metrics
from payrisk.plans.book import Book
from payrisk.settings import DEFAULTS, Settings
from payrisk.sources.archive import PRODUCTION, STAGING, ReportArchive
from payrisk.sources.scratch import materialize, resolve_output_dir
from payrisk.sources.store import MissingTableError, TableStore, Version
from payrisk.sources.tables import Source

log = logging.getLogger(__name__)

# Namespace for the release check's own staged limits, isolated from regular staging runs.
CANDIDATE_STORE = "release_candidate"
RESULTS_STORE = "release_check"
# Table names in the results store.
CHEQUE_CHANGES = "chequeStatusChanged"
CREDIT_CHANGES = "creditStatusChanged"
LOSING_CHEQUES = "ChequeUsersWhoLose"
DIFFERENCES = "differences"


def stage_candidate(book: Book, staging_store: TableStore) -> None:
    """Stage the limits audit dump. The legacy-format report is a projection of this table."""
    staging_store.replace({AUDIT_DUMP: views.audit_dump(book.limits)})


def check_candidate(
    book: Book, staging_store: TableStore, results_store: TableStore
) -> Version:
    """Reconcile a staged report with the legacy report, log per-column mismatch counts and store the results.

    Raises ``MissingTableError`` if either report is missing. Other tables in ``results_store`` are unchanged.
    """
    audit = staging_store.read(AUDIT_DUMP)
    aligned = materialize(
        reconcile.align_with_alternative(book.legacy_report, audit, book.policy)
    )
    if aligned.isEmpty():
        raise MissingTableError(
            f"the older system has no report of {book.settings.as_of}"
        )
    for column, mismatch_count in reconcile.count_mismatches(aligned).collect():
        log.info("%s differs for %d shops", column, mismatch_count)

    affected_shops = join_shop_metrics(
        filter_to_cohort(
            audit,
            reconcile.filter_has_credit_changes(
                reconcile.explain_alternative_changes(aligned, book.policy)
            ),
        ),
        book.cheques.groupBy("bid").agg(reconcile.recent_cheque_use(book.settings)),
        book.collections.groupBy("bid").agg(reconcile.recent_credit_use(book.settings)),
    )
    return results_store.replace(
        {
            CHEQUE_CHANGES: reconcile.explain_cheque_changes(aligned, book.policy),
            CREDIT_CHANGES: reconcile.explain_credit_changes(aligned, book.policy),
            LOSING_CHEQUES: reconcile.lost_cheque_impact(affected_shops),
        }
    )


def reconcile_reports(
    spark: SparkSession,
    source: Source,
    settings: Settings = DEFAULTS,
    output_dir: str | None = None,
    staged_dir: str | None = None,
    namespace: str = STAGING,
) -> DataFrame:
    """Stage the daily report, reconcile it with the legacy report and return one row per finding.

    If ``staged_dir`` (a staging run's output directory) is given, the run stored there under ``namespace``
    is checked instead. Existing staging runs are never modified.
    """
    book = Book.open(spark, source, settings)
    root = resolve_output_dir(spark, output_dir)
    staging_store = ReportArchive(
        spark, staged_dir or root, namespace if staged_dir else CANDIDATE_STORE
    ).report(settings.as_of)
    if not staged_dir:
        stage_candidate(book, staging_store)
    results = check_candidate(
        book,
        staging_store,
        ReportArchive(spark, root, RESULTS_STORE).report(settings.as_of),
    )

    def read_findings(table: str, *columns: str) -> DataFrame:
        return results.read(table).select(
            F.lit(table).alias("result_table"), "bid", *columns
        )

    changes = read_findings(CHEQUE_CHANGES, "takeChequeStatus", "why_reason").union(
        read_findings(CREDIT_CHANGES, "takeCreditStatus", "why_reason")
    )
    return changes.withColumnRenamed("takeChequeStatus", "status").unionByName(
        read_findings(LOSING_CHEQUES, "Amount_count", "Amount_sum"),
        allowMissingColumns=True,
    )


def compare_with_production(
    spark: SparkSession,
    production_dir: str,
    settings: Settings = DEFAULTS,
    output_dir: str | None = None,
    staged_dir: str | None = None,
    namespace: str = STAGING,
) -> DataFrame:
    """Store and return a row- and cell-level diff of the three daily reports between staging and production.

    Only the two stored runs for the run date are read; ``staged_dir`` defaults to ``production_dir``.
    A missing or incomplete run raises ``MissingTableError`` before anything is written.
    """
    production = (
        ReportArchive(spark, production_dir, PRODUCTION)
        .report(settings.as_of)
        .current()
    )
    staged = (
        ReportArchive(spark, staged_dir or production_dir, namespace)
        .report(settings.as_of)
        .current()
    )
    diffs = []
    for report, join_keys in {
        CALL_LIST: ["bid", "phonenumber"],
        SUPPORT_VIEW: ["bid"],
        SUPPLY_CHAIN_VIEW: ["bid"],
    }.items():
        old, new = (
            version.read(report).withColumnRenamed("BusinessId", "bid")
            for version in (production, staged)
        )
        diffs.append(
            reconcile.diff_reports(old, new, join_keys).select(
                F.lit(report).alias("report"), "*"
            )
        )
    results_store = ReportArchive(
        spark, resolve_output_dir(spark, output_dir), RESULTS_STORE
    ).report(settings.as_of)
    return results_store.replace({DIFFERENCES: union_by_name(diffs)}).read(DIFFERENCES)
