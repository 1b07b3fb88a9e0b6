"""Validate the manually entered sheets before a run."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from payrisk.operators import quality
from payrisk.plans.book import Book
from payrisk.settings import DEFAULTS, Settings
from payrisk.sources.archive import ReportArchive
from payrisk.sources.scratch import resolve_output_dir
from payrisk.sources.tables import Source

VALIDATION = "validation"
QUARANTINE = "quarantine"


class UnparseableCellsError(ValueError):
    """Raised when strict validation finds dates or amounts that cannot be parsed."""


def ledger_validation(
    spark: SparkSession,
    source: Source,
    settings: Settings = DEFAULTS,
    output_dir: str | None = None,
    strict: bool = False,
) -> DataFrame:
    """Quarantine the invalid cells of the three sheets for manual review and return them.

    With ``strict``, an unparseable date or amount fails the job after the quarantine table is written.
    """
    book = Book.open(spark, source, settings)
    invalid_cells_df = quality.find_invalid_cells(
        book.tables.open(*quality.CELL_CHECKS), book.known_shops
    )
    report = ReportArchive(
        spark, resolve_output_dir(spark, output_dir), VALIDATION
    ).report(settings.as_of)
    quarantined_df = report.replace({QUARANTINE: invalid_cells_df}).read(QUARANTINE)
    if strict and (
        n_unparseable := quarantined_df.filter(
            F.col("problem") != quality.UNKNOWN_SHOP
        ).count()
    ):
        raise UnparseableCellsError(
            f"{n_unparseable} dates or amounts cannot be read; see {report.path}"
        )
    return quarantined_df
