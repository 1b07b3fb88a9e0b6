"""Archive of daily reports, stored under ``<root>/<namespace>/<dated name>``."""

from __future__ import annotations

from collections.abc import Iterable
from datetime import date
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from payrisk.functions.parsing import MONTHS
from payrisk.sources.concurrency import run_concurrently
from payrisk.sources.scratch import materialize_as_parquet
from payrisk.sources.store import MissingTableError, TableStore, validate_folder_name

PRODUCTION = "production"
STAGING = "staging"


def format_dated_name(day: date, padded: bool = True) -> str:
    """Format a date as ``Nov_07_2017``, or the unpadded legacy form ``Nov_7_2017``, regardless of locale."""
    return f"{MONTHS[day.month - 1]}_{day.day:0{2 if padded else 1}d}_{day.year:04d}"


class ReportArchive:
    """Report archive for one namespace, with one table store per day.

    Lookups match both zero-padded and unpadded report names. ``padded`` only controls how new
    reports are named.
    """

    def __init__(
        self, spark: SparkSession, root: str, namespace: str, padded: bool = True
    ) -> None:
        self.spark = spark
        self.namespace = validate_folder_name(namespace)
        self._folder = f"{str(root).rstrip('/')}/{namespace}"
        self._padded = padded

    def report(self, day: date) -> TableStore:
        """Return the table store for a day's report. The report is created on first write."""
        return self._store(
            self._published_name(day) or format_dated_name(day, self._padded)
        )

    def read(self, day: date, table: str) -> DataFrame:
        """Read a table from one day's report without listing or reading any other day's files."""
        return self.report(day).read(table)

    def scan(self, day: date, table: str) -> DataFrame:
        """Like ``read``, but prepend the metadata columns ``namespace``, ``label`` and ``as_of``."""
        label = self._published_name(day)
        if label is None:
            raise MissingTableError(f"{self._folder} holds no report of {day}")
        metadata = {"namespace": self.namespace, "label": label, "as_of": day}
        df = self._store(label).read(table)
        return df.select(
            *(F.lit(value).alias(name) for name, value in metadata.items()), "*"
        )

    def publish_by_day(
        self, table: str, df: DataFrame, day_column: str, days: Iterable[date]
    ) -> DataFrame:
        """Overwrite each given day's table with that day's rows, even if empty, and return the stored rows."""
        partitioned_df = materialize_as_parquet(df, partition_by=day_column)

        def publish(day: date) -> DataFrame:
            return (
                self.report(day)
                .replace({table: partitioned_df.filter(F.col(day_column) == day)})
                .read(table)
            )

        return reduce(DataFrame.union, run_concurrently(publish, days).values())

    def _published_name(self, day: date) -> str | None:
        candidate_names = dict.fromkeys(
            format_dated_name(day, padded)
            for padded in (self._padded, not self._padded)
        )
        return next(
            (name for name in candidate_names if self._store(name).current().number),
            None,
        )

    def _store(self, name: str) -> TableStore:
        return TableStore(self.spark, f"{self._folder}/{name}")
