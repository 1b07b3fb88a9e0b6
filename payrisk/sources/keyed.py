"""Keyed tables with one row per key, updated by rewriting only the affected partitions."""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from payrisk.operators.joins import null_safe_anti_join
from payrisk.sources.scratch import cached
from payrisk.sources.store import Draft, Version

# Partition numbers are taken modulo this value, which caps a table's folder count regardless of its keys.
MAX_PARTITIONS = 4096
SHOP_PARTITIONS = 16
ID_RANGE_BITS = 20


def by_shop() -> Column:
    """Hash-partition by shop id, spreading shops evenly across partitions."""
    return F.pmod(F.xxhash64("bid"), SHOP_PARTITIONS)


def partition_by_id_range(column: str) -> Callable[[], Column]:
    """Partition into ranges of about a million ids, so new ids affect only the latest partitions."""
    return lambda: F.shiftright(column, ID_RANGE_BITS)


def partition_by_month(column: str) -> Callable[[], Column]:
    """Partition by the year and month of a date column."""
    return lambda: 12 * F.year(column) + F.month(column)


@dataclass(frozen=True)
class KeyedTable:
    """A table defined by its name, a null-safe key and a partition expression derived from that key."""

    name: str
    key: tuple[str, ...]
    partition: Callable[[], Column]

    def near(self, version: Version, rows: DataFrame) -> DataFrame:
        """Read only the stored partitions that ``rows`` map to."""
        return version.read_or_empty(self.name, rows, self._partitions_of(rows))

    def replace(self, draft: Draft, rows: DataFrame) -> None:
        """Create or overwrite the table."""
        draft.replace_partitions(self.name, rows, self._partition_name())

    def update(
        self,
        draft: Draft,
        changes_df: DataFrame,
        merge_fn: Callable[[DataFrame], DataFrame],
    ) -> None:
        """Rewrite the partitions affected by ``changes_df``, applying ``merge_fn`` to their existing rows."""
        if self.name not in draft:
            self.replace(draft, merge_fn(changes_df.filter(F.lit(False))))
            return
        with cached(changes_df):
            if affected_partitions := self._partitions_of(changes_df):
                merged_df = merge_fn(draft.read(self.name, affected_partitions))
                draft.replace_partitions(
                    self.name, merged_df, self._partition_name(), affected_partitions
                )

    def upsert(
        self, draft: Draft, rows: DataFrame, remove_if: str | None = None
    ) -> None:
        """Upsert rows, which must be unique by key. A row whose ``remove_if`` column is true deletes its key."""
        upserts_df = (
            rows.filter(~F.col(remove_if).eqNullSafe(True)).drop(remove_if)
            if remove_if
            else rows
        )
        self.update(
            draft,
            rows,
            lambda existing_df: null_safe_anti_join(existing_df, rows, self.key)
            .select(*upserts_df.columns)
            .union(upserts_df),
        )

    def accumulate(self, draft: Draft, rows: DataFrame, *agg_exprs: Column) -> None:
        """Aggregate new and existing rows by key. ``agg_exprs`` must leave a single-row group unchanged."""
        self.update(
            draft,
            rows,
            lambda existing_df: existing_df.unionByName(rows)
            .groupBy(*self.key)
            .agg(*agg_exprs),
        )

    def _partition_name(self) -> Column:
        return F.pmod(F.coalesce(self.partition(), F.lit(0)), MAX_PARTITIONS).cast(
            "string"
        )

    def _partitions_of(self, rows: DataFrame) -> list[str]:
        return [
            name for (name,) in rows.select(self._partition_name()).distinct().collect()
        ]
