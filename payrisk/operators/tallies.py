"""Conditional count and sum aggregates used by both ledger profiles."""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from payrisk.functions.arithmetic import sum_money


@dataclass(frozen=True)
class Tally:
    """Count and total amount of ledger rows matching a condition, as ``<name>Count`` and ``<name>Value``."""

    name: str
    condition: Callable[[], Column]

    @property
    def columns(self) -> tuple[str, str]:
        """The names of the count and total columns."""
        return f"{self.name}Count", f"{self.name}Value"

    def count(self) -> Column:
        """Return an aggregate that counts the rows matching the condition."""
        return F.count_if(self.condition()).alias(self.columns[0])

    def aggregates(self) -> tuple[Column, Column]:
        """Return the count and total as conditional aggregates, so multiple tallies can share one pass."""
        return self.count(), sum_money(F.when(self.condition(), F.col("amount"))).alias(
            self.columns[1]
        )

    def per_shop(self, ledger: DataFrame) -> DataFrame:
        """Compute this tally per ``bid``, omitting ids with no matching rows."""
        return ledger.filter(self.condition()).groupBy("bid").agg(*self.aggregates())
