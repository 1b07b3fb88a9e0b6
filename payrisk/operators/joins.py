"""Helpers for metric and lookup joins, unions, and filtering by another table's keys."""

from __future__ import annotations

from collections.abc import Iterable, Sequence
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def join_shop_metrics(shops: DataFrame, *metric_dfs: DataFrame) -> DataFrame:
    """Left join shops to metric tables with at most one row per ``bid``. Missing metrics stay null."""
    for metric_df in metric_dfs:
        shops = shops.join(metric_df, "bid", "left")
    return shops


def union_by_name(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with null."""
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), dfs)


def filter_to_cohort(df: DataFrame, cohort: DataFrame) -> DataFrame:
    """Return rows whose ``bid`` is in the cohort. Duplicate cohort IDs do not duplicate rows."""
    return df.join(cohort.select("bid"), "bid", "left_semi").select(*df.columns)


def lookup_join(
    df: DataFrame, lookup_df: DataFrame, join_keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join a potentially skewed DataFrame to a lookup table using null-safe equality.

    Adaptive query execution splits a hot key across tasks only if the join has its own shuffles, which
    is not the case when an adjacent step groups by the same key. A null-safe join always has its own
    shuffles. A lookup table that turns out to be small is still broadcast instead.
    """
    key_aliases = {name: f"_{name}_in_table" for name in join_keys}
    join_conditions = [
        F.col(name).eqNullSafe(F.col(alias)) for name, alias in key_aliases.items()
    ]
    return df.join(
        lookup_df.withColumnsRenamed(key_aliases), join_conditions, how
    ).drop(*key_aliases.values())


def null_safe_semi_join(
    df: DataFrame, other_df: DataFrame, join_keys: Sequence[str]
) -> DataFrame:
    """Return rows with a matching key in ``other_df``, using null-safe equality."""
    return lookup_join(df, other_df.select(*join_keys), join_keys, "left_semi")


def null_safe_anti_join(
    df: DataFrame, other_df: DataFrame, join_keys: Sequence[str]
) -> DataFrame:
    """Return rows with no matching key in ``other_df``, using null-safe equality."""
    return lookup_join(df, other_df.select(*join_keys), join_keys, "left_anti")
