"""Salted joins for results that must preserve heavily duplicated rows.

Adaptive query execution (AQE) detects skew from shuffle file sizes. Identical rows compress so well
that it misses them, so their keys are detected and salted explicitly here.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

HOT_ROWS = 100_000
_NUM_SALTS = 128
_MAX_HOT_KEYS = 100
_SKETCH_ENTRIES = 2_000


def find_hot_keys(rows: DataFrame, *columns: str) -> dict[str, list]:
    """Return each column's most frequent values with an estimated count of at least ``HOT_ROWS``.

    Runs in a single pass using a fixed-size sketch. Any hot key it misses is simply left unsalted.
    """
    sketches = (
        f"approx_top_k({name}, {_MAX_HOT_KEYS}, {_SKETCH_ENTRIES})" for name in columns
    )
    return {
        name: [value for value, count in top_values if count >= HOT_ROWS]
        for name, top_values in zip(columns, rows.selectExpr(*sketches).first())
    }


def salted_join(
    rows: DataFrame,
    table: DataFrame,
    key: str,
    hot_in_rows: Sequence,
    how: str = "inner",
    hot_in_table: Sequence = (),
) -> DataFrame:
    """Perform an inner or left join, salting hot keys by input partition id to keep their rows distributed.

    ``hot_in_rows`` and ``hot_in_table`` list the hot keys of ``rows`` and ``table`` respectively. The
    other side's rows for each hot key are replicated across all salts.
    """
    hot_in_table = [value for value in hot_in_table if value is not None]
    if not hot_in_rows and not hot_in_table:
        return rows.join(table, key, how)
    should_salt_table = F.col(key).isin(hot_in_table).eqNullSafe(True)
    should_salt_rows = F.col(key).isin(list(hot_in_rows)) & ~should_salt_table

    def with_salt(
        df: DataFrame, should_salt: Column, should_replicate: Column
    ) -> DataFrame:
        partition_salt = F.array(F.pmod(F.spark_partition_id(), _NUM_SALTS))
        all_salts = F.sequence(F.lit(0), F.lit(_NUM_SALTS - 1))
        return df.withColumn(
            "_salt",
            F.explode(
                F.when(should_salt, partition_salt)
                .when(should_replicate, all_salts)
                .otherwise(F.lit([0]))
            ),
        )

    # Null keys never match, so they can be salted without replicating any table rows.
    joined = with_salt(
        rows, should_salt_rows | F.col(key).isNull(), should_salt_table
    ).join(
        with_salt(table, should_salt_table, should_salt_rows).withColumn(
            "_matched", F.lit(True)
        ),
        [key, "_salt"],
        how,
    )
    # A replicated row may match under only some salts; drop the other replicas so they don't appear unmatched.
    return joined.filter(F.col("_matched").isNotNull() | ~should_salt_table).drop(
        "_salt", "_matched"
    )


def with_shop_columns(ledger: DataFrame, shops: DataFrame) -> DataFrame:
    """Inner join the ledger to the shops on ``bid``. Hot key detection means the ledger's ids are read twice."""
    return salted_join(ledger, shops, "bid", find_hot_keys(ledger, "bid")["bid"])
