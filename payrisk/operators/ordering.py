"""Running totals over groups that are too large for a single window partition."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from payrisk.sources.scratch import materialize

BLOCK = "block"


def with_range_blocks(
    df: DataFrame, group_col: str, order_by: Sequence[Column | str]
) -> DataFrame:
    """Range-partition rows by group and sort order into similarly sized blocks, adding the ID as ``block``."""
    # Range boundaries are sampled, so materialize the result to keep them consistent for all downstream steps.
    return materialize(
        df.repartitionByRange(group_col, *order_by).withColumn(
            BLOCK, F.spark_partition_id()
        )
    )


def with_exclusive_prefix_sum(
    blocks: DataFrame,
    group_col: str,
    order_by: Sequence[Column | str],
    value: Column,
    output_col: str,
) -> DataFrame:
    """Add the sum of ``value`` over all preceding rows in the group. The input must be split into ordered blocks.

    Each block is summed independently, so the group-level window processes only one subtotal per block.
    """
    subtotals = blocks.groupBy(group_col, BLOCK).agg(F.sum(value).alias("subtotal"))
    block_offset = exclusive_prefix_sum(
        F.col("subtotal"), Window.partitionBy(group_col).orderBy(BLOCK)
    )
    offsets = subtotals.select(group_col, BLOCK, block_offset.alias("carried"))
    local_sum = exclusive_prefix_sum(
        value, Window.partitionBy(group_col, BLOCK).orderBy(*order_by)
    )
    return (
        blocks.join(offsets, [group_col, BLOCK])
        .withColumn(output_col, F.col("carried") + local_sum)
        .drop("carried")
    )


def exclusive_prefix_sum(value: Column, window: WindowSpec) -> Column:
    """Sum ``value`` over the preceding rows of an ordered window, returning 0 for the first row."""
    return F.coalesce(F.sum(value).over(preceding_rows_frame(window)), F.lit(0))


def preceding_rows_frame(window: WindowSpec) -> WindowSpec:
    """Set the window frame to all rows before the current row."""
    return window.rowsBetween(Window.unboundedPreceding, -1)
