"""Partial deliveries: determine which of a shop's order lines fit within its credit limit.

Credit is allocated greedily in line order. A line that fits the balance is released and reduces it;
one that does not is held, and later lines are still considered. This scan is sequential, and a retail
chain may have any number of lines, so nearly all of them are resolved in parallel first:

1. A running total releases the lines up to the first that does not fit. Regardless of the limit, the
   remaining balance is then less than one line's value.
2. Later lines that are guaranteed to be held are pruned.
3. Only the remaining candidates, whose number is bounded by that balance, are scanned sequentially.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from payrisk.functions.arithmetic import MONEY_TOTAL_TYPE
from payrisk.functions.labels import is_yes
from payrisk.operators.joins import lookup_join
from payrisk.operators.ordering import (
    BLOCK,
    with_range_blocks,
    preceding_rows_frame,
    exclusive_prefix_sum,
    with_exclusive_prefix_sum,
)
from payrisk.operators.orders import units_net_of, with_shop_id
from payrisk.sources.scratch import materialize

_RELEASE_SORT_COLUMNS = ("untimed", "src_created_time", "order_item_id")


def release_on_credit(
    due_lines: DataFrame, buyers: DataFrame, decisions: DataFrame
) -> DataFrame:
    """Return the release status and remaining balance for each due line of a credit-eligible shop."""
    balances = decisions.filter(is_yes("deliver") & is_yes("takeCredit")).select(
        "bid", "credit_limit_today"
    )
    lines = due_lines.select(
        "order_item_id",
        "buyer_id",
        "src_created_time",
        _rounded_value().alias("item_value"),
    )
    lines = with_shop_id(
        lines.filter(F.col("item_value") > 0), buyers.select("buyer_id", "bid")
    )
    return release_in_order(lookup_join(lines, balances, ["bid"]))


def release_in_order(lines: DataFrame) -> DataFrame:
    """Spend each shop's ``credit_limit_today`` on its lines, oldest first and untimed ones last."""
    value = F.col("item_value")
    limit = F.col("credit_limit_today")
    blocks = with_range_blocks(
        lines.withColumn("untimed", F.col("src_created_time").isNull()),
        "bid",
        _RELEASE_SORT_COLUMNS,
    )
    blocks = materialize(_with_balance(blocks, spends=value <= limit))
    fits_first_pass = value <= F.col("balance")

    deferred = blocks.filter(~fits_first_pass & (value <= limit))
    remaining_balances = deferred.groupBy("bid").agg(F.max("balance").alias("balance"))
    candidates = lookup_join(
        deferred.drop("balance"), remaining_balances, ["bid"]
    ).filter(value <= F.col("balance"))
    second_pass_releases = _allocate_greedily(
        _prune_candidates(_prune_candidates(candidates, "bid", BLOCK), "bid")
    )

    flagged = blocks.join(second_pass_releases, "order_item_id", "left")
    flagged = flagged.withColumn(
        "released", fits_first_pass | F.col("fits_later").isNotNull()
    )
    remaining = F.col("balance") - F.when(F.col("released"), value).otherwise(0)
    return _with_balance(flagged, spends=F.col("released")).select(
        "order_item_id",
        "bid",
        "item_value",
        "released",
        remaining.cast(MONEY_TOTAL_TYPE).alias("remaining"),
    )


def _rounded_value() -> Column:
    # Use decimals because floating-point error can round half a cent the wrong way.
    amount = units_net_of("cancelled_units").cast("decimal(10,0)") * F.col(
        "order_item_amount"
    )
    return F.try_divide(amount, F.col("quantity")).cast(MONEY_TOTAL_TYPE)


def _with_balance(blocks: DataFrame, spends: Column) -> DataFrame:
    """Set ``balance`` to the credit limit minus the value of the shop's preceding lines that match ``spends``."""
    with_spent = with_exclusive_prefix_sum(
        blocks,
        "bid",
        _RELEASE_SORT_COLUMNS,
        F.when(spends, F.col("item_value")),
        "spent",
    )
    balance = F.col("credit_limit_today") - F.col("spent").cast(MONEY_TOTAL_TYPE)
    return with_spent.withColumn("balance", balance.cast(MONEY_TOTAL_TYPE)).drop(
        "spent"
    )


def _prune_candidates(lines: DataFrame, *partition_columns: str) -> DataFrame:
    """Drop lines that are guaranteed to be held, based only on preceding lines in the same window partition.

    Lines are compared within a band of values that differ by less than a factor of two. Once a band's
    running total exceeds the balance, one of its lines has been held. The remaining balance then covers
    at most one more line in the band, which must be cheaper than every line considered in between.
    """
    value = F.col("item_value")
    banded = lines.withColumn("band", F.length(F.bin((value * 100).cast("bigint"))))
    band_window = Window.partitionBy(*partition_columns, "band").orderBy(
        *_RELEASE_SORT_COLUMNS
    )
    min_value_since_overrun = F.min(F.when(F.col("overrun"), value)).over(
        preceding_rows_frame(band_window)
    )
    return (
        banded.withColumn(
            "overrun", exclusive_prefix_sum(value, band_window) > F.col("balance")
        )
        .withColumn("cheapest", min_value_since_overrun)
        .filter(F.col("cheapest").isNull() | (value < F.col("cheapest")))
        .select(*lines.columns)
    )


def _allocate_greedily(candidates: DataFrame) -> DataFrame:
    """Scan each shop's candidate lines in order and return those that fit the remaining balance."""

    def release_if_fits(state: Column, line: Column) -> Column:
        next_state = F.struct(
            (state.balance - line.item_value).cast(MONEY_TOTAL_TYPE).alias("balance"),
            F.array_append(state.ids, line.order_item_id).alias("ids"),
        )
        return F.when(line.item_value <= state.balance, next_state).otherwise(state)

    queue = F.sort_array(F.collect_list(F.struct(*_RELEASE_SORT_COLUMNS, "item_value")))
    queues = candidates.groupBy("bid", "balance").agg(queue.alias("queue"))
    initial_state = F.struct("balance", F.array().cast("array<bigint>").alias("ids"))
    released_ids = F.aggregate("queue", initial_state, release_if_fits).ids
    return queues.select(
        F.explode(released_ids).alias("order_item_id"), F.lit(True).alias("fits_later")
    )
