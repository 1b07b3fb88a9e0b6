"""Transform order lines and delivery attempts and aggregate them per shop.

Order history counts a line once per delivery attempt and per duplicate from a reload. The aggregates
here avoid that join fan-out by reducing each side to one row per line and using the row counts as
weights. Totals are then pre-aggregated per buyer before buyers are joined to shops, so neither
heavily duplicated lines nor very large buyers cause skew.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from payrisk.functions.arithmetic import (
    sum_counts,
    guarded_ratio,
    prorated_value,
    sum_columns,
    snap_to_zero,
)
from payrisk.operators.salting import find_hot_keys, salted_join

CATALOGUE_JOIN_KEYS = ("sp_id", "product_id", "pvid")


def units_net_of(*deduction_cols: str) -> Column:
    """Subtract the given columns from a line's quantity. The result may be negative."""
    units = F.col("quantity").cast("bigint")
    for name in deduction_cols:
        units -= F.col(name)
    return units


def net_units() -> Column:
    """Return the quantity net of cancellations, returns and return requests."""
    return units_net_of(
        "cancelled_units", "returned_units", "return_requested_quantity"
    )


def prorate_value(units: Column) -> Column:
    """Prorate a line's amount to the given number of units."""
    return prorated_value(units, F.col("order_item_amount"), F.col("quantity"))


def get_catalogued_lines(order_items: DataFrame, listings: DataFrame) -> DataFrame:
    """Return order rows whose listing maps to a category, valued net of cancellations and returns."""
    net_quantity = net_units()
    catalogue = listings.dropna(subset=CATALOGUE_JOIN_KEYS).select(
        "listing_id", "distributed"
    )
    return order_items.join(catalogue, "listing_id").select(
        "order_item_id",
        "buyer_id",
        F.col("src_created_time").cast("date").alias("order_date"),
        net_quantity.alias("net_units"),
        prorate_value(net_quantity).alias("net_value"),
        "distributed",
    )


def with_shop_id(
    lines: DataFrame, buyer_shops: DataFrame, hot_buyer_ids: Sequence[str] = ()
) -> DataFrame:
    """Replace ``buyer_id`` with ``bid``, dropping lines from unmatched buyers."""
    columns = ["bid" if name == "buyer_id" else name for name in lines.columns]
    return salted_join(lines, buyer_shops, "buyer_id", hot_buyer_ids).select(*columns)


def with_attempts(
    lines: DataFrame, item_attempts: DataFrame, hot_line_ids: Sequence[int] = ()
) -> DataFrame:
    """Left join order rows to delivery attempts, giving one row per attempt or a single row if there are none."""
    attempts = item_attempts.select(
        F.col("orderitem_id").alias("order_item_id"),
        F.lit(True).alias("attempted"),
        "attempt_date",
        "reattempt_quantity",
        "return_quantity",
        "isfillrate",
    )
    hot_attempt_keys = find_hot_keys(attempts, "order_item_id")["order_item_id"]
    joined = salted_join(
        lines,
        attempts,
        "order_item_id",
        hot_line_ids,
        "left",
        hot_in_table=hot_attempt_keys,
    )
    return joined.fillna({"attempted": False})


def deduplicate_lines(lines: DataFrame) -> DataFrame:
    """Deduplicate reloaded order lines, recording each line's original row count as ``copies``."""
    # Duplicates are identical, so any of their values will do; max has the smallest aggregation state to shuffle.
    agg_exprs = (
        F.max(name).alias(name) for name in lines.columns if name != "order_item_id"
    )
    return lines.groupBy("order_item_id").agg(*agg_exprs, F.count("*").alias("copies"))


def count_attempts(item_attempts: DataFrame, *group_cols: str) -> DataFrame:
    """Count delivery attempts, attempts needing a reattempt, and shop-caused returns per order line."""
    return item_attempts.groupBy(
        F.col("orderitem_id").alias("order_item_id"), *group_cols
    ).agg(
        F.count("*").alias("attempts"),
        F.count_if(F.col("reattempt_quantity") > 0).alias("reattempts"),
        F.count_if((F.col("return_quantity") > 0) & ~F.col("isfillrate")).alias(
            "returns"
        ),
    )


def line_outcomes(
    lines: DataFrame, item_attempts: DataFrame, tasks: int | None = None
) -> DataFrame:
    """Return one row per order line with its attempt counts and ``weight``, its row count in order history.

    By default, Spark aggregates and joins both sides in the same tasks, which hold all that state at once.
    Setting ``tasks`` aggregates each side separately and spreads the join evenly over at least that many tasks.
    """
    deduplicated, counts = deduplicate_lines(lines), count_attempts(item_attempts)
    if tasks:
        deduplicated, counts = (
            df.repartition(tasks, "order_item_id") for df in (deduplicated, counts)
        )
    outcomes = deduplicated.join(counts, "order_item_id", "left").fillna(
        0, ["attempts", "reattempts", "returns"]
    )
    return outcomes.withColumn(
        "weight", F.col("copies") * F.greatest("attempts", F.lit(1))
    )


def aggregate_per_shop(
    lines: DataFrame,
    buyer_shops: DataFrame,
    group_cols: Sequence[str],
    *agg_exprs: Column,
) -> DataFrame:
    """Pre-aggregate per buyer, then reapply the same aggregates per shop, also grouping by ``group_cols``.

    ``buyer_shops`` has one row per ``buyer_id``; its other columns, such as ``bid``, come first in the result.
    """
    per_buyer = lines.groupBy("buyer_id", *group_cols).agg(*agg_exprs)
    shop_cols = [name for name in buyer_shops.columns if name != "buyer_id"]
    return (
        per_buyer.join(buyer_shops, "buyer_id")
        .groupBy(*shop_cols, *group_cols)
        .agg(*agg_exprs)
    )


def sum_per_shop(
    lines: DataFrame,
    buyer_shops: DataFrame,
    group_cols: Sequence[str],
    **metrics: Column,
) -> DataFrame:
    """Sum the given expressions per shop using ``aggregate_per_shop``."""
    return aggregate_per_shop(
        lines.withColumns(metrics), buyer_shops, group_cols, *sum_columns(metrics)
    )


def order_history(outcomes: DataFrame, buyer_shops: DataFrame) -> DataFrame:
    """Aggregate order days, order value, FMCG sales, reattempts, returns and attempted lines per shop."""
    weighted_value = F.col("net_value") * F.col("weight")
    metrics = {
        "order_value": weighted_value,
        "turnover": F.abs(weighted_value),
        "fmcg_sales": F.when(F.col("distributed"), weighted_value),
        "reattempt_orderitems": F.col("reattempts") * F.col("copies"),
        "return_orderitems": F.col("returns") * F.col("copies"),
        "attempted_orderitems": (F.col("attempts") > 0).cast("int"),
    }
    # Count distinct order days exactly using bitmaps of 64 days per row to keep the shuffles small.
    bitmap_cols = {
        "span": F.shiftright(F.unix_date("order_date"), 6),
        "days": F.when(
            F.col("net_units") > 0, F.expr("shiftleft(1L, unix_date(order_date) & 63)")
        ),
    }
    agg_exprs = sum_columns(metrics)
    span_totals = aggregate_per_shop(
        outcomes.withColumns(metrics | bitmap_cols),
        buyer_shops,
        ["span"],
        F.bit_or("days").alias("days"),
        *agg_exprs,
    )
    shop_totals = span_totals.groupBy("bid").agg(
        sum_counts(F.bit_count("days")).alias("order_dates"), *agg_exprs
    )
    order_value = snap_to_zero(F.col("order_value"), F.col("turnover"))
    return shop_totals.withColumn("order_value", order_value).drop("turnover")


def order_features(history: DataFrame) -> DataFrame:
    """Return each shop's order days, order value, reattempt rate, return rate and FMCG share."""
    attempted_count = F.col("attempted_orderitems")
    return history.select(
        "bid",
        "order_dates",
        "order_value",
        guarded_ratio(F.col("reattempt_orderitems"), attempted_count).alias(
            "reattempt_pct"
        ),
        guarded_ratio(F.col("return_orderitems"), attempted_count).alias("return_pct"),
        guarded_ratio(F.col("fmcg_sales"), F.col("order_value")).alias("fmcg_share"),
    )


def order_days(lines: DataFrame, buyer_shops: DataFrame) -> DataFrame:
    """Sum order value per shop and order date over deduplicated lines with positive net units."""
    valid_lines = deduplicate_lines(
        lines.filter((F.col("net_units") > 0) & F.col("order_date").isNotNull())
    )
    return sum_per_shop(
        valid_lines, buyer_shops, ["order_date"], order_value=F.col("net_value")
    )
