"""Select order lines by promised delivery date and aggregate their value per shop and phone number."""

from __future__ import annotations

from datetime import date, timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from payrisk.operators.id_filters import build_id_prefilter
from payrisk.operators.orders import (
    deduplicate_lines,
    sum_per_shop,
    units_net_of,
    prorate_value,
)


def delivery_value() -> Column:
    """Return a line's value net of cancellations. Returns are not deducted because they occur after dispatch."""
    return prorate_value(units_net_of("cancelled_units"))


def is_promised_between(first_day: date, last_day: date) -> Column:
    """Check that the promise time is in the inclusive date range, using bounds that allow predicate pushdown."""
    start, end = (
        F.lit(day).cast("timestamp_ntz")
        for day in (first_day, last_day + timedelta(days=1))
    )
    return (F.col("updated_promise_time") >= start) & (
        F.col("updated_promise_time") < end
    )


def get_promised_lines(
    order_items: DataFrame, promises: DataFrame, first_day: date, last_day: date
) -> DataFrame:
    """Return one row per order line and promised ``delivery_day`` in the date range.

    ``copies`` counts the line's source rows and ``promises`` counts its promises for that day. A newer
    promise for a different day does not supersede earlier ones.
    """
    due_promises = promises.filter(is_promised_between(first_day, last_day)).select(
        F.col("promised_entity_id").alias("order_item_id"),
        F.col("updated_promise_time").cast("date").alias("delivery_day"),
    )
    counts = due_promises.groupBy(*due_promises.columns).agg(
        F.count("*").alias("promises")
    )
    return deduplicate_lines(
        order_items.filter(build_id_prefilter(due_promises, "order_item_id"))
    ).join(counts, "order_item_id")


def aggregate_delivery_values(due_lines: DataFrame, buyers: DataFrame) -> DataFrame:
    """Sum ``order_value`` per shop, phone number and ``delivery_day``, weighted by ``copies`` and ``promises``."""
    weighted_value = delivery_value() * F.col("copies") * F.col("promises")
    return sum_per_shop(due_lines, buyers, ["delivery_day"], order_value=weighted_value)


def with_shop_name(delivery_values: DataFrame, shops: DataFrame) -> DataFrame:
    """Add the shop name to one day's delivery values. The name is null for unmatched shops."""
    joined = delivery_values.join(shops.select("bid", "storename"), "bid", "left")
    return joined.select("bid", "storename", "phonenumber", "order_value")
