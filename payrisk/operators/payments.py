"""Reconcile each shop's delivered goods against its recorded cheque and credit payments."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from payrisk.functions.arithmetic import (
    MONEY_TOTAL_TYPE,
    sum_counts,
    sum_money,
    prorated_money,
)
from payrisk.operators.joins import filter_to_cohort, union_by_name
from payrisk.operators.orders import (
    CATALOGUE_JOIN_KEYS,
    deduplicate_lines,
    net_units,
    sum_per_shop,
)

# Maximum number of days after a delivery that a payment can be matched to it.
PAYMENT_DAYS = 7


def aggregate_delivered_goods(
    order_items: DataFrame,
    listings: DataFrame,
    item_attempts: DataFrame,
    buyer_shops: DataFrame,
) -> DataFrame:
    """Aggregate lines, each valued to the cent, by shop and first delivery ``day`` that needed no reattempt."""
    value = prorated_money(net_units(), F.col("order_item_amount"), F.col("quantity"))
    catalogued = order_items.join(
        listings.dropna(subset=CATALOGUE_JOIN_KEYS), "listing_id", "left_semi"
    )
    delivery_days = (
        item_attempts.filter(
            F.col("attempt_date").isNotNull()
            & (F.coalesce("reattempt_quantity", F.lit(0)) == 0)
        )
        .groupBy(F.col("orderitem_id").alias("order_item_id"))
        .agg(F.min("attempt_date").alias("day"))
    )
    lines = deduplicate_lines(
        catalogued.select("order_item_id", "buyer_id", value.alias("value"))
    )
    delivered = lines.join(delivery_days, "order_item_id")
    return sum_per_shop(
        delivered, buyer_shops, ["day"], items=F.lit(1), delivered_value=F.col("value")
    )


def match_payments(
    deliveries: DataFrame, cheques: DataFrame, collections: DataFrame, shops: DataFrame
) -> DataFrame:
    """Total goods, payments and the ``uncovered`` amount per shop and delivery day. Unmatched payments get a null day.

    Inputs are pre-aggregated per shop and day, so each shop's window partition has at most one row per day.
    """
    entries = [
        deliveries,
        cheques.selectExpr(
            "bid", "date AS day", "1 AS payments", "amount AS cheque_value"
        ),
        collections.selectExpr(
            "bid",
            "cheque_collected_date AS day",
            "1 AS payments",
            "amount AS credit_value",
        ),
    ]
    agg_exprs = [
        *(sum_counts(name).alias(name) for name in ("items", "payments")),
        *(
            sum_money(name).alias(name)
            for name in ("delivered_value", "cheque_value", "credit_value")
        ),
    ]
    daily_totals = filter_to_cohort(
        union_by_name(entries).groupBy("bid", "day").agg(*agg_exprs), shops
    )
    last_delivery = F.max(F.when(F.col("items") > 0, F.col("day"))).over(
        Window.partitionBy("bid").orderBy("day")
    )
    uncovered = F.col("delivered_value") - F.col("cheque_value") - F.col("credit_value")
    return (
        daily_totals.withColumn(
            "delivery_day",
            F.when(F.datediff("day", last_delivery) <= PAYMENT_DAYS, last_delivery),
        )
        .groupBy("bid", "delivery_day")
        .agg(*agg_exprs)
        .withColumn("uncovered", uncovered.cast(MONEY_TOTAL_TYPE))
    )
