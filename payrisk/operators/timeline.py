"""Reconstruct each shop's point-in-time decision history.

Rather than recomputing every day, each record emits a delta on the day it appears and another on the day
it is settled. Running totals of those deltas provide the rule inputs only for days with activity.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from payrisk.functions.arithmetic import MONEY_TOTAL_TYPE, guarded_ratio, sum_columns
from payrisk.operators import cheques, credit, limits
from payrisk.operators.joins import union_by_name
from payrisk.operators.orders import sum_per_shop
from payrisk.settings import Policy

# Longer than the calendar range, but small enough to add to any day without overflow.
_MAX_OPEN_DAYS = 10_000_000


def compute_order_deltas(outcomes: DataFrame, buyer_shops: DataFrame) -> DataFrame:
    """Compute deltas to order days, reattempts and attempted lines per shop and ``day``."""
    daily_totals = sum_per_shop(
        outcomes,
        buyer_shops,
        ["order_date"],
        kept=(F.col("net_units") > 0).cast("int"),
        reattempt_rows=F.col("reattempts") * F.col("copies"),
        attempted_lines=(F.col("attempts") > 0).cast("int"),
    )
    order_day_flag = ((F.col("kept") > 0) & F.col("order_date").isNotNull()).cast("int")
    return daily_totals.withColumns(
        {"day": F.unix_date("order_date"), "order_dates": order_day_flag}
    ).drop("order_date", "kept")


def compute_cheque_deltas(cleaned_cheques: DataFrame, policy: Policy) -> DataFrame:
    """Compute cheque deltas per shop and day. A replaced cheque counts as an open bounce until its replacement."""
    events = _to_signed_events(
        cleaned_cheques,
        "date",
        F.when(F.col("finalstatus") == "Replaced", F.col("repldays")),
    )
    is_open = F.col("passing") | (F.col("finalstatus") == "Bounced")
    return events.groupBy("bid", "day").agg(
        F.sum(F.when(F.col("sign") > 0, F.col("custBounce"))).alias("everBouncedCount"),
        F.sum(F.when(is_open, F.col("sign") * F.col("custBounce"))).alias(
            "currBouncedCount"
        ),
        cheques.grandfathered_max(policy),
    )


def compute_credit_deltas(collections: DataFrame) -> DataFrame:
    """Compute credit deltas per shop and day.

    Until its repayment day, a cleared collection counts as outstanding, and as bounced if it ever bounced.
    """
    is_cleared = ~credit.UNPAID.condition()
    ever_bounced = credit.BOUNCED_EVER.condition()
    events = _to_signed_events(
        collections, "cheque_collected_date", F.when(is_cleared, F.col("repayDays"))
    )
    sign = F.col("sign")
    is_temporarily_open = F.col("passing")
    return events.groupBy("bid", "day").agg(
        F.count_if(ever_bounced & (sign > 0)).alias("creditEverBouncedCount"),
        F.sum(
            F.when(
                (is_temporarily_open & ever_bounced) | credit.BOUNCED_NOW.condition(),
                sign,
            )
        ).alias("currCreditBouncedCount"),
        F.sum(F.when(is_temporarily_open | ~is_cleared, sign * F.col("amount")))
        .cast(MONEY_TOTAL_TYPE)
        .alias("currCreditOutsValue"),
    )


def build_decision_intervals(
    shops: DataFrame,
    deltas: list[DataFrame],
    policy: Policy,
    first_day: date,
    last_day: date,
) -> DataFrame:
    """Return one row per shop and maximal interval of unchanged decisions, covering the full date range.

    ``shops`` holds each shop's tag and credit terms. Undated and earlier deltas are applied on ``first_day``.
    """
    first_epoch_day, last_epoch_day = (
        F.unix_date(F.lit(day)) for day in (first_day, last_day)
    )
    events = union_by_name([shops.select("bid"), *deltas]).withColumn(
        "day", F.greatest("day", first_epoch_day)
    )
    counter_columns = events.drop("bid", "day", "grandpaMax").columns
    daily_groups = events.filter(F.col("day") <= last_epoch_day).groupBy("bid", "day")
    shop_window = Window.partitionBy("bid").orderBy("day")
    running_totals = daily_groups.agg(
        F.max("grandpaMax").alias("grandpaMax"), *sum_columns(counter_columns)
    ).withColumns(
        {"grandpaMax": F.max("grandpaMax").over(shop_window)}
        | {name: F.sum(name).over(shop_window) for name in counter_columns}
    )
    rate = guarded_ratio(F.col("reattempt_rows"), F.col("attempted_lines"))
    inputs = limits.zero_fill(
        running_totals.withColumn("reattempt_pct", rate).join(shops, "bid")
    )
    decisions = limits.decide_credit(
        limits.decide_cheques(limits.decide_delivery(inputs), policy), policy
    )

    decision_struct = F.struct(*limits.DECISION_COLUMNS)
    interval_starts = decisions.withColumn(
        "same", decision_struct.eqNullSafe(F.lag(decision_struct).over(shop_window))
    ).filter(~F.col("same"))
    return interval_starts.select(
        "bid",
        F.date_from_unix_date("day").alias("first_day"),
        F.date_from_unix_date(
            F.coalesce(F.lead("day").over(shop_window) - 1, last_epoch_day)
        ).alias("last_day"),
        *limits.DECISION_COLUMNS,
    )


def _to_signed_events(df: DataFrame, date_column: str, open_days: Column) -> DataFrame:
    """Emit an opening event (``sign`` 1) for each row on its ``day``.

    Temporarily open rows, flagged as ``passing``, also emit a closing event (``sign`` -1) ``open_days`` later.
    """
    start_day = F.unix_date(date_column)
    is_temporarily_open = (start_day.isNotNull() & (open_days > 0)).eqNullSafe(True)
    events = df.withColumn("passing", is_temporarily_open).withColumn(
        "sign",
        F.explode(F.when(F.col("passing"), F.lit([1, -1])).otherwise(F.lit([1]))),
    )
    day_offset = F.when(
        F.col("sign") < 0, F.least(open_days, F.lit(_MAX_OPEN_DAYS)).cast("int")
    ).otherwise(0)
    return events.withColumn("day", start_day + day_offset)
