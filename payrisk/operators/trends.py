"""Time series metrics for bounces, cheque amounts, reattempts and orders."""

from __future__ import annotations

from datetime import date
from decimal import Decimal

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from payrisk.functions.arithmetic import MONEY_TYPE, sum_counts, sum_money, sum_columns
from payrisk.functions.bounces import NO_BOUNCE
from payrisk.operators.cheques import bounced_by_customer
from payrisk.operators.joins import filter_to_cohort
from payrisk.operators.orders import count_attempts, deduplicate_lines, sum_per_shop
from payrisk.operators.salting import with_shop_columns
from payrisk.settings import Policy, Settings

QUANTILES = {"p50": 0.5, "p90": 0.9, "p99": 0.99}
# Quantiles are exact for groups below this size. For larger groups, the rank error is under 0.1%.
_SKETCH_SIZE = 8_000


def compute_monthly_bounce_shares(cheques: DataFrame, policy: Policy) -> DataFrame:
    """Compute each bounce label's share of a month's cheques, along with its share in the previous month."""
    reason = F.col("bouncereason")
    known_labels = [NO_BOUNCE, *(rule.label for rule in policy.bounce_reasons)]
    label = F.when(reason.isin(known_labels), reason).otherwise("Unmatched")
    monthly_totals = cheques.groupBy(
        F.trunc("date", "month").alias("month"), label.alias("label")
    ).agg(F.count("*").alias("cheques"), F.sum("amount").alias("amount"))
    # Replicate each month's totals into the next month to avoid a second pass.
    is_same_month = F.col("months_later") == 0
    paired = (
        monthly_totals.withColumn(
            "months_later", F.explode(F.when(F.col("month").isNotNull(), F.lit([0, 1])))
        )
        .groupBy(F.add_months("month", "months_later").alias("cheque_month"), "label")
        .agg(
            sum_counts(F.when(is_same_month, F.col("cheques"))).alias("cheques"),
            sum_money(F.when(is_same_month, F.col("amount"))).alias("amount"),
            sum_counts(F.when(~is_same_month, F.col("cheques"))).alias("previous"),
        )
    )
    month_window = Window.partitionBy("cheque_month")
    shares = {
        "share": F.try_divide("cheques", F.sum("cheques").over(month_window)),
        "previous_share": F.try_divide(
            "previous", F.sum("previous").over(month_window)
        ),
    }
    return paired.withColumns(shares).filter(F.col("cheques") > 0).drop("previous")


def bounce_vintage(first_cheque_dates: DataFrame, as_of: date) -> DataFrame:
    """Compute the cumulative share of shops with a bounce, by first-cheque month cohort and age in months."""
    cohort_month = F.trunc("firstChequeDate", "month")
    cohort_counts = first_cheque_dates.groupBy(
        cohort_month.alias("cohort_month"),
        _months_since(cohort_month, F.col("first_bounce")).alias("bounce_age"),
    ).count()
    max_age = _months_since(F.col("cohort_month"), F.lit(as_of))
    bounced_count = F.when(F.col("bounce_age") <= F.col("age_months"), F.col("count"))
    return (
        cohort_counts.filter(max_age >= 0)
        .withColumn("age_months", F.explode(F.sequence(F.lit(0), max_age)))
        .groupBy("cohort_month", "age_months")
        .agg(
            F.sum("count").alias("shops"),
            sum_counts(bounced_count).alias("bounced_shops"),
        )
        .withColumn("bounced_share", F.col("bounced_shops") / F.col("shops"))
    )


def compute_recovery_curve(
    cheques: DataFrame, shops: DataFrame, as_of: date
) -> DataFrame:
    """Compute the Kaplan-Meier share of recovered cheques by bounce reason and days since the bounce.

    Unpaid cheques are right-censored: they stay at risk up to their age. A mean repayment time would omit them.
    """
    is_open = F.col("finalstatus") == "Bounced"
    observed_days = F.when(is_open, F.datediff(F.lit(as_of), "date")).when(
        F.col("repldays") > 0, F.col("repldays")
    )
    per_shop = (
        cheques.filter(bounced_by_customer() & (F.col("date") <= as_of))
        .groupBy("bid", "bouncereason", observed_days.alias("days"))
        .agg(
            F.count_if(~is_open).alias("repaid"),
            F.count_if(is_open).alias("still_open"),
        )
    )
    duration_counts = (
        filter_to_cohort(per_shop.dropna(), shops)
        .groupBy("bouncereason", "days")
        .agg(*sum_columns(["repaid", "still_open"]))
    )
    reason_window = Window.partitionBy("bouncereason")
    at_risk = F.sum(F.col("repaid") + F.col("still_open")).over(
        reason_window.orderBy(F.desc("days"))
    )
    unpaid_share = F.product(1 - F.col("repaid") / F.col("at_risk")).over(
        reason_window.orderBy("days")
    )
    return duration_counts.withColumn("at_risk", at_risk).select(
        "bouncereason",
        "days",
        "at_risk",
        "repaid",
        "still_open",
        (1 - unpaid_share).alias("recovered_share"),
    )


def _months_since(start_month: Column, end_date: Column) -> Column:
    return F.months_between(F.trunc(end_date, "month"), start_month).cast("int")


def estimate_amount_quantiles(cheques: DataFrame, shops: DataFrame) -> DataFrame:
    """Estimate cheque amount quantiles per business type and month.

    The KLL sketch stores integer cents instead of doubles, so every estimate is an observed amount.
    """
    sketch = F.kll_sketch_agg_bigint(
        (F.col("amount") * 100).cast("bigint"), _SKETCH_SIZE
    )
    estimates = (
        (F.kll_sketch_get_quantile_bigint(sketch, F.lit(rank)) * F.lit(Decimal("0.01")))
        .cast(MONEY_TYPE)
        .alias(name)
        for name, rank in QUANTILES.items()
    )
    return (
        with_shop_columns(cheques, shops.select("bid", "businesstype"))
        .dropna(subset=["date", "amount"])
        .groupBy("businesstype", F.trunc("date", "month").alias("cheque_month"))
        .agg(F.count("*").alias("cheques"), *estimates)
    )


def orders_around_first_bounce(
    first_cheque_dates: DataFrame, order_days: DataFrame, settings: Settings
) -> DataFrame:
    """Aggregate each shop's orders in the periods before and after its first bounce, once both have ended."""
    bounced_shops = first_cheque_dates.filter(
        F.col("first_bounce") < settings.recent_from
    ).select("bid", "first_bounce")
    days_since_bounce = F.datediff("order_date", "first_bounce")
    periods = {
        "before": days_since_bounce.between(-settings.period_days, -1),
        "after": days_since_bounce.between(1, settings.period_days),
    }
    counts = (
        F.count_if(in_period).alias(f"order_days_{name}")
        for name, in_period in periods.items()
    )
    values = (
        F.coalesce(F.sum(F.when(in_period, F.col("order_value"))), F.lit(0.0)).alias(
            f"value_{name}"
        )
        for name, in_period in periods.items()
    )
    return (
        bounced_shops.join(order_days, "bid", "left")
        .groupBy("bid", "first_bounce")
        .agg(*counts, *values)
    )


def rolling_reattempt_rate(
    lines: DataFrame,
    item_attempts: DataFrame,
    buyer_shops: DataFrame,
    settings: Settings,
) -> DataFrame:
    """Compute reattempts per distinct attempted line over the trailing period, by shop and attempt date.

    A line enters the distinct count on an attempt with no other in the preceding period, and exits one
    period after an attempt with no other in the following period. Entries and exits are additive, so
    they are summed per shop and day before any shop-level window, and the distinct count stays exact.
    """
    period_days = settings.period_days
    attempts = count_attempts(
        item_attempts.filter(F.col("attempt_date").isNotNull()), "attempt_date"
    )
    line_window = Window.partitionBy("order_item_id").orderBy("attempt_date")
    gaps = {
        "joins": F.datediff("attempt_date", F.lag("attempt_date").over(line_window)),
        "leaves": F.datediff(F.lead("attempt_date").over(line_window), "attempt_date"),
    }
    flagged = attempts.withColumns(
        {name: F.when(gap < period_days, 0).otherwise(1) for name, gap in gaps.items()}
    )
    daily_totals = sum_per_shop(
        flagged.join(
            deduplicate_lines(lines.select("order_item_id", "buyer_id")),
            "order_item_id",
        ),
        buyer_shops,
        ["attempt_date"],
        reattempts=F.col("reattempts") * F.col("copies"),
        joins=F.col("joins"),
        leaves=F.col("leaves"),
    )

    shop_window = Window.partitionBy("bid").orderBy("day")
    cumulative_exits = F.sum("leaves").over(
        shop_window.rangeBetween(Window.unboundedPreceding, -period_days)
    )
    rate = F.col("reattempts") / F.col("attempted_items")
    return (
        daily_totals.withColumn("day", F.unix_date("attempt_date"))
        .select(
            "bid",
            "attempt_date",
            F.sum("reattempts")
            .over(shop_window.rangeBetween(1 - period_days, 0))
            .alias("reattempts"),
            (
                F.sum("joins").over(shop_window)
                - F.coalesce(cumulative_exits, F.lit(0))
            ).alias("attempted_items"),
        )
        .withColumns(
            {
                "reattempt_pct": rate,
                "over_threshold": rate > settings.policy.tolerated_reattempt_rate,
            }
        )
    )
