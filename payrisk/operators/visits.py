"""Delivery visit metrics and reconciliation against the cheque ledger.

Both tables are aggregated to one row per key and day before any window function. This bounds each
window partition by the number of days and avoids a row-level join between visits and the ledger.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from payrisk.functions.arithmetic import MONEY_TOTAL_TYPE, sum_money
from payrisk.functions.parsing import cheque_number
from payrisk.operators.cheques import BOUNCED_NOW, filter_dated_bounces
from payrisk.operators.ordering import preceding_rows_frame
from payrisk.settings import Policy

# A cheque should be recorded in the ledger within this many days of the visit.
MAX_RECORDING_LAG_DAYS = 7
CHEQUE_KEY = ("bid", "cheque_number")
# 2**14 HyperLogLog registers give a standard error below 1%.
_SKETCH_PRECISION = 14
_OPEN_ENDED_EPOCH_DAY = (date.max - date(1970, 1, 1)).days + 1


def count_cheque_usage_days(visits: DataFrame, policy: Policy) -> DataFrame:
    """Count the distinct days each visited shop paid by cheque, and flag regular cheque customers."""
    cheque_days = F.count_distinct(
        F.when(F.col("cheque").isNotNull(), F.col("attempt_date"))
    )
    return (
        visits.filter(F.col("store_id").isNotNull())
        .groupBy(F.col("store_id").alias("bid"))
        .agg(cheque_days.alias("cheque_usage"))
        .withColumn(
            "cheque_customer", F.col("cheque_usage") > policy.occasional_cheque_days
        )
    )


def estimate_active_payers(visits: DataFrame, period_days: int) -> DataFrame:
    """Compute rolling visit counts and approximate distinct counts of visited and cheque-paying shops.

    Returns one row per day with visits. Each day is aggregated once into fixed-size HyperLogLog
    sketches, which are then merged into every trailing period that contains that day.
    """
    # Sketches ignore empty strings, so hash first to count the empty id too.
    shop_hash = F.xxhash64("store_id")
    daily_sketches = (
        visits.dropna(subset=["store_id", "attempt_date"])
        .groupBy("attempt_date")
        .agg(
            F.count("*").alias("visits"),
            F.hll_sketch_agg(shop_hash, _SKETCH_PRECISION).alias("visited_shops"),
            F.hll_sketch_agg(
                F.when(F.col("cheque").isNotNull(), shop_hash), _SKETCH_PRECISION
            ).alias("cheque_shops"),
        )
    )
    sketch_cols = ("visited_shops", "cheque_shops")
    estimates = (
        F.hll_sketch_estimate(F.hll_union_agg(name)).alias(name) for name in sketch_cols
    )
    return (
        daily_sketches.withColumn(
            "age", F.explode(F.sequence(F.lit(0), F.lit(period_days - 1)))
        )
        .groupBy(F.date_add("attempt_date", "age").alias("attempt_date"))
        .agg(F.sum("visits").alias("visits"), *estimates, F.min("age").alias("newest"))
        .filter(F.col("newest") == 0)
        .drop("newest")
    )


def cheques_taken(visits: DataFrame) -> DataFrame:
    """Select ``bid``, ``attempt_date`` and ``cheque_number`` from visits, dropping rows where any is null."""
    parsed_number = cheque_number(F.col("cheque")).alias("cheque_number")
    return visits.select(
        F.col("store_id").alias("bid"), "attempt_date", parsed_number
    ).dropna()


def match_to_ledger(
    collected_cheques: DataFrame, ledger_entries: DataFrame
) -> DataFrame:
    """Match each distinct collected cheque to its first ledger entry within the allowed lag, if any."""
    visit_rows = collected_cheques.select(
        *CHEQUE_KEY, F.col("attempt_date").alias("day"), F.lit(True).alias("taken")
    )
    ledger_rows = ledger_entries.select(
        *CHEQUE_KEY, F.col("date").alias("day"), "sheet_row", "amount"
    )
    daily_events = (
        visit_rows.unionByName(ledger_rows, allowMissingColumns=True)
        .groupBy(*CHEQUE_KEY, "day")
        .agg(
            F.bool_or("taken").alias("taken"),
            F.min("sheet_row").alias("sheet_row"),
            F.min_by("amount", "sheet_row").alias("amount"),
        )
    )

    entry = F.when(
        F.col("sheet_row").isNotNull(), F.struct("day", "sheet_row", "amount")
    )
    day_desc_window = Window.partitionBy(*CHEQUE_KEY).orderBy(F.desc_nulls_last("day"))
    next_entry = F.last(entry, ignorenulls=True).over(day_desc_window)
    lag_days = F.datediff("entry.day", "day")
    is_recorded = (lag_days <= MAX_RECORDING_LAG_DAYS).eqNullSafe(True)
    return (
        daily_events.withColumn("entry", next_entry)
        .filter("taken")
        .select(
            "bid",
            F.col("day").alias("attempt_date"),
            "cheque_number",
            is_recorded.alias("recorded"),
            F.when(is_recorded, F.col("entry.sheet_row")).alias("sheet_row"),
            F.when(is_recorded, F.col("entry.amount")).alias("amount"),
            F.when(is_recorded, lag_days).alias("lag_days"),
        )
    )


def find_visits_during_open_bounce(visits: DataFrame, cheques: DataFrame) -> DataFrame:
    """Return the days on which a shop was visited while it had an unpaid bounced cheque."""
    visit_events = visits.dropna(subset=["store_id", "attempt_date"]).select(
        F.col("store_id").alias("bid"),
        F.unix_date("attempt_date").alias("day"),
        F.lit(1).alias("visit"),
    )
    daily_events = (
        _bounce_events(cheques)
        .unionByName(visit_events, allowMissingColumns=True)
        .groupBy("bid", "day")
        .agg(
            F.count("visit").alias("visits"),
            F.sum("bounces").alias("bounces"),
            F.sum("value").alias("value"),
            F.max("oldest").alias("oldest"),
        )
    )
    cumulative_window = Window.partitionBy("bid").orderBy("day")
    return daily_events.select(
        "bid",
        F.date_from_unix_date("day").alias("attempt_date"),
        "visits",
        F.sum("bounces").over(cumulative_window).alias("open_bounces"),
        F.sum("value")
        .over(cumulative_window)
        .cast(MONEY_TOTAL_TYPE)
        .alias("open_value"),
        F.max("oldest").over(cumulative_window).alias("oldest_bounce"),
    ).filter((F.col("visits") > 0) & (F.col("open_bounces") > 0))


def _bounce_events(cheques: DataFrame) -> DataFrame:
    """Emit events, by epoch day, for when a bounce opens, closes and becomes the shop's oldest open bounce."""
    bounce_day = F.unix_date("date")
    # A bounce repaid within a day opens and closes on the same day, so it never counts as open.
    days_to_repay = F.least(
        F.greatest("repldays", F.lit(1)), _OPEN_ENDED_EPOCH_DAY - bounce_day
    )
    close_day = F.when(F.col("unpaid"), _OPEN_ENDED_EPOCH_DAY).otherwise(
        bounce_day + days_to_repay
    )
    intervals = (
        filter_dated_bounces(cheques)
        .groupBy("bid", "date", "repldays", BOUNCED_NOW.condition().alias("unpaid"))
        .agg(F.count("*").alias("bounces"), sum_money("amount").alias("value"))
        .withColumns({"opens": bounce_day + 1, "closes": close_day.cast("int")})
    )
    # A bounce becomes the oldest open one once all earlier bounces have closed.
    preceding_window = preceding_rows_frame(
        Window.partitionBy("bid").orderBy("opens", "closes")
    )
    intervals = intervals.withColumn(
        "leads_from", F.greatest("opens", F.max("closes").over(preceding_window))
    )
    oldest_date = F.when(F.col("leads_from") < F.col("closes"), F.col("date"))

    def event(day_col: str, sign: int, oldest: Column) -> Column:
        deltas = ((F.col(name) * sign).alias(name) for name in ("bounces", "value"))
        return F.struct(F.col(day_col).alias("day"), *deltas, oldest.alias("oldest"))

    null_date = F.lit(None).cast("date")
    events = F.array(
        event("opens", 1, null_date),
        event("closes", -1, null_date),
        event("leads_from", 0, oldest_date),
    )
    return intervals.select("bid", F.inline(events))
