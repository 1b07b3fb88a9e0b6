"""Compute exposure from uncleared cheques, unpaid bounced cheques and outstanding credit."""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from payrisk.functions import rules
from payrisk.functions.arithmetic import MONEY_TOTAL_TYPE, sum_counts, sum_money
from payrisk.operators import cheques, credit
from payrisk.operators.joins import filter_to_cohort, join_shop_metrics

# Inclusive upper bounds of the age bands, in days. A final open-ended band covers older items.
AGE_BAND_ENDS = (7, 30, 90)


def compute_shop_exposures(
    shops: DataFrame, cheque_totals: DataFrame, credit_totals: DataFrame
) -> DataFrame:
    """Join ledger metrics to shops and add ``cheque_exposure`` and ``credit_exposure``."""
    shop_metrics = join_shop_metrics(shops, cheque_totals, credit_totals).fillna(0)
    return shop_metrics.withColumns(
        {
            "cheque_exposure": F.col("currOutsValue") + F.col("currBouncedValue"),
            "credit_exposure": F.col("currCreditOutsValue"),
        }
    )


def rollup(exposures: DataFrame) -> DataFrame:
    """Roll up shop counts, blocked shop counts and exposure by business subtype, by type and overall."""
    level = F.get(F.lit(["subtype", "type", "total"]), F.bit_count(F.grouping_id()))
    rolled_up = exposures.rollup("businesstype", "businesssubtype").agg(
        level.alias("level"),
        F.count("*").alias("shops"),
        F.count_if(~rules.may_deliver()).alias("blocked_shops"),
        F.sum("cheque_exposure").alias("cheque_exposure"),
        F.sum("credit_exposure").alias("credit_exposure"),
    )
    # A rollup of empty input has no grand total row, so union in a placeholder.
    placeholder_total = exposures.sparkSession.range(1).select(
        F.lit("total").alias("level")
    )
    return (
        rolled_up.unionByName(placeholder_total, allowMissingColumns=True)
        .groupBy("level", "businesstype", "businesssubtype")
        .agg(
            *(sum_counts(name).alias(name) for name in ("shops", "blocked_shops")),
            *(
                sum_money(name).alias(name)
                for name in ("cheque_exposure", "credit_exposure")
            ),
        )
    )


def get_top_exposures_by_locality(exposures: DataFrame, top_n: int) -> DataFrame:
    """Return the ``top_n`` exposures per locality, each with its share of the locality's total."""
    exposure = (F.col("cheque_exposure") + F.col("credit_exposure")).cast(
        MONEY_TOTAL_TYPE
    )
    at_risk = exposures.select(
        "addresslocality", "bid", exposure.alias("exposure")
    ).filter(F.col("addresslocality").isNotNull() & (F.col("exposure") > 0))
    # Aggregate the totals separately so each task can apply the top-N limit before the shuffle.
    totals = at_risk.groupBy("addresslocality").agg(
        F.sum("exposure").cast("double").alias("total")
    )
    rank_window = Window.partitionBy("addresslocality").orderBy(
        F.desc("exposure"), "bid"
    )
    ranked = at_risk.withColumn("position", F.row_number().over(rank_window)).filter(
        F.col("position") <= top_n
    )
    share = F.col("exposure").cast("double") / F.col("total")
    return ranked.join(totals, "addresslocality").select(
        "addresslocality", "position", "bid", "exposure", share.alias("locality_share")
    )


def compute_aging(
    cleaned_cheques: DataFrame, collections: DataFrame, shops: DataFrame, as_of: date
) -> DataFrame:
    """Aggregate each shop's open items by kind and age band as of the run date."""
    is_uncleared = cheques.UNCLEARED.condition()
    is_bounced = cheques.BOUNCED_NOW.condition()
    open_cheques = cleaned_cheques.filter(is_uncleared | is_bounced).select(
        "bid",
        F.when(is_uncleared, "cheque_collected")
        .otherwise("cheque_bounced")
        .alias("kind"),
        "date",
        "amount",
    )
    open_credit = collections.filter(credit.UNPAID.condition()).select(
        "bid",
        F.lit("credit").alias("kind"),
        F.col("cheque_collected_date").alias("date"),
        "amount",
    )
    aging = (
        open_cheques.unionByName(open_credit)
        .groupBy(
            "bid", "kind", _age_band(F.datediff(F.lit(as_of), "date")).alias("age_band")
        )
        .agg(F.count("*").alias("open_items"), sum_money("amount").alias("open_value"))
    )
    return filter_to_cohort(aging, shops)


def _age_band(age_days: Column) -> Column:
    starts = (0, *(end + 1 for end in AGE_BAND_ENDS))
    bands = (
        F.when(age_days.between(start, end), f"{start}-{end}")
        for start, end in zip(starts, AGE_BAND_ENDS)
    )
    return F.coalesce(
        *bands, F.when(age_days >= starts[-1], f"{starts[-1]}+"), F.lit("unknown")
    )


def daily_credit_balance(
    collections: DataFrame, first_day: date, last_day: date
) -> DataFrame:
    """Return the count and value of open collections and the number of shops owing for each day in the range.

    Each collection produces one delta on its opening day and one on its closing day, so the cost
    is independent of how long it stays open.
    """
    num_days = (last_day - first_day).days + 1
    start_offset = F.datediff("cheque_collected_date", F.lit(first_day))
    days_open = F.when(credit.UNPAID.condition(), num_days - start_offset).otherwise(
        F.coalesce("repayDays", F.lit(0))
    )
    intervals = collections.select(
        "bid",
        "amount",
        F.greatest(start_offset, F.lit(0)).alias("opens"),
        (start_offset + F.least(days_open, num_days - start_offset))
        .cast("int")
        .alias("closes"),
    )
    # A filter on this condition would be pushed below the parsing projection and duplicate its expressions.
    signs = F.when(
        F.col("opens") < F.col("closes"),
        F.create_map("opens", F.lit(1), "closes", F.lit(-1)),
    )
    shop_deltas = (
        intervals.select("bid", "amount", F.explode(signs).alias("day", "sign"))
        .groupBy("bid", "day")
        .agg(
            F.sum("sign").alias("open_collections"),
            F.sum(F.col("amount") * F.col("sign")).alias("open_value"),
        )
    )
    running_open_count = F.sum("open_collections").over(
        Window.partitionBy("bid").orderBy("day")
    )
    is_owing = running_open_count > 0
    was_owing = running_open_count > F.col("open_collections")
    deltas = shop_deltas.withColumn(
        "shops_owing", is_owing.cast("int") - was_owing.cast("int")
    )

    agg_exprs = [
        sum_counts("open_collections").alias("open_collections"),
        sum_money("open_value").alias("open_value"),
        sum_counts("shops_owing").alias("shops_owing"),
    ]
    # Seed day 0 with an empty delta so every date has a row, then carry each net delta forward to the last day.
    seed_row = collections.sparkSession.range(1).select(F.lit(0).alias("day"))
    daily_deltas = (
        deltas.unionByName(seed_row, allowMissingColumns=True)
        .groupBy("day")
        .agg(*agg_exprs)
    )
    effective_dates = F.sequence(F.date_add(F.lit(first_day), "day"), F.lit(last_day))
    exploded = daily_deltas.filter(F.col("day") < num_days).withColumn(
        "balance_date", F.explode(effective_dates)
    )
    return exploded.groupBy("balance_date").agg(*agg_exprs)
