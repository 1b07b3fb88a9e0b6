"""Impact analysis of current and alternative policy rules and thresholds."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import replace
from itertools import chain

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from payrisk.functions import rules
from payrisk.functions.arithmetic import (
    MONEY_TOTAL_TYPE,
    sum_counts,
    sum_money,
    round_up_to_step,
)
from payrisk.functions.bounces import customer_fault
from payrisk.functions.labels import UNLISTED, WHITELISTED, is_yes, to_yes_no
from payrisk.operators import cheques, credit, limits
from payrisk.operators.joins import lookup_join, filter_to_cohort
from payrisk.operators.ordering import exclusive_prefix_sum
from payrisk.settings import Policy


def compute_policy_switch_impact(
    inputs: DataFrame, shops: DataFrame, recent_cheques: DataFrame, policy: Policy
) -> DataFrame:
    """Aggregate shop counts, limits and recent cheques by business type and (v0, v1) decision pair."""
    decision_cols = {}
    for version in ("v0", "v1"):
        is_eligible, limit = _cheque_decision(replace(policy, cheque_version=version))
        decision_cols |= {
            f"take_{version}": to_yes_no(is_eligible),
            f"limit_{version}": limit,
        }
    return (
        inputs.withColumns(decision_cols)
        .join(shops.select("bid", "businesstype"), "bid")
        .join(cheques.aggregate_usage(recent_cheques), "bid", "left")
        .groupBy("businesstype", "take_v0", "take_v1")
        .agg(
            F.count("*").alias("shops"),
            sum_money("limit_v0").alias("limit_v0"),
            sum_money("limit_v1").alias("limit_v1"),
            sum_counts("Amount_count").alias("recent_cheques"),
            sum_money("Amount_sum").alias("recent_value"),
        )
    )


def sweep_thresholds(
    inputs: DataFrame,
    policy: Policy,
    cheque_bounces: Sequence[int] = (1, 2, 3, 4, 5),
    total_bounces: Sequence[int] = (3, 4, 5, 6, 7),
    order_days: Sequence[int] = (2, 4, 8),
) -> DataFrame:
    """Count cheque-eligible shops for every combination of the three thresholds.

    Shops with equivalent rule inputs are pre-aggregated, so only a few groups are evaluated at each
    grid point.
    """
    shop_groups = inputs.groupBy(
        "exceptions",
        "creditActive",
        "currBouncedCount",
        "currCreditBouncedCount",
        "everBouncedCount",
        "creditEverBouncedCount",
        F.least("order_dates", F.lit(max(order_days) + 1)).alias("order_dates"),
        (F.col("reattempt_pct") > policy.tolerated_reattempt_rate).alias(
            "reattempts_often"
        ),
        (F.col("grandpaMax") > policy.standard_cheque_limit).alias("grandfathered"),
        round_up_to_step(F.col("grandpaMax"), policy.grandfather_step).alias(
            "grandfathered_limit"
        ),
    ).agg(
        F.count("*").alias("shops"),
        *(F.max(name).alias(name) for name in ("reattempt_pct", "grandpaMax")),
    )
    # Add a placeholder row with zero shops so every grid point appears even when the input is empty.
    scenarios = shop_groups.unionByName(
        inputs.sparkSession.range(1).toDF("shops"), allowMissingColumns=True
    )

    grid = {
        "cheque_bounces": cheque_bounces,
        "total_bounces": total_bounces,
        "order_days": order_days,
    }
    for name, values in grid.items():
        scenarios = scenarios.withColumn(name, F.explode(F.lit(sorted(set(values)))))
    # The rules only use these thresholds in comparisons, so a Column can replace each scalar.
    is_eligible, limit = _cheque_decision(
        replace(
            policy,
            barring_cheque_bounces=F.col("cheque_bounces"),
            tolerated_total_bounces=F.col("total_bounces"),
            new_shop_order_days=F.col("order_days"),
        )
    )
    is_currently_eligible = rules.may_pay_by_cheque(policy)
    shop_count = F.col("shops")
    return scenarios.groupBy(*grid).agg(
        sum_counts(F.when(is_eligible, shop_count)).alias("eligible_shops"),
        sum_money(limit * shop_count).alias("total_limit"),
        sum_counts(F.when(is_eligible & ~is_currently_eligible, shop_count)).alias(
            "gained"
        ),
        sum_counts(F.when(~is_eligible & is_currently_eligible, shop_count)).alias(
            "lost"
        ),
    )


def bounce_rule_impact(
    ledger: DataFrame, decisions: DataFrame, policy: Policy, trial_policy: Policy
) -> DataFrame:
    """Compare decisions under both policies for shops where ``trial_policy`` changes a customer-fault flag."""
    current_flag = customer_fault(F.col("bounce_reason"), policy).alias("flag_now")
    reflagged = F.count_if(F.col("custBounce") != F.col("flag_now")).alias(
        "reflagged_cheques"
    )
    totals = cheques.aggregate_totals(
        cheques.clean_ledger(ledger, trial_policy, current_flag),
        trial_policy,
        reflagged,
    )

    compared_cols = ("everBouncedCount", *limits.DECISION_COLUMNS)
    before_cols = {f"{name}_before": F.col(name) for name in compared_cols}
    affected_shops = totals.filter(F.col("reflagged_cheques") > 0)
    inputs = (
        decisions.withColumns(before_cols)
        .drop(*limits.CHEQUE_COLUMNS)
        .join(affected_shops, "bid")
    )
    col_pairs = (
        (F.col(f"{name}_before"), F.col(name).alias(f"{name}_after"))
        for name in compared_cols
    )
    trial_decisions = limits.decide_limits(
        limits.zero_fill(inputs), trial_policy, "reflagged_cheques", *before_cols
    )
    return trial_decisions.select(
        "bid", "reflagged_cheques", *chain.from_iterable(col_pairs)
    )


def whitelist_review(decisions: DataFrame, policy: Policy) -> DataFrame:
    """Re-evaluate each whitelisted shop as unlisted and total the limits granted only by the whitelist."""
    as_unlisted = decisions.filter(F.col("exceptions") == WHITELISTED).withColumn(
        "exceptions", F.lit(UNLISTED)
    )
    cheque_eligible_unlisted = rules.may_pay_by_cheque(policy)
    credit_eligible_unlisted = rules.may_use_credit(policy)
    cheque_needs_whitelist = is_yes("takeCheque") != cheque_eligible_unlisted
    credit_needs_whitelist = is_yes("takeCredit") != credit_eligible_unlisted
    cheque_exposure = F.when(
        cheque_needs_whitelist, F.col("maxChequeAmountToday")
    ).otherwise(0)
    credit_exposure = F.when(
        credit_needs_whitelist, F.greatest("credit_limit_today", F.lit(0))
    ).otherwise(0)
    return as_unlisted.select(
        "bid",
        "deliver",
        "maxChequeAmountToday",
        "takeCredit",
        "credit_limit_today",
        rules.lifetime_bounces().alias("totalEverBounced"),
        to_yes_no(cheque_eligible_unlisted).alias("takeCheque_unlisted"),
        to_yes_no(credit_eligible_unlisted).alias("takeCredit_unlisted"),
        (cheque_needs_whitelist | credit_needs_whitelist).alias("needs_whitelist"),
        (cheque_exposure + credit_exposure)
        .cast(MONEY_TOTAL_TYPE)
        .alias("granted_by_whitelist"),
    )


def cheques_above_credit_limit(
    recent_cheques: DataFrame, terms: DataFrame, policy: Policy
) -> DataFrame:
    """Summarise recent cheques and their excess over the transaction limit for each shop with active credit."""
    limit = F.col("creditTransactionLimit")
    effective_terms = limits.zero_fill(terms).withColumn(
        "creditTransactionLimit", rules.transaction_limit(policy)
    )
    over_limit_count = F.when(F.col("amount") > limit, F.col("count"))
    return (
        lookup_join(
            recent_cheques.groupBy("bid", "amount").count(), effective_terms, ["bid"]
        )
        .groupBy("bid", "creditProduct", "creditTransactionLimit")
        .agg(
            F.sum("count").alias("recent_cheques"),
            F.max("amount").alias("largest_cheque"),
            sum_counts(over_limit_count).alias("cheques_above"),
            sum_money((F.col("amount") - limit) * over_limit_count).alias("shortfall"),
        )
    )


def backtest_limits(
    cleaned_cheques: DataFrame, order_days: DataFrame, shops: DataFrame, policy: Policy
) -> DataFrame:
    """Compare every cheque since limits were introduced with its shop's point-in-time limit.

    Limits are derived from prior days' history. Exception lists, credit and open bounces are ignored
    because their historical state is not recorded.
    """
    daily_cheques = cleaned_cheques.groupBy("bid", "date").agg(
        F.sum("custBounce").alias("bounces"), cheques.grandfathered_max(policy)
    )
    daily_orders = order_days.select(
        "bid", F.col("order_date").alias("date"), F.lit(1).alias("ordered")
    )
    timeline = daily_cheques.filter(F.col("date").isNotNull()).join(
        daily_orders, ["bid", "date"], "full"
    )

    shop_window = Window.partitionBy("bid")
    history = filter_to_cohort(timeline, shops).select(
        "bid",
        "date",
        exclusive_prefix_sum(F.col("bounces"), shop_window.orderBy("date")).alias(
            "prior_bounces"
        ),
        exclusive_prefix_sum(F.col("ordered"), shop_window.orderBy("date")).alias(
            "prior_order_days"
        ),
        F.max("grandpaMax").over(shop_window.orderBy("date")).alias("grandpaMax"),
    )
    is_eligible = F.col("prior_bounces") < policy.barring_cheque_bounces
    limit = rules.cheque_limit(
        is_eligible, F.col("grandpaMax"), F.col("prior_order_days"), policy
    )
    backtest_cheques = cleaned_cheques.filter(
        (F.col("date") >= policy.grandfather_before) & F.col("amount").isNotNull()
    )
    return backtest_cheques.join(history, ["bid", "date"]).select(
        "sheet_row",
        "bid",
        "date",
        "amount",
        "custBounce",
        "prior_bounces",
        "prior_order_days",
        limit.alias("limit_then"),
        (F.col("amount") > limit).alias("over_limit"),
    )


def credit_amount_misreads(
    credit_ledger: DataFrame, decisions: DataFrame, policy: Policy
) -> DataFrame:
    """Find shops with a collection amount that loses its sign or decimal point in digits-only parsing."""
    corrected_amount = credit.parse_collection_amount(as_money=True).alias("corrected")
    affected_shops = (
        credit.clean_ledger(credit_ledger, policy, corrected_amount)
        .groupBy("bid")
        .agg(
            F.count_if(~F.col("corrected").eqNullSafe(F.col("amount"))).alias(
                "misread_rows"
            ),
            sum_money(F.when(credit.UNPAID.condition(), F.col("corrected"))).alias(
                "corrected_outstanding"
            ),
        )
        .filter(F.col("misread_rows") > 0)
    )
    corrected_limit = rules.credit_limit(
        is_yes("takeCredit"), F.col("corrected_outstanding"), policy
    )
    return affected_shops.join(decisions, "bid").select(
        "bid",
        "misread_rows",
        "currCreditOutsValue",
        "corrected_outstanding",
        "credit_limit_today",
        corrected_limit.alias("corrected_limit"),
    )


def _cheque_decision(policy: Policy) -> tuple[Column, Column]:
    is_eligible = rules.may_pay_by_cheque(policy)
    return is_eligible, rules.cheque_limit(
        is_eligible, F.col("grandpaMax"), F.col("order_dates"), policy
    )
