"""Shop trust scores based on percentile ranks across all shops."""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from payrisk.operators import cheques
from payrisk.operators.joins import join_shop_metrics
from payrisk.operators.ordering import with_range_blocks, with_exclusive_prefix_sum
from payrisk.sources.scratch import materialize


class Factor(NamedTuple):
    """A trust score factor: its metric column (lower is better), rank column and weight in points."""

    column: str
    rank: str
    points: int


# Bounces cost money directly, so they are weighted higher than delivery issues. The points sum to 100.
FACTORS = (
    Factor("reattempt_pct", "reattempt_rank", 15),
    Factor("return_pct", "return_rank", 10),
    Factor("repay_days", "repay_rank", 20),
    Factor("everBouncedCount", "cheque_bounce_rank", 30),
    Factor("creditEverBouncedCount", "credit_bounce_rank", 25),
)


def compute_factors(
    shops: DataFrame,
    order_features: DataFrame,
    cleaned_cheques: DataFrame,
    credit_totals: DataFrame,
) -> DataFrame:
    """Compute each shop's five factors (0 if missing) and ``has_history`` (any orders, cheques or credit use)."""
    is_bounced = cheques.bounced_by_customer()
    cheque_metrics = cleaned_cheques.groupBy("bid").agg(
        F.avg(F.when(is_bounced & (F.col("repldays") > 0), F.col("repldays"))).alias(
            "repay_days"
        ),
        F.count_if(is_bounced).alias("everBouncedCount"),
        F.count("*").alias("cheques"),
    )
    metrics = join_shop_metrics(
        shops.select("bid"), order_features, cheque_metrics, credit_totals
    ).fillna(0)
    has_history = F.greatest("order_dates", "cheques", "creditEverUseCount") > 0
    return metrics.select(
        "bid", *(factor.column for factor in FACTORS), has_history.alias("has_history")
    )


def with_ranks(shop_factors: DataFrame) -> DataFrame:
    """Add an exact percentile rank per factor: the fraction of shops with a strictly smaller value.

    Shops are counted per distinct value, and the counts are prefix-summed over range blocks to avoid
    sorting all shops in a single task.
    """
    shops = materialize(shop_factors)
    values = shops.select(
        "bid",
        *(F.col(factor.column).cast("double").alias(factor.rank) for factor in FACTORS),
    )
    values = values.unpivot("bid", None, "factor", "value")

    blocks = with_range_blocks(
        values.groupBy("factor", "value").count(), "factor", ["value"]
    )
    prefix_counts = with_exclusive_prefix_sum(
        blocks, "factor", ["value"], F.col("count"), "smaller"
    )
    percentile = F.col("smaller") / shops.select(F.count("*")).scalar()
    percentiles = values.join(
        prefix_counts.select("factor", "value", percentile.alias("share")),
        ["factor", "value"],
    )

    ranks = (
        F.max(F.when(F.col("factor") == factor.rank, F.col("share"))).alias(factor.rank)
        for factor in FACTORS
    )
    return shops.join(percentiles.groupBy("bid").agg(*ranks), "bid")


def score(ranked_shops: DataFrame) -> DataFrame:
    """Compute a trust score in (0, 100] by subtracting each factor's points times its rank from 100.

    ``weakest_factor`` is the factor with the largest penalty, or null for a perfect score. Shops with
    no history get a null score.
    """
    penalties = {
        factor.column: F.col(factor.rank) * factor.points for factor in FACTORS
    }
    max_penalty = F.greatest(*penalties.values())
    weakest_factor = F.coalesce(
        *(F.when(penalty == max_penalty, name) for name, penalty in penalties.items())
    )
    return ranked_shops.select(
        "bid",
        F.when(F.col("has_history"), 100 - sum(penalties.values())).alias(
            "trust_score"
        ),
        F.when(max_penalty > 0, weakest_factor).alias("weakest_factor"),
        "has_history",
        *penalties,
    )
