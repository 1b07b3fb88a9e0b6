"""Build the limits table with each shop's delivery eligibility and payment limits for the day."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from payrisk.functions import rules
from payrisk.functions.labels import TEXT_FILLER, to_yes_no
from payrisk.operators.joins import join_shop_metrics
from payrisk.settings import Policy

SHOP_COLUMNS = (
    "bid",
    "storename",
    "exceptions",
    "order_dates",
    "order_value",
    "reattempt_pct",
)
TERMS_COLUMNS = ("creditTransactionLimit", "creditOverallLimit", "creditProduct")
CREDIT_COLUMNS = (
    "currCreditBouncedCount",
    "currCreditBouncedValue",
    "currCreditOutsCount",
    "currCreditOutsValue",
    "creditEverBouncedCount",
    "creditEverBouncedValue",
    "creditEverUseCount",
    "creditEverUseValue",
    "creditAvgRepayDays",
    "creditAvgRepayAttempts",
)
CHEQUE_COLUMNS = (
    "totalChequesEver",
    "totalChequesValue",
    "avgRepayTime",
    "currOutsCount",
    "currOutsValue",
    "currBouncedCount",
    "currBouncedValue",
    "everBouncedCount",
    "everBouncedValue",
    "grandpaMax",
)
INPUT_COLUMNS = (
    *SHOP_COLUMNS,
    *TERMS_COLUMNS,
    *CREDIT_COLUMNS,
    *CHEQUE_COLUMNS,
    "creditActive",
)
DECISION_COLUMNS = (
    "deliver",
    "takeCheque",
    "maxChequeAmountToday",
    "takeCredit",
    "credit_limit_today",
)
LIMIT_COLUMNS = (*INPUT_COLUMNS, "totalBouncedOutstanding", *DECISION_COLUMNS)


def zero_fill(df: DataFrame) -> DataFrame:
    """Fill numeric nulls with 0 and string nulls with the placeholder ``0``."""
    return df.fillna(0).fillna(TEXT_FILLER)


def build_rule_inputs(shops: DataFrame, *metric_dfs: DataFrame) -> DataFrame:
    """Join metrics to shops and fill nulls, since the rules expect non-null inputs."""
    return zero_fill(join_shop_metrics(shops, *metric_dfs))


def decide_delivery(inputs: DataFrame) -> DataFrame:
    """Set ``totalBouncedOutstanding`` and ``deliver``."""
    return inputs.withColumns(
        {
            "totalBouncedOutstanding": rules.open_bounces(),
            "deliver": to_yes_no(rules.may_deliver()),
        }
    )


def decide_cheques(inputs: DataFrame, policy: Policy) -> DataFrame:
    """Set ``takeCheque`` and ``maxChequeAmountToday``."""
    is_eligible = rules.may_pay_by_cheque(policy)
    limit = rules.cheque_limit(
        is_eligible, F.col("grandpaMax"), F.col("order_dates"), policy
    )
    return inputs.withColumns(
        {"takeCheque": to_yes_no(is_eligible), "maxChequeAmountToday": limit}
    )


def decide_credit(inputs: DataFrame, policy: Policy) -> DataFrame:
    """Fix the cash product's transaction limit, then set ``takeCredit`` and ``credit_limit_today``."""
    is_eligible = rules.may_use_credit(policy)
    limit = rules.credit_limit(is_eligible, F.col("currCreditOutsValue"), policy)
    with_terms = inputs.withColumn(
        "creditTransactionLimit", rules.transaction_limit(policy)
    )
    return with_terms.withColumns(
        {"takeCredit": to_yes_no(is_eligible), "credit_limit_today": limit}
    )


def decide_limits(inputs: DataFrame, policy: Policy, *extra_cols: str) -> DataFrame:
    """Build the limits table from the inputs and all policy decisions, followed by any ``extra_cols``."""
    return decide_credit(
        decide_cheques(decide_delivery(inputs), policy), policy
    ).select(*LIMIT_COLUMNS, *extra_cols)
