"""Build each shop's credit profile from the lender's account and collection sheets."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from payrisk.functions.arithmetic import MONEY_TYPE
from payrisk.functions.labels import YES
from payrisk.functions.parsing import as_typed, digits, ledger_date, money
from payrisk.operators.tallies import Tally
from payrisk.settings import Policy

BOUNCED_NOW = Tally("currCreditBounced", lambda: F.col("status") == "Bounced")
UNPAID = Tally("currCreditOuts", lambda: F.col("status") != "Cleared")
BOUNCED_EVER = Tally("creditEverBounced", lambda: F.col("ever_bounced") == "Yes")
USED = Tally("creditEverUse", lambda: F.lit(True))
TALLIES = (BOUNCED_NOW, UNPAID, BOUNCED_EVER, USED)


def get_active_terms(accounts: DataFrame) -> DataFrame:
    """Return one set of credit terms per shop with an active account.

    If a shop has several accounts, select the most conservative: the lowest overall limit, then the
    lowest transaction limit, then the first product by name. Unparseable limits sort lowest.
    """
    terms = F.struct(
        money(F.col("overall_limit")).alias("creditOverallLimit"),
        money(F.col("transactional_limit")).alias("creditTransactionLimit"),
        as_typed(F.col("product")).alias("creditProduct"),
    )
    return (
        accounts.filter(
            (F.col("account_status") == "ACTIVE") & (F.col("businessid") != "")
        )
        .groupBy("businessid")
        .agg(F.min(terms).alias("terms"))
        .select(
            F.col("businessid").alias("bid"),
            F.lit(YES).alias("creditActive"),
            "terms.creditTransactionLimit",
            "terms.creditOverallLimit",
            "terms.creditProduct",
        )
    )


def parse_collection_amount(as_money: bool) -> Column:
    """Parse the raw collection amount using only its digits, so ``1,234.50`` becomes 123450.

    With ``as_money``, preserve the sign and decimal point when the value is a plain number.
    """
    raw_amount = F.col("cumulative_amount")
    digits_only_amount = digits(raw_amount, MONEY_TYPE)
    return (
        F.coalesce(money(raw_amount), digits_only_amount)
        if as_money
        else digits_only_amount
    )


def clean_ledger(ledger: DataFrame, policy: Policy, *extra: Column) -> DataFrame:
    """Parse the ledger rows that have a shop ID, appending any ``extra`` expressions over the raw columns."""
    return ledger.filter(F.col("cust_id") != "").select(
        "sheet_row",
        as_typed(F.col("cust_id")).alias("bid"),
        parse_collection_amount(policy.read_credit_amounts_as_money).alias("amount"),
        as_typed(F.col("confirmed_cleared")).alias("status"),
        as_typed(F.col("ever_bounced")).alias("ever_bounced"),
        digits(F.col("days_to_repay")).alias("repayDays"),
        digits(F.col("collection_attempts")).alias("repayAttempts"),
        ledger_date(F.col("cheque_collected_date")).alias("cheque_collected_date"),
        money(F.col("net_collection_amount")).alias("net_collection_amount"),
        *extra,
    )


def totals(collections: DataFrame, *extra: Column) -> DataFrame:
    """Compute all credit metrics and any ``extra`` aggregates per ``bid`` in a single pass.

    Blank repayment days and attempts count as 0 in the averages.
    """
    return collections.groupBy("bid").agg(
        *(aggregate for tally in TALLIES for aggregate in tally.aggregates()),
        F.avg("repayDays").alias("creditAvgRepayDays"),
        F.avg("repayAttempts").alias("creditAvgRepayAttempts"),
        *extra,
    )


def profile(shops: DataFrame, terms: DataFrame, credit_totals: DataFrame) -> DataFrame:
    """Join credit terms and metrics to every shop. Tallies with no rows are null, including their counts."""
    null_if_empty = {
        name: F.when(F.col(tally.columns[0]) > 0, F.col(name))
        for tally in TALLIES
        for name in tally.columns
    }
    with_terms = shops.select("bid").join(terms.drop("creditActive"), "bid", "left")
    return with_terms.join(credit_totals.withColumns(null_if_empty), "bid", "left")
