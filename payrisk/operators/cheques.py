"""Clean the manually entered cheque ledger and aggregate it into per-shop cheque metrics."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from payrisk.functions.arithmetic import sum_money
from payrisk.functions.bounces import bounce_label, customer_fault
from payrisk.functions.parsing import (
    as_typed,
    cheque_number,
    digits,
    ledger_date,
    money,
    remove_commas,
)
from payrisk.operators.tallies import Tally
from payrisk.settings import Policy, Settings


def bounced_by_customer() -> Column:
    """Return whether a cleaned cheque ever bounced through the shop's fault."""
    return F.col("custBounce") == 1


UNCLEARED = Tally("currOuts", lambda: F.col("finalstatus") == "Collected")
BOUNCED_NOW = Tally(
    "currBounced", lambda: (F.col("finalstatus") == "Bounced") & bounced_by_customer()
)
BOUNCED_EVER = Tally("everBounced", bounced_by_customer)


def has_amount() -> Column:
    """Return whether a raw row has a non-empty amount. Rows without one are not cheques."""
    return remove_commas(as_typed(F.col("amount"))) != ""


def clean_ledger(ledger: DataFrame, policy: Policy, *extra: Column) -> DataFrame:
    """Parse ledger rows into typed columns, adding any ``extra`` expressions over the raw columns.

    Unparseable values become null and their rows are kept, so that bounces are still counted.
    """
    reason = F.col("bounce_reason")
    return ledger.filter(has_amount()).select(
        "sheet_row",
        ledger_date(F.col("cheque_date")).alias("date"),
        as_typed(F.col("bid")).alias("bid"),
        money(F.col("amount")).alias("amount"),
        as_typed(F.col("final_status")).alias("finalstatus"),
        bounce_label(reason, policy).alias("bouncereason"),
        digits(F.col("replacement_days")).alias("repldays"),
        customer_fault(reason, policy).alias("custBounce"),
        *extra,
    )


def filter_numbered_cheques(ledger: DataFrame, policy: Policy) -> DataFrame:
    """Return the cleaned rows that have a cheque number, added as ``cheque_number``."""
    cheques = clean_ledger(
        ledger, policy, cheque_number(F.col("cheque_no")).alias("cheque_number")
    )
    return cheques.filter(F.col("cheque_number").isNotNull())


def summarise_bounce_reasons(ledger: DataFrame, policy: Policy) -> DataFrame:
    """Return each distinct bounce reason with its row count, label and customer-fault flag."""
    grouped_by_reason = ledger.groupBy(
        as_typed(F.col("bounce_reason")).alias("reason_text")
    )
    return (
        grouped_by_reason.agg(F.count("*").alias("ledger_rows"))
        .withColumn("bouncereason", bounce_label(F.col("reason_text"), policy))
        .withColumn("custBounce", customer_fault(F.col("reason_text"), policy))
    )


def grandfathered_max(policy: Policy) -> Column:
    """Return an aggregate for the largest cheque that predates limits, excluding customer-fault bounces."""
    is_eligible = (F.col("date") < policy.grandfather_before) & ~bounced_by_customer()
    return F.max(F.when(is_eligible, F.col("amount"))).alias("grandpaMax")


def aggregate_totals(cheques: DataFrame, policy: Policy, *extra: Column) -> DataFrame:
    """Compute all cheque metrics and any ``extra`` aggregates per ledger id in a single pass.

    Undated cheques are included in ``totalChequesValue`` but not in ``totalChequesEver``.
    """
    return cheques.groupBy("bid").agg(
        F.count("date").alias("totalChequesEver"),
        sum_money("amount").alias("totalChequesValue"),
        F.avg("repldays").alias("avgRepayTime"),
        *UNCLEARED.aggregates(),
        *BOUNCED_NOW.aggregates(),
        *BOUNCED_EVER.aggregates(),
        grandfathered_max(policy),
        *extra,
    )


def build_profile(shops: DataFrame, cheque_totals: DataFrame) -> DataFrame:
    """Return cheque metrics for every shop, filling missing values with 0."""
    return shops.select("bid").join(cheque_totals, "bid", "left").fillna(0)


def get_first_cheque_dates(cheques: DataFrame) -> DataFrame:
    """Return the first cheque date and first bounce date per ledger id, with a flag set to 1 if they match."""
    first_dates = cheques.groupBy("bid").agg(
        F.min("date").alias("firstChequeDate"),
        F.min(F.when(bounced_by_customer(), F.col("date"))).alias("first_bounce"),
    )
    first_cheque_bounced = F.col("first_bounce") == F.col("firstChequeDate")
    return first_dates.withColumn(
        "bouncedFirstCheque", F.when(first_cheque_bounced, 1).otherwise(0)
    )


def filter_dated_bounces(cheques: DataFrame) -> DataFrame:
    """Return customer-fault bounces that have both a shop id and a date."""
    return cheques.filter(
        bounced_by_customer() & (F.col("bid") != "") & F.col("date").isNotNull()
    )


def filter_recent(cheques: DataFrame, settings: Settings) -> DataFrame:
    """Return cheques dated on or after ``settings.recent_from`` that have a non-null amount."""
    return cheques.filter(
        (F.col("date") >= settings.recent_from) & F.col("amount").isNotNull()
    )


def aggregate_usage(cheques: DataFrame) -> DataFrame:
    """Compute the cheque count (``Amount_count``) and total value (``Amount_sum``) per ledger id."""
    return cheques.groupBy("bid").agg(
        F.count("*").alias("Amount_count"), sum_money("amount").alias("Amount_sum")
    )
