"""Data quality checks for the manually entered sheets and the warehouse, with impact metrics."""

from __future__ import annotations

from collections.abc import Mapping
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from payrisk.functions.arithmetic import MONEY_TOTAL_TYPE, guarded_ratio, sum_money
from payrisk.functions.bounces import match_bounce_label
from payrisk.functions.parsing import (
    ascii_lower,
    is_ambiguous_date,
    ledger_date,
    money,
    repaired_shop_id,
)
from payrisk.operators import cheques, credit
from payrisk.operators.orders import sum_per_shop
from payrisk.settings import Policy

BAD_DATE = "bad_date"
BAD_AMOUNT = "bad_amount"
UNKNOWN_SHOP = "unknown_shop"

# Columns to validate in each sheet, mapped to the problem reported on failure.
CELL_CHECKS = {
    "cheque_ledger": {
        "cheque_date": BAD_DATE,
        "amount": BAD_AMOUNT,
        "bid": UNKNOWN_SHOP,
    },
    "credit_ledger": {
        "cheque_collected_date": BAD_DATE,
        "cumulative_amount": BAD_AMOUNT,
        "net_collection_amount": BAD_AMOUNT,
        "cust_id": UNKNOWN_SHOP,
    },
    "credit_accounts": {
        "transactional_limit": BAD_AMOUNT,
        "overall_limit": BAD_AMOUNT,
        "businessid": UNKNOWN_SHOP,
    },
}
_CELL_PARSERS = {BAD_DATE: ledger_date, BAD_AMOUNT: money}


def find_invalid_cells(
    sheets: Mapping[str, DataFrame], known_shops: DataFrame
) -> DataFrame:
    """Return one row per non-empty cell with an invalid date, invalid amount or unknown shop id."""
    finding_dfs = []
    for sheet, df in sheets.items():
        parse_errors = []
        for column, problem in CELL_CHECKS[sheet].items():
            cell = F.col(column)
            finding = _finding_struct(sheet, column, problem)
            if problem == UNKNOWN_SHOP:
                known_ids = known_shops.select(F.col("bid").alias(column))
                finding_dfs.append(
                    df.filter(cell != "")
                    .join(known_ids, column, "left_anti")
                    .select(finding.alias("finding"))
                )
            else:
                parse_errors.append(
                    F.when(
                        (cell != "") & _CELL_PARSERS[problem](cell).isNull(), finding
                    )
                )
        finding_dfs.append(
            df.select(F.explode(F.array(*parse_errors)).alias("finding")).dropna()
        )
    return reduce(DataFrame.union, finding_dfs).select("finding.*")


def _finding_struct(sheet: str, column: str, problem: str) -> Column:
    return F.struct(
        F.lit(sheet).alias("sheet"),
        "sheet_row",
        F.lit(column).alias("column_name"),
        F.col(column).alias("cell"),
        F.lit(problem).alias("problem"),
    )


def profile_date_formats(
    cheque_ledger: DataFrame, credit_ledger: DataFrame
) -> DataFrame:
    """Return each distinct date string in the two ledgers with its count, parsed date and ambiguity flag."""
    raw_dates = cheque_ledger.select("cheque_date").union(
        credit_ledger.select("cheque_collected_date")
    )
    date_counts = (
        raw_dates.toDF("date_text")
        .dropna()
        .groupBy("date_text")
        .agg(F.count("*").alias("cells"))
    )
    date_text = F.col("date_text")
    return date_counts.withColumns(
        {
            "parsed_date": ledger_date(date_text),
            "ambiguous": is_ambiguous_date(date_text),
        }
    )


def find_duplicate_cheques(numbered_cheques: DataFrame) -> DataFrame:
    """Find cheques entered more than once, with the excess value and bounces caused by the duplicates."""
    return (
        numbered_cheques.filter((F.col("bid") != "") & F.col("amount").isNotNull())
        .groupBy("bid", "cheque_number", "amount")
        .agg(
            F.count("*").alias("entries"),
            F.min("sheet_row").alias("first_row"),
            F.max("sheet_row").alias("last_row"),
            (F.col("amount") * (F.count("*") - 1))
            .cast(MONEY_TOTAL_TYPE)
            .alias("excess_value"),
            F.greatest(F.sum("custBounce") - 1, F.lit(0)).alias("excess_bounces"),
        )
        .filter(F.col("entries") > 1)
    )


def unknown_ledger_ids(
    cleaned_cheques: DataFrame, collections: DataFrame, known_shops: DataFrame
) -> DataFrame:
    """Return ledger ids that match no shop, with their open bounce counts and a suggested shop id."""
    entries = cleaned_cheques.select(
        "bid", cheques.BOUNCED_NOW.condition().alias("bounced")
    ).union(collections.select("bid", credit.BOUNCED_NOW.condition()))
    unmatched_ids = (
        entries.filter(F.col("bid") != "")
        .groupBy("bid")
        .agg(
            F.count("*").alias("ledger_rows"),
            F.count_if("bounced").alias("open_bounces"),
        )
        .join(known_shops.select("bid"), "bid", "left_anti")
        .withColumnRenamed("bid", "typed_id")
    )
    suggestions = known_shops.select(F.col("bid").alias("suggested_bid"))
    return unmatched_ids.join(
        suggestions,
        repaired_shop_id(F.col("typed_id")) == F.col("suggested_bid"),
        "left",
    )


def frequent_unmatched_reasons(
    cheque_ledger: DataFrame, policy: Policy, min_percent: int = 2
) -> DataFrame:
    """Return bounce reasons that account for at least ``min_percent`` percent of the unmatched rows.

    Case and surrounding spaces are ignored. Reasons are aggregated before matching, so the patterns
    run once per distinct string. The counts are exact.
    """
    raw_reason = F.col("bounce_reason")
    # Use explode because a filter predicate would be pushed down below the aggregation.
    count_if_unmatched = F.explode(
        F.when(match_bounce_label(raw_reason, policy).isNull(), F.array("count"))
    )
    unmatched = (
        cheque_ledger.filter(F.trim(raw_reason) != "")
        .groupBy(raw_reason)
        .count()
        .withColumn("count", count_if_unmatched)
        .groupBy(ascii_lower(F.trim(raw_reason)).alias("reason_text"))
        .agg(F.sum("count").alias("estimated_rows"))
    )
    with_total = unmatched.withColumn(
        "total_rows", unmatched.select(F.sum("estimated_rows")).scalar()
    )
    return with_total.filter(
        F.col("estimated_rows") * 100 >= F.col("total_rows") * min_percent
    )


def summarise_orphaned_orders(
    order_items: DataFrame,
    buyers: DataFrame,
    known_shops: DataFrame,
    listings: DataFrame,
) -> DataFrame:
    """Aggregate order row counts and amounts by month and first failed buyer, shop or catalogue lookup."""
    catalogue_status = (
        F.when(F.col("sp_id").isNull(), "no_seller_product")
        .when(F.col("product_id").isNull(), "no_product")
        .when(F.col("pvid").isNull(), "no_category")
        .otherwise("linked")
    )
    month = F.trunc(F.col("src_created_time").cast("date"), "month")
    per_buyer = (
        order_items.join(
            listings.select("listing_id", catalogue_status.alias("catalogue")),
            "listing_id",
            "left",
        )
        .groupBy("buyer_id", month.alias("order_month"), "catalogue")
        .agg(
            F.count("*").alias("item_rows"), F.sum("order_item_amount").alias("amount")
        )
    )
    accounts = buyers.join(
        known_shops.select("bid"), F.col("businessid") == F.col("bid"), "left"
    )
    outcome = (
        F.when(F.col("customerid").isNull(), "no_buyer")
        .when(F.col("bid").isNull(), "no_business")
        .otherwise(F.coalesce("catalogue", F.lit("no_listing")))
    )
    return (
        per_buyer.join(accounts, F.col("buyer_id") == F.col("customerid"), "left")
        .groupBy("order_month", outcome.alias("outcome"))
        .agg(F.sum("item_rows").alias("item_rows"), sum_money("amount").alias("amount"))
    )


def measure_duplicate_inflation(
    outcomes: DataFrame, buyer_shops: DataFrame, policy: Policy
) -> DataFrame:
    """Compare published and deduplicated order values and reattempt rates for shops with duplicate lines."""
    shop_totals = sum_per_shop(
        outcomes,
        buyer_shops,
        [],
        extra_rows=F.col("weight") - 1,
        order_value=F.col("net_value") * F.col("weight"),
        order_value_once=F.col("net_value"),
        reattempt_rows=F.col("reattempts") * F.col("copies"),
        reattempted_lines=(F.col("reattempts") > 0).cast("int"),
        attempted_lines=(F.col("attempts") > 0).cast("int"),
    )
    published_rate = guarded_ratio(F.col("reattempt_rows"), F.col("attempted_lines"))
    deduplicated_rate = guarded_ratio(
        F.col("reattempted_lines"), F.col("attempted_lines")
    )
    threshold = policy.tolerated_reattempt_rate
    return shop_totals.filter(F.col("extra_rows") > 0).select(
        "bid",
        "extra_rows",
        "order_value",
        "order_value_once",
        published_rate.alias("reattempt_pct"),
        deduplicated_rate.alias("reattempt_pct_once"),
        ((published_rate > threshold) & (deduplicated_rate <= threshold)).alias(
            "crosses_threshold"
        ),
    )
