"""Shop selection, exception tagging and buyer-to-shop mapping."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from payrisk.functions.labels import BLACKLISTED, UNLISTED, WHITELISTED
from payrisk.operators.joins import filter_to_cohort
from payrisk.settings import Policy

PROFILE_COLUMNS = (
    "storename",
    "exceptions",
    "onboard_date",
    "businesstype",
    "businesssubtype",
    "addresslocality",
)


def known_shops(businesses: DataFrame) -> DataFrame:
    """Return all businesses, one row per ``bid``, with the column names used in reports."""
    return businesses.select(
        F.col("businessid").alias("bid"),
        F.col("displayname").alias("storename"),
        F.col("onboarddatenew").cast("date").alias("onboard_date"),
        "businesstype",
        "businesssubtype",
        "addresses",
    )


def exclude_test_shops(shops: DataFrame, policy: Policy) -> DataFrame:
    """Filter out test shops and excluded ids. A null name does not count as a test shop."""
    is_test_shop = (
        F.col("storename").isin(list(policy.test_shop_names)).eqNullSafe(True)
    )
    return shops.filter(~is_test_shop & ~F.col("bid").isin(list(policy.excluded_shops)))


def with_exception_tag(shops: DataFrame, exception_lists: DataFrame) -> DataFrame:
    """Add ``exceptions``: BL if blacklisted, else WL if whitelisted, else NONE."""
    exception_tags = exception_lists.groupBy(F.col("businessid").alias("bid")).agg(
        F.when(F.bool_or(F.col("list_name") == "blacklist"), BLACKLISTED)
        .when(F.bool_or(F.col("list_name") == "whitelist"), WHITELISTED)
        .alias("exceptions")
    )
    return shops.join(exception_tags, "bid", "left").fillna({"exceptions": UNLISTED})


def explode_shipping_localities(shops: DataFrame) -> DataFrame:
    """Return one row per shop and distinct shipping locality, with a null locality for shops that have none."""
    shipping_addresses = F.filter(
        "addresses", lambda address: address.addresstype == "SHIPPING"
    )
    localities = F.array_distinct(shipping_addresses.addresslocality)
    return shops.withColumn("addresslocality", F.explode_outer(localities)).drop(
        "addresses"
    )


def business_profile(tagged_shops: DataFrame, *metric_columns: str) -> DataFrame:
    """Return the warehouse shop profiles, keyed by ``custbid`` and locality, with the given metric columns."""
    shop_localities = explode_shipping_localities(tagged_shops)
    return shop_localities.select(
        F.col("bid").alias("custbid"), *PROFILE_COLUMNS, *metric_columns
    )


def buyer_shops(buyers: DataFrame, shops: DataFrame) -> DataFrame:
    """Return ``buyer_id`` and ``bid`` for every buyer that belongs to one of the given shops."""
    return filter_to_cohort(_select_buyer_columns(buyers).drop("phonenumber"), shops)


def real_buyers(buyers: DataFrame, policy: Policy) -> DataFrame:
    """Return ``buyer_id``, ``bid`` and ``phonenumber`` for non-excluded buyers known not to be test accounts."""
    is_excluded = F.col("customerid").isin(list(policy.excluded_buyers))
    return _select_buyer_columns(buyers.filter(~F.col("istestcustomer") & ~is_excluded))


def _select_buyer_columns(buyers: DataFrame) -> DataFrame:
    return buyers.select(
        F.col("customerid").alias("buyer_id"),
        F.col("businessid").alias("bid"),
        "phonenumber",
    )
