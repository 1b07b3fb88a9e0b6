"""Build the input tables by denormalising a normalised warehouse.

A normalised warehouse stores addresses, the three exception lists, the catalogue hierarchy and the
reason codes in separate tables. Their ids are expected to be unique.
"""

from __future__ import annotations

from collections.abc import Callable
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

OpenTable = Callable[[str], DataFrame]

EXCEPTION_LISTS = ("whitelist", "blacklist", "limit_exceptions")


def make_denormalising_reader(source: OpenTable) -> OpenTable:
    """Wrap a reader of normalised tables so that it returns the denormalised input tables."""
    readers = {
        "businesses": _read_businesses,
        "exception_lists": _read_exception_lists,
        "listings": _read_listings,
        "item_attempts": _read_item_attempts,
    }
    return lambda table: readers[table](source) if table in readers else source(table)


def _read_businesses(source: OpenTable) -> DataFrame:
    addresses_df = (
        source("addresses")
        .groupBy(F.col("addressentityid").alias("businessid"))
        .agg(
            F.collect_set(F.struct("addresstype", "addresslocality")).alias("addresses")
        )
    )
    return source("businesses").join(addresses_df, "businessid", "left")


def _read_exception_lists(source: OpenTable) -> DataFrame:
    exception_dfs = (
        source(name).select("businessid", F.lit(name).alias("list_name"))
        for name in EXCEPTION_LISTS
    )
    return reduce(DataFrame.union, exception_dfs)


def _read_listings(source: OpenTable) -> DataFrame:
    """Left-join listings to the catalogue hierarchy. Ids are null from the first unmatched join onwards."""
    listings_df, seller_products_df, products_df, categories_df = (
        source(name).alias(name)
        for name in ("listings", "seller_products", "products", "categories")
    )
    return (
        listings_df.join(
            seller_products_df,
            F.col("listings.sp_id") == F.col("seller_products.sp_id"),
            "left",
        )
        .join(
            products_df,
            F.col("seller_products.product_id") == F.col("products.product_id"),
            "left",
        )
        .join(categories_df, F.col("products.pvid") == F.col("categories.pvid"), "left")
        .select(
            "listings.listing_id",
            "seller_products.sp_id",
            "products.product_id",
            "categories.pvid",
            "categories.distributed",
        )
    )


def _read_item_attempts(source: OpenTable) -> DataFrame:
    reason_codes_df = source("reason_codes").select("reason_code", "isfillrate")
    return source("item_attempts").join(reason_codes_df, "reason_code", "left")
