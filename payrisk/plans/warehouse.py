"""Queries over the warehouse: shops, order history and the run date's deliveries."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from payrisk.operators import deliveries, orders, shops, visits
from payrisk.operators.joins import lookup_join, join_shop_metrics
from payrisk.operators.salting import find_hot_keys
from payrisk.plans.book import Book
from payrisk.settings import DEFAULTS, Settings
from payrisk.sources.tables import Source


def business_exclusions(
    spark: SparkSession, source: Source, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return businesses with test records and excluded ids filtered out."""
    return Book.open(spark, source, settings).shops.drop("addresses")


def business_spine(
    spark: SparkSession, source: Source, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return the shop id spine. Every per-shop table has exactly one row for each of these ids."""
    return Book.open(spark, source, settings).shops.select("bid")


def exception_tag(
    spark: SparkSession, source: Source, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return each shop's tag: BL, WL or NONE. The blacklist takes precedence over the whitelist."""
    return Book.open(spark, source, settings).tagged_shops.select("bid", "exceptions")


def business_profile(
    spark: SparkSession, source: Source, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return non-excluded shops with their tag, one row per shop and shipping locality."""
    return shops.business_profile(Book.open(spark, source, settings).tagged_shops)


def prorated_value(
    spark: SparkSession, source: Source, settings: Settings = DEFAULTS
) -> DataFrame:
    """Compute each order row's delivery value (net of cancellations) and net value (also net of returns)."""
    return (
        Book.open(spark, source, settings)
        .tables["order_items"]
        .select(
            "order_item_id",
            deliveries.delivery_value().alias("delivery_value"),
            orders.prorate_value(orders.net_units()).alias("net_value"),
        )
    )


def order_item_enrich(
    spark: SparkSession, source: Source, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return order rows that match both a shop and a category, with their net units and value."""
    book = Book.open(spark, source, settings)
    hot_keys = find_hot_keys(book.tables["order_items"], "buyer_id")
    return orders.with_shop_id(book.order_lines, book.buyer_shops, hot_keys["buyer_id"])


def delivery_attempt_join(
    spark: SparkSession, source: Source, settings: Settings = DEFAULTS
) -> DataFrame:
    """Join every order row to its delivery attempts, including rows with no matching shop."""
    tables = Book.open(spark, source, settings).tables
    order_lines = tables["order_items"].select("order_item_id", "buyer_id", "quantity")
    hot_keys = find_hot_keys(order_lines, "order_item_id")
    return orders.with_attempts(
        order_lines, tables["item_attempts"], hot_keys["order_item_id"]
    )


def order_item_facts(
    spark: SparkSession, source: Source, settings: Settings = DEFAULTS
) -> DataFrame:
    """Build the order history fact table: order rows with shop id and value, one row per delivery attempt."""
    book = Book.open(spark, source, settings)
    hot_keys = find_hot_keys(book.tables["order_items"], "buyer_id", "order_item_id")
    order_lines = orders.with_shop_id(
        book.order_lines, book.buyer_shops, hot_keys["buyer_id"]
    )
    return orders.with_attempts(
        order_lines, book.tables["item_attempts"], hot_keys["order_item_id"]
    )


def order_history(
    spark: SparkSession, source: Source, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return each shop's order days, order value, packaged-goods sales, reattempts and returns."""
    return Book.open(spark, source, settings).order_history


def delivery_quality(
    spark: SparkSession, source: Source, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return each shop's counts of reattempts, customer-fault returns and attempted order lines."""
    history = Book.open(spark, source, settings).order_history
    return history.select(
        "bid", "reattempt_orderitems", "return_orderitems", "attempted_orderitems"
    )


def guarded_ratio(
    spark: SparkSession, source: Source, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return each shop's reattempt, return and packaged-goods ratios, or 0 where the denominator is zero."""
    return Book.open(spark, source, settings).order_features.drop(
        "order_dates", "order_value"
    )


def business_features(
    spark: SparkSession, source: Source, settings: Settings = DEFAULTS
) -> DataFrame:
    """Build the daily run's warehouse stage: shop profiles with order features (null if no orders)."""
    book = Book.open(spark, source, settings)
    features = book.order_features
    return shops.business_profile(
        join_shop_metrics(book.tagged_shops, features), *features.drop("bid").columns
    )


def delivery_due_filter(
    spark: SparkSession, source: Source, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return non-excluded buyers' order lines due on the run date, with their copy and promise counts."""
    book = Book.open(spark, source, settings)
    due_lines = book.due_lines().join(book.real_buyers, "buyer_id", "left_semi")
    return due_lines.select("order_item_id", "buyer_id", "copies", "promises")


def delivery_promise_join(
    spark: SparkSession, source: Source, settings: Settings = DEFAULTS
) -> DataFrame:
    """Enrich the order lines due on the run date with shop, phone number, value and cheque-customer flag."""
    book = Book.open(spark, source, settings)
    cheque_usage = visits.count_cheque_usage_days(
        book.tables["store_visits"], book.policy
    )
    shop_attributes = book.known_shops.join(cheque_usage, "bid", "full")
    recipients = lookup_join(book.real_buyers, shop_attributes, ["bid"], "left").fillna(
        {"cheque_customer": False}
    )
    return (
        book.due_lines()
        .join(recipients, "buyer_id")
        .select(
            "order_item_id",
            "bid",
            "storename",
            "phonenumber",
            "cheque_customer",
            "copies",
            "promises",
            deliveries.delivery_value().alias("delivery_value"),
        )
    )


def deliveries_due(
    spark: SparkSession, source: Source, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return the delivery value due on the run date, per shop and phone number."""
    return Book.open(spark, source, settings).deliveries


def cheque_usage_days(
    spark: SparkSession, source: Source, settings: Settings = DEFAULTS
) -> DataFrame:
    """Count the days each shop paid by cheque and flag those that qualify as cheque customers."""
    book = Book.open(spark, source, settings)
    return visits.count_cheque_usage_days(book.tables["store_visits"], book.policy)
