"""Pipeline stages of the daily run, from input tables to decisions."""

from __future__ import annotations

from datetime import date
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from payrisk.operators import (
    calls,
    cheques,
    credit,
    deliveries,
    legacy,
    limits,
    orders,
    shops,
)
from payrisk.settings import DEFAULTS, Settings
from payrisk.sources.sizing import estimate_num_tasks
from payrisk.sources.tables import Source, Tables

ORDER_TABLES = ("order_items", "listings", "item_attempts", "buyers", "businesses")
ACCOUNT_STATUS_TABLES = (
    "businesses",
    "exception_lists",
    "credit_accounts",
    "credit_ledger",
    "cheque_ledger",
)
DELIVERY_TABLES = ("order_items", "promises", "buyers", "businesses")


class Book:
    """The pipeline stages for one run date, exposed as lazy DataFrames.

    Accessing a stage opens only its upstream tables and triggers no computation. Orders, cheques and
    credit are each aggregated to one row per shop before they are joined.
    """

    def __init__(self, tables: Tables, settings: Settings = DEFAULTS) -> None:
        self.tables = tables
        self.settings = settings
        self.policy = settings.policy

    @classmethod
    def open(
        cls, spark: SparkSession, source: Source, settings: Settings = DEFAULTS
    ) -> Book:
        """Create a ``Book`` from an export directory or a ``Tables`` instance."""
        return cls(Tables.of(spark, source, settings.names), settings)

    @cached_property
    def known_shops(self) -> DataFrame:
        """All businesses in the warehouse, before exclusions."""
        return shops.known_shops(self.tables["businesses"])

    @cached_property
    def shops(self) -> DataFrame:
        """Shops in scope for decisions, with test shops excluded."""
        return shops.exclude_test_shops(self.known_shops, self.policy)

    @cached_property
    def tagged_shops(self) -> DataFrame:
        """In-scope shops with their blacklist or whitelist tag."""
        return shops.with_exception_tag(self.shops, self.tables["exception_lists"])

    @cached_property
    def buyer_shops(self) -> DataFrame:
        """Buyer-to-shop mapping, limited to buyers with a known shop."""
        return shops.buyer_shops(self.tables["buyers"], self.known_shops)

    @cached_property
    def real_buyers(self) -> DataFrame:
        """Buyers that receive deliveries."""
        return shops.real_buyers(self.tables["buyers"], self.policy)

    @cached_property
    def order_lines(self) -> DataFrame:
        """Order rows that have a complete catalogue entry, with their line value."""
        return orders.get_catalogued_lines(
            self.tables["order_items"], self.tables["listings"]
        )

    @cached_property
    def line_outcomes(self) -> DataFrame:
        """Delivery outcomes, one row per catalogued order line."""
        attempts = self.tables["item_attempts"]
        return orders.line_outcomes(
            self.order_lines,
            attempts,
            estimate_num_tasks(self.tables["order_items"], attempts),
        )

    @cached_property
    def order_history(self) -> DataFrame:
        """Order and delivery totals for each shop with orders."""
        self.tables.open(*ORDER_TABLES)
        return orders.order_history(self.line_outcomes, self.buyer_shops)

    @cached_property
    def order_features(self) -> DataFrame:
        """Order day count, order value and rate features for each shop with orders."""
        return orders.order_features(self.order_history)

    @cached_property
    def order_days(self) -> DataFrame:
        """Order value per shop and day."""
        return orders.order_days(self.order_lines, self.buyer_shops)

    @cached_property
    def cheques(self) -> DataFrame:
        """The cleaned cheque ledger."""
        return cheques.clean_ledger(self.tables["cheque_ledger"], self.policy)

    @cached_property
    def cheque_totals(self) -> DataFrame:
        """Cheque aggregates per ledger id."""
        return cheques.aggregate_totals(self.cheques, self.policy)

    @cached_property
    def collections(self) -> DataFrame:
        """The cleaned credit ledger."""
        return credit.clean_ledger(self.tables["credit_ledger"], self.policy)

    @cached_property
    def credit_totals(self) -> DataFrame:
        """Credit aggregates per ledger id."""
        return credit.totals(self.collections)

    @cached_property
    def credit_terms(self) -> DataFrame:
        """Credit terms for each id with an active credit account."""
        return credit.get_active_terms(self.tables["credit_accounts"])

    @cached_property
    def standing(self) -> DataFrame:
        """All rule inputs except order history: each shop's exception tag, credit terms and ledger aggregates."""
        self.tables.open(*ACCOUNT_STATUS_TABLES)
        shop_attributes = self.tagged_shops.select("bid", "storename", "exceptions")
        return limits.build_rule_inputs(
            shop_attributes, self.credit_terms, self.credit_totals, self.cheque_totals
        )

    @cached_property
    def credit_decisions(self) -> DataFrame:
        """Delivery and credit decisions, which do not require reading order data."""
        return limits.decide_credit(limits.decide_delivery(self.standing), self.policy)

    @cached_property
    def limit_inputs(self) -> DataFrame:
        """All rule inputs, one row per shop, with nulls filled."""
        self.tables.open(*ACCOUNT_STATUS_TABLES, *ORDER_TABLES)
        return limits.build_rule_inputs(self.standing, self.order_features).select(
            *limits.INPUT_COLUMNS
        )

    @cached_property
    def limits(self) -> DataFrame:
        """The limits table."""
        return limits.decide_limits(self.limit_inputs, self.policy)

    def due_lines(
        self, start_date: date | None = None, end_date: date | None = None
    ) -> DataFrame:
        """Return the order lines promised within a date range. Both bounds default to the run date."""
        date_range = start_date or self.settings.as_of, end_date or self.settings.as_of
        return deliveries.get_promised_lines(
            self.tables["order_items"], self.tables["promises"], *date_range
        )

    @cached_property
    def deliveries(self) -> DataFrame:
        """The run date's deliveries per shop and phone number."""
        self.tables.open(*DELIVERY_TABLES)
        delivery_values = deliveries.aggregate_delivery_values(
            self.due_lines(), self.real_buyers
        )
        return deliveries.with_shop_name(delivery_values, self.known_shops)

    @cached_property
    def calls(self) -> DataFrame:
        """The run date's call list."""
        return calls.call_list(self.deliveries, self.limits, self.policy)

    @cached_property
    def legacy_reports(self) -> DataFrame:
        """All legacy reports, parsed into typed columns."""
        return legacy.clean_reports(self.tables["legacy_report"])

    @cached_property
    def legacy_report(self) -> DataFrame:
        """The legacy report for the run date."""
        return self.legacy_reports.filter(
            F.col("report_date") == self.settings.as_of
        ).drop("report_date")
