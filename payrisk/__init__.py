"""Cheque and trade-credit risk decisions for a wholesaler, on Apache Spark."""

from payrisk.plans.book import Book
from payrisk.settings import Policy, Settings
from payrisk.sources.tables import Tables

__all__ = ["Book", "Policy", "Settings", "Tables"]
