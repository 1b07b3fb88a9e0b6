"""Configuration for the payment policy, run dates and source name mappings."""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass, field, fields, replace
from datetime import date, timedelta
from typing import Any, NamedTuple

CHEQUE_VERSIONS = ("v0", "v1")


class BounceReason(NamedTuple):
    """A bounce label, the unanchored regex that matches it, and a customer-fault flag."""

    label: str
    pattern: str
    customer_fault: bool


# The standard bounce reasons in order of priority.
BOUNCE_REASONS = (
    BounceReason("Insufficient Funds", "[Ii]nsufficient", True),
    BounceReason("Connectivity", "onnectivity", False),
    BounceReason("Other Reasons", "[Oo]thers", False),
    BounceReason("Signature Mismatch", "[Ss]ignature", True),
    BounceReason("Exceeds Arrangement", "(?i)exceed", True),
    BounceReason("Words_Figures Differ", "mount|[Ww]ords|[Dd]iffer", False),
    BounceReason("Wrong Date", "[Dd]ate", False),
    BounceReason("Customer Blocked", "[Bb]lock", True),
    BounceReason("Drawer Issue", "[Dd]raw", True),
)


@dataclass(frozen=True)
class Policy:
    """Thresholds, lists and product names used in payment decisions."""

    # Exclusions for records that are not real customers.
    excluded_shops: tuple[str, ...] = ("B7",)
    excluded_buyers: tuple[str, ...] = ("C8",)
    test_shop_names: tuple[str, ...] = ("Test", "Testing")

    # Bounce classification rules. The first matching pattern is used.
    bounce_reasons: tuple[BounceReason, ...] = BOUNCE_REASONS

    # Cheque eligibility. "v0" is the live rule and "v1" the alternative.
    cheque_version: str = "v0"
    barring_cheque_bounces: int = 3
    tolerated_total_bounces: int = 5
    tolerated_reattempt_rate: float = 0.25

    # Cheque limits. Shops that paid more before limits were introduced are grandfathered at that amount.
    new_shop_order_days: int = 4
    new_shop_cheque_limit: int = 10_000
    standard_cheque_limit: int = 30_000
    grandfather_before: date = date(2017, 4, 1)
    grandfather_step: int = 1_000

    # The lender's products.
    cash_product: str = "Lender-CASH"
    post_dated_product: str = "Lender-PDC"
    cash_transaction_limit: int = 15_000

    # Thresholds for predicting whether a shop will pay by cheque or on credit.
    regular_cheques: int = 5
    early_cheques: int = 2
    early_order_days: int = 5
    regular_credit_uses: int = 3
    occasional_cheque_days: int = 5

    # Fixes to existing behaviour. Each changes published figures, so all are opt-in.
    read_credit_amounts_as_money: bool = False
    floor_credit_limit: bool = False
    add_cheque_and_credit_limits: bool = False
    export_bounced_as_outstanding: bool = False
    explain_three_bounces_as_relaxed: bool = False

    def __post_init__(self) -> None:
        if self.cheque_version not in CHEQUE_VERSIONS:
            raise ValueError(f"cheque_version must be one of {CHEQUE_VERSIONS}")
        if self.grandfather_step <= 0:
            raise ValueError("grandfather_step must be positive")


@dataclass(frozen=True)
class SourceNames:
    """Source-to-declared name mappings for tables and columns. Column mappings are keyed by declared table."""

    tables: dict[str, str] = field(default_factory=dict)
    columns: dict[str, dict[str, str]] = field(default_factory=dict)

    def table(self, table: str) -> str:
        """Return the source name of a declared table."""
        return _source_name(self.tables, table)

    def column(self, table: str, column: str) -> str:
        """Return the source name of a declared column."""
        return _source_name(self.columns.get(table, {}), column)


@dataclass(frozen=True)
class Settings:
    """Run configuration: run date, analysis periods, active policy and source name mappings."""

    as_of: date = date(2017, 11, 28)
    history_start: date = date(2016, 6, 1)
    train_before: date = date(2017, 9, 1)
    period_days: int = 30
    policy: Policy = Policy()
    names: SourceNames = field(default_factory=SourceNames, hash=False)

    def __post_init__(self) -> None:
        if self.period_days <= 0:
            raise ValueError("period_days must be positive")

    @property
    def recent_from(self) -> date:
        """Inclusive start of the lookback window, ``period_days`` before the run date."""
        return self.as_of - timedelta(days=self.period_days)

    def with_policy(self, **overrides: Any) -> Settings:
        """Return a copy of these settings with the given policy fields overridden."""
        return replace(self, policy=replace(self.policy, **overrides))

    @classmethod
    def from_mapping(cls, values: Mapping[str, Any]) -> Settings:
        """Build settings from a parsed TOML file, rejecting unknown keys and invalid types."""
        return _apply_overrides(cls(), values)


DEFAULTS = Settings()


def _source_name(name_mapping: Mapping[str, str], declared_name: str) -> str:
    return next(
        (source for source, target in name_mapping.items() if target == declared_name),
        declared_name,
    )


def _parse_bounce_reason(values: Any) -> BounceReason:
    expected_types = {"label": str, "pattern": str, "customer_fault": bool}
    if (
        not isinstance(values, Mapping)
        or {name: type(value) for name, value in values.items()} != expected_types
    ):
        raise ValueError(
            "each of bounce_reasons needs a label, a pattern and customer_fault"
        )
    return BounceReason(**values)


def _apply_overrides(defaults: Any, values: Mapping[str, Any]) -> Any:
    field_names = {setting.name for setting in fields(defaults)}
    overrides = {}
    for name, value in values.items():
        if name not in field_names:
            raise ValueError(f"unknown setting {name!r}")
        default = getattr(defaults, name)
        if isinstance(default, Policy | SourceNames) and isinstance(value, Mapping):
            value = _apply_overrides(default, value)
        elif name == "bounce_reasons" and isinstance(value, list):
            value = tuple(map(_parse_bounce_reason, value))
        elif isinstance(value, list) and all(isinstance(item, str) for item in value):
            value = tuple(value)
        elif isinstance(default, float) and type(value) is int:
            value = float(value)
        if type(value) is not type(default):
            raise ValueError(
                f"setting {name!r} must be of type {type(default).__name__}"
            )
        overrides[name] = value
    return replace(defaults, **overrides)
