"""Reconcile the current report with a new one and explain changed decisions.

Both reports use the legacy layout. In aligned rows, the suffix ``_x`` marks the current report
and ``_y`` the new one.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import replace
from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from payrisk.functions import rules
from payrisk.functions.arithmetic import sum_money
from payrisk.functions.labels import is_yes, to_yes_no
from payrisk.operators import cheques
from payrisk.operators.joins import filter_to_cohort
from payrisk.operators.views import LEGACY_LAYOUT, to_legacy_layout
from payrisk.settings import Policy, Settings

COMPARED_COLUMNS = tuple(name for name in LEGACY_LAYOUT if name != "bid")

# Reason labels for changed decisions, spelled as in the results report.
EXCEPTION_LIST_CHANGE = "changeInBL/WL"
HAS_CREDIT = "HasCreditNoCheque"
NO_ACCOUNT = "Not Activated for Credit"
PRODUCT_CHANGE = "creditProductChange"
OPEN_CHEQUE_BOUNCE = "BouncedChequeOutstanding"
OPEN_CREDIT_BOUNCE = "BouncedCreditOutstanding"
MANY_BOUNCES = "5+BouncesCreditCheque"
CHEQUE_BOUNCES = "Too Many Cheque Bounces"
REATTEMPTS = "25pctReattempt"
RELAXED_BOUNCE_LIMIT = "RelaxedAllowedBounces"
UNCLEAR = "Unclear"

# Candidate reasons for each type of change, in priority order; the first match is reported.
_BOUNCE_REASONS = (OPEN_CHEQUE_BOUNCE, OPEN_CREDIT_BOUNCE, MANY_BOUNCES)
_CHEQUE_REASONS = {
    "v0": (EXCEPTION_LIST_CHANGE, *_BOUNCE_REASONS, CHEQUE_BOUNCES),
    "v1": (
        EXCEPTION_LIST_CHANGE,
        HAS_CREDIT,
        PRODUCT_CHANGE,
        *_BOUNCE_REASONS,
        REATTEMPTS,
        RELAXED_BOUNCE_LIMIT,
    ),
}
_CREDIT_REASONS = (
    EXCEPTION_LIST_CHANGE,
    NO_ACCOUNT,
    PRODUCT_CHANGE,
    *_BOUNCE_REASONS,
    REATTEMPTS,
)
_ALTERNATIVE_DECISION_COLUMN = "takecheck_alternative"


def audit_columns() -> list[Column]:
    """Return the limits table columns that explain a change but are not in the report."""
    return [
        F.col("creditActive"),
        rules.lifetime_bounces().alias("totalEverBounced"),
        F.col("reattempt_pct"),
    ]


def align_reports(
    current: DataFrame, new: DataFrame, keep_new_shops: bool = False
) -> DataFrame:
    """Join the current report to the new one on ``bid``, with nulls where a shop has no match.

    Non-report columns of ``new`` are passed through. Shops that appear only in the new
    report are excluded unless ``keep_new_shops`` is set.
    """
    old_side = current.select(
        "bid", *(F.col(name).alias(f"{name}_x") for name in COMPARED_COLUMNS)
    )
    new_side = new.withColumnsRenamed({name: f"{name}_y" for name in COMPARED_COLUMNS})
    return old_side.join(new_side, "bid", "full" if keep_new_shops else "left")


def align_with_limits(
    current: DataFrame, decisions: DataFrame, keep_new_shops: bool = False
) -> DataFrame:
    """Align the current report with a limits table, which supplies the new report and the audit columns."""
    return align_reports(
        current, to_legacy_layout(decisions, *audit_columns()), keep_new_shops
    )


def differs(column: str) -> Column:
    """Check whether a column differs between the reports. Any null is a mismatch, even if both are null."""
    if column not in COMPARED_COLUMNS:
        raise ValueError(
            f"{column!r} is not a compared column; choose from {', '.join(COMPARED_COLUMNS)}"
        )
    return F.coalesce(F.col(f"{column}_x") != F.col(f"{column}_y"), F.lit(True))


def count_mismatches(aligned: DataFrame) -> DataFrame:
    """Count the shops with mismatched values for each compared column."""
    counts = aligned.agg(
        *(F.count_if(differs(name)).alias(name) for name in COMPARED_COLUMNS)
    )
    return counts.unpivot([], list(COMPARED_COLUMNS), "column_name", "mismatches")


def get_mismatched_rows(aligned: DataFrame, column: str) -> DataFrame:
    """Return the shops with a mismatch in ``column``, along with both values."""
    return aligned.filter(differs(column)).select(
        "bid", *_suffixed_column_names(column)
    )


def diff_reports(
    old: DataFrame, new: DataFrame, key_columns: Sequence[str]
) -> DataFrame:
    """Diff two versions of any report, returning one row per added key, removed key or changed cell.

    Keys and values use null-safe equality, and doubles are compared with a rounding tolerance. A column
    missing from one version is treated as null there. Values are returned as strings.
    """
    combined = old.withColumn("_new", F.lit(False)).unionByName(
        new.withColumn("_new", F.lit(True)), allowMissingColumns=True
    )
    column_types = dict(combined.drop(*key_columns, "_new").dtypes)
    row = F.struct(*(F.col(f"`{name}`") for name in column_types))
    is_new = F.col("_new")
    paired = combined.groupBy(*key_columns).agg(
        F.max(F.when(~is_new, row)).alias("old"),
        F.max(F.when(is_new, row)).alias("new"),
    )

    def build_diff_struct(
        change_type: str, name: str | None = None, *values: Column
    ) -> Column:
        field_values = (name, change_type, *(values or (None, None)))
        field_names = ("column_name", "change", "old_value", "new_value")
        return F.struct(
            *(
                F.lit(value).cast("string").alias(field)
                for value, field in zip(field_values, field_names)
            )
        )

    def diff_column(name: str) -> Column:
        old_value = F.col("old")[name]
        new_value = F.col("new")[name]
        is_equal = old_value.eqNullSafe(new_value)
        if column_types[name] == "double":
            is_equal |= (
                F.abs(old_value - new_value)
                <= 1e-9 * F.greatest(F.abs(old_value), F.lit(1))
            ).eqNullSafe(True)
        return F.when(
            ~is_equal, build_diff_struct("changed", name, old_value, new_value)
        )

    diffs = (
        F.when(F.col("old").isNull(), F.array(build_diff_struct("added")))
        .when(F.col("new").isNull(), F.array(build_diff_struct("removed")))
        .otherwise(F.array_compact(F.array(*map(diff_column, column_types))))
    )
    return paired.select(*key_columns, F.inline(diffs))


def drilldown(current: DataFrame, new: DataFrame, condition: Column) -> DataFrame:
    """Return the full rows from both reports for shops whose new row matches ``condition``."""
    row = F.struct(*COMPARED_COLUMNS)
    cohort = new.filter(condition).select("bid", row.alias("new"))
    paired = cohort.join(current.select("bid", row.alias("current")), "bid", "left")
    unpivoted = paired.unpivot("bid", ["current", "new"], "side", "row")
    return unpivoted.filter(F.col("row").isNotNull()).select("side", "bid", "row.*")


def explain_cheque_changes(
    aligned: DataFrame, policy: Policy, *extra_columns: str
) -> DataFrame:
    """Return the shops whose cheque decision changed, with the most likely reason under the policy."""
    changes = _explain_changes(
        aligned, "takecheck", _CHEQUE_REASONS[policy.cheque_version], policy
    )
    return changes.select(
        "bid",
        F.col("direction").alias("takeChequeStatus"),
        "why_reason",
        *_suffixed_column_names("note", "credit_product", "bounced_check_outstanding"),
        "creditActive",
        *_suffixed_column_names("pdc_bounced_cheques"),
        "reattempt_pct",
        "totalEverBounced",
        *extra_columns,
    )


def align_with_alternative(
    current: DataFrame, decisions: DataFrame, policy: Policy, *extra_columns: Column
) -> DataFrame:
    """Align as in ``align_with_limits``, adding the alternative (v1) cheque decision and ``extra_columns``."""
    alternative = to_yes_no(
        rules.may_pay_by_cheque(replace(policy, cheque_version="v1"))
    ).alias(_ALTERNATIVE_DECISION_COLUMN)
    return align_reports(
        current,
        to_legacy_layout(decisions, *audit_columns(), alternative, *extra_columns),
    )


def explain_alternative_changes(
    aligned: DataFrame, policy: Policy, *extra_columns: str
) -> DataFrame:
    """Explain cheque decision changes under the alternative rule, given ``align_with_alternative`` output."""
    with_alternative = aligned.withColumn(
        "takecheck_y", F.col(_ALTERNATIVE_DECISION_COLUMN)
    )
    return explain_cheque_changes(
        with_alternative, replace(policy, cheque_version="v1"), *extra_columns
    )


def compare_with_alternative(
    current: DataFrame, decisions: DataFrame, policy: Policy
) -> DataFrame:
    """Compare the current report's cheque decisions with a limits table under the alternative rule."""
    return explain_alternative_changes(
        align_with_alternative(current, decisions, policy), policy
    )


def explain_credit_changes(aligned: DataFrame, policy: Policy) -> DataFrame:
    """Explain credit decision changes, excluding those attributed to having no active account."""
    changes = _explain_changes(aligned, "take_credit", _CREDIT_REASONS, policy)
    return changes.filter(F.col("why_reason") != NO_ACCOUNT).select(
        "bid",
        F.col("direction").alias("takeCreditStatus"),
        *_suffixed_column_names("take_credit"),
        "why_reason",
        *_suffixed_column_names("note"),
        "creditActive",
        *_suffixed_column_names(
            "credit_product", "bounced_check_outstanding", "pdc_bounced_cheques"
        ),
        "totalEverBounced",
        "reattempt_pct",
    )


def count_credit_change_reasons(aligned: DataFrame, policy: Policy) -> DataFrame:
    """Rank all reasons for credit decision changes by the number of shops affected."""
    counts = (
        _explain_changes(aligned, "take_credit", _CREDIT_REASONS, policy)
        .groupBy("why_reason")
        .count()
    )
    # The collected list stays small: at most one entry per possible reason.
    ranking = F.sort_array(
        F.collect_list(F.struct(-F.col("count"), "why_reason", "count"))
    )
    ranked = counts.select(F.posexplode(ranking).alias("index", "reason"))
    return ranked.select(
        "reason.why_reason",
        F.col("reason.count").alias("shops"),
        (F.col("index") + 1).alias("position"),
    )


def filter_has_credit_changes(changes: DataFrame) -> DataFrame:
    """Filter to the changes attributed to a shop having credit."""
    return changes.filter(F.col("why_reason") == HAS_CREDIT)


def lost_cheque_usage(
    changes: DataFrame, cleaned_cheques: DataFrame, settings: Settings
) -> DataFrame:
    """Aggregate recent cheque usage for shops that are refused cheques because they have credit."""
    return filter_to_cohort(
        cheques.aggregate_usage(cheques.filter_recent(cleaned_cheques, settings)),
        filter_has_credit_changes(changes),
    )


def recent_cheque_use(settings: Settings) -> Column:
    """Build the ``cheque_use`` aggregate: count and sum of recent cheque amounts, or null if there are none."""
    amount = F.when(F.col("date") >= settings.recent_from, F.col("amount"))
    metrics = F.struct(
        F.count(amount).alias("Amount_count"), sum_money(amount).alias("Amount_sum")
    )
    return F.when(F.count(amount) > 0, metrics).alias("cheque_use")


def recent_credit_use(settings: Settings) -> Column:
    """Build the ``credit_use`` aggregate: count and sum of recent net amounts, or null if no collection is recent."""
    is_recent = F.col("cheque_collected_date") >= settings.recent_from
    amount = F.when(is_recent, F.col("net_collection_amount"))
    metrics = F.struct(
        F.count(amount).alias("net_collection_amount_count"),
        sum_money(amount).alias("net_collection_amount_sum"),
    )
    return F.when(F.bool_or(is_recent), metrics).alias("credit_use")


def lost_cheque_impact(audit: DataFrame) -> DataFrame:
    """Filter to audit rows with cheque usage and flatten the ``cheque_use`` and ``credit_use`` structs."""
    columns = audit.drop("cheque_use", "credit_use").columns
    return audit.filter(F.col("cheque_use").isNotNull()).select(
        *columns, "cheque_use.*", "credit_use.*"
    )


def find_coverage_gaps(
    reports: DataFrame, known_shops: DataFrame, shops: DataFrame, as_of: date
) -> DataFrame:
    """Find ids reported by only one system on ``as_of``, which a column comparison does not reveal.

    ``gap`` is ``only_new`` for a shop missing from the legacy system. An id listed only by the legacy
    system is ``excluded`` if it exists in the warehouse and ``unknown`` otherwise.
    """
    latest = (
        reports.filter(F.col("report_date") <= as_of)
        .groupBy("bid")
        .agg(
            F.max("report_date").alias("last_listed"),
            F.max_by("storename", "report_date").alias("old_name"),
        )
    )
    warehouse = known_shops.select("bid", "storename", F.lit(True).alias("known")).join(
        shops.select("bid", F.lit(True).alias("in_new")), "bid", "left"
    )
    in_old = F.col("last_listed").eqNullSafe(as_of)
    in_new = F.col("in_new").isNotNull()
    return (
        latest.join(warehouse, "bid", "full")
        .filter(in_old != in_new)
        .select(
            "bid",
            F.when(in_new, "only_new")
            .when(F.col("known"), "excluded")
            .otherwise("unknown")
            .alias("gap"),
            F.when(F.col("known"), F.col("storename"))
            .otherwise(F.col("old_name"))
            .alias("storename"),
            "last_listed",
        )
    )


def _explain_changes(
    aligned: DataFrame, decision_column: str, reasons: Sequence[str], policy: Policy
) -> DataFrame:
    conditions = _reason_conditions(policy)
    change_reason = F.coalesce(
        *(F.when(conditions[reason], reason) for reason in reasons), F.lit(UNCLEAR)
    )
    direction = F.when(is_yes(f"{decision_column}_x"), "yes->no").otherwise("no->yes")
    return aligned.filter(differs(decision_column)).withColumns(
        {"direction": direction, "why_reason": change_reason}
    )


def _reason_conditions(policy: Policy) -> dict[str, Column]:
    bounces = F.col("totalEverBounced")
    min_relaxed_bounces = policy.barring_cheque_bounces + (
        0 if policy.explain_three_bounces_as_relaxed else 1
    )
    return {
        EXCEPTION_LIST_CHANGE: differs("note"),
        HAS_CREDIT: is_yes("creditActive"),
        NO_ACCOUNT: ~is_yes("creditActive"),
        PRODUCT_CHANGE: differs("credit_product"),
        OPEN_CHEQUE_BOUNCE: differs("bounced_check_outstanding"),
        OPEN_CREDIT_BOUNCE: differs("pdc_bounced_cheques"),
        MANY_BOUNCES: bounces > policy.tolerated_total_bounces,
        CHEQUE_BOUNCES: bounces >= policy.barring_cheque_bounces,
        REATTEMPTS: F.col("reattempt_pct") > policy.tolerated_reattempt_rate,
        RELAXED_BOUNCE_LIMIT: bounces.between(
            min_relaxed_bounces, policy.tolerated_total_bounces
        ),
    }


def _suffixed_column_names(*columns: str) -> list[str]:
    return [f"{name}_{suffix}" for name in columns for suffix in "xy"]
