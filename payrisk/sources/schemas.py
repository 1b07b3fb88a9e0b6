"""Schema definitions and schema validation for the input tables."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame
from pyspark.sql.types import (
    ArrayType,
    BooleanType,
    ByteType,
    DataType,
    DateType,
    DecimalType,
    IntegerType,
    IntegralType,
    LongType,
    ShortType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)


class SchemaError(ValueError):
    """An input is missing a required column or has a column of an incompatible type."""


def _struct(**columns: DataType) -> StructType:
    return StructType(
        [StructField(name, data_type) for name, data_type in columns.items()]
    )


def _sheet_schema(*string_columns: str, **typed_columns: DataType) -> StructType:
    return _struct(
        sheet_row=LongType(),
        **typed_columns,
        **dict.fromkeys(string_columns, StringType()),
    )


WAREHOUSE_SCHEMAS = {
    "businesses": _struct(
        businessid=StringType(),
        displayname=StringType(),
        onboarddatenew=TimestampNTZType(),
        businesstype=StringType(),
        businesssubtype=StringType(),
        addresses=ArrayType(
            _struct(addresstype=StringType(), addresslocality=StringType())
        ),
    ),
    "exception_lists": _struct(businessid=StringType(), list_name=StringType()),
    "buyers": _struct(
        customerid=StringType(),
        businessid=StringType(),
        phonenumber=StringType(),
        istestcustomer=BooleanType(),
    ),
    "listings": _struct(
        listing_id=LongType(),
        sp_id=LongType(),
        product_id=LongType(),
        pvid=LongType(),
        distributed=BooleanType(),
    ),
    "order_items": _struct(
        order_item_id=LongType(),
        buyer_id=StringType(),
        listing_id=LongType(),
        src_created_time=TimestampNTZType(),
        order_item_amount=DecimalType(18, 2),
        quantity=IntegerType(),
        cancelled_units=IntegerType(),
        returned_units=IntegerType(),
        return_requested_quantity=IntegerType(),
    ),
    "item_attempts": _struct(
        orderitem_id=LongType(),
        attempt_date=DateType(),
        reattempt_quantity=IntegerType(),
        return_quantity=IntegerType(),
        reason_code=StringType(),
        isfillrate=BooleanType(),
    ),
    "promises": _struct(
        promised_entity_id=LongType(),
        updated_promise_time=TimestampNTZType(),
        recorded_at=TimestampNTZType(),
    ),
    "store_visits": _struct(
        store_id=StringType(), attempt_date=DateType(), cheque=StringType()
    ),
}

SHEET_SCHEMAS = {
    "cheque_ledger": _sheet_schema(
        "cheque_date",
        "bid",
        "amount",
        "final_status",
        "bounce_reason",
        "replacement_days",
        "cheque_no",
        "remarks",
    ),
    "credit_accounts": _sheet_schema(
        "businessid",
        "bid",
        "account_status",
        "transactional_limit",
        "overall_limit",
        "product",
    ),
    "credit_ledger": _sheet_schema(
        "cust_id",
        "cumulative_amount",
        "confirmed_cleared",
        "ever_bounced",
        "days_to_repay",
        "collection_attempts",
        "cheque_collected_date",
        "net_collection_amount",
    ),
    # Column names match the legacy system's report headers, including their spelling.
    "legacy_report": _sheet_schema(
        "bid",
        "storename",
        "note",
        "deliver",
        "takecheck",
        "maxcheckamountaccepted_today",
        "maxcheckamountaccepted",
        "bounced_check_outstanding",
        "bounced_check_outstanding_amount",
        "total_everbounced",
        "cum_bounce_amount",
        "hasclearedbounce",
        "remainingtoclear",
        "take_credit",
        "credit_product",
        "credit_limit_today",
        "pdc_bounced_cheques",
        "pdc_oustanding_count",
        "pdc_oustanding_amount",
        "overall_credit_limit_available",
        "credit_transaction_limit",
        "credit_overall_limit",
        "oldbid",
        report_date=DateType(),
    ),
}

SCHEMAS = WAREHOUSE_SCHEMAS | SHEET_SCHEMAS

_INTEGRAL_TYPE_WIDTHS = {ByteType(): 1, ShortType(): 2, IntegerType(): 4, LongType(): 8}


def require_columns(actual_columns: Iterable[str], table: str) -> None:
    """Raise ``SchemaError`` if any column in the table's schema is missing from ``actual_columns``."""
    present = set(actual_columns)
    missing = [name for name in SCHEMAS[table].names if name not in present]
    if missing:
        raise SchemaError(f"{table} lacks the columns {', '.join(missing)}")


def conform_to_schema(df: DataFrame, table: str) -> DataFrame:
    """Select columns by name, then reorder and cast them to match the table's schema.

    Extra columns are dropped and narrower numeric types are upcast. A missing column or any other
    type mismatch raises ``SchemaError`` before any rows are read.
    """
    expected, actual = SCHEMAS[table], df.schema
    if actual == expected:
        return df
    require_columns(actual.names, table)
    type_mismatches = [
        f"{field.name} is {actual[field.name].dataType.simpleString()}, not {field.dataType.simpleString()}"
        for field in expected
        if not _can_upcast(actual[field.name].dataType, field.dataType)
    ]
    if type_mismatches:
        raise SchemaError(f"{table}: {'; '.join(type_mismatches)}")
    return df.to(expected)


def _can_upcast(actual: DataType, expected: DataType) -> bool:
    """Return whether the actual type can be cast losslessly to the expected type."""
    match actual, expected:
        case ArrayType(), ArrayType():
            return _can_upcast(actual.elementType, expected.elementType)
        case StructType(), StructType():
            return all(
                field.name in actual.names
                and _can_upcast(actual[field.name].dataType, field.dataType)
                for field in expected
            )
        case DecimalType(), DecimalType():
            integer_digits_fit = (
                actual.precision - actual.scale <= expected.precision - expected.scale
            )
            return integer_digits_fit and actual.scale <= expected.scale
        case IntegralType(), IntegralType():
            return _INTEGRAL_TYPE_WIDTHS[actual] <= _INTEGRAL_TYPE_WIDTHS[expected]
        case _:
            return actual == expected
