"""Builders for small test input tables. Rows are dicts, and omitted columns default to null."""

from datetime import datetime
from decimal import Decimal
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql.pandas.types import to_arrow_schema

from payrisk import Tables
from payrisk.sources.schemas import SCHEMAS, SHEET_SCHEMAS
from payrisk.sources.tables import table_path

RUN_TIMESTAMP = datetime(2017, 11, 28, 9)


def make_arrow_table(table, rows):
    if table in SHEET_SCHEMAS:
        rows = [
            {"sheet_row": row_number} | row
            for row_number, row in enumerate(rows, start=1)
        ]
    unknown_columns = {name for row in rows for name in row} - set(SCHEMAS[table].names)
    assert not unknown_columns, f"{table} has no columns {unknown_columns}"
    return pa.Table.from_pylist(list(rows), to_arrow_schema(SCHEMAS[table]))


def tables(spark, **rows):
    """Build all input tables in memory. Unspecified tables are empty."""
    assert set(rows) <= set(SCHEMAS)
    return Tables(
        lambda table: spark.createDataFrame(
            make_arrow_table(table, rows.get(table, [])), SCHEMAS[table]
        )
    )


def write_tables(data_dir, streamed=(), **rows):
    """Write all input tables as Parquet exports. Tables in ``streamed`` start as empty directories."""
    Path(data_dir).mkdir(parents=True, exist_ok=True)
    for table in SCHEMAS:
        if table in streamed:
            Path(table_path(data_dir, table)).mkdir()
        else:
            pq.write_table(
                make_arrow_table(table, rows.get(table, [])),
                table_path(data_dir, table),
            )
    return str(data_dir)


def shop(bid, **columns):
    return {"businessid": bid, "displayname": f"Shop {bid}"} | columns


def make_buyer(buyer_id, bid, phone=None, **columns):
    return {
        "customerid": buyer_id,
        "businessid": bid,
        "phonenumber": phone,
        "istestcustomer": False,
    } | columns


def make_listing(listing_id=1, **columns):
    return {
        "listing_id": listing_id,
        "sp_id": 1,
        "product_id": 1,
        "pvid": 1,
        "distributed": False,
    } | columns


def line(line_id, buyer_id, amount=100, **columns):
    return {
        "order_item_id": line_id,
        "buyer_id": buyer_id,
        "listing_id": 1,
        "src_created_time": datetime(2017, 11, 27, 12),
        "order_item_amount": None if amount is None else Decimal(amount),
        "quantity": 1,
        "cancelled_units": 0,
        "returned_units": 0,
        "return_requested_quantity": 0,
    } | columns


def promise(line_id, promised=RUN_TIMESTAMP, recorded=None):
    return {
        "promised_entity_id": line_id,
        "updated_promise_time": promised,
        "recorded_at": recorded,
    }


def cheque(bid, day="2017-06-01", amount="1000", **cells):
    return {
        "bid": bid,
        "cheque_date": day,
        "amount": amount,
        "final_status": "Cleared",
    } | cells


def bounce(bid, day="2017-06-01", status="Replaced", **cells):
    return (
        cheque(bid, day, final_status=status, bounce_reason="Insufficient Funds")
        | cells
    )


def account(
    bid, product="Lender-PDC", per_purchase="20000", overall="50000", status="ACTIVE"
):
    return {
        "businessid": bid,
        "account_status": status,
        "transactional_limit": per_purchase,
        "overall_limit": overall,
        "product": product,
    }


def make_collection(bid, amount="1000", status="Cleared", **cells):
    return {
        "cust_id": bid,
        "cumulative_amount": amount,
        "confirmed_cleared": status,
    } | cells


def make_list_entry(bid, list_name):
    return {"businessid": bid, "list_name": list_name}


def collect_by_key(df, key_col, *columns):
    """Collect a DataFrame into a dict mapping each unique key to one column's value, or a tuple for several columns."""
    rows = df.collect()
    values_by_key = {
        row[key_col]: (
            row[columns[0]] if len(columns) == 1 else tuple(row[c] for c in columns)
        )
        for row in rows
    }
    assert len(values_by_key) == len(rows), f"{key_col} repeats"
    return values_by_key
