"""Tests for reading inputs with declared schemas from Parquet, CSV, JDBC and a normalised warehouse."""

import gzip
from datetime import date
from itertools import product
from types import SimpleNamespace
from unittest.mock import Mock

import pytest
from pyspark.sql import functions as F

from payrisk import Book, Settings, Tables
from payrisk.settings import SourceNames
from payrisk.sources.jdbc import build_last_digit_predicates, read_database_table
from payrisk.sources.normalised import make_denormalising_reader
from payrisk.sources.schemas import SCHEMAS, SchemaError, conform_to_schema
from payrisk.sources.scratch import get_checkpoint_dir
from payrisk.sources.sheets import read_sheet, write_sheet
from tests.builders import collect_by_key, tables
from tests.compare import assert_same_rows

ACCOUNTS_HEADER = (
    "product,overall_limit,transactional_limit,account_status,bid,businessid,sheet_row"
)


def test_columns_are_selected_by_name_and_upcast(spark, tiny_dir):
    items = Tables.of(spark, tiny_dir)["order_items"]
    export_df = items.select(
        F.lit(1).alias("extra"), *reversed(items.columns)
    ).withColumns(
        {
            "quantity": F.col("quantity").cast("smallint"),
            "order_item_amount": F.col("order_item_amount").cast("decimal(12,2)"),
        }
    )
    assert_same_rows(conform_to_schema(export_df, "order_items"), items)


@pytest.mark.parametrize(
    ("table", "column", "replacement"),
    [
        ("order_items", "quantity", None),
        ("order_items", "quantity", "CAST(quantity AS BIGINT)"),
        ("order_items", "order_item_amount", "CAST(order_item_amount AS DOUBLE)"),
        (
            "order_items",
            "order_item_amount",
            "CAST(order_item_amount AS DECIMAL(18, 4))",
        ),
        ("promises", "recorded_at", "CAST(recorded_at AS TIMESTAMP_LTZ)"),
        ("businesses", "addresses", "array(named_struct('addresstype', 'SHIPPING'))"),
    ],
)
def test_missing_column_or_lossy_cast_is_rejected(spark, table, column, replacement):
    df = tables(spark)[table]
    export_df = (
        df.withColumn(column, F.expr(replacement)) if replacement else df.drop(column)
    )
    with pytest.raises(SchemaError, match=column):
        conform_to_schema(export_df, table)


# Synthetic values that CSV readers tend to alter: all short combinations of special characters, plus selected literals.
TRICKY_CELLS = [
    *(
        "".join(chars)
        for length in range(5)
        for chars in product('",\\\r\n \0a', repeat=length)
    ),
    *[
        None,
        "#x",
        "007",
        "NaN",
        "NA",
        "null",
        "sheet_row",
        "\ufeff\t",
        "\U0001f600",
        '"' * 9,
        "é,\n" * 400_000,
    ],
]


def test_csv_round_trip_preserves_cell_values(spark, tmp_path):
    columns = SCHEMAS["cheque_ledger"].names
    rows = [dict.fromkeys(columns[1:], cell) for cell in TRICKY_CELLS]
    ledger = tables(spark, cheque_ledger=rows)["cheque_ledger"]
    export_path = str(tmp_path / "cheques")
    write_sheet(
        ledger.select("remarks", F.lit("x").alias("extra"), *columns[:-1]).repartition(
            3
        ),
        export_path,
    )
    assert sorted(read_sheet(spark, export_path, "cheque_ledger").collect()) == sorted(
        ledger.fillna("").collect()
    )


@pytest.mark.parametrize("line_end", ["\n", "\r\n"])
@pytest.mark.parametrize("byte_order_mark", ["", "\ufeff"])
def test_spreadsheet_csv_export_is_discovered_and_parsed(
    spark, tmp_path, line_end, byte_order_mark
):
    lines = [
        "sheet_row,businessid,bid,account_status,transactional_limit,overall_limit,product",
        '1,B1,,ACTIVE,"5,000", 007,plain',
        '2,B2,,,,,"two\r\nlines"',
        "3,,,,,,",
    ]
    (tmp_path / "credit_accounts.csv").write_bytes(
        (byte_order_mark + line_end.join([*lines, ""])).encode()
    )
    assert Tables.of(spark, str(tmp_path))["credit_accounts"].collect() == [
        (1, "B1", "", "ACTIVE", "5,000", " 007", "plain"),
        (2, "B2", "", "", "", "", "two\r\nlines"),
        (3, "", "", "", "", "", ""),
    ]


def test_renamed_header_requires_mapping(spark, tmp_path):
    (tmp_path / "a.csv").write_text(
        ACCOUNTS_HEADER.replace("account_status", "Status") + "\n,,,ACTIVE,,B1,1\n"
    )
    with pytest.raises(SchemaError, match="account_status"):
        read_sheet(spark, str(tmp_path), "credit_accounts")
    mapped_df = read_sheet(
        spark, str(tmp_path), "credit_accounts", headers={"Status": "account_status"}
    )
    assert mapped_df.first().account_status == "ACTIVE"


def test_header_and_line_ending_are_detected_per_file(spark, tmp_path):
    reordered_header = ACCOUNTS_HEADER.replace(
        "bid,businessid", '"a,\nnote",businessid,bid'
    )
    (tmp_path / "a.csv").write_text(f"{ACCOUNTS_HEADER}\n,,,,OLD1,B1,1\n")
    (tmp_path / "b [copy].csv").write_bytes(
        f"\ufeff{reordered_header}\r\n,,,,x,B2,OLD2,2\r\n".encode()
    )
    (tmp_path / "c.csv.gz").write_bytes(
        gzip.compress(f"{ACCOUNTS_HEADER}\r\n,,,,OLD3,B3,3\r\n".encode())
    )
    (tmp_path / "empty.csv").touch()
    accounts = collect_by_key(
        read_sheet(spark, str(tmp_path), "credit_accounts"),
        "sheet_row",
        "businessid",
        "bid",
    )
    assert accounts == {1: ("B1", "OLD1"), 2: ("B2", "OLD2"), 3: ("B3", "OLD3")}

    (tmp_path / "d.csv").write_text(ACCOUNTS_HEADER.removeprefix("product,"))
    with pytest.raises(SchemaError, match="product in .*d.csv"):
        read_sheet(spark, str(tmp_path), "credit_accounts")


def test_source_table_and_column_names_can_be_mapped(spark, tmp_path):
    export_df = spark.sql(
        "SELECT 'B1' AS list_name, 'blacklist' AS kind, 'unrelated' AS businessid"
    )
    export_df.write.parquet(str(tmp_path / "flags.parquet"))
    column_mapping = {
        "exception_lists": {"list_name": "businessid", "kind": "list_name"}
    }
    settings = Settings.from_mapping(
        {"names": {"tables": {"flags": "exception_lists"}, "columns": column_mapping}}
    )
    assert Book.open(spark, str(tmp_path), settings).tables[
        "exception_lists"
    ].collect() == [("B1", "blacklist")]


def test_reader_denormalises_warehouse_tables(spark):
    denormalised = tables(
        spark,
        businesses=[{"businessid": "B1"}, {"businessid": "B2"}],
        item_attempts=[
            {"orderitem_id": 1, "reason_code": "short"},
            {"orderitem_id": 2, "reason_code": "new"},
        ],
    )
    values_clauses = {
        "addresses": "('B1', 'SHIPPING', 'L1'), ('B1', 'SHIPPING', 'L1') "
        "t(addressentityid, addresstype, addresslocality)",
        "whitelist": "('B1') t(businessid)",
        "blacklist": "('B2') t(businessid)",
        "limit_exceptions": "('B3') t(businessid)",
        "listings": "(1, 11), (2, 12), (3, 13), (4, 14) t(listing_id, sp_id)",
        "seller_products": "(11, 21), (12, 22), (13, 23) t(sp_id, product_id)",
        "products": "(21, 31), (22, 32) t(product_id, pvid)",
        "categories": "(31, true) t(pvid, distributed)",
        "reason_codes": "('short', true) t(reason_code, isfillrate)",
    }
    source = {
        name: spark.sql(f"SELECT * FROM VALUES {clause}")
        for name, clause in values_clauses.items()
    } | {
        "businesses": denormalised["businesses"].drop("addresses"),
        "item_attempts": denormalised["item_attempts"].drop("isfillrate"),
    }
    result = Tables(make_denormalising_reader(source.__getitem__))

    assert collect_by_key(result["businesses"], "businessid", "addresses") == {
        "B1": [("SHIPPING", "L1")],
        "B2": None,
    }
    exception_lists = collect_by_key(
        result["exception_lists"], "businessid", "list_name"
    )
    assert exception_lists == {
        "B1": "whitelist",
        "B2": "blacklist",
        "B3": "limit_exceptions",
    }
    assert collect_by_key(result["item_attempts"], "orderitem_id", "isfillrate") == {
        1: True,
        2: None,
    }
    assert sorted(result["listings"].collect()) == [
        (1, 11, 21, 31, True),
        (2, 12, 22, None, None),
        (3, 13, None, None, None),
        (4, None, None, None, None),
    ]


@pytest.mark.parametrize(
    ("table", "bounds", "split"),
    [
        ("order_items", (5, 900), ("order_item_id", "5", "900")),
        (
            "store_visits",
            (date(2016, 6, 1), date(2017, 1, 2)),
            ("attempt_date", "2016-06-01", "2017-01-02"),
        ),
        ("order_items", (None, None), (None, None, None)),
        ("listings", None, (None, None, None)),
    ],
)
def test_jdbc_reads_of_large_tables_are_range_partitioned(table, bounds, split):
    session = Mock()
    session.read.jdbc.return_value.first.return_value = bounds
    read_database_table(
        session, {"url": "jdbc:example:warehouse", "numPartitions": 4}, table
    )

    jdbc_call = session.read.jdbc.call_args
    options = jdbc_call.kwargs["properties"]
    assert (*jdbc_call.args, options["numPartitions"]) == (
        "jdbc:example:warehouse",
        table,
        "4",
    )
    assert (
        tuple(map(options.get, ("partitionColumn", "lowerBound", "upperBound")))
        == split
    )


def test_jdbc_queries_use_source_table_and_column_names(spark):
    session = Mock()
    session.read.jdbc.side_effect = [
        spark.sql("SELECT 5, 900"),
        spark.range(1).toDF("line_no"),
    ]
    names = SourceNames(
        {"sales.lines": "order_items"}, {"order_items": {"line_no": "order_item_id"}}
    )
    assert read_database_table(
        session, {"url": "jdbc:example:warehouse"}, "order_items", names
    ).columns == ["order_item_id"]
    bounds_call, scan_call = session.read.jdbc.call_args_list
    assert "MAX(line_no) AS highest FROM sales.lines" in bounds_call.args[1]
    assert (scan_call.args[1], scan_call.kwargs["properties"]["partitionColumn"]) == (
        "sales.lines",
        "line_no",
    )


@pytest.mark.parametrize(("allowed", "scans"), [(1, 1), (4, 4), (16, 10)])
def test_each_string_id_matches_exactly_one_partition_predicate(spark, allowed, scans):
    ids = spark.createDataFrame(
        [(None,), ("",), ("B",), ("B1 ",), *((f"B{n}",) for n in range(12))],
        "id string",
    )
    predicate_results = ids.selectExpr(
        *build_last_digit_predicates("id", allowed)
    ).collect()
    assert all(len(row) == scans and row.count(True) == 1 for row in predicate_results)


def test_cluster_requires_explicit_checkpoint_dir():
    context = Mock(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_checkpoint_dir(SimpleNamespace(sparkContext=context, conf={}))
    configured_session = SimpleNamespace(
        sparkContext=context, conf={"spark.checkpoint.dir": "/shared/work/"}
    )
    assert get_checkpoint_dir(configured_session) == "/shared/work"
