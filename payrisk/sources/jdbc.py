"""Read warehouse tables from a database over JDBC.

Only plain table scans are sent to the database. Joins and aggregation happen in Spark.
"""

from __future__ import annotations

import string
from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession

from payrisk.settings import SourceNames
from payrisk.sources.tables import apply_column_mapping

# Tables whose reads are range-partitioned on a numeric or date column.
RANGE_COLUMNS = {
    "order_items": "order_item_id",
    "item_attempts": "orderitem_id",
    "promises": "promised_entity_id",
    "store_visits": "attempt_date",
}
# Tables with only a string id, whose reads are partitioned by the id's last digit.
TEXT_ID_COLUMNS = {
    "businesses": "businessid",
    "buyers": "customerid",
    "addresses": "addressentityid",
}

_DEFAULT_OPTIONS = {
    "numPartitions": "16",
    "fetchsize": "10000",
    "preferTimestampNTZ": "true",
}


def read_database_table(
    spark: SparkSession,
    connection: Mapping[str, object],
    table: str,
    names: SourceNames = SourceNames(),
) -> DataFrame:
    """Read a warehouse table by its source name and rename its columns to the declared names.

    ``connection`` holds Spark's JDBC options: ``url`` is required, and ``numPartitions`` sets the read
    parallelism. The JDBC driver must be on the cluster's classpath.
    """
    options = _DEFAULT_OPTIONS | {
        name: str(value) for name, value in connection.items()
    }
    url = options.pop("url")
    source_table = names.table(table)
    partition_kwargs = {}
    if table in TEXT_ID_COLUMNS:
        partition_kwargs["predicates"] = build_last_digit_predicates(
            names.column(table, TEXT_ID_COLUMNS[table]), int(options["numPartitions"])
        )
    elif table in RANGE_COLUMNS:
        column = names.column(table, RANGE_COLUMNS[table])
        bounds_query = f"(SELECT MIN({column}) AS lowest, MAX({column}) AS highest FROM {source_table}) bounds"
        lower_bound, upper_bound = spark.read.jdbc(
            url, bounds_query, properties=options
        ).first()
        if lower_bound is not None:
            options |= {
                "partitionColumn": column,
                "lowerBound": str(lower_bound),
                "upperBound": str(upper_bound),
            }
    return apply_column_mapping(
        spark.read.jdbc(url, source_table, properties=options, **partition_kwargs),
        table,
        names,
    )


def build_last_digit_predicates(column: str, num_partitions: int = 10) -> list[str]:
    """Build up to ``num_partitions`` SQL predicates (capped at ten) such that each row matches exactly one."""
    digit_groups = (
        string.digits[offset::num_partitions]
        for offset in range(1, min(num_partitions, 10))
    )
    predicates = [
        " OR ".join(f"{column} LIKE '%{digit}'" for digit in digits)
        for digits in digit_groups
    ]
    return [
        *predicates,
        f"{column} IS NULL OR NOT ({' OR '.join(predicates) or '1 = 0'})",
    ]
