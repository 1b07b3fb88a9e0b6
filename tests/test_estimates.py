"""Tests comparing sketch-based estimates with exact results."""

from bisect import bisect_left, bisect_right
from datetime import date, timedelta

import pytest
from pyspark.sql import functions as F

from payrisk.operators import trends, visits
from payrisk.plans.policy import cheque_amount_quantiles
from payrisk.plans.risk import active_payers_estimate
from payrisk.sql_definitions import inline_dependencies
from tests.builders import collect_by_key
from tests.compare import run_sql

ALL_AMOUNTS_SQL = """-- uses: cheque_ledger_clean, business_exclusions
SELECT businesstype, date_trunc('month', date)::DATE AS cheque_month, list(amount ORDER BY amount) AS amounts
FROM cheque_ledger_clean JOIN business_exclusions USING (bid)
WHERE date IS NOT NULL AND amount IS NOT NULL
GROUP BY ALL
"""
EXACT_PAYERS_SQL = """
SELECT day, count(*) AS visits, count(DISTINCT store_id) AS visited,
       count(DISTINCT store_id) FILTER (cheque IS NOT NULL) AS paid
FROM (SELECT DISTINCT attempt_date AS day FROM store_visits WHERE store_id IS NOT NULL)
JOIN store_visits ON attempt_date BETWEEN day - 29 AND day AND store_id IS NOT NULL
GROUP BY day
"""
ALL_TABLES = pytest.mark.parametrize(
    "tables", ["sample_dir", "awkward_dir", "empty_dir"]
)


def assert_near_quantiles(row, sorted_amounts):
    assert row.cheques == len(sorted_amounts)
    assert row.p50 <= row.p90 <= row.p99
    for name, quantile in trends.QUANTILES.items():
        min_rank = bisect_left(sorted_amounts, row[name]) + 1
        max_rank = bisect_right(sorted_amounts, row[name])
        rank_tolerance = 0.005 * len(sorted_amounts) + 1
        assert min_rank <= max_rank, f"{row[name]} is not an amount of the group"
        assert (
            min_rank - rank_tolerance
            <= quantile * len(sorted_amounts)
            <= max_rank + rank_tolerance
        )


def assert_near_count(estimate, exact):
    assert abs(estimate - exact) <= (max(0.05 * exact, 3) if exact else 0)


@ALL_TABLES
def test_amount_quantiles_are_within_tolerance(spark, request, tables):
    data_dir = request.getfixturevalue(tables)
    groups = run_sql(inline_dependencies(ALL_AMOUNTS_SQL), data_dir).to_pylist()
    amounts_by_group = {
        (group["businesstype"], group["cheque_month"]): group["amounts"]
        for group in groups
    }
    rows = cheque_amount_quantiles(spark, data_dir).collect()
    assert len(rows) == len(amounts_by_group)
    for row in rows:
        assert_near_quantiles(row, amounts_by_group[row.businesstype, row.cheque_month])


@pytest.mark.parametrize(
    "smallest", ["0.01", "9999999990000000.01", "-9999999999999999.99"]
)
def test_amount_quantiles_when_group_exceeds_sketch_capacity(spark, smallest):
    amount_col = F.expr(
        f"CAST({smallest} + id * id % 1000003 / 100.0 AS DECIMAL(18, 2))"
    )
    cheques_df = spark.range(60_000, numPartitions=5).select(
        F.lit("B1").alias("bid"),
        F.lit(date(2017, 6, 9)).alias("date"),
        amount_col.alias("amount"),
    )
    shops_df = spark.createDataFrame([("B1", None)], "bid string, businesstype string")
    (row,) = trends.estimate_amount_quantiles(cheques_df, shops_df).collect()
    assert_near_quantiles(
        row, sorted(cheque.amount for cheque in cheques_df.select("amount").collect())
    )


@ALL_TABLES
def test_active_payer_estimates_are_within_tolerance(spark, request, tables):
    data_dir = request.getfixturevalue(tables)
    result_df = active_payers_estimate(spark, data_dir)
    estimates = collect_by_key(
        result_df, "attempt_date", "visits", "visited_shops", "cheque_shops"
    )
    exact_rows = run_sql(EXACT_PAYERS_SQL, data_dir).to_pylist()
    assert len(estimates) == len(exact_rows)
    for expected in exact_rows:
        visit_count, visited_shops, cheque_shops = estimates[expected["day"]]
        assert visit_count == expected["visits"]
        assert_near_count(visited_shops, expected["visited"])
        assert_near_count(cheque_shops, expected["paid"])


def test_active_payer_estimates_when_cardinality_exceeds_sketch_exact_range(spark):
    start_date = date(2017, 1, 1)
    shops_per_day = 5_000
    visits_df = spark.range(40 * shops_per_day).select(
        F.col("id").cast("string").alias("store_id"),
        F.date_add(F.lit(start_date), (F.col("id") % 40).cast("int")).alias(
            "attempt_date"
        ),
        F.lit(None).cast("string").alias("cheque"),
    )
    estimates = collect_by_key(
        visits.estimate_active_payers(visits_df, 30),
        "attempt_date",
        "visited_shops",
        "cheque_shops",
    )
    for day in range(40):
        visited_shops, cheque_shops = estimates[start_date + timedelta(days=day)]
        assert_near_count(visited_shops, min(day + 1, 30) * shops_per_day)
        assert cheque_shops == 0
