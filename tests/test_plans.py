"""Tests for the query plan properties that determine performance on large and skewed data."""

import re
from collections import Counter
from pathlib import Path
from unittest.mock import Mock

import pytest
from pyspark.sql import functions as F

from payrisk import Book, Tables
from payrisk.catalog import entry_points
from payrisk.operators import ordering, orders, salting
from payrisk.operators.id_filters import build_id_prefilter
from payrisk.operators.joins import lookup_join
from payrisk.sources import sizing
from payrisk.sources.tables import table_path
from payrisk.sql_definitions import get_definition_sql
from tests.builders import collect_by_key
from tests.compare import assert_matches_sql
from tests.sessions import LARGE_DATA_CONF, configured

QUERIES = entry_points()


@pytest.fixture
def plan(capsys):
    def get_formatted_plan(df):
        df.explain("formatted")
        return capsys.readouterr().out

    return get_formatted_plan


def scans(plan_text):
    return Counter(re.findall(r"Location: .*/(\w+)\.parquet", plan_text))


def test_limits_job_avoids_redundant_scans_and_prunes_columns(spark, tiny_dir, plan):
    plan_text = plan(Book.open(spark, tiny_dir).limits)
    assert {
        table for table, scan_count in scans(plan_text).items() if scan_count > 1
    } == {"businesses"}
    assert not re.search(
        "remarks|addresses|phonenumber|net_collection_amount", plan_text
    )
    assert "Expand" not in plan_text


def test_credit_decisions_do_not_scan_orders(spark, tiny_dir, plan):
    plan_text = plan(
        Book.open(spark, tiny_dir).limits.select("bid", "deliver", "credit_limit_today")
    )
    assert "order_items" not in scans(plan_text) and "credit_ledger" in scans(plan_text)


def test_run_date_filters_are_pushed_down(spark, tiny_dir, plan):
    book = Book.open(spark, tiny_dir)
    assert "GreaterThanOrEqual(updated_promise_time,2017-11-28" in plan(book.deliveries)
    assert "GreaterThanOrEqual(order_item_id," in plan(book.deliveries)
    assert "EqualTo(report_date,2017-11-28)" in plan(book.legacy_report)


def test_order_lines_are_filtered_before_first_shuffle(spark, tiny_dir, plan):
    plan_text = plan(Book.open(spark, tiny_dir).due_lines())
    assert re.search(
        r"Location: .*/order_items.parquet.*\n.*\n.*\n\n\(\d+\) Filter\n.*\nCondition : .*getbit",
        plan_text,
    )


@pytest.mark.parametrize("spacing", [1, 1_000_003])
def test_id_prefilter_stays_selective_when_oldest_line_is_due(spark, spacing):
    lines = spark.range(2_000_000).select(
        F.col("id").alias("age"), (F.col("id") * spacing - 7).alias("line")
    )
    is_due = (F.col("age") >= 1_900_000) & (F.col("age") % 10 == 0)

    def count_prefiltered_rows(predicate):
        filtered_df = lines.filter(
            build_id_prefilter(lines.filter(predicate).select("line"), "line")
        )
        return filtered_df.agg(F.count_if(predicate), F.count("*")).first()

    baseline = count_prefiltered_rows(is_due)
    with_old_promise = count_prefiltered_rows(is_due | (F.col("age") == 0))
    assert (baseline[0], with_old_promise[0]) == (10_000, 10_001)
    assert baseline[1] <= with_old_promise[1] <= 100_000


def test_lost_cheque_impact_scans_each_ledger_once(spark, tiny_dir, plan):
    scan_counts = scans(plan(QUERIES["lost_cheque_impact"](spark, tiny_dir)))
    assert (scan_counts["cheque_ledger"], scan_counts["credit_ledger"]) == (1, 1)


def test_bounce_reasons_are_aggregated_before_regex_matching(spark, tiny_dir, plan):
    plan_text = plan(QUERIES["frequent_unmatched_reasons"](spark, tiny_dir))
    assert plan_text.index("partial_count") < plan_text.index("RLIKE")


@pytest.mark.parametrize(
    "name",
    [
        "call_list",
        "change_reason_counts",
        "policy_threshold_sweep",
        "cheque_limit_backtest",
        "rolling_reattempt_rate",
        "daily_credit_balance",
        "top_exposures_by_locality",
        "visits_during_open_bounce",
        "visit_ledger_match",
        "frequent_unmatched_reasons",
        "trust_factors",
        "credit_item_release",
    ],
)
def test_query_plan_does_not_assume_small_input(spark, awkward_dir, plan, name):
    with configured(spark, LARGE_DATA_CONF):
        result = QUERIES[name](spark, awkward_dir)
        plan_text = plan(result)
        assert not re.search("Broadcast|CartesianProduct|Python", plan_text)
        assert not re.search(
            r"windowspecdefinition\((\S+ (ASC|DESC)|specifiedwindowframe)", plan_text
        )
        assert_matches_sql(result, get_definition_sql(name), awkward_dir)


def test_lookup_join_splits_skewed_partition_between_aggregations(spark, plan):
    df = spark.range(300_000, numPartitions=8).select(
        F.when(F.col("id") % 3 == 0, -1).otherwise(F.col("id") % 5000).alias("bid"),
        F.xxhash64("id").alias("value"),
    )
    scaled_down_conf = {
        "spark.sql.shuffle.partitions": "32",
        "spark.sql.adaptive.forceOptimizeSkewedJoin": "false",
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "64k",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "64k",
    }
    with configured(spark, LARGE_DATA_CONF | scaled_down_conf):
        max_df = df.groupBy("bid").agg(F.max("value").alias("largest"))
        counts_df = (
            lookup_join(df, max_df, ["bid"])
            .groupBy("bid")
            .agg(F.count_if(F.col("value") < F.col("largest")))
        )
        assert dict(counts_df.collect())[-1] == 99_999
        assert "skew=true" in plan(counts_df)


def test_salting_distributes_duplicate_rows_and_null_keys(spark):
    key = F.when(F.col("id") % 3 == 0, -1).when(F.col("id") % 3 == 1, F.col("id"))
    df = spark.range(6 * salting.HOT_ROWS, numPartitions=16).select(key.alias("key"))
    lookup_df = spark.createDataFrame(
        [(-1, "a"), (-1, "b"), (1, "c"), (None, "d")], "key long, value string"
    )
    hot_keys = salting.find_hot_keys(df, "key")["key"]
    assert set(hot_keys) == {-1, None}

    with configured(spark, LARGE_DATA_CONF):
        joined = salting.salted_join(df, lookup_df, "key", hot_keys, "left").withColumn(
            "task", F.spark_partition_id()
        )
        stats = joined.groupBy("value").agg(
            F.count("*").alias("rows"), (F.count_distinct("task") > 4).alias("wide")
        )
        hot_key_rows = 2 * salting.HOT_ROWS
        expected = {
            "a": (hot_key_rows, True),
            "b": (hot_key_rows, True),
            "c": (1, False),
            None: (2 * hot_key_rows - 1, True),
        }
        assert collect_by_key(stats, "value", "rows", "wide") == expected


def test_attempts_for_skewed_order_line_are_distributed_across_partitions(spark):
    hot_key_rows = 2 * salting.HOT_ROWS
    attempts = spark.range(3 * hot_key_rows, numPartitions=16).selectExpr(
        "if(id % 3 = 0, 0, id) AS orderitem_id",
        *(
            f"0 AS {name}"
            for name in (
                "attempt_date",
                "reattempt_quantity",
                "return_quantity",
                "isfillrate",
            )
        ),
    )
    with configured(spark, LARGE_DATA_CONF):
        joined = orders.with_attempts(spark.range(4).toDF("order_item_id"), attempts)
        counts_df = joined.groupBy(
            "order_item_id", "attempted", F.spark_partition_id()
        ).count()
        stats = counts_df.groupBy("order_item_id", "attempted").agg(
            F.sum("count"), F.max("count") <= hot_key_rows / 3
        )
        assert sorted(stats.collect()) == [
            (0, True, hot_key_rows, True),
            (1, True, 1, True),
            (2, True, 1, True),
            (3, False, 1, True),
        ]


def test_salting_preserves_order_item_facts(spark, awkward_dir, plan, monkeypatch):
    monkeypatch.setattr(salting, "HOT_ROWS", 2)
    source = Tables.of(spark, awkward_dir)
    repartitioned = source.replacing(
        **{
            table: source[table].repartition(5)
            for table in ("order_items", "item_attempts")
        }
    )
    with configured(spark, LARGE_DATA_CONF):
        facts = QUERIES["order_item_facts"](spark, repartitioned)
        assert "_salt" in plan(facts)
        assert_matches_sql(facts, get_definition_sql("order_item_facts"), awkward_dir)


def test_prefix_sum_splits_large_group_into_range_blocks(spark):
    df = spark.range(3000).withColumn("group", F.greatest(F.col("id") - 2990, F.lit(0)))
    with configured(spark, LARGE_DATA_CONF):
        blocks = ordering.with_range_blocks(df, "group", ["id"])
        assert blocks.filter("group = 0").select(ordering.BLOCK).distinct().count() == 8
        totals = collect_by_key(
            ordering.with_exclusive_prefix_sum(
                blocks, "group", ["id"], F.col("id"), "total"
            ),
            "id",
            "total",
        )
    assert totals == {
        row_id: sum(range(row_id)) if row_id <= 2990 else 0 for row_id in range(3000)
    }


def test_bucketing_by_order_item_id_avoids_shuffle_on_join_key(spark, tiny_dir, plan):
    source = Tables.of(spark, tiny_dir)
    bucket_keys = {"order_items": "order_item_id", "item_attempts": "orderitem_id"}
    for table, key in bucket_keys.items():
        source[table].write.bucketBy(8, key).saveAsTable(f"bucketed_{table}")
    bucketed = source.replacing(
        **{table: spark.table(f"bucketed_{table}") for table in bucket_keys}
    )

    shuffle_pattern = r"hashpartitioning\(order_?item_id"
    assert re.search(shuffle_pattern, plan(Book(source).order_history))
    assert not re.search(shuffle_pattern, plan(Book(bucketed).order_history))


def test_partition_size_stays_bounded_as_order_lines_grow(
    spark, tiny_dir, sample_dir, monkeypatch
):
    monkeypatch.setattr(sizing, "BYTES_PER_TASK", 6_000)

    def get_max_lines_per_partition(data_dir):
        counts_df = (
            Book.open(spark, data_dir)
            .line_outcomes.groupBy(F.spark_partition_id())
            .agg(F.sum("weight"))
        )
        return max(line_count for _, line_count in counts_df.collect())

    assert get_max_lines_per_partition(sample_dir) < 2 * get_max_lines_per_partition(
        tiny_dir
    )


def test_task_count_scales_with_table_size_unless_bucketed(
    spark, tmp_path, monkeypatch
):
    df = spark.range(100).withColumn("day", F.col("id") % 2)
    table_dir = tmp_path / "50% of lines"
    df.write.parquet(str(table_dir), partitionBy="day")
    df.write.bucketBy(2, "id").saveAsTable("bucketed_numbers")
    parquet_df = spark.read.parquet(str(table_dir))
    assert sizing.estimate_num_tasks(parquet_df) is None

    monkeypatch.setattr(sizing, "BYTES_PER_TASK", 1)
    size_bytes = sum(path.stat().st_size for path in table_dir.rglob("*.parquet"))
    assert sizing.estimate_num_tasks(parquet_df) == size_bytes
    with configured(spark, {"spark.sql.shuffle.partitions": str(size_bytes)}):
        assert sizing.estimate_num_tasks(parquet_df) == size_bytes + 1
    assert (
        sizing.estimate_num_tasks(df) is None
        and sizing.estimate_num_tasks(spark.table("bucketed_numbers")) is None
    )


@pytest.mark.parametrize(
    "name",
    [
        "delivery_quality",
        "trust_factors",
        "cheque_limits_v1",
        "policy_switch_impact",
        "policy_threshold_sweep",
        "snapshot_align",
        "change_reason_counts",
        "cheque_change_v0",
        "cheque_change_v1",
        "cheque_eligibility_v1",
        "credit_change",
        "lost_cheque_usage",
        "cohort_semi_join",
    ],
)
def test_large_order_history_increases_join_parallelism(
    spark, awkward_dir, monkeypatch, name
):
    outcomes_spy = Mock(wraps=orders.line_outcomes)
    monkeypatch.setattr(orders, "line_outcomes", outcomes_spy)
    monkeypatch.setattr(
        sizing,
        "BYTES_PER_TASK",
        Path(table_path(awkward_dir, "order_items")).stat().st_size // 9,
    )
    assert_matches_sql(
        QUERIES[name](spark, awkward_dir), get_definition_sql(name), awkward_dir
    )
    assert outcomes_spy.called and all(
        call.args[2] > 8 for call in outcomes_spy.call_args_list
    )


@pytest.mark.parametrize("name", ["trust_score", "shop_payment_segments"])
def test_order_join_parallelism_does_not_affect_ratings(
    spark, tiny_dir, monkeypatch, name
):
    expected = sorted(QUERIES[name](spark, tiny_dir).collect())
    outcomes_spy = Mock(wraps=orders.line_outcomes)
    monkeypatch.setattr(orders, "line_outcomes", outcomes_spy)
    monkeypatch.setattr(sizing, "BYTES_PER_TASK", 4_000)
    assert sorted(QUERIES[name](spark, tiny_dir).collect()) == expected
    assert outcomes_spy.called and all(
        call.args[2] > 8 for call in outcomes_spy.call_args_list
    )
