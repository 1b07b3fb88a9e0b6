"""Tests for atomic writes to stored tables."""

import random
import re
from datetime import date
from pathlib import Path

import pytest
from pyspark.sql import functions as F

from payrisk.functions.labels import format_date_label
from payrisk.sources.archive import ReportArchive, format_dated_name
from payrisk.sources.keyed import KeyedTable, partition_by_month
from payrisk.sources.store import MissingTableError, TableStore
from tests.builders import collect_by_key


@pytest.fixture
def store(spark, tmp_path):
    return TableStore(spark, str(tmp_path / "report"))


def ids(df):
    return sorted(row.id for row in df.collect())


def test_replace_fully_overwrites_only_target_table(spark, store):
    first_version = store.replace({"kept": spark.range(2), "replaced": spark.range(5)})
    store.replace({"replaced": spark.range(0).withColumn("new column", F.lit("x"))})

    assert ids(store.read("kept")) == [0, 1]
    assert (ids(store.read("replaced")), store.read("replaced").columns) == (
        [],
        ["id", "new column"],
    )
    assert ids(first_version.read("replaced")) == [0, 1, 2, 3, 4]


def test_failed_write_raises_and_commits_nothing(spark, store):
    store.replace({"a": spark.range(1)})
    with pytest.raises(Exception, match="disk on fire"):
        store.replace(
            {
                "a": spark.range(9),
                "b": spark.range(1).filter(F.raise_error("disk on fire").isNull()),
            }
        )
    assert (store.current().tables, ids(store.read("a"))) == (["a"], [0])

    store.replace({"a": spark.range(2)})
    assert ids(TableStore(spark, store.path).read("a")) == [0, 1]


def test_superseded_folders_lists_only_unreferenced_folders(spark, store):
    first_version = store.replace({"kept": spark.range(1), "replaced": spark.range(1)})
    with store.change() as draft:
        draft.replace("replaced", spark.range(2))
        draft.append("kept", spark.range(2))
    (superseded,) = store.superseded_folders()
    assert all(
        superseded in file for file in first_version.read("replaced").inputFiles()
    )


def test_later_commit_fails_on_concurrent_write(spark, store):
    with pytest.raises(FileExistsError), store.change() as draft:
        draft.replace("a", spark.range(1))
        TableStore(spark, store.path).replace({"a": spark.range(2)})
    assert ids(store.read("a")) == [0, 1]


def test_unknown_or_invalid_table_name_is_rejected(spark, store):
    with pytest.raises(MissingTableError):
        store.read("absent")
    with pytest.raises(ValueError, match="letters"):
        store.replace({"../elsewhere": spark.range(1)})


def test_upserts_match_dict_semantics(spark, store):
    table = KeyedTable("t", ("key",), lambda: F.ascii("key") % 3)
    rng, expected = random.Random(3), {}
    for batch_id in range(8):
        keys = rng.sample([None, "", *"abcdef"], rng.randrange(6))
        rows = [(key, batch_id, rng.choice([True, False, None])) for key in keys]
        with store.change(position=batch_id) as draft:
            table.upsert(
                draft,
                spark.createDataFrame(rows, "key string, value int, gone boolean"),
                remove_if="gone",
            )

        upserted = {key: value for key, value, is_deleted in rows if not is_deleted}
        expected = {
            key: value for key, value in expected.items() if key not in keys
        } | upserted
        assert collect_by_key(store.read("t"), "key", "value") == expected
    assert store.current().has_reached(7) and not store.current().has_reached(8)


def test_batch_with_late_row_rewrites_only_affected_partitions(spark, store, capsys):
    table = KeyedTable("days", ("day",), partition_by_month("day"))
    year_df = spark.range(365).select(
        F.date_add(F.lit(date(2017, 1, 1)), F.col("id").cast("int")).alias("day")
    )
    batch_df = year_df.filter(F.col("day").isin(date(2017, 12, 31), date(2017, 2, 3)))

    def accumulate_and_list_files(days_df):
        with store.change() as draft:
            table.accumulate(
                draft, days_df.withColumn("n", F.lit(1)), F.sum("n").alias("n")
            )
        return set(store.read("days").inputFiles())

    files_before = accumulate_and_list_files(year_df)
    files_after = accumulate_and_list_files(batch_df)
    rewritten_df = spark.read.parquet(*(files_after - files_before))
    assert {month for (month,) in rewritten_df.select(F.month("day")).collect()} == {
        2,
        12,
    }
    assert collect_by_key(store.read("days").groupBy("n").count(), "n", "count") == {
        1: 363,
        2: 2,
    }
    assert store.superseded_folders() == sorted(
        str(Path(file.removeprefix("file:")).parent)
        for file in files_before - files_after
    )
    store.read("days").explain()
    assert not re.search("Window|Join|Exchange", capsys.readouterr().out)


def test_unpartitioned_table_rejects_upsert_but_allows_append(spark, store):
    store.replace({"t": spark.range(3)})
    with pytest.raises(ValueError, match="no partitions"), store.change() as draft:
        KeyedTable("t", ("id",), lambda: F.col("id")).upsert(draft, spark.range(1))
    with store.change() as draft:
        draft.append("t", spark.range(1))
    assert ids(store.read("t")) == [0, 0, 1, 2]


def test_report_is_found_with_or_without_date_padding(spark, tmp_path):
    report_date = date(2017, 11, 7)
    other_date = date(2017, 11, 14)
    unpadded_archive = ReportArchive(spark, tmp_path, "production", padded=False)
    unpadded_archive.report(report_date).replace({"t": spark.range(1)})
    unpadded_archive.report(other_date).replace({"t": spark.range(5)})

    archive = ReportArchive(spark, tmp_path, "production")
    report_df = archive.scan(report_date, "t")
    assert report_df.collect() == [("production", "Nov_7_2017", report_date, 0)]
    assert all("/Nov_7_2017/" in path for path in report_df.inputFiles())
    assert archive.report(report_date).path == unpadded_archive.report(report_date).path
    with pytest.raises(MissingTableError):
        ReportArchive(spark, tmp_path, "staging").scan(report_date, "t")


@pytest.mark.parametrize("padded", [True, False])
def test_folder_names_match_report_date_labels(spark, padded):
    days = [date(2017, month, month) for month in range(1, 13)]
    labels = (
        spark.range(1)
        .select(*(format_date_label(F.lit(day), padded) for day in days))
        .first()
    )
    assert list(labels) == [format_dated_name(day, padded) for day in days]
