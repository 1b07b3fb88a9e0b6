"""Tests for the corpus queries and pipeline on sample, synthetic and empty tables."""

import zlib
from concurrent.futures import ThreadPoolExecutor
from pathlib import Path

import duckdb
import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from payrisk.llm import definitions, queries
from tests.builders import collect_by_key
from tests.compare import assert_same_table
from tests.llm.corpora import EDGE_CASE_TEXTS, generate_text
from tests.llm.test_token_files import encode_with_reference_tokenizer

TABLES = ("documents", "labels", "benchmark", "pages")
EXACT_SQL_BY_QUERY = {
    queries.quality_verdicts: definitions.TEXT_STATISTICS_SQL,
    queries.archived_pages: definitions.ARCHIVED_PAGES_SQL,
    queries.contamination_report: definitions.CONTAMINATION_SQL,
    queries.license_report: definitions.LICENSE_NAMES_SQL,
}
OTHER_QUERIES = [
    queries.toxicity_scores,
    queries.token_file_contents,
    queries.surrogate_texts,
    queries.language_predictions,
    queries.packed_sequences,
    queries.duplicate_classes,
    corpus_pipeline.run,
]
PASSAGE = generate_text("passage", 20)
# Synthetic documents; each of the first seven targets a specific stage.
PLANTED_TEXTS = [
    f"{generate_text(0)} you stupid idiot",
    generate_text(0),
    f"{generate_text(0)} nearly",
    f"{generate_text(3)} {PASSAGE}",
    f"{generate_text(4, 600)} {PASSAGE}.",
    f"{generate_text(5)} write to jo@example.com",
    "MIT license, GNU General Public License",
    *EDGE_CASE_TEXTS,
]


def write_corpus(output_dir, schema_dir, **rows_by_table):
    for table in TABLES:
        schema = pq.read_schema(Path(schema_dir, f"{table}.parquet"))
        pq.write_table(
            pa.Table.from_pylist(rows_by_table.get(table, []), schema),
            output_dir / f"{table}.parquet",
        )
    return str(output_dir)


@pytest.fixture(scope="module")
def planted_dir(tmp_path_factory, tiny_dir):
    return write_corpus(
        tmp_path_factory.mktemp("planted"),
        tiny_dir,
        documents=[
            {"doc_id": doc_id, "text": text}
            for doc_id, text in enumerate(PLANTED_TEXTS)
        ],
        pages=[
            {"page_id": page_id, "html": text}
            for page_id, text in enumerate(PLANTED_TEXTS * 2)
        ],
        benchmark=[
            {"item_id": item_id, "text": text}
            for item_id, text in [(10, PASSAGE), (9, PASSAGE), (1, None)]
        ],
    )


@pytest.mark.parametrize("tables", ["sample_dir", "planted_dir"])
@pytest.mark.parametrize("query", EXACT_SQL_BY_QUERY)
def test_exact_queries_match_reference_sql(spark, request, query, tables):
    data_dir = request.getfixturevalue(tables)
    with duckdb.connect() as conn:
        for table in TABLES:
            conn.read_parquet(f"{data_dir}/{table}.parquet").create_view(table)
        expected = pa.table(conn.sql(EXACT_SQL_BY_QUERY[query]))
    assert_same_table(
        query(spark, data_dir).toArrow().select(range(expected.num_columns)), expected
    )


def test_all_queries_return_no_rows_for_empty_tables(spark, tiny_dir, tmp_path):
    data_dir = write_corpus(tmp_path, tiny_dir)
    with ThreadPoolExecutor(4) as pool:
        assert not any(
            pool.map(
                lambda query: query(spark, data_dir).collect(),
                [*EXACT_SQL_BY_QUERY, *OTHER_QUERIES],
            )
        )


def test_toxicity_and_language_accuracy_on_held_out_documents(spark, sample_dir):
    labels_df = queries.read_table(spark, sample_dir, "labels")
    labelled_df = queries.toxicity_scores(spark, sample_dir).join(labels_df, "doc_id")
    positive_rates = collect_by_key(
        labelled_df.filter("held_out").groupBy("toxic").avg("predicted"),
        "toxic",
        "avg(predicted)",
    )
    assert positive_rates[1] >= 0.85 and positive_rates[0] <= 0.02

    docs = queries.read_table(spark, sample_dir, "documents")
    held_out = (
        queries.language_predictions(spark, sample_dir)
        .filter("held_out")
        .join(docs, "doc_id")
        .collect()
    )
    assert {zlib.crc32(str(row.doc_id).encode()) % 4 for row in held_out} == {2}
    assert np.mean([row.lang_pred == row.lang for row in held_out]) >= 0.98


def test_token_checksums_match_reference_tokenizer(spark, tiny_dir):
    texts = (
        pq.read_table(f"{tiny_dir}/documents.parquet")
        .sort_by("doc_id")["text"]
        .to_pylist()
    )
    actual = (
        queries.token_file_contents(spark, tiny_dir)
        .orderBy("start")
        .select("n_tokens", "ids_crc32")
        .collect()
    )
    assert actual == [
        (len(ids), zlib.crc32(np.array(ids, "<u4")))
        for ids in encode_with_reference_tokenizer(texts, 2)
    ]


def test_sample_packs_into_near_minimum_sequence_count(spark, sample_dir):
    packed_df = queries.packed_sequences(spark, sample_dir)
    n_sequences, lower_bound = packed_df.agg(
        F.count_distinct("sequence_id"), F.sum("length") / 4096
    ).first()
    assert lower_bound <= n_sequences <= lower_bound + 2


def test_each_pipeline_stage_consumes_previous_stage_output(
    spark, planted_dir, tmp_path
):
    packed_df = corpus_pipeline.run(spark, planted_dir, tmp_path)
    before = dict(enumerate(PLANTED_TEXTS))
    dropped_ids = []
    for stage_name, _ in corpus_pipeline.STAGES[:-1]:
        stage_df = spark.read.parquet(str(tmp_path / stage_name))
        assert (
            stage_df.dtypes
            == queries.read_table(spark, planted_dir, "documents").dtypes
        )
        after = collect_by_key(stage_df, "doc_id", "text")
        before, dropped_ids = after, [*dropped_ids, before.keys() - after.keys()]

    assert dropped_ids == [{0}, {2, PLANTED_TEXTS.index("")}, {3}, set()]
    assert {
        doc_id for doc_id, text in after.items() if text != PLANTED_TEXTS[doc_id]
    } == {4, 5}
    assert after[4] == f"{generate_text(4, 600)} ." and "jo@example.com" not in after[5]
    assert stage_df.filter("n_chars IS DISTINCT FROM length(text)").isEmpty()
    lengths = collect_by_key(
        packed_df.groupBy("doc_id").sum("length"), "doc_id", "sum(length)"
    )
    assert lengths == dict(
        zip(after, map(len, encode_with_reference_tokenizer(after.values(), 1)))
    )
