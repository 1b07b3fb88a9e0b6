"""Test how all operators handle null IDs, duplicate rows, invalid text and column name conflicts."""

import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from payrisk.llm.decontamination import decontaminate, find_contamination
from payrisk.llm.language import fit_language_model, identify_language
from payrisk.llm.lexicon import Lexicon, learn_lexicon
from payrisk.llm.licenses import scan_licenses
from payrisk.llm.near_duplicates import find_near_duplicate_classes
from payrisk.llm.packing import pack_pieces
from payrisk.llm.quality import fit_quality_model, score_quality
from payrisk.llm.queries import TOKENIZER, build_training_pieces
from payrisk.llm.surrogates import replace_personal_data
from payrisk.llm.token_files import read_token_files, write_token_files
from payrisk.llm.tokens import resolve_tokenizer_path
from payrisk.llm.toxicity import score_toxicity, drop_toxic
from payrisk.sources.scratch import materialize, materialize_as_parquet
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    benchmark,
    documents,
    labels,
    generate_text,
)

CONFLICTING_COLUMNS = "Score hits kept n_words label key size rank spans contaminated doc row names fingerprint origin a.b".split()
TEXTS = [
    *EDGE_CASE_TEXTS,
    generate_text(0, 400_000),
    "twice a@example.com",
    "twice a@example.com",
    "tie",
    "other tie",
    "no id",
]
IDS = [*range(len(TEXTS) - 5), 100, 100, 101, 101, None]

ANNOTATING_TRANSFORMS = {
    "quality": lambda spark, docs: score_quality(
        docs, fit_quality_model(docs, labels(spark, "quality", [0, 1] * 5))
    ),
    "toxicity": lambda spark, docs: score_toxicity(
        docs, learn_lexicon(docs, labels(spark, "toxic", [0, 1] * 5))
    ),
    "language": lambda spark, docs: identify_language(docs, fit_language_model(docs)),
    "contamination": lambda spark, docs: find_contamination(
        docs, benchmark(spark, {1: "again again"})
    ),
    "licenses": lambda spark, docs: scan_licenses(docs),
}
COLUMN_PRESERVING_TRANSFORMS = {
    "toxicity": lambda spark, docs: drop_toxic(docs, Lexicon.of()),
    "contamination": lambda spark, docs: decontaminate(
        docs, benchmark(spark, {1: "absent"})
    ),
    "surrogates": lambda spark, docs: replace_personal_data(docs, "a key"),
}


@pytest.fixture(scope="module")
def docs(spark):
    invalid_utf8_df = spark.sql(
        "SELECT 102L AS doc_id, CAST(X'61FF62' AS STRING) AS text"
    )
    df = (
        documents(spark, TEXTS, IDS)
        .union(invalid_utf8_df)
        .withColumn("lang", F.when(F.col("doc_id") % 2 == 0, "xx"))
    )
    return materialize_as_parquet(df).withColumns(
        {name: F.lit(name) for name in CONFLICTING_COLUMNS}
    )


def collect_doc_ids(df):
    return sorted((row.doc_id for row in df.select("doc_id").collect()), key=str)


@pytest.mark.parametrize("name", ANNOTATING_TRANSFORMS)
def test_annotates_every_row_and_overwrites_conflicting_columns(spark, docs, name):
    result_df = ANNOTATING_TRANSFORMS[name](spark, docs)
    assert len({column.lower() for column in result_df.columns}) == len(
        result_df.columns
    )
    rows = result_df.drop("text", "lang").collect()
    assert sorted((row.doc_id for row in rows), key=str) == collect_doc_ids(docs)
    assert all(row["a.b"] == "a.b" and None not in row[1:] for row in rows)


@pytest.mark.parametrize("name", COLUMN_PRESERVING_TRANSFORMS)
def test_preserves_clean_rows_and_schema(spark, docs, name):
    result_df = COLUMN_PRESERVING_TRANSFORMS[name](spark, docs)
    assert result_df.dtypes == docs.dtypes
    assert sorted(result_df.drop("text").collect(), key=str) == sorted(
        docs.drop("text").collect(), key=str
    )


def test_class_representative_prefers_non_null_id(spark):
    classes_df = find_near_duplicate_classes(
        documents(spark, ["a", "a", "a", "b"], [None, 5, 5, None])
    )
    assert sorted(classes_df.collect(), key=str) == [
        *[(5, 5, 3, True)] * 2,
        (None, 5, 3, False),
        (None, None, 1, True),
    ]


def test_tokenizes_every_row(spark, docs, tmp_path):
    assert collect_doc_ids(
        pack_pieces(build_training_pieces(docs)).filter("piece = 0")
    ) == collect_doc_ids(docs)
    write_token_files(docs, tmp_path, resolve_tokenizer_path(TOKENIZER), 2)
    assert collect_doc_ids(read_token_files(spark, tmp_path)) == collect_doc_ids(docs)


def test_pipeline_drops_only_duplicate_row_and_second_empty_text(spark, docs, tiny_dir):
    *filter_stages, (_, pack_stage) = corpus_pipeline.STAGES
    df = docs.withColumn("n_chars", F.lit(None).cast("long"))
    expected_dtypes = df.dtypes
    for _, stage in filter_stages:
        df = materialize(stage(spark, df, tiny_dir))
        assert df.dtypes == expected_dtypes
    expected_df = docs.distinct().filter("doc_id IS DISTINCT FROM 1")
    assert collect_doc_ids(
        pack_stage(spark, df, tiny_dir).filter("piece = 0")
    ) == collect_doc_ids(expected_df)
