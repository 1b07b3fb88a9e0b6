"""Corpus pipeline that transforms raw documents into packed training sequences.

Each stage consumes the previous stage's output. All but the last preserve the input columns, including extra
columns with any name, and every stage returns an empty DataFrame for empty input. Texts are never truncated,
null text is treated as empty, and nulls in other columns pass through.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from payrisk.llm.decontamination import decontaminate
from payrisk.llm.near_duplicates import drop_near_duplicates
from payrisk.llm.packing import pack_pieces
from payrisk.llm.queries import (
    read_table,
    get_surrogate_key,
    learn_training_lexicon,
    build_training_pieces,
)
from payrisk.llm.surrogates import replace_personal_data
from payrisk.llm.toxicity import drop_toxic
from payrisk.sources.scratch import resolve_output_dir


def remove_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Filter out toxic documents using a lexicon learned from the labels in ``sf_dir``. Empty documents are kept."""
    return drop_toxic(docs, learn_training_lexicon(spark, sf_dir))


def remove_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Deduplicate documents, keeping the smallest id in each near-duplicate cluster.

    Identical rows collapse to one row, as do all empty texts.
    """
    return drop_near_duplicates(docs)


def remove_benchmark_passages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents contaminated by the benchmark in ``sf_dir`` and strip benchmark passages from the rest."""
    return _update_char_count(
        decontaminate(docs, read_table(spark, sf_dir, "benchmark"))
    )


def disguise_personal_data(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Replace PII with surrogate values. No rows are dropped."""
    return _update_char_count(replace_personal_data(docs, get_surrogate_key(spark)))


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenise every row and pack the token chunks into sequences. Empty text yields a single end-of-text token."""
    return pack_pieces(build_training_pieces(docs))


STAGES = [
    ("toxicity", remove_toxic),
    ("near_duplicates", remove_near_duplicates),
    ("decontamination", remove_benchmark_passages),
    ("personal_data", disguise_personal_data),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str, output_dir: str | None = None) -> DataFrame:
    """Run all stages on the documents in ``sf_dir``, materializing each stage's output as Parquet."""
    output_root = resolve_output_dir(spark, output_dir)
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        stage(spark, docs, sf_dir).write.parquet(f"{output_root}/{name}")
        docs = spark.read.parquet(f"{output_root}/{name}")
    return docs


def _update_char_count(docs: DataFrame) -> DataFrame:
    if "n_chars" not in docs.columns:
        return docs
    return docs.withColumn(
        "n_chars",
        F.coalesce(F.length("text").cast(docs.schema["n_chars"].dataType), "n_chars"),
    )
