"""Queries that run each corpus operator on a full Parquet table in a data directory and return per-input metrics."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from payrisk.llm import warc
from payrisk.llm.decontamination import find_contamination
from payrisk.llm.language import fit_language_model, identify_language
from payrisk.llm.lexicon import Lexicon, learn_lexicon
from payrisk.llm.licenses import LICENSE_NAMES, scan_licenses
from payrisk.llm.near_duplicates import find_near_duplicate_classes
from payrisk.llm.packing import split_into_pieces, pack_pieces
from payrisk.llm.quality import fit_quality_model, score_quality
from payrisk.llm.surrogates import replace_personal_data
from payrisk.llm.token_files import read_token_files, write_token_files
from payrisk.llm.tokens import resolve_tokenizer_path
from payrisk.llm.toxicity import TOXICITY_THRESHOLD, score_toxicity
from payrisk.sources.scratch import resolve_output_dir, new_scratch_path
from payrisk.sources.tables import table_path

TOKENIZER = "word_bpe_49k.json"
FILE_END_ID = 2
PACKING_END_ID = 1
SURROGATE_KEY_CONF = "spark.payrisk.surrogates.secret"

_DEMO_SURROGATE_KEY = "for trial runs only"
_ID_COLUMNS = ["doc_id"]


def read_table(spark: SparkSession, data_dir: str, table: str) -> DataFrame:
    """Read a Parquet table from ``data_dir``."""
    return spark.read.parquet(table_path(data_dir, table))


def is_held_out() -> Column:
    """Flag the 25% of documents held out from training. Rows with a null id are never held out."""
    return (F.crc32(F.col("doc_id").cast("string")) % 4).eqNullSafe(2).alias("held_out")


def learn_training_lexicon(spark: SparkSession, data_dir: str) -> Lexicon:
    """Learn a lexicon from the labelled documents in ``data_dir``, excluding the holdout set."""
    labels = read_table(spark, data_dir, "labels").filter(~is_held_out())
    return learn_lexicon(read_table(spark, data_dir, "documents"), labels)


def get_surrogate_key(spark: SparkSession) -> str:
    """Return the session's secret for generating surrogates. The fallback key is public and for trial runs only."""
    return spark.conf.get(SURROGATE_KEY_CONF, _DEMO_SURROGATE_KEY)


def build_training_pieces(docs: DataFrame) -> DataFrame:
    """Split documents into pieces that fit a training sequence, each with its token ids and their checksum."""
    return split_into_pieces(
        docs, resolve_tokenizer_path(TOKENIZER), PACKING_END_ID
    ).withColumn("ids_crc32", F.crc32("ids"))


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's text statistics, calibrated quality score and ``kept`` flag."""
    docs = read_table(spark, data_dir, "documents")
    return score_quality(
        docs,
        fit_quality_model(docs, read_table(spark, data_dir, "labels")),
        keep=_ID_COLUMNS,
    )


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's toxicity score, predicted label and matched terms."""
    scored = score_toxicity(
        read_table(spark, data_dir, "documents"),
        learn_training_lexicon(spark, data_dir),
        keep=_ID_COLUMNS,
    )
    return scored.select(
        "doc_id",
        is_held_out(),
        "score",
        (F.col("score") >= TOXICITY_THRESHOLD).cast("int").alias("predicted"),
        _concat_distinct(F.col("hits.term")).alias("terms"),
    )


def language_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language using a model trained without the holdout set."""
    docs = read_table(spark, data_dir, "documents")
    predictions = identify_language(
        docs, fit_language_model(docs.filter(~is_held_out())), keep=_ID_COLUMNS
    )
    return predictions.select(
        "doc_id", is_held_out(), "lang_pred", "score", "mean_match"
    )


def contamination_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's count of words overlapping benchmark passages and a digest of the matched item ids."""
    docs, benchmark = (
        read_table(spark, data_dir, table) for table in ("documents", "benchmark")
    )
    return find_contamination(docs, benchmark, keep=_ID_COLUMNS).select(
        "doc_id",
        "n_words",
        "n_hit",
        F.size("item_ids").cast("long").alias("n_items"),
        F.sha2(F.array_join("item_ids", ","), 256).alias("items_sha256"),
        "contaminated",
    )


def license_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's exact license name matches, all its license labels and its highest notice score."""
    scanned = scan_licenses(read_table(spark, data_dir, "documents"), keep=_ID_COLUMNS)
    name_matches = F.filter(
        "notices",
        lambda notice: notice["phrase"].isin([name.phrase for name in LICENSE_NAMES]),
    )
    return scanned.withColumn("names", name_matches).select(
        "doc_id",
        "n_words",
        F.size("names").cast("long").alias("n_base"),
        F.array_min("names.word").alias("first_word"),
        F.array_max("names.word").alias("last_word"),
        _concat_distinct(F.col("names.label")).alias("base_labels"),
        _concat_distinct(F.col("notices.label")).alias("labels"),
        F.coalesce(F.array_max("notices.score"), F.lit(0.0)).alias("score"),
    )


def archived_pages(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write all pages to WARC archives, normalise them, and read back each page's record metadata."""
    archives = warc.write_archives(
        read_table(spark, data_dir, "pages"), new_scratch_path(spark, "archives")
    )
    records = warc.read_records(
        warc.normalise_archives(archives, resolve_output_dir(spark, output_dir))
    )

    def get_header(name: str) -> Column:
        return F.col("fields")[name.lower()]

    is_revisit = get_header("WARC-Type") == "revisit"
    payload_size = F.when(
        is_revisit, get_header(warc.PAYLOAD_LENGTH).cast("long")
    ).otherwise(F.length("payload"))
    header_digest = F.substring_index(get_header("WARC-Payload-Digest"), ":", -1)
    return records.select(
        get_header(warc.PAGE_ID).cast("long").alias("page_id"),
        payload_size.alias("payload_bytes"),
        F.when(is_revisit, header_digest)
        .otherwise(warc.payload_digest(F.col("payload")))
        .alias("payload_digest"),
        get_header("WARC-Type").alias("record_type"),
        get_header(warc.REFERS_TO_PAGE).cast("long").alias("refers_to"),
    )


def token_file_contents(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write all documents to encoded token files, then read them back and summarise each document's token ids."""
    token_dir = resolve_output_dir(spark, output_dir)
    write_token_files(
        read_table(spark, data_dir, "documents"),
        token_dir,
        resolve_tokenizer_path(TOKENIZER),
        FILE_END_ID,
    )
    return (
        read_token_files(spark, token_dir)
        .withColumn("ids_crc32", F.crc32("ids"))
        .drop("ids")
    )


def surrogate_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's text with PII replaced by surrogates, plus the replacement count and PII types."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    return replace_personal_data(docs, get_surrogate_key(spark), "kinds").select(
        "doc_id",
        "text",
        F.size("kinds").cast("long").alias("n_replaced"),
        _concat_distinct(F.col("kinds")).alias("kinds"),
    )


def packed_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pack all documents into 4096-token training sequences and return each piece's sequence and offset."""
    return pack_pieces(
        build_training_pieces(read_table(spark, data_dir, "documents")).drop("ids")
    )


def duplicate_classes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's class of exact and near duplicates, and whether deduplication keeps it."""
    return find_near_duplicate_classes(read_table(spark, data_dir, "documents")).drop(
        "class_size"
    )


def _concat_distinct(values: Column) -> Column:
    return F.array_join(F.array_sort(F.array_distinct(values)), ",")
