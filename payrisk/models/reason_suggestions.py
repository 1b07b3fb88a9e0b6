"""Suggest labels for bounce reasons that match no known pattern.

A character trigram classifier is trained on the recognised texts. Each unrecognised text gets the
label with the most trigram votes, which makes the suggestions robust to typos and case differences.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from payrisk.functions.bounces import match_bounce_label
from payrisk.operators.joins import lookup_join
from payrisk.plans.book import Book
from payrisk.settings import DEFAULTS, Settings
from payrisk.sources.scratch import materialize
from payrisk.sources.tables import Source

# Minimum share of a text's votes for a label to be suggested, and for it to be safe to accept.
MIN_SUPPORT = 0.25
CONFIDENT_SUPPORT = 0.5


def learn_trigram_votes(labelled_texts: DataFrame) -> DataFrame:
    """Compute a ``vote`` weight per ``trigram`` and label, normalised to sum to 1 for each trigram.

    Weights use the fraction of a label's texts that contain the trigram, to correct for class imbalance.
    """
    label_counts = labelled_texts.groupBy("label").agg(F.count("*").alias("texts"))
    grouped_trigrams = labelled_texts.select(
        "label", F.explode(_trigrams()).alias("trigram")
    ).groupBy("label", "trigram")
    doc_frequency = F.col("count") / F.col("texts")
    vote = doc_frequency / F.sum(doc_frequency).over(Window.partitionBy("trigram"))
    return (
        grouped_trigrams.count()
        .join(label_counts, "label")
        .select("trigram", "label", vote.alias("vote"))
    )


def suggest_labels(texts: DataFrame, votes: DataFrame) -> DataFrame:
    """Add ``suggested_label`` and its ``support`` (0 to 1) to texts keyed by ``first_row``.

    The label is null when the highest support is below ``MIN_SUPPORT``.
    """
    trigrams = texts.withColumn("trigrams", _trigrams()).select(
        "first_row",
        F.size("trigrams").alias("voters"),
        F.explode("trigrams").alias("trigram"),
    )
    # Round so that floating-point summation order cannot affect tie-breaking.
    support = F.round(F.sum(F.col("vote") / F.col("voters")), 9).alias("support")
    label_scores = (
        lookup_join(trigrams, votes, ["trigram"])
        .groupBy("first_row", "label")
        .agg(support)
    )
    top_label = F.max_by("label", F.struct("support", "label"))
    max_support = F.max("support")
    suggestions = label_scores.groupBy("first_row").agg(
        F.when(max_support >= MIN_SUPPORT, top_label).alias("suggested_label"),
        max_support.alias("support"),
    )
    return texts.join(suggestions, "first_row", "left").fillna({"support": 0.0})


def _trigrams() -> Column:
    """Extract the distinct character trigrams from ``reason_text``, ignoring case, digits and punctuation."""
    normalised_text = F.regexp_replace(
        F.concat(F.lit(" "), F.lower("reason_text"), F.lit(" ")), r"[^\p{L}\p{M}]+", " "
    )
    return F.array_distinct(
        F.regexp_extract_all(normalised_text, F.lit("(?=(...))"), 1)
    )


def bounce_reason_suggestions(
    spark: SparkSession, source: Source, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return each unrecognised bounce reason with its most likely label and that label's customer-fault flag."""
    ledger = Book.open(spark, source, settings).tables["cheque_ledger"]
    texts = materialize(
        ledger.filter(F.trim("bounce_reason") != "")
        .groupBy(F.col("bounce_reason").alias("reason_text"))
        .agg(F.count("*").alias("ledger_rows"), F.min("sheet_row").alias("first_row"))
        .withColumn("label", match_bounce_label(F.col("reason_text"), settings.policy))
    )
    is_recognised = F.col("label").isNotNull()
    votes = learn_trigram_votes(texts.filter(is_recognised))
    customer_fault_labels = [
        reason.label
        for reason in settings.policy.bounce_reasons
        if reason.customer_fault
    ]
    return suggest_labels(texts.filter(~is_recognised), votes).select(
        "reason_text",
        "ledger_rows",
        "first_row",
        "suggested_label",
        F.col("suggested_label")
        .isin(customer_fault_labels)
        .cast("int")
        .alias("suggested_custBounce"),
        "support",
        (F.col("support") >= CONFIDENT_SUPPORT).alias("confident"),
    )
