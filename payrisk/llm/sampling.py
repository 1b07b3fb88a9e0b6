"""Size-bounded sampling of labelled texts for classifier training.

Rows are sampled by text hash, so the sample is independent of partitioning and duplicate texts count once.
Only the sampled texts are shuffled.
"""

from __future__ import annotations

from collections.abc import Iterable

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Row, Window
from pyspark.sql import functions as F

from payrisk.llm.batches import sanitise_utf8

_SLOTS_PER_ROW = 4


def build_text_keys(docs: DataFrame, *columns: str) -> DataFrame:
    """Return ``columns``, the text hash as ``key`` and the text ``size`` in bytes for rows with non-empty text."""
    keys = docs.select(
        *columns, F.xxhash64("text").alias("key"), F.octet_length("text").alias("size")
    )
    return keys.filter(F.col("size") > 0)


def build_labelled_keys(
    docs: DataFrame, labels: DataFrame, label_col: str
) -> DataFrame:
    """Return ``key``, ``size`` and ``label`` per distinct text and label, ignoring labels other than 0 and 1."""
    valid_labels = labels.select(
        "doc_id", F.col(label_col).try_cast("int").alias("label")
    ).filter(F.col("label").isin(0, 1))
    return (
        build_text_keys(docs, "doc_id")
        .distinct()
        .join(valid_labels.distinct(), "doc_id")
        .drop("doc_id")
        .distinct()
    )


def collect_first_keys(keys: DataFrame, max_rows: int, max_bytes: int) -> list[Row]:
    """Collect the first keys in hash order, subject to ``max_rows`` and ``max_bytes``."""
    return take_within_byte_limit(
        keys.orderBy("key", "label").limit(max_rows).collect(), max_bytes
    )


def sample_keys_per_group(keys: DataFrame, group_col: str, max_rows: int) -> DataFrame:
    """Sample up to ``max_rows`` distinct keys per group, with their ``size``.

    Each group's keys are hashed into a fixed number of slots, keeping the smallest key per slot. This aggregation
    is distributed, so only the per-slot minimums are ranked in a single task, regardless of group size.
    """
    slot = F.pmod("key", F.lit(_SLOTS_PER_ROW * max_rows))
    min_keys = keys.groupBy(group_col, slot).agg(
        F.min("key").alias("key"), F.min_by("size", "key").alias("size")
    )
    ranked = min_keys.withColumn(
        "rank", F.row_number().over(Window.partitionBy(group_col).orderBy("key"))
    )
    return ranked.filter(F.col("rank") <= max_rows).select(group_col, "key", "size")


def take_within_byte_limit(keys: Iterable[Row], max_bytes: int) -> list[Row]:
    """Select keys in order, skipping any whose text exceeds the remaining byte budget."""
    selected = []
    for row in keys:
        if row.size <= max_bytes:
            selected.append(row)
            max_bytes -= row.size
    return selected


def collect_texts(docs: DataFrame, sampled_keys: list[Row]) -> pa.Array:
    """Collect the text for each sampled key, in the order given."""
    key_table = pa.table(
        {"key": pa.array([row.key for row in sampled_keys], pa.int64())}
    )
    keyed_docs = docs.select(F.xxhash64("text").alias("key"), sanitise_utf8())
    matched = keyed_docs.join(
        F.broadcast(docs.sparkSession.createDataFrame(key_table)), "key", "left_semi"
    ).distinct()
    texts = matched.toArrow()
    return (
        texts["text"].take(pc.index_in(key_table["key"], texts["key"])).combine_chunks()
    )
