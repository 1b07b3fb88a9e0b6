"""Joins between full documents and a much smaller set of keys that avoid shuffling every text."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from payrisk.operators.salting import HOT_ROWS, salted_join

_SLOT_BITS = 19
_BITS_PER_KEY = 3
_MAX_HOT_KEYS = 100


def split_by_bloom_filter(
    rows: DataFrame, table: DataFrame, key: str
) -> tuple[DataFrame, DataFrame]:
    """Split ``rows`` into those whose key may be in ``table`` and those whose key is definitely not.

    Uses a blocked Bloom filter of at most 2**19 64-bit words, so it is safe to broadcast for a table of any
    size. Beyond roughly ten million keys the filter saturates, which only sends more rows to the exact join.
    """
    key_hash = F.xxhash64(key)
    slot = F.shiftrightunsigned(key_hash, 64 - _SLOT_BITS)
    mask = _bloom_mask(key_hash)
    bloom_df = table.groupBy(slot.alias("_slot")).agg(F.bit_or(mask).alias("_word"))
    may_match = (slot == F.col("_slot")) & (F.col("_word").bitwiseAND(mask) == mask)
    return rows.join(F.broadcast(bloom_df), may_match, "left_semi"), rows.join(
        F.broadcast(bloom_df), may_match, "left_anti"
    )


def salted_left_join(rows: DataFrame, groups: DataFrame, key: str) -> DataFrame:
    """Left-join ``groups`` onto ``rows``, salting the hottest keys to reduce skew.

    ``groups`` must have one row per key, with that key's row count in ``copies``.
    """
    hot_keys = (
        groups.filter(F.col("copies") >= HOT_ROWS)
        .orderBy(F.desc("copies"), key)
        .limit(_MAX_HOT_KEYS)
    )
    return salted_join(
        rows, groups, key, [row[key] for row in hot_keys.collect()], "left"
    )


def _bloom_mask(key_hash: Column) -> Column:
    mask = F.lit(0).cast("long")
    for i in range(_BITS_PER_KEY):
        bit_position = F.shiftrightunsigned(key_hash, 6 * i).bitwiseAND(63).cast("int")
        mask = mask.bitwiseOR(
            F.call_function("shiftleft", F.lit(1).cast("long"), bit_position)
        )
    return mask
