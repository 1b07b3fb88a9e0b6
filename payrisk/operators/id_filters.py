"""Prefilter a large history table by ID before it is shuffled."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# ID block sizes in bits, coarsest first. Each size uses a 4 KiB bitmap.
_BLOCK_BITS = (24, 16, 8, 0)
_BITMAP_BYTES = 4096


def build_id_prefilter(target_ids: DataFrame, id_col: str) -> Column:
    """Build a membership predicate for the target IDs that allows false positives but no false negatives.

    A single fixed-size aggregate marks the blocks containing a target ID at several block sizes. Clustered
    IDs, such as those from a few days, mark few blocks at some size regardless of how many there are. An old
    outlier ID only adds its own block. A lower bound on the ID also enables file skipping.
    """

    def get_bit_position(bits: int) -> Column:
        return F.pmod(F.shiftright(id_col, bits), 8 * _BITMAP_BYTES)

    def to_int_array(bitmap_col: str) -> Column:
        positions = F.sequence(F.lit(1), F.lit(_BITMAP_BYTES))
        return F.transform(
            positions,
            lambda pos: F.conv(F.hex(F.substring(bitmap_col, pos, 1)), 16, 10).cast(
                "int"
            ),
        )

    bitmaps = target_ids.agg(
        *(
            F.bitmap_construct_agg(get_bit_position(bits)).alias(f"bits{bits}")
            for bits in _BLOCK_BITS
        )
    )
    bitmap_arrays = bitmaps.select(
        F.array(*map(to_int_array, bitmaps.columns))
    ).scalar()
    condition = (
        F.col(id_col)
        >= target_ids.select(id_col).orderBy(F.asc_nulls_last(id_col)).limit(1).scalar()
    )
    for index, bits in enumerate(_BLOCK_BITS):
        bit_position = get_bit_position(bits).cast("int")
        condition &= (
            F.getbit(
                F.get(bitmap_arrays[index], F.shiftright(bit_position, 3)),
                bit_position % 8,
            )
            == 1
        )
    return condition
