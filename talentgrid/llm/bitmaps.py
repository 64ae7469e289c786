"""Bitmaps of bounded size that tell which values can be in a set, however large the set is."""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

MAX_BITS = 1 << 28


def value_bitmap(values: DataFrame, bits_per_value: int = 32, max_bits: int = MAX_BITS) -> np.ndarray:
    """One bit for each value modulo the number of bits, from a table with one column of longs.

    The number of bits follows the number of rows, up to `max_bits` (32 MB by
    default). A set bit means "maybe": an exact join has to follow.
    """
    bits = min(max_bits, max(1 << 16, 1 << (values.count() * bits_per_value).bit_length()))
    place = F.col(values.columns[0]).bitwiseAND(F.lit(bits - 1).cast("long"))
    numbered = values.where(place.isNotNull()).select((place / 64).cast("long").alias("at"), (place % 64).cast("int").alias("bit"))
    packed = numbered.groupBy("at").agg(F.bit_or(F.expr("shiftleft(1L, bit)")).alias("flags")).toArrow()
    numbers = np.zeros(bits // 64, "<i8")
    numbers[packed.column("at").to_numpy()] = packed.column("flags").to_numpy()
    return numbers.view(np.uint8)


def maybe_in(bitmap: np.ndarray, values: np.ndarray) -> np.ndarray:
    """Whether each value can be in the set."""
    place = values.astype(np.int64) & np.int64(8 * len(bitmap) - 1)
    return (bitmap[place >> 3] >> (place & 7).astype(np.uint8)) & 1 > 0
