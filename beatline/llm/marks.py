"""Bitmaps of a bounded size that tell tasks which hashes may be in a table.

A hash that isn't in the table can share a bit with one that is, so a set bit
only means "perhaps"; a clear one means "no".
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

#: 8 MB and 128 MB.
FEWEST_BITS, MOST_BITS = 26, 30


def bits_for(rows: int) -> int:
    """Bits, as a power of two, for so many hashes: 16 for each, within fixed bounds."""
    return min(MOST_BITS, max(FEWEST_BITS, (16 * rows).bit_length()))


def marks_of(hashes: DataFrame, bits: int = FEWEST_BITS) -> np.ndarray:
    """A bitmap of the 64-bit hashes in the only column; Spark puts it together from parts of 4 KB."""
    place = F.shiftrightunsigned(F.col(hashes.columns[0]), 64 - bits) + 1
    found = hashes.select(place.alias("place")).groupBy(F.bitmap_bucket_number("place").alias("part"))
    marks = np.zeros(1 << bits - 3, np.uint8)
    for part, bitmap in found.agg(F.bitmap_construct_agg(F.bitmap_bit_position("place"))).toLocalIterator():
        marks[(part - 1) * len(bitmap) : part * len(bitmap)] = np.frombuffer(bitmap, np.uint8)
    return marks


def marked(marks: np.ndarray, hashes: np.ndarray) -> np.ndarray:
    """Which of these unsigned hashes have their bit set."""
    place = hashes >> np.uint64(65 - (8 * len(marks)).bit_length())
    return (marks[place >> np.uint64(3)] >> (place & np.uint64(7)).astype(np.uint8) & 1).astype(bool)


def may_hold(marks: np.ndarray, hashes: Column) -> Column:
    """Whether each 64-bit hash has its bit set; false for null."""
    shared = SparkSession.active().sparkContext.broadcast(marks)

    def look_up(column: pa.Array) -> pa.Array:
        return pa.array(marked(shared.value, column.fill_null(0).to_numpy(zero_copy_only=False).view(np.uint64)) & column.is_valid().to_numpy(zero_copy_only=False))

    return F.arrow_udf(look_up, "boolean")(hashes)
