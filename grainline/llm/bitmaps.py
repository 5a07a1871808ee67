"""Bitmaps that tell which rows of a table may hold one of many values.

A bitmap has a fixed size (2,048 rows of 4 KB, 8 MB at any input size), small enough
to send to every executor, so the rows it is held against stay where they are. Each
value sets one bit. A bit that two values share makes a row a candidate without need,
and no row is ever missed.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

BITMAP_BITS = 2 ** 26
# Bits in each binary value built by bitmap_construct_agg.
_BITS_PER_ROW = 32_768


def _with_bit(table: DataFrame, columns: list[str]) -> DataFrame:
    return (table.withColumn("_bit", F.xxhash64(*columns).bitwiseAND(F.lit(BITMAP_BITS - 1)))
            .withColumn("_row", F.shiftright("_bit", _BITS_PER_ROW.bit_length() - 1)))


def _is_set() -> Column:
    byte = F.expr(f"substring(_bitmap, cast(_bit % {_BITS_PER_ROW} div 8 as int) + 1, 1)")
    value = F.conv(F.hex(byte), 16, 10).cast("int")
    return F.coalesce(F.getbit(value, (F.col("_bit") % 8).cast("int")) == 1, F.lit(False))


def bitmap_of(table: DataFrame, columns: list[str]) -> DataFrame:
    """The bitmap of the values that ``columns`` have in ``table``."""
    return (_with_bit(table.select(*columns), columns).groupBy("_row")
            .agg(F.bitmap_construct_agg(F.col("_bit") % _BITS_PER_ROW).alias("_bitmap")))


def candidates_marked(table: DataFrame, columns: list[str], bitmap: DataFrame, out: str) -> DataFrame:
    """``table`` with ``out``: whether the values of ``columns`` may be in ``bitmap``."""
    return (_with_bit(table, columns).join(F.broadcast(bitmap), "_row", "left")
            .withColumn(out, _is_set()).drop("_bit", "_row", "_bitmap"))
