"""Bitmaps of hashed values, which tell rows that can't matter from those that may.

A bitmap grows with the number of values up to a fixed size. Beyond it more
rows pass that needn't, which costs time and changes no result.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from spendcast.session import materialize

#: Bits for each value, and the most bits of one bitmap (32 MB).
BITS_PER_VALUE = 64
MOST_BITS = 1 << 28


def bitmap_size(values: int, most: int = MOST_BITS) -> int:
    """Bits for so many values: a power of two."""
    return min(most, 1 << max(15, (BITS_PER_VALUE * values).bit_length()))


def bitmap_table(places: DataFrame) -> DataFrame:
    """(bucket, bits): the places (one column, from 0) as bitmaps of 4 KB each."""
    place = F.col(places.columns[0])
    return places.groupBy(F.bitmap_bucket_number(place).alias("bucket")).agg(
        F.bitmap_construct_agg(F.bitmap_bit_position(place)).alias("bits")
    )


def _marked(rows: DataFrame, value: Column, values: DataFrame) -> DataFrame:
    """The rows as one struct column ``row``, with ``listed``: false only if ``value`` is not among ``values``."""
    size = bitmap_size(values.count())

    def place(of: Column) -> Column:
        return F.pmod(F.xxhash64(of), F.lit(size))

    table = materialize(bitmap_table(values.select(place(F.col(values.columns[0])).alias("at"))), "bitmaps")
    placed = rows.select(F.struct("*").alias("row"), F.coalesce(place(value), F.lit(0)).alias("at"))
    placed = placed.join(F.broadcast(table), F.bitmap_bucket_number("at") == F.col("bucket"), "left")  # MOST_BITS at most
    byte = "conv(hex(substring(bits, cast(bitmap_bit_position(at) div 8 as int) + 1, 1)), 16, 10)"
    held = F.expr(f"shiftright(cast({byte} as int), cast(bitmap_bit_position(at) % 8 as int)) & 1 = 1")
    return placed.select("row", F.coalesce(held, F.lit(False)).alias("listed"))


def listed(rows: DataFrame, column: str, values: DataFrame) -> DataFrame:
    """The rows whose ``column`` is among ``values`` (one column), and a few more, without a shuffle of the rows."""
    return _marked(rows, F.col(column), values).where("listed").select("row.*")


def split_listed(rows: DataFrame, column: str, values: DataFrame) -> tuple[DataFrame, DataFrame]:
    """The rows that ``listed`` returns, and all others."""
    marked = _marked(rows, F.col(column), values)
    return marked.where("listed").select("row.*"), marked.where("not listed").select("row.*")
