"""A filter that drops most rows without a partner before a join has to exchange them."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Bits for each key that may occur, and the most bits in all: 8 MB.
BITS_PER_KEY, MOST_BITS = 4, 1 << 26


def likely_partners(rows: DataFrame, key: str, wanted: DataFrame, count: int) -> DataFrame:
    """``rows`` whose ``key`` is in the only column of ``wanted``, and a few others.

    ``count`` is about the number of different keys in ``rows``.  Each wanted key sets one bit,
    and the bits are sent to the rows.  With very many wanted keys more of the others pass, but the
    bits never outgrow a task, and no wanted row is lost.  Rows with a null key go.
    """
    bits = min(max(count, 1) * BITS_PER_KEY, MOST_BITS)

    def bit(column: Column) -> Column:
        return F.pmod(F.xxhash64(column), F.lit(bits)) + 1

    own, other = bit(F.col(key)), bit(F.col(wanted.columns[0]))
    wanted = wanted.where(F.col(wanted.columns[0]).isNotNull())
    maps = wanted.groupBy(F.bitmap_bucket_number(other).alias("bitmap_number")).agg(
        F.bitmap_construct_agg(F.bitmap_bit_position(other)).alias("bitmap")
    )
    place = F.bitmap_bit_position(own)
    byte = F.substring("bitmap", (F.floor(place / 8) + 1).cast("int"), F.lit(1))
    is_set = F.getbit(F.conv(F.hex(byte), 16, 10).cast("long"), (place % 8).cast("int")) == 1
    same = F.bitmap_bucket_number(own) == F.col("bitmap_number")
    return rows.where(F.col(key).isNotNull()).join(F.broadcast(maps), same & is_set, "left_semi")
