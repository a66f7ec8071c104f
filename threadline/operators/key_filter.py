"""A small filter that tells which rows may hold one of many keys.

A list of keys grows with its table, and a long one can only be joined by shuffling the rows.  The
filter keeps one bit for each key in place of the key, in words of 64 bits.  It stays small enough to
be sent to the rows of a table of any size, so most rows without such a key need not be shuffled.
Other keys may have the same bit: an exact join or count still has to follow.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Bits of a filter: half a million words at most, which take 21 MB when they are sent.
FILTER_BITS = 1 << 25


def _place(key: str) -> tuple[Column, Column]:
    """The word, and the bit in it, that stand for the whole number ``key``."""
    place = F.pmod(F.xxhash64(F.col(key).cast("long")), F.lit(FILTER_BITS))
    return F.shiftright(place, 6), F.pmod(place, F.lit(64)).cast("int")


def key_filter(keys: DataFrame, key: str, *parts: str) -> DataFrame:
    """The filter of the column ``key`` of ``keys``, or one for each value of ``parts``."""
    word, bit = _place(key)
    one = F.call_function("shiftleft", F.lit(1).cast("long"), bit)
    return keys.groupBy(*parts, word.alias("_word")).agg(F.bit_or(one).alias("_bits"))


def mark_keys(rows: DataFrame, key: str, words: DataFrame, mark: str) -> DataFrame:
    """``rows`` with a column ``mark``: false only where ``key`` is surely not in the filter ``words``."""
    word, bit = _place(key)
    found = F.coalesce(F.getbit("_bits", bit) == 1, F.lit(False))
    joined = rows.join(F.broadcast(words.select("_word", "_bits")), word == F.col("_word"), "left")
    return joined.select(*rows.columns, found.alias(mark))
