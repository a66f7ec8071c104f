"""Joins of rows with facts about their group that split groups of any size over many tasks."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Groups with more than this part of all rows count as large.
LARGE_PART = 1 / 1000


def join_groups(rows: DataFrame, groups: DataFrame, key: str, members: str, count: int) -> DataFrame:
    """``rows`` joined with the row of ``groups`` that has the same ``key``; rows without one go.

    ``key`` is a 64-bit integer, ``members`` names the column of ``groups`` with the number of a
    group's rows, and ``count`` is about the number of all rows.  Large groups can only be about a
    thousand, so their facts are sent to the rows, which are then dealt by a hash of the whole row;
    only rows of smaller groups meet in a task.  Rows of a group have to differ for that.
    """
    large, facts = F.col(members) > count * LARGE_PART, F.struct(*(c for c in groups.columns if c != key))
    few = F.broadcast(groups.where(large).select(key, facts.alias("of_large")))
    others = groups.where(~large).select(F.col(key).alias("dealt"), facts.alias("of_small"))
    dealt = F.when(F.col("of_large").isNull(), F.col(key)).otherwise(F.xxhash64(*rows.columns))
    joined = rows.join(few, key, "left").withColumn("dealt", dealt).join(others, "dealt", "left")
    joined = joined.withColumn("facts", F.coalesce("of_large", "of_small")).where("facts is not null")
    return joined.select(*rows.columns, "facts.*")
