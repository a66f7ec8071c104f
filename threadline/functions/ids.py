"""Consecutive key assignment without a single-partition sort.

Rows are dealt into sorted ranges of about equal size, numbered by their place
in the range, and shifted by the running total of the range sizes.  Only the
range sizes (one row per range) ever meet in one task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from threadline.storage import materialize


def place_in_ranges(df: DataFrame, order_by: list[str], n_ranges: int | None = None) -> DataFrame:
    """Adds ``_range`` and ``_place``: the sorted range of each row and its place there, from 0.

    Spark samples the range bounds, so clustered values spread evenly.  Rows
    that tie on all of ``order_by`` are split by their place in the input, so a
    value with a large share of the rows spans several ranges.  The placed rows
    are checkpointed: the bounds are drawn once, whatever reads them later.
    """
    order = [F.col(c).asc_nulls_first() for c in order_by] + [F.col("_tie")]
    dealt = df.withColumn("_tie", F.monotonically_increasing_id())
    dealt = (
        dealt.repartitionByRange(n_ranges, *order) if n_ranges else dealt.repartitionByRange(*order)
    )
    # The lower 33 bits of the increasing id count the rows of a partition.
    place = F.monotonically_increasing_id().bitwiseAND(F.lit((1 << 33) - 1))
    placed = dealt.sortWithinPartitions(*order).select(
        *df.columns, F.spark_partition_id().alias("_range"), place.alias("_place")
    )
    return materialize(placed)


def assign_ids(
    df: DataFrame,
    id_col: str,
    start: Column,
    order_by: list[str],
    n_ranges: int | None = None,
) -> DataFrame:
    """Adds ``id_col`` numbering rows ``start, start + 1, ...`` in ``order_by`` order.

    ``start`` may use columns of ``df`` that are the same in every row.  Ties on
    all ``order_by`` columns take their ids in any order; NULLs sort first.
    ``df`` should come from stored rows, so that a task that runs again reads
    them in the same order.  There are ``n_ranges`` ranges, by default as many
    as the session's shuffle partitions.
    """
    placed = place_in_ranges(df, order_by, n_ranges)
    sizes = placed.groupBy("_range").agg(F.count(F.lit(1)).alias("_size"))
    before = Window.orderBy("_range").rowsBetween(Window.unboundedPreceding, -1)
    offsets = sizes.select(
        "_range", F.coalesce(F.sum("_size").over(before), F.lit(0)).alias("_offset")
    )
    # ``offsets`` holds one row per range.
    return (
        placed.join(F.broadcast(offsets), "_range")
        .withColumn(id_col, (start + F.col("_offset") + F.col("_place")).cast("long"))
        .drop("_range", "_place", "_offset")
    )
