"""Attaching single-row results (bounds, offsets, run constants) to a frame."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def attach_row(df: DataFrame, one_row: DataFrame) -> DataFrame:
    """Adds the columns of ``one_row`` to every row of ``df``.

    ``one_row`` must be a global aggregate or another frame of at most one
    row: it is broadcast, so its size is fixed however large ``df`` grows, and
    each row of ``df`` meets exactly one partner.
    """
    return df.join(F.broadcast(one_row), how="inner")
