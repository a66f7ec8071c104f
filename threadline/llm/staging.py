"""Intermediate tables on shared storage, and column names that clash with nothing."""

from __future__ import annotations

from pyspark.sql import DataFrame

from threadline.storage import job_folder


def stage(df: DataFrame, job: str) -> DataFrame:
    """Writes ``df`` once as compressed Parquet and reads it back.

    The folder lies under the session's checkpoint directory, so a lost executor's work is read
    again instead of recomputed, and the planner knows the size of what it reads: it broadcasts a
    staged table only below its own limit.  The folder stays until the directory's owner clears it.
    """
    folder = job_folder(df.sparkSession, job)
    df.write.parquet(folder)
    return df.sparkSession.read.schema(df.schema).parquet(folder)


def unused(df: DataFrame, name: str) -> str:
    """``name``, with underscores in front until no column of ``df`` has it in any case."""
    taken = {column.lower() for column in df.columns}
    while name.lower() in taken:
        name = f"_{name}"
    return name
