"""Job storage: where jobs stage and write tables.

Staged and written tables live under a folder on shared storage.  The folder
is taken from the caller or derived from the session's checkpoint directory
(``spark.checkpoint.dir``), so executors on any node can read what another
node wrote.
"""

from __future__ import annotations

import tempfile
import uuid
from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import DataFrame, SparkSession


def checkpoint_root(spark: SparkSession) -> str:
    """The session's checkpoint directory.

    A cluster must name a shared folder in ``spark.checkpoint.dir``; only a
    local-mode session without one gets a fresh folder of its own.
    """
    sc = spark.sparkContext
    root = sc.getCheckpointDir() or spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        if not sc.master.startswith("local"):
            raise RuntimeError(
                "no checkpoint directory: set spark.checkpoint.dir to a shared folder"
            )
        root = tempfile.mkdtemp(prefix="run-", dir="/tmp")
        sc.setCheckpointDir(root)
    return root.rstrip("/")


def job_folder(spark: SparkSession, job: str, target: str | None = None) -> str:
    """``target`` itself, or a fresh folder for ``job`` under the checkpoint directory."""
    if target:
        return target.rstrip("/")
    return f"{checkpoint_root(spark)}/threadline/{job}-{uuid.uuid4().hex[:12]}"


def ensure_checkpoint_dir(spark: SparkSession) -> None:
    """Points ``SparkContext`` at the configured checkpoint directory if it is not set."""
    if not spark.sparkContext.getCheckpointDir():
        spark.sparkContext.setCheckpointDir(checkpoint_root(spark))


def materialize(df: DataFrame) -> DataFrame:
    """Computes ``df`` once to reliable storage and cuts its lineage.

    Used where one result feeds several writes or checks: the plan runs once
    (an eager checkpoint writes while it computes), and a lost executor
    re-reads the checkpoint files instead of recomputing from the sources.
    """
    ensure_checkpoint_dir(df.sparkSession)
    return df.checkpoint(eager=True)


def stage(df: DataFrame, job: str) -> DataFrame:
    """Writes ``df`` once as compressed Parquet and reads it back.

    Like ``materialize``, but for large results: columns are compressed, later reads take only the
    columns and rows that they need, and the planner knows the size of what it reads.  The folder
    stays under the checkpoint directory until its owner clears it.
    """
    folder = job_folder(df.sparkSession, job)
    df.write.parquet(folder)
    return df.sparkSession.read.schema(df.schema).parquet(folder)


def stage_together(results: dict[str, DataFrame]) -> list[DataFrame]:
    """``stage`` for several results by name, as concurrent Spark jobs."""
    with ThreadPoolExecutor(max_workers=len(results)) as pool:
        return list(pool.map(stage, results.values(), results))
