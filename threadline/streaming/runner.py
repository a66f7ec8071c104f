"""Starting and finishing streaming queries with checkpointed progress.

Tables that a stream keeps up to date are always whole for their readers.  A table that is replaced
gets a new version beside the old one.  A table that grows by one part per batch has old parts merged
now and then, so that a stream that runs for years is still read from few files.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from threadline.sources.sinks import folder_names, read_table, replace_table, table_path
from threadline.sources.tables import path_exists

#: Parts of a table that may gather before they are merged.
PARTS = 64
_PART = "batch_id="


def append_stream(
    df: DataFrame, target: str, table: str, checkpoint: str, name: str | None = None
) -> None:
    """Appends a stream to the Parquet table ``target/table`` and waits for available input.

    The file sink commits each micro-batch in its metadata log, so a batch
    replayed after a failure is never written twice.
    """
    writer = df.writeStream.format("parquet").outputMode("append").option(
        "checkpointLocation", checkpoint
    )
    if name:
        writer = writer.queryName(name)
    writer.trigger(availableNow=True).start(table_path(target, table)).awaitTermination()


def replace_each_batch(
    df: DataFrame,
    target: str,
    table: str,
    checkpoint: str,
    finish: Callable[[DataFrame], DataFrame] | None = None,
) -> None:
    """Runs a streaming aggregate in complete mode and replaces ``target/table`` per batch.

    Each batch carries the whole aggregate, so a batch that is replayed after a failure just gives
    the same version again.  ``read_table`` shows the newest whole one.
    """

    def write(batch: DataFrame, batch_id: int) -> None:
        replace_table(finish(batch) if finish else batch, target, table)

    (
        df.writeStream.outputMode("complete")
        .option("checkpointLocation", checkpoint)
        .foreachBatch(write)
        .trigger(availableNow=True)
        .start()
        .awaitTermination()
    )


def partitioned_static(df: DataFrame, key: str) -> DataFrame:
    """A static join side hash-partitioned on ``key`` once and kept on executor disks.

    Micro-batches join it inside ``foreachBatch``, where the batch planner
    keeps the persisted partitioning: only each batch's new rows are shuffled,
    never the static table.  Lost blocks are recomputed from the source.
    Callers ``unpersist()`` it when the stream stops.
    """
    partitions = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return df.repartition(partitions, key).persist(StorageLevel.DISK_ONLY)


def write_batch_parts(
    df: DataFrame,
    target: str,
    table: str,
    checkpoint: str,
    transform: Callable[[DataFrame], DataFrame],
) -> None:
    """Runs ``transform`` on each micro-batch and writes it as part ``batch_id=N`` of a table.

    A batch that is replayed after a failure leaves its part alone if that is whole and writes it
    again if not, so no row is written twice; committed batches are never replayed.
    """
    path = table_path(target, table)

    def write(batch: DataFrame, batch_id: int) -> None:
        part = f"{path}/{_PART}{batch_id}"
        if not path_exists(batch.sparkSession, f"{part}/_SUCCESS"):
            transform(batch).write.mode("overwrite").parquet(part)

    (
        df.writeStream.option("checkpointLocation", checkpoint)
        .foreachBatch(write)
        .trigger(availableNow=True)
        .start()
        .awaitTermination()
    )


def _merged(spark: SparkSession, target: str, table: str) -> tuple[DataFrame | None, int]:
    """The merged parts of a table, and the last batch among them."""
    if not folder_names(spark, table_path(target, f"{table}_merged")):
        return None, -1
    merged = read_table(spark, target, f"{table}_merged")
    last = merged.agg({"last_batch": "max"}).first()[0]
    return merged.drop("last_batch"), -1 if last is None else last


def _parts_after(spark: SparkSession, target: str, table: str, last: int) -> list[int]:
    names = folder_names(spark, table_path(target, table))
    return sorted(n for x in names if x.startswith(_PART) and (n := int(x.removeprefix(_PART))) > last)


def read_parts(spark: SparkSession, target: str, table: str, schema: str) -> DataFrame:
    """All rows of a per-batch table: what was merged, and the parts written since."""
    merged, last = _merged(spark, target, table)
    path = table_path(target, table)
    parts = [f"{path}/{_PART}{n}" for n in _parts_after(spark, target, table, last)]
    rows = spark.read.schema(schema).parquet(*parts) if parts else spark.createDataFrame([], schema)
    return merged.unionByName(rows) if merged is not None else rows


def merge_parts(
    spark: SparkSession,
    target: str,
    table: str,
    schema: str,
    combine: Callable[[DataFrame], DataFrame] = lambda rows: rows,
    most: int = PARTS,
) -> bool:
    """Merges a table's parts once more than ``most`` gathered since the last time.

    ``combine`` may reduce the rows, as long as readers can't tell the difference.  Readers see the
    parts until the merged table is whole.  Returns whether it merged.
    """
    _, last = _merged(spark, target, table)
    parts = _parts_after(spark, target, table, last)
    if len(parts) <= most:
        return False
    rows = combine(read_parts(spark, target, table, schema))
    replace_table(rows.withColumn("last_batch", F.lit(parts[-1]).cast("long")), target, f"{table}_merged")
    return True
