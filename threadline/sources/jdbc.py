"""Reading and writing ERP tables over JDBC.

Reads split one numeric key into ``num_partitions`` ranges that executors
fetch in parallel.  Spark's range split covers every row exactly once: the
first range also takes NULL keys and the last is open-ended, so rows outside
the bounds are never lost, only less evenly spread.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType


def key_bounds(
    spark: SparkSession, url: str, table: str, column: str, properties: dict[str, str]
) -> tuple[int | None, int | None]:
    """Smallest and largest value of ``column``, fetched by one aggregate query."""
    row = (
        spark.read.format("jdbc")
        .option("url", url)
        .option("query", f"SELECT MIN({column}) AS lo, MAX({column}) AS hi FROM {table}")
        .options(**properties)
        .load()
        .first()
    )
    return (row[0], row[1]) if row is not None else (None, None)


def read_jdbc(
    spark: SparkSession,
    url: str,
    table: str,
    schema: StructType | None = None,
    partition_column: str | None = None,
    num_partitions: int = 8,
    lower: int | None = None,
    upper: int | None = None,
    fetch_size: int = 10_000,
    **properties: str,
) -> DataFrame:
    """Reads ``table`` in parallel ranges of ``partition_column``, with declared types.

    Missing bounds are fetched with one MIN/MAX query.  With ``schema``, the
    driver's column types are overridden (``customSchema``) and the result is
    projected onto the schema's column order.
    """
    reader = (
        spark.read.format("jdbc")
        .option("url", url)
        .option("dbtable", table)
        .option("fetchsize", fetch_size)
        .options(**properties)
    )
    if schema is not None:
        reader = reader.option(
            "customSchema", ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in schema.fields)
        )
    if partition_column:
        if lower is None or upper is None:
            lo, hi = key_bounds(spark, url, table, partition_column, properties)
            lower = lo if lower is None else lower
            upper = hi if upper is None else upper
        if lower is not None and upper is not None and upper > lower:
            reader = (
                reader.option("partitionColumn", partition_column)
                .option("lowerBound", int(lower))
                .option("upperBound", int(upper) + 1)
                .option("numPartitions", num_partitions)
            )
    df = reader.load()
    if schema is None:
        return df
    lowered = {c.lower(): c for c in df.columns}
    return df.select(
        *[F.col(lowered[f.name.lower()]).cast(f.dataType).alias(f.name) for f in schema.fields]
    )


def write_jdbc(
    df: DataFrame, url: str, table: str, mode: str = "append", batch_size: int = 10_000, **properties: str
) -> None:
    """Writes ``df`` to ``table``; each partition inserts in batches on its own connection."""
    (
        df.write.format("jdbc")
        .option("url", url)
        .option("dbtable", table)
        .option("batchsize", batch_size)
        .options(**properties)
        .mode(mode)
        .save()
    )
