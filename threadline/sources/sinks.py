"""Writing job results: typed Parquet tables, appends, and several tables saved as one step.

Tables that belong together are saved by run: every table gets the run's rows in a part of its own,
and a mark in the folder ``_runs`` is set after the last one.  ``read_table`` leaves out parts
without a mark, so readers see all of a run or nothing of it, wherever a run was stopped.

A table that is replaced keeps each version in a folder of its own, marked in the same way, and
``read_table`` takes the newest.  Readers therefore always find a whole table, and those that read
an older version can finish.  Older versions stay until the folder's owner clears them.
"""

from __future__ import annotations

import time
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from threadline.sources.tables import path_exists


#: Partition column of tables that are saved by run, and the folder of the marks of finished runs.
RUN_COLUMN, RUN_MARKS = "saved_run", "_runs"
#: Start of the name of a version's folder.
VERSION = "version="


def table_path(root: str, name: str) -> str:
    return f"{root.rstrip('/')}/{name}"


def table_exists(spark: SparkSession, root: str, name: str) -> bool:
    """True when the folder ``root/name`` exists on the table's file system."""
    return path_exists(spark, table_path(root, name))


def create_table_if_missing(spark: SparkSession, root: str, name: str, schema: StructType) -> None:
    """Creates an empty typed Parquet table at ``root/name`` unless one exists."""
    if not table_exists(spark, root, name):
        spark.createDataFrame([], schema).write.mode("overwrite").parquet(table_path(root, name))


def read_table(
    spark: SparkSession, root: str, name: str, schema: StructType | None = None
) -> DataFrame:
    """The table ``root/name``: the rows of finished runs, or the newest whole version.

    Tables that were neither saved by run nor replaced are read as they are.
    """
    reader = spark.read
    if schema is not None:
        reader = reader.schema(schema)
    path = table_path(root, name)
    if versions := [x for x in folder_names(spark, path) if x.startswith(VERSION)]:
        whole = set(finished_runs(spark, root)) & {x.removeprefix(VERSION) for x in versions}
        if whole:
            return reader.parquet(f"{path}/{VERSION}{max(whole)}")
        return reader.parquet(*(f"{path}/{x}" for x in versions)).limit(0)
    found = reader.parquet(path)
    if RUN_COLUMN not in found.columns:
        return found
    return found.where(F.col(RUN_COLUMN).isin(finished_runs(spark, root))).drop(RUN_COLUMN)


def _file_system(spark: SparkSession, path: str):
    """The file system that holds ``path``, and the path as it takes it."""
    path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    return path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), path


def folder_names(spark: SparkSession, path: str) -> list[str]:
    """Names of what the folder ``path`` holds; none when there is no such folder."""
    files, path = _file_system(spark, path)
    return [f.getPath().getName() for f in files.listStatus(path)] if files.exists(path) else []


def finished_runs(spark: SparkSession, root: str) -> list[str]:
    """Names of the runs that were saved under ``root`` to the end, in order of their start."""
    return sorted(folder_names(spark, table_path(root, RUN_MARKS)))


def _new_run() -> str:
    return f"run-{time.time_ns():020d}-{uuid.uuid4().hex[:8]}"


def _finish_run(spark: SparkSession, root: str, run: str) -> None:
    files, mark = _file_system(spark, f"{table_path(root, RUN_MARKS)}/{run}")
    if not files.createNewFile(mark):
        raise RuntimeError(f"could not mark {run} as finished in {root}")


def save_run(root: str, tables: dict[str, tuple[DataFrame, StructType]]) -> str:
    """Appends to all ``tables`` (rows and schema by name) under ``root`` as one step.

    Returns the run's name.  A run that stops early leaves parts that no reader takes in; the job
    can simply run again.
    """
    run = _new_run()
    for name, (rows, schema) in tables.items():
        pad_for_insert(rows, schema).write.parquet(f"{table_path(root, name)}/{RUN_COLUMN}={run}")
    _finish_run(rows.sparkSession, root, run)
    return run


def replace_table(df: DataFrame, root: str, name: str) -> None:
    """Makes ``df`` the newest version of the table ``root/name``; ``df`` may read the one before."""
    run = _new_run()
    df.write.parquet(f"{table_path(root, name)}/{VERSION}{run}")
    _finish_run(df.sparkSession, root, run)


def pad_for_insert(df: DataFrame, schema: StructType) -> DataFrame:
    """Projects ``df`` onto ``schema``: missing columns become typed NULLs, order follows the schema."""
    present = set(df.columns)
    return df.select(
        *[
            (F.col(f.name) if f.name in present else F.lit(None)).cast(f.dataType).alias(f.name)
            for f in schema.fields
        ]
    )


def append_table(df: DataFrame, root: str, name: str, schema: StructType) -> None:
    """Appends ``df`` by column name to the typed table ``root/name``.

    The first append creates the table; rows are appended as they are, with no
    de-duplication, like an INSERT.  Readers pass the declared schema.
    """
    pad_for_insert(df, schema).write.mode("append").parquet(table_path(root, name))


def overwrite_table(df: DataFrame, root: str, name: str, schema: StructType | None = None) -> None:
    """Replaces the table ``root/name`` with ``df``."""
    out = pad_for_insert(df, schema) if schema is not None else df
    out.write.mode("overwrite").parquet(table_path(root, name))


def create_erp_tables(spark: SparkSession, root: str) -> list[str]:
    """Creates every missing typed ERP and result table under ``root``; returns their names."""
    from threadline.schemas import ERP_TABLES, RESULT_DDL, result_schema, typed_schema

    names = []
    for name in ERP_TABLES:
        create_table_if_missing(spark, root, name, typed_schema(name))
        names.append(name)
    for name in RESULT_DDL:
        create_table_if_missing(spark, root, name, result_schema(name))
        names.append(name)
    return names


def register_erp_tables(spark: SparkSession, root: str, database: str = "erp") -> list[str]:
    """Declares ``database`` and a catalog table over every typed table folder under ``root``.

    Tables are created with ``CREATE TABLE IF NOT EXISTS ... USING parquet
    LOCATION``, so existing declarations and data are left as they are and
    SQL users can query ``database.name`` directly.
    """
    from threadline.schemas import ERP_TABLES, RESULT_DDL, typed_ddl

    create_erp_tables(spark, root)
    spark.sql(f"CREATE DATABASE IF NOT EXISTS {database}")
    declared = []
    for name in list(ERP_TABLES) + list(RESULT_DDL):
        ddl = typed_ddl(name) if name in ERP_TABLES else RESULT_DDL[name]
        spark.sql(
            f"CREATE TABLE IF NOT EXISTS {database}.{name} ({ddl}) USING parquet "
            f"LOCATION '{table_path(root, name)}'"
        )
        declared.append(f"{database}.{name}")
    return declared
