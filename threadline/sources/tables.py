"""Access to the ERP tables stored as Parquet under one root folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from threadline.schemas import RAW_DDL, raw_schema


def path_exists(spark: SparkSession, path: str) -> bool:
    """True when ``path`` exists on its file system (local, HDFS or object store)."""
    jvm = spark.sparkContext._jvm
    hadoop_path = jvm.org.apache.hadoop.fs.Path(path)
    fs = hadoop_path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return fs.exists(hadoop_path)


#: What ``root`` starts with when it names a catalog database instead of a folder.
CATALOG = "catalog:"


class ErpSource:
    """Reads ERP tables from ``root``, one Parquet file or folder per table.

    A ``root`` such as ``catalog:erp`` stands for the tables or views of the database ``erp``.

    A table ``name`` is looked up as ``root/name.parquet`` first and as the
    folder ``root/name`` second.  Reads use the declared schema, so Spark never
    infers types from file footers and column pruning and filter pushdown reach
    the scan.
    """

    def __init__(self, spark: SparkSession, root: str, database: str | None = None):
        self.spark = spark
        self.root = root.rstrip("/")
        self.database = database or (root.removeprefix(CATALOG) if root.startswith(CATALOG) else None)

    @classmethod
    def from_catalog(cls, spark: SparkSession, database: str) -> "ErpSource":
        """Reads the tables declared in a catalog database instead of a folder."""
        return cls(spark, "", database)

    def path(self, name: str) -> str:
        candidate = f"{self.root}/{name}.parquet"
        if path_exists(self.spark, candidate):
            return candidate
        return f"{self.root}/{name}"

    def has(self, name: str) -> bool:
        """True when the table exists."""
        if self.database:
            return self.spark.catalog.tableExists(f"{self.database}.{name}")
        return path_exists(self.spark, self.path(name))

    def table(self, name: str) -> DataFrame:
        if self.database:
            return self.spark.table(f"{self.database}.{name}")
        reader = self.spark.read
        if name in RAW_DDL:
            reader = reader.schema(raw_schema(name))
        return reader.parquet(self.path(name))

    def stream(self, name: str, max_files_per_trigger: int | None = None) -> DataFrame:
        """The table as a streaming source: files already present and any added later.

        A table stored as one file is matched by a one-file glob, since a file
        stream source watches a folder or a pattern.
        """
        if self.database:
            reader = self.spark.readStream
            if max_files_per_trigger:
                reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
            return reader.table(f"{self.database}.{name}")
        path = self.path(name)
        if path.endswith(".parquet"):
            path = path[:-1] + "[t]"
        reader = self.spark.readStream.schema(raw_schema(name))
        if max_files_per_trigger:
            reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
        return reader.parquet(path)

    def __getattr__(self, name: str) -> DataFrame:
        if name in RAW_DDL:
            return self.table(name)
        raise AttributeError(name)


def scan_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Full scan of one ERP table under ``root``."""
    return ErpSource(spark, root).table(name)


def query_with_params(
    spark: SparkSession, sql: str, args: dict[str, object], **frames: DataFrame
) -> DataFrame:
    """Runs ``sql`` with named parameter markers (``:name``) bound to ``args``.

    Values are passed as bound literals and never spliced into the text;
    ``frames`` are DataFrames the text references as ``{name}``.
    """
    return spark.sql(sql, args=args, **frames)
