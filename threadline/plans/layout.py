"""Storing sales so that reports find each order's lines beside the order.

Sales history, monthly demand and the forecast all join lines with orders.  From plain files both
tables are shuffled on every run.  Stored in buckets of their order id, they are shuffled once, when
they are stored, and every later join reads matching buckets.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from threadline.schemas import ERP_TABLES
from threadline.sources.sinks import table_path
from threadline.sources.tables import ErpSource
from threadline.storage import job_folder

BUCKETED = ("sales_order_items", "sales_orders")


def store_sales_by_order(
    spark: SparkSession,
    root: str,
    database: str | None = None,
    target: str | None = None,
    buckets: int | None = None,
) -> DataFrame:
    """Stores lines and orders under ``target`` in ``buckets`` of their order, sorted by it.

    Lines that were sent twice are stored once.  ``database`` (``sales_by_order`` by default) gets a
    view of each stored table, and of every other table of ``root`` as it is, so all reports run
    on ``catalog:<database>`` in place of a folder.  A rerun stores new tables and then turns the
    views to them; readers always find a whole table.  Returns the rows read and stored per table.

    There are as many buckets as shuffle partitions by default.  Joins of the two tables run in one
    task per bucket, so choose a number that keeps a bucket of lines near 128 MB.
    """
    database = database or "sales_by_order"
    folder = job_folder(spark, "sales-by-order", target)
    buckets = buckets or int(spark.conf.get("spark.sql.shuffle.partitions"))
    source, run = ErpSource(spark, root), uuid.uuid4().hex[:12]
    spark.sql(f"CREATE DATABASE IF NOT EXISTS {database}")
    counts = []
    for name in BUCKETED:
        rows, stored = source.table(name), f"{database}.{name}_{run}"
        (
            rows.distinct()
            .repartition(buckets, "order_id")
            .write.bucketBy(buckets, "order_id")
            .sortBy("order_id")
            .option("path", table_path(folder, f"{name}_{run}"))
            .saveAsTable(stored)
        )
        spark.sql(f"CREATE OR REPLACE VIEW {database}.{name} AS SELECT * FROM {stored}")
        read, kept = (x.agg(F.count("*").alias("n")) for x in (rows, spark.table(stored)))
        counts.append((name, read.first()["n"], kept.first()["n"]))
    for name in set(ERP_TABLES) - set(BUCKETED):
        if source.has(name):
            files = f"parquet.`{source.path(name)}`"
            spark.sql(f"CREATE OR REPLACE VIEW {database}.{name} AS SELECT * FROM {files}")
    return spark.createDataFrame(counts, "table_name string, rows_read bigint, rows_stored bigint")


STORE_SALES_BY_ORDER_SQL = """
SELECT 'sales_order_items' AS table_name, (SELECT count(*) FROM sales_order_items) AS rows_read,
       (SELECT count(*) FROM (SELECT DISTINCT * FROM sales_order_items)) AS rows_stored
UNION ALL
SELECT 'sales_orders', (SELECT count(*) FROM sales_orders),
       (SELECT count(*) FROM (SELECT DISTINCT * FROM sales_orders))"""
