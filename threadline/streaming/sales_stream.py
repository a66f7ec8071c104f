"""Streaming ingest of sales lines and the running monthly demand table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from threadline.operators.sales import MONTHLY_DEMAND_SQL
from threadline.storage import job_folder
from threadline.schemas import raw_schema
from threadline.sources.sinks import read_table, replace_table
from threadline.sources.tables import ErpSource
from threadline.streaming.runner import (
    append_stream,
    merge_parts,
    partitioned_static,
    read_parts,
    write_batch_parts,
)

LINE_COLUMNS = ["item_id", "order_id", "product_id", "quantity"]


def distinct_lines(lines: DataFrame) -> DataFrame:
    """Drops lines that copy a line seen in this or any earlier micro-batch.

    Lines with the same ``item_id`` are copies, so the state that grows with the stream holds ids
    alone.
    """
    return lines.select(*LINE_COLUMNS).dropDuplicates(["item_id"])


def ingest_sales_items(
    spark: SparkSession,
    source: ErpSource,
    target: str,
    max_files_per_trigger: int | None = None,
) -> DataFrame:
    """Appends arriving lines, minus re-sent copies, to ``target/sales_order_items``.

    Progress lives in ``target/_checkpoints``; rerunning after a stop resumes
    without losing or doubling a line.  Returns the table as committed.
    """
    lines = distinct_lines(source.stream("sales_order_items", max_files_per_trigger))
    append_stream(lines, target, "sales_order_items", f"{target}/_checkpoints/sales_order_items")
    return read_table(spark, target, "sales_order_items", raw_schema("sales_order_items"))


def dated_orders(orders: DataFrame) -> DataFrame:
    """Order dates by order id: the static side that dates arriving lines."""
    return orders.where(F.col("order_date").isNotNull()).select("order_id", "order_date")


def monthly_part(lines: DataFrame, dated: DataFrame) -> DataFrame:
    """Units per product and month for one batch of distinct lines (NULL when all NULL)."""
    return (
        lines.where(F.col("product_id").isNotNull())
        .join(dated, "order_id")
        .groupBy("product_id", F.trunc("order_date", "month").alias("year_month"))
        .agg(F.sum("quantity").alias("quantity"))
    )


MONTHLY_SCHEMA = "product_id BIGINT, year_month DATE, quantity BIGINT"


def read_monthly_demand(spark: SparkSession, target: str) -> DataFrame:
    """The monthly table as of the last committed batch: the per-batch parts summed."""
    return _summed(read_parts(spark, target, "monthly_demand_parts", MONTHLY_SCHEMA))


def _summed(parts: DataFrame) -> DataFrame:
    return parts.groupBy("product_id", "year_month").agg(
        F.coalesce(F.sum("quantity"), F.lit(0)).cast("long").alias("quantity")
    )


def maintain_monthly_demand(
    spark: SparkSession,
    source: ErpSource,
    target: str,
    max_files_per_trigger: int | None = None,
) -> DataFrame:
    """Keeps monthly units per product current as lines arrive, late months included.

    Copies are dropped by streaming state (one id per line).  Each
    micro-batch dates its new lines against the order table, partitioned once
    on ``order_id`` and persisted, and writes its partial sums as one part;
    the table is the sum of the parts, so a late line for an old month simply
    adds to it.  After the available input is processed the summed table is
    written to ``target/monthly_demand``.  Progress lives in
    ``target/_checkpoints``.
    """
    dated = partitioned_static(dated_orders(source.sales_orders), "order_id")
    try:
        lines = distinct_lines(source.stream("sales_order_items", max_files_per_trigger))
        write_batch_parts(
            lines,
            target,
            "monthly_demand_parts",
            f"{target}/_checkpoints/monthly_demand",
            lambda batch: monthly_part(batch, dated),
        )
    finally:
        dated.unpersist()
    merge_parts(spark, target, "monthly_demand_parts", MONTHLY_SCHEMA, _summed)
    replace_table(read_monthly_demand(spark, target), target, "monthly_demand")
    return read_table(spark, target, "monthly_demand")


def stream_ingest_sales_items(spark: SparkSession, root: str, target: str | None = None):
    """Streaming ingest of the folder's sales lines into a job folder."""
    return ingest_sales_items(spark, ErpSource(spark, root), job_folder(spark, "sales-ingest", target))


def stream_monthly_demand(spark: SparkSession, root: str, target: str | None = None):
    """Streaming monthly demand over the folder's sales lines."""
    return maintain_monthly_demand(
        spark, ErpSource(spark, root), job_folder(spark, "monthly-demand", target)
    )


# What the streams converge to once every line has arrived.
INGEST_SALES_ITEMS_SQL = "SELECT DISTINCT item_id, order_id, product_id, quantity FROM sales_order_items"
STREAM_MONTHLY_DEMAND_SQL = MONTHLY_DEMAND_SQL
