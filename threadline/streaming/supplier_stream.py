"""Streaming mean delivery delay per supplier as purchase-order rows arrive."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from threadline.operators.scoring import AVG_DELIVERY_DELAY_SQL
from threadline.storage import job_folder
from threadline.sources.sinks import read_table
from threadline.sources.tables import ErpSource
from threadline.streaming.runner import replace_each_batch

ORDER_COLUMNS = [
    "po_id",
    "supplier_id",
    "order_date",
    "expected_delivery",
    "total_amount",
    "status",
    "actual_delivery_date",
]


def supplier_delays_stream(orders: DataFrame) -> DataFrame:
    """Mean delay per supplier over distinct order rows (exact re-exports dropped)."""
    delivered = orders.where(
        F.col("supplier_id").isNotNull() & F.col("actual_delivery_date").isNotNull()
    )
    return (
        delivered.select(*ORDER_COLUMNS)
        .dropDuplicates(ORDER_COLUMNS)
        .groupBy("supplier_id")
        .agg(
            F.avg(F.datediff("actual_delivery_date", "expected_delivery"))
            .cast("double")
            .alias("avg_delivery_delay_days")
        )
    )


def maintain_supplier_delays(
    spark: SparkSession, source: ErpSource, target: str, max_files_per_trigger: int | None = None
) -> DataFrame:
    stream = supplier_delays_stream(source.stream("purchase_orders", max_files_per_trigger))
    replace_each_batch(stream, target, "supplier_delays", f"{target}/_checkpoints/supplier_delays")
    return read_table(spark, target, "supplier_delays")


def stream_supplier_delays(spark: SparkSession, root: str, target: str | None = None):
    """Streaming mean delivery delay per supplier over the folder's orders."""
    return maintain_supplier_delays(
        spark, ErpSource(spark, root), job_folder(spark, "supplier-delays", target)
    )


# What the stream converges to once every order row has arrived.
STREAM_SUPPLIER_DELAYS_SQL = AVG_DELIVERY_DELAY_SQL
