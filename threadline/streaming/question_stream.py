"""Streaming question routing and answering."""

from __future__ import annotations

import datetime as dt
import uuid

from pyspark.sql import DataFrame, SparkSession


from threadline.operators import questions as qa
from threadline.operators.questions import EXTRACT_ORDER_IDS_SQL
from threadline.operators import reports as rep
from threadline.plans import run_date
from threadline.plans.assistant import reorder_status
from threadline.storage import job_folder, stage_together
from threadline.sources.sinks import read_table
from threadline.sources.tables import ErpSource
from threadline.streaming.runner import (
    append_stream,
    merge_parts,
    partitioned_static,
    read_parts,
    write_batch_parts,
)

ROUTED_SCHEMA = "question_id BIGINT, intent STRING, po_id BIGINT"
ANSWER_SCHEMA = (
    "question_id BIGINT, intent STRING, po_id BIGINT, outcome STRING, result_rows BIGINT, "
    "sample ARRAY<STRING>"
)


def classify_stream(
    spark: SparkSession, source: ErpSource, target: str, max_files_per_trigger: int | None = None
) -> DataFrame:
    """Routes arriving questions (each on its own text) into ``target/routed_questions``."""
    routed = qa.route_questions(source.stream("questions", max_files_per_trigger)).select(
        "question_id", "intent", "po_id"
    )
    append_stream(routed, target, "routed_questions", f"{target}/_checkpoints/routed_questions")
    return read_table(spark, target, "routed_questions")


def prepare_answer_lookups(
    spark: SparkSession, source: ErpSource, root: str, target: str, as_of: dt.date
) -> tuple[DataFrame, DataFrame]:
    """Writes the run's reduced answers once: three shared rows and one row per order.

    The lookups are computed in batch from the tables as they stand on the
    run date and read back as static tables, so micro-batches join a Parquet
    scan instead of recomputing the forecast.  Every run writes its own.
    """
    folder = f"{target}/answer_lookup/{as_of}-{uuid.uuid4().hex[:12]}"
    status, recent, detail = stage_together(
        {
            "reorder-status": reorder_status(spark, root, as_of),
            "recent-orders": rep.recent_purchase_orders(source.purchase_orders, source.suppliers),
            "order-details": rep.purchase_order_detail(
                source.purchase_orders, source.purchase_order_items, source.products
            ),
        }
    )
    shared = qa.shared_answers(status, recent, rep.list_suppliers(source.suppliers))
    shared.write.parquet(f"{folder}/shared")
    qa.order_answers(detail, None, qa.order_detail_order()).write.parquet(f"{folder}/orders")
    return spark.read.parquet(f"{folder}/shared"), spark.read.parquet(f"{folder}/orders")


def answer_stream(
    spark: SparkSession,
    source: ErpSource,
    root: str,
    target: str,
    as_of: dt.date | None = None,
    max_files_per_trigger: int | None = None,
) -> DataFrame:
    """Answers arriving questions against the run's lookups; appends to ``target/answers``.

    Each micro-batch is answered inside ``foreachBatch`` against the per-order
    lookup, partitioned once on ``po_id`` and persisted, so only the batch's
    questions are shuffled; the batch's answers are written as one part.
    """
    as_of = as_of or run_date()
    shared, per_order = prepare_answer_lookups(spark, source, root, target, as_of)
    per_order = partitioned_static(per_order, "po_id")
    try:
        routed = qa.route_questions(source.stream("questions", max_files_per_trigger))
        write_batch_parts(
            routed,
            target,
            "answers",
            f"{target}/_checkpoints/answers",
            lambda batch: qa.attach_answers(batch.drop("question"), shared, per_order),
        )
    finally:
        per_order.unpersist()
    merge_parts(spark, target, "answers", ANSWER_SCHEMA)
    return read_parts(spark, target, "answers", ANSWER_SCHEMA)


def stream_classify_questions(spark: SparkSession, root: str, target: str | None = None):
    """Streaming routing of the folder's questions into a job folder."""
    return classify_stream(spark, ErpSource(spark, root), job_folder(spark, "question-routing", target))


def stream_answer_questions(
    spark: SparkSession, root: str, target: str | None = None, as_of: dt.date | None = None
):
    """Streaming answers to the folder's questions against the run's lookups."""
    as_of = as_of or run_date()
    return answer_stream(
        spark, ErpSource(spark, root), root, job_folder(spark, "question-stream", target), as_of
    )


# What the routing stream converges to once every question has arrived.
STREAM_CLASSIFY_QUESTIONS_SQL = EXTRACT_ORDER_IDS_SQL
