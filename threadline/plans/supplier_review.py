"""Supplier delivery and cost reports, scores and the scoring job."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

from threadline.operators import scoring as sc
from threadline.plans import run_date
from threadline.storage import job_folder, materialize
from threadline.schemas import result_schema
from threadline.sources.sinks import append_table, read_table
from threadline.sources.tables import ErpSource


def delivery_delays(spark: SparkSession, root: str) -> DataFrame:
    """Signed delay in days of every distinct delivered order row."""
    return sc.delivery_delays(ErpSource(spark, root).purchase_orders)


def avg_delivery_delay(spark: SparkSession, root: str) -> DataFrame:
    """Mean delivery delay per supplier."""
    return sc.avg_delivery_delay(delivery_delays(spark, root))


def supplier_line_costs(spark: SparkSession, root: str) -> DataFrame:
    """Supplier and purchase price of every order line."""
    src = ErpSource(spark, root)
    return sc.supplier_line_costs(src.purchase_order_items, src.purchase_orders)


def avg_unit_cost(spark: SparkSession, root: str) -> DataFrame:
    """Mean line price per supplier, unweighted by quantity."""
    return sc.avg_unit_cost(supplier_line_costs(spark, root))


def supplier_metrics(spark: SparkSession, root: str) -> DataFrame:
    """Delay and cost side by side for suppliers that have both."""
    return sc.supplier_metrics(avg_delivery_delay(spark, root), avg_unit_cost(spark, root))


def scaled_supplier_metrics(spark: SparkSession, root: str) -> DataFrame:
    """Both metrics min-max scaled over the run's suppliers."""
    return sc.scaled_supplier_metrics(supplier_metrics(spark, root))


def score_suppliers(
    spark: SparkSession, root: str, as_of: dt.date | None = None
) -> DataFrame:
    """Weighted supplier score in [0, 1], stamped ``as_of``."""
    as_of = as_of or run_date()
    src = ErpSource(spark, root)
    return sc.score_suppliers(src.purchase_orders, src.purchase_order_items, as_of)


def supplier_delay_quantiles_approx(spark: SparkSession, root: str) -> DataFrame:
    """Approximate median and 90th-percentile delay per supplier."""
    return sc.supplier_delay_quantiles_approx(delivery_delays(spark, root))


def supplier_scorecard(
    spark: SparkSession, root: str, as_of: dt.date | None = None
) -> DataFrame:
    """Every supplier's master data beside its metrics and score."""
    as_of = as_of or run_date()
    src = ErpSource(spark, root)
    delay = materialize(avg_delivery_delay(spark, root))
    cost = materialize(avg_unit_cost(spark, root))
    metrics = sc.supplier_metrics(delay, cost)
    scores = sc.weighted_score(sc.scaled_supplier_metrics(metrics), as_of)
    return sc.supplier_scorecard(src.suppliers, delay, cost, scores)


def run_supplier_scoring(
    spark: SparkSession,
    root: str,
    target: str | None = None,
    as_of: dt.date | None = None,
) -> DataFrame:
    """Scores suppliers and appends the scores, stamped ``as_of``, to ``supplier_scores``.

    Fails without writing when no supplier has both metrics.
    """
    as_of = as_of or run_date()
    folder = job_folder(spark, "supplier-scoring", target)
    scores = materialize(score_suppliers(spark, root, as_of))
    append_table(scores, folder, "supplier_scores", result_schema("supplier_scores"))
    return scores


def supplier_score_history(spark: SparkSession, folder: str) -> DataFrame:
    """Scores of all runs that ``run_supplier_scoring`` saved in ``folder``, with their changes."""
    scores = read_table(spark, folder, "supplier_scores", result_schema("supplier_scores"))
    return sc.score_history(scores)
