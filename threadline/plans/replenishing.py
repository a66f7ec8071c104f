"""Replenishment reports and the job that drafts a purchase order from shortfalls."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from threadline.operators import replenishment as rp
from threadline.plans import run_date
from threadline.plans.forecasting import forecast_demand, read_forecast_log
from threadline.storage import job_folder, materialize
from threadline.schemas import raw_schema, result_schema
from threadline.sources.sinks import read_table, save_run, table_exists
from threadline.sources.tables import ErpSource


def _forecast(spark: SparkSession, root: str, as_of: dt.date) -> DataFrame:
    return forecast_demand(spark, root, as_of)


def stock_vs_forecast(spark: SparkSession, root: str, as_of: dt.date | None = None) -> DataFrame:
    """Every stock row beside its product's forecast for the run."""
    as_of = as_of or run_date()
    src = ErpSource(spark, root)
    return rp.stock_vs_forecast(src.inventory, _forecast(spark, root, as_of))


def stock_targets(spark: SparkSession, root: str, as_of: dt.date | None = None) -> DataFrame:
    """Stock rows with safety stock and required stock."""
    as_of = as_of or run_date()
    return rp.stock_targets(stock_vs_forecast(spark, root, as_of))


def reorder_quantities(
    spark: SparkSession, root: str, as_of: dt.date | None = None
) -> DataFrame:
    """Stock rows with the quantity needed to reach required stock."""
    as_of = as_of or run_date()
    return rp.reorder_quantities(stock_targets(spark, root, as_of))


def recommend_reorders(
    spark: SparkSession, root: str, as_of: dt.date | None = None
) -> DataFrame:
    """Warehouse rows short of demand plus safety stock, stamped ``as_of``."""
    as_of = as_of or run_date()
    src = ErpSource(spark, root)
    return rp.recommend_reorders(src.inventory, _forecast(spark, root, as_of), as_of)


def recommend_reorders_pooled(
    spark: SparkSession, root: str, as_of: dt.date | None = None
) -> DataFrame:
    """Products short of demand plus safety stock with warehouses pooled."""
    as_of = as_of or run_date()
    src = ErpSource(spark, root)
    return rp.recommend_reorders_pooled(src.inventory, _forecast(spark, root, as_of), as_of)


def default_supplier(spark: SparkSession, root: str) -> DataFrame:
    """The supplier automated orders go to: the lowest supplier id."""
    return rp.default_supplier(ErpSource(spark, root).suppliers)


def draft_order_header(
    spark: SparkSession, root: str, as_of: dt.date | None = None
) -> DataFrame:
    """The purchase-order header a run with recommendations would create."""
    as_of = as_of or run_date()
    src = ErpSource(spark, root)
    recs = recommend_reorders(spark, root, as_of)
    return rp.draft_order_header(recs, src.suppliers, src.purchase_orders, as_of)


def draft_order_lines(
    spark: SparkSession, root: str, as_of: dt.date | None = None
) -> DataFrame:
    """The purchase-order lines a run would create, one per recommendation."""
    as_of = as_of or run_date()
    src = ErpSource(spark, root)
    recs = materialize(recommend_reorders(spark, root, as_of))
    header = rp.draft_order_header(recs, src.suppliers, src.purchase_orders, as_of)
    return rp.draft_order_lines(recs, header, src.purchase_order_items)


LINES_SCHEMA = "po_item_id BIGINT, po_id BIGINT, product_id BIGINT, order_quantity BIGINT"


def _with_written(spark: SparkSession, base: DataFrame, folder: str, name: str) -> DataFrame:
    """``base`` plus rows earlier runs appended to ``folder/name``, for id allocation."""
    if not table_exists(spark, folder, name):
        return base
    written = read_table(spark, folder, name, raw_schema(name))
    return base.unionByName(written)


def _draft_matches(recs: DataFrame, header: DataFrame, lines: DataFrame) -> bool:
    """One header, and lines that carry every recommendation and its quantity (one job)."""
    zero, one = F.lit(0).cast("long"), F.lit(1).cast("long")

    def tagged(df: DataFrame, rec, qty, line, head) -> DataFrame:
        return df.select(
            rec.alias("rec"), qty.cast("long").alias("q"), line.alias("line"), head.alias("head")
        )

    tally = (
        tagged(recs, one, F.col("reorder_quantity"), zero, zero)
        .unionByName(tagged(lines, zero, -F.col("order_quantity"), one, zero))
        .unionByName(tagged(header, zero, zero, zero, one))
        .agg(F.sum("rec"), F.sum("q"), F.sum("line"), F.sum("head"))
        .first()
    )
    recs_n, q_diff, lines_n, heads = tally
    return heads == 1 and recs_n == lines_n and q_diff == 0


def _save_order(
    spark: SparkSession, src: ErpSource, found: DataFrame, folder: str, as_of: dt.date
) -> DataFrame:
    """Drafts one purchase order for the recommendations ``found`` and saves all of it in one step.

    All three outputs are computed and validated first.  With no supplier the job fails before
    writing; with no shortfall it writes nothing.  Ids continue above both the source tables and
    the orders that finished runs saved in ``folder``.  Returns the saved order lines.
    """
    recs = materialize(found)
    if recs.isEmpty():
        return spark.createDataFrame([], LINES_SCHEMA)
    if rp.default_supplier(src.suppliers).isEmpty():
        raise ValueError("recommendations exist but there is no supplier to order from")
    orders = _with_written(spark, src.purchase_orders, folder, "purchase_orders")
    order_items = _with_written(spark, src.purchase_order_items, folder, "purchase_order_items")
    header = materialize(rp.draft_order_header(recs, src.suppliers, orders, as_of))
    lines = materialize(rp.draft_order_lines(recs, header, order_items))
    if not _draft_matches(recs, header, lines):
        raise RuntimeError("drafted purchase order does not match the recommendations")
    save_run(
        folder,
        {
            "reorder_recommendations": (recs, result_schema("reorder_recommendations")),
            "purchase_orders": (header, raw_schema("purchase_orders")),
            "purchase_order_items": (lines, raw_schema("purchase_order_items")),
        },
    )
    return lines


def run_replenishment(
    spark: SparkSession,
    root: str,
    target: str | None = None,
    as_of: dt.date | None = None,
    forecast_folder: str | None = None,
) -> DataFrame:
    """Recommends reorders, drafts one purchase order for them and saves both as one step.

    With ``forecast_folder`` the newest saved forecast of each product is used,
    as ``run_demand_forecast`` left it there, instead of a new one.

    A run that stops before its end leaves nothing that ``read_table`` shows, and a rerun drafts the
    same order; a run after a finished one drafts a further order.  Returns the saved order lines.
    """
    as_of = as_of or run_date()
    if forecast_folder:
        return run_replenishment_from_log(spark, root, forecast_folder, target, as_of, latest_only=True)
    folder = job_folder(spark, "replenishment", target)
    return _save_order(spark, ErpSource(spark, root), recommend_reorders(spark, root, as_of), folder, as_of)


def run_replenishment_from_log(
    spark: SparkSession,
    root: str,
    forecast_folder: str,
    target: str | None = None,
    as_of: dt.date | None = None,
    latest_only: bool = False,
) -> DataFrame:
    """``run_replenishment`` on the forecasts that earlier runs saved in ``forecast_folder``.

    Every saved forecast of a product is compared with its stock, so a product may be ordered once
    for each; with ``latest_only`` just its newest one is.
    """
    as_of = as_of or run_date()
    src = ErpSource(spark, root)
    log = read_forecast_log(spark, forecast_folder)
    found = rp.recommend_reorders_from_log(src.inventory, log, as_of, latest_only=latest_only)
    return _save_order(spark, src, found, job_folder(spark, "replenishment", target), as_of)


def saved_reorder_status(spark: SparkSession, root: str, folder: str) -> DataFrame:
    """Every recommendation that finished runs saved in ``folder``, with product names."""
    schema = result_schema("reorder_recommendations")
    if table_exists(spark, folder, "reorder_recommendations"):
        saved = read_table(spark, folder, "reorder_recommendations", schema)
    else:
        saved = spark.createDataFrame([], schema)
    return rp.reorder_status(saved, ErpSource(spark, root).products)
