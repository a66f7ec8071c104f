"""Demand-forecast reports and the nightly forecast job."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from threadline.operators import forecast as fc
from threadline.operators import sales
from threadline.plans import run_date
from threadline.storage import job_folder, materialize
from threadline.schemas import result_schema
from threadline.sources.sinks import append_table, read_table
from threadline.sources.tables import ErpSource


def _monthly(spark: SparkSession, root: str) -> DataFrame:
    src = ErpSource(spark, root)
    return sales.monthly_demand(sales.sales_history(src.sales_order_items, src.sales_orders))


def sales_history(spark: SparkSession, root: str) -> DataFrame:
    """Each distinct sales line whose order exists, dated by the order."""
    src = ErpSource(spark, root)
    return sales.sales_history(src.sales_order_items, src.sales_orders)


def monthly_demand(spark: SparkSession, root: str) -> DataFrame:
    """Units sold per product and calendar month."""
    return _monthly(spark, root)


def month_index(spark: SparkSession, root: str) -> DataFrame:
    """Monthly demand with each month numbered 0..n-1 within its product."""
    return sales.month_index(_monthly(spark, root))


def forecastable_products(spark: SparkSession, root: str, min_months: int = 3) -> DataFrame:
    """Products with at least ``min_months`` observed months, with the count."""
    return sales.forecastable_products(_monthly(spark, root), min_months)


def products_with_sales(spark: SparkSession, root: str) -> DataFrame:
    """Products that have at least one dated sales line."""
    return sales.products_with_sales(_monthly(spark, root))


def fit_demand_trends(spark: SparkSession, root: str, min_months: int = 3) -> DataFrame:
    """Least-squares slope, intercept and unrounded next value per product."""
    return fc.fit_demand_trends(sales.month_index(_monthly(spark, root)), min_months)


def forecast_demand(
    spark: SparkSession, root: str, as_of: dt.date | None = None, min_months: int = 3
) -> DataFrame:
    """Rounded one-step demand forecast per product, stamped ``as_of``."""
    as_of = as_of or run_date()
    src = ErpSource(spark, root)
    return fc.forecast_demand(src.sales_order_items, src.sales_orders, as_of, min_months)


def forecast_backtest(spark: SparkSession, root: str, min_months: int = 3) -> DataFrame:
    """Each month re-forecast from the months before it, beside the actual demand."""
    return fc.forecast_backtest(_monthly(spark, root), min_months)


def forecast_accuracy(spark: SparkSession, root: str, min_months: int = 3) -> DataFrame:
    """How well the trend forecast would have done on each product's own history."""
    return fc.forecast_accuracy(fc.forecast_backtest(_monthly(spark, root), min_months))


def forecast_as_of_cutoff(
    spark: SparkSession, root: str, as_of: dt.date, min_months: int = 3
) -> DataFrame:
    """The forecast a run on ``as_of`` would have made: orders dated before it only."""
    src = ErpSource(spark, root)
    orders = src.sales_orders.where(F.col("order_date") < F.lit(as_of))
    return fc.forecast_demand(src.sales_order_items, orders, as_of, min_months)


def run_demand_forecast(
    spark: SparkSession,
    root: str,
    target: str | None = None,
    as_of: dt.date | None = None,
    min_months: int = 3,
) -> DataFrame:
    """Nightly job: appends this run's forecasts, stamped ``as_of``, to ``demand_forecast``.

    Earlier runs' rows are never rewritten.  When no product qualifies nothing
    is written.  Returns the rows of this run.
    """
    as_of = as_of or run_date()
    folder = job_folder(spark, "demand-forecast", target)
    rows = materialize(forecast_demand(spark, root, as_of, min_months))
    if not rows.isEmpty():
        append_table(rows, folder, "demand_forecast", result_schema("demand_forecast"))
    return rows


def read_forecast_log(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "demand_forecast", result_schema("demand_forecast"))
