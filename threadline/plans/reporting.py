"""Catalogue, sales and purchase-order reports, and the invoice-drafting job."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from threadline.operators import invoicing, production, purchasing, revenue
from threadline.operators import reports as rep
from threadline.plans import run_date
from threadline.schemas import result_schema
from threadline.storage import job_folder, materialize
from threadline.sources.csv_io import export_csv, load_csv
from threadline.sources.sinks import append_table, read_table, replace_table
from threadline.sources.tables import ErpSource

INVOICE_DRAFT_SCHEMA = "invoice_id BIGINT, po_id BIGINT, invoice_date DATE, invoice_amount DECIMAL(12,2)"


def list_suppliers(spark: SparkSession, root: str) -> DataFrame:
    """All suppliers with name, rating and promised delivery days."""
    return rep.list_suppliers(ErpSource(spark, root).suppliers)


def named_sales(spark: SparkSession, root: str) -> DataFrame:
    """Distinct sales lines with their product names."""
    src = ErpSource(spark, root)
    return rep.named_sales(src.sales_order_items, src.products)


def total_sold(spark: SparkSession, root: str) -> DataFrame:
    """Units sold per exact product name."""
    src = ErpSource(spark, root)
    return rep.total_sold(src.sales_order_items, src.products)


def total_sold_ci(spark: SparkSession, root: str) -> DataFrame:
    """Units sold per name, ignoring case and accents."""
    src = ErpSource(spark, root)
    return rep.total_sold_ci(src.sales_order_items, src.products)


def orders_with_supplier(spark: SparkSession, root: str) -> DataFrame:
    """Distinct purchase orders with their supplier's name."""
    src = ErpSource(spark, root)
    return rep.orders_with_supplier(src.purchase_orders, src.suppliers)


def recent_purchase_orders(spark: SparkSession, root: str, n: int = 10) -> DataFrame:
    """The ``n`` newest purchase orders, ranked."""
    src = ErpSource(spark, root)
    return rep.recent_purchase_orders(src.purchase_orders, src.suppliers, n)


def purchase_order_detail(spark: SparkSession, root: str) -> DataFrame:
    """Products and quantities on every purchase order, with its status."""
    src = ErpSource(spark, root)
    return rep.purchase_order_detail(src.purchase_orders, src.purchase_order_items, src.products)


def purchase_order_lookup(spark: SparkSession, root: str, po_id: int | None = None) -> DataFrame:
    """Lines of one order; without ``po_id``, the smallest id of an order that has lines."""
    src = ErpSource(spark, root)
    if po_id is None:
        known = src.purchase_orders.select("po_id").distinct()
        with_lines = src.purchase_order_items.select("po_id").join(known, "po_id", "left_semi")
        po_id = with_lines.agg(F.min("po_id")).first()[0]
    return rep.purchase_order_lookup(
        spark, src.purchase_orders, src.purchase_order_items, src.products, po_id
    )


def priced_lines(spark: SparkSession, root: str) -> DataFrame:
    """Distinct sales lines valued at the selling price."""
    src = ErpSource(spark, root)
    return rep.priced_lines(src.sales_order_items, src.products)


def order_totals(spark: SparkSession, root: str) -> DataFrame:
    """Each sales order's value recomputed from its lines."""
    src = ErpSource(spark, root)
    return rep.order_totals(src.sales_order_items, src.products)


def draft_invoices(spark: SparkSession, root: str, lag_days: int = 5) -> DataFrame:
    """One draft invoice per distinct order, dated ``lag_days`` later."""
    return rep.draft_invoices(ErpSource(spark, root).purchase_orders, lag_days)


def sample_rows(spark: SparkSession, root: str, n: int = 5) -> DataFrame:
    """The ``n`` largest lines of every purchase order."""
    return rep.sample_rows(ErpSource(spark, root).purchase_order_items, n)


def run_invoice_drafting(
    spark: SparkSession, root: str, target: str | None = None, lag_days: int = 5
) -> DataFrame:
    """Writes one draft invoice per order as CSV with a header, replacing earlier drafts.

    Returns the drafts as loaded back from the written files.
    """
    folder = job_folder(spark, "invoice-drafts", target)
    path = f"{folder}/invoice_drafts"
    export_csv(draft_invoices(spark, root, lag_days), path)
    return load_csv(spark, path, INVOICE_DRAFT_SCHEMA)


def open_purchase_orders(
    spark: SparkSession, root: str, as_of: dt.date | None = None
) -> DataFrame:
    """Orders still to be delivered on the run date, for chasing their suppliers."""
    src = ErpSource(spark, root)
    return rep.open_purchase_orders(src.purchase_orders, src.suppliers, as_of or run_date())


def run_invoice_reconciliation(spark: SparkSession, root: str, target: str | None = None) -> DataFrame:
    """Compares invoices with orders and saves the result as the table ``invoice_reconciliation``.

    A new run replaces the table without a moment in which it is missing.  Returns it as saved.
    """
    src = ErpSource(spark, root)
    folder = job_folder(spark, "invoice-reconciliation", target)
    replace_table(invoicing.reconcile_invoices(src.purchase_orders, src.invoices), folder, "invoice_reconciliation")
    return read_table(spark, folder, "invoice_reconciliation")


def payables_ageing(spark: SparkSession, root: str, as_of: dt.date | None = None) -> DataFrame:
    """Unpaid invoices per supplier by age on the run date, for planning payments."""
    src = ErpSource(spark, root)
    return invoicing.payables_ageing(src.invoices, src.purchase_orders, src.suppliers, as_of or run_date())


def production_quality(spark: SparkSession, root: str) -> DataFrame:
    """Defects, inspection scores and rejected batches per product and month."""
    src = ErpSource(spark, root)
    return production.production_quality(src.production_batches, src.quality_reports)


def regional_sales(spark: SparkSession, root: str) -> DataFrame:
    """Orders, units and revenue per month, region and fabric type."""
    src = ErpSource(spark, root)
    return revenue.regional_sales(src.sales_order_items, src.sales_orders, src.products, src.customers)


def product_margins(spark: SparkSession, root: str) -> DataFrame:
    """Revenue, purchase cost and gross margin of every product sold."""
    src = ErpSource(spark, root)
    return revenue.product_margins(src.sales_order_items, src.products, src.purchase_order_items)


def stock_position(spark: SparkSession, root: str) -> DataFrame:
    """Stock on hand and on its way against each product's reorder level."""
    src = ErpSource(spark, root)
    return purchasing.stock_position(src.products, src.inventory, src.purchase_orders, src.purchase_order_items)


def product_supplier_prices(spark: SparkSession, root: str) -> DataFrame:
    """Purchase prices of every product at all of its suppliers, cheapest first."""
    src = ErpSource(spark, root)
    return purchasing.product_supplier_prices(src.purchase_orders, src.purchase_order_items, src.suppliers)


def run_delivery_prediction(
    spark: SparkSession, root: str, target: str | None = None, as_of: dt.date | None = None
) -> DataFrame:
    """Predicts when each undelivered order arrives and appends that to ``delivery_predictions``.

    Returns this run's predictions.
    """
    as_of = as_of or run_date()
    folder = job_folder(spark, "delivery-predictions", target)
    found = materialize(purchasing.predict_deliveries(ErpSource(spark, root).purchase_orders, as_of))
    stamped = found.withColumn("prediction_date", F.lit(as_of).cast("date"))
    append_table(stamped, folder, "delivery_predictions", result_schema("delivery_predictions"))
    return found
