"""Invoices against purchase orders: what was billed, what is missing and what is still owed.

Orders may be exported more than once, so each is reduced to one row first.  Orders and invoices
then meet in one aggregate over their union, in which an order with very many invoices, or all
invoices without an order, are summed before any row travels.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from threadline.functions.text import normalized


def invoice_amount_in_cents() -> Column:
    """``invoice_amount`` rounded half up to cents; NULL when it doesn't fit ``DECIMAL(12,2)``."""
    return F.expr("try_cast(invoice_amount AS DECIMAL(12,2))")


def reconcile_invoices(purchase_orders: DataFrame, invoices: DataFrame) -> DataFrame:
    """What was ordered beside what was invoiced, one row per order.

    Invoices without an order id share one row.  ``outcome`` is ``unknown_order``,
    ``not_invoiced``, ``no_amount`` (one side has no amount), ``matched`` or ``mismatch``.
    """
    orders = purchase_orders.select(
        "po_id",
        F.lit(True).alias("ordered"),
        F.col("total_amount").alias("order_amount"),
        F.lit(None).cast("bigint").alias("invoice"),
        F.lit(None).cast("decimal(12,2)").alias("invoiced"),
    )
    billed = invoices.select(
        "po_id",
        F.lit(None).cast("boolean").alias("ordered"),
        F.lit(None).cast("decimal(12,2)").alias("order_amount"),
        F.lit(1).cast("bigint").alias("invoice"),
        invoice_amount_in_cents().alias("invoiced"),
    )
    sums = (
        orders.unionByName(billed)
        .groupBy("po_id")
        .agg(
            F.max("ordered").alias("ordered"),
            F.max("order_amount").alias("order_amount"),
            F.count("invoice").alias("invoice_count"),
            F.sum("invoiced").alias("invoiced_amount"),
        )
        .withColumn("difference", F.col("invoiced_amount") - F.col("order_amount"))
    )
    outcome = (
        F.when(F.col("ordered").isNull(), "unknown_order")
        .when(F.col("invoice_count") == 0, "not_invoiced")
        .when(F.col("difference").isNull(), "no_amount")
        .when(F.col("difference") == 0, "matched")
        .otherwise("mismatch")
    )
    return sums.select(
        "po_id", "order_amount", "invoice_count", "invoiced_amount", "difference", outcome.alias("outcome")
    )


#: Last day, counted from the invoice's date, of each span of age in ``payables_ageing``.
AGE_SPANS = {"days_to_30": 30, "days_31_to_60": 60, "days_61_to_90": 90}


def payables_ageing(
    invoices: DataFrame, purchase_orders: DataFrame, suppliers: DataFrame, as_of: dt.date
) -> DataFrame:
    """Unpaid invoices per supplier, their number and amount, by age on ``as_of``.

    An order under several suppliers counts for the smallest supplier id.  Invoices without a known
    supplier share one row.  Amounts are summed per order before suppliers are looked up.
    """
    age = F.datediff(F.lit(as_of), "invoice_date")
    amount = F.coalesce(invoice_amount_in_cents(), F.lit(0).cast("decimal(12,2)"))
    spans, low = {}, None
    for name, last in AGE_SPANS.items():
        spans[name] = age <= last if low is None else (age > low) & (age <= last)
        low = last
    spans |= {"days_over_90": age > low, "undated": F.col("invoice_date").isNull()}
    nothing = F.lit(0).cast("decimal(22,2)")
    sums = {name: F.coalesce(F.sum(F.when(inside, amount)), nothing) for name, inside in spans.items()}
    per_order = (
        invoices.where(normalized("payment_status") == "unpaid")
        .groupBy("po_id")
        .agg(
            F.count("*").alias("unpaid_invoices"),
            F.sum(amount).alias("unpaid_amount"),
            *(total.alias(name) for name, total in sums.items()),
        )
    )
    owner = purchase_orders.groupBy("po_id").agg(F.min("supplier_id").alias("supplier_id"))
    amounts = ["unpaid_amount", *sums]
    per_supplier = (
        per_order.join(owner, "po_id", "left")
        .groupBy("supplier_id")
        .agg(
            F.sum("unpaid_invoices").alias("unpaid_invoices"),
            *(F.sum(name).cast("decimal(22,2)").alias(name) for name in amounts),
        )
    )
    names = suppliers.select("supplier_id", "supplier_name")
    return per_supplier.join(names, "supplier_id", "left").select(
        "supplier_id", "supplier_name", "unpaid_invoices", *amounts
    )


RECONCILE_INVOICES_SQL = """
WITH ordered AS (
    SELECT po_id, max(total_amount) AS order_amount FROM purchase_orders GROUP BY po_id
),
billed AS (
    SELECT po_id, count(*) AS invoice_count,
           sum(TRY_CAST(invoice_amount AS DECIMAL(12,2))) AS invoiced_amount
    FROM invoices GROUP BY po_id
)
SELECT coalesce(o.po_id, b.po_id) AS po_id, order_amount, coalesce(invoice_count, 0) AS invoice_count,
       invoiced_amount, invoiced_amount - order_amount AS difference,
       CASE WHEN o.po_id IS NULL THEN 'unknown_order'
            WHEN b.invoice_count IS NULL THEN 'not_invoiced'
            WHEN invoiced_amount IS NULL OR order_amount IS NULL THEN 'no_amount'
            WHEN invoiced_amount = order_amount THEN 'matched'
            ELSE 'mismatch' END AS outcome
FROM ordered o FULL OUTER JOIN billed b ON o.po_id = b.po_id"""
PAYABLES_AGEING_SQL = r"""
WITH unpaid AS (
    SELECT (SELECT min(supplier_id) FROM purchase_orders o WHERE o.po_id = i.po_id) AS supplier_id,
           coalesce(TRY_CAST(invoice_amount AS DECIMAL(12,2)), 0) AS amount,
           datediff('day', invoice_date, DATE '2025-01-01') AS age
    FROM invoices i
    WHERE lower(regexp_replace(payment_status, '^[\s\x{A0}]+|[\s\x{A0}]+$', '', 'g')) = 'unpaid'
)
SELECT u.supplier_id, any_value(supplier_name) AS supplier_name, count(*) AS unpaid_invoices,
       sum(amount) AS unpaid_amount,
       coalesce(sum(amount) FILTER (age <= 30), 0) AS days_to_30,
       coalesce(sum(amount) FILTER (age BETWEEN 31 AND 60), 0) AS days_31_to_60,
       coalesce(sum(amount) FILTER (age BETWEEN 61 AND 90), 0) AS days_61_to_90,
       coalesce(sum(amount) FILTER (age > 90), 0) AS days_over_90,
       coalesce(sum(amount) FILTER (age IS NULL), 0) AS undated
FROM unpaid u LEFT JOIN suppliers s ON u.supplier_id = s.supplier_id
GROUP BY u.supplier_id"""
