"""Small hand-built ERP tables for tests."""

from __future__ import annotations

import datetime as dt

from threadline.schemas import raw_schema

D = dt.date


def table(spark, name, rows):
    return spark.createDataFrame(rows, raw_schema(name))


def monthly_sales(spark, series, product_id=1, months=None):
    """Sales lines and orders giving ``series`` as a product's monthly demand.

    ``None`` in the series stands for a month whose only line has a NULL quantity.
    """
    months = months or list(range(1, len(series) + 1))
    orders, items = [], []
    for i, (month, qty) in enumerate(zip(months, series)):
        order_id = 100 + i
        orders.append((order_id, 1, D(2024, month, 15), None, None))
        items.append((1000 + i, order_id, product_id, qty))
    return table(spark, "sales_order_items", items), table(spark, "sales_orders", orders)


def rows(df):
    """The rows of ``df`` as tuples, sorted with NULLs last, for order-free comparison."""
    out = [tuple(r) for r in df.collect()]
    return sorted(out, key=lambda r: tuple((v is None, v) for v in r))
