"""Sales value by region and fabric, and by product after purchase cost.

Every report works on priced lines: distinct sales lines at their product's selling price.  Sums
are taken in steps that each make the data smaller, so that no busy product, customer or region
brings all of its lines into one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from threadline.functions.text import normalized
from threadline.operators.sales import distinct_lines
from threadline.operators.tasks import task_count


def _amount(units: str, price: str):
    return F.col(units).cast("decimal(20,0)") * F.col(price)


def regional_sales(
    items: DataFrame, orders: DataFrame, products: DataFrame, customers: DataFrame
) -> DataFrame:
    """Orders, units and revenue per month, region of the customer and fabric type.

    Lines of unknown products, unknown orders and orders without a date are left out; customers
    and regions that are unknown form a group of their own.  Lines are summed per order and fabric
    first, so an order is one row of its group and orders are counted without keeping their ids;
    then per customer, before regions are looked up.  Orders are dealt over tasks of a fixed size.
    """
    tasks = task_count(items)
    lines = distinct_lines(
        items.where(F.col("order_id").isNotNull() & F.col("product_id").isNotNull()),
        "order_id",
        "product_id",
        tasks=tasks,
    )
    fabrics = products.select("product_id", "unit_price", normalized("fabric_type").alias("fabric_type"))
    per_order = (
        lines.groupBy("order_id", "product_id")
        .agg(F.sum("quantity").alias("units"))
        .join(fabrics, "product_id")
        .repartition(tasks, "order_id")
        .groupBy("order_id", "fabric_type")
        .agg(F.sum("units").alias("units"), F.sum(_amount("units", "unit_price")).alias("revenue"))
    )
    dated = orders.where(F.col("order_date").isNotNull()).select(
        "order_id", "customer_id", F.trunc("order_date", "month").alias("year_month")
    )
    sums = [F.sum("units").alias("units"), F.sum("revenue").cast("decimal(31,2)").alias("revenue")]
    per_customer = (
        per_order.join(dated, "order_id")
        .groupBy("customer_id", "year_month", "fabric_type")
        .agg(F.count("*").alias("orders"), *sums)
    )
    regions = customers.select("customer_id", normalized("region").alias("region"))
    return (
        per_customer.join(regions, "customer_id", "left")
        .groupBy("year_month", "region", "fabric_type")
        .agg(F.sum("orders").alias("orders"), *sums)
    )


def product_margins(items: DataFrame, products: DataFrame, order_items: DataFrame) -> DataFrame:
    """Units, revenue, mean purchase cost and gross margin per product that was sold.

    Only lines with a quantity count.  The cost is weighted by the quantities bought; a product
    that was never bought at a known price has no cost and no margin.
    """
    sold = (
        distinct_lines(items.where(F.col("product_id").isNotNull() & F.col("quantity").isNotNull()))
        .groupBy("product_id")
        .agg(F.sum("quantity").alias("units"))
        .join(products.where(F.col("unit_price").isNotNull()).select("product_id", "unit_price"), "product_id")
        .select("product_id", "units", _amount("units", "unit_price").cast("decimal(31,2)").alias("revenue"))
    )
    bought = order_items.where(F.col("order_quantity").isNotNull() & F.col("unit_price").isNotNull())
    paid = F.sum(_amount("order_quantity", "unit_price")).cast("double")
    costs = bought.groupBy("product_id").agg(
        F.try_divide(paid, F.sum("order_quantity").cast("double")).alias("unit_cost")
    )
    return (
        sold.join(costs, "product_id", "left")
        .withColumn("margin", F.col("revenue").cast("double") - F.col("units") * F.col("unit_cost"))
        .withColumn("margin_rate", F.try_divide("margin", F.col("revenue").cast("double")))
        .select("product_id", "units", "revenue", "unit_cost", "margin", "margin_rate")
    )


_PRICED_CTE = """
priced AS (
    SELECT DISTINCT i.item_id, i.order_id, i.product_id, i.quantity, i.quantity * p.unit_price AS amount,
           p.fabric_type
    FROM sales_order_items i JOIN products p ON i.product_id = p.product_id
)"""
REGIONAL_SALES_SQL = (
    "WITH"
    + _PRICED_CTE
    + r"""
SELECT CAST(date_trunc('month', o.order_date) AS DATE) AS year_month,
       lower(regexp_replace(c.region, '^[\s\x{A0}]+|[\s\x{A0}]+$', '', 'g')) AS region,
       lower(regexp_replace(p.fabric_type, '^[\s\x{A0}]+|[\s\x{A0}]+$', '', 'g')) AS fabric_type,
       count(DISTINCT p.order_id) AS orders, sum(p.quantity) AS units, sum(p.amount) AS revenue
FROM priced p
JOIN sales_orders o ON p.order_id = o.order_id
LEFT JOIN customers c ON o.customer_id = c.customer_id
WHERE o.order_date IS NOT NULL
GROUP BY 1, 2, 3"""
)
PRODUCT_MARGINS_SQL = (
    "WITH"
    + _PRICED_CTE
    + """,
sold AS (
    SELECT product_id, sum(quantity) AS units, sum(amount) AS revenue
    FROM priced WHERE amount IS NOT NULL GROUP BY product_id
),
costs AS (
    SELECT product_id, CAST(sum(order_quantity * unit_price) AS DOUBLE) / nullif(sum(order_quantity), 0) AS unit_cost
    FROM purchase_order_items WHERE order_quantity IS NOT NULL AND unit_price IS NOT NULL GROUP BY product_id
)
SELECT product_id, units, revenue, unit_cost, CAST(revenue AS DOUBLE) - units * unit_cost AS margin,
       (CAST(revenue AS DOUBLE) - units * unit_cost) / nullif(CAST(revenue AS DOUBLE), 0) AS margin_rate
FROM sold LEFT JOIN costs USING (product_id)"""
)
