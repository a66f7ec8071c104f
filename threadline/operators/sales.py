"""Sales history and the monthly demand series behind the forecast.

Plan shape: exact repeated lines are removed first, hashing the whole row
with a map-side partial aggregate, so copies collapse before they travel and
no key can concentrate rows in one task.  The de-duplicated lines then join
their orders on ``order_id`` (adaptive execution splits a skewed order), and
the monthly aggregate is partial on the map side, so a product holding a
large share of the lines costs no skew either.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from threadline.operators.tasks import task_count

LINE_COLUMNS = ["item_id", "order_id", "product_id", "quantity"]


def distinct_lines(items: DataFrame, *keys: str, tasks: int | None = None) -> DataFrame:
    """Sales lines without exact copies, dealt over ``tasks`` by ``keys`` (the whole line by default).

    Few lines are copies, so they are de-duplicated after they are dealt: a task then keeps only
    its own lines in memory, however many a table file holds.  Grouping by ``keys`` needs no further
    shuffle.
    """
    lines = items.select(*LINE_COLUMNS)
    return lines.repartition(tasks or task_count(lines), *(keys or LINE_COLUMNS)).distinct()


def sales_history(items: DataFrame, orders: DataFrame) -> DataFrame:
    """Dates each distinct sales line by its order: item_id, product_id, order_date, quantity.

    Lines whose order is unknown are dropped; NULL product, date or quantity
    stay NULL.
    """
    lines = items.select("item_id", "order_id", "product_id", "quantity").distinct()
    return lines.join(orders.select("order_id", "order_date"), "order_id").select(
        "item_id", "product_id", "order_date", "quantity"
    )


def monthly_demand(history: DataFrame) -> DataFrame:
    """Units per product and calendar month (first day of month).

    Lines without product or date are ignored; a month whose quantities are
    all NULL sums to 0, negative quantities count, and months without lines
    are absent.
    """
    dated = history.where(F.col("product_id").isNotNull() & F.col("order_date").isNotNull())
    return dated.groupBy(
        "product_id", F.trunc("order_date", "month").alias("year_month")
    ).agg(F.coalesce(F.sum("quantity"), F.lit(0)).cast("long").alias("quantity"))


def month_index(monthly: DataFrame) -> DataFrame:
    """Adds ``time_index``: 0-based position of the month among its product's months.

    Gaps between observed months collapse.  The window is partitioned by
    product and holds at most one row per calendar month.
    """
    by_product = Window.partitionBy("product_id").orderBy("year_month")
    return monthly.withColumn("time_index", (F.row_number().over(by_product) - 1).cast("int"))


def forecastable_products(monthly: DataFrame, min_months: int = 3) -> DataFrame:
    """Products with at least ``min_months`` observed months, with their month counts."""
    return (
        monthly.groupBy("product_id")
        .agg(F.count(F.lit(1)).alias("months"))
        .where(F.col("months") >= min_months)
    )


def products_with_sales(monthly: DataFrame) -> DataFrame:
    """Distinct products that appear in the monthly series."""
    return monthly.select("product_id").distinct()


HISTORY_CTE = """
history AS (
    SELECT DISTINCT i.item_id, i.order_id, i.product_id, o.order_date, i.quantity
    FROM sales_order_items i JOIN sales_orders o ON i.order_id = o.order_id
)"""

MONTHLY_CTE = (
    HISTORY_CTE
    + """,
monthly AS (
    SELECT product_id, CAST(date_trunc('month', order_date) AS DATE) AS year_month,
           CAST(coalesce(sum(quantity), 0) AS BIGINT) AS quantity
    FROM history
    WHERE product_id IS NOT NULL AND order_date IS NOT NULL
    GROUP BY product_id, date_trunc('month', order_date)
)"""
)

INDEXED_CTE = (
    MONTHLY_CTE
    + """,
indexed AS (
    SELECT *, CAST(row_number() OVER (PARTITION BY product_id ORDER BY year_month) - 1 AS INT)
              AS time_index
    FROM monthly
)"""
)

SALES_HISTORY_SQL = (
    "WITH" + HISTORY_CTE + "\nSELECT item_id, product_id, order_date, quantity FROM history"
)
MONTHLY_DEMAND_SQL = "WITH" + MONTHLY_CTE + "\nSELECT * FROM monthly"
MONTH_INDEX_SQL = "WITH" + INDEXED_CTE + "\nSELECT * FROM indexed"
FORECASTABLE_PRODUCTS_SQL = (
    "WITH"
    + MONTHLY_CTE
    + """
SELECT product_id, count(*) AS months FROM monthly GROUP BY product_id HAVING count(*) >= 3"""
)
PRODUCTS_WITH_SALES_SQL = "WITH" + MONTHLY_CTE + "\nSELECT DISTINCT product_id FROM monthly"
