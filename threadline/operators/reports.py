"""Reporting operators: catalogue lookups, sales totals, purchase-order views.

Sales lines are dealt by a uniform key and de-duplicated before they meet ``products`` on ``product_id``; the busy product then costs a
skewed join partition that adaptive execution splits, never a skewed
aggregate.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from threadline.functions.text import fold_name
from threadline.operators.sales import distinct_lines
from threadline.operators.scoring import distinct_orders
from threadline.operators.tasks import task_count
from threadline.sources.tables import query_with_params


def list_suppliers(suppliers: DataFrame) -> DataFrame:
    """All suppliers with name, rating and promised delivery days, as stored."""
    return suppliers.select("supplier_id", "supplier_name", "rating", "avg_delivery_days")


def named_sales(items: DataFrame, products: DataFrame) -> DataFrame:
    """Distinct sales lines with their product name; unknown products are dropped."""
    lines = distinct_lines(items)
    names = products.select("product_id", "product_name")
    return lines.join(names, "product_id").select(
        "item_id", "order_id", "product_id", "product_name", "quantity"
    )


def total_sold(items: DataFrame, products: DataFrame) -> DataFrame:
    """Units sold per exact product name; products sharing a name are summed.

    Distinct lines are summed per product first, so the join with the
    catalogue sees one row per product and the busy product is never a skewed
    join partition.
    """
    per_product = distinct_lines(items).groupBy("product_id").agg(F.sum("quantity").alias("units"))
    names = products.select("product_id", "product_name")
    return (
        per_product.join(names, "product_id")
        .groupBy("product_name")
        .agg(F.sum("units").cast("long").alias("total_sold"))
    )


def total_sold_ci(items: DataFrame, products: DataFrame) -> DataFrame:
    """Units sold per name compared without regard to case or accents.

    Totals are first reduced per exact name; only the distinct names pass
    through the Unicode folding, then the folded keys are summed.
    """
    per_name = total_sold(items, products)
    return (
        per_name.withColumn("name_key", fold_name(F.col("product_name")))
        .groupBy("name_key")
        .agg(F.sum("total_sold").cast("long").alias("total_sold"))
    )


def orders_with_supplier(purchase_orders: DataFrame, suppliers: DataFrame) -> DataFrame:
    """Distinct purchase-order rows with the supplier's name; unknown suppliers give NULL."""
    names = suppliers.select("supplier_id", "supplier_name")
    return distinct_orders(purchase_orders).join(names, "supplier_id", "left").select(
        "po_id",
        "supplier_name",
        "order_date",
        "expected_delivery",
        "total_amount",
        F.col("status").alias("po_status"),
    )


def recent_order():
    """Total order of the recent-orders list: newest first, then stable tie-breaks."""
    return [
        F.col("order_date").desc_nulls_last(),
        F.col("po_id").desc_nulls_last(),
        F.col("supplier_name").asc_nulls_last(),
        F.col("expected_delivery").asc_nulls_last(),
        F.col("total_amount").asc_nulls_last(),
        F.col("po_status").asc_nulls_last(),
    ]


def recent_purchase_orders(
    purchase_orders: DataFrame, suppliers: DataFrame, n: int = 10
) -> DataFrame:
    """The ``n`` newest purchase orders with supplier names, ranked 1..n.

    The ``n`` newest pairs of order date and id are found first, on two columns;
    only the orders with those pairs are de-duplicated, named and ranked.
    """
    newest = (
        purchase_orders.select(F.col("order_date").alias("_date"), F.col("po_id").alias("_id"))
        .distinct()
        .orderBy(F.col("_date").desc_nulls_last(), F.col("_id").desc_nulls_last())
        .limit(n)
    )
    # ``newest`` holds at most ``n`` rows.
    orders = purchase_orders.join(
        F.broadcast(newest),
        F.col("order_date").eqNullSafe(F.col("_date")) & F.col("po_id").eqNullSafe(F.col("_id")),
        "left_semi",
    )
    top = orders_with_supplier(orders, suppliers).orderBy(*recent_order()).limit(n)
    ranked = top.withColumn(
        "rank", F.row_number().over(Window.orderBy(*recent_order())).cast("int")
    )
    return ranked.select(
        "rank",
        "po_id",
        "supplier_name",
        "order_date",
        "expected_delivery",
        "total_amount",
        "po_status",
    )


def open_purchase_orders(
    purchase_orders: DataFrame, suppliers: DataFrame, as_of: dt.date
) -> DataFrame:
    """Undelivered orders with their days overdue, beside their supplier's open and overdue orders.

    A delivery date on any row of an order closes it.  Orders not yet due have
    negative days, orders without an expected date none.  An order exported
    twice with different values gives two rows but counts once.
    """
    delivered = purchase_orders.where(F.col("actual_delivery_date").isNotNull()).select("po_id")
    overdue = F.datediff(F.lit(as_of), F.col("expected_delivery"))
    undelivered = (
        purchase_orders.where(F.col("actual_delivery_date").isNull())
        .join(delivered.distinct(), "po_id", "left_anti")
        .withColumn("days_overdue", overdue)
    )
    counts = undelivered.groupBy(F.col("supplier_id").alias("_supplier")).agg(
        F.count_distinct("po_id").alias("supplier_open_orders"),
        F.count_distinct(F.when(F.col("days_overdue") > 0, F.col("po_id"))).alias(
            "supplier_overdue_orders"
        ),
    )
    names = suppliers.select("supplier_id", "supplier_name")
    return (
        undelivered.distinct()
        .join(counts, F.col("supplier_id").eqNullSafe(F.col("_supplier")))
        .join(names, "supplier_id", "left")
        .select(
            "po_id",
            "supplier_id",
            "supplier_name",
            "order_date",
            "expected_delivery",
            F.col("status").alias("po_status"),
            "days_overdue",
            "supplier_open_orders",
            "supplier_overdue_orders",
        )
    )


def purchase_order_detail(
    purchase_orders: DataFrame, order_items: DataFrame, products: DataFrame
) -> DataFrame:
    """Products and quantities on every purchase order, with the order's status.

    Orders are de-duplicated on a ``po_id`` hash partitioning that the join on
    ``po_id`` reuses.
    """
    orders = distinct_orders(purchase_orders).select("po_id", "status")
    lines = order_items.select("po_id", "product_id", "order_quantity")
    names = products.select("product_id", "product_name")
    return (
        orders.join(lines, "po_id")
        .join(names, "product_id")
        .select("po_id", "product_name", "order_quantity", F.col("status").alias("po_status"))
    )


def purchase_order_lookup(
    spark: SparkSession,
    purchase_orders: DataFrame,
    order_items: DataFrame,
    products: DataFrame,
    po_id: int | None,
) -> DataFrame:
    """Lines of one purchase order, with ``po_id`` passed as a bound SQL parameter.

    The value never enters the query text; the filter is pushed into both
    Parquet scans through the join keys.
    """
    detail = purchase_order_detail(purchase_orders, order_items, products)
    return query_with_params(
        spark,
        "SELECT po_id, product_name, order_quantity, po_status FROM {detail} "
        "WHERE po_id = :po_id",
        {"po_id": None if po_id is None else int(po_id)},
        detail=detail,
    )


def priced_lines(items: DataFrame, products: DataFrame) -> DataFrame:
    """Distinct sales lines valued at their product's selling price, exact to the cent."""
    lines = distinct_lines(items)
    prices = products.select("product_id", "unit_price")
    return lines.join(prices, "product_id").select(
        "item_id",
        "order_id",
        "product_id",
        "quantity",
        "unit_price",
        (F.col("quantity").cast("decimal(10,0)") * F.col("unit_price")).alias("line_amount"),
    )


def order_totals(items: DataFrame, products: DataFrame) -> DataFrame:
    """Each sales order's value recomputed from its priced lines.

    Quantities are summed per (order, product) before the price lookup: the
    price is constant per product, so the exact total is unchanged and repeated
    products of an order are priced once.  Neither orders nor their products
    repeat much, so rows are dealt over tasks of a fixed size before each sum.
    """
    tasks = task_count(items)
    per_product = (
        distinct_lines(items.where(F.col("order_id").isNotNull()), "order_id", "product_id", tasks=tasks)
        .groupBy("order_id", "product_id")
        .agg(F.sum("quantity").alias("units"))
    )
    prices = products.select("product_id", "unit_price")
    amount = F.col("units").cast("decimal(20,0)") * F.col("unit_price")
    return (
        per_product.join(prices, "product_id")
        .select("order_id", amount.alias("amount"))
        .repartition(tasks, "order_id")
        .groupBy("order_id")
        .agg(F.sum("amount").cast("decimal(12,2)").alias("total_amount"))
    )


def draft_invoices(purchase_orders: DataFrame, lag_days: int = 5) -> DataFrame:
    """One draft invoice per distinct (po_id, order_date, total_amount), dated ``lag_days`` later."""
    keys = purchase_orders.select("po_id", "order_date", "total_amount").distinct()
    return keys.select(
        F.col("po_id").alias("invoice_id"),
        "po_id",
        F.date_add("order_date", lag_days).alias("invoice_date"),
        F.col("total_amount").alias("invoice_amount"),
    )


def sample_rows(order_items: DataFrame, n: int = 5) -> DataFrame:
    """Top ``n`` lines of every purchase order by quantity (NULL last), then line id.

    A ranking filter over ``row_number`` lets Spark cut each group to ``n``
    rows before the exchange (``WindowGroupLimit``).
    """
    lines = order_items.where(F.col("po_id").isNotNull()).select(
        "po_item_id", "po_id", "product_id", "order_quantity"
    )
    order = Window.partitionBy("po_id").orderBy(
        F.col("order_quantity").desc_nulls_last(), F.col("po_item_id").asc_nulls_last()
    )
    return (
        lines.withColumn("rank", F.row_number().over(order).cast("int"))
        .where(F.col("rank") <= n)
        .select("po_id", "rank", "po_item_id", "product_id", "order_quantity")
    )


_LINES_CTE = """
lines AS (SELECT DISTINCT item_id, order_id, product_id, quantity FROM sales_order_items),
named AS (
    SELECT l.item_id, l.order_id, l.product_id, p.product_name, l.quantity
    FROM lines l JOIN products p ON l.product_id = p.product_id
),
priced AS (
    SELECT l.item_id, l.order_id, l.product_id, l.quantity, p.unit_price,
           CAST(l.quantity AS DECIMAL(10,0)) * p.unit_price AS line_amount
    FROM lines l JOIN products p ON l.product_id = p.product_id
)"""

LIST_SUPPLIERS_SQL = "SELECT supplier_id, supplier_name, rating, avg_delivery_days FROM suppliers"
NAMED_SALES_SQL = "WITH" + _LINES_CTE + "\nSELECT * FROM named"
TOTAL_SOLD_SQL = (
    "WITH"
    + _LINES_CTE
    + "\nSELECT product_name, CAST(sum(quantity) AS BIGINT) AS total_sold FROM named "
    "GROUP BY product_name"
)
TOTAL_SOLD_CI_SQL = (
    "WITH"
    + _LINES_CTE
    + "\nSELECT lower(strip_accents(product_name)) AS name_key, "
    "CAST(sum(quantity) AS BIGINT) AS total_sold FROM named GROUP BY 1"
)
PRICED_LINES_SQL = "WITH" + _LINES_CTE + "\nSELECT * FROM priced"
ORDER_TOTALS_SQL = (
    "WITH"
    + _LINES_CTE
    + "\nSELECT order_id, CAST(sum(line_amount) AS DECIMAL(12,2)) AS total_amount FROM priced "
    "WHERE order_id IS NOT NULL GROUP BY order_id"
)

_ORDERS_CTE = """
orders AS (SELECT DISTINCT * FROM purchase_orders),
with_supplier AS (
    SELECT o.po_id, s.supplier_name, o.order_date, o.expected_delivery, o.total_amount,
           o.status AS po_status
    FROM orders o LEFT JOIN suppliers s ON o.supplier_id = s.supplier_id
),
detail AS (
    SELECT o.po_id, p.product_name, i.order_quantity, o.status AS po_status
    FROM orders o JOIN purchase_order_items i ON o.po_id = i.po_id
    JOIN products p ON i.product_id = p.product_id
)"""

ORDERS_WITH_SUPPLIER_SQL = "WITH" + _ORDERS_CTE + "\nSELECT * FROM with_supplier"
RECENT_PURCHASE_ORDERS_SQL = (
    "WITH"
    + _ORDERS_CTE
    + """
SELECT * FROM (
    SELECT CAST(row_number() OVER (ORDER BY order_date DESC NULLS LAST, po_id DESC,
               supplier_name ASC NULLS LAST, expected_delivery ASC NULLS LAST,
               total_amount ASC NULLS LAST, po_status ASC NULLS LAST) AS INT) AS rank, *
    FROM with_supplier
) WHERE rank <= 10"""
)
PURCHASE_ORDER_DETAIL_SQL = "WITH" + _ORDERS_CTE + "\nSELECT * FROM detail"
# The lookup as run by default: the smallest id of an order that has lines.
PURCHASE_ORDER_LOOKUP_SQL = (
    "WITH"
    + _ORDERS_CTE
    + "\nSELECT * FROM detail WHERE po_id = (SELECT min(po_id) FROM purchase_order_items "
    "WHERE po_id IN (SELECT po_id FROM purchase_orders))"
)
DRAFT_INVOICES_SQL = """
SELECT po_id AS invoice_id, po_id, CAST(order_date + 5 AS DATE) AS invoice_date,
       total_amount AS invoice_amount
FROM (SELECT DISTINCT po_id, order_date, total_amount FROM purchase_orders)"""
SAMPLE_ROWS_SQL = """
SELECT po_id, rank, po_item_id, product_id, order_quantity FROM (
    SELECT *, CAST(row_number() OVER (PARTITION BY po_id ORDER BY order_quantity DESC NULLS LAST,
                                      po_item_id) AS INT) AS rank
    FROM (SELECT DISTINCT po_item_id, po_id, product_id, order_quantity
          FROM purchase_order_items WHERE po_id IS NOT NULL)
) WHERE rank <= 5"""
OPEN_PURCHASE_ORDERS_SQL = """
WITH undelivered AS (
    SELECT DISTINCT *, datediff('day', expected_delivery, DATE '2025-01-01') AS days_overdue
    FROM purchase_orders o
    WHERE NOT EXISTS (
        SELECT 1 FROM purchase_orders d
        WHERE d.po_id = o.po_id AND d.actual_delivery_date IS NOT NULL
    )
),
counts AS (
    SELECT supplier_id, count(DISTINCT po_id) AS open_orders,
           count(DISTINCT CASE WHEN days_overdue > 0 THEN po_id END) AS overdue_orders
    FROM undelivered GROUP BY supplier_id
)
SELECT u.po_id, u.supplier_id, s.supplier_name, u.order_date, u.expected_delivery,
       u.status AS po_status, CAST(u.days_overdue AS INT) AS days_overdue,
       c.open_orders AS supplier_open_orders, c.overdue_orders AS supplier_overdue_orders
FROM undelivered u
JOIN counts c ON u.supplier_id IS NOT DISTINCT FROM c.supplier_id
LEFT JOIN suppliers s ON u.supplier_id = s.supplier_id"""
