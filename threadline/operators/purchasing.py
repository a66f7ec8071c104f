"""Purchasing: stock on its way, prices by supplier and expected deliveries.

An order may be exported more than once; each report reduces orders to one row before it uses them,
so a repeated export changes nothing.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from threadline.functions.numeric import div_round_half_up
from threadline.functions.scalars import attach_row


def stock_position(
    products: DataFrame, inventory: DataFrame, purchase_orders: DataFrame, order_items: DataFrame
) -> DataFrame:
    """Stock on hand and on order beside each product's reorder level.

    ``stock_status`` is ``unknown`` (no reorder level), ``in_stock``, ``on_order`` (enough with what
    is on its way) or ``order_now``.  An order is on its way until any of its rows has a delivery
    date.  Stock rows and order lines are summed per product in one aggregate.
    """
    still_open = purchase_orders.groupBy("po_id").agg(F.count("actual_delivery_date").alias("delivered"))
    coming = order_items.join(still_open.where(F.col("delivered") == 0), "po_id", "left_semi")
    zero = F.lit(0).cast("bigint")
    sums = (
        inventory.select("product_id", F.col("current_stock").cast("bigint").alias("on_hand"), zero.alias("on_order"))
        .unionByName(coming.select("product_id", zero.alias("on_hand"), F.col("order_quantity").alias("on_order")))
        .groupBy("product_id")
        .agg(*(F.coalesce(F.sum(c), zero).alias(c) for c in ("on_hand", "on_order")))
    )
    level = F.col("reorder_level")
    status = (
        F.when(level.isNull(), "unknown")
        .when(F.col("on_hand") > level, "in_stock")
        .when(F.col("on_hand") + F.col("on_order") > level, "on_order")
        .otherwise("order_now")
    )
    return (
        products.select("product_id", "product_name", "reorder_level")
        .join(sums, "product_id", "left")
        .fillna(0, ["on_hand", "on_order"])
        .withColumn("stock_status", status)
    )


def product_supplier_prices(
    purchase_orders: DataFrame, order_items: DataFrame, suppliers: DataFrame
) -> DataFrame:
    """Mean purchase price of each product at each supplier, ranked from the cheapest.

    Every line has one vote.  The mean is rounded half up to cents, exactly, and equal prices share
    a rank.
    """
    orders = (
        purchase_orders.where(F.col("supplier_id").isNotNull())
        .groupBy("po_id", "supplier_id")
        .agg(F.max("order_date").alias("order_date"))
    )
    priced = order_items.where(F.col("product_id").isNotNull() & F.col("unit_price").isNotNull())
    cents = F.sum((F.col("unit_price") * 100).cast("bigint"))
    prices = (
        priced.select("po_id", "product_id", "unit_price")
        .join(orders, "po_id")
        .groupBy("product_id", "supplier_id")
        .agg(F.count("*").alias("lines"), cents.alias("cents"), F.max("order_date").alias("last_ordered"))
        .withColumn("cents", div_round_half_up(F.col("cents"), F.col("lines")))
    )
    # A product has at most one row per supplier.
    cheapest_first = Window.partitionBy("product_id").orderBy("cents")
    names = suppliers.select("supplier_id", "supplier_name")
    return (
        prices.withColumn("price_rank", F.rank().over(cheapest_first))
        .join(names, "supplier_id", "left")
        .select(
            "product_id",
            "supplier_id",
            "supplier_name",
            "lines",
            (F.col("cents").cast("decimal(12,0)") / 100).cast("decimal(10,2)").alias("avg_price"),
            "last_ordered",
            "price_rank",
        )
    )


#: Deliveries expected in the last days before the run are left out when delays are learned: those
#: that are already there came early, and the late ones are still missing.
SETTLING_DAYS = 30
#: Weight, in deliveries, of the delay usual among all suppliers in each supplier's own.
COMMON_WEIGHT = 2


def predict_deliveries(purchase_orders: DataFrame, as_of: dt.date) -> DataFrame:
    """When each order that isn't delivered on ``as_of`` will arrive.

    The prediction is the expected date plus the supplier's usual delay, and never before
    ``as_of``.  The usual delay is the median over deliveries before ``as_of``, drawn towards that
    of all suppliers where there are few.  Delays are whole days, so the state of an exact median
    is small however many deliveries a supplier made.
    """
    day = F.lit(as_of).cast("date")
    orders = purchase_orders.groupBy("po_id").agg(
        F.min("supplier_id").alias("supplier_id"),
        F.min("actual_delivery_date").alias("delivered"),
        F.max("expected_delivery").alias("expected_delivery"),
    )
    settled = orders.where((F.col("delivered") < day) & (F.col("expected_delivery") < F.date_sub(day, SETTLING_DAYS)))
    delays = settled.select("supplier_id", F.datediff("delivered", "expected_delivery").alias("delay"))
    common = delays.agg(F.coalesce(F.median("delay"), F.lit(0.0)).alias("common"))
    own = delays.groupBy("supplier_id").agg(F.median("delay").alias("own"), F.count("*").alias("n"))
    waiting = orders.where(F.col("delivered").isNull() | (F.col("delivered") >= day)).drop("delivered")
    n = F.coalesce("n", F.lit(0))
    delay = (n * F.coalesce("own", F.lit(0.0)) + COMMON_WEIGHT * F.col("common")) / (n + COMMON_WEIGHT)
    arrival = F.date_add("expected_delivery", F.round(delay).cast("int"))
    return attach_row(waiting.join(own, "supplier_id", "left"), common).select(
        "po_id",
        "expected_delivery",
        F.when(F.col("expected_delivery").isNotNull(), F.greatest(arrival, day)).alias("predicted_delivery"),
    )


STOCK_POSITION_SQL = """
WITH coming AS (
    SELECT product_id, sum(order_quantity) AS n FROM purchase_order_items
    WHERE po_id IN (SELECT po_id FROM purchase_orders GROUP BY po_id HAVING count(actual_delivery_date) = 0)
    GROUP BY product_id
),
here AS (SELECT product_id, sum(current_stock) AS n FROM inventory GROUP BY product_id)
SELECT p.product_id, product_name, reorder_level, coalesce(h.n, 0) AS on_hand, coalesce(c.n, 0) AS on_order,
       CASE WHEN reorder_level IS NULL THEN 'unknown'
            WHEN coalesce(h.n, 0) > reorder_level THEN 'in_stock'
            WHEN coalesce(h.n, 0) + coalesce(c.n, 0) > reorder_level THEN 'on_order'
            ELSE 'order_now' END AS stock_status
FROM products p LEFT JOIN here h ON p.product_id = h.product_id LEFT JOIN coming c ON p.product_id = c.product_id"""
PRODUCT_SUPPLIER_PRICES_SQL = """
WITH orders AS (
    SELECT po_id, supplier_id, max(order_date) AS order_date FROM purchase_orders
    WHERE supplier_id IS NOT NULL GROUP BY po_id, supplier_id
),
prices AS (
    SELECT product_id, supplier_id, count(*) AS lines, max(order_date) AS last_ordered,
           (2 * CAST(sum(unit_price) * 100 AS BIGINT) + count(*)) // (2 * count(*)) AS cents
    FROM purchase_order_items i JOIN orders o ON i.po_id = o.po_id
    WHERE product_id IS NOT NULL AND unit_price IS NOT NULL
    GROUP BY product_id, supplier_id
)
SELECT product_id, p.supplier_id, supplier_name, lines, CAST(cents / 100.0 AS DECIMAL(10,2)) AS avg_price,
       last_ordered, CAST(rank() OVER (PARTITION BY product_id ORDER BY cents) AS INT) AS price_rank
FROM prices p LEFT JOIN suppliers s ON p.supplier_id = s.supplier_id"""
