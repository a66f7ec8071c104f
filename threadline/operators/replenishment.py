"""Reorder recommendations and the automated purchase-order draft.

Stock rows are compared with the run's forecast per warehouse row: safety
stock is a fifth of forecast demand (rounded half to even, exactly), required
stock is demand plus safety stock, and the shortfall is reordered.  A run with
recommendations drafts one purchase order for the default supplier (the lowest
supplier id) with one line per recommendation.
"""

from __future__ import annotations

import datetime as dt
from fractions import Fraction

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from threadline.functions.ids import assign_ids
from threadline.functions.numeric import div_round_half_even, sql_round_half_even
from threadline.functions.scalars import attach_row
from threadline.operators.forecast import SUMS_CTE, latest_forecast

RECOMMENDATION_COLUMNS = [
    "product_id",
    "current_stock",
    "predicted_demand",
    "reorder_quantity",
    "recommendation_date",
]


def safety_stock(demand: Column, safety_ratio: float = 0.2) -> Column:
    """``demand * safety_ratio`` rounded half to even, computed exactly.

    The ratio may have six decimals; one with more is rejected, since its product could overflow.
    """
    ratio = Fraction(str(safety_ratio))
    if ratio.denominator > 1_000_000:
        raise ValueError(f"safety_ratio has more than six decimals: {safety_ratio}")
    return div_round_half_even(
        demand.cast("long") * F.lit(ratio.numerator), F.lit(ratio.denominator).cast("long")
    )


def stock_vs_forecast(inventory: DataFrame, forecast: DataFrame) -> DataFrame:
    """Pairs every stock row with its product's forecast (one row per warehouse row)."""
    stock = inventory.select("inventory_id", "product_id", "current_stock").where(
        F.col("product_id").isNotNull()
    )
    demand = forecast.select("product_id", "predicted_demand")
    return stock.join(demand, "product_id").select(
        "inventory_id", "product_id", "current_stock", "predicted_demand"
    )


def stock_targets(paired: DataFrame, safety_ratio: float = 0.2) -> DataFrame:
    """Adds safety_stock and required_stock = predicted_demand + safety_stock."""
    safety = safety_stock(F.col("predicted_demand"), safety_ratio)
    return paired.withColumn("safety_stock", safety).withColumn(
        "required_stock", F.col("predicted_demand") + F.col("safety_stock")
    )


def reorder_quantities(targets: DataFrame) -> DataFrame:
    """Adds reorder_quantity = required - current stock, floored at 0; NULL for NULL stock."""
    gap = F.col("required_stock") - F.col("current_stock").cast("long")
    return targets.withColumn(
        "reorder_quantity", F.when(gap > 0, gap).when(gap.isNotNull(), F.lit(0).cast("long"))
    )


def recommend_reorders(
    inventory: DataFrame,
    forecast: DataFrame,
    as_of: dt.date,
    safety_ratio: float = 0.2,
    pool_warehouses: bool = False,
) -> DataFrame:
    """Warehouse rows whose stock falls short of demand plus safety stock.

    With ``pool_warehouses`` a product's stock is summed over its warehouses
    first and compared once (see ``recommend_reorders_pooled``).
    """
    if pool_warehouses:
        return recommend_reorders_pooled(inventory, forecast, as_of, safety_ratio)
    quantities = reorder_quantities(
        stock_targets(stock_vs_forecast(inventory, forecast), safety_ratio)
    )
    return (
        quantities.where(F.col("reorder_quantity") > 0)
        .withColumn("recommendation_date", F.lit(as_of).cast("date"))
        .select(*RECOMMENDATION_COLUMNS)
    )


def recommend_reorders_pooled(
    inventory: DataFrame, forecast: DataFrame, as_of: dt.date, safety_ratio: float = 0.2
) -> DataFrame:
    """Per-product recommendations with stock summed over the product's warehouses.

    Stock is aggregated before the join, so the join sees one row per product.
    """
    pooled = (
        inventory.where(F.col("product_id").isNotNull() & F.col("current_stock").isNotNull())
        .groupBy("product_id")
        .agg(F.sum("current_stock").cast("long").alias("current_stock"))
    )
    demand = forecast.select("product_id", "predicted_demand")
    required = F.col("predicted_demand") + safety_stock(F.col("predicted_demand"), safety_ratio)
    return (
        pooled.join(demand, "product_id")
        .withColumn("reorder_quantity", required - F.col("current_stock"))
        .where(F.col("reorder_quantity") > 0)
        .withColumn("recommendation_date", F.lit(as_of).cast("date"))
        .select(*RECOMMENDATION_COLUMNS)
    )


def recommend_reorders_from_log(
    inventory: DataFrame,
    forecast_log: DataFrame,
    as_of: dt.date,
    safety_ratio: float = 0.2,
    latest_only: bool = False,
) -> DataFrame:
    """Recommendations against a forecast log, with no date filter.

    By default every logged forecast of a product fans out into its own
    recommendation, as comparing stock with an accumulated log does.  With
    ``latest_only`` each product keeps only its newest forecast (larger value
    on ties) first.
    """
    if latest_only:
        forecast_log = latest_forecast(forecast_log)
    stock = inventory.where(
        F.col("product_id").isNotNull() & F.col("current_stock").isNotNull()
    ).select("product_id", "current_stock")
    demand = forecast_log.select("product_id", "predicted_demand")
    required = F.col("predicted_demand") + safety_stock(F.col("predicted_demand"), safety_ratio)
    return (
        stock.join(demand, "product_id")
        .withColumn("reorder_quantity", required - F.col("current_stock"))
        .where(F.col("reorder_quantity") > 0)
        .withColumn("recommendation_date", F.lit(as_of).cast("date"))
        .select(*RECOMMENDATION_COLUMNS)
    )


def reorder_status(recommendations: DataFrame, products: DataFrame) -> DataFrame:
    """Recommendations with their product name; recommendations of unknown products drop."""
    names = products.select("product_id", "product_name")
    return recommendations.join(names, "product_id").select(
        "product_id",
        "product_name",
        "current_stock",
        "predicted_demand",
        "reorder_quantity",
        "recommendation_date",
    )


def default_supplier(suppliers: DataFrame) -> DataFrame:
    """The lowest supplier id, as one row; no row when there is no supplier."""
    return suppliers.agg(F.min("supplier_id").alias("supplier_id")).where(
        F.col("supplier_id").isNotNull()
    )


def draft_order_header(
    recommendations: DataFrame,
    suppliers: DataFrame,
    purchase_orders: DataFrame,
    as_of: dt.date,
) -> DataFrame:
    """The single purchase-order header a run with recommendations creates.

    The three inputs are reduced in one global aggregate over their union (no
    join): whether a recommendation exists, the highest order id and the lowest
    supplier id.  With recommendations but no supplier, evaluation fails.
    """
    null_long = F.lit(None).cast("long")
    facts = (
        recommendations.select(F.lit(1).alias("has_rec"), null_long.alias("po"), null_long.alias("sup"))
        .unionByName(
            purchase_orders.select(F.lit(0).alias("has_rec"), F.col("po_id").alias("po"), null_long.alias("sup"))
        )
        .unionByName(
            suppliers.select(F.lit(0).alias("has_rec"), null_long.alias("po"), F.col("supplier_id").alias("sup"))
        )
        .agg(
            F.max("has_rec").alias("has_rec"),
            F.max("po").alias("max_po"),
            F.min("sup").alias("min_sup"),
        )
    )
    # The check is part of the row filter, so it runs whichever columns are read.
    failure = F.raise_error(F.lit("no supplier to draft the purchase order for")).cast("boolean")
    has_supplier = F.when(F.col("min_sup").isNull(), failure).otherwise(F.lit(True))
    drafted = F.when(F.col("has_rec") == 1, has_supplier).otherwise(F.lit(False))
    return facts.where(drafted).select(
        (F.coalesce(F.col("max_po"), F.lit(0)) + 1).cast("long").alias("po_id"),
        F.col("min_sup").cast("long").alias("supplier_id"),
        F.lit(as_of).cast("date").alias("order_date"),
        F.lit(None).cast("date").alias("expected_delivery"),
        F.lit(None).cast("decimal(12,2)").alias("total_amount"),
        F.lit("CREATED").alias("status"),
        F.lit(None).cast("date").alias("actual_delivery_date"),
    )


def draft_order_lines(
    recommendations: DataFrame, header: DataFrame, order_items: DataFrame
) -> DataFrame:
    """One purchase-order line per recommendation, on the drafted header.

    Line ids continue from the highest existing ``po_item_id`` in order of
    (product_id, order_quantity), numbered in ranges of about equal size so no
    single task sorts all lines.  ``header`` has at most one row.
    """
    null_long = F.lit(None).cast("long")
    start = (
        order_items.select(F.col("po_item_id").alias("_item"), null_long.alias("po_id"))
        .unionByName(header.select(null_long.alias("_item"), "po_id"))
        .agg(F.coalesce(F.max("_item"), F.lit(0)).alias("_base"), F.max("po_id").alias("po_id"))
        .where(F.col("po_id").isNotNull())
    )
    lines = attach_row(
        recommendations.select(
            "product_id", F.col("reorder_quantity").cast("long").alias("order_quantity")
        ),
        start,
    )
    numbered = assign_ids(
        lines, "po_item_id", F.col("_base") + 1, ["product_id", "order_quantity"]
    )
    return numbered.select("po_item_id", "po_id", "product_id", "order_quantity")


_FORECAST_CTE = (
    SUMS_CTE
    + f""",
forecast AS (
    SELECT product_id,
           CAST({sql_round_half_even("6 * sxy - 2 * (n - 1) * sy", "n * (n - 1)")} AS BIGINT)
               AS predicted_demand
    FROM sums
)"""
)

_QUANTITIES_CTE = (
    _FORECAST_CTE
    + f""",
paired AS (
    SELECT i.inventory_id, i.product_id, i.current_stock, f.predicted_demand
    FROM inventory i JOIN forecast f ON i.product_id = f.product_id
),
targets AS (
    SELECT *, CAST({sql_round_half_even("predicted_demand", "5")} AS BIGINT) AS safety_stock
    FROM paired
),
quantities AS (
    SELECT *, predicted_demand + safety_stock AS required_stock,
           CASE WHEN current_stock IS NULL THEN NULL
                WHEN predicted_demand + safety_stock - current_stock > 0
                THEN predicted_demand + safety_stock - current_stock ELSE 0 END AS reorder_quantity
    FROM targets
)"""
)

STOCK_VS_FORECAST_SQL = "WITH" + _QUANTITIES_CTE + "\nSELECT * FROM paired"
STOCK_TARGETS_SQL = (
    "WITH"
    + _QUANTITIES_CTE
    + "\nSELECT *, predicted_demand + safety_stock AS required_stock FROM targets"
)
REORDER_QUANTITIES_SQL = "WITH" + _QUANTITIES_CTE + "\nSELECT * FROM quantities"
_RECOMMEND_CTE = (
    _QUANTITIES_CTE
    + """,
recs AS (
    SELECT product_id, current_stock, predicted_demand, reorder_quantity,
           DATE '2025-01-01' AS recommendation_date
    FROM quantities WHERE reorder_quantity > 0
)"""
)
RECOMMEND_REORDERS_SQL = "WITH" + _RECOMMEND_CTE + "\nSELECT * FROM recs"
REORDER_STATUS_SQL = (
    "WITH"
    + _RECOMMEND_CTE
    + """
SELECT r.product_id, p.product_name, r.current_stock, r.predicted_demand, r.reorder_quantity,
       r.recommendation_date
FROM recs r JOIN products p ON r.product_id = p.product_id"""
)
RECOMMEND_REORDERS_POOLED_SQL = (
    "WITH"
    + _FORECAST_CTE
    + f""",
pooled AS (
    SELECT product_id, CAST(sum(current_stock) AS BIGINT) AS current_stock FROM inventory
    WHERE product_id IS NOT NULL AND current_stock IS NOT NULL GROUP BY product_id
),
q AS (
    SELECT p.product_id, p.current_stock, f.predicted_demand,
           f.predicted_demand + CAST({sql_round_half_even("f.predicted_demand", "5")} AS BIGINT)
               - p.current_stock AS reorder_quantity
    FROM pooled p JOIN forecast f ON p.product_id = f.product_id
)
SELECT *, DATE '2025-01-01' AS recommendation_date FROM q WHERE reorder_quantity > 0"""
)
DEFAULT_SUPPLIER_SQL = (
    "SELECT min(supplier_id) AS supplier_id FROM suppliers HAVING min(supplier_id) IS NOT NULL"
)
DRAFT_ORDER_HEADER_SQL = (
    "WITH"
    + _RECOMMEND_CTE
    + """
SELECT coalesce((SELECT max(po_id) FROM purchase_orders), 0) + 1 AS po_id,
       (SELECT min(supplier_id) FROM suppliers) AS supplier_id,
       DATE '2025-01-01' AS order_date, CAST(NULL AS DATE) AS expected_delivery,
       CAST(NULL AS DECIMAL(12,2)) AS total_amount, 'CREATED' AS status,
       CAST(NULL AS DATE) AS actual_delivery_date
WHERE EXISTS (SELECT 1 FROM recs)"""
)
DRAFT_ORDER_LINES_SQL = (
    "WITH"
    + _RECOMMEND_CTE
    + """
SELECT coalesce((SELECT max(po_item_id) FROM purchase_order_items), 0)
           + row_number() OVER (ORDER BY product_id, reorder_quantity) AS po_item_id,
       coalesce((SELECT max(po_id) FROM purchase_orders), 0) + 1 AS po_id,
       product_id, reorder_quantity AS order_quantity
FROM recs"""
)
