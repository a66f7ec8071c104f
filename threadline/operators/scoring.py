"""Supplier delivery and cost metrics, min-max scaling and the weighted score.

Both metrics are reduced to one row per supplier *before* they meet, so an
order's delay counts once however many lines it has.  Scaling bounds are one
global aggregate (one row) attached by broadcast; there is no unpartitioned
window.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from threadline.functions.scalars import attach_row
from threadline.storage import materialize

_PO_COLUMNS = [
    "po_id",
    "supplier_id",
    "order_date",
    "expected_delivery",
    "total_amount",
    "status",
    "actual_delivery_date",
]


def distinct_orders(purchase_orders: DataFrame) -> DataFrame:
    """Distinct purchase-order rows (exact re-exports once, changed versions kept).

    The de-duplication hashes the whole row after a map-side partial
    aggregate, so even an order exported many times never piles up in one
    task.
    """
    return purchase_orders.select(*_PO_COLUMNS).distinct()


def delivery_delays(purchase_orders: DataFrame) -> DataFrame:
    """Signed delay in days for every distinct delivered order row, whatever its status."""
    delivered = purchase_orders.where(F.col("actual_delivery_date").isNotNull())
    return distinct_orders(delivered).select(
        "po_id",
        "supplier_id",
        F.datediff("actual_delivery_date", "expected_delivery").alias("delivery_delay"),
    )


def avg_delivery_delay(delays: DataFrame) -> DataFrame:
    """Mean signed delay per supplier, one vote per delivered order row."""
    return (
        delays.where(F.col("supplier_id").isNotNull())
        .groupBy("supplier_id")
        .agg(F.avg("delivery_delay").cast("double").alias("avg_delivery_delay_days"))
    )


def supplier_line_costs(order_items: DataFrame, purchase_orders: DataFrame) -> DataFrame:
    """Supplier and purchase price of every order line, once per (line, supplier)."""
    suppliers_of_order = purchase_orders.select("po_id", "supplier_id").distinct()
    lines = order_items.select("po_item_id", "po_id", "unit_price")
    return lines.join(suppliers_of_order, "po_id").select(
        "po_item_id", "supplier_id", "unit_price"
    )


def avg_unit_cost(costs: DataFrame) -> DataFrame:
    """Mean line price per supplier, not weighted by quantity; NULL when no price."""
    return (
        costs.where(F.col("supplier_id").isNotNull())
        .groupBy("supplier_id")
        .agg(
            F.try_divide(
                F.sum("unit_price").cast("double"), F.count("unit_price").cast("double")
            ).alias("avg_unit_cost")
        )
    )


def supplier_metrics(delay: DataFrame, cost: DataFrame) -> DataFrame:
    """Suppliers present in both metric tables, with both metrics side by side."""
    return delay.join(cost, "supplier_id").select(
        "supplier_id", "avg_delivery_delay_days", "avg_unit_cost"
    )


def _scaled(value: str, lo: str, hi: str):
    span = F.col(hi) - F.col(lo)
    return (F.col(value) - F.col(lo)) / F.when(span == 0, F.lit(1.0)).otherwise(span)


def scaled_supplier_metrics(metrics: DataFrame) -> DataFrame:
    """Min-max scales both metrics over the suppliers in ``metrics``.

    A constant column scales to 0; NULL stays NULL and does not move the bounds.
    """
    bounds = metrics.agg(
        F.min("avg_delivery_delay_days").alias("_d_lo"),
        F.max("avg_delivery_delay_days").alias("_d_hi"),
        F.min("avg_unit_cost").alias("_c_lo"),
        F.max("avg_unit_cost").alias("_c_hi"),
    )
    return attach_row(metrics, bounds).select(
        "supplier_id",
        _scaled("avg_delivery_delay_days", "_d_lo", "_d_hi").alias("delivery_scaled"),
        _scaled("avg_unit_cost", "_c_lo", "_c_hi").alias("cost_scaled"),
    )


def weighted_score(
    scaled: DataFrame, as_of: dt.date, weights: tuple[float, float] = (0.6, 0.4)
) -> DataFrame:
    """supplier_score = w_delivery * (1 - delivery_scaled) + w_cost * (1 - cost_scaled)."""
    w_delivery, w_cost = weights
    score = F.lit(w_delivery) * (1 - F.col("delivery_scaled")) + F.lit(w_cost) * (
        1 - F.col("cost_scaled")
    )
    return scaled.select(
        "supplier_id",
        score.alias("supplier_score"),
        F.lit(as_of).cast("date").alias("score_date"),
    )


def score_suppliers(
    purchase_orders: DataFrame,
    order_items: DataFrame,
    as_of: dt.date,
    weights: tuple[float, float] = (0.6, 0.4),
) -> DataFrame:
    """Weighted supplier score in [0, 1], higher is better, relative to this run's suppliers.

    The metrics (one row per supplier) are computed once and checkpointed, since
    both the bounds and the scores read them.  Raises ``ValueError`` when no
    supplier has both a delivered order and a line.
    """
    metrics = materialize(
        supplier_metrics(
            avg_delivery_delay(delivery_delays(purchase_orders)),
            avg_unit_cost(supplier_line_costs(order_items, purchase_orders)),
        )
    )
    if metrics.isEmpty():
        raise ValueError("no supplier has both delivery and cost metrics")
    return weighted_score(scaled_supplier_metrics(metrics), as_of, weights)


def score_history(scores: DataFrame) -> DataFrame:
    """Each supplier's score per run date, with the score before it and the change.

    A date that was scored again counts once, with its largest score.
    """
    per_date = scores.groupBy("supplier_id", "score_date").agg(
        F.max("supplier_score").alias("supplier_score")
    )
    runs = Window.partitionBy("supplier_id").orderBy("score_date")
    return per_date.withColumn("previous_score", F.lag("supplier_score").over(runs)).withColumn(
        "score_change", F.round(F.col("supplier_score") - F.col("previous_score"), 6)
    )


def supplier_delay_quantiles_approx(delays: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Approximate median and 90th-percentile delay per supplier.

    ``percentile_approx`` keeps a mergeable sketch per supplier, so a supplier
    with a large share of orders is summarised without being sorted in one task.
    The rank error is at most ``n / accuracy``.
    """
    known = delays.where(F.col("supplier_id").isNotNull() & F.col("delivery_delay").isNotNull())
    quantiles = F.percentile_approx("delivery_delay", [0.5, 0.9], accuracy)
    return (
        known.groupBy("supplier_id")
        .agg(F.count(F.lit(1)).alias("n_delays"), quantiles.alias("_q"))
        .select(
            "supplier_id",
            "n_delays",
            F.col("_q")[0].cast("int").alias("delay_p50"),
            F.col("_q")[1].cast("int").alias("delay_p90"),
        )
    )


def supplier_scorecard(
    suppliers: DataFrame, delay: DataFrame, cost: DataFrame, scores: DataFrame
) -> DataFrame:
    """Every supplier's master data beside its metrics and this run's score."""
    return (
        suppliers.select("supplier_id", "supplier_name", "rating", "avg_delivery_days")
        .join(delay, "supplier_id", "left")
        .join(cost, "supplier_id", "left")
        .join(scores.select("supplier_id", "supplier_score"), "supplier_id", "left")
    )


_METRICS_CTE = """
orders AS (SELECT DISTINCT * FROM purchase_orders),
delays AS (
    SELECT po_id, supplier_id,
           CAST(datediff('day', expected_delivery, actual_delivery_date) AS INT) AS delivery_delay
    FROM orders WHERE actual_delivery_date IS NOT NULL
),
avg_delay AS (
    SELECT supplier_id, avg(delivery_delay)::DOUBLE AS avg_delivery_delay_days
    FROM delays WHERE supplier_id IS NOT NULL GROUP BY supplier_id
),
costs AS (
    SELECT DISTINCT i.po_item_id, o.supplier_id, i.unit_price
    FROM purchase_order_items i JOIN orders o ON i.po_id = o.po_id
),
avg_cost AS (
    SELECT supplier_id, avg(unit_price)::DOUBLE AS avg_unit_cost
    FROM costs WHERE supplier_id IS NOT NULL GROUP BY supplier_id
),
metrics AS (
    SELECT d.supplier_id, d.avg_delivery_delay_days, c.avg_unit_cost
    FROM avg_delay d JOIN avg_cost c ON d.supplier_id = c.supplier_id
),
bounds AS (
    SELECT min(avg_delivery_delay_days) AS d_lo, max(avg_delivery_delay_days) AS d_hi,
           min(avg_unit_cost) AS c_lo, max(avg_unit_cost) AS c_hi FROM metrics
),
scaled AS (
    SELECT supplier_id,
           (avg_delivery_delay_days - d_lo) / CASE WHEN d_hi = d_lo THEN 1 ELSE d_hi - d_lo END
               AS delivery_scaled,
           (avg_unit_cost - c_lo) / CASE WHEN c_hi = c_lo THEN 1 ELSE c_hi - c_lo END AS cost_scaled
    FROM metrics, bounds
),
scores AS (
    SELECT supplier_id, 0.6 * (1 - delivery_scaled) + 0.4 * (1 - cost_scaled) AS supplier_score,
           DATE '2025-01-01' AS score_date
    FROM scaled
)"""

DELIVERY_DELAYS_SQL = "WITH" + _METRICS_CTE + "\nSELECT * FROM delays"
AVG_DELIVERY_DELAY_SQL = "WITH" + _METRICS_CTE + "\nSELECT * FROM avg_delay"
SUPPLIER_LINE_COSTS_SQL = "WITH" + _METRICS_CTE + "\nSELECT * FROM costs"
AVG_UNIT_COST_SQL = "WITH" + _METRICS_CTE + "\nSELECT * FROM avg_cost"
SUPPLIER_METRICS_SQL = "WITH" + _METRICS_CTE + "\nSELECT * FROM metrics"
SCALED_SUPPLIER_METRICS_SQL = "WITH" + _METRICS_CTE + "\nSELECT * FROM scaled"
SCORE_SUPPLIERS_SQL = "WITH" + _METRICS_CTE + "\nSELECT * FROM scores"
SUPPLIER_SCORECARD_SQL = (
    "WITH"
    + _METRICS_CTE
    + """
SELECT s.supplier_id, s.supplier_name, s.rating, s.avg_delivery_days,
       d.avg_delivery_delay_days, c.avg_unit_cost, sc.supplier_score
FROM suppliers s
LEFT JOIN avg_delay d ON s.supplier_id = d.supplier_id
LEFT JOIN avg_cost c ON s.supplier_id = c.supplier_id
LEFT JOIN scores sc ON s.supplier_id = sc.supplier_id"""
)
