"""Declared schemas of the ERP tables.

Raw schemas describe the tables as the jobs receive them.  Typed schemas are
what ``load_erp_tables`` stores: identical to the raw ones except that the two
unrounded money/score columns become decimals.  Keys are 64-bit integers and
the first column of every base table is its primary key.
"""

from __future__ import annotations

import re

from pyspark.sql.types import StructType

# Raw layouts of the twelve source tables (first column = primary key).
RAW_DDL: dict[str, str] = {
    "products": "product_id BIGINT, product_name STRING, fabric_type STRING, "
    "unit_price DECIMAL(10,2), reorder_level INT, lead_time_days INT",
    "inventory": "inventory_id BIGINT, product_id BIGINT, current_stock INT, "
    "warehouse_location STRING, last_updated DATE",
    "suppliers": "supplier_id BIGINT, supplier_name STRING, rating DECIMAL(3,2), "
    "avg_delivery_days INT",
    "customers": "customer_id BIGINT, customer_name STRING, region STRING",
    "sales_orders": "order_id BIGINT, customer_id BIGINT, order_date DATE, "
    "delivery_date DATE, total_amount DECIMAL(12,2)",
    "sales_order_items": "item_id BIGINT, order_id BIGINT, product_id BIGINT, quantity INT",
    "purchase_orders": "po_id BIGINT, supplier_id BIGINT, order_date DATE, "
    "expected_delivery DATE, total_amount DECIMAL(12,2), status STRING, "
    "actual_delivery_date DATE",
    "purchase_order_items": "po_item_id BIGINT, po_id BIGINT, product_id BIGINT, "
    "order_quantity BIGINT, unit_price DECIMAL(10,2)",
    "invoices": "invoice_id BIGINT, po_id BIGINT, invoice_date DATE, "
    "invoice_amount DOUBLE, payment_status STRING",
    "production_batches": "batch_id BIGINT, product_id BIGINT, production_date DATE, "
    "quantity_produced INT, defect_quantity INT",
    "quality_reports": "report_id BIGINT, batch_id BIGINT, inspection_date DATE, "
    "quality_score DOUBLE, remarks STRING",
    "questions": "question_id BIGINT, question STRING, asked_at TIMESTAMP_NTZ",
}

# Columns whose stored type differs from the raw one.
TYPED_OVERRIDES: dict[str, dict[str, str]] = {
    "invoices": {"invoice_amount": "DECIMAL(12,2)"},
    "quality_reports": {"quality_score": "DECIMAL(4,2)"},
}

# Result tables written by the jobs.
RESULT_DDL: dict[str, str] = {
    "demand_forecast": "product_id BIGINT, predicted_demand BIGINT, forecast_date DATE",
    "reorder_recommendations": "product_id BIGINT, current_stock INT, predicted_demand BIGINT, "
    "reorder_quantity BIGINT, recommendation_date DATE",
    "supplier_scores": "supplier_id BIGINT, supplier_score DOUBLE, score_date DATE",
    "delivery_predictions": "po_id BIGINT, expected_delivery DATE, predicted_delivery DATE, "
    "prediction_date DATE",
}

# Maximum text lengths in characters, as declared by the ERP schema.
LENGTH_LIMITS: dict[tuple[str, str], int] = {
    ("products", "product_name"): 100,
    ("suppliers", "supplier_name"): 100,
    ("customers", "customer_name"): 100,
    ("products", "fabric_type"): 50,
    ("inventory", "warehouse_location"): 50,
    ("customers", "region"): 50,
    ("purchase_orders", "status"): 20,
    ("invoices", "payment_status"): 20,
    ("quality_reports", "remarks"): 255,
}

# Unrounded raw numbers that must fit a declared decimal after rounding.
DECIMAL_LIMITS: dict[tuple[str, str], str] = {
    ("quality_reports", "quality_score"): "DECIMAL(4,2)",
    ("invoices", "invoice_amount"): "DECIMAL(12,2)",
}

# The eleven base tables that carry a primary key in their first column.
KEYED_TABLES: tuple[str, ...] = (
    "products",
    "inventory",
    "suppliers",
    "customers",
    "sales_orders",
    "sales_order_items",
    "purchase_orders",
    "purchase_order_items",
    "invoices",
    "production_batches",
    "quality_reports",
)

# Declared references: (child table, child column, parent table, parent key).
FOREIGN_KEYS: tuple[tuple[str, str, str, str], ...] = (
    ("inventory", "product_id", "products", "product_id"),
    ("sales_order_items", "product_id", "products", "product_id"),
    ("production_batches", "product_id", "products", "product_id"),
    ("purchase_orders", "supplier_id", "suppliers", "supplier_id"),
    ("sales_orders", "customer_id", "customers", "customer_id"),
    ("sales_order_items", "order_id", "sales_orders", "order_id"),
    ("quality_reports", "batch_id", "production_batches", "batch_id"),
    ("invoices", "po_id", "purchase_orders", "po_id"),
    ("purchase_order_items", "po_id", "purchase_orders", "po_id"),
)

ERP_TABLES: tuple[str, ...] = KEYED_TABLES + ("questions",)


def raw_schema(table: str) -> StructType:
    return StructType.fromDDL(RAW_DDL[table])


def typed_ddl(table: str) -> str:
    overrides = TYPED_OVERRIDES.get(table, {})
    parts = []
    for field in raw_schema(table).fields:
        parts.append(f"{field.name} {overrides.get(field.name, field.dataType.simpleString())}")
    return ", ".join(parts)


def typed_schema(table: str) -> StructType:
    return StructType.fromDDL(typed_ddl(table))


def result_schema(table: str) -> StructType:
    return StructType.fromDDL(RESULT_DDL[table])


def column_names(table: str) -> list[str]:
    """Column names of a raw table, read from its DDL text (no Spark session needed)."""
    return [part.split()[0] for part in re.split(r",\s*(?![^()]*\))", RAW_DDL[table])]


def key_column(table: str) -> str:
    return column_names(table)[0]
