"""Bulk CSV loads into the typed ERP tables.

Files carry a header row and bind to columns by position.  A source layout
may hold fewer columns than the table (the purchase-order line export has no
purchase price): missing columns are padded with NULL.  Rows are appended to
the table; malformed lines are set aside with their text instead of failing
the load.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from threadline.schemas import RAW_DDL, raw_schema
from threadline.sources.csv_io import load_csv_with_rejects
from threadline.sources.sinks import append_table, pad_for_insert

# The source system's purchase-order line export: four columns, no unit_price.
FOUR_COLUMN_LINE_LAYOUT = "po_item_id BIGINT, po_id BIGINT, product_id BIGINT, order_quantity BIGINT"

REJECTED_SCHEMA = StructType(
    [StructField("table_name", StringType()), StructField("line", StringType())]
)


def load_table_csv(
    spark: SparkSession,
    path: str,
    target: str,
    table: str,
    layout: str | None = None,
    null_value: str = "\\N",
    escape: str = '"',
) -> DataFrame:
    """Appends the CSV files at ``path`` to ``target/table``; returns the loaded rows.

    ``layout`` is the files' column layout (default: the table's own); columns
    the layout lacks are padded with NULL.  Malformed lines are appended to
    ``target/rejected_lines`` as (table_name, line).
    """
    rows, rejected = load_csv_with_rejects(
        spark, path, layout or RAW_DDL[table], null_value=null_value, escape=escape
    )
    schema = raw_schema(table)
    padded = pad_for_insert(rows, schema)
    append_table(padded, target, table, schema)
    append_table(
        rejected.select(F.lit(table).alias("table_name"), "line"),
        target,
        "rejected_lines",
        REJECTED_SCHEMA,
    )
    return padded


def load_four_column_lines(spark: SparkSession, path: str, target: str) -> DataFrame:
    """Loads purchase-order lines exported in the four-column layout."""
    return load_table_csv(spark, path, target, "purchase_order_items", FOUR_COLUMN_LINE_LAYOUT)
