from threadline.schemas import (
    ERP_TABLES,
    FOREIGN_KEYS,
    KEYED_TABLES,
    LENGTH_LIMITS,
    column_names,
    key_column,
    raw_schema,
    typed_schema,
)


def test_column_names_follow_the_ddl(spark):
    for table in ERP_TABLES:
        assert column_names(table) == raw_schema(table).fieldNames()
    assert key_column("purchase_order_items") == "po_item_id"


def test_typed_schema_rounds_only_the_raw_numbers(spark):
    assert typed_schema("invoices")["invoice_amount"].dataType.simpleString() == "decimal(12,2)"
    assert typed_schema("quality_reports")["quality_score"].dataType.simpleString() == "decimal(4,2)"
    for table in ERP_TABLES:
        if table not in ("invoices", "quality_reports"):
            assert typed_schema(table) == raw_schema(table)


def test_declared_references_and_limits_name_real_columns(spark):
    for child, column, parent, key in FOREIGN_KEYS:
        assert column in column_names(child) and key == key_column(parent)
    for (table, column), limit in LENGTH_LIMITS.items():
        assert table in KEYED_TABLES and column in column_names(table) and limit > 0
