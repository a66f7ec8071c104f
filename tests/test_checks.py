from helpers import D, rows, table

from threadline.operators import checks
from threadline.schemas import KEYED_TABLES


def empty_tables(spark):
    return {name: table(spark, name, []) for name in KEYED_TABLES}


def test_primary_keys(spark):
    tables = empty_tables(spark)
    tables["customers"] = table(
        spark,
        "customers",
        [(1, "a", None), (1, "a", None), (2, "b", None), (None, "c", None)],
    )
    assert rows(checks.check_primary_keys(tables)) == [
        ("customers", 1, 2),
        ("customers", None, 1),
    ]


def test_primary_keys_are_counted_after_they_are_dealt(spark):
    found = checks.check_primary_keys(empty_tables(spark))
    plan = found._jdf.queryExecution().executedPlan().toString()
    assert "HashAggregate" not in plan.split("REPARTITION_BY_NUM")[1]


def test_foreign_keys(spark):
    tables = empty_tables(spark)
    tables["products"] = table(spark, "products", [(1, "p", None, None, None, None)])
    tables["inventory"] = table(
        spark,
        "inventory",
        [
            (1, 1, 0, None, None),
            (2, 99, 0, None, None),
            (3, None, 0, None, None),
            (4, 99, 1, None, None),
        ],
    )
    assert rows(checks.check_foreign_keys(tables)) == [("inventory", "product_id", 99, 2)]


def test_references_are_counted_after_they_are_dealt(spark):
    tables = empty_tables(spark)
    tables["sales_orders"] = table(spark, "sales_orders", [(1, 7, None, None, None)] * 2)
    lines = [(i, 1 + i % 2, 5, 1) for i in range(6)]
    tables["sales_order_items"] = table(spark, "sales_order_items", lines)
    found = checks.check_foreign_keys(tables)
    plan = found._jdf.queryExecution().executedPlan().toString()
    assert rows(found) == [
        ("sales_order_items", "order_id", 2, 3),
        ("sales_order_items", "product_id", 5, 6),
        ("sales_orders", "customer_id", 7, 2),
    ]
    # Only values of products, suppliers and customers are counted before they travel: one
    # aggregate before and one after that shuffle, and two over all values once they are dealt.
    assert "REPARTITION_BY_NUM" in plan and plan.count("HashAggregate") == 4


def test_types(spark):
    tables = empty_tables(spark)
    tables["quality_reports"] = table(
        spark,
        "quality_reports",
        [
            (1, 1, D(2024, 1, 1), 100.0, "OK"),
            (2, 1, None, 99.994, "OK"),
            (3, 1, None, 99.995, None),
        ],
    )
    long_status = "x" * 21
    tables["purchase_orders"] = table(
        spark,
        "purchase_orders",
        [(5, 1, None, None, None, long_status, None), (5, 1, None, None, None, long_status, None)],
    )
    got = rows(checks.check_types(tables))
    assert got == [
        ("purchase_orders", "status", 5, "too_long"),
        ("quality_reports", "quality_score", 1, "out_of_range"),
        ("quality_reports", "quality_score", 3, "out_of_range"),
    ]
    summary = rows(
        checks.audit_summary(
            checks.check_primary_keys(tables),
            checks.check_foreign_keys(tables),
            checks.check_types(tables),
        )
    )
    assert ("primary_key", "purchase_orders", "po_id", 1, 2) in summary
    assert ("type", "quality_reports", "quality_score", 2, 2) in summary
