"""Invoices, production, revenue and purchasing on small tables with known answers."""

from decimal import Decimal

from data_folder import data_dir
from helpers import D, rows, table
from pyspark.sql import functions as F

from threadline.operators import invoicing, production, purchasing, reports, revenue
from threadline.plans import reporting
from threadline.sources.sinks import read_table
from threadline.sources.tables import ErpSource


def order(po_id, supplier=1, ordered=D(2024, 1, 1), expected=None, amount=None, delivered=None):
    return (po_id, supplier, ordered, expected, amount and Decimal(amount), "Pending", delivered)


def test_invoices_are_matched_to_orders(spark):
    orders = [order(1, amount="10.00"), order(1, amount="12.50"), order(2, amount="5.00"), order(3), order(4, amount="7.00"), order(5, amount="8.00")]
    invoices = [
        (1, 1, None, 10.004, "Paid"), (2, 1, None, 2.4999, None), (3, 3, None, 1.0, None),
        (4, 4, None, None, None), (5, 5, None, 7.5, None), (6, 9, None, 3.0, None),
        (7, None, None, 1.005, None), (8, None, None, 1e11, None),
    ]
    found = invoicing.reconcile_invoices(table(spark, "purchase_orders", orders), table(spark, "invoices", invoices))
    cents = lambda x: x and Decimal(x)
    assert rows(found) == [
        (1, cents("12.50"), 2, cents("12.50"), Decimal(0), "matched"),
        (2, cents("5.00"), 0, None, None, "not_invoiced"),
        (3, None, 1, cents("1.00"), None, "no_amount"),
        (4, cents("7.00"), 1, None, None, "no_amount"),
        (5, cents("8.00"), 1, cents("7.50"), cents("-0.50"), "mismatch"),
        (9, None, 1, cents("3.00"), None, "unknown_order"),
        (None, None, 2, cents("1.01"), None, "unknown_order"),
    ]


def test_reconciliation_replaces_the_saved_table(spark, scratch_dir):
    root = data_dir("sf0.001")
    first = reporting.run_invoice_reconciliation(spark, root, scratch_dir)
    reporting.run_invoice_reconciliation(spark, root, scratch_dir)
    # A reader of the older version can still finish.
    assert first.count() == read_table(spark, scratch_dir, "invoice_reconciliation").count()
    invoices = ErpSource(spark, root).invoices.count()
    assert first.agg(F.sum("invoice_count")).first()[0] == invoices


def test_unpaid_invoices_age_by_supplier(spark):
    as_of = D(2024, 6, 1)
    orders = [order(1, supplier=7), order(1, supplier=3), order(2, supplier=None)]
    ages = [(1, D(2024, 7, 1)), (1, D(2024, 5, 2)), (1, D(2024, 5, 1)), (1, D(2024, 3, 3)), (1, D(2024, 3, 2)), (1, None), (2, as_of), (8, as_of)]
    invoices = [(i, po, day, 1.0, " UNPAID ") for i, (po, day) in enumerate(ages)]
    invoices += [(20, 1, as_of, 9.0, "Paid"), (21, 1, as_of, 9.0, None), (22, 1, as_of, None, "Unpaid")]
    suppliers = table(spark, "suppliers", [(3, "Three", None, None)])
    found = invoicing.payables_ageing(table(spark, "invoices", invoices), table(spark, "purchase_orders", orders), suppliers, as_of)
    assert [tuple(map(str, r)) for r in rows(found)] == [
        ("3", "Three", "7", "6.00", "2.00", "1.00", "1.00", "1.00", "1.00"),
        ("None", "None", "2", "2.00", "2.00", "0.00", "0.00", "0.00", "0.00"),
    ]


def test_a_batch_inspected_twice_counts_once(spark):
    day = D(2024, 5, 9)
    batches = [(1, 1, day, 100, 10), (2, 1, D(2024, 5, 30), 300, 10), (3, 1, day, None, 7), (4, 2, day, 0, 0), (5, None, day, 9, 9), (6, 1, None, 9, 9)]
    inspections = [(1, 1, None, 80.0, " rejected"), (2, 1, day, 90.0, "REJECTED"), (3, 2, D(2020, 1, 1), 70.0, "OK"), (4, 2, None, None, None), (5, None, day, 1.0, "Rejected"), (6, 99, day, 1.0, "Rejected")]
    found = production.production_quality(table(spark, "production_batches", batches), table(spark, "quality_reports", inspections))
    assert rows(found) == [(1, D(2024, 5, 1), 3, 400, 20, 0.05, 80.0, 1), (2, D(2024, 5, 1), 1, 0, 0, None, None, 0)]


def test_regional_sales_add_up_to_the_priced_lines(spark):
    src = ErpSource(spark, data_dir("sf0.01"))
    found = revenue.regional_sales(src.sales_order_items, src.sales_orders, src.products, src.customers)
    dated = src.sales_orders.where("order_date IS NOT NULL")
    lines = reports.priced_lines(src.sales_order_items, src.products).join(dated, "order_id", "left_semi")
    assert found.agg(F.sum("revenue")).first()[0] == lines.agg(F.sum("line_amount")).first()[0]


def test_an_order_counts_once_for_each_fabric(spark):
    day = D(2024, 5, 9)
    products = [(1, "a", "Silk ", Decimal(2), None, None), (2, "b", "silk", Decimal(3), None, None), (3, "c", None, None, None, None)]
    items = [(1, 1, 1, 5), (1, 1, 1, 5), (2, 1, 2, -1), (3, 1, 3, 4), (4, 2, 1, None), (5, 3, 1, 9), (6, 8, 1, 9), (7, 2, 77, 9)]
    orders = [(1, 1, day, None, None), (2, None, day, None, None), (3, 1, None, None, None)]
    found = revenue.regional_sales(
        table(spark, "sales_order_items", items),
        table(spark, "sales_orders", orders),
        table(spark, "products", products),
        table(spark, "customers", [(1, "x", " NORTH")]),
    )
    month = D(2024, 5, 1)
    assert rows(found) == [
        (month, "north", "silk", 1, 4, Decimal(7)),
        (month, "north", None, 1, 4, None),
        (month, None, "silk", 1, None, None),
    ]


def test_margins_weigh_costs_by_quantity(spark):
    products = [(1, "a", None, Decimal(10), None, None), (2, "b", None, Decimal(1), None, None), (3, "c", None, Decimal(1), None, None)]
    items = [(1, 1, 1, 3), (1, 1, 1, 3), (2, None, 1, -1), (3, 1, 2, 5), (4, 1, 3, None)]
    bought = [(1, 1, 1, 3, Decimal(4)), (2, 1, 1, 1, Decimal(8)), (3, 1, 1, 9, None), (4, 1, 2, 0, Decimal(1))]
    found = revenue.product_margins(*(table(spark, n, r) for n, r in [("sales_order_items", items), ("products", products), ("purchase_order_items", bought)]))
    assert rows(found) == [(1, 2, Decimal(20), 5.0, 10.0, 0.5), (2, 5, Decimal(5), None, None, None)]


def test_stock_position_counts_open_orders_once(spark):
    products = [(i, None, None, None, level, None) for i, level in [(1, 10), (2, 10), (3, 10), (4, None), (5, 10)]]
    stock = [(1, 1, 6, "a", None), (2, 1, 5, "b", None), (3, 2, 6, None, None), (4, 3, None, None, None), (5, None, 99, None, None)]
    orders = [order(1), order(1), order(2), order(2, delivered=D(2024, 2, 2))]
    lines = [(1, 1, 2, 5, None), (2, 1, 3, None, None), (3, 2, 5, 99, None), (4, 9, 5, 99, None)]
    found = purchasing.stock_position(*(table(spark, n, r) for n, r in [("products", products), ("inventory", stock), ("purchase_orders", orders), ("purchase_order_items", lines)]))
    assert [(r[0], *r[3:]) for r in rows(found)] == [
        (1, 11, 0, "in_stock"), (2, 6, 5, "on_order"), (3, 0, 0, "order_now"), (4, 0, 0, "unknown"), (5, 0, 0, "order_now"),
    ]


def test_prices_are_ranked_by_exact_means(spark):
    orders = [order(1, 1), order(1, 1, D(2024, 3, 1)), order(2, 2), order(3, None), order(4, 3)]
    lines = [(1, 1, 5, 1, Decimal("1.00")), (2, 1, 5, 9, Decimal("1.01")), (3, 2, 5, 1, Decimal("1.01")), (4, 3, 5, 1, Decimal(1)), (5, 4, 5, 1, Decimal(2)), (6, 4, 5, 1, None), (7, 4, None, 1, Decimal(1))]
    names = table(spark, "suppliers", [(1, "One", None, None)])
    found = purchasing.product_supplier_prices(table(spark, "purchase_orders", orders), table(spark, "purchase_order_items", lines), names)
    assert rows(found) == [
        (5, 1, "One", 2, Decimal("1.01"), D(2024, 3, 1), 1),
        (5, 2, None, 1, Decimal("1.01"), D(2024, 1, 1), 1),
        (5, 3, None, 1, Decimal("2.00"), D(2024, 1, 1), 3),
    ]


def test_deliveries_are_predicted_from_earlier_ones_alone(spark, scratch_dir):
    as_of, root = D(2024, 7, 1), data_dir("sf0.1")
    orders = ErpSource(spark, root).purchase_orders
    unknown = F.when(F.col("actual_delivery_date") < as_of, F.col("actual_delivery_date"))
    blind = orders.withColumn("actual_delivery_date", unknown).withColumn("status", F.lit("x"))
    found = reporting.run_delivery_prediction(spark, root, scratch_dir, as_of)
    assert found.exceptAll(purchasing.predict_deliveries(blind, as_of)).isEmpty()
    assert found.where("predicted_delivery < DATE '2024-07-01' OR expected_delivery IS NOT NULL AND predicted_delivery IS NULL").isEmpty()
    real = orders.groupBy("po_id").agg(F.min("actual_delivery_date").alias("real")).where("real IS NOT NULL")
    error = lambda day: F.avg(F.abs(F.datediff("real", day)))
    ours, plain = found.join(real, "po_id").where("expected_delivery IS NOT NULL").agg(error("predicted_delivery"), error("expected_delivery")).first()
    assert ours <= 0.8 * plain
    assert read_table(spark, scratch_dir, "delivery_predictions").count() == found.count()
    nothing = table(spark, "purchase_orders", [order(1), order(2, expected=D(2024, 1, 1))])
    assert rows(purchasing.predict_deliveries(nothing, as_of)) == [(1, None, None), (2, D(2024, 1, 1), as_of)]


def test_regional_sales_deal_lines_before_they_are_compared(spark):
    names = ["sales_order_items", "sales_orders", "products", "customers"]
    found = revenue.regional_sales(*(table(spark, name, []) for name in names))
    plan = found._jdf.queryExecution().executedPlan().toString()
    assert plan.count("REPARTITION_BY_NUM") == 2
    assert "HashAggregate" not in plan.split("REPARTITION_BY_NUM")[-1]
