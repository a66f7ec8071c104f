from decimal import Decimal as Dec

from helpers import D, rows, table

from threadline.operators import replenishment as rp
from threadline.operators import reports as rep
from threadline.sources.tables import query_with_params


def _catalogue(spark):
    return table(
        spark,
        "products",
        [
            (1, "Crêpe", None, Dec("10.00"), None, None),
            (2, "CREPE", None, Dec("2.50"), None, None),
            (3, None, None, None, None, None),
            (4, None, None, Dec("1.00"), None, None),
        ],
    )


def _lines(spark):
    return table(
        spark,
        "sales_order_items",
        [
            (1, 10, 1, 2),
            (1, 10, 1, 2),  # exact copy of a re-sent line
            (2, 10, 2, None),
            (3, 11, 3, 4),
            (4, 11, 4, -1),
            (5, None, 1, 1),
            (6, 12, 99, 5),  # unknown product
        ],
    )


def test_totals_by_name(spark):
    got = rows(rep.total_sold(_lines(spark), _catalogue(spark)))
    assert got == [("CREPE", None), ("Crêpe", 3), (None, 3)]
    folded = rows(rep.total_sold_ci(_lines(spark), _catalogue(spark)))
    assert folded == [("crepe", 3), (None, 3)]


def test_order_totals_and_priced_lines(spark):
    priced = {r.item_id: r.line_amount for r in rep.priced_lines(_lines(spark), _catalogue(spark)).collect()}
    assert priced == {1: Dec("20.00"), 2: None, 3: None, 4: Dec("-1.00"), 5: Dec("10.00")}
    totals = rows(rep.order_totals(_lines(spark), _catalogue(spark)))
    assert totals == [(10, Dec("20.00")), (11, Dec("-1.00"))]


def test_order_totals_deal_lines_before_they_are_compared(spark):
    totals = rep.order_totals(_lines(spark), _catalogue(spark))
    plan = totals._jdf.queryExecution().executedPlan().toString()
    assert plan.count("REPARTITION_BY_NUM") == 2
    assert "HashAggregate" not in plan.split("REPARTITION_BY_NUM")[-1]


def test_invoice_drafts_keep_nulls(spark):
    orders = table(
        spark,
        "purchase_orders",
        [
            (1, 7, D(2024, 1, 1), None, Dec("5.00"), "Completed", None),
            (1, 7, D(2024, 1, 1), None, Dec("5.00"), "Delayed", None),
            (2, 7, None, None, None, "CREATED", None),
        ],
    )
    assert rows(rep.draft_invoices(orders)) == [(1, 1, D(2024, 1, 6), Dec("5.00")), (2, 2, None, None)]


def test_bound_parameters(spark):
    df = spark.createDataFrame([(1, "a"), (2, "b")], "id BIGINT, t STRING")
    got = query_with_params(spark, "SELECT t FROM {df} WHERE id = :id", {"id": 2}, df=df)
    assert [r.t for r in got.collect()] == ["b"]
    none = query_with_params(spark, "SELECT t FROM {df} WHERE id = :id", {"id": None}, df=df)
    assert none.count() == 0


def test_pooled_switch_matches_pooled_variant(spark):
    inventory = table(spark, "inventory", [(1, 1, 50, "WH-1", None), (2, 1, 80, "WH-2", None), (3, 2, 5, "WH-1", None)])
    forecast = spark.createDataFrame(
        [(1, 100, D(2025, 1, 1)), (2, 40, D(2025, 1, 1))],
        "product_id BIGINT, predicted_demand BIGINT, forecast_date DATE",
    )
    switched = rp.recommend_reorders(inventory, forecast, D(2025, 1, 1), pool_warehouses=True)
    assert rows(switched) == rows(rp.recommend_reorders_pooled(inventory, forecast, D(2025, 1, 1)))
    assert rows(switched) == [(2, 5, 40, 43, D(2025, 1, 1))]
