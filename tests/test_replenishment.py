import pytest
from helpers import D, rows, table
from pyspark.sql import DataFrame

from threadline.operators import replenishment as rp

AS_OF = D(2025, 1, 1)


def forecast(spark, pairs):
    return spark.createDataFrame(
        [(p, d, AS_OF) for p, d in pairs],
        "product_id BIGINT, predicted_demand BIGINT, forecast_date DATE",
    )


def inventory(spark, stocks):
    return table(
        spark,
        "inventory",
        [(i + 1, p, s, "WH-1", None) for i, (p, s) in enumerate(stocks)],
    )


@pytest.mark.parametrize(
    "demand, stock, expected",
    [
        (100, 50, [70]),
        (100, 120, []),
        (13, 0, [16]),
        (12, 0, [14]),
        (-37, 0, []),
        (100, None, []),
    ],
)
def test_reorder_golden_cases(spark, demand, stock, expected):
    inv, fc = inventory(spark, [(1, stock)]), forecast(spark, [(1, demand)])
    recs = rp.recommend_reorders(inv, fc, AS_OF)
    assert [r[3] for r in rows(recs)] == expected


def test_warehouses_fan_out_and_pool(spark):
    inv = inventory(spark, [(1, 50), (1, 80)])
    fc = forecast(spark, [(1, 100)])
    assert sorted(r[3] for r in rows(rp.recommend_reorders(inv, fc, AS_OF))) == [40, 70]
    assert rows(rp.recommend_reorders_pooled(inv, fc, AS_OF)) == []


def test_old_forecasts_fan_out_from_log(spark):
    inv = inventory(spark, [(1, 50)])
    log = forecast(spark, [(1, 100), (1, 110)])
    assert sorted(r[3] for r in rows(rp.recommend_reorders_from_log(inv, log, AS_OF))) == [70, 82]
    latest = rp.recommend_reorders_from_log(inv, log, AS_OF, latest_only=True)
    assert [r[3] for r in rows(latest)] == [82]


def test_stock_plus_reorder_covers_requirement(spark):
    inv = inventory(spark, [(p, s) for p, s in [(1, 5), (2, 400), (3, None), (4, 0)]])
    fc = forecast(spark, [(1, 120), (2, 90), (3, 10), (4, -5)])
    for r in rp.reorder_quantities(rp.stock_targets(rp.stock_vs_forecast(inv, fc))).collect():
        if r.reorder_quantity is None:
            assert r.current_stock is None
        elif r.reorder_quantity > 0:
            assert r.current_stock + r.reorder_quantity == r.required_stock
        else:
            assert r.current_stock >= r.required_stock


def test_header_and_lines(spark):
    suppliers = table(spark, "suppliers", [(7, "a", None, None), (3, "b", None, None), (9, "c", None, None)])
    orders = table(spark, "purchase_orders", [(5000, 7, None, None, None, "Completed", None)])
    items = table(spark, "purchase_order_items", [])
    recs = rp.recommend_reorders(
        inventory(spark, [(2, 0), (1, 0)]), forecast(spark, [(1, 10), (2, 20)]), AS_OF
    )
    header = rp.draft_order_header(recs, suppliers, orders, AS_OF)
    assert rows(header) == [(5001, 3, AS_OF, None, None, "CREATED", None)]
    lines = rows(rp.draft_order_lines(recs, header, items))
    assert lines == [(1, 5001, 1, 12), (2, 5001, 2, 24)]


def test_no_recommendation_no_header(spark):
    suppliers = table(spark, "suppliers", [(7, "a", None, None)])
    orders = table(spark, "purchase_orders", [])
    recs = rp.recommend_reorders(inventory(spark, [(1, 500)]), forecast(spark, [(1, 10)]), AS_OF)
    assert rows(rp.draft_order_header(recs, suppliers, orders, AS_OF)) == []


def test_missing_supplier_fails(spark):
    suppliers = table(spark, "suppliers", [])
    orders = table(spark, "purchase_orders", [])
    recs = rp.recommend_reorders(inventory(spark, [(1, 0)]), forecast(spark, [(1, 10)]), AS_OF)
    header = rp.draft_order_header(recs, suppliers, orders, AS_OF)
    items = table(spark, "purchase_order_items", [])
    for action in (DataFrame.count, DataFrame.collect):
        with pytest.raises(Exception, match="no supplier"):
            action(header)
        with pytest.raises(Exception, match="no supplier"):
            action(rp.draft_order_lines(recs, header, items))


def test_line_ids_are_consecutive_across_buckets(spark):
    n = 500
    recs = spark.createDataFrame(
        [(p * 1000, 0, 10, (p % 7) + 1, AS_OF) for p in range(n)] + [(5000, 0, 10, 3, AS_OF)],
        "product_id BIGINT, current_stock INT, predicted_demand BIGINT, reorder_quantity BIGINT, "
        "recommendation_date DATE",
    )
    header = spark.createDataFrame([(77,)], "po_id BIGINT")
    items = table(spark, "purchase_order_items", [(41, 1, 1, 1, None)])
    lines = rp.draft_order_lines(recs, header, items).orderBy("po_item_id").collect()
    assert [r.po_item_id for r in lines] == list(range(42, 42 + n + 1))
    keys = [(r.product_id, r.order_quantity) for r in lines]
    assert keys == sorted(keys)
    assert sum(r.order_quantity for r in lines) == sum(r.reorder_quantity for r in recs.collect())


def test_safety_ratio_is_exact_or_rejected():
    import pytest

    from threadline.operators.replenishment import safety_stock

    with pytest.raises(ValueError):
        safety_stock(None, 0.33333333)
