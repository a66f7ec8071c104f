from decimal import Decimal as Dec

import pytest
from helpers import D

from threadline.operators import scoring as sc

AS_OF = D(2025, 1, 1)


def metrics(spark, data):
    return spark.createDataFrame(
        data, "supplier_id BIGINT, avg_delivery_delay_days DOUBLE, avg_unit_cost DOUBLE"
    )


def scores(spark, data):
    df = sc.weighted_score(sc.scaled_supplier_metrics(metrics(spark, data)), AS_OF)
    return {r.supplier_id: r.supplier_score for r in df.collect()}


def test_weights_and_inversion(spark):
    got = scores(spark, [(1, 0.0, 100.0), (2, 5.0, 300.0), (3, 10.0, 200.0)])
    assert got == pytest.approx({1: 1.0, 2: 0.3, 3: 0.2})


def test_constant_column_and_early_delivery(spark):
    assert scores(spark, [(1, -2.0, 50.0), (2, 2.0, 50.0)]) == pytest.approx({1: 1.0, 2: 0.4})


def test_lone_supplier(spark):
    assert scores(spark, [(1, 4.0, 80.0)]) == pytest.approx({1: 1.0})


def test_null_metric_keeps_bounds(spark):
    got = scores(spark, [(1, 0.0, 100.0), (2, 5.0, 200.0), (3, 10.0, None)])
    assert got[1] == pytest.approx(1.0) and got[2] == pytest.approx(0.3) and got[3] is None


def test_scores_from_orders(spark):
    from helpers import table

    orders = table(
        spark,
        "purchase_orders",
        [
            (1, 10, D(2024, 1, 1), D(2024, 1, 10), None, "Completed", D(2024, 1, 10)),
            (1, 10, D(2024, 1, 1), D(2024, 1, 10), None, "Completed", D(2024, 1, 10)),
            (2, 20, D(2024, 1, 1), D(2024, 1, 10), None, "Delayed", D(2024, 1, 20)),
            (3, 30, D(2024, 1, 1), D(2024, 1, 10), None, "Pending", None),
        ],
    )
    items = table(
        spark,
        "purchase_order_items",
        [(1, 1, 5, 10, Dec(100)), (2, 1, 6, 99, Dec(300)), (3, 2, 5, 1, Dec(100)), (4, 3, 5, 1, Dec(50))],
    )
    scored = sc.score_suppliers(orders, items, AS_OF).collect()
    got = {r.supplier_id: r.supplier_score for r in scored}
    assert got == pytest.approx({10: 0.6 * 1 + 0.4 * 0.0, 20: 0.0 + 0.4 * 1.0})
    mean_delays = sc.avg_delivery_delay(sc.delivery_delays(orders)).collect()
    delays = {r.supplier_id: r.avg_delivery_delay_days for r in mean_delays}
    assert delays == {10: 0.0, 20: 10.0}


def test_empty_metrics_fail(spark):
    from helpers import table

    orders = table(spark, "purchase_orders", [])
    items = table(spark, "purchase_order_items", [])
    with pytest.raises(Exception, match="no supplier has both"):
        sc.score_suppliers(orders, items, AS_OF).count()


def test_quantiles_within_rank_window(spark):
    delays = spark.createDataFrame(
        [(i, 1, v) for i, v in enumerate([5, -1, 3, 3, 9, 0, 2, 7, 4, 6])],
        "po_id BIGINT, supplier_id BIGINT, delivery_delay INT",
    )
    (row,) = sc.supplier_delay_quantiles_approx(delays).collect()
    ordered = sorted([5, -1, 3, 3, 9, 0, 2, 7, 4, 6])
    assert row.n_delays == 10
    assert row.delay_p50 == ordered[4]
    assert row.delay_p90 == ordered[8]
