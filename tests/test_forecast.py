import datetime as dt

import pytest
from helpers import D, monthly_sales, rows, table
from hypothesis import given, settings
from hypothesis import strategies as st

from threadline.operators import forecast as fc
from threadline.operators import sales

AS_OF = D(2025, 1, 1)


@pytest.mark.parametrize(
    "series, expected",
    [
        ([10, 20, 30], 40),
        ([7, 7, 7], 7),
        ([10, 20], None),
        ([100, 50, 10], -37),
        ([1, 1, 2, 2], 2),
        ([1, 1, 2, 3], 4),
        ([10, None, 30], 33),
    ],
)
def test_forecast_golden_cases(spark, series, expected):
    items, orders = monthly_sales(spark, series)
    got = rows(fc.forecast_demand(items, orders, AS_OF))
    assert got == ([] if expected is None else [(1, expected, AS_OF)])


def test_gaps_between_months_collapse(spark):
    items, orders = monthly_sales(spark, [10, 20, 30], months=[1, 6, 12])
    assert rows(fc.forecast_demand(items, orders, AS_OF)) == [(1, 40, AS_OF)]
    indexed = rows(sales.month_index(sales.monthly_demand(sales.sales_history(items, orders))))
    assert [r[3] for r in indexed] == [0, 1, 2]


def test_copies_orphans_and_null_keys(spark):
    items = table(
        spark,
        "sales_order_items",
        [
            (1, 10, 5, 4),
            (1, 10, 5, 4),  # exact copy of a re-sent line
            (2, 10, None, 7),  # no product
            (3, 99, 5, 100),  # order does not exist
            (4, 11, 5, -1),  # a return
        ],
    )
    orders = table(
        spark,
        "sales_orders",
        [(10, 1, D(2024, 3, 2), None, None), (11, 1, D(2024, 3, 20), None, None)],
    )
    history = sales.sales_history(items, orders)
    assert history.count() == 3
    assert rows(sales.monthly_demand(history)) == [(5, D(2024, 3, 1), 3)]


def test_fit_demand_trends_line(spark):
    items, orders = monthly_sales(spark, [10, 20, 30, 40])
    (pid, n, slope, intercept, nxt), = rows(fc.fit_demand_trends(
        sales.month_index(sales.monthly_demand(sales.sales_history(items, orders)))
    ))
    assert (pid, n) == (1, 4)
    assert slope == pytest.approx(10.0)
    assert intercept == pytest.approx(10.0)
    assert nxt == pytest.approx(50.0)


@settings(max_examples=15, deadline=None)
@given(
    a=st.integers(-500, 500),
    b=st.integers(-50, 50),
    n=st.integers(3, 12),
)
def test_linear_series_forecasts_next_term(spark, a, b, n):
    series = [a + b * i for i in range(n)]
    items, orders = monthly_sales(spark, series)
    assert rows(fc.forecast_demand(items, orders, AS_OF)) == [(1, a + b * n, AS_OF)]


def test_backtest_replays_earlier_months(spark):
    items, orders = monthly_sales(spark, [10, 20, 30, 45, 40])
    monthly = sales.monthly_demand(sales.sales_history(items, orders))
    got = rows(fc.forecast_backtest(monthly))
    assert got == [
        (1, D(2024, 4, 1), 3, 40, 45, 5),
        (1, D(2024, 5, 1), 4, 55, 40, -15),
    ]


def test_latest_forecast_prefers_newest_then_larger(spark):
    log = spark.createDataFrame(
        [
            (1, 10, D(2024, 12, 1)),
            (1, 12, D(2025, 1, 1)),
            (2, 5, D(2024, 12, 1)),
            (3, 7, D(2025, 1, 1)),
            (3, 9, D(2025, 1, 1)),
        ],
        "product_id BIGINT, predicted_demand BIGINT, forecast_date DATE",
    )
    assert rows(fc.latest_forecast(log)) == [
        (1, 12, D(2025, 1, 1)),
        (2, 5, D(2024, 12, 1)),
        (3, 9, D(2025, 1, 1)),
    ]


def test_result_does_not_depend_on_partitioning(spark):
    items, orders = monthly_sales(spark, [3, 9, 4, 8, 12])
    one = rows(fc.forecast_demand(items.repartition(1), orders, AS_OF))
    many = rows(fc.forecast_demand(items.repartition(7), orders.repartition(3), AS_OF))
    assert one == many


def test_no_python_evaluation_in_forecast_plan(spark):
    items, orders = monthly_sales(spark, [1, 2, 3])
    df = fc.forecast_demand(items, orders, dt.date(2025, 1, 1))
    plan = df._jdf.queryExecution().executedPlan().toString()
    assert "PythonUDF" not in plan and "ArrowEvalPython" not in plan
