"""Physical-plan properties: JVM-only evaluation, pushdown, pruning, partitioned windows."""

import re

import pytest
from data_folder import data_dir
from helpers import D, rows

from threadline.operators.key_filter import key_filter, mark_keys
from threadline.plans import assistant, forecasting, integrity, replenishing, reporting, supplier_review
from threadline.schemas import raw_schema

PYTHON_NODES = ("BatchEvalPython", "ArrowEvalPython", "MapInPandas", "FlatMapGroupsInPandas")

JVM_ONLY = {
    "forecast_demand": forecasting.forecast_demand,
    "forecast_backtest": forecasting.forecast_backtest,
    "recommend_reorders": replenishing.recommend_reorders,
    "draft_order_lines": replenishing.draft_order_lines,
    "score_suppliers": supplier_review.score_suppliers,
    "total_sold_ci": reporting.total_sold_ci,
    "order_totals": reporting.order_totals,
    "answer_questions": assistant.answer_questions,
    "extract_order_ids": assistant.extract_order_ids,
    "check_types": integrity.check_types,
}


def plan_text(df):
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("name", sorted(JVM_ONLY))
def test_no_python_evaluation(spark, name):
    text = plan_text(JVM_ONLY[name](spark, data_dir("sf0.001")))
    assert not any(node in text for node in PYTHON_NODES), name


def test_lookup_pushes_bound_id_into_both_scans(spark):
    df = reporting.purchase_order_lookup(spark, data_dir("sf0.001"), 60000000000)
    scans = [line for line in plan_text(df).splitlines() if "FileScan parquet" in line]
    pushed = [s for s in scans if re.search(r"EqualTo\(po_id,60000000000\)", s)]
    assert len(pushed) >= 2, scans


def test_forecast_windows_are_partitioned_by_product(spark):
    for fn in (forecasting.forecast_demand, forecasting.forecast_backtest):
        text = plan_text(fn(spark, data_dir("sf0.001")))
        windows = [line for line in text.splitlines() if "Window [" in line]
        assert windows and all("product_id" in w.split("windowspecdefinition(")[1] for w in windows)


def test_forecast_scans_only_needed_columns(spark):
    text = plan_text(forecasting.forecast_demand(spark, data_dir("sf0.001")))
    schemas = re.findall(r"ReadSchema: (struct<[^>]*>)", text)
    assert "struct<order_id:bigint,order_date:date>" in schemas
    assert all("customer_id" not in s and "total_amount" not in s for s in schemas)


def test_sample_rows_limit_before_exchange(spark):
    text = plan_text(reporting.sample_rows(spark, data_dir("sf0.001")))
    assert "WindowGroupLimit" in text and "Partial" in text


def test_answers_read_each_result_from_where_it_was_stored(spark):
    plan = assistant.answer_questions(spark, data_dir("sf0.001"))._jdf.queryExecution().executedPlan().toString()
    # Forecast, recommendations and order details were computed before; their tables aren't read again.
    assert set(re.findall(r"/(\w+)\.parquet", plan)) == {"questions", "suppliers"}


def test_orders_that_no_question_asks_about_are_dropped_before_they_are_joined(spark):
    root = data_dir("sf0.001")
    every = reporting.purchase_order_detail(spark, root)
    wanted = every.agg({"po_id": "min"}).first()[0]
    # Made-up questions, one of them about an order that does not exist.
    texts = [(1, f"explain PO {wanted}", None), (2, "explain PO 987654321", None), (3, "hello", None), (4, None, None)]
    asked = spark.createDataFrame(texts, raw_schema("questions"))
    detail = assistant._results(spark, root, D(2025, 1, 1), asked)[2]
    assert rows(detail) == rows(every.where(every.po_id == wanted))
    nothing = assistant._results(spark, root, D(2025, 1, 1), asked.where("question_id > 2"))[2]
    assert nothing.count() == 0


def test_key_filter_loses_no_key(spark):
    keys = spark.range(0, 300_000, 3).selectExpr("id", "id % 2 AS part").union(spark.sql("SELECT NULL, 0"))
    filters = key_filter(keys, "id", "part")
    numbers = spark.range(300_000).selectExpr("CAST(id AS INT) AS number").union(spark.sql("SELECT NULL"))
    for part in (0, 1):
        marked = mark_keys(numbers, "number", filters.where(f"part = {part}"), "held")
        assert marked.count() == 300_001 and marked.where("held IS NULL").count() == 0
        held = marked.where("held")
        assert held.where(f"number % 3 = 0 AND number % 2 = {part}").count() == 50_000
        assert held.count() < 52_000
