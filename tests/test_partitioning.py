"""Results must not depend on how many partitions the shuffles use."""

from collections import Counter

import pytest
from data_folder import data_dir

from threadline.plans import assistant, forecasting, integrity, replenishing, reporting, supplier_review

QUERIES = {
    "monthly_demand": forecasting.monthly_demand,
    "forecast_backtest": forecasting.forecast_backtest,
    "draft_order_lines": replenishing.draft_order_lines,
    "score_suppliers": supplier_review.score_suppliers,
    "total_sold_ci": reporting.total_sold_ci,
    "order_totals": reporting.order_totals,
    "sample_rows": reporting.sample_rows,
    "answer_questions": assistant.answer_questions,
    "check_foreign_keys": integrity.check_foreign_keys,
}


def _result(spark, fn, partitions):
    spark.conf.set("spark.sql.shuffle.partitions", str(partitions))
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    try:
        rows = fn(spark, data_dir("sf0.001")).collect()
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", "8")
        spark.conf.unset("spark.sql.adaptive.coalescePartitions.enabled")
    return Counter(
        tuple(round(v, 9) if isinstance(v, float) else (tuple(v) if isinstance(v, list) else v) for v in r)
        for r in rows
    )


@pytest.mark.parametrize("name", sorted(QUERIES))
def test_same_result_for_any_partition_count(spark, name):
    assert _result(spark, QUERIES[name], 1) == _result(spark, QUERIES[name], 7)
