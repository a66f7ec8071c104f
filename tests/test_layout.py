"""Sales stored by order: the same reports without shuffling lines and orders."""

import re

from data_folder import data_dir
from helpers import rows

from threadline.plans import forecasting, layout, reporting


def _plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


def test_stored_sales_join_without_an_exchange(spark, scratch_dir):
    root = data_dir("sf0.01")
    layout.store_sales_by_order(spark, root, "stored_sales", scratch_dir, buckets=6)
    before = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", -1)
    try:
        history = forecasting.sales_history(spark, "catalog:stored_sales")
        assert "SortMergeJoin" in _plan(history) and "Exchange" not in _plan(history)
        assert "Exchange" in _plan(forecasting.sales_history(spark, root))
        monthly = _plan(forecasting.monthly_demand(spark, "catalog:stored_sales"))
        assert len(re.findall("Exchange hashpartitioning", monthly)) == 1
        assert rows(history) == rows(forecasting.sales_history(spark, root))
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", before)


def test_stored_sales_can_be_stored_anew(spark, scratch_dir):
    root = data_dir("sf0.001")
    for buckets in (2, 3):
        layout.store_sales_by_order(spark, root, "stored_again", scratch_dir, buckets)
        found = reporting.regional_sales(spark, "catalog:stored_again")
        assert rows(found) == rows(reporting.regional_sales(spark, root))
