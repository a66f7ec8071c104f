"""Every report and job compared with its DuckDB statement over the same tables."""

import os

import pytest
from data_folder import data_dir
from sql_check import assert_same

from threadline.operators import checks, questions, replenishment, reports, sales, scoring
from threadline.operators import forecast as fc
from threadline.operators import invoicing, production, purchasing, revenue
from threadline.streaming import question_stream, sales_stream, supplier_stream
from threadline.plans import (
    assistant,
    forecasting,
    integrity,
    layout,
    replenishing,
    reporting,
    supplier_review,
)

CASES = {
    "sales_history": (forecasting.sales_history, sales.SALES_HISTORY_SQL),
    "monthly_demand": (forecasting.monthly_demand, sales.MONTHLY_DEMAND_SQL),
    "month_index": (forecasting.month_index, sales.MONTH_INDEX_SQL),
    "forecastable_products": (forecasting.forecastable_products, sales.FORECASTABLE_PRODUCTS_SQL),
    "products_with_sales": (forecasting.products_with_sales, sales.PRODUCTS_WITH_SALES_SQL),
    "fit_demand_trends": (forecasting.fit_demand_trends, fc.FIT_DEMAND_TRENDS_SQL),
    "forecast_demand": (forecasting.forecast_demand, fc.FORECAST_DEMAND_SQL),
    "forecast_backtest": (forecasting.forecast_backtest, fc.FORECAST_BACKTEST_SQL),
    "forecast_accuracy": (forecasting.forecast_accuracy, fc.FORECAST_ACCURACY_SQL),
    "stock_vs_forecast": (replenishing.stock_vs_forecast, replenishment.STOCK_VS_FORECAST_SQL),
    "stock_targets": (replenishing.stock_targets, replenishment.STOCK_TARGETS_SQL),
    "reorder_quantities": (replenishing.reorder_quantities, replenishment.REORDER_QUANTITIES_SQL),
    "recommend_reorders": (replenishing.recommend_reorders, replenishment.RECOMMEND_REORDERS_SQL),
    "recommend_reorders_pooled": (
        replenishing.recommend_reorders_pooled,
        replenishment.RECOMMEND_REORDERS_POOLED_SQL,
    ),
    "default_supplier": (replenishing.default_supplier, replenishment.DEFAULT_SUPPLIER_SQL),
    "draft_order_header": (replenishing.draft_order_header, replenishment.DRAFT_ORDER_HEADER_SQL),
    "draft_order_lines": (replenishing.draft_order_lines, replenishment.DRAFT_ORDER_LINES_SQL),
    "reorder_status": (assistant.reorder_status, replenishment.REORDER_STATUS_SQL),
    "delivery_delays": (supplier_review.delivery_delays, scoring.DELIVERY_DELAYS_SQL),
    "avg_delivery_delay": (supplier_review.avg_delivery_delay, scoring.AVG_DELIVERY_DELAY_SQL),
    "supplier_line_costs": (supplier_review.supplier_line_costs, scoring.SUPPLIER_LINE_COSTS_SQL),
    "avg_unit_cost": (supplier_review.avg_unit_cost, scoring.AVG_UNIT_COST_SQL),
    "supplier_metrics": (supplier_review.supplier_metrics, scoring.SUPPLIER_METRICS_SQL),
    "scaled_supplier_metrics": (
        supplier_review.scaled_supplier_metrics,
        scoring.SCALED_SUPPLIER_METRICS_SQL,
    ),
    "score_suppliers": (supplier_review.score_suppliers, scoring.SCORE_SUPPLIERS_SQL),
    "supplier_scorecard": (supplier_review.supplier_scorecard, scoring.SUPPLIER_SCORECARD_SQL),
    "list_suppliers": (reporting.list_suppliers, reports.LIST_SUPPLIERS_SQL),
    "named_sales": (reporting.named_sales, reports.NAMED_SALES_SQL),
    "total_sold": (reporting.total_sold, reports.TOTAL_SOLD_SQL),
    "total_sold_ci": (reporting.total_sold_ci, reports.TOTAL_SOLD_CI_SQL),
    "orders_with_supplier": (reporting.orders_with_supplier, reports.ORDERS_WITH_SUPPLIER_SQL),
    "recent_purchase_orders": (reporting.recent_purchase_orders, reports.RECENT_PURCHASE_ORDERS_SQL),
    "purchase_order_detail": (reporting.purchase_order_detail, reports.PURCHASE_ORDER_DETAIL_SQL),
    "purchase_order_lookup": (reporting.purchase_order_lookup, reports.PURCHASE_ORDER_LOOKUP_SQL),
    "open_purchase_orders": (reporting.open_purchase_orders, reports.OPEN_PURCHASE_ORDERS_SQL),
    "priced_lines": (reporting.priced_lines, reports.PRICED_LINES_SQL),
    "order_totals": (reporting.order_totals, reports.ORDER_TOTALS_SQL),
    "draft_invoices": (reporting.draft_invoices, reports.DRAFT_INVOICES_SQL),
    "sample_rows": (reporting.sample_rows, reports.SAMPLE_ROWS_SQL),
    "classify_questions": (assistant.classify_questions, questions.CLASSIFY_QUESTIONS_SQL),
    "classify_questions_whole_words": (
        assistant.classify_questions_whole_words,
        questions.CLASSIFY_QUESTIONS_WHOLE_WORDS_SQL,
    ),
    "extract_order_ids": (assistant.extract_order_ids, questions.EXTRACT_ORDER_IDS_SQL),
    "extract_order_ids_first_number": (
        assistant.extract_order_ids_first_number,
        questions.EXTRACT_ORDER_IDS_FIRST_NUMBER_SQL,
    ),
    "check_primary_keys": (integrity.check_primary_keys, checks.CHECK_PRIMARY_KEYS_SQL),
    "check_foreign_keys": (integrity.check_foreign_keys, checks.CHECK_FOREIGN_KEYS_SQL),
    "check_types": (integrity.check_types, checks.CHECK_TYPES_SQL),
    "audit_erp_integrity": (integrity.audit_erp_integrity, checks.AUDIT_ERP_INTEGRITY_SQL),
    "load_erp_tables": (integrity.load_erp_tables, integrity.LOAD_ERP_TABLES_SQL),
    "run_demand_forecast": (forecasting.run_demand_forecast, fc.FORECAST_DEMAND_SQL),
    "run_replenishment": (replenishing.run_replenishment, replenishment.DRAFT_ORDER_LINES_SQL),
    "store_sales_by_order": (layout.store_sales_by_order, layout.STORE_SALES_BY_ORDER_SQL),
    "run_invoice_reconciliation": (reporting.run_invoice_reconciliation, invoicing.RECONCILE_INVOICES_SQL),
    "payables_ageing": (reporting.payables_ageing, invoicing.PAYABLES_AGEING_SQL),
    "production_quality": (reporting.production_quality, production.PRODUCTION_QUALITY_SQL),
    "regional_sales": (reporting.regional_sales, revenue.REGIONAL_SALES_SQL),
    "product_margins": (reporting.product_margins, revenue.PRODUCT_MARGINS_SQL),
    "stock_position": (reporting.stock_position, purchasing.STOCK_POSITION_SQL),
    "product_supplier_prices": (reporting.product_supplier_prices, purchasing.PRODUCT_SUPPLIER_PRICES_SQL),
    "run_supplier_scoring": (supplier_review.run_supplier_scoring, scoring.SCORE_SUPPLIERS_SQL),
    "run_invoice_drafting": (reporting.run_invoice_drafting, reports.DRAFT_INVOICES_SQL),
    "stream_ingest_sales_items": (
        sales_stream.stream_ingest_sales_items,
        sales_stream.INGEST_SALES_ITEMS_SQL,
    ),
    "stream_monthly_demand": (
        sales_stream.stream_monthly_demand,
        sales_stream.STREAM_MONTHLY_DEMAND_SQL,
    ),
    "stream_classify_questions": (
        question_stream.stream_classify_questions,
        question_stream.STREAM_CLASSIFY_QUESTIONS_SQL,
    ),
    "stream_supplier_delays": (
        supplier_stream.stream_supplier_delays,
        supplier_stream.STREAM_SUPPLIER_DELAYS_SQL,
    ),
}

SCALES = ["sf0.01"]
if os.path.isdir(os.path.join(os.environ["TEST_DATA_DIR"], "odd")):
    SCALES.append("odd")


def _root(scale):
    return os.path.join(os.environ["TEST_DATA_DIR"], scale) if scale == "odd" else data_dir(scale)


@pytest.mark.parametrize("scale", SCALES)
@pytest.mark.parametrize("name", sorted(CASES))
def test_matches_duckdb(spark, name, scale):
    fn, sql = CASES[name]
    assert_same(fn(spark, _root(scale)), sql, _root(scale))
