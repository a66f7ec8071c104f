"""Jobs that write: reruns, failure before writes, and bound parameters."""

import os

import pytest
from data_folder import data_dir
from helpers import D, table

from threadline.plans import assistant, forecasting, replenishing, reporting, supplier_review
from threadline.sources import sinks
from threadline.sources.sinks import read_table


def test_replenishment_rerun_drafts_further_order(spark, scratch_dir):
    root = data_dir("sf0.001")
    first = replenishing.run_replenishment(spark, root, scratch_dir).collect()
    second = replenishing.run_replenishment(spark, root, scratch_dir).collect()
    assert first and len(first) == len(second)
    assert len({r.po_id for r in first}) == 1 and len({r.po_id for r in second}) == 1
    assert second[0].po_id == first[0].po_id + 1
    assert min(r.po_item_id for r in second) == max(r.po_item_id for r in first) + 1
    headers = read_table(spark, scratch_dir, "purchase_orders").collect()
    assert sorted(h.po_id for h in headers) == [first[0].po_id, second[0].po_id]
    assert all(h.status == "CREATED" and h.supplier_id is not None for h in headers)
    assert read_table(spark, scratch_dir, "reorder_recommendations").count() == 2 * len(first)


@pytest.mark.parametrize("stop", ["reorder_recommendations", "purchase_orders", "purchase_order_items", "mark"])
def test_stopped_replenishment_leaves_no_part_of_an_order(spark, scratch_dir, monkeypatch, stop):
    root, target = data_dir("sf0.001"), os.path.join(scratch_dir, "out")
    names = ["reorder_recommendations", "purchase_orders", "purchase_order_items"]
    first = sorted(replenishing.run_replenishment(spark, root, target).collect())
    before = [read_table(spark, target, name).count() for name in names]

    pad, begun = sinks.pad_for_insert, []

    def stopping_pad(df, schema):
        begun.append(names[len(begun)])
        if begun[-1] == stop:
            raise KeyboardInterrupt
        return pad(df, schema)

    def stopping_mark(spark, root, run):
        raise KeyboardInterrupt

    with monkeypatch.context() as patch:
        patch.setattr(sinks, "pad_for_insert", stopping_pad)
        patch.setattr(sinks, "_finish_run", stopping_mark)
        with pytest.raises(KeyboardInterrupt):
            replenishing.run_replenishment(spark, root, target)
    assert [read_table(spark, target, name).count() for name in names] == before

    again = sorted(replenishing.run_replenishment(spark, root, target).collect())
    assert {r.po_id for r in again} == {first[0].po_id + 1}
    assert [r.po_item_id for r in again] == [r.po_item_id + len(first) for r in first]
    assert [read_table(spark, target, name).count() for name in names] == [2 * n for n in before]


def test_replenishment_from_the_whole_log_orders_for_every_forecast(spark, scratch_dir):
    root, log, out = data_dir("sf0.001"), os.path.join(scratch_dir, "log"), os.path.join(scratch_dir, "out")
    as_of = D(2025, 1, 1)
    forecasting.run_demand_forecast(spark, root, log, as_of=as_of)
    once = replenishing.run_replenishment_from_log(spark, root, log, f"{out}/once", as_of)
    anew = replenishing.draft_order_lines(spark, root, as_of)
    assert sorted(once.collect()) == sorted(anew.collect())
    forecasting.run_demand_forecast(spark, root, log, as_of=as_of)
    twice = replenishing.run_replenishment_from_log(spark, root, log, f"{out}/twice", as_of).collect()
    assert sorted((r.product_id, r.order_quantity) for r in twice) == sorted(
        2 * [(r.product_id, r.order_quantity) for r in anew.collect()]
    )
    assert len({r.po_id for r in twice}) == 1


def test_replenishment_without_supplier_writes_nothing(spark, scratch_dir):
    src = os.path.join(scratch_dir, "src")
    root = data_dir("sf0.001")
    for name in ["sales_order_items", "sales_orders", "inventory", "purchase_orders", "purchase_order_items"]:
        spark.read.parquet(f"{root}/{name}.parquet").write.parquet(f"{src}/{name}.parquet")
    table(spark, "suppliers", []).write.parquet(f"{src}/suppliers.parquet")
    target = os.path.join(scratch_dir, "out")
    with pytest.raises(ValueError):
        replenishing.run_replenishment(spark, src, target)
    assert not os.path.exists(target)


def test_forecast_job_appends(spark, scratch_dir):
    root = data_dir("sf0.001")
    a = forecasting.run_demand_forecast(spark, root, scratch_dir, as_of=D(2025, 1, 1)).count()
    b = forecasting.run_demand_forecast(spark, root, scratch_dir, as_of=D(2025, 2, 1)).count()
    log = forecasting.read_forecast_log(spark, scratch_dir)
    assert log.count() == a + b
    assert {r.forecast_date for r in log.select("forecast_date").distinct().collect()} == {
        D(2025, 1, 1),
        D(2025, 2, 1),
    }


def test_lookup_binds_parameter(spark):
    root = data_dir("sf0.001")
    assert reporting.purchase_order_lookup(spark, root, -1).count() == 0
    detail = reporting.purchase_order_detail(spark, root)
    some = detail.first().po_id
    assert reporting.purchase_order_lookup(spark, root, some).count() == detail.where(
        detail.po_id == some
    ).count()
    from threadline.operators import reports
    from threadline.sources.tables import ErpSource

    src = ErpSource(spark, root)
    none = reports.purchase_order_lookup(
        spark, src.purchase_orders, src.purchase_order_items, src.products, None
    )
    assert none.count() == 0


def test_question_answering_job_saves_answers(spark, scratch_dir):
    root = data_dir("sf0.001")
    saved = assistant.run_question_answering(spark, root, scratch_dir)
    assert saved.count() == assistant.answer_questions(spark, root).count()
    assert saved.exceptAll(assistant.answer_questions(spark, root)).count() == 0


def test_invoice_drafts_replace_earlier_set(spark, scratch_dir):
    root = data_dir("sf0.001")
    first = reporting.run_invoice_drafting(spark, root, scratch_dir).count()
    again = reporting.run_invoice_drafting(spark, root, scratch_dir).count()
    assert first == again == reporting.draft_invoices(spark, root).count()


def test_explanation_job_sorts_replies(spark, scratch_dir):
    import json

    import pandas as pd

    def generate(requests: pd.Series) -> pd.DataFrame:
        # Made-up replies: every request whose prompt mentions a supplier fails.
        codes, bodies = [], []
        for request in requests:
            prompt = json.loads(request)["prompt"]
            if "supplier" in prompt.lower():
                codes.append(502)
                bodies.append("bad gateway")
            else:
                codes.append(200)
                bodies.append(json.dumps({"response": f"{len(prompt)} characters"}))
        return pd.DataFrame({"status_code": codes, "body": bodies})

    root = data_dir("sf0.001")
    out = {r.question_id: r for r in assistant.run_question_explanations(spark, root, generate, scratch_dir).collect()}
    prompts = {p.question_id: p.prompt for p in assistant.build_prompts(spark, root).collect()}
    assert out.keys() == prompts.keys()
    for qid, prompt in prompts.items():
        if "supplier" in prompt.lower():
            assert (out[qid].kind, out[qid].text) == ("transport_error", "generator error: HTTP 502: bad gateway")
        else:
            assert (out[qid].kind, out[qid].text) == ("ok", f"{len(prompt)} characters")


def test_forecast_job_writes_nothing_without_qualifying_products(spark, scratch_dir):
    root = data_dir("sf0.001")
    target = os.path.join(scratch_dir, "log")
    rows = forecasting.run_demand_forecast(spark, root, target, min_months=1000)
    assert rows.count() == 0
    assert not os.path.exists(os.path.join(target, "demand_forecast"))


def test_scoring_job_fails_before_writing_without_metrics(spark, scratch_dir):
    from threadline.plans import supplier_review

    src = os.path.join(scratch_dir, "src")
    table(spark, "purchase_orders", []).write.parquet(f"{src}/purchase_orders.parquet")
    table(spark, "purchase_order_items", []).write.parquet(f"{src}/purchase_order_items.parquet")
    target = os.path.join(scratch_dir, "out")
    with pytest.raises(ValueError):
        supplier_review.run_supplier_scoring(spark, src, target)
    assert not os.path.exists(os.path.join(target, "supplier_scores"))


def test_audit_rerun_replaces_its_own_findings(spark, scratch_dir):
    from threadline.plans import integrity

    root = data_dir("sf0.001")
    first = integrity.audit_erp_integrity(spark, root, scratch_dir).collect()
    integrity.audit_erp_integrity(spark, root, scratch_dir).collect()
    integrity.audit_erp_integrity(spark, root, scratch_dir, as_of=D(2025, 2, 1)).collect()
    findings = spark.read.parquet(os.path.join(scratch_dir, "integrity_findings"))
    per_date = {r[0]: r[1] for r in findings.groupBy("audit_date").count().collect()}
    expected = sum(r.findings for r in first if r.check != "type") + sum(
        r.rows_affected for r in first if r.check == "type"
    )
    assert per_date == {D(2025, 1, 1): expected, D(2025, 2, 1): expected}


def test_replenishment_from_saved_forecasts(spark, scratch_dir):
    root = data_dir("sf0.001")
    log, out = f"{scratch_dir}/forecasts", f"{scratch_dir}/orders"
    for day in (D(2024, 12, 1), D(2025, 1, 1)):
        forecasting.run_demand_forecast(spark, root, log, as_of=day)
    saved = replenishing.run_replenishment(spark, root, out, D(2025, 1, 1), forecast_folder=log)
    anew = replenishing.draft_order_lines(spark, root, D(2025, 1, 1))
    columns = ["po_item_id", "po_id", "product_id", "order_quantity"]
    assert sorted(map(tuple, saved.select(columns).collect())) == sorted(
        map(tuple, anew.select(columns).collect())
    )
    replenishing.run_replenishment(spark, root, out, D(2025, 2, 1), forecast_folder=log)
    status = replenishing.saved_reorder_status(spark, root, out)
    assert {r.recommendation_date for r in status.collect()} == {D(2025, 1, 1), D(2025, 2, 1)}


def test_score_history_counts_a_rerun_once(spark, scratch_dir):
    root = data_dir("sf0.001")
    for day in (D(2025, 1, 1), D(2025, 2, 1), D(2025, 2, 1)):
        supplier_review.run_supplier_scoring(spark, root, scratch_dir, day)
    history = supplier_review.supplier_score_history(spark, scratch_dir).collect()
    suppliers = {r.supplier_id for r in history}
    assert len(history) == 2 * len(suppliers)
    for r in history:
        first = r.score_date == D(2025, 1, 1)
        assert r.previous_score == (None if first else r.supplier_score)
        assert r.score_change == (None if r.previous_score is None else 0.0)
