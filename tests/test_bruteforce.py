"""Queries without a SQL statement, checked against plain-Python versions."""

import datetime as dt
import decimal
import json
import math
import unicodedata

import os

import duckdb
import pytest
from data_folder import data_dir
from sql_check import ERP_TABLES

from threadline.operators import replenishment, reports
from threadline.plans import assistant, forecasting, supplier_review

ROOT_SCALE = "sf0.01"


def _con(root):
    con = duckdb.connect()
    for name in ERP_TABLES:
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{root}/{name}.parquet')")
    return con


def _intent(q):
    if q is None:
        return "UNKNOWN"
    t = q.lower()
    if "low stock" in t or "reorder" in t:
        return "REORDER_STATUS"
    if "purchase order" in t or "po" in t:
        has_digit = any(unicodedata.category(c) == "Nd" for c in q)
        return "PO_EXPLANATION" if has_digit else "PURCHASE_ORDERS"
    if "supplier" in t:
        return "SUPPLIERS"
    return "UNKNOWN"


def _po_id(q):
    digits = "".join(str(unicodedata.decimal(c)) for c in q if unicodedata.category(c) == "Nd")
    value = int(digits) if digits else None
    return value if value is not None and value <= 2**63 - 1 else None


def _plain(v):
    if isinstance(v, decimal.Decimal):
        return float(v)
    if isinstance(v, (dt.date, dt.datetime)):
        return v.isoformat()
    if isinstance(v, float):
        return round(v, 6)
    return v


def _key(row):
    return tuple((v is None, v) for v in row)


def _sorted(rows, spec):
    """Sort rows by (index, descending) pairs with NULLs last."""
    out = list(rows)
    for idx, desc in reversed(spec):
        present = [r for r in out if r[idx] is not None]
        missing = [r for r in out if r[idx] is None]
        present.sort(key=lambda r: r[idx], reverse=desc)
        out = present + missing
    return out


def _scale_root(scale):
    if scale == "odd":
        return os.path.join(os.environ["TEST_DATA_DIR"], "odd")
    return data_dir(scale)


SCALES = [ROOT_SCALE] + (
    ["odd"] if os.path.isdir(os.path.join(os.environ["TEST_DATA_DIR"], "odd")) else []
)


@pytest.mark.parametrize("scale", SCALES)
def test_answer_questions_brute_force(spark, scale):
    root = _scale_root(scale)
    con = _con(root)
    recs = con.sql(replenishment.REORDER_STATUS_SQL)
    reorder_cols, reorder = recs.columns, recs.fetchall()
    newest_first = [(5, True)] + [(i, False) for i in range(5)]
    reorder = _sorted(reorder, newest_first)
    recent = con.sql(reports.RECENT_PURCHASE_ORDERS_SQL)
    recent_cols, recent_rows = recent.columns, sorted(recent.fetchall(), key=lambda r: r[0])
    sup = con.sql(reports.LIST_SUPPLIERS_SQL)
    sup_cols, sup_rows = sup.columns, _sorted(sup.fetchall(), [(0, False)])
    det = con.sql(reports.PURCHASE_ORDER_DETAIL_SQL)
    det_cols, det_rows = det.columns, det.fetchall()
    by_po = {}
    for r in det_rows:
        by_po.setdefault(r[0], []).append(r)

    expected = {}
    for qid, question in con.sql("SELECT question_id, question FROM questions").fetchall():
        intent = _intent(question)
        po = _po_id(question) if intent == "PO_EXPLANATION" else None
        if intent == "REORDER_STATUS":
            cols, res = reorder_cols, reorder
        elif intent == "PURCHASE_ORDERS":
            cols, res = recent_cols, recent_rows
        elif intent == "SUPPLIERS":
            cols, res = sup_cols, sup_rows
        elif intent == "PO_EXPLANATION" and po is not None:
            cols, res = det_cols, _sorted(by_po.get(po, []), [(1, False), (2, False), (3, False)])
        else:
            cols, res = [], []
        n = 0 if intent == "UNKNOWN" else len(res)
        outcome = "unsupported" if intent == "UNKNOWN" else ("no_data" if n == 0 else "ok")
        sample = [] if outcome != "ok" else [
            {c: _plain(v) for c, v in zip(cols, r)} for r in res[:5]
        ]
        expected[qid] = (intent, po, outcome, n, sample)

    got = {}
    for r in assistant.answer_questions(spark, root).collect():
        sample = [{k: _plain(v) for k, v in json.loads(s).items()} for s in r.sample]
        got[r.question_id] = (r.intent, r.po_id, r.outcome, r.result_rows, sample)
    assert got.keys() == expected.keys()
    bad = [q for q in expected if got[q] != expected[q]]
    assert not bad, (bad[:3], [expected[q] for q in bad[:1]], [got[q] for q in bad[:1]])
    outcomes = {v[2] for v in got.values()}
    assert outcomes == {"ok", "no_data", "unsupported"}


def test_prompts_carry_question_and_samples(spark):
    root = data_dir(ROOT_SCALE)
    answers = {r.question_id: r for r in assistant.answer_questions(spark, root).collect()}
    texts = {r.question_id: r.question for r in assistant.classify_questions(spark, root).collect()}
    prompts = assistant.build_prompts(spark, root, model="m").collect()
    assert {p.question_id for p in prompts} == {q for q, a in answers.items() if a.outcome == "ok"}
    for p in prompts:
        assert texts[p.question_id] in p.prompt
        assert all(s in p.prompt for s in answers[p.question_id].sample)
        assert json.loads(p.request) == {"model": "m", "prompt": p.prompt, "stream": False}


def test_delay_quantiles_within_rank_window(spark):
    root = data_dir("sf0.01")
    con = _con(root)
    delays = con.sql(
        "SELECT supplier_id, CAST(datediff('day', expected_delivery, actual_delivery_date) AS INT) d "
        "FROM (SELECT DISTINCT * FROM purchase_orders) WHERE actual_delivery_date IS NOT NULL "
        "AND supplier_id IS NOT NULL AND expected_delivery IS NOT NULL"
    ).fetchall()
    per_supplier = {}
    for s, d in delays:
        per_supplier.setdefault(s, []).append(d)
    got = supplier_review.supplier_delay_quantiles_approx(spark, root).collect()
    assert {r.supplier_id for r in got} == set(per_supplier)
    for r in got:
        values = sorted(per_supplier[r.supplier_id])
        n = len(values)
        assert r.n_delays == n
        slack = max(1, math.floor(0.01 * n))
        for q, value in ((0.5, r.delay_p50), (0.9, r.delay_p90)):
            target = math.ceil(q * n)
            ranks = [i + 1 for i, v in enumerate(values) if v == value]
            assert any(abs(rank - target) <= slack for rank in ranks), (r.supplier_id, q)


def test_forecast_matches_exact_least_squares(spark):
    from fractions import Fraction

    root = data_dir("sf0.01")
    monthly = {}
    for r in forecasting.monthly_demand(spark, root).collect():
        monthly.setdefault(r.product_id, []).append((r.year_month, r.quantity))
    expected = {}
    for product, series in monthly.items():
        ys = [q for _, q in sorted(series)]
        n = len(ys)
        if n < 3:
            continue
        xbar = Fraction(n - 1, 2)
        ybar = Fraction(sum(ys), n)
        sxx = sum((Fraction(x) - xbar) ** 2 for x in range(n))
        sxy = sum((Fraction(x) - xbar) * (y - ybar) for x, y in enumerate(ys))
        slope = sxy / sxx
        expected[product] = round(ybar + slope * (n - xbar))
    forecast = forecasting.forecast_demand(spark, root).collect()
    got = {r.product_id: r.predicted_demand for r in forecast}
    assert got == expected
