import json

import pandas as pd
from helpers import D, rows, table
from pyspark import TaskContext
from pyspark.sql import functions as F

from threadline.operators import questions as qa


def questions(spark, texts):
    return table(spark, "questions", [(i + 1, t, None) for i, t in enumerate(texts)])


CASES = [
    ("Which items are LOW STOCK?", "REORDER_STATUS", None),
    ("reorder PO 5 from a supplier", "REORDER_STATUS", None),
    ("show purchase orders", "PURCHASE_ORDERS", None),
    ("supplier report", "PURCHASE_ORDERS", None),
    ("explain PO 007", "PO_EXPLANATION", 7),
    ("last 10 purchase orders", "PO_EXPLANATION", 10),
    ("PO 12 from 2024", "PO_EXPLANATION", 122024),
    ("list suppliers", "SUPPLIERS", None),
    ("hello", "UNKNOWN", None),
    (None, "UNKNOWN", None),
    ("", "UNKNOWN", None),
    ("low  stock", "UNKNOWN", None),
    ("explain PO ١٢", "PO_EXPLANATION", 12),
    ("explain PO 98765432109876543210987", "PO_EXPLANATION", None),
]


def test_routing_and_order_ids(spark):
    df = qa.extract_order_ids(qa.classify_questions(questions(spark, [c[0] for c in CASES])))
    got = {r.question_id: (r.intent, r.po_id) for r in df.collect()}
    assert got == {i + 1: (c[1], c[2]) for i, c in enumerate(CASES)}


def test_whole_words(spark):
    texts = ["supplier report", "po-12", "PO 7", "any open POs?", "reorder"]
    df = qa.classify_questions(questions(spark, texts), whole_words=True)
    got = [r.intent for r in df.orderBy("question_id").collect()]
    assert got == ["SUPPLIERS", "PO_EXPLANATION", "PO_EXPLANATION", "UNKNOWN", "REORDER_STATUS"]


def test_first_number(spark):
    df = qa.extract_order_ids(
        qa.classify_questions(questions(spark, ["PO 12 from 2024", "PO 5 and PO 9"])), first_number=True
    )
    assert [r.po_id for r in df.orderBy("question_id").collect()] == [12, 5]


def _results(spark):
    reorder = spark.createDataFrame(
        [(i, f"p{i}", 0, 10, 12, D(2025, 1, 1)) for i in range(7)],
        "product_id BIGINT, product_name STRING, current_stock INT, predicted_demand BIGINT, "
        "reorder_quantity BIGINT, recommendation_date DATE",
    )
    recent = spark.createDataFrame(
        [], "rank INT, po_id BIGINT, supplier_name STRING, order_date DATE, "
        "expected_delivery DATE, total_amount DECIMAL(12,2), po_status STRING",
    )
    detail = spark.createDataFrame(
        [(7, "b", 2, "Pending"), (7, "a", 5, "Pending"), (8, None, 1, "Completed")],
        "po_id BIGINT, product_name STRING, order_quantity BIGINT, po_status STRING",
    )
    suppliers = spark.createDataFrame(
        [(2, "s2", None, 5), (1, "s1", None, 6)],
        "supplier_id BIGINT, supplier_name STRING, rating DECIMAL(3,2), avg_delivery_days INT",
    )
    return reorder, recent, detail, suppliers


def test_answers_outcomes_and_samples(spark):
    texts = ["low stock?", "show purchase orders", "explain PO 7", "explain PO 99", "suppliers", "hi"]
    answers = qa.answer_questions(questions(spark, texts), *_results(spark))
    got = {r.question_id: r for r in answers.collect()}
    assert (got[1].outcome, got[1].result_rows, len(got[1].sample)) == ("ok", 7, 5)
    assert json.loads(got[1].sample[0])["product_id"] == 0
    assert (got[2].outcome, got[2].result_rows, got[2].sample) == ("no_data", 0, [])
    assert got[3].outcome == "ok" and got[3].result_rows == 2
    assert [json.loads(s)["product_name"] for s in got[3].sample] == ["a", "b"]
    assert (got[4].outcome, got[4].result_rows) == ("no_data", 0)
    assert [json.loads(s)["supplier_id"] for s in got[5].sample] == [1, 2]
    assert json.loads(got[5].sample[0]) == {
        "supplier_id": 1, "supplier_name": "s1", "rating": None, "avg_delivery_days": 6
    }
    assert (got[6].outcome, got[6].result_rows, got[6].sample) == ("unsupported", 0, [])


def test_prompts_and_one_call_per_distinct_request(spark):
    texts = ["explain PO 7", "explain PO 7", "suppliers", "hi"]
    answers = qa.answer_with_text(questions(spark, texts), *_results(spark))
    prompts = qa.build_prompts(answers, "m1")
    got = {r.question_id: r for r in prompts.collect()}
    assert set(got) == {1, 2, 3}
    assert got[1].prompt == got[2].prompt
    request = json.loads(got[3].request)
    assert list(request) == ["model", "prompt", "stream"]
    assert request == {"model": "m1", "prompt": got[3].prompt, "stream": False}
    assert "suppliers" in got[3].prompt

    calls = spark.sparkContext.accumulator(0)

    def generate(batch: pd.Series) -> pd.DataFrame:
        calls.add(len(batch))
        return pd.DataFrame({"status_code": [200] * len(batch), "body": ['{"response": "x"}'] * len(batch)})

    replies = qa.explain_answers(prompts, generate)
    assert replies.count() == 3
    assert calls.value == 2


def test_generator_calls_spread_over_tasks(spark):
    prompts = spark.range(300).select(
        F.col("id").alias("question_id"), F.format_string("request %d", F.col("id") % 200).alias("request")
    )

    def generate(batch: pd.Series) -> pd.DataFrame:
        task = str(TaskContext.get().partitionId())
        return pd.DataFrame({"status_code": [200] * len(batch), "body": [task] * len(batch)})

    replies = qa.explain_answers(prompts, generate, n_tasks=6).collect()
    assert len(replies) == 300
    assert len({r.body for r in replies}) == 6


def _optimized(df) -> str:
    return df._jdf.queryExecution().optimizedPlan().toString()


def test_answering_plan_joins_and_formats_only_what_is_asked(spark):
    plan = _optimized(qa.answer_questions(questions(spark, ["explain PO 7"]), *_results(spark)))
    order_join = plan[plan.index("LeftOuter, (po_id") :]
    assert "isnotnull(" in order_join.split("Filter", 1)[1].split("\n")[0]
    detail = spark.createDataFrame([(7, "a", 1, "x")], "po_id LONG, product_name STRING, order_quantity LONG, po_status STRING")
    plan = _optimized(qa.order_answers(detail, None, qa.order_detail_order()))
    assert " AS json#" in plan
    assert " AS json#" not in plan[plan.index("Window [row_number") :]


def test_collect_explanations(spark):
    # Made-up generator replies, one per kind.
    responses = spark.createDataFrame(
        [(1, 500, "boom"), (2, 200, "{}"), (3, 200, '{"response":"ok"}'), (4, 200, "not json")],
        "question_id BIGINT, status_code INT, body STRING",
    )
    got = rows(qa.collect_explanations(responses))
    assert got == [
        (1, 500, "transport_error", None),
        (2, 200, "missing_response", None),
        (3, 200, "ok", "ok"),
        (4, 200, "missing_response", None),
    ]


def test_collect_explanations_value_kinds(spark):
    # Made-up replies: null answer, numeric answer, non-ASCII answer.
    responses = spark.createDataFrame(
        [(1, 200, '{"response": null}'), (2, 200, '{"response": 42}'), (3, 200, '{"response": "Größe ✓"}')],
        "question_id BIGINT, status_code INT, body STRING",
    )
    got = rows(qa.collect_explanations(responses))
    assert got == [(1, 200, "ok", None), (2, 200, "ok", "42"), (3, 200, "ok", "Größe ✓")]
