"""The ERP assistant over a table of questions: routing, answers, explanations."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from threadline.operators import questions as qa
from threadline.operators import replenishment as rp
from threadline.operators import reports as rep
from threadline.operators.key_filter import key_filter, mark_keys
from threadline.plans import run_date
from threadline.plans.replenishing import recommend_reorders
from threadline.storage import job_folder, materialize
from threadline.sources.sinks import overwrite_table, read_table
from threadline.sources.tables import ErpSource

DEFAULT_MODEL = "erp-assistant"


def classify_questions(spark: SparkSession, root: str) -> DataFrame:
    """Intent of every question by the keyword rules."""
    return qa.classify_questions(ErpSource(spark, root).questions)


def classify_questions_whole_words(spark: SparkSession, root: str) -> DataFrame:
    """Intent of every question with whole-word keyword matching."""
    classified = qa.classify_questions(ErpSource(spark, root).questions, whole_words=True)
    return classified.select("question_id", "intent")


def extract_order_ids(spark: SparkSession, root: str) -> DataFrame:
    """Intent and order id (all digits joined) of every question."""
    return qa.extract_order_ids(classify_questions(spark, root))


def extract_order_ids_first_number(spark: SparkSession, root: str) -> DataFrame:
    """Intent and order id (first number only) of every question."""
    return qa.extract_order_ids(classify_questions(spark, root), first_number=True)


def reorder_status(spark: SparkSession, root: str, as_of: dt.date | None = None) -> DataFrame:
    """Recommendations of the run with product names (recommendations of unknown products drop)."""
    as_of = as_of or run_date()
    recs = recommend_reorders(spark, root, as_of)
    return rp.reorder_status(recs, ErpSource(spark, root).products)


def _results(
    spark: SparkSession, root: str, as_of: dt.date, questions: DataFrame
) -> tuple[DataFrame, ...]:
    """The four results questions can ask for, each computed once per run.

    Most orders that no question asks about are dropped before orders and lines are shuffled.
    """
    src = ErpSource(spark, root)
    asked = key_filter(qa.requested_orders(qa.route_questions(questions)), "po_id")
    orders, lines = (
        mark_keys(rows, "po_id", asked, "_asked").where("_asked").drop("_asked")
        for rows in (src.purchase_orders, src.purchase_order_items)
    )
    return (
        reorder_status(spark, root, as_of),
        rep.recent_purchase_orders(src.purchase_orders, src.suppliers),
        rep.purchase_order_detail(orders, lines, src.products),
        rep.list_suppliers(src.suppliers),
    )


def _answers(spark: SparkSession, root: str, as_of: dt.date) -> DataFrame:
    questions = ErpSource(spark, root).questions
    return qa.answer_with_text(questions, *_results(spark, root, as_of, questions))


def answer_questions(spark: SparkSession, root: str, as_of: dt.date | None = None) -> DataFrame:
    """Outcome, row count and up to five sample rows per question."""
    as_of = as_of or run_date()
    questions = ErpSource(spark, root).questions
    return qa.answer_questions(questions, *_results(spark, root, as_of, questions))


def build_prompts(
    spark: SparkSession, root: str, as_of: dt.date | None = None, model: str = DEFAULT_MODEL
) -> DataFrame:
    """One generation request per answered question."""
    as_of = as_of or run_date()
    return qa.build_prompts(_answers(spark, root, as_of), model)


def run_question_answering(
    spark: SparkSession, root: str, target: str | None = None, as_of: dt.date | None = None
) -> DataFrame:
    """Answers the whole question table and saves the answers stamped ``as_of``.

    Each intent's result is computed once however many questions ask for it.
    Returns the answers as written.
    """
    as_of = as_of or run_date()
    folder = job_folder(spark, "question-answering", target)
    answers = answer_questions(spark, root, as_of).withColumn(
        "answer_date", F.lit(as_of).cast("date")
    )
    overwrite_table(answers, folder, f"answers/answer_date={as_of.isoformat()}")
    return read_table(spark, folder, "answers").where(F.col("answer_date") == F.lit(as_of)).drop(
        "answer_date"
    )


def run_question_explanations(
    spark: SparkSession,
    root: str,
    generate: qa.Generator,
    target: str | None = None,
    as_of: dt.date | None = None,
    model: str = DEFAULT_MODEL,
    n_tasks: int | None = None,
) -> DataFrame:
    """Builds prompts for answered questions, calls ``generate`` once per distinct request,
    and saves each question's explanation or error message.  Calls run in ``n_tasks`` tasks.

    Returns question_id, kind ('ok', 'transport_error' or 'missing_response')
    and text: the explanation, or a message describing the failure.
    """
    as_of = as_of or run_date()
    folder = job_folder(spark, "question-explanations", target)
    prompts = materialize(build_prompts(spark, root, as_of, model))
    replies = materialize(qa.explain_answers(prompts, generate, n_tasks))
    sorted_replies = qa.collect_explanations(replies).join(
        replies.select("question_id", "body"), "question_id"
    )
    text = (
        F.when(F.col("kind") == "ok", F.col("answer"))
        .when(
            F.col("kind") == "transport_error",
            F.format_string("generator error: HTTP %d: %s", F.col("status_code"), F.col("body")),
        )
        .otherwise(F.concat(F.lit("generator reply without an answer: "), F.col("body")))
    )
    out = sorted_replies.select("question_id", "kind", text.alias("text"))
    overwrite_table(out, folder, f"explanations/answer_date={as_of.isoformat()}")
    return read_table(spark, folder, "explanations").where(
        F.col("answer_date") == F.lit(as_of)
    ).drop("answer_date")
